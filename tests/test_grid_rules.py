"""Grid cells, scores, zones, lookups and radius search on seven hand-placed incidents."""

import datetime

import pytest

from georisk.plans import grid
from tests.tables import incident, seven_incidents, write

LOOKUP_TS = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)


def _cells(df):
    return {(r["grid_lat"], r["grid_lon"]): r for r in df.collect()}


def test_three_and_five_tier_cells(spark, tmp_tables):
    d = seven_incidents(spark, tmp_tables)
    three = _cells(grid.risk_grid_build(spark, d))
    five = _cells(grid.risk_grid_five_tier(spark, d))
    assert set(three) == {(0, 0), (1, 1), (2, 0)}
    c = three[(0, 0)]
    assert c["crime_count"] == 3 and c["max_severity"] == 3
    assert c["avg_severity"] == pytest.approx(1.666667, abs=1e-6)
    assert (c["center_lat"], c["center_lon"]) == pytest.approx((10.904, 76.803333), abs=1e-6)
    assert c["risk_score"] == pytest.approx(0.590093, abs=1e-6)
    assert three[(1, 1)]["risk_score"] == pytest.approx(1.0)
    assert three[(2, 0)]["risk_score"] == pytest.approx(0.0)
    assert [three[k]["risk_zone"] for k in [(0, 0), (1, 1), (2, 0)]] == ["medium_risk", "high_risk", "low_risk"]
    assert [five[k]["risk_zone"] for k in [(0, 0), (1, 1), (2, 0)]] == ["medium_risk", "critical", "safe"]


def test_compat_drops_minimum_edges(spark, tmp_tables):
    d = seven_incidents(spark, tmp_tables)
    c = _cells(grid.risk_grid_compat(spark, d))[(0, 0)]
    assert c["crime_count"] == 2 and c["avg_severity"] == pytest.approx(2.0)
    assert (c["center_lat"], c["center_lon"]) == pytest.approx((10.906, 76.805), abs=1e-9)
    assert c["risk_score"] == pytest.approx(0.433397, abs=1e-6)


def _lookups(spark, folder, rows):
    """Write made-up lookups for the test."""
    return write(spark, folder, "area_lookups", [
        (i, LOOKUP_TS, None, kind, lat, lon, radius) for i, (kind, lat, lon, radius) in enumerate(rows)])


def test_every_incident_locates_to_its_own_cell(spark, sf001):
    from georisk.operators import grid as G
    from georisk.plans.common import grid_for, incidents
    g = grid_for(spark, sf001)
    inc = G.assign_cells(incidents(spark, sf001), g.spec).select(
        "latitude", "longitude", "grid_lat", "grid_lon")
    located = g.locate(inc.withColumnsRenamed({"grid_lat": "own_lat", "grid_lon": "own_lon"}))
    bad = located.where("grid_lat <> own_lat OR grid_lon <> own_lon OR risk_zone = 'unknown'").count()
    assert bad == 0


def test_one_cell_scores_zero_and_empty_grid(spark, tmp_tables):
    import os
    one = os.path.join(tmp_tables, "one")
    write(spark, one, "crime_records", [incident(1, 10.9, 76.8, 3), incident(2, 10.901, 76.801, 5)])
    rows = grid.risk_grid_build(spark, one).collect()
    assert len(rows) == 1 and rows[0]["risk_score"] == 0.0
    empty = os.path.join(tmp_tables, "empty")
    write(spark, empty, "crime_records", [incident(1, None, 76.8, 3), incident(2, float("nan"), 76.8, 3)])
    assert grid.risk_grid_build(spark, empty).count() == 0
    summary = grid.grid_summary(spark, empty).first()
    assert summary["total_cells"] == 0 and summary["avg_risk_score"] is None


def test_cell_counts_add_up_and_survive_repartitioning(spark, sf001):
    from georisk.operators import grid as G
    from georisk.plans.common import incidents
    inc = incidents(spark, sf001)
    usable = G.usable_incidents(inc).count()
    cells = grid.risk_grid_build(spark, sf001)
    assert cells.agg({"crime_count": "sum"}).first()[0] == usable
    spec = G.fit_spec(inc)
    a = G.aggregate_cells(G.assign_cells(inc, spec)).drop("crime_types")
    b = G.aggregate_cells(G.assign_cells(inc.repartition(13), spec)).drop("crime_types")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_export_rejects_unknown_format_and_round_trips(spark, tmp_tables):
    d = seven_incidents(spark, tmp_tables)
    with pytest.raises(ValueError):
        grid.export_grid(spark, d, "xml")
    for fmt in ("CSV", "json"):
        back = {(r["grid_lat"], r["grid_lon"]): r for r in grid.export_grid(spark, d, fmt).collect()}
        assert back[(0, 0)]["crime_types"] == '["Theft","Theft","Theft"]'
        assert len(back) == 3


@pytest.mark.parametrize("limit", [0, 1_000_000])
def test_any_radius_equals_cross_join(spark, sf001, monkeypatch, limit):
    """From 0 to 20,000 km, with the cells broadcast or shuffled."""
    from georisk.operators import spatial
    from georisk.plans.common import grid_for
    monkeypatch.setattr(spatial, "BROADCAST_MAX_CELLS", limit)
    grid = grid_for(spark, sf001)
    center = grid.cells().orderBy("grid_lat", "grid_lon").first()
    radii = [0.0, 2.0, 2.1, 8.0, 50.0, 700.0, 2048.0, 2049.0, 20_000.0, -1.0, None, float("nan")]
    probes = spark.createDataFrame([(i, center["center_lat"], center["center_lon"], r) for i, r in enumerate(radii)],
                                   "lookup_id long, latitude double, longitude double, radius_km double")
    got = {r["lookup_id"]: r["cells_found"] for r in spatial.nearby_summary(probes, grid).collect()}
    cells = [(r["center_lat"], r["center_lon"]) for r in grid.cells().collect()]
    for i, r in enumerate(radii):
        near = [1 for a, b in cells if r is not None and r >= 0 and
                ((a - center["center_lat"]) ** 2 + (b - center["center_lon"]) ** 2) ** 0.5 <= r / 111.0]
        assert got[i] == len(near), r
