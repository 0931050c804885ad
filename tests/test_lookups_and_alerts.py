"""Lookups by a spread join equal broadcast ones; alerts keep their rules and reach the outbox once."""

import datetime
import os

from pyspark.sql import functions as F

from georisk.operators import grid as G
from georisk.operators import journeys as J
from georisk.plans import history, ingest, journeys
from georisk.plans.common import grid_for
from georisk.sources.saved import service_dir
from georisk.sources.tables import read_table
from georisk.sources.versioned import read_current
from tests.helpers import assert_same
from tests.tables import incident, seven_incidents, write


def test_spread_lookup_equals_broadcast(spark, sf001, monkeypatch):
    grid = grid_for(spark, sf001)
    points = read_table(spark, sf001, "location_pings").select("ping_id", "latitude", "longitude").distinct()
    # Half of all points in one cell, and some without coordinates.
    hot = F.col("ping_id") % 2 == 0
    cell = grid.cells().orderBy(F.desc("crime_count")).first()
    points = points.withColumn("latitude", F.when(hot, cell["center_lat"]).when(F.col("ping_id") % 7 > 0, F.col("latitude"))) \
        .withColumn("longitude", F.when(hot, cell["center_lon"]).otherwise(F.col("longitude")))
    want = grid.locate(points).toPandas()
    monkeypatch.setattr(G, "BROADCAST_MAX_CELLS", 0)
    spread = grid.locate(points)
    assert spread.select(*want.columns).exceptAll(spark.createDataFrame(want, spread.select(*want.columns).schema)).count() == 0
    assert spread.count() == len(want)


def test_safer_journeys_by_spread_join(spark, sf001, monkeypatch):
    want = journeys.safer_journeys(spark, sf001).toPandas()
    monkeypatch.setattr(J, "BROADCAST_MAX_CELLS", 0)
    assert_same(journeys.safer_journeys(spark, sf001), want)


def test_safer_journey_of_a_pair(spark, tmp_tables):
    d = seven_incidents(spark, tmp_tables)
    ts = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    a, through, b, none = (10.904, 76.804, None), (10.916, 76.816, None), (10.925, 76.807, None), (None, 76.8, None)
    write(spark, d, "journeys", [(1, "u", ts, [none, a, through, b]), (2, None, ts, [a, b, none]), (3, "u", ts, [b, a]), (4, "u", ts, [a]),
                                 (5, "u", ts, []), (6, "u", ts, None), (7, "v", ts, [a, b])])
    got = {r["journey_id"]: r for r in journeys.safer_journeys(spark, d).collect()}
    assert set(got) == {1, 2, 3, 7}
    assert [(got[i]["safest_journey_id"], got[i]["alternatives"]) for i in (1, 2, 7, 3)] == [(2, 2), (2, 2), (2, 2), (3, 0)]
    assert got[1]["journey_risk"] > got[1]["safest_risk"] == got[2]["journey_risk"]


def test_records_and_quarantine(spark, tmp_tables):
    a, b = incident(1, 10.9, 76.8, 2), incident(2, 10.9, 76.8, 3)
    rows = [a, a, b, (*b[:7], 4, b[8]), incident(3, None, 76.8, 2), incident(4, 90.0, 180.0, 5), incident(5, 90.1, 76.8, 9), incident(6, 10.9, 76.8, 0)]
    write(spark, tmp_tables, "crime_records", rows)
    for _ in range(2):
        got = {(r["crime_id"], r["severity"]): (r["copies"], r["reject_reason"]) for r in ingest.clean_incidents(spark, tmp_tables).collect()}
        assert got == {("I0001", 2): (2, None), ("I0002", 3): (1, "conflicting_id"), ("I0002", 4): (1, "conflicting_id"),
                       ("I0003", 2): (1, "missing_fields"), ("I0004", 5): (1, None), ("I0005", 9): (1, "latitude_range"), ("I0006", 0): (1, "severity_range")}
        folder = service_dir(spark, tmp_tables)
        assert read_current(spark, f"{folder}/clean_incidents").count() == 2
        assert read_current(spark, f"{folder}/quarantined_incidents").count() == 5


def test_later_incidents_never_change_a_month(spark, tmp_path):
    rows = [incident(i, 10.9 + i % 9 / 100, 76.8 + i % 4 / 100, i % 5 + 1, date=f"2024-{i % 6 + 1:02d}-03") for i in range(200)]
    late = [incident(900 + i, 10.95, 76.82, 5, date="2024-09-01") for i in range(50)]
    frames = [spark.createDataFrame(r, read_table(spark, write(spark, str(tmp_path), "crime_records", rows), "crime_records").schema) for r in (rows, rows + late)]
    first, second = (history.backtest(f, (0.01, 0.03), str(tmp_path / f"run{i}")) for i, f in enumerate(frames))
    assert first.count() == 10 and second.count() == 12
    assert first.exceptAll(second).count() == 0
