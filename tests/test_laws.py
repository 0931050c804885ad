"""Laws of the approximate, answer-table and retraining jobs."""

import datetime
import math
import os

import pytest

from georisk.plans import grid, journeys, model
from tests.tables import seven_incidents, write

UTC = datetime.timezone.utc


def test_approximate_quantiles_are_close_ranks(spark, sf001):
    cells = grid.risk_grid_build(spark, sf001).select("risk_zone", "crime_count").toPandas()
    for r in grid.cell_count_quantiles_approx(spark, sf001).collect():
        counts = sorted(cells[cells.risk_zone == r["risk_zone"]].crime_count)
        n = len(counts)
        assert r["cells"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, c in enumerate(counts) if c == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_journey_answers_for_null_empty_and_unordered_lists(spark, tmp_tables):
    d = seven_incidents(spark, tmp_tables)
    ts = datetime.datetime(2024, 1, 1, 12, 0, tzinfo=UTC)
    # made-up journeys for the test: one unordered with bad points, one empty, one without a list
    pts = [(10.916, 76.816, "2024-01-01T10:00:00"), (10.899, 76.799, None), (None, 76.8, "x"),
           (10.904, 76.804, "2024-01-01T09:00:00")]
    write(spark, d, "journeys", [(1, "u1", ts, pts), (2, None, ts, []), (3, "u3", ts, None)])
    got = {r["journey_id"]: r for r in journeys.journey_tracking(spark, d).collect()}
    j1 = got[1]
    assert (j1["status"], j1["total_points"], j1["high_risk_points"], j1["medium_risk_points"], j1["safe_points"],
            j1["unknown_points"]) == ("ok", 4, 1, 1, 0, 2)
    assert [a["point_index"] for a in j1["alerts"]] == [0]
    assert j1["alerts"][0]["message"] == "High risk area detected at point 1"
    assert (got[2]["user_id"], got[2]["total_points"], got[2]["alerts"]) == ("anonymous", 0, [])
    assert (got[3]["status"], got[3]["total_points"], got[3]["alerts"]) == ("rejected", None, None)
    points = {r["point_index"]: r for r in journeys.journey_points(spark, d).where("journey_id = 1").collect()}
    assert points[1]["timestamp"] == "2024-01-01T12:00:00" and points[2]["risk_zone"] == "unknown"


def test_evaluation_record_round_trip(spark, sf001):
    rec = model.export_evaluation(spark, sf001).collect()
    assert len(rec) == 1
    r = rec[0]
    assert [x["class_name"] for x in r["report"]] == ["safe", "risky", "accuracy", "macro avg", "weighted avg"]
    (tn, fp), (fn, tp) = r["confusion_matrix"]
    assert r["accuracy"] == pytest.approx((tn + tp) / (tn + fp + fn + tp))
    assert len(r["cv_scores"]) == 5 and r["cv_mean"] == pytest.approx(sum(r["cv_scores"]) / 5)
    cm = {(x["actual"], x["predicted"]): x["rows"] for x in model.confusion_matrix(spark, sf001).collect()}
    assert cm == {(0, 0): tn, (0, 1): fp, (1, 0): fn, (1, 1): tp}


def test_incident_table_rerun_keeps_the_same_rows(spark, tmp_path, sf001):
    from georisk.plans.ingest import write_incident_table
    from georisk.sources.tables import table_path
    table = str(tmp_path / "incidents")
    source = table_path(sf001, "crime_records")
    first = write_incident_table(spark, source, table).count()
    again = write_incident_table(spark, source, table)
    raw = spark.read.parquet(source)
    assert again.count() == first == raw.count()
    assert again.exceptAll(raw).count() == 0


def test_incident_csv_with_unreadable_fields_reads_as_null(spark, tmp_path):
    from georisk.sources.tables import read_incidents
    path = tmp_path / "export.csv"
    # made-up export rows for the test; the second has words where numbers belong
    path.write_text("crime_id,crime_type,location,latitude,longitude,date_str,time_str,severity,police_station\n"
                    "CR1,Theft,Main Road,21.1,79.1,2024-01-08,10:00,3,A PS\n"
                    "CR2,Theft,Main Road,north,79.1,2024-01-08,10:00,high,A PS\n")
    rows = {r["crime_id"]: r for r in read_incidents(spark, str(path), "csv").collect()}
    assert rows["CR1"]["latitude"] == 21.1 and rows["CR1"]["severity"] == 3
    assert rows["CR2"]["latitude"] is None and rows["CR2"]["severity"] is None
    assert rows["CR2"]["police_station"] == "A PS"


def test_json_feedback_files_stream_with_the_fixed_schema(spark, tmp_path):
    import json as _json
    from georisk.sources.tables import stream_files
    folder = tmp_path / "exports"
    folder.mkdir()
    # made-up exported feedback documents for the test; the second has a word where a number belongs
    docs = [{"id": "d1", "feedback": "Bad", "suggestion": "dark lane", "lat": 21.2, "lon": 79.1, "time": "22:00",
             "crime_type": "Theft", "timestamp": "2024-01-02T10:00:00", "processed": False, "processed_at": None},
            {"id": "d2", "feedback": "Good", "lat": "north", "lon": 79.1, "timestamp": "2024-01-03T10:00:00"}]
    (folder / "part-1.json").write_text("\n".join(_json.dumps(d) for d in docs) + "\n")
    stream = stream_files(spark, str(folder), "safety_feedback", "json")
    q = (stream.writeStream.format("memory").queryName("feedback_files_test")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    rows = {r["id"]: r for r in spark.sql("SELECT * FROM feedback_files_test").collect()}
    assert rows["d1"]["lat"] == 21.2 and rows["d1"]["processed"] is False
    assert rows["d2"]["lat"] is None and rows["d2"]["suggestion"] is None and rows["d2"]["lon"] == 79.1
