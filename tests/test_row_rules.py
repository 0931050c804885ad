"""Per-row rules: time and date parts, labels, request validation, fusion, hints and notifications."""

import datetime
import json

import pytest

from georisk.functions.feedback import crime_type_hint, station_hint, time_period_hint
from georisk.functions.incident import date_feature_columns, risk_label, time_feature_columns

UTC = datetime.timezone.utc


def _one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_time_parts(spark):
    df = _one_col(spark, ["06:30", "4:5", "24:00", "04:00:00", "", None, " 04:00", "12.30", "noon", "23:59"])
    cols = time_feature_columns("s")
    rows = df.select(*[c.alias(n) for n, c in cols.items()]).collect()
    assert tuple(rows[0]) == (6, 30, 1, 0, 1, 0)
    assert tuple(rows[1]) == (4, 5, 1, 0, 0, 0)
    for r in rows[2:8]:
        assert tuple(r) == (12, 0, 0, 0, 0, 0)
    assert tuple(rows[9]) == (23, 59, 1, 0, 0, 0)


def test_date_parts(spark):
    df = _one_col(spark, ["2024-01-08", "2024-1-6", "2024-02-30", "08/01/2024", None, "", "soon", "2024-01-08 "])
    cols = date_feature_columns("s")
    rows = [tuple(r) for r in df.select(*[c.alias(n) for n, c in cols.items()]).collect()]
    assert rows[0] == (0, 1, 8, 0)
    assert rows[1] == (5, 1, 6, 1)
    for r in rows[2:]:
        assert r == (0, 1, 1, 0)


def test_risk_label(spark):
    df = spark.createDataFrame([("Theft", 3), ("Theft", 4), ("Robbery", 1), ("robbery", 1), ("Theft", None),
                                (None, 9), (None, None), (" Robbery", 2)], "crime_type string, severity int")
    assert [r[0] for r in df.select(risk_label()).collect()] == [0, 1, 1, 0, 0, 1, 0, 0]


# Request bodies in these tests are made up, including the deliberately broken ones.
def _requests(spark, payloads, endpoint="predict"):
    ts = datetime.datetime(2024, 1, 8, 23, 30, tzinfo=UTC)
    rows = [(i, ts, endpoint, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "request_id long, received_at timestamp, endpoint string, payload string")


def _obj(**kw):
    base = {"latitude": 21.2, "longitude": 79.1, "time": "04:00", "severity": 4, "crime_type": "Theft"}
    base.update(kw)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


FUSION_CASES = [
    ("high_risk", "risky", 4, "critical", "red", True, "critical_night", 7),
    ("unknown", "risky", 14, "high", "orange", True, "high_day", 7),
    ("medium_risk", "safe", 18, "medium", "yellow", False, "medium", 5),
    ("medium_risk", "safe", 17, "low", "green", False, "low", 2),
    ("low_risk", "safe", 6, "safe", "green", False, "safe_night", 4),
    ("low_risk", "safe", 7, "safe", "green", False, "safe_day", 2),
    ("high_risk", "safe", 23, "high", "orange", True, "high_night", 7),
]


def test_feedback_hints(spark):
    texts = [  # made-up feedback text for the test
        "Felt unsafe at night near Madukkarai PS after a sexual harassment incident",
        "Broken lamps every morning", "PS ignored theft and assault", "", None, "midnight robbery",
        "Evening theft near Hilltop police station"]
    df = _one_col(spark, texts)
    rows = [tuple(r) for r in df.select(time_period_hint("s"), station_hint("s"), crime_type_hint("s")).collect()]
    assert rows[0] == ("night", "Madukkarai", "sexual harassment")
    assert rows[1] == ("morning", "Broken", None)
    assert rows[2] == (None, None, "assault")
    assert rows[3] == (None, None, None) and rows[4] == (None, None, None)
    assert rows[5] == ("night", None, "robbery")
    assert rows[6] == ("evening", "Hilltop", "theft")


def test_profile_matches_separate_reports(spark, sf001):
    from georisk.plans import profile
    prof = {(r["metric"], r["value"]): r["incidents"] for r in profile.incident_profile(spark, sf001).collect()}
    types = {r["crime_type"]: r["incidents"] for r in profile.top_crime_types(spark, sf001).collect()}
    hours = {r["hour"]: r["incidents"] for r in profile.hourly_distribution(spark, sf001).collect()}
    sev = {r["severity"]: r["incidents"] for r in profile.severity_distribution(spark, sf001).collect()}
    labels = profile.label_distribution(spark, sf001).first()
    assert {v: n for (m, v), n in prof.items() if m == "crime_type"} == types
    assert {(None if v is None else int(v)): n for (m, v), n in prof.items() if m == "hour"} == hours
    assert {int(v): n for (m, v), n in prof.items() if m == "severity"} == sev
    assert prof[("label", "risky")] == labels["risky_count"] and prof[("total", "all")] == labels["total_rows"]
    assert len([1 for (m, _) in prof if m == "police_station"]) == 10
