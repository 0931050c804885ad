"""Feedback jobs: ingest with ledger seeding, pending documents, hints, incidents and retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georisk.functions.geo import usable
from georisk.operators import feedback as FB
from georisk.operators.features import model_rows, with_raw_features
from georisk.operators.model import RiskModel
from georisk.plans.common import grid_for, incidents
from georisk.session import new_run_dir
from georisk.sources.saved import service_dir
from georisk.sources.tables import read_table


def _feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "safety_feedback")


def _ingested_store(spark: SparkSession, data_dir: str, name: str) -> FB.FeedbackStore:
    store = FB.FeedbackStore(spark, new_run_dir(spark, name))
    store.ingest(_feedback(spark, data_dir))
    return store


def ingest_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback table written; returns the ledger rows seeded from the processed flag."""
    store = FB.FeedbackStore(spark, new_run_dir(spark, "feedback"))
    store.ingest(_feedback(spark, data_dir))
    return store.ledger().select("feedback_id", "processed_at", "outcome")


def pending_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _ingested_store(spark, data_dir, "feedback")
    return store.pending().select("id", "suggestion", "lat", "lon", "time", "crime_type", "timestamp")


def feedback_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    return FB.hints(_feedback(spark, data_dir))


def feedback_to_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _ingested_store(spark, data_dir, "feedback")
    return FB.to_incidents(store.pending())


def augment_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _ingested_store(spark, data_dir, "feedback")
    return FB.augment(incidents(spark, data_dir), FB.to_incidents(store.pending()))


def retrain(spark: SparkSession, store: FB.FeedbackStore, history: DataFrame, pending: DataFrame,
            model_root: str, note: str = "feedback retrain") -> tuple[int, DataFrame]:
    """Turn pending feedback into incidents, refit on history plus all feedback incidents so far,
    save the model as a new version, and only then mark the pending documents.

    ``pending`` must be materialized: marking changes what the ledger excludes.
    Returns the saved version and the ledger rows written.
    """
    store.add_incidents(FB.to_incidents(pending))
    extra = store.accumulated_incidents()
    everything = FB.augment(history, extra) if extra is not None else history
    model = RiskModel.fit(with_raw_features(model_rows(everything)))
    version, _ = model.save(spark, model_root, note=note)
    return version, store.mark(pending, version)


def mark_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain over the pending feedback, if there is any, and return the ledger's rows of all handled ones.

    The ledger lasts from run to run, so a second run finds nothing pending and adds no row.
    """
    store = FB.FeedbackStore(spark, f"{service_dir(spark, data_dir)}/feedback")
    store.ingest(_feedback(spark, data_dir))
    frozen = new_run_dir(spark, "pending")
    store.pending().write.parquet(frozen)
    pending = spark.read.parquet(frozen)
    if pending.limit(1).count():
        retrain(spark, store, incidents(spark, data_dir), pending, f"{store.root}/models")
    own = store.feedback().where(F.col("feedback") == "Bad").select(F.col("id").alias("feedback_id"))
    return store.ledger().where(F.col("outcome") != "seeded").join(own, "feedback_id", "left_semi") \
        .select("feedback_id", "outcome", F.to_timestamp("processed_at").alias("processed_at"))


def feedback_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells outside the high-risk zone that users report as unsafe, with how many reports say so and how many do not."""
    reports = _feedback(spark, data_dir).where(usable("lat") & usable("lon"))
    located = grid_for(spark, data_dir).locate(reports.select("feedback", "lat", "lon"), "lat", "lon")
    return located.where(F.col("risk_zone") != "high_risk").groupBy("grid_lat", "grid_lon", "risk_zone", "risk_score", "crime_count").agg(
        F.count_if(F.col("feedback") == "Bad").alias("bad_reports"), F.count_if(F.col("feedback") == "Good").alias("good_reports")) \
        .where("bad_reports > 0")


# Reference SQL (DuckDB dialect, tables as views under their names) stating the same results.

PENDING_FEEDBACK_SQL = """
SELECT id, suggestion, lat, lon, time, crime_type, timestamp FROM safety_feedback
WHERE feedback = 'Bad' AND NOT coalesce(processed, false)"""

INGEST_FEEDBACK_SQL = """
SELECT id AS feedback_id, processed_at, 'seeded' AS outcome FROM safety_feedback WHERE processed"""

# Whitespace as Python's str.split() sees it, for RE2.
_WS_RE2 = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
_HINT_TYPES_SQL = " ".join(
    f"WHEN contains(l, '{t}') THEN '{t}'" for t in
    ["sexual harassment", "kidnapping", "murder", "assault", "chain snatching", "robbery", "domestic violence",
     "theft", "burglary", "vandalism", "drug abuse", "illegal gambling"])

FEEDBACK_HINTS_SQL = f"""
WITH t AS (SELECT *, suggestion AS s, lower(suggestion) AS l,
                  list_filter(regexp_split_to_array(suggestion, '{_WS_RE2}'), lambda x: x <> '') AS tok
           FROM safety_feedback),
m AS (SELECT *, list_position(list_transform(tok, lambda x: contains(lower(x), 'ps') OR contains(lower(x), 'police')),
                              true) AS pos FROM t)
SELECT id,
  CASE WHEN s IS NULL OR s = '' THEN NULL WHEN contains(l, 'night') THEN 'night'
       WHEN contains(l, 'evening') THEN 'evening' WHEN contains(l, 'morning') THEN 'morning' END AS time_period,
  CASE WHEN s IS NULL OR s = '' THEN NULL
       WHEN (contains(l, 'ps') OR contains(l, 'police station')) AND pos > 1 THEN tok[pos - 1] END AS police_station,
  CASE WHEN s IS NULL OR s = '' THEN NULL {_HINT_TYPES_SQL} END AS crime_type
FROM m"""

FEEDBACK_TO_INCIDENTS_SQL = f"""
WITH h AS ({FEEDBACK_HINTS_SQL}),
p AS ({PENDING_FEEDBACK_SQL})
SELECT 'feedback_' || p.id AS crime_id,
       CASE WHEN p.crime_type IS NOT NULL AND p.crime_type <> '' THEN p.crime_type
            ELSE coalesce(h.crime_type, 'Unknown') END AS crime_type,
       'Feedback Location' AS location, p.lat AS latitude, p.lon AS longitude,
       substr(p.timestamp, 1, 10) AS date_str,
       CASE WHEN p.time IS NOT NULL AND p.time <> '' THEN p.time ELSE '12:00' END AS time_str,
       CAST(4 AS INTEGER) AS severity, coalesce(h.police_station, 'Unknown PS') AS police_station
FROM p JOIN h ON p.id = h.id
WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL"""

AUGMENT_INCIDENTS_SQL = f"""
SELECT crime_id, crime_type, location, latitude, longitude, date_str, time_str, severity, police_station
FROM crime_records
UNION ALL
SELECT * FROM ({FEEDBACK_TO_INCIDENTS_SQL})"""


def _feedback_blind_spots_sql() -> str:
    from georisk.plans.spatial import _located_sql
    reports = """
SELECT id AS lookup_id, feedback, lat AS latitude, lon AS longitude FROM safety_feedback
WHERE lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon)"""
    return f"""
SELECT grid_lat, grid_lon, risk_zone, risk_score, crime_count, count(*) FILTER (WHERE feedback = 'Bad') AS bad_reports,
       count(*) FILTER (WHERE feedback = 'Good') AS good_reports
FROM ({_located_sql(reports)}) WHERE risk_zone <> 'high_risk' GROUP BY ALL HAVING bad_reports > 0"""


FEEDBACK_BLIND_SPOTS_SQL = _feedback_blind_spots_sql()
