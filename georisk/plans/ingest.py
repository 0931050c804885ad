"""Ingest the incident export into the typed incident table later jobs read, and part clean records from faulty ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georisk.functions.geo import usable
from georisk.session import new_run_dir
from georisk.sources.saved import service_dir
from georisk.sources.versioned import publish, read_current
from georisk.sources.tables import INCIDENT_SCHEMA, read_incidents, read_table, table_path


def write_incident_table(spark: SparkSession, source: str, table_dir: str, fmt: str = "parquet") -> DataFrame:
    """Read an export with the incident schema and publish it as the incident table.

    Each run publishes a new version that replaces the previous one for
    readers, so a rerun leaves the table with the same rows, not twice as many.
    """
    publish(read_incidents(spark, source, fmt), table_dir)
    return read_current(spark, table_dir, INCIDENT_SCHEMA)


def load_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_incident_table(spark, table_path(data_dir, "crime_records"), new_run_dir(spark, "incidents"))


def with_reject_reason(inc: DataFrame, run_dir: str) -> DataFrame:
    """Each distinct record once, with its number of copies and why it is unusable (null for a clean one)."""
    inc.groupBy(*INCIDENT_SCHEMA.names).agg(F.count(F.lit(1)).alias("copies")).write.parquet(f"{run_dir}/distinct")
    records = inc.sparkSession.read.parquet(f"{run_dir}/distinct")
    contradicted = records.groupBy("crime_id").count().where("count > 1").select("crime_id", F.lit(True).alias("_many"))
    missing = ~(usable("latitude") & usable("longitude")) | F.col("severity").isNull()
    reason = (F.when(F.col("_many"), "conflicting_id").when(missing, "missing_fields")
              .when(~F.col("latitude").between(-90, 90), "latitude_range").when(~F.col("longitude").between(-180, 180), "longitude_range")
              .when(~F.col("severity").between(1, 5), "severity_range"))
    return records.join(contradicted, "crime_id", "left").withColumn("reject_reason", reason).select(*records.columns, "reject_reason")


def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the clean records and the quarantine as tables of the data folder; returns the rows of both."""
    run_dir, shared = new_run_dir(spark, "clean-incidents"), service_dir(spark, data_dir)
    with_reject_reason(read_table(spark, data_dir, "crime_records"), run_dir).write.parquet(f"{run_dir}/judged")
    judged = spark.read.parquet(f"{run_dir}/judged")
    publish(judged.where(F.col("reject_reason").isNull()), f"{shared}/clean_incidents")
    publish(judged.where(F.col("reject_reason").isNotNull()), f"{shared}/quarantined_incidents")
    return read_current(spark, f"{shared}/clean_incidents").unionByName(read_current(spark, f"{shared}/quarantined_incidents"))


# Reference SQL (DuckDB dialect, tables as views under their names) stating the same results.

LOAD_INCIDENTS_SQL = """
SELECT crime_id, crime_type, location, latitude, longitude, date_str, time_str, severity, police_station
FROM crime_records"""

CLEAN_INCIDENTS_SQL = """
WITH d AS (SELECT crime_id, crime_type, location, latitude, longitude, date_str, time_str, severity, police_station, count(*) AS copies
           FROM crime_records GROUP BY ALL)
SELECT *, CASE WHEN count(*) OVER (PARTITION BY crime_id) > 1 THEN 'conflicting_id'
               WHEN latitude IS NULL OR isnan(latitude) OR longitude IS NULL OR isnan(longitude) OR severity IS NULL THEN 'missing_fields'
               WHEN latitude < -90 OR latitude > 90 THEN 'latitude_range'
               WHEN longitude < -180 OR longitude > 180 THEN 'longitude_range'
               WHEN severity < 1 OR severity > 5 THEN 'severity_range' END AS reject_reason
FROM d"""
