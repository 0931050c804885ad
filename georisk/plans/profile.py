"""Incident profile jobs: labels, time and date parts, distributions, top values, patterns.

All are single-pass projections or partial+final aggregates over the raw
incident table; the top-k reports sort only the (small) per-value counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from georisk.functions.incident import (date_feature_columns, parsed_date, parsed_hour, risk_label,
                                        time_feature_columns)
from georisk.operators import grid as G
from georisk.plans.common import grid_for, incidents
from georisk.session import new_run_dir


def risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents(spark, data_dir).select("crime_id", "crime_type", "severity",
                                             risk_label().alias("risk_label"))


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = time_feature_columns("time_str")
    return incidents(spark, data_dir).select("crime_id", "time_str",
                                             *[c.alias(n) for n, c in cols.items()])


def date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = date_feature_columns("date_str")
    return incidents(spark, data_dir).select("crime_id", "date_str",
                                             *[c.alias(n) for n, c in cols.items()])


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return (incidents(spark, data_dir).where(F.col("severity").isNotNull())
            .groupBy("severity").agg(F.count(F.lit(1)).alias("incidents"))
            .orderBy("severity"))


def hourly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per readable hour; unreadable or null times form the null bucket, sorted last."""
    return (incidents(spark, data_dir).select(parsed_hour("time_str").alias("hour"))
            .groupBy("hour").agg(F.count(F.lit(1)).alias("incidents"))
            .orderBy(F.col("hour").asc_nulls_last()))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = incidents(spark, data_dir).select(risk_label().alias("risk_label"))
    counts = lab.agg(F.count(F.lit(1)).alias("total_rows"),
                     F.count_if(F.col("risk_label") == 0).cast("long").alias("safe_count"),
                     F.count_if(F.col("risk_label") == 1).cast("long").alias("risky_count"))
    return counts.select("total_rows", "safe_count", "risky_count",
                         F.try_divide(F.col("safe_count") * 100.0, F.col("total_rows")).alias("safe_pct"),
                         F.try_divide(F.col("risky_count") * 100.0, F.col("total_rows")).alias("risky_pct"))


def _top_values(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    """The k most frequent non-null values; ties by value ascending (code-point order).

    Counting is a partial+final aggregate; only the per-value counts are sorted.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("incidents"))
    top = counts.orderBy(F.desc("incidents"), F.asc(column)).limit(k)
    w = Window.orderBy(F.desc("incidents"), F.asc(column))
    return top.select(F.row_number().over(w).alias("rank"), column, "incidents")


def top_crime_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return _top_values(incidents(spark, data_dir), "crime_type")


def top_police_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _top_values(incidents(spark, data_dir), "police_station")


PROFILE_SETS = ["crime_type", "police_station", "severity", "hour", "label"]


def profile_counts(inc: DataFrame, top: int = 10) -> DataFrame:
    """The profile in long form from one scan: grouping sets over the five keys plus the total.

    ``grouping_id`` tells the sets apart; only the small per-value counts are
    ranked, to keep the ten most frequent types and stations.
    """
    keyed = inc.select(
        "crime_type", "police_station", "severity", parsed_hour("time_str").alias("hour"),
        F.when(risk_label() == 1, "risky").otherwise("safe").alias("label"))
    sets = [[c] for c in PROFILE_SETS] + [[]]
    counts = keyed.groupingSets(sets, *PROFILE_SETS).agg(
        F.count(F.lit(1)).alias("incidents"), F.grouping_id().alias("_gid"))
    width = len(PROFILE_SETS)
    metric = F.lit("total")
    value = F.lit("all")
    for i, c in enumerate(PROFILE_SETS):
        gid = (1 << width) - 1 - (1 << (width - 1 - i))
        metric = F.when(F.col("_gid") == gid, F.lit(c)).otherwise(metric)
        value = F.when(F.col("_gid") == gid, F.col(c).cast("string")).otherwise(value)
    long = counts.select(metric.alias("metric"), value.alias("value"), "incidents")
    long = long.where(~(F.col("metric").isin("crime_type", "police_station", "severity") & F.col("value").isNull()))
    rank = F.row_number().over(Window.partitionBy("metric").orderBy(F.desc("incidents"), F.asc("value")))
    ranked = long.withColumn("_rank", rank)
    return (ranked.where(~F.col("metric").isin("crime_type", "police_station") | (F.col("_rank") <= top))
            .drop("_rank"))


def incident_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pre-training profile in long form (metric, value, incidents), written as a table."""
    out = new_run_dir(spark, "incident-profile")
    profile_counts(incidents(spark, data_dir)).coalesce(1).write.parquet(out)
    return spark.read.parquet(out)


def daily_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    inc = incidents(spark, data_dir)
    return (inc.select(F.weekday(parsed_date("date_str")).alias("day_of_week"), risk_label().alias("risk_label"))
            .groupBy("day_of_week")
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.count_if(F.col("risk_label") == 1).cast("long").alias("risky_incidents")))


def monthly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    inc = incidents(spark, data_dir)
    return (inc.select(F.trunc(parsed_date("date_str"), "month").alias("month_start"),
                       risk_label().alias("risk_label"), "severity")
            .groupBy("month_start")
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.count_if(F.col("risk_label") == 1).cast("long").alias("risky_incidents"),
                 F.avg("severity").alias("avg_severity")))


def _zoned_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable incidents with the three-tier zone of their cell (broadcast join to the cells)."""
    grid = grid_for(spark, data_dir, G.THREE_TIER)
    inc = G.usable_incidents(incidents(spark, data_dir))
    return grid.locate(inc)


def station_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: incidents, risky ones, distinct cells and incidents in high-risk cells.

    One grouping by station over all rows; the cell and zone come from a
    broadcast join and are null for rows without usable coordinates.
    """
    grid = grid_for(spark, data_dir, G.THREE_TIER)
    inc = incidents(spark, data_dir).withColumn("risk_label", risk_label())
    located = grid.locate(inc)
    ok = G.usable("latitude") & G.usable("longitude")
    cell_key = F.when(ok, F.struct("grid_lat", "grid_lon"))
    return (located.groupBy("police_station")
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.count_if(F.col("risk_label") == 1).cast("long").alias("risky_incidents"),
                 F.count_distinct(cell_key).alias("cells"),
                 F.count_if(ok & (F.col("risk_zone") == "high_risk")).cast("long").alias("high_risk_incidents"))
            .select("police_station", "incidents", "risky_incidents",
                    (F.col("risky_incidents") / F.col("incidents")).alias("risky_share"),
                    "cells", "high_risk_incidents"))


def station_hotspots(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Per police station, its highest-scoring cells (up to ``top``), for patrol planning.

    Incidents with usable coordinates are counted per (station, cell) first,
    so the ranking window holds one station's cells, never its incidents.
    Ties in score are broken by more incidents, then by cell key.
    """
    grid = grid_for(spark, data_dir, G.THREE_TIER)
    located = grid.locate(G.usable_incidents(incidents(spark, data_dir)))
    per_cell = (located.where(F.col("police_station").isNotNull())
                .groupBy("police_station", "grid_lat", "grid_lon", "risk_zone", "risk_score")
                .agg(F.count(F.lit(1)).alias("station_incidents")))
    w = Window.partitionBy("police_station").orderBy(F.desc("risk_score"), F.desc("station_incidents"),
                                                     "grid_lat", "grid_lon")
    return (per_cell.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("police_station", "rank", "grid_lat", "grid_lon", "risk_zone", "risk_score",
                    "station_incidents"))


def hourly_zone_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_zoned_incidents(spark, data_dir)
            .groupBy(parsed_hour("time_str").alias("hour"), "risk_zone")
            .agg(F.count(F.lit(1)).alias("incidents"), F.avg("severity").alias("avg_severity")))


def crime_type_mix_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each type within each zone; zone totals come from a window over the small counts."""
    counts = (_zoned_incidents(spark, data_dir).groupBy("risk_zone", "crime_type")
              .agg(F.count(F.lit(1)).alias("incidents")))
    zone_total = F.sum("incidents").over(Window.partitionBy("risk_zone"))
    return counts.select("risk_zone", "crime_type", "incidents", (F.col("incidents") / zone_total).alias("share"))


# Reference SQL (DuckDB dialect, tables as views under their names) stating the same results.

_TIME_OK_SQL = "regexp_full_match(coalesce(time_str, ''), '(2[0-3]|[01]?[0-9]):([0-5]?[0-9])')"
_HOUR_SQL = f"CASE WHEN {_TIME_OK_SQL} THEN TRY_CAST(split_part(time_str, ':', 1) AS INTEGER) END"
_DATE_SQL = ("CASE WHEN regexp_full_match(coalesce(date_str, ''), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
             "THEN CAST(try_strptime(date_str, '%Y-%m-%d') AS DATE) END")
_LABEL_SQL = ("CASE WHEN coalesce(severity >= 4, false) OR coalesce(crime_type IN ('Assault', 'Chain Snatching', "
              "'Domestic Violence', 'Kidnapping', 'Murder', 'Robbery', 'Sexual Harassment'), false) THEN 1 ELSE 0 END")

SEVERITY_DISTRIBUTION_SQL = """
SELECT severity, count(*) AS incidents FROM crime_records WHERE severity IS NOT NULL
GROUP BY severity ORDER BY severity"""

HOURLY_DISTRIBUTION_SQL = f"""
SELECT {_HOUR_SQL} AS hour, count(*) AS incidents FROM crime_records GROUP BY 1 ORDER BY 1 NULLS LAST"""

LABEL_DISTRIBUTION_SQL = f"""
WITH l AS (SELECT {_LABEL_SQL} AS risk_label FROM crime_records)
SELECT count(*) AS total_rows, count(*) FILTER (WHERE risk_label = 0) AS safe_count,
       count(*) FILTER (WHERE risk_label = 1) AS risky_count,
       100.0 * count(*) FILTER (WHERE risk_label = 0) / count(*) AS safe_pct,
       100.0 * count(*) FILTER (WHERE risk_label = 1) / count(*) AS risky_pct
FROM l"""

RISK_LABELS_SQL = f"SELECT crime_id, crime_type, severity, {_LABEL_SQL} AS risk_label FROM crime_records"

TIME_FEATURES_SQL = f"""
WITH h AS (SELECT crime_id, time_str, {_HOUR_SQL} AS h,
                  CASE WHEN {_TIME_OK_SQL} THEN TRY_CAST(split_part(time_str, ':', 2) AS INTEGER) END AS m
           FROM crime_records)
SELECT crime_id, time_str, coalesce(h, 12) AS hour, coalesce(m, 0) AS minute,
       CASE WHEN h >= 22 OR h <= 6 THEN 1 ELSE 0 END AS is_night,
       CASE WHEN h BETWEEN 18 AND 21 THEN 1 ELSE 0 END AS is_evening,
       CASE WHEN h BETWEEN 6 AND 11 THEN 1 ELSE 0 END AS is_morning,
       CASE WHEN h BETWEEN 12 AND 17 THEN 1 ELSE 0 END AS is_afternoon
FROM h"""

DATE_FEATURES_SQL = f"""
WITH d AS (SELECT crime_id, date_str, {_DATE_SQL} AS d FROM crime_records)
SELECT crime_id, date_str, coalesce(isodow(d) - 1, 0) AS day_of_week, coalesce(month(d), 1) AS month,
       coalesce(day(d), 1) AS day, CASE WHEN isodow(d) - 1 >= 5 THEN 1 ELSE 0 END AS is_weekend
FROM d"""

TOP_CRIME_TYPES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, crime_type) AS INTEGER) AS rank, crime_type,
       count(*) AS incidents
FROM crime_records WHERE crime_type IS NOT NULL GROUP BY crime_type
ORDER BY incidents DESC, crime_type LIMIT 10"""

TOP_POLICE_STATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, police_station) AS INTEGER) AS rank, police_station,
       count(*) AS incidents
FROM crime_records WHERE police_station IS NOT NULL GROUP BY police_station
ORDER BY incidents DESC, police_station LIMIT 10"""

DAILY_PATTERN_SQL = f"""
SELECT isodow({_DATE_SQL}) - 1 AS day_of_week, count(*) AS incidents,
       count(*) FILTER (WHERE {_LABEL_SQL} = 1) AS risky_incidents
FROM crime_records GROUP BY 1"""

MONTHLY_PATTERN_SQL = f"""
SELECT CAST(date_trunc('month', {_DATE_SQL}) AS DATE) AS month_start, count(*) AS incidents,
       count(*) FILTER (WHERE {_LABEL_SQL} = 1) AS risky_incidents, avg(severity) AS avg_severity
FROM crime_records GROUP BY 1"""


def _zoned_incidents_sql() -> str:
    from georisk.plans.spatial import _located_sql
    points = """
SELECT crime_id AS lookup_id, crime_type, severity, time_str, police_station, latitude, longitude
FROM crime_records
WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)"""
    return _located_sql(points)


HOURLY_ZONE_PATTERN_SQL = f"""
WITH z AS ({_zoned_incidents_sql()})
SELECT {_HOUR_SQL} AS hour, risk_zone, count(*) AS incidents, avg(severity) AS avg_severity FROM z GROUP BY 1, 2"""

CRIME_TYPE_MIX_PER_ZONE_SQL = f"""
WITH z AS ({_zoned_incidents_sql()}), c AS (SELECT risk_zone, crime_type, count(*) AS incidents FROM z GROUP BY 1, 2)
SELECT risk_zone, crime_type, incidents, incidents / sum(incidents) OVER (PARTITION BY risk_zone) AS share FROM c"""


def _station_risk_summary_sql() -> str:
    from georisk.plans.spatial import _located_sql
    points = f"""
SELECT crime_id AS lookup_id, police_station, {_LABEL_SQL} AS risk_label, latitude, longitude,
       latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude) AS ok
FROM crime_records"""
    return f"""
WITH z AS ({_located_sql(points)})
SELECT police_station, count(*) AS incidents, count(*) FILTER (WHERE risk_label = 1) AS risky_incidents,
       count(*) FILTER (WHERE risk_label = 1) / count(*) AS risky_share,
       count(DISTINCT CASE WHEN ok THEN (grid_lat, grid_lon) END) AS cells,
       count(*) FILTER (WHERE ok AND risk_zone = 'high_risk') AS high_risk_incidents
FROM z GROUP BY police_station"""


STATION_RISK_SUMMARY_SQL = _station_risk_summary_sql()

INCIDENT_PROFILE_SQL = f"""
SELECT 'total' AS metric, 'all' AS value, count(*) AS incidents FROM crime_records
UNION ALL SELECT 'crime_type', crime_type, incidents FROM ({TOP_CRIME_TYPES_SQL})
UNION ALL SELECT 'severity', CAST(severity AS VARCHAR), incidents FROM ({SEVERITY_DISTRIBUTION_SQL})
UNION ALL SELECT 'hour', CAST(hour AS VARCHAR), incidents FROM ({HOURLY_DISTRIBUTION_SQL})
UNION ALL SELECT 'police_station', police_station, incidents FROM ({TOP_POLICE_STATIONS_SQL})
UNION ALL SELECT 'label', CASE WHEN {_LABEL_SQL} = 1 THEN 'risky' ELSE 'safe' END, count(*)
          FROM crime_records GROUP BY 2"""


STATION_HOTSPOTS_SQL = f"""
WITH z AS ({_zoned_incidents_sql()}),
c AS (SELECT police_station, grid_lat, grid_lon, risk_zone, risk_score, count(*) AS station_incidents
      FROM z WHERE police_station IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY police_station
                                        ORDER BY risk_score DESC, station_incidents DESC, grid_lat, grid_lon)
                     AS INTEGER) AS rank FROM c)
SELECT police_station, rank, grid_lat, grid_lon, risk_zone, risk_score, station_incidents FROM r WHERE rank <= 5"""
