"""Grid jobs: build the three-tier, five-tier and compatibility grids and report on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georisk.functions.geo import DEFAULT_CELL_DEGREES, KM_PER_DEGREE
from georisk.operators import grid as G
from georisk.plans.common import grid_for, incidents
from georisk.session import new_run_dir

GRID_COLUMNS = ["grid_lat", "grid_lon", "crime_count", "avg_severity", "max_severity",
                "center_lat", "center_lon", "risk_score", "risk_zone"]


def risk_grid_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored three-tier grid, written as a table; rows are the table read back."""
    grid = grid_for(spark, data_dir, G.THREE_TIER)
    return grid.typed_cells(incidents(spark, data_dir)).select(*G.CELL_COLUMNS)


def risk_grid_five_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = grid_for(spark, data_dir, G.FIVE_TIER)
    return grid.cells().select(*GRID_COLUMNS)


def risk_grid_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-tier grid that drops incidents lying on the minimum latitude or longitude."""
    grid = grid_for(spark, data_dir, G.THREE_TIER, compat=True)
    return grid.cells().select(*GRID_COLUMNS)


def assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incident with usable coordinates, its cell and the grid origin."""
    inc = incidents(spark, data_dir)
    spec = G.fit_spec(inc)
    if spec is None:
        return spark.createDataFrame([], "crime_id string, latitude double, longitude double, "
                                     "origin_lat double, origin_lon double, grid_lat bigint, grid_lon bigint")
    return (G.assign_cells(inc, spec)
            .select("crime_id", "latitude", "longitude",
                    F.lit(spec.origin_lat).alias("origin_lat"), F.lit(spec.origin_lon).alias("origin_lon"),
                    "grid_lat", "grid_lon"))


def cell_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = grid_for(spark, data_dir, G.THREE_TIER)
    return grid.typed_cells(incidents(spark, data_dir)).select("grid_lat", "grid_lon", "crime_count", "avg_severity", "max_severity",
                                     "crime_types", "center_lat", "center_lon")


def cell_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = grid_for(spark, data_dir, G.THREE_TIER)
    return grid.cells().select("grid_lat", "grid_lon", "crime_count", "avg_severity", "max_severity",
                               "raw_score", "risk_score")


def _zone_count(zone: str):
    return F.count_if(F.col("risk_zone") == zone).cast("long")


def grid_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: cells per zone, mean and max score, cell size in degrees and km."""
    cells = grid_for(spark, data_dir, G.THREE_TIER).cells()
    return cells.agg(
        F.count(F.lit(1)).alias("total_cells"),
        _zone_count("low_risk").alias("low_risk_cells"),
        _zone_count("medium_risk").alias("medium_risk_cells"),
        _zone_count("high_risk").alias("high_risk_cells"),
        F.avg("risk_score").alias("avg_risk_score"),
        F.max("risk_score").alias("max_risk_score"),
        F.lit(DEFAULT_CELL_DEGREES).alias("grid_size_degrees"),
        F.lit(DEFAULT_CELL_DEGREES * KM_PER_DEGREE).alias("grid_size_km"))


def grid_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row over the five-tier grid: zone counts, crime totals, severity and score spread."""
    cells = grid_for(spark, data_dir, G.FIVE_TIER).cells()
    return cells.agg(
        F.count(F.lit(1)).alias("total_cells"),
        F.lit(DEFAULT_CELL_DEGREES).alias("grid_size_degrees"),
        F.lit(DEFAULT_CELL_DEGREES * KM_PER_DEGREE).alias("grid_size_km"),
        *[_zone_count(z).alias(f"{z}_cells") for z in G.FIVE_TIER_ZONES],
        F.sum("crime_count").cast("long").alias("total_crimes"),
        F.avg("crime_count").alias("avg_crimes_per_cell"),
        F.max("crime_count").alias("max_crimes_in_cell"),
        F.avg("avg_severity").alias("avg_severity"),
        F.max("max_severity").cast("double").alias("max_severity"),
        F.min("risk_score").alias("min_risk_score"),
        F.max("risk_score").alias("max_risk_score"),
        F.avg("risk_score").alias("avg_risk_score"),
        F.stddev_samp("risk_score").alias("std_risk_score"))


def zone_coordinates(spark: SparkSession, data_dir: str, zone: str | None = "critical") -> DataFrame:
    """Cells of one five-tier zone (all cells when ``zone`` is None) with the number returned."""
    cells = grid_for(spark, data_dir, G.FIVE_TIER).cells()
    if zone is not None:
        cells = cells.where(F.col("risk_zone") == zone)
    picked = cells.select("grid_lat", "grid_lon", F.col("center_lat").alias("latitude"),
                          F.col("center_lon").alias("longitude"), "risk_zone", "risk_score", "crime_count")
    total = picked.count()  # one number from the (small, written) cell table
    return picked.withColumn("total_locations", F.lit(total).cast("long"))


def fixed_decimals(col: str, places: int):
    """Text with exactly ``places`` decimals, rounded half-to-even on the exact binary value.

    ``format_number`` (java.text.DecimalFormat) rounds the exact double, as C
    and Python formatting do; ``format_string`` would round its shortest
    decimal form instead (2.125 would give 2.13). Grouping separators are
    removed.
    """
    return F.regexp_replace(F.format_number(F.col(col), places), ",", "")


def grid_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rectangle, color and labels per cell of the three-tier grid, plus the map center."""
    cells = grid_for(spark, data_dir, G.THREE_TIER).cells()
    half = DEFAULT_CELL_DEGREES / 2
    center = cells.agg(F.avg("center_lat").alias("lat"), F.avg("center_lon").alias("lon")).first()
    color = (F.when(F.col("risk_zone") == "high_risk", "red")
             .when(F.col("risk_zone") == "medium_risk", "orange").otherwise("green"))
    return cells.select(
        "grid_lat", "grid_lon",
        (F.col("center_lat") - half).alias("south"), (F.col("center_lat") + half).alias("north"),
        (F.col("center_lon") - half).alias("west"), (F.col("center_lon") + half).alias("east"),
        color.alias("color"),
        F.initcap(F.regexp_replace("risk_zone", "_", " ")).alias("zone_label"),
        fixed_decimals("risk_score", 3).alias("score_text"),
        fixed_decimals("avg_severity", 2).alias("avg_severity_text"),
        "crime_count", "max_severity", F.lit(center["lat"]).cast("double").alias("map_center_lat"),
        F.lit(center["lon"]).cast("double").alias("map_center_lon"))


EXPORT_FORMATS = ("csv", "json")


def write_grid(cells: DataFrame, out_dir: str, fmt: str) -> str:
    """Write grid cells as CSV (with header) or JSON lines; the type list becomes JSON text."""
    kind = fmt.lower()
    if kind not in EXPORT_FORMATS:
        raise ValueError(f"unsupported export format: {fmt!r}; use CSV or JSON")
    flat = cells.select(*[F.to_json("crime_types").alias("crime_types") if c == "crime_types" else F.col(c)
                          for c in G.CELL_COLUMNS])
    writer = flat.write.mode("errorifexists")
    if kind == "csv":
        writer.option("header", True).csv(out_dir)
    else:
        writer.json(out_dir)
    return kind


EXPORT_SCHEMA = ("grid_lat bigint, grid_lon bigint, crime_count bigint, avg_severity double, "
                 "max_severity int, crime_types string, center_lat double, center_lon double, "
                 "risk_score double, risk_zone string")


def read_exported_grid(spark: SparkSession, out_dir: str, fmt: str) -> DataFrame:
    reader = spark.read.schema(EXPORT_SCHEMA)
    if fmt.lower() == "csv":
        return reader.option("header", True).csv(out_dir)
    return reader.json(out_dir)


def export_grid(spark: SparkSession, data_dir: str, fmt: str = "CSV") -> DataFrame:
    """Export the three-tier grid to a new folder and return the files read back."""
    if fmt.lower() not in EXPORT_FORMATS:
        raise ValueError(f"unsupported export format: {fmt!r}; use CSV or JSON")
    grid = grid_for(spark, data_dir, G.THREE_TIER)
    out = new_run_dir(spark, "grid-export")
    kind = write_grid(grid.typed_cells(incidents(spark, data_dir)), out, fmt)
    return read_exported_grid(spark, out, kind)


def cell_count_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of incidents per cell within each zone.

    ``percentile_approx`` returns actual values of the column, with rank error
    at most 1/accuracy of the zone's cells.
    """
    cells = grid_for(spark, data_dir, G.THREE_TIER).cells()
    q = F.percentile_approx("crime_count", [0.5, 0.9, 0.99], accuracy)
    return (cells.groupBy("risk_zone")
            .agg(F.count(F.lit(1)).alias("cells"), q.alias("_q"))
            .select("risk_zone", "cells", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"), F.col("_q")[2].cast("long").alias("p99")))


def cell_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per occupied cell and crime type (types as given, nulls left out).

    The bounded, mergeable form of a cell's type list: one row per distinct
    type instead of one entry per incident, so hot cells stay small and the
    counts can be joined or re-aggregated freely.
    """
    inc = incidents(spark, data_dir)
    spec = G.fit_spec(inc)
    if spec is None:
        return spark.createDataFrame([], "grid_lat bigint, grid_lon bigint, crime_type string, incidents bigint")
    return (G.assign_cells(inc, spec).where(F.col("crime_type").isNotNull())
            .groupBy("grid_lat", "grid_lon", "crime_type").agg(F.count(F.lit(1)).alias("incidents")))


# Reference SQL (DuckDB dialect, tables as views under their names) stating the same results.

def _grid_sql(zone_case: str, compat: bool = False, types: bool = True, raw: bool = False) -> str:
    drop_edges = "WHERE ulat <> olat AND ulon <> olon" if compat else ""
    type_list = ("coalesce(list(crime_type ORDER BY crime_id, crime_type) FILTER (WHERE crime_type IS NOT NULL), "
                 "[]) AS crime_types," if types else "")
    type_col = "crime_types, " if types else ""
    raw_col = "raw_score, " if raw else ""
    return f"""
WITH inc AS (
  SELECT crime_id, crime_type, latitude, longitude, severity,
         CAST(round(latitude * 1e7) AS BIGINT) AS ulat, CAST(round(longitude * 1e7) AS BIGINT) AS ulon
  FROM crime_records
  WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
), origin AS (SELECT min(ulat) AS olat, min(ulon) AS olon FROM inc),
binned AS (
  SELECT inc.*,
    CASE WHEN ulat = olat THEN 0 ELSE CAST(ceil((ulat - olat) / 100000.0) AS BIGINT) - 1 END AS grid_lat,
    CASE WHEN ulon = olon THEN 0 ELSE CAST(ceil((ulon - olon) / 100000.0) AS BIGINT) - 1 END AS grid_lon
  FROM inc, origin {drop_edges}
), cells AS (
  SELECT grid_lat, grid_lon, count(*) AS crime_count, avg(severity) AS avg_severity,
         max(severity) AS max_severity, {type_list}
         avg(latitude) AS center_lat, avg(longitude) AS center_lon
  FROM binned GROUP BY grid_lat, grid_lon
), st AS (
  SELECT avg(crime_count) m1, stddev_pop(crime_count) s1, min(crime_count) a1, max(crime_count) b1,
         avg(avg_severity) m2, stddev_pop(avg_severity) s2, min(avg_severity) a2, max(avg_severity) b2,
         avg(max_severity) m3, stddev_pop(max_severity) s3, min(max_severity) a3, max(max_severity) b3
  FROM cells
), raw AS (
  SELECT cells.*,
    4e-1 * coalesce(CASE WHEN a1 = b1 THEN 0 ELSE (crime_count - m1) / s1 END, 0)
  + 3e-1 * coalesce(CASE WHEN a2 = b2 THEN 0 ELSE (avg_severity - m2) / s2 END, 0)
  + 3e-1 * coalesce(CASE WHEN a3 = b3 THEN 0 ELSE (max_severity - m3) / s3 END, 0) AS raw_score
  FROM cells, st
), rng AS (SELECT min(raw_score) AS lo, max(raw_score) AS hi FROM raw),
scored AS (
  SELECT raw.*, CASE WHEN hi > lo THEN (raw_score - lo) / (hi - lo) ELSE 0.0 END AS risk_score FROM raw, rng
)
SELECT grid_lat, grid_lon, crime_count, avg_severity, max_severity, {type_col}center_lat, center_lon, {raw_col}risk_score,
       {zone_case} AS risk_zone
FROM scored"""


THREE_TIER_ZONE_SQL = ("CASE WHEN round(risk_score, 6) < 0.4 THEN 'low_risk' "
                       "WHEN round(risk_score, 6) < 0.7 THEN 'medium_risk' ELSE 'high_risk' END")
FIVE_TIER_ZONE_SQL = ("CASE WHEN round(risk_score, 6) < 0.2 THEN 'safe' WHEN round(risk_score, 6) < 0.4 THEN 'low_risk' "
                      "WHEN round(risk_score, 6) < 0.6 THEN 'medium_risk' WHEN round(risk_score, 6) < 0.8 "
                      "THEN 'high_risk' ELSE 'critical' END")

RISK_GRID_SQL = _grid_sql(THREE_TIER_ZONE_SQL)
RISK_GRID_FIVE_TIER_SQL = _grid_sql(FIVE_TIER_ZONE_SQL, types=False)
RISK_GRID_COMPAT_SQL = _grid_sql(THREE_TIER_ZONE_SQL, compat=True, types=False)

ASSIGN_CELLS_SQL = """
WITH inc AS (
  SELECT crime_id, latitude, longitude,
         CAST(round(latitude * 1e7) AS BIGINT) AS ulat, CAST(round(longitude * 1e7) AS BIGINT) AS ulon
  FROM crime_records
  WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
), origin AS (SELECT min(latitude) AS origin_lat, min(longitude) AS origin_lon,
                     min(ulat) AS olat, min(ulon) AS olon FROM inc)
SELECT crime_id, latitude, longitude, origin_lat, origin_lon,
  CASE WHEN ulat = olat THEN 0 ELSE CAST(ceil((ulat - olat) / 100000.0) AS BIGINT) - 1 END AS grid_lat,
  CASE WHEN ulon = olon THEN 0 ELSE CAST(ceil((ulon - olon) / 100000.0) AS BIGINT) - 1 END AS grid_lon
FROM inc, origin"""

GRID_SUMMARY_SQL = f"""
WITH g AS ({RISK_GRID_SQL})
SELECT count(*) AS total_cells, count(*) FILTER (WHERE risk_zone = 'low_risk') AS low_risk_cells,
       count(*) FILTER (WHERE risk_zone = 'medium_risk') AS medium_risk_cells,
       count(*) FILTER (WHERE risk_zone = 'high_risk') AS high_risk_cells,
       avg(risk_score) AS avg_risk_score, max(risk_score) AS max_risk_score,
       0.01::DOUBLE AS grid_size_degrees, 1.11::DOUBLE AS grid_size_km
FROM g"""

CELL_TYPE_COUNTS_SQL = """
WITH inc AS (
  SELECT crime_type, CAST(round(latitude * 1e7) AS BIGINT) AS ulat, CAST(round(longitude * 1e7) AS BIGINT) AS ulon
  FROM crime_records
  WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
), origin AS (SELECT min(ulat) AS olat, min(ulon) AS olon FROM inc)
SELECT CASE WHEN ulat = olat THEN 0 ELSE CAST(ceil((ulat - olat) / 100000.0) AS BIGINT) - 1 END AS grid_lat,
       CASE WHEN ulon = olon THEN 0 ELSE CAST(ceil((ulon - olon) / 100000.0) AS BIGINT) - 1 END AS grid_lon,
       crime_type, count(*) AS incidents
FROM inc, origin WHERE crime_type IS NOT NULL GROUP BY ALL"""

GRID_STATISTICS_SQL = f"""
WITH g AS ({RISK_GRID_FIVE_TIER_SQL})
SELECT count(*) AS total_cells, 0.01::DOUBLE AS grid_size_degrees, 1.11::DOUBLE AS grid_size_km,
       count(*) FILTER (WHERE risk_zone = 'safe') AS safe_cells,
       count(*) FILTER (WHERE risk_zone = 'low_risk') AS low_risk_cells,
       count(*) FILTER (WHERE risk_zone = 'medium_risk') AS medium_risk_cells,
       count(*) FILTER (WHERE risk_zone = 'high_risk') AS high_risk_cells,
       count(*) FILTER (WHERE risk_zone = 'critical') AS critical_cells,
       CAST(sum(crime_count) AS BIGINT) AS total_crimes, avg(crime_count) AS avg_crimes_per_cell,
       max(crime_count) AS max_crimes_in_cell, avg(avg_severity) AS avg_severity,
       CAST(max(max_severity) AS DOUBLE) AS max_severity, min(risk_score) AS min_risk_score,
       max(risk_score) AS max_risk_score, avg(risk_score) AS avg_risk_score, stddev_samp(risk_score) AS std_risk_score
FROM g"""

ZONE_COORDINATES_SQL = f"""
WITH g AS ({RISK_GRID_FIVE_TIER_SQL}), c AS (SELECT * FROM g WHERE risk_zone = 'critical')
SELECT grid_lat, grid_lon, center_lat AS latitude, center_lon AS longitude, risk_zone, risk_score, crime_count,
       count(*) OVER () AS total_locations
FROM c"""

GRID_MAP_LAYER_SQL = f"""
WITH g AS ({RISK_GRID_SQL})
SELECT grid_lat, grid_lon, center_lat - 0.005 AS south, center_lat + 0.005 AS north,
       center_lon - 0.005 AS west, center_lon + 0.005 AS east,
       CASE risk_zone WHEN 'high_risk' THEN 'red' WHEN 'medium_risk' THEN 'orange' ELSE 'green' END AS color,
       CASE risk_zone WHEN 'high_risk' THEN 'High Risk' WHEN 'medium_risk' THEN 'Medium Risk'
            ELSE 'Low Risk' END AS zone_label,
       printf('%.3f', risk_score) AS score_text, printf('%.2f', avg_severity) AS avg_severity_text,
       crime_count, max_severity, avg(center_lat) OVER () AS map_center_lat, avg(center_lon) OVER () AS map_center_lon
FROM g"""

CELL_STATS_SQL = f"""
SELECT grid_lat, grid_lon, crime_count, avg_severity, max_severity, crime_types, center_lat, center_lon
FROM ({RISK_GRID_SQL})"""

CELL_RISK_SCORES_SQL = f"""
SELECT grid_lat, grid_lon, crime_count, avg_severity, max_severity, raw_score, risk_score
FROM ({_grid_sql(THREE_TIER_ZONE_SQL, types=False, raw=True)})"""

EXPORT_GRID_SQL = f"""
SELECT grid_lat, grid_lon, crime_count, avg_severity, max_severity, to_json(crime_types)::VARCHAR AS crime_types,
       center_lat, center_lon, risk_score, risk_zone
FROM ({RISK_GRID_SQL})"""
