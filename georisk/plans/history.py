"""The risk grid through time: scores of single months, and how well earlier months foresee the next one.

Incidents are read once and summed per cell and month. Every month's history is
then a running sum of these small rows, never a second look at the incidents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from georisk.functions.geo import DEFAULT_CELL_DEGREES, UNITS_PER_DEGREE, floor_div
from georisk.functions.incident import parsed_date
from georisk.operators import grid as G
from georisk.plans.common import incidents
from georisk.session import new_run_dir

CELL_SIZES = (0.005, 0.01, 0.02)
CELL = ["grid_lat", "grid_lon"]
MONTHLY_SUMS_SCHEMA = "month_start date, grid_lat bigint, grid_lon bigint, n bigint, sev_sum bigint, sev_n bigint, sev_max int"


def monthly_sums(inc: DataFrame, cell_degrees: float, path: str) -> DataFrame:
    """Written integer sums of the dated incidents per month and cell; the origin counts undated ones too."""
    spark = inc.sparkSession
    spec = G.fit_spec(inc, cell_degrees)
    if spec is None:
        spark.createDataFrame([], MONTHLY_SUMS_SCHEMA).write.parquet(path)
    else:
        dated = G.assign_cells(inc, spec).withColumn("month_start", F.trunc(parsed_date(), "month")).where(F.col("month_start").isNotNull())
        dated.groupBy("month_start", *CELL).agg(*_sums(F.count(F.lit(1)), F.sum("severity"), F.count("severity"), F.max("severity"))) \
            .write.parquet(path)
    return spark.read.schema(MONTHLY_SUMS_SCHEMA).parquet(path)


def _sums(n: Column, sev_sum: Column, sev_n: Column, sev_max: Column) -> list[Column]:
    return [n.alias("n"), sev_sum.alias("sev_sum"), sev_n.alias("sev_n"), sev_max.alias("sev_max")]


def monthly_cell_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's cells scored against that month's other cells."""
    sums = monthly_sums(incidents(spark, data_dir), DEFAULT_CELL_DEGREES, new_run_dir(spark, "monthly-sums"))
    return G.score_groups(G.severity_from_sums(sums), ["month_start"]).select(
        "month_start", *CELL, "crime_count", "avg_severity", "max_severity", "risk_score")


def backtest(inc: DataFrame, sizes: tuple[float, ...], run_dir: str) -> DataFrame:
    """Per cell size and month: how many of the month's incidents the grid of all earlier months has in high-risk cells."""
    spark = inc.sparkSession
    units = {size: int(round(size * UNITS_PER_DEGREE)) for size in sizes}
    common = math.gcd(*units.values())
    fine = monthly_sums(inc, common / UNITS_PER_DEGREE, f"{run_dir}/fine")
    # A cell of a multiple of the common size is a block of the fine cells.
    sized = [fine.select(F.lit(size).alias("grid_size"), "month_start", *[floor_div(F.col(c), u // common).alias(c) for c in CELL],
                         "n", "sev_sum", "sev_n", "sev_max") for size, u in units.items()]
    months = sized[0]
    for part in sized[1:]:
        months = months.unionByName(part)
    months.groupBy("grid_size", "month_start", *CELL).agg(*_sums(F.sum("n"), F.sum("sev_sum"), F.sum("sev_n"), F.max("sev_max"))) \
        .write.parquet(f"{run_dir}/months")
    months = spark.read.parquet(f"{run_dir}/months")

    last = months.agg(F.max("month_start")).first()[0]
    cell = Window.partitionBy("grid_size", *CELL).orderBy("month_start")
    so_far = cell.rowsBetween(Window.unboundedPreceding, 0)
    following = F.add_months("month_start", 1)
    until = F.coalesce(F.lead("month_start").over(cell), F.lit(last).cast("date"))
    running = months.select("grid_size", *CELL, following.alias("following"), until.alias("until"), *_sums(
        F.sum("n").over(so_far), F.sum("sev_sum").over(so_far), F.sum("sev_n").over(so_far), F.max("sev_max").over(so_far)))
    # What a cell holds after one month is its history in every month up to its next incident.
    history = running.where(F.col("following") <= F.col("until")).select(
        "grid_size", *CELL, F.explode(F.sequence("following", "until", F.expr("interval 1 month"))).alias("month_start"),
        "n", "sev_sum", "sev_n", "sev_max")
    G.severity_from_sums(history).write.parquet(f"{run_dir}/history")
    scored = G.score_groups(spark.read.parquet(f"{run_dir}/history"), ["grid_size", "month_start"]) \
        .withColumn("high", G.zone_of("risk_score") == "high_risk")

    group = ["grid_size", "month_start"]
    before = scored.groupBy(*group).agg(F.sum("crime_count").alias("history_incidents"), F.count(F.lit(1)).alias("cells"),
                                        F.count_if("high").alias("high_risk_cells"))
    met = months.join(scored.select(*group, *CELL, "high"), [*group, *CELL], "left").groupBy(*group).agg(
        F.sum("n").alias("incidents"), F.coalesce(F.sum(F.when(F.col("high"), F.col("n"))), F.lit(0)).alias("high_risk_hits"),
        F.coalesce(F.sum(F.when(F.col("high").isNull(), F.col("n"))), F.lit(0)).alias("unseen"))
    return before.join(met, group).select(
        *group, "history_incidents", "cells", "high_risk_cells", "incidents", "high_risk_hits", "unseen",
        (F.col("high_risk_hits") / F.col("incidents")).alias("hit_rate"), (F.col("high_risk_cells") / F.col("cells")).alias("cell_share"))


def grid_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest(incidents(spark, data_dir), CELL_SIZES, new_run_dir(spark, "backtest"))


# Reference SQL (DuckDB dialect, tables as views under their names) stating the same results.

def _scored_sql(cells: str, group: str) -> str:
    """Scores of cells within their group, from columns crime_count, avg_severity and max_severity."""
    measures = (("crime_count", 0.4), ("avg_severity", 0.3), ("max_severity", 0.3))
    stats = ", ".join(f"avg({m}) AS {m}_m, stddev_pop({m}) AS {m}_s, min({m}) AS {m}_lo, max({m}) AS {m}_hi" for m, _ in measures)
    raw = " + ".join(f"{w} * CASE WHEN {m} IS NULL OR {m}_lo = {m}_hi THEN 0 ELSE ({m} - {m}_m) / {m}_s END" for m, w in measures)
    return f"""
SELECT * EXCLUDE (raw, lo, hi), CASE WHEN hi > lo THEN (raw - lo) / (hi - lo) ELSE 0 END AS risk_score
FROM (SELECT *, min(raw) OVER (PARTITION BY {group}) AS lo, max(raw) OVER (PARTITION BY {group}) AS hi
      FROM (SELECT c.*, {raw} AS raw FROM ({cells}) c JOIN (SELECT {group}, {stats} FROM ({cells}) GROUP BY {group}) USING ({group})))"""


def _placed_sql(size: str) -> str:
    """Dated incidents with the cell of a grid of this many 1e-7 degrees."""
    from georisk.plans.profile import _DATE_SQL

    def index(c: str) -> str:
        return f"CASE WHEN {c}_d = 0 THEN 0 ELSE CAST(ceil({c}_d::DOUBLE / {size}) AS BIGINT) - 1 END"
    return f"""
SELECT *, {index("lat")} AS grid_lat, {index("lon")} AS grid_lon
FROM (SELECT severity, date_trunc('month', {_DATE_SQL})::DATE AS month_start,
             CAST(round(latitude * 1e7) AS BIGINT) - min(CAST(round(latitude * 1e7) AS BIGINT)) OVER () AS lat_d,
             CAST(round(longitude * 1e7) AS BIGINT) - min(CAST(round(longitude * 1e7) AS BIGINT)) OVER () AS lon_d
      FROM crime_records
      WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude))
WHERE month_start IS NOT NULL"""


_STATS_SQL = "count(*) AS crime_count, avg(severity) AS avg_severity, max(severity) AS max_severity"

MONTHLY_CELL_SCORES_SQL = _scored_sql(
    f"SELECT month_start, grid_lat, grid_lon, {_STATS_SQL} FROM ({_placed_sql('100000')}) GROUP BY ALL", "month_start")


def _grid_backtest_sql() -> str:
    placed = f"SELECT s.g AS grid_size, p.* FROM (VALUES (0.005::DOUBLE), (0.01), (0.02)) s(g), LATERAL ({_placed_sql('round(s.g * 1e7)')}) p"
    cells = f"""SELECT p.grid_size, m.month_start, p.grid_lat, p.grid_lon, {_STATS_SQL}
                FROM placed p JOIN months m ON p.month_start < m.month_start GROUP BY ALL"""
    return f"""
WITH placed AS MATERIALIZED ({placed}), months AS (SELECT DISTINCT month_start FROM placed),
scored AS MATERIALIZED ({_scored_sql(cells, "grid_size, month_start")}),
before AS (SELECT grid_size, month_start, sum(crime_count)::BIGINT AS history_incidents, count(*) AS cells,
                  count(*) FILTER (WHERE round(risk_score, 6) >= 0.7) AS high_risk_cells FROM scored GROUP BY ALL),
met AS (SELECT p.grid_size, p.month_start, count(*) AS incidents, count(*) FILTER (WHERE round(s.risk_score, 6) >= 0.7) AS high_risk_hits,
               count(*) FILTER (WHERE s.grid_lat IS NULL) AS unseen
        FROM placed p LEFT JOIN scored s USING (grid_size, month_start, grid_lat, grid_lon) GROUP BY ALL)
SELECT grid_size, month_start, history_incidents, cells, high_risk_cells, incidents, high_risk_hits, unseen,
       high_risk_hits / incidents AS hit_rate, high_risk_cells / cells AS cell_share
FROM before JOIN met USING (grid_size, month_start)"""


GRID_BACKTEST_SQL = _grid_backtest_sql()
