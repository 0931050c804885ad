"""Journey jobs over the stored journey-tracking requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from georisk.operators import grid as G
from georisk.operators import journeys as J
from georisk.plans.common import grid_for
from georisk.session import new_run_dir
from georisk.sources.tables import read_table


def _journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "journeys")


def journey_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.journey_points(_journeys(spark, data_dir), grid_for(spark, data_dir, G.THREE_TIER))


def journey_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.journey_alerts(journey_points(spark, data_dir))


def journey_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.journey_summary(_journeys(spark, data_dir), grid_for(spark, data_dir, G.THREE_TIER))


def track_and_write(spark: SparkSession, journeys: DataFrame, grid: G.RiskGrid, out_dir: str) -> DataFrame:
    """Answer journeys and write per-point zones, alerts and answers as tables under ``out_dir``."""
    points = J.journey_points(journeys, grid)
    points.write.parquet(f"{out_dir}/points")
    J.journey_alerts(spark.read.parquet(f"{out_dir}/points")).write.parquet(f"{out_dir}/alerts")
    J.track_journeys(journeys, grid).write.parquet(f"{out_dir}/answers")
    return spark.read.parquet(f"{out_dir}/answers")


def journey_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = grid_for(spark, data_dir, G.THREE_TIER)
    return track_and_write(spark, _journeys(spark, data_dir), grid, new_run_dir(spark, "journeys"))


def safer_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every journey the least risky recorded one between the same start and end cells."""
    path = new_run_dir(spark, "journey-risks")
    J.journey_risks(_journeys(spark, data_dir), grid_for(spark, data_dir)).write.parquet(path)
    return J.safer_journeys(spark.read.parquet(path)).select(
        "journey_id", *J.ENDS, "journey_risk", "alternatives", "safest_journey_id", "safest_risk")


# Reference SQL (DuckDB dialect, tables as views under their names) stating the same results.

def _journey_summary_sql() -> str:
    from georisk.plans.spatial import _located_sql
    points = """
SELECT j.journey_id AS lookup_id, coalesce(j.user_id, 'anonymous') AS user_id,
       u.p.latitude AS latitude, u.p.longitude AS longitude
FROM journeys j, unnest(j.locations) AS u(p)"""
    return f"""
WITH z AS ({_located_sql(points)})
SELECT j.journey_id, coalesce(j.user_id, 'anonymous') AS user_id, count(z.lookup_id) AS total_points,
       count(*) FILTER (WHERE z.risk_zone = 'high_risk') AS high_risk_points,
       count(*) FILTER (WHERE z.risk_zone = 'medium_risk') AS medium_risk_points,
       count(*) FILTER (WHERE z.risk_zone = 'low_risk') AS safe_points,
       count(*) FILTER (WHERE z.risk_zone = 'unknown') AS unknown_points
FROM journeys j LEFT JOIN z ON j.journey_id = z.lookup_id
WHERE j.locations IS NOT NULL
GROUP BY j.journey_id, j.user_id"""


JOURNEY_SUMMARY_SQL = _journey_summary_sql()


def _journey_points_sql() -> str:
    from georisk.plans.spatial import _located_sql
    points = """
SELECT j.journey_id AS lookup_id, coalesce(j.user_id, 'anonymous') AS user_id,
       CAST(u.i - 1 AS INTEGER) AS point_index, j.locations[u.i].latitude AS latitude,
       j.locations[u.i].longitude AS longitude,
       coalesce(j.locations[u.i].timestamp, strftime(j.requested_at, '%Y-%m-%dT%H:%M:%S')) AS timestamp
FROM journeys j, generate_series(1, len(j.locations)) AS u(i)
WHERE j.locations IS NOT NULL"""
    return f"""
SELECT lookup_id AS journey_id, user_id, point_index, latitude, longitude, timestamp, risk_zone
FROM ({_located_sql(points)})"""


JOURNEY_POINTS_SQL = _journey_points_sql()

JOURNEY_ALERTS_SQL = f"""
SELECT journey_id, user_id, point_index, 'high_risk_area' AS alert_type,
       'High risk area detected at point ' || CAST(point_index + 1 AS VARCHAR) AS message, latitude, longitude
FROM ({JOURNEY_POINTS_SQL}) WHERE risk_zone = 'high_risk'"""

JOURNEY_TRACKING_SQL = f"""
WITH z AS ({JOURNEY_POINTS_SQL}),
agg AS (SELECT journey_id, count(*) AS total_points,
               count(*) FILTER (WHERE risk_zone = 'high_risk') AS high_risk_points,
               count(*) FILTER (WHERE risk_zone = 'medium_risk') AS medium_risk_points,
               count(*) FILTER (WHERE risk_zone = 'low_risk') AS safe_points,
               count(*) FILTER (WHERE risk_zone = 'unknown') AS unknown_points,
               list({{'point_index': point_index,
                      'message': 'High risk area detected at point ' || CAST(point_index + 1 AS VARCHAR),
                      'latitude': latitude, 'longitude': longitude}} ORDER BY point_index)
                 FILTER (WHERE risk_zone = 'high_risk') AS alerts
        FROM z GROUP BY journey_id)
SELECT j.journey_id, coalesce(j.user_id, 'anonymous') AS user_id,
       CASE WHEN j.locations IS NULL THEN 'rejected' ELSE 'ok' END AS status,
       CASE WHEN j.locations IS NOT NULL THEN coalesce(agg.total_points, 0) END AS total_points,
       CASE WHEN j.locations IS NOT NULL THEN coalesce(agg.high_risk_points, 0) END AS high_risk_points,
       CASE WHEN j.locations IS NOT NULL THEN coalesce(agg.medium_risk_points, 0) END AS medium_risk_points,
       CASE WHEN j.locations IS NOT NULL THEN coalesce(agg.safe_points, 0) END AS safe_points,
       CASE WHEN j.locations IS NOT NULL THEN coalesce(agg.unknown_points, 0) END AS unknown_points,
       CASE WHEN j.locations IS NOT NULL THEN coalesce(agg.alerts, []) END AS alerts
FROM journeys j LEFT JOIN agg ON j.journey_id = agg.journey_id"""


def _safer_journeys_sql() -> str:
    from georisk.plans.spatial import _located_sql
    points = """
SELECT journey_id AS lookup_id, i, locations[i].latitude AS latitude, locations[i].longitude AS longitude
FROM (SELECT journey_id, locations, unnest(range(1, len(locations) + 1)) AS i FROM journeys)
WHERE locations[i].latitude IS NOT NULL AND NOT isnan(locations[i].latitude)
  AND locations[i].longitude IS NOT NULL AND NOT isnan(locations[i].longitude)"""
    return f"""
WITH j AS (
  SELECT lookup_id AS journey_id, arg_min(grid_lat, i) AS start_grid_lat, arg_min(grid_lon, i) AS start_grid_lon,
         arg_max(grid_lat, i) AS end_grid_lat, arg_max(grid_lon, i) AS end_grid_lon, round(avg(risk_score), 6) AS journey_risk
  FROM ({_located_sql(points)}) GROUP BY 1)
SELECT *, count(*) OVER pair - 1 AS alternatives, first_value(journey_id) OVER best AS safest_journey_id,
       first_value(journey_risk) OVER best AS safest_risk
FROM j WHERE (start_grid_lat, start_grid_lon) <> (end_grid_lat, end_grid_lon)
WINDOW pair AS (PARTITION BY start_grid_lat, start_grid_lon, end_grid_lat, end_grid_lon),
       best AS (PARTITION BY start_grid_lat, start_grid_lon, end_grid_lat, end_grid_lon ORDER BY journey_risk, journey_id)"""


SAFER_JOURNEYS_SQL = _safer_journeys_sql()
