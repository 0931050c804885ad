"""Journey tracking: unnest point lists, zone each point, count by zone and raise alerts.

Points are unnested with ``posexplode`` (array position, not timestamp,
orders them), zoned by a broadcast join to the grid, and re-grouped by
journey; a journey's points come from one input row, so the grouping shuffle
carries one partial row per journey and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from georisk.functions.geo import usable
from georisk.functions.incident import utc_text
from georisk.operators.grid import BROADCAST_MAX_CELLS, RiskGrid, join_spread

ALERT_TYPE = "high_risk_area"
ALERT_STRUCT = "array<struct<point_index:int,message:string,latitude:double,longitude:double>>"


def _user():
    return F.coalesce(F.col("user_id"), F.lit("anonymous")).alias("user_id")


def explode_points(journeys: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per list element with its 0-based position; ``keep_empty`` keeps empty lists as a null row."""
    fn = F.posexplode_outer if keep_empty else F.posexplode
    return journeys.where(F.col("locations").isNotNull()).select(
        "journey_id", _user(), "requested_at", fn("locations").alias("point_index", "p"))


def journey_points(journeys: DataFrame, grid: RiskGrid) -> DataFrame:
    pts = explode_points(journeys).select(
        "journey_id", "user_id", F.col("point_index").cast("int").alias("point_index"),
        F.col("p.latitude").alias("latitude"), F.col("p.longitude").alias("longitude"),
        F.coalesce(F.col("p.timestamp"), utc_text("requested_at", "yyyy-MM-dd'T'HH:mm:ss")).alias("timestamp"))
    return grid.locate(pts).select("journey_id", "user_id", "point_index", "latitude", "longitude",
                                   "timestamp", "risk_zone")


def _alert_message(point_index) -> F.Column:
    return F.concat(F.lit("High risk area detected at point "), (point_index + 1).cast("string"))


def journey_alerts(points: DataFrame) -> DataFrame:
    return points.where(F.col("risk_zone") == "high_risk").select(
        "journey_id", "user_id", "point_index", F.lit(ALERT_TYPE).alias("alert_type"),
        _alert_message(F.col("point_index")).alias("message"), "latitude", "longitude")


def _zone_counts(located: DataFrame, present) -> list:
    z = F.col("risk_zone")
    return [
        F.count_if(present).cast("long").alias("total_points"),
        F.count_if(present & (z == "high_risk")).cast("long").alias("high_risk_points"),
        F.count_if(present & (z == "medium_risk")).cast("long").alias("medium_risk_points"),
        F.count_if(present & (z == "low_risk")).cast("long").alias("safe_points"),
        F.count_if(present & (z == "unknown")).cast("long").alias("unknown_points"),
    ]


def track_journeys(journeys: DataFrame, grid: RiskGrid) -> DataFrame:
    """One answer per journey: status, zone counts and the ordered high-risk alerts.

    A null list is rejected; an empty list answers zeros and no alerts.
    """
    exploded = journeys.select(
        "journey_id", _user(), F.col("locations").isNull().alias("_rejected"),
        F.posexplode_outer("locations").alias("point_index", "p"))
    pts = exploded.select("journey_id", "user_id", "_rejected", F.col("point_index").cast("int").alias("point_index"),
                          F.col("p.latitude").alias("latitude"), F.col("p.longitude").alias("longitude"))
    located = grid.locate(pts)
    present = F.col("point_index").isNotNull()
    alert = F.when(present & (F.col("risk_zone") == "high_risk"),
                   F.struct("point_index", _alert_message(F.col("point_index")).alias("message"),
                            "latitude", "longitude"))
    agg = located.groupBy("journey_id", "user_id", "_rejected").agg(
        *_zone_counts(located, present), F.array_sort(F.collect_list(alert)).alias("alerts"))
    rejected = F.col("_rejected")

    def unless_rejected(c: str):
        return F.when(~rejected, F.col(c))

    return agg.select(
        "journey_id", "user_id", F.when(rejected, "rejected").otherwise("ok").alias("status"),
        *[unless_rejected(c).alias(c) for c in ["total_points", "high_risk_points", "medium_risk_points",
                                                 "safe_points", "unknown_points"]],
        F.when(~rejected, F.col("alerts")).cast(ALERT_STRUCT).alias("alerts"))


def journey_summary(journeys: DataFrame, grid: RiskGrid) -> DataFrame:
    tracked = track_journeys(journeys.where(F.col("locations").isNotNull()), grid)
    return tracked.select("journey_id", "user_id", "total_points", "high_risk_points", "medium_risk_points",
                          "safe_points", "unknown_points")


ENDS = ["start_grid_lat", "start_grid_lon", "end_grid_lat", "end_grid_lon"]


def journey_risks(journeys: DataFrame, grid: RiskGrid) -> DataFrame:
    """Cells of the first and last usable point and the mean risk, for journeys that end in another cell."""
    points = explode_points(journeys).select("journey_id", "point_index", F.col("p.latitude").alias("latitude"),
                                             F.col("p.longitude").alias("longitude"))
    located = grid.locate(points.where(usable("latitude") & usable("longitude")))
    cell = F.struct("grid_lat", "grid_lon")
    ends = located.groupBy("journey_id").agg(F.min_by(cell, "point_index").alias("a"), F.max_by(cell, "point_index").alias("b"),
                                             F.round(F.avg("risk_score"), 6).alias("journey_risk"))
    return ends.where(F.col("a") != F.col("b")).select(
        "journey_id", *[F.col(f"{end}.{c}").alias(name) for name, (end, c) in zip(
            ENDS, [("a", "grid_lat"), ("a", "grid_lon"), ("b", "grid_lat"), ("b", "grid_lon")])], "journey_risk")


def safer_journeys(risks: DataFrame) -> DataFrame:
    """Adds to each journey the least risky one between the same cells. ``risks`` should be materialized: it is read twice.

    The choice is one pre-aggregated row per pair of cells, so the journeys of a busy pair never meet.
    """
    best = risks.groupBy(*ENDS).agg((F.count(F.lit(1)) - 1).alias("alternatives"),
                                    F.min(F.struct("journey_risk", "journey_id")).alias("best"))
    best = best.select(*ENDS, "alternatives", F.col("best.journey_id").alias("safest_journey_id"),
                       F.col("best.journey_risk").alias("safest_risk"))
    few = best.count() <= BROADCAST_MAX_CELLS
    return risks.join(F.broadcast(best), ENDS) if few else join_spread(risks, best, ENDS)
