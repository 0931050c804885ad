"""Radius search between points and grid cells as a bucketed equi-join.

Cells are keyed by the bucket of their centroid (a square of plain degrees) at
several bucket sizes, each four times the one before. A probe uses the smallest
size that is at least its radius, so its bounding box touches three buckets or
so each way whatever the radius is; above the largest size one bucket holds
all cells. The exact distance test then runs on the candidate pairs. Each cell
sits in one bucket of a size and each probe lists a bucket once, so every pair
appears once.
The plan is an equi-join (broadcast when the cell table is small), never a
nested loop over probes and cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georisk.functions.geo import KM_PER_DEGREE, degree_distance, usable
from georisk.operators.grid import BROADCAST_MAX_CELLS, RiskGrid

DEFAULT_RADIUS_KM = 2.0
BUCKET_DEGREES = DEFAULT_RADIUS_KM / KM_PER_DEGREE  # the smallest buckets
GROWTH = 4
LEVELS = 6  # bucket sizes, up to 2,048 km
_EDGE = 1e-9  # widen bounding boxes so float rounding never loses an on-edge cell


def _bucket(c: Column, level: Column) -> Column:
    size = F.lit(BUCKET_DEGREES) * F.pow(F.lit(float(GROWTH)), level)
    return F.when(level < LEVELS, F.floor(c / size)).otherwise(F.lit(0)).cast("long")


def _level(rdeg: Column) -> Column:
    """The smallest bucket size for a radius; ``LEVELS`` means one bucket for all cells."""
    level = F.lit(LEVELS)
    for k in reversed(range(LEVELS)):
        level = F.when(rdeg <= BUCKET_DEGREES * GROWTH ** k, F.lit(k)).otherwise(level)
    return level


def radius_pairs(probes: DataFrame, grid: RiskGrid, radius_col: str = "radius_km",
                 keep_unmatched: bool = False) -> DataFrame:
    """Probe rows joined to every cell whose centroid lies within the probe's radius.

    ``probes`` needs ``latitude``, ``longitude`` and ``radius_col`` (km, already
    defaulted). Adds the cell columns and ``distance_km`` (plain degrees x 111).
    With ``keep_unmatched`` the join is a left outer join and probes without a
    match keep one or more rows with null cell columns.
    """
    cells = grid.cells().select("grid_lat", "grid_lon", "center_lat", "center_lon",
                                "risk_zone", "risk_score", "crime_count")
    rdeg = F.col(radius_col) / F.lit(KM_PER_DEGREE)
    ok = usable("latitude") & usable("longitude") & usable(radius_col) & (rdeg >= 0)

    def touched(c: str) -> Column:
        return F.explode(F.when(F.col("_level") >= 0, F.sequence(
            _bucket(F.col(c) - rdeg - _EDGE, F.col("_level")), _bucket(F.col(c) + rdeg + _EDGE, F.col("_level"))))
            .otherwise(F.array(F.xxhash64(*probes.columns))))

    # Unusable probes match nothing; keys of their own keep them from meeting in one task.
    exploded = (probes.withColumn("_level", F.when(ok, _level(rdeg)).otherwise(F.lit(-1)))
                .withColumn("_blat", touched("latitude")).withColumn("_blon", touched("longitude")))
    keyed = (cells.withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
             .withColumn("_blat", _bucket(F.col("center_lat"), F.col("_level")))
             .withColumn("_blon", _bucket(F.col("center_lon"), F.col("_level"))))
    if grid.n_cells * (LEVELS + 1) <= BROADCAST_MAX_CELLS:
        keyed = F.broadcast(keyed)
    cond = ((exploded["_level"] == keyed["_level"]) & (exploded["_blat"] == keyed["_blat"])
            & (exploded["_blon"] == keyed["_blon"])
            & (degree_distance(keyed["center_lat"], keyed["center_lon"], exploded["latitude"], exploded["longitude"])
               <= exploded[radius_col] / F.lit(KM_PER_DEGREE)))
    joined = exploded.join(keyed, cond, "left" if keep_unmatched else "inner")
    dist = degree_distance(keyed["center_lat"], keyed["center_lon"], exploded["latitude"], exploded["longitude"])
    return (joined.withColumn("distance_km", dist * F.lit(KM_PER_DEGREE))
            .drop("_level", "_blat", "_blon"))


def nearby_summary(probes: DataFrame, grid: RiskGrid, key: str = "lookup_id",
                   radius_col: str = "radius_km", carry: list[str] | None = None) -> DataFrame:
    """Per probe: cells found, count per zone and mean score (null when none).

    Every probe gets a row. The aggregation is partial per task first; the
    exploded rows of a probe never leave the task that made them before it.
    ``carry`` names probe columns to keep (they ride along as grouping keys,
    so no join back to the probes is needed).
    """
    extra = list(carry or [])
    pairs = radius_pairs(probes.select(key, "latitude", "longitude", radius_col, *extra), grid, radius_col,
                         keep_unmatched=True)
    z = F.col("risk_zone")
    return (pairs.groupBy(key, radius_col, *extra)
            .agg(F.count("grid_lat").alias("cells_found"),
                 F.count_if(z == "high_risk").cast("long").alias("high_risk_cells"),
                 F.count_if(z == "medium_risk").cast("long").alias("medium_risk_cells"),
                 F.count_if(z == "low_risk").cast("long").alias("low_risk_cells"),
                 F.avg("risk_score").alias("avg_risk_score")))
