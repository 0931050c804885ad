"""Risk grid: bin incidents into 0.01-degree cells, aggregate, score and classify.

Plan shape: one pass for the origin (a one-row aggregate), one shuffle by
cell for the statistics, then two one-row aggregates over the (small) cell
table for the score's moments and range. The cell table is written once and
read back, so lookups join against a materialized table with no lineage.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from georisk.functions.geo import (DEFAULT_CELL_DEGREES, KM_PER_DEGREE, UNITS_PER_DEGREE,
                                   cell_index, to_units, usable)

# Score weights of incident count, mean severity and maximum severity.
SCORE_WEIGHTS = (0.4, 0.3, 0.3)

THREE_TIER = "three"
FIVE_TIER = "five"
THREE_TIER_ZONES = ["low_risk", "medium_risk", "high_risk"]
FIVE_TIER_ZONES = ["safe", "low_risk", "medium_risk", "high_risk", "critical"]

# Cells up to this count are broadcast to lookups; beyond it lookups shuffle.
BROADCAST_MAX_CELLS = 1_000_000

LOOKUP_COPIES = 32  # of the cell table in such a shuffle

CELL_TABLE_SCHEMA = ("grid_lat bigint, grid_lon bigint, crime_count bigint, avg_severity double, max_severity int, "
                     "center_lat double, center_lon double, raw_score double, risk_score double, risk_zone string")
CELL_COLUMNS = ["grid_lat", "grid_lon", "crime_count", "avg_severity", "max_severity",
                "crime_types", "center_lat", "center_lon", "risk_score", "risk_zone"]


@dataclass(frozen=True)
class GridSpec:
    """Origin and cell size of a grid, in units of 1e-7 degree."""
    origin_lat_units: int
    origin_lon_units: int
    cell_units: int = int(round(DEFAULT_CELL_DEGREES * UNITS_PER_DEGREE))

    @property
    def origin_lat(self) -> float:
        return self.origin_lat_units / UNITS_PER_DEGREE

    @property
    def origin_lon(self) -> float:
        return self.origin_lon_units / UNITS_PER_DEGREE

    @property
    def cell_degrees(self) -> float:
        return self.cell_units / UNITS_PER_DEGREE

    @property
    def cell_km(self) -> float:
        return self.cell_degrees * KM_PER_DEGREE


def usable_incidents(incidents: DataFrame) -> DataFrame:
    """Incidents with non-null, non-NaN coordinates; repeated rows all stay."""
    return incidents.where(usable("latitude") & usable("longitude"))


def fit_spec(incidents: DataFrame, cell_degrees: float = DEFAULT_CELL_DEGREES) -> GridSpec | None:
    """Origin at the minimum latitude and longitude of the usable incidents (one-row aggregate)."""
    row = (usable_incidents(incidents)
           .agg(F.min(to_units("latitude")).alias("lat"), F.min(to_units("longitude")).alias("lon"))
           .first())
    if row is None or row["lat"] is None or row["lon"] is None:
        return None
    return GridSpec(int(row["lat"]), int(row["lon"]), int(round(cell_degrees * UNITS_PER_DEGREE)))


def with_cells(df: DataFrame, spec: GridSpec, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Add grid_lat and grid_lon (null where a coordinate is unusable)."""
    return (df.withColumn("grid_lat", cell_index(lat, spec.origin_lat_units, spec.cell_units))
              .withColumn("grid_lon", cell_index(lon, spec.origin_lon_units, spec.cell_units)))


def assign_cells(incidents: DataFrame, spec: GridSpec, compat: bool = False) -> DataFrame:
    """Usable incidents with their cell; ``compat`` drops those on the minimum edges."""
    df = with_cells(usable_incidents(incidents), spec)
    if compat:
        df = df.where((to_units("latitude") != F.lit(spec.origin_lat_units))
                      & (to_units("longitude") != F.lit(spec.origin_lon_units)))
    return df


def type_lists(assigned: DataFrame) -> DataFrame:
    """Per occupied cell: the types of all its incidents, by incident id. Only the grid's own listing needs it."""
    types = F.array_sort(F.collect_list(F.when(F.col("crime_type").isNotNull(), F.struct("crime_id", "crime_type"))))
    return assigned.groupBy("grid_lat", "grid_lon").agg(types.alias("_types")) \
        .select("grid_lat", "grid_lon", F.transform("_types", lambda s: s["crime_type"]).alias("crime_types"))


def aggregate_cells(assigned: DataFrame) -> DataFrame:
    """Per occupied cell: count, mean and max severity and centroid.

    Centroids are exact: integer 1e-7-degree units are summed as decimals, so
    the result does not depend on partitioning.
    """
    lat_u = to_units("latitude").cast("decimal(20,0)")
    lon_u = to_units("longitude").cast("decimal(20,0)")
    aggs = [
        F.count(F.lit(1)).alias("crime_count"),
        F.avg("severity").alias("avg_severity"),
        F.max("severity").alias("max_severity"),
        F.sum(lat_u).alias("_lat_sum"),
        F.sum(lon_u).alias("_lon_sum"),
    ]
    cells = assigned.groupBy("grid_lat", "grid_lon").agg(*aggs)
    return (cells
             .withColumn("center_lat", (F.col("_lat_sum") / F.col("crime_count")).cast("double")
                         / F.lit(float(UNITS_PER_DEGREE)))
             .withColumn("center_lon", (F.col("_lon_sum") / F.col("crime_count")).cast("double")
                         / F.lit(float(UNITS_PER_DEGREE)))
             .drop("_lat_sum", "_lon_sum"))


SUMS_SCHEMA = ("grid_lat bigint, grid_lon bigint, n bigint, sev_sum bigint, sev_n bigint, sev_max int, "
               "lat_sum decimal(30,0), lon_sum decimal(30,0)")


def cell_sums(assigned: DataFrame) -> DataFrame:
    """Mergeable per-cell sums: count, severity sum/count/max and coordinate-unit sums.

    Every value is an integer, so merging sums of batches gives exactly the
    aggregate of all rows at once.
    """
    return assigned.groupBy("grid_lat", "grid_lon").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("severity").cast("long")).alias("sev_sum"),
        F.count("severity").alias("sev_n"), F.max("severity").alias("sev_max"),
        F.sum(to_units("latitude").cast("decimal(20,0)")).cast("decimal(30,0)").alias("lat_sum"),
        F.sum(to_units("longitude").cast("decimal(20,0)")).cast("decimal(30,0)").alias("lon_sum"))


def merge_sums(*parts: DataFrame) -> DataFrame:
    """Combine per-cell sums of several row sets (one shuffle over the small cell tables)."""
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("grid_lat", "grid_lon").agg(
        F.sum("n").cast("long").alias("n"), F.sum("sev_sum").cast("long").alias("sev_sum"),
        F.sum("sev_n").cast("long").alias("sev_n"), F.max("sev_max").alias("sev_max"),
        F.sum("lat_sum").cast("decimal(30,0)").alias("lat_sum"),
        F.sum("lon_sum").cast("decimal(30,0)").alias("lon_sum"))


def cells_from_sums(sums: DataFrame) -> DataFrame:
    """Cell statistics (as ``aggregate_cells`` without the type list) from per-cell sums."""
    units = F.lit(float(UNITS_PER_DEGREE))
    return sums.select(
        "grid_lat", "grid_lon", F.col("n").alias("crime_count"),
        F.when(F.col("sev_n") > 0, F.col("sev_sum").cast("double") / F.col("sev_n")).alias("avg_severity"),
        F.col("sev_max").alias("max_severity"),
        ((F.col("lat_sum") / F.col("n")).cast("double") / units).alias("center_lat"),
        ((F.col("lon_sum") / F.col("n")).cast("double") / units).alias("center_lon"))


def _z(col: str, stats: dict) -> Column:
    mean, std, lo, hi = (stats[f"{col}_{k}"] for k in ("mean", "std", "min", "max"))
    if mean is None or lo == hi or not std:
        return F.lit(0.0)
    return F.coalesce((F.col(col) - F.lit(mean)) / F.lit(std), F.lit(0.0))


def score_cells(cells: DataFrame) -> DataFrame:
    """Add raw_score (weighted z-scores) and risk_score (raw rescaled to [0, 1]).

    Moments are population statistics over the cells where a measure is
    non-null; a constant or null measure contributes 0. All-equal raw scores
    give 0.0. ``cells`` should be materialized: it is read three times.
    """
    measures = ["crime_count", "avg_severity", "max_severity"]
    aggs = []
    for m in measures:
        aggs += [F.avg(m).alias(f"{m}_mean"), F.stddev_pop(m).alias(f"{m}_std"),
                 F.min(m).alias(f"{m}_min"), F.max(m).alias(f"{m}_max")]
    stats = cells.agg(*aggs).first().asDict()
    w = SCORE_WEIGHTS
    raw = (F.lit(w[0]) * _z("crime_count", stats) + F.lit(w[1]) * _z("avg_severity", stats)
           + F.lit(w[2]) * _z("max_severity", stats))
    scored = cells.withColumn("raw_score", raw)
    rng = scored.agg(F.min("raw_score").alias("lo"), F.max("raw_score").alias("hi")).first()
    lo, hi = rng["lo"], rng["hi"]
    if lo is None or hi is None or hi <= lo:
        score = F.lit(0.0)
    else:
        score = (F.col("raw_score") - F.lit(lo)) / F.lit(hi - lo)
    return scored.withColumn("risk_score", score)


def severity_from_sums(sums: DataFrame) -> DataFrame:
    """crime_count, avg_severity and max_severity in place of their sums n, sev_sum, sev_n and sev_max."""
    return sums.withColumnsRenamed({"n": "crime_count", "sev_max": "max_severity"}) \
        .withColumn("avg_severity", F.try_divide(F.col("sev_sum").cast("double"), F.col("sev_n"))).drop("sev_sum", "sev_n")


def score_groups(cells: DataFrame, group: list[str]) -> DataFrame:
    """``score_cells`` within groups of cells, for groups that are few, such as months.

    Every group's moments are one aggregated row, so a large group is never gathered in one task.
    ``cells`` should be materialized: it is read three times.
    """
    measures = ["crime_count", "avg_severity", "max_severity"]
    stats = cells.groupBy(*group).agg(*[F.struct(F.avg(m).alias("mean"), F.stddev_pop(m).alias("std"), F.min(m).alias("lo"),
                                                 F.max(m).alias("hi")).alias(f"_{m}") for m in measures])

    def z(m: str) -> Column:
        s = F.col(f"_{m}")
        return F.when((s["lo"] < s["hi"]) & F.col(m).isNotNull(), F.try_divide(F.col(m) - s["mean"], s["std"])).otherwise(0.0)

    raw = sum((F.lit(w) * F.coalesce(z(m), F.lit(0.0)) for m, w in zip(measures, SCORE_WEIGHTS)), F.lit(0.0))
    scored = cells.join(F.broadcast(stats), group).withColumn("_raw", raw).drop(*[f"_{m}" for m in measures])
    spread = scored.groupBy(*group).agg(F.min("_raw").alias("_lo"), F.max("_raw").alias("_hi"))
    score = F.when(F.col("_hi") > F.col("_lo"), (F.col("_raw") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))).otherwise(0.0)
    return scored.join(F.broadcast(spread), group).withColumn("risk_score", score).drop("_raw", "_lo", "_hi")


def zone_of(score="risk_score", tiers: str = THREE_TIER) -> Column:
    """Zone from the score rounded to 6 places; lower bounds are inclusive."""
    s = F.round(F.col(score) if isinstance(score, str) else score, 6)
    if tiers == THREE_TIER:
        return (F.when(s < 0.4, "low_risk").when(s < 0.7, "medium_risk").otherwise("high_risk"))
    if tiers == FIVE_TIER:
        return (F.when(s < 0.2, "safe").when(s < 0.4, "low_risk").when(s < 0.6, "medium_risk")
                .when(s < 0.8, "high_risk").otherwise("critical"))
    raise ValueError(f"unknown tier scheme: {tiers}")


def join_spread(rows: DataFrame, table: DataFrame, keys: list[str], copies: int = LOOKUP_COPIES) -> DataFrame:
    """Left join to a table of unique keys, by a shuffle that spreads the rows of a frequent key.

    The table is repeated ``copies`` times and each row meets one copy, chosen by a hash of the
    row. Rows without a key match nothing and are dealt out by their hash alone.
    """
    own = F.xxhash64(*[f.name for f in rows.schema if "map" not in f.dataType.simpleString()])
    left = rows.withColumn("_copy", F.when(F.greatest(*[F.isnull(k) for k in keys]), own).otherwise(F.pmod(own, F.lit(copies))))
    right = table.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)).cast("array<bigint>")))
    return left.join(right, [*keys, "_copy"], "left").drop("_copy")


def _spec_path(path: str) -> str:
    return f"{path.rstrip('/')}/spec"


class RiskGrid:
    """A built grid: its spec, the written cell table and how to join points to it."""

    def __init__(self, spark: SparkSession, path: str, spec: GridSpec | None, n_cells: int,
                 tiers: str, compat: bool):
        self.spark, self.path, self.spec = spark, path, spec
        self.n_cells, self.tiers, self.compat = n_cells, tiers, compat

    # -- building -----------------------------------------------------------------
    @classmethod
    def build(cls, spark: SparkSession, incidents: DataFrame, path: str, tiers: str = THREE_TIER,
              compat: bool = False, cell_degrees: float = DEFAULT_CELL_DEGREES) -> "RiskGrid":
        spec = fit_spec(incidents, cell_degrees)
        stats = None if spec is None else aggregate_cells(assign_cells(incidents, spec, compat))
        return cls.from_cell_stats(spark, stats, spec, path, tiers, compat)

    @classmethod
    def from_cell_stats(cls, spark: SparkSession, stats: DataFrame | None, spec: GridSpec | None, path: str,
                        tiers: str = THREE_TIER, compat: bool = False) -> "RiskGrid":
        """Score, classify and write unscored cell statistics (None for an empty grid)."""
        cells_path = f"{path.rstrip('/')}/cells"
        stats_path = f"{path.rstrip('/')}/cell_stats"
        if spec is None or stats is None:
            spark.createDataFrame([], CELL_TABLE_SCHEMA).write.parquet(cells_path)
        else:
            stats.write.parquet(stats_path)
            written = spark.read.parquet(stats_path)
            scored = score_cells(written).withColumn("risk_score", F.col("risk_score").cast("double"))
            scored = scored.withColumn("risk_zone", zone_of("risk_score", tiers))
            scored.write.parquet(cells_path)
        grid = cls(spark, path, spec, 0, tiers, compat)
        grid.n_cells = grid.cells().count()
        grid._write_spec()
        return grid

    @classmethod
    def rezoned(cls, base: "RiskGrid", path: str, tiers: str) -> "RiskGrid":
        """The same scored cells classified with another tier scheme (no re-aggregation).

        Scores do not depend on the tier scheme, so only the zone column is
        recomputed.
        """
        spark = base.spark
        cells = base.cells().withColumn("risk_zone", zone_of("risk_score", tiers))
        cells.write.parquet(f"{path.rstrip('/')}/cells")
        grid = cls(spark, path, base.spec, base.n_cells, tiers, base.compat)
        grid._write_spec()
        return grid

    def _write_spec(self) -> None:
        self.spark.createDataFrame([(json.dumps({"spec": asdict(self.spec) if self.spec else None,
                                                 "tiers": self.tiers, "compat": self.compat,
                                                 "n_cells": self.n_cells}),)], "spec string") \
            .coalesce(1).write.text(_spec_path(self.path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskGrid":
        meta = json.loads(spark.read.text(_spec_path(path)).first()[0])
        spec = GridSpec(**meta["spec"]) if meta["spec"] else None
        return cls(spark, path, spec, meta["n_cells"], meta["tiers"], meta["compat"])

    # -- reading ------------------------------------------------------------------
    def cells(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path.rstrip('/')}/cells")

    def typed_cells(self, incidents: DataFrame) -> DataFrame:
        """Cells with the type lists of the incidents the grid was built from."""
        if self.spec is None:
            return self.cells().withColumn("crime_types", F.lit(None).cast("array<string>"))
        types = type_lists(assign_cells(incidents, self.spec, self.compat))
        return self.cells().join(types, ["grid_lat", "grid_lon"], "left")

    def lookup_cells(self) -> DataFrame:
        """Lean cells for joins, broadcast when the cell count allows it."""
        lean = self.cells().select("grid_lat", "grid_lon", "center_lat", "center_lon",
                                   "risk_zone", "risk_score", "crime_count")
        return F.broadcast(lean) if self.n_cells <= BROADCAST_MAX_CELLS else lean

    # -- joining points -------------------------------------------------------------
    def locate(self, points: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
        """Attach grid_lat, grid_lon, risk_zone, risk_score and crime_count to every point.

        The point's indexes use the build formula against the build origin
        (or, in compatibility mode, truncation from the smallest centroid). A
        miss or an unusable coordinate answers 'unknown', 0.0 and 0.
        """
        if self.compat:
            pts = self._compat_indexes(points, lat, lon)
        elif self.spec is None:
            pts = (points.withColumn("grid_lat", F.lit(None).cast("long"))
                   .withColumn("grid_lon", F.lit(None).cast("long")))
        else:
            pts = with_cells(points, self.spec, lat, lon)
        cells = self.lookup_cells().select(
            "grid_lat", "grid_lon", F.col("risk_zone").alias("_zone"),
            F.col("risk_score").alias("_score"), F.col("crime_count").alias("_count"))
        joined = (pts.join(cells, ["grid_lat", "grid_lon"], "left") if self.n_cells <= BROADCAST_MAX_CELLS
                  else join_spread(pts, cells, ["grid_lat", "grid_lon"]))
        return (joined
                .withColumn("risk_zone", F.coalesce("_zone", F.lit("unknown")))
                .withColumn("risk_score", F.coalesce("_score", F.lit(0.0)))
                .withColumn("crime_count", F.coalesce("_count", F.lit(0).cast("long")))
                .drop("_zone", "_score", "_count"))

    def _compat_indexes(self, points: DataFrame, lat: str, lon: str) -> DataFrame:
        row = self.cells().agg(F.min("center_lat").alias("a"), F.min("center_lon").alias("b")).first()
        g = self.spec.cell_degrees if self.spec else DEFAULT_CELL_DEGREES

        def idx(c: str, base) -> Column:
            if base is None:
                return F.lit(None).cast("long")
            return F.when(usable(c), ((F.col(c) - F.lit(base)) / F.lit(g))).try_cast("long")

        return (points.withColumn("grid_lat", idx(lat, row["a"]))
                      .withColumn("grid_lon", idx(lon, row["b"])))
