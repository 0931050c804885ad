"""Model features: 15 columns per incident and a fitted, saveable transform.

Fitting reads one aggregate row of means, population deviations and ranges, and
numbers the distinct category values on Spark: a range sort gives each partition
a stretch of the values, and the sizes of the stretches before it give its first
code. The values stay in a table that is joined to encode rows, so neither the
driver nor one task holds a vocabulary, and featurizing never leaves the JVM.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from georisk.functions.geo import usable
from georisk.functions.incident import date_feature_columns, risk_label, time_feature_columns
from georisk.session import new_run_dir

FEATURE_NAMES = [
    "latitude", "longitude", "severity", "hour", "minute", "is_night", "is_evening", "is_morning",
    "is_afternoon", "day_of_week", "month", "day", "is_weekend", "encoded_crime_type",
    "encoded_police_station",
]
SCALED = ["latitude", "longitude", "severity", "hour", "minute", "day_of_week", "month", "day"]
CATEGORIES = {"crime_type": "encoded_crime_type", "police_station": "encoded_police_station"}
VOCABULARY_SCHEMA = "feature string, value string, code int"
# Vocabularies up to this size are broadcast to the rows; larger ones are joined by a shuffle.
BROADCAST_MAX_VALUES = 500_000
MATRIX_COLUMNS = [f"{c}_z" if c in SCALED else c for c in FEATURE_NAMES]


class NotFittedError(RuntimeError):
    """Raised when a feature transform is applied before it was fitted."""


def model_rows(incidents: DataFrame) -> DataFrame:
    """Rows a model can use: usable coordinates and a non-null severity."""
    return incidents.where(usable("latitude") & usable("longitude") & F.col("severity").isNotNull())


def with_raw_features(df: DataFrame) -> DataFrame:
    """Add time and date parts and the risk label to incident-shaped rows."""
    cols = {**time_feature_columns("time_str"), **date_feature_columns("date_str"), "risk_label": risk_label()}
    return df.drop(*cols).select("*", *[c.alias(n) for n, c in cols.items()])


def number_values(rows: DataFrame, path: str) -> DataFrame:
    """Writes every category's distinct values with codes 0..n-1 in code-point order: (feature, value, code)."""
    spark = rows.sparkSession
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in CATEGORIES])
    values = rows.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct()
    values.repartitionByRange("feature", "value").withColumn("stretch", F.spark_partition_id()) \
        .write.parquet(f"{path}/sorted")
    stretches = spark.read.parquet(f"{path}/sorted")
    before = Window.partitionBy("feature").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    first = stretches.groupBy("feature", "stretch").agg(F.count(F.lit(1)).alias("n")) \
        .select("feature", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("feature", "stretch").orderBy("value")) - 1
    # One row per stretch and feature, so this side is always small.
    stretches.withColumn("place", place).join(F.broadcast(first), ["feature", "stretch"]) \
        .select("feature", "value", (F.col("first") + F.col("place")).cast("int").alias("code")) \
        .write.parquet(f"{path}/values")
    return spark.read.schema(VOCABULARY_SCHEMA).parquet(f"{path}/values")


@dataclass
class FeatureState:
    means: dict = field(default_factory=dict)
    stds: dict = field(default_factory=dict)
    constant: dict = field(default_factory=dict)
    vocabulary_sizes: dict = field(default_factory=dict)
    rows: int = 0


class FeatureTransform:
    """Standardize eight columns, encode two categories and assemble the feature row."""

    def __init__(self, state: FeatureState | None = None, vocabulary: DataFrame | None = None):
        self.state, self.vocabulary = state, vocabulary

    @property
    def fitted(self) -> bool:
        return self.state is not None

    def fit(self, rows: DataFrame) -> "FeatureTransform":
        """Fit on rows that already carry the raw features (see ``with_raw_features``)."""
        aggs = [F.count(F.lit(1)).alias("_n")]
        for c in SCALED:
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"{c}_mean"), F.stddev_pop(x).alias(f"{c}_std"),
                     F.min(x).alias(f"{c}_min"), F.max(x).alias(f"{c}_max")]
        row = rows.agg(*aggs).first().asDict()
        self.vocabulary = number_values(rows, new_run_dir(rows.sparkSession, "vocabulary"))
        sizes = {r["feature"]: r["count"] for r in self.vocabulary.groupBy("feature").count().collect()}
        self.state = FeatureState(
            means={c: row[f"{c}_mean"] for c in SCALED},
            stds={c: row[f"{c}_std"] for c in SCALED},
            constant={c: row[f"{c}_min"] == row[f"{c}_max"] for c in SCALED},
            vocabulary_sizes=sizes, rows=int(row["_n"]))
        return self

    def _require(self) -> FeatureState:
        if self.state is None:
            raise NotFittedError("the feature transform must be fitted before it is applied")
        return self.state

    def encode(self, df: DataFrame) -> DataFrame:
        """Category codes: position in the sorted vocabulary; null or unseen values get 0."""
        st = self._require()
        for c, out in CATEGORIES.items():
            size = st.vocabulary_sizes.get(c, 0)
            if not size:
                df = df.withColumn(out, F.lit(0))
                continue
            codes = self.vocabulary.where(F.col("feature") == c).select(F.col("value").alias("_value"), F.col("code").alias("_code"))
            codes = F.broadcast(codes) if size <= BROADCAST_MAX_VALUES else codes
            df = df.join(codes, df[c] == F.col("_value"), "left") \
                .withColumn(out, F.coalesce("_code", F.lit(0)).cast("int")).drop("_value", "_code")
        return df

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the 15 model columns (scaled ones with suffix ``_z``)."""
        st = self._require()
        df = self.encode(df)
        for c in SCALED:
            std = st.stds.get(c)
            if st.constant.get(c) or not std or st.means.get(c) is None:
                z = F.lit(0.0)
            else:
                z = (F.col(c).cast("double") - F.lit(st.means[c])) / F.lit(std)
            df = df.withColumn(f"{c}_z", z)
        return df

    def save(self, path: str) -> None:
        """Write means, deviations and vocabularies under a new folder."""
        st = self._require()
        spark = self.vocabulary.sparkSession
        self.vocabulary.write.parquet(f"{path}/vocabulary")
        spark.createDataFrame([(json.dumps(asdict(st)),)], "state string").coalesce(1).write.text(f"{path}/state")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureTransform":
        state = FeatureState(**json.loads(spark.read.text(f"{path}/state").first()[0]))
        return cls(state, spark.read.schema(VOCABULARY_SCHEMA).parquet(f"{path}/vocabulary"))
