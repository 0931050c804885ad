"""Random-forest risk classifier: fit, score, cross-validate, save and load by version.

A saved version is a folder holding the forest (MLlib format) and the fitted
feature state (one JSON record and the vocabularies), so a loaded model featurizes new rows
exactly as at training time. Versions are numbered through an append-only
registry table, which is also how the latest version is found.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georisk.operators.features import FEATURE_NAMES, MATRIX_COLUMNS, FeatureTransform
from georisk.session import new_run_dir, ship_package
from georisk.sources.versioned import if_written

FOREST_SETTINGS = {"numTrees": 100, "maxDepth": 10, "seed": 42, "featureSubsetStrategy": "sqrt", "maxBins": 64}
# Execution settings: split more nodes per pass over the data (fewer passes for
# depth-10 trees), and find each row's node anew in every pass: the trees are the
# same, and a row takes about 0.6 KB of memory, not 1.7 KB.
FOREST_EXECUTION = {"cacheNodeIds": False, "maxMemoryInMB": 1024}
# Rows that one task keeps in memory while a forest is fitted.
FOREST_TASK_ROWS = 250_000
# Forests are fitted side by side while their rows together stay below this; larger ones one after another.
SIDE_BY_SIDE_ROWS = 10_000_000
# Rows that agree in these columns take much the same way through the trees. Next to each other, they find the
# nodes in the processor's cache, which about halves the time of a fit. Columns with few values lead.
TREE_ORDER = ["severity_z", "encoded_crime_type", "hour_z", "is_weekend", "encoded_police_station", "month_z",
              "latitude_z", "longitude_z"]
MODEL_TYPE = "random_forest"
CLASSES = [0, 1]


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=MATRIX_COLUMNS, outputCol="features")


def forest_rows(matrix: DataFrame, label: str) -> DataFrame:
    """Features and label, spread so that no task holds many more than FOREST_TASK_ROWS rows, and like rows together.

    Files are cut by their size, which says little about the memory that their rows take in a fit.
    """
    rows = matrix.count()
    if rows > FOREST_TASK_ROWS:  # fewer are not worth a shuffle
        cores = matrix.sparkSession.sparkContext.defaultParallelism
        tasks = -(-rows // (FOREST_TASK_ROWS * cores)) * cores  # the same number for each core, so that none waits
        matrix = matrix.select(*MATRIX_COLUMNS, label).repartition(tasks).sortWithinPartitions(*TREE_ORDER)
    return _assembler().transform(matrix).select("features", F.col(label).cast("double").alias(label))


def fit_forest(matrix: DataFrame, label: str = "risk_label", **overrides) -> RandomForestClassificationModel:
    """Fit the forest on rows that already carry the 15 model columns."""
    settings = {**FOREST_SETTINGS, **FOREST_EXECUTION, **overrides}
    return RandomForestClassifier(featuresCol="features", labelCol=label, **settings).fit(forest_rows(matrix, label))


def _shares(counts: np.ndarray) -> np.ndarray:
    """Each row's shares of its sum; zeros stay zeros."""
    total = counts.sum(axis=1, keepdims=True)
    return np.divide(counts, total, out=np.zeros_like(counts), where=total != 0)


@lru_cache(maxsize=16)
def forest_nodes(spark: SparkSession, forest: RandomForestClassificationModel) -> Broadcast:
    """The forest as flat arrays for the tasks: of each node the feature, threshold, children and class shares.

    A leaf leads to itself. There are at most 2^11 nodes a tree, whatever the number of rows fitted.
    """
    path = new_run_dir(spark, "forest")
    forest.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").select(
        "treeID", "id", "leftChild", "rightChild", "impurityStats", F.col("split.featureIndex").alias("feature"),
        F.get("split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold")).toPandas().sort_values(["treeID", "id"])
    own = np.arange(len(nodes))
    tree = nodes["treeID"].to_numpy()
    roots = np.flatnonzero(np.diff(tree, prepend=-1))
    first = roots[np.cumsum(np.diff(tree, prepend=-1) > 0) - 1]
    leaf = nodes["leftChild"].to_numpy() < 0
    children = np.column_stack([np.where(leaf, own, first + nodes[c].to_numpy()) for c in ("leftChild", "rightChild")])
    return spark.sparkContext.broadcast({
        "roots": roots, "depth": int(forest.getOrDefault("maxDepth")), "children": children.ravel(),
        "feature": np.where(leaf, 0, nodes["feature"].to_numpy()), "threshold": nodes["threshold"].fillna(0.0).to_numpy(float),
        "shares": _shares(np.array(nodes["impurityStats"].tolist(), dtype=float))})


def class_probabilities(rows: np.ndarray, nodes: dict) -> np.ndarray:
    """Mean class shares of the leaves that each row reaches; all rows go down one tree together."""
    values, start = np.ascontiguousarray(rows).ravel(), np.arange(len(rows)) * rows.shape[1]
    feature, threshold, children, shares = (nodes[k] for k in ("feature", "threshold", "children", "shares"))
    votes = np.zeros((len(rows), shares.shape[1]))
    for root in nodes["roots"]:
        at = np.full(len(rows), root)
        for _ in range(nodes["depth"]):
            left = values.take(start + feature.take(at)) <= threshold.take(at)
            at = children.take(2 * at + ~left)
        votes += shares.take(at, axis=0)
    return _shares(votes)


def forest_scores(forest: RandomForestClassificationModel, matrix: DataFrame) -> DataFrame:
    """Add predicted (0/1), prediction, confidence, risk_score and safe_score.

    Scores are the class probabilities rounded half-to-even to 3 places;
    'risky' when its probability exceeds the safe one. They are those of the
    forest's own ``transform``, which sends rows through the trees one by one
    and takes several times as long.
    """
    ship_package(matrix.sparkSession)
    nodes = forest_nodes(matrix.sparkSession, forest)

    @F.pandas_udf("safe double, risky double")
    def probabilities(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            # A null feature (only in rows that a caller rejects anyway) counts as NaN.
            rows = np.column_stack([c.to_numpy(float) for c in columns])
            yield pd.DataFrame(class_probabilities(rows, nodes.value), columns=["safe", "risky"])

    scored = matrix.withColumn("_p", probabilities(*[F.col(c).cast("double") for c in MATRIX_COLUMNS]))
    out = (scored.withColumn("predicted", F.when(F.col("_p.risky") > F.col("_p.safe"), 1).otherwise(0))
           .withColumn("prediction", F.when(F.col("predicted") == 1, "risky").otherwise("safe"))
           .withColumn("confidence", F.bround(F.greatest("_p.safe", "_p.risky"), 3))
           .withColumn("risk_score", F.bround("_p.risky", 3))
           .withColumn("safe_score", F.bround("_p.safe", 3)))
    return out.drop("_p")


@dataclass
class RiskModel:
    """Fitted feature transform plus forest."""
    features: FeatureTransform
    forest: RandomForestClassificationModel

    @classmethod
    def fit(cls, train_rows: DataFrame, label: str = "risk_label", **overrides) -> "RiskModel":
        """Fit the feature transform and the forest on rows carrying the raw features."""
        ft = FeatureTransform().fit(train_rows)
        return cls(ft, fit_forest(ft.transform(train_rows), label, **overrides))

    def score(self, rows: DataFrame) -> DataFrame:
        """Score rows carrying the raw features (see ``features.with_raw_features``)."""
        return forest_scores(self.forest, self.features.transform(rows))

    def describe(self) -> dict:
        return {"model_type": MODEL_TYPE, "n_trees": self.forest.getNumTrees,
                "max_depth": int(self.forest.getOrDefault("maxDepth")), "classes": CLASSES,
                "feature_names": list(FEATURE_NAMES)}

    # -- persistence ------------------------------------------------------------------
    def save(self, spark: SparkSession, root: str, note: str = "") -> tuple[int, str]:
        """Save as the next version under ``root`` and record it in the registry."""
        version = next_version(spark, root)
        # A fresh folder per attempt: a save that failed before it was
        # registered leaves its files behind instead of blocking the version.
        path = f"{root.rstrip('/')}/v{version}-{uuid.uuid4().hex[:8]}"
        self.forest.write().save(f"{path}/forest")
        self.features.save(f"{path}/features")
        spark.createDataFrame([(version, path, note)], "version long, path string, note string") \
            .withColumn("created_at", F.current_timestamp()) \
            .write.mode("append").parquet(f"{root.rstrip('/')}/registry")
        return version, path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        return cls(FeatureTransform.load(spark, f"{path.rstrip('/')}/features"),
                   RandomForestClassificationModel.load(f"{path.rstrip('/')}/forest"))


def _registry(spark: SparkSession, root: str) -> DataFrame | None:
    return if_written(lambda: spark.read.parquet(f"{root.rstrip('/')}/registry"))


def next_version(spark: SparkSession, root: str) -> int:
    reg = _registry(spark, root)
    if reg is None:
        return 1
    top = reg.agg(F.max("version")).first()[0]
    return int(top or 0) + 1


def cross_validate(matrix: DataFrame, label: str = "risk_label", fold_col: str = "fold", folds: int = 5,
                   parallel: int = 5) -> list[dict]:
    """Fit a fresh forest on all folds but one and score the held-out fold, for each fold.

    The fits are independent Spark jobs and run concurrently if their rows fit in memory together.
    """
    sizes = {r[fold_col]: r["count"] for r in matrix.groupBy(fold_col).count().collect()}
    total = sum(sizes.values())

    def run(k: int) -> dict:
        train = matrix.where(F.col(fold_col) != k)
        test = matrix.where(F.col(fold_col) == k)
        forest = fit_forest(train, label)
        scored = forest_scores(forest, test)
        row = scored.agg(F.count(F.lit(1)).alias("n"),
                         F.count_if(F.col("predicted") == F.col(label)).alias("hit")).first()
        return {"fold": k, "train_rows": total - sizes.get(k, 0), "test_rows": int(row["n"]),
                "accuracy": (row["hit"] / row["n"]) if row["n"] else 0.0}

    with ThreadPoolExecutor(max_workers=max(1, parallel) if total * (folds - 1) <= SIDE_BY_SIDE_ROWS else 1) as pool:
        return list(pool.map(run, range(folds)))
