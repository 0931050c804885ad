"""Metrics golden, split invariants and model invariants."""

import pytest
from pyspark.sql import functions as F
from georisk.operators import model as OM
from georisk.operators.features import FeatureTransform, NotFittedError, model_rows, with_raw_features
from georisk.plans import model as PM


def test_fold_statistics():
    import statistics
    folds = [0.89375, 0.885, 0.91, 0.8775, 0.90375]
    assert statistics.fmean(folds) == pytest.approx(0.894)
    assert statistics.pstdev(folds) == pytest.approx(0.011869, abs=1e-6)


def test_unfitted_transform_fails(spark):
    df = spark.createDataFrame([("Theft",)], "crime_type string")
    with pytest.raises(NotFittedError):
        FeatureTransform().transform(df)


def test_unseen_category_gets_zero(spark):
    rows = spark.createDataFrame([("Assault", "A PS"), ("Theft", "B PS")], "crime_type string, police_station string")
    ft = FeatureTransform().fit(rows.withColumn("latitude", F.lit(1.0)).withColumn("longitude", F.lit(1.0))
                                .withColumn("severity", F.lit(1)).withColumn("hour", F.lit(1))
                                .withColumn("minute", F.lit(1)).withColumn("day_of_week", F.lit(1))
                                .withColumn("month", F.lit(1)).withColumn("day", F.lit(1)))
    probe = spark.createDataFrame([("Theft", None), ("Loitering", "B PS")], "crime_type string, police_station string")
    got = [tuple(r) for r in ft.encode(probe).select("encoded_crime_type", "encoded_police_station").collect()]
    assert got == [(1, 0), (0, 1)]


def test_trained_model_invariants(spark, sf001):
    run = PM.train_for(spark, sf001)
    assert run.accuracy >= 0.85
    majority = max(run.counts["tn"] + run.counts["fp"], run.counts["fn"] + run.counts["tp"]) / run.test_rows
    assert run.accuracy > majority
    scored = PM.predict_risk(spark, sf001)
    bad = scored.where(F.abs(F.col("risk_score") + F.col("safe_score") - 1) > 0.001).count()
    assert bad == 0
    hits = scored.join(PM.stratified_split(spark, sf001).select("crime_id", "risk_label").dropDuplicates(["crime_id"]),
                       "crime_id").where(
        (F.col("prediction") == "risky") == (F.col("risk_label") == 1)).count()
    assert hits >= 0.85 * scored.count()
    one = scored.limit(1).collect()[0]
    inc = spark.read.parquet(f"{sf001}/crime_records.parquet").where(F.col("crime_id") == one["crime_id"]).limit(1)
    alone = PM.score_incidents(run.model, inc).first()
    assert (alone["prediction"], alone["risk_score"]) == (one["prediction"], one["risk_score"])
    assert PM.model_roundtrip(spark, sf001).where(~F.col("same")).count() == 0
    cv = PM.cross_validate(spark, sf001).collect()
    assert sum(r["test_rows"] for r in cv) == run.test_rows
    assert all(r["train_rows"] + r["test_rows"] == run.test_rows for r in cv)


def test_forest_rows_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(OM, "FOREST_TASK_ROWS", 100)
    matrix = spark.range(3000).coalesce(1).select(*[F.col("id").cast("double").alias(c) for c in OM.MATRIX_COLUMNS], (F.col("id") % 2).alias("y"))
    sizes = OM.forest_rows(matrix, "y").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 3000
    assert max(r["count"] for r in sizes) <= 150


def test_like_rows_of_a_large_forest_lie_together(spark, monkeypatch):
    monkeypatch.setattr(OM, "FOREST_TASK_ROWS", 100)
    matrix = spark.range(1000).select(*[((F.col("id") * 7919) % (i + 3)).cast("double").alias(c) for i, c in enumerate(OM.MATRIX_COLUMNS)],
                                      (F.col("id") % 2).alias("y"))
    places = [OM.MATRIX_COLUMNS.index(c) for c in OM.TREE_ORDER]
    parts = OM.forest_rows(matrix, "y").rdd.map(lambda r: [float(x) for x in r["features"].toArray()]).glom().collect()
    assert sum(len(part) for part in parts) == 1000
    assert len(parts) % spark.sparkContext.defaultParallelism == 0
    for part in parts:
        keys = [[row[i] for i in places] for row in part]
        assert keys == sorted(keys)


def test_rows_go_through_the_forest_together_and_score_as_in_its_own_transform(spark):
    matrix = spark.range(500).select("id", *[((F.col("id") * (i + 3)) % 17).cast("double").alias(c) for i, c in enumerate(OM.MATRIX_COLUMNS)],
                                     (F.xxhash64("id") % 3 == 0).cast("int").alias("y"))
    forest = OM.fit_forest(matrix, "y", numTrees=7)
    scored = OM.forest_scores(forest, matrix)
    assert "ArrowEvalPython" in scored._jdf.queryExecution().executedPlan().toString()
    want = {r["id"]: r["probability"] for r in forest.transform(OM._assembler().transform(matrix)).collect()}
    rows = scored.collect()
    assert len(rows) == 500 and len({r["risk_score"] for r in rows}) > 5
    for r in rows:
        safe, risky = want[r["id"]]
        assert (r["safe_score"], r["risk_score"], r["confidence"]) == (round(safe, 3), round(risky, 3), round(max(safe, risky), 3))
        assert (r["predicted"], r["prediction"]) == ((1, "risky") if risky > safe else (0, "safe"))


def test_rows_keep_no_node_ids_in_a_fit(spark):
    matrix = spark.range(400).coalesce(1).select(*[((F.col("id") * (i + 3)) % 17).cast("double").alias(c) for i, c in enumerate(OM.MATRIX_COLUMNS)],
                                                 (F.col("id") % 17 > 8).cast("int").alias("y"))
    forest = OM.fit_forest(matrix, "y", numTrees=5)
    assert not forest.getOrDefault("cacheNodeIds")
    kept = OM.fit_forest(matrix, "y", numTrees=5, cacheNodeIds=True)
    assert forest.toDebugString.split("\n")[1:] == kept.toDebugString.split("\n")[1:]


def test_large_forests_are_fitted_one_after_another(spark, monkeypatch):
    matrix = spark.range(200).select(*[F.col("id").cast("double").alias(c) for c in OM.MATRIX_COLUMNS],
                                     (F.col("id") > 99).cast("int").alias("risk_label"), (F.col("id") % 5).cast("int").alias("fold"))
    fit, running, most = OM.fit_forest, [], []

    def counted(*args):
        running.append(1)
        most.append(len(running))
        try:
            return fit(*args, numTrees=2)
        finally:
            running.pop()

    monkeypatch.setattr(OM, "fit_forest", counted)
    monkeypatch.setattr(OM, "SIDE_BY_SIDE_ROWS", 100)
    found = OM.cross_validate(matrix)
    assert max(most) == 1
    assert [(f["train_rows"], f["test_rows"]) for f in found] == [(160, 40)] * 5
