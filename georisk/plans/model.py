"""Training jobs: features, split, forest, evaluation, cross-validation, scoring and persistence.

``train_for`` gives the saved model of the incident records, whichever process
trained it. If the records have changed, it trains anew: profile, split, fit the
features on the train split, fit the forest, evaluate on the test split,
cross-validate on the test folds, write the evaluation record and save all of it
as a new version. The other jobs read what it wrote.
"""

from __future__ import annotations

import statistics
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georisk.operators import features as FT
from georisk.operators import metrics as M
from georisk.operators.model import SIDE_BY_SIDE_ROWS, RiskModel, cross_validate as _cross_validate, fit_forest, forest_scores
from georisk.operators.split import stratified_split as _split
from georisk.plans.common import incidents
from georisk.plans.profile import incident_profile
from georisk.session import new_run_dir
from georisk.sources.saved import SavedVersions
from georisk.sources.tables import table_files

_LOCK = threading.Lock()
_RUNS: dict[tuple, "TrainingRun"] = {}


@dataclass
class TrainingRun:
    run_dir: str
    model: RiskModel
    model_path: str
    train_rows: int
    test_rows: int
    counts: dict = field(default_factory=dict)
    cv: list = field(default_factory=list)

    @property
    def accuracy(self) -> float:
        c = self.counts
        return (c["tn"] + c["tp"]) / self.test_rows if self.test_rows else 0.0

    @property
    def cv_scores(self) -> list[float]:
        return [f["accuracy"] for f in sorted(self.cv, key=lambda f: f["fold"])]

    @property
    def cv_mean(self) -> float:
        return statistics.fmean(self.cv_scores) if self.cv else 0.0

    @property
    def cv_std(self) -> float:
        return statistics.pstdev(self.cv_scores) if self.cv else 0.0


def split_rows(inc: DataFrame) -> DataFrame:
    """Model rows with raw features, label, split and fold."""
    return _split(FT.with_raw_features(FT.model_rows(inc)))


def train(spark: SparkSession, inc: DataFrame, run_dir: str) -> TrainingRun:
    """Train, evaluate, cross-validate and save; every intermediate table is written under ``run_dir``."""
    split_rows(inc).write.parquet(f"{run_dir}/split")
    split = spark.read.parquet(f"{run_dir}/split")
    train_part = split.where(F.col("split") == "train")
    features = FT.FeatureTransform().fit(train_part)
    features.transform(split.where(F.col("split") == "test")).write.parquet(f"{run_dir}/test_matrix")
    test_matrix = spark.read.parquet(f"{run_dir}/test_matrix")
    # The main forest and the five cross-validation forests are independent
    # jobs; they share the cluster if their rows fit in memory together. The
    # folds' forests have about as many rows as the main one.
    with ThreadPoolExecutor(max_workers=2 if 2 * features.state.rows <= SIDE_BY_SIDE_ROWS else 1) as pool:
        main = pool.submit(fit_forest, features.transform(train_part))
        folds = pool.submit(_cross_validate, test_matrix)
        model = RiskModel(features, main.result())
        cv = folds.result()
    forest_scores(model.forest, test_matrix).write.parquet(f"{run_dir}/test_scores")
    counts = M.prediction_counts(spark.read.parquet(f"{run_dir}/test_scores")).first().asDict()
    _, path = model.save(spark, f"{run_dir}/models", note="initial training")
    n = split.groupBy("split").count().collect()
    sizes = {r["split"]: r["count"] for r in n}
    run = TrainingRun(run_dir, model, path, sizes.get("train", 0), sizes.get("test", 0), counts, cv)
    evaluation_record(spark, run).coalesce(1).write.json(f"{run_dir}/evaluation")
    return run


def save_training(spark: SparkSession, data_dir: str, state: dict) -> tuple[TrainingRun, int]:
    """Profile the incidents, train on them and put the model into use as a new version."""
    run_dir = new_run_dir(spark, "training")
    incident_profile(spark, data_dir).write.parquet(f"{run_dir}/profile")
    run = train(spark, incidents(spark, data_dir), run_dir)
    details = {k: v for k, v in run.__dict__.items() if k != "model"}
    return run, SavedVersions(spark, data_dir).add("model", run.model_path, state, run.train_rows + run.test_rows, details)


def train_for(spark: SparkSession, data_dir: str) -> TrainingRun:
    """The training run over ``data_dir``'s incident records: the saved version if it is current, else a new one."""
    files = table_files(spark, data_dir, "crime_records")
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), files)
    with _LOCK:
        if key not in _RUNS:
            versions = SavedVersions(spark, data_dir)
            found = versions.current("model", files)
            _RUNS[key] = TrainingRun(model=RiskModel.load(spark, found["path"]), **found["details"]) if found \
                else save_training(spark, data_dir, versions.state())[0]
        return _RUNS[key]


def evaluation_record(spark: SparkSession, run: TrainingRun) -> DataFrame:
    """One nested record: accuracy, report rows, confusion matrix, fold scores, mean and spread."""
    c = run.counts
    report = M.classification_report(M.counts_frame(spark, c["tn"], c["fp"], c["fn"], c["tp"]))
    order = F.array(*[F.lit(x) for x in ["safe", "risky", "accuracy", "macro avg", "weighted avg"]])
    packed = report.agg(F.collect_list(F.struct("*")).alias("rows")).select(
        F.array_sort("rows", lambda a, b: (F.array_position(order, a["class_name"])
                                           - F.array_position(order, b["class_name"])).cast("int")).alias("report"))
    return packed.select(
        F.lit(run.accuracy).alias("accuracy"), "report",
        F.array(F.array(F.lit(c["tn"]), F.lit(c["fp"])), F.array(F.lit(c["fn"]), F.lit(c["tp"])))
         .cast("array<array<bigint>>").alias("confusion_matrix"),
        F.array(*[F.lit(float(x)) for x in run.cv_scores]).cast("array<double>").alias("cv_scores"),
        F.lit(run.cv_mean).alias("cv_mean"), F.lit(run.cv_std).alias("cv_std"))


EVALUATION_SCHEMA = ("accuracy double, report array<struct<class_name:string,precision:double,recall:double,"
                     "f1:double,support:bigint>>, confusion_matrix array<array<bigint>>, cv_scores array<double>, "
                     "cv_mean double, cv_std double")


# -- jobs -----------------------------------------------------------------------------------

def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = FT.with_raw_features(FT.model_rows(incidents(spark, data_dir)))
    ft = FT.FeatureTransform().fit(rows)
    ft.save(new_run_dir(spark, "features"))
    return ft.vocabulary


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 features and label of every usable incident, with the transform fitted on all of them."""
    rows = FT.with_raw_features(FT.model_rows(incidents(spark, data_dir)))
    ft = FT.FeatureTransform().fit(rows)
    ft.save(new_run_dir(spark, "features"))
    return ft.transform(rows).select("crime_id", *FT.MATRIX_COLUMNS, "risk_label")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(incidents(spark, data_dir)).select("crime_id", "risk_label", "split", "fold")


def train_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train end to end; one row of split sizes, test counts, accuracy and fold statistics."""
    run = train_for(spark, data_dir)
    c = run.counts
    return spark.createDataFrame(
        [(run.train_rows, run.test_rows, float(run.accuracy), c["tn"], c["fp"], c["fn"], c["tp"],
          float(run.cv_mean), float(run.cv_std))],
        "train_rows bigint, test_rows bigint, accuracy double, tn bigint, fp bigint, fn bigint, tp bigint, "
        "cv_mean double, cv_std double")


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    run = train_for(spark, data_dir)
    d = run.model.describe()
    return spark.createDataFrame(
        [(d["model_type"], d["n_trees"], d["max_depth"], d["classes"], d["feature_names"], run.train_rows)],
        "model_type string, n_trees int, max_depth int, classes array<int>, feature_names array<string>, "
        "train_rows bigint")


def score_incidents(model: RiskModel, inc: DataFrame) -> DataFrame:
    return model.score(FT.with_raw_features(FT.model_rows(inc)))


def predict_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    run = train_for(spark, data_dir)
    return score_incidents(run.model, incidents(spark, data_dir)).select(
        "crime_id", "prediction", "confidence", "risk_score", "safe_score")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    run = train_for(spark, data_dir)
    rows = [(f["fold"], f["train_rows"], f["test_rows"], float(f["accuracy"]), float(run.cv_mean), float(run.cv_std))
            for f in sorted(run.cv, key=lambda f: f["fold"])]
    return spark.createDataFrame(rows, "fold int, train_rows bigint, test_rows bigint, accuracy double, "
                                       "cv_mean double, cv_std double")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    run = train_for(spark, data_dir)
    return M.confusion_matrix(spark.read.parquet(f"{run.run_dir}/test_scores"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    cm = confusion_matrix(spark, data_dir)
    return M.classification_report(M.matrix_counts(cm))


def export_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The evaluation written as one JSON record to a new folder, read back."""
    run = train_for(spark, data_dir)
    out = new_run_dir(spark, "evaluation")
    evaluation_record(spark, run).coalesce(1).write.mode("errorifexists").json(out)
    return spark.read.schema(EVALUATION_SCHEMA).json(out)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the model in memory and of the same model saved as a new version and loaded back.

    Both models score the same rows in one plan (the reloaded one on the
    first one's output), so the comparison needs no join.
    """
    run = train_for(spark, data_dir)
    _, path = run.model.save(spark, f"{run.run_dir}/models", note="round trip")
    reloaded = RiskModel.load(spark, path)
    rows = FT.with_raw_features(FT.model_rows(incidents(spark, data_dir)))
    first = run.model.score(rows).withColumnsRenamed({"prediction": "_p1", "risk_score": "_r1"}) \
        .drop("confidence", "safe_score", "predicted")
    both = reloaded.score(first)
    return both.select(
        "crime_id", F.col("_p1").alias("prediction"), F.col("_r1").alias("risk_score"),
        F.col("prediction").alias("prediction_reloaded"), F.col("risk_score").alias("risk_score_reloaded"),
        (F.col("_p1").eqNullSafe(F.col("prediction")) & F.col("_r1").eqNullSafe(F.col("risk_score"))).alias("same"))


# Reference SQL (DuckDB dialect, tables as views under their names) stating the same results.

ENCODE_CATEGORIES_SQL = """
WITH r AS (SELECT crime_type, police_station FROM crime_records
           WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
             AND severity IS NOT NULL),
v AS (SELECT DISTINCT 'crime_type' AS feature, crime_type AS value FROM r WHERE crime_type IS NOT NULL
      UNION ALL SELECT DISTINCT 'police_station', police_station FROM r WHERE police_station IS NOT NULL)
SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS INTEGER) AS code FROM v"""


def _feature_matrix_sql() -> str:
    from georisk.plans.profile import _DATE_SQL, _HOUR_SQL, _LABEL_SQL, _TIME_OK_SQL
    scaled = ["latitude", "longitude", "severity", "hour", "minute", "day_of_week", "month", "day"]
    stats = ", ".join(f"avg({c}) AS {c}_m, stddev_pop({c}) AS {c}_s, min({c}) AS {c}_lo, max({c}) AS {c}_hi"
                      for c in scaled)
    z = ", ".join(f"CASE WHEN {c}_lo = {c}_hi OR {c}_s = 0 THEN 0.0 ELSE ({c} - {c}_m) / {c}_s END AS {c}_z"
                  for c in scaled)
    return f"""
WITH base AS (
  SELECT crime_id, crime_type, police_station, latitude, longitude, severity, {_HOUR_SQL} AS h,
         CASE WHEN {_TIME_OK_SQL} THEN TRY_CAST(split_part(time_str, ':', 2) AS INTEGER) END AS mi,
         {_DATE_SQL} AS d, {_LABEL_SQL} AS risk_label
  FROM crime_records
  WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
    AND severity IS NOT NULL),
r AS (SELECT base.*, coalesce(h, 12) AS hour, coalesce(mi, 0) AS minute,
             CASE WHEN h >= 22 OR h <= 6 THEN 1 ELSE 0 END AS is_night,
             CASE WHEN h BETWEEN 18 AND 21 THEN 1 ELSE 0 END AS is_evening,
             CASE WHEN h BETWEEN 6 AND 11 THEN 1 ELSE 0 END AS is_morning,
             CASE WHEN h BETWEEN 12 AND 17 THEN 1 ELSE 0 END AS is_afternoon,
             coalesce(isodow(d) - 1, 0) AS day_of_week, coalesce(month(d), 1) AS month, coalesce(day(d), 1) AS day,
             CASE WHEN isodow(d) - 1 >= 5 THEN 1 ELSE 0 END AS is_weekend
      FROM base),
st AS (SELECT {stats} FROM r),
voc AS ({ENCODE_CATEGORIES_SQL})
SELECT crime_id, latitude_z, longitude_z, severity_z, hour_z, minute_z, is_night, is_evening, is_morning,
       is_afternoon, day_of_week_z, month_z, day_z, is_weekend,
       CAST(coalesce(t.code, 0) AS INTEGER) AS encoded_crime_type,
       CAST(coalesce(p.code, 0) AS INTEGER) AS encoded_police_station, risk_label
FROM (SELECT r.*, {z} FROM r, st) x
LEFT JOIN voc t ON t.feature = 'crime_type' AND t.value = x.crime_type
LEFT JOIN voc p ON p.feature = 'police_station' AND p.value = x.police_station"""


FEATURE_MATRIX_SQL = _feature_matrix_sql()
