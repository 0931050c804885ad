"""Keeps the saved grid and model up to date with the incident records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from georisk.plans.common import save_grid
from georisk.plans.model import save_training
from georisk.sources.saved import SavedVersions


def refresh_risk_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild grid and model if the incident records have changed since both were saved; lookup and scoring jobs load them.

    One row per artifact: its newest version, the records it was built from and whether it was kept.
    """
    versions = SavedVersions(spark, data_dir)
    state, artifacts = versions.state(), ("grid", "model")
    saved = {a: versions.newest(a) for a in artifacts}
    reused = all(v and v["fingerprint"] == state["fingerprint"] for v in saved.values())
    if not reused:
        save_grid(spark, data_dir, state)
        save_training(spark, data_dir, state)
        saved = {a: versions.newest(a) for a in artifacts}
    return spark.createDataFrame([(a, v["version"], v["source_rows"], reused) for a, v in saved.items()],
                                 "artifact string, version bigint, source_rows bigint, reused boolean")
