"""Versions of what was built from a table (a grid, a model), which any process can load.

A version is a row of an append-only registry under the shared working folder,
written after everything it points to; a run that fails leaves the earlier
versions in use. A version is current while the table holds the rows it was built
from, whatever their order and the files they lie in.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georisk.session import work_root
from georisk.sources.tables import read_table, table_files
from georisk.sources.versioned import if_written

REGISTRY_SCHEMA = ("artifact string, version bigint, path string, files string, fingerprint string, source_rows bigint, "
                   "details string, saved_at timestamp")


def fingerprint(df: DataFrame) -> str:
    """Row count and two sums of row hashes: equal for the same rows in any order, repeats counted."""
    # Hashes pass over nulls, so which columns are null is hashed as well.
    columns = [*df.columns, F.concat(*[F.isnull(c).cast("string") for c in df.columns])]
    sums = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)")) for seed in (1, 2)]
    return ":".join(str(x) for x in df.agg(F.count(F.lit(1)), *sums).first())


class SavedVersions:
    """The versions built from one table of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, table: str = "crime_records"):
        self.spark, self.data_dir, self.table = spark, data_dir, table
        self.root = service_dir(spark, data_dir)

    def newest(self, artifact: str) -> dict | None:
        """The newest version with its details, or None."""
        rows = if_written(lambda: self.spark.read.schema(REGISTRY_SCHEMA).parquet(f"{self.root}/registry"))
        row = None if rows is None else rows.where(F.col("artifact") == artifact).orderBy(F.desc("version"), F.desc("saved_at")).first()
        return None if row is None else {**row.asDict(), "details": json.loads(row["details"])}

    def state(self) -> dict:
        """What the table holds now; taken before a build, so that a change during the build is noticed later."""
        return {"files": table_files(self.spark, self.data_dir, self.table),
                "fingerprint": fingerprint(read_table(self.spark, self.data_dir, self.table))}

    def current(self, artifact: str, files: str) -> dict | None:
        """The newest version if it was built from the rows the table has now; ``files`` is the table's present state."""
        found = self.newest(artifact)
        if found is None or found["files"] == files:
            return found
        return found if found["fingerprint"] == self.state()["fingerprint"] else None

    def add(self, artifact: str, path: str, state: dict, source_rows: int, details: dict | None = None) -> int:
        """Put what was written to ``path`` into use as the next version."""
        newest = self.newest(artifact)
        version = newest["version"] + 1 if newest else 1
        row = (artifact, version, path, state["files"], state["fingerprint"], source_rows, json.dumps(details or {}))
        self.spark.createDataFrame([row], REGISTRY_SCHEMA.rsplit(",", 1)[0]).withColumn("saved_at", F.current_timestamp()) \
            .coalesce(1).write.mode("append").parquet(f"{self.root}/registry")
        return version


def service_dir(spark: SparkSession, data_dir: str) -> str:
    """The shared folder that every job over a data folder keeps its lasting tables in."""
    return f"{work_root(spark)}/georisk/service-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"
