"""Exactly-once output for ``foreachBatch`` jobs without deleting anything.

Each attempt at a micro-batch writes its rows to a new folder
``<table>/batch_id=<n>/attempt=a-<id>``; after all of a batch's tables are
written, one row (batch_id, attempt) is appended to the commit table.
Readers keep only committed attempts, so a batch replayed after a failure
(Structured Streaming replays uncommitted batches) is counted once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georisk.sources.versioned import if_written

COMMIT_SCHEMA = "batch_id bigint, attempt string, note string"


class CommitLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.path = f"{self.root}/_commits"

    def committed(self) -> DataFrame:
        found = if_written(lambda: self.spark.read.schema(COMMIT_SCHEMA).parquet(self.path))
        return self.spark.createDataFrame([], COMMIT_SCHEMA) if found is None else found

    def is_committed(self, batch_id: int) -> bool:
        return self.committed().where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def new_attempt(self) -> str:
        return uuid.uuid4().hex[:16]

    def folder(self, table: str, batch_id: int, attempt: str) -> str:
        # The letter keeps an id such as 12345678e1234567 from being read as a number.
        return f"{self.root}/{table}/batch_id={batch_id}/attempt=a-{attempt}"

    def write(self, df: DataFrame, table: str, batch_id: int, attempt: str, *parts: str) -> None:
        df.write.partitionBy(*parts).parquet(self.folder(table, batch_id, attempt))

    def commit(self, batch_id: int, attempt: str, note: str = "") -> None:
        self.spark.createDataFrame([(batch_id, attempt, note)], COMMIT_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(self.path)

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """Rows of committed attempts of ``table`` (empty when nothing is committed)."""
        df = if_written(lambda: self.spark.read.parquet(f"{self.root}/{table}"))
        if df is None:
            if schema is None:
                raise FileNotFoundError(f"no table {table} under {self.root}")
            return self.spark.createDataFrame([], schema)
        keys = self.committed().select("batch_id", F.concat(F.lit("a-"), "attempt").alias("attempt"))
        df = df.withColumn("batch_id", F.col("batch_id").cast("long")).withColumn("attempt", F.col("attempt").cast("string"))
        return df.join(keys, ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")

    def latest_note(self) -> str | None:
        row = self.committed().orderBy(F.desc("batch_id")).select("note").first()
        return row["note"] if row else None
