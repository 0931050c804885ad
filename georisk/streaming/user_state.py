"""One row per user carried from batch to batch, of which a batch reads and writes its own users' only.

Each batch adds a small table with its users' newest rows, dealt to folders by a
hash of the user. A later batch reads the folders of its users and takes each
one's row of the latest batch. After ``MERGE_AFTER`` batches these tables are
merged into one, so that no batch has to look through a long history.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from georisk.streaming.commit_log import CommitLog

FOLDERS = 256
MERGE_AFTER = 100


def user_folder() -> Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(FOLDERS)).cast("int")


class UserState:
    def __init__(self, log: CommitLog, schema: T.StructType):
        self.log, self.columns = log, schema.names
        self.schema = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType()),
                                    T.StructField("folder", T.IntegerType())])

    def _tables(self) -> tuple[dict, list[str]]:
        """What was merged last, and the tables of the batches since."""
        merged = json.loads(self.log.latest_note() or "{}") or {"path": None, "until": -1}
        since = self.log.committed().where(F.col("batch_id") > merged["until"]).select("batch_id", "attempt").distinct().collect()
        return merged, [self.log.folder("carried", r["batch_id"], r["attempt"]) for r in since]

    def _newest(self, merged: dict, paths: list[str], folders: list[int] | None = None) -> DataFrame | None:
        """The latest batch's row of each user, in all folders or in these."""
        # Merged rows are as old as the last batch among them, not as the batch that merged them.
        parts = [("carried", paths, F.col("batch_id"))] if paths else []
        parts += [("merged", [merged["path"]], F.lit(merged["until"]))] if merged["path"] else []
        rows = None
        for table, found, age in parts:
            part = self.log.spark.read.schema(self.schema).option("basePath", f"{self.log.root}/{table}").parquet(*found) \
                .withColumn("batch_id", age.cast("long"))
            part = part if folders is None else part.where(F.col("folder").isin(folders))
            rows = part if rows is None else rows.unionByName(part)
        if rows is None:
            return None
        return rows.groupBy("user_id").agg(F.max_by(F.struct(*self.columns), "batch_id").alias("row")).select("row.*")

    def of(self, batch: DataFrame) -> DataFrame | None:
        """The carried rows of the batch's users."""
        merged, paths = self._tables()
        users = batch.select(F.col("user_id").alias("_user")).distinct()
        folders = [r[0] for r in batch.select(user_folder()).distinct().collect()]
        rows = self._newest(merged, paths, folders)
        return None if rows is None else rows.join(users, F.col("user_id").eqNullSafe(F.col("_user")), "left_semi")

    def carry(self, rows: DataFrame, batch_id: int, attempt: str) -> str:
        """Write the newest rows of a batch's users; returns the note to commit the batch with."""
        merged, paths = self._tables()
        if len(paths) >= MERGE_AFTER:
            self.log.write(self._newest(merged, paths).withColumn("folder", user_folder()), "merged", batch_id, attempt, "folder")
            merged = {"path": self.log.folder("merged", batch_id, attempt), "until": batch_id - 1}
        self.log.write(rows.withColumn("folder", user_folder()), "carried", batch_id, attempt, "folder")
        return json.dumps(merged)
