"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from georisk.session import work_root

# A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

# Tables up to this many rows (a few MB for the narrow rows they are used
# for) are sent to every executor; larger ones are joined by a shuffle.
BROADCAST_ROWS = 50_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, so no later step recomputes them."""
    work_root(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint()


def small_side(df: DataFrame) -> DataFrame:
    """A saved table, marked for broadcast only when its counted rows allow it."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
