"""Tables that are replaced by publishing a new version, never by deleting files.

Each publish writes the rows to a new folder ``<table>/version=<id>`` and then
appends one row to ``<table>/_published``; readers take the latest published
version. Rerunning a job therefore leaves the table with the same rows (not
twice as many), a half-written version is never read, and nothing is removed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTER_SCHEMA = "path string, published_ms bigint"


def if_written(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if its path holds no table yet; any other error is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def publish(df: DataFrame, table_dir: str) -> str:
    spark = df.sparkSession
    stamp = int(time.time() * 1000)
    path = f"{table_dir.rstrip('/')}/version={stamp}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    spark.createDataFrame([(path, stamp)], POINTER_SCHEMA).coalesce(1) \
        .write.mode("append").parquet(f"{table_dir.rstrip('/')}/_published")
    return path


def current_path(spark: SparkSession, table_dir: str) -> str | None:
    pointers = if_written(lambda: spark.read.schema(POINTER_SCHEMA).parquet(f"{table_dir.rstrip('/')}/_published"))
    if pointers is None:
        return None
    row = pointers.orderBy(F.desc("published_ms"), F.desc("path")).first()
    return row["path"] if row else None


def read_current(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    path = current_path(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no published version under {table_dir}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def append_new(rows: DataFrame, table_dir: str, keys: list[str]) -> None:
    """Append the rows whose keys the table does not have yet, so that a rerun adds nothing."""
    have = if_written(lambda: rows.sparkSession.read.schema(rows.schema).parquet(table_dir))
    if have is not None:
        rows = rows.join(have.select(*keys), keys, "left_anti")
    rows.write.mode("append").parquet(table_dir)
