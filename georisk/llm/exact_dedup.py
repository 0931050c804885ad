"""Exact de-duplication by a tree merge of sorted digest runs.

Every text becomes a SHA-256 digest with its length. A partition's digests form
a run: sorted, one entry per text with the identifier to keep and the number of
copies. Runs then merge in rounds. In each round a run is dealt out by the next
digit of its digests to the ``fan_in`` partners that differ from it in that
digit alone, and every partner merges what it receives into one sorted run.
After the last round each slot holds one range of digests, merged from all
partitions. A round connects each task with ``fan_in`` others rather than with
all of them, and a text with any number of copies is one entry per run.

Entries merge only if digest and length both agree. Defined cases: a null text
counts as empty; only A-Z are folded to lower case; a null identifier gives way
to any other; of rows repeated with the same identifier one is kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from georisk.llm.common import read_table, saved
from georisk.session import ship_package

FAN_IN = 16
RUN = "slot long, digest binary, n_bytes long, keep_id long, copies long"


def text_digest(text: str) -> Column:
    """SHA-256 and length of each text in UTF-8 with A-Z in lower case."""
    return F.pandas_udf(_digests, "digest binary, n_bytes long")(text)


def _digests(texts: pd.Series) -> pd.DataFrame:
    # bytes.lower() changes ASCII letters only.
    folded = [(t or "").encode().lower() for t in texts]
    return pd.DataFrame({"digest": [hashlib.sha256(b).digest() for b in folded], "n_bytes": [len(b) for b in folded]})


def _merge_sorted(batches: Iterator[pa.RecordBatch], largest: bool) -> Iterator[pa.RecordBatch]:
    """Joins neighbouring entries of the same slot, digest and length; an entry may go on in the next batch."""
    pick = np.maximum if largest else np.minimum
    worst = np.iinfo(np.int64).min if largest else np.iinfo(np.int64).max
    names = [f.split()[0] for f in RUN.split(", ")]

    def folded(rows: pa.Table) -> pa.Table:
        digest = np.frombuffer(b"".join(rows["digest"].to_pylist()), np.int64).reshape(-1, 4)
        slot, n_bytes, copies = (rows[c].to_numpy() for c in ("slot", "n_bytes", "copies"))
        keep = rows["keep_id"].fill_null(worst).to_numpy()
        keys = np.column_stack([slot, n_bytes, digest])
        starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
        best = pick.reduceat(keep, starts)
        return pa.table([pa.array(slot[starts]), rows["digest"].take(pa.array(starts)), pa.array(n_bytes[starts]),
                         pa.array(best, mask=best == worst), pa.array(np.add.reduceat(copies, starts))], names=names)

    last = None
    for batch in batches:
        if batch.num_rows:
            rows = pa.table(batch.columns, names=names)
            rows = folded(rows if last is None else pa.concat_tables([last, rows]).combine_chunks())
            yield from rows.slice(0, rows.num_rows - 1).combine_chunks().to_batches()
            last = rows.slice(rows.num_rows - 1)
    if last is not None:
        yield from last.combine_chunks().to_batches()


def merge_digests(entries: DataFrame, largest: bool = False, fan_in: int = FAN_IN) -> DataFrame:
    """One row per distinct text, (digest, n_bytes, keep_id, copies), from rows of (doc_id, digest, n_bytes)."""
    spark = entries.sparkSession
    ship_package(spark)
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rounds = 1
    while fan_in ** rounds < slots:
        rounds += 1
    # The first seven hex digits of a digest as a number, read digit by digit in base fan_in.
    number = F.conv(F.substring(F.hex("digest"), 1, 7), 16, 10).cast("long")

    def merged(runs: DataFrame) -> DataFrame:
        return runs.sortWithinPartitions("slot", "digest", "n_bytes") \
            .mapInArrow(lambda batches: _merge_sorted(batches, largest), RUN)

    runs = merged(entries.select((F.spark_partition_id() % fan_in ** rounds).cast("long").alias("slot"), "digest",
                                 F.col("n_bytes").cast("long"), F.col("doc_id").cast("long").alias("keep_id"),
                                 F.lit(1).cast("long").alias("copies")))
    for step in range(rounds):
        unit = fan_in ** step
        own = F.floor(F.col("slot") / unit) % fan_in
        wanted = F.floor(number / unit) % fan_in
        runs = merged(runs.withColumn("slot", (F.col("slot") + (wanted - own) * unit).cast("long"))
                      .repartition(slots, "slot"))
    return runs.drop("slot")


def drop_copies(docs: DataFrame, largest: bool = False) -> DataFrame:
    """The rows of ``docs`` without exact copies; of equal texts the smallest (or largest) identifier stays."""
    hashed = docs.withColumn("__text", text_digest("text"))
    kept = merge_digests(hashed.select("doc_id", "__text.digest", "__text.n_bytes"), largest)
    kept = kept.select(F.col("digest").alias("__digest"), F.col("keep_id").alias("__keep"))
    return hashed.withColumn("__own", F.col("__text.digest")) \
        .join(kept, (F.col("__own") == F.col("__digest")) & F.col("doc_id").eqNullSafe(F.col("__keep")), "left_semi") \
        .dropDuplicates(["__own", "doc_id"]).select(*docs.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: which document of the same text stays (the largest identifier) and how many share the text."""
    ship_package(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", text_digest("text").alias("t"))
    hashed = saved(docs.select("doc_id", "t.digest", "t.n_bytes"))
    groups = merge_digests(hashed, largest=True).drop("n_bytes")
    # Rows repeated with one identifier and text: the first of them is the one that stays.
    turn = F.row_number().over(Window.partitionBy("digest", "doc_id").orderBy("n_bytes"))
    return hashed.withColumn("turn", turn).join(groups, "digest").select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"),
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("turn") == 1)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
