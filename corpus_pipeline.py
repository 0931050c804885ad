"""Builds a training corpus from raw documents.

Toxic documents go, then exact and near copies; the rest is mixed by source and
encoded. Each stage takes what the one before kept, written as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from georisk.llm import bpe, exact_dedup, mixing, near_dedup, toxicity
from georisk.llm.common import read_table
from georisk.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a grammar fitted on the labelled ones calls toxic go."""
    return toxicity.drop_toxic(docs, toxicity.fit(toxicity.labelled_documents(spark, sf_dir)))


def drop_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text stays, A-Z and a-z being the same."""
    return exact_dedup.drop_copies(docs)


def drop_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return near_dedup.drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents are repeated or left out so that sources reach their target weights."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds each text's token ids, which are decoded again and compared with the text."""
    return bpe.encode_checked(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact),
    ("near copies", drop_near),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; every stage's result is a table of its own."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
