"""Mixing sources to target weights by repeating documents.

Words are summed per source, each source gets a target, and target over size
is the source's repetition rate. A document is then emitted floor(rate) times,
plus once more with a probability equal to the fraction; that draw is a hash
of the seed and the document, so reruns agree and no order is involved. Of
``SEEDS`` seeds, each source takes the one that brings it nearest to its target,
as a source of few documents may land far from it by chance.

Defined cases: a null text has no words; null is a source of its own and comes
last in the order of sources; a source without words has target 0; repeated
rows draw alike; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from georisk.llm.common import count_words, read_table, saved, small_side

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_RATE = 2.0
SEED = 17
SEEDS = 32


def draw(seed: Column, document: Column) -> Column:
    """A number in [0, 1) that only the seed and the document's hash decide."""
    return F.shiftrightunsigned(F.xxhash64(seed, document), 11) / F.lit(float(1 << 53))


def source_rates(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                 max_rate: float = MAX_RATE) -> DataFrame:
    """(source, source_size, target, rate) from rows of (source, size).

    The weights repeat over the sources in order of name. A target stops at
    ``max_rate`` times its source; what is left over is shared among the others
    by weight until none is above. That end state has one level L with target =
    min(cap, L * weight), found by going through the sources by cap / weight.
    The windows run over one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    ordered = per_source.withColumn("weight", weight) \
        .withColumn("cap", F.col("source_size") * F.lit(float(max_rate)))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) * F.lit(float(share))
             - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) \
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = ordered.withColumn("level", level)
    # The right level is that of the first source whose cap it does not reach.
    open_at = F.when(F.col("level") * F.col("weight") <= F.col("cap"),
                     F.struct((F.col("cap") / F.col("weight")).alias("turn"), "level"))
    final = F.min(open_at).over(everything)["level"]
    target = F.least(F.col("cap"), F.coalesce(final * F.col("weight"), F.col("cap")))
    return levels.withColumn("target", target).select(
        "source", "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"))


def copies(rate: Column, chance: Column) -> Column:
    """How often a document is emitted at this rate."""
    whole = F.floor(rate)
    return (whole + (chance < rate - whole).cast("long")).cast("long")


def source_plans(sized: DataFrame, seed: int = SEED, **rules) -> DataFrame:
    """The rates of all sources and the seed each draws with, from rows of (source, size, document)."""
    rates = small_side(saved(source_rates(sized, **rules).withColumnRenamed("source", "of")))
    takes = [F.sum(F.col("size") * copies(F.col("rate"), draw(F.lit(s), F.col("document")))) for s in range(seed, seed + SEEDS)]
    nearest = F.array_min(F.array(*[F.struct(F.abs(t - F.col("target")).alias("miss"), F.lit(seed + i).alias("seed"))
                                    for i, t in enumerate(takes)]))["seed"]
    return sized.join(rates, F.col("source").eqNullSafe(F.col("of"))) \
        .groupBy("of", "source_size", "target", "rate").agg(nearest.alias("seed"))


def mix_documents(docs: DataFrame, seed: int = SEED, **rules) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as its source's rate says."""
    document = F.xxhash64("doc_id", "text")
    sized = saved(docs.select("source", count_words(F.col("text")).alias("size"), document.alias("document")))
    plans = small_side(saved(source_plans(sized, seed, **rules).select(
        F.col("of").alias("__source"), F.col("rate").alias("__rate"), F.col("seed").alias("__seed"))))
    times = copies(F.col("__rate"), draw(F.col("__seed"), document))
    return docs.join(plans, F.col("source").eqNullSafe(F.col("__source"))).where(times > 0) \
        .select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), times)).alias("__copy")).drop("__copy")


def mixing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, its source's size and target, and the words the mix takes from it."""
    docs = read_table(spark, data_dir, "documents")
    sized = saved(docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("document")))
    plans = small_side(saved(source_plans(sized)))
    return sized.join(plans, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * copies(F.col("rate"), draw(F.col("seed"), F.col("document")))).alias("taken"), "source", "rate")
