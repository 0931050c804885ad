"""SimHash near-de-duplication with pigeonring filtering.

A text's 64-bit fingerprint has the bits that are set in over half of its
shingles' hashes. Two texts are near copies when their fingerprints differ in
at most ``max_bits`` places; groups are the connected components.

The 64 bits lie on a ring of m > max_bits segments. If two fingerprints differ
in at most max_bits places, there is a segment from which on the differences in
the first 1, 2, ... m segments add up to at most 0, 1, ... m - 1. So that
segment is equal, the next differs in one bit at most, the next two together in
two. Cutting those two into halves, one of five pairs of halves must be equal
too. Fingerprints therefore meet under five keys per segment, each twice as
long as a segment, and a pair that meets must keep within the budget of every
longer chain; the last chain is the whole ring, the full check.

Equal fingerprints are one node. Under a key shared by many, its fingerprints
are dealt into blocks and every two blocks meet in a group of their own; a group
returns links that connect what belongs together, not all its pairs.

Defined cases: a null text is empty; a text without words has fingerprint 0 and
is linked like any other; fewer words than a shingle has are one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from georisk.llm.common import read_table, saved, small_side
from georisk.llm.components import components
from georisk.session import ship_package

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
BLOCK = 1024


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column as a long."""
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t or "", words) for t in texts], dtype="int64")

    return F.pandas_udf(hashed, "long")(text)


def simhash(text: str, words: int = SHINGLE_WORDS) -> int:
    # On bytes, lower() and split() know the ASCII letters and the six ASCII white-space characters only.
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = [0, *ends[:max(0, len(tokens) - words)].tolist()]
    ends = (ends[min(words, len(tokens)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(most, bitorder="little").view(np.int64)[0])


def ring(max_bits: int) -> list[tuple[list[int], list[int]]]:
    """Per starting segment: the masks of its five keys, and those of the chains of 2, 3, ... m segments."""
    m = max(3, max_bits + 1)
    cuts = [round(64 * i / m) for i in range(m + 1)]
    span = lambda a, b: (1 << b) - (1 << a)
    found = []
    for i in range(m):
        own, (a, b), (c, d) = span(cuts[i], cuts[i + 1]), *((cuts[j % m], cuts[j % m + 1]) for j in (i + 1, i + 2))
        a1, a2, b1, b2 = span(a, (a + b) // 2), span((a + b) // 2, b), span(c, (c + d) // 2), span((c + d) // 2, d)
        keys = [own | x for x in (a1 | b1, a1 | b2, a2 | b1, a2 | b2, a1 | a2)]
        chain = [own]
        for j in range(i + 1, i + m):
            chain.append(chain[-1] | span(cuts[j % m], cuts[j % m + 1]))
        found.append((keys, chain[1:]))
    return found


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes the smallest node connected with it."""
    low = np.arange(n)
    while True:
        new = low.copy()
        least = np.minimum(low[a], low[b])
        np.minimum.at(new, low[a], least)
        np.minimum.at(new, low[b], least)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within groups of sorted (meet, start, fp) rows; a group may go on in the next batch."""
    chains = np.array([chain for _, chain in ring(max_bits)], np.uint64)

    def linked(meet: np.ndarray, start: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
        left, step, pairs = np.arange(len(meet)), 0, [np.empty((2, 0), np.int64)]
        held = 0
        while len(left):
            step += 1
            left = left[left + step < len(meet)]
            left = left[meet[left] == meet[left + step]]
            near, differs = left, fp[left] ^ fp[left + step]
            for length in range(chains.shape[1]):
                keep = np.bitwise_count(differs & chains[start[near], length]) <= min(length + 1, max_bits)
                near, differs = near[keep], differs[keep]
            pairs.append(np.stack([near, near + step]))
            held += len(near)
            if held > 1_000_000:  # many pairs say what few links can
                low = _forest(len(meet), *np.concatenate(pairs, axis=1))
                pairs = [np.stack([np.arange(len(meet)), low])]
                held = len(meet)
        low = _forest(len(meet), *np.concatenate(pairs, axis=1))
        at = np.flatnonzero(low != np.arange(len(meet)))
        found = np.unique(np.stack([fp[at], fp[low[at]]]).view(np.int64), axis=1)
        return pa.record_batch([pa.array(found[0]), pa.array(found[1])], names=["a", "b"])

    rest = [np.array([], t) for t in (np.int64, np.int64, np.uint64)]
    for batch in batches:
        if batch.num_rows:
            new = [batch[0].to_numpy(), batch[1].to_numpy(), batch[2].to_numpy().view(np.uint64)]
            rows = [np.concatenate(x) for x in zip(rest, new)]
            cut = np.searchsorted(rows[0], rows[0][-1])
            rest = [x[cut:] for x in rows]
            yield linked(*(x[:cut] for x in rows))
    yield linked(*rest)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` with at most ``max_bits`` differing bits."""
    keys = F.array(*[F.struct(F.xxhash64(F.lit(i * 8 + k), F.col("fp").bitwiseAND(F.lit(_signed(mask)))).alias("key"),
                              F.lit(i).cast("long").alias("start"))
                     for i, (masks, _) in enumerate(ring(max_bits)) for k, mask in enumerate(masks)])
    met = prints.select("fp", F.explode(keys).alias("k")).select("fp", "k.key", "k.start")
    large = small_side(saved(met.groupBy("key").count().where(F.col("count") > BLOCK)
                             .select("key", F.ceil(F.col("count") / BLOCK).alias("blocks"))))
    own = F.pmod(F.xxhash64("fp"), "blocks")
    other = F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(None).cast("long")))
                      .otherwise(F.array_except(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), F.array(own))))
    met = met.join(large, "key", "left").withColumn("other", other)
    meet = F.when(F.col("other").isNull(), F.col("key")) \
        .otherwise(F.xxhash64("key", F.least(own, "other"), F.greatest(own, "other")))
    return met.select(meet.alias("meet"), "start", "fp").repartition("meet").sortWithinPartitions("meet") \
        .mapInArrow(lambda batches: _links(batches, max_bits), "a long, b long")


def near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, row, fp, component_id, first) per row of (doc_id, text).

    ``row`` is a hash of identifier and text, and ``first`` that of the one row
    of the group that stays: the smallest identifier's.
    """
    ship_package(docs.sparkSession)
    row = F.xxhash64("doc_id", "text").alias("row")
    marked = saved(docs.select("doc_id", row, fingerprint("text", words).alias("fp")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "row")).alias("first")
    prints = saved(marked.groupBy("fp").agg(first))
    groups = saved(prints.join(components(near_links(prints, max_bits)), F.col("fp") == F.col("node"), "left")
                   .select("fp", "first", F.coalesce("root", "fp").alias("root")))
    whole = groups.groupBy("root").agg(F.min("first").alias("first"))
    found = groups.select("fp", "root").join(whole, "root").select("fp", "first.doc_id", "first.row")
    return marked.join(found.toDF("fp", "component_id", "first"), "fp")


def drop_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` with one document of each group of near copies."""
    stay = near_copies(docs, words, max_bits).where("row = first").select(F.col("row").alias("__stays"))
    return docs.withColumn("__row", F.xxhash64("doc_id", "text")) \
        .join(stay, F.col("__row") == F.col("__stays"), "left_semi").dropDuplicates(["__row"]).select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint and the smallest identifier in its group of near copies."""
    return near_copies(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
