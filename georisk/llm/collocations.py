r"""Phrases whose words occur together far more often than apart, per language.

A phrase has two to four words and lies within one piece of a text; pieces end at
``. , ; : ! ?`` and line breaks. Its score compares how often it occurs with how
often its two parts do, for the cut where they hold together least.

Phrases are counted level by level, as no phrase is more frequent than its parts:

1. Words are counted in buckets of their hash, then pairs of frequent words, then
   longer phrases whose pairs are all frequent. A bucket counts at least what each of
   its phrases does, so a bucket below ``min_count`` rules its phrases out for certain.
   Tasks pass on the buckets they met as packed distances, about a byte each.
2. Phrases of frequent buckets that are common in a part of the texts form double-array
   tries, which are broadcast. NumPy follows all word starts of a chunk of text through
   a trie at once, byte by byte, and counts the states in which phrases end.
3. The same pass counts all other phrases of frequent buckets by their text. So every
   phrase is counted exactly, whatever the tries hold; they only spare common phrases
   from being passed on as text by every task.

The number of buckets grows with the texts up to ``MOST_BUCKET_BITS``. A trie has about
``TRIE_PHRASES`` phrases, and there are at most ``TRIES_AT_ONCE``, so the texts are counted
in one pass however many phrases are frequent. Phrases with the same first word share a
trie, so a word start has one trie to go through.

Defined cases: A-Z and a-z are the same; a null text is empty; a null language is
``und``; repeated rows count again; other columns are ignored; an empty table or one
without frequent phrases gives no row.
"""

from __future__ import annotations

import pickle
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from georisk.llm.common import read_table, saved, small_side
from georisk.session import ship_package

MIN_COUNT = 30
MAX_WORDS = 4
TOP = 2000
ABSORBED_PERCENT = 80  # a phrase goes if a longer one around it occurs this often in comparison

LEVELS = [(1,), (2,), (3, 4)]  # phrase lengths that one pass counts in buckets
BUCKET_BITS, MOST_BUCKET_BITS = 27, 30  # bitmaps of 16 to 128 MB
BYTES_A_BUCKET = 16  # of text, at most, until there are MOST_BUCKET_BITS
RANGE_BITS = 20  # buckets that are summed together
TRIE_PHRASES = 250_000
TRIES_AT_ONCE = 8
CHUNK_BYTES = 250_000
HELD_HASHES = 4_000_000  # hashes that a task gathers before it passes on their buckets
HELD_PHRASES = 500_000  # phrases that a task counts by their text before it passes them on
TRIED_PART = 8  # one in so many texts shows which phrases are common
SLICE = 1 << 14  # phrases of a trie whose counts are summed together

SPACE, BREAK = 0x20, 0x0A
BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"
FOLD = bytes(BREAK if c in BREAKS else SPACE if c in b" \t" else c + 32 if 65 <= c <= 90 else c for c in range(256))
FACTOR = 0x9E3779B97F4A7C15  # odd, so it can be undone modulo 2^64
UNDO = pow(FACTOR, -1, 1 << 64)
NO_LANGUAGE = "und"
PIECE_WORD = r"[^\x20\x09.,;:!?\x0A-\x0D]+"


class Chunk:
    """Texts of one language as bytes with one separator after each word, and where the words are."""

    def __init__(self, lang: str, texts: list[bytes]):
        self.lang = lang
        raw = np.frombuffer(b"\n".join([b"", *texts, b""]).translate(FOLD), np.uint8)
        in_word = (raw != SPACE) & (raw != BREAK)
        ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
        starts = np.flatnonzero(~in_word[:-1] & in_word[1:]) + 1
        breaks = np.cumsum(raw == BREAK, dtype=np.int32)
        next_start = np.append(starts[1:], len(raw) - 1)
        # A word is last in its piece if a break lies before the next word.
        self.last = breaks[next_start - 1] > breaks[ends - 1]
        self.last[-1:] = True
        keep = in_word.copy()
        keep[ends] = True
        place = np.cumsum(keep, dtype=np.int32) - 1
        self.starts, self.ends = place[starts], place[ends]
        self.text = raw[keep].copy()
        self.text[self.ends] = np.where(self.last, BREAK, SPACE)

    def hashes(self, words: int, frequent: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of the phrases of this many words whose parts of ``level`` words are all frequent."""
        n = len(self.starts) - words + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        fits = np.ones(n, bool)
        for i in range(words - 1):
            fits &= ~self.last[i:n + i]
        for i in range(words - level + 1 if level else 0):
            fits &= frequent[i:n + i]
        first = np.flatnonzero(fits)
        h = self._plain_hashes(self.starts[first], self.ends[first + words - 1])
        h ^= np.uint64(zlib.crc32(self.lang.encode()) + (len(self.lang) << 32))
        for shift in (32, 29):
            h = (h ^ (h >> np.uint64(shift))) * np.uint64(FACTOR)
        return first, h ^ (h >> np.uint64(32))

    def _plain_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The sum of each span's bytes, each byte times a power of FACTOR that counts from the span's start."""
        return (self.sums[end] - self.sums[start]) * _powers(UNDO, len(self.text))[start]

    def shares(self, n: int) -> np.ndarray:
        """For each word a number below ``n`` that depends on the word alone."""
        h = self._plain_hashes(self.starts, self.ends)
        return ((h ^ (h >> np.uint64(32))) * np.uint64(FACTOR) >> np.uint64(32)) % np.uint64(n)

    @cached_property
    def sums(self) -> np.ndarray:
        terms = (self.text.astype(np.uint64) + np.uint64(1)) * _powers(FACTOR, len(self.text))[:len(self.text)]
        return np.append(np.uint64(0), np.cumsum(terms))


_POWERS: dict[int, np.ndarray] = {}


def _powers(factor: int, n: int) -> np.ndarray:
    """At least ``n`` powers modulo 2^64, from the zeroth on; kept for the next chunk."""
    if factor not in _POWERS or len(_POWERS[factor]) < n:
        steps = np.full(max(n, 2 * CHUNK_BYTES), factor, np.uint64)
        steps[0] = 1
        _POWERS[factor] = np.cumprod(steps)
    return _POWERS[factor]


def _chunks(frames: Iterator[pd.DataFrame]) -> Iterator[Chunk]:
    """Whole texts, gathered by language up to CHUNK_BYTES."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for frame in frames:
        for lang, text in zip(frame["lang"], frame["text"]):
            data = text.encode()
            held.setdefault(lang, []).append(data)
            sizes[lang] = sizes.get(lang, 0) + len(data)
            if sizes[lang] > CHUNK_BYTES or sum(sizes.values()) > 8 * CHUNK_BYTES:
                largest = max(sizes, key=sizes.get)
                yield Chunk(largest, held.pop(largest))
                del sizes[largest]
    for lang, texts in held.items():
        yield Chunk(lang, texts)


def _pack(places: np.ndarray) -> bytes:
    """Sorted numbers as the distances between them; a byte of 255 adds to the next distance."""
    steps = np.diff(places, prepend=0)
    leaps = steps // 255
    out = np.full(len(steps) + leaps.sum(), 255, np.uint8)
    out[np.cumsum(leaps + 1) - 1] = steps % 255
    return out.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, np.uint8)
    return np.cumsum(steps, dtype=np.int64)[steps < 255]


def _packed(parts: Iterator[np.ndarray], min_count: int) -> Iterator[pd.DataFrame]:
    """The buckets by range, each as often as it was met but no more than ``min_count`` times."""
    held, size = [], 0

    def ranges() -> pd.DataFrame:
        buckets = np.sort(np.concatenate(held))
        enough = np.zeros(len(buckets), bool)
        enough[min_count:] = buckets[min_count:] == buckets[:-min_count]
        buckets = buckets[~enough]
        number = buckets >> RANGE_BITS
        starts = np.flatnonzero(np.diff(number, prepend=-1))
        rows = [_pack(part & ((1 << RANGE_BITS) - 1)) for part in np.split(buckets, starts[1:])] if len(starts) else []
        return pd.DataFrame({"range": number[starts], "buckets": rows})

    for part in parts:
        held.append(part)
        size += len(part)
        if size > HELD_HASHES:
            yield ranges()
            held, size = [], 0
    if held:
        yield ranges()


def _buckets(h: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    bits = len(bitmap).bit_length() + 2
    return (h >> np.uint64(64 - bits)).astype(np.int32)


def _phrases(chunk: Chunk, bitmap: np.ndarray, levels: list[tuple]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each phrase length of ``levels``: length, first words, hashes and whether the bitmap has their buckets."""
    frequent, level = np.ones(len(chunk.starts), bool), 0
    for lengths in levels:
        for words in lengths:
            first, h = chunk.hashes(words, frequent, level)
            bucket = _buckets(h, bitmap)
            hit = (bitmap[bucket >> 3] >> (bucket & 7) & 1).astype(bool)
            yield words, first, h, hit
        if len(lengths) == 1:
            frequent, level = np.zeros(len(chunk.starts), bool), words
            frequent[first[hit]] = True


def frequent_buckets(texts: DataFrame, min_count: int) -> np.ndarray:
    """Bitmap of the buckets that hold at least ``min_count`` phrases of one of the levels."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(BUCKET_BITS, (size // BYTES_A_BUCKET).bit_length()), MOST_BUCKET_BITS)
    bitmap = np.zeros((1 << bits) // 8, np.uint8)

    def frequent(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(1 << RANGE_BITS, np.int32)
        for data in rows["buckets"]:
            np.add.at(counts, _unpack(data), 1)
        return pd.DataFrame({"range": rows["range"].iloc[:1], "bits": [np.packbits(counts >= min_count, bitorder="little").tobytes()]})

    for done in range(len(LEVELS)):
        known = texts.sparkSession.sparkContext.broadcast(bitmap)

        def met(frames: Iterator[pd.DataFrame], known=known, levels=LEVELS[:done + 1]) -> Iterator[pd.DataFrame]:
            return _packed((_buckets(h, known.value) for chunk in _chunks(frames) for words, _, h, _ in _phrases(chunk, known.value, levels)
                            if words in levels[-1]), min_count)

        # Bits are set on the executors; the driver gets one short bitmap per range of buckets.
        ranges = texts.mapInPandas(met, "range int, buckets binary").groupBy("range").applyInPandas(frequent, "range int, bits binary").collect()
        bitmap = bitmap.copy()
        for r in ranges:
            start = r["range"] * len(r["bits"])
            bitmap[start:start + len(r["bits"])] |= np.frombuffer(r["bits"], np.uint8)
        known.unpersist()
    return bitmap


class Trie:
    """A double-array trie of byte strings: the state after byte c is ``base[state] + c``, if ``check`` there is ``state``."""

    def __init__(self, keys: list[bytes]):
        """``keys`` are sorted, distinct and not empty."""
        data = np.frombuffer(b"".join(keys), np.uint8)
        sizes = np.fromiter(map(len, keys), np.int64, len(keys))
        offsets = np.cumsum(sizes) - sizes
        node = np.zeros(len(keys), np.int64)  # of each key's prefix; the root is node 0
        parents, letters, count = [], [], 1
        ends = np.zeros(len(keys), np.int64)
        live = np.arange(len(keys))
        for depth in range(int(sizes.max())):
            live = live[sizes[live] > depth]
            letter = data[offsets[live] + depth]
            new = np.ones(len(live), bool)
            new[1:] = (node[live][1:] != node[live][:-1]) | (letter[1:] != letter[:-1])
            parents.append(node[live][new])
            letters.append(letter[new].astype(np.int64))
            node[live] = count + np.cumsum(new) - 1
            count += int(new.sum())
            done = sizes[live] == depth + 1
            ends[live[done]] = node[live[done]]
        self._place(np.concatenate(parents), np.concatenate(letters), count)
        self.key = np.full(len(self.check), -1, np.int32)
        self.key[self.slot[ends]] = np.arange(len(keys))
        del self.slot

    def _place(self, parent: np.ndarray, letter: np.ndarray, count: int) -> None:
        """Finds a base for every node such that no two children share a slot; most children first."""
        # Edges are grouped by parent: nodes are numbered level by level in key order.
        first = np.flatnonzero(np.append(True, parent[1:] != parent[:-1]))
        n_children = np.diff(np.append(first, len(parent)))
        slots = count * 5 // 4 + 1024
        owner = np.full(slots, -1, np.int64)
        owner[0] = count  # the root's own slot
        node_base = np.zeros(count, np.int64)
        slot = np.zeros(count, np.int64)
        rng = np.random.default_rng(0)
        waiting = np.flatnonzero(n_children > 1)
        waiting = waiting[np.argsort(-n_children[waiting], kind="stable")]
        while len(waiting):
            # Nodes with many children are placed while the array is empty.
            now = waiting[n_children[waiting] * 2 >= n_children[waiting[0]]]
            sizes = n_children[now]
            edges = np.repeat(first[now] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            base = rng.integers(0, slots - 256, len(now))
            at = np.repeat(base, sizes) + letter[edges]
            which = np.repeat(np.arange(len(now)), sizes)
            free = owner[at] < 0
            order = np.argsort(at, kind="stable")
            alone = np.ones(len(at), bool)
            alone[order[1:]] = at[order[1:]] != at[order[:-1]]
            good = np.bincount(which, ~(free & alone), len(now)) == 0
            fine = good[which]
            owner[at[fine]] = parent[edges[fine]]
            slot[edges[fine] + 1] = at[fine]
            node_base[parent[first[now[good]]]] = base[good]
            placed = np.zeros(len(n_children), bool)
            placed[now[good]] = True
            waiting = waiting[~placed[waiting]]
        # An only child takes any free slot.
        single = first[n_children == 1]
        at = np.flatnonzero(owner[256:] < 0)[:len(single)] + 256
        owner[at], slot[single + 1], node_base[parent[single]] = parent[single], at, at - letter[single]
        self.slot = slot
        self.base = np.zeros(slots + 256, np.int32)
        self.base[slot] = node_base
        self.check = np.full(slots + 256, -1, np.int32)
        used = np.flatnonzero((owner >= 0) & (owner < count))
        self.check[used] = slot[owner[used]]

    def after(self, data: bytes) -> int:
        """The state after these bytes, or -1."""
        state = 0
        for c in data:
            to = self.base[state] + c
            if self.check[to] != state:
                return -1
            state = int(to)
        return state

    def count(self, chunk: Chunk, first: np.ndarray, counts: np.ndarray, counted: np.ndarray) -> None:
        """Adds to ``counts``, by key, how often phrases of the chunk's language start with the words ``first``.

        Sets ``counted`` at the number of words and the first word of each phrase found.
        """
        root = self.after(_key(chunk.lang, ""))
        if root < 0:
            return
        at, state, words = chunk.starts[first], np.full(len(first), root, np.int32), np.zeros(len(first), np.int8)
        found = []
        while len(at):
            letter = chunk.text[at]
            ended = np.flatnonzero((letter == SPACE) | (letter == BREAK))
            words[ended] += 1
            keys = self.key[state[ended]]
            hit = keys >= 0
            found.append(keys[hit])
            counted[words[ended[hit]], first[ended[hit]]] = True
            to = self.base[state] + letter
            on = (self.check[to] == state) & (letter != BREAK)
            at, state, words, first = at[on] + 1, to[on], words[on], first[on]
        np.add.at(counts, np.concatenate([*found, np.zeros(0, np.int32)]), 1)


def _key(lang: str, phrase: str) -> bytes:
    return f"{lang}\n{phrase}".encode()


def _first_word_share(n: int):
    """The same number as ``Chunk.shares``, for the first word of a phrase."""
    def shares(phrases: pd.Series) -> pd.Series:
        return pd.Series(Chunk("", [p.split(" ", 1)[0].encode() for p in phrases]).shares(n).astype(np.int32))
    return F.pandas_udf(shares, "int")("phrase")


def _build_trie(phrases: pd.DataFrame) -> pd.DataFrame:
    """The phrases of a share with their number in its trie, and the trie in the first row."""
    keys = sorted(_key(lang, phrase) for lang, phrase in zip(phrases["lang"], phrases["phrase"]))
    parts = [k.decode().rsplit("\n", 1) for k in keys]
    return pd.DataFrame({"share": phrases["share"].iloc[0], "key": np.arange(len(keys)), "lang": [p[0] for p in parts],
                         "phrase": [p[1] for p in parts], "trie": [pickle.dumps(Trie(keys)), *[None] * (len(keys) - 1)]})


def _count_phrases(texts: DataFrame, bitmap: Broadcast, tries: dict[int, Broadcast], n: int) -> DataFrame:
    """Each task's counts of phrases of frequent buckets.

    A row has either the counts of a slice of a trie's phrases (share, slice, counts) or
    those of a phrase that is in none of the ``n`` tries (lang, phrase, n).
    """
    def by_text(held: dict[str, Counter]) -> Iterator[pd.DataFrame]:
        for lang, found in held.items():
            yield pd.DataFrame({"share": None, "slice": None, "counts": None, "lang": lang, "phrase": [p.decode() for p in found],
                                "n": list(found.values())}, dtype=object)

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = {share: pickle.loads(packed.value) for share, packed in tries.items()}
        counts = {share: np.zeros(trie.key.max() + 1, np.int64) for share, trie in own.items()}
        held: dict[str, Counter] = {}
        for chunk in _chunks(frames):
            known = np.zeros((MAX_WORDS + 1, len(chunk.starts)), bool)
            shares = chunk.shares(n) if n else None
            for share, trie in own.items():
                trie.count(chunk, np.flatnonzero(shares == share), counts[share], known)
            data, found = chunk.text.tobytes(), held.setdefault(chunk.lang, Counter())
            for words, first, _, hit in _phrases(chunk, bitmap.value, LEVELS):
                first = first[hit & ~known[words, first]]
                found.update([data[a:b] for a, b in zip(chunk.starts[first].tolist(), chunk.ends[first + words - 1].tolist())])
            if sum(map(len, held.values())) > HELD_PHRASES:
                yield from by_text(held)
                held = {}
        yield from by_text(held)
        for share, sums in counts.items():
            parts = [sums[i:i + SLICE].tobytes() for i in range(0, len(sums), SLICE)]
            yield pd.DataFrame({"share": share, "slice": range(len(parts)), "counts": parts, "lang": None, "phrase": None, "n": None}, dtype=object)

    return texts.mapInPandas(counted, "share int, slice int, counts binary, lang string, phrase string, n long")


def _by_text(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("phrase").isNotNull()).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _slice_sums(rows: pd.DataFrame) -> pd.DataFrame:
    sums = sum(np.frombuffer(c, np.int64) for c in rows["counts"])
    return pd.DataFrame({"share": rows["share"].iloc[0], "key": rows["slice"].iloc[0] * SLICE + np.arange(len(sums)), "n": sums})


def _common(found: DataFrame) -> tuple[DataFrame, int]:
    """The most frequent phrases, as many as the tries can hold, and their number."""
    sizes = found.groupBy(F.least("n", F.lit(1000)).alias("n")).agg(F.count(F.lit(1)).alias("phrases")).collect()
    least, total = 1001, 0
    for n, phrases in sorted(map(tuple, sizes), reverse=True):
        if total + phrases > TRIE_PHRASES * TRIES_AT_ONCE:
            break
        least, total = n, total + phrases
    return found.where(F.least("n", F.lit(1000)) >= least), total


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, n) of all phrases of one to four words that occur at least ``min_count`` times."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce(F.col("lang"), F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    bitmap = spark.sparkContext.broadcast(frequent_buckets(texts, min_count))
    part = texts.where(F.pmod(F.xxhash64("text"), F.lit(TRIED_PART)) == 0)
    common, size = _common(saved(_by_text(_count_phrases(part, bitmap, {}, 0))))
    n = -(-size // TRIE_PHRASES)
    if not n:
        return _by_text(_count_phrases(texts, bitmap, {}, 0)).where(F.col("n") >= min_count)
    built = saved(common.select("lang", "phrase", _first_word_share(n).alias("share")).groupBy("share")
                  .applyInPandas(_build_trie, "share int, key long, lang string, phrase string, trie binary"))
    tries = {r["share"]: spark.sparkContext.broadcast(r["trie"])
             for r in built.where(F.col("trie").isNotNull()).select("share", "trie").toLocalIterator()}
    counts = saved(_count_phrases(texts, bitmap, tries, n))
    sums = counts.where(F.col("share").isNotNull()).groupBy("share", "slice").applyInPandas(_slice_sums, "share int, key long, n long")
    return built.join(sums, ["share", "key"]).select("lang", "phrase", "n").unionByName(_by_text(counts)).where(F.col("n") >= min_count)


def _words(text: str = "phrase"):
    return F.split(text, " ")


def _part(start, length):
    return F.array_join(F.slice(_words(), start, length), " ")


def _big(name: str):
    return F.col(name).cast("decimal(20,0)")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """Each language's best phrases: lang, rank, phrase, a (its count), l and r (its parts' counts), n (all words), score.

    A phrase is left out if a longer one around it occurs at least ABSORBED_PERCENT times per 100 of its own.
    """
    counts = saved(phrase_counts(docs, min_count))
    phrases = counts.withColumnRenamed("n", "a").withColumn("words", F.size(_words())).where("words > 1")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))) \
        .select("lang", "phrase", "a", "cut", _part(F.lit(1), F.col("cut")).alias("left"),
                _part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"))
    known = small_side(counts)
    for side, out in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(out)), ["lang", side])
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a") \
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))

    inner = phrases.where("words > 2").select(
        "lang", F.col("a").alias("around"), F.explode(F.flatten(F.transform(
            F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
                F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: _part(at, size))))).alias("phrase"))
    absorbed = inner.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    left = scored.join(absorbed, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (_big("around") * 100 < _big("a") * ABSORBED_PERCENT))

    order = Window.partitionBy("lang").orderBy(F.desc("least.score"), F.desc("a"), "phrase")
    best = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = docs.groupBy(F.coalesce(F.col("lang"), F.lit(NO_LANGUAGE)).alias("lang")) \
        .agg(F.sum(F.regexp_count("text", F.lit(PIECE_WORD))).alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "least.l", "least.r", "n", "least.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of each language in all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
