"""Language-model scores from class-based n-grams (Brown clustering by exchange).

P(word | word before) = P(class | class before) * P(word | class). Each word has
one class; classes are found by exchange: a word moves to the class where the
likelihood of all class pairs is highest, until few words move.

Every training word is clustered. The most frequent words, each on its own, and
all others by their last two letters give the classes to start from. Then each
sweep sums per word how often every class comes before and after it, and moves
words by the table of class pairs, as long as the likelihood rises.

Texts are kept as parts of some documents with numbered words. Words are dealt
out by hash to buckets, which decide their classes and tell them to the parts
that hold the words, so no task or executor ever holds the whole vocabulary.

Defined cases: a null text is empty; every text ends in an end token; a word
never seen in training has count 0 and is one unknown word of the class that
its ending started in; rows repeated with one identifier and text are scored
and counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from georisk.llm.common import read_table, saved
from georisk.session import ship_package

FREQUENT = 512  # the end token, at 0, and the most frequent words
ENDINGS = 512
UNITS = FREQUENT + ENDINGS
CLASSES = 48
BUCKET_TOKENS = 3_000_000
ROWS = 2_000  # documents in one part

PART = "part long, tokens long, doc_id array<long>, trains binary, sizes binary, keys binary, places binary"
TOLD = "part long, bucket long, classes binary, seen binary"


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``ROWS``, as numbers of all tokens take several times a text's memory."""
    return (batch.slice(at, ROWS) for batch in batches for at in range(0, batch.num_rows, ROWS))


def word_key(word: str) -> int:
    """A hash whose lowest bits are those of the word's ending."""
    return xxhash.xxh64_intdigest(word) // ENDINGS * ENDINGS + xxhash.xxh64_intdigest(word[-2:]) % ENDINGS


def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts: the sorted keys of their words, and each token's place among them from 1 on; 0 ends a text."""
    for at, batch in enumerate(in_parts(batches)):
        # These functions know ASCII letters and ASCII white space only.
        split = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"].fill_null("")))
        words, doc = split.flatten(), pc.list_parent_indices(split)
        some = pc.not_equal(words, "")
        coded, doc = words.filter(some).dictionary_encode(), doc.filter(some).to_numpy()
        hashes = np.fromiter(map(word_key, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
        keys, place = np.unique(hashes, return_inverse=True)
        places = np.zeros(len(doc) + batch.num_rows, np.int32)
        places[np.arange(len(doc)) + doc] = place[coded.indices.to_numpy()] + 1
        sizes = np.bincount(doc, minlength=batch.num_rows) + 1
        trains = batch["trains"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            [pa.array([TaskContext.get().partitionId() << 32 | at]), pa.array([len(places)]),
             pa.array([batch["doc_id"].to_pylist()], pa.list_(pa.int64())),
             *(pa.array([x.tobytes()], pa.binary()) for x in (trains, sizes.astype(np.int64), keys)),
             pa.array([pa.compress(places.tobytes(), "zstd", asbytes=True)], pa.binary())],
            names=["part", "tokens", "doc_id", "trains", "sizes", "keys", "places"])


def arrays(part: dict) -> tuple[np.ndarray, ...]:
    """Which texts of a part train, their sizes, and the place of each token."""
    places = pa.decompress(part["places"], part["tokens"] * 4, "zstd", asbytes=True)
    return np.frombuffer(part["trains"], np.bool_), np.frombuffer(part["sizes"], np.int64), np.frombuffer(places, np.int32)


def words_of(part: dict) -> np.ndarray:
    """The sorted keys of a part's words."""
    return np.frombuffer(part["keys"], np.uint64)


def training_places(part: dict) -> np.ndarray:
    trains, sizes, places = arrays(part)
    return places[np.repeat(trains, sizes)]


def cuts(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's words start among sorted keys, and the end."""
    bounds = np.array([(b << 64) // buckets for b in range(buckets)], np.uint64)
    return np.append(np.searchsorted(keys, bounds), len(keys))


def joined(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows[name].to_pylist()), kind)


def told(rows: pa.Table, words: np.ndarray, **values: np.ndarray) -> pa.Table:
    """Each part's share of some values, one value for each of its words in this bucket."""
    at = np.cumsum([0, *(len(k.as_py()) // 8 for k in rows["keys"])])
    columns = {name: [x[words[a:b]].tobytes() for a, b in zip(at, at[1:])] for name, x in values.items()}
    return pa.table([rows["part"], rows["bucket"], *(pa.array(columns.get(n, [None] * len(rows)), pa.binary()) for n in ("classes", "seen"))],
                    names=["part", "bucket", "classes", "seen"])


def about(rows: pa.Table, classes: np.ndarray, seen: np.ndarray) -> pa.Table:
    """What a bucket says of itself; it stands under no part."""
    return pa.table([pa.array([None], pa.int64()), rows["bucket"][:1], pa.array([classes.tobytes()], pa.binary()),
                     pa.array([seen.tobytes()], pa.binary())], names=["part", "bucket", "classes", "seen"])


def count_training_words(parts: DataFrame, buckets: int) -> DataFrame:
    """How often each word occurs in all training texts, told to the parts; and per bucket its most frequent words."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                keys = words_of(part)
                times = np.bincount(training_places(part), minlength=len(keys) + 1)[1:]
                at = cuts(keys, buckets)
                rows = [(part["part"], b, keys[i:j].tobytes(), times[i:j].tobytes()) for b, (i, j) in enumerate(zip(at, at[1:])) if i < j]
                yield pa.RecordBatch.from_pylist([dict(zip(("part", "bucket", "keys", "times"), r)) for r in rows],
                                                 pa.schema([("part", pa.int64()), ("bucket", pa.int64()), ("keys", pa.binary()), ("times", pa.binary())]))

    def count(rows: pa.Table) -> pa.Table:
        keys, words = np.unique(joined(rows, "keys", np.uint64), return_inverse=True)
        seen = np.bincount(words, joined(rows, "times", np.int64), len(keys)).astype(np.int64)
        top = np.lexsort((keys, -seen))[:FREQUENT - 1]
        endings = np.bincount((keys[seen > 0] % ENDINGS).astype(np.int64), minlength=ENDINGS)
        return pa.concat_tables([told(rows, words, seen=seen), about(rows, keys[top], np.append(endings, seen[top]))])

    return parts.mapInArrow(deal, "part long, bucket long, keys binary, times binary").groupBy("bucket").applyInArrow(count, TOLD)


def frequent_words(counted: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys of the words most frequent in all training texts, and how many distinct words each unit has."""
    endings, top = np.zeros(ENDINGS, np.int64), []
    for r in counted.where("part is null").toLocalIterator():
        seen, keys = np.frombuffer(r["seen"], np.int64), np.frombuffer(r["classes"], np.uint64)
        endings += seen[:ENDINGS]
        top = sorted([*top, *((-n, k) for n, k in zip(seen[ENDINGS:].tolist(), keys.tolist()) if n)])[:FREQUENT - 1]
    frequent = np.array(sorted(k for _, k in top), np.uint64)
    endings -= np.bincount((frequent % ENDINGS).astype(np.int64), minlength=ENDINGS)
    return frequent, np.concatenate([np.arange(FREQUENT) <= len(frequent), endings])


def units(keys: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The unit of the end token and of each word: a frequent word's own, or its ending's."""
    place = np.searchsorted(frequent, keys)
    own = np.append(frequent, np.uint64(0))[place] == keys
    return np.append(0, np.where(own, place + 1, FREQUENT + (keys % ENDINGS).astype(np.int64)))


def pair_counts(parts: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How often each unit follows each other in the training texts; UNITS x UNITS, whatever the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(UNITS * UNITS, np.int64)
        for batch in batches:
            for part in batch.to_pylist():
                of = units(words_of(part), frequent)[training_places(part)]
                table += np.bincount(np.roll(of, 1) * UNITS + of, minlength=UNITS * UNITS)
        rows = [(u, r.tobytes()) for u, r in enumerate(table.reshape(UNITS, UNITS)) if r.any()]
        yield pa.record_batch([pa.array([u for u, _ in rows], pa.int64()), pa.array([r for _, r in rows], pa.binary())],
                              names=["unit", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(r.as_py(), np.int64) for r in rows["counts"])
        return pa.table([rows["unit"][:1], pa.array([total.tobytes()], pa.binary())], names=["unit", "counts"])

    schema = "unit long, counts binary"
    table = np.zeros((UNITS, UNITS), np.int64)
    for r in parts.mapInArrow(count, schema).groupBy("unit").applyInArrow(add, schema).collect():
        table[r["unit"]] = np.frombuffer(r["counts"], np.int64)
    return table


def exchange(pairs: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """The class of each unit, from counts of neighbouring units; unit 0, the end, keeps class 0 to itself."""
    def value(n: np.ndarray) -> np.ndarray:
        return n * np.log(np.maximum(n, 1))

    n = len(pairs)
    order = np.argsort(-pairs.sum(axis=0)[1:], kind="stable") + 1
    of = np.zeros(n, np.int64)
    of[order] = np.arange(n - 1) % (classes - 1) + 1
    member = np.eye(classes, dtype=np.int64)[of]
    after, before = pairs @ member, pairs.T @ member  # per unit: next and previous classes
    table = member.T @ after
    every = np.arange(classes)
    while True:
        moved = 0
        for u in order:
            old, own = of[u], pairs[u, u]
            right, left = after[u].copy(), before[u].copy()
            right[old] -= own
            left[old] -= own
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= own
            # Wherever the unit goes, it still follows and precedes the same classes.
            rows, columns = table.sum(axis=1) + left, table.sum(axis=0) + right
            # What joining each class adds; the cell of a class with itself changes by both sides.
            gain = (value(table + right) - value(table)).sum(axis=1) + (value(table + left[:, None]) - value(table)).sum(axis=0)
            cell = table[every, every]
            gain += value(cell + right + left + own) - value(cell + right) - value(cell + left) + value(cell)
            gain -= value(rows + right.sum() + own) - value(rows) + value(columns + left.sum() + own) - value(columns)
            gain[0] = -np.inf
            new = int(gain.argmax())
            if gain[new] <= gain[old] + 1e-9:
                new = old
            table[new] += right
            table[:, new] += left
            table[new, new] += own
            if new != old:
                moved += 1
                of[u] = new
                after[:, old] -= pairs[:, u]
                after[:, new] += pairs[:, u]
                before[:, old] -= pairs[u]
                before[:, new] += pairs[u]
        if moved <= n // 200:
            break
    return of


def likelihood(table: np.ndarray) -> float:
    """The log likelihood of all class pairs, but for a share that no class changes."""
    return float(sum(sign * (n * np.log(np.maximum(n, 1))).sum() for sign, n in ((1, table), (-1, table.sum(axis=0)), (-1, table.sum(axis=1)))))


class Clustering:
    """Classes of all words: those that parts were told, else those that units started in."""

    def __init__(self, parts: DataFrame, buckets: int, frequent: np.ndarray, start: np.ndarray, classes: int):
        self.parts, self.buckets, self.frequent, self.start, self.classes = parts, buckets, frequent, start, classes

    def reader(self):
        """Gives the class of the end token and of each word of a part."""
        frequent, start, buckets = self.frequent, self.start, self.buckets

        def read(part: dict, rows: pa.Table) -> np.ndarray:
            keys = words_of(part)
            of, at = start[units(keys, frequent)], cuts(keys, buckets) + 1
            for bucket, found in zip(rows["bucket"].to_pylist(), rows["classes"].to_pylist()):
                if found:
                    of[at[bucket]:at[bucket + 1]] = np.frombuffer(found, np.uint8)
            return of
        return read

    def with_told(self, rows: DataFrame):
        return self.parts.groupBy("part").cogroup(rows.where("part is not null").groupBy("part"))

    def near(self, rows: DataFrame, turn: int) -> tuple[DataFrame, np.ndarray]:
        """How often each class comes before and after the words of every second bucket, and how often each class follows each other.

        Both come from one reading of the training texts. The counts per word are kept for ``sweep``.
        """
        read, n, buckets = self.reader(), self.classes, self.buckets
        names = ["part", "bucket", "keys", "of", "sizes", "codes", "times", "pairs"]

        def count(part: pa.Table, rows: pa.Table) -> pa.Table:
            part = part.to_pylist()[0]
            keys, of, place = words_of(part), read(part, rows), training_places(part)
            group, at = of[place], cuts(keys, buckets)
            before = np.roll(group, 1)
            pairs = np.bincount(before * n + group, minlength=n * n)
            moves = np.append(False, np.repeat(np.arange(buckets) % 2 == turn % 2, np.diff(at)))
            some = np.flatnonzero(moves[place])
            word = (place[some].astype(np.int64) - 1) * 2 * n
            near = np.sort(np.concatenate([word + before[some], word + n + np.roll(group, -1)[some]]))
            first = np.flatnonzero(np.diff(near, prepend=-1))
            times, near = np.diff(first, append=len(near)).astype(np.int32), near[first]
            word, codes = near // (2 * n), (near % (2 * n)).astype(np.uint8)
            sizes, to = np.bincount(word, minlength=len(keys)).astype(np.uint8), np.searchsorted(word, at)
            out = [(part["part"], b, *(x.tobytes() for x in (keys[i:j], of[i + 1:j + 1].astype(np.uint8), sizes[i:j], codes[k:m], times[k:m])), None)
                   for b, (i, j, k, m) in enumerate(zip(at, at[1:], to, to[1:])) if i < j and b % 2 == turn % 2]
            out.append((part["part"], *[None] * 6, pairs))
            kinds = [pa.int64()] * 2 + [pa.binary()] * 5 + [pa.list_(pa.int64())]
            return pa.table([pa.array([r[c] for r in out], kind) for c, kind in enumerate(kinds)], names=names)

        counts = self.with_told(rows).applyInArrow(
            count, "part long, bucket long, keys binary, of binary, sizes binary, codes binary, times binary, pairs array<long>").persist(StorageLevel.DISK_ONLY)
        table = np.zeros(n * n, np.int64)
        for r in counts.where("bucket is null").select(F.posexplode("pairs").alias("cell", "n")).groupBy("cell").agg(F.sum("n").alias("n")).collect():
            table[r["cell"]] = r["n"]
        return counts, table.reshape(n, n)

    def sweep(self, counts: DataFrame, table: np.ndarray) -> DataFrame:
        """New classes of the counted words, told to the parts; and per bucket how many words each class wins and how many moved.

        If all words moved at once, neighbours would follow each other's old classes.
        """
        n = self.classes
        # One word more in each class, with average neighbours, so that an empty class is no better than chance.
        common = (table.sum(axis=0) + 1) / (table.sum() + n)
        table = table + common + common[:, None]
        weights = np.log(np.concatenate([table, table.T]))  # by the class before, then by the class after
        total = np.log(table.sum(axis=0)) + np.log(table.sum(axis=1))

        def move(rows: pa.Table) -> pa.Table:
            keys, first, words = np.unique(joined(rows, "keys", np.uint64), return_index=True, return_inverse=True)
            old = joined(rows, "of", np.uint8)[first].astype(np.int64)
            entry = np.repeat(words, joined(rows, "sizes", np.uint8)) * 2 * n + joined(rows, "codes", np.uint8)
            near = np.bincount(entry, joined(rows, "times", np.int32), len(keys) * 2 * n).reshape(-1, 2 * n)
            seen = near[:, :n].sum(axis=1)
            gain = near @ weights - seen[:, None] * total
            gain[:, 0] = -np.inf
            new, every = gain.argmax(axis=1), np.arange(len(keys))
            stays = (seen == 0) | (gain[every, new] <= gain[every, old] + 1e-9)
            new = np.where(stays, old, new)
            return pa.concat_tables([told(rows, words, classes=new.astype(np.uint8)),
                                     about(rows, np.bincount(new, minlength=n) - np.bincount(old, minlength=n), np.array([(new != old).sum()]))])

        return counts.where("bucket is not null").drop("pairs").groupBy("bucket").applyInArrow(move, TOLD)


def score_texts(docs: DataFrame, trains: Column, classes: int = CLASSES) -> DataFrame:
    """(doc_id, trains, n_tokens, n_known, train_tokens, base_score, score, perplexity) per row of (doc_id, text).

    ``trains`` says which rows the model learns from. ``base_score`` is the
    log10 probability by single words with one added to every count, ``score``
    that of the class model.
    """
    ship_package(docs.sparkSession)
    numbered = docs.select("doc_id", "text", F.coalesce(trains, F.lit(False)).alias("trains")).mapInArrow(number_words, PART)
    # Kept by part, so that sweeps move classes to the parts and never the parts themselves.
    parts = numbered.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "part").persist(StorageLevel.DISK_ONLY)
    buckets = 2 + (parts.agg(F.sum("tokens")).first()[0] or 0) // BUCKET_TOKENS // 2 * 2
    counted = saved(count_training_words(parts, buckets))

    frequent, distinct = frequent_words(counted)
    start = exchange(pair_counts(parts, frequent), classes)
    clustering = Clustering(parts, buckets, frequent, start, classes)

    halves, turn = [counted.where("false")] * 2, 0
    near, table = clustering.near(halves[0], turn)
    held = np.bincount(start, distinct, classes).astype(np.int64)
    words, before = int(distinct.sum()), int(distinct.sum())
    while True:  # each turn moves half of the words; it ends, as the likelihood rises every time
        tried, turn = [saved(clustering.sweep(near, table)), halves[0]], turn + 1
        near.unpersist()
        near, found = clustering.near(tried[0].unionByName(tried[1]), turn)
        if likelihood(found) <= likelihood(table):
            break
        changes = tried[0].where("part is null").select("classes", "seen").collect()
        halves, table = tried, found
        held = held + sum(np.frombuffer(r["classes"], np.int64) for r in changes)
        moved = sum(int(np.frombuffer(r["seen"], np.int64)[0]) for r in changes)
        if moved + before <= words // 200:
            break
        before = moved
    near.unpersist()

    tokens, own = int(table.sum()), table.sum(axis=0)
    common = (own + 1) / (tokens + classes)
    follows = np.log10((table + classes * common) / (table.sum(axis=1) + classes)[:, None])
    within = np.log10(own + held + 1)
    ends, read = int(own[0]), clustering.reader()

    def score(part: pa.Table, rows: pa.Table) -> pa.Table:
        part = part.to_pylist()[0]
        trains, sizes, places = arrays(part)
        seen = np.append(ends, joined(rows.filter(pc.is_valid(rows["seen"])).sort_by("bucket"), "seen", np.int64))[places]
        group = read(part, rows)[places]
        starts = np.cumsum(sizes) - sizes
        sums = (np.add.reduceat(x, starts) for x in ((seen > 0).astype(np.int64), np.log10(seen + 1), follows[np.roll(group, 1), group] - within[group]))
        return pa.table([pa.array(part["doc_id"], pa.int64()), pa.array(trains), pa.array(sizes), *map(pa.array, sums)],
                        names=["doc_id", "trains", "n_tokens", "n_known", "logs", "steps"])

    scored = saved(clustering.with_told(halves[0].unionByName(halves[1]).unionByName(counted)).applyInArrow(
        score, "doc_id long, trains boolean, n_tokens long, n_known long, logs double, steps double"))
    parts.unpersist()
    total = F.col("logs") + F.col("steps")
    return scored.select(
        "doc_id", "trains", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * F.log10(F.lit(float(tokens + words + 1)))).alias("base_score"),
        total.alias("score"), F.pow(F.lit(10.0), -total / F.col("n_tokens")).alias("perplexity"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model that learns from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.withColumn("trains", F.coalesce(held_out, F.lit(False))).withColumnRenamed("trains", "held_out")
