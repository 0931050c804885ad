"""Removing repeated passages with suffix arrays built by two-stage sorting.

Every byte goes that is covered by a string of ``LENGTH`` bytes which also
starts in a document with a smaller identifier.

No suffix array spans the corpus. Each string of LENGTH bytes belongs to its
anchor, the 16 bytes in it with the smallest hash, so equal strings have equal
anchors. Neighbouring strings with one anchor are a segment. First only anchors
are compared, and those of a single document are dropped. The segments of the
others are then dealt out by anchor, and each bucket sorts the suffixes of its
segments in two stages: those smaller than their successor are sorted directly,
all others follow from them in one pass over the buckets of first bytes. In that
order, neighbours with a common prefix of LENGTH bytes are occurrences of one
string, and the smallest identifier among them keeps it.

Defined cases: a null text is empty; shorter texts lose nothing; documents with
equal identifiers never remove from each other, and neither do null ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import as_strided, sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georisk.llm.common import read_table
from georisk.session import ship_package

LENGTH = 50
GRAM = 16
CHUNK = 1 << 20  # bytes of text that are hashed together
ANCHOR_BYTES = 20_000_000  # of input for each bucket of anchors
SEGMENT_BYTES = 4_000_000  # of input for each bucket of segments
PACKED = "part long, row binary, count binary, found binary"


def segments(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Per chunk of texts: (text, first string, last string, anchor) of each segment, positions within the text."""
    at = 0
    while at < len(texts):
        upto, size = at, 0
        while upto < len(texts) and (upto == at or size + len(texts[upto]) <= CHUNK):
            size += len(texts[upto])
            upto += 1
        yield _segments(texts[at:upto], at)
        at = upto


def _segments(texts: list[bytes], shift: int) -> tuple[np.ndarray, ...]:
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes) - sizes
    raw = np.frombuffer(b"".join(texts), np.uint8)
    if len(raw) < LENGTH:
        return (np.array([], np.int64),) * 3 + (np.array([], np.uint64),)
    mixed, step = raw.astype(np.uint64) + np.uint64(1), 1
    while step < GRAM:  # hashes of 2, 4, ... GRAM bytes
        mixed = mixed[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + (mixed[step:] ^ (mixed[step:] >> np.uint64(29)))
        step *= 2
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    # Upper half of the hash, then the place: the leftmost of the smallest, which depends on the string alone.
    bits = np.uint64(32)
    least = mixed >> bits << bits | np.arange(len(mixed), dtype=np.uint64)
    width, step = LENGTH - GRAM + 1, 1
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if step < width:
        least = np.minimum(least[:step - width], least[width - step:])
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(anchor)]
    place = np.arange(len(anchor))
    inside = place + LENGTH <= (starts + sizes)[owner]
    place, anchor, owner = place[inside], anchor[inside], owner[inside]
    if not len(place):
        return (np.array([], np.int64),) * 3 + (np.array([], np.uint64),)
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])]))
    last = np.append(first[1:], len(place)) - 1
    own = owner[first]
    return own + shift, place[first] - starts[own], place[last] - starts[own], mixed[anchor[first]]


def suffix_order(text: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The wanted positions of a text in the order of their suffixes, compared up to LENGTH bytes at least.

    The text starts with a zero and has one behind each segment.
    """
    n = len(text)
    place = np.arange(n, dtype=np.int32)
    turn = np.append(np.sign(text[1:].astype(np.int16) - text[:-1]), 1)
    turning = np.minimum.accumulate(np.where(turn != 0, place, np.int32(n - 1))[::-1])[::-1]
    direct = (turn[turning] > 0) | (text == 0)
    # An induced suffix needs its successors up to the first that is sorted directly.
    before = np.append(np.int32(-1), np.maximum.accumulate(np.where(direct, place, np.int32(-1)))[:-1])
    sums = np.append(np.int32(0), np.cumsum(wanted, dtype=np.int32))
    needed = sums[place + 1] > sums[before + 1]
    padded = np.append(text, np.zeros(LENGTH, np.uint8))
    sorted_ = np.flatnonzero(needed & direct)
    strings = np.ascontiguousarray(sliding_window_view(padded, LENGTH)[sorted_]).view(f"S{LENGTH}").ravel()
    sorted_ = sorted_[np.argsort(strings, kind="stable")]
    cuts = np.searchsorted(text[sorted_], np.arange(257))
    induced = needed & ~direct
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):
        parts = waiting[byte]
        run = np.concatenate(parts) if parts else np.array([], np.int64)
        parts = [run]
        while len(run):  # a run of one byte induces within its own bucket
            run = run[induced[run - 1] & (text[run - 1] == byte)] - 1
            parts.append(run)
        bucket = np.concatenate([*parts, sorted_[cuts[byte]:cuts[byte + 1]]])
        order.append(bucket)
        previous = bucket[bucket > 0] - 1
        previous = previous[induced[previous] & (text[previous] > byte)]
        if len(previous):
            previous = previous[np.argsort(text[previous], kind="stable")]
            ends = np.searchsorted(text[previous], np.arange(257))
            for later in np.flatnonzero(np.diff(ends)):
                waiting[later].append(previous[ends[later]:ends[later + 1]])
    order = np.concatenate(order)
    return order[wanted[order]]


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether each position but the first shares LENGTH bytes with the one before it in order."""
    padded = np.append(text, np.zeros(LENGTH + 8, np.uint8))
    words = as_strided(padded.view(np.uint8)[:8].view(np.uint64), (len(text) + LENGTH,), (1,))
    a, b = order[:-1], order[1:]
    same = words[a] == words[b]
    for shift in [*range(8, LENGTH - 8, 8), LENGTH - 8]:
        at = np.flatnonzero(same)
        same[at] = words[a[at] + shift] == words[b[at] + shift]
    return same


def _pack(bucket: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    return ((b, order[cuts[b]:cuts[b + 1]]) for b in range(buckets) if cuts[b] < cuts[b + 1])


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    """A number followed by packed arrays in each row."""
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.record_batch([pa.array(c, pa.binary() if i else pa.int64()) for i, c in enumerate(columns)], names=names)


def _joined(rows: pa.Table, name: str, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(r.as_py(), kind) for r in rows[name]]


def _short(key: np.ndarray) -> np.ndarray:
    """The part of an anchor's hash that tells anchors of one bucket apart."""
    return (key >> np.uint64(24)).astype(np.uint32)


def _for_rows(row: np.ndarray, values: np.ndarray, parts: int) -> pa.RecordBatch:
    """Values of many rows, packed into one entry for each part of the rows."""
    out = []
    for part, at in _pack(row % parts, parts):
        at = at[np.argsort(row[at], kind="stable")]
        held, count = np.unique(row[at], return_counts=True)
        out.append((part, held.tobytes(), count.astype(np.int32).tobytes(), values[at].tobytes()))
    return _batch(out, ["part", "row", "count", "found"])


def _one_each(packed: DataFrame, kind: type, width: int = 1) -> DataFrame:
    """(row, found): one entry per row from those of ``_for_rows``, whose values are ``width`` numbers each."""
    def gather(parts: pa.Table) -> pa.Table:
        row = np.repeat(np.concatenate(_joined(parts, "row", np.int64)), np.concatenate(_joined(parts, "count", np.int32)))
        order = np.argsort(row, kind="stable")
        row, values = row[order], np.concatenate(_joined(parts, "found", kind)).reshape(-1, width)[order]
        cuts = np.append(np.flatnonzero(np.append(True, row[1:] != row[:-1])[:len(row)]), len(row))
        found = [(int(row[a]), values[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])]
        return pa.Table.from_batches([_batch(found, ["row", "found"])])

    return packed.groupBy("part").applyInArrow(gather, "row long, found binary")


def shared_anchors(docs: DataFrame, buckets: int) -> DataFrame:
    """(row, found): the anchors of each row that more than one identifier has."""
    names = ["bucket", "key", "count", "row", "doc_id"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, ids = batch["row"].to_numpy(), batch["doc_id"].to_numpy()
            for own, _, _, key in segments([(t.as_py() or "").encode() for t in batch["text"]]):
                out = []
                for b, at in _pack((key % np.uint64(buckets)).astype(np.int64), buckets):
                    held, count = np.unique(own[at], return_counts=True)
                    out.append((b, _short(key[at]).tobytes(), count.astype(np.int32).tobytes(),
                                row[held].tobytes(), ids[held].tobytes()))
                yield _batch(out, names)

    def compare(rows: pa.Table) -> pa.Table:
        key, count, row, ids = (np.concatenate(_joined(rows, n, k)) for n, k in
                                (("key", np.uint32), ("count", np.int32), ("row", np.int64), ("doc_id", np.int64)))
        place = np.repeat(np.arange(len(row), dtype=np.int32), count)
        order = np.argsort(key, kind="stable")
        starts = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1]))
        ids = ids[place[order]]
        many = np.minimum.reduceat(ids, starts) < np.maximum.reduceat(ids, starts)
        at = order[np.repeat(many, np.diff(np.append(starts, len(order))))]
        return pa.Table.from_batches([_for_rows(row[place[at]], key[at], buckets)])

    dealt = docs.mapInArrow(deal, "bucket long, key binary, count binary, row binary, doc_id binary")
    return _one_each(dealt.groupBy("bucket").applyInArrow(compare, PACKED), np.uint32)


def repeated_strings(marked: DataFrame, buckets: int, parts: int) -> DataFrame:
    """(row, found): the spans of bytes to remove, from rows of (row, doc_id, text, found) with their shared anchors."""
    names = ["bucket", "text", "size", "first", "row", "doc_id"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, ids = batch["row"].to_numpy(), batch["doc_id"].to_numpy()
            texts = [(t.as_py() or "").encode() for t in batch["text"]]
            marks = [np.frombuffer(m.as_py(), np.uint32) for m in batch["found"]]
            held = np.concatenate([m.astype(np.int64) + (i << 32) for i, m in enumerate(marks)]) if marks else np.array([], np.int64)
            for own, first, last, key in segments(texts):
                shared = np.isin(own << 32 | _short(key), held)
                own, first, last, key = own[shared], first[shared], last[shared], key[shared]
                out = []
                for b, at in _pack((key % np.uint64(buckets)).astype(np.int64), buckets):
                    cut = [texts[o][f:t + LENGTH] for o, f, t in zip(own[at].tolist(), first[at].tolist(), last[at].tolist())]
                    out.append((b, pa.compress(b"".join(cut), "zstd", asbytes=True), np.array([len(c) for c in cut], np.int32).tobytes(),
                                first[at].astype(np.int32).tobytes(), row[own[at]].tobytes(), ids[own[at]].tobytes()))
                yield _batch(out, names)

    def sort(rows: pa.Table) -> pa.Table:
        # Equal segments are one in the suffix array, with their smallest identifier.
        numbers: dict[bytes, int] = {}
        number = []
        for text, size in zip(rows["text"], _joined(rows, "size", np.int32)):
            ends = np.cumsum(size).tolist()
            text = pa.decompress(text.as_py(), ends[-1], "zstd", asbytes=True)
            number += [numbers.setdefault(text[a:b], len(numbers)) for a, b in zip([0, *ends], ends)]
        number = np.array(number)
        first, row, ids = (np.concatenate(_joined(rows, n, k)) for n, k in
                           (("first", np.int32), ("row", np.int64), ("doc_id", np.int64)))
        least = np.full(len(numbers), np.iinfo(np.int64).max)
        np.minimum.at(least, number, ids)
        text = np.frombuffer(b"\0" + b"\0".join(numbers) + b"\0", np.uint8)
        sizes = np.array([len(t) for t in numbers])
        starts = np.cumsum(sizes + 1) - sizes
        counts = sizes - LENGTH + 1  # strings in each segment
        segment = np.repeat(np.arange(len(sizes)), counts)
        offset = np.arange(len(segment)) - np.repeat(np.cumsum(counts) - counts, counts)
        wanted, owner = np.zeros(len(text), bool), np.zeros(len(text), np.int32)
        wanted[starts[segment] + offset] = True
        owner[starts[segment] + offset] = segment
        order = suffix_order(text, wanted)
        groups = np.flatnonzero(np.append(True, ~common_prefixes(text, order)))
        keeper = np.empty(len(text), np.int64)
        keeper[order] = np.repeat(np.minimum.reduceat(least[owner[order]], groups), np.diff(np.append(groups, len(order))))
        # Runs of strings that some smaller identifier has: for the segment's smallest identifier, and for all others.
        gone = keeper[starts[segment] + offset] < least[segment]
        edge = np.flatnonzero(np.append(True, (segment[1:] != segment[:-1]) | (gone[1:] != gone[:-1])))
        ends = np.append(edge[1:], len(gone))
        run, a, b = segment[edge][gone[edge]], offset[edge][gone[edge]], offset[ends - 1][gone[edge]] + LENGTH
        own = ids == least[number]
        begin, end = np.searchsorted(run, number[own]), np.searchsorted(run, number[own], "right")
        times = end - begin
        pick = np.repeat(begin, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        spans = np.concatenate([
            np.stack([np.repeat(first[own], times) + a[pick], np.repeat(first[own], times) + b[pick]], axis=1),
            np.stack([first[~own], first[~own] + sizes[number[~own]]], axis=1)]).astype(np.int32)
        of = np.concatenate([np.repeat(row[own], times), row[~own]])
        return pa.Table.from_batches([_for_rows(of, spans, parts)])

    dealt = marked.mapInArrow(deal, "bucket long, text binary, size binary, first binary, row binary, doc_id binary")
    return _one_each(dealt.groupBy("bucket").applyInArrow(sort, PACKED), np.int32, 2)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, removed, kept) per row of (doc_id, text); ``removed`` lists the maximal removed runs."""
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    known = rows.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
    parts = 1 + size // ANCHOR_BYTES
    # Both joins take the same columns of all rows, so that Spark shuffles the texts once.
    marked = rows.join(shared_anchors(known, parts), "row")
    spans = repeated_strings(marked, 1 + size // SEGMENT_BYTES, parts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, spans in zip(batch["text"], batch["found"]):
                text = (text.as_py() or "").encode()
                runs: list[list[int]] = []
                for a, b in sorted(np.frombuffer(spans.as_py() or b"", np.int32).reshape(-1, 2).tolist()):
                    if runs and a <= runs[-1][1]:
                        runs[-1][1] = max(b, runs[-1][1])
                    else:
                        runs.append([a, b])
                sizes.append(len(text))
                removed.append([{"start": a, "end": b} for a, b in runs])
                kept.append(b"".join(text[a:b] for a, b in zip([0, *(r[1] for r in runs)], [*(r[0] for r in runs), len(text)])))
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()),
                                   pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                                   pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])

    return rows.join(spans, "row", "left").select("doc_id", "text", "found").mapInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start int, end int>>, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how much of it smaller identifiers already have, and a digest of the rest."""
    done = remove_repeats(read_table(spark, data_dir, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return done.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
