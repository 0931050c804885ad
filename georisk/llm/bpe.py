"""Byte-level BPE encoding and decoding with a rank file.

A text is cut into pre-tokens by the vocabulary's split pattern, and each one
is merged on its own: always the pair with the lowest rank, the leftmost first.
The pairs wait in a queue made for very long pre-tokens: one bucket of
positions per rank, and above the ranks a three-level bitmap whose lowest set
bit names the next bucket. The pieces form a linked list, so that a merge
touches its two neighbours only; an entry whose pair has changed since is
skipped when it comes up. New pre-tokens of many texts share one such list, with
gaps that never merge, so that a whole bucket merges in a few array operations.

Defined cases: a null text is empty and has no ids; special tokens are ordinary
text; ids may be decoded to bytes that are not valid UTF-8 when they are cut
from a longer list.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georisk.llm.common import read_table
from georisk.session import ship_package

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokens whose ids a worker remembers, and the longest it remembers.
REMEMBERED = 250_000
REMEMBERED_CHARS = 64
# Texts are encoded together, and handed on, once they have this many characters.
CHUNK_CHARS = 1_000_000


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The rank file's bytes; a vocabulary has a fixed size, whatever the corpus."""
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


class RankQueue:
    """Positions by rank; finds the lowest rank that has any through three levels of 64-bit words."""

    def __init__(self):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.top, self.middle, self.low = 0, [0] * 64, [0] * 4096

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for rank, a, b in zip(ranks[starts[:-1]].tolist(), starts, starts[1:]):
            if rank in self.buckets:
                self.buckets[rank].append(positions[a:b])
            else:
                self.buckets[rank] = [positions[a:b]]
                self.low[rank >> 6] |= 1 << (rank & 63)
                self.middle[rank >> 12] |= 1 << (rank >> 6 & 63)
                self.top |= 1 << (rank >> 12)

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and its positions in order, some of them perhaps stale."""
        a = (self.top & -self.top).bit_length() - 1
        b = a << 6 | (self.middle[a] & -self.middle[a]).bit_length() - 1
        rank = b << 6 | (self.low[b] & -self.low[b]).bit_length() - 1
        self.low[b] &= ~(1 << (rank & 63))
        if not self.low[b]:
            self.middle[a] &= ~(1 << (b & 63))
            if not self.middle[a]:
                self.top &= ~(1 << a)
        found = self.buckets.pop(rank)
        return rank, found[0] if len(found) == 1 else np.unique(np.concatenate(found))


class Encoder(dict):
    """Text to ids. As a dictionary it holds the ids, as int32 bytes, of pre-tokens it has met."""

    def __init__(self, rank_file: bytes, pattern: str = PATTERN):
        super().__init__()
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.gap = max(ranks.values()) + 1  # stands between pre-tokens and merges with nothing
        if self.gap > 1 << 18:
            raise ValueError("the rank queue holds vocabularies of up to 262,144 tokens")
        self.split = regex.compile(pattern).findall
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        joins = {ranks[t[:i]] * (self.gap + 1) + ranks[t[i:]]: r
                 for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.joins = np.array(sorted(joins))
        self.joined = np.array([joins[k] for k in self.joins.tolist()])
        # Ranks whose token can at once be part of a token of a lower rank.
        parts = np.concatenate([self.joins // (self.gap + 1), self.joins % (self.gap + 1)])
        self.early = set(parts[np.tile(self.joined, 2) < parts].tolist())

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which two neighbours merge, or -1."""
        wanted = left * (self.gap + 1) + right
        at = np.minimum(np.searchsorted(self.joins, wanted), len(self.joins) - 1)
        return np.where(self.joins[at] == wanted, self.joined[at], -1)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of pre-tokens, as int32 bytes; all go through one queue, with gaps between them."""
        lengths = np.array([len(p) for p in pieces])
        ends = np.cumsum(lengths + 1)
        raw = np.frombuffer(b"\0" + b"\0".join(pieces) + b"\0", np.uint8)
        token = self.bytes[raw]
        token[0] = token[ends] = self.gap
        after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)
        after[-1] = before[0] = 0
        pair = self.rank(token, token[after])
        queue = RankQueue()
        at = np.flatnonzero(pair >= 0)
        queue.push(pair[at], at)
        while queue.top:
            rank, at = queue.pop()
            at = at[pair[at] == rank]  # the others are stale: one of the two has merged since
            if len(at) > 1:
                # Of pairs that overlap, as in a run of one letter, every other one merges.
                chained = after[at[:-1]] == at[1:]
                if chained.any():
                    place = np.arange(len(at))
                    first = np.maximum.accumulate(np.where(np.concatenate([[True], ~chained]), place, 0))
                    at = at[(place - first) % 2 == 0]
                if rank in self.early:
                    # A merge may bring up a lower rank, which goes first within its pre-token.
                    _, first = np.unique(np.searchsorted(ends, at), return_index=True)
                    if len(first) < len(at):
                        later = np.delete(at, first)
                        queue.push(np.full(len(later), rank), later)
                        at = at[first]
            elif not len(at):
                continue
            gone = after[at]
            rest = after[gone]
            token[at], token[gone] = rank, -1
            after[at], before[rest], pair[gone] = rest, at, -1
            changed = np.concatenate([before[at], at])
            now = self.rank(token[changed], token[after[changed]])
            pair[changed] = now
            queue.push(now[now >= 0], changed[now >= 0])
        kept = token >= 0
        stops = np.cumsum(kept)[ends].tolist()  # counts the gaps too
        ids = token[kept].astype(np.int32).tobytes()
        return [ids[4 * a:4 * b - 4] for a, b in zip([1, *stops], stops)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = [self.split(t) for t in texts]
        new = list({p for pieces in split for p in pieces if p not in self})
        if len(self) + len(new) > REMEMBERED:
            self.clear()
            new = list({p for pieces in split for p in pieces})
        raw = [p.encode() for p in new]
        whole = [self.ranks.get(p) for p in raw]
        self.update((p, np.int32(r).tobytes()) for p, r in zip(new, whole) if r is not None)
        if open_ := [i for i, r in enumerate(whole) if r is None]:
            self.update(zip([new[i] for i in open_], self.merge([raw[i] for i in open_])))
        ids = [np.frombuffer(b"".join(map(self.__getitem__, pieces)), np.int32) for pieces in split]
        for p in new:
            if len(p) > REMEMBERED_CHARS:
                del self[p]
        return ids


class Decoder:
    """Decodes many lists of ids at once from one table of all tokens' bytes."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
        listed = [tokens.get(i, b"") for i in range(max(tokens, default=-1) + 1)]
        self.tokens = np.array(listed, dtype=object)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.tokens[ids].tolist())


# One encoder and decoder per worker process and vocabulary.
@lru_cache(2)
def _encoder(rank_file: bytes) -> Encoder:
    return Encoder(rank_file)


@lru_cache(2)
def _decoder(rank_file: bytes) -> Decoder:
    return Decoder(rank_file)


def _encoded(encoder: Encoder, batches: Iterator[pa.Array]) -> Iterator[tuple[list[str], list[np.ndarray]]]:
    """Texts and their ids, some texts at a time, so that a worker never holds the ids of a whole batch."""
    for texts in batches:
        chunk, size = [], 0
        for text in texts:
            chunk.append(text.as_py() or "")
            size += len(chunk[-1])
            if size >= CHUNK_CHARS:
                yield chunk, encoder.encode(chunk)
                chunk, size = [], 0
        if chunk:
            yield chunk, encoder.encode(chunk)


def _forget(rank_file: bytes) -> None:
    """Frees the remembered pre-tokens at a task's end, as its worker process goes on to serve other steps."""
    _encoder(rank_file).clear()
    pa.default_memory_pool().release_unused()


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*rows, np.array([], np.int32)]))


def encode_documents(docs: DataFrame, rank_file: str, column: str = "text", into: str = "ids") -> DataFrame:
    """``docs`` with the token ids of a text column, array<int>."""
    ship_package(docs.sparkSession)
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(docs.sparkSession, rank_file))

    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, rows in _encoded(_encoder(ranks.value), batches):
            yield _lists(rows)
        _forget(ranks.value)

    return docs.withColumn(into, F.arrow_udf(encoded, "array<int>")(column))


def round_trip(docs: DataFrame, rank_file: str, column: str = "text", into: str = "trip") -> DataFrame:
    """``docs`` with struct<ids, decoded>: a text's ids and the bytes decoded from them, in one pass."""
    ship_package(docs.sparkSession)
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(docs.sparkSession, rank_file))

    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _decoder(ranks.value)
        for _, rows in _encoded(_encoder(ranks.value), batches):
            yield pa.StructArray.from_arrays([_lists(rows), pa.array(map(decoder.decode, rows), pa.binary())], ["ids", "decoded"])
        _forget(ranks.value)

    return docs.withColumn(into, F.arrow_udf(both, "ids array<int>, decoded binary")(column))


def _checked(texts: list[str], rows: list[np.ndarray], decoder: Decoder) -> pa.Array:
    """The ids as a column; fails if those of any text decode to something else."""
    if any(decoder.decode(ids) != text.encode() for text, ids in zip(texts, rows)):
        raise ValueError("the decoded ids differ from the text")
    return _lists(rows)


def encode_checked(docs: DataFrame, rank_file: str, column: str = "text", into: str = "ids") -> DataFrame:
    """As ``encode_documents``, but the ids are decoded again; the job fails if a text does not come back."""
    ship_package(docs.sparkSession)
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(docs.sparkSession, rank_file))

    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _decoder(ranks.value)
        for texts, rows in _encoded(_encoder(ranks.value), batches):
            yield _checked(texts, rows, decoder)
        _forget(ranks.value)

    return docs.withColumn(into, F.arrow_udf(encoded, "array<int>")(column))


def decode_documents(docs: DataFrame, rank_file: str, column: str = "ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that a column of token ids stands for."""
    ship_package(docs.sparkSession)
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(docs.sparkSession, rank_file))

    def decoded(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _decoder(ranks.value)
        for batch in lists:
            yield pa.array([decoder.decode(row.values.to_numpy()) if row.is_valid else None for row in batch], pa.binary())

    return docs.withColumn(into, F.arrow_udf(decoded, "binary")(column))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the bytes decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    docs = round_trip(read_table(spark, data_dir, "documents").select("doc_id", "text"), path)
    return docs.select(
        "doc_id", F.size("trip.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("trip.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"))
