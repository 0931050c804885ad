"""Finding secrets: fixed patterns, and formats learned by grammar inference.

Three patterns find assigned passwords and tokens, access keys and long
hexadecimal strings. What they find in the documents is labelled by its kind and
serves as examples of that format: per kind, a prefix tree of the examples is
folded into a probabilistic automaton by merging states whose continuations are
statistically alike (Hoeffding's bound). All other long runs of credential
characters are then scored by how likely the automata are to write them, and
those that are as likely as a format's own examples are reported as well.

Characters are read as classes (digits, a-f, g-z, A-F, G-Z, others themselves),
so an automaton learns a format and not the secrets. At most ``EXAMPLES`` values
per kind, taken by hash, are used to learn; every text is scanned whole.

Defined cases: a null text is empty; a kind without examples adds nothing; a
learned span never overlaps one of the patterns' spans.
"""

from __future__ import annotations

import math
import re


import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from georisk.llm.common import read_table, saved
from georisk.session import ship_package

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
KEYWORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")  # a run's first match starts where the run does
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]+")
LEARNED = "format"

EXAMPLES = 300
LONGEST = 200  # characters of an example
ALPHA = 0.05  # chance of keeping two like states apart
UNSEEN = math.log(1e-4)
CLASSES = str.maketrans({c: k for chars, k in (("0123456789", "0"), ("abcdef", "a"), ("ghijklmnopqrstuvwxyz", "g"),
                                               ("ABCDEF", "A"), ("GHIJKLMNOPQRSTUVWXYZ", "G")) for c in chars})


def known_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, start of the value) of the fixed patterns, by start and kind."""
    found = []
    lower = text.lower()
    if any(k in lower for k in KEYWORDS):
        found += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(found)


class Automaton:
    """A probabilistic automaton: per state how often it was left by each symbol and how often a text ended in it."""

    def __init__(self, examples: list[str]):
        self.next: list[dict[str, int]] = [{}]
        self.seen: list[dict[str, int]] = [{}]  # "" counts the ends
        for text in examples:
            state = 0
            for symbol in text.translate(CLASSES):
                self.seen[state][symbol] = self.seen[state].get(symbol, 0) + 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.seen.append({})
                state = self.next[state][symbol]
            self.seen[state][""] = self.seen[state].get("", 0) + 1
        self._fold()
        self.shortest = min(map(len, examples), default=0)
        scores = sorted(self.score(t) for t in examples)
        self.least = scores[len(scores) // 100] if scores else math.inf

    def _alike(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = sum(self.seen[a].values()), sum(self.seen[b].values())
            room = math.sqrt(0.5 * math.log(2 / ALPHA)) * (n ** -0.5 + m ** -0.5)
            if room < 1 and any(abs(self.seen[a].get(s, 0) / n - self.seen[b].get(s, 0) / m) > room
                                for s in {*self.seen[a], *self.seen[b]}):
                return False
            pairs += [(self.next[a][s], t) for s, t in self.next[b].items() if s in self.next[a]]
        return True

    def _merge(self, a: int, b: int) -> None:
        """Adds the tree under b to the automaton at a."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            for symbol, count in self.seen[b].items():
                self.seen[a][symbol] = self.seen[a].get(symbol, 0) + count
            for symbol, state in self.next[b].items():
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], state))
                else:
                    self.next[a][symbol] = state

    def _fold(self) -> None:
        """Goes through the tree from its root; a state joins the first settled one that is like it, or settles."""
        settled = [0]
        while border := [(s, c, t) for s in settled for c, t in self.next[s].items() if t not in settled]:
            state, symbol, target = max(border, key=lambda x: sum(self.seen[x[2]].values()))
            for other in settled:
                if self._alike(other, target):
                    self.next[state][symbol] = other
                    self._merge(other, target)
                    break
            else:
                settled.append(target)

    def score(self, text: str) -> float:
        """The mean log-likelihood of a text's symbols and its end."""
        state, total = 0, 0.0
        for symbol in [*text.translate(CLASSES), ""]:
            seen = self.seen[state] if state >= 0 else {}
            total += math.log(seen[symbol] / sum(seen.values())) if symbol in seen else UNSEEN
            if symbol:
                state = self.next[state].get(symbol, -1) if state >= 0 else -1
        return total / (len(text) + 1)


def learn_formats(docs: DataFrame, examples: int = EXAMPLES) -> list[Automaton]:
    """An automaton per kind of secret that occurs in the documents."""
    def values(texts: pd.Series) -> pd.Series:
        return pd.Series([[(KINDS[k], t[v:e]) for _, k, e, v in known_spans(t or "") if e - v <= LONGEST] for t in texts])

    found = docs.select(F.explode(F.pandas_udf(values, "array<struct<kind string, value string>>")("text")).alias("v")) \
        .select("v.kind", "v.value").distinct()
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value"))
    chosen = found.withColumn("place", place).where(F.col("place") <= examples).orderBy("kind", "place").collect()
    return [Automaton([r["value"] for r in chosen if r["kind"] == kind])
            for kind in KINDS if any(r["kind"] == kind for r in chosen)]


def secret_spans(text: str, formats: list[Automaton]) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all secrets in a text, in code points."""
    known = known_spans(text)
    spans = [(start, kind, end) for start, kind, end, _ in known]
    shortest = min((a.shortest for a in formats), default=math.inf)
    if any(len(w) >= shortest for w in text.split()):
        for m in CANDIDATE.finditer(text):
            size = m.end() - m.start()
            if size >= shortest and not any(start < m.end() and m.start() < end for start, _, end, _ in known) \
                    and any(size >= a.shortest and a.score(m[0]) >= a.least for a in formats):
                spans.append((m.start(), len(KINDS), m.end()))
    return [(start, (*KINDS, LEARNED)[kind], end) for start, kind, end in sorted(spans)]


def find_secrets(docs: DataFrame, formats: list[Automaton], column: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with the spans of the secrets in a text column, array<struct<kind, start, end>>."""
    ship_package(docs.sparkSession)

    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[(kind, start, end) for start, kind, end in secret_spans(t or "", formats)] for t in texts])

    return docs.withColumn(into, F.pandas_udf(spans, "array<struct<kind string, start int, end int>>")(column))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of each fixed pattern, a digest of their spans, and all spans."""
    ship_package(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, learn_formats(docs))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(count, KINDS),
                        F.sha2(written(F.filter("secrets", lambda s: s["kind"] != LEARNED)), 256).alias("base_sha256"),
                        written(F.col("secrets")).alias("spans"))
