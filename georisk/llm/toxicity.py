"""Toxicity by a weighted finite-state grammar over clauses.

Five small transducers read a clause word by word: insult, threat, target,
negation and reported speech. Their composition is one automaton whose state
holds all five, so a clause ends with a pattern such as "insult, aimed at
someone, negated". A document's score comes from its matched clauses: each part
of a pattern has a weight, and the weights start from a plain reading of the
parts (an insult counts for, a negated one less) and are moved by labelled text.

Insults are learned too, in any language: words, or beginnings of words, that
keep turning up in toxic and hardly ever in other documents. Evidence counts once per following word, so
copies of one text do not make its words look like insults. Both are fitted on
at most ``SAMPLE`` labelled documents, taken by a hash of their identifier.

Defined cases: null and empty texts match no clause and get the score of any
such text; without labels no insult is known and every score is low.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from georisk.llm.common import read_table, saved
from georisk.session import ship_package

SAMPLE = 12_000
# Words of English, German, French and Spanish.
THREATS = "kill hurt destroy crush töten vernichten verletzen tuer détruire blesser matar destruir herir"
TARGETS = ("you your he she they him her them du dich ihr euch sie er tu toi vous il elle ils ustedes tú él ella ellos")
NEGATIONS = "not never no nicht kein keine nie ne pas jamais nunca jamás"
REPORTS = "said says wrote claimed called sagte schrieb nannte dit écrit appelé dijo escribió llamó"
NEGATION_REACH = 3
STEMS = range(4, 9)  # letters of the beginnings that may mark an insult
FAMILY = 4  # words that must share one

TOKEN = re.compile(r"[^\W\d_]+|[.!?;\n]")
WORD = re.compile(r"[^\W\d_]+")
PARTS = ("insult", "threat", "target", "negated", "reported")
# What a clause adds before any label is seen; the last number belongs to a text without matches.
START = np.array([4.0, 2.0, 0.5, -1.0, -0.5, -3.0])
FIRMNESS = 0.05  # how firmly the weights hold to START

# Each transducer: its first state, and (state, symbol) -> state for the symbols that move it.
# Symbols: i insult, t threat, y target, n negation, r report, o any other word.
SINGLE = {"insult": "i", "threat": "t", "target": "y", "reported": "r"}
MOVES = {part: {(0, symbol): 1} for part, symbol in SINGLE.items()}
MOVES["negated"] = {
    # 0 idle, 2.. words left in reach of a negation, 1 an insult or threat was in reach
    **{(state, "n"): NEGATION_REACH + 1 for state in range(NEGATION_REACH + 2) if state != 1},
    **{(state, s): 1 for state in range(2, NEGATION_REACH + 2) for s in "it"},
    **{(state, s): state - 1 if state > 2 else 0 for state in range(2, NEGATION_REACH + 2) for s in "yro"},
}


def compose() -> dict[tuple, tuple]:
    """The product of the transducers: (states, symbol) -> states."""
    sizes = [NEGATION_REACH + 2 if part == "negated" else 2 for part in PARTS]
    return {(states, symbol): tuple(MOVES[p].get((s, symbol), s) for p, s in zip(PARTS, states))
            for states in product(*map(range, sizes)) for symbol in "itynro"}


class Grammar:
    def __init__(self, insults: set[str], weights: np.ndarray = START):
        self.symbols = {w: s for words, s in ((REPORTS, "r"), (NEGATIONS, "n"), (TARGETS, "y"), (THREATS, "t"))
                        for w in words.split()} | dict.fromkeys(insults, "i")
        self.triggers = insults | set(THREATS.split())
        # A learned beginning of words ends in a star.
        self.stems = {n: {w[:-1] for w in insults if len(w) == n + 1 and w[-1] == "*"} for n in STEMS}
        self.stems = {n: stems for n, stems in self.stems.items() if stems}
        self.moves = compose()
        self.weights = weights

    def symbol(self, word: str) -> str:
        found = self.symbols.get(word)
        return found or ("i" if any(word[:n] in stems for n, stems in self.stems.items()) else "o")

    def clauses(self, text: str) -> Iterator[tuple]:
        """The pattern of each clause with an insult or a threat."""
        lower = text.lower()
        words = set(WORD.findall(lower))
        if self.triggers.isdisjoint(words) and all(stems.isdisjoint([w[:n] for w in words]) for n, stems in self.stems.items()):
            return
        start = state = (0,) * len(PARTS)
        for token in [*TOKEN.findall(lower), "."]:
            if token in ".!?;\n":
                if state[0] or state[1]:
                    yield tuple(int(s == 1) for s in state)
                state = start
            else:
                state = self.moves[state, self.symbol(token)]

    def features(self, text: str | None) -> np.ndarray:
        """How many matched clauses have each part, on a log scale, and a constant."""
        found = list(self.clauses(text or ""))
        sums = np.sum(found, axis=0) if found else np.zeros(len(PARTS))
        return np.append(np.log2(1 + sums), 1.0)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-self.features(text) @ self.weights)))


def learn_insults(labelled: DataFrame) -> set[str]:
    """Words that mark toxic text, and beginnings of words (``abc*``), from rows of (text, toxic)."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)
    pairs = labelled.select("toxic", words.alias("w")).select("toxic", F.explode(
        F.arrays_zip(F.col("w").alias("word"), F.slice("w", 2, 1 << 30).alias("next"))).alias("p"))
    counts = saved(pairs.select("toxic", "p.word", "p.next").distinct().groupBy("word")
                   .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    total = counts.agg(F.sum("bad"), F.sum("good"), F.count("*")).first()
    stems = F.transform(F.array(*map(F.lit, STEMS)), 
                        lambda n: F.when(F.length("word") >= n, F.concat(F.substring("word", F.lit(1), n), F.lit("*"))))
    stems = counts.select(F.explode(F.array_compact(stems)).alias("word"), "bad", "good").groupBy("word") \
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count_if(F.col("bad") > 1).alias("family")) \
        .where(F.col("family") >= FAMILY).drop("family")
    if not total[0] or not total[1]:
        return set()
    share = total[0] / (total[0] + total[1])
    # The log-likelihood gain over the common share must beat the luckiest of all words.
    n, bad = F.col("bad") + F.col("good"), F.col("bad")
    own = bad / n
    gain = bad * F.log(own / share) + F.when(F.col("good") > 0, F.col("good") * F.log((1 - own) / (1 - share))).otherwise(0)
    marks = counts.union(stems).where((bad > 0) & (own > 0.95) & (gain > math.log(100 * total[2])))
    found = {r["word"] for r in marks.select("word").collect()}
    # What a shorter beginning covers need not be listed.
    return {w for w in found if not any(w[:n] + "*" in found for n in STEMS if n < len(w.rstrip("*")) or (n == len(w)))}


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Grammar:
    """A grammar from rows of (doc_id, text, toxic); at most ``sample`` of them are used."""
    ship_package(labelled.sparkSession)
    labelled = labelled.where(F.col("toxic").isin(0, 1) & F.col("text").isNotNull())
    chosen = labelled.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(sample)
    rows = saved(labelled.join(F.broadcast(chosen), "doc_id", "left_semi").select("text", F.col("toxic").cast("int").alias("toxic")))
    grammar = Grammar(learn_insults(rows))
    patterns = F.pandas_udf(lambda texts: pd.Series([grammar.features(t).tolist() for t in texts]), "array<double>")
    seen = rows.select(patterns("text").alias("x"), "toxic").groupBy("x", "toxic").count().collect()
    if seen:
        x, y, n = np.array([r["x"] for r in seen]), np.array([r["toxic"] for r in seen]), np.array([r["count"] for r in seen])
        weights = START.copy()
        for _ in range(30):  # Newton steps of a logistic regression held to START
            p = 1 / (1 + np.exp(-x @ weights))
            slope = x.T @ (n * (y - p)) - FIRMNESS * (weights - START)
            bend = (x * (n * p * (1 - p))[:, None]).T @ x + FIRMNESS * np.eye(len(weights))
            weights = weights + np.clip(np.linalg.solve(bend, slope), -2, 2)
        grammar.weights = weights
    return grammar


def toxicity(text: str, grammar: Grammar) -> Column:
    return F.pandas_udf(lambda texts: pd.Series([grammar.score(t) for t in texts], dtype="float64"), "double")(text)


def bucket(n: int) -> Column:
    """Which of n equal parts of the documents one belongs to."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with labels, without the fifth that is held out to measure accuracy."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    return read_table(spark, data_dir, "documents").select("doc_id", "text").join(labels, "doc_id") \
        .where(bucket(5) != 0)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the probability that it is toxic, and whether its label was held out."""
    grammar = fit(labelled_documents(spark, data_dir))
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", F.coalesce(bucket(5) == 0, F.lit(False)).alias("held_out"),
                       toxicity("text", grammar).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, grammar: Grammar, threshold: float = 0.5) -> DataFrame:
    return docs.where(toxicity("text", grammar) < threshold)
