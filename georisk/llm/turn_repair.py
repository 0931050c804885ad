"""Repair of damaged conversations by the cheapest edits, found with branch-and-bound.

A good conversation is an optional system turn and then pairs of user and
assistant turns. Each turn of a damaged one is kept (K), given the role user or
assistant (R, cost 2) or deleted (D, cost 3); empty turns may be inserted
anywhere (I, cost 2). Blank turns and repeats must go. A truncated turn that
stays costs 1 more. The answer is the cheapest list of edits, and of equally
cheap ones the first in ASCII order.

The search goes depth first over an explicit stack of partial edit lists:

- A suffix bound says what the turns still to come cost at least, by the role
  due next. It leaves out that a system turn must not stand alone.
- The incumbent is the best complete list (cost, edits). A partial list whose
  cost and bound exceed it is cut off, and so is one that could at best tie
  with it but comes later in ASCII order.
- A table per node (turn, role due next) holds the best partial list that came
  there; worse ones end there.

When the stack is empty, the incumbent is proved best.

Defined cases: null roles and texts count as empty. Turns without a number come
first; turns of equal number are ordered by role and text. An unknown role is
never kept. Only the first letter of a role counts (s, u or a). Other columns are
ignored. An empty table gives no conversation. One conversation is one unit of
work and one output row, so it has to fit a worker's memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from georisk.session import ship_package

LAST_SIGN = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")
SENTENCE_ENDS = ".!?"
GOOD_NEIGHBOURS = {"su", "ua", "au"}

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
NEVER = 1 << 60

# What may come next: anything that opens a conversation, the first user turn
# after a system turn, the answer to a user turn, or another pair.
START, AFTER_SYSTEM, ANSWER, PAIRED = range(4)
COMPLETE = (START, PAIRED)

REPAIR_SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                 "audit string, repaired array<struct<role:string,text:string>>")


class Edits(NamedTuple):
    """The last edit of a partial list and the list before it."""
    length: int
    code: str
    before: "Edits | None"


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """Per turn its first fault: blank, duplicate, truncated or none ('')."""
    seen, found = set(), []
    for turn in turns:
        last = LAST_SIGN.search(turn[1])
        found.append("blank" if last is None else "duplicate" if turn in seen
                     else "" if last[1] in SENTENCE_ENDS else "truncated")
        seen.add(turn)
    return found


def _suffix_bounds(roles: list[str], found: list[str]) -> list[tuple[int, int, int, int]]:
    """Per position the least cost of all later turns, by what is due (START to PAIRED)."""
    start, user, answer = 0, 0, INSERT
    bounds = [(start, user, answer, user)]
    for role, fault in zip(reversed(roles), reversed(found)):
        stays = TRUNCATED if fault == "truncated" else NEVER if fault else 0
        opening = min(start + DELETE, user + stays if role == "s" else NEVER)
        user, answer = (min(user + DELETE, answer + stays + (0 if role == "u" else REROLE)),
                        min(answer + DELETE, user + stays + (0 if role == "a" else REROLE)))
        user, answer = min(user, answer + INSERT), min(answer, user + INSERT)
        start = min(opening, user)
        bounds.append((start, user, answer, user))
    return bounds[::-1]


def _edits(role: str, fault: str, due: int) -> Iterator[tuple[str, int, int]]:
    """The edits that a turn allows: code, cost and what is due after it."""
    after = PAIRED if due == ANSWER else ANSWER
    yield "D", DELETE, due
    if fault not in ("blank", "duplicate"):
        stays = TRUNCATED if fault else 0
        if role == "s" and due == START:
            yield "K", stays, AFTER_SYSTEM
        elif role == ("a" if due == ANSWER else "u"):
            yield "K", stays, after
        yield "R", REROLE + stays, after


def _before(a: Edits | None, b: Edits | None) -> bool:
    """Whether list ``a`` comes before ``b`` in ASCII order; they are compared back to where they part."""
    shorter = (a.length if a else 0) < (b.length if b else 0)
    last_a = last_b = ""
    while a is not b:
        length_a, length_b = a.length if a else 0, b.length if b else 0
        if length_a >= length_b:
            last_a, a = a.code, a.before
        if length_b >= length_a:
            last_b, b = b.code, b.before
    return last_a < last_b if last_a and last_b else shorter


def cheapest_edits(roles: list[str], found: list[str]) -> tuple[int, str]:
    """Cost and codes of the cheapest edits for turns with these role initials and faults."""
    n, bounds = len(roles), _suffix_bounds(roles, found)
    best_cost, best = NEVER, None
    path: list[Edits | None] = []  # the incumbent's partial lists by length
    table: dict[tuple[int, int], tuple[int, Edits | None]] = {}
    stack: list[tuple[int, int, int, Edits | None]] = [(0, START, 0, None)]
    while stack:
        at, due, cost, edits = stack.pop()
        least = cost + bounds[at][due]
        if least > best_cost:
            continue
        if least == best_cost and edits is not None and not (edits.length < len(path) and path[edits.length] is edits):
            parted = edits
            while parted.before is not None and not (
                    parted.before.length < len(path) and path[parted.before.length] is parted.before):
                parted = parted.before
            if parted.length >= len(path) or parted.code > path[parted.length].code:
                continue
        known = table.get((at, due))
        if known is not None and (known[0] < cost or known[0] == cost and not _before(edits, known[1])):
            continue
        table[at, due] = cost, edits
        if at == n and due in COMPLETE and (cost < best_cost or _before(edits, best)):
            best_cost, best, path, back = cost, edits, [], edits
            while back is not None:
                path.append(back)
                back = back.before
            path = [None, *reversed(path)]
        length = edits.length + 1 if edits else 1
        steps = [("I", INSERT, at, PAIRED if due == ANSWER else ANSWER)]
        if at < n:
            steps += [(code, price, at + 1, then) for code, price, then in _edits(roles[at], found[at], due)]
        # The most promising step is taken first, so it is pushed last.
        steps.sort(key=lambda s: (s[1] + bounds[s[2]][s[3]], s[0]), reverse=True)
        stack += [(to, then, cost + price, Edits(length, code, edits)) for code, price, to, then in steps]
    return best_cost, "".join(e.code for e in path[1:])


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired turns."""
    repaired, rest = [], iter(turns)
    for code in audit:
        role, text = ("", "") if code == "I" else next(rest)
        if code == "D":
            continue
        if code != "K":
            role = "assistant" if repaired and repaired[-1][0][:1] == "u" else "user"
        repaired.append((role, text))
    return repaired


def _repaired(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for conv_id, gaps, packed in zip(frame["conv_id"], frame["gaps"], frame["turns"]):
            turns = [(t["role"], t["text"]) for t in packed]
            roles, found = [role[:1] for role, _ in turns], faults(turns)
            cost, audit = cheapest_edits(roles, found)
            rows.append((conv_id, gaps, *(found.count(f) for f in ("blank", "duplicate", "truncated")),
                         sum(a + b not in GOOD_NEIGHBOURS for a, b in zip(roles, roles[1:])), cost, audit,
                         [{"role": role, "text": text} for role, text in apply_edits(turns, audit)]))
        yield pd.DataFrame(rows, columns=[f.split()[0] for f in REPAIR_SCHEMA.split(", ")]).astype({"conv_id": "Int64"})


def repair_conversations(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """One row per conversation: counted faults, cost and codes of the edits, and the repaired turns.

    ``turns`` has conv_id, turn, role and text. Conversations named by ``expected`` (conv_id) of
    which no turn is left are returned too, with zeros, no edits and no turns.
    """
    ship_package(turns.sparkSession)
    text = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    numbers = F.array_distinct(F.filter("turns.turn", lambda t: t.isNotNull()))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(text)).alias("turns")) \
        .select(F.col("conv_id").cast("long").alias("conv_id"), gaps.alias("gaps"), "turns")
    done = whole.mapInPandas(_repaired, REPAIR_SCHEMA)
    if expected is None:
        return done
    lost = expected.select(F.col("conv_id").cast("long").alias("conv_id")).distinct() \
        .join(turns.select(F.col("conv_id").cast("long").alias("_id")), F.col("conv_id").eqNullSafe(F.col("_id")), "left_anti")
    nothing = {"audit": "''", "repaired": "array()"}
    return done.unionByName(lost.select("conv_id", *[
        F.expr(nothing.get(name, "0")).cast(done.schema[name].dataType).alias(name) for name in done.columns[1:]]))


def repair_digests(turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """The repair of each conversation with a digest of its repaired turns instead of the turns."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repair_conversations(turns, expected).withColumn(
        "repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
