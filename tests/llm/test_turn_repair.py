"""Conversation repair against a search through all edit lists, on turns made up for the tests."""

import functools
import hashlib
import random
import time

from georisk.llm import turn_repair
from georisk.llm.turn_repair import apply_edits, cheapest_edits, faults


def all_edits(roles, found):
    """Cheapest (cost, edits) by trying every edit at every turn, with the roles so far as a pattern state."""
    def step(state, role):
        return {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}.get((state, role))

    @functools.cache
    def best(i, state, inserts):
        options = [(0, "")] if i == len(roles) and state in ("", "a") else []
        nexts = []
        if inserts < 3:
            nexts += [("I", 2, i, role, inserts + 1) for role in "ua"]
        if i < len(roles):
            options += [(3 + c, "D" + e) for c, e in [best(i + 1, state, 0)]]
            if found[i] not in ("blank", "duplicate"):
                stays = found[i] == "truncated"
                nexts += [("K", stays, i + 1, roles[i], 0)] + [("R", 2 + stays, i + 1, role, 0) for role in "ua"]
        for code, price, to, role, count in nexts:
            if then := step(state, role):
                cost, rest = best(to, then, count)
                options.append((price + cost, code + rest))
        return min(options, default=(10 ** 9, ""))

    return best(0, "", 0)


def test_edits_equal_all_edit_lists():
    rng = random.Random(4)
    for n in [0, 1, 2, 3, 5, 8, 8, 8, 12] * 40:
        roles = [rng.choice(["s", "u", "a", "u", "a", "x", ""]) for _ in range(n)]
        found = [rng.choice(["", "", "", "truncated", "blank", "duplicate"]) for _ in range(n)]
        assert cheapest_edits(roles, found) == all_edits(tuple(roles), tuple(found)), (roles, found)


def test_long_conversations_stay_quick():
    rng = random.Random(5)
    started = time.monotonic()
    for letters in ["ua", "u", "a", "s", "sua"]:
        roles = [rng.choice(letters) for _ in range(5000)]
        cost, audit = cheapest_edits(roles, [""] * 5000)
        assert len(audit.replace("I", "")) == 5000 and cost > 0
    assert time.monotonic() - started < 60


def test_first_fault_counts():
    turns = [("user", "Hi."), ("user", "Hi."), ("user", " \n"), ("user", " \n"), ("user", "so\xa0"), ("assistant", "Hi. \t")]
    assert faults(turns) == ["", "duplicate", "blank", "blank", "truncated", ""]


def test_repaired_turns(spark):
    rows = [(1, 2, "user", "Who?", 0), (1, 4, "user", "I.", 0), (1, None, "system", "Be kind.", 0), (2, 0, None, None, 0),
            (3, 5, "user", "Yes", 0), (3, 5, "user", "Yes", 0), (None, 1, "user", "No id.", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, gaps int")
    asked = spark.createDataFrame([(1,), (4,), (4,)], "conv_id long")
    got = {r["conv_id"]: r for r in turn_repair.repair_conversations(turns, expected=asked).collect()}
    assert set(got) == {1, 2, 3, 4, None}
    one = got[1]
    assert (one["gaps"], one["illegal"], one["cost"], one["audit"]) == (1, 1, 2, "KKR")
    assert [tuple(t) for t in one["repaired"]] == [("system", "Be kind."), ("user", "Who?"), ("assistant", "I.")]
    assert (got[2]["blank"], got[2]["audit"], got[2]["repaired"]) == (1, "D", [])
    assert (got[3]["duplicate"], got[3]["truncated"], got[3]["audit"]) == (1, 1, "DD")
    assert (got[4]["cost"], got[4]["audit"], got[4]["repaired"]) == (0, "", [])
    digest = {r["conv_id"]: r["repaired_sha256"] for r in turn_repair.repair_digests(turns, asked).collect()}
    assert digest[1] == hashlib.sha256(b"system:Be kind.\nuser:Who?\nassistant:I.").hexdigest()
    assert digest[4] == digest[2] == hashlib.sha256(b"").hexdigest()
    assert turn_repair.repair_conversations(turns.limit(0)).count() == 0
