"""Whole text jobs against plain Python, over small tables that hold odd rows."""

import hashlib
import os
import re
import zlib
from collections import Counter

import math

import numpy as np
import pytest

from georisk.llm import chat, class_lm, exact_dedup, secrets
from georisk.llm.common import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_base_scores_equal_plain_counting(spark, odd_dir):
    docs = [(r["doc_id"], r["text"]) for r in read_table(spark, odd_dir, "documents").select("doc_id", "text").collect()]
    words = [[*re.findall(r"[^\x20\x09-\x0D]+", folded(t)), None] for _, t in docs]
    held = [d is not None and zlib.crc32(str(d).encode()) % 7 == 2 for d, _ in docs]
    seen = Counter(w for text, out in zip(words, held) if not out for w in text)
    total = sum(seen.values())
    expected = sorted((d or -1, h, len(w), sum(seen[x] > 0 for x in w), total,
                       round(sum(math.log10((seen[x] + 1) / (total + len(seen) + 1)) for x in w), 4))
                      for (d, _), w, h in zip(docs, words, held))
    rows = class_lm.document_scores(spark, odd_dir).collect()
    got = sorted((r["doc_id"] or -1, r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 4)) for r in rows)
    assert [g[:5] for g in got] == [e[:5] for e in expected]
    assert np.allclose([g[5] for g in got], [e[5] for e in expected], atol=1e-3)
    assert all(math.isfinite(r["score"]) and r["score"] < 0 for r in rows)
    assert sum(r["score"] for r in rows if r["held_out"]) > sum(r["base_score"] for r in rows if r["held_out"])


def test_every_frequent_word_has_a_unit_of_its_own():
    keys = np.unique(np.array([class_lm.word_key(f"w{i}") for i in range(2000)], np.uint64))
    frequent = keys[::4][:511]
    assert (class_lm.units(keys, frequent)[1:] < class_lm.FREQUENT).sum() == len(frequent)


def test_copies_equal_plain_grouping(spark, odd_dir):
    docs = [(r["doc_id"], folded(r["text"])) for r in read_table(spark, odd_dir, "documents").collect()]
    groups = {}
    for doc_id, text in docs:
        groups.setdefault(text, []).append(doc_id)
    expected = sorted((d, max(groups[t]), len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for d, t in docs)
    rows = exact_dedup.document_copies(spark, odd_dir).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in rows) == expected
    assert sum(r["kept"] for r in rows) == len(groups)


def test_no_mark_stands_in_a_text(spark):
    # Made-up turns with the template's marks and roles of several lines.
    texts = ["read <s>this</s> please", "[INST]", r"<\s> and <s>", r"\n", "plain\\", "</s>", "a\nb"]
    turns = [(i, 0, role, text) for i, (role, text) in enumerate((r, t) for r in ["user", "assistant", "a\nb\\n\\", "[/INST]\\\n"] for t in texts)]
    rows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert len(rows) == len(turns)
    for r in rows:
        assert (r["turns"][0]["role"], r["turns"][0]["text"]) == turns[r["conv_id"]][2:]
        assert len(re.findall(chat.MARK, r["formatted"])) == 2


def test_short_credentials_of_a_learned_format_are_found():
    # Made-up credentials: ten letters that go up and down between two groups.
    examples = ["".join("bz"[(i >> k) % 2] + "QA"[(i >> k) % 2] for k in range(5)) for i in range(32)]
    learned = secrets.Automaton(examples)
    text = f"the key {examples[7]} is not a word"
    assert secrets.secret_spans(text, [learned]) == [(8, "format", 18)]
