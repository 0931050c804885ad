"""Phrase mining against plain counting, on texts made up for the tests."""

import random
import re
from collections import Counter

import pytest

from georisk.llm import collocations as C


def plain_collocations(rows, min_count, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + size])] += 1
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        gone = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in gone:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def texts():
    rng = random.Random(1)
    vocabulary = ["New", "york", "YORK", "city", "of", "the", "é", "É", "naïve", "a", "ab", "a\x00", "x" * 300, "日本", "\xa0", "-", "the\x1f"]
    rows = []
    for i in range(300):
        words = rng.choices(vocabulary, [9, 9, 2, 6, 9, 9, 3, 2, 3, 5, 2, 1, 1, 3, 1, 2, 1], k=rng.randint(0, 60))
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", " , ", "\n", " \r\n "]) for w in words)
        rows.append((rng.choice(["en", "en", "en", "fr", None, "odd\nname"]), text))
    return [*rows, ("en", None), (None, None), ("de", ""), ("en", "new york city " * 3000), ("en", " . "), ("en", "New")]


@pytest.mark.parametrize("trie_phrases", [C.TRIE_PHRASES, 100])
def test_equals_plain_counting(spark, monkeypatch, trie_phrases):
    monkeypatch.setattr(C, "TRIE_PHRASES", trie_phrases)
    rows = texts()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(3)
    got = [tuple(r) for r in C.collocations(docs, min_count=4, top=50).collect()]
    assert sorted(got) == plain_collocations(rows, 4, 50)


def test_no_phrases(spark):
    docs = spark.createDataFrame([("en", "one two")], "lang string, text string")
    assert C.collocations(docs).count() == 0
    assert C.collocations(docs.limit(0)).count() == 0


def test_trie_finds_every_key():
    rng = random.Random(2)
    keys = sorted({bytes(rng.choices(range(256), k=rng.randint(1, 6))) for _ in range(5000)} | {b"a", b"ab", b"abc"})
    trie = C.Trie(keys)
    assert [trie.key[trie.after(k)] for k in keys] == list(range(len(keys)))
    assert trie.after(b"abcd" * 9) == -1
    assert (trie.check >= 0).sum() == len({k[:i] for k in keys for i in range(1, len(k) + 1)})


def test_phrases_outside_the_tries_are_counted_in_the_same_pass(spark, monkeypatch):
    monkeypatch.setattr(C, "TRIE_PHRASES", 5)
    passes, count = [], C._count_phrases
    monkeypatch.setattr(C, "_count_phrases", lambda *a: passes.append(len(a[2])) or count(*a))
    rows = texts()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    assert sorted(tuple(r) for r in C.collocations(docs, min_count=4, top=50).collect()) == plain_collocations(rows, 4, 50)
    assert len(passes) == 2 and passes[1] <= C.TRIES_AT_ONCE


def test_packed_buckets_come_back():
    rng = random.Random(3)
    places = C.np.array(sorted([0, 0, 255, 510, *rng.choices(range(1 << 20), k=3000)]))
    assert C._unpack(C._pack(places)).tolist() == places.tolist()
