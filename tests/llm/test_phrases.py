"""Phrase mining against a plain count of all phrases. All texts are made up."""

import re
from collections import Counter

import pytest

from topicnb.llm import phrases
from topicnb.llm.phrases import phrases as mined


def counted(rows, best):
    """The phrases of (text, lang) rows by counting every run of words."""
    found, total = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        counts = found.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = [w for w in re.split("[ \t]+", piece) if w]
            total[lang] += len(words)
            counts.update(tuple(words[i : i + k]) for i in range(len(words)) for k in range(1, 5) if i + k <= len(words))
    out = []
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= 30}
        inner = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * counts[p[i : i + k]]}
        rows = []
        for p in frequent.keys() - inner:
            score, k = min((2_000_000 * counts[p] // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -counts[p], " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:best], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


TEXTS = [
    ("New York, new york city hall! New York City Hall", "en"), ("a a a a a a", "en"), ("über x straße\tüber x", "de"),
    ("new york\ncity hall", None), ("", "en"), (None, "de"), ("one two. three four", "en"), ("one two three four", "en"),
]


def test_equals_a_plain_count(spark):
    rows = [r for k, r in enumerate(TEXTS) for _ in range(28 + k % 3)] + [("hall new " * 3000, "en")]
    docs = spark.createDataFrame([(t, lang, 0) for t, lang in rows], "text string, lang string, n int")
    for best in (2000, 3):
        assert sorted(map(tuple, mined(docs, best=best).collect())) == counted(rows, best)


def test_full_counters_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "LEAST_BITS", 9)
    monkeypatch.setattr(phrases, "MOST_BITS", 9)
    rows = [r for r in TEXTS for _ in range(31)] + [(" ".join(f"w{k * j % 977}" for k in range(900)), "en") for j in range(40)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, mined(docs).collect())) == counted(rows, 2000)


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_without_words(spark, rows):
    assert mined(spark.createDataFrame(rows, "text string, lang string")).collect() == []
