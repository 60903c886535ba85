"""Approximate summaries stay within their stated error of the exact values."""

import os

import pytest

from topicnb.jobs import tables
from topicnb.operators import approx
from topicnb.operators import training as tr


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    return tables.train_docs(spark, d).cache(), tables.classes(spark, d)


def test_vocabulary_estimate(corpus):
    docs, _ = corpus
    exact = tr.vocabulary_size(docs).first().vocab_size
    est = approx.vocabulary_size_estimate(docs).first().vocab_size_estimate
    assert abs(est - exact) <= 0.05 * exact


def test_class_vocabulary_estimates(corpus):
    docs, classes = corpus
    exact = {r.label: r["count"] for r in tr.term_counts(docs, classes).groupBy("label").count().collect()}
    for r in approx.class_vocabulary_estimates(docs, classes).collect():
        want = exact.get(r.label, 0)
        assert abs(r.distinct_estimate - want) <= 0.05 * want


def test_length_quantiles(corpus):
    docs, classes = corpus
    lengths = {}
    for r in tr.assign_classes(docs, classes).join(docs, ["file_path", "byte_offset"]).select(
            "label", "n_tokens").collect():
        lengths.setdefault(r.label, []).append(r.n_tokens)
    for r in approx.length_quantiles(docs, classes).collect():
        values = sorted(lengths[r.label])
        n = len(values)
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = q * n - 0.01 * n - 1, q * n + 0.01 * n + 1
            assert any(values[i - 1] == v for i in range(1, n + 1) if lo <= i <= hi)


def test_top_tokens_estimate(corpus):
    docs, classes = corpus
    counts = tr.term_counts(docs, classes).collect()
    by_class = {}
    for r in counts:
        by_class.setdefault(r.label, {})[r.token] = r.n
    totals = {r.label: r.class_tokens for r in tr.class_token_counts(docs, classes).collect()}
    got = approx.top_tokens_estimate(docs, classes, 20).collect()
    for label, tokens in by_class.items():
        e = 0.001 * totals[label]
        twentieth = sorted(tokens.values(), reverse=True)[min(20, len(tokens)) - 1]
        mine = [r for r in got if r.label == label]
        assert len(mine) == min(20, len(tokens))
        for r in mine:
            assert tokens[r.token] >= twentieth - e
            assert abs(r.n_estimate - tokens[r.token]) <= e
