"""Tags, explanations, the review threshold and learning from untagged articles against plain Python.

All documents are made up.
"""

import math
import random
from collections import Counter

import pytest

from topicnb.operators import decisions
from topicnb.operators.training import fit
from topicnb.plans.untagged import train_with_untagged

CLASSES = ["A", "B", "C"]
TRAIN = [("A", "x x y"), ("A,B", "y z"), ("B", "z z w"), ("", "q x"), ("", "w"), ("B", "")]
DOCS = [(1, "x y x"), (2, "w w z"), (3, "new q q"), (4, "y"), (5, ""), (6, "é b a")]


def frame(spark, rows, first):
    return spark.createDataFrame([(a, b.split()) for a, b in rows], f"{first}, tokens array<string>")


def counts(label):
    own = [t.split() for labels, t in TRAIN if label is None or label in labels]
    return len(own), Counter(w for t in own for w in t)


def test_each_class_against_the_rest(spark):
    found = decisions.tag_documents(frame(spark, DOCS, "doc_id long"), frame(spark, TRAIN, "labels string"), CLASSES[:2], keys=["doc_id"])
    (n, every), want = counts(None), {}
    for label in CLASSES[:2]:
        docs, own = counts(label)
        rest = every - own
        for doc, text in DOCS:
            side = lambda c, w: math.log((c[w] + 1 / len(every)) / (c.total() + 1))
            if text:
                want[doc, label] = math.log((docs + 0.5) / (n - docs + 0.5)) + sum(side(own, w) - side(rest, w) for w in text.split())
    rows = {(r.doc_id, r.label): r for r in found.collect()}
    assert rows.keys() == want.keys()
    assert all(math.isclose(rows[k].log_odds, v, abs_tol=1e-9) and rows[k].assigned == (v > 0) for k, v in want.items())
    assert not any(r.assigned for k, r in rows.items() if k[0] == 3), "a document may get no class"


@pytest.mark.parametrize("budget", [0, 1 << 20])
def test_explanations_break_ties_by_code_point(spark, budget):
    train = [("A", "b a Z é common common"), ("B", "common other"), ("B", "")]
    docs = [(1, "é Z a b common unseen"), (2, "unseen")]
    model = fit(frame(spark, train, "labels string"), ["A", "B"])
    rows = decisions.explain_predictions(frame(spark, docs, "doc_id long"), model, best=3, keys=["doc_id"], broadcast_max_bytes=budget).collect()
    assert [(r.doc_id, r["rank"], r.predicted, r.runner_up, r.token) for r in sorted(rows, key=lambda r: (r.doc_id, r["rank"]))] == [
        (1, 1, "A", "B", "Z"), (1, 2, "A", "B", "a"), (1, 3, "A", "B", "b"), (2, 1, "B", "A", "unseen")]


def test_review_threshold(spark):
    chance = random.Random(4)
    for least in (0.3, 0.9, 2):
        rows = [(round(chance.expovariate(0.2), 1), chance.random()) for _ in range(800)]
        rows = [(m, p > math.exp(-m / least) if least < 2 else False) for m, p in rows]
        good = [t for t in {m for m, _ in rows} if 100 * sum(h for m, h in rows if m >= t) >= 95 * sum(m >= t for m, _ in rows)]
        found = decisions.review_threshold(spark.createDataFrame(rows, "margin double, hit boolean")).first()
        assert found.threshold == min(good, default=None)


def test_articles_count_as_fractions(spark):
    articles = [(1, "x x q"), (2, "z"), (3, "new w y")]
    models = list(train_with_untagged(frame(spark, TRAIN, "labels string"), frame(spark, articles, "doc_id long"), CLASSES, rounds=3))
    vocabulary = {w for _, t in TRAIN + articles for w in t.split()}
    known = [counts(c) for c in CLASSES]
    docs, words, total = [n for n, _ in known], [dict(c) for _, c in known], len(TRAIN)
    for number, model in enumerate(models):
        if number:
            shares = {}
            for doc, text in articles:
                score = [math.log((docs[i] + 1 / 3) / (total + 1)) + sum(
                    math.log((words[i].get(w, 0) + 1 / len(vocabulary)) / (sum(words[i].values()) + 1)) for w in text.split()) for i in range(3)]
                odds = [math.exp(s - max(score)) for s in score]
                shares[doc] = [o / sum(odds) for o in odds]
            total = len(TRAIN) + len(articles)
            docs = [n + sum(s[i] for s in shares.values()) for i, (n, _) in enumerate(known)]
            words = [dict(c) for _, c in known]
            for doc, text in articles:
                for w in text.split():
                    for i in range(3):
                        words[i][w] = words[i].get(w, 0) + shares[doc][i]
        found = {r.token: r for r in model.counts.collect()}
        assert model.vocab_size == len(vocabulary) and model.total_docs == total and model.class_docs == pytest.approx(docs)
        assert all(found[w][f"n{i}"] == pytest.approx(n) for i in range(3) for w, n in words[i].items())
