"""Golden values on the tiny corpus, and invariants of the model."""

import math

import pytest
from pyspark.sql import functions as F

from tests import fixtures as fx
from topicnb.operators import evaluation as ev
from topicnb.operators import scoring as sc
from topicnb.operators import training as tr
from topicnb.sources.corpus import documents, with_tokens


@pytest.fixture(scope="module")
def train(spark):
    return with_tokens(documents(fx.lines(spark, fx.TRAIN)))


@pytest.fixture(scope="module")
def test_docs(spark):
    return with_tokens(documents(fx.lines(spark, fx.TEST, "/corpus/tiny-test.txt")))


@pytest.fixture(scope="module")
def model(train):
    return tr.fit(train, fx.CLASSES)


def test_counts_and_stats(model):
    counts = {(r.label, r.token): r.n for r in model.term_counts.collect()}
    assert counts == fx.COUNTS
    stats = {r.label: r for r in model.class_stats.collect()}
    assert set(stats) == set(fx.CLASSES)
    for label, (docs, toks) in fx.STATS.items():
        assert (stats[label].class_docs, stats[label].class_tokens) == (docs, toks)
        assert (stats[label].total_docs, stats[label].vocab_size) == (fx.N, fx.V)


def test_direct_operators_agree_with_fit(train, model):
    direct = tr.term_counts(train, fx.CLASSES)
    assert direct.exceptAll(model.term_counts).count() == 0
    assert model.term_counts.exceptAll(direct).count() == 0
    assert tr.document_count(train).first().total_docs == fx.N
    assert tr.vocabulary_size(train).first().vocab_size == fx.V
    assert {r.token for r in tr.vocabulary(train).collect()} == {r.token for r in model.vocabulary.collect()}
    docs = {r.label: r.class_docs for r in tr.class_document_counts(train, fx.CLASSES).collect()}
    toks = {r.label: r.class_tokens for r in tr.class_token_counts(train, fx.CLASSES).collect()}
    assert docs == {k: v[0] for k, v in fx.STATS.items()}
    assert toks == {k: v[1] for k, v in fx.STATS.items()}


def test_priors_and_unseen(model):
    priors = {r.label: r.log_prior for r in sc.class_log_priors(model).collect()}
    assert priors["CCAT"] == pytest.approx(math.log(9 / 32), abs=1e-12)
    assert priors["ECAT"] == pytest.approx(math.log(5 / 32), abs=1e-12)
    assert sum(math.exp(v) for v in priors.values()) == pytest.approx(7 / 8)
    consts = {r.label: r.unseen_log_lik for r in sc.class_scoring_constants(model).collect()}
    assert consts["CCAT"] == pytest.approx(math.log(1 / 55))


def test_likelihood_of_profit(model):
    weights = {(r.label, r.token): r.log_lik for r in sc.model_token_weights(model).collect()}
    assert weights[("CCAT", "profit")] == pytest.approx(math.log(23 / 55))


def test_likelihoods_sum_to_one_over_vocabulary(model):
    weights = sc.model_token_weights(model).collect()
    consts = {r.label: r.unseen_log_lik for r in sc.class_scoring_constants(model).collect()}
    for label in fx.CLASSES:
        seen = [math.exp(r.log_lik) for r in weights if r.label == label]
        total = sum(seen) + (fx.V - len(seen)) * math.exp(consts[label])
        assert total == pytest.approx(1.0, abs=1e-12)


def test_sum_of_counts_is_class_tokens(model):
    sums = {r.label: r["sum(n)"] for r in model.term_counts.groupBy("label").sum("n").collect()}
    for label, (_, toks) in fx.STATS.items():
        assert sums.get(label, 0) == toks


@pytest.mark.parametrize("broadcast_max_bytes", [sc.BROADCAST_MAX_BYTES, 400, 0])
def test_scores(test_docs, model, broadcast_max_bytes):
    wide = sc.score_documents(test_docs, model, broadcast_max_bytes=broadcast_max_bytes)
    rows = {r.byte_offset // 10: r for r in wide.collect()}
    assert set(rows) == {1, 2, 3, 4}
    for i, r in rows.items():
        assert r.scores == pytest.approx(fx.SCORES[i], abs=1e-6)
        assert r.predicted == fx.PREDICTED[i]
        assert r.score == max(r.scores)


def test_long_form_matches_dense_formula(test_docs, model):
    wide = sc.score_documents(test_docs, model)
    sparse = {(r.byte_offset, r.label): r.score for r in sc.scores_long(wide, model).collect()}
    looked = sc.count_lookup(sc.score_candidates(test_docs, fx.CLASSES), model.term_counts)
    ll = sc.token_log_likelihoods(looked, model)
    priors = {r.label: r.log_prior for r in sc.class_log_priors(model).collect()}
    dense = {}
    for r in ll.collect():
        key = (r.byte_offset, r.label)
        dense[key] = dense.get(key, priors[r.label]) + r.tf * r.log_lik
    assert set(dense) == set(sparse)
    for key, value in dense.items():
        assert sparse[key] == pytest.approx(value, rel=1e-12, abs=1e-9)
    per_doc = sc.scores_long(wide, model).groupBy("byte_offset").count().collect()
    assert all(r["count"] == len(fx.CLASSES) for r in per_doc)


def test_keep_empty_and_tie_rule(test_docs, model):
    wide = sc.score_documents(test_docs, model, keep_empty=True)
    rows = {r.byte_offset // 10: r for r in wide.collect()}
    assert rows[5].scores == pytest.approx(fx.SCORES[5], abs=1e-6)
    assert rows[5].predicted == "CCAT"  # CCAT and MCAT tie; the first in order wins
    acc = ev.accuracy(ev.mark_hits(sc.predictions(wide))).first()
    assert (acc.correct, acc.total) == (3, 5)


def test_accuracy_and_report(test_docs, model):
    preds = sc.predictions(sc.score_documents(test_docs, model))
    acc = ev.with_report(ev.accuracy(ev.mark_hits(preds))).first()
    assert (acc.correct, acc.total, acc.accuracy) == (3, 4, 0.75)
    assert acc.report == "Percent correct: 3/4 = 75.0%"


def test_predict_from_long_agrees(test_docs, model):
    wide = sc.score_documents(test_docs, model, keep_empty=True)
    a = {r.byte_offset: (r.predicted, r.score) for r in sc.predictions(wide).collect()}
    b = {r.byte_offset: (r.predicted, r.score)
         for r in sc.predict_from_long(sc.scores_long(wide, model)).collect()}
    assert a == b


def test_margins_posteriors_misclassified(test_docs, model):
    wide = sc.score_documents(test_docs, model)
    margins = {r.byte_offset // 10: r for r in ev.margins(wide, model).collect()}
    assert margins[2].predicted == "MCAT" and margins[2].runner_up == "ECAT"
    assert margins[2].margin == pytest.approx(-4.602784 + 5.265794, abs=1e-6)
    post = ev.posteriors(wide, model).groupBy("byte_offset").agg(F.sum("posterior").alias("s"))
    assert all(r.s == pytest.approx(1.0) for r in post.collect())
    wrong = ev.misclassified(wide, model).collect()
    assert [(r.byte_offset // 10, r.predicted) for r in wrong] == [(4, "CCAT")]
    assert wrong[0].gap == pytest.approx(-9.283178 + 10.235607, abs=1e-6)


def test_confusion_and_rates(test_docs, model):
    preds = sc.predictions(sc.score_documents(test_docs, model))
    conf = {(r.gold, r.predicted): r.docs for r in ev.confusion_counts(preds, fx.CLASSES).collect()}
    assert conf == {("CCAT", "CCAT"): 1, ("ECAT", "MCAT"): 1, ("MCAT", "MCAT"): 1,
                    ("GCAT", "GCAT"): 1, ("ECAT", "CCAT"): 1}
    rates = {r.label: r for r in ev.precision_recall(preds, fx.CLASSES).collect()}
    assert (rates["CCAT"].predicted_docs, rates["CCAT"].true_pos, rates["CCAT"].precision) == (2, 1, 0.5)
    assert rates["ECAT"].precision is None and rates["ECAT"].recall == 0.0


def test_results_do_not_depend_on_partitioning(spark, train, test_docs, model):
    again = tr.fit(train.repartition(7), fx.CLASSES)
    a = sc.predictions(sc.score_documents(test_docs.repartition(5), again)).collect()
    b = sc.predictions(sc.score_documents(test_docs, model)).collect()
    key = lambda r: r.byte_offset
    assert [(r.byte_offset, r.predicted) for r in sorted(a, key=key)] == \
           [(r.byte_offset, r.predicted) for r in sorted(b, key=key)]


def test_exported_weights_score_the_same(test_docs, model):
    direct = {r.byte_offset: r.scores for r in sc.score_documents(test_docs, model).collect()}
    exported = sc.score_with_exported_weights(test_docs, sc.model_token_weights(model),
                                              sc.class_scoring_constants(model))
    got = {r.byte_offset: r.scores for r in exported.collect()}
    assert set(got) == set(direct)
    for key, scores in direct.items():
        assert got[key] == pytest.approx(scores, rel=1e-12, abs=1e-9)


def test_many_classes_count_like_few(train, model):
    # Made-up extra class codes push the class list past the bit-mask limit.
    many = fx.CLASSES + [f"Z{i:02d}" for i in range(tr.MASK_CLASSES)]
    wide = tr.fit(train, many)
    counts = {(r.label, r.token): r.n for r in wide.term_counts.collect()}
    assert counts == fx.COUNTS
    stats = {r.label: (r.class_docs, r.class_tokens, r.total_docs, r.vocab_size)
             for r in wide.class_stats.collect()}
    assert stats["MCAT"] == (2, 7, fx.N, fx.V) and stats["Z00"] == (0, 0, fx.N, fx.V)


def test_a_subset_of_the_classes_keeps_the_totals(train, model):
    tally = tr.tallies(train, model.classes)
    every = {r.label: r for r in model.class_stats.collect()}
    for label in model.classes:
        part = tr.model_from_tallies(tally, [label])
        assert part.class_stats.collect() == [every[label]]
        assert {r.label for r in part.term_counts.select("label").distinct().collect()} <= {label}


def test_frequent_tokens_fit_the_budget(spark):
    gains = spark.createDataFrame([(f"t{k}", k) for k in range(1, 200)], "token string, uses long")
    for most in (0, 1, 71, 72, 500):
        kept = {r.token for r in gains.where(sc.frequent_tokens(gains, most)).collect()}
        assert kept == ({f"t{k}" for k in range(128, 200)} if most in (72,) else {f"t{k}" for k in range(1, 200)} if most == 500 else set())
