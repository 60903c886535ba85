"""Odd inputs: malformed lines, repeats, empty sets, NULLs, overlapping codes.

Every corpus line and label string here is made up for the tests.
"""

import pytest

from tests import fixtures as fx
from topicnb import schemas
from topicnb.operators import evaluation as ev
from topicnb.operators import scoring as sc
from topicnb.operators import training as tr
from topicnb.sources.corpus import documents, quarantine, with_tokens


def test_quarantine_reasons(spark):
    lines = spark.createDataFrame(
        [("/a", 0, ""), ("/a", 1, "   "), ("/a", 5, "# export train"), ("/a", 20, "CCAT\tok"),
         ("/a", 30, "labels\ttext")], schemas.LINES)
    q = {(r.byte_offset, r.reason) for r in quarantine(lines, "train").collect()}
    assert q == {(0, "blank"), (1, "no_tab"), (5, "no_tab")}
    assert documents(lines).count() == 2  # a header line holds a tab: it is a document


def test_identical_lines_stay_separate(spark):
    lines = spark.createDataFrame(
        [("/a.txt", 0, "CCAT\tsame body"), ("/b.txt", 0, "CCAT\tsame body"),
         ("/a.txt", 14, "CCAT\tsame body")], schemas.LINES)
    docs = with_tokens(documents(lines))
    assert docs.count() == 3
    model = tr.fit(docs, fx.CLASSES)
    assert model.constants()[0].total_docs == 3
    assert {(r.label, r.token, r.n) for r in model.term_counts.collect()} == {
        ("CCAT", "same", 3), ("CCAT", "body", 3)}


def test_class_without_documents_gets_zero_row(spark):
    docs = with_tokens(documents(fx.lines(spark, [(1, "CCAT", "a b"), (2, "GCAT", "c")])))
    model = tr.fit(docs, fx.CLASSES)
    stats = {r.label: (r.class_docs, r.class_tokens) for r in model.class_stats.collect()}
    assert stats["ECAT"] == (0, 0) and stats["MCAT"] == (0, 0)
    sizes = {r.label: r.distinct_tokens for r in tr.class_vocabulary_sizes(model).collect()}
    assert sizes == {"CCAT": 2, "ECAT": 0, "GCAT": 1, "MCAT": 0}
    test = with_tokens(documents(fx.lines(spark, [(1, "ECAT", "a zzz")])))
    row = sc.score_documents(test, model).first()
    assert all(v == v and abs(v) < float("inf") for v in row.scores)


def test_null_labels_and_text_are_empty(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "CCAT", "x y")],
                                 "doc_id long, labels string, text string")
    tok = with_tokens(docs)
    model = tr.fit(tok, fx.CLASSES)
    assert model.constants()[0].total_docs == 2
    wide = sc.score_documents(tok, model, keys=("doc_id",), keep_empty=True)
    hits = ev.mark_hits(sc.predictions(wide, keys=("doc_id",))).collect()
    assert {r.doc_id: r.hit for r in hits} == {1: False, 2: True}


def test_empty_test_set(spark):
    docs = with_tokens(documents(fx.lines(spark, fx.TRAIN)))
    model = tr.fit(docs, fx.CLASSES)
    empty = docs.limit(0)
    acc = ev.with_report(ev.accuracy(ev.mark_hits(sc.predictions(sc.score_documents(empty, model)))))
    row = acc.first()
    assert (row.correct, row.total, row.accuracy, row.report) == (0, 0, None, None)


def test_training_without_tokens_is_an_error(spark):
    docs = with_tokens(documents(fx.lines(spark, [(1, "CCAT", "!!!"), (2, "ECAT", "...")])))
    with pytest.raises(ValueError, match="vocabulary is empty"):
        tr.fit(docs, fx.CLASSES).constants()


def test_substring_versus_code_rule(spark):
    docs = with_tokens(documents(fx.lines(spark, [(1, "XCCATX", "a"), (2, "C21, CCAT", "b"),
                                                  (3, "MCAT2", "c")])))
    by_sub = {(r.byte_offset, r.label) for r in tr.assign_classes(docs, fx.CLASSES).collect()}
    by_code = {(r.byte_offset, r.label) for r in tr.assign_classes(docs, fx.CLASSES, "code").collect()}
    assert by_sub == {(10, "CCAT"), (20, "CCAT"), (30, "MCAT")}
    assert by_code == {(20, "CCAT")}


def test_code_rule_for_hits(spark):
    preds = spark.createDataFrame([("C22,C221", "C22"), ("C221", "C22"), ("MCAT2", "MCAT")],
                                  "labels string, predicted string")
    hits = [r.hit for r in ev.mark_hits(preds, "code").collect()]
    assert hits == [True, False, False]
    assert [r.hit for r in ev.mark_hits(preds).collect()] == [True, True, True]


def test_tokens_spelled_like_classes_do_not_change_the_class(spark):
    docs = with_tokens(documents(fx.lines(spark, [(1, "GCAT", "MCAT MCAT vote")])))
    model = tr.fit(docs, fx.CLASSES)
    assert {(r.label, r.token) for r in model.term_counts.collect()} == {("GCAT", "MCAT"), ("GCAT", "vote")}


def test_unseen_tokens(spark):
    train = with_tokens(documents(fx.lines(spark, fx.TRAIN)))
    test = with_tokens(documents(fx.lines(spark, fx.TEST)))
    model = tr.fit(train, fx.CLASSES)
    row = ev.unseen_tokens(test, model.vocabulary).first()
    # Test tokens: profit profit rose / bonds fell / vote MCAT / zzz rates.
    assert (row.test_tokens, row.unseen_tokens, row.distinct_unseen) == (9, 3, 3)
    assert row.unseen_share == pytest.approx(3 / 9)


def test_array_labels(spark):
    docs = spark.createDataFrame(
        [(1, ["C21", "CCAT"], "profit rose"), (2, ["XCCATX"], "vote"), (3, None, "bonds")],
        "doc_id long, labels array<string>, text string")
    tok = with_tokens(docs)
    assigned = {(r.doc_id, r.label) for r in tr.assign_classes(tok, fx.CLASSES, "array", keys=("doc_id",)).collect()}
    assert assigned == {(1, "CCAT")}
    model = tr.fit(tok, fx.CLASSES, "array")
    assert model.constants()[0].total_docs == 3
    preds = sc.predictions(sc.score_documents(tok, model, keys=("doc_id",)), keys=("doc_id",))
    hits = {r.doc_id: r.hit for r in ev.mark_hits(preds, "array").collect()}
    assert hits[1] is True and hits[2] is False and hits[3] is False
