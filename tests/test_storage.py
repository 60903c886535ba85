"""Stored outputs: count lines, versioned attempts, validation, merges, restarts."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests import fixtures as fx
from topicnb import schemas
from topicnb.operators import model_ops
from topicnb.operators import training as tr
from topicnb.plans import train as plans
from topicnb.sources import store
from topicnb.sources.corpus import documents, with_tokens


def test_count_lines_round_trip(spark, scratch):
    counts = spark.createDataFrame([("CCAT", "b", 2), ("CCAT", "a", 1), ("ECAT", "A_1", 30)],
                                   schemas.TERM_COUNTS)
    store.write_count_lines(counts, f"{scratch}/counts", 2)
    text = {r.value for r in spark.read.text(store.require_latest(spark, f"{scratch}/counts")).collect()}
    assert text == {"CCAT b\t2", "CCAT a\t1", "ECAT A_1\t30"}
    back = store.read_count_lines(spark, f"{scratch}/counts")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, counts.collect()))


def test_malformed_count_line_fails(spark):
    # A made-up damaged count line.
    bad = spark.createDataFrame([("CCAT tok\t12",), ("CCAT broken line\tx",)], "value string")
    with pytest.raises(Exception, match="malformed count line"):
        store.parse_count_lines(bad).collect()


def test_latest_complete_attempt_wins(spark, scratch):
    base = f"{scratch}/t"
    store.write_parquet(spark.createDataFrame([(1,)], "x long"), base)
    store.write_parquet(spark.createDataFrame([(2,)], "x long"), base)
    # An attempt that stopped before its commit marker: files without _SUCCESS.
    unfinished = store.new_attempt(base)
    spark.createDataFrame([(3,)], "x long").write.parquet(unfinished)
    fs_marker = f"{unfinished}/_SUCCESS"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(fs_marker)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, False)
    assert store.read_parquet(spark, base, "x long").first().x == 2


def test_batches_commit_once(spark, scratch):
    base = f"{scratch}/b"
    df = spark.createDataFrame([(1,)], "x long")
    store.write_batch(df, base, 0)
    store.write_batch(spark.createDataFrame([(9,)], "x long"), base, 0)
    store.write_batch(df, base, 1)
    assert sorted(r.x for r in store.read_batches(spark, base, "x long").collect()) == [1, 1]


def test_stored_model_scores_like_fresh(spark, scratch):
    train = fx.lines(spark, fx.TRAIN)
    stored = plans.train_model(spark, train, fx.CLASSES, scratch, partitions=3)
    fresh = tr.fit(with_tokens(documents(train)), fx.CLASSES)
    a = sorted(map(tuple, stored.model.term_counts.collect()))
    b = sorted(map(tuple, fresh.term_counts.collect()))
    assert a == b
    checks = model_ops.validate(stored.model.term_counts, stored.model.class_stats)
    assert all(r.ok for r in checks.collect())


def test_validation_flags_disagreement(spark):
    counts = spark.createDataFrame([("CCAT", "a", 2), ("ZZZ", "b", 1)], schemas.TERM_COUNTS)
    stats = spark.createDataFrame([("CCAT", 5, 3, 10, 5), ("ECAT", 1, 0, 10, 5)], schemas.CLASS_STATS)
    rows = {r.label: r for r in model_ops.validate(counts, stats).collect()}
    assert not rows["CCAT"].ok and rows["ECAT"].ok and not rows["ZZZ"].ok
    assert rows["ZZZ"].class_tokens is None
    with pytest.raises(ValueError, match="CCAT"):
        model_ops.require_valid(model_ops.validate(counts, stats))


def test_merges(spark):
    stored = spark.createDataFrame([("CCAT", "a", 2), ("CCAT", "b", 1)], schemas.TERM_COUNTS)
    new = spark.createDataFrame([("CCAT", "a", 3), ("ECAT", "c", 1)], schemas.TERM_COUNTS)
    merged = {(r.label, r.token): r.n for r in model_ops.merge_counts(stored, new).collect()}
    assert merged == {("CCAT", "a"): 5, ("CCAT", "b"): 1, ("ECAT", "c"): 1}
    stored_stats = spark.createDataFrame([("CCAT", 2, 3, 4, 5), ("ECAT", 0, 0, 4, 5)], schemas.CLASS_STATS)
    new_stats = spark.createDataFrame([("CCAT", 1, 3, 2, 2), ("ECAT", 1, 1, 2, 2)], schemas.CLASS_STATS)
    vocab = spark.createDataFrame([("a",), ("c",)], "token string")
    rows = {r.label: r for r in model_ops.merge_stats(stored_stats, stored, new_stats, vocab).collect()}
    assert (rows["CCAT"].class_docs, rows["CCAT"].class_tokens, rows["CCAT"].total_docs) == (3, 6, 6)
    assert rows["CCAT"].vocab_size == 6  # stored 5 plus the one new token 'c'


def test_train_and_evaluate_and_resume(spark, scratch):
    train_path, test_path = f"{scratch}/train", f"{scratch}/test"
    fx.lines(spark, fx.TRAIN).write.parquet(train_path)
    fx.lines(spark, fx.TEST).write.parquet(test_path)
    first = plans.train_and_evaluate(spark, train_path, test_path, f"{scratch}/run", 2, fx.CLASSES).first()
    assert first.report == "Percent correct: 3/4 = 75.0%"
    # A stop during scoring: the model is complete, the scores lack their marker.
    prefix = f"{scratch}/resumed"
    stored = plans.train_model(spark, fx.lines(spark, fx.TRAIN), fx.CLASSES, prefix, 2)
    unfinished = store.new_attempt(f"{prefix}/scores")
    spark.createDataFrame([], schemas.DOCUMENT_SCORES).write.parquet(f"{unfinished}/table")
    again = plans.train_and_evaluate(spark, train_path, test_path, prefix, 3, fx.CLASSES,
                                     resume=True).first()
    assert (again.correct, again.total, again.report) == (first.correct, first.total, first.report)
    assert store.complete_stages(spark, f"{prefix}/model") == [stored.folder]
    # A second restart reuses every stage.
    before = store.complete_stages(spark, f"{prefix}/scores")
    plans.train_and_evaluate(spark, train_path, test_path, prefix, 3, fx.CLASSES, resume=True)
    assert store.complete_stages(spark, f"{prefix}/scores") == before


def test_failure_stops_later_stages(spark, scratch):
    with pytest.raises(Exception):
        plans.train_and_evaluate(spark, f"{scratch}/missing", f"{scratch}/missing2",
                                 f"{scratch}/run", 2, fx.CLASSES)
    assert not store.exists(spark, f"{scratch}/run/scores")


def test_a_failed_merge_leaves_the_version_before(spark, scratch):
    base = f"{scratch}/model"
    old = tr.fit(with_tokens(documents(fx.lines(spark, fx.TRAIN))), fx.CLASSES)
    first = plans.store_model(old, base, 2)
    broken = old.term_counts.withColumn("n", F.when(F.col("token") == "fell", F.raise_error("broken").cast("long")).otherwise(F.col("n")))
    with pytest.raises(Exception, match="broken"):
        plans.merge_into_stored(spark, base, replace(old, term_counts=broken))
    assert plans.current_version(spark, base) == first
    merged = plans.merge_into_stored(spark, base, old)
    assert plans.current_version(spark, base) == merged
    counts = {(r.label, r.token): r.n for r in plans.load_model(spark, merged).term_counts.collect()}
    assert counts == {k: 2 * n for k, n in fx.COUNTS.items()}
