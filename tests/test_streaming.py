"""Streams: exactly-once output across restarts, equal to the batch result."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests import fixtures as fx
from topicnb import schemas
from topicnb.jobs import streams
from topicnb.operators import scoring as sc
from topicnb.operators import training as tr
from topicnb.sources.corpus import documents, with_tokens
from topicnb.streaming import feed, files, training as stream_training

T0 = dt.datetime(2026, 3, 2, 9, 15)


def _model(spark):
    return tr.fit(with_tokens(documents(fx.lines(spark, fx.TRAIN))), fx.CLASSES)


def _articles(spark, rows, folder, name):
    # Made-up feed articles: (doc_id, hours after T0, minutes late, labels, text).
    data = [(i, T0 + dt.timedelta(hours=h), T0 + dt.timedelta(hours=h, minutes=m), labels, text)
            for i, h, m, labels, text in rows]
    spark.createDataFrame(data, schemas.DOC_STREAM).coalesce(1).write.parquet(f"{folder}/{name}")


def test_feed_deduplicates_across_restarts(spark, scratch):
    land, out, ckpt = f"{scratch}/land", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(land)
    _articles(spark, [(1, 0, 1, "CCAT", "profit profit rose"), (2, 0, 2, "ECAT,MCAT", "bonds fell"),
                      (2, 0, 9, "ECAT,MCAT", "bonds fell"), (3, 1, 5, None, "vote MCAT"),
                      (4, 2, 1, "ECAT", None), (6, 3, 1, "CCAT", "")], land, "a")
    model = _model(spark)
    feed.classify_feed(spark, f"{land}/*", model, out, ckpt)
    # Later deliveries: a copy of article 1, a late article 5 for hour 0.
    # Article 6 first came without a body; this delivery has one.
    _articles(spark, [(1, 0, 300, "CCAT", "profit profit rose"), (5, 0, 4000, "GCAT", "vote today"),
                      (6, 3, 200, "CCAT", "profit fell")], land, "b")
    feed.classify_feed(spark, f"{land}/*", model, out, ckpt)
    preds = {r.doc_id: r.predicted for r in feed.feed_predictions(spark, out).collect()}
    assert preds == {1: "CCAT", 2: "MCAT", 3: "GCAT", 5: "GCAT", 6: "CCAT"}
    acc = feed.running_accuracy(spark, out).first()
    assert (acc.correct, acc.total) == (4, 4)
    hourly = {(r.hour_start.hour, r.predicted): r.articles for r in feed.hourly_volume(spark, out).collect()}
    assert hourly == {(9, "CCAT"): 1, (9, "MCAT"): 1, (10, "GCAT"): 1, (9, "GCAT"): 1, (12, "CCAT"): 1}


def test_hourly_counts_stay_spread_over_tasks(spark, scratch, monkeypatch):
    written, write = [], feed.store.write_batch

    def keep(df, base, batch_id):
        written.append(df)
        return write(df, base, batch_id)

    monkeypatch.setattr(feed.store, "write_batch", keep)
    preds = spark.createDataFrame([(k, T0 + dt.timedelta(hours=k), "CCAT", "CCAT", -1.0) for k in range(20)], feed.FEED_PREDICTIONS)
    feed.commit_feed_batch(preds, feed.FeedOutputs(scratch), 0)
    assert len(written) == 3
    assert not any("Coalesce 1" in df._jdf.queryExecution().executedPlan().toString() for df in written)
    assert written[-1].rdd.getNumPartitions() == 1
    assert feed.hourly_volume(spark, scratch).count() == 20


def test_landing_files_match_batch(spark, scratch):
    land = f"{scratch}/land"
    fx.lines(spark, fx.TEST[:2], "/c/one.txt").coalesce(1).write.parquet(f"{land}/one")
    model = _model(spark)
    files.classify_landing_files(spark, f"{land}/*", model, f"{scratch}/out", f"{scratch}/ckpt")
    second = fx.lines(spark, fx.TEST[2:], "/c/two.txt").unionByName(
        spark.createDataFrame([("/c/two.txt", 999, "EOF")], schemas.LINES))
    second.coalesce(1).write.parquet(f"{land}/two")
    files.classify_landing_files(spark, f"{land}/*", model, f"{scratch}/out", f"{scratch}/ckpt")
    bad = [(r.source, r.file_path, r.byte_offset, r.reason)
           for r in files.landed_quarantine(spark, f"{scratch}/out").collect()]
    assert bad == [("test", "/c/two.txt", 999, "no_tab")]
    got = sorted((r.file_path, r.byte_offset, r.predicted)
                 for r in files.landed_predictions(spark, f"{scratch}/out").collect())
    docs = with_tokens(documents(fx.lines(spark, fx.TEST[:2], "/c/one.txt")
                                 .unionByName(fx.lines(spark, fx.TEST[2:], "/c/two.txt"))))
    want = sorted((r.file_path, r.byte_offset, r.predicted)
                  for r in sc.predictions(sc.score_documents(docs, model)).collect())
    assert got == want


def test_streamed_training_equals_batch(spark, scratch):
    land = f"{scratch}/land"
    fx.lines(spark, fx.TRAIN[:4], "/t/a.txt").coalesce(1).write.parquet(f"{land}/a")
    stream_training.train_from_stream(spark, f"{land}/*", fx.CLASSES, f"{scratch}/out", f"{scratch}/ckpt")
    fx.lines(spark, fx.TRAIN[4:], "/t/b.txt").coalesce(1).write.parquet(f"{land}/b")
    stream_training.train_from_stream(spark, f"{land}/*", fx.CLASSES, f"{scratch}/out", f"{scratch}/ckpt")
    live = stream_training.current_model(spark, f"{scratch}/out", fx.CLASSES)
    counts = {(r.label, r.token): r.n for r in live.term_counts.collect()}
    assert counts == fx.COUNTS
    stats = {r.label: (r.class_docs, r.class_tokens, r.total_docs, r.vocab_size)
             for r in live.class_stats.collect()}
    assert stats["MCAT"] == (2, 7, fx.N, fx.V)


def test_utc_hour_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 9, 45, tzinfo=dt.timezone.utc),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        row = df.select(F.unix_seconds(feed.utc_hour("t")).alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.s == int(dt.datetime(2026, 3, 2, 9, 0, tzinfo=dt.timezone.utc).timestamp())


def test_live_model_learns_between_feed_batches(spark, data_root):
    folder = f"{data_root}/sf0.001"
    received = spark.read.parquet(f"{folder}/doc_stream.parquet").where(r"text rlike '[A-Za-z0-9_]'")
    times = [r[0] for r in spark.read.parquet(f"{folder}/train_arrivals.parquet").groupBy("file_path", "byte_offset")
             .agg(F.min("arrived_at").alias("at")).select("at").distinct().collect()]
    first = {r.doc_id: sum(t <= r.at for t in times) for r in received.groupBy("doc_id").agg(F.min("received_at").alias("at")).collect()}
    rows = streams.stream_score_with_live_model(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(first)
    assert all(first[r.doc_id] <= r.model_batches <= first[r.doc_id] + 1 for r in rows)
    assert max(r.model_batches for r in rows) > 1
