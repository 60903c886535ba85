"""Classifying a feed of articles as they arrive.

Articles may be delivered more than once, minutes to hours apart. Repeated
deliveries of a ``doc_id`` are dropped with streaming deduplication, whose
state remembers every id seen, so a copy is dropped however late it comes.
Deliveries without a body are skipped before deduplication, so they never
hide a later delivery of the same article that has one.
Each micro-batch of new articles is scored with a stored model and three
outputs are committed per batch:

- ``predictions``: one row per article with tokens;
- ``accuracy``: the batch's (correct, total) over articles with labels;
- ``hourly``: the batch's article counts per publication hour and class.

Running figures are sums over committed batches, so a late article revises
its hour and a replayed batch is never counted twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicnb import schemas
from topicnb.operators import evaluation as ev
from topicnb.operators.scoring import score_documents, token_gains
from topicnb.operators.training import Model
from topicnb.sources import store
from topicnb.sources.corpus import with_tokens
from topicnb.sources.lines import spread

FEED_PREDICTIONS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("labels", T.StringType()),
    T.StructField("predicted", T.StringType()),
    T.StructField("score", T.DoubleType()),
])
BATCH_ACCURACY = T.StructType([
    T.StructField("correct", T.LongType()),
    T.StructField("total", T.LongType()),
])
BATCH_HOURLY = T.StructType([
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("predicted", T.StringType()),
    T.StructField("articles", T.LongType()),
])


@dataclass
class FeedOutputs:
    base: str

    @property
    def predictions(self) -> str:
        return f"{self.base}/predictions"

    @property
    def accuracy(self) -> str:
        return f"{self.base}/accuracy"

    @property
    def hourly(self) -> str:
        return f"{self.base}/hourly"


def utc_hour(ts: str) -> Column:
    """The UTC hour a timestamp falls in, whatever the session time zone."""
    seconds = F.unix_seconds(F.col(ts))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.DOC_STREAM)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def with_body(articles: DataFrame) -> DataFrame:
    """Deliveries whose body has at least one token.

    A delivery without a body cannot be classified and does not use up its
    article: a later delivery of the same ``doc_id`` with a body is
    classified. A body has a token exactly when it holds a word character.
    """
    return articles.filter(F.coalesce(F.col("text"), F.lit("")).rlike(r"\w"))


def prepare_gains(model: Model, base: str) -> DataFrame:
    """Write the model's per-token gains once for all micro-batches of a run.

    Every start of a stream writes a new attempt, so a restarted stream
    scores with the model it was started with.
    """
    spark = model.class_stats.sparkSession
    return spark.read.parquet(store.write_parquet(token_gains(model), base))


def score_feed_batch(batch: DataFrame, model: Model, gains: DataFrame | None = None) -> DataFrame:
    docs = with_tokens(spread(batch))
    wide = score_documents(docs, model, keys=("doc_id",), carry=("published_at", "labels"),
                           gains=gains)
    return wide.select("doc_id", "published_at", "labels", "predicted", "score")


def commit_feed_batch(preds: DataFrame, outputs: FeedOutputs, batch_id: int,
                      rule: str = "substring") -> None:
    spark = preds.sparkSession
    folder = store.write_batch(preds, outputs.predictions, batch_id)
    scored = spark.read.schema(FEED_PREDICTIONS).parquet(folder)
    tally = (ev.mark_hits(scored.filter(F.col("labels").isNotNull()), rule)
             .agg(F.count_if("hit").cast("long").alias("correct"),
                  F.count(F.lit(1)).cast("long").alias("total")))
    store.write_batch(tally, outputs.accuracy, batch_id)
    hourly = (scored.groupBy(utc_hour("published_at").alias("hour_start"), "predicted")
              .agg(F.count(F.lit(1)).cast("long").alias("articles")))
    # A coalesce would run the counting of all partitions in one task, which keeps the memory of each.
    store.write_batch(hourly.repartition(1), outputs.hourly, batch_id)


def classify_feed(spark: SparkSession, source: str, model: Model, output: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the feed classifier; with ``available_now`` run until caught up."""
    outputs = FeedOutputs(output.rstrip("/"))
    gains = prepare_gains(model, f"{outputs.base}/gains")
    unique = with_body(feed_stream(spark, source, max_files_per_trigger)).dropDuplicates(["doc_id"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if store.batch_committed(batch.sparkSession, outputs.hourly, batch_id):
            return
        commit_feed_batch(score_feed_batch(batch, model, gains), outputs, batch_id, model.rule)

    writer = unique.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def feed_predictions(spark: SparkSession, output: str) -> DataFrame:
    return store.read_batches(spark, FeedOutputs(output).predictions, FEED_PREDICTIONS)


def running_accuracy(spark: SparkSession, output: str) -> DataFrame:
    batches = store.read_batches(spark, FeedOutputs(output).accuracy, BATCH_ACCURACY)
    return (batches.agg(F.coalesce(F.sum("correct"), F.lit(0)).cast("long").alias("correct"),
                        F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("total"))
            .withColumn("accuracy", F.try_divide(F.col("correct").cast("double"),
                                                 F.col("total").cast("double"))))


def hourly_volume(spark: SparkSession, output: str) -> DataFrame:
    batches = store.read_batches(spark, FeedOutputs(output).hourly, BATCH_HOURLY)
    return (batches.groupBy("hour_start", "predicted")
            .agg(F.sum("articles").cast("long").alias("articles")))
