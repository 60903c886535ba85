"""Scoring a feed with a model that keeps learning from a training stream.

Two streams run side by side. The training stream commits count deltas
(:mod:`topicnb.streaming.training`); the feed stream, at each micro-batch,
adds the deltas committed so far to a base model and scores the batch with
the result. Articles are deduplicated on ``doc_id`` as in the feed
classifier. The output rows carry ``model_batches``, the number of training
batches the scoring model contained.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicnb.operators import model_ops
from topicnb.operators.training import Model
from topicnb.sources import store
from topicnb.streaming import feed as feed_jobs
from topicnb.streaming import training as train_jobs

LIVE_PREDICTIONS = T.StructType(list(feed_jobs.FEED_PREDICTIONS.fields) + [
    T.StructField("model_batches", T.LongType())])


def live_model(spark: SparkSession, base: Model, training_output: str,
               classes: Sequence[str]) -> tuple[Model, int]:
    batches = train_jobs.committed_batch_count(spark, training_output)
    if batches == 0:
        return base, 0
    new = train_jobs.current_model(spark, training_output, classes, base.rule)
    counts = model_ops.merge_counts(base.term_counts, new.term_counts)
    stats = model_ops.merge_stats(base.class_stats, base.term_counts, new.class_stats,
                                  new.vocabulary)
    return Model(counts, stats, base.rule), batches


def score_with_live_model(spark: SparkSession, feed_source: str, train_source: str,
                          base: Model, classes: Sequence[str], run: str) -> DataFrame:
    training_output = f"{run}/training"
    out = f"{run}/predictions"
    trainer = train_jobs.train_from_stream(spark, train_source, classes, training_output,
                                           f"{run}/train_checkpoint", rule=base.rule,
                                           available_now=False)
    try:
        unique = feed_jobs.with_body(feed_jobs.feed_stream(spark, feed_source)).dropDuplicates(["doc_id"])

        def per_batch(batch: DataFrame, batch_id: int) -> None:
            if store.batch_committed(batch.sparkSession, out, batch_id):
                return
            model, used = live_model(batch.sparkSession, base, training_output, classes)
            preds = feed_jobs.score_feed_batch(batch, model).withColumn(
                "model_batches", F.lit(used).cast("long"))
            store.write_batch(preds, out, batch_id)

        query = (unique.writeStream.foreachBatch(per_batch)
                 .option("checkpointLocation", f"{run}/feed_checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        trainer.processAllAvailable()
    finally:
        trainer.stop()
    return store.read_batches(spark, out, LIVE_PREDICTIONS)
