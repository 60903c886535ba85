"""Classifying corpus files as they land in a folder.

The folder receives line-table files (Parquet, one row per corpus line).
Spark's file source records every file it has processed in the checkpoint,
so after a restart no file is skipped or classified twice. Each micro-batch
quarantines its lines without a tab and appends the predictions of its
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicnb import schemas
from topicnb.operators.scoring import predictions, score_documents
from topicnb.operators.training import Model
from topicnb.sources import store
from topicnb.sources.corpus import documents, quarantine, with_tokens
from topicnb.sources.lines import spread
from topicnb.streaming.feed import prepare_gains


def lines_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def classify_landing_files(spark: SparkSession, source: str, model: Model, output: str,
                           checkpoint: str, source_name: str = "test",
                           max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the folder watcher; with ``available_now`` run until caught up."""
    output = output.rstrip("/")
    gains = prepare_gains(model, f"{output}/gains")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch)
        store.write_batch(quarantine(batch, source_name), f"{output}/quarantine", batch_id)
        wide = score_documents(with_tokens(documents(batch)), model, gains=gains)
        store.write_batch(predictions(wide), f"{output}/predictions", batch_id)

    writer = (lines_stream(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(per_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def landed_predictions(spark: SparkSession, output: str) -> DataFrame:
    return store.read_batches(spark, f"{output.rstrip('/')}/predictions", schemas.PREDICTIONS)


def landed_quarantine(spark: SparkSession, output: str) -> DataFrame:
    return store.read_batches(spark, f"{output.rstrip('/')}/quarantine", schemas.QUARANTINE)
