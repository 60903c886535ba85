"""Keeping the model current while training lines arrive as a stream.

Each micro-batch of training lines is counted with the fused counting pass
of :func:`topicnb.operators.training.tallies` (counts, class document
counts, document count and vocabulary markers) and committed as a delta.
The current model is the sum of the committed deltas: counts add up, and
the vocabulary size stays exact because every distinct token keeps its
unlabelled marker row. Lines without a tab are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicnb import schemas
from topicnb.operators.training import Model, model_from_tallies, tallies
from topicnb.sources import store
from topicnb.sources.corpus import documents, with_tokens
from topicnb.sources.lines import spread
from topicnb.streaming.files import lines_stream


def train_from_stream(spark: SparkSession, source: str, classes: Sequence[str], output: str,
                      checkpoint: str, rule: str = "substring",
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start incremental training; with ``available_now`` run until caught up."""
    deltas = f"{output.rstrip('/')}/deltas"
    classes = list(classes)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(tallies(with_tokens(documents(spread(batch))), classes, rule),
                          deltas, batch_id)

    writer = (lines_stream(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(per_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def committed_tallies(spark: SparkSession, output: str) -> DataFrame:
    deltas = store.read_batches(spark, f"{output.rstrip('/')}/deltas", schemas.TERM_COUNTS)
    return deltas.groupBy("label", "token").agg(F.sum("n").cast("long").alias("n"))


def committed_batch_count(spark: SparkSession, output: str) -> int:
    return len(store.committed_batches(spark, f"{output.rstrip('/')}/deltas"))


def current_model(spark: SparkSession, output: str, classes: Sequence[str],
                  rule: str = "substring") -> Model:
    """The model of every committed batch so far."""
    return model_from_tallies(committed_tallies(spark, output), classes, rule)
