"""Approximate monitoring summaries of the training corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicnb.jobs import tables
from topicnb.operators import approx


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct training tokens."""
    return approx.vocabulary_size_estimate(tables.train_docs(spark, data_dir))


def approx_class_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct tokens per class."""
    return approx.class_vocabulary_estimates(tables.train_docs(spark, data_dir),
                                             tables.classes(spark, data_dir))


def approx_document_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of document length per class."""
    return approx.length_quantiles(tables.train_docs(spark, data_dir),
                                   tables.classes(spark, data_dir))


def approx_top_tokens_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximately the 20 most frequent tokens of each class."""
    return approx.top_tokens_estimate(tables.train_docs(spark, data_dir),
                                      tables.classes(spark, data_dir), 20)
