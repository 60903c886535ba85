"""Loading the tables of a data folder, and the models built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicnb import schemas
from topicnb.operators.training import Model, fit
from topicnb.plans.classes import second_level_classes, top_level_classes
from topicnb.plans.train import stored_model_from_lines
from topicnb.sources.corpus import documents, with_tokens
from topicnb.sources.lines import read_line_table


def path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_line_table(spark, path(data_dir, name))


def topic_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.TOPIC_CODES).parquet(path(data_dir, "topic_codes"))


def classes(spark: SparkSession, data_dir: str) -> list[str]:
    return top_level_classes(topic_codes(spark, data_dir))


def subtopics(spark: SparkSession, data_dir: str) -> list[str]:
    return second_level_classes(topic_codes(spark, data_dir))


def docs(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Tokenized documents of a line table."""
    return with_tokens(documents(lines(spark, data_dir, name)))


def train_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs(spark, data_dir, "train_lines")


def test_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs(spark, data_dir, "test_lines")


def trained(spark: SparkSession, data_dir: str, rule: str = "substring") -> Model:
    """A model fitted on the training lines with the top-level classes."""
    return fit(train_docs(spark, data_dir), classes(spark, data_dir), rule)


def model_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.CLASS_STATS).parquet(path(data_dir, "model_stats"))


def stored(spark: SparkSession, data_dir: str, check: bool = True) -> Model:
    """The stored model: count lines plus statistics, validated before use."""
    return stored_model_from_lines(lines(spark, data_dir, "model_counts"),
                                   model_stats(spark, data_dir), check=check)
