"""The cleaning pipeline of a training corpus, from raw documents to token ids.

Each stage is a function of ``(spark, docs, data_dir)``; what it returns is stored and
read again as the next one's documents. All stages but the last keep the columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicnb.llm.bpe import encoded
from topicnb.llm.columns import saved, stored, table
from topicnb.llm.decontaminate import remove_documents
from topicnb.llm.jaccard import one_of_each
from topicnb.llm.lines import without_repeated_lines
from topicnb.llm.quality import good_documents


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Good documents, without the lines that their host repeats."""
    return good_documents(docs)


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier one holds."""
    return without_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return remove_documents(docs, table(spark, data_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the token ids of their text."""
    return encoded(docs)


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


@stored("tokens")
def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each stored before the next."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
