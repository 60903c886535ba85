"""Class domains read from the topic code list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicnb.operators.training import MAX_CLASSES


def _codes(df: DataFrame) -> list[str]:
    """The distinct codes of a small code table, bounded by the class limit."""
    rows = df.select("code").limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} classes")
    return sorted({r.code for r in rows if r.code is not None})


def top_level_classes(topic_codes: DataFrame) -> list[str]:
    """Codes without a parent: the classes of the classifier."""
    return _codes(topic_codes.filter(F.col("parent").isNull()))


def second_level_classes(topic_codes: DataFrame) -> list[str]:
    """Codes whose parent is a top-level code."""
    top = topic_codes.filter(F.col("parent").isNull()).select(F.col("code").alias("parent"))
    return _codes(topic_codes.join(top, "parent", "left_semi"))
