"""From corpus lines to documents, with a quarantine for non-documents.

A line containing a tab is a document: labels before the first tab, body
after it, both verbatim. Every other line, blank ones included, is not a
document and goes to the quarantine with a reason (``blank`` or ``no_tab``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicnb.functions import text as T


def documents(lines: DataFrame) -> DataFrame:
    """Documents ``(file_path, byte_offset, labels, text)`` of a line table."""
    return (lines.filter(T.has_tab("line"))
            .select("file_path", "byte_offset",
                    T.labels_part("line").alias("labels"),
                    T.body_part("line").alias("text")))


def quarantine(lines: DataFrame, source: str | None = None) -> DataFrame:
    """The lines that are not documents, with the reason they were set aside."""
    bad = lines.filter(~T.has_tab("line"))
    cols = [] if source is None else [F.lit(source).alias("source")]
    return bad.select(*cols, "file_path", "byte_offset",
                      F.when(F.col("line") == "", "blank").otherwise("no_tab").alias("reason"),
                      "line")


def record_ids(lines: DataFrame) -> DataFrame:
    """Per-file line numbers, so equal lines in different places stay apart."""
    from topicnb.sources.lines import line_numbers

    # Only the narrow key columns travel through the numbering shuffles.
    narrow = lines.select("file_path", "byte_offset", T.has_tab("line").alias("is_document"))
    return line_numbers(narrow).select(
        "file_path", "byte_offset", "line_no", "is_document")


def with_tokens(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``tokens`` and ``n_tokens`` to a documents frame."""
    return (docs.withColumn("tokens", T.tokens(text_col))
            .withColumn("n_tokens", F.size("tokens").cast("long")))
