"""Corpus lines: line tables, raw text files and per-file line numbering.

A *line table* has one row per line of a corpus text file:
``(file_path string, byte_offset bigint, line string)``, where
``(file_path, byte_offset)`` identifies the line. Raw text files are read into
the same shape.

Numbering lines within their file is a running count per file. A window
partitioned by file would send a whole file through one task, and one file
may hold a large share of a corpus, so the count is done in two levels: a
file is cut into segments of bounded size (byte ranges of the file), a small
table of segment sizes gives every segment its starting offset, and lines
are numbered inside their segment.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicnb import schemas
from topicnb.session import scratch_folder
from topicnb.sources import store


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks (default: the cluster's cores).

    A table stored as a few large row groups scans into fewer tasks than the
    cluster has cores, and tokenizing is CPU-bound, so such a scan is
    redistributed round-robin. A scan that already has enough splits, as any
    large input does, is returned unchanged and costs no shuffle.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


def read_line_table(spark: SparkSession, path: str | Sequence[str],
                    min_partitions: int | None = None) -> DataFrame:
    """Read a line table (Parquet) with its explicit schema."""
    paths = [path] if isinstance(path, str) else list(path)
    return spread(spark.read.schema(schemas.LINES).parquet(*paths), min_partitions)


# Lines per numbering segment are bounded by this many bytes of file.
BLOCK_BYTES = 64 * 1024 * 1024


def running_totals(df: DataFrame, group: str, block: Column, order: Sequence[str | Column],
                   weight: Column | None = None, name: str = "running") -> DataFrame:
    """Add the inclusive running total of ``weight`` (default 1) per group.

    Rows of a group are ranked by ``(block, order...)``, which must be unique
    within the group; ``block`` cuts a group into bounded segments (a byte
    range of a file, or a file split). The segment totals form a small table
    whose running sum per group gives each segment its start; rows are then
    numbered inside their segment. Every step is deterministic, so a lost
    partition recomputes to the same numbers, and no task holds more than
    one segment of a group however large the group is.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    weight = F.lit(1).cast("long") if weight is None else weight.cast("long")
    keyed = df.withColumn("_w", weight).withColumn("_block", block)
    segments = keyed.groupBy(group, "_block").agg(F.sum("_w").alias("_seg_total"))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = segments.select(
        group, "_block",
        F.coalesce(F.sum("_seg_total").over(earlier), F.lit(0)).cast("long").alias("_start"))
    inside = Window.partitionBy(group, "_block").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (keyed.withColumn("_local", F.sum("_w").over(inside))
            .join(starts, [group, "_block"])
            .withColumn(name, (F.col("_start") + F.col("_local")).cast("long"))
            .drop("_w", "_block", "_local", "_start"))


def line_numbers(lines: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``line_no``: the 1-based position of each line in its file."""
    block = F.floor(F.col("byte_offset") / F.lit(block_bytes)).cast("long")
    return running_totals(lines, "file_path", block, ["byte_offset"], name="line_no")


def _offsets_in_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each line's size by the bytes before it in its split; a split's lines come in order."""
    split, end = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        file, block, size = batch.column(0), batch.column(1).to_numpy(), batch.column(2).to_numpy()
        new = np.zeros(len(size), bool)
        new[0] = split != (file[0].as_py(), block[0])
        new[1:] = (block[1:] != block[:-1]) | pc.not_equal(file[1:], file[:-1]).to_numpy(zero_copy_only=False)
        before = np.cumsum(size) - size
        first = np.maximum.accumulate(np.where(new, np.arange(len(size)), 0))
        offset = before - before[first] + np.where(np.cumsum(new) == 0, end, 0)
        split, end = (file[-1].as_py(), block[-1]), int(offset[-1] + size[-1])
        yield pa.RecordBatch.from_arrays([file, batch.column(1), pa.array(offset), batch.column(3)], ["file_path", "block", "inside", "line"])


def _with_offsets(raw: DataFrame) -> DataFrame:
    """A line table from ``(file_path, block, line)``; ``block`` orders the splits of a file.

    The lines are not shuffled. One pass sums the bytes of each split, which gives each
    split its start in the file; in a second one, each task counts on from there.
    """
    sized = raw.select("file_path", "block", (F.octet_length("line") + 1).cast("long").alias("size"), "line")
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sized.groupBy("file_path", "block").agg(F.sum("size").alias("size")).select(
        "file_path", "block", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    # Stored, so that its size is known and a small one is broadcast.
    folder = store.write_parquet(starts, scratch_folder(raw.sparkSession, "splits"))
    starts = raw.sparkSession.read.schema(starts.schema).parquet(folder)
    inside = sized.mapInArrow(_offsets_in_splits, "file_path string, block long, inside long, line string")
    return inside.join(starts, ["file_path", "block"]).select("file_path", (F.col("start") + F.col("inside")).alias("byte_offset"), "line")


def read_text_lines(spark: SparkSession, path: str | Sequence[str], offsets: bool = True) -> DataFrame:
    """Read raw text files into a line table.

    ``byte_offset`` is the position of the line's first byte; only a line feed ends a
    line, and a carriage return is part of it. Without ``offsets`` it is NULL, which saves
    a pass over the files.
    """
    raw = spark.read.text([path] if isinstance(path, str) else list(path), lineSep="\n")
    raw = raw.select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))
    if not offsets:
        return raw.select("file_path", F.lit(None).cast("long").alias("byte_offset"), "line")
    return _with_offsets(raw)


def write_text_files(lines: DataFrame, folder: str, piece_bytes: int = BLOCK_BYTES) -> None:
    """Store a line table as UTF-8 text, each file's lines in the order of their offsets.

    A file becomes one text file below ``folder``, or several consecutive pieces if its
    offsets span more than ``piece_bytes``, so that no task writes a whole long file.
    """
    place = ["file", "piece"]
    rows = lines.select(F.col("line").alias("value"), F.col("file_path").alias("file"),
                        F.floor(F.col("byte_offset") / piece_bytes).alias("piece"), "byte_offset")
    rows = rows.repartition(*place).sortWithinPartitions(*place, "byte_offset").select("value", *place)
    rows.write.partitionBy(*place).text(folder, lineSep="\n")


def read_text_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The line table of what :func:`write_text_files` stored, with the offsets in the stored files."""
    raw = spark.read.schema("value string, file string, piece long").text(folder, lineSep="\n")
    block = F.shiftleft("piece", 40) + F.col("_metadata.file_block_start")
    return _with_offsets(raw.select(F.col("file").alias("file_path"), block.alias("block"), F.col("value").alias("line")))
