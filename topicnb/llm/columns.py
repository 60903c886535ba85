"""Column expressions and naming shared by the operators on text."""

from __future__ import annotations

import os
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicnb.session import delete_scratch, scratch_folder

#: Spark's setting to delete the shuffle files of a query when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Entries of a sieve, each for 64 hashes.
SIEVE = 1 << 20

#: Folder and rows of each table that ``saved`` wrote for the innermost ``stored`` function.
tables: ContextVar[list[tuple[str, DataFrame]]] = ContextVar("tables")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def saved(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows, written to a new table in the cluster's shared folder and read back.

    What was shuffled for them leaves the executors' disks as soon as they are written.
    """
    spark, path = rows.sparkSession, scratch_folder(rows.sparkSession, purpose)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    table = spark.read.schema(rows.schema).parquet(path)
    tables.get([]).append((path, table))
    return table


def drop(table: DataFrame) -> None:
    """Delete a table that the running ``stored`` function has ``saved`` and no longer needs."""
    mine = tables.get([])
    for entry in [x for x in mine if x[1] is table]:
        delete_scratch(table.sparkSession, entry[0])
        mine.remove(entry)


def stored(purpose: str) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """A decorator: the function's rows are ``saved``, and all other tables saved while it ran are deleted."""

    def decorator(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(function)
        def run(*args, **kwargs) -> DataFrame:
            mine = []
            outer = tables.set(mine)
            try:
                rows = function(*args, **kwargs)
                if not any(rows is table for _, table in mine):
                    rows = saved(rows, purpose)
            finally:
                tables.reset(outer)
            for path, table in mine:
                if table is rows:
                    tables.get([]).append((path, table))
                else:
                    delete_scratch(rows.sparkSession, path)
            return rows

        return run

    return decorator


def sifted(rows: DataFrame, hashes: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``column`` may be among the hashes (all that are, and few others), and the other rows.

    What goes to all tasks has at most ``SIEVE`` entries, however many hashes there are.
    """
    slot, bit = (lambda h: F.col(h).bitwiseAND(SIEVE - 1)), (lambda h: F.expr(f"shiftleft(1L, cast(shiftright({h}, 32) & 63 as int))"))
    name = fresh_name(rows)
    sieve = hashes.toDF("hash").groupBy(slot("hash").alias(name)).agg(F.bit_or(bit("hash")).alias(name + "_"))
    marked = rows.withColumn(name, slot(column)).join(F.broadcast(sieve), name, "left")
    inside = F.coalesce(F.col(name + "_").bitwiseAND(bit(column)) != 0, F.lit(False))
    return marked.where(inside).select(rows.columns), marked.where(~inside).select(rows.columns)


def fresh_name(docs: DataFrame) -> str:
    """A column name that ``docs`` does not have."""
    return "_" * (1 + max(map(len, docs.columns), default=0))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The runs of characters other than white space; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), lambda w: w != "")


def normalized(line: Column) -> Column:
    """Lower case, with every run of characters other than letters and digits as one space."""
    return F.trim(F.regexp_replace(F.lower(line), "[^\\p{L}\\p{N}]+", " "))
