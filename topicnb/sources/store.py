"""Stored tables: versioned output folders, count tables, statistics, scores.

Outputs are never overwritten in place. Each write goes to a new
``attempt=<time>-<id>`` folder under the table's folder, and Spark's output
committer marks the attempt complete with ``_SUCCESS`` only after every file
is in place. Readers take the latest complete attempt, so a rerun replaces a
table as a whole, a stopped write is never read, and nothing already stored
is deleted. Folders of interrupted attempts stay behind, unread, for the
storage retention policy to collect.

Stream sinks use one sub-folder per micro-batch (``batch=<id>``), each with
its attempts, so a batch replayed after a restart is committed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicnb import schemas
from topicnb.session import run_token

_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def child_names(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix``."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            names.append(name)
    return sorted(names)


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{_MARKER}")


def new_attempt(base: str) -> str:
    return f"{base.rstrip('/')}/attempt={run_token()}"


def complete_attempts(spark: SparkSession, base: str) -> list[str]:
    base = base.rstrip("/")
    return [f"{base}/{name}" for name in child_names(spark, base, "attempt=")
            if is_complete(spark, f"{base}/{name}")]


def latest_complete(spark: SparkSession, base: str) -> str | None:
    """The folder of the newest complete attempt of a table, if any."""
    done = complete_attempts(spark, base)
    return done[-1] if done else None


def require_latest(spark: SparkSession, base: str) -> str:
    folder = latest_complete(spark, base)
    if folder is None:
        raise FileNotFoundError(f"no complete output under {base}")
    return folder


def write_parquet(df: DataFrame, base: str) -> str:
    """Write a new attempt of a Parquet table; return its folder."""
    folder = new_attempt(base)
    df.write.mode("errorifexists").parquet(folder)
    return folder


def read_parquet(spark: SparkSession, base: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(require_latest(spark, base))


def committed_batches(spark: SparkSession, base: str) -> list[str]:
    """One complete attempt folder per committed micro-batch, in batch order."""
    base = base.rstrip("/")
    folders = []
    for name in child_names(spark, base, "batch="):
        done = complete_attempts(spark, f"{base}/{name}")
        if done:
            folders.append(done[0])
    return sorted(folders, key=lambda f: int(f.split("batch=")[1].split("/")[0]))


def batch_committed(spark: SparkSession, base: str, batch_id: int) -> bool:
    return bool(complete_attempts(spark, f"{base.rstrip('/')}/batch={batch_id}"))


def write_batch(df: DataFrame, base: str, batch_id: int) -> str:
    """Commit one micro-batch's rows once; a replayed batch is skipped.

    Returns the folder holding the batch's committed rows.
    """
    spark = df.sparkSession
    batch_base = f"{base.rstrip('/')}/batch={batch_id}"
    done = complete_attempts(spark, batch_base)
    if done:
        return done[0]
    folder = new_attempt(batch_base)
    df.write.mode("errorifexists").parquet(folder)
    return folder


def read_batches(spark: SparkSession, base: str, schema) -> DataFrame:
    folders = committed_batches(spark, base)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


# Count tables as text: one line per (class, token), "LABEL token<TAB>n".

def count_lines(term_counts: DataFrame) -> DataFrame:
    """The stored text form of a count table, one ``value`` per row."""
    return term_counts.select(
        F.concat(F.col("label"), F.lit(" "), F.col("token"), F.lit("\t"),
                 F.col("n").cast("string")).alias("value"))


def write_count_lines(term_counts: DataFrame, base: str, partitions: int) -> str:
    """Store a count table as ``partitions`` sorted text part files."""
    key = F.concat(F.col("label"), F.lit(" "), F.col("token"))
    lines = (term_counts.repartition(partitions, "label", "token")
             .sortWithinPartitions(key))
    folder = new_attempt(base)
    count_lines(lines).write.mode("errorifexists").text(folder)
    return folder


def parse_count_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Typed ``(label, token, n)`` rows from count lines; bad lines fail the job."""
    parts = F.split(F.col(value_col), r"\s+")
    well_formed = (F.size(parts) == 3) & F.get(parts, 2).rlike(r"^[0-9]+$")
    checked = F.when(well_formed, parts).otherwise(
        F.raise_error(F.concat(F.lit("malformed count line: "), F.col(value_col))))
    return (lines.select(checked.alias("_p"))
            .select(F.get("_p", 0).alias("label"), F.get("_p", 1).alias("token"),
                    F.get("_p", 2).cast("long").alias("n")))


def read_count_lines(spark: SparkSession, base: str) -> DataFrame:
    """Load the latest stored count table written by :func:`write_count_lines`."""
    folder = require_latest(spark, base)
    return parse_count_lines(spark.read.schema("value string").text(folder))


# Multi-table stages: a stage attempt folder holds one or more tables and a
# stage marker written after all of them.

_STAGE_MARKER = "_STAGE_COMPLETE"


def mark_stage_complete(spark: SparkSession, folder: str) -> None:
    fs, jpath = _fs(spark, f"{folder}/{_STAGE_MARKER}")
    fs.create(jpath, False).close()


def complete_stages(spark: SparkSession, base: str) -> list[str]:
    base = base.rstrip("/")
    return [f"{base}/{name}" for name in child_names(spark, base, "attempt=")
            if exists(spark, f"{base}/{name}/{_STAGE_MARKER}")]


def latest_stage(spark: SparkSession, base: str, newer_than: str | None = None) -> str | None:
    """Newest complete stage attempt, optionally only those made after another."""
    done = complete_stages(spark, base)
    if newer_than is not None:
        cutoff = newer_than.rstrip("/").rsplit("attempt=", 1)[-1]
        done = [d for d in done if d.rsplit("attempt=", 1)[-1] > cutoff]
    return done[-1] if done else None
