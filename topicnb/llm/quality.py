"""Quality rules: measures of single texts, and lines that a host repeats across documents.

Boilerplate shows as a line that many different documents of one host hold. Such lines
are removed, and a document is rejected if little else is left of it. Equal texts count
as one document. Near copies of a document share most lines without being boilerplate,
so a document counts only if enough of it is neither shared nor a variant of a shared
line, and documents that agree in that part count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicnb.llm.columns import drop, fresh_name, let, saved, sifted, stored, table, words

#: A line is boilerplate if more than this many different documents of its host hold it.
MAX_DOCUMENTS = 20
#: A document counts if at least this share of its characters is in lines of its own.
LEAST_OWN = 0.05
#: A line is compared with others by so many of its runs of three words, those with the smallest hashes.
SKETCH = 4
#: A document is depleted if its other lines hold less than this share of its characters.
LEAST_LEFT = 0.2
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


#: Up to so many repeated windows, their places are found by search; beyond that, by a sort.
FEW = 64


def word_windows(words: Column) -> Column:
    """Hashes of all runs of three words."""
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))


def repeated_words(windows: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more in the list."""

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - i, F.lit(3)))), F.lit(0), lambda a, b: a + b)

    def searched(windows: Column, repeated: Column) -> Column:
        return F.filter(F.transform(windows, lambda h, i: F.when(F.array_contains(repeated, h), i)), lambda i: i.isNotNull())

    def sorted_(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda s: F.sort_array(F.filter(
            F.transform(s, lambda x, k: F.when((F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]), x["i"])), lambda i: i.isNotNull())))

    repeated = let(F.sort_array(windows), lambda s: F.array_distinct(F.filter(s, lambda h, k: F.get(s, k + 1) == h)))
    return let(repeated, lambda r: F.when(F.size(r) == 0, 0).otherwise(
        let(F.when(F.size(r) <= FEW, searched(windows, r)).otherwise(sorted_(windows)), covered)))


def measures(text: Column) -> Column:
    """One struct with the measures of a text; null counts as empty.

    ``lines`` has hash, length and sketch (see ``SKETCH``) of each line with a word.
    """
    value = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    return let(words(text), lambda w: let(lines, lambda x: let(word_windows(w), lambda runs: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        (F.char_length(value) - F.char_length(F.regexp_replace(value, "[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(runs).cast("long").alias("n_repeat_words"),
        F.char_length(value).alias("chars"),
        F.transform(x, lambda v: F.struct(line_hash(v).alias("line"), F.char_length(v).alias("chars"), sketch(v).alias("runs"))).alias("lines"),
    ))))


def line_hash(line: Column) -> Column:
    """Hash of a line in lower case without spaces around it."""
    return F.xxhash64(F.lower(F.trim(line)))


def sketch(line: Column) -> Column:
    """The smallest hashes of the line's runs of three words; of a shorter line, its own hash."""
    runs = F.slice(F.sort_array(let(words(F.lower(line)), word_windows)), 1, SKETCH)
    return let(runs, lambda r: F.when(F.size(r) > 0, r).otherwise(F.array(line_hash(line))))


@stored("shared-lines")
def boilerplate(lines: DataFrame) -> DataFrame:
    """The lines that many different documents of a host hold, from ``host``, ``key``, ``line``, ``chars``, ``runs`` and the document's ``total``.

    Returns ``host`` and ``line``.
    """
    shared = lines.groupBy("host", "line").agg(F.count("*").alias("n"), F.min("runs").alias("runs")).where(F.col("n") > MAX_DOCUMENTS)
    shared = saved(shared, "shared-lines")
    held = saved(lines.join(shared.select("host", "line"), ["host", "line"]).select("host", "line", "key"), "shared-lines")
    others = lines.join(held.select("key").distinct(), "key").join(shared, ["host", "line"], "left_anti")
    known = shared.select("host", F.explode("runs").alias("run")).distinct().withColumn("known", F.lit(1))
    runs = others.select("host", "key", "line", "chars", "total", F.explode("runs").alias("run")).join(known, ["host", "run"], "left")
    own = runs.groupBy("key", "line").agg(F.count("known").alias("known"), F.count("*").alias("n"), F.min("run").alias("run"), F.first("chars").alias("chars"), F.first("total").alias("total"))
    own = own.where("2 * known < n").groupBy("key").agg(F.min("run").alias("print"), F.sum("chars").alias("own"), F.first("total").alias("total"))
    different = held.join(own.where(F.col("own") >= LEAST_OWN * F.col("total")).select("key", "print"), "key")
    return different.groupBy("host", "line").agg(F.countDistinct("print").alias("n")).where(F.col("n") > MAX_DOCUMENTS).select("host", "line")


def host_and_text(host: str, text: str) -> Column:
    """What is judged once: a text on a host; a null host counts as one host."""
    return F.xxhash64(F.coalesce(F.col(host).cast("string"), F.lit("")), F.col(text))


@stored("quality")
def judged(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """One row for each document, with its measures and the verdict.

    Columns: ``doc_id``, ``key`` (hash of host and text), ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept`` (false
    if ``base_failed`` or if the document is depleted) and ``boilerplate`` (hashes of
    the lines to remove). A null text is empty and fails; a null host counts as one
    host; equal texts of a host get the same verdict.
    """
    source = F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host")
    found = saved(docs.select(F.col(doc_id).alias("doc_id"), host_and_text(host, text).alias("key"), source, measures(F.col(text)).alias("m")).select("doc_id", "key", "host", "m.*"), "quality")
    once = found.groupBy("key").agg(F.first(F.struct("host", F.col("chars").alias("total"), "lines")).alias("d"))
    lines = once.select("key", "d.host", "d.total", F.explode("d.lines").alias("x")).groupBy("key", "x.line").agg(
        F.first("host").alias("host"), F.first("total").alias("total"), F.sum("x.chars").alias("chars"), F.min("x.runs").alias("runs"))
    lines, wide = saved(lines, "quality-lines"), found
    found = saved(wide.drop("lines", "host"), "quality")
    drop(wide)
    held = lines.join(boilerplate(lines), ["host", "line"]).groupBy("key").agg(F.sum("chars").alias("gone"), F.collect_set("line").alias("boilerplate"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = 1 - F.col("gone") / F.greatest("chars", F.lit(1))
    out = found.join(held, "key", "left").withColumn("base_failed", failed)
    return out.withColumns({
        "kept": ~failed & (F.coalesce(left, F.lit(1)) >= LEAST_LEFT),
        "boilerplate": F.coalesce("boilerplate", F.array().cast("array<bigint>")),
    }).drop("gone", "chars")


def without_lines(text: Column, hashes: Column) -> Column:
    """The text without the lines that have one of the hashes."""
    keep = F.filter(F.split(text, "\n"), lambda x: ~F.array_contains(hashes, line_hash(x)))
    return F.when(F.size(hashes) > 0, F.array_join(keep, "\n")).otherwise(text)


def good_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """The documents that are kept, without their boilerplate lines; columns as in ``docs``."""
    own = fresh_name(docs)
    verdicts = judged(docs, doc_id, text, host).select(F.col("key").alias(own), "kept", F.col("boilerplate").alias(own + "_"))
    changed, whole = sifted(docs.withColumn(own, host_and_text(host, text)), verdicts.where(~F.col("kept") | (F.size(own + "_") > 0)).select(own), own)
    out = changed.join(verdicts.where("kept").drop("kept").dropDuplicates([own]), own)
    return out.withColumn(text, without_lines(F.col(text), F.col(own + "_"))).select(docs.columns).union(whole.select(docs.columns))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judged(table(spark, data_dir, "documents")).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
