"""Working with stored models: checks, merges and the strongest evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicnb.functions import formulas


def validate(term_counts: DataFrame, class_stats: DataFrame) -> DataFrame:
    """Per label: do the stored count table and statistics agree?

    ``ok`` holds when the label has statistics, its counts sum to its
    ``class_tokens``, ``class_docs <= total_docs``, and the count table's
    distinct tokens do not exceed ``vocab_size``.
    """
    per_label = term_counts.groupBy("label").agg(
        F.count(F.lit(1)).cast("long").alias("count_rows"),
        F.sum("n").cast("long").alias("summed_count"))
    distinct_tokens = term_counts.agg(F.count_distinct("token").cast("long").alias("_distinct"))
    stats = class_stats.select("label", "class_tokens", "class_docs", "total_docs", "vocab_size")
    both = (per_label.join(stats, "label", "full")
            .crossJoin(F.broadcast(distinct_tokens)))
    ok = (F.col("class_tokens").isNotNull()
          & (F.coalesce(F.col("summed_count"), F.lit(0)) == F.col("class_tokens"))
          & (F.col("class_docs") <= F.col("total_docs"))
          & (F.col("_distinct") <= F.col("vocab_size")))
    return both.select("label",
                       F.coalesce("count_rows", F.lit(0)).cast("long").alias("count_rows"),
                       F.coalesce("summed_count", F.lit(0)).cast("long").alias("summed_count"),
                       "class_tokens", "class_docs",
                       F.coalesce(ok, F.lit(False)).alias("ok"))


def require_valid(checks: DataFrame) -> None:
    """Raise when any label of a stored model fails its checks."""
    bad = checks.filter(~F.col("ok")).select("label").limit(20).collect()
    if bad:
        raise ValueError("stored model failed its checks for labels: "
                         + ", ".join(str(r.label) for r in bad))


def merge_counts(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Add two count tables: pairs on one side only keep their count."""
    return (stored.select("label", "token", "n").unionByName(new.select("label", "token", "n"))
            .groupBy("label", "token").agg(F.sum("n").cast("long").alias("n"))
            .filter(F.col("n") != 0))


def merge_stats(stored_stats: DataFrame, stored_counts: DataFrame, new_stats: DataFrame,
                new_vocabulary: DataFrame) -> DataFrame:
    """Add two statistics tables.

    Document and token counts add up. The stored run kept no vocabulary, only
    its size, so the merged size is taken as the stored size plus the new
    tokens the stored count table never saw: an upper bound that is exact when
    the stored count table covers the stored vocabulary.
    """
    known = stored_counts.select("token").distinct()
    fresh = (new_vocabulary.select("token").distinct()
             .join(known, "token", "left_anti")
             .agg(F.count(F.lit(1)).cast("long").alias("_fresh")))
    new = new_stats.select("label", F.col("class_docs").alias("_nd"),
                           F.col("class_tokens").alias("_nt"), F.col("total_docs").alias("_nN"))
    new_total = new_stats.agg(F.max("total_docs").alias("_new_total"))
    return (stored_stats.join(new, "label", "left")
            .crossJoin(F.broadcast(new_total)).crossJoin(F.broadcast(fresh))
            .select("label",
                    (F.col("class_docs") + F.coalesce("_nd", F.lit(0))).cast("long").alias("class_docs"),
                    (F.col("class_tokens") + F.coalesce("_nt", F.lit(0))).cast("long").alias("class_tokens"),
                    (F.col("total_docs") + F.coalesce("_new_total", F.lit(0))).cast("long").alias("total_docs"),
                    (F.col("vocab_size") + F.col("_fresh")).cast("long").alias("vocab_size")))


def top_tokens(term_counts: DataFrame, class_stats: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens of each class with their log likelihood.

    Ties go to the smaller token in binary order. The filtered row number
    lets Spark keep only the top ``k`` per class inside each task before the
    shuffle, so a large class does not funnel all its counts into one task.
    """
    w = Window.partitionBy("label").orderBy(F.col("n").desc(), F.col("token").asc())
    ranked_counts = (term_counts.withColumn("rank", F.row_number().over(w).cast("long"))
                     .filter(F.col("rank") <= k))
    stats = F.broadcast(class_stats.select("label", "class_tokens", "vocab_size"))
    return (ranked_counts.join(stats, "label")
            .select("label", "rank", "token", "n",
                    formulas.log_likelihood(F.col("n"), F.col("class_tokens"),
                                            F.col("vocab_size")).alias("log_lik")))
