"""Approximate corpus summaries in bounded memory, for monitoring.

These never feed the model: scoring always uses the exact counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicnb.functions.classes import matched_classes
from topicnb.operators.scoring import explode_tokens
from topicnb.operators.training import check_classes, class_frame

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketches: error about 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000
# Items tracked per class by the frequent-items sketch.
TOP_ITEMS_TRACKED = 10_000


def vocabulary_size_estimate(docs: DataFrame) -> DataFrame:
    return (explode_tokens(docs)
            .agg(F.approx_count_distinct("token", DISTINCT_RSD).cast("double")
                 .alias("vocab_size_estimate")))


def class_vocabulary_estimates(docs: DataFrame, classes: Sequence[str],
                               rule: str = "substring") -> DataFrame:
    spark = docs.sparkSession
    per = (explode_tokens(docs.select(
        F.explode(matched_classes("labels", classes, rule)).alias("label"), "tokens"), "label")
           .groupBy("label").agg(F.approx_count_distinct("token", DISTINCT_RSD).alias("_d")))
    return (F.broadcast(class_frame(spark, check_classes(classes))).join(per, "label", "left")
            .select("label", F.coalesce("_d", F.lit(0)).cast("double").alias("distinct_estimate")))


def length_quantiles(docs: DataFrame, classes: Sequence[str], rule: str = "substring",
                     quantiles: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    q = (docs.select(F.explode(matched_classes("labels", classes, rule)).alias("label"),
                     F.size("tokens").cast("long").alias("len"))
         .groupBy("label").agg(F.percentile_approx("len", list(quantiles), QUANTILE_ACCURACY)
                               .alias("_q")))
    names = ["p" + f"{x * 100:g}".replace(".", "_") for x in quantiles]
    return q.select("label", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(names)])


def top_tokens_estimate(docs: DataFrame, classes: Sequence[str], k: int = 20,
                        rule: str = "substring") -> DataFrame:
    """Frequent tokens per class from a mergeable frequent-items sketch."""
    occ = explode_tokens(docs.select(
        F.explode(matched_classes("labels", classes, rule)).alias("label"), "tokens"), "label")
    top = occ.groupBy("label").agg(
        F.expr(f"approx_top_k(token, {int(k)}, {TOP_ITEMS_TRACKED})").alias("_top"))
    return (top.select("label", F.inline("_top"))
            .select("label", F.col("item").alias("token"), F.col("count").cast("long").alias("n_estimate")))
