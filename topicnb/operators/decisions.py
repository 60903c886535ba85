"""Decisions on single documents: all classes that apply, the words behind a prediction, and what needs review."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicnb import schemas
from topicnb.functions.formulas import seen_gain
from topicnb.operators import scoring as sc
from topicnb.operators.training import Model, check_classes, tallies, tally_summary
from topicnb.session import scratch_folder
from topicnb.sources.lines import running_totals


def tag_documents(docs: DataFrame, train: DataFrame, classes: Sequence[str], rule: str = "substring",
                  keys: Sequence[str] = sc.DEFAULT_KEYS) -> DataFrame:
    """For each document with tokens and each class, whether the class applies.

    Each class competes with the rest of the training documents, ``train``. Their counts are
    the totals less those of the class, so one counting pass serves all classes, and the
    log odds come from the same join as scores. A document may get several classes or none.
    Columns: the keys, ``label``, ``log_odds`` and ``assigned``.
    """
    spark, classes = docs.sparkSession, check_classes(classes)
    folder = scratch_folder(spark, "tallies")
    tallies(train, classes, rule).write.parquet(folder)
    tally = spark.read.schema(schemas.TERM_COUNTS).parquet(folder)
    summary = {r.label: r for r in tally_summary(tally).collect()}
    if None not in summary or not summary[None].distinct:
        raise ValueError("the training vocabulary is empty; nothing to score with")
    total, vocabulary = summary[None], summary[None].distinct
    docs_of = {c: summary[c].docs or 0 if c in summary else 0 for c in classes}
    tokens_of = {c: summary[c].tokens or 0 if c in summary else 0 for c in classes}
    count = lambda label: F.coalesce(F.sum(F.when(F.col("label").eqNullSafe(F.lit(label)), F.col("n"))), F.lit(0))
    every = count(None)
    gains = tally.where("token is not null").groupBy("token").agg(
        *[(seen_gain(count(c), vocabulary) - seen_gain(every - count(c), vocabulary)).alias(f"g{i}") for i, c in enumerate(classes)], every.alias("uses"))
    wide = sc.score_with_gains(
        docs, gains, classes, [math.log((docs_of[c] + 0.5) / (total.docs - docs_of[c] + 0.5)) for c in classes],
        [math.log((total.tokens - tokens_of[c] + 1) / (tokens_of[c] + 1)) for c in classes],
        vocabulary * (8 * len(classes) + 64), keys, carry=())
    odds = sc.scores_long_for(wide, classes, keys, carry=())
    return odds.withColumnRenamed("score", "log_odds").withColumn("assigned", F.col("log_odds") > 0)


def explain_predictions(docs: DataFrame, model: Model, best: int = 5, keys: Sequence[str] = sc.DEFAULT_KEYS,
                        broadcast_max_bytes: int = sc.BROADCAST_MAX_BYTES) -> DataFrame:
    """The tokens that spoke most for each document's predicted class against the runner-up.

    A token's ``contribution`` is its frequency times the difference of its log likelihoods,
    rounded to 6 decimals; only those above 0 count, and equal ones go in order of the
    token. Columns: the keys, ``rank`` (from 1), ``predicted``, ``runner_up``, ``token`` and
    ``contribution``.
    """
    constants = model.constants()
    if len(constants) < 2:
        raise ValueError("explanations need at least two classes")
    gains = sc.token_gains(model)
    gains = F.broadcast(gains) if sc.gains_size_bound(model) <= broadcast_max_bytes else gains
    terms = sc.document_terms(docs, keys).join(gains, "token", "left")
    whole = Window.partitionBy(*keys)
    # What a class's score gains from the token: alike for all sides of the window's sums and of the contribution.
    part = lambda i, c: F.col("tf") * (F.lit(c.unseen_log_lik) + F.coalesce(F.col(f"g{i}"), F.lit(0.0)))
    sides = [F.struct((-(F.lit(c.log_prior) + F.sum(part(i, c)).over(whole))).alias("score"), F.lit(c.label).alias("label"), part(i, c).alias("part"))
             for i, c in enumerate(constants)]
    ranked = terms.select(*keys, "token", F.array_sort(F.array(*sides)).alias("sides"))
    found = ranked.select(*keys, F.col("sides")[0]["label"].alias("predicted"), F.col("sides")[1]["label"].alias("runner_up"), "token",
                          F.round(F.col("sides")[0]["part"] - F.col("sides")[1]["part"], 6).alias("contribution")).where("contribution > 0")
    rank = F.row_number().over(whole.orderBy(F.desc("contribution"), "token")).cast("long")
    return found.withColumn("rank", rank).where(F.col("rank") <= best).select(*keys, "rank", "predicted", "runner_up", "token", "contribution")


def review_threshold(judged: DataFrame, percent: int = 95) -> DataFrame:
    """The smallest ``margin`` from which on at least ``percent`` percent of the documents are a ``hit``.

    One row, ``threshold``, NULL if there is none. Equal margins count together. The hits
    from each margin on are a running total over bounded stretches of margins, so no task
    holds all of them.
    """
    surplus = F.sum(F.when(F.col("hit"), F.lit(100 - percent)).otherwise(F.lit(-percent)))
    per_margin = judged.groupBy("margin").agg(surplus.alias("surplus")).withColumns({"all": F.lit(0), "down": -F.col("margin")})
    running = running_totals(per_margin, "all", F.floor(F.col("down") * 64), ["down"], F.col("surplus"))
    return running.agg(F.min(F.when(F.col("running") >= 0, F.col("margin"))).alias("threshold"))
