"""Judging predictions: hits, accuracy, confusion, per-class rates, margins.

A prediction is right when the predicted class is any one of the document's
gold classes, matched by the model's rule (substring by default, so ``ccat``
never matches and ``MCAT2`` matches ``MCAT``). A document with empty or
unknown labels is always wrong. Every figure is a distributed aggregate; only
the final rows reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicnb.functions.classes import has_class, matched_classes
from topicnb.functions.report import accuracy_report
from topicnb.operators.training import Model, class_frame

DEFAULT_KEYS = ("file_path", "byte_offset")


def mark_hits(preds: DataFrame, rule: str = "substring") -> DataFrame:
    """Add ``hit``: true when the labels carry the predicted class."""
    if rule == "array":
        hit = F.array_contains(F.col("labels"), F.col("predicted"))
    elif rule == "substring":
        hit = F.coalesce(F.col("labels"), F.lit("")).contains(F.col("predicted"))
    else:
        from topicnb.functions.text import label_codes
        hit = F.array_contains(label_codes(F.coalesce(F.col("labels"), F.lit(""))), F.col("predicted"))
    return preds.withColumn("hit", F.coalesce(hit, F.lit(False)))


def accuracy(hits: DataFrame) -> DataFrame:
    """One row ``(correct, total, accuracy)``; accuracy is NULL when total is 0."""
    return (hits.agg(F.count_if("hit").cast("long").alias("correct"),
                     F.count(F.lit(1)).cast("long").alias("total"))
            .withColumn("accuracy", F.try_divide(F.col("correct").cast("double"),
                                                 F.col("total").cast("double"))))


def with_report(acc: DataFrame) -> DataFrame:
    return acc.withColumn("report", accuracy_report(F.col("correct"), F.col("total")))


def gold_classes(preds: DataFrame, classes: Sequence[str], rule: str = "substring") -> DataFrame:
    return preds.withColumn("gold_classes", matched_classes("labels", classes, rule))


def confusion_counts(preds: DataFrame, classes: Sequence[str], rule: str = "substring") -> DataFrame:
    """Documents per (gold class, predicted class); no gold class counts as NULL."""
    return (gold_classes(preds, classes, rule)
            .select(F.explode_outer("gold_classes").alias("gold"), "predicted")
            .groupBy("gold", "predicted").agg(F.count(F.lit(1)).alias("docs")))


def precision_recall(preds: DataFrame, classes: Sequence[str], rule: str = "substring") -> DataFrame:
    """Per class: predicted, gold and true-positive counts, precision and recall."""
    spark = preds.sparkSession
    classes = sorted(set(classes))
    flags = preds.select("predicted", *[has_class("labels", c, rule).alias(f"_h{i}")
                                        for i, c in enumerate(classes)])
    sums = []
    for i, c in enumerate(classes):
        sums += [F.count_if(F.col("predicted") == c).alias(f"p{i}"),
                 F.count_if(F.col(f"_h{i}")).alias(f"g{i}"),
                 F.count_if((F.col("predicted") == c) & F.col(f"_h{i}")).alias(f"t{i}")]
    totals = flags.agg(*sums)
    rows = F.array(*[F.struct(F.lit(c).alias("label"), F.col(f"p{i}").alias("predicted_docs"),
                              F.col(f"g{i}").alias("gold_docs"), F.col(f"t{i}").alias("true_pos"))
                     for i, c in enumerate(classes)])
    out = totals.select(F.inline(rows))
    return out.select(
        "label", *[F.col(c).cast("long").alias(c) for c in ("predicted_docs", "gold_docs", "true_pos")],
        F.try_divide(F.col("true_pos").cast("double"), F.col("predicted_docs").cast("double")).alias("precision"),
        F.try_divide(F.col("true_pos").cast("double"), F.col("gold_docs").cast("double")).alias("recall"))


def misclassified(wide: DataFrame, model: Model, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Wrong predictions with the best gold class's score and the gap to it."""
    classes = model.classes
    gold_scores = F.array(*[F.when(has_class("labels", c, model.rule), F.col("scores")[i])
                            for i, c in enumerate(classes)])
    hits = mark_hits(wide, model.rule).filter(~F.col("hit"))
    return (hits.select(*keys, "labels", "predicted", F.col("score").alias("best_score"),
                        F.array_max(gold_scores).alias("gold_score"))
            .withColumn("gap", F.col("best_score") - F.col("gold_score")))


def ranked(wide: DataFrame, model: Model) -> DataFrame:
    """Add ``ranking``: (negated score, class) pairs sorted best first."""
    pairs = F.array(*[F.struct((-F.col("scores")[i]).alias("neg"), F.lit(c).alias("label"))
                      for i, c in enumerate(model.classes)])
    return wide.withColumn("ranking", F.array_sort(pairs))


def margins(wide: DataFrame, model: Model, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Best class, runner-up and the score margin between them."""
    if len(model.classes) < 2:
        raise ValueError("margins need at least two classes")
    r = ranked(wide, model)
    first, second = F.col("ranking")[0], F.col("ranking")[1]
    return r.select(*keys, first["label"].alias("predicted"), second["label"].alias("runner_up"),
                    (second["neg"] - first["neg"]).alias("margin"))


def posteriors(wide: DataFrame, model: Model, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Class probabilities per document: a softmax of the scores."""
    k = len(model.classes)
    m = F.col("score")
    exps = [F.exp(F.col("scores")[i] - m) for i in range(k)]
    total = exps[0]
    for e in exps[1:]:
        total = total + e
    pairs = F.array(*[F.struct(F.lit(c).alias("label"), (exps[i] / F.col("_z")).alias("posterior"))
                      for i, c in enumerate(model.classes)])
    return (wide.withColumn("_z", total).select(*keys, F.inline(pairs)))


def unseen_tokens(test_docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """How much of the test text the training vocabulary does not cover."""
    from topicnb.operators.scoring import explode_tokens

    per_token = (explode_tokens(test_docs)
                 .groupBy("token").agg(F.count(F.lit(1)).alias("occ")))
    known = vocabulary.select("token").withColumn("_known", F.lit(True))
    marked = per_token.join(known, "token", "left")
    return (marked.agg(F.coalesce(F.sum("occ"), F.lit(0)).cast("long").alias("test_tokens"),
                       F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("occ"))), F.lit(0))
                       .cast("long").alias("unseen_tokens"),
                       F.count_if(F.col("_known").isNull()).cast("long").alias("distinct_unseen"))
            .withColumn("unseen_share", F.try_divide(F.col("unseen_tokens").cast("double"),
                                                     F.col("test_tokens").cast("double"))))


def agreement(fresh: DataFrame, stored: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
              rule: str = "substring") -> DataFrame:
    """How often two models predict the same class for the same documents."""
    a = mark_hits(fresh, rule).select(*keys, "labels", F.col("predicted").alias("p1"),
                                      F.col("hit").alias("h1"))
    b = mark_hits(stored, rule).select(*keys, F.col("predicted").alias("p2"), F.col("hit").alias("h2"))
    both = a.join(b, list(keys), "full")
    return (both.agg(F.count(F.lit(1)).cast("long").alias("compared"),
                     F.count_if(F.col("p1") == F.col("p2")).cast("long").alias("agree"),
                     F.count_if(F.col("h1")).cast("long").alias("fresh_hits"),
                     F.count_if(F.col("h2")).cast("long").alias("stored_hits"))
            .withColumn("agreement", F.try_divide(F.col("agree").cast("double"),
                                                  F.col("compared").cast("double")))
            .select("compared", "agree", "agreement", "fresh_hits", "stored_hits"))


__all__ = ["mark_hits", "accuracy", "with_report", "confusion_counts", "precision_recall",
           "misclassified", "margins", "posteriors", "unseen_tokens", "agreement", "class_frame"]
