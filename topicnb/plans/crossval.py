"""K-fold cross-validation over a training corpus.

Documents are assigned to folds by their line number within their file
(``fold = line_no mod folds``). Each fold is scored by a model retrained on
the other folds, with ``N``, ``N_c``, ``W_c``, ``n`` and ``V`` from those
documents only.

The corpus is tokenized and counted once for all folds: a single
``groupBy(fold, label, token)`` (with the NULL markers of
:func:`topicnb.operators.training.tallies`) is pivoted into one row per
(label, token) holding its total and its count in every fold. The model of
fold ``f`` is then "total minus fold f", derived from this vocabulary-sized
table without touching the corpus again: the statistics of every fold's model
come from one aggregation, and all folds are scored in one pass with gains
keyed by (fold, token). The tokenized documents are written once and read by
both the counting and the scoring pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicnb.functions import formulas
from topicnb.functions import text as T
from topicnb.operators import evaluation as ev
from topicnb.operators.scoring import predictions, score_with_gains
from topicnb.operators.training import (ClassConstant, check_classes, constants_from_rows, stats_rows,
                                         tallies, tally_summary)
from topicnb.session import scratch_folder
from topicnb.sources.corpus import with_tokens
from topicnb.sources.lines import line_numbers


def fold_documents(lines: DataFrame, folds: int) -> DataFrame:
    """Tokenized documents with ``fold = line_no mod folds``."""
    numbered = line_numbers(lines.select("file_path", "byte_offset", "line"))
    return with_tokens(
        numbered.filter(T.has_tab("line"))
        .select("file_path", "byte_offset", T.labels_part("line").alias("labels"),
                T.body_part("line").alias("text"),
                F.pmod(F.col("line_no"), F.lit(folds)).cast("long").alias("fold")))


def fold_count_table(docs: DataFrame, classes: Sequence[str], folds: int,
                     rule: str = "substring") -> DataFrame:
    """Per (label, token, with NULL markers): ``total`` and ``n0..n{folds-1}``."""
    per_fold = tallies(docs, classes, rule, by=["fold"])
    return per_fold.groupBy("label", "token").agg(
        F.sum("n").alias("total"),
        *[F.coalesce(F.sum(F.when(F.col("fold") == f, F.col("n"))), F.lit(0)).alias(f"n{f}")
          for f in range(folds)])


def fold_scores(lines: DataFrame, classes: Sequence[str], folds: int = 5, rule: str = "substring",
                weights: Sequence[float] = (1.0,)) -> tuple[DataFrame, list[list[ClassConstant]]]:
    """Every document scored by the model that was not trained on its fold.

    Returns the wide scores, with ``fold``, and the constants of each fold's model. All
    folds and smoothing weights are scored in one pass: the gains are keyed by (fold,
    token), the per-class constants are picked by the document's fold, and ``scores`` holds
    the classes' scores for the first weight, then for the next. ``classes`` is sorted.
    """
    spark = lines.sparkSession
    base = scratch_folder(spark, "crossval")
    (fold_documents(lines, folds)
     .select("file_path", "byte_offset", "labels", "tokens", "n_tokens", "fold")
     .write.mode("errorifexists").parquet(f"{base}/docs"))
    docs = spark.read.parquet(f"{base}/docs")
    fold_count_table(docs, classes, folds, rule).write.mode("errorifexists").parquet(f"{base}/counts")
    table = spark.read.parquet(f"{base}/counts")
    # Training counts of every fold's model, side by side: total minus the fold.
    rest = (table.select("label", "token", F.explode(F.array(*[
        F.struct(F.lit(f).cast("long").alias("fold"), (F.col("total") - F.col(f"n{f}")).alias("n"))
        for f in range(folds)])).alias("_x"))
        .select("label", "token", "_x.fold", "_x.n").filter(F.col("n") > 0))
    # Statistics of all fold models from one aggregation: folds x (K + 1) rows.
    summary = tally_summary(rest, ["fold"]).collect()
    consts = [constants_from_rows(stats_rows([r for r in summary if r.fold == f], classes))
              for f in range(folds)]

    def by_fold(values):
        """A per-fold constant, picked by the row's fold."""
        return F.element_at(F.array(*[F.lit(float(v)) for v in values]),
                            (F.col("fold") + 1).cast("int"))

    vocab = by_fold([c[0].vocab_size for c in consts])
    columns = [(m, i, c) for m in weights for i, c in enumerate(classes)]
    gains = (rest.filter(F.col("label").isNotNull() & F.col("token").isNotNull())
             .groupBy("fold", "token").agg(*[
                 F.coalesce(F.sum(F.when(F.col("label") == c, formulas.seen_gain(F.col("n"), vocab, m))),
                            F.lit(0.0)).alias(f"g{k}")
                 for k, (m, _, c) in enumerate(columns)]))
    bound = sum(c[0].vocab_size for c in consts) * (8 * len(columns) + 64)
    wide = score_with_gains(
        docs, gains, [c for _, _, c in columns],
        [by_fold([c[i].log_prior for c in consts]) for _, i, _ in columns],
        [by_fold([formulas.unseen_value(c[i].class_tokens, c[i].vocab_size, m) for c in consts]) for m, i, _ in columns],
        bound, carry=("labels", "fold"), join_on=("fold", "token"))
    return wide, consts


def cross_validate(lines: DataFrame, classes: Sequence[str], folds: int = 5,
                   rule: str = "substring") -> DataFrame:
    """One row per fold: ``(fold, train_docs, correct, total, accuracy)``."""
    spark, classes = lines.sparkSession, check_classes(classes)
    wide, consts = fold_scores(lines, classes, folds, rule)
    hits = ev.mark_hits(predictions(wide, carry=("labels", "fold")), rule)
    per_fold = {r.fold: r for r in hits.groupBy("fold").agg(
        F.count_if("hit").alias("correct"), F.count(F.lit(1)).alias("total")).collect()}
    rows = []
    for f in range(folds):
        r = per_fold.get(f)
        correct, total = (int(r.correct), int(r.total)) if r else (0, 0)
        rows.append((f, consts[f][0].total_docs, correct, total,
                     correct / total if total else None))
    return spark.createDataFrame(
        rows, "fold long, train_docs long, correct long, total long, accuracy double")


def tune_smoothing(lines: DataFrame, classes: Sequence[str], weights: Sequence[int] = (1, 10, 100, 1000, 10000),
                   folds: int = 5, rule: str = "substring") -> DataFrame:
    """Cross-validated accuracy of each smoothing weight; the best one is ``chosen``, of equal ones the smallest."""
    spark, classes = lines.sparkSession, check_classes(classes)
    wide, _ = fold_scores(lines, classes, folds, rule, [float(m) for m in weights])
    k = len(classes)
    names = F.array(*map(F.lit, classes))

    def predicted(j: int):
        own = F.slice("scores", j * k + 1, k)
        return F.get(names, F.array_position(own, F.array_max(own)).cast("int") - 1)

    each = F.explode(F.array(*[F.struct(F.lit(m).cast("long").alias("weight"), predicted(j).alias("predicted")) for j, m in enumerate(weights)]))
    counted = (ev.mark_hits(wide.select("labels", each.alias("x")).select("labels", "x.*"), rule)
               .groupBy("weight").agg(F.count_if("hit").alias("correct"), F.count("*").alias("total")).collect())
    found = {r.weight: (r.correct, r.total) for r in counted}
    found = {int(m): found.get(m, (0, 0)) for m in weights}
    best = min(found, key=lambda m: (-found[m][0], m))
    rows = [(m, c, t, c / t if t else None, m == best) for m, (c, t) in found.items()]
    return spark.createDataFrame(rows, "weight long, correct long, total long, accuracy double, chosen boolean")
