"""Scoring test documents against every class, and picking the best one.

For a document ``d`` of ``L`` tokens and a class ``c``::

    score(d, c) = log_prior(c) + sum over occurrences w of d of log_lik(c, w)
                = log_prior(c) + L * unseen(c) + sum over counted w of tf * ln(1 + n(c, w) V)

:func:`score_documents` uses the second form. The model's counts are pivoted
into one row per token with one ``ln(1 + n V)`` column per class (0 where the
class never saw the token); the document's token occurrences are joined to it
on ``token`` and summed per document in a single aggregation. Per-class
constants are literals. The result is one *wide* row per document with an
array of K scores in class order (classes sorted), from which predictions,
margins, posteriors and the long form are row-local.

The token table grows with the vocabulary, so it is broadcast only when its
size bound, ``V`` rows (the model's vocabulary size bounds the number of
counted tokens) of K doubles and a token each, stays under
``broadcast_max_bytes``. Otherwise it is split by frequency. As many of the most
frequent tokens as fit are broadcast; they make up most of any text, and each task sums
their gains per document before anything moves. Only occurrences of the others are
shuffle-joined on ``token``. Both parts meet in the one aggregation per document.

The long-form operators (:func:`score_candidates`, :func:`count_lookup`,
:func:`token_log_likelihoods`) spell out the first form for inspection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicnb.functions import formulas
from topicnb.operators.training import Model, class_frame
from topicnb.session import scratch_folder
from topicnb.sources import store

DEFAULT_KEYS = ("file_path", "byte_offset")
BROADCAST_MAX_BYTES = 256 * 1024 * 1024
# Bytes per broadcast row besides the K doubles: token text and row overhead.
_ROW_OVERHEAD_BYTES = 64


def gains_size_bound(model: Model) -> int:
    """Upper bound on the bytes of :func:`token_gains` for this model."""
    return model.vocab_size * (8 * len(model.classes) + _ROW_OVERHEAD_BYTES)


def _lit_array(values, kind: str) -> Column:
    return F.array(*[F.lit(v).cast(kind) for v in values])


def explode_tokens(docs: DataFrame, *cols, keep_empty: bool = False) -> DataFrame:
    """One row per token occurrence: ``(cols..., token)``.

    ``explode_outer`` plus a filter above it is used instead of ``explode``:
    for ``explode`` the optimizer infers a ``size(tokens) > 0`` filter and
    pushes it into the scan, which would run the tokenizer twice per row.
    With ``keep_empty`` a document without tokens keeps one row with a NULL
    token.
    """
    occ = docs.select(*cols, F.explode_outer("tokens").alias("token"))
    return occ if keep_empty else occ.filter(F.col("token").isNotNull())


def document_terms(docs: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                   carry: Sequence[str] = ()) -> DataFrame:
    """``tf``: occurrences of each distinct token in each document.

    Columns in ``carry`` depend on the document only; they are grouped on
    rather than aggregated so that the aggregation stays hash-based.
    """
    return (explode_tokens(docs, *keys, *carry)
            .groupBy(*keys, *carry, "token")
            .agg(F.count(F.lit(1)).alias("tf"))
            .select(*keys, *carry, "token", "tf"))


def score_candidates(docs: DataFrame, classes: Sequence[str],
                     keys: Sequence[str] = DEFAULT_KEYS,
                     carry: Sequence[str] = ("labels",)) -> DataFrame:
    """Every distinct token of every document paired with every class."""
    spark = docs.sparkSession
    terms = document_terms(docs, keys, carry)
    return (terms.crossJoin(F.broadcast(class_frame(spark, sorted(set(classes)))))
            .select(*keys, *carry, "label", "token", "tf"))


def count_lookup(candidates: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Attach ``n(c, w)`` to each candidate, 0 when never counted."""
    return (candidates.join(term_counts, ["label", "token"], "left")
            .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long")))


def token_log_likelihoods(looked_up: DataFrame, model: Model) -> DataFrame:
    """Add ``log_lik = ln((n + 1/V) / (W_c + 1))`` to each looked-up candidate."""
    consts = F.broadcast(model.constants_frame().select("label", "class_tokens", "vocab_size"))
    return (looked_up.join(consts, "label")
            .withColumn("log_lik", formulas.log_likelihood(
                F.col("n"), F.col("class_tokens"), F.col("vocab_size")))
            .drop("class_tokens", "vocab_size"))


def class_log_priors(model: Model) -> DataFrame:
    return model.constants_frame().select("label", "log_prior")


def class_scoring_constants(model: Model) -> DataFrame:
    return model.constants_frame().select("label", "log_prior", "unseen_log_lik")


def model_token_weights(model: Model) -> DataFrame:
    """One ``log_lik`` per counted (class, token): the model for export."""
    consts = F.broadcast(model.constants_frame().select("label", "class_tokens", "vocab_size"))
    return (model.term_counts.join(consts, "label")
            .select("label", "token", "n",
                    formulas.log_likelihood(F.col("n"), F.col("class_tokens"),
                                            F.col("vocab_size")).alias("log_lik")))


def token_gains(model: Model) -> DataFrame:
    """One row per counted token: ``g0..g{K-1}`` = ``ln(1 + n V)`` per class, and its training count ``uses``."""
    classes = model.classes
    gain = formulas.seen_gain(F.col("n"), model.vocab_size)
    return model.term_counts.groupBy("token").agg(*[
        F.coalesce(F.sum(F.when(F.col("label") == c, gain)), F.lit(0.0)).alias(f"g{i}")
        for i, c in enumerate(classes)], F.sum("n").alias("uses"))


def frequent_tokens(gains: DataFrame, most: int) -> Column:
    """Which rows of ``gains`` are the most frequent tokens, ``most`` of them or fewer.

    They are those with at least a certain power of two of ``uses``.
    """
    power = F.floor(F.log2(F.greatest(F.col("uses"), F.lit(1)))).cast("int")
    counts = dict(gains.groupBy(power.alias("power")).count().collect())
    least, total = 63, 0
    for p in sorted(counts, reverse=True):
        total += counts[p]
        if total > most:
            break
        least = p
    return power >= least


def score_documents(docs: DataFrame, model: Model, keys: Sequence[str] = DEFAULT_KEYS,
                    carry: Sequence[str] = ("labels",), keep_empty: bool = False,
                    broadcast_max_bytes: int = BROADCAST_MAX_BYTES,
                    gains: DataFrame | None = None) -> DataFrame:
    """Wide scores: ``(keys..., carry..., n_tokens, scores, predicted, score)``.

    ``scores`` holds one score per class in ``model.classes`` order;
    ``predicted`` is the class of the highest score, exact ties going to the
    alphabetically first class; ``score`` is that highest score. Documents
    without tokens are left out unless ``keep_empty``, in which case they are
    scored by the priors alone. ``gains`` may pass a stored copy of
    :func:`token_gains` for a model that scores many batches.
    """
    consts = model.constants()
    return score_with_gains(
        docs, token_gains(model) if gains is None else gains, [c.label for c in consts],
        [c.log_prior for c in consts], [c.unseen_log_lik for c in consts],
        gains_size_bound(model), keys, carry, keep_empty, broadcast_max_bytes)


def score_with_gains(docs: DataFrame, gains: DataFrame, classes: Sequence[str],
                     log_priors: Sequence[float | Column], unseen: Sequence[float | Column],
                     size_bound: int, keys: Sequence[str] = DEFAULT_KEYS,
                     carry: Sequence[str] = ("labels",), keep_empty: bool = False,
                     broadcast_max_bytes: int = BROADCAST_MAX_BYTES,
                     join_on: Sequence[str] = ("token",)) -> DataFrame:
    """The scoring core: per-token gains ``g0..g{K-1}`` plus per-class constants.

    ``classes`` must be sorted; ``size_bound`` bounds the bytes of ``gains``
    and decides between broadcasting it and a shuffle join. Constants may be
    numbers or expressions over the carried columns (several models scored in
    one pass, with ``gains`` keyed by ``join_on``).
    """
    k = len(classes)
    occ = explode_tokens(docs, *keys, *carry, F.size("tokens").cast("long").alias("n_tokens"),
                         keep_empty=keep_empty)
    on, columns = list(join_on), [f"g{i}" for i in range(k)]
    known = gains.select(*on, *columns)
    if size_bound <= broadcast_max_bytes:
        joined = occ.join(F.broadcast(known), on, "left")
    elif "uses" not in gains.columns:
        joined = occ.join(known, on, "left")
    else:
        joined = _join_by_frequency(occ, gains, columns, broadcast_max_bytes // (8 * k + _ROW_OVERHEAD_BYTES))
    per_doc = joined.groupBy(*keys, *carry, "n_tokens").agg(*[F.sum(c).alias(f"s{i}") for i, c in enumerate(columns)])
    def const(v):
        return v if isinstance(v, Column) else F.lit(float(v))

    scores = F.array(*[
        (const(log_priors[i]) + F.col("n_tokens") * const(unseen[i])
         + F.coalesce(F.col(f"s{i}"), F.lit(0.0)))
        for i in range(k)])
    best = F.array_max("scores")
    return (per_doc.select(*keys, *carry, "n_tokens", scores.alias("scores"))
            .withColumn("score", best)
            .withColumn("predicted", F.element_at(_lit_array(list(classes), "string"),
                                                  F.array_position("scores", best).cast("int"))))


def _join_by_frequency(occ: DataFrame, gains: DataFrame, columns: Sequence[str], most: int) -> DataFrame:
    """Occurrences with the gains of their tokens; ``most`` tokens at most are broadcast.

    Frequent tokens come folded to one row per document and task. The others follow from
    a second pass over the documents, which costs less than shuffling every occurrence.
    """
    spark = occ.sparkSession
    stored = spark.read.schema(gains.schema).parquet(store.write_parquet(gains, scratch_folder(spark, "gains")))
    often = frequent_tokens(stored, most)
    frequent = F.broadcast(stored.where(often).select("token", *columns))
    rest = [c for c in occ.columns if c != "token"]
    folded = occ.join(frequent, "token", "left").select(*rest, *columns)
    rare = occ.join(frequent.select("token"), "token", "left_anti").join(stored.where(~often).select("token", *columns), "token")
    return folded.unionByName(rare.select(*rest, *columns))


def score_with_exported_weights(docs: DataFrame, weights: DataFrame, constants: DataFrame,
                                keys: Sequence[str] = DEFAULT_KEYS,
                                carry: Sequence[str] = ("labels",)) -> DataFrame:
    """Score with an exported model alone: per-(class, token) ``log_lik`` rows
    (:func:`model_token_weights`) and per-class ``log_prior`` and
    ``unseen_log_lik`` (:func:`class_scoring_constants`).

    A token's gain in a class is its ``log_lik`` minus the class's unseen
    value; the class constants are collected (one row per class).
    """
    from topicnb.operators.training import MAX_CLASSES

    rows = sorted(constants.select("label", "log_prior", "unseen_log_lik")
                  .limit(MAX_CLASSES + 1).collect(), key=lambda r: r.label)
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} classes")
    classes = [r.label for r in rows]
    unseen = F.create_map(*[x for r in rows for x in (F.lit(r.label), F.lit(r.unseen_log_lik))])
    delta = F.col("log_lik") - unseen[F.col("label")]
    gains = weights.groupBy("token").agg(*[
        F.coalesce(F.sum(F.when(F.col("label") == c, delta)), F.lit(0.0)).alias(f"g{i}")
        for i, c in enumerate(classes)])
    # The exported table carries no vocabulary size; its rows bound the gains table.
    size_bound = weights.count() * (8 * len(classes) + _ROW_OVERHEAD_BYTES)
    return score_with_gains(docs, gains, classes, [r.log_prior for r in rows],
                            [r.unseen_log_lik for r in rows], size_bound, keys, carry)


def scores_long(wide: DataFrame, model: Model, keys: Sequence[str] = DEFAULT_KEYS,
                carry: Sequence[str] = ("labels",)) -> DataFrame:
    """One row per document and class: ``(keys..., carry..., label, score)``."""
    return scores_long_for(wide, model.classes, keys, carry)


def scores_long_for(wide: DataFrame, classes: Sequence[str], keys: Sequence[str] = DEFAULT_KEYS,
                    carry: Sequence[str] = ("labels",)) -> DataFrame:
    """Long form of wide scores whose array follows ``classes``."""
    pairs = F.arrays_zip(_lit_array(list(classes), "string").alias("label"),
                         F.col("scores").alias("score"))
    return wide.select(*keys, *carry, F.inline(pairs))


def predictions(wide: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                carry: Sequence[str] = ("labels",)) -> DataFrame:
    return wide.select(*keys, *carry, "predicted", "score")


def predict_from_long(scores: DataFrame, keys: Sequence[str] = DEFAULT_KEYS,
                      carry: Sequence[str] = ("labels",)) -> DataFrame:
    """Top class per document from long-form scores (for stored scores)."""
    return (scores.groupBy(*keys, *carry)
            .agg(F.min_by("label", F.struct(-F.col("score"), F.col("label"))).alias("predicted"),
                 F.max("score").alias("score"))
            .select(*keys, *carry, "predicted", "score"))


def scores_wide_columns(wide: DataFrame, model: Model, keys: Sequence[str] = DEFAULT_KEYS,
                        carry: Sequence[str] = ("labels",)) -> DataFrame:
    """One ``score_<class>`` column per class, lower-cased names."""
    cols = [F.col("scores")[i].alias(f"score_{c.lower()}") for i, c in enumerate(model.classes)]
    return wide.select(*keys, *carry, *cols, "predicted")
