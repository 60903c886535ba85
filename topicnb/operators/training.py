"""Training: class assignment, counting and the two-table model.

Documents carry ``labels`` (the gold label string) and ``tokens``. A document
counts in full for every class it carries; documents without a class still
count in ``N`` and in the vocabulary.

:func:`fit` computes the whole model in one scan. Token occurrences (plus a
NULL marker per document) are counted per (class set, token), the class set
being a bit mask of the document's classes, and the vocabulary-sized result
is fanned out to (its classes plus a NULL class) and summed. The tallies
``(label, token, n)`` then hold

- ``(c, w)``: ``n(c, w)``, the count table;
- ``(NULL, w)``: one row per distinct training token, so ``V`` is their number;
- ``(c, NULL)``: ``N_c``;  ``(NULL, NULL)``: ``N``.

Map-side partial aggregation folds hot tokens before the shuffle. The
tallies are written once to the shared folder and everything else is derived
from them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicnb import schemas
from topicnb.functions import formulas
from topicnb.functions.classes import matched_classes

# Upper bound on the size of a class domain: class lists are held on the
# driver and compiled into K expressions per row.
MAX_CLASSES = 4096



def _null_str():
    return F.lit(None).cast("string")


def class_frame(spark: SparkSession, classes: Sequence[str]) -> DataFrame:
    """The class list as a K-row table ``(label)``."""
    return spark.createDataFrame([(c,) for c in classes], "label string")


def check_classes(classes: Sequence[str]) -> list[str]:
    out = sorted(set(classes))
    if not out:
        raise ValueError("the class list is empty")
    if len(out) > MAX_CLASSES:
        raise ValueError(f"{len(out)} classes exceed the supported {MAX_CLASSES}")
    return out


def assign_classes(docs: DataFrame, classes: Sequence[str], rule: str = "substring",
                   keys: Sequence[str] = ("file_path", "byte_offset")) -> DataFrame:
    """One row per document and class it carries: ``(keys..., label)``."""
    return docs.select(*keys, F.explode(matched_classes("labels", classes, rule)).alias("label"))


def class_token_occurrences(docs: DataFrame, classes: Sequence[str],
                            rule: str = "substring") -> DataFrame:
    """One ``(label, token)`` row per token occurrence and class of its document."""
    from topicnb.operators.scoring import explode_tokens

    return explode_tokens(
        docs.select(F.explode(matched_classes("labels", classes, rule)).alias("label"), "tokens"),
        "label")


def term_counts(docs: DataFrame, classes: Sequence[str], rule: str = "substring") -> DataFrame:
    """``n(c, w)`` for every class and token seen in it; no zero rows."""
    return (class_token_occurrences(docs, classes, rule)
            .groupBy("label", "token").agg(F.count(F.lit(1)).alias("n")))


def vocabulary(docs: DataFrame) -> DataFrame:
    """Distinct tokens of all documents, with or without a class."""
    from topicnb.operators.scoring import explode_tokens

    return explode_tokens(docs).distinct()


def vocabulary_size(docs: DataFrame) -> DataFrame:
    """``V``, exact."""
    from topicnb.operators.scoring import explode_tokens

    return explode_tokens(docs).agg(F.count_distinct("token").cast("long").alias("vocab_size"))


def document_count(docs: DataFrame) -> DataFrame:
    """``N``: every document, with or without class or token."""
    return docs.agg(F.count(F.lit(1)).cast("long").alias("total_docs"))


def _per_class(docs: DataFrame, classes: Sequence[str], rule: str, value, name: str) -> DataFrame:
    spark = docs.sparkSession
    per = (docs.select(F.explode(matched_classes("labels", classes, rule)).alias("label"),
                       value.alias("_v"))
           .groupBy("label").agg(F.sum("_v").cast("long").alias(name)))
    return (F.broadcast(class_frame(spark, check_classes(classes)))
            .join(per, "label", "left")
            .select("label", F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)))


def class_document_counts(docs: DataFrame, classes: Sequence[str],
                          rule: str = "substring") -> DataFrame:
    """``N_c`` for every class, 0 for a class without documents."""
    return _per_class(docs, classes, rule, F.lit(1), "class_docs")


def class_token_counts(docs: DataFrame, classes: Sequence[str],
                       rule: str = "substring") -> DataFrame:
    """``W_c`` for every class, repeats counted, 0 for a class without tokens."""
    return _per_class(docs, classes, rule, F.size("tokens"), "class_tokens")


# Class sets are encoded as bit masks in a long up to this many classes.
MASK_CLASSES = 62


def class_set_mask(cls: Column, classes: Sequence[str]) -> Column:
    """Bit ``i`` set when ``classes[i]`` is in the array ``cls``."""
    bits = [F.when(F.array_contains(cls, c), F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long"))
            for i, c in enumerate(classes)]
    total = bits[0]
    for b in bits[1:]:
        total = total + b
    return total


def mask_classes(mask: Column, classes: Sequence[str]) -> Column:
    """The classes of a bit mask, followed by a NULL marker."""
    members = F.array(*[F.when((mask.bitwiseAND(F.lit(1 << i).cast("long"))) != 0, F.lit(c))
                        for i, c in enumerate(classes)])
    return F.concat(F.array_except(members, F.array(_null_str())), F.array(_null_str()))


def class_vocabulary_sizes(model: "Model") -> DataFrame:
    """Distinct tokens counted in each class's documents; 0 for a class without tokens."""
    spark = model.class_stats.sparkSession
    per = model.term_counts.groupBy("label").agg(F.count(F.lit(1)).alias("_d"))
    return (F.broadcast(class_frame(spark, model.classes)).join(per, "label", "left")
            .select("label", F.coalesce("_d", F.lit(0)).cast("long").alias("distinct_tokens")))


def tallies(docs: DataFrame, classes: Sequence[str], rule: str = "substring",
            by: Sequence[str] = ()) -> DataFrame:
    """The fused counting pass of :func:`fit`: ``(by..., label, token, n)`` with NULL markers.

    Token occurrences are first counted per class set (a bit mask of the
    document's classes; there are few distinct sets), so the big aggregation
    sees one row per token occurrence instead of one per occurrence and
    class. The vocabulary-sized result is then fanned out to the classes of
    each set and summed.
    """
    classes = check_classes(classes)
    toks = F.concat(F.col("tokens"), F.array(_null_str()))
    matched = docs.select(*by, matched_classes("labels", classes, rule).alias("_cls"), toks.alias("_t"))
    if len(classes) > MASK_CLASSES:
        cls = F.concat(F.col("_cls"), F.array(_null_str()))
        return (matched.select(*by, F.explode_outer(cls).alias("label"), "_t")
                .select(*by, "label", F.explode_outer("_t").alias("token"))
                .groupBy(*by, "label", "token").agg(F.count(F.lit(1)).alias("n")))
    # explode_outer keeps the optimizer from re-running the tokenizer in an
    # inferred filter; the arrays always end with a NULL marker.
    per_set = (matched.select(*by, class_set_mask(F.col("_cls"), classes).alias("_set"), "_t")
               .select(*by, "_set", F.explode_outer("_t").alias("token"))
               .groupBy(*by, "_set", "token").agg(F.count(F.lit(1)).alias("n")))
    return (per_set.select(*by, F.explode_outer(mask_classes(F.col("_set"), classes)).alias("label"),
                           "token", "n")
            .groupBy(*by, "label", "token").agg(F.sum("n").cast("long").alias("n")))


def tally_summary(tally: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per class (and ``by`` columns): documents, token occurrences, distinct tokens."""
    return tally.groupBy(*by, "label").agg(
        F.sum(F.when(F.col("token").isNull(), F.col("n"))).alias("docs"),
        F.sum(F.when(F.col("token").isNotNull(), F.col("n"))).alias("tokens"),
        F.count("token").alias("distinct"))


def stats_rows(summary: list, classes: Sequence[str]) -> list[tuple]:
    """Class statistics rows from collected :func:`tally_summary` rows."""
    per = {r.label: r for r in summary}
    everything = per.get(None)
    total_docs = int(everything.docs or 0) if everything else 0
    vocab = int(everything.distinct or 0) if everything else 0
    return [(c, int(per[c].docs or 0) if c in per else 0,
             int(per[c].tokens or 0) if c in per else 0, total_docs, vocab) for c in classes]


def of_classes(tally: DataFrame, classes: Sequence[str]) -> DataFrame:
    """The tallies of the listed classes and of the NULL class, which holds the totals."""
    return tally.filter(F.col("label").isNull() | F.col("label").isin(list(classes)))


def stats_from_tallies(tally: DataFrame, classes: Sequence[str]) -> DataFrame:
    """The K-row class statistics from the tallies of :func:`tallies`.

    The tallies may hold further classes; only the listed ones and the NULL
    class are read, so one aggregation yields at most K + 1 rows. They are
    collected and the statistics are returned as a small local table.
    """
    classes = check_classes(classes)
    summary = tally_summary(of_classes(tally, classes)).collect()
    return tally.sparkSession.createDataFrame(stats_rows(summary, classes), schemas.CLASS_STATS)


def model_from_tallies(tally: DataFrame, classes: Sequence[str], rule: str = "substring") -> Model:
    """A model over stored tallies, with its per-class constants already known."""
    tally = of_classes(tally, classes)
    stats = stats_from_tallies(tally, classes)
    counts = tally.filter(F.col("label").isNotNull() & F.col("token").isNotNull())
    vocab = tally.filter(F.col("label").isNull() & F.col("token").isNotNull()).select("token")
    rows = [tuple(r) for r in stats.collect()]  # a local table: no Spark job
    return Model(counts, stats, rule, vocab, constants_from_rows(rows))


@dataclass(frozen=True)
class ClassConstant:
    label: str
    class_docs: int
    class_tokens: int
    total_docs: int
    vocab_size: int
    log_prior: float
    unseen_log_lik: float


def constants_from_rows(rows: list[tuple]) -> list[ClassConstant]:
    """Scoring constants from ``(label, class_docs, class_tokens, total_docs, vocab_size)`` rows."""
    if not rows:
        raise ValueError("the class statistics are empty")
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} classes")
    totals = {(r[3], r[4]) for r in rows}
    if len(totals) != 1:
        raise ValueError("class statistics disagree on total_docs or vocab_size")
    total_docs, vocab = totals.pop()
    if not vocab or vocab <= 0:
        raise ValueError("the training vocabulary is empty; nothing to score with")
    k = len(rows)
    return [ClassConstant(label, docs, toks, total_docs, vocab,
                          formulas.log_prior_value(docs, total_docs, k),
                          formulas.unseen_value(toks, vocab))
            for label, docs, toks, _, _ in sorted(rows, key=lambda r: r[0])]


@dataclass
class Model:
    """A trained model: the count table and the class statistics.

    ``term_counts(label, token, n)`` is sparse and vocabulary-sized;
    ``class_stats(label, class_docs, class_tokens, total_docs, vocab_size)``
    has one row per class. ``rule`` is how label strings were matched to
    classes in training, and is reused to decide which predictions are hits.
    """

    term_counts: DataFrame
    class_stats: DataFrame
    rule: str = "substring"
    vocabulary: DataFrame | None = None
    _constants: list[ClassConstant] | None = field(default=None, repr=False)

    def constants(self) -> list[ClassConstant]:
        """Per-class scoring constants, collected once (one row per class)."""
        if self._constants is None:
            rows = [tuple(r) for r in self.class_stats.limit(MAX_CLASSES + 1).collect()]
            self._constants = constants_from_rows(rows)
        return self._constants

    @property
    def classes(self) -> list[str]:
        return [c.label for c in self.constants()]

    @property
    def vocab_size(self) -> int:
        return self.constants()[0].vocab_size

    def constants_frame(self) -> DataFrame:
        """The per-class constants as a K-row table."""
        spark = self.class_stats.sparkSession
        rows = [(c.label, c.class_docs, c.class_tokens, c.total_docs, c.vocab_size,
                 c.log_prior, c.unseen_log_lik) for c in self.constants()]
        return spark.createDataFrame(
            rows, "label string, class_docs long, class_tokens long, total_docs long, "
                  "vocab_size long, log_prior double, unseen_log_lik double")


def fit(docs: DataFrame, classes: Sequence[str], rule: str = "substring",
        store_in: str | None = None) -> Model:
    """Train a model from documents carrying ``labels`` and ``tokens``.

    The tallies are written as Parquet to ``store_in`` (default: a new
    folder under the session's shared folder) and read back, which cuts the
    lineage so that later jobs never rescan the corpus.
    """
    from topicnb.session import scratch_folder

    classes = check_classes(classes)
    spark = docs.sparkSession
    folder = store_in or scratch_folder(spark, "tallies")
    tallies(docs, classes, rule).write.mode("errorifexists").parquet(folder)
    stored = spark.read.schema(schemas.TERM_COUNTS).parquet(folder)
    return model_from_tallies(stored, classes, rule)


def model_from_tables(term_counts: DataFrame, class_stats: DataFrame,
                      rule: str = "substring") -> Model:
    return Model(term_counts.select("label", "token", F.col("n").cast("long")),
                 class_stats.select("label", *[F.col(c).cast("long") for c in
                                               ("class_docs", "class_tokens", "total_docs",
                                                "vocab_size")]), rule)
