"""Training with untagged articles by expectation-maximisation.

A first model is trained on the labelled documents alone. It guesses the classes of the
untagged articles, as probabilities, and the next model counts these articles as fractions
of documents beside the labelled ones; and so on. The labelled documents are counted once,
the articles are tokenized once, and each model is one table of counts as long as the
vocabulary, stored before the next one is trained.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicnb import schemas
from topicnb.functions import formulas
from topicnb.operators.scoring import explode_tokens, score_with_gains
from topicnb.operators.training import check_classes, tallies, tally_summary
from topicnb.session import scratch_folder
from topicnb.sources import store


class FractionalModel(NamedTuple):
    """Counts ``n0``, ``n1``, ... per ``token`` in the order of ``classes``, and what they add up to."""

    classes: list[str]
    counts: DataFrame
    class_docs: list[float]
    class_tokens: list[float]
    total_docs: int
    vocab_size: int

    def score(self, docs: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
        """Wide scores, as those of :func:`topicnb.operators.scoring.score_documents`."""
        k, v = len(self.classes), self.vocab_size
        gains = self.counts.select("token", *[formulas.seen_gain(F.col(f"n{i}"), v).alias(f"g{i}") for i in range(k)],
                                   sum(F.col(f"n{i}") for i in range(k)).alias("uses"))
        return score_with_gains(docs, gains, self.classes, [formulas.log_prior_value(n, self.total_docs, k) for n in self.class_docs],
                                [formulas.unseen_value(w, v) for w in self.class_tokens], v * (8 * k + 64), keys, carry)


def train_with_untagged(labelled: DataFrame, articles: DataFrame, classes: Sequence[str], rounds: int = 5,
                        rule: str = "substring") -> Iterator[FractionalModel]:
    """The model of the labelled documents, then one for each round with the articles.

    Both tables have ``tokens``; ``labelled`` also has ``labels``, and ``articles`` a ``doc_id``
    that never repeats. The vocabulary is that of both together, in every model.
    """
    spark, classes = labelled.sparkSession, check_classes(classes)
    k, folder = len(classes), scratch_folder(labelled.sparkSession, "untagged")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(rows.schema).parquet(store.write_parquet(rows, f"{folder}/{name}"))

    articles = stored(articles.select("doc_id", "tokens"), "articles")
    tally = spark.read.schema(schemas.TERM_COUNTS).parquet(store.write_parquet(tallies(labelled, classes, rule), f"{folder}/tallies"))
    summary = {r.label: r for r in tally_summary(tally).collect()}
    docs = [float(summary[c].docs or 0) if c in summary else 0.0 for c in classes]
    total = int(summary[None].docs or 0) if None in summary else 0
    words = tally.where("label is null and token is not null").select("token")
    vocabulary = words.union(explode_tokens(articles)).distinct().count()
    if not vocabulary:
        raise ValueError("the training vocabulary is empty; nothing to score with")
    known = stored(tally.where("label is not null and token is not null").groupBy("token").agg(*[
        F.coalesce(F.sum(F.when(F.col("label") == c, F.col("n"))), F.lit(0)).cast("double").alias(f"n{i}") for i, c in enumerate(classes)]), "labelled")

    def model(counts: DataFrame, docs: list[float], total: int) -> FractionalModel:
        tokens = counts.agg(*[F.coalesce(F.sum(f"n{i}"), F.lit(0.0)) for i in range(k)]).first()
        return FractionalModel(classes, counts, docs, list(tokens), total, vocabulary)

    current = model(known, docs, total)
    yield current
    for number in range(1, rounds + 1):
        wide = current.score(articles, ["doc_id"])
        odds = F.transform("scores", lambda s: F.exp(s - F.col("score")))
        whole = F.aggregate("odds", F.lit(0.0), lambda a, b: a + b)
        guesses = stored(wide.select("doc_id", odds.alias("odds")).select("doc_id", F.transform("odds", lambda x: x / whole).alias("share")), f"guesses-{number}")
        shares = [F.col("share")[i] for i in range(k)]
        guessed = explode_tokens(articles.join(guesses, "doc_id"), *[s.alias(f"n{i}") for i, s in enumerate(shares)]).select("token", *[f"n{i}" for i in range(k)])
        counts = known.union(guessed).groupBy("token").agg(*[F.sum(f"n{i}").alias(f"n{i}") for i in range(k)])
        added = guesses.agg(F.count("*"), *[F.coalesce(F.sum(s), F.lit(0.0)) for s in shares]).first()
        current = model(stored(counts, f"counts-{number}"), [a + b for a, b in zip(docs, added[1:])], total + added[0])
        yield current
