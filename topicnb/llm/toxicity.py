"""Toxicity by the nearest labelled examples, with the examples as evidence.

Texts are TF-IDF vectors over word beginnings that are more frequent in toxic examples
than in others. The labelled examples form an inverted index in blocks that keeps the
largest weight of every term in each block: a block is scored only if this bound can
still change the nearest neighbours, so the neighbours are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicnb.llm.columns import saved, table
from topicnb.llm.words import ALPHANUMERIC, ragged, span_hashes, split_words

#: A word stands for its first so many bytes (or all of it), once for each length.
LENGTHS = (4, 6)
#: Most labelled texts to learn from, drawn evenly by a hash of the id, and most terms.
MAX_LABELLED, MAX_TERMS = 30_000, 2_000
#: Terms must be this many standard deviations more frequent in toxic texts than by chance.
LEAST_DEVIATION = 5.0
#: A term must be this many times as frequent in toxic texts as in the others.
#: Without it, the more labelled texts there are, the more everyday terms would be chosen.
LEAST_LIFT = 2.0
NEIGHBOURS, BLOCK = 15, 64
#: Weight of the share of toxic texts among all in a vote.
PRIOR_WEIGHT = 0.5


def terms(texts: pa.Array, known: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For chunks of rows, first and last row and the terms: row (from 0), hash and number of occurrences.

    With ``known`` (sorted), only these terms, as indexes into it.
    """
    for w in split_words(texts, ALPHANUMERIC):
        found = np.concatenate([span_hashes(w.data, w.start, np.minimum(w.end, w.start + n)) for n in LENGTHS])
        row = np.tile(w.row, len(LENGTHS))
        if known is not None:
            at = np.minimum(np.searchsorted(known, found), len(known) - 1)
            row, found = row[known[at] == found], at[known[at] == found]
        order = np.lexsort((found, row))
        row, found = row[order], found[order]
        new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (found[1:] != found[:-1]))) if len(row) else np.zeros(0, int)
        yield w.first, w.last, row[new], found[new], np.diff(np.append(new, len(row)))


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per term, the texts that hold it and the toxic ones of them."""
    for batch in batches:
        toxic = batch["toxic"].to_numpy()
        for first, _, row, found, _ in terms(batch["text"]):
            term, number, texts = np.unique(found, return_inverse=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([term.astype(np.int64), texts, np.bincount(number, toxic[first + row], len(term)).astype(np.int64)], ["term", "texts", "toxic"])


class Examples:
    """An inverted index of labelled vectors: each term's examples in blocks, with the largest weight of every block."""

    def __init__(self, ids: np.ndarray, toxic: np.ndarray, count: np.ndarray, term: np.ndarray, weight: np.ndarray, n_terms: int) -> None:
        """From the examples' ids and labels, and the ``count`` terms and weights of each, one after another."""
        example = np.repeat(np.arange(len(ids)), count)
        heaviest = term[np.lexsort((-weight, example))[np.cumsum(count) - count]]
        order = np.lexsort((ids, heaviest))
        self.ids, self.toxic, self.blocks = ids[order], toxic[order], -(-len(ids) // BLOCK)
        example = np.argsort(order)[example]
        order = np.lexsort((example, term))
        self.example, self.weight = example[order], weight[order]
        block = term[order] * self.blocks + self.example // BLOCK
        self.start = np.searchsorted(block, np.arange(n_terms * self.blocks + 1))
        self.largest = np.zeros(n_terms * self.blocks, np.float32)
        np.maximum.at(self.largest, block, self.weight)
        self.largest = self.largest.reshape(n_terms, self.blocks)

    def cosines(self, blocks: np.ndarray, at: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples in some blocks, nearest first, and their cosines, all positive."""
        part = at[:, None] * self.blocks + blocks
        count = self.start[part + 1] - self.start[part]
        place = ragged(self.start[part].ravel(), count.ravel())
        found = np.bincount(self.example[place], self.weight[place] * np.repeat(weights, count.sum(axis=1)))
        rows = np.flatnonzero(found)
        first = rows[np.argsort(-found[rows], kind="stable")[:NEIGHBOURS]]
        return first, found[first]

    def nearest(self, at: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples to a vector given by its terms, and their cosines, all positive."""
        bounds = weights @ self.largest[at]
        order = np.argsort(-bounds, kind="stable")
        best, cosines = self.cosines(order[:4], at, weights)
        least = cosines[-1] if len(best) == NEIGHBOURS else 0
        more = self.cosines(order[4:][bounds[order[4:]] > least - 1e-6], at, weights)
        best, cosines = np.append(best, more[0]), np.append(cosines, more[1])
        first = np.argsort(-cosines, kind="stable")[:NEIGHBOURS]
        return best[first], cosines[first]


def vectors(texts: pa.Array, known: np.ndarray, idf: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row, terms and normalized weights of each text that holds any of the known terms."""
    if not len(known):
        return
    for first, _, row, found, count in terms(texts, known):
        edges = np.flatnonzero(np.diff(row, prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:]):
            weights = (1 + np.log(count[a:b])) * idf[found[a:b]]
            yield first + int(row[a]), found[a:b], (weights / np.linalg.norm(weights)).astype(np.float32)


def learned(labelled: DataFrame) -> dict:
    """The terms, their weights and the examples, from ``id``, ``text`` and ``toxic`` (0 or 1) of a bounded sample."""
    total, toxic = labelled.select(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = toxic / max(total, 1)
    counts = labelled.mapInArrow(count_terms, "term long, texts long, toxic long").groupBy("term").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    deviation = (F.col("toxic") - share * F.col("texts")) / F.sqrt(F.greatest(share * (1 - share) * F.col("texts"), F.lit(1e-9)))
    chosen = counts.withColumn("deviation", deviation).where((F.col("deviation") >= LEAST_DEVIATION) & (F.col("toxic") * (total - toxic) >= LEAST_LIFT * (F.col("texts") - F.col("toxic")) * toxic)).orderBy(F.desc("deviation"), "term").limit(MAX_TERMS).toArrow()
    known = chosen["term"].to_numpy().astype(np.uint64)
    order = np.argsort(known)
    known, idf = known[order], np.log((1 + total) / chosen["texts"].to_numpy()[order])

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"id": batch["id"][k].as_py(), "toxic": batch["toxic"][k].as_py(), "terms": at, "weights": weights} for k, at, weights in vectors(batch["text"], known, idf)]
            yield pa.RecordBatch.from_pylist(rows, pa.schema({"id": pa.int64(), "toxic": pa.int32(), "terms": pa.list_(pa.int32()), "weights": pa.list_(pa.float32())}))

    rows = labelled.mapInArrow(examples, "id long, toxic int, terms array<int>, weights array<float>").toArrow()
    count, term, weight = np.array([len(x) for x in rows["terms"]], int), rows["terms"].combine_chunks().flatten(), rows["weights"].combine_chunks().flatten()
    index = Examples(rows["id"].to_numpy(), rows["toxic"].to_numpy(), count, term.to_numpy().astype(int), weight.to_numpy(), len(known))
    without = (toxic - int(index.toxic.sum())) / max(total - len(rows), 1)
    return {"known": known, "idf": idf, "share": share, "without": without, "examples": index}


def scorer(model: Broadcast) -> Callable[[Column], Column]:
    @F.arrow_udf("struct<score: double, evidence: array<bigint>>")
    def score(texts: pa.Array) -> pa.Array:
        m = model.value
        scores, evidence = np.full(len(texts), m["without"]), [[]] * len(texts)
        for row, at, weights in vectors(texts, m["known"], m["idf"]):
            near, cosines = m["examples"].nearest(at, weights)
            scores[row] = (cosines @ m["examples"].toxic[near] + PRIOR_WEIGHT * m["share"]) / (cosines.sum() + PRIOR_WEIGHT)
            evidence[row] = m["examples"].ids[near]
        return pa.StructArray.from_arrays([pa.array(np.clip(scores, 0, 1)), pa.array(evidence, pa.list_(pa.int64()))], ["score", "evidence"])

    return score


def with_toxicity(docs: DataFrame, labels: DataFrame, out: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add column ``out`` with the ``score`` (0 to 1) of each text and its ``evidence``, the nearest examples' ids.

    ``labels`` holds the ids of ``docs`` rows to learn from and ``toxic``, 0 or 1; null
    labels are left out. At most ``MAX_LABELLED`` of them are used. A text without any
    telling term, a null or empty one included, scores the share of toxic texts among
    such examples.
    """
    drawn = labels.select(F.col(doc_id).alias("id"), F.col("toxic").cast("int").alias("toxic")).dropna().dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(MAX_LABELLED)
    labelled = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text")).join(F.broadcast(drawn), "id")
    model = docs.sparkSession.sparkContext.broadcast(learned(saved(labelled, "labelled")))
    return docs.withColumn(out, scorer(model)(F.col(text)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones; the others are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, table(spark, data_dir, "labels").where(~held_out), "found")
    return scored.select("doc_id", held_out.alias("held_out"), "found.score", (F.col("found.score") >= 0.3).cast("int").alias("predicted"), "found.evidence")
