"""Language identification with a string kernel.

The kernel of two texts is the number of byte n-grams (of one to ``LONGEST`` bytes) that
occur in both, over the root of the product of their own numbers. Ridge regression, one
language against the rest, is solved in the space that some landmark texts span
(Nystroem's method), so that a batch of texts is scored by two matrix products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicnb.llm.columns import table
from topicnb.llm.words import BASE, LOWER, row_chunks, text_bytes

LONGEST = 3
#: n-grams are told apart by so many bits of their hash.
BITS = 12
#: Labelled texts per language to learn from, drawn evenly by a hash of the id, and landmarks among them.
PER_LANGUAGE, LANDMARKS = 500, 64
RIDGE = 0.1
UNKNOWN = "und"


def ngrams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For chunks of rows, first and last row, which n-grams each text has (one row each) and whether it has a letter."""
    data, offsets = text_bytes(texts)
    for first, last in row_chunks(offsets):
        part, bounds = LOWER[data[offsets[first] : offsets[last]]], offsets[first : last + 1] - offsets[first]
        row = np.repeat(np.arange(last - first), np.diff(bounds))
        present = np.zeros((last - first, 1 << BITS), bool)
        code = np.zeros(len(part), np.uint64)
        for n in range(1, LONGEST + 1):
            code = code[: len(part) - n + 1] * np.uint64(256) + part[n - 1 :]
            if not len(code):
                break
            whole = row[: len(code)] == row[n - 1 :]
            at = ((code + np.uint64(n << 32)) * BASE >> np.uint64(64 - BITS)).astype(np.int64)
            present.ravel()[((row[: len(code)] << BITS) + at)[whole]] = True
        letter = np.bincount(row, (part >= 97) & (part <= 122), last - first) > 0
        for k in np.flatnonzero(~letter):
            letter[k] = any(map(str.isalpha, texts[first + k].as_py() or ""))
        yield first, last, present, letter


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a, b = a.astype(np.float32), b.astype(np.float32)
    return (a @ b.T) / np.sqrt(np.maximum(np.outer(a.sum(axis=1), b.sum(axis=1)), 1))


def learned(texts: list[str], languages: list[str]) -> dict:
    """Landmarks and weights from labelled texts."""
    names = sorted(set(languages))
    x = np.concatenate([p for _, _, p, _ in ngrams(pa.array(texts, pa.string()))] or [np.zeros((0, 1 << BITS), bool)])
    y = np.array([[float(language == name) for name in names] for language in languages]).reshape(len(x), len(names))
    per = max(1, LANDMARKS // max(len(names), 1))
    marks = x[[k for name in names for k in np.flatnonzero(y[:, names.index(name)])[:per]]]
    values, vectors = np.linalg.eigh(kernel(marks, marks).astype(float))
    root = vectors / np.sqrt(np.maximum(values, 1e-4))
    mapped = np.hstack([kernel(x, marks) @ root, np.ones((len(x), 1))])
    weights = np.linalg.solve(mapped.T @ mapped + RIDGE * np.eye(mapped.shape[1]), mapped.T @ y)
    return {"names": np.array(names), "marks": marks, "weights": (root @ weights[:-1]).astype(np.float32), "bias": weights[-1]}


def identifier(model: Broadcast) -> Callable[[Column], Column]:
    @F.arrow_udf("struct<language: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        m = model.value
        languages, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        for first, last, present, letter in ngrams(texts):
            if len(m["names"]):
                values = kernel(present, m["marks"]) @ m["weights"] + m["bias"]
                languages[first:last] = np.where(letter, m["names"][values.argmax(axis=1)], UNKNOWN)
                scores[first:last] = np.where(letter, np.clip(values.max(axis=1), 0, 1), 0)
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])

    return identify


def with_language(docs: DataFrame, labelled: DataFrame, out: str, doc_id: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """Add column ``out`` with the ``language`` of each text and a ``score`` from 0 to 1.

    Learns from ``labelled``, which has the same three columns; rows without a text or a
    language are left out, and at most ``PER_LANGUAGE`` texts of each language are used.
    The language is ``UNKNOWN`` (score 0) for a null text and for one without a letter.
    """
    known = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    order = Window.partitionBy("language").orderBy(F.xxhash64("id"), "id")
    drawn = known.select(F.col(doc_id).alias("id"), F.col(language).alias("language")).withColumn("n", F.row_number().over(order)).where(F.col("n") <= PER_LANGUAGE)
    rows = known.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(drawn.drop("n")), "id").orderBy("language", F.xxhash64("id"), "id").toArrow()
    model = docs.sparkSession.sparkContext.broadcast(learned(rows["text"].to_pylist(), rows["language"].to_pylist()))
    return docs.withColumn(out, identifier(model)(F.col(text)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the others are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = with_language(docs, docs.where(~held_out), "found")
    return found.select("doc_id", held_out.alias("held_out"), F.col("found.language").alias("lang_pred"), "found.score")
