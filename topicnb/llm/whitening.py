"""Whitening of embeddings by their strongest components.

The components come from a Golub-Kahan-Lanczos bidiagonalisation of the centred
vectors X. Every step multiplies X with a direction v and the result u with X
transposed, in one distributed pass over the rows, and makes both orthogonal to all
earlier ones. Once the wanted components are exact, it starts again from a random
direction orthogonal to all before, until nothing as strong turns up: one run finds only
one of several components with equal deviations. What reaches the driver are a few
arrays as long as a vector; a left vector u has one entry per row and is never stored: it
is X times ``w``, and only ``w`` is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicnb.llm.columns import saved, table

#: Entries are rounded down to one part in so many.
PARTS = 256
COMPONENTS = 4
#: A direction is new if it is longer than this share of the longest one.
NEW = 1e-10
#: A component is exact if a further step would change it by less than this share of the longest direction.
EXACT = 1e-14


class Fit(NamedTuple):
    """Number and sums of the distinct vectors, their components (as columns) and the variance along each, and in all."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variance: np.ndarray
    total: float


def matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of the array that ``measure`` gives for each block of vectors (as rows)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = measure(matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["place", "value"])

    parts = vectors.mapInArrow(add, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return parts.toArrow().sort_by("place")["value"].to_numpy()


def bidiagonalised(vectors: DataFrame, mean: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Directions ``v`` (as columns) and the upper bidiagonal matrix that X is between the left ones and them.

    Its largest singular values and right singular vectors are those of X, as many as ``components``.
    """
    size, random = len(mean), np.random.default_rng(0)
    v, w, back = np.zeros((size, size)), np.zeros((size, size)), np.zeros((size, size))
    diagonal = np.zeros((size, size))
    step, beta, longest = random.normal(size=size), 0.0, 0.0
    begin, known_best = 0, np.zeros(0)
    for k in range(size):
        for _ in range(2):
            step = step - v[:, :k] @ (v[:, :k].T @ step)
        v[:, k] = step / np.linalg.norm(step)
        along = v[:, k] - (beta * w[:, k - 1] if k else 0)
        known = w[:, :k]

        def products(x: np.ndarray) -> np.ndarray:
            x = x - mean
            u = x @ along
            return np.concatenate([x.T @ u, (x @ known).T @ u, [u @ u]])

        found = summed(vectors, products)
        turned, overlap, square = found[:size], found[size:-1], found[-1]
        alpha = max(0.0, square - overlap @ overlap) ** 0.5
        longest = max(longest, alpha)
        if alpha > NEW * longest:
            w[:, k] = (along - known @ overlap) / alpha
            back[:, k] = (turned - back[:, :k] @ overlap) / alpha
            diagonal[k, k] = alpha
        step = back[:, k] - diagonal[k, k] * v[:, k]
        for _ in range(2):
            step = step - v[:, : k + 1] @ (v[:, : k + 1].T @ step)
        beta = float(np.linalg.norm(step))
        left, best, _ = np.linalg.svd(diagonal[begin : k + 1, begin : k + 1])
        wanted = 1 if begin else components
        if beta <= NEW * longest or len(best) > wanted and beta * np.abs(left[-1, :wanted]).max() <= EXACT * longest:
            if len(known_best) >= components and best[0] < known_best[components - 1]:
                return v[:, : k + 1], diagonal[: k + 1, : k + 1]
            known_best = np.sort(np.concatenate([known_best, best]))[::-1]
            step, beta, begin = random.normal(size=size), 0.0, k + 1
        if k + 1 < size:
            diagonal[k, k + 1] = beta
    return v, diagonal


def fitted(vectors: DataFrame, components: int = COMPONENTS) -> Fit | None:
    """The strongest components of a column of distinct integer vectors; None without vectors."""
    sums = summed(vectors, lambda x: np.concatenate([x.sum(0), [(x * x).sum(), len(x)]]), "long")
    if not len(sums):
        return None
    n, square, sums = int(sums[-1]), int(sums[-2]), sums[:-2]
    v, diagonal = bidiagonalised(vectors, sums / n, components)
    _, deviation, turn = np.linalg.svd(diagonal)
    kept = int((deviation[:components] > 1e-8 * deviation[0]).sum())
    total = (n * square - sum(int(s) ** 2 for s in sums)) / n**2
    return Fit(n, sums, v @ turn[:kept].T, deviation[:kept] ** 2 / n, total)


def whitened(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Each vector's coordinate along each of the strongest components, scaled to variance 1.

    Vectors that are null or hold null or non-finite entries are left out; all others
    must be of one length. Entries become whole numbers x, in parts of 1/``PARTS`` and
    rounded down. Equal vectors count once in all statistics but keep their own rows, and
    so do rows with the same id or without one. Components without variance are left
    out: fewer than two different vectors give no rows.

    Columns: the id, ``component`` (from 1), ``n`` different vectors, ``deviation``
    (squared distance from the mean times n squared, exact; null beyond 64 bits),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of ``whitened`` is from the identity).
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    whole = F.transform(vector, lambda c: F.floor(PARTS * c.cast("double")))
    rows = saved(vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite).select(F.col(vec_id).alias("vec_id"), whole.alias("x")), "whitening")
    distinct = saved(rows.select("x").distinct(), "whitening")
    fit = fitted(distinct, components)
    if fit is None:
        fit = Fit(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    project = fit.components / fit.variance**0.5
    mean = fit.sums / max(fit.n, 1)
    count = len(fit.variance)

    def products(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ project
        return np.concatenate([y.sum(0), (y.T @ y).ravel()])

    error = 0.0
    if count:
        found = summed(distinct, products) / fit.n
        error = float(np.abs(found[count:].reshape(count, count) - np.outer(found[:count], found[:count]) - np.eye(count)).max())

    @F.arrow_udf("struct<square: bigint, product: bigint, along: array<double>>")
    def measured(x: pa.Array) -> pa.Array:
        x = matrix(x)
        y = (x - mean) @ project
        along = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * count, y.ravel())
        return pa.StructArray.from_arrays([pa.array((x * x).sum(1)), pa.array(x @ fit.sums), along], ["square", "product", "along"])

    def deviation(m: Column) -> Column:
        exact = lambda c: c.cast("decimal(38,0)")
        n, own = exact(F.lit(fit.n)), exact(F.lit(sum(int(s) ** 2 for s in fit.sums)))
        return exact(n * exact(n * m["square"] - 2 * m["product"]) + own)

    explained = F.array(*[F.lit(float(e / fit.total)) for e in fit.variance]).cast("array<double>")
    out = rows.select("vec_id", measured("x").alias("m")).select("vec_id", deviation(F.col("m")).try_cast("long").alias("deviation"), F.posexplode("m.along").alias("at", "whitened"))
    return out.select(
        F.col("vec_id").alias(vec_id), (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four strongest components."""
    return whitened(table(spark, data_dir, "embeddings"))
