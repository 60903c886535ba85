"""Near-duplicate embeddings, found through spherical-cap filters.

A filter is a direction on the sphere; it holds the vectors that lie close to it. The
directions are structured: one code vector from each of ``BLOCKS`` small random codes,
side by side. So the ``CODES ** BLOCKS`` directions are never listed. A vector finds its
own by decoding: it extends partial directions block by block and drops those that
cannot get near enough. Its cap reaches ``SLACK`` below its nearest direction, so no
vector is without a filter. Vectors that share a filter are compared exactly.

Pairs at a cosine of exactly 0.98 share no filter about once in 20,000 (measured on random
vectors), closer ones less often.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from topicnb.llm.columns import saved, table
from topicnb.llm.components import components
from topicnb.llm.words import ragged

COSINE = 0.98
BLOCKS = 4
CODES = 64
#: Depth of a vector's cap below its nearest direction, times the root of the dimensions.
SLACK = 0.28
#: Vectors of one filter that one task compares; the parts of larger filters meet pair by pair.
PART = 1024


@lru_cache(maxsize=4)
def directions(size: int) -> tuple[np.ndarray, np.ndarray]:
    """A random rotation of vectors of this size (padded with zeros), and the codes of each block."""
    random = np.random.default_rng(size)
    padded = BLOCKS * max(8, -(-size // BLOCKS))
    rotation = np.linalg.qr(random.normal(size=(padded, padded)))[0][:size]
    codes = random.normal(size=(BLOCKS, CODES, padded // BLOCKS))
    return rotation, codes / np.linalg.norm(codes, axis=2, keepdims=True) / BLOCKS**0.5


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def decoded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All filters of unit vectors: the index of the vector, ascending, and the number of the direction."""
    rotation, codes = directions(vectors.shape[1])
    blocks = (vectors @ rotation).reshape(len(vectors), BLOCKS, -1)
    near = np.einsum("nbk,bck->nbc", blocks, codes)
    order = np.argsort(-near, axis=2)
    near = np.take_along_axis(near, order, 2)
    most = near[:, :, 0]
    least = most.sum(1) - SLACK / codes[0, 0].size ** 0.5 / BLOCKS**0.5
    row, reached, number = np.arange(len(vectors)), np.zeros(len(vectors)), np.zeros(len(vectors), np.int64)
    for b in range(BLOCKS):
        needed = least[row] - reached - most[row, b + 1 :].sum(1)
        ascending = (4 * np.arange(len(vectors))[:, None] - near[:, b]).ravel()
        count = np.searchsorted(ascending, 4 * row - needed, "right") - CODES * row
        before, code = np.repeat(np.arange(len(row)), count), ragged(np.zeros(len(row), np.int64), count)
        row, reached, number = row[before], reached[before] + near[row[before], b, code], CODES * number[before] + order[row[before], b, code]
    return row, number


@F.arrow_udf(ArrayType(LongType()))
def filters(vectors: pa.Array) -> pa.Array:
    """The filters of each vector, ascending; vectors of different lengths share none."""
    length = np.array(vectors.value_lengths())
    entries = vectors.flatten().to_numpy(zero_copy_only=False)
    start = np.cumsum(length) - length
    rows, numbers = [], []
    for size in np.unique(length):
        same = np.flatnonzero(length == size)
        row, number = decoded(unit(entries[start[same][:, None] + np.arange(size)]))
        rows.append(same[row])
        numbers.append(number + size * CODES**BLOCKS)
    rows, numbers = np.concatenate(rows or [start]), np.concatenate(numbers or [start])
    order = np.lexsort((numbers, rows))
    offsets = np.searchsorted(rows[order], np.arange(len(vectors) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, numbers[order])


def compare(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the vectors of one filter, those with a partner: id, number of partners and the first id of the connected group.

    A pair counts in the first filter that both vectors share. Of two parts of a filter,
    only pairs between them count.
    """
    ids, part, copies = (rows[c].to_numpy() for c in ("id", "part", "copies"))
    vectors = unit(rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1))
    close = vectors @ vectors.T >= COSINE
    np.fill_diagonal(close, False)
    if rows["i"][0] != rows["j"][0]:
        close &= part[:, None] != part
    own = np.flatnonzero(close.any(1))
    if not len(own):
        return ids[:0], ids[:0], ids[:0]
    ids, copies, close = ids[own], copies[own], close[np.ix_(own, own)]
    held = rows["filters"].combine_chunks().take(pa.array(own))
    row, number = np.repeat(np.arange(len(own)), held.value_lengths()), held.flatten().to_numpy()
    row, number = row[number < rows["filter"][0].as_py()], number[number < rows["filter"][0].as_py()]
    _, column, count = np.unique(number, return_inverse=True, return_counts=True)
    place = np.cumsum(count > 1) - 1
    row, column = row[count[column] > 1], place[column[count[column] > 1]]
    new = close.copy()
    for first in range(0, int(column.max(initial=-1)) + 1, PART):
        inside = (column >= first) & (column < first + PART)
        earlier = np.zeros((len(own), PART), np.float32)
        earlier[row[inside], column[inside] - first] = 1
        new &= earlier @ earlier.T == 0
    group, before = ids, None
    while before is None or (group != before).any():
        before, group = group, np.minimum(group, np.where(close, group, group.max()).min(1))
    return ids, new @ copies, group


def partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``compare`` for each filter of a partition sorted by filter; one filter's rows are in memory at a time."""
    keys, rest = ["label", "filter", "i", "j"], None

    def results(rows: pa.Table, edges: np.ndarray) -> Iterator[pa.RecordBatch]:
        found = [compare(rows.slice(a, b - a)) for a, b in zip(edges, edges[1:]) if b - a > 1]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["id", "links", "first"])

    for batch in batches:
        rows = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        if not len(rows):
            continue
        changes = np.zeros(len(rows), bool)
        for key in keys:
            changes[1:] |= np.diff(rows[key].to_numpy()) != 0
        edges = np.flatnonzero(np.append(changes, False))
        edges = np.concatenate([[0], edges])
        yield from results(rows, edges)
        rest = rows.slice(edges[-1])
    if rest is not None:
        yield from results(rest, np.array([0, len(rest)]))


def near_duplicates(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """The near duplicates of each vector among those with the same label.

    Returns one row per row of ``vectors``: the id, ``n_links`` (other vectors with a cosine
    of at least ``COSINE``), ``component_id`` (the smallest id that links lead to) and
    ``kept`` (it is the smallest itself). Ids and labels are integers.

    A vector links with nothing if it is null, zero or empty, holds null or non-finite
    entries, or has no label or no id; its component is then its own id, null without
    one, and it is kept. Rows with the same id share their component.
    """
    number = F.transform(vector, lambda c: c.cast("double"))
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), number.alias("vector"))
    usable = F.forall("vector", lambda c: c.isNotNull() & (F.abs(c) < float("inf"))) & F.exists("vector", lambda c: c != 0)
    able = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable)
    able = able.withColumn("key", F.struct(F.xxhash64("label", "vector").alias("x"), F.xxhash64(F.lit(1), "label", "vector").alias("y")))
    one = able.groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
    one = saved(one.withColumn("filters", filters("vector")), "vectors")

    held = one.select("key", "label", F.explode("filters").alias("filter"))
    full = held.groupBy("label", "filter").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"), F.count("*").alias("n")).where("n > 1").drop("n")
    meet = held.join(full, ["label", "filter"]).withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
    meet = meet.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    meet = meet.select("key", "filter", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    keys = ["label", "filter", "i", "j"]
    found = meet.join(one, "key").drop("key").repartition(*keys).sortWithinPartitions(*keys)
    found = saved(found.mapInArrow(partners, "id long, links long, first long"), "vectors")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    copies = able.select("key", "id").join(one.select("key", F.col("id").alias("first"), "copies"), "key")
    group = components(found.select(F.col("id").alias("a"), F.col("first").alias("b")).union(copies.select("id", "first")).where("a <> b").distinct())
    counted = copies.join(links.withColumnRenamed("id", "first"), "first", "left").select("id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n"))
    counted = counted.groupBy("id").agg(F.max("n").alias("n"))
    out = rows.select("id").join(counted, "id", "left").join(group, "id", "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(vec_id), F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return near_duplicates(table(spark, data_dir, "embeddings"))
