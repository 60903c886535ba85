"""Near-duplicate documents by the Jaccard similarity of their word n-grams, exactly.

1. Half of all n-grams, chosen by their hash, are counted over all documents. A document
   can only have a partner if enough of its n-grams occur elsewhere; most documents leave here.
2. The n-grams of each of the others are dealt, by their hash, to a few more parts than
   those in which two linked documents can differ. So one part at least is equal in both,
   and its hash is a key that they share. A part mostly holds several n-grams: documents
   with a few common phrases hardly ever share one. Documents connected by keys form a block.
3. In a block, the sets lie in a prefix tree, frequent n-grams first. Each document
   walks down the tree: sets with a common beginning share the overlap counted so far,
   and a subtree ends where too few n-grams remain to reach the similarity.

The result does not depend on the way of blocking.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicnb.llm.columns import fresh_name, saved, sifted, stored, table
from topicnb.llm.components import components
from topicnb.llm.words import NOT_SPACE, mix, ragged, split_words, windows

N = 5
#: Least similarity in percent.
PERCENT = 80
#: Least number of n-grams in each class of sizes: linked documents are in the same class or in neighbouring ones.
CLASSES = [1]
while CLASSES[-1] < 1 << 40:
    CLASSES.append(CLASSES[-1] * 100 // PERCENT + 1)
CLASSES = np.array(CLASSES)
#: Documents of a block that meet in one task; larger blocks are joined part by part.
PART_DOCUMENTS = 20_000


def gram_sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For consecutive rows, their index once per n-gram and the distinct n-grams' hashes, in order.

    A text of fewer than ``N`` words is one n-gram; one without words has none.
    """
    for w in split_words(texts, NOT_SPACE):
        count = np.bincount(w.row, minlength=w.last - w.first)
        found = [windows(w, N)]
        for n in range(1, N):
            hashes, at = windows(w, n)
            whole = count[w.row[at]] == n
            found.append((hashes[whole], at[whole]))
        hashes, row = np.concatenate([h for h, _ in found]), np.concatenate([w.row[at] for _, at in found])
        order = np.lexsort((hashes, row))
        hashes, row = hashes[order], row[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
        yield w.first + row[new], hashes[new]


def pack(values: np.ndarray) -> bytes:
    """Increasing integers as steps, byte by byte of each, so that they compress."""
    return np.diff(values.astype(np.uint64), prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


#: Bits of an n-gram's hash by which it is counted. Where two n-grams agree in them, a document too many may stay.
COUNTED_BITS = 40
DEALT = pa.schema({"batch": pa.string(), "bucket": pa.int32(), "grams": pa.binary(), "owner": pa.binary(), "documents": pa.binary()})
#: Of each document: the number of its n-grams, a hash of them all, and how many of the counted ones must occur elsewhere.
DOCUMENT = np.dtype([("id", np.int64), ("total", np.int64), ("x", np.int64), ("needed", np.int64)])


def dealt_grams(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each batch's documents in one row, and half of its n-grams by bucket, each with its document's place in the batch."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge = (np.arange(buckets + 1, dtype=object) * (1 << COUNTED_BITS) // buckets).astype(np.uint64)
        for batch in batches:
            documents, rows, counted = np.zeros(len(batch), DOCUMENT), [], []
            documents["id"] = batch.column(0).to_numpy(zero_copy_only=False)
            for row, grams in gram_sets(batch.column(1)):
                first = np.flatnonzero(np.diff(row, prepend=-1))
                documents["total"][row[first]] = np.diff(np.append(first, len(row)))
                if len(first):
                    documents["x"][row[first]] = np.add.reduceat(mix(grams), first).view(np.int64)
                chosen = grams & np.uint64(1) == 0
                rows.append(row[chosen].astype(place_type(len(batch))))
                counted.append(grams[chosen] >> np.uint64(64 - COUNTED_BITS))
            row, grams = np.concatenate([np.zeros(0, place_type(len(batch))), *rows]), np.concatenate([np.zeros(0, np.uint64), *counted])
            documents["needed"] = np.bincount(row, minlength=len(batch)) - (100 - PERCENT) * documents["total"] // 100
            order = np.argsort(grams)
            row, grams = row[order], grams[order]
            name, edges = uuid4().hex, np.searchsorted(grams, edge)
            rows = [{"batch": name, "documents": documents.tobytes()}]
            rows += [{"batch": name, "bucket": k, "grams": pack(grams[a:b]), "owner": row[a:b].tobytes()} for k, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
            yield pa.RecordBatch.from_pylist(rows, DEALT)

    return deal


def place_type(documents: int) -> type:
    """The type of places in a batch of so many documents."""
    return np.uint16 if documents <= 1 << 16 else np.uint32


def shared_grams(rows: pa.Table) -> pa.Table:
    """For each batch with n-grams in a bucket, the places of those that another document has, too."""
    grams = [unpack(x.as_buffer()) for x in rows["grams"]]
    _, number, count = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    shared = np.split(count[number] > 1, np.cumsum([len(x) for x in grams])[:-1])
    owner = [np.frombuffer(x.as_buffer(), np.dtype((np.void, len(x.as_buffer()) // len(own)))) for x, own in zip(rows["owner"], grams)]
    return pa.table([rows["batch"], pa.array([x[own].tobytes() for x, own in zip(owner, shared)], pa.binary())], ["batch", "owner"])


COUNTS = pa.schema({"id": pa.int64(), "total": pa.int64(), "x": pa.int64(), "open": pa.bool_()})


def open_documents(rows: pa.Table) -> pa.Table:
    """The documents of a batch, and whether enough of their n-grams occur elsewhere for a partner."""
    documents = np.frombuffer(b"".join(x for x in rows["documents"].to_pylist() if x), DOCUMENT)
    places = np.frombuffer(b"".join(x for x in rows["owner"].to_pylist() if x), place_type(len(documents)))
    enough = np.bincount(places, minlength=len(documents)) >= documents["needed"]
    return pa.table([*(np.ascontiguousarray(documents[k]) for k in ("id", "total", "x")), enough & (documents["total"] > 0)], schema=COUNTS)


def differing(sizes: np.ndarray) -> np.ndarray:
    """The most n-grams that only one of two linked documents has, by the sum of their sizes."""
    return (100 - PERCENT) * sizes // (100 + PERCENT)


def document_keys(row: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of some documents' distinct n-grams (in order, see ``gram_sets``), and each key's row; linked documents share one.

    Each document has keys for its own class of sizes with the one below, and with the one
    above. Where too many parts are empty to be sure of an equal one that is not, the first
    n-grams are keys too: of two such documents, if linked, these have one in common.
    """
    begin = np.flatnonzero(np.diff(row, prepend=-1))
    size = np.diff(np.append(begin, len(row)))
    own, place = np.repeat(np.arange(len(begin)), size), np.arange(len(row))
    rows, keys = [], []
    for above in (0, 1):
        level = np.searchsorted(CLASSES, size, "right") - 1 + above
        largest = CLASSES[level + 1] - 1
        parts = differing(2 * largest) * 106 // 100 + 1
        part = ((grams >> np.uint64(32)) * parts[own].astype(np.uint64)) >> np.uint64(32)
        new = np.append(True, (own[1:] != own[:-1]) | (part[1:] != part[:-1]))[: len(row)]
        first = np.flatnonzero(new)
        label = part[first] + (level[own[first]].astype(np.uint64) << np.uint64(40))
        rows.append(row[first])
        keys.append(mix(np.add.reduceat(mix(grams), first) + mix(label)) if len(first) else grams)
        unsure = np.bincount(own[first], minlength=len(size)) <= differing(size + np.minimum(size * 100 // PERCENT, largest))
        early = place - begin[own] <= size[own] - -(-PERCENT * size[own] // 100)
        chosen = unsure[own] & early
        rows.append(row[chosen])
        keys.append(mix(grams[chosen] + mix(level[own[chosen]].astype(np.uint64))))
    return np.concatenate(rows), np.concatenate(keys)


@F.arrow_udf(T.StructType().add("grams", T.ArrayType(T.LongType())).add("keys", T.ArrayType(T.LongType())))
def gram_lists(texts: pa.Array) -> pa.Array:
    """The distinct n-grams of each text, and its keys."""
    sets = list(gram_sets(texts))

    def lists(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
        row, values = (np.concatenate([np.zeros(0, kind), *(part[k] for part in parts)]) for k, kind in enumerate((np.int64, np.uint64)))
        ends = np.cumsum(np.bincount(row, minlength=len(texts)))
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(values[np.argsort(row, kind="stable")].view(np.int64)))

    return pa.StructArray.from_arrays([lists(sets), lists([document_keys(*s) for s in sets])], ["grams", "keys"])


class PrefixTree:
    """Sets of numbers, each ascending, as paths of a tree; common beginnings are stored once.

    Set k (in ``order``) adds a part of ``size`` numbers to the path of its ``parent``
    after ``depth`` numbers.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.order = np.array(sorted(range(len(sets)), key=lambda k: sets[k].astype(">u4").tobytes()))
        parent, depth, parts, level, path = [], [], [], [], []
        before = np.zeros(0, np.int64)
        for k, place in enumerate(self.order):
            own = sets[place]
            n = min(len(own), len(before))
            differ = np.flatnonzero(own[:n] != before[:n])
            same = int(differ[0]) if len(differ) else n
            while path and depth[path[-1]] >= same:
                path.pop()
            parent.append(path[-1] if path else -1)
            level.append(level[path[-1]] + 1 if path else 0)
            depth.append(same)
            parts.append(own[same:])
            path.append(k)
            before = own
        self.parent, self.depth = np.array(parent), np.array(depth)
        self.size = np.array([len(p) for p in parts])
        self.start = np.cumsum(self.size) - self.size
        self.numbers = np.concatenate(parts)
        self.counted = np.zeros(len(self.numbers), np.int64)
        self.levels = [np.flatnonzero(np.array(level) == k) for k in range(max(level) + 1)]

    def partners(self, query: np.ndarray, held: np.ndarray) -> np.ndarray:
        """Indexes of the sets similar to the query; ``held`` is a mask over all numbers, false before and after."""
        held[query] = True
        before, overlap = np.zeros(len(self.parent), np.int64), np.full(len(self.parent), -1)
        for nodes in self.levels:
            up = self.parent[nodes]
            nodes, up = nodes[(up < 0) | (overlap[up] >= 0)], up[(up < 0) | (overlap[up] >= 0)]
            if len(nodes) and up[0] >= 0:
                last = self.start[up] + self.depth[nodes] - self.depth[up] - 1
                before[nodes] = before[up] + self.counted[last]
                left = len(query) - np.searchsorted(query, self.numbers[last], "right")
                nodes = nodes[100 * (before[nodes] + left) >= PERCENT * len(query)]
            if not len(nodes):
                break
            size = self.size[nodes]
            at = ragged(self.start[nodes], size)
            total = np.concatenate([[0], np.cumsum(held[self.numbers[at]])])
            ends = np.cumsum(size)
            self.counted[at] = total[1:] - np.repeat(total[ends - size], size)
            overlap[nodes] = before[nodes] + total[ends] - total[ends - size]
        held[query] = False
        union = len(query) + self.depth + self.size - overlap
        return self.order[(overlap >= 0) & (100 * overlap >= PERCENT * union)]


LINKS = pa.schema({"a": pa.int64(), "b": pa.int64()})


def connected(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest index that each set reaches by shared numbers among its last ones, of which similar sets share one."""
    last = [s[-(len(s) - -(-PERCENT * len(s) // 100) + 1) :] for s in sets]
    number, owner = np.concatenate(last), np.repeat(np.arange(len(sets)), [len(x) for x in last])
    order = np.argsort(number, kind="stable")
    number, owner = number[order], owner[order]
    begin = np.flatnonzero(np.append(True, number[1:] != number[:-1]))
    size, least = np.diff(np.append(begin, len(number))), np.arange(len(sets))
    while True:
        before = least.copy()
        np.minimum.at(least, owner, np.repeat(np.minimum.reduceat(least[owner], begin), size))
        least = least[least]
        if (least == before).all():
            return least


def join_sets(ids: np.ndarray, sets: list[np.ndarray], held: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links from the first of each connected group of similar sets to the others; ``held`` as for ``partners``."""
    free, members, tree, queue = np.ones(len(ids), bool), np.arange(len(ids)), PrefixTree(sets), []
    while free.any():
        if not queue:
            first = int(np.argmax(free))
            free[first], queue = False, [first]
        if 2 * free.sum() < len(members) and free.any():
            members = np.flatnonzero(free)
            tree = PrefixTree([sets[k] for k in members])
        found = members[tree.partners(sets[queue.pop()], held)]
        found = found[free[found]]
        free[found] = False
        queue.extend(found)
        yield np.full(len(found), ids[first]), ids[found]


def join_block(rows: pa.Table) -> pa.Table:
    """Links that connect the similar documents of a block, which is first split by its rarest n-grams."""
    ids = rows["id"].to_numpy()
    sizes = np.array(rows["grams"].combine_chunks().value_lengths(), np.int64)
    _, number, count = np.unique(rows["grams"].combine_chunks().flatten().to_numpy(), return_inverse=True, return_counts=True)
    place = np.empty(len(count), np.int64)
    place[np.argsort(-count, kind="stable")] = np.arange(len(count))
    sets = [np.sort(s) for s in np.split(place[number], np.cumsum(sizes)[:-1])]
    part = connected(sets)
    order = np.argsort(part, kind="stable")
    held, links = np.zeros(len(count), bool), []
    for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
        if len(own) > 1:
            links += join_sets(ids[own], [sets[k] for k in own], held)
    return pa.table([np.concatenate([x[k] for x in links] or [np.zeros(0, np.int64)]) for k in (0, 1)], schema=LINKS)


@stored("ngrams")
def documents_with_counts(docs: DataFrame, buckets: int) -> DataFrame:
    """For each row of ``id`` and ``text`` the number of its n-grams (``total``), a hash of them (``x``) and if it may have a partner (``open``)."""
    dealt = saved(docs.mapInArrow(dealt_grams(buckets), "batch string, bucket int, grams binary, owner binary, documents binary"), "ngrams")
    shared = dealt.where("bucket is not null").groupBy("bucket").applyInArrow(shared_grams, "batch string, owner binary")
    rows = dealt.where("bucket is null").select("batch", "owner", "documents").unionByName(shared, allowMissingColumns=True)
    return rows.groupBy("batch").applyInArrow(open_documents, "id long, total long, x long, open boolean")


@stored("groups")
def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Documents link if they share ``PERCENT`` percent of their n-grams. Ids are integers.
    A document without words has no n-grams and no links, one without an id no links and
    no component. Rows with the same id count as one document. Returns one row (``doc_id`` and these two) for each row of ``docs``.
    """
    spark = docs.sparkSession
    every = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"), F.xxhash64(F.col(doc_id).cast("long")).alias("hash"))
    own = every.where("id is not null")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = documents_with_counts(own.select("id", "text"), buckets)

    open_, _ = sifted(own, counts.where("open").select(F.xxhash64("id")), "hash")
    sets = saved(open_.select("id", gram_lists("text").alias("s")).select(
        "id", F.xxhash64("s.grams").alias("x"), F.xxhash64(F.lit(1), "s.grams").alias("y"), "s.grams", "s.keys"), "ngrams")
    copies = sets.groupBy("x", "y").agg(F.min("id").alias("first_id"))
    same = sets.select("id", "x", "y").join(copies, ["x", "y"]).where("id <> first_id").select(F.col("first_id").alias("a"), F.col("id").alias("b"))

    single = sets.select("id", "x", "y", "keys").join(copies.withColumnRenamed("first_id", "id"), ["x", "y", "id"])
    held = single.select("id", F.explode("keys").alias("part"))
    meeting = held.groupBy("part").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1")
    met = components(held.join(meeting, "part").where("id <> a").select("a", F.col("id").alias("b")).distinct())
    blocks = met.union(met.select("component", "component").distinct())
    parts = blocks.join(blocks.groupBy("component").agg(F.ceil(F.count("*") / PART_DOCUMENTS).cast("int").alias("parts")), "component")
    mine = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    parts = parts.withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    parts = parts.select("id", "component", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"))
    near = sets.select("id", "grams").join(parts, "id").groupBy("component", "i", "j").applyInArrow(join_block, "a long, b long")

    linked = components(near.union(same))
    totals = counts.groupBy("id").agg(F.max("total").alias("total"), (F.min("x") < F.max("x")).alias("several"))
    mixed, _ = sifted(own, totals.where("several").select(F.xxhash64("id")), "hash")
    mixed = mixed.select("id", F.explode(gram_lists("text")["grams"]).alias("gram")).groupBy("id").agg(F.countDistinct("gram").alias("all"))
    totals = totals.join(mixed, "id", "left").select("id", F.coalesce("all", "total").alias("total"))
    out = own.select("id").join(totals, "id", "left").join(linked, "id", "left")
    out = out.select(F.col("id").alias("doc_id"), F.coalesce("total", F.lit(0)).alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
    nameless = every.where("id is null").select("id", F.size(gram_lists("text")["grams"]).cast("long"), F.lit(None).cast("long"))
    return out.union(nameless)


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that are the first, by id, of their connected group, and those without an id."""
    own = fresh_name(docs)
    others = similar_documents(docs, doc_id, text).where("doc_id <> component_id").select(F.col("doc_id").alias(own)).distinct()
    some, rest = sifted(docs.withColumn(own + "_", F.xxhash64(F.col(doc_id).cast("long"))), others.select(F.xxhash64(own)), own + "_")
    return some.join(others, F.col(doc_id) == F.col(own), "left_anti").union(rest).select(docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of n-grams and group of near duplicates of every document."""
    return similar_documents(table(spark, data_dir, "documents"))
