"""Phrases whose words stand together more often than their parts do apart.

Only the longest windows are counted: every word leads one window of ``LONGEST`` words,
padded where its piece of text ends. A ROLLUP sums them into the counts of all shorter
beginnings, since a phrase occurs once for each window that it begins.

Most windows go beyond what occurs often enough for a phrase. Sieves, counted first, tell
where: runs of words share a fixed number of counters, so none is ever undercounted, and a
window is padded from the word on that makes it too rare. This changes no count that
matters and keeps what is shuffled small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicnb.llm.columns import saved, stored, table
from topicnb.llm.jaccard import pack, unpack
from topicnb.llm.words import BASE, LOWER, Words, mix, ragged, split_words

#: Words of the longest phrases.
LONGEST = 4
#: Occurrences that a phrase must have.
LEAST = 30
#: A longer phrase replaces those inside it if it has this percentage of their occurrences.
REPLACES = 80
#: Phrases of each language.
BEST = 2000
#: A sieve has a counter per 16 bytes of text or more, up to 2**30 (one bit each is broadcast), in shards summed one by one.
LEAST_BITS, MOST_BITS, SHARD_BITS = 16, 30, 6
#: Counters that a task gathers before it hands them on.
GATHERED = 1 << 22

WORDS = [f"w{k + 1}" for k in range(LONGEST)]

#: Characters that end a word, and those that end a piece of text, too.
ENDS_PIECE = np.zeros(256, bool)
ENDS_PIECE[list(b".,;:!?\n\v\f\r")] = True
IN_WORD = ~ENDS_PIECE
IN_WORD[list(b" \t")] = False


def followed(words: Words) -> np.ndarray:
    """For each word, whether the next one follows in the same piece of the same text."""
    piece = np.cumsum(ENDS_PIECE[words.data])[words.start]
    out = np.zeros(len(piece), bool)
    out[:-1] = (piece[1:] == piece[:-1]) & (words.row[1:] == words.row[:-1])
    return out


def runs(words: Words, sieves: list[np.ndarray], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1, 2, ... words from each word on, their counter and whether they may be a phrase.

    Each sieve tells this for two lengths; the two after the last sieve's are given, too.
    """
    joined, hashes, may = followed(words), words.hash, np.ones(len(words.hash), bool)
    for k in range(min(LONGEST, 2 * len(sieves) + 2)):
        if k:
            hashes, may = mix(hashes * BASE + np.roll(words.hash, -k)), may & np.roll(may, -1) & joined
        counter = (hashes >> np.uint64(64 - bits)).astype(np.int64)
        if k < 2 * len(sieves):
            may = may & (sieves[k // 2][counter >> 3] >> (7 - (counter & 7)) & 1).astype(bool)
        yield counter, may


def count_runs(sieves: Broadcast, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The counters of the runs for which there is no sieve yet, by shard."""

    def shards(found: list[np.ndarray]) -> pa.RecordBatch:
        counter, count = np.unique(np.concatenate(found), return_counts=True)
        edges = np.searchsorted(counter, np.arange((1 << SHARD_BITS) + 1) << (bits - SHARD_BITS))
        rows = [(k, pack(counter[a:b]), count[a:b].astype(np.int32).tobytes()) for k, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(list(zip(*rows)) or [[]] * 3, (pa.int32(), pa.binary(), pa.binary()))], ["shard", "counters", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            for words in split_words(batch.column(0), IN_WORD):
                found += [counter[may] for counter, may in list(runs(words, sieves.value, bits))[2 * len(sieves.value) :]]
                if sum(map(len, found)) > GATHERED:
                    yield shards(found)
                    found = []
        if found:
            yield shards(found)

    return count


def frequent_runs(bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each shard of a partition sorted by shard, a bit per counter that reaches ``LEAST`` over all its rows."""

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, total = None, None
        result = lambda: pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([np.packbits(total >= LEAST).tobytes()])], ["shard", "bits"])
        for batch in batches:
            for own, counters, counts in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                if own != shard:
                    if shard is not None:
                        yield result()
                    shard, total = own, np.zeros(1 << (bits - SHARD_BITS), np.int64)
                total[unpack(counters.as_buffer()).astype(np.int64) - (own << (bits - SHARD_BITS))] += np.frombuffer(counts.as_buffer(), np.int32)
        if shard is not None:
            yield result()

    return frequent


def strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The spans of bytes as texts in lower case."""
    offsets = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(LOWER[data[ragged(start, end - start)]])])


def windows_of(sieves: Broadcast, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The windows of each batch's texts (``lang`` and the words, padded with empty ones) and their number ``n``."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(1).dictionary_encode()
            lang = langs.indices.to_numpy()
            for words in split_words(batch.column(0), IN_WORD):
                if not len(words.hash):
                    continue
                _, first, word = np.unique(words.hash, return_index=True, return_inverse=True)
                columns = [lang[words.first + words.row]]
                columns += [np.where(may, np.roll(word, -k), len(first)) for k, (_, may) in enumerate(runs(words, sieves.value, bits))]
                order = np.lexsort(columns)
                new = np.ones(len(order), bool)
                new[1:] = np.any([c[order][1:] != c[order][:-1] for c in columns], axis=0)
                at = np.flatnonzero(new)
                texts = pa.concat_arrays([strings(words.data, words.start[first], words.end[first]), pa.array([""])])
                own = [langs.dictionary.take(pa.array(columns[0][order[at]]))] + [texts.take(pa.array(c[order[at]])) for c in columns[1:]]
                yield pa.RecordBatch.from_arrays([*own, pa.array(np.diff(np.append(at, len(order))))], ["lang", *WORDS, "n"])

    return windows


def phrase_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``f`` of the phrases of each language, as arrays of words, from ``text`` and ``lang``.

    Phrases with fewer than ``LEAST`` occurrences may be missing or have too few. A
    language's phrase without words counts all its words.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MOST_BITS, max(LEAST_BITS, (size // 16).bit_length()))
    sieves = spark.sparkContext.broadcast([])
    while 2 * len(sieves.value) < LONGEST:
        shards = docs.select("text").mapInArrow(count_runs(sieves, bits), "shard int, counters binary, counts binary")
        shards = shards.repartition("shard").sortWithinPartitions("shard").mapInArrow(frequent_runs(bits), "shard int, bits binary")
        sieve = np.zeros((1 << SHARD_BITS, 1 << (bits - SHARD_BITS - 3)), np.uint8)
        for row in saved(shards, "sieves").toLocalIterator():
            sieve[row["shard"]] = np.frombuffer(row["bits"], np.uint8)
        sieves = spark.sparkContext.broadcast([*sieves.value, sieve.ravel()])
    windows = docs.select("text", "lang").mapInArrow(windows_of(sieves, bits), ", ".join(f"{c} string" for c in ["lang", *WORDS]) + ", n long")
    counts = windows.rollup("lang", *WORDS).agg(F.sum("n").alias("f")).where("lang is not null")
    phrase = F.array_compact(F.array(*WORDS))
    return counts.select("lang", phrase.alias("phrase"), "f").where(~F.array_contains("phrase", ""))


@stored("phrases")
def phrases(docs: DataFrame, text: str = "text", lang: str = "lang", best: int = BEST) -> DataFrame:
    """The best phrases of two to ``LONGEST`` words of each language (null: ``und``).

    Words are in lower case (A-Z) and end at spaces and tabs, pieces of text at
    punctuation and line ends; phrases lie within pieces. With ``a`` occurrences of a
    phrase, ``l`` of its first words and ``r`` of the others, the score is
    2,000,000 * a / (l + r), rounded down, for the division into two with the lowest
    score, the first of equal ones. Phrases inside a longer one that is nearly as
    frequent are left out.

    Columns: ``lang``, ``rank`` (by score, then ``a``, then the phrase's bytes),
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``. Null and
    empty texts have no words; repeated rows count each time.
    """
    counts = phrase_counts(docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang")))
    counts = saved(counts.where((F.col("f") >= LEAST) | (F.size("phrase") == 0)), "phrases")
    longer = counts.where(F.size("phrase") > 1)
    exact = lambda c: F.col(c).cast("decimal(20,0)")

    cuts = longer.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.slice("phrase", 1, F.col("k")), "rest": F.slice("phrase", F.col("k") + 1, LONGEST)})
    cuts = cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"]).join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
    score = F.expr("(2000000 * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    starts = F.sequence(F.lit(1), F.size("phrase") - F.col("size") + 1)
    inner = longer.where(F.size("phrase") > 2).withColumn("size", F.explode(F.sequence(F.lit(2), F.size("phrase") - 1)))
    inner = inner.select("lang", "f", F.explode(F.transform(starts, lambda s: F.slice("phrase", s, F.col("size")))).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("f").alias("around"))
    alone = lowest.join(inner, ["lang", "phrase"], "left").where(F.col("around").isNull() | (100 * exact("around") < REPLACES * exact("a")))

    named = alone.select("lang", F.array_join("phrase", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    every = counts.where(F.size("phrase") == 0).select("lang", F.col("f").alias("n"))
    top = named.withColumn("rank", rank.cast("long")).where(F.col("rank") <= best)
    return top.join(every, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of each language of the documents."""
    return phrases(table(spark, data_dir, "documents"))
