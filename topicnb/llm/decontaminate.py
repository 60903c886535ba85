"""Benchmark decontamination: find test passages in training texts and remove them.

Every run of ``WINDOW`` words of a benchmark item is a window; an item with fewer
words is one window. The windows go to all tasks as a hash set. Each task scans its
texts once, compares the words of every hit with the window itself, and reports the
words covered by windows, the items found and the text without those words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicnb.llm.columns import fresh_name, saved, table
from topicnb.llm.words import ALPHANUMERIC, LOWER, Words, split_words, windows

WINDOW = 10
#: Benchmark text broadcast at once; a larger benchmark is searched for in several passes.
PART_BYTES = 16 << 20
FILTER = np.uint64((1 << 20) - 1)

REPORT = "struct<n_words: bigint, hits: array<int>, items: array<string>, cleaned: string>"
REPORT_TYPE = pa.struct({"n_words": pa.int64(), "hits": pa.list_(pa.int32()), "items": pa.list_(pa.string()), "cleaned": pa.string()})


def lower_words(w: Words) -> list[bytes]:
    data = LOWER[w.data].tobytes()
    return [data[a:b] for a, b in zip(w.start, w.end)]


def window_sets(items: list[tuple[str, str]]) -> list[tuple[int, np.ndarray, np.ndarray, dict[bytes, list[str]]]]:
    """Per window length: sorted hashes, a bit per hash remainder, and the windows' words with their item ids."""
    texts: dict[int, dict[bytes, list[str]]] = defaultdict(lambda: defaultdict(list))
    hashes: dict[int, list[np.ndarray]] = defaultdict(list)
    for item, text in items:
        for w in split_words(pa.array([text], pa.string()), ALPHANUMERIC):
            words = lower_words(w)
            if n := min(WINDOW, len(words)):
                hashes[n].append(windows(w, n)[0])
                for k in range(len(words) - n + 1):
                    texts[n][b" ".join(words[k : k + n])].append(item)
    out = []
    for n, found in hashes.items():
        known, seen = np.unique(np.concatenate(found)), np.zeros(int(FILTER) + 1, bool)
        seen[known & FILTER] = True
        out.append((n, known, seen, dict(texts[n])))
    return out


def scan(texts: pa.Array, hits: pa.Array, items: pa.Array, sets: list) -> Iterator[dict]:
    """The report of each text; ``hits`` and ``items`` are those of earlier passes over the same texts."""
    for w in split_words(texts, ALPHANUMERIC):
        lower, found = None, defaultdict(set)
        covered = np.zeros(len(w.hash), bool)
        for n, known, seen, by_words in sets:
            hashes, at = windows(w, n)
            some = np.flatnonzero(seen[hashes & FILTER])
            some = some[known[np.minimum(np.searchsorted(known, hashes[some]), len(known) - 1)] == hashes[some]]
            for k in at[some]:
                lower = LOWER[w.data].tobytes() if lower is None else lower
                if ids := by_words.get(b" ".join([lower[a:b] for a, b in zip(w.start[k : k + n], w.end[k : k + n])])):
                    covered[k : k + n] = True
                    found[int(w.row[k])].update(ids)
        bounds = np.searchsorted(w.row, np.arange(w.last - w.first + 1))
        for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            before = items[w.first + row].as_py()
            if not before and row not in found:
                yield {"n_words": b - a, "hits": [], "items": [], "cleaned": None}
                continue
            covered[a + np.array(hits[w.first + row].as_py(), np.int64)] = True
            keep = np.ones(w.bounds[row + 1] - w.bounds[row], bool)
            for k in a + np.flatnonzero(covered[a:b]):
                until = w.start[k + 1] if k + 1 < b and covered[k + 1] else w.end[k]
                keep[w.start[k] - w.bounds[row] : until - w.bounds[row]] = False
            text = w.data[w.bounds[row] : w.bounds[row + 1]][keep]
            yield {"n_words": b - a, "hits": np.flatnonzero(covered[a:b]), "items": sorted(found[row].union(before)), "cleaned": text.tobytes().decode()}


def parts(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str, str]]]:
    """The items with an id and a text, in lists of at most ``PART_BYTES`` of text (or one item)."""
    part, size = [], 0
    rows = benchmark.select(F.col(item_id).cast("string"), F.col(text)).dropna()
    for item, words in rows.toLocalIterator():
        if part and size + len(words) > PART_BYTES // 4:
            yield part
            part, size = [], 0
        part.append((item, words))
        size += len(words)
    yield part


def searcher(sets: Broadcast) -> Callable[..., Column]:
    @F.arrow_udf(REPORT)
    def search(texts: pa.Array, hits: pa.Array, items: pa.Array) -> pa.Array:
        return pa.array(scan(texts, hits, items, sets.value), REPORT_TYPE)

    return search


def find_passages(docs: DataFrame, benchmark: DataFrame, report: str, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add a column ``report`` with what each document shares with the benchmark.

    ``n_words``: words of the text; ``hits``: positions of the words inside any
    window's occurrence; ``items``: ids of the items found, sorted as strings;
    ``cleaned``: the text without those words, null where nothing was found.
    A null or empty text has no words; an item without an id or a text is never
    found; an empty benchmark finds nothing. All columns of ``docs`` are kept, and
    one already called ``report`` is replaced.
    """
    sc = docs.sparkSession.sparkContext
    none = F.struct(F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))
    for k, part in enumerate(parts(benchmark, item_id, item_text)):
        before = F.col(report) if k else none
        search = searcher(sc.broadcast(window_sets(part)))
        docs = (saved(docs, "passages") if k else docs).withColumn(report, search(F.col(text), before["hits"], before["items"]))
    return docs


def remove_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents with every benchmark passage cut out of their text."""
    report = fresh_name(docs)
    found = find_passages(docs, benchmark, report, text)
    return found.withColumn(text, F.coalesce(F.col(report)["cleaned"], F.col(text))).drop(report)


def remove_documents(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage."""
    report = fresh_name(docs)
    return find_passages(docs, benchmark, report, text).where(F.size(F.col(report)["hits"]) == 0).drop(report)


def passages_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document shares with the benchmark: words, words hit and items found."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, table(spark, data_dir, "benchmark"), "found")
    n_hit = F.size("found.hits").cast("long")
    return found.select(
        "doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
