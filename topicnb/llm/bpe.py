"""Byte-level BPE encoding and decoding with a published vocabulary.

Each task splits its texts into pieces and merges those that it has not met before in
one recursive DuckDB query: a piece is a set of (position, token) rows that join the
merge table; each round contracts the leftmost pair of lowest rank of every piece,
until no pair can merge. Decoding joins token rows with the vocabulary and strings
their bytes together in order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicnb.llm.columns import table
from topicnb.llm.words import EXACT_VALUES, ragged, row_chunks, span_hashes, text_bytes

#: Pieces whose tokens a Python worker remembers; beyond that it starts afresh.
MEMORY = 1_000_000
#: Bytes of pieces that are merged at once, and tokens that are decoded at once.
TOGETHER = 1 << 17

#: Only the last token of each place is kept. A round returns the places of pieces that still merge; the one gone has no token.
MERGE = """
WITH RECURSIVE state(piece, pos, token, next_pos, merged) USING KEY (piece, pos) AS (
    SELECT piece, pos, token, next_pos, merged
    FROM (SELECT *, lead(token) OVER w AS next_token, lead(pos) OVER w AS next_pos FROM bytes WINDOW w AS (PARTITION BY piece ORDER BY pos))
    LEFT JOIN merges ON a = token AND b = next_token
    UNION ALL
    SELECT piece, pos, token, next_pos, merged
    FROM (
        SELECT piece, pos, token, lead(token) OVER w AS next_token, lead(pos) OVER w AS next_pos
        FROM (
            SELECT s.piece, s.pos, CASE s.pos WHEN best.pos THEN best.merged WHEN best.gone THEN NULL ELSE s.token END AS token
            FROM state s JOIN (
                SELECT piece, min(merged) AS merged, arg_min(pos, merged::BIGINT << 32 | pos) AS pos, arg_min(next_pos, merged::BIGINT << 32 | pos) AS gone
                FROM state WHERE merged IS NOT NULL GROUP BY piece
            ) best ON s.piece = best.piece AND s.token IS NOT NULL
        )
        WINDOW w AS (PARTITION BY piece, token IS NULL ORDER BY pos)
    )
    LEFT JOIN merges ON a = token AND b = next_token
)
SELECT piece, token FROM state WHERE token IS NOT NULL ORDER BY piece, pos
"""

DECODE = """
SELECT text, unhex(string_agg(hex, '' ORDER BY pos)) AS bytes
FROM tokens JOIN vocabulary USING (token) GROUP BY text ORDER BY text
"""


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """For each code point: 1 letter, 2 number, 3 white space, 0 anything else."""
    kinds = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, range(0x110000)))
    for kind, pattern in ((1, r"\p{L}+"), (2, r"\p{N}+"), (3, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, every):
            kinds[found.start() : found.end()] = kind
    return kinds


def piece_starts(text: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where the pieces of some texts start, given their code points one after another and each text's begin.

    The pieces are the matches of the vocabulary's pattern: the endings 's 't 're 've
    'm 'll 'd; runs of letters, of numbers or of other characters, each with one space
    before it; and white space, whose last character stands alone before another piece.
    """
    kind = character_kinds()[text]
    first = np.zeros(len(text) + 1, bool)
    first[begins] = True
    first = first[:-1]
    run = first.copy()
    run[1:] |= kind[1:] != kind[:-1]
    starts = run.copy()
    after_space = np.flatnonzero(run & ~first & (kind != 3))
    after_space = after_space[kind[after_space - 1] == 3]
    starts[after_space - 1] = True
    joined = after_space[text[after_space - 1] == 32]
    starts[joined] = False
    quotes = np.flatnonzero(starts & run & (text == 39))
    owner = np.cumsum(first)
    ahead = np.concatenate([text, [0, 0, 0]])
    one, two = ahead[quotes + 1], ahead[quotes + 2]
    size = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, 0)
    size = np.where(np.isin(one * 256 + two, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")]), 2, size)
    ends = quotes + size
    inside = (size > 0) & (ends < len(text))
    inside[inside] = owner[ends[inside]] == owner[quotes[inside]]
    quotes, ends = quotes[inside], ends[inside]
    starts[quotes + 1] = False
    rest = ends[ends + 1 < len(text)] + 1
    starts[rest[(kind[rest] == 1) & ~first[rest]]] = True
    return np.flatnonzero(starts)


def token_ranks(lines: bytes) -> dict[bytes, int]:
    """Each token's bytes and id, from a rank file's lines."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class Vocabulary:
    """A rank file's tokens and merges in DuckDB, and the tokens of pieces met so far."""

    def __init__(self, lines: bytes) -> None:
        self.ranks = token_ranks(lines)
        merges = [(self.ranks[t[:k]], self.ranks[t[k:]], rank) for t, rank in self.ranks.items() for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks]
        a, b, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        for name, rows in (("merges", {"a": a, "b": b, "merged": merged}), ("vocabulary", {"token": pa.array(self.ranks.values(), pa.int32()), "hex": [t.hex() for t in self.ranks]})):
            self.db.register("given", pa.table(rows))
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.of_byte = np.array([self.ranks[bytes([k])] for k in range(256)], np.int32)
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.start = self.count = np.zeros(0, np.int64)
        self.tokens = np.zeros(0, np.int32)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The number of tokens of each piece, and all tokens; a bounded number of bytes is merged at once."""
        offsets = np.cumsum([0, *map(len, pieces)])
        parts = [self.merge_together(pieces[a:b]) for a, b in row_chunks(offsets, TOGETHER)]
        return np.concatenate([count for count, _ in parts]), np.concatenate([tokens for _, tokens in parts])

    def merge_together(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [self.ranks.get(p, -1) for p in pieces]
        count, whole = np.ones(len(pieces), np.int64), np.array(found, np.int32)
        open_ = np.flatnonzero(whole < 0)
        sizes = np.array([len(pieces[k]) for k in open_], np.int64)
        data = np.frombuffer(b"".join([pieces[k] for k in open_]), np.uint8)
        self.db.register("bytes", pa.table({"piece": np.repeat(open_, sizes).astype(np.int32), "pos": ragged(np.zeros(len(open_), np.int64), sizes).astype(np.int32), "token": self.of_byte[data]}))
        merged = self.db.sql(MERGE).to_arrow_table()
        piece = np.concatenate([merged["piece"].to_numpy(), np.flatnonzero(whole >= 0)])
        token = np.concatenate([merged["token"].to_numpy(), whole[whole >= 0]])
        return np.bincount(piece, minlength=len(pieces)), token[np.argsort(piece, kind="stable")]

    def encode(self, texts: pa.Array) -> pa.Array:
        """The token ids of each text; none for null."""
        data, offsets = text_bytes(texts)
        if len(self.known) > MEMORY:
            self.forget()
        keys, sizes, new = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], {}
        for first, last in row_chunks(offsets):
            part, bounds = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            text = np.frombuffer(part.tobytes().decode().encode("utf-32-le"), np.uint32)
            at = np.flatnonzero((part & 0xC0) != 0x80)
            start = at[piece_starts(text, np.searchsorted(at, bounds[:-1]))]
            end = np.append(start[1:], len(part))[: len(start)]
            keys.append(span_hashes(part, start, end, EXACT_VALUES))
            sizes.append(np.diff(np.searchsorted(start, bounds)))
            hashes, example = np.unique(keys[-1], return_index=True)
            unknown = ~self.knows(hashes)
            new.update((h, part[start[k] : end[k]].tobytes()) for h, k in zip(hashes[unknown].tolist(), example[unknown]) if h not in new)
        if new:
            self.learn(np.fromiter(new, np.uint64, len(new)), list(new.values()))
        piece = np.searchsorted(self.known, np.concatenate(keys))
        total = np.concatenate([[0], np.cumsum(self.count[piece])])
        ids = self.tokens[ragged(self.start[piece], self.count[piece])]
        return pa.ListArray.from_arrays(total[np.cumsum(np.concatenate(sizes))].astype(np.int32), ids)

    def knows(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.known, hashes)
        found = at < len(self.known)
        found[found] = self.known[at[found]] == hashes[found]
        return found

    def learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        count, tokens = self.merge(pieces)
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known)
        self.start = np.concatenate([self.start, len(self.tokens) + np.cumsum(count) - count])[order]
        self.count = np.concatenate([self.count, count])[order]
        self.known, self.tokens = known[order], np.concatenate([self.tokens, tokens])

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of each list of token ids; none for null. An id outside the vocabulary is an error."""
        count = np.array(ids.value_lengths().fill_null(0), np.int64)
        token = ids.flatten().to_numpy(zero_copy_only=False)
        if len(token) and not 0 <= token.min() <= token.max() < len(self.ranks):
            raise ValueError("token id outside the vocabulary")
        out, offsets = np.full(len(ids), b"", object), np.append(0, np.cumsum(count))
        for first, last in row_chunks(offsets, TOGETHER):
            row = np.repeat(np.arange(first, last, dtype=np.int32), count[first:last])
            self.db.register("tokens", pa.table({"text": row, "pos": np.arange(len(row)), "token": token[offsets[first] : offsets[last]]}))
            found = self.db.sql(DECODE).to_arrow_table()
            out[found["text"].to_numpy()] = found["bytes"].to_pylist()
        return pa.array(out, pa.binary())


@lru_cache(maxsize=2)
def vocabulary(lines: bytes) -> Vocabulary:
    return Vocabulary(lines)


def coder(lines: Broadcast, kind: str) -> Callable[[Column], Column]:
    """A column function that encodes texts or decodes lists of ids by a rank file's lines."""
    if kind == "encode":
        @F.arrow_udf("array<int>")
        def run(values: pa.Array) -> pa.Array:
            return vocabulary(lines.value).encode(values)
    else:
        @F.arrow_udf("binary")
        def run(values: pa.Array) -> pa.Array:
            return vocabulary(lines.value).decode(values)
    return run


def read_ranks(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The lines of a rank file for all tasks; by default the English vocabulary in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encoded(docs: DataFrame, ids: str = "ids", text: str = "text", ranks: str | None = None) -> DataFrame:
    """The documents with the token ids of their whole text in column ``ids`` (replaced if there is one)."""
    return docs.withColumn(ids, coder(read_ranks(docs.sparkSession, ranks), "encode")(F.col(text)))


def decoded(docs: DataFrame, out: str = "decoded", ids: str = "ids", ranks: str | None = None) -> DataFrame:
    """The documents with the bytes that their token ids stand for in column ``out``."""
    return docs.withColumn(out, coder(read_ranks(docs.sparkSession, ranks), "decode")(F.col(ids)))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids, and of the bytes decoded from them."""
    docs = decoded(encoded(table(spark, data_dir, "documents").select("doc_id", "text")))
    joined = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
