"""The tiny corpus: seven training lines and five test lines.

All rows are made up for the tests. Expected values follow from exact
fractions of the smoothing formulas.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from topicnb import schemas

CLASSES = ["CCAT", "ECAT", "GCAT", "MCAT"]

TRAIN = [
    (1, "C15,CCAT", "profit rose, profit fell."),
    (2, "E12,ECAT,MCAT", "Rates rose -- U.S. bonds fell"),
    (3, "GCAT", "vote vote today"),
    (4, "M11,MCAT", "bonds\trallied"),
    (5, "X99", "café orphan_1"),
    (6, "CCAT", "!!! ..."),
    (7, "", "today"),
]

TEST = [
    (1, "CCAT", "profit profit rose"),
    (2, "ECAT,MCAT", "bonds fell"),
    (3, "GCAT", "vote MCAT"),
    (4, "ECAT", "zzz rates"),
    (5, "MCAT", "???"),
]

# Expected scores per test document, class order CCAT, ECAT, GCAT, MCAT.
SCORES = {
    1: [-4.534616, -11.940356, -13.208867, -12.215615],
    2: [-6.798271, -5.265794, -9.424677, -4.602784],
    3: [-9.283178, -10.235607, -6.289183, -10.223185],
    4: [-9.283178, -10.235607, -9.424677, -10.223185],
    5: [-1.268511, -1.856298, -1.856298, -1.268511],
}
PREDICTED = {1: "CCAT", 2: "MCAT", 3: "GCAT", 4: "CCAT", 5: "CCAT"}

STATS = {  # label: (class_docs, class_tokens)
    "CCAT": (2, 4), "ECAT": (1, 5), "GCAT": (1, 3), "MCAT": (2, 7)}
COUNTS = {
    ("CCAT", "fell"): 1, ("CCAT", "profit"): 2, ("CCAT", "rose"): 1,
    ("ECAT", "Rates"): 1, ("ECAT", "US"): 1, ("ECAT", "bonds"): 1, ("ECAT", "fell"): 1,
    ("ECAT", "rose"): 1,
    ("GCAT", "today"): 1, ("GCAT", "vote"): 2,
    ("MCAT", "Rates"): 1, ("MCAT", "US"): 1, ("MCAT", "bonds"): 2, ("MCAT", "fell"): 1,
    ("MCAT", "rallied"): 1, ("MCAT", "rose"): 1,
}
N, V = 7, 11


def lines(spark: SparkSession, rows, path: str = "/corpus/tiny.txt") -> DataFrame:
    """A line table: each row becomes 'labels<TAB>text' at offset 10 * id."""
    data = [(path, 10 * i, f"{labels}\t{text}") for i, labels, text in rows]
    return spark.createDataFrame(data, schemas.LINES)


def log_prior(label: str) -> float:
    return math.log((STATS[label][0] + 0.25) / (N + 1))
