"""Column expressions: tokenizer, line cutting, class matching and the report line."""

import pytest
from pyspark.sql import functions as F

from topicnb.functions.classes import has_class, matched_classes
from topicnb.functions.report import accuracy_report
from topicnb.functions.text import body_part, label_codes, labels_part, tokens

TOKEN_CASES = [
    ("U.S. don't e-mail 3.14", ["US", "dont", "email", "314"]),
    ("Rates rates", ["Rates", "rates"]),
    ("café über ß", ["caf", "ber"]),
    ("a_b -- c", ["a_b", "c"]),
    ("a\tb\nc\x0bd\fe\rf", ["a", "b", "c", "d", "e", "f"]),
    ("a\xa0b c", ["abc"]),
    ("!!! ...", []),
    ("", []),
    ("  lead  and trail  ", ["lead", "and", "trail"]),
    ("12,400 40% 3.75", ["12400", "40", "375"]),
]


def test_tokenizer_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in TOKEN_CASES], "t string")
    got = [r.x for r in df.select(tokens("t").alias("x")).collect()]
    assert got == [want for _, want in TOKEN_CASES]


def test_tokenizer_null_is_empty(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(tokens("t").alias("x")).first().x == []


def test_cut_at_first_tab(spark):
    df = spark.createDataFrame([("A,B\tbody\twith tab",), ("\tno labels",), ("lab\t",)], "line string")
    rows = df.select(labels_part("line").alias("l"), body_part("line").alias("b")).collect()
    assert [(r.l, r.b) for r in rows] == [("A,B", "body\twith tab"), ("", "no labels"), ("lab", "")]


@pytest.mark.parametrize("labels,substring,code", [
    ("C21,CCAT", ["CCAT"], ["CCAT"]),
    (" CCAT", ["CCAT"], ["CCAT"]),
    ("C21, CCAT", ["CCAT"], ["CCAT"]),
    ("MCAT2", ["MCAT"], []),
    ("ccat", [], []),
    ("CCAT;MCAT", ["CCAT", "MCAT"], []),
    ("XCCATX", ["CCAT"], []),
    ("CCAT,CCAT", ["CCAT"], ["CCAT"]),
    ("", [], []),
    (None, [], []),
])
def test_class_matching(spark, labels, substring, code):
    classes = ["CCAT", "ECAT", "GCAT", "MCAT"]
    df = spark.createDataFrame([(labels,)], "labels string")
    row = df.select(matched_classes("labels", classes, "substring").alias("s"),
                    matched_classes("labels", classes, "code").alias("c"),
                    has_class("labels", "CCAT").alias("h")).first()
    assert row.s == substring
    assert row.c == code
    assert row.h == ("CCAT" in substring)


def test_label_codes_trim(spark):
    df = spark.createDataFrame([(" a ,\tb,c \x0b",)], "l string")
    assert df.select(label_codes("l").alias("c")).first().c == ["a", "b", "c"]


@pytest.mark.parametrize("correct,total,want", [
    (3, 4, "Percent correct: 3/4 = 75.0%"),
    (1996, 2000, "Percent correct: 1996/2000 = 99.8%"),
    (0, 5, "Percent correct: 0/5 = 0.0%"),
    (5, 5, "Percent correct: 5/5 = 100.0%"),
    (1, 3, "Percent correct: 1/3 = 33.33333333333333%"),
    (1, 200000, "Percent correct: 1/200000 = 0.0005%"),
    (3, 2400000, "Percent correct: 3/2400000 = 0.000125%"),
    (0, 0, None),
])
def test_report(spark, correct, total, want):
    df = spark.createDataFrame([(correct, total)], "c long, t long")
    assert df.select(accuracy_report(F.col("c"), F.col("t")).alias("r")).first().r == want
    if total:
        p = correct / total * 100
        if want is not None:
            assert float(want.split(" = ")[1][:-1]) == p
