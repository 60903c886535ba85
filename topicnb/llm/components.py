"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicnb.llm.columns import saved, stored


@stored("components")
def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches, from links ``a``, ``b`` of integer ids.

    Returns ``id`` and ``component``, one row per id that has a link and is not itself
    the smallest. Every round hangs all neighbours of an id on the smallest of them, in
    turn for larger and for smaller neighbours, until the links are stars.
    """

    def hang(links: DataFrame, larger: bool) -> DataFrame:
        both = links.select("a", "b").union(links.select("b", "a")) if larger else links.select(F.greatest("a", "b"), F.least("a", "b"))
        both = both.toDF("a", "b").distinct()
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least")) if larger else both.groupBy("a").agg(F.min("b").alias("least"))
        joined = both.join(least, "a")
        if larger:
            return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least).where("a <> b")

    links, state = saved(links.where("a <> b"), "components"), None
    while True:
        links = saved(hang(hang(links, True), False).distinct(), "components")
        now = links.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = now
