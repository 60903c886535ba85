"""The accuracy of a learning model doesn't depend on how its streams land."""

import os

from pyspark.sql import functions as F

from topicnb.jobs import tables
from topicnb.streaming import versions


def run(spark, data_dir, base, lines, feed, folder, parts):
    """Land both tables in so many parts, in the order of arrival, and run both streams after each."""
    edges = [r[0] for r in lines.select(F.unix_micros("arrived_at").alias("at")).distinct().orderBy("at").collect()]
    edges = [-(1 << 62), *edges[:: max(1, len(edges) // parts)][1:parts], 1 << 62]
    for k, (since, until) in enumerate(zip(edges, edges[1:])):
        own = lambda rows, at: rows.where((F.unix_micros(at) >= since) & (F.unix_micros(at) < until))
        own(lines, "arrived_at").write.parquet(f"{folder}/lines/{k}")
        own(feed, "received_at").write.parquet(f"{folder}/feed/{k}")
        for _ in range(2):  # the second time, nothing is new
            versions.learn(spark, f"{folder}/lines/*", tables.classes(spark, data_dir), f"{folder}/learned", f"{folder}/a", max_files_per_trigger=2)
            versions.follow(spark, f"{folder}/feed/*", base, f"{folder}/learned", f"{folder}/scored", f"{folder}/b")
    return sorted(map(tuple, versions.accuracy_by_batches(spark, f"{folder}/scored").collect()))


def test_restarts_and_repeated_deliveries_change_nothing(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    base = tables.stored(spark, data_dir)
    arrivals = spark.read.parquet(tables.path(data_dir, "train_arrivals"))
    lines = tables.lines(spark, data_dir, "train_lines").join(arrivals, ["file_path", "byte_offset"])
    feed = spark.read.parquet(tables.path(data_dir, "doc_stream"))
    whole = run(spark, data_dir, base, lines, feed, f"{scratch}/whole", 1)
    assert len(whole) > 2 and run(spark, data_dir, base, lines, feed, f"{scratch}/parts", 3) == whole
