"""Streaming jobs over the tables of a data folder.

A table file is read as a stream through a glob that matches exactly that
file, standing for a landing folder; the file source then treats it as one
arrived file. Only the live model's tables land in several batches. Each job runs its stream until it has caught up
(``availableNow``) and returns the committed result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicnb import schemas
from topicnb.jobs import tables
from topicnb.jobs.sql import CORPUS_CTES
from topicnb.jobs.stored import STORED_SCORING_TEMPLATE
from topicnb.session import scratch_folder
from topicnb.streaming import feed as feed_jobs
from topicnb.streaming import files as file_jobs
from topicnb.streaming import training as train_jobs
from topicnb.streaming import versions


def stream_source(data_dir: str, name: str) -> str:
    """A glob matching only the table's file."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def _run_feed(spark: SparkSession, data_dir: str) -> str:
    run = scratch_folder(spark, "feed")
    feed_jobs.classify_feed(spark, stream_source(data_dir, "doc_stream"),
                            tables.stored(spark, data_dir), f"{run}/out", f"{run}/checkpoint")
    return f"{run}/out"


def classify_stream_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed articles classified once each by the stored model."""
    return feed_jobs.feed_predictions(spark, _run_feed(spark, data_dir))


FEED_DOCS_CTES = r"""
WITH feed AS (
  SELECT doc_id, any_value(published_at) AS published_at, any_value(labels) AS labels,
         any_value(text) AS text
  FROM doc_stream WHERE regexp_matches(coalesce(text, ''), '[A-Za-z0-9_]')
  GROUP BY doc_id),
test_tok AS (
  SELECT doc_id, published_at, labels, list_filter(string_split_regex(
           regexp_replace(text, '[^A-Za-z0-9_ \t\n\r\x0B\f]+', '', 'g'),
           '[ \t\n\r\x0B\f]+'), lambda x: x <> '') AS tokens
  FROM feed)
""" + STORED_SCORING_TEMPLATE.format(keys="doc_id, published_at", tkeys="t.doc_id, t.published_at")

CLASSIFY_STREAM_DOCUMENTS_SQL = FEED_DOCS_CTES + """
SELECT doc_id, published_at, labels, predicted, score FROM spreds
"""


def stream_running_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored model's accuracy over tagged feed articles, kept current."""
    return feed_jobs.running_accuracy(spark, _run_feed(spark, data_dir))


STREAM_RUNNING_ACCURACY_SQL = FEED_DOCS_CTES + """
SELECT count_if(contains(labels, predicted))::BIGINT AS correct, count(*)::BIGINT AS total,
       CASE WHEN count(*) > 0 THEN count_if(contains(labels, predicted)) / count(*) END::DOUBLE AS accuracy
FROM spreds WHERE labels IS NOT NULL
"""


def stream_hourly_class_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed articles per publication hour and predicted class."""
    return feed_jobs.hourly_volume(spark, _run_feed(spark, data_dir))


STREAM_HOURLY_CLASS_VOLUME_SQL = FEED_DOCS_CTES + """
SELECT date_trunc('hour', published_at) AS hour_start, predicted, count(*)::BIGINT AS articles
FROM spreds GROUP BY ALL
"""


def stream_classify_test_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test line files classified by the stored model as they land."""
    run = scratch_folder(spark, "landing")
    file_jobs.classify_landing_files(spark, stream_source(data_dir, "test_lines"),
                                     tables.stored(spark, data_dir), f"{run}/out",
                                     f"{run}/checkpoint")
    return file_jobs.landed_predictions(spark, f"{run}/out")


def stream_train_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count table kept current while training lines stream in."""
    run = scratch_folder(spark, "stream_train")
    classes = tables.classes(spark, data_dir)
    train_jobs.train_from_stream(spark, stream_source(data_dir, "train_lines"), classes,
                                 f"{run}/out", f"{run}/checkpoint")
    return train_jobs.current_model(spark, f"{run}/out", classes).term_counts


def stream_score_with_live_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed articles scored by a model that learns from streamed training lines.

    The stored model is the starting point; every committed batch of the
    training stream is added to it (counts and statistics as in the model
    merges). Both tables land in the order of their arrival times: articles
    received between two training batches are scored once the earlier batch is
    committed, while the later one is learned. A training line that arrives
    again counts once. The rows record how many training batches their model had.
    """
    from topicnb.streaming.live import score_with_live_model

    run = scratch_folder(spark, "live")
    place = ["file_path", "byte_offset"]
    read = lambda name: spark.read.parquet(tables.path(data_dir, name))
    first = read("train_arrivals").groupBy(place).agg(F.min(F.unix_micros("arrived_at")).alias("at"))
    read("train_lines").join(first.where("at is not null"), place).write.parquet(f"{run}/lines")
    lines = spark.read.parquet(f"{run}/lines")
    times = sorted(r["at"] for r in lines.select("at").distinct().collect())
    feed = read("doc_stream").withColumn("at", F.coalesce(F.unix_micros("received_at"), F.lit(0)))
    base, classes = tables.stored(spark, data_dir), tables.classes(spark, data_dir)
    for k, (since, until) in enumerate(zip([-1, *times], [*times, 1 << 62])):
        if until in times or not times:
            lines.where(F.col("at") == until).select(schemas.LINES.names).write.parquet(f"{run}/landed_lines/{k:06}")
        feed.where((F.col("at") >= since) & (F.col("at") < until)).drop("at").write.parquet(f"{run}/landed_feed/{k:06}")
        scored = score_with_live_model(spark, f"{run}/landed_feed/*", f"{run}/landed_lines/*", base, classes, run)
    return scored


def stream_live_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy over tagged feed articles, by the training batches that the learning model had.

    The stored model is the starting point. The training lines land as delivered, with
    their arrival times, and both tables are read as streams.
    """
    run = scratch_folder(spark, "live_accuracy")
    arrivals = spark.read.parquet(tables.path(data_dir, "train_arrivals"))
    tables.lines(spark, data_dir, "train_lines").join(arrivals, ["file_path", "byte_offset"]).write.parquet(f"{run}/lines")
    versions.learn(spark, f"{run}/lines", tables.classes(spark, data_dir), f"{run}/learned", f"{run}/lines_checkpoint")
    versions.follow(spark, stream_source(data_dir, "doc_stream"), tables.stored(spark, data_dir),
                    f"{run}/learned", f"{run}/scored", f"{run}/feed_checkpoint")
    return versions.accuracy_by_batches(spark, f"{run}/scored")


STREAM_LIVE_MODEL_ACCURACY_SQL = CORPUS_CTES + r""",
stored_counts AS (
  SELECT string_split_regex(line, '\s+')[1] AS label, string_split_regex(line, '\s+')[2] AS token,
         CAST(string_split_regex(line, '\s+')[3] AS BIGINT) AS n
  FROM model_counts),
first_arrival AS (SELECT file_path, byte_offset, min(arrived_at) AS came FROM train_arrivals GROUP BY ALL),
arrived AS (SELECT t.labels, t.tokens, f.came FROM train_tok t JOIN first_arrival f USING (file_path, byte_offset)),
versions AS (
  SELECT 0 AS b, TIMESTAMP '1900-01-01' AS came
  UNION ALL SELECT row_number() OVER (ORDER BY came), came FROM (SELECT DISTINCT arrived_at AS came FROM train_arrivals)),
changes AS (
  SELECT c.label, token, came, count(*) AS n
  FROM (SELECT labels, came, unnest(tokens) AS token FROM arrived) a JOIN classes c ON contains(a.labels, c.label) GROUP BY ALL),
fresh AS (
  SELECT token, min(came) AS came FROM (SELECT came, unnest(tokens) AS token FROM arrived)
  WHERE token NOT IN (SELECT token FROM stored_counts) GROUP BY token),
per_class AS (
  SELECT v.b, s.label, any_value(s.class_docs) + count(a.came) AS class_docs,
         any_value(s.class_tokens) + coalesce(sum(len(a.tokens)), 0) AS class_tokens
  FROM versions v CROSS JOIN model_stats s LEFT JOIN arrived a ON a.came <= v.came AND contains(a.labels, s.label) GROUP BY ALL),
whole AS (
  SELECT v.b, (SELECT any_value(total_docs) FROM model_stats) + (SELECT count(*) FROM arrived a WHERE a.came <= v.came) AS total_docs,
         (SELECT any_value(vocab_size) FROM model_stats) + (SELECT count(*) FROM fresh f WHERE f.came <= v.came) AS vocab_size
  FROM versions v),
articles AS (
  SELECT doc_id, min(received_at) AS received_at, arg_min(coalesce(labels, chr(0)), received_at) AS labels, arg_min(text, received_at) AS text
  FROM doc_stream WHERE regexp_matches(coalesce(text, ''), '[A-Za-z0-9_]') GROUP BY doc_id),
terms AS (
  SELECT doc_id, labels, token, count(*) AS tf, (SELECT max(b) FROM versions v WHERE v.came <= received_at) AS b
  FROM (SELECT doc_id, labels, received_at, unnest(list_filter(string_split_regex(
          regexp_replace(text, '[^A-Za-z0-9_ \t\n\r\x0B\f]+', '', 'g'), '[ \t\n\r\x0B\f]+'), lambda x: x <> '')) AS token
        FROM articles WHERE labels <> chr(0)) GROUP BY doc_id, labels, received_at, token),
counts AS (
  SELECT b, label, token, sum(n) AS n FROM (
    SELECT v.b, label, token, n FROM versions v CROSS JOIN stored_counts
    UNION ALL SELECT v.b, label, token, n FROM versions v JOIN changes c ON c.came <= v.came) GROUP BY ALL),
scores AS (
  SELECT t.doc_id, t.labels, t.b, p.label, any_value(ln((p.class_docs + 0.25) / (w.total_docs + 1.0)))
         + sum(t.tf * ln((coalesce(c.n, 0) + 1.0 / w.vocab_size) / (p.class_tokens + 1.0))) AS score
  FROM terms t JOIN per_class p USING (b) JOIN whole w USING (b)
  LEFT JOIN counts c ON c.b = t.b AND c.label = p.label AND c.token = t.token GROUP BY t.doc_id, t.labels, t.b, p.label),
preds AS (SELECT doc_id, labels, b, arg_min(label, (-score, label)) AS predicted FROM scores GROUP BY ALL)
SELECT b::BIGINT AS model_batches, count_if(contains(labels, predicted))::BIGINT AS correct, count(*)::BIGINT AS total,
       count_if(contains(labels, predicted)) / count(*)::DOUBLE AS accuracy
FROM preds GROUP BY b
"""
