"""Decisions on the test documents: their tags, the words behind a prediction, and which ones a person should review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicnb.jobs import tables
from topicnb.jobs.evaluation import PREDICTION_MARGINS_SQL, prediction_margins
from topicnb.jobs.sql import CROSS_VALIDATION_SQL, SCORING_CTES
from topicnb.operators import decisions
from topicnb.operators.evaluation import mark_hits
from topicnb.plans import crossval
from topicnb.session import scratch_folder
from topicnb.sources import store


def tag_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every class that applies to a test document, by a yes-or-no decision per class; the tags are stored."""
    folder = scratch_folder(spark, "tags")
    tags = decisions.tag_documents(tables.test_docs(spark, data_dir), tables.train_docs(spark, data_dir), tables.classes(spark, data_dir))
    tags = spark.read.schema(tags.schema).parquet(store.write_parquet(tags, f"{folder}/odds"))
    store.write_parquet(tags.where("assigned").select("file_path", "byte_offset", "label"), f"{folder}/assigned")
    return tags


TAG_DOCUMENTS_SQL = SCORING_CTES + """,
every AS (SELECT token, count(*) AS n FROM (SELECT unnest(tokens) AS token FROM train_tok) GROUP BY token),
whole AS (SELECT sum(len(tokens)) AS tokens FROM train_tok),
odds AS (
  SELECT l.file_path, l.byte_offset, l.label,
         any_value(ln((s.class_docs + 0.5) / (s.total_docs + 1.0)) - ln((s.total_docs - s.class_docs + 0.5) / (s.total_docs + 1.0)))
         + sum(l.tf * (l.log_lik - ln((coalesce(e.n, 0) - l.n + 1.0 / s.vocab_size) / (w.tokens - s.class_tokens + 1.0)))) AS log_odds
  FROM likelihoods l JOIN stats s USING (label) CROSS JOIN whole w LEFT JOIN every e USING (token)
  GROUP BY l.file_path, l.byte_offset, l.label)
SELECT file_path, byte_offset, label, log_odds, log_odds > 0 AS assigned FROM odds
"""


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five words of each test document that spoke most for its predicted class against the runner-up."""
    return decisions.explain_predictions(tables.test_docs(spark, data_dir), tables.trained(spark, data_dir))


_MARGINS = PREDICTION_MARGINS_SQL.removeprefix(SCORING_CTES)

EXPLAIN_PREDICTIONS_SQL = SCORING_CTES + ", margins AS (" + _MARGINS + """),
contributions AS (
  SELECT p.file_path, p.byte_offset, m.predicted, m.runner_up, p.token, round(p.tf * (p.log_lik - r.log_lik), 6) AS contribution
  FROM margins m JOIN likelihoods p ON p.file_path = m.file_path AND p.byte_offset = m.byte_offset AND p.label = m.predicted
  JOIN likelihoods r ON r.file_path = m.file_path AND r.byte_offset = m.byte_offset AND r.label = m.runner_up AND r.token = p.token)
SELECT file_path, byte_offset,
       row_number() OVER (PARTITION BY file_path, byte_offset ORDER BY contribution DESC, token) AS rank,
       predicted, runner_up, token, contribution
FROM contributions WHERE contribution > 0 QUALIFY rank <= 5
"""


def route_to_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test documents tagged automatically where the model is right 95% of the time, the others left to a person.

    The margin from which on this holds comes from cross-validation on the training
    documents. Automatic tags and documents for review are stored in tables of their own.
    """
    wide, _ = crossval.fold_scores(tables.lines(spark, data_dir, "train_lines"), tables.classes(spark, data_dir))
    best = F.sort_array("scores", asc=False)
    judged = mark_hits(wide).select(F.round(best[0] - best[1], 6).alias("margin"), "hit")
    threshold = decisions.review_threshold(judged).first()["threshold"]
    margins = prediction_margins(spark, data_dir).withColumn("margin", F.round("margin", 6))
    limit = F.lit(threshold).cast("double")
    routed = margins.select("file_path", "byte_offset", "predicted", "margin", limit.alias("threshold"),
                            F.coalesce(F.col("margin") >= limit, F.lit(False)).alias("automatic"))
    folder = scratch_folder(spark, "review")
    routed = spark.read.schema(routed.schema).parquet(store.write_parquet(routed, f"{folder}/routed"))
    store.write_parquet(routed.where("automatic").select("file_path", "byte_offset", "predicted"), f"{folder}/automatic")
    store.write_parquet(routed.where("not automatic"), f"{folder}/review")
    return routed


ROUTE_TO_REVIEW_SQL = "WITH judged AS (" + CROSS_VALIDATION_SQL.split("preds AS (")[0] + """ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_path, byte_offset ORDER BY score DESC, label) AS r FROM scores)
SELECT contains(any_value(labels), max(CASE WHEN r = 1 THEN label END)) AS hit,
       round(max(CASE WHEN r = 1 THEN score END) - max(CASE WHEN r = 2 THEN score END), 6) AS margin
FROM ranked GROUP BY file_path, byte_offset),
rates AS (SELECT margin, sum(count_if(hit)) OVER (ORDER BY margin DESC) AS hits, sum(count(*)) OVER (ORDER BY margin DESC) AS total
          FROM judged GROUP BY margin),
found AS (SELECT min(margin) AS threshold FROM rates WHERE 100 * hits >= 95 * total),
margins AS (""" + PREDICTION_MARGINS_SQL + """)
SELECT file_path, byte_offset, predicted, round(margin, 6) AS margin, threshold, coalesce(round(margin, 6) >= threshold, false) AS automatic
FROM margins CROSS JOIN found
"""
