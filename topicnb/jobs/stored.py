"""Jobs on the stored model: loading, checking, classifying, merging, comparing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicnb import schemas
from topicnb.jobs import tables
from topicnb.jobs.sql import CORPUS_CTES, SCORING_CTES
from topicnb.operators import evaluation as ev
from topicnb.operators import model_ops
from topicnb.operators import scoring as sc
from topicnb.operators.training import Model
from topicnb.plans.train import current_version, load_model, merge_into_stored, store_model
from topicnb.session import scratch_folder
from topicnb.sources import store

KEYS = ("file_path", "byte_offset")

STORED_COUNTS_CTE = r"""
WITH stored_counts AS (
  SELECT string_split_regex(line, '\s+')[1] AS label,
         string_split_regex(line, '\s+')[2] AS token,
         CAST(string_split_regex(line, '\s+')[3] AS BIGINT) AS n
  FROM model_counts)
"""


def read_stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored count table as typed rows; a malformed line fails the job."""
    return store.parse_count_lines(tables.lines(spark, data_dir, "model_counts"), "line")


READ_STORED_COUNTS_SQL = STORED_COUNTS_CTE + "SELECT label, token, n FROM stored_counts"


def validate_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: do the stored count table and statistics agree?"""
    model = tables.stored(spark, data_dir, check=False)
    return model_ops.validate(model.term_counts, model.class_stats)


VALIDATE_STORED_MODEL_SQL = STORED_COUNTS_CTE + """,
per AS (SELECT label, count(*)::BIGINT AS count_rows, sum(n)::BIGINT AS summed_count
        FROM stored_counts GROUP BY label),
d AS (SELECT count(DISTINCT token) AS distinct_tokens FROM stored_counts)
SELECT coalesce(per.label, s.label) AS label,
       coalesce(per.count_rows, 0)::BIGINT AS count_rows,
       coalesce(per.summed_count, 0)::BIGINT AS summed_count,
       s.class_tokens, s.class_docs,
       coalesce(s.label IS NOT NULL AND coalesce(per.summed_count, 0) = s.class_tokens
                AND s.class_docs <= s.total_docs AND d.distinct_tokens <= s.vocab_size, false) AS ok
FROM per FULL JOIN model_stats s ON per.label = s.label CROSS JOIN d
"""


def _stored_wide(spark: SparkSession, data_dir: str):
    model = tables.stored(spark, data_dir)
    return model, sc.score_documents(tables.test_docs(spark, data_dir), model)


def classify_with_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the test lines by the stored model, written and read back."""
    _, wide = _stored_wide(spark, data_dir)
    folder = store.write_parquet(sc.predictions(wide),
                                 scratch_folder(spark, "stored_predictions"))
    return spark.read.schema(schemas.PREDICTIONS).parquet(folder)


# Scoring with the stored model, for documents in a ``test_tok`` view with
# key columns {keys}, a ``labels`` string and a ``tokens`` list.
STORED_SCORING_TEMPLATE = r""",
stored_counts AS (
  SELECT string_split_regex(line, '\s+')[1] AS label,
         string_split_regex(line, '\s+')[2] AS token,
         CAST(string_split_regex(line, '\s+')[3] AS BIGINT) AS n
  FROM model_counts),
sstats AS (SELECT *, (SELECT count(*) FROM model_stats)::DOUBLE AS k FROM model_stats),
sterms AS (
  SELECT {keys}, labels, token, count(*)::BIGINT AS tf
  FROM (SELECT {keys}, labels, unnest(tokens) AS token FROM test_tok) GROUP BY ALL),
sscores AS (
  SELECT {tkeys}, t.labels, s.label,
         any_value(ln((s.class_docs + 1.0 / s.k) / (s.total_docs + 1.0)))
         + sum(t.tf * ln((coalesce(c.n, 0) + 1.0 / s.vocab_size) / (s.class_tokens + 1.0))) AS score
  FROM sterms t CROSS JOIN sstats s LEFT JOIN stored_counts c ON c.label = s.label AND c.token = t.token
  GROUP BY {tkeys}, t.labels, s.label),
spreds AS (
  SELECT {keys}, labels, arg_min(label, (-score, label)) AS predicted, max(score) AS score
  FROM sscores GROUP BY {keys}, labels)
"""

STORED_SCORING_PART = STORED_SCORING_TEMPLATE.format(
    keys="file_path, byte_offset", tkeys="t.file_path, t.byte_offset")

STORED_SCORING_CTES = CORPUS_CTES + STORED_SCORING_PART

CLASSIFY_WITH_STORED_MODEL_SQL = STORED_SCORING_CTES + """
SELECT file_path, byte_offset, labels, predicted, score FROM spreds
"""


def evaluate_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the stored model on the test lines."""
    _, wide = _stored_wide(spark, data_dir)
    return ev.accuracy(ev.mark_hits(sc.predictions(wide)))


EVALUATE_STORED_MODEL_SQL = STORED_SCORING_CTES + """
SELECT count_if(contains(labels, predicted))::BIGINT AS correct, count(*)::BIGINT AS total,
       CASE WHEN count(*) > 0 THEN count_if(contains(labels, predicted)) / count(*) END::DOUBLE AS accuracy
FROM spreds
"""


def _merged(spark: SparkSession, data_dir: str) -> Model:
    """The current version of a model folder after the training lines were merged into the stored model."""
    base = f"{scratch_folder(spark, 'merged_model')}/model"
    store_model(tables.stored(spark, data_dir), base, 8)
    merge_into_stored(spark, base, tables.trained(spark, data_dir))
    return load_model(spark, current_version(spark, base))


def merge_training_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the training lines' counts to the stored count table."""
    return _merged(spark, data_dir).term_counts


MERGE_TRAINING_BATCH_SQL = CORPUS_CTES + r""",
stored_counts AS (
  SELECT string_split_regex(line, '\s+')[1] AS label,
         string_split_regex(line, '\s+')[2] AS token,
         CAST(string_split_regex(line, '\s+')[3] AS BIGINT) AS n
  FROM model_counts)
SELECT label, token, sum(n)::BIGINT AS n
FROM (SELECT label, token, n FROM stored_counts UNION ALL SELECT label, token, n FROM term_counts)
GROUP BY label, token
"""


def merge_model_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the training lines' statistics to the stored statistics."""
    return _merged(spark, data_dir).class_stats


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the freshly trained and the stored model agree on test documents."""
    test = tables.test_docs(spark, data_dir)
    fresh = sc.predictions(sc.score_documents(test, tables.trained(spark, data_dir)))
    stored = sc.predictions(sc.score_documents(test, tables.stored(spark, data_dir)))
    return ev.agreement(fresh, stored)


MODEL_AGREEMENT_SQL = SCORING_CTES + STORED_SCORING_PART + """
SELECT count(*)::BIGINT AS compared,
       count_if(p.predicted = s.predicted)::BIGINT AS agree,
       CASE WHEN count(*) > 0 THEN count_if(p.predicted = s.predicted) / count(*) END::DOUBLE AS agreement,
       count_if(contains(p.labels, p.predicted))::BIGINT AS fresh_hits,
       count_if(contains(s.labels, s.predicted))::BIGINT AS stored_hits
FROM preds p JOIN spreds s USING (file_path, byte_offset)
"""
