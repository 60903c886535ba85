"""Scoring jobs: candidates, likelihoods, document scores and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicnb import schemas
from topicnb.jobs import tables
from topicnb.jobs.sql import SCORING_CTES
from topicnb.operators import scoring as sc
from topicnb.plans.train import classify_documents as classify_and_store
from topicnb.session import scratch_folder
from topicnb.sources import store

KEYS = ("file_path", "byte_offset")


def document_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each distinct token in each test document."""
    return sc.document_terms(tables.test_docs(spark, data_dir), KEYS)


DOCUMENT_TERM_FREQUENCIES_SQL = SCORING_CTES + "SELECT file_path, byte_offset, token, tf FROM test_terms"


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct test token of every document paired with every class."""
    return sc.score_candidates(tables.test_docs(spark, data_dir), tables.classes(spark, data_dir))


SCORE_CANDIDATES_SQL = SCORING_CTES + """
SELECT file_path, byte_offset, labels, label, token, tf FROM candidates
"""


def _looked_up(spark: SparkSession, data_dir: str):
    model = tables.trained(spark, data_dir)
    cands = sc.score_candidates(tables.test_docs(spark, data_dir), model.classes)
    return model, sc.count_lookup(cands, model.term_counts)


def count_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training count of each candidate's token in its class, 0 when unseen."""
    _, looked = _looked_up(spark, data_dir)
    return looked.select(*KEYS, "label", "token", "tf", "n")


COUNT_LOOKUP_SQL = SCORING_CTES + "SELECT file_path, byte_offset, label, token, tf, n FROM looked_up"


def token_log_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed log probability of each candidate's token under its class."""
    model, looked = _looked_up(spark, data_dir)
    return sc.token_log_likelihoods(looked, model).select(*KEYS, "label", "token", "tf", "log_lik")


TOKEN_LOG_LIKELIHOODS_SQL = SCORING_CTES + """
SELECT file_path, byte_offset, label, token, tf, log_lik FROM likelihoods
"""


def _wide(spark: SparkSession, data_dir: str, keep_empty: bool = False):
    model = tables.trained(spark, data_dir)
    return model, sc.score_documents(tables.test_docs(spark, data_dir), model, keep_empty=keep_empty)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every test document against every class."""
    model, wide = _wide(spark, data_dir)
    return sc.scores_long(wide, model)


DOCUMENT_SCORES_SQL = SCORING_CTES + "SELECT file_path, byte_offset, labels, label, score FROM scores"


def predict_top_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest-scoring class of every test document with tokens."""
    _, wide = _wide(spark, data_dir)
    return sc.predictions(wide)


PREDICT_TOP_CLASS_SQL = SCORING_CTES + "SELECT file_path, byte_offset, labels, predicted, score FROM preds"


def predictions_keep_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for every test document; token-free ones by the priors alone."""
    _, wide = _wide(spark, data_dir, keep_empty=True)
    return sc.predictions(wide)


PREDICTIONS_KEEP_EMPTY_SQL = SCORING_CTES + """
SELECT file_path, byte_offset, labels, predicted, score FROM preds
UNION ALL
SELECT d.file_path, d.byte_offset, d.labels,
       (SELECT arg_min(label, (-log_prior, label)) FROM priors),
       (SELECT max(log_prior) FROM priors)
FROM test_tok d WHERE len(d.tokens) = 0
"""


def document_scores_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test document's class scores side by side, with its prediction."""
    model, wide = _wide(spark, data_dir)
    return sc.scores_wide_columns(wide, model)


DOCUMENT_SCORES_WIDE_SQL = SCORING_CTES + """
SELECT p.file_path, p.byte_offset, p.labels,
       max(CASE WHEN s.label = 'CCAT' THEN s.score END) AS score_ccat,
       max(CASE WHEN s.label = 'ECAT' THEN s.score END) AS score_ecat,
       max(CASE WHEN s.label = 'GCAT' THEN s.score END) AS score_gcat,
       max(CASE WHEN s.label = 'MCAT' THEN s.score END) AS score_mcat,
       any_value(p.predicted) AS predicted
FROM preds p JOIN scores s USING (file_path, byte_offset)
GROUP BY p.file_path, p.byte_offset, p.labels
"""


def scores_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document scores written to a folder and read back with their schema."""
    folder = store.write_parquet(document_scores(spark, data_dir),
                                 scratch_folder(spark, "scores_round_trip"))
    return spark.read.schema(schemas.DOCUMENT_SCORES).parquet(folder)


SCORES_ROUND_TRIP_SQL = DOCUMENT_SCORES_SQL


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, store scores and predictions of the test lines, return the predictions."""
    return classify_and_store(spark, tables.lines(spark, data_dir, "train_lines"),
                              tables.lines(spark, data_dir, "test_lines"),
                              tables.classes(spark, data_dir),
                              scratch_folder(spark, "classify_documents"))


CLASSIFY_DOCUMENTS_SQL = PREDICT_TOP_CLASS_SQL


def score_with_exported_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document scores computed from the exported model tables alone."""
    model = tables.trained(spark, data_dir)
    wide = sc.score_with_exported_weights(tables.test_docs(spark, data_dir),
                                          sc.model_token_weights(model),
                                          sc.class_scoring_constants(model))
    return sc.scores_long_for(wide, sorted(model.classes))


SCORE_WITH_EXPORTED_WEIGHTS_SQL = DOCUMENT_SCORES_SQL
