"""Training jobs: class assignment, counts, statistics and the stored model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicnb.jobs import tables
from topicnb.jobs.sql import CORPUS_CTES
from topicnb.operators import model_ops, scoring, training as tr
from topicnb.plans.train import load_model, train_model as train_and_store
from topicnb.session import scratch_folder


def assign_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of each training document, matched as substrings of its labels."""
    return tr.assign_classes(tables.train_docs(spark, data_dir), tables.classes(spark, data_dir))


ASSIGN_CLASSES_SQL = CORPUS_CTES + "SELECT file_path, byte_offset, label FROM assigned"


def assign_classes_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of each training document, matched as whole comma-separated codes."""
    return tr.assign_classes(tables.train_docs(spark, data_dir), tables.classes(spark, data_dir),
                             rule="code")


ASSIGN_CLASSES_BY_CODE_SQL = CORPUS_CTES + r"""
SELECT DISTINCT d.file_path, d.byte_offset, c.label
FROM (SELECT file_path, byte_offset,
             unnest(string_split_regex(
               regexp_replace(labels, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g'),
               '[ \t\n\r\x0B\f]*,[ \t\n\r\x0B\f]*')) AS code
      FROM train_docs) d
JOIN classes c ON d.code = c.label
"""


def class_token_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training token occurrence fanned out to each class of its document."""
    return tr.class_token_occurrences(tables.train_docs(spark, data_dir),
                                      tables.classes(spark, data_dir))


CLASS_TOKEN_OCCURRENCES_SQL = CORPUS_CTES + "SELECT label, token FROM occurrences"


def document_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """N: training documents before any class filter."""
    from topicnb.sources.corpus import documents
    return tr.document_count(documents(tables.lines(spark, data_dir, "train_lines")))


DOCUMENT_COUNT_SQL = CORPUS_CTES + "SELECT count(*)::BIGINT AS total_docs FROM train_docs"


def class_document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """N_c for every class."""
    return tr.class_document_counts(tables.train_docs(spark, data_dir),
                                    tables.classes(spark, data_dir))


CLASS_DOCUMENT_COUNTS_SQL = CORPUS_CTES + "SELECT label, class_docs FROM stats"


def class_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """W_c for every class."""
    return tr.class_token_counts(tables.train_docs(spark, data_dir),
                                 tables.classes(spark, data_dir))


CLASS_TOKEN_COUNTS_SQL = CORPUS_CTES + "SELECT label, class_tokens FROM stats"


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """n(c, w) for every class and token counted in it."""
    return tables.trained(spark, data_dir).term_counts


TERM_COUNTS_SQL = CORPUS_CTES + "SELECT label, token, n FROM term_counts"


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct training tokens."""
    return tr.vocabulary(tables.train_docs(spark, data_dir))


VOCABULARY_SQL = CORPUS_CTES + "SELECT token FROM vocab"


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """V, exact."""
    return tr.vocabulary_size(tables.train_docs(spark, data_dir))


VOCABULARY_SIZE_SQL = CORPUS_CTES + "SELECT count(*)::BIGINT AS vocab_size FROM vocab"


def class_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's statistics, stored next to its count table."""
    stored = train_and_store(spark, tables.lines(spark, data_dir, "train_lines"),
                             tables.classes(spark, data_dir), scratch_folder(spark, "class_stats"))
    return load_model(spark, stored.folder).class_stats


CLASS_STATS_SQL = CORPUS_CTES + """
SELECT label, class_docs, class_tokens, total_docs, vocab_size FROM stats
"""


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store the model; return the stored count table."""
    stored = train_and_store(spark, tables.lines(spark, data_dir, "train_lines"),
                             tables.classes(spark, data_dir), scratch_folder(spark, "train_model"))
    return load_model(spark, stored.folder).term_counts


TRAIN_MODEL_SQL = TERM_COUNTS_SQL


def write_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the count table as 'LABEL token<TAB>n' text lines; return the lines."""
    stored = train_and_store(spark, tables.lines(spark, data_dir, "train_lines"),
                             tables.classes(spark, data_dir),
                             scratch_folder(spark, "write_count_lines"))
    return spark.read.schema("value string").text(f"{stored.folder}/counts")


WRITE_COUNT_LINES_SQL = CORPUS_CTES + """
SELECT label || ' ' || token || chr(9) || CAST(n AS VARCHAR) AS value FROM term_counts
"""


def top_tokens_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent tokens of each class."""
    model = tables.trained(spark, data_dir)
    return model_ops.top_tokens(model.term_counts, model.class_stats, 20)


TOP_TOKENS_PER_CLASS_SQL = CORPUS_CTES + """
SELECT label, rank, token, n, ln((n + 1.0 / vocab_size) / (class_tokens + 1.0)) AS log_lik
FROM (SELECT t.*, s.vocab_size, s.class_tokens,
             row_number() OVER (PARTITION BY t.label ORDER BY t.n DESC, t.token ASC)::BIGINT AS rank
      FROM term_counts t JOIN stats s USING (label))
WHERE rank <= 20
"""


def model_token_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One log likelihood per counted class and token."""
    return scoring.model_token_weights(tables.trained(spark, data_dir))


MODEL_TOKEN_WEIGHTS_SQL = CORPUS_CTES + """
SELECT t.label, t.token, t.n, ln((t.n + 1.0 / s.vocab_size) / (s.class_tokens + 1.0)) AS log_lik
FROM term_counts t JOIN stats s USING (label)
"""


def class_log_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed log prior of every class."""
    return scoring.class_log_priors(tables.trained(spark, data_dir))


CLASS_LOG_PRIORS_SQL = CORPUS_CTES + """
SELECT label, ln((class_docs + 1.0 / k) / (total_docs + 1.0)) AS log_prior FROM stats
"""


def class_scoring_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log prior and unseen-token log likelihood of every class."""
    return scoring.class_scoring_constants(tables.trained(spark, data_dir))


CLASS_SCORING_CONSTANTS_SQL = CORPUS_CTES + """
SELECT label, ln((class_docs + 1.0 / k) / (total_docs + 1.0)) AS log_prior,
       -ln(vocab_size::DOUBLE * (class_tokens + 1.0)) AS unseen_log_lik
FROM stats
"""


def class_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct tokens in each class's training documents."""
    return tr.class_vocabulary_sizes(tables.trained(spark, data_dir))


CLASS_VOCABULARY_SIZES_SQL = CORPUS_CTES + """
SELECT c.label, count(DISTINCT o.token)::BIGINT AS distinct_tokens
FROM classes c LEFT JOIN occurrences o USING (label)
GROUP BY c.label
"""
