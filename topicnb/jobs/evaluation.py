"""Evaluation jobs: hits, accuracy, confusion, margins and the entry point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicnb import schemas
from topicnb.jobs import tables
from topicnb.jobs.sql import (ACCURACY_SELECT, BY_CODE_SCORING_CTES, CROSS_VALIDATION_SQL,
                              REPORT_SELECT, SCORING_CTES, SUBTOPIC_SCORING_CTES)
from topicnb.operators import evaluation as ev
from topicnb.operators import scoring as sc
from topicnb.plans import crossval
from topicnb.plans.crossval import cross_validate
from topicnb.plans.train import train_and_evaluate as run_entry_point
from topicnb.plans.untagged import train_with_untagged
from topicnb.session import scratch_folder
from topicnb.sources import store
from topicnb.sources.corpus import with_tokens
from topicnb.streaming.feed import with_body

KEYS = ("file_path", "byte_offset")


def _wide(spark: SparkSession, data_dir: str, rule: str = "substring"):
    model = tables.trained(spark, data_dir, rule)
    return model, sc.score_documents(tables.test_docs(spark, data_dir), model)


def mark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prediction marked right when its class is among the gold labels."""
    _, wide = _wide(spark, data_dir)
    return ev.mark_hits(sc.predictions(wide)).select(*KEYS, "labels", "predicted", "hit")


MARK_HITS_SQL = SCORING_CTES + "SELECT file_path, byte_offset, labels, predicted, hit FROM hits"


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of scored test documents predicted right."""
    _, wide = _wide(spark, data_dir)
    return ev.accuracy(ev.mark_hits(sc.predictions(wide)))


ACCURACY_SQL = SCORING_CTES + """
SELECT count_if(hit)::BIGINT AS correct, count(*)::BIGINT AS total,
       CASE WHEN count(*) > 0 THEN count_if(hit) / count(*) END::DOUBLE AS accuracy
FROM hits
"""


def accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report line 'Percent correct: C/T = P%', also printed."""
    _, wide = _wide(spark, data_dir)
    out = ev.with_report(ev.accuracy(ev.mark_hits(sc.predictions(wide)))).select("report")
    row = out.collect()[0]
    print(row.report)
    return spark.createDataFrame([row], out.schema)


ACCURACY_REPORT_SQL = SCORING_CTES + "SELECT report FROM (" + REPORT_SELECT + ")"


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test documents per gold class and predicted class."""
    model, wide = _wide(spark, data_dir)
    return ev.confusion_counts(sc.predictions(wide), model.classes)


CONFUSION_COUNTS_SQL = SCORING_CTES + """
SELECT c.label AS gold, p.predicted, count(*)::BIGINT AS docs
FROM preds p LEFT JOIN classes c ON contains(p.labels, c.label)
GROUP BY ALL
"""


def confusion_counts_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test documents per gold class and predicted class, classes matched as whole codes."""
    model, wide = _wide(spark, data_dir, rule="code")
    return ev.confusion_counts(sc.predictions(wide), model.classes, "code")


def per_class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of every class on the test documents."""
    model, wide = _wide(spark, data_dir)
    return ev.precision_recall(sc.predictions(wide), model.classes)


PER_CLASS_PRECISION_RECALL_SQL = SCORING_CTES + """
SELECT c.label,
       count_if(p.predicted = c.label)::BIGINT AS predicted_docs,
       count_if(contains(p.labels, c.label))::BIGINT AS gold_docs,
       count_if(p.predicted = c.label AND contains(p.labels, c.label))::BIGINT AS true_pos,
       CASE WHEN count_if(p.predicted = c.label) > 0 THEN count_if(p.predicted = c.label AND contains(p.labels, c.label)) / count_if(p.predicted = c.label) END::DOUBLE AS precision,
       CASE WHEN count_if(contains(p.labels, c.label)) > 0 THEN count_if(p.predicted = c.label AND contains(p.labels, c.label)) / count_if(contains(p.labels, c.label)) END::DOUBLE AS recall
FROM classes c CROSS JOIN preds p
GROUP BY c.label
"""


def misclassified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrong predictions with the gap to the best gold class."""
    model, wide = _wide(spark, data_dir)
    return ev.misclassified(wide, model)


MISCLASSIFIED_DOCUMENTS_SQL = SCORING_CTES + """
SELECT h.file_path, h.byte_offset, h.labels, h.predicted, h.score AS best_score,
       max(CASE WHEN contains(h.labels, s.label) THEN s.score END) AS gold_score,
       h.score - max(CASE WHEN contains(h.labels, s.label) THEN s.score END) AS gap
FROM hits h JOIN scores s USING (file_path, byte_offset)
WHERE NOT h.hit
GROUP BY h.file_path, h.byte_offset, h.labels, h.predicted, h.score
"""


def prediction_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best class, runner-up and the margin between their scores."""
    model, wide = _wide(spark, data_dir)
    return ev.margins(wide, model)


PREDICTION_MARGINS_SQL = SCORING_CTES + """
SELECT file_path, byte_offset,
       max(CASE WHEN r = 1 THEN label END) AS predicted,
       max(CASE WHEN r = 2 THEN label END) AS runner_up,
       max(CASE WHEN r = 1 THEN score END) - max(CASE WHEN r = 2 THEN score END) AS margin
FROM (SELECT *, row_number() OVER (PARTITION BY file_path, byte_offset ORDER BY score DESC, label) AS r
      FROM scores)
GROUP BY file_path, byte_offset
"""


def class_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities of every test document."""
    model, wide = _wide(spark, data_dir)
    return ev.posteriors(wide, model)


CLASS_POSTERIORS_SQL = SCORING_CTES + """
SELECT file_path, byte_offset, label,
       exp(score - m) / sum(exp(score - m)) OVER (PARTITION BY file_path, byte_offset) AS posterior
FROM (SELECT *, max(score) OVER (PARTITION BY file_path, byte_offset) AS m FROM scores)
"""


def unseen_test_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the test text the training vocabulary misses."""
    model = tables.trained(spark, data_dir)
    return ev.unseen_tokens(tables.test_docs(spark, data_dir), model.vocabulary)


UNSEEN_TEST_TOKENS_SQL = SCORING_CTES + """
SELECT count(*)::BIGINT AS test_tokens,
       count_if(v.token IS NULL)::BIGINT AS unseen_tokens,
       count(DISTINCT CASE WHEN v.token IS NULL THEN o.token END)::BIGINT AS distinct_unseen,
       CASE WHEN count(*) > 0 THEN count_if(v.token IS NULL) / count(*) END::DOUBLE AS unseen_share
FROM (SELECT unnest(tokens) AS token FROM test_tok) o LEFT JOIN vocab v USING (token)
"""


def cross_validated_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated accuracy over the training documents."""
    return cross_validate(tables.lines(spark, data_dir, "train_lines"),
                          tables.classes(spark, data_dir), folds=5)


CROSS_VALIDATED_ACCURACY_SQL = CROSS_VALIDATION_SQL


def tune_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated accuracy of each smoothing weight over the training documents, and the weight to choose."""
    return crossval.tune_smoothing(tables.lines(spark, data_dir, "train_lines"), tables.classes(spark, data_dir))


TUNE_SMOOTHING_SQL = CROSS_VALIDATION_SQL.split("scores AS (")[0] + """
weights AS (SELECT unnest([1, 10, 100, 1000, 10000])::BIGINT AS weight),
scores AS (
  SELECT m.weight, t.file_path, t.byte_offset, t.labels, s.label,
         any_value(ln((s.class_docs + 1.0 / s.k) / (s.total_docs + 1.0)))
         + sum(t.tf * ln((coalesce(tc.n, 0) + m.weight / s.vocab_size) / (s.class_tokens + m.weight))) AS score
  FROM terms t JOIN stats s ON s.f = t.f
  LEFT JOIN tc ON tc.f = t.f AND tc.label = s.label AND tc.token = t.token CROSS JOIN weights m
  GROUP BY m.weight, t.file_path, t.byte_offset, t.labels, s.label),
preds AS (SELECT weight, labels, arg_min(label, (-score, label)) AS predicted FROM scores GROUP BY weight, file_path, byte_offset, labels),
counted AS (SELECT w.weight, count_if(contains(labels, predicted))::BIGINT AS correct, count(predicted)::BIGINT AS total
            FROM weights w LEFT JOIN preds p USING (weight) GROUP BY w.weight)
SELECT weight, correct, total, CASE WHEN total > 0 THEN correct / total END::DOUBLE AS accuracy,
       weight = (SELECT arg_min(weight, (-correct, weight)) FROM counted) AS chosen
FROM counted
"""


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entry point over the training and test line tables."""
    return run_entry_point(spark, tables.path(data_dir, "train_lines"),
                           tables.path(data_dir, "test_lines"),
                           scratch_folder(spark, "train_and_evaluate"), 4,
                           tables.classes(spark, data_dir))


TRAIN_AND_EVALUATE_SQL = SCORING_CTES + REPORT_SELECT


def train_and_evaluate_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy with classes matched as whole codes, in training and evaluation."""
    model, wide = _wide(spark, data_dir, rule="code")
    return ev.accuracy(ev.mark_hits(sc.predictions(wide), "code"))


TRAIN_AND_EVALUATE_BY_CODE_SQL = BY_CODE_SCORING_CTES + ACCURACY_SELECT


def subtopic_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of a classifier over the second-level topic codes."""
    from topicnb.operators.training import fit

    model = fit(tables.train_docs(spark, data_dir), tables.subtopics(spark, data_dir), "code")
    wide = sc.score_documents(tables.test_docs(spark, data_dir), model)
    return ev.accuracy(ev.mark_hits(sc.predictions(wide), "code"))


SUBTOPIC_ACCURACY_SQL = SUBTOPIC_SCORING_CTES + ACCURACY_SELECT


def train_with_untagged_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the test documents by a model that also learned from untagged feed articles.

    Of each article, the first delivery with a token counts. The accuracy without and with
    the articles is printed, and the predictions are stored.
    """
    feed = with_tokens(with_body(spark.read.schema(schemas.DOC_STREAM).parquet(tables.path(data_dir, "doc_stream"))))
    first = feed.groupBy("doc_id").agg(F.min_by(F.struct("labels", "tokens"), "received_at").alias("x"))
    articles = first.select("doc_id", "x.*").where("labels is null")
    models = list(train_with_untagged(tables.train_docs(spark, data_dir), articles, tables.classes(spark, data_dir)))
    test, folder = tables.test_docs(spark, data_dir), scratch_folder(spark, "untagged_articles")
    for name, model in (("without", models[0]), ("with", models[-1])):
        stored = store.write_parquet(sc.predictions(model.score(test, KEYS, ["labels"])), f"{folder}/{name}")
        found = spark.read.schema(schemas.PREDICTIONS).parquet(stored)
        print(f"{name} untagged articles:", ev.with_report(ev.accuracy(ev.mark_hits(found))).first()["report"])
    return found


def _untagged_model(k: int) -> str:
    """Guesses of the model before, and the counts and statistics of model ``k``."""
    return f""",
guesses{k} AS MATERIALIZED (
  SELECT doc_id, label, exp(score - max(score) OVER d) / sum(exp(score - top)) OVER d AS share
  FROM (SELECT *, max(score) OVER (PARTITION BY doc_id) AS top FROM (
    SELECT t.doc_id, s.label, any_value(s.log_prior) + sum(t.tf * ln((coalesce(c.n, 0) + 1.0 / s.v) / (s.class_tokens + 1.0))) AS score
    FROM terms t CROSS JOIN stats{k - 1} s LEFT JOIN counts{k - 1} c ON c.label = s.label AND c.token = t.token GROUP BY t.doc_id, s.label))
  WINDOW d AS (PARTITION BY doc_id)),
counts{k} AS MATERIALIZED (
  SELECT label, token, sum(n) AS n FROM (
    SELECT * FROM counts0 UNION ALL SELECT g.label, t.token, t.tf * g.share FROM terms t JOIN guesses{k} g USING (doc_id)) GROUP BY ALL),
stats{k} AS MATERIALIZED (
  SELECT s.label, s.v, (SELECT sum(n) FROM counts{k} c WHERE c.label = s.label) AS class_tokens,
         ln((s.class_docs + (SELECT sum(share) FROM guesses{k} g WHERE g.label = s.label) + 0.25)
            / (s.total_docs + (SELECT count(DISTINCT doc_id) FROM guesses{k}) + 1.0)) AS log_prior, s.class_docs, s.total_docs
  FROM stats0 s)"""


TRAIN_WITH_UNTAGGED_ARTICLES_SQL = SCORING_CTES + r""",
feed AS (
  SELECT doc_id, arg_min(coalesce(labels, chr(0)), received_at) AS labels, arg_min(text, received_at) AS text
  FROM doc_stream WHERE regexp_matches(coalesce(text, ''), '[A-Za-z0-9_]') GROUP BY doc_id),
terms AS MATERIALIZED (
  SELECT doc_id, token, count(*) AS tf FROM (
    SELECT doc_id, unnest(list_filter(string_split_regex(regexp_replace(text, '[^A-Za-z0-9_ \t\n\r\x0B\f]+', '', 'g'),
      '[ \t\n\r\x0B\f]+'), lambda x: x <> '')) AS token
    FROM feed WHERE labels = chr(0)) GROUP BY ALL),
counts0 AS MATERIALIZED (SELECT label, token, n::DOUBLE AS n FROM term_counts),
stats0 AS MATERIALIZED (
  SELECT label, (SELECT count(*) FROM (SELECT token FROM vocab UNION SELECT token FROM terms)) AS v, class_tokens,
         ln((class_docs + 0.25) / (total_docs + 1.0)) AS log_prior, class_docs, total_docs
  FROM stats)""" + "".join(map(_untagged_model, range(1, 6))) + """,
final AS (
  SELECT t.file_path, t.byte_offset, t.labels, s.label,
         any_value(s.log_prior) + sum(t.tf * ln((coalesce(c.n, 0) + 1.0 / s.v) / (s.class_tokens + 1.0))) AS score
  FROM test_terms t CROSS JOIN stats5 s LEFT JOIN counts5 c ON c.label = s.label AND c.token = t.token
  GROUP BY t.file_path, t.byte_offset, t.labels, s.label)
SELECT file_path, byte_offset, labels, arg_min(label, (-score, label)) AS predicted, max(score) AS score
FROM final GROUP BY file_path, byte_offset, labels
"""
