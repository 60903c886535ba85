"""Train, classify and evaluate with stored outputs.

Layout under an output prefix (each table in versioned attempt folders, see
:mod:`topicnb.sources.store`)::

    <prefix>/quarantine/train, <prefix>/quarantine/test   lines that are not documents
    <prefix>/model/attempt=*/counts                      count table, 'LABEL token<TAB>n' text
    <prefix>/model/attempt=*/stats                       class statistics, Parquet
    <prefix>/scores/attempt=*/table                      one score per document and class
    <prefix>/predictions/attempt=*/table                 one prediction per document

A stage attempt is complete once its marker is written after all its tables.
A restart reuses the newest complete attempt of each stage that is newer than
the attempt of the stage before it, and redoes the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicnb import schemas
from topicnb.operators import evaluation as ev
from topicnb.operators.model_ops import merge_counts, merge_stats, require_valid, validate
from topicnb.operators.scoring import predict_from_long, score_documents, scores_long
from topicnb.operators.training import Model, fit, model_from_tables
from topicnb.sources import store
from topicnb.sources.corpus import documents, quarantine, with_tokens
from topicnb.sources.lines import read_line_table, read_text_lines

KEYS = ("file_path", "byte_offset")


def read_lines(spark: SparkSession, path: str | Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Corpus lines from a line table (``parquet``) or raw text files (``text``)."""
    if fmt == "parquet":
        return read_line_table(spark, path)
    if fmt == "text":
        return read_text_lines(spark, path)
    raise ValueError(f"unknown corpus format {fmt!r}")


def write_quarantine(lines: DataFrame, base: str, source: str) -> str:
    return store.write_parquet(quarantine(lines, source), base)


@dataclass
class StoredModel:
    """A model written under ``folder``; ``model`` is the one just trained,
    equal to what :func:`load_model` reads back from the folder."""

    folder: str
    model: Model


def store_model(model: Model, base: str, partitions: int) -> str:
    """Write the count table and statistics as one stage attempt."""
    spark = model.class_stats.sparkSession
    folder = store.new_attempt(base)
    counts = model.term_counts
    key = F.concat(F.col("label"), F.lit(" "), F.col("token"))
    (store.count_lines(counts.repartition(partitions, "label", "token").sortWithinPartitions(key))
     .write.mode("errorifexists").text(f"{folder}/counts"))
    model.class_stats.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/stats")
    store.mark_stage_complete(spark, folder)
    return folder


def load_model(spark: SparkSession, folder: str, rule: str = "substring") -> Model:
    """A stored model, read with explicit schemas."""
    counts = store.parse_count_lines(spark.read.schema("value string").text(f"{folder}/counts"))
    stats = spark.read.schema(schemas.CLASS_STATS).parquet(f"{folder}/stats")
    return Model(counts, stats, rule)


def merge_into_stored(spark: SparkSession, base: str, new: Model, partitions: int = 8) -> str:
    """Add a training run to the model stored under ``base``; returns the merged version's folder.

    The merged model becomes the current version once all its tables are written. Until
    then, and if the merge fails, :func:`current_version` stays the one before.
    """
    stored = load_model(spark, current_version(spark, base), new.rule)
    counts = merge_counts(stored.term_counts, new.term_counts)
    stats = merge_stats(stored.class_stats, stored.term_counts, new.class_stats, new.vocabulary)
    return store_model(Model(counts, stats, new.rule), base, partitions)


def current_version(spark: SparkSession, base: str) -> str:
    """The folder of the newest complete model under ``base``."""
    folder = store.latest_stage(spark, base)
    if folder is None:
        raise FileNotFoundError(f"no complete model under {base}")
    return folder


def train_model(spark: SparkSession, lines: DataFrame, classes: Sequence[str], prefix: str,
                partitions: int = 8, rule: str = "substring", counted: DataFrame | None = None) -> StoredModel:
    """Quarantine non-documents, count, and store the model under the prefix.

    ``counted`` may pass the same lines without their offsets, which counting doesn't need.
    """
    write_quarantine(lines, f"{prefix}/quarantine/train", "train")
    model = fit(with_tokens(documents(lines if counted is None else counted)), classes, rule)
    folder = store_model(model, f"{prefix}/model", partitions)
    return StoredModel(folder, model)


def stored_model_from_lines(count_lines: DataFrame, class_stats: DataFrame,
                            rule: str = "substring", check: bool = True) -> Model:
    """A model from a stored count table's lines and its statistics table.

    With ``check`` the two are validated first and scoring is refused when
    any label fails (see :func:`topicnb.operators.model_ops.validate`).
    """
    counts = store.parse_count_lines(count_lines, "line")
    model = model_from_tables(counts, class_stats, rule)
    if check:
        require_valid(validate(model.term_counts, model.class_stats))
    return model


def score_stage(spark: SparkSession, model: Model, lines: DataFrame, prefix: str) -> str:
    """Score every test document against every class and store the scores."""
    write_quarantine(lines, f"{prefix}/quarantine/test", "test")
    wide = score_documents(with_tokens(documents(lines)), model)
    folder = store.new_attempt(f"{prefix}/scores")
    # The scores leave the per-document aggregation already grouped by
    # document; they are written as they are, without another shuffle.
    scores_long(wide, model).write.mode("errorifexists").parquet(f"{folder}/table")
    store.mark_stage_complete(spark, folder)
    return folder


def read_scores(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.DOCUMENT_SCORES).parquet(f"{folder}/table")


def predict_stage(spark: SparkSession, scores_folder: str, prefix: str) -> str:
    """Pick the top class per document from stored scores and store it."""
    preds = predict_from_long(read_scores(spark, scores_folder))
    folder = store.new_attempt(f"{prefix}/predictions")
    preds.write.mode("errorifexists").parquet(f"{folder}/table")
    store.mark_stage_complete(spark, folder)
    return folder


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.PREDICTIONS).parquet(f"{folder}/table")


def classify_documents(spark: SparkSession, train: DataFrame, test: DataFrame,
                       classes: Sequence[str], prefix: str, partitions: int = 8,
                       rule: str = "substring") -> DataFrame:
    """Train, then store scores and predictions for the test lines."""
    trained = train_model(spark, train, classes, prefix, partitions, rule)
    scores = score_stage(spark, trained.model, test, prefix)
    return read_predictions(spark, predict_stage(spark, scores, prefix))


def evaluate(predictions: DataFrame, rule: str = "substring") -> DataFrame:
    """``(correct, total, accuracy, report)`` of stored predictions."""
    return ev.with_report(ev.accuracy(ev.mark_hits(predictions, rule)))


def train_and_evaluate(spark: SparkSession, train_path: str | Sequence[str],
                       test_path: str | Sequence[str], prefix: str, reducers: int,
                       classes: Sequence[str], rule: str = "substring", fmt: str = "parquet",
                       resume: bool = False, echo: bool = True) -> DataFrame:
    """The whole job: train, classify, evaluate and print the report line.

    ``reducers`` sets the number of part files of the stored count table;
    it changes no result. Any failure raises and no
    later stage starts. With ``resume``, complete stages of an earlier run
    under the same prefix are reused.
    """
    prefix = prefix.rstrip("/")
    partitions = max(1, int(reducers))
    model_folder = store.latest_stage(spark, f"{prefix}/model") if resume else None
    if model_folder is None:
        train = read_lines(spark, train_path, fmt)
        counted = read_text_lines(spark, train_path, offsets=False) if fmt == "text" else None
        trained = train_model(spark, train, classes, prefix, partitions, rule, counted)
        model_folder, model = trained.folder, trained.model
    else:
        model = load_model(spark, model_folder, rule)
    scores_folder = (store.latest_stage(spark, f"{prefix}/scores", newer_than=model_folder)
                     if resume else None)
    if scores_folder is None:
        test = read_lines(spark, test_path, fmt)
        scores_folder = score_stage(spark, model, test, prefix)
    preds_folder = (store.latest_stage(spark, f"{prefix}/predictions", newer_than=scores_folder)
                    if resume else None)
    if preds_folder is None:
        preds_folder = predict_stage(spark, scores_folder, prefix)
    result = evaluate(read_predictions(spark, preds_folder), rule)
    row = result.collect()[0]
    if echo:
        print(row.report if row.report is not None else "Percent correct: no scored documents")
    return spark.createDataFrame([row], result.schema)
