"""How accurate a learning model is on the articles that arrive while it learns.

Training lines and articles both carry their arrival times, and an article is judged
with the training batches that had arrived by then. The training stream stores, for each
batch, what it adds to the counts. From these and a base model follow the versions of
every token's counts, each valid from one batch that holds the token to the next, so that
articles of all ages are scored in one as-of join on token and time: no model is built per
batch, and the result doesn't depend on how the streams were cut into micro-batches.

Every micro-batch is committed once. A training line counts in the first batch that
delivers it, an article in its first delivery with a body.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicnb import schemas
from topicnb.functions import formulas, text
from topicnb.operators.evaluation import mark_hits
from topicnb.operators.scoring import explode_tokens
from topicnb.operators.training import Model, tallies
from topicnb.sources import store
from topicnb.sources.corpus import with_tokens
from topicnb.sources.lines import spread
from topicnb.streaming.feed import feed_stream, with_body

ARRIVING_LINES = T.StructType([*schemas.LINES.fields, T.StructField("arrived_at", T.TimestampType())])
PLACES = "file_path string, byte_offset long"
BATCHES = "at long"
CHANGES = "at long, label string, token string, n long"
SCORED = "doc_id long, received_at long, model_batches long, tagged boolean, hit boolean"

#: Arrival time of the base model, before any other.
ALWAYS = -(1 << 62)


def _run(stream: DataFrame, per_batch, checkpoint: str) -> None:
    query = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()


def learn(spark: SparkSession, source: str, classes: Sequence[str], output: str, checkpoint: str,
          rule: str = "substring", max_files_per_trigger: int | None = None) -> None:
    """Store what all newly landed training lines (``ARRIVING_LINES``) add to the model."""
    output = output.rstrip("/")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if store.batch_committed(batch.sparkSession, f"{output}/places", batch_id):
            return
        rows = spread(batch.withColumn("at", F.unix_micros("arrived_at")))
        known = store.read_batches(batch.sparkSession, f"{output}/places", PLACES)
        new = (rows.groupBy("file_path", "byte_offset").agg(F.min(F.struct("at", "line")).alias("first"))
               .join(known, ["file_path", "byte_offset"], "left_anti")
               .select("file_path", "byte_offset", "first.line", "first.at"))
        docs = with_tokens(new.where(text.has_tab("line")).select(
            "at", text.labels_part("line").alias("labels"), text.body_part("line").alias("text")))
        store.write_batch(rows.select("at").distinct(), f"{output}/batches", batch_id)
        store.write_batch(tallies(docs, classes, rule, by=["at"]), f"{output}/changes", batch_id)
        # Last, since it marks the lines as known and the micro-batch as done.
        store.write_batch(new.select("file_path", "byte_offset"), f"{output}/places", batch_id)

    reader = spark.readStream.schema(ARRIVING_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    _run(reader.parquet(source), per_batch, checkpoint)


def _since(by: Sequence[str] = ()) -> Window:
    return Window.partitionBy(*by).orderBy("at")


def _until(by: Sequence[str] = ()) -> Column:
    """The time of the next row; rows are valid from their own time until then."""
    return F.coalesce(F.lead("at").over(_since(by)), F.lit(1 << 62))


def model_versions(base: Model, batches: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per training batch and one for the base model: when it is valid, and its statistics.

    ``model_batches`` counts the batches; ``docs`` and ``tokens`` are maps from class to
    N_c and W_c.
    """
    stats = base.class_stats.select(F.lit(ALWAYS).alias("at"), "label", F.col("class_docs").alias("docs"),
                                    F.col("class_tokens").alias("words"), F.lit(0).alias("fresh"))
    whole = base.class_stats.agg(F.max("total_docs").alias("docs"), F.max("vocab_size").alias("fresh")).select(
        F.lit(ALWAYS).alias("at"), F.lit(None).cast("string").alias("label"), "docs", F.lit(0).alias("words"), "fresh")
    counted = changes.groupBy("at", "label").agg(
        F.coalesce(F.sum(F.when(F.col("token").isNull(), F.col("n"))), F.lit(0)).alias("docs"),
        F.coalesce(F.sum(F.when(F.col("token").isNotNull(), F.col("n"))), F.lit(0)).alias("words")).withColumn("fresh", F.lit(0))
    first = changes.where("label is null and token is not null").groupBy("token").agg(F.min("at").alias("at"))
    fresh = first.join(base.term_counts.select("token").distinct(), "token", "left_anti").groupBy("at").agg(F.count("*").alias("fresh"))
    fresh = fresh.select("at", F.lit(None).cast("string").alias("label"), F.lit(0).alias("docs"), F.lit(0).alias("words"), "fresh")
    steps = stats.union(whole).union(counted).union(fresh)
    classes = base.classes
    column = lambda c, name: F.coalesce(F.sum(F.when(F.col("label").eqNullSafe(F.lit(c)), F.col(name))), F.lit(0))
    names = [f"{name}{i}" for name in ("docs", "words") for i in range(len(classes))] + ["total", "vocabulary"]
    sums = [column(c, name) for name in ("docs", "words") for c in classes] + [column(None, "docs"), column(None, "fresh")]
    steps = batches.distinct().join(steps.where(F.col("at") != ALWAYS), "at", "left").select(steps.columns).union(steps.where(F.col("at") == ALWAYS))
    per_batch = steps.groupBy("at").agg(*[s.alias(n) for s, n in zip(sums, names)])
    return per_batch.select("at", _until().alias("until"), (F.row_number().over(_since()) - 1).cast("long").alias("model_batches"),
                            *[F.sum(n).over(_since()).alias(n) for n in names])


def token_versions(base: Model, changes: DataFrame) -> DataFrame:
    """The counts ``n0``, ``n1``, ... of each token by class, from one batch that changes them (``at``) ``until`` the next."""
    steps = changes.where("label is not null and token is not null").select("at", "label", "token", "n")
    steps = steps.union(base.term_counts.select(F.lit(ALWAYS).alias("at"), "label", "token", "n"))
    steps = steps.groupBy("token", "at").agg(*[
        F.coalesce(F.sum(F.when(F.col("label") == c, F.col("n"))), F.lit(0)).alias(f"n{i}") for i, c in enumerate(base.classes)])
    return steps.select("token", "at", _until(["token"]).alias("until"),
                        *[F.sum(f"n{i}").over(_since(["token"])).alias(f"n{i}") for i in range(len(base.classes))])


def score_as_of(articles: DataFrame, base: Model, versions: DataFrame, tokens: DataFrame) -> DataFrame:
    """Each delivery (``doc_id``, ``received_at`` in microseconds, ``labels``, ``tokens``) with the prediction of its time."""
    classes, keys = base.classes, ["doc_id", "received_at", "labels"]
    current = versions.withColumnRenamed("at", "_from").withColumnRenamed("until", "_to")
    dated = articles.join(current, (F.col("received_at") >= F.col("_from")) & (F.col("received_at") < F.col("_to")))
    number = lambda name: F.col(name).cast("double")
    constants = [formulas.log_prior(number(f"docs{i}"), number("total"), F.lit(len(classes)))
                 - F.size("tokens") * F.ln(number("vocabulary") * (number(f"words{i}") + 1)) for i in range(len(classes))]
    dated = dated.select(*keys, "model_batches", "vocabulary", F.array(*constants).alias("constants"), "tokens")
    carried = [*keys, "model_batches", "constants"]
    rows = explode_tokens(dated, *carried, "vocabulary").withColumnRenamed("token", "word")
    joined = rows.join(tokens, (F.col("word") == F.col("token")) & (F.col("received_at") >= F.col("at")) & (F.col("received_at") < F.col("until")), "left")
    gains = [F.coalesce(F.sum(F.log1p(number(f"n{i}") * F.col("vocabulary"))), F.lit(0.0)).alias(f"g{i}") for i in range(len(classes))]
    summed = joined.groupBy(*carried).agg(*gains)
    scores = F.array(*[F.col("constants")[i] + F.col(f"g{i}") for i in range(len(classes))])
    best = F.array_position("scores", F.array_max("scores")).cast("int")
    return summed.withColumn("scores", scores).select(*keys, "model_batches", F.element_at(F.array(*map(F.lit, classes)), best).alias("predicted"))


def follow(spark: SparkSession, source: str, base: Model, learned: str, output: str, checkpoint: str,
           max_files_per_trigger: int | None = None) -> None:
    """Judge all newly landed articles with what :func:`learn` has stored in ``learned``.

    Run it after the training lines that arrived before these articles were learned.
    """
    learned = learned.rstrip("/")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if store.batch_committed(batch.sparkSession, output, batch_id):
            return
        read = lambda name, schema: store.read_batches(batch.sparkSession, f"{learned}/{name}", schema)
        changes = read("changes", CHANGES)
        articles = with_tokens(spread(batch)).select("doc_id", F.unix_micros("received_at").alias("received_at"), "labels", "tokens").distinct()
        scored = score_as_of(articles, base, model_versions(base, read("batches", BATCHES), changes), token_versions(base, changes))
        store.write_batch(mark_hits(scored, base.rule).select(
            "doc_id", "received_at", "model_batches", F.col("labels").isNotNull().alias("tagged"), "hit"), output, batch_id)

    _run(with_body(feed_stream(spark, source, max_files_per_trigger)), per_batch, checkpoint)


def accuracy_by_batches(spark: SparkSession, output: str) -> DataFrame:
    """Accuracy over the tagged articles so far, by the training batches that their model had."""
    first = store.read_batches(spark, output, SCORED).groupBy("doc_id").agg(
        F.min_by(F.struct("model_batches", "tagged", "hit"), "received_at").alias("x")).select("x.*").where("tagged")
    counted = first.groupBy("model_batches").agg(F.count_if("hit").alias("correct"), F.count("*").alias("total"))
    return counted.withColumn("accuracy", F.col("correct").cast("double") / F.col("total"))
