"""Chat formatting: conversations of typed content parts as one training text each.

A turn reads ``<|turn|>role<|text|>content<|end|>``. Text parts are escaped so that no
text can hold a mark, and can be read back exactly; images, audio and documents stand
as placeholders in their place, with their references and token counts recorded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: The type of a content part, as stored: ``ref`` names an attachment, ``tokens`` is what it expands to.
PARTS = "array<struct<type: string, text: string, ref: string, tokens: bigint>>"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def text_part(text: Column) -> Column:
    """Content that is a single text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(0).cast("long").alias("tokens"))).cast(PARTS)


def formatted(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows ``conv_id``, ``turn``, ``role``, ``parts`` (of type ``PARTS``).

    Columns: ``conv_id``; ``formatted``, the text; ``loss``, start (from 0) and length of
    each assistant content in it, in code points; ``attachments``, in order, each with
    type, reference, expanded tokens and its turn's place; ``attachment_tokens``, their sum.
    Turns are ordered by ``turn`` (nulls first), equal ones by role and content. A null
    role, text or list of parts is empty. A part of another type than text is an attachment.
    """
    parts = F.coalesce("parts", F.array().cast(PARTS))
    is_text = lambda p: F.coalesce(p["type"], F.lit("text")) == "text"
    content = F.array_join(F.transform(parts, lambda p: F.when(is_text(p), escaped(p["text"])).otherwise(F.concat(F.lit("<|"), escaped(p["type"]), F.lit("|>")))), "")
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), head.alias("head"), content.alias("content"), F.filter(parts, lambda p: ~is_text(p)).alias("attached"))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "content").rowsBetween(Window.unboundedPreceding, -1)
    size = F.char_length("head") + F.char_length("content") + len(END)
    rows = rows.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("start", "role", "head", "content", "attached"))).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: F.struct((t["start"] + F.char_length(t["head"])).alias("start"), F.char_length(t["content"]).alias("length")))
    attachments = F.flatten(F.transform("turns", lambda t, k: F.transform(t["attached"], lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"), F.coalesce(p["tokens"], F.lit(0)).alias("tokens"), k.alias("place")))))
    out = whole.select("conv_id", F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["content"], F.lit(END))), "").alias("formatted"), spans.alias("loss"), attachments.alias("attachments"))
    return out.withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def read_turns(text: Column) -> Column:
    """Role and content of each turn of a formatted conversation."""
    turns = F.filter(F.split(text, "<\\|turn\\|>"), lambda t, k: k > 0)
    return F.transform(turns, lambda t: F.struct(
        unescaped(F.substring_index(t, TEXT, 1)).alias("role"),
        unescaped(F.substring_index(F.substring_index(t, TEXT, -1), END, 1)).alias("text")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of the turns and of the text under the loss mask, read back from the formatted conversations.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.
    """
    done = formatted(conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("loss", lambda s: unescaped(F.substr("formatted", (s["start"] + 1).cast("int"), s["length"]))), "")
    out = done.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned.alias("learned"))
    return out.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.char_length("formatted").cast("long").alias("formatted_chars"))
