"""Explicit schemas of every table the package reads or writes."""

from pyspark.sql import types as T

LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("byte_offset", T.LongType()),
    T.StructField("line", T.StringType()),
])

DOCUMENTS = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("byte_offset", T.LongType()),
    T.StructField("labels", T.StringType()),
    T.StructField("text", T.StringType()),
])

QUARANTINE = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("byte_offset", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("line", T.StringType()),
])

TERM_COUNTS = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("token", T.StringType()),
    T.StructField("n", T.LongType()),
])

CLASS_STATS = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("class_docs", T.LongType()),
    T.StructField("class_tokens", T.LongType()),
    T.StructField("total_docs", T.LongType()),
    T.StructField("vocab_size", T.LongType()),
])

TOPIC_CODES = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("parent", T.StringType()),
    T.StructField("name", T.StringType()),
])

DOC_STREAM = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("labels", T.StringType()),
    T.StructField("text", T.StringType()),
])

DOCUMENT_SCORES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("byte_offset", T.LongType()),
    T.StructField("labels", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("score", T.DoubleType()),
])

PREDICTIONS = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("byte_offset", T.LongType()),
    T.StructField("labels", T.StringType()),
    T.StructField("predicted", T.StringType()),
    T.StructField("score", T.DoubleType()),
])
