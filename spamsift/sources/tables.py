"""Explicit schemas of the input tables and readers for them.

Every table is read with its declared schema, so a job never infers types from
data and column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spamsift.session import apply_defaults

FEED_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("batch_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

FEEDS = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("batch_size", T.IntegerType()),
        T.StructField("port", T.IntegerType()),
        T.StructField("opened_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)

MAIL_CORPUS = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("subject", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("script", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("stopped_at", T.TimestampType()),
        T.StructField("log_name", T.StringType()),
    ]
)

RUN_LOGS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SAVED_MODELS = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("positive_class", T.StringType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("length_weight", T.DoubleType()),
        T.StructField("trained_rows", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

MODEL_TERMS = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("term", T.StringType()),
        T.StructField("term_index", T.IntegerType()),
        T.StructField("idf", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

SCHEMAS = {
    "feed_lines": FEED_LINES,
    "feeds": FEEDS,
    "mail_corpus": MAIL_CORPUS,
    "runs": RUNS,
    "run_logs": RUN_LOGS,
    "saved_models": SAVED_MODELS,
    "model_terms": MODEL_TERMS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema, in a session set to UTC."""
    apply_defaults(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def read_mail_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mail_corpus")
