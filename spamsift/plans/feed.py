"""Jobs over the landed line stream: envelopes, quarantine, batch bookkeeping and the line store.

Every function takes a session and the folder holding the input tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spamsift.operators import ingest
from spamsift.session import scratch_path
from spamsift.sources import line_store
from spamsift.sources.tables import read_feed_lines, read_table


def envelope_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid envelope line into message rows of three text fields."""
    return ingest.envelope_messages(read_feed_lines(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Quarantine every invalid line with its reason; the table is written and read back."""
    rejects = ingest.rejected_lines(read_feed_lines(spark, data_dir))
    path = quarantine_path or scratch_path(spark, "quarantine")
    rejects.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per one-second batch: lines, rejects, messages, labelled spam and ham, and trainability."""
    return ingest.batch_status(read_feed_lines(spark, data_dir))


def batch_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trainable batch: which class a frequency-ordered index makes positive."""
    return ingest.batch_class_balance(ingest.batch_status(read_feed_lines(spark, data_dir)))


def redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose exact text arrived again under a later offset."""
    return ingest.redelivered_lines(read_feed_lines(spark, data_dir))


def ingest_lag_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wait between receipt and processing batch, per batch."""
    return ingest.ingest_lag_per_batch(read_feed_lines(spark, data_dir))


def class_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct class strings per feed, flagging anything but exact 'spam' and 'ham'."""
    return ingest.class_value_audit(read_feed_lines(spark, data_dir))


def message_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text length of every message in code points."""
    return ingest.message_lengths(read_feed_lines(spark, data_dir))


def feed_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spam and ham counts and spam share per registered feed."""
    return ingest.feed_class_balance(read_feed_lines(spark, data_dir), read_table(spark, data_dir, "feeds"))


def line_size_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per valid line against each feed's declared batch size."""
    return ingest.line_size_conformance(read_feed_lines(spark, data_dir), read_table(spark, data_dir, "feeds"))


def merge_lines_into_store(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Upsert the landed rows into a line store keyed by line_id, then apply the same rows again.

    The second merge is a replay of the landing and must leave the store as it was.
    """
    path = store_path or scratch_path(spark, "line-store")
    lines = read_feed_lines(spark, data_dir)
    line_store.merge(spark, lines, path)
    line_store.merge(spark, lines, path)
    return line_store.read(spark, path)


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines processed more than a minute after they were received."""
    return ingest.late_lines(read_feed_lines(spark, data_dir))


def feed_minute_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and minute of batch time: lines, rejects, messages and value bytes."""
    return ingest.feed_minute_traffic(ingest.line_facts(read_feed_lines(spark, data_dir)))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per feed and exact class string."""
    return ingest.class_value_audit(read_feed_lines(spark, data_dir)).select("feed", "feature2", "n_messages")


# Reference SQL (DuckDB over the input tables as views) for the jobs that need no JSON parsing.

INGEST_LAG_PER_BATCH_SQL = """
WITH timed AS (SELECT DISTINCT line_id, batch_time, received_at FROM feed_lines WHERE received_at IS NOT NULL),
lagged AS (SELECT batch_time, (epoch_us(batch_time) - epoch_us(received_at)) / 1e6 AS lag FROM timed)
SELECT batch_time, count(*) AS n_lines, max(lag) AS max_lag, avg(lag) AS mean_lag,
       count(*) FILTER (WHERE lag > 60) AS n_late
FROM lagged GROUP BY batch_time
"""

REDELIVERED_LINES_SQL = r"""
WITH lines AS (SELECT DISTINCT line_id, batch_time, value FROM feed_lines WHERE NOT regexp_full_match(value, '\s*'))
SELECT min(line_id) AS first_line_id, count(*) AS copies, count(DISTINCT batch_time) AS n_batches,
       min(batch_time) AS first_batch, max(batch_time) AS last_batch, CAST(length(value) AS INTEGER) AS value_chars
FROM lines GROUP BY value HAVING count(*) >= 2
"""

MERGE_LINES_INTO_STORE_SQL = "SELECT DISTINCT line_id, feed, batch_time, received_at, value FROM feed_lines"
