"""Streaming jobs run over the landed feed file of a data folder, to the end of the input.

Each function reads ``feed_lines.parquet`` in ``data_dir`` as a stream, lets the
job's micro-batch handler write its tables under a fresh folder in the shared
checkpoint area, and returns the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spamsift.operators import models, refit
from spamsift.session import scratch_path
from spamsift.sources.tables import read_mail_corpus
from spamsift.streaming import carried, jobs, run_scores, text_stats
from spamsift.streaming.landing import Tables

FEED_FILE = "feed_lines.parquet"


def stream_land_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed lines into message and reject tables, exactly once per line."""
    return jobs.land_messages_query(spark, data_dir, FEED_FILE)


def stream_batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch counts and trainability, maintained as the feed streams in."""
    return jobs.batch_status_query(spark, data_dir, FEED_FILE)


def stream_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running message counts per feed and class string."""
    return jobs.class_counts_query(spark, data_dir, FEED_FILE)


def stream_feed_minute_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and minute: lines, rejects, messages and bytes, as the stream arrives."""
    return jobs.minute_traffic_query(spark, data_dir, FEED_FILE)


def stream_term_doc_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global term document frequencies and counts over every batch seen so far."""
    return jobs.term_doc_freq_query(spark, data_dir, FEED_FILE)


def stream_late_line_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for lines processed more than a minute after receipt."""
    return jobs.late_alerts_query(spark, data_dir, FEED_FILE)


def stream_predict_saved_model(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """One prediction per message of the live feed under a frozen model, appended exactly once."""
    tables = jobs.saved_model_query(spark, data_dir, model_id)
    return spark.read.parquet(tables.path("predictions")).select(
        "line_id", "msg_key", "batch_time", "margin", "is_positive", "predicted"
    )


def stream_saved_model_scores(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """One score row per batch of a frozen model against the stream's labels."""
    tables = jobs.saved_model_query(spark, data_dir, model_id)
    return jobs.saved_model_batch_scores(spark, tables)


def stream_refit_scores(
    spark: SparkSession,
    data_dir: str,
    model: str = "logreg",
    output: str | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Per micro-batch, ``model`` ('logreg', 'sgd' or 'forest') refitted on part of the batch and scored on the rest.

    Tables go to ``output`` and progress to ``checkpoint``, from which a later run goes on.
    """
    share = models.TEST_SHARE[model]
    status, results = jobs.refit_query(spark, data_dir, [model], share, FEED_FILE, output, checkpoint, max_files)
    return refit.batch_score_table(status, results, model)


def stream_refit_logistic_scores(spark: SparkSession, data_dir: str, **where) -> DataFrame:
    """Per micro-batch, L2 logistic regression refitted on 60% of the batch, scored on 40%."""
    return stream_refit_scores(spark, data_dir, "logreg", **where)


def stream_refit_svm_scores(spark: SparkSession, data_dir: str, **where) -> DataFrame:
    """Per micro-batch, a standardised linear SVM refitted on 60% of the batch, scored on 40%."""
    return stream_refit_scores(spark, data_dir, "sgd", **where)


def stream_refit_forest_scores(spark: SparkSession, data_dir: str, **where) -> DataFrame:
    """Per micro-batch, a 100-tree forest refitted on two thirds of the batch, scored on a third."""
    return stream_refit_scores(spark, data_dir, "forest", **where)


def stream_naive_bayes_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """A naive Bayes spam filter carried through the feed: each batch is scored, then learned.

    Late lines correct the rows of later batches.  Tables go to ``output`` (scores, what was learned, rejected
    lines, messages of other classes) and progress to ``checkpoint``, from which a later run goes on.
    """
    handler = carried.naive_bayes_handler
    tables = jobs.run_feed(spark, data_dir, handler, output, "naive-bayes", FEED_FILE, checkpoint, max_files)
    return carried.naive_bayes_scores(spark, tables)


def stream_incremental_kmeans_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Two message clusters carried through the feed: each batch is sorted by the centres so far, then moves them.

    Late lines correct the rows of later batches.  Tables go to ``output`` (clusters, vectors, rejected lines,
    messages of other classes) and progress to ``checkpoint``, from which a later run goes on.
    """
    handler = carried.clusters_handler(read_mail_corpus(spark, data_dir))
    tables = jobs.run_feed(spark, data_dir, handler, output, "moving-clusters", FEED_FILE, checkpoint, max_files)
    return carried.moved_clusters(spark, tables)


def trailing_hour_text_stats(
    spark: SparkSession,
    data_dir: str,
    span: int = 60,
    output: str | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Per minute: messages, distinct terms and length quantiles of the ``span`` minutes that end with it.

    The feed is summed up per minute under ``output``; another span is answered from there without reading it again.
    """
    tables = jobs.run_feed(spark, data_dir, text_stats.summaries_handler, output, "text-stats", FEED_FILE, checkpoint, max_files)
    return text_stats.trailing_stats(jobs.read_totals(spark, tables, text_stats.SUMMARIES), span)


def stream_run_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Score lists of running drivers' console logs, numbered per run and with their batch time, as lines arrive."""
    tables = Tables(output or scratch_path(spark, "run-scores"))
    run_scores.follow(spark, data_dir, "run_logs.parquet", tables, checkpoint or f"{tables.root}/_checkpoint", max_files)
    return run_scores.run_scores(spark, tables)


def refit_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three refit models on one shared split of every trainable batch."""
    status, results = jobs.refit_query(spark, data_dir, list(models.MODELS), models.TEST_SHARE["logreg"], FEED_FILE)
    return refit.model_comparison_table(status, results)


def stream_kmeans_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch, two-cluster k-means on 60% of the batch; cluster ids scored raw and aligned."""
    status, results = jobs.refit_query(spark, data_dir, ["kmeans"], models.TEST_SHARE["kmeans"], FEED_FILE)
    return refit.model_comparison_table(status, results)
