"""Streaming jobs over the line feed, each a ``foreachBatch`` handler plus a bounded runner.

Handlers receive only the lines newly landed by the micro-batch.  Append-style
outputs (messages, rejects, predictions, alerts) are written as that epoch's
partition.  Running totals (batch status, class counts, traffic, term
statistics, batch scores) keep one small additive partial per epoch and, after
each epoch, recompute the totals of the hash buckets the epoch touched, written
with dynamic partition overwrite; late lines for an old key update its row.

Each ``*_query`` function runs its stream over a folder of feed Parquet files to
the end (trigger ``availableNow``) and returns the resulting table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.functions.metrics import score_columns
from spamsift.operators import ingest, models, refit, saved_models
from spamsift.operators.features import term_frequencies
from spamsift.session import scratch_path
from spamsift.sources.tables import read_table as read_input_table
from spamsift.streaming.landing import Handler, Tables, exists, read_feed_stream, run_to_end, write_epoch

BUCKETS = 16
BUCKET = "_bucket"


def _bucket(keys: list[str]) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(BUCKETS))


def maintain_totals(
    spark: SparkSession,
    tables: Tables,
    name: str,
    partial: DataFrame,
    epoch: int,
    keys: list[str],
    finish: Callable[[DataFrame], DataFrame] | None = None,
    merge: dict[str, Callable[[str], Column]] | None = None,
) -> None:
    """Record this epoch's additive ``partial`` and refresh the totals of the key buckets it touched.

    ``partial`` has the key columns and others to be summed, or put together as ``merge`` says.  Partials
    are stored per (bucket, epoch), so refreshing reads only the touched
    buckets' history, and a replayed epoch rewrites its own partitions.
    """
    values = [c for c in partial.columns if c not in keys]
    partials_path = tables.path(f"{name}_partials")
    staged = partial.withColumn(BUCKET, _bucket(keys)).withColumn("epoch", F.lit(epoch).cast("long"))
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET, "epoch")
        .parquet(partials_path)
    )
    stored = spark.read.schema(staged.schema).parquet(partials_path)
    touched = [r[BUCKET] for r in stored.where(F.col("epoch") == epoch).select(BUCKET).distinct().collect()]
    totals = (
        stored.where(F.col(BUCKET).isin(touched) & (F.col("epoch") <= epoch))
        .groupBy(BUCKET, *keys)
        .agg(*[(merge or {}).get(c, F.sum)(c).alias(c) for c in values])
    )
    if finish is not None:
        totals = finish(totals)
    if not touched:
        if not exists(spark, tables.path(name)):
            # An empty file keeps the columns, so that the table can be read before any row comes.
            totals.drop(BUCKET).limit(0).coalesce(1).write.parquet(f"{tables.path(name)}/{BUCKET}=-1")
        return
    (
        totals.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(tables.path(name))
    )


def read_totals(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    return spark.read.parquet(tables.path(name)).drop(BUCKET)


def run_feed(
    spark: SparkSession,
    feed_folder: str,
    handler: Handler,
    root: str | None,
    name: str,
    file_glob: str = "*.parquet",
    checkpoint: str | None = None,
    max_files: int | None = None,
) -> Tables:
    """Run ``handler`` over the feed files in ``feed_folder`` to the end; return the job's tables.

    Output goes to ``root`` and progress to ``checkpoint``; a later run with the same two goes on where this
    one ends.  ``max_files`` is the most files that one micro-batch reads.
    """
    tables = Tables(root or scratch_path(spark, name))
    stream = read_feed_stream(spark, feed_folder, file_glob, max_files)
    run_to_end(spark, stream, handler, tables, checkpoint or f"{tables.root}/_checkpoint")
    return tables


# ---------------------------------------------------------------- landing messages


def land_messages_handler(spark: SparkSession, lines: DataFrame, epoch: int, tables: Tables) -> None:
    write_epoch(ingest.envelope_messages(lines), tables, "messages", epoch)
    write_epoch(ingest.rejected_lines(lines), tables, "rejects", epoch)


def land_messages_query(
    spark: SparkSession, feed_folder: str, file_glob: str = "*.parquet", root: str | None = None
) -> DataFrame:
    """Stream feed lines into a message table and a reject table, exactly once per line."""
    tables = run_feed(spark, feed_folder, land_messages_handler, root, "land-messages", file_glob)
    return spark.read.parquet(tables.path("messages")).drop("epoch")


# ---------------------------------------------------------------- batch status


def _status_partial(lines: DataFrame) -> DataFrame:
    facts = ingest.line_facts(lines)
    return facts.groupBy("batch_time").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("n_rejected"),
        F.sum("n_messages").alias("n_messages"),
        F.sum("n_spam").alias("n_spam"),
        F.sum("n_ham").alias("n_ham"),
    )


def _with_status(totals: DataFrame) -> DataFrame:
    return totals.withColumn("status", ingest.status_column(F.col("n_messages"), F.col("n_spam"), F.col("n_ham")))


def batch_status_handler(spark: SparkSession, lines: DataFrame, epoch: int, tables: Tables) -> None:
    maintain_totals(spark, tables, "status", _status_partial(lines), epoch, ["batch_time"], _with_status)


def batch_status_query(
    spark: SparkSession, feed_folder: str, file_glob: str = "*.parquet", root: str | None = None
) -> DataFrame:
    """Per-batch line, reject and message counts and trainability, maintained as the feed streams."""
    tables = run_feed(spark, feed_folder, batch_status_handler, root, "batch-status", file_glob)
    return read_totals(spark, tables, "status").select(
        "batch_time", "n_lines", "n_rejected", "n_messages", "n_spam", "n_ham", "status"
    )


# ---------------------------------------------------------------- class counts and traffic


def class_counts_handler(spark: SparkSession, lines: DataFrame, epoch: int, tables: Tables) -> None:
    facts = ingest.message_facts(lines, feature2=F.col("feature2"))
    partial = facts.groupBy("feed", "feature2").agg(F.count(F.lit(1)).alias("n_messages"))
    maintain_totals(spark, tables, "class_counts", partial, epoch, ["feed", "feature2"])


def class_counts_query(
    spark: SparkSession, feed_folder: str, file_glob: str = "*.parquet", root: str | None = None
) -> DataFrame:
    """Running message counts per feed and exact class string."""
    tables = run_feed(spark, feed_folder, class_counts_handler, root, "class-counts", file_glob)
    return read_totals(spark, tables, "class_counts").select("feed", "feature2", "n_messages")


def minute_traffic_handler(spark: SparkSession, lines: DataFrame, epoch: int, tables: Tables) -> None:
    partial = ingest.feed_minute_traffic(ingest.line_facts(lines))
    maintain_totals(spark, tables, "minute_traffic", partial, epoch, ["feed", "minute"])


def minute_traffic_query(
    spark: SparkSession, feed_folder: str, file_glob: str = "*.parquet", root: str | None = None
) -> DataFrame:
    """Per feed and minute of batch time: lines, rejects, messages and value bytes."""
    tables = run_feed(spark, feed_folder, minute_traffic_handler, root, "minute-traffic", file_glob)
    return read_totals(spark, tables, "minute_traffic").select(
        "feed", "minute", "n_lines", "n_rejected", "n_messages", "value_bytes"
    )


def term_doc_freq_handler(spark: SparkSession, lines: DataFrame, epoch: int, tables: Tables) -> None:
    messages = ingest.envelope_messages(lines)
    tf = term_frequencies(messages, ["line_id", "msg_key"], "feature1", ["batch_time"])
    partial = tf.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"), F.sum("tf").alias("count"), F.min("batch_time").alias("first_batch"))
    maintain_totals(spark, tables, "term_stats", partial, epoch, ["term"], merge={"first_batch": F.min})


def term_doc_freq_query(
    spark: SparkSession, feed_folder: str, file_glob: str = "*.parquet", root: str | None = None
) -> DataFrame:
    """Per term over all batches seen: occurrences, messages holding it and its first batch."""
    tables = run_feed(spark, feed_folder, term_doc_freq_handler, root, "term-stats", file_glob)
    return read_totals(spark, tables, "term_stats").select("term", "count", "doc_freq", "first_batch")


# ---------------------------------------------------------------- late line alerts


def late_alerts_handler(spark: SparkSession, lines: DataFrame, epoch: int, tables: Tables) -> None:
    write_epoch(ingest.late_lines(lines), tables, "alerts", epoch)


def late_alerts_query(
    spark: SparkSession, feed_folder: str, file_glob: str = "*.parquet", root: str | None = None
) -> DataFrame:
    """An alert row for each line processed more than a minute after it was received."""
    tables = run_feed(spark, feed_folder, late_alerts_handler, root, "late-alerts", file_glob)
    return spark.read.parquet(tables.path("alerts")).select("line_id", "feed", "batch_time", "received_at", "lag_seconds")


# ---------------------------------------------------------------- saved model on the stream


def saved_model_handler(saved: DataFrame, terms: DataFrame, model_id: int) -> Handler:
    """Predictions and per-batch confusion counts of a frozen model, loaded once for the query."""

    def handle(spark: SparkSession, lines: DataFrame, epoch: int, tables: Tables) -> None:
        predictions = saved_models.predict(ingest.messages_of_distinct_lines(lines), saved, terms, model_id)
        write_epoch(predictions, tables, "predictions", epoch)
        written = spark.read.schema(predictions.schema).parquet(tables.epoch_path("predictions", epoch))
        labelled = saved_models.labelled_predictions(written)
        positive_label = F.col("label") == 1.0
        positive_pred = F.col("prediction") == 1.0
        partial = labelled.groupBy("batch_time").agg(
            F.count(F.lit(1)).alias("n_scored"),
            F.count_if(positive_label & positive_pred).alias("tp"),
            F.count_if(~positive_label & positive_pred).alias("fp"),
            F.count_if(positive_label & ~positive_pred).alias("fn"),
            F.count_if(~positive_label & ~positive_pred).alias("tn"),
        )
        maintain_totals(spark, tables, "batch_scores", partial, epoch, ["batch_time"])
        append_score_log(spark, tables, lines.select("batch_time").distinct(), epoch)

    return handle


def append_score_log(spark: SparkSession, tables: Tables, batches: DataFrame, epoch: int) -> None:
    """Append this epoch's console-log lines (banner, then scores or 'No Data') for the batches it touched.

    The log is the epoch parts in order; a replayed epoch rewrites its own part.
    """
    totals = read_totals(spark, tables, "batch_scores").join(batches, "batch_time", "left_semi")
    scores = totals.select("batch_time", "n_scored", "tp", "fp", "fn", "tn", *score_columns("n_scored"))
    entries = saved_models.batch_log_entries(batches, scores)
    lines = entries.select("batch_time", F.posexplode(F.array("banner", "body")).alias("_pos", "line"))
    (
        lines.orderBy("batch_time", "_pos")
        .coalesce(1)
        .select("line")
        .write.mode("overwrite")
        .text(tables.epoch_path("score_log", epoch))
    )


def _frozen_model(spark: SparkSession, data_dir: str, model_id: int | None) -> tuple[DataFrame, DataFrame, int]:
    saved = read_input_table(spark, data_dir, "saved_models")
    if model_id is None:
        model_id = saved.agg(F.min("model_id")).first()[0]
    terms = read_input_table(spark, data_dir, "model_terms").where(F.col("model_id") == model_id).cache()
    saved = saved.where(F.col("model_id") == model_id).cache()
    return saved, terms, model_id


def saved_model_query(
    spark: SparkSession, data_dir: str, model_id: int | None = None, root: str | None = None
) -> Tables:
    saved, terms, model_id = _frozen_model(spark, data_dir, model_id)
    handler = saved_model_handler(saved, terms, model_id)
    return run_feed(spark, data_dir, handler, root, "saved-model", "feed_lines.parquet")


def saved_model_batch_scores(spark: SparkSession, tables: Tables) -> DataFrame:
    totals = read_totals(spark, tables, "batch_scores")
    return totals.select("batch_time", "n_scored", "tp", "fp", "fn", "tn", *score_columns("n_scored"))


# ---------------------------------------------------------------- refit per batch on the stream


def refit_handler(model_names: list[str], test_share: float) -> Handler:
    """Land messages and status; refit every trainable batch the epoch touched on all its messages."""

    def handle(spark: SparkSession, lines: DataFrame, epoch: int, tables: Tables) -> None:
        batch_status_handler(spark, lines, epoch, tables)
        write_epoch(ingest.envelope_messages(lines), tables, "messages", epoch)
        write_epoch(ingest.rejected_lines(lines), tables, "rejects", epoch)
        touched = lines.select("batch_time").distinct()
        messages = (
            spark.read.parquet(tables.path("messages"))
            .where(F.col("epoch") <= epoch)
            .join(touched, "batch_time", "left_semi")
            .drop("epoch")
        )
        prepared = refit.prepare(messages, test_share, models.SPLIT_SEED, f"{tables.root}/_work/epoch={epoch}")
        if not prepared.plan:
            return
        results = refit.fit_batches(spark, prepared, model_names)
        results.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(refit.BATCH_KEY).parquet(tables.path("scores"))

    return handle


def refit_query(
    spark: SparkSession,
    feed_folder: str,
    model_names: list[str],
    test_share: float,
    file_glob: str = "*.parquet",
    root: str | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Run the refit stream to the end; returns (batch status, per batch and model results)."""
    handler = refit_handler(model_names, test_share)
    tables = run_feed(spark, feed_folder, handler, root, "refit", file_glob, checkpoint, max_files)
    status = read_totals(spark, tables, "status").select(
        "batch_time", "n_lines", "n_rejected", "n_messages", "n_spam", "n_ham", "status"
    )
    scores_path = tables.path("scores")
    if exists(spark, scores_path):
        results = spark.read.parquet(scores_path).drop("epoch")
    else:
        results = spark.createDataFrame([], refit.RESULT_SCHEMA)
    return status, results
