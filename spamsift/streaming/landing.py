"""Exactly-once landing of the line stream and the micro-batch runner.

The feed is read as a stream of lines with an explicit schema and handled in
micro-batches by ``foreachBatch``.  Each micro-batch (epoch) first lands the
lines whose ``line_id`` no earlier epoch landed, as partition ``epoch=<n>`` of
the landed-lines table; copies inside the epoch collapse to one row, and copies
from earlier epochs are found through a key table partitioned by batch hour.  Every
output a handler writes is either an epoch partition or a key partition
recomputed from landed data, always overwritten, so a replayed epoch (after a
restart from the checkpoint) rewrites the same rows and nothing is lost or
counted twice.  Epochs are processed one at a time by Spark, in order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spamsift.session import apply_defaults, is_folder, path_exists
from spamsift.sources.tables import FEED_LINES

EPOCH = "epoch"


def read_feed_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    schema: T.StructType = FEED_LINES,
) -> DataFrame:
    """The feed as a stream of lines: Parquet files in ``folder`` matching ``file_glob``, explicit schema."""
    apply_defaults(spark)
    if is_folder(spark, f"{folder}/{file_glob}"):
        # A table of several part files is a folder of its own.
        folder, file_glob = f"{folder}/{file_glob}", "*.parquet"
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Raw lines from a TCP socket (not replayable: exactly-once does not hold)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


@dataclass(frozen=True)
class Tables:
    """Folder layout of one streaming job's output tables."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def epoch_path(self, name: str, epoch: int) -> str:
        return f"{self.root}/{name}/{EPOCH}={epoch}"


def write_epoch(df: DataFrame, tables: Tables, name: str, epoch: int) -> None:
    """Write ``df`` as partition ``epoch`` of table ``name``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(tables.epoch_path(name, epoch))


def read_table(spark: SparkSession, tables: Tables, name: str, schema=None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(tables.path(name))


def exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


HOUR = "hour"
KEYS_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField(HOUR, T.LongType()), T.StructField(EPOCH, T.LongType())]
)


def _hour(batch_time):
    return F.floor(F.unix_seconds(batch_time) / 3600).cast("long")


def land_lines(spark: SparkSession, batch: DataFrame, epoch: int, tables: Tables) -> DataFrame:
    """Land the lines of ``batch`` whose line_id no earlier epoch landed; return them.

    Copies of a line_id are identical in every column, batch time included, so
    only earlier keys of the batch hours this batch touches can match.  Landed
    keys are kept in a small table partitioned by (hour, epoch); each epoch reads
    just its hours' partitions, so the work per epoch does not grow with the
    length of the stream.
    """
    incoming = batch.select(*[f.name for f in FEED_LINES.fields]).distinct().withColumn(HOUR, _hour(F.col("batch_time")))
    hours = [row[HOUR] for row in incoming.select(HOUR).distinct().collect()]
    keys_path = tables.path("line_keys")
    if hours and exists(spark, keys_path):
        earlier = (
            spark.read.schema(KEYS_SCHEMA)
            .option("basePath", keys_path)
            .parquet(keys_path)
            .where(F.col(HOUR).isin(hours) & (F.col(EPOCH) < epoch))
            .select("line_id", HOUR)
        )
        new = incoming.join(earlier, ["line_id", HOUR], "left_anti")
    else:
        new = incoming
    write_epoch(new.drop(HOUR), tables, "lines", epoch)
    landed = spark.read.schema(FEED_LINES).parquet(tables.epoch_path("lines", epoch))
    (
        landed.select("line_id", _hour(F.col("batch_time")).alias(HOUR), F.lit(epoch).cast("long").alias(EPOCH))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(HOUR, EPOCH)
        .parquet(keys_path)
    )
    return landed


Handler = Callable[[SparkSession, DataFrame, int, Tables], None]


def run(
    spark: SparkSession,
    stream: DataFrame,
    handler: Handler,
    tables: Tables,
    checkpoint: str,
    available_now: bool = True,
    trigger_seconds: int = 1,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the stream: land each micro-batch exactly once, then call ``handler`` on its new lines.

    ``available_now`` processes what is there and stops (bounded runs and
    back-fills); otherwise micro-batches start every ``trigger_seconds``.
    """

    def each_batch(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        new_lines = land_lines(spark, batch, epoch, tables)
        handler(spark, new_lines, epoch, tables)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds"
    )
    return writer.start()


def run_to_end(spark: SparkSession, stream: DataFrame, handler: Handler, tables: Tables, checkpoint: str) -> None:
    """Process everything available now and wait for the stream to finish."""
    query = run(spark, stream, handler, tables, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
