"""Score lists in the console logs of running drivers, followed live.

A driver's log grows at its end, and a score list may still be open when a micro-batch ends.  So each
run keeps the line of its last opening bracket, with what was counted before it, and the next
micro-batch reads the stored lines from there on.  A line that comes later than lines after it makes its
run be read again from the start.  Each micro-batch adds its rows and says from which number on they
replace earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.operators import score_logs
from spamsift.session import checkpointed
from spamsift.sources.tables import RUN_LOGS
from spamsift.streaming.carried import overwrite_partitions
from spamsift.streaming.landing import Tables, exists, read_feed_stream, write_epoch

STATE = "run_id bigint, from_line bigint, opens bigint, lists bigint, batch_time timestamp"
SCORES = "run_id bigint, batch_no bigint, pos int, batch_time timestamp, accuracy double, precision double, recall double, f1 double"
FIRST_LINE = -(2**62)


def _starts(new: DataFrame, tables: Tables) -> DataFrame:
    """Where to read each touched run from, and what was counted before."""
    spark, path = new.sparkSession, tables.path("state")
    known = spark.read.schema(STATE).parquet(path) if exists(spark, path) else spark.createDataFrame([], STATE)
    first = new.groupBy("run_id").agg(F.min("line_no").alias("first_line"))
    joined = first.join(known, "run_id", "left")
    goes_on = F.col("first_line") >= F.col("from_line")
    zero = {"from_line": FIRST_LINE, "opens": 0, "lists": 0}
    values = [F.when(goes_on, F.col(c)).otherwise(F.lit(value).cast("long")).alias(c) for c, value in zero.items()]
    return checkpointed(joined.select("run_id", *values, F.when(goes_on, F.col("batch_time")).alias("batch_time")))


def follow_logs(batch: DataFrame, epoch: int, tables: Tables) -> None:
    """Store the lines of one micro-batch and write the score lists that they add or change."""
    spark = batch.sparkSession
    kept = batch.select("run_id", "line_no", "line").withColumn("epoch", F.lit(epoch).cast("long"))
    overwrite_partitions(kept, tables.path("lines"), "run_id", "epoch")
    if not exists(spark, tables.path("lines")):
        return
    stored = spark.read.schema(kept.schema).parquet(tables.path("lines")).where(F.col("epoch") <= epoch)
    starts = _starts(stored.where(F.col("epoch") == epoch), tables)
    lines = stored.join(starts.select("run_id", "from_line"), "run_id").where(F.col("line_no") >= F.col("from_line"))
    lines = checkpointed(lines.select("run_id", "line_no", "line").distinct())
    before = starts.select("run_id", "opens", "lists", F.col("batch_time").alias("earlier_time"))
    groups = score_logs.bracket_groups(lines).join(before.select("run_id", "opens"), "run_id")
    groups = checkpointed(groups.withColumn("pos", (F.col("pos") + F.col("opens")).cast("int")).drop("opens"))
    times = score_logs.batch_times(lines).withColumnRenamed("line_no", "start_line")
    lists = score_logs.running_count(score_logs.parse_groups(groups), "pos", F.lit(True), "batch_no")
    lists = checkpointed(lists.join(times, ["run_id", "start_line"]).join(before, "run_id").select(
        "run_id", (F.col("batch_no") + F.col("lists")).alias("batch_no"), "pos", F.coalesce("batch_time", "earlier_time").alias("batch_time"), *score_logs.SCORES, "start_line"
    ))
    write_epoch(lists.drop("start_line"), tables, "scores", epoch)
    write_epoch(score_logs.reject_groups(groups), tables, "rejected_groups", epoch)
    write_epoch(starts.select("run_id", "opens", "lists"), tables, "replaced", epoch)
    last = groups.groupBy("run_id").agg(F.max("start_line").alias("start_line"))
    settled = last.join(groups.select("run_id", "pos", F.col("start_line").alias("line")), "run_id").where(F.col("line") == F.col("start_line"))
    settled = settled.groupBy("run_id", "start_line").agg((F.min("pos") - 1).cast("long").alias("opens"))
    counted = settled.join(lists.select("run_id", "pos"), "run_id", "left").groupBy("run_id", "start_line", "opens").agg(F.count_if(F.col("pos") <= F.col("opens")).alias("new"))
    state = counted.join(before.drop("opens"), "run_id").join(times, ["run_id", "start_line"])
    state = state.select("run_id", F.col("start_line").alias("from_line"), "opens", (F.col("lists") + F.col("new")).alias("lists"), F.coalesce("batch_time", "earlier_time").alias("batch_time"))
    quiet = starts.join(state, "run_id", "left_anti")  # no bracket yet
    overwrite_partitions(state.unionByName(quiet), tables.path("state"), "run_id")


def current(spark: SparkSession, tables: Tables, name: str, number: str, counted: str) -> DataFrame:
    """Rows of table ``name`` that no later micro-batch replaced; ``counted`` says up to which ``number`` it kept them."""
    rows, replaced = (spark.read.parquet(tables.path(n)) for n in (name, "replaced"))
    later = Window.partitionBy("run_id").orderBy("epoch").rowsBetween(1, Window.unboundedFollowing)
    kept = replaced.select("run_id", "epoch", F.min(counted).over(later).alias("kept"))
    return rows.join(kept, ["run_id", "epoch"]).where(F.col("kept").isNull() | (F.col(number) <= F.col("kept"))).drop("kept", "epoch")


def run_scores(spark: SparkSession, tables: Tables) -> DataFrame:
    """Numbered score lists of all runs so far, with the time of the batch that printed each."""
    if not exists(spark, tables.path("scores")):
        return spark.createDataFrame([], SCORES)
    return current(spark, tables, "scores", "batch_no", "lists").select("run_id", "batch_no", "pos", "batch_time", *score_logs.SCORES)


def follow(spark: SparkSession, folder: str, file_glob: str, tables: Tables, checkpoint: str, max_files: int | None = None) -> None:
    """Read all log lines there are now; a later call with the same ``checkpoint`` goes on."""
    stream = read_feed_stream(spark, folder, file_glob, max_files, RUN_LOGS)
    writer = stream.writeStream.foreachBatch(lambda batch, epoch: follow_logs(batch, epoch, tables))
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
