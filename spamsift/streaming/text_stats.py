"""Distinct terms and message lengths for any stretch of the feed, from one small stored summary per minute.

A summary holds the number of messages and two mergeable sketches: HyperLogLog for distinct terms (standard error
0.8%) and KLL for lengths (rank error 0.4%).  New and late lines change the summaries of their own minutes only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spamsift.functions.text import terms, text_length
from spamsift.operators import ingest
from spamsift.streaming.jobs import maintain_totals
from spamsift.streaming.landing import Tables

TERM_PRECISION = 14
LENGTH_PRECISION = 800
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
SUMMARIES = "minute_summaries"
DAY = 1440


def _joined_lengths(column: str):
    return F.kll_merge_agg_bigint(column, F.lit(LENGTH_PRECISION))


def minute_summaries(messages: DataFrame) -> DataFrame:
    """One summary per minute of batch time: n_messages, and the sketches ``terms`` and ``lengths``."""
    text = F.col("feature1")
    occurrences = messages.select(
        F.date_trunc("minute", "batch_time").alias("minute"), text_length(text).cast("long").alias("length"), F.posexplode_outer(terms(text)).alias("place", "term")
    )
    once = F.coalesce("place", F.lit(0)) == 0
    return occurrences.groupBy("minute").agg(
        F.count_if(once).alias("n_messages"),
        F.hll_sketch_agg("term", TERM_PRECISION).alias("terms"),
        F.kll_sketch_agg_bigint(F.when(once, F.col("length")), F.lit(LENGTH_PRECISION)).alias("lengths"),
    )


def summaries_handler(spark: SparkSession, lines: DataFrame, epoch: int, tables: Tables) -> None:
    partial = minute_summaries(ingest.messages_of_distinct_lines(lines))
    maintain_totals(spark, tables, SUMMARIES, partial, epoch, ["minute"], merge={"terms": F.hll_union_agg, "lengths": _joined_lengths})


def trailing_stats(summaries: DataFrame, span: int = 60) -> DataFrame:
    """Per minute with messages: what the ``span`` minutes that end with it held.

    Summaries are dealt to blocks of a day or more; the last ``span`` minutes of a block also go to the next one.
    """
    number = (F.unix_seconds("minute") / 60).cast("long")
    length = max(span, DAY)
    block = F.floor(F.col("number") / length)
    numbered = summaries.withColumn("number", number)
    blocks = F.when(F.col("number") % length > length - span, F.array(block, block + 1)).otherwise(F.array(block))
    dealt = numbered.withColumn("own", block).withColumn("block", F.explode(blocks))
    trail = Window.partitionBy("block").orderBy("number").rangeBetween(1 - span, 0)
    joined = dealt.select(
        "minute",
        (F.col("own") == F.col("block")).alias("own"),
        F.sum("n_messages").over(trail).alias("n_messages"),
        F.hll_sketch_estimate(F.hll_union_agg("terms").over(trail)).alias("approx_terms"),
        _joined_lengths("lengths").over(trail).alias("lengths"),
    )
    quantiles = [F.kll_sketch_get_quantile_bigint("lengths", F.lit(q).cast("double")).cast("int").alias(name) for name, q in QUANTILES.items()]
    return joined.where("own").select("minute", "n_messages", "approx_terms", *quantiles)
