"""A store of landed lines: a Parquet table partitioned by batch hour that holds each ``line_id`` once.

Copies of a line are equal in every column, so only the hours that a merge touches can hold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spamsift.session import path_exists
from spamsift.sources.tables import FEED_LINES

COLUMNS = [field.name for field in FEED_LINES.fields]
STORED = T.StructType([*FEED_LINES.fields, T.StructField("hour", T.LongType())])


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], STORED)


def read(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the store; none if it is new."""
    return _stored(spark, path).select(COLUMNS)


def merge(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Add those of ``rows`` whose ``line_id`` the store lacks; the same rows again change nothing."""
    hour = F.floor(F.unix_seconds("batch_time") / 3600).cast("long")
    incoming = rows.select(*COLUMNS, hour.alias("hour")).distinct()
    hours = [r.hour for r in incoming.select("hour").distinct().collect()]
    known = _stored(spark, path).where(F.col("hour").isin(hours)).select("line_id", "hour")
    new = incoming.join(known, ["line_id", "hour"], "left_anti")
    new.hint("rebalance", "hour").write.mode("append").partitionBy("hour").parquet(path)
