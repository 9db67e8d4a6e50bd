"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate (for example a document count) to every row.

    ``totals`` must be a global aggregate, so it has exactly one row and is
    broadcast; the join is an equi-join on a constant key, one output per input row.
    """
    key = "_totals_key"
    return df.withColumn(key, F.lit(1)).join(F.broadcast(totals.withColumn(key, F.lit(1))), key).drop(key)


def broadcast_if_at_most(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its row count.

    Runs one count job; beyond ``max_rows`` the table is left to a shuffle join.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


# Rows of model input per partition when an iterative fit repartitions its data.
ROWS_PER_PARTITION = 50_000


def sized_by_rows(df: DataFrame, n_rows: int, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Repartition ``df`` (holding ``n_rows`` rows) to one partition per ``rows_per_partition`` rows.

    Iterative fits run one job per iteration over every partition, so a small
    training set spread over many partitions pays the per-task cost each
    iteration; a large one keeps enough partitions to use the cluster.
    """
    partitions = max(1, -(-n_rows // rows_per_partition))
    return df.repartition(partitions)
