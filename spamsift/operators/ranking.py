"""Exact top-k per group without sorting a whole large group in one task.

Phase one ranks inside (group, salt) slices and keeps each slice's best ``k``;
any row of the group's top ``k`` is in its slice's top ``k``, so phase two only
ranks at most ``salts * k`` candidates per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spamsift.session import checkpointed


def top_k(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    k: int,
    rank_name: str = "rank",
    salt_on: Column | None = None,
    salts: int = 16,
) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order_cols`` and number them from 1.

    ``order_cols`` must make the order total (end with a unique tie-break) so the
    result does not depend on partitioning.  ``salt_on`` is a column that spreads
    a group's rows evenly (for instance a hash of the tie-break key).
    """
    if salt_on is not None and salts > 1:
        sliced = df.withColumn("_slice", F.pmod(F.xxhash64(salt_on), F.lit(salts)))
        slice_window = Window.partitionBy(*group_cols, "_slice").orderBy(*order_cols)
        df = (
            sliced.withColumn("_slice_rank", F.row_number().over(slice_window))
            .where(F.col("_slice_rank") <= k)
            .drop("_slice", "_slice_rank")
        )
    window = Window.partitionBy(*group_cols).orderBy(*order_cols) if group_cols else Window.orderBy(*order_cols)
    return df.withColumn(rank_name, F.row_number().over(window)).where(F.col(rank_name) <= k)


def with_sums_before(df: DataFrame, order: list[str], columns: dict[str, str], groups: list[str] = ()) -> DataFrame:
    """Add to each row the sums of ``columns`` over the rows before it in its group, named by their values.

    ``order`` must be unique within a group.  Rows are dealt to ranges of the order, so only a range is
    sorted at once; one sum per group and range carries over.  The ranges are checkpointed, since dealing
    them anew may cut them elsewhere.
    """
    groups = list(groups)
    dealt = checkpointed(df.repartitionByRange(*groups, *order).withColumn("_range", F.spark_partition_id()))
    per_range = dealt.groupBy(*groups, "_range").agg(*[F.sum(c).alias(c) for c in columns])
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(*groups, "_range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}_offset") for c in columns])
    within = Window.partitionBy(*groups, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = dealt.join(offsets, [*groups, "_range"])
    sums = [(F.col(f"_{c}_offset") + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(name) for c, name in columns.items()]
    return joined.select(*df.columns, *sums)
