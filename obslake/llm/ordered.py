"""Ranks of rows in a global order, without a window over a whole group.

The table is dealt by ranges of its order and sorted within them, so each slice knows its rows' places. A group's
rank is the place within its slice plus the group's rows in the slices before: one small row for each slice and
group. A group that holds much of the table spreads over many slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obslake.llm.stored import stored


def ranked(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``df`` with ``rank`` (from 0) of each row among those of its ``group`` by ``order``, nulls first, and
    ``total``, the group's rows. ``group`` must not be null; rows equal in ``order`` are ranked as they come."""
    rows = stored(
        df.repartitionByRange(group, *order).sortWithinPartitions(group, *order).select("*", F.spark_partition_id().alias("_slice"), F.monotonically_increasing_id().alias("_place")),
        "ordered",
    )
    slices = rows.groupBy("_slice", group).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    own = Window.partitionBy(group)
    before = own.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("_slice", group, (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_rows").over(own).alias("total"))
    return rows.join(slices, ["_slice", group]).withColumn("rank", F.col("_place") + F.col("_shift")).drop("_slice", "_place", "_shift")
