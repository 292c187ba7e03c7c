"""Neighbours in per-key time series (next and previous row), split by a time bucket.

A plain ``lead`` over ``Window.partitionBy(key)`` sends every row of a key to one task, so a place polled
continuously (or any key holding a large share of the rows) becomes one long task. Here the window is
partitioned by key *and* a time bucket (for example the event date). Only the first or last row of each
bucket needs a value from another bucket; it comes from a small table with one row per (key, bucket),
windowed over buckets and joined back on (key, bucket). The big side keeps the partitioning of its window,
so the join only shuffles the small table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _stitched(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Mapping[str, str],
    bucket: str | None,
    forward: bool,
    edges: DataFrame | None = None,
) -> DataFrame:
    shift = F.lead if forward else F.lag
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(order)
        return df.withColumns({out: shift(F.col(src)).over(w) for out, src in columns.items()})

    w = Window.partitionBy(*keys, bucket).orderBy(order)
    within = df.withColumns({out: shift(F.col(src)).over(w) for out, src in columns.items()})
    within = within.withColumn("_edge", shift(F.lit(1)).over(w).isNull())

    # One row per (key, bucket): the values of its first row (for "next") or last row (for "previous").
    pick = F.min_by if forward else F.max_by
    row = F.struct(*[F.col(src).alias(src) for src in sorted(set(columns.values()))])
    if edges is None:
        edge = df.groupBy(*keys, bucket).agg(pick(row, F.col(order)).alias("_row"))
    else:
        edge = edges.select(*keys, bucket, row.alias("_row"))
    wb = Window.partitionBy(*keys).orderBy(bucket)
    carry = edge.select(*keys, bucket, shift(F.col("_row")).over(wb).alias("_carry"))

    joined = within.join(carry, [*keys, bucket], "left")
    return joined.withColumns(
        {
            out: F.when(F.col("_edge"), F.col("_carry").getField(src)).otherwise(F.col(out))
            for out, src in columns.items()
        }
    ).drop("_edge", "_carry")


def with_next(
    df: DataFrame, keys: Sequence[str], order: str, columns: Mapping[str, str], bucket: str | None = None, heads: DataFrame | None = None
) -> DataFrame:
    """Add ``out = value of src on the key's next row`` in ascending ``order``; null on the last row.

    ``order`` must be unique within a key. ``bucket`` must be a non-decreasing function of ``order`` (a
    date of a timestamp, say); it only changes how the work is split, never the result.

    ``df`` may hold only some whole buckets if ``heads`` gives the first row of every (key, bucket) there is.
    """
    return _stitched(df, keys, order, columns, bucket, forward=True, edges=heads)


def with_previous(
    df: DataFrame, keys: Sequence[str], order: str, columns: Mapping[str, str], bucket: str | None = None
) -> DataFrame:
    """Add ``out = value of src on the key's previous row`` in ascending ``order``; null on the first row."""
    return _stitched(df, keys, order, columns, bucket, forward=False)


def carry_forward_max(
    df: DataFrame, keys: Sequence[str], order: str, value: str, out: str, bucket: str
) -> DataFrame:
    """Add ``out = max(value)`` over the key's rows up to and including the current one, split by bucket.

    Used to give every row the most recent start marker before it (a running "last start"): within a
    bucket it is a running max, and the max of all earlier buckets is carried in from a small per-bucket
    table.
    """
    w = Window.partitionBy(*keys, bucket).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = df.withColumn(out, F.max(F.col(value)).over(w))
    per_bucket = df.groupBy(*keys, bucket).agg(F.max(F.col(value)).alias("_bmax"))
    wb = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, bucket, F.max("_bmax").over(wb).alias("_carry"))
    joined = within.join(carry, [*keys, bucket], "left")
    return joined.withColumn(out, F.greatest(F.col(out), F.col("_carry"))).drop("_carry")
