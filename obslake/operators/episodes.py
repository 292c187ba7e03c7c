"""Runs in per-key time series: rain episodes and frozen-time streaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslake.operators.series import carry_forward_max


def label_runs(df: DataFrame, keys: Sequence[str], order: str, start: Column, member: Column, bucket: str) -> DataFrame:
    """Give every member row of a run ``_run``: the ``order`` value of the run's first row.

    ``start`` marks the rows that open a run and ``member`` the rows that belong to one (a start is always
    a member). A member row belongs to the latest start at or before it, found as a running maximum split
    by ``bucket`` (see ``carry_forward_max``), so a key with many rows never becomes one task.
    """
    marked = df.withColumn("_start", F.when(start, F.col(order)))
    labelled = carry_forward_max(marked, keys, order, "_start", "_run", bucket)
    return labelled.withColumn("_run", F.when(member, F.col("_run"))).drop("_start")
