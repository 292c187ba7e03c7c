"""Lookups of a poll log: an attempt-1 try and the tries that follow it for the same run and place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obslake.functions.columns import lookup_succeeded


def number_lookups(attempts: DataFrame) -> DataFrame:
    """Add ``lookup_no``: 1 for the first lookup of a (run, place), 2 for the next, and so on.

    A lookup is a try with ``attempt = 1`` plus the tries of the same run and place that follow it in
    ``started_at`` order (ties: ``attempt_id``) up to the next attempt-1 try. Tries before a place's first
    attempt-1 try in a run get 0: they belong to no lookup. The window is per (run, place), which stays
    small: a run polls each place once, or a few times when retried.
    """
    w = (
        Window.partitionBy("run_id", "entity_id")
        .orderBy("started_at", "attempt_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return attempts.withColumn("lookup_no", F.sum((F.col("attempt") == 1).cast("int")).over(w))


def lookup_table(attempts: DataFrame) -> DataFrame:
    """One row per (run, place, lookup number): its first start time, tries, outcome and last try.

    Rows with ``lookup_no = 0`` gather the tries that belong to no lookup; callers filter on
    ``is_lookup``. The group-by keeps the (run, place) partitioning of the window, so it adds no shuffle.
    """
    numbered = number_lookups(attempts)
    last = F.struct(F.col("started_at"), F.col("attempt_id"))
    return numbered.groupBy("run_id", "entity_id", "lookup_no").agg(
        F.min("started_at").alias("started_at"),
        F.count(F.lit(1)).alias("tries"),
        F.max(lookup_succeeded("status", "error")).alias("succeeded"),
        F.max_by(F.col("status"), last).alias("last_status"),
        F.max_by(F.col("error"), last).alias("last_error"),
    ).withColumn("is_lookup", F.col("lookup_no") > 0)
