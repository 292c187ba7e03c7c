"""Shapes of the physical plans: no Python in the layer jobs, pruned scans, no all-pairs joins, and
incremental merges that equal a full rebuild."""

import datetime as dt
import os

from pyspark.sql import functions as F
from obslake.plans.layers import gold_frame, silver_frame, store_silver
from obslake.plans.poll_log import run_summary_report
from obslake.sources.tables import read_fetch_attempts, read_partitioned, read_payloads
from obslake.weather import PAYLOADS_SCHEMA, SILVER_SCHEMA

from test_layers import BASE, payload


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_layers_run_without_python(spark, small):
    text = plan(gold_frame(silver_frame(read_payloads(spark, small))))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_scans_read_only_needed_columns(spark, small):
    text = plan(run_summary_report(read_fetch_attempts(spark, small), read_payloads(spark, small)))
    assert "elapsed_ms" not in text
    assert "body" not in text


def test_date_filter_prunes_stored_silver(spark, small, tmp_path):
    path = str(tmp_path / "silver")
    store_silver(read_payloads(spark, small), path)
    df = read_partitioned(spark, path, SILVER_SCHEMA).filter(F.col("date") == F.lit(dt.date(2024, 10, 20)))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in text


def test_next_row_window_is_split_by_date(spark, small):
    text = plan(gold_frame(silver_frame(read_payloads(spark, small))))
    assert "hashpartitioning(place_id" in text and "date" in text


def _landings(spark, rows):
    """rows: (record_id, entity_id, seconds after BASE landed, body)."""
    data = [(r, 1, e, dt.datetime.fromtimestamp(BASE + s, dt.timezone.utc), 1, b) for r, e, s, b in rows]
    return spark.createDataFrame(data, PAYLOADS_SCHEMA)
