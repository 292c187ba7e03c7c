"""Change feeds: what a refresh changed in a stored layer, for downstream copies that apply only that."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.operators.changes import table_changes
from obslake.plans.layers import read_gold, read_silver, store_gold, store_silver
from obslake.session import run_folder
from obslake.sources.tables import read_partitioned, read_payloads, write_partitioned
from obslake.weather import GOLD_SCHEMA, SILVER_KEY

FEED_SCHEMA = T.StructType([*[GOLD_SCHEMA[c] for c in SILVER_KEY], T.StructField("change", T.StringType()), *[f for f in GOLD_SCHEMA if f.name not in SILVER_KEY]])
LAST_REFRESH = dt.datetime(2024, 11, 9, 7, 45, tzinfo=dt.timezone.utc)


def stored_gold(payloads: DataFrame, root: str) -> DataFrame:
    """Silver and gold of some landings stored under ``root``; gold read back."""
    spark, silver, gold = payloads.sparkSession, os.path.join(root, "silver"), os.path.join(root, "gold")
    store_silver(payloads, silver)
    store_gold(read_silver(spark, silver), gold)
    return read_gold(spark, gold)


def store_feed(old: DataFrame, new: DataFrame, path: str) -> DataFrame:
    """Store what differs between two versions of gold, by event date, and return it read back."""
    write_partitioned(table_changes(old, new, SILVER_KEY), path, ["date"])
    return read_partitioned(old.sparkSession, path, FEED_SCHEMA).select(*FEED_SCHEMA.names)


def gold_change_feed(spark: SparkSession, tables_dir: str, since: dt.datetime = LAST_REFRESH) -> DataFrame:
    """The inserts, updates and deletes that the landings from ``since`` on made in gold, stored as a table."""
    root, payloads = run_folder(spark, "gold_feed"), read_payloads(spark, tables_dir)
    old = stored_gold(payloads.filter(F.col("ingested_at") < F.lit(since)), os.path.join(root, "old"))
    return store_feed(old, stored_gold(payloads, os.path.join(root, "new")), os.path.join(root, "feed"))
