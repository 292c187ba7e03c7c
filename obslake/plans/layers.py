"""Bronze-to-silver and silver-to-gold jobs.

The ``*_frame`` functions are unevaluated plans over DataFrames; the ``store_*`` functions write a layer; the
jobs of ``(spark, tables_dir)`` read the input tables, store their layer in a new run folder under the
session's checkpoint folder and return the stored table read back.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from obslake.operators.labeling import label_next_row, label_within
from obslake.operators.normalize import (
    dedup_observations,
    parsed_landings,
    to_silver_columns,
    valid_observation,
)
from obslake.session import run_folder
from obslake.sources.tables import read_partitioned, read_payloads, write_partitioned
from obslake.weather import GOLD_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA

log = logging.getLogger(__name__)


@dataclass
class SilverReport:
    """What a silver build read and rejected, measured during its write."""

    landings: int
    rejected: int


def silver_frame(payloads: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Silver from payload envelopes: landing-latest, parse, keep valid keys, de-duplicate.

    With an ``observation``, the landing rows considered and the rows rejected for a missing id or time are
    counted while the plan runs, without a second pass over the data.
    """
    parsed = parsed_landings(payloads)
    if observation is not None:
        parsed = parsed.observe(
            observation,
            F.count(F.lit(1)).alias("landings"),
            F.count_if(~valid_observation()).alias("rejected"),
        )
    candidates = to_silver_columns(parsed.filter(valid_observation()))
    return dedup_observations(candidates).select(*SILVER_COLUMNS)


def store_silver(payloads: DataFrame, path: str, dynamic: bool = False) -> SilverReport:
    """Build silver and store it as Parquet partitioned by event ``date``, replacing the whole table."""
    obs = Observation("silver_build")
    write_partitioned(silver_frame(payloads, obs), path, ["date"], dynamic=dynamic)
    metrics = obs.get
    report = SilverReport(landings=int(metrics.get("landings", 0)), rejected=int(metrics.get("rejected", 0)))
    log.info("silver stored at %s: %d landings, %d rejected", path, report.landings, report.rejected)
    return report


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, SILVER_SCHEMA).select(*SILVER_COLUMNS)


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, GOLD_SCHEMA).select(*[f.name for f in GOLD_SCHEMA.fields])


def gold_frame(silver: DataFrame, unknown: str = "negative") -> DataFrame:
    return label_next_row(silver, unknown=unknown)


def store_gold(silver: DataFrame, path: str, unknown: str = "negative") -> None:
    """Label silver and store gold partitioned by ``date``, replacing the whole table."""
    write_partitioned(gold_frame(silver, unknown), path, ["date"])


# Jobs over a folder of input tables.


def build_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the silver table of ``payloads`` and return it read back."""
    root = run_folder(spark, "silver")
    path = os.path.join(root, "silver")
    store_silver(read_payloads(spark, tables_dir), path)
    return read_silver(spark, path)


def stored_silver(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Store silver of the tables under ``root/silver`` and return it read back."""
    path = os.path.join(root, "silver")
    store_silver(read_payloads(spark, tables_dir), path)
    return read_silver(spark, path)


def build_gold_layers(spark: SparkSession, tables_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Store silver under ``root``, label the stored copy and store gold beside it; return both read back."""
    silver = stored_silver(spark, tables_dir, root)
    path = os.path.join(root, "gold")
    store_gold(silver, path)
    return silver, read_gold(spark, path)


def build_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store silver, then label it from the stored copy and store gold; return gold read back."""
    return build_gold_layers(spark, tables_dir, run_folder(spark, "gold"))[1]


def known_gold_layers(spark: SparkSession, tables_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Store silver and gold without unknown labels under ``root``; return both read back."""
    silver = stored_silver(spark, tables_dir, root)
    path = os.path.join(root, "gold")
    store_gold(silver, path, unknown="drop")
    return silver, read_gold(spark, path)


def gold_drop_unknown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold without each place's last row (the rows with no later observation to label them from)."""
    return known_gold_layers(spark, tables_dir, run_folder(spark, "gold_known"))[1]


def time_bounded_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold labelled by the rain reported 30 to 90 minutes later; rows without such a follower dropped."""
    root = run_folder(spark, "gold_bounded")
    silver = stored_silver(spark, tables_dir, root)
    path = os.path.join(root, "gold")
    write_partitioned(label_within(silver), path, ["date"])
    return read_gold(spark, path)


def silver_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver of the tables as a plan, for reports that read silver without storing it."""
    return silver_frame(read_payloads(spark, tables_dir))


def gold_of(spark: SparkSession, tables_dir: str, unknown: str = "negative") -> DataFrame:
    """Gold of the tables, labelled from silver stored once in a run folder (labelling reads silver in
    two passes, and a stored table spares parsing the payloads twice)."""
    return gold_frame(silver_stored_once(spark, tables_dir), unknown)


def silver_stored_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver of the tables written once to a new run folder and read back, for reports that read silver
    in several passes: each pass then scans only the Parquet columns it needs."""
    return stored_silver(spark, tables_dir, run_folder(spark, "silver_once"))
