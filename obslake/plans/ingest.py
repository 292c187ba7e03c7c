"""Ingest: poll every catalog place, land the payloads, report failures and a summary; and the whole
ingest -> silver -> gold run.

A run stores its poll results once, failures included, under ``<root>/polls/run_id=<id>``; the landing,
the failure report and the summary are all read from that copy, so no action polls the provider twice.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.functions.columns import slug_name
from obslake.operators.normalize import landing_latest
from obslake.plans.layers import read_gold, read_silver, store_gold, store_silver
from obslake.sources.landing import PARTITION_FIELDS, land_raw, read_landing
from obslake.sources.polling import POLL_SCHEMA, RetryPolicy, Transport, poll

log = logging.getLogger(__name__)

# Landed envelopes: the payload text with its place, run, landing time and tries.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("slug", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("payload", T.StringType()),
    ]
)
ENVELOPE_LANDING_SCHEMA = T.StructType(ENVELOPE_SCHEMA.fields + PARTITION_FIELDS)


class EmptyCatalogError(ValueError):
    """Raised when there is no place to poll."""


@dataclass
class IngestSummary:
    attempted: int
    succeeded: int

    @property
    def failed(self) -> int:
        return self.attempted - self.succeeded


@dataclass
class IngestResult:
    summary: IngestSummary
    failures: DataFrame
    bronze: str


def bronze_path(root: str) -> str:
    return os.path.join(root, "bronze")


def ingest(
    spark: SparkSession,
    catalog: DataFrame,
    transport: Transport,
    root: str,
    run_id: int,
    ingested_at: dt.datetime | None = None,
    policy: RetryPolicy | None = None,
    parallelism: int | None = None,
) -> IngestResult:
    """Poll every place of ``catalog`` (``place_id``, ``name``, ``lat``, ``lon``, ...) and append each
    successful payload to ``<root>/bronze`` under its UTC ingest date and hour.

    ``ingested_at`` fixes the landing time of the run (for reruns and tests); by default each payload is
    stamped when it was fetched. Raises ``EmptyCatalogError`` on an empty catalog; one failed place never
    stops the others.
    """
    if catalog.isEmpty():
        raise EmptyCatalogError("the catalog has no places to poll")
    polls = os.path.join(root, "polls", f"run_id={run_id}")
    polled = poll(catalog, transport, policy, parallelism)
    polled.write.mode("overwrite").parquet(polls)
    stored = spark.read.schema(POLL_SCHEMA).parquet(polls)

    landed_at = F.lit(ingested_at).cast("timestamp") if ingested_at else F.col("fetched_at")
    slugs = catalog.select(F.col("place_id").alias("entity_id"), slug_name("name").alias("slug"))
    envelopes = (
        stored.filter(F.col("ok"))
        .join(slugs, "entity_id")
        .select(
            F.xxhash64(F.lit(run_id), F.col("entity_id"), landed_at).alias("record_id"),
            F.lit(run_id).cast("bigint").alias("run_id"),
            "entity_id",
            "slug",
            landed_at.alias("ingested_at"),
            F.col("tries").alias("attempts"),
            "payload",
        )
    )
    land_raw(envelopes, bronze_path(root))

    counts = stored.agg(F.count(F.lit(1)).alias("attempted"), F.count_if("ok").alias("succeeded")).first()
    summary = IngestSummary(attempted=int(counts["attempted"]), succeeded=int(counts["succeeded"] or 0))
    log.info("run %s: %d of %d places landed", run_id, summary.succeeded, summary.attempted)
    failures = stored.filter(~F.col("ok")).select("entity_id", "tries", "status", "error")
    return IngestResult(summary=summary, failures=failures, bronze=bronze_path(root))


def read_envelopes(spark: SparkSession, root: str) -> DataFrame:
    return read_landing(spark, bronze_path(root), ENVELOPE_LANDING_SCHEMA)


def envelopes_as_payloads(envelopes: DataFrame) -> DataFrame:
    """The landing in the shape of the payloads table, the input of silver."""
    return envelopes.select(
        "record_id", "run_id", "entity_id", "ingested_at", "attempts", F.col("payload").alias("body")
    )


def latest_landing(spark: SparkSession, root: str) -> DataFrame:
    """The landing resolved like an overwriting store: newest payload per place and ingest hour."""
    return landing_latest(envelopes_as_payloads(read_envelopes(spark, root)))


def refresh_layers(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Rebuild ``<root>/silver`` from the whole landing, then ``<root>/gold`` from the stored silver."""
    silver_path = os.path.join(root, "silver")
    store_silver(envelopes_as_payloads(read_envelopes(spark, root)), silver_path)
    silver = read_silver(spark, silver_path)
    gold_path = os.path.join(root, "gold")
    store_gold(silver, gold_path)
    return silver, read_gold(spark, gold_path)


def run_all(
    spark: SparkSession,
    catalog: DataFrame,
    transport: Transport,
    root: str,
    run_id: int,
    ingested_at: dt.datetime | None = None,
    policy: RetryPolicy | None = None,
    parallelism: int | None = None,
) -> DataFrame:
    """One scheduled run: ingest into the landing, then silver, then gold, each stored before the next
    starts, in one session. Returns the stored gold."""
    ingest(spark, catalog, transport, root, run_id, ingested_at, policy, parallelism)
    return refresh_layers(spark, root)[1]
