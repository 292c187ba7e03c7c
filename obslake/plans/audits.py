"""Audits of the landing: what silver sees, rejects, mistyped values, conflicts, identity and timing."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.functions.columns import (
    epoch_seconds,
    great_circle_km,
    ingest_date_key,
    ingest_hour_key,
    slug_name,
    utc_date,
)
from obslake.functions.json import is_json_object
from obslake.operators.audit import json_lines, mistyped_field_names, reject_reason
from obslake.operators.episodes import label_runs
from obslake.operators.normalize import (
    landing_latest,
    observation_fields,
    parse_json,
    parsed_landings,
    silver_candidates,
    valid_observation,
)
from obslake.operators.series import with_previous
from obslake.session import run_folder
from obslake.sources.tables import catalog_places, read_payloads, read_places
from obslake.weather import SILVER_COLUMNS, SILVER_KEY

log = logging.getLogger(__name__)

LANDING_COLUMNS = ["entity_id", "ingest_date", "ingest_hour", "record_id", "run_id", "ingested_at", "attempts", "body"]


def landing_latest_report(payloads: DataFrame) -> DataFrame:
    """The landing as an overwriting store would hold it: newest payload per place and ingest hour."""
    return landing_latest(payloads).select(*LANDING_COLUMNS)


def landing_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_latest_report(read_payloads(spark, tables_dir))


def parse_landing_report(payloads: DataFrame) -> DataFrame:
    """Typed, flat view of every landing-latest row, nothing dropped and no defaults applied."""
    return parsed_landings(payloads).select(
        "record_id",
        "entity_id",
        "ingested_at",
        "place_id",
        "place_name",
        "country",
        "latitude",
        "longitude",
        "dt",
        "timestamp",
        "cloud_cover",
        "temp",
        "pressure",
        "humidity",
        "wind_speed",
        F.col("rain_1h_read").alias("rain_1h"),
    )


def parse_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_landing_report(read_payloads(spark, tables_dir))


def rejects_frame(payloads: DataFrame) -> DataFrame:
    """Landing-latest rows that silver cannot use, each with its reason."""
    parsed = parsed_landings(payloads, lineage=("record_id", "entity_id", "ingested_at", "body"))
    with_reason = parsed.withColumn(
        "reason", reject_reason(F.col("body"), F.col("place_id"), F.col("timestamp"))
    )
    return with_reason.filter(F.col("reason").isNotNull()).select(
        "record_id", "entity_id", "ingested_at", "reason", "body"
    )


def reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the quarantine table of rejected landings (partitioned by reason) and, beside it, the count
    per reason (also logged); return the stored quarantine."""
    root = run_folder(spark, "quarantine")
    path = os.path.join(root, "rejects")
    rejects_frame(read_payloads(spark, tables_dir)).write.mode("overwrite").partitionBy("reason").parquet(path)
    stored = spark.read.parquet(path).select("record_id", "entity_id", "ingested_at", "reason", "body")
    counts_path = os.path.join(root, "reject_counts")
    stored.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")).coalesce(1).write.parquet(counts_path)
    for row in spark.read.parquet(counts_path).collect():
        log.info("quarantined %d rows: %s", row["rows"], row["reason"])
    return stored


def distinct_records(payloads: DataFrame) -> DataFrame:
    """One row per record_id; repeated deliveries are identical, so any copy serves. The aggregation keeps
    one copy per map task before the shuffle, however many copies a record has."""
    return payloads.dropDuplicates(["record_id"])


def mistyped_report(payloads: DataFrame) -> DataFrame:
    """Per numeric payload field: records whose value is present but of a type the field cannot hold,
    with the smallest such record_id."""
    records = distinct_records(payloads).select("record_id", "body")
    parsed = parse_json(records).filter(is_json_object("body"))
    flagged = parsed.select("record_id", F.explode(mistyped_field_names(F.col("p"), F.col("body"))).alias("field"))
    return flagged.groupBy("field").agg(
        F.count(F.lit(1)).alias("records"), F.min("record_id").alias("example_record_id")
    )


def mistyped_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mistyped_report(read_payloads(spark, tables_dir))


def dedup_conflicts_report(payloads: DataFrame) -> DataFrame:
    """Observation keys whose landings disagree on some other silver column, with the number of rows and
    distinct variants (null equals null, NaN equals NaN) and the landing time span."""
    candidates = silver_candidates(payloads)
    others = [c for c in SILVER_COLUMNS if c not in SILVER_KEY]
    grouped = candidates.groupBy(*SILVER_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.struct(*others)).alias("variants"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )
    return grouped.filter(F.col("variants") > 1)


def dedup_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_conflicts_report(read_payloads(spark, tables_dir))


def slug_collisions_report(places: DataFrame) -> DataFrame:
    """Catalog places whose landing file names (slugs) collide, with the colliding place ids."""
    return (
        places.select(slug_name("name").alias("slug"), "place_id")
        .groupBy("slug")
        .agg(F.countDistinct("place_id").alias("places"), F.sort_array(F.collect_set("place_id")).alias("place_ids"))
        .filter(F.col("places") >= 2)
    )


def slug_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slug_collisions_report(read_places(spark, tables_dir))


def provider_id_merges_report(payloads: DataFrame) -> DataFrame:
    """Provider place ids reported for two or more catalog places, which silver merges into one series."""
    records = observation_fields(parse_json(distinct_records(payloads)), keep=["record_id", "entity_id"])
    return (
        records.filter(F.col("place_id").isNotNull())
        .groupBy(F.col("place_id").alias("provider_id"))
        .agg(
            F.countDistinct("entity_id").alias("entities"),
            F.sort_array(F.collect_set("entity_id")).alias("entity_ids"),
            F.countDistinct("record_id").alias("records"),
        )
        .filter(F.col("entities") >= 2)
    )


def provider_id_merges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return provider_id_merges_report(read_payloads(spark, tables_dir))


DRIFT_KM = 1.0


def coord_drift_report(payloads: DataFrame, places: DataFrame, limit_km: float = DRIFT_KM) -> DataFrame:
    """Polled places whose reported coordinates lie more than ``limit_km`` from the catalog's, with the
    provider id of the farthest record (ties: lowest record_id).

    Records are first reduced to one row per (place, reported coordinates), combined map-side, so a place
    polled continuously adds a handful of rows to the join, not all its records.
    """
    records = observation_fields(parse_json(distinct_records(payloads)), keep=["record_id", "entity_id"]).filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    spots = records.groupBy("entity_id", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("record_id").alias("first_record"),
        F.min_by(F.col("place_id"), F.col("record_id")).alias("provider_id"),
    )
    catalog = places.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        F.col("place_id").alias("entity_id"), "lat", "lon"
    )
    matched = spots.join(catalog, "entity_id").withColumn(
        "km", great_circle_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    )
    farthest = F.struct(F.col("km"), -F.col("first_record"))
    per_place = matched.groupBy("entity_id").agg(
        F.sum("records").alias("records"),
        F.max("km").alias("max_km"),
        F.max_by(F.col("provider_id"), farthest).alias("provider_id"),
    )
    return per_place.filter(F.col("max_km") > limit_km)


def coord_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coord_drift_report(read_payloads(spark, tables_dir), read_places(spark, tables_dir))


def late_arrivals_report(payloads: DataFrame) -> DataFrame:
    """Per UTC ingest day: usable records, how many landed over an hour and over a day after their
    observation time, and the largest delay in whole seconds."""
    records = observation_fields(parse_json(distinct_records(payloads)), keep=["record_id", "ingested_at"])
    usable = records.filter(valid_observation()).withColumn(
        "lateness_s", epoch_seconds(F.col("ingested_at")) - F.col("dt")
    )
    return usable.groupBy(utc_date(F.col("ingested_at")).alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lateness_s") > 3600).alias("over_1h"),
        F.count_if(F.col("lateness_s") > 86400).alias("over_1d"),
        F.max("lateness_s").alias("max_lateness_s"),
    )


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrivals_report(read_payloads(spark, tables_dir))


def hour_fanout_report(payloads: DataFrame) -> DataFrame:
    """How many distinct ingest hours each observation key lands in, as a histogram."""
    candidates = silver_candidates(payloads)
    per_key = candidates.groupBy(*SILVER_KEY).agg(
        F.countDistinct("ingest_date", "ingest_hour").cast("int").alias("hours")
    )
    return per_key.groupBy("hours").agg(F.count(F.lit(1)).alias("observations"))


def bronze_hour_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hour_fanout_report(read_payloads(spark, tables_dir))


STREAK_MIN_LANDINGS = 3


def stale_observations_report(
    payloads: DataFrame, min_landings: int = STREAK_MIN_LANDINGS, prepared: bool = False
) -> DataFrame:
    """Station outages: runs of ``min_landings`` or more successive landings of a place (in landing order)
    that carry the same observation time. ``prepared`` says ``payloads`` already holds the usable,
    parsed landings (``silver_candidates``)."""
    candidates = payloads if prepared else silver_candidates(payloads)
    rows = candidates.select(
        "entity_id", "ingested_at", "record_id", "dt", "ingest_date", F.struct("ingested_at", "record_id").alias("_ord")
    )
    prev = with_previous(rows, ["entity_id"], "_ord", {"_pdt": "dt"}, bucket="ingest_date")
    start = F.col("_pdt").isNull() | (F.col("_pdt") != F.col("dt"))
    runs = label_runs(prev, ["entity_id"], "_ord", start, F.lit(True), "ingest_date")
    streaks = runs.groupBy("entity_id", "_run").agg(
        F.count(F.lit(1)).alias("landings"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
        F.first("dt").alias("dt"),
    )
    return streaks.filter(F.col("landings") >= min_landings).select(
        "entity_id", "first_ingested", F.timestamp_seconds("dt").alias("timestamp"), "landings", "last_ingested"
    )


def stale_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaks over the usable landings, which are stored once first: the streak search reads them in
    several passes."""
    path = os.path.join(run_folder(spark, "streaks"), "landings")
    silver_candidates(read_payloads(spark, tables_dir)).write.parquet(path)
    return stale_observations_report(spark.read.parquet(path), prepared=True)


def run_hour_spans_report(payloads: DataFrame) -> DataFrame:
    """Per ingest run: records landed, first and last landing time, and distinct UTC ingest hours."""
    records = distinct_records(payloads)
    return records.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
        F.countDistinct(ingest_date_key(F.col("ingested_at")), ingest_hour_key(F.col("ingested_at"))).alias(
            "ingest_hours"
        ),
    )


def run_hour_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_hour_spans_report(read_payloads(spark, tables_dir))


def json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct record's body decoded and re-encoded as one JSON line, non-ASCII unescaped."""
    return json_lines(read_payloads(spark, tables_dir))



def ingest_hour_volume_report(payloads: DataFrame) -> DataFrame:
    """Per UTC ingest hour: landed rows, distinct records, repeated deliveries (rows beyond the first copy
    of a record) and distinct places, to size the landing's hour partitions."""
    keyed = payloads.withColumns(
        {"ingest_date": ingest_date_key(F.col("ingested_at")), "ingest_hour": ingest_hour_key(F.col("ingested_at"))}
    )
    return (
        keyed.groupBy("ingest_date", "ingest_hour")
        .agg(
            F.count(F.lit(1)).alias("landings"),
            F.countDistinct("record_id").alias("records"),
            F.countDistinct("entity_id").alias("places"),
        )
        .withColumn("repeated", F.col("landings") - F.col("records"))
        .select("ingest_date", "ingest_hour", "landings", "records", "repeated", "places")
    )


def ingest_hour_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_hour_volume_report(read_payloads(spark, tables_dir))


def catalog_changes_report(old: DataFrame, new: DataFrame, payloads: DataFrame) -> DataFrame:
    """Places added, removed, renamed or moved between two catalogs, and when the landing last reported them.

    ``old`` may list a place several times; it is renamed or moved if none of its entries has the new name or
    position.
    """
    before = old.filter("place_id is not null").select("place_id", F.struct("name", "lat", "lon").alias("old"))
    after = new.select("place_id", F.struct("name", "lat", "lon").alias("new"))
    both = (
        before.join(after, "place_id", "full")
        .groupBy("place_id")
        .agg(
            F.expr("bool_or(old is not null)").alias("was"),
            F.expr("bool_or(new is not null)").alias("is"),
            F.expr("not bool_or(old.name <=> new.name)").alias("renamed"),
            F.expr("not bool_or(old.lat <=> new.lat and old.lon <=> new.lon)").alias("moved"),
            F.min("old.name").alias("old_name"),
            F.max("new.name").alias("new_name"),
        )
    )
    reported = observation_fields(parse_json(payloads), keep=["ingested_at"]).groupBy("place_id").agg(F.max("ingested_at").alias("last_reported"))
    kept = F.col("was") & F.col("is")
    return (
        both.filter("not was or not is or renamed or moved")
        .join(reported, "place_id", "left")
        .select(
            "place_id",
            F.expr("case when not was then 'added' when not is then 'removed' else 'changed' end").alias("change"),
            (kept & F.col("renamed")).alias("renamed"),
            (kept & F.col("moved")).alias("moved"),
            "old_name",
            "new_name",
            "last_reported",
        )
    )


def catalog_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_changes_report(catalog_places(spark, tables_dir), read_places(spark, tables_dir), read_payloads(spark, tables_dir))
