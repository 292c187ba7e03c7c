"""Row operators that turn landed payload envelopes into flat, typed, de-duplicated observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.functions.columns import (
    epoch_to_timestamp,
    ingest_date_key,
    ingest_hour_key,
    path_safe_name,
    utc_date_of_epoch,
    utc_hour_of_epoch,
)
from obslake.functions.json import parse_whole
from obslake.weather import MEASURE_FIELDS, PAYLOAD_SCHEMA


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one whole row per ``keys``: the first row by ``order`` (give descending columns for "latest").

    Written as ``row_number() == 1`` so that Spark plans a group limit on both sides of the shuffle: each
    map task already drops all but its best row per key before anything is exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def with_ingest_keys(df: DataFrame, ts: str = "ingested_at") -> DataFrame:
    """Add the landing's folder keys: UTC ``ingest_date`` (yyyy-MM-dd) and ``ingest_hour`` (00-23)."""
    return df.withColumns({"ingest_date": ingest_date_key(F.col(ts)), "ingest_hour": ingest_hour_key(F.col(ts))})


def latest_first() -> list[Column]:
    """Order that puts the latest landing first: ``ingested_at`` then ``record_id``, both descending."""
    return [F.col("ingested_at").desc(), F.col("record_id").desc()]


def landing_latest(payloads: DataFrame, entity: str = "entity_id") -> DataFrame:
    """Resolve repeated landings like an overwriting file store: per entity and UTC ingest hour, keep the
    payload with the latest ``ingested_at`` (ties: highest ``record_id``).

    Bodies are not parsed here, so a broken body can win over an earlier good one, as it would on disk.
    """
    return keep_latest(with_ingest_keys(payloads), [entity, "ingest_date", "ingest_hour"], latest_first())


def parse_json_object(text: Column, schema: T.StructType = PAYLOAD_SCHEMA) -> Column:
    """Parse JSON text against a fixed schema: null unless the text is exactly one JSON object.

    A value of the wrong JSON type becomes null while its siblings are kept; NaN reads as NaN; fields
    outside the schema are ignored.
    """
    return parse_whole(text, schema)


def parse_json(df: DataFrame, column: str = "body", schema: T.StructType = PAYLOAD_SCHEMA, alias: str = "p") -> DataFrame:
    """Add ``alias``: the text column parsed as one JSON object against ``schema`` (see ``parse_json_object``)."""
    return df.withColumn(alias, parse_json_object(F.col(column), schema))


def observation_fields(parsed: DataFrame, alias: str = "p", keep: Sequence[str] = ()) -> DataFrame:
    """Flatten a parsed payload into typed observation columns, before any row is dropped.

    ``place_id`` is the payload ``id``, ``place_name`` its ``name`` as given, ``dt`` the epoch seconds,
    ``timestamp`` the event time (null when ``dt`` is null or outside years 1-9999) and ``rain_1h_read`` the
    rain field as read, null when absent. A null parent struct gives null children.
    """
    p = F.col(alias)
    cols = [F.col(c) for c in keep]
    cols += [
        p.getField("id").alias("place_id"),
        p.getField("name").alias("place_name"),
    ]
    for path, name in MEASURE_FIELDS:
        parent, child = path.split(".")
        cols.append(p.getField(parent).getField(child).alias(name))
    cols += [
        p.getField("dt").alias("dt"),
        epoch_to_timestamp(p.getField("dt")).alias("timestamp"),
        p.getField("rain").getField("1h").alias("rain_1h_read"),
    ]
    return parsed.select(*cols)


def valid_observation() -> Column:
    """Rows silver can use: a place id and an event time within years 1-9999."""
    return F.col("place_id").isNotNull() & F.col("timestamp").isNotNull()


def to_silver_columns(obs: DataFrame, rain_default: float = 0.0) -> DataFrame:
    """Finish observation rows as silver columns: default rain, path-safe name, UTC hour and date."""
    return obs.withColumns(
        {
            "rain_1h": F.coalesce(F.col("rain_1h_read"), F.lit(rain_default)).cast("double"),
            "place_name": path_safe_name(F.col("place_name")),
            "hour": utc_hour_of_epoch(F.col("dt")),
            "date": utc_date_of_epoch(F.col("dt")),
        }
    )


def parsed_landings(payloads: DataFrame, lineage: Sequence[str] = ("record_id", "entity_id", "run_id", "ingested_at")) -> DataFrame:
    """Landing-latest rows parsed against the payload schema, every row kept: the input of silver."""
    latest = landing_latest(payloads)
    return observation_fields(parse_json(latest), keep=[*lineage, "ingest_date", "ingest_hour"])


def silver_candidates(payloads: DataFrame) -> DataFrame:
    """Valid parsed landings in silver columns, with their lineage, before de-duplication."""
    obs = parsed_landings(payloads).filter(valid_observation())
    return to_silver_columns(obs)


def dedup_observations(candidates: DataFrame) -> DataFrame:
    """One row per ``(place_id, timestamp)``: the latest ``ingested_at``, then the highest ``record_id``."""
    return keep_latest(candidates, ["place_id", "timestamp"], latest_first())
