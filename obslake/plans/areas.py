"""Areas of rain across neighbouring places and hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.functions.columns import epoch_seconds, is_wet
from obslake.operators.components import connected_components
from obslake.operators.nearest import near_places
from obslake.plans.layers import silver_stored_once
from obslake.sources.tables import stored_once

NEAR_KM = 40.0
HOUR_S = 3600


def rain_areas_report(silver: DataFrame, near_km: float = NEAR_KM) -> DataFrame:
    """One row per area of rain: when it began and ended, its first place (the smallest id of its first hour), how many
    places and wet hours it had, the most places wet in one hour, and its strongest rain.

    A wet hour is a place and clock hour with rain. Wet hours belong to one area if a chain leads from one to the
    other whose neighbours are at most an hour and ``near_km`` apart. Places without a position are near no other.
    """
    wet = silver.filter(is_wet("rain_1h")).groupBy("place_id", F.floor(epoch_seconds("timestamp") / HOUR_S).alias("hour")).agg(F.max("rain_1h").alias("rain"))
    wet = stored_once(wet.select("place_id", "hour", "rain", F.monotonically_increasing_id().alias("id")), "wet-hours")
    positions = silver.groupBy("place_id").agg(F.max_by(F.struct("latitude", "longitude"), "timestamp").alias("at")).select("place_id", "at.*")
    near = stored_once(near_places(positions, near_km), "near-places")
    # Each wet hour meets its own and its neighbours' of the same hour and the next one.
    reach = near.unionByName(positions.select("place_id", F.col("place_id").alias("other_id")))
    asking = wet.join(reach, "place_id").select("id", "other_id", F.explode(F.expr("array(hour, hour + 1)")).alias("hour"))
    there = wet.select(F.col("place_id").alias("other_id"), "hour", F.col("id").alias("other"))
    links = asking.join(there, ["other_id", "hour"]).filter("id <> other").select(F.col("id").alias("a"), F.col("other").alias("b"))
    roots = connected_components(links)
    member = stored_once(wet.join(roots, wet["id"] == roots["node"], "left").select("place_id", "hour", "rain", F.coalesce("root", "id").alias("area")), "areas")
    hours = member.groupBy("area", "hour").agg(F.min("place_id").alias("first_place_id"), F.count("*").alias("places"), F.max("rain").alias("rain"))
    areas = hours.groupBy("area").agg(
        F.min(F.struct("hour", "first_place_id")).alias("first"),
        F.max("hour").alias("last_hour"),
        F.sum("places").alias("wet_hours"),
        F.max("places").alias("peak_places"),
        F.max("rain").alias("peak_rain"),
    )
    reached = member.select("area", "place_id").distinct().groupBy("area").agg(F.count("*").alias("places"))
    start = lambda hour: F.timestamp_seconds(F.col(hour) * HOUR_S)
    return areas.join(reached, "area").select(
        start("first.hour").alias("first_hour"), "first.first_place_id", start("last_hour").alias("last_hour"), "places", "wet_hours", "peak_places", "peak_rain"
    )


def rain_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow areas of rain across places and hours."""
    return rain_areas_report(silver_stored_once(spark, tables_dir))
