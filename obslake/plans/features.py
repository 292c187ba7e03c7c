"""Features of the rain classifier: each observation with its place's recent past and its neighbour's rain.

A feature of an observation comes from rows at or before its own time only, so later landings never change it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.functions.columns import epoch_seconds, is_wet, not_nan
from obslake.operators.labeling import label_next_row
from obslake.operators.nearest import nearest_places
from obslake.operators.series import with_next
from obslake.plans.layers import silver_stored_once, stored_silver
from obslake.session import run_folder
from obslake.sources.tables import read_partitioned, write_partitioned
from obslake.weather import GOLD_SCHEMA

DAY_S, HOUR_S = 86400, 3600
RAIN_PAST_S = 6 * HOUR_S
PRESSURE_PAST_S = 3 * HOUR_S

KEPT = ["place_id", "timestamp", "temp", "pressure", "humidity", "cloud_cover", "wind_speed", "rain_1h", "hour"]
PAST = {"prev_rain_1h": T.DoubleType(), "prev_gap_s": T.LongType(), "max_rain_6h": T.DoubleType(), "pressure_change_3h": T.IntegerType(), "dry_s": T.LongType()}
FEATURES_SCHEMA = T.StructType([*[GOLD_SCHEMA[c] for c in KEPT], *[T.StructField(c, t) for c, t in PAST.items()], GOLD_SCHEMA["rain_label"], GOLD_SCHEMA["date"]])


def with_recent_past(observations: DataFrame) -> DataFrame:
    """Add what a place's rows up to each observation tell: the previous rain and the seconds since it, the most rain of
    six hours, the change of pressure in three hours, and the seconds since it last rained.

    All windows share one shuffle by place and UTC day, so a busy place is many tasks. Rows of a day's last six
    hours are copied into the next day's windows; what lies further back (the row before a long gap, the last rain)
    comes from a small table with one row per place and day.
    """
    timed = observations.withColumn("_t", epoch_seconds("timestamp")).withColumn("_own", F.floor(F.col("_t") / DAY_S))
    wet_at = F.when(is_wet("rain_1h"), F.col("_t"))
    days = timed.groupBy("place_id", "_own").agg(F.max(F.struct("_t", "rain_1h")).alias("last"), F.max(wet_at).alias("wet"))
    by_day = Window.partitionBy("place_id").orderBy("_own")
    earlier = days.select(
        "place_id", F.col("_own").alias("_day"), F.lag("last").over(by_day).alias("_last"), F.max("wet").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("_wet")
    )
    spread = timed.withColumn("_day", F.explode(F.sequence("_own", F.floor((F.col("_t") + RAIN_PAST_S) / DAY_S))))
    w = Window.partitionBy("place_id", "_day").orderBy("_t")
    seen = spread.withColumns(
        {
            "_before": F.lag(F.struct("_t", "rain_1h")).over(w),
            "max_rain_6h": F.max(not_nan("rain_1h")).over(w.rangeBetween(-RAIN_PAST_S, 0)),
            "_pressure": F.first("pressure", ignorenulls=True).over(w.rangeBetween(-PRESSURE_PAST_S, -1)),
            "_rained": F.max(wet_at).over(w.rowsBetween(Window.unboundedPreceding, 0)),
        }
    ).filter("_day = _own")
    met = seen.join(earlier, ["place_id", "_day"], "left").withColumn("_before", F.coalesce("_before", "_last"))
    return met.select(
        *observations.columns,
        F.col("_before.rain_1h").alias("prev_rain_1h"),
        (F.col("_t") - F.col("_before._t")).alias("prev_gap_s"),
        "max_rain_6h",
        (F.col("pressure") - F.col("_pressure")).alias("pressure_change_3h"),
        (F.col("_t") - F.coalesce("_rained", "_wet")).alias("dry_s"),
    )


def gold_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classifier's feature table, stored by date: every observation whose next one is known, with its label, its
    measures and its place's recent past. The next rain itself, which gives the label, is left out."""
    root = run_folder(spark, "gold_features")
    gold = label_next_row(stored_silver(spark, tables_dir, root))
    features = with_recent_past(gold).filter(F.col("rain_next_hour").isNotNull()).select(*FEATURES_SCHEMA.names)
    path = os.path.join(root, "features")
    write_partitioned(features, path, ["date"])
    return read_partitioned(spark, path, FEATURES_SCHEMA).select(*FEATURES_SCHEMA.names)


def with_neighbour_rain(silver: DataFrame) -> DataFrame:
    """Every observation's key with the nearest other place, and that place's latest rain of the hour before it.

    A neighbour's row counts from its own time until the next one, for an hour at most, so each observation meets one
    row or none. They meet by place and clock hour: a busy neighbour is many groups.
    """
    latest = silver.groupBy("place_id").agg(F.max_by(F.struct("latitude", "longitude"), "timestamp").alias("at")).select("place_id", "at.*")
    rows = silver.select("place_id", "timestamp", epoch_seconds("timestamp").alias("t"), "rain_1h", "date")
    series = with_next(rows, ["place_id"], "t", {"next_t": "t"}, bucket="date")
    until = F.least(F.col("next_t") - 1, F.col("t") + HOUR_S)  # least skips a null
    spans = series.select(
        F.col("place_id").alias("neighbour_id"), F.col("timestamp").alias("neighbour_ts"), F.col("rain_1h").alias("neighbour_rain_1h"), F.col("t").alias("since"), until.alias("until")
    )
    spans = spans.withColumn("clock_hour", F.explode(F.expr(f"sequence(since div {HOUR_S}, until div {HOUR_S})")))
    asking = rows.select("place_id", "timestamp", "t").join(nearest_places(latest), "place_id", "left").withColumn("clock_hour", F.expr(f"t div {HOUR_S}"))
    met = asking.alias("a").join(spans.alias("s"), F.expr("a.neighbour_id = s.neighbour_id and a.clock_hour = s.clock_hour and t between since and until"), "left")
    return met.select("place_id", "timestamp", "a.neighbour_id", "distance_km", "neighbour_ts", "neighbour_rain_1h")


def neighbour_rain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each observation the latest rain at the nearest other place, which its own series can't tell."""
    return with_neighbour_rain(silver_stored_once(spark, tables_dir))
