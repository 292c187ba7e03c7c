"""Reports over the silver and gold tables: coverage, climatology, episodes, snapshots and checks.

Each report has a ``*_report(silver or gold, ...) -> DataFrame`` form over any table with the layer's
columns, and a job of ``(spark, tables_dir)`` that derives the layer from the input tables.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obslake.functions.columns import (
    epoch_seconds,
    is_wet,
    local_wall_clock_text,
    not_nan,
    utc_date_of_epoch,
    utc_hour_start,
)
from obslake.operators.episodes import label_runs
from obslake.operators.normalize import dedup_observations, keep_latest, silver_candidates
from obslake.operators.series import with_previous
from obslake.plans.layers import build_gold_layers, gold_of, silver_of, silver_stored_once
from obslake.session import run_folder
from obslake.sources.tables import read_payloads, read_places
from obslake.weather import RAIN, SILVER_COLUMNS

# Reports over gold.


def label_balance_report(gold: DataFrame) -> DataFrame:
    """Per event date: rows, rows labelled rain and no_rain, distinct places and rows with no next value."""
    return gold.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("rain_label") == RAIN).alias("rain_rows"),
        F.count_if(F.col("rain_label") != RAIN).alias("no_rain_rows"),
        F.countDistinct("place_id").alias("places"),
        F.count_if(F.col("rain_next_hour").isNull()).alias("unknown_next"),
    )


def label_balance_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_balance_report(gold_of(spark, tables_dir))


def transition_report(gold: DataFrame) -> DataFrame:
    """Per place: (now, next) dry/wet pair counts and the accuracy of forecasting "same as now".

    Only rows with a next value count; a rain amount of NaN counts as wet, as in the label.
    """
    known = gold.filter(F.col("rain_next_hour").isNotNull()).select(
        "place_id",
        F.coalesce(F.col("rain_1h") > 0, F.lit(False)).alias("now_wet"),
        (F.col("rain_label") == RAIN).alias("next_wet"),
    )
    counts = known.groupBy("place_id").agg(
        F.count_if(~F.col("now_wet") & ~F.col("next_wet")).alias("dry_dry"),
        F.count_if(~F.col("now_wet") & F.col("next_wet")).alias("dry_wet"),
        F.count_if(F.col("now_wet") & ~F.col("next_wet")).alias("wet_dry"),
        F.count_if(F.col("now_wet") & F.col("next_wet")).alias("wet_wet"),
    )
    total = F.col("dry_dry") + F.col("dry_wet") + F.col("wet_dry") + F.col("wet_wet")
    return counts.withColumn(
        "persistence_accuracy", ((F.col("dry_dry") + F.col("wet_wet")) / total).cast("double")
    )


def rain_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transition_report(gold_of(spark, tables_dir))


# Reports over silver.


def observation_gaps_report(silver: DataFrame) -> DataFrame:
    """Per place: row count and the min, max and mean spacing in seconds between consecutive observations,
    and how many gaps exceed two hours."""
    t = silver.select("place_id", "date", epoch_seconds(F.col("timestamp")).alias("_t"))
    gaps = with_previous(t, ["place_id"], "_t", {"_pt": "_t"}, bucket="date").withColumn(
        "_gap", F.col("_t") - F.col("_pt")
    )
    return gaps.groupBy("place_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("_gap").cast("bigint").alias("min_gap_s"),
        F.max("_gap").cast("bigint").alias("max_gap_s"),
        F.avg("_gap").cast("double").alias("mean_gap_s"),
        F.count_if(F.col("_gap") > 7200).alias("gaps_over_2h"),
    )


def observation_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return observation_gaps_report(silver_stored_once(spark, tables_dir))


def hourly_coverage_report(silver: DataFrame) -> DataFrame:
    """Per place and UTC day: observations, distinct hours covered and hours missing out of 24."""
    return (
        silver.groupBy("place_id", "date")
        .agg(F.count(F.lit(1)).alias("observations"), F.countDistinct("hour").cast("int").alias("hours_covered"))
        .withColumn("missing_hours", (F.lit(24) - F.col("hours_covered")).cast("int"))
    )


def hourly_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_coverage_report(silver_of(spark, tables_dir))


def rain_by_hour_report(silver: DataFrame) -> DataFrame:
    """Per UTC hour of day: rows, wet rows, wet share and mean rain (NaN amounts left out)."""
    return (
        silver.groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(is_wet("rain_1h")).alias("wet_rows"),
            F.avg(not_nan("rain_1h")).alias("mean_rain"),
        )
        .withColumn("wet_share", (F.col("wet_rows") / F.col("rows")).cast("double"))
        .select("hour", "rows", "wet_rows", "wet_share", "mean_rain")
    )


def rain_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rain_by_hour_report(silver_of(spark, tables_dir))


def daily_summary_report(silver: DataFrame) -> DataFrame:
    """Per place and day: temperature range and mean, summed rain (NaN left out, 0.0 if none), top wind."""
    return silver.groupBy("place_id", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        F.avg("temp").alias("mean_temp"),
        F.coalesce(F.sum(not_nan("rain_1h")), F.lit(0.0)).alias("rain_sum"),
        F.max("wind_speed").alias("max_wind"),
    )


def place_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_summary_report(silver_of(spark, tables_dir))


EPISODE_MAX_GAP_S = 7200


def rain_episodes_report(silver: DataFrame, max_gap_s: int = EPISODE_MAX_GAP_S) -> DataFrame:
    """Rain episodes: maximal runs of consecutive wet observations of a place, each at most ``max_gap_s``
    after the one before; a dry observation or a longer gap ends the run."""
    base = silver.select(
        "place_id",
        "date",
        "timestamp",
        "rain_1h",
        epoch_seconds(F.col("timestamp")).alias("_t"),
        is_wet("rain_1h").alias("_wet"),
    )
    prev = with_previous(base, ["place_id"], "_t", {"_pt": "_t", "_pwet": "_wet"}, bucket="date")
    continues = F.coalesce(F.col("_pwet") & ((F.col("_t") - F.col("_pt")) <= max_gap_s), F.lit(False))
    runs = label_runs(prev, ["place_id"], "_t", F.col("_wet") & ~continues, F.col("_wet"), "date")
    return (
        runs.filter(F.col("_run").isNotNull())
        .groupBy("place_id", "_run")
        .agg(
            F.min("timestamp").alias("start_ts"),
            F.max("timestamp").alias("end_ts"),
            F.count(F.lit(1)).alias("rows"),
            F.sum("rain_1h").alias("rain_sum"),
            F.max("rain_1h").alias("peak_rain"),
        )
        .drop("_run")
    )


def rain_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rain_episodes_report(silver_stored_once(spark, tables_dir))


def latest_observation_report(silver: DataFrame) -> DataFrame:
    """Each place's most recent observation, all columns unchanged."""
    return keep_latest(silver, ["place_id"], [F.col("timestamp").desc()]).select(*SILVER_COLUMNS)


def latest_observation_per_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_observation_report(silver_of(spark, tables_dir))


STALE_AFTER_S = 24 * 3600


def stale_places_report(places: DataFrame, silver: DataFrame, stale_after_s: int = STALE_AFTER_S) -> DataFrame:
    """Catalog places whose latest observation under their own id is older than the newest observation of
    all minus ``stale_after_s``, or that have none.

    The newest observation time is a scalar subquery, evaluated once, not a join.
    """
    last_seen = silver.groupBy("place_id").agg(F.max("timestamp").alias("last_seen"))
    newest = silver.select(F.max(epoch_seconds(F.col("timestamp")))).scalar()
    cutoff = F.timestamp_seconds(newest - F.lit(stale_after_s))
    joined = places.select("place_id", "name").join(last_seen, "place_id", "left")
    return joined.filter(F.col("last_seen").isNull() | (F.col("last_seen") < cutoff)).select(
        "place_id", "name", "last_seen"
    )


def stale_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stale_places_report(read_places(spark, tables_dir), silver_stored_once(spark, tables_dir))


def rain_extent_report(silver: DataFrame) -> DataFrame:
    """Per UTC clock hour: distinct places reporting, distinct places reporting rain, and their share."""
    return (
        silver.withColumn("hour_start", utc_hour_start(F.col("timestamp")))
        .groupBy("hour_start")
        .agg(
            F.countDistinct("place_id").alias("places"),
            F.countDistinct(F.when(is_wet("rain_1h"), F.col("place_id"))).alias("wet_places"),
        )
        .withColumn("wet_share", (F.col("wet_places") / F.col("places")).cast("double"))
    )


def rain_extent_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rain_extent_report(silver_of(spark, tables_dir))


def wettest_places_report(silver: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` places by summed rain (NaN left out), ties to the smaller place_id, with the name of
    each place's latest row and its rank.

    The ranking is a top-k (each task keeps its best ``top`` before the merge), never a global sort.
    """
    per_place = silver.groupBy("place_id").agg(
        F.coalesce(F.sum(not_nan("rain_1h")), F.lit(0.0)).alias("rain_sum"),
        F.max_by("place_name", "timestamp").alias("place_name"),
    )
    best = per_place.orderBy(F.col("rain_sum").desc(), F.col("place_id").asc()).limit(top)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("rain_sum").desc(), F.col("place_id").asc()))
    )
    return ranked.select("place_id", "place_name", "rain_sum", F.col("rank").cast("int"))


def wettest_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wettest_places_report(silver_of(spark, tables_dir))


def lineage_report(payloads: DataFrame) -> DataFrame:
    """Each silver row's key with the landed record that survived landing-latest and de-duplication."""
    return dedup_observations(silver_candidates(payloads)).select(
        "place_id", "timestamp", "record_id", "entity_id", "run_id", "ingested_at"
    )


def silver_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lineage_report(read_payloads(spark, tables_dir))


LOCAL_ZONE = "Europe/London"


def local_time_collisions_report(silver: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Observations of one place that share a wall-clock time in ``zone`` (the repeated hour when clocks go
    back), which a conversion through local time would merge."""
    return (
        silver.withColumn("local_time", local_wall_clock_text(F.col("timestamp"), zone))
        .groupBy("place_id", "local_time")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .filter(F.col("rows") >= 2)
    )


def local_time_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return local_time_collisions_report(silver_of(spark, tables_dir))


def approx_places_report(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date: exact row count and a HyperLogLog++ estimate of distinct places (relative s.d. ``rsd``)."""
    return silver.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("place_id", rsd).cast("bigint").alias("places_approx"),
    )


def approx_distinct_places_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_places_report(silver_of(spark, tables_dir))


# Rank accuracy of the quantile sketches: the rank error is at most n / QUANTILE_ACCURACY, ten times
# tighter than a 1% rank error, while each group's sketch stays small when there are many groups.
QUANTILE_ACCURACY = 1000


def measure_quantiles_report(silver: DataFrame) -> DataFrame:
    """Per place: count of temperatures, their approximate median and 90th percentile, and the approximate
    90th percentile of wind speed. Quantile sketches merge map-side, so a busy place costs no more memory."""
    return silver.groupBy("place_id").agg(
        F.count("temp").alias("temp_rows"),
        F.percentile_approx("temp", 0.5, QUANTILE_ACCURACY).alias("temp_p50"),
        F.percentile_approx("temp", 0.9, QUANTILE_ACCURACY).alias("temp_p90"),
        F.percentile_approx("wind_speed", 0.9, QUANTILE_ACCURACY).alias("wind_p90"),
    )


def approx_measure_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measure_quantiles_report(silver_of(spark, tables_dir))


# Checks of a stored build.


class ReconcileError(RuntimeError):
    """Raised when silver and gold of one build disagree."""


def reconcile_report(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Per date in either table: silver and gold row counts, distinct silver places, gold rows with no next
    value, and whether the counts match."""
    s = silver.groupBy("date").agg(
        F.count(F.lit(1)).alias("silver_rows"), F.countDistinct("place_id").alias("places")
    )
    g = gold.groupBy("date").agg(
        F.count(F.lit(1)).alias("gold_rows"), F.count_if(F.col("rain_next_hour").isNull()).alias("null_next")
    )
    both = s.join(g, "date", "full_outer")
    return both.select(
        "date",
        F.coalesce("silver_rows", F.lit(0)).alias("silver_rows"),
        F.coalesce("gold_rows", F.lit(0)).alias("gold_rows"),
        F.coalesce("places", F.lit(0)).alias("places"),
        F.coalesce("null_next", F.lit(0)).alias("null_next"),
    ).withColumn("ok", F.col("silver_rows") == F.col("gold_rows"))


def reconcile_checked(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """The reconcile report; raises ``ReconcileError`` when a date's counts differ or the unknown labels are
    not exactly one per place."""
    report = reconcile_report(silver, gold)
    bad_dates = report.filter(~F.col("ok")).select("date").limit(5).collect()
    if bad_dates:
        raise ReconcileError(f"silver and gold row counts differ on {[r.date for r in bad_dates]}")
    places = silver.select("place_id").distinct().count()
    unknown = gold.filter(F.col("rain_next_hour").isNull()).count()
    if places != unknown:
        raise ReconcileError(f"{unknown} gold rows lack a next value, expected one per place ({places})")
    return report


def silver_gold_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store silver and gold, then check the stored pair."""
    root = run_folder(spark, "reconcile")
    silver, gold = build_gold_layers(spark, tables_dir, root)
    return reconcile_checked(silver, gold)


MEASURES = ["country", "latitude", "longitude", "cloud_cover", "temp", "pressure", "humidity", "wind_speed"]


def missing_measures_report(silver: DataFrame) -> DataFrame:
    """Per event date: silver rows and, per measure, how many rows lack it (the field was absent, null or
    of the wrong JSON type), to watch payload quality over time."""
    return silver.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(m).isNull()).alias(f"{m}_missing") for m in MEASURES],
    )


def missing_measures_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_measures_report(silver_of(spark, tables_dir))


STATE_MEASURES = ("temp", "pressure", "humidity", "cloud_cover", "wind_speed")


def hourly_series_report(silver: DataFrame) -> DataFrame:
    """One row per place and clock hour from its first observation to its last, without gaps.

    An hour without an observation repeats the last one's measures, nulls included, but not its rain, which
    tells of one hour only.
    """
    latest = F.max_by(F.struct("timestamp", *STATE_MEASURES, "rain_1h"), "timestamp").alias("row")
    hours = silver.groupBy("place_id", epoch_seconds(utc_hour_start("timestamp")).alias("seen_s")).agg(latest)
    hours = hours.withColumn("day", utc_date_of_epoch("seen_s"))
    spans = with_previous(hours, ["place_id"], "seen_s", {"before_s": "seen_s", "before": "row"}, bucket="day")
    # An observed hour stands for itself; the silent hours before it repeat the row before.
    silent = F.expr("if(seen_s - before_s > 3600, sequence(before_s + 3600, seen_s - 3600, 3600L), array())")
    filled = spans.select("place_id", F.explode(silent).alias("hour_s"), F.lit(False).alias("observed"), F.col("before").alias("row"))
    series = hours.select("place_id", F.col("seen_s").alias("hour_s"), F.lit(True).alias("observed"), "row").unionByName(filled)
    return series.select(
        "place_id",
        F.timestamp_seconds("hour_s").alias("hour_start"),
        "observed",
        F.col("row.timestamp").alias("observed_at"),
        *[F.col("row")[c].alias(c) for c in STATE_MEASURES],
        F.when(F.col("observed"), F.col("row.rain_1h")).alias("rain_1h"),
    )


def hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_series_report(silver_stored_once(spark, tables_dir))
