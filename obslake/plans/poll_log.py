"""Reports over the poll log (``fetch_attempts``) and the landing: run outcomes, failures, error trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.functions.columns import lookup_succeeded, redact_appid, status_class, utc_date
from obslake.operators.lookups import lookup_table
from obslake.plans.reports import QUANTILE_ACCURACY
from obslake.sources.tables import read_fetch_attempts, read_payloads


def run_counts(attempts: DataFrame) -> DataFrame:
    """Per run: earliest start, lookups, succeeded, failed and tries (all of the run's rows)."""
    lk = lookup_table(attempts)
    return (
        lk.groupBy("run_id")
        .agg(
            F.min("started_at").alias("started_at"),
            F.count_if(F.col("is_lookup")).alias("lookups"),
            F.count_if(F.col("is_lookup") & F.col("succeeded")).alias("succeeded"),
            F.sum("tries").alias("tries"),
        )
        .withColumn("failed", F.col("lookups") - F.col("succeeded"))
        .select("run_id", "started_at", "lookups", "succeeded", "failed", "tries")
    )


def run_summary_report(attempts: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per run of the poll log: lookups attempted, succeeded and failed, tries, and payloads written
    (distinct landed records of the run, late uploads included)."""
    written = payloads.groupBy("run_id").agg(F.countDistinct("record_id").alias("written"))
    return (
        run_counts(attempts)
        .join(written, "run_id", "left")
        .withColumn("written", F.coalesce(F.col("written"), F.lit(0)))
    )


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_summary_report(read_fetch_attempts(spark, tables_dir), read_payloads(spark, tables_dir))


def failed_lookups_report(attempts: DataFrame) -> DataFrame:
    """Every lookup that failed after its tries, with its last status and an error text without the key."""
    lk = lookup_table(attempts)
    return lk.filter(F.col("is_lookup") & ~F.col("succeeded")).select(
        "run_id",
        "entity_id",
        "started_at",
        "tries",
        "last_status",
        redact_appid("last_error").alias("last_error"),
    )


def failed_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failed_lookups_report(read_fetch_attempts(spark, tables_dir))


def redacted_errors_report(attempts: DataFrame) -> DataFrame:
    """The error log (tries with an error) with every appid value replaced by REDACTED."""
    return attempts.filter(F.col("error").isNotNull()).select(
        "attempt_id", "run_id", "entity_id", "status", redact_appid("error").alias("error_redacted")
    )


def redact_error_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return redacted_errors_report(read_fetch_attempts(spark, tables_dir))


def attempts_histogram_report(attempts: DataFrame) -> DataFrame:
    """Per number of tries a lookup took: lookups and how many of them succeeded."""
    lk = lookup_table(attempts).filter(F.col("is_lookup"))
    return lk.groupBy(F.col("tries").cast("int").alias("tries")).agg(
        F.count(F.lit(1)).alias("lookups"), F.count_if(F.col("succeeded")).alias("succeeded")
    )


def attempts_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attempts_histogram_report(read_fetch_attempts(spark, tables_dir))


def failure_rates_report(attempts: DataFrame) -> DataFrame:
    """Per polled place: lookups, failed lookups, failure rate and tries (all its rows)."""
    lk = lookup_table(attempts)
    per_place = lk.groupBy("entity_id").agg(
        F.count_if(F.col("is_lookup")).alias("lookups"),
        F.count_if(F.col("is_lookup") & ~F.col("succeeded")).alias("failed"),
        F.sum("tries").alias("tries"),
    )
    return per_place.filter(F.col("lookups") > 0).select(
        "entity_id",
        "lookups",
        "failed",
        (F.col("failed") / F.col("lookups")).cast("double").alias("failure_rate"),
        "tries",
    )


def place_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failure_rates_report(read_fetch_attempts(spark, tables_dir))


def errors_by_day_report(attempts: DataFrame) -> DataFrame:
    """Per UTC day and status class: tries, failed tries and distinct places polled."""
    return attempts.groupBy(
        utc_date(F.col("started_at")).alias("day"), status_class("status").alias("status_class")
    ).agg(
        F.count(F.lit(1)).alias("tries"),
        F.count_if(~lookup_succeeded("status", "error")).alias("failed_tries"),
        F.countDistinct("entity_id").alias("entities"),
    )


def errors_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return errors_by_day_report(read_fetch_attempts(spark, tables_dir))


def latency_quantiles_report(attempts: DataFrame) -> DataFrame:
    """Per status class: tries and approximate 50th, 95th and 99th percentiles of try latency."""
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    per_class = attempts.groupBy(status_class("status").alias("status_class")).agg(
        F.count(F.lit(1)).alias("tries"), q.alias("_q")
    )
    return per_class.select(
        "status_class",
        "tries",
        F.col("_q")[0].cast("int").alias("p50_ms"),
        F.col("_q")[1].cast("int").alias("p95_ms"),
        F.col("_q")[2].cast("int").alias("p99_ms"),
    )


def approx_poll_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latency_quantiles_report(read_fetch_attempts(spark, tables_dir))
