"""Approximate reports against exact answers, and the classifier's held-out quality."""

import math

from pyspark.sql import functions as F

from obslake.plans import classifier, poll_log, reports
from obslake.plans.layers import silver_of
from obslake.sources.tables import read_fetch_attempts


def _rank_ok(values, q, got, slack=0.01):
    """``got`` must be one of ``values`` whose 1-based rank lies within slack * n of ceil(q * n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack * n


def test_distinct_places_within_five_percent(spark, medium):
    silver = silver_of(spark, medium)
    exact = {r.date: r.n for r in silver.groupBy("date").agg(F.countDistinct("place_id").alias("n")).collect()}
    for r in reports.approx_distinct_places_by_day(spark, medium).collect():
        assert abs(r.places_approx - exact[r.date]) <= 0.05 * exact[r.date]


def test_measure_quantiles_within_rank_error(spark, medium):
    silver = silver_of(spark, medium).select("place_id", "temp", "wind_speed").collect()
    temps, winds = {}, {}
    for r in silver:
        if r.temp is not None:
            temps.setdefault(r.place_id, []).append(r.temp)
        if r.wind_speed is not None:
            winds.setdefault(r.place_id, []).append(r.wind_speed)
    for r in reports.approx_measure_quantiles(spark, medium).collect():
        assert r.temp_rows == len(temps.get(r.place_id, []))
        assert _rank_ok(temps[r.place_id], 0.5, r.temp_p50)
        assert _rank_ok(temps[r.place_id], 0.9, r.temp_p90)
        assert _rank_ok(winds[r.place_id], 0.9, r.wind_p90)


def test_latency_quantiles_within_rank_error(spark, medium):
    rows = read_fetch_attempts(spark, medium).select("status", "elapsed_ms").collect()
    by_class = {}
    for r in rows:
        c = "none" if r.status is None else f"{r.status // 100}xx"
        by_class.setdefault(c, []).append(r.elapsed_ms)
    for r in poll_log.approx_poll_latency_quantiles(spark, medium).collect():
        vals = by_class[r.status_class]
        assert r.tries == len(vals)
        for q, got in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            assert _rank_ok(vals, q, got)


def test_classifier_held_out_quality(spark, medium):
    scored = classifier.rain_classifier_train(spark, medium)
    assert scored.filter(F.col("timestamp") < F.lit("2024-11-04")).count() == 0
    assert scored.filter((F.col("p_rain") < 0) | (F.col("p_rain") > 1)).count() == 0
    assert classifier.area_under_roc(scored) >= 0.82


def test_classifier_scores_latest_observations(spark, medium):
    scored = classifier.rain_classifier_score(spark, medium)
    latest = reports.latest_observation_report(silver_of(spark, medium)).select("place_id", "rain_1h")
    means = {
        r.wet: r.p
        for r in scored.join(latest, "place_id")
        .filter(F.col("rain_1h") >= 0)
        .groupBy((F.col("rain_1h") > 0).alias("wet"))
        .agg(F.avg("p_rain").alias("p"))
        .collect()
    }
    if True in means and False in means:
        assert means[True] > means[False]
    assert scored.select("place_id").distinct().count() == scored.count()
