"""Column expressions checked on small rows built here, odd values included."""

import datetime as dt
import math

from pyspark.sql import functions as F

from obslake.functions import columns as C


def test_path_safe_name_replaces_only_unsafe_characters(spark):
    names = [
        ("North End/Pier:2", "North_End_Pier_2"),
        ("a\\b", "a_b"),
        ("tab\there", "tab_here"),
        ("lf\ncr\rvt\x0bff\x0c", "lf_cr_vt_ff_"),
        ("Stow-on-the-Wold", "Stow-on-the-Wold"),
        ("no break", "no break"),
        ("Llanfair  double ", "Llanfair__double_"),
        ("Trefôn ŵ", "Trefôn_ŵ"),
        (None, None),
    ]
    df = spark.createDataFrame([(n,) for n, _ in names], "name string")
    got = [r[0] for r in df.select(C.path_safe_name("name")).collect()]
    assert got == [e for _, e in names]
    again = [r[0] for r in df.select(C.path_safe_name(C.path_safe_name("name"))).collect()]
    assert again == got


def test_slug_name_changes_only_plain_spaces_and_case(spark):
    names = [
        ("North End/Pier:2", "north_end/pier:2"),
        ("Upper Ford ", "upper_ford_"),
        ("No Break", "no break"),
        ("ŴYDDGRUG", "ŵyddgrug"),
    ]
    df = spark.createDataFrame([(n,) for n, _ in names], "name string")
    assert [r[0] for r in df.select(C.slug_name("name")).collect()] == [e for _, e in names]


def test_epoch_to_timestamp_guards_the_range(spark):
    vals = [1735768800, None, 10**15, -62135596800, -62135596801, 253402300799, 253402300800]
    df = spark.createDataFrame([(v,) for v in vals], "s bigint")
    nulls = [r[0] for r in df.select(C.epoch_to_timestamp("s").isNull()).collect()]
    assert nulls == [False, True, True, False, True, False, True]
    first = df.limit(1).select(C.epoch_to_timestamp("s")).first()[0]
    assert first == dt.datetime(2025, 1, 1, 22, 0)


def test_utc_calendar_keys_ignore_session_zone(spark):
    df = spark.createDataFrame([(1729989000,), (1729992600,), (-1,), (86399,)], "s bigint")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        rows = df.select(C.utc_date_of_epoch("s"), C.utc_hour_of_epoch("s")).collect()
        ts = df.select(F.timestamp_seconds("s").alias("t")).select(C.ingest_date_key("t"), C.ingest_hour_key("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [(r[0].isoformat(), r[1]) for r in rows] == [
        ("2024-10-27", 0),
        ("2024-10-27", 1),
        ("1969-12-31", 23),
        ("1970-01-01", 23),
    ]
    assert [tuple(r) for r in ts] == [("2024-10-27", "00"), ("2024-10-27", "01"), ("1969-12-31", "23"), ("1970-01-01", "23")]


def test_threshold_label_nan_is_positive_and_null_negative(spark):
    df = spark.createDataFrame([(0.5,), (0.0,), (-1.0,), (None,), (float("nan"),)], "v double")
    got = [r[0] for r in df.select(C.threshold_label("v", 0.0, "rain", "no_rain")).collect()]
    assert got == ["rain", "no_rain", "no_rain", "no_rain", "rain"]


def test_is_wet_excludes_nan_and_null(spark):
    df = spark.createDataFrame([(0.5,), (0.0,), (None,), (float("nan"),), (-0.1,)], "v double")
    assert [r[0] for r in df.select(C.is_wet("v")).collect()] == [True, False, False, False, False]


def test_redact_appid_values(spark):
    # Error texts made up for the test; the keys are not real.
    texts = [
        "url 'https://x.example/w?lat=1&lon=2&appid=abc123'",
        'url "https://x.example/w?appid=abc123&lat=1"',
        "appid=abc appid=def",
        "appid=",
        "ends with appid=zz9",
        "no key here",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(C.redact_appid("t")).collect()]
    assert got == [
        "url 'https://x.example/w?lat=1&lon=2&appid=REDACTED'",
        'url "https://x.example/w?appid=REDACTED&lat=1"',
        "appid=REDACTED appid=REDACTED",
        "appid=REDACTED",
        "ends with appid=REDACTED",
        "no key here",
        None,
    ]
    assert not any(g and ("abc" in g or "zz9" in g or "def" in g) for g in got)


def test_status_class(spark):
    df = spark.createDataFrame([(200,), (404,), (503,), (None,), (301,)], "s int")
    assert [r[0] for r in df.select(C.status_class("s")).collect()] == ["2xx", "4xx", "5xx", "none", "3xx"]


def test_great_circle_matches_haversine(spark):
    pts = [(51.5, -0.12, 51.5, -0.12), (51.5, -0.12, 55.95, -3.19), (50.0, -5.0, 50.009, -5.0)]

    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))

    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(C.great_circle_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    for g, p in zip(got, pts):
        assert math.isclose(g, hav(*p), rel_tol=1e-12, abs_tol=1e-9)


def test_local_wall_clock_repeats_in_autumn(spark):
    df = spark.createDataFrame([(1729989000,), (1729992600,)], "s bigint").select(F.timestamp_seconds("s").alias("t"))
    got = [r[0] for r in df.select(C.local_wall_clock_text("t", "Europe/London")).collect()]
    assert got == ["2024-10-27 01:30:00", "2024-10-27 01:30:00"]
