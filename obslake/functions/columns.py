"""Column expressions shared by the jobs.

All of them are built from ``pyspark.sql.functions``, so they run inside whole-stage code generation. Calendar
keys are computed from epoch arithmetic rather than from the session time zone, so a job gives the same UTC
dates and hours whatever ``spark.sql.session.timeZone`` the cluster uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600
MICROS_PER_SECOND = 1_000_000

# Epoch seconds of 0001-01-01 00:00:00 UTC and of 10000-01-01 00:00:00 UTC: the range a timestamp can hold.
MIN_EPOCH_SECONDS = -62135596800
END_EPOCH_SECONDS = 253402300800


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds to a timestamp; null for null input or values outside years 1-9999."""
    s = _col(seconds)
    return F.when(
        (s >= F.lit(MIN_EPOCH_SECONDS)) & (s < F.lit(END_EPOCH_SECONDS)), F.timestamp_seconds(s)
    )


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp, rounded down (also for instants before 1970)."""
    micros = F.unix_micros(_col(ts))
    return F.floor(micros / F.lit(MICROS_PER_SECOND)).cast("bigint")


def _floor_div(x: Column, d: int) -> Column:
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("bigint")


def utc_date_of_epoch(seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds."""
    s = _col(seconds).cast("bigint")
    return F.date_from_unix_date(_floor_div(s, SECONDS_PER_DAY).cast("int"))


def utc_hour_of_epoch(seconds: Column | str) -> Column:
    """UTC hour of day (0-23) of epoch seconds."""
    s = _col(seconds).cast("bigint")
    return (F.pmod(s, F.lit(SECONDS_PER_DAY)) / F.lit(SECONDS_PER_HOUR)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return utc_date_of_epoch(epoch_seconds(ts))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day (0-23) of a timestamp."""
    return utc_hour_of_epoch(epoch_seconds(ts))


def utc_hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour."""
    s = epoch_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(SECONDS_PER_HOUR)))


def ingest_date_key(ts: Column | str) -> Column:
    """UTC date of a landing time as ``yyyy-MM-dd`` text, the landing's date folder."""
    return utc_date(ts).cast("string")


def ingest_hour_key(ts: Column | str) -> Column:
    """UTC hour of a landing time as two digits ``00``-``23``, the landing's hour folder."""
    return F.lpad(utc_hour(ts).cast("string"), 2, "0")


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock time of a timestamp as a ``timestamp_ntz``, independent of the session zone."""
    s = epoch_seconds(ts)
    d = utc_date_of_epoch(s)
    sec_of_day = F.pmod(s, F.lit(SECONDS_PER_DAY))
    return F.make_timestamp_ntz(
        F.year(d),
        F.month(d),
        F.dayofmonth(d),
        (sec_of_day / 3600).cast("int"),
        (F.pmod(sec_of_day, F.lit(3600)) / 60).cast("int"),
        F.pmod(sec_of_day, F.lit(60)).cast("decimal(8,6)"),
    )


def local_wall_clock_text(ts: Column | str, zone: str) -> Column:
    """The wall-clock time of a timestamp in ``zone`` as ``yyyy-MM-dd HH:mm:ss``."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ts))
    return F.date_format(local, "yyyy-MM-dd HH:mm:ss")


# Characters that a place name may not carry into a path: slash, backslash, colon and ASCII white space
# (space, tab, line feed, vertical tab, form feed, carriage return); Java's \s is exactly that set.
PATH_UNSAFE_PATTERN = r"[/\\:\s]"


def path_safe_name(name: Column | str) -> Column:
    """Replace each slash, backslash, colon or ASCII white-space character with ``_``.

    Case, hyphens and non-ASCII characters (a no-break space included) are kept; runs are not collapsed, so
    the function is idempotent.
    """
    return F.regexp_replace(_col(name), PATH_UNSAFE_PATTERN, "_")


def slug_name(name: Column | str) -> Column:
    """Landing file name of a place: each U+0020 space becomes ``_``, then the text is lower-cased."""
    return F.lower(F.replace(_col(name), F.lit(" "), F.lit("_")))


def threshold_label(value: Column | str, threshold: float, positive: str, negative: str) -> Column:
    """Two-class label by a strict ``value > threshold``.

    Null, equal and smaller values give the negative class. Spark orders NaN above every number, so NaN
    gives the positive class. The result is never null.
    """
    return F.when(_col(value) > F.lit(threshold), F.lit(positive)).otherwise(F.lit(negative))


def is_wet(rain: Column | str) -> Column:
    """True when a rain amount is above zero and a number (NaN is not wet); null rain is dry."""
    r = _col(rain)
    return F.coalesce((r > 0) & ~F.isnan(r), F.lit(False))


def not_nan(value: Column | str) -> Column:
    """The value itself, or null when it is NaN; aggregates then skip it."""
    v = _col(value)
    return F.when(~F.isnan(v), v)


# An appid query parameter value: the text after 'appid=' up to the next &, quote, white space or end.
APPID_VALUE_PATTERN = r"""(appid=)[^&'"\s]*"""
REDACTED = "REDACTED"


def redact_appid(text: Column | str) -> Column:
    """Replace every appid query-parameter value in a text with ``REDACTED``; other characters are kept."""
    return F.regexp_replace(_col(text), APPID_VALUE_PATTERN, "$1" + REDACTED)


def status_class(status: Column | str) -> Column:
    """HTTP status class by the hundreds digit ('2xx', '4xx', '5xx', ...); 'none' for a transport error."""
    s = _col(status)
    return F.when(s.isNull(), F.lit("none")).otherwise(
        F.concat((s / 100).cast("int").cast("string"), F.lit("xx"))
    )


def lookup_succeeded(status: Column | str, error: Column | str) -> Column:
    """A poll try succeeded when its status is 200 and it carries no error."""
    return F.coalesce((_col(status) == 200) & _col(error).isNull(), F.lit(False))


EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371.0 km (haversine formula)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
