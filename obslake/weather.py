"""Weather preset: the provider's payload schema and the silver and gold table layouts.

Everything specific to weather observations lives here; the operators only see column names.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of a provider response that silver reads. Every field is nullable and any other field of the
# response is ignored on read.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("coord", T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])),
        T.StructField(
            "main",
            T.StructType(
                [
                    T.StructField("temp", T.DoubleType()),
                    T.StructField("pressure", T.IntegerType()),
                    T.StructField("humidity", T.IntegerType()),
                ]
            ),
        ),
        T.StructField("wind", T.StructType([T.StructField("speed", T.DoubleType())])),
        T.StructField("clouds", T.StructType([T.StructField("all", T.IntegerType())])),
        T.StructField("rain", T.StructType([T.StructField("1h", T.DoubleType())])),
        T.StructField("dt", T.LongType()),
        T.StructField("sys", T.StructType([T.StructField("country", T.StringType())])),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]
)

# (path in the payload, silver column) for the flat measures; the key, time and rain columns are derived.
MEASURE_FIELDS = [
    ("sys.country", "country"),
    ("coord.lat", "latitude"),
    ("coord.lon", "longitude"),
    ("clouds.all", "cloud_cover"),
    ("main.temp", "temp"),
    ("main.pressure", "pressure"),
    ("main.humidity", "humidity"),
    ("wind.speed", "wind_speed"),
]

# Numeric payload fields with the type silver reads them as, used by the type audit.
NUMERIC_FIELDS = [
    ("id", "bigint"),
    ("dt", "bigint"),
    ("coord.lat", "double"),
    ("coord.lon", "double"),
    ("clouds.all", "int"),
    ("main.temp", "double"),
    ("main.pressure", "int"),
    ("main.humidity", "int"),
    ("wind.speed", "double"),
    ("rain.1h", "double"),
]

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("place_id", T.LongType()),
        T.StructField("place_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("cloud_cover", T.IntegerType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("pressure", T.IntegerType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("rain_1h", T.DoubleType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("date", T.DateType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]
SILVER_KEY = ["place_id", "timestamp"]

GOLD_SCHEMA = T.StructType(
    SILVER_SCHEMA.fields[:-1]
    + [T.StructField("rain_next_hour", T.DoubleType()), T.StructField("rain_label", T.StringType())]
    + SILVER_SCHEMA.fields[-1:]
)
GOLD_COLUMNS = [f.name for f in GOLD_SCHEMA.fields]

# Landed envelopes: one row per successful lookup, as stored by the ingest job.
PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# The catalog of places to poll, in the provider's own JSON layout.
CATALOG_JSON_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

# Rain label classes and the threshold above which the next observation counts as rain.
RAIN = "rain"
NO_RAIN = "no_rain"
RAIN_THRESHOLD = 0.0

# Features of the next-observation rain classifier. rain_next_hour is the label's source and must never
# be a feature; place_id and date identify rows and are not features either.
CLASSIFIER_FEATURES = ["temp", "pressure", "humidity", "cloud_cover", "wind_speed", "rain_1h", "hour"]


def _as_text(schema: T.StructType) -> T.StructType:
    """The same field tree with every leaf read as text: the raw JSON of any value, never a type error."""
    fields = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StructType):
            fields.append(T.StructField(f.name, _as_text(f.dataType)))
        else:
            fields.append(T.StructField(f.name, T.StringType()))
    return T.StructType(fields)


# The payload fields with every leaf as text, for audits of values that do not fit their type.
PAYLOAD_TEXT_SCHEMA = _as_text(PAYLOAD_SCHEMA)

# A schema that only checks syntax: a body is one JSON object when its parse is not null and the corrupt
# record column stays null. The probe field never occurs, so no value can fail on its type.
OBJECT_PROBE_SCHEMA = T.StructType(
    [T.StructField("_obslake_probe", T.StringType())]
)
