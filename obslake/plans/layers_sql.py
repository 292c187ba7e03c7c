"""Reference SQL (DuckDB dialect) for the silver and gold layers, over the ``payloads`` table.

These state the same rules as the Spark jobs in a second engine, so tests can compare the two row for row.
``SILVER_SQL`` and ``GOLD_SQL`` are plain SELECTs that other reference queries embed as CTEs.
"""

# Landing-latest rows with their body parsed field by field. A field of the wrong JSON type is null; an
# integer field must be a JSON integer within its range; bodies that are not valid JSON give all nulls.
PARSED_LANDINGS_SQL = """
SELECT record_id, run_id, entity_id, ingested_at, ingest_date, ingest_hour, body,
  CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(j, '$.id') AS BIGINT) END AS place_id,
  CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS place_name,
  CASE WHEN json_type(j, '$.sys.country') = 'VARCHAR' THEN json_extract_string(j, '$.sys.country') END AS country,
  CASE WHEN json_type(j, '$.coord.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.coord.lat') AS DOUBLE) END AS latitude,
  CASE WHEN json_type(j, '$.coord.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.coord.lon') AS DOUBLE) END AS longitude,
  CASE WHEN json_type(j, '$.clouds.all') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(j, '$.clouds.all') AS INTEGER) END AS cloud_cover,
  CASE WHEN json_type(j, '$.main.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.main.temp') AS DOUBLE) END AS temp,
  CASE WHEN json_type(j, '$.main.pressure') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(j, '$.main.pressure') AS INTEGER) END AS pressure,
  CASE WHEN json_type(j, '$.main.humidity') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(j, '$.main.humidity') AS INTEGER) END AS humidity,
  CASE WHEN json_type(j, '$.wind.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.wind.speed') AS DOUBLE) END AS wind_speed,
  CASE WHEN json_type(j, '$.rain."1h"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.rain."1h"') AS DOUBLE) END AS rain_1h_read,
  CASE WHEN json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(j, '$.dt') AS BIGINT) END AS dt
FROM (
  SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS j
  FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id, ingest_date, ingest_hour
                                 ORDER BY ingested_at DESC, record_id DESC) AS rn
    FROM (
      SELECT *, strftime(timezone('UTC', ingested_at), '%Y-%m-%d') AS ingest_date,
                strftime(timezone('UTC', ingested_at), '%H') AS ingest_hour
      FROM payloads
    )
  ) WHERE rn = 1
)
"""

SILVER_SQL = f"""
SELECT place_id, place_name, country, latitude, longitude, "timestamp", cloud_cover, temp, pressure,
       humidity, wind_speed, rain_1h, hour, date
FROM (
  SELECT place_id,
    regexp_replace(place_name, '[/\\\\:\\t\\n\\x0B\\f\\r ]', '_', 'g') AS place_name,
    country, latitude, longitude,
    timezone('UTC', to_timestamp(dt)) AS "timestamp",
    cloud_cover, temp, pressure, humidity, wind_speed,
    coalesce(rain_1h_read, 0.0) AS rain_1h,
    CAST(((dt % 86400) + 86400) % 86400 // 3600 AS INTEGER) AS hour,
    CAST(timezone('UTC', to_timestamp(dt)) AS DATE) AS date,
    row_number() OVER (PARTITION BY place_id, dt ORDER BY ingested_at DESC, record_id DESC) AS rn
  FROM ({PARSED_LANDINGS_SQL})
  WHERE place_id IS NOT NULL AND dt IS NOT NULL AND dt >= -62135596800 AND dt < 253402300800
) WHERE rn = 1
"""

GOLD_SQL = f"""
SELECT place_id, place_name, country, latitude, longitude, "timestamp", cloud_cover, temp, pressure,
       humidity, wind_speed, rain_1h, hour, rain_next_hour,
       CASE WHEN rain_next_hour > 0 OR isnan(rain_next_hour) THEN 'rain' ELSE 'no_rain' END AS rain_label,
       date
FROM (
  SELECT *, lead(rain_1h) OVER (PARTITION BY place_id ORDER BY "timestamp") AS rain_next_hour
  FROM ({SILVER_SQL})
)
"""

GOLD_KNOWN_SQL = f"SELECT * FROM ({GOLD_SQL}) WHERE rain_next_hour IS NOT NULL"

TIME_BOUNDED_GOLD_SQL = f"""
WITH s AS ({SILVER_SQL}),
e AS (SELECT *, epoch("timestamp") AS t FROM s),
f AS (
  SELECT a.place_id, a.t, arg_min(b.rain_1h, b.t) AS rain_next_hour
  FROM e a JOIN e b ON a.place_id = b.place_id AND b.t BETWEEN a.t + 1800 AND a.t + 5400
  GROUP BY a.place_id, a.t
)
SELECT e.place_id, place_name, country, latitude, longitude, "timestamp", cloud_cover, temp, pressure,
       humidity, wind_speed, rain_1h, hour, f.rain_next_hour,
       CASE WHEN f.rain_next_hour > 0 OR isnan(f.rain_next_hour) THEN 'rain' ELSE 'no_rain' END AS rain_label,
       date
FROM e JOIN f ON e.place_id = f.place_id AND e.t = f.t
"""

SILVER_LINEAGE_SQL = f"""
SELECT place_id, timezone('UTC', to_timestamp(dt)) AS "timestamp", record_id, entity_id, run_id, ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY place_id, dt ORDER BY ingested_at DESC, record_id DESC) AS rn
  FROM ({PARSED_LANDINGS_SQL})
  WHERE place_id IS NOT NULL AND dt IS NOT NULL AND dt >= -62135596800 AND dt < 253402300800
) WHERE rn = 1
"""

# Silver from a tree of one bare payload file per place and ingest hour, read as JSON lines: a body that
# spans several lines yields no usable record, and among rows of one key the latest folder, then the
# highest file (entity) number, survives.
TREE_SILVER_SQL = f"""
SELECT place_id, place_name, country, latitude, longitude, "timestamp", cloud_cover, temp, pressure,
       humidity, wind_speed, rain_1h, hour, date
FROM (
  SELECT place_id,
    regexp_replace(place_name, '[/\\\\:\\t\\n\\x0B\\f\\r ]', '_', 'g') AS place_name,
    country, latitude, longitude,
    timezone('UTC', to_timestamp(dt)) AS "timestamp",
    cloud_cover, temp, pressure, humidity, wind_speed,
    coalesce(rain_1h_read, 0.0) AS rain_1h,
    CAST(((dt % 86400) + 86400) % 86400 // 3600 AS INTEGER) AS hour,
    CAST(timezone('UTC', to_timestamp(dt)) AS DATE) AS date,
    row_number() OVER (PARTITION BY place_id, dt ORDER BY ingest_date DESC, ingest_hour DESC, entity_id DESC) AS rn
  FROM ({PARSED_LANDINGS_SQL})
  WHERE place_id IS NOT NULL AND dt IS NOT NULL AND dt >= -62135596800 AND dt < 253402300800
    AND NOT contains(body, chr(10)) AND NOT contains(body, chr(13))
) WHERE rn = 1
"""
