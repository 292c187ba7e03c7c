"""Reference SQL (DuckDB dialect) for the landing audits, over ``payloads`` and ``places``."""

from obslake.plans.layers_sql import PARSED_LANDINGS_SQL
from obslake.weather import NUMERIC_FIELDS

_VALID_DT = "dt IS NOT NULL AND dt >= -62135596800 AND dt < 253402300800"

LANDING_LATEST_SQL = """
SELECT entity_id, ingest_date, ingest_hour, record_id, run_id, ingested_at, attempts, body FROM (
  SELECT *, row_number() OVER (PARTITION BY entity_id, ingest_date, ingest_hour ORDER BY ingested_at DESC, record_id DESC) AS rn
  FROM (SELECT *, strftime(timezone('UTC', ingested_at), '%Y-%m-%d') AS ingest_date,
                  strftime(timezone('UTC', ingested_at), '%H') AS ingest_hour FROM payloads)
) WHERE rn = 1
"""

PARSE_LANDING_SQL = f"""
SELECT record_id, entity_id, ingested_at, place_id, place_name, country, latitude, longitude, dt,
       CASE WHEN {_VALID_DT} THEN timezone('UTC', to_timestamp(dt)) END AS "timestamp",
       cloud_cover, temp, pressure, humidity, wind_speed, rain_1h_read AS rain_1h
FROM ({PARSED_LANDINGS_SQL})
"""

REJECTS_SQL = f"""
SELECT record_id, entity_id, ingested_at, reason, body FROM (
  SELECT *, CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) IS DISTINCT FROM 'OBJECT' THEN 'unparseable'
                 WHEN place_id IS NULL THEN 'no_id'
                 WHEN NOT ({_VALID_DT}) THEN 'no_time' END AS reason
  FROM ({PARSED_LANDINGS_SQL})
) WHERE reason IS NOT NULL
"""

_NOT_A_NUMBER = "('VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT')"


def _json_path(field: str) -> str:
    return "$." + ".".join(f'"{p}"' for p in field.split("."))


def _mistyped_condition(field: str, kind: str) -> str:
    t = f"json_type(body, '{_json_path(field)}')"
    if kind == "double":
        return f"{t} IN {_NOT_A_NUMBER}"
    lo, hi = (-9223372036854775808, 9223372036854775807) if kind == "bigint" else (-2147483648, 2147483647)
    value = f"try_cast(json_extract_string(body, '{_json_path(field)}') AS HUGEINT)"
    return (
        f"({t} IN {_NOT_A_NUMBER} OR {t} = 'DOUBLE' OR "
        f"({t} IN ('BIGINT', 'UBIGINT') AND ({value} < {lo} OR {value} > {hi})))"
    )


# One UNION ALL branch per numeric field, built from the field list.
MISTYPED_FIELDS_SQL = (
    "WITH r AS (SELECT DISTINCT record_id, body FROM payloads WHERE (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT')\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{field}' AS field, count(*) AS records, min(record_id) AS example_record_id FROM r "
        f"WHERE {_mistyped_condition(field, kind)} HAVING count(*) > 0"
        for field, kind in NUMERIC_FIELDS
    )
)

_CANDIDATES_SQL = f"""
SELECT *, regexp_replace(place_name, '[/\\\\:\\t\\n\\x0B\\f\\r ]', '_', 'g') AS safe_name,
       coalesce(rain_1h_read, 0.0) AS rain_1h
FROM ({PARSED_LANDINGS_SQL}) WHERE place_id IS NOT NULL AND {_VALID_DT}
"""

DEDUP_CONFLICTS_SQL = f"""
SELECT place_id, timezone('UTC', to_timestamp(dt)) AS "timestamp", count(*) AS rows,
       count(DISTINCT (safe_name, country, latitude, longitude, cloud_cover, temp, pressure, humidity, wind_speed, rain_1h)) AS variants,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM ({_CANDIDATES_SQL}) GROUP BY place_id, dt
HAVING count(DISTINCT (safe_name, country, latitude, longitude, cloud_cover, temp, pressure, humidity, wind_speed, rain_1h)) > 1
"""

SLUG_COLLISIONS_SQL = """
SELECT lower(replace(name, ' ', '_')) AS slug, count(DISTINCT place_id) AS places,
       list_sort(list(DISTINCT place_id)) AS place_ids
FROM places GROUP BY 1 HAVING count(DISTINCT place_id) >= 2
"""

_RECORDS_PARSED_SQL = """
SELECT record_id, entity_id, ingested_at,
  CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(j, '$.id') AS BIGINT) END AS place_id,
  CASE WHEN json_type(j, '$.dt') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(j, '$.dt') AS BIGINT) END AS dt,
  CASE WHEN json_type(j, '$.coord.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.coord.lat') AS DOUBLE) END AS latitude,
  CASE WHEN json_type(j, '$.coord.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.coord.lon') AS DOUBLE) END AS longitude
FROM (SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS j
      FROM (SELECT DISTINCT * FROM payloads))
"""

PROVIDER_ID_MERGES_SQL = f"""
SELECT place_id AS provider_id, count(DISTINCT entity_id) AS entities, list_sort(list(DISTINCT entity_id)) AS entity_ids,
       count(DISTINCT record_id) AS records
FROM ({_RECORDS_PARSED_SQL}) WHERE place_id IS NOT NULL GROUP BY place_id HAVING count(DISTINCT entity_id) >= 2
"""

COORD_DRIFT_SQL = f"""
WITH m AS (
  SELECT r.*, 2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin((radians(p.lat) - radians(r.latitude)) / 2), 2)
           + cos(radians(r.latitude)) * cos(radians(p.lat)) * pow(sin((radians(p.lon) - radians(r.longitude)) / 2), 2)))) AS km
  FROM ({_RECORDS_PARSED_SQL}) r JOIN places p ON r.entity_id = p.place_id
  WHERE r.latitude IS NOT NULL AND r.longitude IS NOT NULL AND p.lat IS NOT NULL AND p.lon IS NOT NULL
)
SELECT entity_id, count(*) AS records, max(km) AS max_km, arg_max_null(place_id, (km, -record_id)) AS provider_id
FROM m GROUP BY entity_id HAVING max(km) > 1.0
"""

LATE_ARRIVALS_SQL = f"""
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_date, count(*) AS records,
       count(*) FILTER (WHERE lateness_s > 3600) AS over_1h, count(*) FILTER (WHERE lateness_s > 86400) AS over_1d,
       max(lateness_s) AS max_lateness_s
FROM (SELECT *, CAST(floor(epoch(ingested_at)) AS BIGINT) - dt AS lateness_s FROM ({_RECORDS_PARSED_SQL})
      WHERE place_id IS NOT NULL AND {_VALID_DT})
GROUP BY 1
"""

HOUR_FANOUT_SQL = f"""
SELECT hours, count(*) AS observations FROM (
  SELECT place_id, dt, CAST(count(DISTINCT (ingest_date, ingest_hour)) AS INTEGER) AS hours
  FROM ({_CANDIDATES_SQL}) GROUP BY place_id, dt
) GROUP BY hours
"""

STALE_OBSERVATIONS_SQL = f"""
WITH c AS (SELECT entity_id, ingested_at, record_id, dt FROM ({_CANDIDATES_SQL})),
p AS (SELECT *, lag(dt) OVER (PARTITION BY entity_id ORDER BY ingested_at, record_id) AS pdt FROM c),
s AS (SELECT *, sum(CASE WHEN pdt IS NULL OR pdt <> dt THEN 1 ELSE 0 END)
                  OVER (PARTITION BY entity_id ORDER BY ingested_at, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
      FROM p)
SELECT entity_id, min(ingested_at) AS first_ingested, timezone('UTC', to_timestamp(any_value(dt))) AS "timestamp",
       count(*) AS landings, max(ingested_at) AS last_ingested
FROM s GROUP BY entity_id, run HAVING count(*) >= 3
"""

RUN_HOUR_SPANS_SQL = """
SELECT run_id, count(*) AS records, min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested,
       count(DISTINCT strftime(timezone('UTC', ingested_at), '%Y-%m-%d %H')) AS ingest_hours
FROM (SELECT DISTINCT * FROM payloads) GROUP BY run_id
"""

LAND_RAW_SQL = """
SELECT *, strftime(timezone('UTC', ingested_at), '%Y-%m-%d') AS ingest_date,
          strftime(timezone('UTC', ingested_at), '%H') AS ingest_hour
FROM payloads
"""

COMPACT_LANDING_SQL = "SELECT DISTINCT * FROM payloads"

INGEST_HOUR_VOLUME_SQL = """
SELECT strftime(timezone('UTC', ingested_at), '%Y-%m-%d') AS ingest_date,
       strftime(timezone('UTC', ingested_at), '%H') AS ingest_hour,
       count(*) AS landings, count(DISTINCT record_id) AS records,
       count(*) - count(DISTINCT record_id) AS repeated, count(DISTINCT entity_id) AS places
FROM payloads GROUP BY 1, 2
"""
