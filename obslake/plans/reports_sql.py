"""Reference SQL (DuckDB dialect) for the silver and gold reports, over the ``payloads`` and ``places`` tables."""

from obslake.plans.layers_sql import GOLD_SQL, SILVER_SQL

LABEL_BALANCE_SQL = f"""
SELECT date, count(*) AS rows, count(*) FILTER (WHERE rain_label = 'rain') AS rain_rows,
       count(*) FILTER (WHERE rain_label = 'no_rain') AS no_rain_rows, count(DISTINCT place_id) AS places,
       count(*) FILTER (WHERE rain_next_hour IS NULL) AS unknown_next
FROM ({GOLD_SQL}) GROUP BY date
"""

TRANSITION_COUNTS_SQL = f"""
SELECT place_id,
  count(*) FILTER (WHERE NOT now_wet AND NOT next_wet) AS dry_dry,
  count(*) FILTER (WHERE NOT now_wet AND next_wet) AS dry_wet,
  count(*) FILTER (WHERE now_wet AND NOT next_wet) AS wet_dry,
  count(*) FILTER (WHERE now_wet AND next_wet) AS wet_wet,
  (count(*) FILTER (WHERE now_wet = next_wet))::DOUBLE / count(*) AS persistence_accuracy
FROM (SELECT place_id, (rain_1h > 0 OR isnan(rain_1h)) AS now_wet, rain_label = 'rain' AS next_wet
      FROM ({GOLD_SQL}) WHERE rain_next_hour IS NOT NULL)
GROUP BY place_id
"""

OBSERVATION_GAPS_SQL = f"""
SELECT place_id, count(*) AS rows, min(gap)::BIGINT AS min_gap_s, max(gap)::BIGINT AS max_gap_s,
       avg(gap)::DOUBLE AS mean_gap_s, count(*) FILTER (WHERE gap > 7200) AS gaps_over_2h
FROM (SELECT place_id, epoch("timestamp") - lag(epoch("timestamp")) OVER (PARTITION BY place_id ORDER BY "timestamp") AS gap
      FROM ({SILVER_SQL}))
GROUP BY place_id
"""

HOURLY_COVERAGE_SQL = f"""
SELECT place_id, date, count(*) AS observations, count(DISTINCT hour)::INTEGER AS hours_covered,
       (24 - count(DISTINCT hour))::INTEGER AS missing_hours
FROM ({SILVER_SQL}) GROUP BY place_id, date
"""

RAIN_BY_HOUR_SQL = f"""
SELECT hour, count(*) AS rows, count(*) FILTER (WHERE rain_1h > 0 AND NOT isnan(rain_1h)) AS wet_rows,
       (count(*) FILTER (WHERE rain_1h > 0 AND NOT isnan(rain_1h)))::DOUBLE / count(*) AS wet_share,
       avg(rain_1h) FILTER (WHERE NOT isnan(rain_1h)) AS mean_rain
FROM ({SILVER_SQL}) GROUP BY hour
"""

DAILY_SUMMARY_SQL = f"""
SELECT place_id, date, count(*) AS rows, min(temp) AS min_temp, max(temp) AS max_temp, avg(temp) AS mean_temp,
       coalesce(sum(rain_1h) FILTER (WHERE NOT isnan(rain_1h)), 0.0) AS rain_sum, max(wind_speed) AS max_wind
FROM ({SILVER_SQL}) GROUP BY place_id, date
"""

RAIN_EPISODES_SQL = f"""
WITH s AS (
  SELECT place_id, "timestamp", rain_1h, epoch("timestamp") AS t, (rain_1h > 0 AND NOT isnan(rain_1h)) AS wet
  FROM ({SILVER_SQL})
), p AS (
  SELECT *, lag(t) OVER w AS pt, lag(wet) OVER w AS pwet FROM s WINDOW w AS (PARTITION BY place_id ORDER BY t)
), m AS (
  SELECT *, CASE WHEN wet AND NOT coalesce(pwet AND t - pt <= 7200, false) THEN t END AS start_t FROM p
), r AS (
  SELECT *, max(start_t) OVER (PARTITION BY place_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM m
)
SELECT place_id, min("timestamp") AS start_ts, max("timestamp") AS end_ts, count(*) AS rows,
       sum(rain_1h) AS rain_sum, max(rain_1h) AS peak_rain
FROM r WHERE wet GROUP BY place_id, run
"""

LATEST_OBSERVATION_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY "timestamp" DESC) AS rn FROM ({SILVER_SQL})
) WHERE rn = 1
"""

STALE_PLACES_SQL = f"""
WITH s AS ({SILVER_SQL}),
seen AS (SELECT place_id, max("timestamp") AS last_seen FROM s GROUP BY place_id)
SELECT p.place_id, p.name, seen.last_seen
FROM places p LEFT JOIN seen ON p.place_id = seen.place_id
WHERE seen.last_seen IS NULL OR seen.last_seen < (SELECT max("timestamp") FROM s) - INTERVAL 24 HOUR
"""

RAIN_EXTENT_SQL = f"""
SELECT date_trunc('hour', "timestamp") AS hour_start, count(DISTINCT place_id) AS places,
       count(DISTINCT place_id) FILTER (WHERE rain_1h > 0 AND NOT isnan(rain_1h)) AS wet_places,
       (count(DISTINCT place_id) FILTER (WHERE rain_1h > 0 AND NOT isnan(rain_1h)))::DOUBLE / count(DISTINCT place_id) AS wet_share
FROM ({SILVER_SQL}) GROUP BY 1
"""

WETTEST_PLACES_SQL = f"""
SELECT place_id, place_name, rain_sum, rank FROM (
  SELECT place_id, arg_max(place_name, "timestamp") AS place_name,
         coalesce(sum(rain_1h) FILTER (WHERE NOT isnan(rain_1h)), 0.0) AS rain_sum,
         CAST(row_number() OVER (ORDER BY coalesce(sum(rain_1h) FILTER (WHERE NOT isnan(rain_1h)), 0.0) DESC, place_id) AS INTEGER) AS rank
  FROM ({SILVER_SQL}) GROUP BY place_id
) WHERE rank <= 10
"""

LOCAL_TIME_COLLISIONS_SQL = f"""
SELECT place_id, strftime(timezone('Europe/London', "timestamp"::TIMESTAMPTZ), '%Y-%m-%d %H:%M:%S') AS local_time,
       count(*) AS rows, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM ({SILVER_SQL}) GROUP BY 1, 2 HAVING count(*) >= 2
"""

RECONCILE_SQL = f"""
WITH s AS (SELECT date, count(*) AS silver_rows, count(DISTINCT place_id) AS places FROM ({SILVER_SQL}) GROUP BY date),
g AS (SELECT date, count(*) AS gold_rows, count(*) FILTER (WHERE rain_next_hour IS NULL) AS null_next FROM ({GOLD_SQL}) GROUP BY date)
SELECT coalesce(s.date, g.date) AS date, coalesce(silver_rows, 0) AS silver_rows, coalesce(gold_rows, 0) AS gold_rows,
       coalesce(places, 0) AS places, coalesce(null_next, 0) AS null_next,
       coalesce(silver_rows, 0) = coalesce(gold_rows, 0) AS ok
FROM s FULL OUTER JOIN g ON s.date = g.date
"""

_MEASURES = ["country", "latitude", "longitude", "cloud_cover", "temp", "pressure", "humidity", "wind_speed"]

MISSING_MEASURES_SQL = (
    "SELECT date, count(*) AS rows, "
    + ", ".join(f"count(*) FILTER (WHERE {m} IS NULL) AS {m}_missing" for m in _MEASURES)
    + f" FROM ({SILVER_SQL}) GROUP BY date"
)
