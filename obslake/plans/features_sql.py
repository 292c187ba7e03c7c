"""Reference SQL (DuckDB dialect) for the classifier's features, each stated by comparing all rows."""

from obslake.plans.layers_sql import GOLD_SQL, SILVER_SQL

GOLD_FEATURES_SQL = f"""
WITH g AS (SELECT *, CAST(epoch("timestamp") AS BIGINT) AS t FROM ({GOLD_SQL})),
past AS (
  SELECT a.place_id, a.t,
    max(b.t) FILTER (b.t < a.t) AS before_t,
    arg_max(b.rain_1h, b.t) FILTER (b.t < a.t) AS prev_rain_1h,
    max(b.rain_1h) FILTER (b.t >= a.t - 21600 AND NOT isnan(b.rain_1h)) AS max_rain_6h,
    arg_min(b.pressure, b.t) FILTER (b.t >= a.t - 10800 AND b.t < a.t AND b.pressure IS NOT NULL) AS pressure_before,
    max(b.t) FILTER (b.rain_1h > 0 AND NOT isnan(b.rain_1h)) AS wet_t
  FROM g a JOIN g b ON a.place_id = b.place_id AND b.t <= a.t
  GROUP BY a.place_id, a.t
)
SELECT g.place_id, "timestamp", temp, pressure, humidity, cloud_cover, wind_speed, rain_1h, hour,
  prev_rain_1h, g.t - before_t AS prev_gap_s, max_rain_6h, pressure - pressure_before AS pressure_change_3h,
  g.t - wet_t AS dry_s, rain_label, date
FROM g JOIN past ON g.place_id = past.place_id AND g.t = past.t
WHERE rain_next_hour IS NOT NULL
"""

NEIGHBOUR_RAIN_SQL = f"""
WITH s AS ({SILVER_SQL}),
p AS (
  SELECT place_id, arg_max(struct_pack(lat := latitude, lon := longitude), "timestamp") AS pos
  FROM s GROUP BY place_id
),
known AS (SELECT place_id, radians(pos.lat) AS lat, radians(pos.lon) AS lon FROM p WHERE pos.lat IS NOT NULL AND pos.lon IS NOT NULL AND NOT isnan(pos.lat) AND NOT isnan(pos.lon)),
pairs AS (
  SELECT a.place_id, b.place_id AS neighbour_id,
    2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS distance_km
  FROM known a JOIN known b ON a.place_id <> b.place_id
),
nearest AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY distance_km, neighbour_id) = 1)
SELECT s.place_id, s."timestamp", any_value(n.neighbour_id) AS neighbour_id, any_value(n.distance_km) AS distance_km,
  max(b."timestamp") AS neighbour_ts, arg_max(b.rain_1h, b."timestamp") AS neighbour_rain_1h
FROM s LEFT JOIN nearest n ON s.place_id = n.place_id
LEFT JOIN s b ON b.place_id = n.neighbour_id AND b."timestamp" BETWEEN s."timestamp" - INTERVAL 3600 SECOND AND s."timestamp"
GROUP BY s.place_id, s."timestamp"
"""
