"""Reference SQL (DuckDB dialect) for the change feed of gold."""

from obslake.plans.layers_sql import GOLD_SQL

OLD_GOLD_SQL = GOLD_SQL.replace("FROM payloads", "FROM payloads WHERE ingested_at < TIMESTAMPTZ '2024-11-09 07:45:00+00'")
VALUES = "place_name, country, latitude, longitude, cloud_cover, temp, pressure, humidity, wind_speed, rain_1h, hour, rain_next_hour, rain_label, date"

GOLD_CHANGE_FEED_SQL = f"""
WITH old AS ({OLD_GOLD_SQL}), new AS ({GOLD_SQL}),
gone AS (SELECT * FROM old EXCEPT SELECT * FROM new), fresh AS (SELECT * FROM new EXCEPT SELECT * FROM old)
SELECT place_id, "timestamp", CASE WHEN EXISTS (FROM gone g WHERE g.place_id = f.place_id AND g."timestamp" = f."timestamp") THEN 'update' ELSE 'insert' END AS change, {VALUES}
FROM fresh f
UNION ALL
SELECT place_id, "timestamp", 'delete' AS change, {VALUES}
FROM gone g WHERE NOT EXISTS (FROM fresh f WHERE g.place_id = f.place_id AND g."timestamp" = f."timestamp")
"""
