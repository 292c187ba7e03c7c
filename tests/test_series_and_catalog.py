"""The gapless hourly series and the catalog comparison against plain Python over whole tables."""

import datetime as dt
from collections import defaultdict

from obslake.plans.audits import catalog_changes_report
from obslake.plans.layers import silver_stored_once
from obslake.plans.reports import STATE_MEASURES, hourly_series_report

HOUR = dt.timedelta(hours=1)


def test_hourly_series_equals_a_walk_over_every_hour(spark, small):
    silver = silver_stored_once(spark, small)
    places = defaultdict(list)
    for row in silver.collect():
        places[row.place_id].append(row)
    expected = set()
    for place, rows in places.items():
        rows.sort(key=lambda r: r.timestamp)
        hour, at = rows[0].timestamp.replace(minute=0, second=0, microsecond=0), 0
        while hour <= rows[-1].timestamp:
            while at + 1 < len(rows) and rows[at + 1].timestamp < hour + HOUR:
                at += 1
            last, seen = rows[at], rows[at].timestamp >= hour
            expected.add(str((place, hour, seen, last.timestamp, *(last[c] for c in STATE_MEASURES), last.rain_1h if seen else None)))
            hour += HOUR
    found = [str(tuple(r)) for r in hourly_series_report(silver).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_catalog_changes(spark):
    schema = "place_id long, name string, lat double, lon double"
    nan = float("nan")
    old = [(1, "Ely", 1.0, 1.0), (2, "Bath", 1.0, 1.0), (2, "Aber", 2.0, 2.0), (3, "Ayr", None, nan), (4, "Deal", 1.0, 1.0), (5, None, 1.0, 1.0), (None, "X", 1.0, 1.0)]
    new = [(2, "Bath", 2.0, 2.0), (3, "Ayr", None, nan), (4, "deal", 1.0, 1.5), (5, "Rye", 1.0, 1.0), (6, "Wells", None, None)]
    day = dt.datetime(2024, 10, 20)
    payloads = spark.createDataFrame([(9, 4, day, '{"id": 4}'), (8, 4, day - HOUR, '{"id": 4}'), (7, 6, day, "broken")], "record_id long, entity_id long, ingested_at timestamp, body string")
    found = catalog_changes_report(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), payloads).orderBy("place_id").collect()
    assert [tuple(r) for r in found] == [
        (1, "removed", False, False, "Ely", None, None),
        (4, "changed", True, True, "Deal", "deal", day),
        (5, "changed", True, False, None, "Rye", None),
        (6, "added", False, False, None, "Wells", None),
    ]
