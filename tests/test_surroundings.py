"""Places near each other, areas of rain, change feeds, faulty readings and field drift, on small made-up rows."""

import datetime as dt
import json
import math
import random
import statistics
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from obslake.operators.changes import apply_changes, table_changes
from obslake.operators.nearest import near_places, nearest_places
from obslake.plans import quality
from obslake.plans.areas import rain_areas_report
from obslake.plans.features import with_neighbour_rain, with_recent_past
from obslake.plans.quality import faulty_readings, json_fields, payload_drift_report
from obslake.weather import PAYLOADS_SCHEMA, SILVER_SCHEMA

START = 1_730_000_000 // 86400 * 86400
NAN = float("nan")


def km(a, b):
    (la, lo), (lb, lp) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def silver(spark, rows):
    """rows: (place_id, seconds after START, latitude, longitude, temp, pressure, rain_1h)"""
    at = lambda s: dt.datetime.fromtimestamp(START + s, dt.timezone.utc)
    data = [(p, f"p{p}", "GB", la, lo, at(s), 0, t, pr, 80, 3.0, r, s % 86400 // 3600, at(s).date()) for p, s, la, lo, t, pr, r in rows]
    return spark.createDataFrame(data, SILVER_SCHEMA)


# Over a pole, over the date line, at one position, far from all others, and without a position.
SPOTS = {1: (89.9, 10.0), 2: (89.9, -170.0), 3: (0.0, 179.99), 4: (0.0, -179.99), 5: (51.5, -0.1), 6: (51.5, -0.1), 7: (51.5, -0.1), 8: (-45.0, 60.0), 9: (51.6, -0.1), 10: (None, 5.0), 11: (NAN, 5.0)}


@pytest.mark.parametrize("spots", [SPOTS, {1: (50.0, 1.0)}, {1: (50.0, 1.0), 2: (-50.0, -179.0)}, {i: (random.Random(i).uniform(49, 59), random.Random(-i).uniform(-6, 2)) for i in range(1, 150)}])
def test_nearest_and_near_places_equal_brute_force(spark, spots):
    table = spark.createDataFrame([(i, *p) for i, p in spots.items()], "place_id long, latitude double, longitude double")
    known = {i: p for i, p in spots.items() if None not in p and p[0] == p[0]}
    found = {r.place_id: r for r in nearest_places(table).collect()}
    assert set(found) == (set(known) if len(known) > 1 else set())
    for i, r in found.items():
        distance, neighbour = min((round(km(known[i], p), 7), j) for j, p in known.items() if j != i)
        assert r.neighbour_id == neighbour and r.distance_km == pytest.approx(distance, abs=1e-5)
    pairs = {(i, j) for i, p in known.items() for j, q in known.items() if i != j and km(p, q) <= 40}
    assert {tuple(r) for r in near_places(table, 40.0).collect()} == pairs


def test_a_silent_neighbour_is_not_replaced(spark):
    rows = [(1, 7200, 50.0, 0.0, 1.0, 1, 0.0), (2, 3600, 50.1, 0.0, 1.0, 1, NAN), (3, 7000, 51.0, 0.0, 1.0, 1, 0.4), (2, 3599, 50.1, 0.0, 1.0, 1, 0.3), (1, 7201, 50.0, 0.0, 1.0, 1, 0.0)]
    got = {(r.place_id, int(r.timestamp.timestamp())): r for r in with_neighbour_rain(silver(spark, rows).withColumn("timestamp", F.col("timestamp"))).collect()}
    of_one = [r for _, r in sorted(got.items()) if r.place_id == 1]
    assert [r.neighbour_id for r in of_one] == [2, 2]
    assert math.isnan(of_one[0].neighbour_rain_1h) and of_one[1].neighbour_rain_1h is None and of_one[1].neighbour_ts is None


def test_later_rows_change_no_earlier_features(spark):
    rng = random.Random(8)
    times = sorted(rng.sample(range(0, 5 * 86400, 600), 120))
    rows = [(1, s, 50.0, 0.0, 1.0, rng.choice([None, 1000, 1010]), rng.choice([0.0, 0.0, 0.5, NAN])) for s in times]
    features = lambda n: [tuple(map(str, r)) for r in with_recent_past(silver(spark, rows[:n])).orderBy("timestamp").collect()]
    assert features(120)[:70] == features(70)


def test_rain_areas_are_joined_by_chains(spark):
    wet = lambda p, hour, lon, rain=0.5: (p, hour * 3600 + 60 * p, 50.0, lon, 1.0, 1, rain)
    # Places 1 to 5 stand 35 km apart in a row; rain moves along them hour by hour. Place 9 is far away.
    rows = [wet(p, p, 0.49 * p) for p in range(1, 6)] + [wet(1, 3, 0.49), wet(9, 1, 30.0, 2.0), wet(9, 2, 30.0), wet(9, 4, 30.0), wet(8, 1, None), wet(2, 9, 0.98, NAN), wet(2, 10, 0.98, 0.0)]
    got = [(int((r.first_hour.astimezone(dt.timezone.utc).timestamp() - START) // 3600), r.first_place_id, r.places, r.wet_hours, r.peak_places, r.peak_rain) for r in rain_areas_report(silver(spark, rows)).collect()]
    assert sorted(got) == [(1, 1, 5, 6, 2, 0.5), (1, 8, 1, 1, 1, 0.5), (1, 9, 1, 2, 1, 2.0), (4, 9, 1, 1, 1, 0.5)]


def test_changes_applied_to_the_old_table_give_the_new_one(spark):
    schema = "id long, at long, a double, b string"
    old = spark.createDataFrame([(1, 1, 1.0, "x"), (1, 2, NAN, None), (2, 1, None, "y"), (3, 1, 5.0, "gone")], schema)
    new = spark.createDataFrame([(1, 1, 1.0, "x"), (1, 2, NAN, None), (2, 1, None, "z"), (4, 1, NAN, None)], schema)
    feed = table_changes(old, new, ["id", "at"])
    assert sorted((r.id, r.change, r.b) for r in feed.collect()) == [(2, "update", "z"), (3, "delete", "gone"), (4, "insert", None)]
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(apply_changes(old, feed, ["id", "at"])) == rows(new)


def test_a_faulty_reading_is_found_and_others_are_left_alone(spark):
    # Temperatures made up to swing by the hour of the day; one reading is 40 degrees too high, one is NaN.
    rows = [(1, h * 3600, 50.0, 0.0, 280 + 5 * math.sin(h / 24 * 2 * math.pi) + 40 * (h == 100), 1000 + h % 7, 0.0) for h in range(240)]
    rows += [(1, 240 * 3600, 50.0, 0.0, NAN, None, 0.0), (2, 0, 50.0, 0.0, 900.0, 1, 0.0)]
    got = faulty_readings(silver(spark, rows)).collect()
    assert [(r.place_id, r.measure, int(r.timestamp.astimezone(dt.timezone.utc).timestamp()) - START) for r in got] == [(1, "temp", 360000)]
    near = sorted(r[4] for r in rows[28:173])
    usual = near[72]
    assert got[0].usual == pytest.approx(usual) and got[0].spread == pytest.approx(1.4826 * sorted(abs(x - usual) for x in near)[72])


def test_fields_of_a_body():
    body = '{"a": 1, "b": {"c": [1.0, {"d": null}], "c": "x"}, "e": NaN, "f": true, "g": 1e3, "h": []}'
    assert json_fields(body) == {
        ("a", "integer"), ("b", "object"), ("b.c", "array"), ("b.c[]", "decimal"), ("b.c[]", "object"), ("b.c[].d", "null"), ("b.c", "string"), ("e", "decimal"), ("f", "boolean"), ("g", "decimal"), ("h", "array")
    }
    assert [json_fields(t) for t in (None, "", "[1]", "{} {}", '{"a": 1', "{}")] == [None] * 5 + [set()]


def test_fields_appear_change_type_and_vanish(spark):
    day = lambda d, h=0: dt.datetime(2024, 10, d, h, tzinfo=dt.timezone.utc)
    bodies = [(1, day(1), {"a": 1}), (1, day(1), {"a": 1}), (2, day(1, 23), {"a": 2, "b": 1}), (3, day(4), {"a": 1.5}), (4, day(5), {"a": 2, "b": 3})]
    rows = [(i, 1, 1, at, 1, json.dumps(b)) for i, at, b in bodies] + [(9, 1, 1, day(2), 1, "broken")]
    got = defaultdict(set)
    for r in payload_drift_report(spark.createDataFrame(rows, PAYLOADS_SCHEMA)).collect():
        got[r.ingest_date.day].add((r.field, r.type, r.records, r.share, r.change))
    assert got[1] == {("a", "integer", 2, 1.0, None), ("b", "integer", 1, 0.5, None)}
    assert got[4] == {("a", "decimal", 1, 1.0, "appeared"), ("a", "integer", 0, 0.0, "vanished"), ("b", "integer", 0, 0.0, "vanished")}
    assert got[5] == {("a", "integer", 1, 1.0, "appeared"), ("b", "integer", 1, 1.0, "appeared"), ("a", "decimal", 0, 0.0, "vanished")}
    assert set(got) == {1, 4, 5}


def test_readings_are_judged_alike_however_many_at_once(monkeypatch):
    rng = random.Random(5)
    near = [[rng.gauss(280, 2) for _ in range(rng.randint(1, 30))] for _ in range(200)]
    batch = pa.RecordBatch.from_pydict({"n": list(range(200)), "value": [v[0] + 20 * (n % 7 == 0) for n, v in enumerate(near)], "near": near})
    want = []
    for n, value, values in zip(*batch.to_pydict().values()):
        usual = statistics.median(values)
        spread = 1.4826 * statistics.median(abs(v - usual) for v in values)
        if len(values) >= 10 and abs(value - usual) > 3.5 * spread > 0:
            want.append((n, value, usual, spread))
    for cells in (40, 4_000_000):
        monkeypatch.setattr(quality, "MAX_CELLS", cells)
        assert [tuple(r.values()) for b in quality._far_off(3.5, 10)(iter([batch])) for r in b.to_pylist()] == want
    assert len(want) > 10
