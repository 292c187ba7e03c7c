"""Silver and gold on rows built here: golden cases, odd payloads checked against a brute-force parser."""

import datetime as dt
import json
import math
import random

import pandas as pd
from obslake.operators.normalize import observation_fields, parse_json
from obslake.operators.series import carry_forward_max, with_next, with_previous
from obslake.plans.layers import read_gold, read_silver, silver_frame, store_gold, store_silver
from obslake.weather import PAYLOADS_SCHEMA

BASE = 1735768800  # 2025-01-01 22:00:00 UTC


def payload(pid, dt_s, rain="absent", name="Upper Ford"):
    body = {"coord": {"lon": -1.5, "lat": 52.25}, "main": {"temp": 279.5, "pressure": 1004, "humidity": 91}}
    if pid is not None:
        body["id"] = pid
    if dt_s is not None:
        body["dt"] = dt_s
    body["name"] = name
    if rain != "absent":
        body["rain"] = {"1h": rain}
    return json.dumps(body)


def envelopes(spark, rows):
    """rows: (seq, body); each row is its own entity so that every landing is kept, ordered by seq."""
    data = [
        (seq, 1, seq, dt.datetime.fromtimestamp(BASE + seq, dt.timezone.utc), 1, body) for seq, body in rows
    ]
    return spark.createDataFrame(data, PAYLOADS_SCHEMA)


GOLDEN = [
    (1, payload(1, BASE + 0)),
    (2, payload(1, BASE + 3600, 0.2)),
    (3, payload(1, BASE + 3600, 0.5)),
    (4, payload(1, BASE + 7200, 0.0)),
    (5, payload(1, BASE + 21600, 1.25)),
    (6, payload(2, BASE + 0)),
    (7, payload(2, BASE + 600)),
    (8, payload(2, BASE + 3720, 0.75)),
    (9, payload(3, BASE + 0, 2.0)),
    (10, payload(None, BASE + 0, 1.0)),
    (11, payload(2, None, 1.0)),
]


def test_golden_silver_and_gold(spark, tmp_path):
    silver_path, gold_path = str(tmp_path / "silver"), str(tmp_path / "gold")
    store_silver(envelopes(spark, GOLDEN), silver_path)
    silver = read_silver(spark, silver_path)
    store_gold(silver, gold_path)
    gold = read_gold(spark, gold_path)
    got = {(r.place_id, r.timestamp): (r.rain_1h, r.rain_next_hour, r.rain_label) for r in gold.collect()}

    def t(off):
        return dt.datetime.fromtimestamp(BASE + off, dt.timezone.utc).replace(tzinfo=None)

    assert got == {
        (1, t(0)): (0.0, 0.5, "rain"),
        (1, t(3600)): (0.5, 0.0, "no_rain"),
        (1, t(7200)): (0.0, 1.25, "rain"),
        (1, t(21600)): (1.25, None, "no_rain"),
        (2, t(0)): (0.0, 0.0, "no_rain"),
        (2, t(600)): (0.0, 0.75, "rain"),
        (2, t(3720)): (0.75, None, "no_rain"),
        (3, t(0)): (2.0, None, "no_rain"),
    }
    assert silver.count() == 8
    assert sorted(r[0].isoformat() for r in gold.select("date").distinct().collect()) == ["2025-01-01", "2025-01-02"]
    hours = {(r.place_id, r.hour) for r in silver.collect()}
    assert (1, 22) in hours and (1, 4) in hours


# Bodies made up for the test, including broken and mistyped ones.
ODD_BODIES = [
    "",
    '{"id": 1, "dt": 5',
    '{"coord": {"lon": 1.0, "lat": 2.0}, "main": {"temp": 280.0, "pressure": 1000, "humidity": 50}, "id": 7, "name": "Tr',
    '[1, 2]',
    "null",
    '{\n  "id": 8,\n  "dt": 1729989000,\n  "rain": {"1h": 0.3}\n}',
    '{"id": 9, "dt": 1729989000, "main": {"pressure": 1004.5, "humidity": 3}}',
    '{"id": "10", "dt": 1729989000}',
    '{"id": 11, "dt": 1729989000, "rain": {}}',
    '{"id": 12, "dt": 1729989000, "rain": {"3h": 1.0}}',
    '{"id": 13, "dt": 1729989000, "rain": {"1h": NaN}}',
    '{"id": 14, "dt": 1729989000000}',
    '{"id": 15, "dt": 1729989000, "rain": {"1h": "0.5"}}',
    '{"id": 16, "dt": 1729989000, "main": {"pressure": 99999999999, "temp": 1}}',
    '{"id": 17, "dt": 1729989000, "main": "broken", "wind": {"speed": 2}}',
    '{"id": 18, "dt": 1729989000, "name": "Tref\\u00f4n", "sys": {"country": "GB"}}',
    '{"id": 19.5, "dt": 1729989000}',
    '{"id": 20, "dt": -1}',
    '{"id": 21, "dt": 1729989000, "clouds": {"all": true}, "coord": {"lat": 5, "lon": "x"}}',
    '{"cod": "404", "message": "city not found"}',
    '{"id": 22, "dt": 1729989000} trailing',
    '{"id": 23, "dt": 1729989000}{"id": 24, "dt": 1729989000}',
    "{'id': 25, 'dt': 1729989000}",
    '{"id": 26, "dt": 1729989000}] x',
]

FIELDS = [
    ("id", "bigint", "place_id"),
    ("dt", "bigint", "dt"),
    ("name", "string", "place_name"),
    ("sys.country", "string", "country"),
    ("coord.lat", "double", "latitude"),
    ("coord.lon", "double", "longitude"),
    ("clouds.all", "int", "cloud_cover"),
    ("main.temp", "double", "temp"),
    ("main.pressure", "int", "pressure"),
    ("main.humidity", "int", "humidity"),
    ("wind.speed", "double", "wind_speed"),
    ("rain.1h", "double", "rain_1h_read"),
]


def brute_force(body):
    """The parse rules written out in plain Python."""
    try:
        doc = json.loads(body)
    except ValueError:
        doc = None
    out = {}
    for path, kind, name in FIELDS:
        v = doc if isinstance(doc, dict) else None
        for part in path.split("."):
            v = v.get(part) if isinstance(v, dict) else None
        ok = {
            "bigint": isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63,
            "int": isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31,
            "double": isinstance(v, (int, float)) and not isinstance(v, bool),
            "string": isinstance(v, str),
        }[kind]
        out[name] = (float(v) if kind == "double" else v) if ok else None
    return out


def test_parse_matches_brute_force(spark):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(ODD_BODIES)], "i int, body string")
    rows = observation_fields(parse_json(df), keep=["i"]).collect()
    for r in sorted(rows, key=lambda r: r.i):
        want = brute_force(ODD_BODIES[r.i])
        for _, _, name in FIELDS:
            got, exp = r[name], want[name]
            if isinstance(exp, float) and math.isnan(exp):
                assert isinstance(got, float) and math.isnan(got), (r.i, name)
            else:
                assert got == exp, (r.i, name, got, exp)


def test_silver_of_odd_bodies(spark):
    rows = [(i + 1, b) for i, b in enumerate(ODD_BODIES)]
    silver = {r.place_id: r for r in silver_frame(envelopes(spark, rows)).collect()}
    assert set(silver) == {8, 9, 11, 12, 13, 15, 16, 17, 18, 20, 21}
    assert silver[20].date.isoformat() == "1969-12-31" and silver[20].hour == 23
    assert silver[11].rain_1h == 0.0 and silver[12].rain_1h == 0.0 and silver[15].rain_1h == 0.0
    assert math.isnan(silver[13].rain_1h)
    assert silver[9].pressure is None and silver[9].humidity == 3
    assert silver[18].place_name == "Trefôn"
    assert silver[17].wind_speed == 2.0 and silver[17].temp is None


def _series(seed, n=400):
    rng = random.Random(seed)
    rows, used = [], set()
    while len(rows) < n:
        key = 1 if rng.random() < 0.4 else rng.randint(2, 6)  # key 1 is a hot key
        t = rng.randint(0, 10 * 86400)
        if (key, t) in used:
            continue
        used.add((key, t))
        rows.append((key, t, t // 86400, rng.choice([0.0, 0.0, 0.5, None, float("nan")])))
    return rows


def test_neighbours_split_by_bucket_match_brute_force(spark):
    for seed in (1, 2):
        rows = _series(seed)
        df = spark.createDataFrame(rows, "k long, t long, b long, v double")
        split = with_previous(with_next(df, ["k"], "t", {"nv": "v"}, bucket="b"), ["k"], "t", {"pv": "v", "pt": "t"}, bucket="b")
        got = {(r.k, r.t): (r.nv, r.pv, r.pt) for r in split.collect()}
        pdf = pd.DataFrame(rows, columns=["k", "t", "b", "v"]).sort_values(["k", "t"])
        pdf["nv"] = pdf.groupby("k")["v"].shift(-1)
        pdf["pv"] = pdf.groupby("k")["v"].shift(1)
        pdf["pt"] = pdf.groupby("k")["t"].shift(1)
        for r in pdf.itertuples():
            g = got[(r.k, r.t)]
            for a, b in zip(g, (r.nv, r.pv, r.pt)):
                if b is None or (isinstance(b, float) and math.isnan(b)):
                    assert a is None or (isinstance(a, float) and math.isnan(a))
                else:
                    assert a == b


def test_carry_forward_max_matches_running_max(spark):
    rows = [(k, t, b, (t if v == 0.5 else None)) for k, t, b, v in _series(3)]
    df = spark.createDataFrame(rows, "k long, t long, b long, s long")
    got = {(r.k, r.t): r.m for r in carry_forward_max(df, ["k"], "t", "s", "m", "b").collect()}
    pdf = pd.DataFrame(rows, columns=["k", "t", "b", "s"]).sort_values(["k", "t"])
    pdf["m"] = pdf.groupby("k")["s"].cummax()
    pdf["m"] = pdf.groupby("k")["m"].ffill()
    for r in pdf.itertuples():
        exp = None if pd.isna(r.m) else int(r.m)
        assert got[(r.k, r.t)] == exp
