"""Polling with an injected transport, the landing's append-and-resolve semantics, and partition overwrite."""

import datetime as dt
import http.client
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from obslake.operators.audit import json_lines
from obslake.plans.ingest import EmptyCatalogError, ingest, latest_landing, read_envelopes
from obslake.sources.polling import Reply, RetryPolicy, http_transport, poll, poll_one
from obslake.sources.tables import PLACES_SCHEMA, read_payloads, write_partitioned

SECRET = "feedfacefeedfacefeedfacefeedface"  # a made-up API key for the test


def flaky(place, n):
    """Fails the first place_id % 4 tries in different ways, then answers."""
    pid = place["place_id"]
    if pid == 99:
        raise ValueError("unexpected")
    if n <= pid % 4:
        if n == 1:
            return Reply(status=None, error=f"ReadTimeout: timed out fetching ?appid={SECRET}")
        return Reply(status=503, error=f"Server error for url 'https://p.example/w?lat=1&appid={SECRET}'")
    if pid == 7:
        return Reply(status=200, text='{"id": 7, "dt": ')
    return Reply(status=200, text=json.dumps({"id": pid, "name": place["name"], "dt": 1735768800}))


def catalog(spark, ids):
    rows = [(i, f"Place {i}", "GB", 51.0, -1.0, "PPLA2", "town") for i in ids]
    return spark.createDataFrame(rows, PLACES_SCHEMA)


def test_poll_one_retries_and_backs_off():
    waits = []
    policy = RetryPolicy(max_tries=5, base_s=1.0, cap_s=4.0, sleep=waits.append)
    r = poll_one({"place_id": 3, "name": "x"}, flaky, policy, random.Random(1), (SECRET,))
    assert r.ok and r.tries == 4 and len(waits) == 3
    assert all(0 <= w <= b for w, b in zip(waits, [1.0, 2.0, 4.0]))


def test_poll_one_gives_up_and_redacts():
    def always_down(place, n):
        return Reply(status=401, error=f"Client error for url '?lat=1&appid={SECRET}'")

    r = poll_one({"place_id": 1}, always_down, RetryPolicy(sleep=lambda s: None), random.Random(0))
    assert not r.ok and r.tries == 5 and r.status == 401
    assert SECRET not in r.error and "appid=REDACTED" in r.error


def test_poll_one_does_not_retry_configured_statuses():
    def bad_request(place, n):
        return Reply(status=400, error="bad")

    policy = RetryPolicy(retry_statuses=frozenset({429, 503}), sleep=lambda s: None)
    assert poll_one({"place_id": 1}, bad_request, policy, random.Random(0)).tries == 1


def test_poll_job_isolates_failures(spark):
    out = {r.entity_id: r for r in poll(catalog(spark, [1, 2, 3, 7, 99]), flaky, RetryPolicy(sleep=lambda s: None), parallelism=2).collect()}
    assert out[1].ok and out[1].tries == 2
    assert out[3].ok and out[3].tries == 4
    assert not out[7].ok and out[7].tries == 4 and out[7].status == 200 and "undecodable" in out[7].error
    assert not out[99].ok and out[99].tries == 1
    assert all(SECRET not in (r.error or "") for r in out.values())


def test_ingest_rerun_keeps_places_that_fail_later(spark, tmp_path):
    root = str(tmp_path)
    cat = catalog(spark, [1, 2, 3, 4])
    first = dt.datetime(2025, 1, 1, 22, 0, tzinfo=dt.timezone.utc)
    res = ingest(spark, cat, flaky, root, run_id=1, ingested_at=first, policy=RetryPolicy(sleep=lambda s: None))
    assert res.summary.attempted == 4 and res.summary.succeeded == 4

    def second_run(place, n):
        if place["place_id"] % 2 == 0:
            return Reply(status=503, error="down")
        return Reply(status=200, text=json.dumps({"id": place["place_id"], "dt": 1735770600}))

    later = first + dt.timedelta(minutes=30)
    ingest(spark, cat, second_run, root, run_id=2, ingested_at=later, policy=RetryPolicy(sleep=lambda s: None))
    assert read_envelopes(spark, root).count() == 6
    kept = {r.entity_id: r.ingested_at for r in latest_landing(spark, root).collect()}
    assert kept == {1: later.replace(tzinfo=None), 2: first.replace(tzinfo=None), 3: later.replace(tzinfo=None), 4: first.replace(tzinfo=None)}


def test_ingest_refuses_empty_catalog(spark, tmp_path):
    with pytest.raises(EmptyCatalogError):
        ingest(spark, catalog(spark, []), flaky, str(tmp_path), run_id=1)


def test_static_and_dynamic_overwrite(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "v int, p string")
    write_partitioned(df, path, ["p"])
    write_partitioned(spark.createDataFrame([(3, "b")], "v int, p string"), path, ["p"], dynamic=True)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "a"), (3, "b")]
    write_partitioned(spark.createDataFrame([(4, "c")], "v int, p string"), path, ["p"])
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(4, "c")]


def test_json_lines_keep_values_and_order(spark, small):
    payloads = read_payloads(spark, small)
    lines = {r.record_id: r for r in json_lines(payloads).collect()}
    bodies = {r.record_id: r.body for r in payloads.collect()}
    assert len(lines) == len(bodies)
    for rid, body in bodies.items():
        try:
            doc = json.loads(body)
        except ValueError:
            doc = None
        r = lines[rid]
        if not isinstance(doc, dict):
            assert r.parsed is False and r.body_line is None
            continue
        assert r.parsed and "\n" not in r.body_line and "\\u" not in r.body_line
        again = json.loads(r.body_line)
        assert list(again) == list(doc)
        assert json.dumps(again, sort_keys=True) == json.dumps(doc, sort_keys=True)
        assert json.loads(json.dumps(again, ensure_ascii=False)) == again or "NaN" in r.body_line


def test_reject_reasons_cover_unusable_rows(spark, small):
    from obslake.plans.audits import rejects_frame
    from obslake.plans.layers import silver_frame

    payloads = read_payloads(spark, small)
    rejects = rejects_frame(payloads)
    reasons = {r[0] for r in rejects.select("reason").distinct().collect()}
    assert reasons <= {"unparseable", "no_id", "no_time"}
    parsed_ok = silver_frame(payloads).count()
    assert parsed_ok > 0 and rejects.filter(F.col("body").isNull()).count() == 0


def test_catalog_from_json_array(spark, tmp_path):
    # A small catalog file made up for the test, in the provider's one-array layout, with odd names.
    places = [
        {"name": "Upper Ford", "country": "GB", "lat": 52.25, "lon": -1.5, "id": 1, "code": "PPLA2", "status": "town"},
        {"name": "North End/Pier:2 ", "country": None, "lat": None, "lon": None, "id": 2, "code": "PPLC", "status": "city"},
        {"name": "Trefôn", "country": "gb", "lat": 51.0, "lon": -3.0, "id": 3, "code": "PPLA", "status": "town", "extra": 1},
    ]
    path = tmp_path / "places.json"
    path.write_text(json.dumps(places, indent=2, ensure_ascii=False), encoding="utf-8")
    from obslake.sources.tables import scan_catalog_json

    got = {r.place_id: r for r in scan_catalog_json(spark, str(path)).collect()}
    assert set(got) == {1, 2, 3}
    assert got[2].name == "North End/Pier:2 " and got[2].lat is None and got[3].name == "Trefôn"
    assert list(scan_catalog_json(spark, str(path)).columns) == ["place_id", "name", "country", "lat", "lon", "code", "status"]


def test_a_bad_reply_fails_or_lands_only_its_own_place(spark):
    # Replies made up for the test: too deep to decode, half a surrogate pair, and a sound one.
    bodies = {1: "[" * 200000 + "]" * 200000, 2: '{"name": "\\ud800 x", "id": 2}', 3: '{"id": 3}'}
    polled = poll(catalog(spark, [1, 2, 3]), lambda place, n: Reply(200, bodies[place["place_id"]]), RetryPolicy(sleep=lambda s: None))
    assert polled.rdd.getNumPartitions() > 1
    out = {r.entity_id: r for r in polled.collect()}
    assert (out[1].ok, out[2].payload, out[3].payload) == (False, bodies[2], bodies[3])


def test_http_transport_keeps_its_connection_until_it_breaks():
    made = []

    class Connection:
        """Stands in for a provider: every third reply breaks off."""

        def __init__(self, host, timeout):
            made.append((host, timeout))
            self.sock, self.asked = self, 0

        def connect(self):
            pass

        close = connect

        def settimeout(self, seconds):
            assert seconds == 20.0

        def request(self, method, path, headers):
            self.asked += 1
            assert path == "/data?lat=1.0&lon=&appid=k"

        def getresponse(self):
            self.status, self.reason = (200, "OK") if self.asked == 1 else (503, "Busy")
            return self

        def read(self):
            if self.asked == 3:
                raise http.client.IncompleteRead(b"")
            return b"{}"

    fetch = http_transport("https://provider/data", "k", "test", connect=Connection)
    replies = [fetch({"lat": 1.0, "lon": None}, 1) for _ in range(4)]
    assert [r.status for r in replies] == [200, 503, None, 200]
    assert replies[0].text == "{}" and "IncompleteRead" in replies[2].error
    assert made == [("provider", 10.0)] * 2
