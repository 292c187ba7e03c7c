"""Polling a provider for every place of a catalog, as a Spark job.

The catalog is split over tasks and each task polls its places through one transport (one HTTP client per
task), so the partition count caps the number of concurrent requests. Each place gets at most
``max_tries`` tries with exponential back-off and full jitter between them; a place that fails is reported
and the others go on. Error texts are cleared of the API key before they leave the task.

Polling is a side effect inside a lazy plan: every action on the result would poll again. Callers store
the result once (``ingest`` in ``obslake.plans.ingest`` does) and derive the landing, the failure report
and the summary from that copy. Spark's output commit keeps exactly one attempt of each task, so a retried
task's polls are discarded rather than landed twice.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import random
import re
import sys
import time
import urllib.parse
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from obslake.functions.json import json_line

# Executors may not have this package installed: functions of this module travel with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Reply:
    """What one try returned: an HTTP status and body text, or, with no status, a transport error (a
    timeout, refused connection or failed name resolution) described by ``error``."""

    status: int | None
    text: str | None = None
    error: str | None = None


# A transport makes one try for a place: (place as a dict of catalog columns, try number from 1) -> Reply.
# It reports network failures as a Reply without status, which is retried; an exception it raises fails
# the place at once, without retries.
Transport = Callable[[dict, int], Reply]


@dataclass
class RetryPolicy:
    """At most ``max_tries`` tries; waits of ``uniform(0, min(cap_s, base_s * 2 ** (n - 1)))`` seconds
    after failed try ``n`` (exponential back-off with full jitter).

    ``retry_statuses`` limits which HTTP statuses are retried; ``None`` retries every error status, as the
    provider's permanent errors (400, 401) cannot be told apart from transient ones by status alone.
    Transport errors are always retried; a 200 whose body cannot be decoded never is.
    """

    max_tries: int = 5
    base_s: float = 1.0
    cap_s: float = 60.0
    retry_statuses: frozenset[int] | None = None
    sleep: Callable[[float], None] = time.sleep
    seed: int | None = None

    def wait_s(self, failed_try: int, rng: random.Random) -> float:
        return rng.uniform(0.0, min(self.cap_s, self.base_s * 2 ** (failed_try - 1)))

    def retries(self, status: int | None) -> bool:
        return status is None or self.retry_statuses is None or status in self.retry_statuses


# An appid query parameter value: the text after 'appid=' up to the next &, quote, white space or end.
_APPID_VALUE = re.compile(r"""(appid=)[^&'"\s]*""")


def redact(text: str | None, secrets: tuple[str, ...] = ()) -> str | None:
    """Remove every appid value, and any given secret, from an error text."""
    if text is None:
        return None
    out = _APPID_VALUE.sub(r"\1REDACTED", text)
    for s in secrets:
        if s:
            out = out.replace(s, "REDACTED")
    return out


@dataclass
class PollResult:
    ok: bool
    tries: int
    status: int | None
    payload: str | None
    error: str | None
    fetched_at: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc))


def poll_one(place: dict, transport: Transport, policy: RetryPolicy, rng: random.Random, secrets=()) -> PollResult:
    """Poll one place with retries; never raises for a failed place."""
    last_status, last_error = None, None
    for n in range(1, policy.max_tries + 1):
        try:
            reply = transport(place, n)
        except Exception as e:
            return PollResult(False, n, None, None, redact(f"{type(e).__name__}: {e}", secrets))
        if reply.status == 200 and reply.error is None:
            try:
                decoded = json.loads(reply.text or "")
                payload = json_line(decoded)
            except (ValueError, RecursionError) as e:
                return PollResult(False, n, 200, None, redact(f"undecodable body: {e}", secrets))
            return PollResult(True, n, 200, payload, None)
        last_status = reply.status
        last_error = reply.error or f"HTTP status {reply.status}"
        if not policy.retries(reply.status) or n == policy.max_tries:
            break
        policy.sleep(policy.wait_s(n, rng))
    return PollResult(False, n, last_status, None, redact(last_error, secrets))


POLL_SCHEMA = T.StructType(
    [
        T.StructField("entity_id", T.LongType()),
        T.StructField("tries", T.IntegerType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)


def poll(
    catalog: DataFrame,
    transport: Transport,
    policy: RetryPolicy | None = None,
    parallelism: int | None = None,
    secrets: tuple[str, ...] = (),
) -> DataFrame:
    """One row per catalog place: tries, outcome, last status, key-free error and the payload text.

    ``catalog`` needs ``place_id`` plus whatever the transport reads (``name``, ``lat``, ``lon``). It is spread
    over ``parallelism`` tasks (by default one for each core), which bounds concurrent requests.
    """
    policy = policy or RetryPolicy()
    cols = catalog.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rng = random.Random(policy.seed)
        for pdf in batches:
            rows = []
            for rec in pdf[cols].to_dict("records"):
                place = {k: (None if isinstance(v, float) and v != v else v) for k, v in rec.items()}
                r = poll_one(place, transport, policy, rng, secrets)
                rows.append((place["place_id"], r.tries, r.ok, r.status, r.error, r.payload, r.fetched_at))
            yield pd.DataFrame(rows, columns=[f.name for f in POLL_SCHEMA.fields]).astype(
                {"tries": "int32", "status": "Int32"}
            )

    tasks = parallelism or catalog.sparkSession.sparkContext.defaultParallelism
    return catalog.repartition(tasks).mapInPandas(run, POLL_SCHEMA)


CONNECT_TIMEOUT_S = 10.0


def http_transport(
    base_url: str,
    api_key: str,
    user_agent: str,
    timeout_s: float = 20.0,
    connect: Callable[..., http.client.HTTPConnection] | None = None,
) -> Transport:
    """A transport for the provider's current-weather endpoint: GET ``base_url?lat=..&lon=..&appid=..``.

    Each task opens one connection and keeps it for its places; after a transport error the next try opens a
    new one. Connecting may take ``CONNECT_TIMEOUT_S``, a reply ``timeout_s``. Rejects an empty key. Error texts
    quote the URL, key included; ``poll`` redacts them. ``connect`` makes the connection from host and timeout.
    """
    if not api_key:
        raise ValueError("an API key is required")
    where = urllib.parse.urlsplit(base_url)
    connect = connect or (http.client.HTTPSConnection if where.scheme == "https" else http.client.HTTPConnection)
    opened: list[http.client.HTTPConnection] = []

    def connection() -> http.client.HTTPConnection:
        if not opened:
            fresh = connect(where.netloc, timeout=CONNECT_TIMEOUT_S)
            fresh.connect()
            fresh.sock.settimeout(timeout_s)
            opened.append(fresh)
        return opened[0]

    def fetch(place: dict, n: int) -> Reply:
        lat, lon = place.get("lat"), place.get("lon")
        query = urllib.parse.urlencode({"lat": "" if lat is None else lat, "lon": "" if lon is None else lon, "appid": api_key})
        try:
            own = connection()
            own.request("GET", f"{where.path or '/'}?{query}", headers={"User-Agent": user_agent})
            resp = own.getresponse()
            body = resp.read()
        except (OSError, http.client.HTTPException) as e:
            while opened:
                opened.pop().close()
            return Reply(status=None, error=f"{type(e).__name__}: {e}")
        if resp.status != 200:
            return Reply(status=resp.status, error=f"HTTP error {resp.status} {resp.reason} for url '{base_url}?{query}'")
        return Reply(status=200, text=body.decode("utf-8", errors="replace"))

    return fetch
