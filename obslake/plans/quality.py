"""Data quality over time: readings that don't fit their surroundings, and fields that the provider changes."""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obslake.functions.columns import epoch_seconds, utc_date
from obslake.sources.tables import read_payloads, stored_once

READINGS = ("temp", "pressure", "humidity", "wind_speed")
AROUND_S = 3 * 86400
TASK_S = 18 * 86400  # a place's series is split into stretches of this length
NORMAL = 1.4826  # makes the median distance of normally distributed values their standard deviation


MAX_CELLS = 4_000_000  # values that a task compares at once


def _medians(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Median of the first ``counts`` sorted values of each row; the mean of the middle two for an even number."""
    values.sort(axis=1)
    at = np.arange(len(values))
    return (values[at, (counts - 1) // 2] + values[at, counts // 2]) / 2


def _far_off(factor: float, least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's work: of readings with the values around them (``near``, last column), those that are faulty."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            widths = pc.list_value_length(batch.column("near")).to_numpy(zero_copy_only=False)
            step = max(1, MAX_CELLS // int(widths.max(initial=1)))
            while start < len(batch):
                part = batch.slice(start, step)
                value, counts = part.column("value").to_numpy(), widths[start : start + step]
                filled = np.arange(counts.max()) < counts[:, None]
                near = np.full(filled.shape, np.inf)
                near[filled] = part.column("near").flatten().to_numpy()
                usual = _medians(near, counts)
                spread = NORMAL * _medians(np.abs(near - usual[:, None]), counts)
                faulty = pa.array((counts >= least) & (spread > 0) & (np.abs(value - usual) > factor * spread))
                found = [*part.columns[:-1], pa.array(usual), pa.array(spread)]
                yield pa.RecordBatch.from_arrays([c.filter(faulty) for c in found], names=[*part.schema.names[:-1], "usual", "spread"])
                start += step

    return judge


def faulty_readings(silver: DataFrame, factor: float = 3.5, least: int = 10) -> DataFrame:
    """Readings further from the median of their place's three days before and after than ``factor`` times the spread
    (the scaled median distance from it): ``place_id``, ``timestamp``, ``measure``, ``value``, ``usual`` and ``spread``.

    Medians stay where they are when a sensor fails for hours, unlike a mean. Null and non-finite readings are left
    out. A reading with fewer than ``least`` around it, or a spread of 0, is not judged. Each place's series is split
    by time, with three days copied on either side, so that no place is one task.
    """
    sound = lambda c: F.when(~F.isnan(c) & (F.abs(c) < float("inf")), F.col(c))
    rows = silver.select("place_id", "timestamp", epoch_seconds("timestamp").alias("t"), *(F.col(c).cast("double").alias(c) for c in READINGS))
    rows = rows.withColumns({c: sound(c) for c in READINGS}).withColumn("own", F.floor(F.col("t") / TASK_S))
    spread_out = rows.withColumn("stretch", F.explode(F.sequence(F.floor((F.col("t") - AROUND_S) / TASK_S), F.floor((F.col("t") + AROUND_S) / TASK_S))))
    # All measures share one window; collect_list leaves out nulls.
    near = Window.partitionBy("place_id", "stretch").orderBy("t").rangeBetween(-AROUND_S, AROUND_S)
    reading = lambda c: F.struct(F.lit(c).alias("measure"), F.col(c).alias("value"), F.col(f"near_{c}").alias("near"))
    judged = spread_out.withColumns({f"near_{c}": F.collect_list(c).over(near) for c in READINGS}).filter("stretch = own")
    judged = judged.select("place_id", "timestamp", F.explode(F.array(*map(reading, READINGS))).alias("r")).select("place_id", "timestamp", "r.*")
    columns = "place_id long, timestamp timestamp, measure string, value double, usual double, spread double"
    return judged.filter("value is not null").mapInArrow(_far_off(factor, least), columns)


class Fields(list):
    """The fields of a JSON object as (name, value), a repeated name twice."""


def json_fields(body: str | None) -> set[tuple[str, str]] | None:
    """Path and type of every field of a text that is one JSON object; None for any other text.

    A path joins names by dots, with ``[]`` for the elements of an array. Types are object, array, string, boolean,
    null, integer (a number without fraction or exponent) and decimal.
    """
    try:
        value = json.loads(body or "", object_pairs_hook=Fields)
    except (ValueError, RecursionError):
        return None
    if not isinstance(value, Fields):
        return None
    found, ahead = set(), [(name, v) for name, v in value]
    while ahead:
        path, v = ahead.pop()
        if isinstance(v, Fields):
            kind = "object"
            ahead += [(f"{path}.{name}", x) for name, x in v]
        elif isinstance(v, list):
            kind = "array"
            ahead += [(path + "[]", x) for x in v]
        else:
            kind = {str: "string", bool: "boolean", int: "integer", float: "decimal"}.get(type(v), "null")
        found.add((path, kind))
    return found


MAX_COUNTED = 100_000  # fields and days that a task counts before it hands them on


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records with each field and type by day; the records themselves count under a null field."""
    seen: Counter = Counter()

    def out() -> pa.RecordBatch:
        days, fields, types = zip(*seen) if seen else ((),) * 3
        columns = [pa.array(days, pa.date32()), pa.array(fields, pa.string()), pa.array(types, pa.string()), pa.array(seen.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["ingest_date", "field", "type", "records"])

    for b in batches:
        for day, body in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
            fields = json_fields(body)
            if fields is not None:
                seen.update([(day, None, None), *((day, *f) for f in fields)])
        if len(seen) > MAX_COUNTED:
            yield out()
            seen.clear()
    yield out()


# Executors may not have this package installed: functions of this module travel with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def payload_drift_report(payloads: DataFrame) -> DataFrame:
    """Per UTC ingest day, each field and type of the bodies, declared or not: the records that have it, their share of
    the day's, and whether it appeared that day or vanished (then with 0 records), against the latest day before.

    The bodies may hold any fields, so they are read without a schema; each task counts before the shuffle.
    """
    records = payloads.select("record_id", utc_date("ingested_at").alias("ingest_date"), "body").dropDuplicates(["record_id"])
    counted = records.select("ingest_date", "body").mapInArrow(_count_fields, "ingest_date date, field string, type string, records long")
    counts = stored_once(counted.groupBy("ingest_date", "field", "type").agg(F.sum("records").alias("records")), "fields")
    # One row per day with landings: few, whatever their number.
    in_order = Window.orderBy("ingest_date")
    days = counts.filter("field is null").select("ingest_date", F.col("records").alias("all"), F.lead("ingest_date").over(in_order).alias("next_day"), F.lag("ingest_date").over(in_order).alias("day_before"))
    of_field = Window.partitionBy("field", "type").orderBy("ingest_date")
    found = counts.filter("field is not null").join(days, "ingest_date")
    found = found.withColumns({"seen_before": F.lag("ingest_date").over(of_field), "seen_next": F.lead("ingest_date").over(of_field)})
    there = found.select("ingest_date", "field", "type", "records", (F.col("records") / F.col("all")).alias("share"), F.expr("if(day_before is null or seen_before <=> day_before, null, 'appeared')").alias("change"))
    gone = found.filter("next_day is not null and not (seen_next <=> next_day)")
    return there.unionByName(gone.select(F.col("next_day").alias("ingest_date"), "field", "type", F.lit(0).cast("long").alias("records"), F.lit(0.0).alias("share"), F.lit("vanished").alias("change")))


def payload_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payload_drift_report(read_payloads(spark, tables_dir))
