"""Audit operators over landed payloads: JSON validity, rejects, mistyped values and body re-encoding."""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.functions.json import is_json_object, json_line
from obslake.weather import NUMERIC_FIELDS, PAYLOAD_TEXT_SCHEMA


REJECT_REASONS = ("unparseable", "no_id", "no_time")


def reject_reason(body: Column, place_id: Column, timestamp: Column) -> Column:
    """Why silver cannot use a landed row, or null when it can: 'unparseable' when the body is not one
    JSON object, else 'no_id' without an integer id, else 'no_time' without an integer dt within years
    1-9999."""
    return (
        F.when(~is_json_object(body), F.lit("unparseable"))
        .when(place_id.isNull(), F.lit("no_id"))
        .when(timestamp.isNull(), F.lit("no_time"))
    )


def _path_col(root: Column, path: str) -> Column:
    c = root
    for part in path.split("."):
        c = c.getField(part)
    return c


def mistyped_field_names(parsed_typed: Column, body: Column) -> Column:
    """Array of the numeric fields whose value is present and not null but does not fit the field's type
    (a string, boolean, array or object; a fraction for an integer field; an integer out of range).

    The body is read twice: with the typed schema, and with every leaf as text. A value that is present as
    text but null when typed did not fit. A parent that is not an object makes both null, so its children
    are not counted.
    """
    as_text = F.from_json(body, PAYLOAD_TEXT_SCHEMA)
    flags = [
        F.when(_path_col(as_text, path).isNotNull() & _path_col(parsed_typed, path).isNull(), F.lit(path))
        for path, _ in NUMERIC_FIELDS
    ]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def _reencode(text: str | None) -> tuple[bool, str | None]:
    if text is None:
        return False, None
    try:
        value = json.loads(text)
    except (ValueError, RecursionError):
        return False, None
    if not isinstance(value, dict):
        return False, None
    return True, json_line(value)


# Executors may not have this package installed: functions of this module travel with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BODY_LINE_TYPE = T.StructType([T.StructField("parsed", T.BooleanType()), T.StructField("body_line", T.StringType())])


@F.pandas_udf(BODY_LINE_TYPE)
def reencode_json_line(bodies: pd.Series) -> pd.DataFrame:
    """Decode each text as one JSON object and encode it again as one line: same keys in the same order,
    equal numbers, NaN kept, non-ASCII characters written as themselves. Arrow-batched; the decoding of
    arbitrary nested JSON with key order kept is the one step no built-in function does."""
    out = [_reencode(b) for b in bodies]
    return pd.DataFrame({"parsed": [o[0] for o in out], "body_line": [o[1] for o in out]})


def json_lines(payloads: DataFrame) -> DataFrame:
    """One row per distinct record: whether its body is one JSON object, and the body as one JSON line."""
    records = payloads.select("record_id", "body").dropDuplicates(["record_id"])
    return records.select("record_id", reencode_json_line(F.col("body")).alias("r")).select(
        "record_id", "r.parsed", "r.body_line"
    )
