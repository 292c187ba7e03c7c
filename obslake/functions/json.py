"""JSON text checks as column expressions."""

from __future__ import annotations

import json
import re
import sys

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.weather import OBJECT_PROBE_SCHEMA


END = "_end"


def parse_whole(text: Column, kind: T.DataType) -> Column:
    """JSON text read as ``kind``; null unless the text is exactly one JSON value of that kind.

    Spark's reader stops after the first value. So the text is read as a field of an object whose last field
    holds a hash of the text: what follows the value, or is missing in it, takes that field away.
    """
    whole = F.concat(F.lit('{"value":'), text, F.lit(f',"{END}":'), F.xxhash64(text).cast("string"), F.lit("}"))
    schema = T.StructType([T.StructField("value", kind), T.StructField(END, T.LongType())])
    read = F.from_json(whole, schema, {"allowSingleQuotes": "false"})
    sound = F.filter(F.array(read), lambda r: r[END] == F.xxhash64(text))  # a lambda's argument is computed once
    return F.get(F.transform(sound, lambda r: r["value"]), F.lit(0))


def is_json_object(text: Column | str) -> Column:
    """True when a text is exactly one JSON object (white space around and between tokens allowed, NaN
    accepted as a number); false for empty, truncated or other JSON text. Never null."""
    c = F.col(text) if isinstance(text, str) else text
    return parse_whole(c, OBJECT_PROBE_SCHEMA).isNotNull()


# Executors may not have this package installed: functions of this module travel with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SURROGATE = re.compile("[\ud800-\udfff]")


def json_line(value: object) -> str:
    """A decoded JSON value as one line that is valid UTF-8: non-ASCII characters as themselves, and half a
    surrogate pair, which no text can hold, as the escape it came in."""
    return _SURROGATE.sub(lambda m: f"\\u{ord(m[0]):04x}", json.dumps(value, ensure_ascii=False))
