"""What changed between two versions of a keyed table, and a table brought up to date by it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key on which two versions differ: ``change`` (insert, update or delete) and the new values, or the
    old ones for a delete. Null equals null and NaN equals NaN. Keys are unique and not null in each version."""
    values = [c for c in new.columns if c not in keys]
    sides = [df.select(*keys, F.struct(*values).alias(side)) for df, side in ((old, "was"), (new, "is"))]
    differing = sides[0].join(sides[1], list(keys), "full").filter("not (was <=> is)")
    change = F.expr("case when was is null then 'insert' when is is null then 'delete' else 'update' end")
    return differing.select(*keys, change.alias("change"), F.coalesce("is", "was").alias("row")).select(*keys, "change", "row.*")


def apply_changes(table: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``table`` with ``changes`` applied to it: the newer version that they were taken from."""
    kept = table.join(changes.select(*keys), list(keys), "left_anti")
    return kept.unionByName(changes.filter("change <> 'delete'").select(*table.columns))
