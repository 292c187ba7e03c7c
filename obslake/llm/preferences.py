"""Preference pairs for training: the turns that two conversations share, and their two endings.

Built-in functions only: a pair is formatted within its row, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLES = ("assistant",)


def conversation_turns(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, an array of (role, text) in order of ``turn``, then role and text."""
    own = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return turns.groupBy("conv_id").agg(own.alias("t")).select("conv_id", F.transform("t", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def render(turn: Column) -> Column:
    """A turn as text: its role, its text (null as empty) and an end mark."""
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"), F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def shared_turns(chosen: Column, rejected: Column) -> Column:
    """Number of turns from the start that are equal in both, null equal to null."""
    pairs = F.arrays_zip(chosen.alias("c"), rejected.alias("r"))
    start = F.struct(F.lit(0).alias("n"), F.lit(True).alias("going"))

    def step(so_far: Column, pair: Column) -> Column:
        going = so_far["going"] & pair["c"].eqNullSafe(pair["r"])
        return F.struct((so_far["n"] + going.cast("int")).alias("n"), going.alias("going"))

    return F.aggregate(pairs, start, step, lambda s: s["n"])


def _completion(turns: Column, shared: Column, roles: tuple[str, ...]) -> Column:
    """The turns after the shared ones as parts of text with a mask: 1 where the model is trained."""
    rest = F.slice(turns, shared + 1, F.greatest(F.size(turns) - shared, F.lit(0)))
    return F.transform(rest, lambda t: F.struct(render(t).alias("text"), F.coalesce(t["role"].isin(*roles), F.lit(False)).cast("int").alias("mask")))


def format_preferences(pairs: DataFrame, id_col: str = "pair_id", roles: tuple[str, ...] = TRAINED_ROLES) -> DataFrame:
    """One row per pair of ``chosen`` and ``rejected`` (arrays of turns with ``role`` and ``text``): ``pair_id``,
    ``shared_turns``, ``prompt`` (the longest run of turns that both begin with, rendered once), and
    ``chosen`` and ``rejected``, each the rest of its conversation as (text, mask) parts.

    Joined with the prompt, the parts give the whole conversation. A null conversation counts as empty, and
    two equal ones have empty completions. Repeated rows come back repeated; other columns are not read.
    """
    turns = "array<struct<role:string,text:string>>"
    rows = pairs.select(F.col(id_col).alias("pair_id"), *[F.coalesce(F.col(c).cast(turns), F.array().cast(turns)).alias(c) for c in ("chosen", "rejected")])
    rows = rows.withColumn("shared_turns", shared_turns(F.col("chosen"), F.col("rejected")))
    shared = F.col("shared_turns")
    return rows.select(
        "pair_id",
        "shared_turns",
        F.array_join(F.transform(F.slice("chosen", F.lit(1), shared), render), "").alias("prompt"),
        _completion(F.col("chosen"), shared, roles).alias("chosen"),
        _completion(F.col("rejected"), shared, roles).alias("rejected"),
    )
