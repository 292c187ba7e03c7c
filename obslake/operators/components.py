"""Connected components of a link table, by alternating star contraction.

Every round replaces the links of each node by links to the smallest node it knows: first for its larger
neighbours, then for its smaller ones. The links shrink to one star per component in a number of rounds
that grows with the logarithm of the component's size, whatever its shape. Each round is two shuffles of the
remaining links; a node with very many links is never gathered: its smallest neighbour is a partial
aggregate, and the join that hands it out reads stored tables, whose large partitions Spark splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslake.sources.tables import stored_once as stored


def _contract(links: DataFrame, larger: bool) -> DataFrame:
    """One star step over stored links (a > b)."""
    if larger:
        sides = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l"))
        sides = sides.select("l.a", "l.b")
    else:
        sides = links
    least = stored(sides.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m")), "component-roots")
    met = sides.join(least, F.col("a") == F.col("n"))
    if larger:
        moved = met.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = met.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l")).select("l.a", "l.b")
    return stored(moved.filter(F.col("a") > F.col("b")).distinct(), "component-links")


def _digest(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """Nodes of ``links`` (integer columns ``a`` and ``b``, any direction, repeats allowed) that are not the
    smallest of their component, with that smallest node: columns ``node`` and ``root``.

    Nodes that are missing from the result are their own root. Links from a node to itself or with a null
    end are ignored.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("_real"))
    current = stored(ordered.filter("_real").select("a", "b").distinct(), "component-links")
    seen = _digest(current)
    while seen[0]:
        current = _contract(_contract(current, larger=True), larger=False)
        now = _digest(current)
        if now == seen:
            break
        seen = now
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
