"""A Merkle manifest of a dataset: one digest for all records, and for each record the proof that it is in it.

Records are the leaves of one tree for each group; the groups' roots are the leaves of the tree above them. A node
is labelled with the interval of leaf ranks that it covers, so a node's ancestors are the intervals around its own,
and its siblings are what is left of its parent's interval without its own.

The tree is built in buckets of LEVELS levels. A bucket's nodes meet in blocks of FAN_OUT ** LEVELS neighbours, whose
subtree is built in place; its top is a node of the next bucket, where far fewer are left. Then the proofs go down
again: each block joins the one ancestor of the bucket above whose interval contains it. No group is ever gathered:
a source with a third of all records has a third of the blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslake.llm.ordered import ranked
from obslake.llm.stored import stored

FAN_OUT = 3
LEVELS = 3
WIDTH = FAN_OUT**LEVELS


def record_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a record in lower-case hex: each value as ``-`` if null, else its length in UTF-8 bytes, a colon and
    the value, so that no two different records are written alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


# All levels of a block's subtree, the lowest first. ``height`` levels are built on the block's own nodes: as many as
# the whole tree still needs here, so that a tree's single last node is its root.
SUBTREE = f"""
    aggregate(slice(sequence(1, {LEVELS}), 1, height), array(nodes), (levels, _) -> concat(levels, array(
        transform(sequence(0, cast((size(element_at(levels, -1)) - 1) div {FAN_OUT} as int)), i ->
            transform(array(slice(element_at(levels, -1), i * {FAN_OUT} + 1, {FAN_OUT})), run -> named_struct(
                'lo', run[0].lo, 'hi', element_at(run, -1).hi, 'digest', sha2(array_join(run.digest, ''), 256)))[0]))))
"""
# For each level, what stands left and right of the leaf's ancestor (or itself) within the parent's interval.
SIBLINGS = """
    transform(slice(levels, 1, height), (level, j) ->
        transform(array(named_struct(
            'own', filter(level, n -> leaf.lo between n.lo and n.hi)[0],
            'parent', filter(levels[j + 1], n -> leaf.lo between n.lo and n.hi)[0])), at -> named_struct(
                'left', array_join(filter(level, n -> at.parent.lo <= n.lo and n.hi < at.own.lo).digest, ''),
                'right', array_join(filter(level, n -> at.own.hi < n.lo and n.hi <= at.parent.hi).digest, '')))[0])
"""
HEIGHT = f"size(filter(transform(sequence(0, {LEVELS - 1}), k -> cast(pow({FAN_OUT}, k) as bigint)), w -> w < total))"


def _buckets(leaves: DataFrame) -> list[DataFrame]:
    """The trees over ``leaves`` (``tree``, ``rank``, ``total``, ``digest``, ``carried``), a stored table of blocks for
    each bucket of levels."""
    nodes = leaves.select("tree", "rank", "total", F.struct(F.col("rank").alias("lo"), F.col("rank").alias("hi"), "digest").alias("node"), "carried")
    most, buckets = leaves.agg(F.max("total")).first()[0] or 0, []
    while True:
        blocks = nodes.groupBy("tree", "total", F.expr(f"rank div {WIDTH}").alias("block")).agg(F.sort_array(F.collect_list(F.struct("rank", "node", "carried"))).alias("members"))
        blocks = blocks.withColumn("height", F.expr(HEIGHT)).withColumn("nodes", F.expr("members.node"))
        blocks = blocks.select("tree", "total", "block", "height", F.expr("members.carried").alias("carried"), F.expr(SUBTREE).alias("levels"))
        buckets.append(stored(blocks.withColumn("top", F.expr("element_at(levels, -1)[0]")), "manifest-blocks"))
        if most <= WIDTH:
            return buckets
        most = -(-most // WIDTH)
        nodes = buckets[-1].select("tree", F.col("block").alias("rank"), F.expr(f"(total + {WIDTH - 1}) div {WIDTH}").alias("total"), F.col("top").alias("node"), F.lit(0).alias("carried"))


def _proofs(buckets: list[DataFrame], crowns: DataFrame | None = None) -> DataFrame:
    """Every leaf: ``tree``, ``digest``, ``carried``, its tree's ``subroot``, the ``root`` and the ``proof``.

    ``crowns`` says how each tree's subroot goes on: ``tree``, ``subroot``, ``root`` and ``proof``. Without it the
    subroot is the root.
    """
    if crowns is None:
        top = F.col("top.digest")
        crowns = buckets[-1].select("tree", top.alias("subroot"), top.alias("root"), F.expr("cast(array() as array<struct<left: string, right: string>>)").alias("proof"))
    above = crowns.withColumns({"lo": F.lit(0).cast("long"), "hi": F.lit(None).cast("long"), "rank": F.lit(0).cast("long")})
    for blocks in reversed(buckets):
        contained = "b.tree = a.tree and b.block = a.rank and b.top.lo >= a.lo and (a.hi is null or b.top.hi <= a.hi)"
        met = blocks.alias("b").join(above.alias("a"), F.expr(contained)).select("b.*", "a.subroot", "a.root", F.col("a.proof").alias("way"))
        leaves = met.select("*", F.posexplode(F.expr("levels[0]")).alias("at", "leaf"))
        above = leaves.select(
            "tree", (F.col("block") * WIDTH + F.col("at")).alias("rank"), "leaf.*", F.expr("carried[at]").alias("carried"), "subroot", "root", F.concat(F.expr(SIBLINGS), "way").alias("proof")
        )
    return above.select("tree", "digest", "carried", "subroot", "root", "proof")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and a proof lead to."""
    return F.aggregate(proof, leaf, lambda h, s: F.sha2(F.concat(s["left"], h, s["right"]), 256))


def siblings(proof: Column) -> Column:
    """The digests of a proof, level by level from the leaf up and left to right, as one text."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), "")


def manifest(records: DataFrame, digest: Column, group_col: str, order_col: str, carried: dict[str, Column]) -> DataFrame:
    """One row per record: the columns ``carried``, ``leaf`` (its ``digest``), ``subroot`` of its group, ``root`` of the
    whole dataset, and the ``proof`` that leads from leaf to root: for each level the digests ``left`` and ``right`` of
    the node on the way.

    A group's leaves ascend by ``order_col``, null first; rows equal in it by their digest. Every FAN_OUT neighbours
    become one node, the last ones perhaps fewer, until one is left. The groups' roots, ordered by group (null first,
    then by UTF-8 bytes), are joined alike. A single leaf is its own root, with an empty proof. Repeated rows are
    leaves of their own. An empty table gives an empty result. Other columns are not read.
    """
    # A text that is never null and sorts as the group does, null before the empty text.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = records.select(tree.alias("tree"), F.col(order_col).alias("place"), digest.alias("digest"), F.struct(*[c.alias(n) for n, c in carried.items()]).alias("carried"))
    groups = _buckets(ranked(leaves, "tree", ["place", "digest"]))
    subroots = groups[-1].select(F.lit("").alias("tree"), "top.digest", F.struct("tree").alias("carried"))
    crowns = _proofs(_buckets(ranked(subroots, "tree", ["carried"])))
    crowns = crowns.select("carried.tree", F.col("digest").alias("subroot"), "root", "proof")
    return _proofs(groups, crowns).select("carried.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")
