"""Near-duplicate vectors by NN-descent: a neighbour graph refined through neighbours of neighbours.

Only vectors of one label are compared; equal vectors are merged first. The graph starts from vectors that stand
side by side when sorted by random hyperplanes, in as many orders as the largest label needs. In each round every vector's neighbours are compared with
one another, and each keeps its nearest. Pairs that reach the threshold are links. A list full of links is
saturated, as its vector may have more: it is enlarged to everything that links reach from it, compared in
blocks, so dense groups get exact numbers of links without a row for each pair. An audit compares some vectors
with all others, until enough of them have a few links only; dense groups are judged apart, as they are found
easily. While too few links are found, the search goes on from new hyperplanes, and it fails if that doesn't help.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obslake.operators.components import connected_components
from obslake.llm.stored import stored

log = logging.getLogger(__name__)

KEPT = 8  # nearest neighbours that a vector keeps between rounds
SIDE = 6  # vectors to each side that the first graph compares
TABLES = 8  # orders by hyperplanes, at least
BLOCK = 512
AUDITED = 1024  # vectors audited first
AUDITED_AT_ONCE = 1 << 15
MOST_AUDITED = 1 << 18
ENOUGH = 100  # audited vectors with 1 to KEPT neighbours to link with
EDGES = "a long, b long, cosine double"


def units(column: pa.Array) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _by_group(names: list[str], found: Callable) -> Callable:
    """A function for mapInArrow over rows sorted by their first column: calls ``found`` on each group's rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for b in batches:
            if not b.num_rows:
                continue
            key = b.column(0).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
            for s, e in zip(cuts, cuts[1:]):
                if held and held[0].column(0)[0].as_py() != key[s]:
                    yield from out(held)
                    held = []
                held.append(b.slice(s, e - s))
        if held:
            yield from out(held)

    def out(parts):
        columns = found(pa.Table.from_batches(parts).combine_chunks().to_batches()[0])
        if len(columns[0]):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    return run


def plan_orders(count: int, threshold: float, least_recall: float) -> tuple[int, int]:
    """Hyperplanes of an order, and the number of orders in which two of ``count`` vectors at a cosine of
    ``threshold`` stand within SIDE places at least once, with a chance of ``least_recall``."""
    same_side = 1 - math.acos(min(1.0, max(-1.0, threshold))) / math.pi
    apart = math.sqrt(max(1e-9, 2 - 2 * threshold))  # spread of their distance along a random direction
    # Of the vectors on the same sides, 0.28 for each unit of distance stand between the two.
    chance, bits = max((same_side**b * math.erf(SIDE / (0.28 * math.sqrt(2) * apart * count / 2**b)), b) for b in range(1, 41))
    missed = math.log(max(1e-6, 1 - least_recall)) / math.log1p(-min(chance, 0.999))
    return bits, max(TABLES, math.ceil(missed))


def _sorted_neighbours(nodes: DataFrame, dims: int, seed: int, threshold: float, bits: int, orders: int) -> DataFrame:
    """Edges between vectors that stand close to each other in one of several orders."""
    planes = np.random.default_rng(seed).standard_normal((orders, bits + 1, dims))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            v = units(b.column(2))
            for t in range(orders):
                along = v @ planes[t].T
                last = along[:, bits]
                place = ((along[:, :bits] > 0) @ (1 << np.arange(bits))) + (last / (1 + np.abs(last)) + 1) / 2
                yield pa.RecordBatch.from_arrays([b.column(0), pa.array(np.full(len(v), t, np.int32)), pa.array(place), b.column(1), b.column(2)], names=["part", "t", "place", "node", "vec"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows < 2:
                continue
            v, node = units(b.column(4)), b.column(3).to_numpy()
            part, t = b.column(0).to_numpy(zero_copy_only=False), b.column(1).to_numpy()
            near = np.full((SIDE, len(v)), -2.0)
            for k in range(1, min(SIDE, len(v) - 1) + 1):
                same = (part[k:] == part[:-k]) & (t[k:] == t[:-k])
                near[k - 1, :-k] = np.where(same, np.einsum("ij,ij->i", v[k:], v[:-k]), -2.0)
            best = near >= np.minimum(np.sort(near, axis=0)[-2], threshold)
            k, i = np.nonzero(best & (near > -2))
            yield pa.RecordBatch.from_arrays([pa.array(node[i]), pa.array(node[i + k + 1]), pa.array(near[k, i])], names=["a", "b", "cosine"])

    placed = nodes.select("part", "node", "vec").mapInArrow(sign, "part string, t int, place double, node long, vec array<float>")
    order = ["part", "t", "place"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, EDGES)


def _nearest(edges: DataFrame) -> DataFrame:
    """Each vector's KEPT nearest neighbours among the edges, read in both directions."""
    both = edges.select(F.explode(F.array(F.struct("a", "b", "cosine"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "cosine"))).alias("e")).select("e.*").distinct()
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    return both.withColumn("_rank", rank).filter(F.col("_rank") <= KEPT).drop("_rank")


def _descend(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges between the neighbours of every vector, itself included."""
    own = graph.select("a").distinct().select("a", F.col("a").alias("b"))
    lists = graph.select("a", "b").unionByName(own).join(nodes.select("node", "vec"), F.col("b") == F.col("node")).select("a", "node", "vec")

    def compare(b: pa.RecordBatch):
        v, node = units(b.column(2)), b.column(1).to_numpy()
        i, j = np.triu_indices(len(v), 1)
        return node[i], node[j], np.einsum("ij,ij->i", v[i], v[j])

    return lists.repartition("a").sortWithinPartitions("a").mapInArrow(_by_group(["a", "b", "cosine"], compare), EDGES)


def _count_links(grouped: DataFrame, threshold: float) -> DataFrame:
    """``node`` and ``n_links`` to other vectors of its group (``root``, ``node``, ``copies``, ``vec``), copies
    counted. Large groups are compared block by block."""
    sizes = grouped.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    sizes = stored(sizes.select(F.col("root").alias("_root"), "blocks"), "group-blocks")
    blocked = grouped.join(sizes, F.col("root") == F.col("_root")).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    pairs = blocked.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        F.concat_ws("/", "root", F.least("block", "other"), F.greatest("block", "other")).alias("pair"), "block", "node", "copies", "vec"
    )

    def compare(b: pa.RecordBatch):
        v, block, node, copies = units(b.column(4)), b.column(1).to_numpy(), b.column(2).to_numpy(), b.column(3).to_numpy()
        linked = v @ v.T >= threshold
        if block.min() != block.max():
            linked &= block[:, None] != block[None, :]
        else:
            np.fill_diagonal(linked, False)
        return node, linked @ copies

    counted = pairs.repartition("pair").sortWithinPartitions("pair").mapInArrow(_by_group(["node", "n_links"], compare), "node long, n_links long")
    return counted.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def _audit(nodes: DataFrame, counted: DataFrame, threshold: float, start: float, end: float) -> tuple:
    """Compare the vectors whose hash lies in a share of all hashes with all vectors. Returns how many have 1 to KEPT
    neighbours to link with and the sum of their shares of links found, then both for those that have more."""
    place = F.pmod(F.xxhash64("node"), F.lit(1 << 40)) / float(1 << 40)
    sample = nodes.filter((place >= start) & (place < end)).select("part", "node", "vec").toArrow().combine_chunks()
    asked = {}
    for name in sample.column("part").unique().to_pylist():
        own = sample.filter(pc.equal(sample.column("part"), name))
        asked[name] = own.column("node").to_numpy(), units(own.column("vec").combine_chunks())
    sent = nodes.sparkSession.sparkContext.broadcast(asked)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            part = b.column(0).dictionary_encode()
            codes = part.indices.to_numpy()
            for code, name in enumerate(part.dictionary.to_pylist()):
                if name not in sent.value:
                    continue
                ids, q = sent.value[name]
                own = b.take(pa.array(np.flatnonzero(codes == code)))
                v, node, copies = units(own.column(2)), own.column(1).to_numpy(), own.column(3).to_numpy()
                links, others = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
                step = max(1, (1 << 22) // len(ids))
                for i in range(0, len(v), step):
                    linked = (q @ v[i : i + step].T >= threshold) & (ids[:, None] != node[None, i : i + step])
                    links += linked @ copies[i : i + step]
                    others += linked.sum(axis=1)
                met = others > 0
                yield pa.RecordBatch.from_arrays([pa.array(ids[met]), pa.array(links[met]), pa.array(others[met])], names=["node", "true_links", "others"])

    true = nodes.select("part", "node", "vec", "copies").mapInArrow(compare, "node long, true_links long, others long")
    true = true.groupBy("node").agg(F.sum("true_links").alias("true_links"), F.sum("others").alias("others"))
    share = F.least("true_links", F.coalesce("n_links", F.lit(0))) / F.col("true_links")
    few = F.col("others") <= KEPT
    sums = [f for kind in (few, ~few) for f in (F.count_if(kind), F.coalesce(F.sum(F.when(kind, share)), F.lit(0.0)))]
    return tuple(true.join(counted, "node", "left").agg(*sums).first())


def _recall(nodes: DataFrame, counted: DataFrame, threshold: float) -> float:
    """Mean share of an audited vector's links that were found: of vectors with few links or of those in dense groups,
    whichever is less. The audit goes on until ENOUGH vectors with few links are met, or all or MOST_AUDITED are
    compared."""
    count = max(1, nodes.count())
    done, size, sums = 0, AUDITED, np.zeros(4)
    while done < min(count, MOST_AUDITED) and sums[0] < ENOUGH:
        sums += _audit(nodes, counted, threshold, done / count, (done + size) / count)
        done, size = done + size, min(8 * size, AUDITED_AT_ONCE)
    recall = min([found / n for n, found in (sums[:2], sums[2:]) if n], default=1.0)
    log.info("links found: %.4f; audited: %d vectors, %d with few links, %d in dense groups", recall, min(done, count), sums[0], sums[2])
    return recall


def near_vectors(vectors: DataFrame, threshold: float = 0.93, rounds: int = 2, least_recall: float = 0.98, attempts: int = 6, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per input row: ``vec_id``, ``n_links`` (other rows of its label at a cosine of ``threshold`` or
    more), ``component_id`` (the smallest id that links reach, itself included) and ``kept`` (it is that one).

    Vectors that are null, empty, zero or hold a null or non-finite component, and those without a label, link with
    nothing, nor do vectors of different lengths. Rows with a null id link, but name no component. Other
    columns are not read.

    Each attempt adds to the links of those before it, with twice the orders and one round more. A RuntimeError is
    raised if fewer than ``least_recall`` of the audited links are found after the last.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<float>").alias("vec"), F.col(label_col).cast("string").alias("label"))
    sound = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vec", lambda x: x != 0)
    rows = rows.withColumn("part", F.when(F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)), F.concat_ws("/", F.size("vec"), "label")))
    usable = rows.filter("part is not null and vec_id is not null")
    nodes = stored(usable.groupBy("part", "vec").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "vectors")
    links = None
    lengths = [r[0] for r in nodes.select(F.size("vec")).distinct().collect()]
    largest = nodes.groupBy("part").count().agg(F.max("count")).first()[0] or 1
    bits, orders = plan_orders(largest, threshold, least_recall)
    for attempt in range(attempts):
        for dims in lengths:
            own = nodes.filter(F.size("vec") == dims)
            edges = stored(_sorted_neighbours(own, dims, attempt, threshold, bits, orders << attempt), "edges")
            seen = edges
            for _ in range(max(rounds, bits // 4) + attempt):
                graph = stored(_nearest(edges), "neighbours")
                edges = stored(graph.unionByName(_descend(graph, own)), "edges")
                seen = seen.unionByName(edges)
            close = seen.filter(F.col("cosine") >= threshold).select("a", "b")
            links = close if links is None else links.unionByName(close)
        if links is None:
            break
        links = stored(links.distinct(), "links")
        roots = connected_components(links)
        rooted = nodes.join(roots.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left").withColumn("root", F.coalesce("root", "node")).drop("_node")
        grouped = stored(rooted, "linked-vectors")
        counted = stored(_count_links(grouped, threshold), "link-counts")
        recall = _recall(nodes, counted, threshold)
        if recall >= least_recall:
            break
    else:
        raise RuntimeError(f"only {recall:.4f} of the audited links were found in {attempts} attempts, not {least_recall}")
    if links is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    known = grouped.join(counted.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left")
    known = stored(known.select(F.col("part").alias("_part"), F.col("vec").alias("_vec"), "root", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("links")), "vector-groups")
    met = rows.join(known, (F.col("part") == F.col("_part")) & (F.col("vec") == F.col("_vec")), "left")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("root", "vec_id"))
    return met.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
