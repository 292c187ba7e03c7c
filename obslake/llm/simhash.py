"""Near-duplicate documents by SimHash, compared through pivot distance tables.

A document's fingerprint has 64 bits; near copies differ in a few. Equal fingerprints are merged first, so
the work below is on distinct ones. Two fingerprints within ``max_bits`` agree on at least
``blocks - max_bits`` of ``blocks`` bit blocks, and an equi-join key is made of every such choice of blocks;
this finds every close pair without comparing all. Fingerprints that share a key are compared by their
pivot distance tables: the Hamming distances to a fixed set of reference fingerprints. By the triangle
inequality the distances of a close pair differ by at most ``max_bits`` in every coordinate, so a pair with
a larger difference is discarded; the survivors are verified bit by bit. Each key's links are reduced to
a spanning forest before they leave the task: as many rows as fingerprints, not as pairs.

A key that more than ``TOGETHER`` fingerprints share is not compared in one task. Its fingerprints pass on to keys of
more and smaller blocks, of which close pairs must share more bits. The last keys leave so few bits open that the
number of distinct fingerprints under one of them is bounded.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.operators.components import connected_components
from obslake.llm.stored import stored

SEED = 42
CHUNK = 1 << 16
TOGETHER = 1 << 15  # fingerprints of one key that a task compares
FINER = (0, 3, 7)  # blocks added for the fingerprints of crowded keys


def simhash(text: bytes, shingle: int = 3) -> int:
    """Signed 64-bit fingerprint of UTF-8 text: bit set where over half of the shingles' XXH64 have it set.

    A-Z are lower-cased, words are split at ASCII white space, repeated shingles count each time; with fewer
    words than ``shingle`` the whole sequence is one shingle, and without words the fingerprint is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else iter([b" ".join(words)])
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count).astype(">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, count, CHUNK):
        part = hashes[i : i + CHUNK]
        ones += np.unpackbits(part.view(np.uint8).reshape(len(part), 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """One row per input row: ``doc_id``, ``text_hash`` (Spark's xxhash64 of the text) and its ``fingerprint`` as a
    long; a null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = [simhash(t, shingle) if t else 0 for t in b.column(2).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(prints, pa.int64())], names=["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields[:2], T.StructField("fingerprint", T.LongType())]))


def block_masks(blocks: int, keep: int) -> list[int]:
    """Masks of every choice of ``keep`` of ``blocks`` nearly equal runs of the 64 bits."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    runs = [((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in range(blocks)]
    return [sum(choice) for choice in combinations(runs, keep)]


def pivots(count: int) -> np.ndarray:
    """``count`` fixed pseudo-random reference fingerprints."""
    return np.array([xxhash.xxh64_intdigest(i.to_bytes(8, "little"), SEED) for i in range(count)], np.uint64)


def spanning_links(prints: np.ndarray, table: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices (i, j) of links that connect whatever fingerprints lie within ``max_bits`` of each other.

    ``table`` holds each fingerprint's pivot distances. The search visits every fingerprint once and
    compares it with those not reached yet.
    """
    left, right = [], []
    unseen = np.arange(1, len(prints))
    queue = deque([0])
    while len(unseen):
        if not queue:
            queue.append(int(unseen[0]))
            unseen = unseen[1:]
            continue
        i = queue.popleft()
        near = np.abs(table[unseen, 0] - table[i, 0]) <= max_bits
        maybe = unseen[near]
        far = np.abs(table[maybe] - table[i]).max(axis=1) > max_bits
        maybe = maybe[~far]
        found = maybe[np.bitwise_count(prints[maybe] ^ prints[i]) <= max_bits]
        if len(found):
            left.append(np.full(len(found), i))
            right.append(found)
            queue.extend(found.tolist())
            unseen = np.setdiff1d(unseen, found, assume_unique=True)
    if not left:
        return np.empty(0, int), np.empty(0, int)
    return np.concatenate(left), np.concatenate(right)


def _links(distinct: DataFrame, max_bits: int, blocks: int, pivot_count: int, most: int | None) -> DataFrame:
    """Links ``a``, ``b`` between fingerprints that share a key; ``b`` is null where over ``most`` share the key of ``a``,
    which are not compared."""
    masks = block_masks(blocks, blocks - max_bits)
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m))) for k, m in enumerate(masks)])
    keyed = distinct.select(F.explode(keys).alias("key"), "fingerprint")
    reference = pivots(pivot_count)
    nothing = [np.empty(0, np.int64)]

    def out(a: list[np.ndarray], b: list[np.ndarray], crowd: list[np.ndarray]) -> pa.RecordBatch:
        left, right, rest = (np.concatenate(nothing + x) for x in (a, b, crowd))
        return pa.RecordBatch.from_arrays([pa.array(np.r_[left, rest]), pa.array(np.r_[right, rest], mask=np.arange(len(left) + len(rest)) >= len(left))], names=["a", "b"])

    def link(key: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        prints = value.view(np.uint64)
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        sizes = np.diff(np.r_[starts, len(key)])
        a, b, crowd = [], [], []
        for s, n in zip(starts[sizes > 1], sizes[sizes > 1]):
            if most and n > most:
                crowd.append(value[s : s + n])
                continue
            group = prints[s : s + n]
            table = np.bitwise_count(group[:, None] ^ reference[None, :]).astype(np.int16)
            i, j = spanning_links(group, table, max_bits)
            a.append(value[s + i])
            b.append(value[s + j])
        return out(a, b, crowd)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []  # rows of the last key, which may go on in the next batch
        crowded = None  # the last key, once its rows pass on as they come
        for batch in batches:
            key, value = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            if crowded is not None:
                rest = int(np.searchsorted(key, crowded, "right"))
                yield out([], [], [value[:rest]])
                key, value = key[rest:], value[rest:]
            if not len(key):
                continue
            crowded = None
            if held and held[0][0][0] == key[-1]:
                held.append((key, value))
                if most and sum(len(k) for k, _ in held) > most:
                    yield out([], [], [v for _, v in held])
                    held, crowded = [], key[-1]
                continue
            cut = int(np.searchsorted(key, key[-1]))
            whole = [*held, (key[:cut], value[:cut])]
            held = [(key[cut:], value[cut:])]
            key, value = np.concatenate([k for k, _ in whole]), np.concatenate([v for _, v in whole])
            if len(key):
                yield link(key, value)
        if held:
            yield link(np.concatenate([k for k, _ in held]), np.concatenate([v for _, v in held]))

    return keyed.repartition("key").sortWithinPartitions("key", "fingerprint").mapInArrow(run, "a long, b long").distinct()


def close_links(distinct: DataFrame, max_bits: int = 3, blocks: int = 5, pivot_count: int = 16, together: int = TOGETHER) -> DataFrame:
    """Links ``a``, ``b`` between distinct longs in column ``fingerprint`` that connect every two within
    ``max_bits`` bits, directly or through others. Keys of more than ``together`` fingerprints are split."""
    found = []
    for more in FINER:
        links = stored(_links(distinct, max_bits, blocks + more, pivot_count, None if more == FINER[-1] else together), "fingerprint-links")
        found.append(links.filter("b is not null"))
        crowd = links.filter("b is null")
        if crowd.isEmpty():
            break
        distinct = crowd.select(F.col("a").alias("fingerprint")).distinct()
    return reduce(DataFrame.unionByName, found).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` and ``text_hash``.

    ``component_id`` is the smallest id among the documents reachable through links of at most ``max_bits``
    differing bits, itself included. Null and empty texts share fingerprint zero. A row whose id is null
    still links others; its component is named by the ids that are not null. Repeated rows come back
    repeated; an empty table gives an empty result. Other columns of ``docs`` are not read.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(close_links(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    grouped = stored(grouped, "fingerprint-groups")
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(grouped.join(names, "root").select(F.col("fingerprint").alias("_print"), "component_id"), "fingerprint-names")
    return prints.join(named, F.col("fingerprint") == F.col("_print")).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "text_hash")


def keep_first(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that name their group in ``groups`` (from ``near_duplicates``): one document of each.

    Different texts under one id are judged each for itself; if that id names the group of several, all of those stay.
    Rows equal in id and text stay once, and rows without an id stay, as no group can name them.
    """
    kept = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("id"), "text_hash").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    named = rows.join(kept, ["id", "text_hash"]).dropDuplicates(["id", "text_hash"])
    return named.select("row.*").unionByName(docs.filter(F.col(id_col).isNull()))
