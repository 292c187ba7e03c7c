"""Removal of long repeated passages by prefix-free parsing.

Every byte covered by a string of ``length`` bytes that also starts elsewhere in the corpus is removed. A
suffix array of the corpus would put equal strings next to each other; prefix-free parsing gets that order
from a dictionary of phrases and the parse, without sorting the corpus itself:

1. *Triggers.* A rolling hash runs over blocks of half of ``length``. The least hash within ``length`` bytes
   triggers; it depends on those bytes alone, so equal strings have equal triggers wherever they stand.
2. *Phrases.* Neighbouring strings with the same trigger form a phrase. Phrases overlap by ``length - 1``
   bytes: each string lies within exactly one, and no order beyond the phrase is needed to compare it.
3. *Parse.* Phrases are counted by trigger. A trigger that occurs once (most of any clean text) ends its
   strings here. A phrase that occurs more than once is repeated whole.
4. *Dictionary.* Phrases that share a trigger but differ are listed once each, with their bytes. Their suffixes are
   sorted, and a string is repeated if a neighbour in suffix order has its first ``length`` bytes in common. Only
   suffixes under one trigger can, so triggers are dealt over tasks. The few triggers with more than ``TOGETHER``
   phrases would not fit one task: their strings are dealt by digest instead, with the same result.
5. *Corpus order.* What the dictionary tells of a phrase holds wherever the parse has that phrase.

Copies cost a row for each phrase, not for each pair or byte. A text has a row for every 100 bytes or so, each
under another trigger, so a passage that very many documents share is spread over as many keys as it has
phrases; the rows of a key are streamed in order and may spill, and are never gathered in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.llm.stored import stored

TOGETHER = 4096  # phrases whose suffixes one task sorts at a time
SEGMENT = 1 << 18  # bytes hashed at a time; positions within fit the low bits of a trigger
LOW = np.uint64(20)
_RNG = np.random.default_rng(2024)
BYTE_CODES = _RNG.integers(0, 2**64, 256, np.uint64)
BASE = int(_RNG.integers(0, 2**62)) * 4 + 3
INVERSE = pow(BASE, -1, 2**64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(count - 1, base, np.uint64)])


POWERS, INVERSES = _powers(BASE, SEGMENT), _powers(INVERSE, SEGMENT)


def block_hashes(raw: np.ndarray, block: int) -> np.ndarray:
    """Mixed rolling hash of every ``block`` bytes of at most SEGMENT bytes."""
    sums = np.cumsum(BYTE_CODES[raw] * POWERS[: len(raw)])
    h = sums[block - 1 :].copy()
    h[1:] -= sums[:-block]
    h *= INVERSES[: len(h)]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    return h


def least_within(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` neighbouring values."""
    count = len(values)
    padded = np.full(-(-count // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:count] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: count - width + 1], ahead[width - 1 : count])


def phrases(text: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """Phrases of a text: first string's start, number of strings, trigger and digest of the phrase's bytes."""
    block = length // 2
    width = length - block + 1
    raw = np.frombuffer(text, np.uint8)
    step = SEGMENT - length + 1
    for at in range(0, len(raw) - length + 1, step):
        part = raw[at : at + SEGMENT]
        h = block_hashes(part, block)
        triggers = least_within((h >> LOW << LOW) | np.arange(len(h), dtype=np.uint64), width)
        starts = np.r_[0, np.flatnonzero(triggers[1:] != triggers[:-1]) + 1]
        counts = np.diff(np.r_[starts, len(triggers)])
        keys = h[triggers[starts] & np.uint64((1 << 20) - 1)].view(np.int64)
        for s, n, k in zip((starts + at).tolist(), counts.tolist(), keys.tolist()):
            yield s, n, k, xxhash.xxh3_64_intdigest(text[s : s + n + length - 1]) - (1 << 63)


def _parse(rows: DataFrame, length: int) -> DataFrame:
    """Distinct phrases of each text with their ``starts``; a line repeated many times in a text is one row.
    A text is named by its id and its own hash: rows that agree in both are alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lengths, found, starts = [], [], []
            for text in b.column(2).cast(pa.binary()).to_pylist():
                own: dict[tuple[int, int, int], list[int]] = {}
                if text and len(text) >= length:
                    for start, *phrase in phrases(text, length):
                        own.setdefault(tuple(phrase), []).append(start)
                lengths.append(len(own))
                found += own.keys()
                starts += own.values()
            at = np.repeat(np.arange(b.num_rows), lengths)
            columns = np.array(found, np.int64).reshape(-1, 3)
            kept = b.select([0, 1]).take(pa.array(at))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(starts, pa.list_(pa.int64())), *(pa.array(columns[:, i]) for i in range(3))], names=["doc_id", "text_hash", "starts", "strings", "trigger", "phrase"]
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, text_hash long, starts array<long>, strings long, trigger long, phrase long")


def _same_text(left: str, right: str):
    return F.expr(f"{left}.doc_id <=> {right}.doc_id and {left}.text_hash <=> {right}.text_hash")


def _dictionary(rows: DataFrame, variants: DataFrame, length: int) -> DataFrame:
    """The variants with their bytes (``body``)."""
    fields = ["start", "strings", "trigger", "copied", "crowded"]
    wanted = variants.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct(*fields)).alias("variants"))
    joined = rows.alias("r").join(wanted.alias("w"), _same_text("r", "w")).select("r.doc_id", "r.text_hash", "r.text", "w.variants")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i, listed in enumerate(b.column(3)):
                text, own = memoryview(b.column(2)[i].as_buffer()), listed.values
                spans = zip(own.field("start").to_pylist(), own.field("strings").to_pylist())
                bodies = pa.array([bytes(text[at : at + n + length - 1]) for at, n in spans], pa.binary())
                same = b.select([0, 1]).take(pa.array([i] * len(own)))
                yield pa.RecordBatch.from_arrays([*same.columns, *(own.field(f) for f in fields), bodies], names=["doc_id", "text_hash", *fields, "body"])

    kind = T.StructType([*joined.schema.fields[:2], *(variants.schema[f] for f in fields), T.StructField("body", T.BinaryType())])
    return joined.mapInArrow(run, kind)


def repeated_strings(bodies: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Strings of ``length`` bytes that two of the distinct phrases ``bodies`` have in common: phrase and offset.

    Phrases are laid out as rows with their triggers in one column. Equal strings have equal triggers at equal places,
    so they start in one column. From right to left, a stable sort by one more byte turns the suffix order of a
    column into that of the next, and neighbours in it are compared.
    """
    block = length // 2
    lead = length - block  # a trigger starts at most so far into its phrase
    table = np.zeros((len(bodies), lead + length), np.uint8)
    first = np.empty(len(bodies), np.int64)
    for i, body in enumerate(bodies):
        raw = np.frombuffer(body, np.uint8)
        first[i] = lead - np.argmin(block_hashes(raw[:length], block) >> LOW)
        table[i, first[i] : first[i] + len(raw)] = raw
    after = first + np.fromiter(map(len, bodies), np.int64, len(bodies)) - (length - 1)
    columns = np.ascontiguousarray(table.T)
    order = np.arange(len(bodies))
    rows, places = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for c in range(lead + length - 1, -1, -1):
        order = order[np.argsort(columns[c][order], kind="stable")]
        here = order[(first[order] <= c) & (c < after[order])]
        if len(here) > 1:
            strings = table[here, c : c + length]
            same = (strings[1:] == strings[:-1]).all(axis=1)
            found = here[np.r_[same, False] | np.r_[False, same]]
            rows.append(found)
            places.append(c - first[found])
    return np.concatenate(rows), np.concatenate(places)


def _by_suffix(dictionary: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``start`` and the ``offsets`` of repeated strings of each phrase that has any and is
    not known to be repeated whole; triggers of at most TOGETHER phrases."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def out(part: pa.Table) -> pa.RecordBatch:
            row, place = repeated_strings(part.column("body").to_pylist(), length)
            fresh = ~part.column("copied").to_numpy()[row]
            order = np.argsort(row[fresh], kind="stable")
            row, place = row[fresh][order], place[fresh][order]
            starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]]) if len(row) else np.empty(0, np.int64)
            offsets = pa.ListArray.from_arrays(pa.array(np.r_[starts, len(row)], pa.int32()), pa.array(place))
            kept = part.select(["doc_id", "text_hash", "start"]).take(pa.array(row[starts])).combine_chunks()
            return pa.RecordBatch.from_arrays([*(c.combine_chunks() for c in kept.columns), offsets], names=["doc_id", "text_hash", "start", "offsets"])

        for b in batches:
            held.append(b)
            if sum(h.num_rows for h in held) < TOGETHER:
                continue
            part = pa.Table.from_batches(held)
            trigger = part.column("trigger").to_numpy()
            ends = np.flatnonzero(trigger[1:] != trigger[:-1]) + 1  # the last trigger may go on in the next batch
            at = 0
            while len(ends) and at < ends[-1]:
                to = int(ends[max(np.searchsorted(ends, at + TOGETHER, "right") - 1, np.searchsorted(ends, at, "right"))])
                yield out(part.slice(at, to - at))
                at = to
            held = part.slice(at).to_batches()
        if held:
            yield out(pa.Table.from_batches(held))

    dealt = dictionary.select("doc_id", "text_hash", "start", "trigger", "copied", "body").repartition("trigger").sortWithinPartitions("trigger")
    return dealt.mapInArrow(run, T.StructType([*dealt.schema.fields[:3], T.StructField("offsets", T.ArrayType(T.LongType()))]))


def _by_digest(dictionary: DataFrame, length: int) -> DataFrame:
    """As ``_by_suffix``, for triggers of any number of phrases: each string is a row, and equal ones meet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i, body in enumerate(b.column(4).to_pylist()):
                count = len(body) - length + 1
                view = memoryview(body)
                cuts = np.fromiter((xxhash.xxh3_64_intdigest(view[k : k + length]) for k in range(count)), np.uint64, count)
                same = b.select([0, 1, 2, 3, 5]).take(pa.array([i] * count))
                yield pa.RecordBatch.from_arrays([*same.columns, pa.array(cuts.view(np.int64)), pa.array(np.arange(count))], names=[*same.schema.names, "cut", "offset"])

    listed = dictionary.select("doc_id", "text_hash", "start", "trigger", "body", "copied")
    strings = listed.mapInArrow(run, T.StructType([f for f in listed.schema.fields if f.name != "body"]).add("cut", "long").add("offset", "long"))
    met = Window.partitionBy("cut", "trigger")  # which equal strings have in common
    return strings.withColumn("n", F.count(F.lit(1)).over(met)).filter("n > 1 and not copied").groupBy("doc_id", "text_hash", "start").agg(F.collect_list("offset").alias("offsets"))


def repeated_spans(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stretches of repeated strings: ``doc_id``, ``text_hash`` (Spark's xxhash64 of the text) and ``spans``,
    an array of (start, end) in bytes that may overlap. Texts without any have no row."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    alike = Window.partitionBy("trigger").orderBy("phrase")
    whole = Window.partitionBy("trigger")
    seen = _parse(rows, length).select(
        "*",
        F.lag("phrase").over(alike).alias("before"),
        F.lead("phrase").over(alike).alias("after"),
        (F.min("phrase").over(whole) != F.max("phrase").over(whole)).alias("varied"),
        (F.count(F.lit(1)).over(whole) > TOGETHER).alias("crowded"),
    )
    same_before, same_after = F.col("before").eqNullSafe(F.col("phrase")), F.col("after").eqNullSafe(F.col("phrase"))
    found = stored(
        seen.select(
            "doc_id", "text_hash", "starts", "strings", "trigger", "crowded", (same_before | same_after | (F.size("starts") > 1)).alias("copied"), (F.col("varied") & ~same_before).alias("listed")
        ).filter("copied or listed"),
        "repeated-phrases",
    )
    variants = found.filter("listed").withColumn("start", F.get("starts", F.lit(0)))
    dictionary = stored(_dictionary(rows, variants, length), "phrase-dictionary")
    single = _by_suffix(dictionary.filter("not crowded"), length).unionByName(_by_digest(dictionary.filter("crowded"), length))
    parts = single.select("doc_id", "text_hash", F.transform("offsets", lambda o: F.struct((F.col("start") + o).alias("from"), (F.col("start") + o + length).alias("to"))).alias("spans"))
    copied = found.filter("copied").select(
        "doc_id", "text_hash", F.transform("starts", lambda s: F.struct(s.alias("from"), (s + F.col("strings") + (length - 1)).alias("to"))).alias("spans")
    )
    return parts.unionByName(copied).groupBy("doc_id", "text_hash").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def cut_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``text`` without the spans, and the number of stretches removed."""
    kept, at, runs = [], 0, 0
    end = -1
    for s, e in sorted(spans):
        if s > end:
            kept.append(text[at:s])
            runs += 1
        at = end = max(end, e)
    kept.append(text[at:])
    return b"".join(kept), runs


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text", with_text: bool = True, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row without the bytes of strings of ``length`` bytes that start more than once in all
    texts: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches), ``kept_sha256`` and, unless
    ``with_text`` is false, ``kept_text``.

    Strings are judged on the input, never across two texts, and may overlap in one text. A null text counts
    as empty, and texts shorter than ``length`` stay whole. ``kept_text`` leaves out the rest of a
    character that a cut divides; it is null where the text was. Repeated rows are copies of one another and
    lose what they share. Columns named in ``carried`` come along in a struct ``carried``; others are not read.
    """
    spans = repeated_spans(docs, length, id_col, text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"), F.struct(*(carried or [F.lit(0).alias("_")])).alias("carried"))
    joined = rows.alias("r").join(spans.alias("s"), _same_text("r", "s"), "left").select("r.doc_id", "r.text", F.expr("transform(s.spans, x -> x.from)").alias("starts"), F.expr("transform(s.spans, x -> x.to)").alias("ends"), "r.carried")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for text, starts, ends in zip(b.column(1).cast(pa.binary()).to_pylist(), b.column(2).to_pylist(), b.column(3).to_pylist()):
                raw = text or b""
                kept, runs = cut_spans(raw, zip(starts, ends)) if starts else (raw, 0)
                out.append((len(raw), len(raw) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore") if with_text and text is not None else None))
            size, removed, runs, digest, kept = zip(*out) if out else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(digest, pa.string()), pa.array(kept, pa.string()), b.column(4)],
                names=names,
            )

    own = T.StructType([rows.schema["doc_id"]]).add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept_sha256", "string").add("kept_text", "string")
    names = [*own.names, "carried"]
    result = joined.mapInArrow(run, own.add(rows.schema["carried"]))
    return result.drop(*[c for c, wanted in (("kept_text", with_text), ("carried", carried)) if not wanted])
