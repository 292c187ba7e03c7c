"""Packing tokenised documents into training sequences of one length, with no padding but what cannot be avoided.

1. *Pieces.* A document's ids are cut every ``size`` tokens; the last piece is what is left.
2. *Histogram.* Pieces are counted by length, at most ``size`` numbers however large the corpus is.
3. *Patterns.* Shortest-pack-first: lengths are placed longest first, each into the sequences with the most room
   left. Sequences that are filled alike form one pattern with a count, so a step places a whole run of equal lengths.
4. *Gaps.* The emptiest sequences are taken apart again, as many as it takes to fill the gaps of all others; only
   their pieces are cut once more. What is left over becomes sequences whose lengths are powers of two.
5. *Ranks.* Patterns are joined back to the pieces by a piece's rank among those of its length.

Ranks need no window over a length: each task numbers its own pieces, and one small row for each task and length
says how many came before.
"""

from __future__ import annotations

import heapq
import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from obslake.llm.stored import stored

CACHE = 400_000  # chunks that a task's process remembers

# A tokenizer that lower-cases, drops white space and cuts what is left by this pattern gives a text the ids of its
# chunks between spaces, so each distinct chunk is encoded once. Chunks of ASCII and Latin-1 letters are cut here too.
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PLAIN = re.compile(r"[!-~à-öø-ÿ]+")
PLAIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zà-öø-ÿ]+|[0-9]|[^a-zà-öø-ÿ0-9]+")
# The vocabulary writes each byte of a word as a character: the letters à to ÿ are byte C3 and one more, and two of those
# bytes, which are not printable as characters, have characters of their own.
BYTES = {ord(c): "\u00c3" + {0xA0: "\u0142", 0xAD: "\u0143"}.get(c.encode()[1], chr(c.encode()[1])) for c in map(chr, range(0xE0, 0x100))}


def encodes_by_word(tokenizer_file: str) -> bool:
    """Whether the tokenizer of a file is of the kind described above."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    splits = [s for s in (spec["pre_tokenizer"] or {}).get("pretokenizers", []) if s["type"] == "Split"]
    dropped = [s for s in splits if s["behavior"] == "Removed" and s["invert"] and s["pattern"] == {"Regex": WORDS}]
    return [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])] == NORMALIZERS and len(splits) == len(dropped) == 1


class TextIds(dict):
    """Token ids of texts, as bytes of little-endian 32-bit integers; remembers the chunks it has seen."""

    def __init__(self, tokenizer_file: str, by_word: bool):
        self.tokenizer, self.by_word = Tokenizer.from_file(tokenizer_file), by_word
        self.words: dict[str, bytes] = {}

    def encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            if len(self.words) >= CACHE:
                self.words.clear()
            ids = self.words[word] = np.array([t.id for t in self.tokenizer.model.tokenize(word.translate(BYTES))], "<u4").tobytes()
        return ids

    def __missing__(self, chunk: bytes) -> bytes:
        text = chunk.decode()
        lower = text.lower()
        plain = PLAIN.fullmatch(lower) and "<|" not in text  # which begins the name of a special token
        ids = b"".join(map(self._word, PLAIN_WORDS.findall(lower))) if plain else self.encoded(text)
        if len(self) >= CACHE:
            self.clear()
        self[chunk] = ids
        return ids

    def of(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split())) if self.by_word else self.encoded(text.decode())


@dataclass
class Layout:
    """Where the pieces of each length go. A run holds ``count`` pieces of one length from a rank on.

    ``keys`` are the runs' lengths and first ranks, in order. A run's pieces go to neighbouring sequences from
    ``sequence`` on, at ``offset``; where ``stream`` is not negative, they are laid end to end from there instead, and
    the gaps, laid end to end too, cut them: ``gaps`` has each kind's start in the stream, room, first sequence and offset.
    """

    keys: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    stream: np.ndarray
    gaps: np.ndarray

    def places(self, lengths: np.ndarray, ranks: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each piece the lengths it is cut into, with their sequences and offsets."""
        run = np.searchsorted(self.keys, key_of(lengths, ranks), "right") - 1
        ahead = ranks - (self.keys[run] & RANKS)
        sequence, offset, at = self.sequence[run] + ahead, self.offset[run], self.stream[run]
        at = np.where(at < 0, at, at + ahead * lengths)
        return [self._cut(n, p) if p >= 0 else ((n,), (s,), (o,)) for n, s, o, p in zip(lengths.tolist(), sequence.tolist(), offset.tolist(), at.tolist())]

    def _cut(self, length: int, at: int) -> tuple[list[int], list[int], list[int]]:
        parts, end = [], at + length
        while at < end:
            start, room, sequence, offset = self.gaps[np.searchsorted(self.gaps[:, 0], at, "right") - 1].tolist()
            number, used = divmod(at - start, room)
            taken = min(room - used, end - at)
            parts.append((taken, sequence + number, offset + used))
            at += taken
        return tuple(zip(*parts))


RANKS = (1 << 44) - 1  # bits of a key that hold the rank


def key_of(length, rank):
    return length << 44 | rank


def lay_out(histogram: dict[int, int], size: int) -> Layout:
    """Shortest-pack-first over the number of pieces of each length (1 to ``size``)."""
    runs, patterns, sequences = [], [], 0  # patterns: (-room, first sequence, count), the roomiest first

    def fill(length: int, rank: int, count: int, sequence: int, room: int, each: int = 1) -> None:
        for k in range(each):
            runs.append((length, rank + k * count, count, sequence, size - room + k * length))
        if room > each * length:
            heapq.heappush(patterns, (each * length - room, sequence, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if patterns and -patterns[0][0] >= length:
                room, sequence, count = heapq.heappop(patterns)
                taken, each = min(left, count), 1
                if taken < count:
                    heapq.heappush(patterns, (room, sequence + taken, count - taken))
                fill(length, rank, taken, sequence, -room)
            else:  # new sequences, each with as many pieces as fit
                each = min(size // length, left)
                taken = left // each
                fill(length, rank, taken, sequences, size, each)
                sequences += taken
            rank, left = rank + taken * each, left - taken * each
    return _fill_gaps(runs, sorted(patterns), sequences, size)


def _fill_gaps(runs: list[tuple], patterns: list[tuple], sequences: int, size: int) -> Layout:
    """Take apart the emptiest sequences, each of which makes ``size`` tokens of gaps disappear."""
    excess = -(-sum(-room * count for room, _, count in patterns) // size)
    apart, open_ = [], []
    for room, sequence, count in patterns:
        taken = min(excess, count)
        excess -= taken
        if taken:
            apart.append((sequence, sequence + taken))
        if taken < count:
            open_.append((-room, sequence + taken, count - taken))
    apart.sort()
    starts, ends = np.array(apart, np.int64).reshape(-1, 2).T
    gone = np.r_[0, np.cumsum(ends - starts)]
    renumbered = lambda sequence: sequence - int(gone[np.searchsorted(starts, sequence, "right")])
    laid, stream = [], 0
    for length, rank, count, sequence, offset in runs:
        k, end = int(np.searchsorted(ends, sequence, "right")), sequence + count
        while sequence < end:
            inside = k < len(apart) and apart[k][0] <= sequence
            until = min(end, apart[k][inside] if k < len(apart) else end)
            laid.append((key_of(length, rank), 0, 0, stream) if inside else (key_of(length, rank), renumbered(sequence), offset, -1))
            stream += (until - sequence) * length * inside
            rank, sequence, k = rank + until - sequence, until, k + inside
    gaps, at, sequences = [], 0, sequences - int(gone[-1])
    for room, sequence, count in open_:
        gaps.append((at, room, renumbered(sequence), size - room))
        at += room * count
    for bit in range(size.bit_length(), -1, -1):
        if (stream - at) >> bit & 1:
            gaps.append((at, 1 << bit, sequences, 0))
            at, sequences = at + (1 << bit), sequences + 1
    laid.sort()
    keys, sequence, offset, streams = np.array(laid, np.int64).reshape(-1, 4).T
    return Layout(keys.copy(), sequence, offset, streams, np.array(gaps, np.int64).reshape(-1, 4))


def cut_pieces(docs: DataFrame, tokenizer_file: str, size: int, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's token ids with ``end_id`` after them, in pieces of at most ``size``: ``doc_id``, ``start``,
    ``ids``, ``doc_tokens``, the piece's ``length``, and its ``place`` among those of that length in its ``slice``."""
    by_word = encodes_by_word(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, piece, end = TextIds(tokenizer_file, by_word), TaskContext.get().partitionId(), np.uint32(end_id).tobytes()
        seen = [0] * (size + 1)
        for b in batches:
            found = [(texts.of(t) if t else b"") + end for t in b.column(1).cast(pa.binary()).to_pylist()]
            tokens = np.array([len(f) // 4 for f in found], np.int64)
            pieces = -(-tokens // size)
            of = np.repeat(np.arange(len(found)), pieces)
            start = (np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
            length = np.minimum(tokens[of] - start, size)
            places = []
            for n in length.tolist():
                places.append(seen[n])
                seen[n] += 1
            ids = pa.ListArray.from_arrays(np.r_[0, np.cumsum(length)].astype(np.int32), np.frombuffer(b"".join(found), "<i4"))
            columns = [b.column(0).take(pa.array(of)), start, ids, tokens[of], length, np.array(places, np.int64), np.full(len(of), piece, np.int64)]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=["doc_id", "start", "ids", "doc_tokens", "length", "place", "slice"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, start long, ids array<int>, doc_tokens long, length long, place long, slice long")


def pack(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Training sequences of ``size`` tokens from whole documents, one row per piece: ``doc_id``, ``start`` (the
    document's ids before it), ``length``, ``ids`` unless ``with_ids`` is false, ``ids_crc32`` (of the ids as
    little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset``, the piece's place in its sequence.

    Each id of each document is in exactly one piece, and sequences have no gaps. All are full, but for a few at the
    end whose lengths are different powers of two. A null or empty text is ``end_id`` alone. Repeated rows are packed
    each; an empty table gives an empty result. Other columns are not read.
    """
    pieces = stored(cut_pieces(docs, tokenizer_file, size, end_id, id_col, text_col), "pieces")
    earlier = Window.partitionBy("length").orderBy("slice")
    counted = pieces.groupBy("slice", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = stored(counted.select("slice", "length", "n", (F.sum("n").over(earlier) - F.col("n")).alias("before")), "piece-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    layout = docs.sparkSession.sparkContext.broadcast(lay_out(histogram, size))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            length, rank, start = (b.column(i).to_numpy() for i in (4, 5, 1))
            found = layout.value.places(length, rank)
            of = np.repeat(np.arange(len(found)), [len(lengths) for lengths, _, _ in found])
            lengths, sequences, offsets = (np.array([x for f in found for x in f[k]], np.int64) for k in range(3))
            ends = np.cumsum(lengths)
            within = ends - lengths - (np.cumsum(length) - length)[of]
            flat = b.column(2).flatten()
            raw = memoryview(flat.to_numpy().astype("<i4", copy=False)).cast("B")
            sums = np.fromiter((zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())), np.int64, len(ends))
            ids = [pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), flat)] if with_ids else []
            columns = [start[of] + within, lengths, *ids, sums, b.column(3).to_numpy()[of], sequences, offsets]
            yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(of)), *[c if isinstance(c, pa.Array) else pa.array(c) for c in columns]], names=names)

    met = pieces.join(counts, ["slice", "length"]).select("doc_id", "start", "ids", "doc_tokens", "length", (F.col("place") + F.col("before")).alias("rank"))
    kind = pieces.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {kind}, start long, length long, {'ids array<int>, ' * with_ids}ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    names = [c.split()[0] for c in result.split(", ")]
    return met.mapInArrow(place, result)
