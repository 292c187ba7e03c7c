"""Removal of benchmark passages from training documents with a generalised suffix automaton.

All test items, normalised to words, go into one automaton; it is at most twice as large as the items. A
document is streamed through it word by word, and the state tells how long a run of words ending here occurs
in some item. A run of ``window`` words (or a whole item that is shorter) is a hit.

Automata are built in tasks, each of at most ``MAX_WORDS`` words, and sent to all tasks one at a time. With one
automaton, which holds most benchmarks, documents need no shuffle and no join. With more, the few documents that an
earlier automaton hits are written down with their runs, and the pass of the last one merges them.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.llm.stored import stored

MAX_WORDS = 500_000
WORD_SIZE = 6  # bytes of a usual word with its space, to choose the number of tasks that build automata
# A-Z become a-z, 0-9, a-z and bytes of non-ASCII characters stay, everything else separates words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split() if text else []


class ItemAutomaton:
    """Suffix automaton of several word sequences, ready to stream documents through."""

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        ends: list[set] = [set()]  # items with an occurrence that ends in this state
        short: dict[int, set] = {}  # items of fewer than ``window`` words, at the state of the whole item
        for item, words in items:
            last = 0
            for w in words:
                last = self._extend(last, w)
                while len(ends) < len(self.next):
                    ends.append(set())
                ends[last].add(item)
            if 0 < len(words) < window:
                short.setdefault(last, set()).add(item)
        # From the longest state down: an item that contains a string contains its suffixes.
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True)
        for s in order:
            if self.length[self.link[s]] >= window:
                ends[self.link[s]] |= ends[s]
        # What a match that ends in a state hits: the state of its last ``window`` words, and short items.
        self.full: list[frozenset | None] = [None] * len(self.next)
        self.short: list[tuple[int, frozenset] | None] = [None] * len(self.next)
        for s in reversed(order):
            up = self.link[s]
            if self.length[s] >= window:
                self.full[s] = self.full[up] if self.length[up] >= window else frozenset(ends[s])
            above = self.short[up]
            if s in short:
                self.short[s] = (self.length[s], frozenset(short[s]) | (above[1] if above else frozenset()))
            else:
                self.short[s] = above

    def _state(self, length: int, moves: dict, link: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """State of the current item with ``word`` added; ``last`` is the state before."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        p = last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p >= 0:
            q = self.next[p][word]
            self.link[new] = q if self.length[q] == self.length[p] + 1 else self._split(p, word, q)
        return new

    def _split(self, p: int, word: bytes, q: int) -> int:
        """Copy of state ``q`` for its strings of at most ``length[p] + 1`` words."""
        copy = self._state(self.length[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = copy
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = copy
            p = self.link[p]
        return copy

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Maximal runs (start, end) of hit words, and the items whose windows occur."""
        state, matched, runs, items = 0, 0, [], set()
        moves, link, length, full, short, window = self.next, self.link, self.length, self.full, self.short, self.window
        for i, w in enumerate(words):
            to = moves[state].get(w)
            if to is None:
                while state and to is None:
                    state = link[state]
                    to = moves[state].get(w)
                if to is None:
                    matched = 0
                    continue
                matched = length[state]
            state = to
            matched += 1
            hit = 0
            if matched >= window:
                # The items of the last ``window`` words, which may belong to a shorter state.
                items |= full[state]
                hit = window
            below = short[state]
            if below is not None:
                if below[0] > matched:
                    below = short[link[state]]
                if below is not None:
                    items |= below[1]
                    hit = max(hit, below[0])
            if hit:
                start = i + 1 - hit
                while runs and runs[-1][1] >= start:
                    start = min(start, runs.pop()[0])
                runs.append((start, i + 1))
        return runs, items


class Packed:
    """A pickled object that is sent as it is and unpacked where it is received."""

    def __init__(self, data: bytes):
        self.data = data

    def __reduce__(self):
        return pickle.loads, (self.data,)


def automata(items: DataFrame, window: int, max_words: int = MAX_WORDS) -> DataFrame:
    """Stored table of pickled automata (``part``, ``automaton``) over all rows (id, text) of ``items``, each of at
    most ``max_words`` words or one item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        out = lambda: pa.RecordBatch.from_arrays([pa.array([pickle.dumps(ItemAutomaton(held, window))], pa.binary())], names=["automaton"])
        for b in batches:
            for item, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                words = words_of(text.encode())
                if held and size + len(words) > max_words:
                    yield out()
                    held, size = [], 0
                if words:
                    held.append((item, words))
                    size += len(words)
        if held:
            yield out()

    size = items.agg(F.sum(F.octet_length(items.columns[1]))).first()[0] or 0
    built = items.repartition(1 + size // (WORD_SIZE * max_words)).mapInArrow(run, "automaton binary")
    return stored(built.select(F.monotonically_increasing_id().alias("part"), "automaton"), "item-automata")


def _hits(rows: DataFrame, sent: Broadcast) -> DataFrame:
    """``doc_id``, ``text_hash``, ``runs`` and ``items`` of the texts that the automaton hits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [sent.value.hits(words_of(t.encode() if t else None)) for t in b.column(2).to_pylist()]
            hit = [i for i, (runs, _) in enumerate(found) if runs]
            own = b.select([0, 1]).take(pa.array(hit, pa.int64()))
            runs = pa.array([found[i][0] for i in hit], pa.list_(pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays([*own.columns, runs, pa.array([[str(x) for x in found[i][1]] for i in hit], pa.list_(pa.string()))], names=["doc_id", "text_hash", "runs", "items"])

    listed = rows.select("doc_id", "text_hash", "text")
    return listed.mapInArrow(run, T.StructType(listed.schema.fields[:2]).add("runs", T.ArrayType(T.ArrayType(T.LongType()))).add("items", T.ArrayType(T.StringType())))


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for s, e in sorted(runs):
        if out and s <= out[-1][1]:
            out[-1] = (out[-1][0], max(e, out[-1][1]))
        else:
            out.append((s, e))
    return out


def without_runs(text: str, runs: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``runs``, each run with what stands between its words."""
    if not runs:
        return text
    raw = text.encode()
    plain = raw.translate(WORD_BYTES)
    spans, at = [], 0
    for w in plain.split():
        at = plain.index(w, at)
        spans.append((at, at + len(w)))
        at += len(w)
    kept, at = [], 0
    for s, e in runs:
        kept.append(raw[at : spans[s][0]])
        at = spans[e - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def match_items(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    max_coverage: float = 0.5,
    max_words: int = MAX_WORDS,
    with_text: bool = True,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence of a window),
    ``item_ids`` (sorted as strings), ``clean_text`` and ``dropped``.

    ``clean_text`` is the text without the hit spans (null unless ``with_text``); a document of which more
    than ``max_coverage`` is hit is ``dropped``. Null and empty texts have no words and stay as they are, as do all texts when there are no
    items. Items without words, or without an id, match nothing. Repeated rows and items count once per row
    and once per item id. Columns named in ``carried`` come along in a struct ``carried``; others are not read.
    """
    sc = docs.sparkSession.sparkContext
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"), F.struct(*(carried or [F.lit(0).alias("_")])).alias("carried"))
    table = automata(items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("item_text")).dropna(), window, max_words)
    parts = [r.part for r in table.select("part").collect()]
    send = lambda part: sc.broadcast(Packed(bytes(table.filter(F.col("part") == part).first().automaton)))
    before = []
    for part in parts[:-1]:
        sent = send(part)
        before.append(stored(_hits(rows, sent), "item-hits"))
        sent.destroy()
    last = send(parts[-1]) if parts else sc.broadcast(ItemAutomaton([], window))
    if before:
        known = reduce(DataFrame.unionByName, before).groupBy("doc_id", "text_hash").agg(F.flatten(F.collect_list("runs")).alias("runs"), F.flatten(F.collect_list("items")).alias("items"))
        rows = rows.alias("d").join(known.alias("k"), F.expr("d.doc_id <=> k.doc_id and d.text_hash = k.text_hash"), "left").select("d.doc_id", "text", "carried", "runs", "items")
    else:
        rows = rows.select("doc_id", "text", "carried", F.lit(None).cast("array<array<bigint>>").alias("runs"), F.lit(None).cast("array<string>").alias("items"))
    names = ["doc_id", "n_words", "n_hit", "item_ids", "clean_text", "dropped", "carried"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for text, known_runs, known_items in zip(*(b.column(i).to_pylist() for i in (1, 3, 4))):
                words = words_of(text.encode() if text else None)
                runs, found = last.value.hits(words)
                runs = merged(runs + [tuple(r) for r in known_runs or ()])
                ids = sorted({*map(str, found), *(known_items or ())})
                hit = sum(e - s for s, e in runs)
                out.append((len(words), hit, ids, (without_runs(text, runs) if runs else text) if with_text else None, hit > max_coverage * len(words)))
            n, h, i, c, d = zip(*out) if out else ((), (), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(n, pa.int64()), pa.array(h, pa.int64()), pa.array(i, pa.list_(pa.string())), pa.array(c, pa.string()), pa.array(d, pa.bool_()), b.column(2)], names=names
            )

    own = T.StructType([rows.schema["doc_id"]]).add("n_words", "long").add("n_hit", "long").add("item_ids", T.ArrayType(T.StringType())).add("clean_text", "string").add("dropped", "boolean")
    result = rows.mapInArrow(run, own.add(rows.schema["carried"]))
    return result if carried else result.drop("carried")
