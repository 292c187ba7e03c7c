"""SentencePiece encoding and decoding as relational steps over the corpus's distinct words.

No piece holds a space after another character, nor a line break, so a text falls into words that are encoded
one by one, and each distinct word only once. Its substrings up to the longest piece are exploded and
equi-joined to the piece table; the matches are the edges of the word's lattice. They are grouped by word, and
a higher-order aggregate folds them into the encoding: for a unigram table the best-scored path (Viterbi), for a
byte-pair table the merges in order of score, which is how such a model encodes. Characters without a piece
become byte pieces. The few words of over ``MAX_WORD`` characters or with many spaces are folded one by one by the same rules.

The documents then look their words up. The most frequent words of a sample are sent to the tasks, at most
``MAX_SENT_WORDS``; documents with other words get those through a join.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.llm.stored import stored

MAX_WORD = 61  # characters of a word whose cuts fit the bits of a long
MAX_SENT_WORDS = 300_000
SAMPLED_DOCS = 20_000  # documents, about, whose most frequent words are sent to the tasks
WORDS_A_TASK = 40_000  # words whose lattices one task builds, some 25 edges of 100 bytes each
# Where no piece of the table crosses from letters to other characters, a text is cut there too.
LETTERS = re.compile(r" *(?:[^\W\d_²]+|(?:[^\w \n\t]|[_²])+)| +|(?s:.)")
SPACED = re.compile(r" *[^ \n]+| +|\n")


class PieceTable:
    """Pieces of a SentencePiece model file: text (with plain spaces), id and score; and its byte pieces."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.rows = [
            (model.id_to_piece(i).replace("▁", " "), i, float(model.get_score(i)))
            for i in ids
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        ]
        self.first_byte = model.piece_to_id("<0x00>")
        self.pattern = LETTERS if all(LETTERS.fullmatch(p) for p, _, _ in self.rows) else SPACED
        self.longest = max(len(p) for p, _, _ in self.rows)
        self.bytes_of = [b""] * model.get_piece_size()
        for text, i, _ in self.rows:
            self.bytes_of[i] = text.encode()
        for value in range(256):
            self.bytes_of[self.first_byte + value] = bytes([value])

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, "piece string, id int, score double")


def words_of(text: str, pattern: re.Pattern = SPACED) -> list[str]:
    """Words of a text: spaces go with the word after them, and one space is put before the text."""
    return pattern.findall(" " + text)


# Cuts of a word are bits of a long: bit p stands for the cut before character p. An edge's ``ends`` has its two
# cuts and ``span`` those and all between. Edges come best-scored first, leftmost first among equals; one over two
# neighbours merges them. One pass is enough: a byte-pair table's piece is made of better-scored ones, so its parts
# stand when its turn comes, or never will.
MERGES = """
    aggregate(edges, shiftleft(2L, size) - 1L, (cuts, e) ->
        if((cuts & e.ends) = e.ends and bit_count(cuts & e.span) = 3, cuts & ~e.span | e.ends, cuts))
"""
# The best path to each character, from left to right: its cost and its cuts.
BEST_PATH = """
    get(aggregate(
        array_sort(edges, (a, b) -> case when a.to <> b.to then a.to - b.to else a.from - b.from end),
        transform(sequence(0, size), p -> named_struct('cost', if(p = 0, 0D, 1e300D), 'cuts', if(p = 0, 1L, 0L))),
        (best, e) -> transform(best, (b, p) -> if(p = e.to and best[e.from].cost + e.cost < b.cost,
            named_struct('cost', best[e.from].cost + e.cost, 'cuts', best[e.from].cuts | shiftleft(1L, e.to)), b))
    ), size).cuts
"""
FOLDS = {"merges": MERGES, "best_path": BEST_PATH}
NO_PIECE = 1e6  # cost of a character that becomes byte pieces


def encode_words(words: DataFrame, pieces: DataFrame, longest: int, first_byte: int, rule: str = "merges") -> DataFrame:
    """Distinct texts of column ``word`` (1 to MAX_WORD characters) with their piece ``ids``; other columns stay.

    ``pieces`` has ``piece``, ``id`` and ``score``, its pieces at most ``longest`` characters; ``rule`` is
    ``merges`` for a byte-pair table and ``best_path`` for a unigram table. A character without a piece becomes
    the ids from ``first_byte`` on that stand for its UTF-8 bytes.

    If ``words`` is partitioned by word and ``pieces`` is broadcast, a word's edges meet in the task that made
    them and only the words themselves are shuffled.
    """
    edges = (
        words.withColumn("at", F.explode(F.expr("sequence(0, char_length(word) - 1)")))
        .withColumn("length", F.explode(F.expr(f"sequence(1, least(char_length(word) - at, {longest}))")))
        .withColumn("piece", F.expr("substring(word, at + 1, length)"))
        .join(pieces, "piece", "left")
        .filter("id is not null or length = 1")
        .withColumn("ends", F.expr("shiftleft(1L, at) | shiftleft(1L, at + length)"))
        .withColumn("span", F.expr("shiftleft(2L, at + length) - shiftleft(1L, at)"))
        .select(*words.columns, F.expr(f"named_struct('cost', coalesce(-score, {NO_PIECE}D), 'from', at, 'to', at + length, 'id', id, 'ends', ends, 'span', span)").alias("edge"))
    )
    lattice = edges.groupBy(*words.columns).agg(F.sort_array(F.collect_list("edge")).alias("edges")).withColumn("size", F.char_length("word"))
    code = "hex(encode(substring(word, e.from + 1, 1), 'UTF-8'))"
    byte_ids = f"transform(sequence(1, length({code}) div 2), k -> {first_byte} + cast(conv(substring({code}, 2 * k - 1, 2), 16, 10) as int))"
    taken = "array_sort(filter(edges, e -> (cuts & e.ends) = e.ends and bit_count(cuts & e.span) = 2), (a, b) -> a.from - b.from)"
    ids = F.expr(f"flatten(transform({taken}, e -> if(e.id is null, {byte_ids}, array(e.id))))")
    return lattice.withColumn("cuts", F.expr(FOLDS[rule])).select(*words.columns, ids.alias("ids"))


def merge_ends(word: str, scores: dict[str, float]) -> list[int]:
    """End of the piece that starts at each character, 0 where none starts: neighbours are merged, best score first,
    leftmost first among equals."""
    ends, before, heap = list(range(1, len(word) + 1)), list(range(-1, len(word))), []

    def offer(a: int, b: int) -> None:
        if a >= 0 and b < len(word) and (score := scores.get(word[a : ends[b]])) is not None:
            heapq.heappush(heap, (-score, a, b, ends[b]))

    for b in range(1, len(word)):
        offer(b - 1, b)
    while heap:
        _, a, b, end = heapq.heappop(heap)
        if ends[a] == b and ends[b] == end:
            ends[a], ends[b], before[end] = end, 0, a
            offer(before[a], a)
            offer(a, end)
    return ends


def best_path_ends(word: str, scores: dict[str, float]) -> list[int]:
    """As ``merge_ends``, for the pieces with the largest sum of scores."""
    longest = max(map(len, scores))
    costs, starts = [0.0], [0]
    for end in range(1, len(word) + 1):
        options = ((costs[a] + (NO_PIECE if score is None else -score), a) for a in range(max(0, end - longest), end) if (score := scores.get(word[a:end])) is not None or a == end - 1)
        cost, start = min(options)
        costs.append(cost)
        starts.append(start)
    ends, end = [0] * len(word), len(word)
    while end:
        ends[starts[end]] = end
        end = starts[end]
    return ends


def is_long(word: str) -> bool:
    """Whether a word is folded by itself. Pieces of many spaces have equal scores: which of them merge depends on the
    merges before, not on one pass."""
    return len(word) > MAX_WORD or word.startswith(" " * 16)


def _counted_words(texts: DataFrame, pattern: re.Pattern) -> DataFrame:
    """Distinct words of column ``text`` with their number, counted within tasks before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for b in batches:
            for text in b.column(0).to_pylist():
                seen.update(words_of(text, pattern))
        words = [w for w in seen if not is_long(w)]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([seen[w] for w in words], pa.int64())], names=["word", "n"])

    return texts.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class WordIds(dict):
    """Words with their piece ids, as bytes of 32-bit integers. Words that are not listed are looked up in ``others``,
    and long ones are folded when they are met."""

    def __init__(self, codes: list[bytes], table: PieceTable, rule: str):
        self.fold = {"merges": merge_ends, "best_path": best_path_ends}[rule]
        self.scores, self.number, self.first_byte = {p: s for p, _, s in table.rows}, {p: i for p, i, _ in table.rows}, table.first_byte
        self.pattern, self.bytes_of = table.pattern, pa.array(table.bytes_of, pa.binary())
        self.others: dict[str, bytes] = {}
        self.update(self.from_codes(codes))

    def __reduce__(self):
        return _restored, (dict(self), self.__dict__)

    def __missing__(self, word: str) -> bytes:
        ids = self.others.get(word)
        if ids is None:
            parts = (word[a:end] for a, end in enumerate(self.fold(word, self.scores)) if end)
            found = [i for p in parts for i in ([self.number[p]] if p in self.number else [self.first_byte + c for c in p.encode()])]
            ids = self.others[word] = np.array(found, np.int32).tobytes()
        return ids

    def decoded(self, ids: np.ndarray) -> tuple[memoryview, np.ndarray]:
        """The pieces of ids, joined, and where each of them begins and the last one ends."""
        found = self.bytes_of.take(pa.array(ids))
        _, ends, data = found.buffers()
        return memoryview(data or b""), np.frombuffer(ends, np.int32, len(ids) + 1) if len(ids) else np.zeros(1, np.int32)

    def from_codes(self, codes: list[bytes]) -> dict[str, bytes]:
        """Words of codes with their ids; a code stands for the word, whose pieces joined are the word."""
        ids = (np.frombuffer(b"".join(codes), np.uint8).reshape(-1, 3) @ np.array([65536, 256, 1])).astype(np.int32)
        text, starts = self.decoded(ids)
        raw, text, ends = ids.tobytes(), bytes(text), np.cumsum([0, *(len(c) // 3 for c in codes)])
        cuts, at = starts[ends].tolist(), (4 * ends).tolist()
        return {text[c:d].decode(): raw[a:b] for c, d, a, b in zip(cuts, cuts[1:], at, at[1:])}

    def of(self, texts: list[str | None]) -> pa.Array:
        """Piece ids of whole texts."""
        found = [b"".join(map(self.__getitem__, words_of(t, self.pattern))) if t else b"" for t in texts]
        ends = np.cumsum([0, *(len(f) // 4 for f in found)]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), np.int32), mask=pa.array([t is None for t in texts], pa.bool_()))

    def texts_of(self, ids: pa.Array) -> list[bytes | None]:
        """UTF-8 texts of documents' piece ids, without the space that was put before each."""
        flat, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
        text, starts = self.decoded(flat)
        cuts = starts[ends].tolist()
        return [bytes(text[a + 1 : b]) if there else None for a, b, there in zip(cuts, cuts[1:], ids.is_valid().to_pylist())]


def _restored(words: dict[str, bytes], parts: dict) -> WordIds:
    ids = WordIds.__new__(WordIds)
    ids.__dict__.update(parts)
    ids.update(words)
    return ids


# A word's ids as a string of three bytes each.
CODE = "unhex(array_join(transform(ids, i -> lpad(hex(i), 6, '0')), ''))"


def _decoded(found: list[bytes | None], texts: list[str | None]) -> list[pa.Array]:
    """Digests of the decoded texts, and whether each equals its text."""
    digests = [None if raw is None else hashlib.sha256(raw).hexdigest() for raw in found]
    return [pa.array(digests, pa.string()), pa.array([raw is None or raw == text.encode() for raw, text in zip(found, texts)], pa.bool_())]


# Rows meet their other words by id and ten bits of the text's hash, so that a repeated id doesn't gather many texts.
# Rows that share a key share their lists of words, which changes no result.
ROW_KEY = "shiftleft(coalesce(try_cast({id} as bigint), xxhash64({id}, {text})), 10) | (xxhash64({text}) & 1023)"


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", rule: str = "merges", max_sent_words: int = MAX_SENT_WORDS, sampled_docs: int = SAMPLED_DOCS, with_decoded: bool = False) -> DataFrame:
    """One row per input row: ``doc_id`` and ``ids``, the piece ids of its whole text. With ``with_decoded`` the ids
    are decoded again: ``decoded_sha256`` is the digest of the text they give, ``same_text`` whether it is the row's.

    A null text has null ids, an empty one none. ``decode`` gives back the text exactly. Repeated rows come
    back repeated; other columns are not read. ``max_sent_words`` and ``sampled_docs`` only say which words are sent to
    the tasks; the ids don't depend on them.
    """
    spark, sc = docs.sparkSession, docs.sparkSession.sparkContext
    table = PieceTable(model_file)
    pattern, pieces = table.pattern, F.broadcast(table.frame(spark))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn("key", F.expr(ROW_KEY.format(id="doc_id", text="text")))
    every = rows.count() // max(1, sampled_docs) + 1
    sample = rows.filter(F.pmod(F.xxhash64("text"), F.lit(every)) == 0).filter("text <> ''")
    counted = stored(_counted_words(sample, pattern), "sampled-words")
    frequent = counted.orderBy(F.desc("n"), "word").limit(max_sent_words).select("word")
    tasks = min(max_sent_words, counted.count()) // WORDS_A_TASK + sc.defaultParallelism
    sent = encode_words(frequent.repartition(tasks, "word"), pieces, table.longest, table.first_byte, rule).select(F.expr(CODE).alias("code")).toArrow()
    known = sc.broadcast(WordIds(sent.column("code").to_pylist(), table, rule))

    def other_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            listed = known.value
            found = [[w for w in set(words_of(t, pattern)) if w not in listed and not is_long(w)] if t else [] for t in b.column(1).to_pylist()]
            keys = np.repeat(b.column(0).to_numpy(), list(map(len, found)))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array([w for f in found for w in f], pa.string())], names=["key", "word"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=4).compress
        for b in batches:
            packed = [None if t is None else press(t) for t in b.column(2).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(packed, pa.binary())], names=["doc_id", "key", "packed"])

    def out(doc_ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
        ids = known.value.of(texts)
        return pa.RecordBatch.from_arrays([doc_ids, ids, *(_decoded(known.value.texts_of(ids), texts) if with_decoded else [])], names=names)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            known.value.others = {}
            yield out(b.column(0), b.column(1).to_pylist())

    def assemble_met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for b in batches:
            texts = [None if t is None else unpack(t).decode() for t in b.column(1).to_pylist()]
            known.value.others = known.value.from_codes(b.column(2).flatten().unique().to_pylist())
            yield out(b.column(0), texts)

    kind = rows.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {kind}, ids array<int>" + ", decoded_sha256 string, same_text boolean" * with_decoded
    names = ["doc_id", "ids", *["decoded_sha256", "same_text"] * with_decoded]
    if every == 1 and sent.num_rows < max_sent_words:  # all words of all texts are sent
        return rows.select("doc_id", "text").mapInArrow(assemble, result)
    # As many rare words as the sample has for each text, WORDS_A_TASK of them in a task.
    rare = counted.filter("n = 1").count() * every
    met = stored(rows.select("key", "text").mapInArrow(other_words, "key long, word string"), "other-words", "zstd").filter("key is not null and word is not null").repartition(rare // WORDS_A_TASK + sc.defaultParallelism, "word")
    # Both sides of the join use both columns, so that Spark shuffles the table once for the two.
    distinct = met.groupBy("word").agg(F.min("key").alias("first_key"))
    encoded = encode_words(distinct.filter("first_key is not null"), pieces, table.longest, table.first_byte, rule)
    others = (
        met.join(encoded.select("word", F.expr(CODE).alias("code")), "word")
        .select("key", "code")
        .repartition("key")  # as short rows; lists built before the shuffle would be longer
        .groupBy("key")
        .agg(F.collect_list("code").alias("codes"))
    )
    packed = rows.select("doc_id", "key", "text").mapInArrow(pack, f"doc_id {kind}, key long, packed binary")
    return packed.join(others, "key", "left").select("doc_id", "packed", "codes").mapInArrow(assemble_met, result)


def decode(encoded: DataFrame, model_file: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text of its piece ids; null for null, empty for none."""
    table = PieceTable(model_file)
    sent = encoded.sparkSession.sparkContext.broadcast(table.bytes_of)

    @F.pandas_udf("string")
    def text_of(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: None if i is None else b"".join(map(sent.value.__getitem__, i.tolist()))[1:].decode())

    return encoded.withColumn("decoded", text_of(ids_col))
