"""Whitening, packing and the Merkle manifest, each against a plain version on small made-up rows."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from obslake.llm import manifest, packing, queries, whitening

RECORD = "doc_id long, text string, lang string, source string, n_chars long"


def written(spark, tmp_path, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


# Whitening


@pytest.mark.parametrize(
    "matrix",
    [
        np.cov(np.random.default_rng(1).standard_normal((40, 200))),
        np.eye(9),
        np.zeros((4, 4)),
        np.ones((30, 30)),
        np.array([[2.0]]),
        np.diag([3.0, 3, 3, 2, 2, 1, 0]),
        np.diag(np.abs(np.arange(-10.0, 11))) + np.diag(np.ones(20), 1) + np.diag(np.ones(20), -1),
    ],
)
def test_leading_components_are_eigenvectors(matrix):
    values, vectors = whitening.leading_components(matrix, 12)
    expected = np.linalg.eigvalsh(matrix)[::-1][:12]
    scale = max(np.abs(expected).max(), 1e-9)
    assert np.abs(values - expected).max() <= 1e-13 * scale
    assert np.abs(matrix @ vectors.T - vectors.T * values).max() <= 1e-12 * scale
    assert np.abs(vectors @ vectors.T - np.eye(len(values))).max() <= 1e-12


def test_whitened_vectors_equal_numpy_and_leave_out_broken_ones(spark, tmp_path):
    x = np.random.default_rng(2).standard_normal((300, 40)) @ np.diag(np.linspace(0.2, 3, 40))
    rows = [(i, v.tolist(), None) for i, v in enumerate(x)]
    rows += [(7, x[7].tolist(), 1), (None, x[8].tolist(), 1)]  # a repeated row and one without an id count too
    broken = [(901, None, 1), (902, [None] * 40, 1), (903, [float("nan")] * 40, 1), (904, [float("inf")] * 40, 1), (905, [1.0, 2.0], 1)]
    d = written(spark, tmp_path, "embeddings", rows + broken, "vec_id long, embedding array<double>, label int")
    got = queries.whitened_vectors(spark, d).toPandas()
    fixed = np.floor(64 * np.array([r[1] for r in rows])).astype(int) + 1_000_000
    n, centred = len(fixed), fixed - fixed.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:32], vectors[:, ::-1][:, :32]
    assert len(got) == 32 * n and set(got.n) == {n} and got.identity_error.max() < 1e-12
    one = got[got.vec_id == 3].sort_values("component")
    assert np.allclose(np.abs(one.whitened), np.abs(centred[3] @ vectors / np.sqrt(values)), atol=1e-8)
    assert np.allclose(one.explained, values / np.trace(centred.T @ centred / n), rtol=1e-9)
    assert set(one.deviation) == {sum((n * int(v) - int(s)) ** 2 for v, s in zip(fixed[3], fixed.sum(axis=0)))}
    assert (got.vec_id == 7).sum() == 64 and got.vec_id.isna().sum() == 32


def test_vectors_that_vary_in_few_directions_or_not_at_all(spark):
    flat = spark.createDataFrame([(i, [i, 2 * i, 5]) for i in range(10)], "id long, v array<long>")
    got = whitening.whiten(flat, "v", "id", count=3)
    assert {r.component for r in got.collect()} == {1}
    assert whitening.whiten(flat.filter("id = 1"), "v", "id").count() == 0
    assert whitening.whiten(flat.filter("id > 99"), "v", "id").columns == got.columns


def test_a_deviation_over_a_long_is_null():
    model = whitening.Whitening(10**9, np.array([10**9, 0]))
    deviation, too_large = model.deviations(np.array([[2, 0], [1, 0], [100, 0]]))
    assert deviation[:2].tolist() == [10**18, 0] and too_large.tolist() == [False, False, True]


# Packing


@pytest.fixture(scope="module")
def word_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_sequences_have_no_gaps_and_are_full():
    rng = random.Random(3)
    for _ in range(60):
        size = rng.choice([8, 60, 2048])
        histogram = {rng.randint(1, size): rng.randint(1, rng.choice([1, 5, 300])) for _ in range(rng.randint(0, 20))}
        layout, sequences = packing.lay_out(histogram, size), defaultdict(list)
        for length, count in histogram.items():
            for lengths, ids, offsets in layout.places(np.full(count, length), np.arange(count)):
                assert sum(lengths) == length
                for n, s, o in zip(lengths, ids, offsets):
                    sequences[s].append((o, n))
        ends = []
        for parts in sequences.values():
            at = 0
            for offset, n in sorted(parts):
                assert offset == at
                at += n
            ends.append(at)
        short = [n for n in ends if n != size]
        assert max(ends, default=0) <= size and len(set(short)) == len(short) and all(n & (n - 1) == 0 for n in short)
        assert sorted(sequences) == list(range(len(sequences)))


def test_ids_by_word_equal_the_tokenizers(word_tokenizer):
    rng, texts = random.Random(1), packing.TextIds(word_tokenizer, packing.encodes_by_word(word_tokenizer))
    # Made up to be odd: accents apart from their letters, special tokens, other white space, final sigma.
    parts = [*"aAbB'sStT..,,-—éÉàÀíÍ́1²  \n\x1c ßẞİıΣσ", "<|endoftext|>", "<|ENDOFTEXT|>", "'s", "'LL", " 'Re"]
    assert texts.by_word
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert texts.of(text.encode()) == texts.encoded(text), repr(text)


def test_a_tokenizer_of_another_kind_sees_whole_texts(word_tokenizer):
    other = os.path.join(os.path.dirname(word_tokenizer), "byte_bpe_50k.json")
    texts = packing.TextIds(other, packing.encodes_by_word(other))
    assert not texts.by_word
    assert np.frombuffer(texts.of(b" two  words"), "<u4").tolist() == Tokenizer.from_file(other).encode(" two  words").ids


def test_packed_documents_give_back_their_ids(spark, word_tokenizer):
    rows = [(1, "one two three", 0), (2, None, 0), (3, "", 0), (4, "a bc " * 300, 0), (5, "word " * 64, 0), (None, "no id", 0)]
    docs = spark.createDataFrame(rows + [(6, "Same text.", 0)] * 2, "doc_id long, text string, length int")
    got = packing.pack(docs, word_tokenizer, size=64, end_id=9).collect()
    tokenizer = Tokenizer.from_file(word_tokenizer)
    wanted = Counter((i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [9])) for i, t, _ in docs.collect())
    whole = defaultdict(list)
    for r in got:
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        whole[r.doc_id].append(r)
    for (doc_id, ids), times in wanted.items():
        pieces = whole[doc_id]
        assert sum(r.length for r in pieces) == times * len(ids) and {r.doc_tokens for r in pieces} == {len(ids)}
        assert all(tuple(r.ids) == ids[r.start : r.start + r.length] for r in pieces)
    used = Counter()
    for r in got:
        used[r.sequence_id] += r.length
    assert all(n == 64 or n & (n - 1) == 0 for n in used.values())
    assert packing.pack(docs.limit(0), word_tokenizer).count() == 0


# Manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def written_as(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(leaves):
    """Root, and for each leaf what stands left and right of its way up."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 3])) for i in range(0, len(levels[-1]), 3)])
    ways = []
    for i in range(len(leaves)):
        way = []
        for level in levels[:-1]:
            a = i // 3 * 3
            way.append(("".join(level[a:i]), "".join(level[i + 1 : a + 3])))
            i //= 3
        ways.append(way)
    return levels[-1][0], ways


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 28, "b": 27, None: 3, "": 1, "é": 2}, {"web": 800, "b": 81, "B": 82}])
def test_manifest_equals_a_plain_tree(spark, tmp_path, sizes):
    rows, at = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            at += 1
            rows.append((at * 7 % 1009, [None, "", "line\nline", "é" * at][at % 4], None, source, at))
    d = written(spark, tmp_path, "documents", random.Random(5).sample(rows, len(rows)), RECORD)
    trees, expected = {}, {}
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted(r for r in rows if r[3] == source)
        leaves = [digest("".join(map(written_as, (r[0], r[3], r[2], r[4], r[1])))) for r in own]
        trees[source] = (own, leaves, *plain_tree(leaves))
    root, crowns = plain_tree([t[2] for t in trees.values()])
    for (own, leaves, subroot, ways), crown in zip(trees.values(), crowns):
        for r, leaf, way in zip(own, leaves, ways):
            broken = zlib.crc32(str(r[0]).encode()) % 2 == 0 and "\n" in (r[1] or "")
            expected[r[0]] = (leaf, subroot, root, digest("".join(a + b for a, b in way + crown)), not broken)
    got = {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in queries.document_manifest(spark, d).collect()}
    assert got == expected


def test_manifest_of_odd_rows(spark):
    rows = [(None, "x", "s"), (1, None, "s"), (1, None, "s"), (2, "y", None)]
    docs = spark.createDataFrame(rows, "id long, rank string, tree string")
    listed = lambda d: manifest.manifest(d, manifest.record_digest([F.col("id"), F.col("rank")]), "tree", "id", {"id": F.col("id")})
    got = listed(docs).withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    assert len(got) == 4 and all(r.folded == r.root for r in got)
    assert listed(docs.limit(0)).count() == 0
    assert listed(docs.filter("id = 2")).first().root == digest("1:21:y")
