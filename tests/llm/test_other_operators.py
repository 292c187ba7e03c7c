"""Urls, archives, vectors, conversations and piece ids against brute-force versions and round trips."""

import base64
import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from obslake.llm import neighbours, pieces, preferences, urls, warc

RULES = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}


def test_url_rules_and_learned_verdicts(spark):
    seen = [
        (1, "https://A.Example.ORG/es/1?x", "a.example.org", "/es/1", "example.org/es/", "block"),
        (2, "http://example.org/en#/es/", "example.org", "/en", "org/", "allow"),
        (3, "http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        (4, "http://x.org", "x.org", "", None, None),
        (5, "no scheme", "", "", None, None),
        (6, None, "", "", None, None),
        (7, "a://b.com/de/c://d", "b.com", "/de/c://d", "com/de/", "block"),
    ]
    pages = spark.createDataFrame([(r[0], r[1], "clash") for r in seen], "page_id long, url string, host string")
    found = {r.page_id: r for r in urls.judge(pages, RULES).collect()}
    for page, _, host, path, rule, verdict in seen:
        r = found[page]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ("allow", "block")
        assert verdict in (None, r.verdict)


def test_url_filter_on_held_out_urls(spark):
    labelled = spark.createDataFrame([(f"{a}{i}.net", "/", v) for i in range(60) for a, v in (("casino", "block"), ("museum", "allow"))], "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, f"http://{'casino' if i % 2 else 'museum'}x{i}.net/") for i in range(20)], "page_id long, url string")
    assert all(r.verdict == ("block" if r.page_id % 2 else "allow") for r in urls.judge(pages, {}, labelled).collect())


@pytest.mark.parametrize("segment", [7, 1 << 20])
def test_archives_give_back_every_payload(spark, tmp_path, segment):
    html = ["", None, "x\r\n\r\nWARC/1.1\r\n", "é" * 50, "long line " * 400, "a\nb\n", "a\nb\n", "\n"]
    pages = spark.createDataFrame([(i, f"http://h/ü?{i}\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = str(tmp_path / "archives")
    warc.write_archives(warc.with_revisits(pages), path, segment)
    chunks = sorted(warc.read_archives(spark, path, chunk=100).collect(), key=lambda r: (r.record_id, r.chunk))
    first = {}
    for i, h in enumerate(html):
        own = [c for c in chunks if c.record_id == f"<urn:page:{i}>"]
        raw = (h or "").encode()
        assert [c.last for c in own] == [False] * (len(own) - 1) + [True] and all(len(c.data) <= 100 for c in own)
        assert (own[-1].bytes_so_far, own[-1].digest_so_far) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
        response = first.setdefault(raw, i)
        if response == i:
            assert own[-1].record_type == "response" and b"".join(c.data for c in own) == raw
        else:
            assert (own[-1].record_type, own[-1].refers_to) == ("revisit", f"<urn:page:{response}>")


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 16))
    rows = [(i, (centres[i % 40] + rng.standard_normal(16) * 0.1).astype(np.float32).tolist(), i % 2) for i in range(200)]
    rows += [(200 + i, rows[0][1], 0) for i in range(3)]  # exact copies
    rows += [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, rows[0][1], None), (304, [1.0, None], 0), (305, [], 0), (306, [1.0, 2.0], 0)]
    found = {r.vec_id: r for r in neighbours.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    sound = rows[:203]
    unit = np.array([v for _, v, _ in sound], float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (np.array([r[2] for r in sound])[:, None] == np.array([r[2] for r in sound]))
    np.fill_diagonal(linked, False)
    reach = np.linalg.matrix_power((linked | np.eye(len(sound), dtype=bool)).astype(float), 8) > 0
    for i, (vec, _, _) in enumerate(sound):
        least = min(sound[j][0] for j in np.flatnonzero(reach[i]))
        assert tuple(found[vec])[1:] == (linked[i].sum(), least, least == vec)
    assert all(tuple(found[i]) == (i, 0, i, True) for i in range(300, 307))
    assert neighbours.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_a_dense_group_does_not_hide_missed_pairs(spark):
    rng = np.random.default_rng(2)
    dense = rng.standard_normal(32) + rng.standard_normal((150, 32)) * 0.01
    pairs = np.repeat(rng.standard_normal((20, 32)), 2, axis=0) + rng.standard_normal((40, 32)) * 0.01
    rows = [("p", i, v.tolist(), 1) for i, v in enumerate([*dense, *pairs])]
    nodes = spark.createDataFrame(rows, "part string, node long, vec array<float>, copies long")
    counted = lambda pairs_found: spark.createDataFrame([(i, 149) for i in range(150)] + [(150 + i, 1) for i in range(pairs_found)], "node long, n_links long")
    assert neighbours._recall(nodes, counted(10), 0.93) == 0.25
    assert neighbours._recall(nodes, counted(40), 0.93) == 1


def test_missed_links_fail_the_search(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_sorted_neighbours", lambda nodes, *_: spark.createDataFrame([], neighbours.EDGES))
    vectors = spark.createDataFrame([(1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0)], "vec_id long, embedding array<float>, label int")
    with pytest.raises(RuntimeError, match="0.0000 of the audited links"):
        neighbours.near_vectors(vectors, attempts=1)


def test_orders_grow_with_the_table():
    orders = [neighbours.plan_orders(n, 0.93, 0.98)[1] for n in (1, 1000, 100_000, 16_000_000)]
    assert orders[0] == orders[1] == neighbours.TABLES < orders[2] < orders[3]


def test_preference_pairs_split_at_the_first_difference(spark):
    a, b, c = ("user", "hi"), ("assistant", "yes"), ("assistant", None)
    rows = [(1, [a, b], [a, c]), (2, [a, b], [a, b]), (3, None, [a]), (4, [c, a], [c, a, b]), (5, [b, a], [a, a])]  # made-up turns
    pairs = spark.createDataFrame(rows, "pair_id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>")
    formatted = preferences.format_preferences(pairs)
    assert "Python" not in formatted._jdf.queryExecution().toString()
    text = lambda t: f"<|{t[0]}|>\n{t[1] or ''}<|end|>\n"
    for (pair, chosen, rejected), r in zip(rows, formatted.orderBy("pair_id").collect()):
        chosen, rejected = chosen or [], rejected or []
        assert r.shared_turns == {1: 1, 2: 2, 3: 0, 4: 2, 5: 0}[pair]
        for whole, rest in ((chosen, r.chosen), (rejected, r.rejected)):
            assert r.prompt + "".join(p.text for p in rest) == "".join(map(text, whole))
            assert [p.mask for p in rest] == [int(t[0] == "assistant") for t in whole[r.shared_turns :]]


@pytest.mark.parametrize("sent", [3, 1000])  # with 3, most words reach their texts through a join
def test_pieces_equal_the_library_and_decode_exactly(spark, sent):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = ["Hello  world\n\tfoo é中😀", "", None, "  a ", "3.14159's (test)...\r\n", "the " * 50, "don't_stop  -- now", "Hello  world\n\tfoo é中😀"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pieces.decode(pieces.encode(docs, model_file, max_sent_words=sent), model_file).orderBy("doc_id").collect()
    assert [r.ids for r in found] == [None if t is None else model.encode(t) for t in texts]
    assert [r.decoded for r in found] == texts


@pytest.mark.parametrize("sent", [3, 1000])
def test_encoded_texts_are_decoded_again(spark, sent):
    texts = ["Hello  world\n\tfoo é中😀", "", None, "  a "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pieces.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), max_sent_words=sent, with_decoded=True).orderBy("doc_id").collect()
    assert [r.decoded_sha256 for r in found] == [None if t is None else hashlib.sha256(t.encode()).hexdigest() for t in texts]
    assert all(r.same_text for r in found)


def test_a_text_that_decodes_otherwise_is_told():
    digests, same = pieces._decoded([b"a", b"b", None], ["a", "a", None])
    assert same.to_pylist() == [True, False, True] and digests[1].as_py() == hashlib.sha256(b"b").hexdigest()


def test_long_words_are_encoded_whole(spark):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = ["-" * 75, "=-" * 50 + "x", "information" * 12, "中文的一是不了在人有" * 20, " " * 19 + "word", "a" + " " * 90, "😀" * 70]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pieces.encode(docs, model_file, with_decoded=True).orderBy("doc_id").collect()
    assert [r.ids for r in found] == [model.encode(t) for t in texts] and all(r.same_text for r in found)


def test_long_words_follow_the_best_path():
    scores = {"a": -1.0, "b": -1.5, "ab": -2.0, "ba": -0.5, "abab": -4.0}
    parts = lambda word: [word[a:end] for a, end in enumerate(pieces.best_path_ends(word, scores)) if end]
    assert [parts(w) for w in ("abab", "aba", "b", "abcab")] == [["a", "ba", "b"], ["a", "ba"], ["b"], ["ab", "c", "ab"]]


def test_best_path_has_the_largest_score(spark):
    table = [("a", 10, -1.0), ("b", 11, -1.5), ("ab", 12, -2.0), ("ba", 13, -0.5), ("abab", 14, -4.0)]
    words = ["abab", "aba", "b", "abcab"]
    rows = pieces.encode_words(spark.createDataFrame([(w,) for w in words], "word string"), spark.createDataFrame(table, "piece string, id int, score double"), 4, 100, "best_path").collect()
    assert {r.word: r.ids for r in rows} == {"abab": [10, 13, 11], "aba": [10, 13], "b": [11], "abcab": [12, 100 + ord("c"), 12]}
