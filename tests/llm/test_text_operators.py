"""Operators over documents against brute-force versions, on small texts made up for the tests."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from obslake.llm import decontaminate, quality, repeats, simhash, toxicity

DOCS = "doc_id long, text string, component_id string, text_hash string"


def frame(spark, rows):
    """Documents with two extra columns named like those the operators make."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)


def components(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


# --- SimHash


def plain_simhash(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 5) for _ in range(300)) for _ in range(6)]
    rows = [(i, base[i % 6].replace("a", "A", i // 6) + " tail" * (i % 3)) for i in range(30)]
    rows += [(40, None), (41, ""), (42, "É é"), (43, "one two"), (43, "one two"), (44, " \n\t")]
    prints = [(i, plain_simhash(t)) for i, t in rows]
    links = [(a, b) for a, x in prints for b, y in prints if a < b and (x ^ y).bit_count() <= 3]
    wanted = components({i for i, _ in rows}, links)
    found = simhash.near_duplicates(frame(spark, rows)).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in found) == sorted((i, f"{p:016x}", wanted[i]) for i, p in prints)


def test_close_fingerprints_are_connected_at_every_distance(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(300)}
    for p in list(prints)[:150]:
        prints.add(p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.close_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3]
    assert components(signed, [(r.a, r.b) for r in links]) == components(signed, near)


@pytest.mark.parametrize("batch", [7, 10_000])
def test_crowded_fingerprint_keys_lose_no_link(spark, batch):
    rng = random.Random(7)
    prints = {rng.getrandbits(62) for _ in range(40)} | {0x1234_5678_0000_0000 | rng.getrandbits(14) << rng.choice([0, 9, 18]) for _ in range(250)}
    near = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3]
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, batch)
    try:
        links = simhash.close_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), together=20).collect()
    finally:
        spark.conf.set(name, before)
    assert all((r.a ^ r.b).bit_count() <= 3 for r in links)
    assert components(prints, [(r.a, r.b) for r in links]) == components(prints, near)


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d"), (2, "a b c d"), (3, "something else entirely"), (3, "something else entirely"), (None, "a b c d")]
    docs = frame(spark, rows)
    kept = simhash.keep_first(docs, simhash.near_duplicates(docs))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect()) == [(False, 1), (False, 3), (True, None)]


def test_empty_tables(spark):
    none = frame(spark, [])
    assert simhash.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none, 8).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.match_items(none, items).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert toxicity.score(none, toxicity.fit(none, labels)).count() == 0
    assert quality.score(none, quality.fit(none, labels)).count() == 0


# --- repeated passages


def plain_repeats(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + length] for b in raw for i in range(len(b) - length + 1))
    for b in raw:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(b), sum(gone), runs, hashlib.sha256(bytes(c for c, g in zip(b, gone) if not g)).hexdigest()


@pytest.mark.parametrize("length, together", [(8, 4096), (21, 4096), (21, 6)])
def test_repeats_equal_brute_force(spark, monkeypatch, length, together):
    monkeypatch.setattr(repeats, "TOGETHER", together)
    rng = random.Random(length)
    shared = ["".join(rng.choice("abcdé \n") for _ in range(60)) for _ in range(4)]
    texts = [None, "", "short", "ab" * 40, "aaaa" * 30, shared[0], shared[0]]
    for _ in range(60):
        parts = [rng.choice(shared)[rng.randint(0, 30) : rng.randint(31, 60)] if rng.random() < 0.5 else "".join(rng.choice("vwxyz") for _ in range(rng.randint(0, 50))) for _ in range(4)]
        texts.append("".join(parts))
    found = repeats.remove_repeats(frame(spark, enumerate(texts)), length, with_text=False).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == list(plain_repeats(texts, length))


def test_common_strings_of_phrases_with_zero_bytes():
    rng = random.Random(6)
    core = bytes(rng.choices(b"\0ab", k=30))
    bodies = []
    for _ in range(300):
        text = bytes(rng.choices(b"\0a", k=12)) + core + bytes(rng.choices(b"\0a", k=12))
        bodies += [text[s : s + n + 39] for s, n, *_ in repeats.phrases(text, 40)]
    bodies = sorted(set(bodies))
    seen = Counter(b[i : i + 40] for b in bodies for i in range(len(b) - 39))
    row, place = repeats.repeated_strings(bodies, 40)
    assert sorted(zip(row.tolist(), place.tolist())) == [(k, i) for k, b in enumerate(bodies) for i in range(len(b) - 39) if seen[b[i : i + 40]] > 1]


def test_phrases_do_not_depend_on_the_segment(monkeypatch):
    text = bytes(np.random.default_rng(1).integers(97, 100, 5000, np.uint8))
    strings = lambda: sorted((s + i, k) for s, n, k, _ in repeats.phrases(text, 40) for i in range(n))
    whole = strings()
    monkeypatch.setattr(repeats, "SEGMENT", 700)
    assert strings() == whole


# --- benchmark passages


def plain_hits(items, words, window):
    windows = defaultdict(set)
    for item, own in items:
        if own:
            size = min(window, len(own))
            for i in range(len(own) - size + 1):
                windows[tuple(own[i : i + size])].add(item)
    hit, found = set(), set()
    for w, who in windows.items():
        for i in range(len(words) - len(w) + 1):
            if tuple(words[i : i + len(w)]) == w:
                hit |= set(range(i, i + len(w)))
                found |= who
    return hit, found


def test_automaton_equals_brute_force():
    rng = random.Random(1)
    for _ in range(1500):
        window, letters = rng.randint(2, 5), [b"a", b"b", b"c"][: rng.randint(1, 3)]
        items = [(k % 4, [rng.choice(letters) for _ in range(rng.randint(0, 9))]) for k in range(rng.randint(0, 5))]
        words = [rng.choice([*letters, b"z"]) for _ in range(rng.randint(0, 25))]
        runs, found = decontaminate.ItemAutomaton([i for i in items if i[1]], window).hits(words)
        assert ({k for s, e in runs for k in range(s, e)}, found) == plain_hits(items, words, window)


@pytest.mark.parametrize("max_words", [5, 1000])
def test_benchmark_spans_are_cut(spark, max_words):
    items = spark.createDataFrame([(7, "The quick brown FOX jumps"), (8, "only-two"), (9, None), (10, "..."), (7, "The quick brown FOX jumps")], "item_id long, text string")
    rows = [(1, "Before: the, quick brown fox jumps! After"), (2, None), (3, ""), (4, "only two"), (5, "nothing here is known at all")]
    found = {r.doc_id: r for r in decontaminate.match_items(frame(spark, rows), items, window=4, max_words=max_words).collect()}
    assert (found[1].n_words, found[1].n_hit, found[1].item_ids, found[1].clean_text, found[1].dropped) == (7, 5, ["7"], "Before: ! After", True)
    assert (found[2].clean_text, found[2].n_words, found[3].clean_text) == (None, 0, "")
    assert (found[4].item_ids, found[4].clean_text) == (["8"], "")
    assert (found[5].n_hit, found[5].clean_text, found[5].dropped) == (0, "nothing here is known at all", False)


@pytest.mark.parametrize("max_words", [12, 10_000])
def test_hits_equal_brute_force_with_any_number_of_automata(spark, max_words):
    rng = random.Random(8)
    some = lambda most: " ".join(rng.choices("abcd", k=rng.randint(0, most)))
    items, texts = [(k, some(9)) for k in range(12)], [None, "", "a", *(some(40) for _ in range(40))]
    rows = [*enumerate(texts), (None, "a b c d a b"), (5, texts[5]), (5, "d c b a d c")]
    found = decontaminate.match_items(frame(spark, rows), spark.createDataFrame(items, "item_id long, text string"), window=4, max_words=max_words, with_text=False)
    split = [(k, t.encode().split()) for k, t in items]
    expected = []
    for doc, text in rows:
        words = (text or "").encode().split()
        hit, ids = plain_hits(split, words, 4)
        expected.append((doc, len(words), len(hit), sorted(map(str, ids))))
    order = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in found.collect()), key=order) == sorted(expected, key=order)


# --- learned scores, on text made up for the tests: an insult is the word 'grunk'


def made_up(rng, bad):
    sentences = [" ".join(rng.choice(["sun", "rain", "wind", "cloud", "snow"]) for _ in range(6)) for _ in range(8)]
    if bad:
        sentences[rng.randrange(8)] += " you grunk"
    return ". ".join(sentences)


def test_toxicity_finds_the_sentence_on_held_out_text():
    rng = random.Random(2)
    model = toxicity.train([made_up(rng, i % 3 == 0) for i in range(300)], np.arange(300) % 3 == 0)
    for i in range(60):
        score, found = model.judge(made_up(rng, i % 2 == 0))
        assert (score >= 0.3) == (i % 2 == 0)
        assert all("grunk" in s for s in found) and len(found) == (i % 2 == 0)
    assert model.judge(None) == model.judge("") == (0.0, [])
    assert model.judge(made_up(rng, False) * 500)[0] < 0.3


def test_quality_network_on_held_out_text():
    rng = random.Random(4)
    junk = lambda: made_up(rng, False).replace(" ", " || ")
    texts = [(junk() if i % 2 else made_up(rng, False)).encode() for i in range(200)]
    net = quality.train(texts, np.arange(200) % 2 == 0, rounds=150)
    assert all(net.score(made_up(rng, False).encode()) > 0.5 > net.score(junk().encode()) for _ in range(30))
    assert 0 <= net.score(None) == net.score(b"") <= 1


def test_toxic_rows_go_and_columns_stay(spark):
    model = toxicity.SentenceModel(-9.0, {"grunk$": 20.0})
    docs = frame(spark, [(1, "fine"), (2, "you grunk"), (None, None), (4, "")])
    kept = toxicity.without_toxic(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, None, 4}


def test_different_texts_under_one_id_are_judged_each(spark):
    a, b = "one two three four five six seven", "red green blue black white grey brown"
    docs = spark.createDataFrame([(1, b, 0), (2, a, 0), (2, b, 1), (3, a, 2), (2, a, 3), (None, a, 4)], "doc_id long, text string, _kept int")
    left = simhash.keep_first(docs, simhash.near_duplicates(docs))
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, a), (1, b), (2, a)]
    assert left.columns == docs.columns


def test_long_strings_and_clashing_columns(spark):
    rng = random.Random(4)
    word = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    shared = word(4000)
    rows = [(1, word(50) + shared + word(700), 5), (2, word(900) + shared, 6), (3, word(5000), 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _ int")
    found = repeats.remove_repeats(docs, length=3000, carried=("_",)).orderBy("doc_id").collect()
    assert [r.n_removed for r in found] == [4000, 4000, 0] and [r.carried["_"] for r in found] == [5, 6, 7]


def test_many_faint_sentences_count_but_length_alone_does_not():
    model = toxicity.SentenceModel(-7.0, {"rude$": 2.0})
    plain, rude, longer = (model.judge(t)[0] for t in ("Plain words. " * 10, "So rude. " * 10, "Plain words. " * 100_000))
    assert 0 < plain < rude < longer < 0.1
    assert plain == pytest.approx(1 - (1 - 1 / (1 + math.exp(7))) ** 10, rel=0.1)
