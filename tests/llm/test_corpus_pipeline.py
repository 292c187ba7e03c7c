"""Stages of the corpus pipeline, on small texts made up for the tests."""

import random

import corpus_pipeline


def test_a_shared_passage_of_51_words_is_cut(spark):
    rng = random.Random(6)
    words = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))
    shared, own = words(51), [words(30) for _ in range(4)]
    assert 230 < len(shared) < 400
    texts = [f"{own[0]}|{shared}|{own[1]}", f"{own[2]}/{shared}/{own[3]}"]
    docs = spark.createDataFrame([(i, t, "en", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, n_chars long")
    kept = corpus_pipeline.cut_repeats(spark, docs, "").orderBy("doc_id").collect()
    assert [r.text for r in kept] == [f"{own[0]}||{own[1]}", f"{own[2]}//{own[3]}"]
    assert [r.n_chars for r in kept] == [len(r.text) for r in kept]
