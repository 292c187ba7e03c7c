"""The training-data jobs over the stored tables: functions of (spark, tables_dir) that return a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.llm import decontaminate, manifest, neighbours, packing, pieces, quality, repeats, simhash, toxicity, urls, warc, whitening
from obslake.session import run_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint (3-word shingles) and the smallest id of its near copies."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, max_bits=3)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with what is left of it when passages of 400 bytes that stand elsewhere too are removed."""
    return repeats.remove_repeats(_table(spark, tables_dir, "documents"), length=400, with_text=False)


def document_benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its words inside benchmark passages of ten words, and the items they come from."""
    found = decontaminate.match_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), window=10, with_text=False)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _fold(doc_id: str, folds: int):
    """Fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three of four folds of the labels; the other one is held out."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = _fold("doc_id", 4) == 2
    scores = toxicity.score(docs, toxicity.fit(docs, labels.filter(~held_out)), threshold=0.3)
    return scores.select("doc_id", held_out.alias("held_out"), "score", F.col("toxic").cast("int").alias("predicted"), "sentences")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of the labels; the other one is held out."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = _fold("doc_id", 5) == 0
    scores = quality.score(docs, quality.fit(docs, labels.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


# A rule is a host with a path; it holds for the host's subdomains and all paths that begin so.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's url allowed or blocked: by the rules, and where none fits by what the rules' urls teach."""
    return urls.judge(_table(spark, tables_dir, "pages"), URL_RULES)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to web archives, equal payloads once, and read back what the archives hold of each."""
    path = run_folder(spark, "archives")
    warc.write_archives(warc.with_revisits(_table(spark, tables_dir, "pages")), path)
    last = warc.read_archives(spark, path, with_data=False).filter("last")
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    return last.select(page("record_id").alias("page_id"), F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))


def tokenizer_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text as SentencePiece ids, with the digest of what they decode to and whether it is the text."""
    return pieces.encode(_table(spark, tables_dir, "documents"), tokenizer_file(), with_decoded=True)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with its near duplicates of the same label: their number, and the one that stays for all."""
    return neighbours.near_vectors(_table(spark, tables_dir, "embeddings"), threshold=0.93)


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's leaf in the Merkle manifest of the table, its proof, and whether the proof still holds when the
    line breaks of every other text (by the CRC-32 of its id) are taken away."""
    docs = _table(spark, tables_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    digest = manifest.record_digest([F.col(c) for c in fields])
    tampered = manifest.record_digest([*[F.col(c) for c in fields[:-1]], F.replace("text", F.lit("\n"), F.lit(""))])
    touched = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.col("text").contains("\n")
    listed = manifest.manifest(docs, digest, "source", "doc_id", {"doc_id": F.col("doc_id"), "tampered": F.when(touched, tampered)})
    return listed.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(manifest.siblings(F.col("proof")), 256).alias("proof_sha256"),
        manifest.fold(F.coalesce("tampered", "leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as training sequences of 2,048 tokens: the pieces of each sequence, with checksums of their ids."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(_table(spark, tables_dir, "documents"), model, size=2048, end_id=1, with_ids=False)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All usable vectors, as fixed-point numbers in 64ths, whitened to their 32 leading components."""
    table = _table(spark, tables_dir, "embeddings").filter(whitening.usable("embedding"))
    fixed = F.transform("embedding", lambda c: F.try_add(F.floor(c.cast("double") * 64), F.lit(1_000_000).cast("long")))
    return whitening.whiten(table.select("vec_id", fixed.alias("fixed")), "fixed", "vec_id", count=32)
