"""A training corpus from raw documents, as five stages that each work on what the one before has kept.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame; ``run`` writes each result to the shared
folder and reads it back for the next. All stages but the last return the columns of ``documents``.

Rows with a null id or text, empty texts and repeated rows pass through every stage with the result that its
operator defines: they never fail a stage. Extra columns come along, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obslake.llm import decontaminate, pieces, repeats, simhash, toxicity
from obslake.llm.queries import tokenizer_file
from obslake.llm.stored import stored


def _renewed(docs: DataFrame, judged: DataFrame, text: str) -> DataFrame:
    """The columns of ``docs`` from ``judged`` rows that carry them, with the text of column ``text``."""
    fresh = {"text": F.col(text), "n_chars": F.char_length(text).cast("long")}
    return judged.select(*[fresh[c].alias(c) if c in fresh else F.col("carried")[c].alias(c) for c in docs.columns])


def _others(docs: DataFrame) -> tuple[str, ...]:
    return tuple(c for c in docs.columns if c not in ("text", "n_chars"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, does not reject."""
    model = toxicity.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity.without_toxic(docs, model, threshold=0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: SimHash of 3-word shingles, at most 3 differing bits."""
    return simhash.keep_first(docs, simhash.near_duplicates(docs, shingle=3, max_bits=3))


PASSAGE = 230  # bytes; 99 of 100 passages of 51 words are at least as long


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of PASSAGE bytes that stand elsewhere too."""
    return _renewed(docs, repeats.remove_repeats(docs, length=PASSAGE, carried=_others(docs)), "kept_text")


def cut_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark passages of ten words; those that are mostly benchmark go."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    judged = decontaminate.match_items(docs, items, window=10, max_coverage=0.5, carried=_others(docs))
    return _renewed(docs, judged.filter("not dropped"), "clean_text")


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document that is left, decoded again to tell whether they give back its text."""
    return pieces.encode(docs, tokenizer_file(), with_decoded=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark passages", cut_benchmarks),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; each result is written and read back."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
