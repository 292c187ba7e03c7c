"""Invariants of silver and gold on the small tables: unique keys, insensitivity to repeated and
reshuffled input, and one unknown next value per place."""

from pyspark.sql import functions as F

from obslake.plans.layers import gold_frame, silver_frame
from obslake.sources.tables import read_payloads


def rows(df):
    return sorted((tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()), key=repr)


def test_silver_keys_are_unique(spark, small):
    silver = silver_frame(read_payloads(spark, small))
    assert silver.count() == silver.select("place_id", "timestamp").distinct().count()


def test_repeated_and_reshuffled_input_changes_nothing(spark, small):
    payloads = read_payloads(spark, small)
    base = rows(silver_frame(payloads))
    assert rows(silver_frame(payloads.unionByName(payloads))) == base
    assert rows(silver_frame(payloads.repartition(7, "record_id"))) == base
    assert rows(silver_frame(payloads.orderBy(F.col("ingested_at").desc()).coalesce(1))) == base


def test_gold_keeps_every_silver_row_and_one_unknown_per_place(spark, small):
    silver = silver_frame(read_payloads(spark, small))
    gold = gold_frame(silver)
    assert gold.count() == silver.count()
    per_place = gold.groupBy("place_id").agg(F.count_if(F.col("rain_next_hour").isNull()).alias("n")).collect()
    assert per_place and all(r.n == 1 for r in per_place)
    assert gold.filter(F.col("rain_label").isNull()).count() == 0
