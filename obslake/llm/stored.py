"""Intermediate tables of the training-data operators, written once to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obslake.session import run_folder


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return the table read back from there.

    Later steps start from the files, so a lost executor repeats only its own unfinished tasks, and a
    plan that is used several times is computed once.
    """
    spark: SparkSession = df.sparkSession
    path = run_folder(spark, name)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
