"""Reading the input tables and writing and reading the stored layers.

Every read declares its schema, so no job pays for inference and an empty input still has all its columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.functions.json import parse_whole
from obslake.session import run_folder
from obslake.sources.files import path_exists
from obslake.weather import CATALOG_JSON_SCHEMA, PAYLOADS_SCHEMA

FETCH_ATTEMPTS_SCHEMA = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("elapsed_ms", T.IntegerType()),
    ]
)

PLACES_SCHEMA = T.StructType(
    [
        T.StructField("place_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("code", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "payloads": PAYLOADS_SCHEMA,
    "fetch_attempts": FETCH_ATTEMPTS_SCHEMA,
    "places": PLACES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of a folder of Parquet tables, with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payloads")


def read_fetch_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_attempts")


def read_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "places")


def scan_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """The catalog of places from one multi-line JSON array, in the table layout of ``places``."""
    raw = spark.read.schema(CATALOG_JSON_SCHEMA).option("multiLine", True).json(path)
    return raw.select(
        F.col("id").alias("place_id"), "name", "country", "lat", "lon", "code", "status"
    )


def scan_catalog(files: DataFrame, body: str = "body") -> DataFrame:
    """One row per place of catalog files held as text, each one JSON array of places on one line or many, in the
    table layout of ``places``. Places listed twice give two rows. A text that is anything else stops the job."""
    places = parse_whole(F.col(body), T.ArrayType(CATALOG_JSON_SCHEMA))
    sound = places.isNotNull() & ~F.exists(places, lambda p: p.isNull())
    read = F.when(sound, places).otherwise(F.raise_error(F.lit("a catalog file is not one JSON array of places")))
    return files.select(F.explode(read).alias("p")).select(F.col("p.id").alias("place_id"), "p.name", "p.country", "p.lat", "p.lon", "p.code", "p.status")


def catalog_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earlier catalog of places, from the provider's files."""
    return scan_catalog(read_table(spark, tables_dir, "catalog_files"))


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: list[str],
    mode: str = "overwrite",
    dynamic: bool = False,
    max_records_per_file: int | None = None,
) -> None:
    """Store a DataFrame as Parquet partitioned by ``partition_cols``.

    ``overwrite`` replaces the whole table unless ``dynamic`` is set, in which case only the partitions
    present in ``df`` are replaced. Rows are rebalanced on the partition columns first: adaptive execution
    keeps related rows together and splits a large partition value over several tasks, so one busy day
    never becomes one task or one huge file.
    """
    out = df.hint("rebalance", *partition_cols)
    writer = out.write.mode(mode).partitionBy(*partition_cols)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.option("partitionOverwriteMode", "static")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def write_empty_partitions(spark: SparkSession, path: str, column: str, values: list, schema: T.StructType) -> None:
    """Replace stored partitions that have no rows any more with empty ones, which dynamic overwrite, blind to
    partitions without rows, leaves as they were."""
    rest = T.StructType([f for f in schema.fields if f.name != column])
    for value in values:
        partition = os.path.join(path, f"{column}={value}")
        if path_exists(spark, partition):
            spark.createDataFrame([], rest).coalesce(1).write.mode("overwrite").parquet(partition)


def scan_parquet_tree(spark: SparkSession, root: str, schema: T.StructType, recursive: bool = False) -> DataFrame:
    """Every Parquet file under ``root`` with a declared schema. By default folder names such as
    ``date=2024-10-20`` become columns and date filters prune folders; ``recursive`` reads nested folders
    of any naming instead, without partition columns."""
    reader = spark.read.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    return reader.parquet(root)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned Parquet table back with a declared schema and partition discovery.

    Declaring the schema keeps the partition columns typed (a ``date`` stays a date, an ``07`` hour stays
    text when declared as text) and lets an empty table be read with all its columns.
    """
    return scan_parquet_tree(spark, path, schema)


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new run folder and read back, for steps that use it several times: it is computed once,
    and a lost executor repeats only its own tasks."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
