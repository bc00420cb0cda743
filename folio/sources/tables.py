"""Loading the project's Parquet tables from a data folder.

Each table lives in ``<data_dir>/<name>.parquet``.  Loading is lazy, so column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "books",
    "readers",
    "book_ratings",
    "content_books",
    "book_vectors",
    "rec_requests",
    "api_log",
    "result_cache",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def books(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "books")


def readers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "readers")


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "book_ratings")


def content(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "content_books")


def vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "book_vectors")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "rec_requests")


def api_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log with timestamps as UTC ``timestamp`` (not NTZ)."""
    df = load(spark, data_dir, "api_log")
    return df.withColumn("ts", F.col("ts").cast("timestamp")).withColumn(
        "received_at", F.col("received_at").cast("timestamp")
    )


def result_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "result_cache")
