"""The whole preparation job and the table round trip."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.operators import cleaning, profiling, validation
from folio.session import materialize, work_dir
from folio.sources import files, tables

BOOKS_SCHEMA = T.StructType([
    T.StructField("isbn", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("image_url", T.StringType()),
    T.StructField("seq", T.LongType()),
])
READERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("age", T.IntegerType()),
])
RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("seq", T.LongType()),
])
CONTENT_SCHEMA = T.StructType([
    T.StructField("book_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("authors", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("categories", T.StringType()),
    T.StructField("published_year", T.IntegerType()),
    T.StructField("average_rating", T.DoubleType()),
    T.StructField("num_pages", T.IntegerType()),
    T.StructField("ratings_count", T.LongType()),
    T.StructField("isbn13", T.StringType()),
    T.StructField("isbn10", T.StringType()),
])


def _score(df: DataFrame) -> DataFrame:
    return profiling.quality_report(df, "t").select("quality_score")


def prepare_data(spark: SparkSession, data_dir: str, out: str | None = None, split: bool = True, seed: int = 42) -> DataFrame:
    """Load, validate, clean, score and write the four datasets; optionally split the ratings.

    A failed validation is recorded and does not stop the job.  Outputs are
    overwritten on every run.  Validation reports (and the first invalid
    catalog rows) are written as side outputs under ``reports/``.
    """
    out = out or work_dir(spark, "prepared")
    books = spark.read.schema(BOOKS_SCHEMA).parquet(tables.table_path(data_dir, "books"))
    readers = spark.read.schema(READERS_SCHEMA).parquet(tables.table_path(data_dir, "readers"))
    ratings = spark.read.schema(RATINGS_SCHEMA).parquet(tables.table_path(data_dir, "book_ratings"))
    content = spark.read.schema(CONTENT_SCHEMA).parquet(tables.table_path(data_dir, "content_books"))

    cat_report, cat_bad = validation.catalog_report(books)
    rat_report = validation.ratings_report(ratings)
    cat_report.write.mode("overwrite").parquet(os.path.join(out, "reports", "catalog"))
    cat_bad.write.mode("overwrite").parquet(os.path.join(out, "reports", "catalog_invalid_rows"))
    rat_report.write.mode("overwrite").parquet(os.path.join(out, "reports", "ratings"))

    clean_books = cleaning.clean_catalog(books)
    clean_ratings = cleaning.clean_ratings(ratings)
    features = cleaning.content_features(content, keep_imputed=True).join(cleaning.item_text(content), "book_id")
    written = {
        "books": (books, clean_books),
        "readers": (readers, readers),
        "ratings": (ratings, clean_ratings),
        "content_books": (content, features),
    }
    for name, (_, df) in written.items():
        files.write_table(df, os.path.join(out, f"{name}.parquet"))

    split_counts = None
    if split:
        back = spark.read.parquet(os.path.join(out, "ratings.parquet"))
        assigned = materialize(cleaning.train_test_split(back, ["seq"], 0.8, seed))
        assigned.filter(F.col("split") == "train").drop("split").write.mode("overwrite").parquet(os.path.join(out, "ratings_train.parquet"))
        assigned.filter(F.col("split") == "test").drop("split").write.mode("overwrite").parquet(os.path.join(out, "ratings_test.parquet"))
        split_counts = assigned.agg(
            F.count_if(F.col("split") == "train").alias("train_rows"), F.count_if(F.col("split") == "test").alias("test_rows")
        )

    valid = {"books": cat_report.select("valid"), "ratings": rat_report.select("valid")}
    rows = []
    for name, (raw, _) in written.items():
        back = spark.read.parquet(os.path.join(out, f"{name}.parquet"))
        row = raw.agg(F.count(F.lit(1)).alias("rows_in")).select(
            F.lit(name).alias("dataset"),
            "rows_in",
            back.agg(F.count(F.lit(1))).scalar().alias("rows_out"),
            (valid[name].agg(F.first("valid")).scalar() if name in valid else F.lit(None).cast("boolean")).alias("validation_passed"),
            _score(back).scalar().alias("quality_score"),
        )
        if name == "ratings" and split_counts is not None:
            row = row.select(
                "*",
                split_counts.select("train_rows").scalar().alias("train_rows"),
                split_counts.select("test_rows").scalar().alias("test_rows"),
            )
        else:
            row = row.select("*", F.lit(None).cast("bigint").alias("train_rows"), F.lit(None).cast("bigint").alias("test_rows"))
        rows.append(row)
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result


def table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog as Parquet and as CSV (overwriting), read both back, tagged by copy."""
    base = work_dir(spark, "roundtrip")
    books = tables.books(spark, data_dir)
    out = []
    for ext in ("parquet", "csv"):
        path = os.path.join(base, f"books.{ext}")
        files.write_table(books, path)
        files.write_table(books, path)
        back = files.read_table(spark, path, BOOKS_SCHEMA if ext == "csv" else None)
        out.append(back.select(F.lit(ext).alias("copy"), *[F.col(c) for c in BOOKS_SCHEMA.names]))
    return out[0].unionByName(out[1])
