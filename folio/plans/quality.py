"""Profiling, validation and quality-report jobs over the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import profiling, validation
from folio.sources import tables

RAW_TABLES = (("books", "books"), ("readers", "readers"), ("book_ratings", "book_ratings"), ("content_books", "content_books"))
CONTENT_NUMERIC = ("published_year", "average_rating", "num_pages", "ratings_count")
CONTENT_TEXT = ("title", "authors", "description", "categories", "isbn13", "isbn10")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, column, type, null and duplicate profile of the four raw tables."""
    return _union([profiling.profile_table(tables.load(spark, data_dir, t), name) for name, t in RAW_TABLES])


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score, duplicates and advice per raw table."""
    return _union([profiling.quality_report(tables.load(spark, data_dir, t), name) for name, t in RAW_TABLES])


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles, max of each numeric content column."""
    return profiling.numeric_summary(tables.content(spark, data_dir), CONTENT_NUMERIC)


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct count, mode and top five values of each content text column."""
    return profiling.categorical_summary(tables.content(spark, data_dir), CONTENT_TEXT)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile fences and outlier counts of the numeric content columns."""
    return profiling.iqr_outliers(tables.content(spark, data_dir), CONTENT_NUMERIC)


def text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing descriptions and description length statistics."""
    return profiling.text_report(tables.content(spark, data_dir), "description")


def column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column quality analysis of the content catalog."""
    return profiling.column_quality(tables.content(spark, data_dir))


def rating_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of raw ratings per rating value, reader and ISBN."""
    return profiling.rating_distributions(tables.ratings(spark, data_dir))


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and distinct counts of response time and rating."""
    log = profiling.approx_numeric_summary(tables.load(spark, data_dir, "api_log"), "api_log", ["response_time"])
    rat = profiling.approx_numeric_summary(tables.ratings(spark, data_dir), "book_ratings", ["rating"])
    return log.unionByName(rat)


def validate_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed book-record rules of every raw catalog row."""
    return validation.validate_catalog_rows(tables.books(spark, data_dir))


def validate_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed rating-record rules of every raw rating row."""
    return validation.validate_rating_rows(tables.ratings(spark, data_dir))


def validate_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed reader rules of every raw reader row."""
    return validation.validate_user_rows(tables.readers(spark, data_dir))


def catalog_report(spark: SparkSession, data_dir: str, invalid_path: str | None = None) -> DataFrame:
    """Validation report of the raw catalog (one row); its first invalid rows go to ``invalid_path`` if given."""
    report, invalid = validation.catalog_report(tables.books(spark, data_dir))
    if invalid_path:
        invalid.write.parquet(invalid_path)
    return report


def ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation report of the raw ratings (one row)."""
    return validation.ratings_report(tables.ratings(spark, data_dir))


def validate_requests(spark: SparkSession, data_dir: str, errors_path: str | None = None) -> DataFrame:
    """Validity and failed rules of every recommendation request; invalid ones go to ``errors_path`` if given."""
    requests = tables.requests(spark, data_dir)
    checked = validation.validate_requests(requests)
    if errors_path:
        requests.join(checked.filter(~F.col("valid")).select("request_id", "violations"), "request_id").write.parquet(errors_path)
    return checked


# Test SQL (DuckDB) for the summaries and record checks.
NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS x FROM content_books)"""
    for c in CONTENT_NUMERIC
)

IQR_OUTLIERS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
  (SELECT count(*) FROM content_books WHERE {c}::DOUBLE < q1 - 1.5 * (q3 - q1) OR {c}::DOUBLE > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
      FROM (SELECT CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS x FROM content_books))"""
    for c in CONTENT_NUMERIC
)

TEXT_REPORT_SQL = """
SELECT count(*) AS n_texts,
  count(*) FILTER (WHERE description IS NULL OR description = '') AS n_missing,
  avg(length(description)) FILTER (WHERE description <> '') AS mean_length,
  min(length(description)) FILTER (WHERE description <> '') AS min_length,
  max(length(description)) FILTER (WHERE description <> '') AS max_length,
  stddev_pop(length(description)) FILTER (WHERE description <> '') AS std_length,
  list_filter([CASE WHEN min(length(description)) FILTER (WHERE description <> '') < 10 THEN 'short_texts' END,
               CASE WHEN max(length(description)) FILTER (WHERE description <> '') > 5000 THEN 'long_texts' END],
              lambda x: x IS NOT NULL) AS warnings
FROM content_books"""

RATING_DISTRIBUTIONS_SQL = """
SELECT 'rating' AS dimension, r AS rating, NULL AS user_id, NULL AS isbn, count(*) AS n
FROM (SELECT CASE WHEN isnan(rating) THEN NULL ELSE rating END AS r FROM book_ratings) WHERE r IS NOT NULL GROUP BY r
UNION ALL
SELECT 'user_id', NULL, user_id, NULL, count(*) FROM book_ratings WHERE user_id IS NOT NULL GROUP BY user_id
UNION ALL
SELECT 'isbn', NULL, NULL, isbn, count(*) FROM book_ratings WHERE isbn IS NOT NULL GROUP BY isbn"""

VALIDATE_USER_ROWS_SQL = """
SELECT user_id, trim(user_id) AS user_id_clean, age,
  list_filter([CASE WHEN user_id IS NULL OR trim(user_id) = '' THEN 'user_id' END,
               CASE WHEN age IS NOT NULL AND (age < 13 OR age > 120) THEN 'age' END], lambda x: x IS NOT NULL) AS violations,
  NOT ((user_id IS NULL OR trim(user_id) = '') OR (age IS NOT NULL AND (age < 13 OR age > 120))) AS valid
FROM readers"""

CATEGORICAL_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
  SELECT '{c}' AS column_name, row_number() OVER (ORDER BY n DESC, value) AS rank, value, n,
         count(*) OVER () AS n_distinct, first(value) OVER (ORDER BY n DESC, value) AS mode
  FROM (SELECT {c} AS value, count(*) AS n FROM content_books WHERE {c} IS NOT NULL GROUP BY {c})
) WHERE rank <= 5"""
    for c in CONTENT_TEXT
)
