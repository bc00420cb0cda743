"""Jobs that clean and reshape the raw catalog, readers and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import cleaning
from folio.sources import tables


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned catalog: first row per ISBN, valid-length ISBN, normalised text, imputed year."""
    return cleaning.clean_catalog(tables.books(spark, data_dir))


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings in 0..10, last row per (reader, ISBN)."""
    return cleaning.clean_ratings(tables.ratings(spark, data_dir))


def filter_by_activity(spark: SparkSession, data_dir: str, min_user: int = 200, min_item: int = 50) -> DataFrame:
    """Cleaned ratings of active readers and often-rated ISBNs (one pass)."""
    clean = cleaning.clean_ratings(tables.ratings(spark, data_dir))
    return cleaning.filter_by_activity(clean, min_user, min_item).select("seq", "user_id", "isbn", "rating")


def filter_cascade(spark: SparkSession, data_dir: str, min_user: int = 200, min_title: int = 50) -> DataFrame:
    """Cascade filter: prolific readers, then titles well rated among them."""
    return cleaning.filter_cascade(tables.ratings(spark, data_dir), tables.books(spark, data_dir), min_user, min_title)


def attach_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned ratings with catalog title and author; unknown ISBNs drop out."""
    clean = cleaning.clean_ratings(tables.ratings(spark, data_dir))
    return cleaning.attach_catalog(clean, tables.books(spark, data_dir))


def title_covers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cover image per title, from its first catalog row."""
    return cleaning.title_covers(tables.books(spark, data_dir))


def normalize_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised title, author and publisher of every catalog row."""
    books = tables.books(spark, data_dir).select("seq", "title", "author", "publisher")
    return cleaning.normalize_text_columns(books, ["title", "author", "publisher"])


def audit_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind and checksum validity of every catalog ISBN."""
    books = tables.books(spark, data_dir).select("seq", "isbn")
    return cleaning.audit_isbns(books).select("seq", "isbn", "isbn_clean", "kind", "valid")


def train_test_split(spark: SparkSession, data_dir: str, train_size: float = 0.8, seed: int = 42, out: str | None = None) -> DataFrame:
    """Exact-size seeded train / test membership of the cleaned ratings; both sets go to folder ``out`` if given."""
    clean = cleaning.clean_ratings(tables.ratings(spark, data_dir))
    split = cleaning.train_test_split(clean, ["seq"], train_size, seed)
    if out:
        split.write.partitionBy("split").parquet(out)
    return split.select("seq", "split")


def user_item_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reader-by-ISBN mean valid rating, one row per present cell."""
    from folio.operators import collaborative

    return collaborative.user_item_matrix(tables.ratings(spark, data_dir))


# Test SQL (DuckDB) of the ratings cleaning, used to test the jobs above.
CLEAN_RATINGS_CTE = """
valid AS (
  SELECT * FROM book_ratings
  WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0 AND rating <= 10
),
clean AS (
  SELECT seq, user_id, isbn, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, isbn ORDER BY seq DESC) AS rn FROM valid
  ) WHERE rn = 1
)"""

CLEAN_RATINGS_SQL = f"WITH {CLEAN_RATINGS_CTE} SELECT seq, user_id, isbn, rating FROM clean"

ACTIVE_RATINGS_CTE = CLEAN_RATINGS_CTE + """,
active AS (
  SELECT * FROM clean
  WHERE user_id IN (SELECT user_id FROM clean GROUP BY user_id HAVING count(*) >= 200)
    AND isbn IN (SELECT isbn FROM clean GROUP BY isbn HAVING count(*) >= 50)
)"""

ACTIVE_RATINGS_SQL = f"WITH {ACTIVE_RATINGS_CTE} SELECT seq, user_id, isbn, rating FROM active"

ATTACH_CATALOG_SQL = f"""WITH {CLEAN_RATINGS_CTE}
SELECT c.seq, b.seq AS book_seq, c.user_id, c.isbn, c.rating, b.title, b.author
FROM clean c JOIN books b ON c.isbn = b.isbn"""

USER_ITEM_MATRIX_SQL = """
SELECT user_id, isbn, avg(rating) AS rating, count(*) AS n_rows
FROM book_ratings
WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0 AND rating <= 10
GROUP BY user_id, isbn"""

TITLE_COVERS_SQL = """
SELECT title, CASE WHEN image_url IS NULL OR image_url = '' THEN NULL ELSE image_url END AS image_url, seq
FROM (
  SELECT title, image_url, seq, row_number() OVER (PARTITION BY title ORDER BY seq) AS rn
  FROM books WHERE title IS NOT NULL
) WHERE rn = 1"""

FILTER_CASCADE_SQL = """
WITH users AS (SELECT user_id FROM book_ratings GROUP BY user_id HAVING count(*) > 200),
joined AS (
  SELECT r.user_id, b.title, r.isbn, r.rating, r.seq, b.seq AS book_seq
  FROM book_ratings r JOIN books b ON r.isbn = b.isbn
  WHERE r.user_id IN (SELECT user_id FROM users) AND b.title IS NOT NULL
),
titles AS (
  SELECT title FROM joined GROUP BY title
  HAVING count(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating)) >= 50
)
SELECT user_id, title, isbn, rating, seq, book_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, title ORDER BY seq, book_seq) AS rn
  FROM joined WHERE title IN (SELECT title FROM titles)
) WHERE rn = 1"""
