"""Jobs over stored embeddings and text encoders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import cleaning, embedding, vectors as vops
from folio.plans.requests import requests_of_kind
from folio.sources import tables

DIM = 64


def conform_vectors(spark: SparkSession, data_dir: str, dim: int = DIM) -> DataFrame:
    """Stored embeddings brought to the model width, with failed and changed flags."""
    return cleaning.conform_vectors(tables.vectors(spark, data_dir), dim)


def similar_by_embedding(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every stored vector, the k nearest other books by squared distance."""
    return vops.similar_by_embedding(tables.vectors(spark, data_dir), k=k, dim=DIM)


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest stored vectors to the vector of each content request's book; each book is searched for once."""
    reqs = requests_of_kind(tables.requests(spark, data_dir), "content", default_k=10)
    vecs = tables.vectors(spark, data_dir)
    wanted = reqs.select("request_id", F.col("book_id").alias("seed_id"), "k")
    queries = vecs.join(wanted, vecs["book_id"] == wanted["seed_id"], "left_semi").select(F.col("book_id").alias("request_id"), "embedding")
    found = vops.vector_search(queries, vecs, k=100, dim=DIM).withColumnRenamed("request_id", "seed_id")
    return found.join(wanted, "seed_id").filter(F.col("rank") <= F.col("k")).select(
        "request_id", "rank", "book_id", "distance"
    )


def score_vector_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine of stored embeddings for the book-id pairs of pair requests."""
    reqs = tables.requests(spark, data_dir).filter(
        (F.col("kind") == "pair") & F.col("book_id").isNotNull() & F.col("other_book_id").isNotNull()
    )
    return vops.score_vector_pairs(reqs.select("request_id", "book_id", "other_book_id"), tables.vectors(spark, data_dir), DIM)


def embed_texts(spark: SparkSession, data_dir: str, encoder=None) -> DataFrame:
    """Every content book's text embedded by the encoder (offline hashing encoder by default)."""
    docs = cleaning.item_text(tables.content(spark, data_dir))
    return embedding.embed_texts(docs, encoder, DIM)


def embed_with_fallback(spark: SparkSession, data_dir: str, encoder=None) -> DataFrame:
    """Embeddings from the encoder, or TF-IDF vectors for the whole job when it is unavailable."""
    docs = cleaning.item_text(tables.content(spark, data_dir))
    return embedding.embed_with_fallback(docs, encoder, DIM)


# Test SQL (DuckDB) for the vector jobs: exact brute force in double precision.
CONFORMED_CTE = """
v AS (
  SELECT book_id, list_transform(
    list_slice(list_concat(coalesce(embedding, []::FLOAT[]), list_transform(range(64), lambda i: 0.0::FLOAT)), 1, 64),
    lambda x: x::DOUBLE) AS e
  FROM book_vectors
)"""

SIMILAR_BY_EMBEDDING_SQL = f"""WITH {CONFORMED_CTE},
d AS (
  SELECT a.book_id, b.book_id AS other_book_id,
         list_sum(list_transform(range(1, 65), lambda i: (a.e[i] - b.e[i]) * (a.e[i] - b.e[i]))) AS distance
  FROM v a JOIN v b ON a.book_id <> b.book_id
)
SELECT book_id, rank, other_book_id, distance, 1.0 / (1.0 + distance) AS similarity_score FROM (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY round(distance, 6), other_book_id) AS rank FROM d
) WHERE rank <= 10"""

SCORE_VECTOR_PAIRS_SQL = f"""WITH {CONFORMED_CTE},
r AS (SELECT request_id, book_id, other_book_id FROM rec_requests
      WHERE kind = 'pair' AND book_id IS NOT NULL AND other_book_id IS NOT NULL)
SELECT r.request_id, (a.book_id IS NOT NULL AND b.book_id IS NOT NULL) AS found,
  CASE WHEN a.book_id IS NULL OR b.book_id IS NULL THEN NULL
       WHEN sqrt(list_sum(list_transform(a.e, lambda x: x * x))) * sqrt(list_sum(list_transform(b.e, lambda x: x * x))) = 0 THEN 0.0
       ELSE list_sum(list_transform(range(1, 65), lambda i: a.e[i] * b.e[i]))
            / (sqrt(list_sum(list_transform(a.e, lambda x: x * x))) * sqrt(list_sum(list_transform(b.e, lambda x: x * x)))) END AS similarity
FROM r LEFT JOIN v a ON a.book_id = r.book_id LEFT JOIN v b ON b.book_id = r.other_book_id"""

VECTOR_SEARCH_SQL = f"""WITH {CONFORMED_CTE},
q AS (SELECT r.request_id, coalesce(r.k, 10) AS k, v.e FROM rec_requests r JOIN v ON v.book_id = r.book_id
      WHERE r.kind = 'content' AND (r.k IS NULL OR r.k BETWEEN 1 AND 100)),
d AS (
  SELECT q.request_id, q.k, c.book_id,
         list_sum(list_transform(range(1, 65), lambda i: (q.e[i] - c.e[i]) * (q.e[i] - c.e[i]))) AS distance
  FROM q CROSS JOIN v c
)
SELECT request_id, rank, book_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(distance, 6), book_id) AS rank FROM d
) WHERE rank <= k"""
