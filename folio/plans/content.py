"""Content-catalog jobs: text representation, features, TF-IDF, search and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.numbers import nan_to_null
from folio.functions.text import is_blank, strip
from folio.operators import cleaning, content as cops, search_index, tfidf
from folio.plans.requests import requests_of_kind, valid_k
from folio.session import materialize, store
from folio.sources import tables


def item_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled text representation of every content book."""
    return cleaning.item_text(tables.content(spark, data_dir))


def content_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-imputed, min-max scaled numeric features and decade per book."""
    out = cleaning.content_features(tables.content(spark, data_dir))
    return out.select(
        "book_id", "average_rating_normalized", "num_pages_normalized", "ratings_count_normalized", "decade"
    )


def sanitize_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """HTML-safe title and description of every content book."""
    df = tables.content(spark, data_dir).select("book_id", "title", "description")
    return cleaning.sanitize_text_columns(df, ["title", "description"], 1000)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.item_text(tables.content(spark, data_dir))


def fit_model(spark: SparkSession, data_dir: str, stop_words=None, keep: bool = True) -> tfidf.TfidfModel:
    """The TF-IDF model of the catalog; with ``keep`` its tables are checkpointed for reuse."""
    model = tfidf.fit_transform(documents(spark, data_dir), "book_id", "text", "model", stop_words)
    if not keep:
        return model
    return tfidf.TfidfModel(materialize(model.vocabulary), store(model.postings, "postings"))


def fit_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram-and-bigram vocabulary of the content catalog with df, total count and idf."""
    return fit_model(spark, data_dir, keep=False).vocabulary


def transform_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length TF-IDF weights of every content book."""
    return fit_model(spark, data_dir, keep=False).postings.select("book_id", "term", "weight")


def similar_by_text(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every content book, the k most similar others by TF-IDF cosine, with details."""
    content = tables.content(spark, data_dir)
    model = fit_model(spark, data_dir)
    ranked = tfidf.similar_by_text(model.postings, content.select("book_id"), k=k, vocabulary=model.vocabulary)
    return cops.enrich(ranked, content, "other_book_id").select(
        "book_id", "rank", "other_book_id", "similarity_score", "title", "authors", "categories"
    )


def preference_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query text built from each request's stated preferences."""
    return cops.preference_text(tables.requests(spark, data_dir))


def recommend_by_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content books ranked against each request's preferences by TF-IDF cosine."""
    reqs = tables.requests(spark, data_dir).filter(F.col("preferences").isNotNull() & valid_k())
    reqs = reqs.withColumn("k", F.coalesce(F.col("k"), F.lit(10)))
    content = tables.content(spark, data_dir)
    model = fit_model(spark, data_dir)
    texts = cops.preference_text(reqs)
    qpost = tfidf.transform(texts, model.vocabulary, "request_id", "preference_text")
    return tfidf.score_queries(
        qpost, model.postings, content.select("book_id"), model.vocabulary, k="k", queries=reqs.select("request_id", "k")
    )


def search_requests(requests: DataFrame) -> DataFrame:
    reqs = requests_of_kind(requests, "search", default_k=20)
    q = strip("query")
    return reqs.filter(~is_blank("query") & (F.length(q) <= 1000)).select("request_id", q.alias("query"), "k")


def search_grams(content: DataFrame, index_path: str | None) -> DataFrame | None:
    """The stored n-gram index under ``index_path``, with new books taken in; None without a path."""
    return None if index_path is None else search_index.refresh_index(cops.searched_texts(content), list(cops.SEARCH_WEIGHTS), index_path)


def keyword_search(spark: SparkSession, data_dir: str, index_path: str | None = None) -> DataFrame:
    """Search requests answered by weighted whole-query substring matches.

    With ``index_path``, the n-gram index is kept there from one search to the next.
    """
    reqs, content = search_requests(tables.requests(spark, data_dir)), tables.content(spark, data_dir)
    return cops.keyword_search(reqs, content, k="k", index=search_grams(content, index_path))


def popular_content(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most popular content books by rating × log(1 + rating count)."""
    return cops.popular_content(tables.content(spark, data_dir), k)


def content_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book count, method, vocabulary size and mean text length of the content model."""
    docs = documents(spark, data_dir)
    vocab = fit_model(spark, data_dir).vocabulary
    base = docs.agg(F.count(F.lit(1)).alias("n_books"), F.avg(F.length("text")).alias("avg_text_length"))
    return base.select(
        "n_books",
        F.lit("tfidf").alias("method"),
        vocab.agg(F.count(F.lit(1))).scalar().alias("dimension"),
        "avg_text_length",
    )


def item_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Details requests answered from the content catalog, unknown ids flagged."""
    reqs = tables.requests(spark, data_dir).filter((F.col("kind") == "details") & F.col("book_id").isNotNull())
    return cops.item_details(reqs.select("request_id", "book_id"), tables.content(spark, data_dir))


def similar_title_queries(requests: DataFrame) -> DataFrame:
    reqs = requests.filter((F.col("kind") == "similar") & ~is_blank("title"))
    return reqs.select("request_id", strip("title").alias("query"))


def resolve_titles(spark: SparkSession, data_dir: str, index_path: str | None = None) -> DataFrame:
    """Free-text titles of similar-book requests resolved to one content book; ``index_path`` as in keyword_search."""
    queries, content = similar_title_queries(tables.requests(spark, data_dir)), tables.content(spark, data_dir)
    return cops.resolve_titles(queries, content, search_grams(content, index_path))


def content_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content requests: text neighbours of the requested book with details, or not found."""
    reqs = requests_of_kind(tables.requests(spark, data_dir), "content", default_k=10)
    reqs = reqs.filter(F.col("book_id").isNotNull() & (F.col("book_id") >= 0)).select("request_id", "book_id", "k")
    content = tables.content(spark, data_dir)
    return answer_content(reqs, content, fit_model(spark, data_dir))


def answer_content(reqs: DataFrame, content: DataFrame, model: tfidf.TfidfModel) -> DataFrame:
    """Answer (request_id, book_id, k) rows with text neighbours; see content_requests."""
    known = content.select("book_id")
    found = reqs.join(known, "book_id", "left_semi")
    missing = reqs.join(known, "book_id", "left_anti")
    seeds = found.select("book_id").distinct()
    lists = tfidf.similar_by_text(model.postings, known, k=100, seeds=seeds, rows=model.vectors(known))
    rows = found.join(lists, "book_id").filter(F.col("rank") <= F.col("k"))
    detail = content.select(
        F.col("book_id").alias("other_book_id"),
        "title",
        "authors",
        "categories",
        nan_to_null(F.col("average_rating")).alias("average_rating"),
        "published_year",
    )
    hits = rows.join(detail, "other_book_id", "left").select(
        "request_id",
        F.lit(True).alias("found"),
        "rank",
        F.col("other_book_id").alias("book_id"),
        "similarity_score",
        "title",
        "authors",
        "categories",
        "average_rating",
        "published_year",
    )
    misses = missing.select(
        "request_id",
        F.lit(False).alias("found"),
        F.lit(None).cast("bigint").alias("rank"),
        F.lit(None).cast("bigint").alias("book_id"),
        F.lit(None).cast("double").alias("similarity_score"),
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("string").alias("authors"),
        F.lit(None).cast("string").alias("categories"),
        F.lit(None).cast("double").alias("average_rating"),
        F.lit(None).cast("int").alias("published_year"),
    )
    return hits.unionByName(misses)


# Test SQL (DuckDB) for the content jobs.
ITEM_TEXT_CTE = """
docs AS (
  SELECT book_id, concat_ws(chr(10) || ' ',
    'Title: ' || title,
    'Authors: ' || authors,
    'Description: ' || substring(description, 1, 1000),
    'Categories: ' || categories,
    'Published Year: ' || CAST(published_year AS BIGINT),
    'Average Rating: ' || CASE WHEN isnan(average_rating) THEN NULL ELSE CAST(average_rating AS VARCHAR) END,
    'Num Pages: ' || CAST(num_pages AS BIGINT)) AS text
  FROM content_books
)"""

ITEM_TEXT_SQL = f"WITH {ITEM_TEXT_CTE} SELECT book_id, text FROM docs"

TFIDF_CTE = ITEM_TEXT_CTE + r""",
toks AS (SELECT book_id, regexp_extract_all(lower(text), '[\pL\pN_]{2,}') AS t FROM docs),
terms AS (
  SELECT book_id, unnest(t) AS term FROM toks
  UNION ALL
  SELECT book_id, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term FROM toks WHERE len(t) >= 2
),
tf AS (SELECT book_id, term, count(*) AS tf FROM terms GROUP BY book_id, term),
n AS (SELECT count(*) AS n FROM content_books),
vocab AS (
  SELECT term, count(*) AS df, sum(tf) AS total_tf, ln((1.0 + (SELECT n FROM n)) / (1.0 + count(*))) + 1.0 AS idf
  FROM tf GROUP BY term
  HAVING count(*) >= 2 AND count(*) <= 0.8 * (SELECT n FROM n)
  ORDER BY total_tf DESC, term LIMIT 5000
),
raw AS (SELECT tf.book_id, tf.term, tf.tf * v.idf AS w FROM tf JOIN vocab v ON v.term = tf.term),
post AS (SELECT book_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY book_id)) AS weight FROM raw)"""

FIT_TFIDF_SQL = f"WITH {TFIDF_CTE} SELECT term, df, total_tf, idf FROM vocab"

TRANSFORM_TFIDF_SQL = f"WITH {TFIDF_CTE} SELECT book_id, term, weight FROM post WHERE weight > 0"

SIMILAR_BY_TEXT_SQL = f"""WITH {TFIDF_CTE},
d AS (SELECT a.book_id, b.book_id AS other_book_id, sum(a.weight * b.weight) AS s
      FROM post a JOIN post b ON a.term = b.term AND a.book_id <> b.book_id GROUP BY 1, 2),
allpairs AS (
  SELECT a.book_id, b.book_id AS other_book_id, coalesce(d.s, 0.0) AS similarity_score
  FROM content_books a JOIN content_books b ON a.book_id <> b.book_id
  LEFT JOIN d ON d.book_id = a.book_id AND d.other_book_id = b.book_id
)
SELECT p.book_id, p.rank, p.other_book_id, p.similarity_score, c.title, c.authors, c.categories FROM (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY round(similarity_score, 6) DESC, other_book_id) AS rank FROM allpairs
) p JOIN content_books c ON c.book_id = p.other_book_id WHERE p.rank <= 10"""

CONTENT_STATS_SQL = f"""WITH {TFIDF_CTE}
SELECT (SELECT count(*) FROM content_books) AS n_books, 'tfidf' AS method,
       (SELECT count(*) FROM vocab) AS dimension, (SELECT avg(length(text)) FROM docs) AS avg_text_length"""

PREFERENCE_TEXT_SQL = """
SELECT request_id, concat_ws(chr(10) || ' ',
  'Categories: ' || array_to_string(preferences.genres, ', '),
  'Authors: ' || array_to_string(preferences.authors, ', '),
  'Keywords: ' || array_to_string(preferences.keywords, ', '),
  'Description: ' || preferences.description) AS preference_text
FROM rec_requests WHERE preferences IS NOT NULL"""

KEYWORD_SEARCH_SQL = """
WITH reqs AS (
  SELECT request_id, lower(trim(query)) AS q, coalesce(k, 20) AS k FROM rec_requests
  WHERE kind = 'search' AND query IS NOT NULL AND trim(query) <> '' AND length(trim(query)) <= 1000
    AND (k IS NULL OR k BETWEEN 1 AND 100)
),
scored AS (
  SELECT r.request_id, r.k, c.book_id,
    (CASE WHEN coalesce(contains(lower(c.title), r.q), false) THEN 3 ELSE 0 END
   + CASE WHEN coalesce(contains(lower(c.authors), r.q), false) THEN 2 ELSE 0 END
   + CASE WHEN coalesce(contains(lower(c.categories), r.q), false) THEN 2 ELSE 0 END
   + CASE WHEN coalesce(contains(lower(c.description), r.q), false) THEN 1 ELSE 0 END)::DOUBLE AS relevance_score
  FROM reqs r CROSS JOIN content_books c
)
SELECT request_id, rank, book_id, relevance_score FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY relevance_score DESC, book_id) AS rank
  FROM scored WHERE relevance_score > 0
) WHERE rank <= k"""

POPULAR_CONTENT_SQL = """
WITH med AS (
  SELECT median(CASE WHEN isnan(average_rating) THEN NULL ELSE average_rating END) AS ar,
         median(ratings_count::DOUBLE) AS rc FROM content_books
),
s AS (
  SELECT book_id, coalesce(CASE WHEN isnan(average_rating) THEN NULL ELSE average_rating END, (SELECT ar FROM med))
         * ln(1 + coalesce(ratings_count::DOUBLE, (SELECT rc FROM med))) AS similarity_score
  FROM content_books
)
SELECT rank, book_id, similarity_score FROM (
  SELECT *, row_number() OVER (ORDER BY round(similarity_score, 6) DESC, book_id) AS rank FROM s
) WHERE rank <= 20"""

ITEM_DETAILS_SQL = """
SELECT r.request_id, r.book_id, c.book_id IS NOT NULL AS found, c.title, c.authors, c.categories, c.description,
       c.published_year, CASE WHEN isnan(c.average_rating) THEN NULL ELSE c.average_rating END AS average_rating,
       c.num_pages, c.ratings_count, c.isbn13, c.isbn10
FROM rec_requests r LEFT JOIN content_books c ON c.book_id = r.book_id
WHERE r.kind = 'details' AND r.book_id IS NOT NULL"""

RESOLVE_TITLES_SQL = """
WITH q AS (SELECT request_id, lower(trim(title)) AS q FROM rec_requests
           WHERE kind = 'similar' AND title IS NOT NULL AND trim(title) <> '')
SELECT q.request_id, min(c.book_id) AS book_id, count(c.book_id) AS n_matches
FROM q LEFT JOIN content_books c ON c.title IS NOT NULL AND contains(lower(c.title), q.q)
GROUP BY q.request_id"""

CONTENT_FEATURES_SQL = """
WITH c AS (
  SELECT book_id, CASE WHEN isnan(average_rating) THEN NULL ELSE average_rating END AS ar,
         num_pages::DOUBLE AS np, ratings_count::DOUBLE AS rc, published_year FROM content_books
),
s AS (SELECT median(ar) AS mar, min(ar) AS lar, max(ar) AS har, median(np) AS mnp, min(np) AS lnp, max(np) AS hnp,
             median(rc) AS mrc, min(rc) AS lrc, max(rc) AS hrc FROM c)
SELECT book_id,
  CASE WHEN har = lar THEN 0.0 ELSE (coalesce(ar, mar) - lar) / (har - lar) END AS average_rating_normalized,
  CASE WHEN hnp = lnp THEN 0.0 ELSE (coalesce(np, mnp) - lnp) / (hnp - lnp) END AS num_pages_normalized,
  CASE WHEN hrc = lrc THEN 0.0 ELSE (coalesce(rc, mrc) - lrc) / (hrc - lrc) END AS ratings_count_normalized,
  (floor(published_year / 10) * 10)::INTEGER AS decade
FROM c, s"""

RECOMMEND_BY_PREFERENCES_SQL = f"""WITH {TFIDF_CTE},
reqs AS (
  SELECT request_id, coalesce(k, 10) AS k, concat_ws(chr(10) || ' ',
    'Categories: ' || array_to_string(preferences.genres, ', '),
    'Authors: ' || array_to_string(preferences.authors, ', '),
    'Keywords: ' || array_to_string(preferences.keywords, ', '),
    'Description: ' || preferences.description) AS qt
  FROM rec_requests WHERE preferences IS NOT NULL AND (k IS NULL OR k BETWEEN 1 AND 100)
),
qtoks AS (SELECT request_id, regexp_extract_all(lower(qt), '[\\pL\\pN_]{{2,}}') AS t FROM reqs),
qterms AS (
  SELECT request_id, unnest(t) AS term FROM qtoks
  UNION ALL
  SELECT request_id, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) FROM qtoks WHERE len(t) >= 2
),
qraw AS (SELECT q.request_id, q.term, count(*) * v.idf AS w FROM qterms q JOIN vocab v ON v.term = q.term GROUP BY q.request_id, q.term, v.idf),
qpost AS (SELECT request_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY request_id)) AS weight FROM qraw),
s AS (SELECT q.request_id, p.book_id, sum(q.weight * p.weight) AS s FROM qpost q JOIN post p ON p.term = q.term GROUP BY 1, 2),
allpairs AS (
  SELECT r.request_id, r.k, c.book_id, coalesce(s.s, 0.0) AS similarity_score
  FROM reqs r CROSS JOIN content_books c LEFT JOIN s ON s.request_id = r.request_id AND s.book_id = c.book_id
)
SELECT request_id, rank, book_id, similarity_score FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(similarity_score, 6) DESC, book_id) AS rank FROM allpairs
) WHERE rank <= k"""

CONTENT_REQUESTS_SQL = f"""WITH {TFIDF_CTE},
reqs AS (
  SELECT request_id, book_id, coalesce(k, 10) AS k FROM rec_requests
  WHERE kind = 'content' AND book_id IS NOT NULL AND book_id >= 0 AND (k IS NULL OR k BETWEEN 1 AND 100)
),
d AS (SELECT a.book_id, b.book_id AS other_book_id, sum(a.weight * b.weight) AS s
      FROM post a JOIN post b ON a.term = b.term AND a.book_id <> b.book_id
      WHERE a.book_id IN (SELECT book_id FROM reqs) GROUP BY 1, 2),
ranked AS (
  SELECT * FROM (
    SELECT a.book_id, b.book_id AS other_book_id, coalesce(d.s, 0.0) AS similarity_score,
           row_number() OVER (PARTITION BY a.book_id ORDER BY round(coalesce(d.s, 0.0), 6) DESC, b.book_id) AS rank
    FROM content_books a JOIN content_books b ON a.book_id <> b.book_id
    LEFT JOIN d ON d.book_id = a.book_id AND d.other_book_id = b.book_id
    WHERE a.book_id IN (SELECT book_id FROM reqs)
  ) WHERE rank <= 100
)
SELECT r.request_id, true AS found, x.rank, x.other_book_id AS book_id, x.similarity_score, c.title, c.authors, c.categories,
       CASE WHEN isnan(c.average_rating) THEN NULL ELSE c.average_rating END AS average_rating, c.published_year
FROM reqs r JOIN ranked x ON x.book_id = r.book_id AND x.rank <= r.k JOIN content_books c ON c.book_id = x.other_book_id
UNION ALL
SELECT r.request_id, false, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM reqs r WHERE r.book_id NOT IN (SELECT book_id FROM content_books)"""
