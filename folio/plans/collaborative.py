"""Collaborative-filtering jobs over the title-by-reader matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.text import is_blank, strip
from folio.operators import collaborative as cf
from folio.operators.ranking import largest_k, minmax_within
from folio.plans.catalog import ACTIVE_RATINGS_CTE
from folio.plans.requests import requests_of_kind
from folio.sources import tables

MIN_USER = cf.DEFAULT_MIN_USER
MIN_ITEM = cf.DEFAULT_MIN_ITEM


def matrix(spark: SparkSession, data_dir: str, min_user: int = MIN_USER, min_item: int = MIN_ITEM, keep: bool = True) -> DataFrame:
    """The title-by-reader matrix of the folder's ratings; checkpointed once unless ``keep`` is off."""
    return cf.build_matrix(tables.ratings(spark, data_dir), tables.books(spark, data_dir), min_user, min_item, keep=keep)


def title_user_matrix(spark: SparkSession, data_dir: str, min_user: int = MIN_USER, min_item: int = MIN_ITEM) -> DataFrame:
    """Mean rating per (title, active reader), editions merged by title."""
    return matrix(spark, data_dir, min_user, min_item, keep=False).select("title", "user_id", "rating")


def item_similarity(spark: SparkSession, data_dir: str, min_user: int = MIN_USER, min_item: int = MIN_ITEM) -> DataFrame:
    """Cosine between every pair of titles with positive overlap, both directions."""
    return cf.item_similarity(matrix(spark, data_dir, min_user, min_item))


def similar_items(spark: SparkSession, data_dir: str, k: int = 5, min_user: int = MIN_USER, min_item: int = MIN_ITEM) -> DataFrame:
    """For every title of the matrix, the k most similar other titles (zero padding on)."""
    return cf.similar_items(matrix(spark, data_dir, min_user, min_item), k=k)


def similar_items_euclidean(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every title, the k nearest other titles by Euclidean distance."""
    return cf.euclidean_neighbours(matrix(spark, data_dir), k=k)


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every reader, the min(10, readers) − 1 nearest other readers by cosine."""
    return cf.similar_users(matrix(spark, data_dir))


def recommend_for_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top-k titles for every reader from their nearest readers' high ratings."""
    return cf.recommend_for_users(matrix(spark, data_dir), k=k)


def popular_items(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most popular titles by count × mean of positive ratings."""
    return cf.popular_items(matrix(spark, data_dir), k=k)


def collaborative_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix size, sparsity and mean rating sums (one row)."""
    return cf.collaborative_stats(matrix(spark, data_dir))


def matrix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, density, empty rows and sparsity warning of the matrix (one row)."""
    return cf.matrix_report(matrix(spark, data_dir))


def normalize_scores(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """similar_items lists (k = 10) with scores min-max normalised per seed."""
    lists = cf.similar_items(matrix(spark, data_dir), k=k)
    return minmax_within(lists, "title", "similarity_score", "normalized_score").select(
        "title", "rank", "other_title", "similarity_score", "normalized_score"
    )


def pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collaborative cosine for the title pairs named by pair requests."""
    reqs = tables.requests(spark, data_dir)
    pairs = reqs.filter((F.col("kind") == "pair") & ~is_blank("title") & ~is_blank("other_title")).select(
        "request_id", strip("title").alias("title"), strip("other_title").alias("other_title")
    )
    return cf.pair_similarity(pairs, matrix(spark, data_dir))


def popular_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular-books requests answered with the popularity ranking cut to each k."""
    reqs = requests_of_kind(tables.requests(spark, data_dir), "popular", default_k=20)
    ranked = cf.popular_items(matrix(spark, data_dir), k=100)
    out = cf.cut_ranked_list(reqs.select("request_id", "k"), ranked)
    return out.select("request_id", "rank", "title", "num_ratings", "avg_rating", "popularity_score")


def cold_start_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collaborative requests: neighbour recommendations, or popular titles for unknown readers."""
    reqs = requests_of_kind(tables.requests(spark, data_dir), "collaborative", default_k=10)
    reqs = reqs.filter(~is_blank("user_id")).select("request_id", strip("user_id").alias("user_id"), "k")
    m = matrix(spark, data_dir)
    return answer_collaborative(reqs, m)


def answer_collaborative(reqs: DataFrame, m: DataFrame) -> DataFrame:
    """Answer (request_id, user_id, k) rows from matrix ``m``; see cold_start_fallback."""
    limit = largest_k(reqs, "k")
    known = m.filter(F.col("rating") > 0).select("user_id").distinct()
    warm = reqs.join(known, "user_id", "left_semi")
    cold = reqs.join(known, "user_id", "left_anti")
    recs = cf.recommend_for_users(m, users=warm.select("user_id"), k=limit)
    warm_out = warm.join(recs, "user_id").filter(F.col("rank") <= F.col("k")).select(
        "request_id", "rank", "title", F.col("predicted_rating").alias("score"), F.lit("collaborative").alias("source")
    )
    ranked = cf.popular_items(m, k=limit)
    cold_out = cf.cut_ranked_list(cold.select("request_id", "k"), ranked).select(
        "request_id", "rank", "title", F.col("popularity_score").alias("score"), F.lit("popular").alias("source")
    )
    return warm_out.unionByName(cold_out)


# Test SQL (DuckDB) for the collaborative jobs: brute force over all
# title pairs, which is only viable on test-sized data.

MATRIX_CTE = ACTIVE_RATINGS_CTE + """,
m AS (
  SELECT b.title, a.user_id, avg(a.rating) AS rating
  FROM active a JOIN books b ON a.isbn = b.isbn
  WHERE b.title IS NOT NULL
  GROUP BY b.title, a.user_id
),
nrm AS (SELECT title, sqrt(sum(rating * rating)) AS n FROM m GROUP BY title),
dot AS (
  SELECT a.title AS t1, b.title AS t2, sum(a.rating * b.rating) AS d
  FROM m a JOIN m b ON a.user_id = b.user_id AND a.title <> b.title
  GROUP BY a.title, b.title
),
titles AS (SELECT DISTINCT title FROM m),
allpairs AS (
  SELECT a.title, b.title AS other_title,
         CASE WHEN n1.n * n2.n = 0 THEN 0.0 ELSE coalesce(dot.d, 0.0) / (n1.n * n2.n) END AS similarity_score
  FROM titles a JOIN titles b ON a.title <> b.title
  JOIN nrm n1 ON n1.title = a.title JOIN nrm n2 ON n2.title = b.title
  LEFT JOIN dot ON dot.t1 = a.title AND dot.t2 = b.title
)"""

TITLE_USER_MATRIX_SQL = f"WITH {MATRIX_CTE} SELECT title, user_id, rating FROM m"

ITEM_SIMILARITY_SQL = f"""WITH {MATRIX_CTE}
SELECT title, other_title, similarity_score FROM allpairs WHERE similarity_score > 0"""

SIMILAR_ITEMS_SQL = f"""WITH {MATRIX_CTE}
SELECT title, rank, other_title, similarity_score FROM (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY round(similarity_score, 6) DESC, other_title) AS rank
  FROM allpairs
) WHERE rank <= 5"""

SIMILAR_ITEMS_EUCLIDEAN_SQL = f"""WITH {MATRIX_CTE},
cells AS (SELECT t.title, u.user_id, coalesce(m.rating, 0.0) AS r
  FROM titles t CROSS JOIN (SELECT DISTINCT user_id FROM m) u LEFT JOIN m ON m.title = t.title AND m.user_id = u.user_id),
dist AS (
  SELECT a.title, b.title AS other_title, sqrt(sum((a.r - b.r) * (a.r - b.r))) AS distance
  FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.title <> b.title
  GROUP BY a.title, b.title
)
SELECT title, rank, other_title, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY round(distance, 6), other_title) AS rank FROM dist
) WHERE rank <= 5"""

USER_PAIRS_CTE = MATRIX_CTE + """,
unrm AS (SELECT user_id, sqrt(sum(rating * rating)) AS n FROM m GROUP BY user_id),
udot AS (
  SELECT a.user_id AS u1, b.user_id AS u2, sum(a.rating * b.rating) AS d
  FROM m a JOIN m b ON a.title = b.title AND a.user_id <> b.user_id
  GROUP BY a.user_id, b.user_id
),
users AS (SELECT DISTINCT user_id FROM m),
usim AS (
  SELECT a.user_id, b.user_id AS other_user_id,
         CASE WHEN n1.n * n2.n = 0 THEN 0.0 ELSE coalesce(udot.d, 0.0) / (n1.n * n2.n) END AS similarity_score
  FROM users a JOIN users b ON a.user_id <> b.user_id
  JOIN unrm n1 ON n1.user_id = a.user_id JOIN unrm n2 ON n2.user_id = b.user_id
  LEFT JOIN udot ON udot.u1 = a.user_id AND udot.u2 = b.user_id
),
neighbours AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(similarity_score, 6) DESC, other_user_id) AS rank FROM usim
  ) WHERE rank <= least(10, (SELECT count(*) FROM users)) - 1
)"""

SIMILAR_USERS_SQL = f"WITH {USER_PAIRS_CTE} SELECT user_id, rank, other_user_id, similarity_score FROM neighbours"

RECOMMEND_FOR_USERS_SQL = f"""WITH {USER_PAIRS_CTE},
nn AS (SELECT user_id, count(*) AS k FROM neighbours GROUP BY user_id),
votes AS (
  SELECT n.user_id, m.title, sum(m.rating) AS s
  FROM neighbours n JOIN m ON m.user_id = n.other_user_id AND m.rating >= 4
  WHERE NOT EXISTS (SELECT 1 FROM m m2 WHERE m2.user_id = n.user_id AND m2.title = m.title AND m2.rating > 0)
    AND n.user_id IN (SELECT user_id FROM m WHERE rating > 0)
  GROUP BY n.user_id, m.title
)
SELECT user_id, rank, title, predicted_rating FROM (
  SELECT v.user_id, v.title, v.s / nn.k AS predicted_rating,
         row_number() OVER (PARTITION BY v.user_id ORDER BY round(v.s / nn.k, 6) DESC, v.title) AS rank
  FROM votes v JOIN nn ON nn.user_id = v.user_id
) WHERE rank <= 10"""

POPULARITY_CTE = MATRIX_CTE + """,
pop AS (
  SELECT title, count(*) FILTER (WHERE rating > 0) AS num_ratings,
         coalesce(avg(rating) FILTER (WHERE rating > 0), 0.0) AS avg_rating
  FROM m GROUP BY title
),
ranked AS (
  SELECT title, num_ratings, avg_rating, num_ratings * avg_rating AS popularity_score,
         row_number() OVER (ORDER BY round(num_ratings * avg_rating, 6) DESC, title) AS rank
  FROM pop
)"""

POPULAR_ITEMS_SQL = f"""WITH {POPULARITY_CTE}
SELECT rank, title, num_ratings, avg_rating, popularity_score FROM ranked WHERE rank <= 20"""

POPULAR_REQUESTS_SQL = f"""WITH {POPULARITY_CTE},
reqs AS (SELECT request_id, coalesce(k, 20) AS k FROM rec_requests
         WHERE kind = 'popular' AND (k IS NULL OR k BETWEEN 1 AND 100))
SELECT r.request_id, p.rank, p.title, p.num_ratings, p.avg_rating, p.popularity_score
FROM reqs r JOIN ranked p ON p.rank <= r.k"""

COLLABORATIVE_STATS_SQL = f"""WITH {MATRIX_CTE}
SELECT count(DISTINCT title) AS n_titles, count(DISTINCT user_id) AS n_users,
       1.0 - (count(*) FILTER (WHERE rating > 0))::DOUBLE / (count(DISTINCT title) * count(DISTINCT user_id)) AS sparsity,
       sum(rating) / count(DISTINCT title) AS avg_ratings_per_book,
       sum(rating) / count(DISTINCT user_id) AS avg_ratings_per_user
FROM m"""

MATRIX_REPORT_SQL = f"""WITH {MATRIX_CTE}
SELECT count(DISTINCT title) AS n_titles, count(DISTINCT user_id) AS n_users,
       count(*) FILTER (WHERE rating > 0) AS n_positive,
       (count(*) FILTER (WHERE rating > 0))::DOUBLE / (count(DISTINCT title) * count(DISTINCT user_id)) AS density,
       1.0 - (count(*) FILTER (WHERE rating > 0))::DOUBLE / (count(DISTINCT title) * count(DISTINCT user_id)) AS sparsity,
       (SELECT count(*) FROM (SELECT title FROM m GROUP BY title HAVING max(rating) <= 0)) AS zero_titles,
       (SELECT count(*) FROM (SELECT user_id FROM m GROUP BY user_id HAVING max(rating) <= 0)) AS zero_users,
       coalesce(1.0 - (count(*) FILTER (WHERE rating > 0))::DOUBLE / (count(DISTINCT title) * count(DISTINCT user_id)) > 0.99, false) AS warning
FROM m"""

NORMALIZE_SCORES_SQL = f"""WITH {MATRIX_CTE},
lists AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY title ORDER BY round(similarity_score, 6) DESC, other_title) AS rank FROM allpairs
  ) WHERE rank <= 10
)
SELECT title, rank, other_title, similarity_score,
       CASE WHEN max(similarity_score) OVER w = min(similarity_score) OVER w THEN 0.5
            ELSE (similarity_score - min(similarity_score) OVER w) / (max(similarity_score) OVER w - min(similarity_score) OVER w) END AS normalized_score
FROM lists WINDOW w AS (PARTITION BY title)"""

PAIR_SIMILARITY_SQL = f"""WITH {MATRIX_CTE},
reqs AS (
  SELECT request_id, trim(title) AS a, trim(other_title) AS b FROM rec_requests
  WHERE kind = 'pair' AND title IS NOT NULL AND trim(title) <> '' AND other_title IS NOT NULL AND trim(other_title) <> ''
),
d AS (
  SELECT r.request_id, sum(x.rating * y.rating) AS d FROM reqs r
  JOIN m x ON x.title = r.a JOIN m y ON y.title = r.b AND y.user_id = x.user_id GROUP BY r.request_id
)
SELECT r.request_id, (n1.n IS NOT NULL AND n2.n IS NOT NULL) AS found,
       CASE WHEN n1.n IS NULL OR n2.n IS NULL THEN NULL WHEN n1.n * n2.n = 0 THEN 0.0
            ELSE coalesce(d.d, 0.0) / (n1.n * n2.n) END AS similarity_score
FROM reqs r LEFT JOIN nrm n1 ON n1.title = r.a LEFT JOIN nrm n2 ON n2.title = r.b
LEFT JOIN d ON d.request_id = r.request_id"""

COLD_START_FALLBACK_SQL = f"""WITH {USER_PAIRS_CTE},
nn AS (SELECT user_id, count(*) AS k FROM neighbours GROUP BY user_id),
votes AS (
  SELECT n.user_id, m.title, sum(m.rating) AS s
  FROM neighbours n JOIN m ON m.user_id = n.other_user_id AND m.rating >= 4
  WHERE NOT EXISTS (SELECT 1 FROM m m2 WHERE m2.user_id = n.user_id AND m2.title = m.title AND m2.rating > 0)
  GROUP BY n.user_id, m.title
),
recs AS (
  SELECT v.user_id, v.title, v.s / nn.k AS predicted_rating,
         row_number() OVER (PARTITION BY v.user_id ORDER BY round(v.s / nn.k, 6) DESC, v.title) AS rank
  FROM votes v JOIN nn ON nn.user_id = v.user_id
),
pop AS (
  SELECT title, count(*) FILTER (WHERE rating > 0) * coalesce(avg(rating) FILTER (WHERE rating > 0), 0.0) AS popularity_score
  FROM m GROUP BY title
),
popranked AS (SELECT title, popularity_score, row_number() OVER (ORDER BY round(popularity_score, 6) DESC, title) AS rank FROM pop),
known AS (SELECT DISTINCT user_id FROM m WHERE rating > 0),
reqs AS (
  SELECT request_id, trim(user_id) AS user_id, coalesce(k, 10) AS k FROM rec_requests
  WHERE kind = 'collaborative' AND user_id IS NOT NULL AND trim(user_id) <> '' AND (k IS NULL OR k BETWEEN 1 AND 100)
)
SELECT r.request_id, x.rank, x.title, x.predicted_rating AS score, 'collaborative' AS source
FROM reqs r JOIN recs x ON x.user_id = r.user_id AND x.rank <= r.k
WHERE r.user_id IN (SELECT user_id FROM known)
UNION ALL
SELECT r.request_id, p.rank, p.title, p.popularity_score, 'popular'
FROM reqs r JOIN popranked p ON p.rank <= r.k
WHERE r.user_id NOT IN (SELECT user_id FROM known)"""
