"""Hybrid answers, mixed request batches, cache keys and the results snapshot."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.numbers import nan_to_null
from folio.functions.text import is_blank, strip
from folio.operators import collaborative as cf
from folio.operators import content as cops
from folio.operators import hybrid, tfidf, validation
from folio.operators import vectors as vops
from folio.operators.ranking import largest_k
from folio.plans import collaborative as collab_jobs
from folio.plans import content as content_jobs
from folio.plans.models import Models, load_hybrid, save_hybrid
from folio.plans.requests import requests_of_kind, valid_k
from folio.session import materialize, work_dir
from folio.sources import model_store, tables


def fit_models(spark: SparkSession, data_dir: str) -> Models:
    """Fit the matrix and the TF-IDF model once and checkpoint them for the many branches."""
    return Models(
        materialize(collab_jobs.matrix(spark, data_dir)),
        content_jobs.fit_model(spark, data_dir),
        tables.content(spark, data_dir),
        tables.vectors(spark, data_dir),
    )


def ready_models(spark: SparkSession, data_dir: str, model_root: str | None) -> Models:
    """The promoted version of the saved models under ``model_root``; without a root, models fitted now."""
    return fit_models(spark, data_dir) if model_root is None else load_hybrid(spark, model_store.promoted_path(spark, model_root))


def _text_neighbours(books: DataFrame, models: Models) -> DataFrame:
    known = models.content.select("book_id")
    lists = tfidf.similar_by_text(models.tfidf.postings, known, k=200, seeds=books, rows=models.tfidf.vectors(known))
    return lists.select("book_id", "rank", "other_book_id", "similarity_score")


def _stored_neighbours(books: DataFrame, models: Models) -> DataFrame:
    """Neighbours by stored embedding; by text for books without one."""
    if models.vectors is None:
        return _text_neighbours(books, models)
    vectors = models.vectors.join(models.content.select("book_id"), "book_id", "left_semi")
    embedded = vectors.filter(F.col("embedding").isNotNull()).select("book_id")
    near = vops.similar_by_embedding(vectors, k=200, seeds=books.join(embedded, "book_id", "left_semi"))
    return near.select("book_id", "rank", "other_book_id", "similarity_score").unionByName(_text_neighbours(books.join(embedded, "book_id", "left_anti"), models))


def _with_titles(ranked: DataFrame, models: Models) -> DataFrame:
    """``(request_id, title, score, rank, book_id)`` of a content list; books without a title are left out."""
    rows = ranked.join(models.content.select("book_id", "title"), "book_id").filter(F.col("title").isNotNull())
    return rows.select("request_id", "title", F.col("similarity_score").alias("score"), "rank", "book_id")


def _content_list_for_books(seeds: DataFrame, models: Models, neighbours=_text_neighbours) -> DataFrame:
    """The content list of ``(request_id, book_id, n)`` seeds: each book's first n ``neighbours``."""
    rows = seeds.join(neighbours(seeds.select("book_id").distinct(), models), "book_id").filter(F.col("rank") <= F.col("n"))
    return _with_titles(rows.drop("book_id").withColumnRenamed("other_book_id", "book_id"), models)


def _blend(collab: DataFrame, content: DataFrame, weights: tuple[float, float] = hybrid.DEFAULT_WEIGHTS) -> DataFrame:
    """The blended list of each request, with ``book_id`` for titles from the content side."""
    content = materialize(content)  # read by the blend and for the book ids
    chosen = hybrid.keep_last(content).select("request_id", "title", "book_id")
    return hybrid.fuse(collab, content, k="k", weights=weights).join(chosen, ["request_id", "title"], "left")


def similar_hybrid_answers(reqs: DataFrame, models: Models) -> DataFrame:
    """(request_id, title, k) similar-book requests answered by the blend."""
    reqs = reqs.withColumn("n", F.col("k") * 2)
    seeds = reqs.select("title").distinct()
    collab = cf.similar_items(models.matrix, k=200, seeds=seeds)
    clist = reqs.join(collab, "title").filter(F.col("rank") <= F.col("n")).select(
        "request_id", F.col("other_title").alias("title"), F.col("similarity_score").alias("score"), "rank", "k"
    )
    resolved = cops.resolve_titles(reqs.select("request_id", F.col("title").alias("query")), models.content)
    tseeds = resolved.filter(F.col("book_id").isNotNull()).join(reqs.select("request_id", "n", "k"), "request_id")
    tlist = _content_list_for_books(tseeds, models).join(reqs.select("request_id", "k"), "request_id")
    return _blend(clist, tlist)


def similar_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similar-book requests: collaborative neighbours of the exact title blended with text neighbours."""
    reqs = requests_of_kind(tables.requests(spark, data_dir), "similar", default_k=10)
    reqs = reqs.filter(~is_blank("title")).select("request_id", strip("title").alias("title"), "k")
    return similar_hybrid_answers(reqs, fit_models(spark, data_dir)).select(
        "request_id", "rank", "title", "hybrid_score", "collaborative_score", "content_score"
    )


def hybrid_answers(reqs: DataFrame, models: Models) -> DataFrame:
    """(request_id, user_id, book_id, preferences, k) hybrid requests answered by the blend.

    Each side takes 2k candidates.  Collaborative: neighbour recommendations
    for a known reader, popular titles for an unknown one, nothing without a
    user.  Content: neighbours of the seed book by stored embedding or else by
    text, none if the catalog lacks it; without a seed book preference
    matching, else popular content.  Titles from the content side carry their
    book's details.
    """
    reqs = reqs.withColumn("n", F.col("k") * 2)
    with_user = reqs.filter(~is_blank("user_id")).select("request_id", strip("user_id").alias("user_id"), F.col("n").alias("k"))
    collab = collab_jobs.answer_collaborative(with_user, models.matrix).select(
        "request_id", "title", "score", "rank"
    ).join(reqs.select("request_id", "k"), "request_id")
    known_books = models.content.select("book_id")
    by_book = reqs.filter(F.col("book_id").isNotNull()).join(known_books, "book_id", "left_semi")
    book_list = _content_list_for_books(by_book.select("request_id", "book_id", "n"), models, _stored_neighbours)
    rest = reqs.filter(F.col("book_id").isNull())
    by_pref = rest.filter(F.col("preferences").isNotNull())
    texts = cops.preference_text(by_pref)
    qpost = tfidf.transform(texts, models.tfidf.vocabulary, "request_id", "preference_text")
    pref_ranked = tfidf.score_queries(
        qpost, models.tfidf.postings, known_books, models.tfidf.vocabulary, k="n", queries=by_pref.select("request_id", "n"), rows=models.tfidf.vectors(known_books)
    )
    by_pop = rest.filter(F.col("preferences").isNull())
    popular = cf.cut_ranked_list(by_pop.select("request_id", "n"), cops.popular_content(models.content, k=largest_k(reqs, "n")), "n")
    content = book_list.unionByName(_with_titles(pref_ranked, models)).unionByName(_with_titles(popular, models))
    blend = _blend(collab, content.join(reqs.select("request_id", "k"), "request_id"), models.weights)
    details = models.content.select("book_id", "authors", "categories", nan_to_null("average_rating").alias("average_rating"), "published_year")
    return blend.join(details, "book_id", "left").select(
        "request_id", "rank", "title", "hybrid_score", "collaborative_score", "content_score", "book_id", "authors", "categories", "average_rating", "published_year"
    )


def hybrid_requests(requests: DataFrame) -> DataFrame:
    reqs = requests_of_kind(requests, "hybrid", default_k=10)
    has_input = ~is_blank("user_id") | F.col("book_id").isNotNull() | F.col("preferences").isNotNull()
    return reqs.filter(has_input).select("request_id", "user_id", "book_id", "preferences", "k")


def recommend_hybrid(spark: SparkSession, data_dir: str, model_root: str | None = None) -> DataFrame:
    """Hybrid requests answered by blending collaborative and content candidates (0.6 / 0.4).

    With ``model_root``, saved models answer and nothing is fitted.
    """
    reqs = hybrid_requests(tables.requests(spark, data_dir))
    return hybrid_answers(reqs, ready_models(spark, data_dir, model_root))


def answer_from_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the prepared ratings, save and promote the models, and answer the valid hybrid requests in a fresh session."""
    root = work_dir(spark, "hybrid-models")
    ratings, books, content, vectors = (tables.load(spark, data_dir, name) for name in ("prepared_ratings", "books", "content_books", "book_vectors"))
    version = model_store.add_version(root, lambda path: save_hybrid(ratings, books, content, path, vectors))
    model_store.promote(spark, root, version)
    fresh = spark.newSession()
    requests = tables.requests(fresh, data_dir)
    valid = validation.validate_requests(requests).filter("valid").select("request_id")
    return hybrid_answers(hybrid_requests(requests.join(valid, "request_id", "left_semi")), ready_models(fresh, data_dir, root))


@dataclass
class BatchResult:
    results: DataFrame
    errors: DataFrame
    summary: DataFrame


def answer_batch(requests: DataFrame, models: Models) -> BatchResult:
    """Answer mixed collaborative, content, hybrid and search requests in one job.

    Invalid requests, kinds outside the batch and content requests for unknown
    books go to ``errors`` with their reasons; the other requests are answered
    branch by branch and the branches are concatenated.  ``summary`` counts
    successes and failures.
    """
    checked = validation.validate_requests(requests)
    batch_kinds = ("collaborative", "content", "hybrid", "search")
    joined = requests.join(checked, "request_id")
    ok = joined.filter(F.col("valid") & F.col("kind").isin(*batch_kinds)).drop("valid", "violations")
    errors = joined.filter(~F.col("valid") | ~F.col("kind").isin(*batch_kinds)).select(
        "request_id",
        "kind",
        F.when(F.col("valid"), F.array(F.lit("unsupported_kind_in_batch"))).otherwise(F.col("violations")).alias("reasons"),
    )
    unknown = ok.filter(F.col("kind") == "content").join(models.content.select("book_id"), "book_id", "left_anti")
    errors = errors.unionByName(unknown.select("request_id", "kind", F.array(F.lit("unknown_book")).alias("reasons")))
    collab_reqs = requests_of_kind(ok, "collaborative", 10).select("request_id", strip("user_id").alias("user_id"), "k")
    collab = collab_jobs.answer_collaborative(collab_reqs, models.matrix).select(
        "request_id", F.lit("collaborative").alias("kind"), "rank", "title", F.lit(None).cast("bigint").alias("book_id"), "score"
    )
    content_reqs = requests_of_kind(ok, "content", 10).select("request_id", "book_id", "k")
    content = content_jobs.answer_content(content_reqs, models.content, models.tfidf).filter(F.col("found")).select(
        "request_id", F.lit("content").alias("kind"), "rank", "title", "book_id", F.col("similarity_score").alias("score")
    )
    hyb = hybrid_answers(hybrid_requests(ok), models).select(
        "request_id", F.lit("hybrid").alias("kind"), "rank", "title", "book_id", F.col("hybrid_score").alias("score")
    )
    search = cops.keyword_search(content_jobs.search_requests(ok), models.content, k="k")
    search = search.join(models.content.select("book_id", "title"), "book_id", "left").select(
        "request_id", F.lit("search").alias("kind"), "rank", "title", "book_id", F.col("relevance_score").alias("score")
    )
    results = collab.unionByName(content).unionByName(hyb).unionByName(search)
    n_total = requests.agg(F.count(F.lit(1))).scalar()
    summary = errors.agg(F.count(F.lit(1)).alias("n_failed")).select(
        (n_total - F.col("n_failed")).alias("n_succeeded"), "n_failed", n_total.alias("n_requests")
    )
    return BatchResult(results, errors, summary)


def recommend_batch(spark: SparkSession, data_dir: str, model_root: str | None = None) -> DataFrame:
    """Every collaborative, content, hybrid and search request answered in one job.

    With ``model_root``, saved models answer and nothing is fitted.  A failed
    request has one row with its ``reasons`` and no title; every row
    carries the batch's counts of succeeded and failed requests.
    """
    batch = answer_batch(tables.requests(spark, data_dir), ready_models(spark, data_dir, model_root))
    rows = batch.results.unionByName(batch.errors, allowMissingColumns=True)
    return rows.select("*", *[batch.summary.select(name).scalar().alias(name) for name in ("n_succeeded", "n_failed")])


def _preferences_hash(p: Column) -> Column:
    """Eight hex characters equal for equal preferences (map entries sorted first)."""
    canon = F.struct(
        p["genres"].alias("genres"),
        p["authors"].alias("authors"),
        p["keywords"].alias("keywords"),
        p["description"].alias("description"),
        p["min_rating"].alias("min_rating"),
        p["max_rating"].alias("max_rating"),
        F.array_sort(F.map_entries(p["year_range"])).alias("year_range"),
    )
    return F.substring(F.md5(F.to_json(canon)), 1, 8)


def cache_keys(requests: DataFrame) -> DataFrame:
    """(request_id, cache_key, fingerprint) for every request; null for invalid and pair requests."""
    checked = validation.validate_requests(requests)
    r = requests.join(checked.select("request_id", "valid"), "request_id")
    kind = F.col("kind")
    k = F.coalesce(F.col("k"), F.when(kind.isin("search", "popular"), F.lit(20)).otherwise(F.lit(10))).cast("string")
    user = strip("user_id")
    book = F.col("book_id").cast("string")
    hyb = F.concat(
        F.lit("hybrid_"),
        k,
        F.when(F.col("user_id").isNotNull(), F.concat(F.lit("_user_"), user)).otherwise(F.lit("")),
        F.when(F.col("book_id").isNotNull() & (F.col("book_id") != 0), F.concat(F.lit("_book_"), book)).otherwise(F.lit("")),
        F.when(F.col("preferences").isNotNull(), F.concat(F.lit("_pref_"), _preferences_hash(F.col("preferences")))).otherwise(F.lit("")),
    )
    key = (
        F.when(kind == "collaborative", F.concat(F.lit("user_recommendations:"), user, F.lit("_"), k))
        .when(kind == "content", F.concat(F.lit("book_recommendations:"), book, F.lit("_"), k))
        .when(kind == "details", F.concat(F.lit("book_details:"), book))
        .when(kind == "search", F.concat(F.lit("search_"), strip("query"), F.lit("_"), k))
        .when(kind == "similar", F.concat(F.lit("similar_"), strip("title"), F.lit("_"), k))
        .when(kind == "popular", F.concat(F.lit("popular_books_"), k))
        .when(kind == "hybrid", hyb)
    )
    key = F.when(F.col("valid") & (kind != "pair"), key)
    return r.select("request_id", key.alias("cache_key"), F.md5(key).alias("fingerprint"))


def fingerprint_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result-cache key and MD5 fingerprint of every valid request."""
    return cache_keys(tables.requests(spark, data_dir))


LIFETIME_HOURS = {"details": 2, "popular": 6}
DEFAULT_LIFETIME_HOURS = 1
DEFAULT_AS_OF = "2026-03-09 00:00:00"


def refresh_plan(requests: DataFrame, stored: DataFrame, as_of: str = DEFAULT_AS_OF, invalidate: str | None = None) -> DataFrame:
    """Keys of the new snapshot: fresh stored entries kept, missing or stale requested keys recomputed."""
    as_of_ts = F.lit(as_of).cast("timestamp")
    hours = F.when(F.col("kind") == "details", F.lit(2)).when(F.col("kind") == "popular", F.lit(6)).otherwise(F.lit(DEFAULT_LIFETIME_HOURS))
    expires = F.col("stored_at") + F.make_dt_interval(F.lit(0), hours)
    fresh_cond = (F.col("stored_at") <= as_of_ts) & (as_of_ts < expires)
    if invalidate:
        fresh_cond = fresh_cond & ~F.col("cache_key").contains(invalidate)
    fresh = stored.filter(fresh_cond).select("cache_key", "kind", F.lit("keep").alias("action"), "stored_at")
    keys = cache_keys(requests).filter(F.col("cache_key").isNotNull()).join(requests.select("request_id", "kind"), "request_id")
    requested = keys.groupBy("cache_key").agg(F.min("kind").alias("kind"))
    recompute = requested.join(fresh.select("cache_key"), "cache_key", "left_anti").select(
        "cache_key", "kind", F.lit("recompute").alias("action"), as_of_ts.alias("stored_at")
    )
    return fresh.unionByName(recompute)


def refresh_snapshot(
    requests: DataFrame,
    stored: DataFrame,
    models: Models,
    out_path: str,
    as_of: str = DEFAULT_AS_OF,
    invalidate: str | None = None,
) -> DataFrame:
    """Write the new snapshot (keys, kinds, times, payloads) to ``out_path``; return its plan.

    Only recomputed keys are answered: one representative request per key
    goes through the batch answerer (popular and details requests through
    their own lookups).  The previous snapshot is read, never modified.
    """
    from folio.session import materialize

    plan = materialize(refresh_plan(requests, stored, as_of, invalidate))
    keys = cache_keys(requests).filter(F.col("cache_key").isNotNull())
    todo = plan.filter(F.col("action") == "recompute").select("cache_key")
    reps = keys.join(todo, "cache_key").groupBy("cache_key").agg(F.min("request_id").alias("request_id"))
    chosen = materialize(requests.join(reps, "request_id"))
    batch = answer_batch(chosen.drop("cache_key"), models).results
    sim = similar_hybrid_answers(
        requests_of_kind(chosen, "similar", 10).select("request_id", strip("title").alias("title"), "k"), models
    ).select("request_id", "rank", "title", "book_id", F.col("hybrid_score").alias("score"))
    pop = cf.cut_ranked_list(requests_of_kind(chosen, "popular", 20).select("request_id", "k"), cf.popular_items(models.matrix, k=100)).select(
        "request_id", "rank", "title", F.lit(None).cast("bigint").alias("book_id"), F.col("popularity_score").alias("score")
    )
    det = cops.item_details(chosen.filter(F.col("kind") == "details").select("request_id", "book_id"), models.content).filter(F.col("found")).select(
        "request_id", F.lit(1).cast("bigint").alias("rank"), "title", "book_id", F.lit(None).cast("double").alias("score")
    )
    answers = materialize(batch.drop("kind").unionByName(sim).unionByName(pop).unionByName(det))
    lists = answers.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "title", "book_id", "score"))).alias("recommendations")
    )
    payload = F.to_json(F.struct(F.lit("success").alias("status"), F.lit(False).alias("cached"), F.coalesce(F.col("recommendations"), F.array()).alias("recommendations")))
    fresh_rows = reps.join(lists, "request_id", "left").select("cache_key", payload.alias("payload"))
    recomputed = plan.filter(F.col("action") == "recompute").join(fresh_rows, "cache_key", "left")
    kept = plan.filter(F.col("action") == "keep").join(stored.select("cache_key", "payload"), "cache_key")
    snapshot = kept.unionByName(recomputed).select("cache_key", "kind", "stored_at", "payload")
    snapshot.write.mode("overwrite").parquet(out_path)
    return plan


def refresh_results(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, invalidate: str | None = None, out: str | None = None) -> DataFrame:
    """Plan of the new results snapshot; the snapshot itself goes to folder ``out``, by default a new work folder."""
    from folio.session import work_dir

    reqs = tables.requests(spark, data_dir)
    stored = tables.result_cache(spark, data_dir)
    out = out or work_dir(spark, "results-snapshot")
    plan = refresh_snapshot(reqs, stored, fit_models(spark, data_dir), out, as_of, invalidate)
    return plan.select("cache_key", "kind", "action", "stored_at")


def _similar_hybrid_sql() -> str:
    from folio.plans.collaborative import MATRIX_CTE
    from folio.plans.content import TFIDF_CTE

    return f"""WITH {MATRIX_CTE}, {TFIDF_CTE},
reqs AS (
  SELECT request_id, trim(title) AS title, coalesce(k, 10) AS k FROM rec_requests
  WHERE kind = 'similar' AND title IS NOT NULL AND trim(title) <> '' AND (k IS NULL OR k BETWEEN 1 AND 100)
),
collab AS (
  SELECT r.request_id, a.other_title AS title, a.similarity_score AS score, a.rank
  FROM reqs r JOIN (
    SELECT *, row_number() OVER (PARTITION BY title ORDER BY round(similarity_score, 6) DESC, other_title) AS rank FROM allpairs
  ) a ON a.title = r.title AND a.rank <= 2 * r.k
),
resolved AS (
  SELECT r.request_id, r.k, min(c.book_id) AS book_id FROM reqs r
  JOIN content_books c ON c.title IS NOT NULL AND contains(lower(c.title), lower(r.title))
  GROUP BY r.request_id, r.k
),
td AS (
  SELECT a.book_id, b.book_id AS other_book_id, sum(a.weight * b.weight) AS s
  FROM post a JOIN post b ON a.term = b.term AND a.book_id <> b.book_id
  WHERE a.book_id IN (SELECT book_id FROM resolved) GROUP BY 1, 2
),
tranked AS (
  SELECT a.book_id, b.book_id AS other_book_id, coalesce(td.s, 0.0) AS score,
         row_number() OVER (PARTITION BY a.book_id ORDER BY round(coalesce(td.s, 0.0), 6) DESC, b.book_id) AS rank
  FROM content_books a JOIN content_books b ON a.book_id <> b.book_id
  LEFT JOIN td ON td.book_id = a.book_id AND td.other_book_id = b.book_id
  WHERE a.book_id IN (SELECT book_id FROM resolved)
),
content AS (
  SELECT r.request_id, c.title, x.score, x.rank FROM resolved r
  JOIN tranked x ON x.book_id = r.book_id AND x.rank <= 2 * r.k
  JOIN content_books c ON c.book_id = x.other_book_id WHERE c.title IS NOT NULL
),
ca AS (SELECT request_id, title, score FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id, title ORDER BY rank DESC) AS rn FROM collab) WHERE rn = 1),
cb AS (SELECT request_id, title, score FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id, title ORDER BY rank DESC) AS rn FROM content) WHERE rn = 1),
ra AS (SELECT request_id, min(score) AS lo, max(score) AS hi FROM ca GROUP BY request_id),
rb AS (SELECT request_id, min(score) AS lo, max(score) AS hi FROM cb GROUP BY request_id),
fused AS (
  SELECT coalesce(ca.request_id, cb.request_id) AS request_id, coalesce(ca.title, cb.title) AS title, ca.score AS sa, cb.score AS sb
  FROM ca FULL OUTER JOIN cb ON ca.request_id = cb.request_id AND ca.title = cb.title
),
scored AS (
  SELECT f.request_id, f.title,
    CASE WHEN ra.lo IS NULL THEN 0.0 WHEN ra.hi = ra.lo THEN 0.5 ELSE (coalesce(f.sa, 0.0) - ra.lo) / (ra.hi - ra.lo) END AS cs,
    CASE WHEN rb.lo IS NULL THEN 0.0 WHEN rb.hi = rb.lo THEN 0.5 ELSE (coalesce(f.sb, 0.0) - rb.lo) / (rb.hi - rb.lo) END AS ts
  FROM fused f LEFT JOIN ra ON ra.request_id = f.request_id LEFT JOIN rb ON rb.request_id = f.request_id
)
SELECT request_id, rank, title, hybrid_score, collaborative_score, content_score FROM (
  SELECT s.request_id, s.title, 0.6 * s.cs + 0.4 * s.ts AS hybrid_score, s.cs AS collaborative_score, s.ts AS content_score, r.k,
         row_number() OVER (PARTITION BY s.request_id ORDER BY round(0.6 * s.cs + 0.4 * s.ts, 6) DESC, s.title) AS rank
  FROM scored s JOIN reqs r ON r.request_id = s.request_id
) WHERE rank <= k"""


# Test SQL (DuckDB) of the title-request blend.
SIMILAR_HYBRID_SQL = _similar_hybrid_sql()
