"""Collaborative filtering over a long (title, user, rating) matrix.

The matrix is never pivoted: a title is a sparse vector over users, stored as
its present cells.  Neighbours come from the blocked exact search in
:mod:`folio.operators.vectors`, which copies vectors between tasks but never
pairs of titles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.operators import cleaning, pairs
from folio.operators.ranking import desc_score, top_k
from folio.operators.vectors import sparse_pairs, sparse_topk
from folio.session import materialize

DEFAULT_MIN_USER = 200
DEFAULT_MIN_ITEM = 50


def user_item_matrix(ratings: DataFrame) -> DataFrame:
    """Mean valid rating per (user, ISBN) as stored, with the number of rows averaged."""
    valid = ratings.filter(cleaning.valid_rating("rating"))
    return valid.groupBy("user_id", "isbn").agg(
        F.avg("rating").alias("rating"), F.count(F.lit(1)).alias("n_rows")
    )


def title_user_matrix(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Mean rating per (title, user) over every catalog row sharing the ISBN.

    Editions with one title merge; explicit zeros enter the mean and are kept,
    since they define the matrix axes.
    """
    cat = books.filter(F.col("title").isNotNull()).select("isbn", "title")
    return ratings.join(cat, "isbn", "inner").groupBy("title", "user_id").agg(F.avg("rating").alias("rating"))


def build_matrix(
    raw_ratings: DataFrame,
    books: DataFrame,
    min_user: int = DEFAULT_MIN_USER,
    min_item: int = DEFAULT_MIN_ITEM,
    keep: bool = False,
) -> DataFrame:
    """Clean ratings, filter by activity and build the title-by-user matrix.

    With ``keep``, the cleaned ratings (read three times by the activity
    filter) and the matrix (read by every similarity, norm and padding
    branch) are each computed once and checkpointed, so the raw ratings are
    scanned and de-duplicated a single time.
    """
    clean = cleaning.clean_ratings(raw_ratings)
    if keep:
        clean = materialize(clean)
    active = cleaning.filter_by_activity(clean, min_user, min_item)
    m = title_user_matrix(active, books)
    if keep:
        m = materialize(m)
    return m


def norms(matrix: DataFrame, item: str) -> DataFrame:
    return matrix.groupBy(item).agg(F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("norm"))


def rating_vectors(matrix: DataFrame, item: str, key: str) -> DataFrame:
    """One row per ``item``: its positive ratings (``val``) by the number of their ``key`` (``idx``), computed once.

    Zeros add nothing to a product or norm; an item without positive ratings has an empty vector.
    The vectors are copied between tasks, so keys are numbered: titles take several times the space.
    """
    numbers = materialize(matrix.select(key).distinct().withColumn("_key", F.monotonically_increasing_id()))
    positive = F.when(F.col("rating") > 0, F.struct(F.col("_key").alias("key"), F.col("rating").cast("double").alias("rating")))
    cells = matrix.join(numbers, key, "left").groupBy(item).agg(F.collect_list(positive).alias("_cells"))
    return materialize(cells.select(item, F.col("_cells.key").alias("idx"), F.col("_cells.rating").alias("val")))


def item_similarity(matrix: DataFrame) -> DataFrame:
    """All ordered title pairs with cosine > 0 (symmetric)."""
    found = sparse_pairs(rating_vectors(matrix, "title", "user_id"), "title", "other_title")
    return found.withColumnRenamed("score", "similarity_score")


def _smallest(values: DataFrame, col: str, n: int, order: list[Column] | None = None) -> Column:
    """The ``n`` smallest values of ``col`` as an array-valued scalar subquery."""
    order = order or [F.col(col).asc()]
    return values.orderBy(*order).limit(n).agg(F.collect_list(col)).scalar()


def nearest(matrix: DataFrame, item: str, key: str, other: str, k: int, measure: str = "cosine", seeds: DataFrame | None = None) -> DataFrame:
    """For each item, or those of ``seeds``, the k best other items as ``(item, rank, other, score)``.

    Every other item is a candidate, those without a shared ``key`` too.
    Ranking: score rounded to 6 decimals descending, then ``other`` ascending.
    A seed that the matrix lacks gets no list.
    """
    vectors = rating_vectors(matrix, item, key)
    wanted = vectors if seeds is None else materialize(vectors.join(seeds.select(F.col(seeds.columns[0]).alias(item)), item, "left_semi"))
    found = sparse_topk(wanted.withColumnRenamed(item, "_q"), vectors.withColumnRenamed(item, "_c"), k, "_q", "_c", exclude_self=True, measure=measure)
    return found.select(F.col("_q").alias(item), "rank", F.col("_c").alias(other), "score")


def similar_items(matrix: DataFrame, k: int = 5, seeds: DataFrame | None = None, pad: bool = True) -> DataFrame:
    """The k most similar other titles for every (or every seed) title; without ``pad`` only those with a shared reader."""
    found = nearest(matrix, "title", "user_id", "other_title", k, seeds=seeds).withColumnRenamed("score", "similarity_score")
    return found if pad else found.filter(F.col("similarity_score") > 0)


def similar_users(matrix: DataFrame, users: DataFrame | None = None, max_neighbours: int = 10) -> DataFrame:
    """The min(10, users) − 1 nearest other users by cosine over title ratings."""
    n_users = matrix.agg(F.countDistinct("user_id")).scalar()
    found = nearest(matrix, "user_id", "title", "other_user_id", max_neighbours, seeds=users).withColumnRenamed("score", "similarity_score")
    return found.filter(F.col("rank") < F.least(F.lit(max_neighbours), n_users))


def recommend_for_users(
    matrix: DataFrame,
    users: DataFrame | None = None,
    k: int | str = 10,
    min_rating: float = 4.0,
    neighbours: DataFrame | None = None,
) -> DataFrame:
    """Titles rated ≥ ``min_rating`` by a user's nearest users and unrated (> 0) by the user.

    predicted_rating = sum of those neighbour ratings / number of neighbours
    (unweighted).  Only users with a positive cell get rows.
    """
    positive = matrix.filter(F.col("rating") > 0)
    active = positive.select("user_id").distinct()
    if users is not None:
        active = active.join(users.select(F.col(users.columns[0]).alias("user_id")).distinct(), "user_id", "left_semi")
    if neighbours is None:
        neighbours = similar_users(matrix, users=active)
    nb = neighbours.select("user_id", "other_user_id").join(active, "user_id", "left_semi")
    n_nb = nb.groupBy("user_id").agg(F.count(F.lit(1)).alias("_nn"))
    liked = matrix.filter(F.col("rating") >= min_rating).select(
        F.col("user_id").alias("other_user_id"), "title", F.col("rating").alias("_r")
    )
    # Many-to-many on the neighbour: a reader who is everyone's neighbour and
    # rated many titles is split into blocks like any hot join key.
    votes = pairs.blocked_join(nb, liked, "other_user_id", "user_id", "title").join(
        positive.select("user_id", "title"), ["user_id", "title"], "left_anti"
    )
    scored = votes.groupBy("user_id", "title").agg(F.sum("_r").alias("_s")).join(n_nb, "user_id").select(
        "user_id", "title", (F.col("_s") / F.col("_nn")).alias("predicted_rating")
    )
    ranked = top_k(scored, "user_id", [desc_score("predicted_rating"), F.col("title").asc()], k)
    return ranked.select("user_id", "rank", "title", "predicted_rating")


def popularity(matrix: DataFrame) -> DataFrame:
    """Per title over cells > 0: count, mean (0 when none) and their product."""
    pos = F.col("rating") > 0
    agg = matrix.groupBy("title").agg(
        F.count_if(pos).alias("num_ratings"),
        F.sum(F.when(pos, F.col("rating")).otherwise(F.lit(0.0))).alias("_sum"),
    )
    avg = F.when(F.col("num_ratings") > 0, F.col("_sum") / F.col("num_ratings")).otherwise(F.lit(0.0))
    return agg.select("title", "num_ratings", avg.alias("avg_rating")).withColumn(
        "popularity_score", F.col("num_ratings") * F.col("avg_rating")
    )


def popular_items(matrix: DataFrame, k: int = 20) -> DataFrame:
    """The k most popular titles; a global top-k of at most k rows."""
    order = [desc_score("popularity_score"), F.col("title").asc()]
    top = popularity(matrix).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.select("rank", "title", "num_ratings", "avg_rating", "popularity_score")


def cut_ranked_list(requests: DataFrame, ranked: DataFrame, k_col: str = "k") -> DataFrame:
    """Give each request the first ``k`` rows of a shared ranked list (≤ 100 rows).

    Each request is expanded to its ranks 1..k and equi-joined on rank with the
    list, which is broadcast: its size is bounded by the largest k.
    """
    expanded = requests.withColumn("rank", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(k_col).cast("bigint"))))
    return expanded.join(F.broadcast(ranked), "rank")


def euclidean_neighbours(matrix: DataFrame, k: int = 5) -> DataFrame:
    """For each title, the k nearest other titles by Euclidean distance of rating vectors.

    Ranking: distance rounded to 6 decimals ascending, then the other title.
    """
    found = nearest(matrix, "title", "user_id", "other_title", k, "euclidean")
    return found.select("title", "rank", "other_title", F.abs("score").alias("distance"))


def pair_similarity(pairs_df: DataFrame, matrix: DataFrame) -> DataFrame:
    """Cosine for given (request_id, title, other_title) pairs; found when both are in the matrix.

    Each distinct pair is scored once, however many requests name it, and the
    ratings of a very popular title are spread over several tasks.
    """
    nrm = norms(matrix, "title")
    cells = matrix.filter(F.col("rating") > 0)
    distinct_pairs = pairs_df.select("title", "other_title").distinct()
    a = pairs.blocked_join(distinct_pairs, cells.select("title", "user_id", F.col("rating").alias("_ra")), "title", "other_title", "user_id")
    ab = a.join(
        cells.select(F.col("title").alias("other_title"), "user_id", F.col("rating").alias("_rb")),
        ["other_title", "user_id"],
    )
    dots = ab.groupBy("title", "other_title").agg(F.sum(F.col("_ra") * F.col("_rb")).alias("dot"))
    na = nrm.select(F.col("title"), F.col("norm").alias("_na"))
    nb = nrm.select(F.col("title").alias("other_title"), F.col("norm").alias("_nb"))
    looked = pairs_df.join(na, "title", "left").join(nb, "other_title", "left").join(dots, ["title", "other_title"], "left")
    found = F.col("_na").isNotNull() & F.col("_nb").isNotNull()
    den = F.col("_na") * F.col("_nb")
    sim = F.when(~found, F.lit(None).cast("double")).when(den == 0, F.lit(0.0)).otherwise(F.coalesce(F.col("dot"), F.lit(0.0)) / den)
    return looked.select("request_id", found.alias("found"), sim.alias("similarity_score"))


def collaborative_stats(matrix: DataFrame) -> DataFrame:
    """Matrix size, sparsity and mean rating sums per title and per user (one row)."""
    agg = matrix.agg(
        F.countDistinct("title").alias("n_titles"),
        F.countDistinct("user_id").alias("n_users"),
        F.count_if(F.col("rating") > 0).alias("_pos"),
        F.sum("rating").alias("_sum"),
    )
    cells = F.col("n_titles") * F.col("n_users")
    return agg.select(
        "n_titles",
        "n_users",
        (F.lit(1.0) - F.try_divide(F.col("_pos").cast("double"), cells)).alias("sparsity"),
        F.try_divide(F.col("_sum"), F.col("n_titles")).alias("avg_ratings_per_book"),
        F.try_divide(F.col("_sum"), F.col("n_users")).alias("avg_ratings_per_user"),
    )


def matrix_report(matrix: DataFrame, sparsity_warning: float = 0.99) -> DataFrame:
    """Shape, density, all-zero titles and users, and a sparsity warning (one row)."""
    zero_titles = matrix.groupBy("title").agg(F.max("rating").alias("m")).filter(F.col("m") <= 0)
    zero_users = matrix.groupBy("user_id").agg(F.max("rating").alias("m")).filter(F.col("m") <= 0)
    base = matrix.agg(
        F.countDistinct("title").alias("n_titles"),
        F.countDistinct("user_id").alias("n_users"),
        F.count_if(F.col("rating") > 0).alias("n_positive"),
    )
    density = F.try_divide(F.col("n_positive").cast("double"), F.col("n_titles") * F.col("n_users"))
    return base.select(
        "n_titles",
        "n_users",
        "n_positive",
        density.alias("density"),
        (F.lit(1.0) - density).alias("sparsity"),
        zero_titles.agg(F.count(F.lit(1))).scalar().alias("zero_titles"),
        zero_users.agg(F.count(F.lit(1))).scalar().alias("zero_users"),
        F.coalesce(F.lit(1.0) - density > F.lit(sparsity_warning), F.lit(False)).alias("warning"),
    )


@dataclass
class CollaborativeModel:
    """Tables of a trained collaborative model and its parameters."""

    matrix: DataFrame
    titles: DataFrame
    similarities: DataFrame
    min_user: int = DEFAULT_MIN_USER
    min_item: int = DEFAULT_MIN_ITEM


def fit_collaborative(
    raw_ratings: DataFrame, books: DataFrame, min_user: int = DEFAULT_MIN_USER, min_item: int = DEFAULT_MIN_ITEM
) -> CollaborativeModel:
    matrix = build_matrix(raw_ratings, books, min_user, min_item)
    titles = matrix.select("title").distinct()
    return CollaborativeModel(matrix, titles, item_similarity(matrix), min_user, min_item)


def similar_from_edges(model: CollaborativeModel, k: int = 5, pad: bool = True) -> DataFrame:
    """similar_items answered from stored similarity edges and the title list."""
    order = [desc_score("similarity_score"), F.col("other_title").asc()]
    best = top_k(model.similarities, "title", order, k, rank_col="_r").drop("_r")
    if pad:
        smallest = _smallest(model.titles, "title", k + 1)
        padding = model.titles.select("title", F.explode(smallest).alias("other_title")).filter(
            F.col("title") != F.col("other_title")
        ).withColumn("similarity_score", F.lit(0.0))
        best = best.unionByName(padding).groupBy("title", "other_title").agg(F.max("similarity_score").alias("similarity_score"))
    return top_k(best, "title", order, k).select("title", "rank", "other_title", "similarity_score")
