"""Nightly jobs on stored ratings: merging new ones, scoring recommendations, neighbours by ISBN."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import cleaning
from folio.operators import collaborative as cf
from folio.session import work_dir
from folio.sources import model_store, tables


def merge_ratings(stored: DataFrame, new: DataFrame) -> DataFrame:
    """The current rating of every reader and ISBN and what the new batch did to it.

    On each side the last valid rating counts, and a new one wins over a stored
    one.  ``action`` is ``added``, ``updated`` or ``kept``.
    """
    old, latest = (cleaning.clean_ratings(side).select("user_id", "isbn", F.col("rating").alias(name)) for side, name in ((stored, "old"), (new, "latest")))
    action = F.when(F.col("old").isNull(), "added").when(F.col("latest") != F.col("old"), "updated").otherwise("kept")
    return old.join(latest, ["user_id", "isbn"], "full_outer").select("user_id", "isbn", F.coalesce("latest", "old").alias("rating"), action.alias("action"))


def merge_new_ratings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge the raw ratings into the prepared ones, as a new version under ``root``.

    The version holds the merged ``ratings`` and, in ``quarantine``, the new
    rows without a valid rating; earlier versions stay as they are.
    """
    root, new = root or work_dir(spark, "merged-ratings"), tables.ratings(spark, data_dir)
    merged = merge_ratings(tables.load(spark, data_dir, "prepared_ratings"), new)
    invalid = new.filter(~F.coalesce(cleaning.valid_rating("rating"), F.lit(False)))
    version = model_store.add_version(root, lambda path: model_store.save_tables(spark, path, {"ratings": merged, "quarantine": invalid}, {"source": "book_ratings"}))
    model_store.promote(spark, root, version)
    return spark.read.parquet(f"{model_store.promoted_path(spark, root)}/ratings")


def holdout_accuracy(train: DataFrame, test: DataFrame, books: DataFrame, k: int = 10, min_user: int = 200, min_item: int = 50, liked: float = 4.0) -> DataFrame:
    """How often recommendations learned from ``train`` name titles that readers liked in ``test``.

    A reader is scored if the matrix has a positive rating of theirs and the
    test ratings name a liked title that it lacks.  The row without a
    ``user_id`` sums the counts and has the mean hit rate.
    """
    matrix = cf.build_matrix(train, books, min_user, min_item, keep=True)
    seen = matrix.filter("rating > 0").select("user_id", "title")
    titles = books.filter("title is not null").select("isbn", "title")
    fresh = cleaning.clean_ratings(test).filter(F.col("rating") >= liked).join(titles, "isbn").select("user_id", "title").distinct().join(seen, ["user_id", "title"], "left_anti")
    held = fresh.join(seen.select("user_id").distinct(), "user_id", "left_semi").withColumn("held", F.lit(1))
    recommended = cf.recommend_for_users(matrix, users=held.select("user_id").distinct(), k=k).select("user_id", "title", F.lit(1).alias("given"))
    counts = held.join(recommended, ["user_id", "title"], "full_outer").groupBy("user_id").agg(F.count("held").alias("n_held_out"), F.count("given").alias("n_recommended"), F.count_if(F.col("held") == F.col("given")).alias("n_hits"))
    readers = counts.withColumn("hit_rate", (F.col("n_hits") > 0).cast("double"))
    total = readers.agg(F.lit(None).cast("string").alias("user_id"), *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("n_held_out", "n_recommended", "n_hits")], F.avg("hit_rate").alias("hit_rate"))
    return readers.unionByName(total)


def collaborative_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored split of the prepared ratings."""
    ratings = tables.load(spark, data_dir, "prepared_ratings")
    return holdout_accuracy(ratings.filter("split = 'train'"), ratings.filter("split = 'test'"), tables.books(spark, data_dir))


def similar_items_by_isbn(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every ISBN of the active prepared ratings, the k most similar others; titles play no part."""
    active = cleaning.filter_by_activity(cleaning.clean_ratings(tables.load(spark, data_dir, "prepared_ratings")))
    found = cf.similar_items(active.select(F.col("isbn").alias("title"), "user_id", "rating"), k=k)
    return found.select(F.col("title").alias("isbn"), "rank", F.col("other_title").alias("other_isbn"), "similarity_score")
