"""Training, persisting and reloading the collaborative, content and hybrid models."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import cleaning, collaborative as cf, embedding, tfidf, validation
from folio.session import materialize, work_dir
from folio.sources import model_store, tables

COLLAB_REQUIRED = ("matrix", "titles", "similarities")
CONTENT_REQUIRED = ("features",)
CONTENT_OPTIONAL = ("vocabulary", "postings", "vectors", "catalog")
DEFAULT_WEIGHTS = (0.6, 0.4)


@dataclass
class Models:
    """The fitted tables every answer draws on.

    ``vectors`` holds stored embeddings, if there are any; ``weights`` are the
    shares of collaborative and content scores in a blend.
    """

    matrix: DataFrame
    tfidf: tfidf.TfidfModel
    content: DataFrame
    vectors: DataFrame | None = None
    weights: tuple[float, float] = DEFAULT_WEIGHTS


def save_collaborative(model: cf.CollaborativeModel, path: str) -> None:
    spark = model.matrix.sparkSession
    model_store.save_tables(
        spark,
        path,
        {"matrix": model.matrix, "titles": model.titles, "similarities": model.similarities},
        {"method": "item_cosine", "min_user": model.min_user, "min_item": model.min_item},
    )


def load_collaborative(spark: SparkSession, path: str) -> cf.CollaborativeModel | None:
    """The stored collaborative model, or ``None`` (model not loaded) when parts are missing."""
    loaded = model_store.load_tables(spark, path, COLLAB_REQUIRED)
    if loaded is None:
        return None
    t, p = loaded
    return cf.CollaborativeModel(t["matrix"], t["titles"], t["similarities"], int(p["min_user"]), int(p["min_item"]))


def fit_content(content: DataFrame, stop_words=None) -> tuple[DataFrame, tfidf.TfidfModel]:
    """Content features (with the item text) and the TF-IDF model of the catalog."""
    features = cleaning.content_features(content, keep_imputed=True)
    features = features.join(cleaning.item_text(content), "book_id")
    model = tfidf.fit_transform(features.select("book_id", "text"), "book_id", "text", "model", stop_words)
    return features, model


def save_content(spark: SparkSession, path: str, features: DataFrame, method: str, vocabulary=None, postings=None, vectors=None, dimension=None, catalog=None) -> None:
    model_store.save_tables(
        spark,
        path,
        {"features": features, "vocabulary": vocabulary, "postings": postings, "vectors": vectors, "catalog": catalog},
        {"method": method, "dimension": "" if dimension is None else str(dimension)},
    )


def load_content(spark: SparkSession, path: str):
    """(tables, params) of a stored content model, or ``None`` when it is missing."""
    return model_store.load_tables(spark, path, CONTENT_REQUIRED, CONTENT_OPTIONAL)


def train_collaborative(spark: SparkSession, data_dir: str, out: str | None = None, min_user: int = 200, min_item: int = 50) -> DataFrame:
    """Validate ratings, then fit and persist the collaborative model; report its size.

    When validation fails nothing is written and the counts are null.
    """
    raw = tables.ratings(spark, data_dir)
    passed = validation.ratings_report(raw).select("valid").first()["valid"]
    if not passed:
        return spark.createDataFrame(
            [(False, None, None, None, None, None)],
            "validation_passed boolean, n_rows_used bigint, n_titles bigint, n_users bigint, n_cells bigint, n_pairs bigint",
        )
    out = out or work_dir(spark, "collaborative-model")
    active = materialize(cleaning.filter_by_activity(cleaning.clean_ratings(raw), min_user, min_item))
    matrix = materialize(cf.title_user_matrix(active, tables.books(spark, data_dir)))
    model = cf.CollaborativeModel(matrix, matrix.select("title").distinct(), cf.item_similarity(matrix), min_user, min_item)
    save_collaborative(model, out)
    stored = load_collaborative(spark, out)
    return matrix.agg(
        F.countDistinct("title").alias("n_titles"), F.countDistinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_cells")
    ).select(
        F.lit(True).alias("validation_passed"),
        active.agg(F.count(F.lit(1))).scalar().alias("n_rows_used"),
        "n_titles",
        "n_users",
        "n_cells",
        stored.similarities.agg(F.count(F.lit(1))).scalar().alias("n_pairs"),
    )


def train_content_tfidf(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Fit and persist the TF-IDF content model; report books, terms and postings."""
    out = out or work_dir(spark, "content-model")
    features, model = fit_content(tables.content(spark, data_dir))
    save_content(spark, out, features, "tfidf", model.vocabulary, model.postings, dimension=None)
    loaded, _ = load_content(spark, out)
    post = loaded["postings"]
    feats = loaded["features"]
    return feats.agg(F.count(F.lit(1)).alias("n_books")).select(
        "n_books",
        loaded["vocabulary"].agg(F.count(F.lit(1))).scalar().alias("n_terms"),
        post.agg(F.count(F.lit(1))).scalar().alias("n_postings"),
        feats.join(post.select("book_id").distinct(), "book_id", "left_anti").agg(F.count(F.lit(1))).scalar().alias("n_books_without_terms"),
    )


def train_content_embeddings(spark: SparkSession, data_dir: str, out: str | None = None, encoder=None, dim: int = 64) -> DataFrame:
    """Embed every book's text with the encoder, persist the vectors, report method and dimension."""
    out = out or work_dir(spark, "content-embeddings")
    content = tables.content(spark, data_dir)
    features = cleaning.content_features(content, keep_imputed=True).join(cleaning.item_text(content), "book_id")
    vectors = embedding.embed_texts(features.select("book_id", "text"), encoder, dim)
    save_content(spark, out, features, "embedding", vectors=vectors, dimension=dim)
    loaded, params = load_content(spark, out)
    v = loaded["vectors"]
    return v.agg(
        F.count(F.lit(1)).alias("n_books"),
        F.count_if(F.col("embed_failed")).alias("n_failed"),
    ).select("n_books", F.lit(params["method"]).alias("method"), F.lit(int(params["dimension"])).cast("bigint").alias("dimension"), "n_failed")


def save_hybrid(
    ratings: DataFrame,
    books: DataFrame,
    content: DataFrame,
    path: str,
    vectors: DataFrame | None = None,
    weights: tuple[float, float] = DEFAULT_WEIGHTS,
    min_user: int = 200,
    min_item: int = 50,
) -> None:
    """Fit both models once (no validation) and save them with the catalog, the embeddings and the blend weights."""
    spark, total = ratings.sparkSession, float(weights[0] + weights[1])
    active = cleaning.filter_by_activity(cleaning.clean_ratings(ratings), min_user, min_item)
    matrix = materialize(cf.title_user_matrix(active, books))
    save_collaborative(cf.CollaborativeModel(matrix, matrix.select("title").distinct(), cf.item_similarity(matrix), min_user, min_item), os.path.join(path, "collaborative"))
    features, model = fit_content(content)
    save_content(spark, os.path.join(path, "content"), features, "tfidf", model.vocabulary, model.postings, vectors, catalog=content)
    model_store.save_tables(spark, path, {}, {"collaborative_weight": weights[0] / total, "content_weight": weights[1] / total})


def load_hybrid(spark: SparkSession, path: str) -> Models:
    """The models that ``save_hybrid`` wrote; an error names the folder if a part is missing."""
    collaborative = load_collaborative(spark, os.path.join(path, "collaborative"))
    content, weights = load_content(spark, os.path.join(path, "content")), model_store.load_tables(spark, path, ())
    if collaborative is None or content is None or weights is None or not {"vocabulary", "postings", "catalog"} <= content[0].keys():
        raise model_store.ModelNotLoaded(f"model not loaded: {path} is missing or incomplete")
    parts = content[0]
    shares = float(weights[1]["collaborative_weight"]), float(weights[1]["content_weight"])
    return Models(collaborative.matrix, tfidf.TfidfModel(parts["vocabulary"], parts["postings"]), parts["catalog"], parts.get("vectors"), shares)


def train_hybrid(spark: SparkSession, data_dir: str, out: str | None = None, weights=DEFAULT_WEIGHTS, min_user: int = 200, min_item: int = 50) -> DataFrame:
    """Fit both models once (no validation), persist both stores and the blend weights."""
    out = out or work_dir(spark, "hybrid-model")
    save_hybrid(tables.ratings(spark, data_dir), tables.books(spark, data_dir), tables.content(spark, data_dir), out, weights=weights, min_user=min_user, min_item=min_item)
    wc, wt = load_hybrid(spark, out).weights
    collab = load_collaborative(spark, os.path.join(out, "collaborative"))
    content_tables, _ = load_content(spark, os.path.join(out, "content"))
    n_titles = collab.titles.agg(F.count(F.lit(1)).cast("bigint").alias("n")).select(
        F.lit("collaborative").alias("component"), F.lit(wc).alias("weight"), F.col("n").alias("n_items")
    )
    n_books = content_tables["features"].agg(F.count(F.lit(1)).cast("bigint").alias("n")).select(
        F.lit("content").alias("component"), F.lit(wt).alias("weight"), F.col("n").alias("n_items")
    )
    return n_titles.unionByName(n_books)


def collaborative_model_roundtrip(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Save the collaborative model, reload it in a new session and answer similar-title lookups."""
    path = work_dir(spark, "collaborative-model")
    raw = tables.ratings(spark, data_dir)
    model = cf.fit_collaborative(raw, tables.books(spark, data_dir))
    save_collaborative(model, path)
    fresh = spark.newSession()
    loaded = load_collaborative(fresh, path)
    if loaded is None:
        return fresh.createDataFrame([], "title string, rank bigint, other_title string, similarity_score double")
    return cf.similar_from_edges(loaded, k=k)


def content_model_roundtrip(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Save the TF-IDF content model with the stored vectors, reload it and answer text neighbours."""
    path = work_dir(spark, "content-model")
    features, model = fit_content(tables.content(spark, data_dir))
    save_content(spark, path, features, "tfidf", model.vocabulary, model.postings, vectors=tables.vectors(spark, data_dir))
    fresh = spark.newSession()
    loaded = load_content(fresh, path)
    if loaded is None:
        return fresh.createDataFrame([], "book_id bigint, rank bigint, other_book_id bigint, similarity_score double")
    t, params = loaded
    if params["method"] != "tfidf" or "postings" not in t:
        raise ValueError("stored content model is not a TF-IDF model")
    return tfidf.similar_by_text(t["postings"], t["features"].select("book_id"), k=k, vocabulary=t.get("vocabulary"))
