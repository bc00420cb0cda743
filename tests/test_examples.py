"""Worked examples on small frames built here (rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from folio.functions.isbn import isbn_valid
from folio.functions.text import normalize_text
from folio.operators import cleaning, collaborative as cf, profiling, tfidf, vectors


@pytest.fixture(scope="module")
def matrix(spark):
    rows = [("A", "u1", 5.0), ("A", "u2", 4.0), ("A", "u3", 0.0), ("B", "u1", 3.0), ("B", "u3", 4.0),
            ("C", "u2", 8.0), ("C", "u3", 6.0), ("D", "u1", 0.0)]
    return spark.createDataFrame(rows, "title string, user_id string, rating double")


def as_map(df, key, val):
    return {r[key]: r[val] for r in df.collect()}


def test_item_cosine(matrix):
    sims = {(r.title, r.other_title): r.similarity_score for r in cf.item_similarity(matrix).collect()}
    assert sims[("A", "B")] == pytest.approx(0.468521, abs=1e-6)
    assert sims[("A", "C")] == pytest.approx(0.499756, abs=1e-6)
    assert sims[("B", "C")] == pytest.approx(0.48, abs=1e-6)
    assert sims[("B", "A")] == sims[("A", "B")]
    assert not any("D" in p for p in sims)


def test_similar_items_pads_with_zero_similarity(matrix):
    seeds = matrix.sparkSession.createDataFrame([("A",)], "title string")
    got = cf.similar_items(matrix, k=3, seeds=seeds).orderBy("rank").collect()
    assert [r.other_title for r in got] == ["C", "B", "D"]
    assert [r.rank for r in got] == [1, 2, 3]
    assert got[2].similarity_score == 0.0


def test_euclidean_neighbours(matrix):
    got = cf.euclidean_neighbours(matrix, k=3).filter("title = 'A'").orderBy("rank").collect()
    assert [r.other_title for r in got] == ["B", "D", "C"]
    assert [round(r.distance, 6) for r in got] == [6.0, 6.403124, 8.774964]


def test_recommend_for_users(matrix):
    got = cf.recommend_for_users(matrix, k=10).filter("rank = 1").collect()
    assert {r.user_id: (r.title, round(r.predicted_rating, 6)) for r in got} == {
        "u1": ("C", 7.0),
        "u2": ("B", 2.0),
        "u3": ("A", 4.5),
    }


def test_popular_items(matrix):
    got = cf.popular_items(matrix, k=4).orderBy("rank").collect()
    assert [(r.title, r.popularity_score) for r in got] == [("C", 14.0), ("A", 9.0), ("B", 7.0), ("D", 0.0)]


def test_collaborative_stats(matrix):
    r = cf.collaborative_stats(matrix).first()
    assert (r.n_titles, r.n_users) == (4, 3)
    assert r.sparsity == pytest.approx(0.5)
    assert r.avg_ratings_per_book == pytest.approx(7.5)
    assert r.avg_ratings_per_user == pytest.approx(10.0)


@pytest.fixture(scope="module")
def five_docs(spark):
    texts = ["red fox", "red fox den", "the red hen", "blue hen", "blue fox"]
    return spark.createDataFrame(list(enumerate(texts)), "book_id long, text string")


def test_tfidf_vocabulary(five_docs):
    vocab = as_map(tfidf.fit_vocabulary(five_docs), "term", "idf")
    assert set(vocab) == {"red", "fox", "hen", "blue", "red fox"}
    assert vocab["red"] == pytest.approx(1.405465, abs=1e-6)
    assert vocab["fox"] == pytest.approx(1.405465, abs=1e-6)
    for t in ("hen", "blue", "red fox"):
        assert vocab[t] == pytest.approx(1.693147, abs=1e-6)


def test_tfidf_postings_are_unit_length(five_docs):
    model = tfidf.fit_transform(five_docs)
    norms = model.postings.groupBy("book_id").agg(F.sum(F.col("weight") ** 2).alias("n")).collect()
    assert all(r.n == pytest.approx(1.0) for r in norms)


def test_text_neighbours(five_docs):
    docs = five_docs
    model = tfidf.fit_transform(docs)
    got = tfidf.similar_by_text(model.postings, docs.select("book_id"), k=4, vocabulary=model.vocabulary)
    scores = {(r.book_id, r.other_book_id): r.similarity_score for r in got.collect()}
    assert scores[(0, 1)] == pytest.approx(1.0)
    assert scores[(0, 2)] == pytest.approx(0.343807, abs=1e-6)
    assert scores[(0, 3)] == 0.0


def test_stop_words_removed_before_bigrams(spark):
    docs = spark.createDataFrame([(0, "red the fox"), (1, "red a fox")], "book_id long, text string")
    terms = {r.term for r in tfidf.term_counts(docs, "book_id", "text", stop_words=["the", "a"]).collect()}
    assert terms == {"red", "fox", "red fox"}


def test_embedding_similarity_score(spark):
    vecs = spark.createDataFrame([(0, [0.0, 0.0]), (1, [3.0, 4.0])], "book_id long, embedding array<float>")
    got = vectors.similar_by_embedding(vecs, k=1, dim=2).filter("book_id = 0").first()
    assert got.other_book_id == 1
    assert got.similarity_score == pytest.approx(1 / 26)


def test_normalize_text(spark):
    got = spark.createDataFrame([("Café & Tea!",), (None,)], "s string").select(normalize_text("s").alias("n")).collect()
    assert [r.n for r in got] == ["caf  tea!", ""]


@pytest.mark.parametrize("value,ok", [
    ("0306406152", True), ("080442957X", True), ("978-0-306-40615-7", True), ("0000000000", True),
    ("0306406153", False), ("080442957x", False), ("ISBN000001", False), (None, False),
])
def test_isbn_checksums(spark, value, ok):
    got = spark.createDataFrame([(value,)], "isbn string").select(isbn_valid("isbn").alias("v")).first().v
    assert got is ok


def test_year_imputed_then_clipped(spark):
    rows = [(f"03064061{i:02d}", "t", "a", y, "p", "http://x", i) for i, y in enumerate(["0", "1990", "2000", "2050", "n/a"])]
    books = spark.createDataFrame(rows, "isbn string, title string, author string, year string, publisher string, image_url string, seq long")
    got = cleaning.clean_catalog(books).orderBy("seq").collect()
    assert [r.year for r in got] == [1000.0, 1990.0, 2000.0, 2024.0, 1995.0]


def test_last_rating_counts(spark):
    rows = [("u", "0306406152", 3.0, 1), ("u", "0306406152", 7.0, 2), ("u", "0306406152", 11.0, 3)]
    ratings = spark.createDataFrame(rows, "user_id string, isbn string, rating double, seq long")
    assert [r.rating for r in cleaning.clean_ratings(ratings).collect()] == [7.0]


def test_iqr_fences(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4, 100)], "x double")
    r = profiling.iqr_outliers(df, ["x"]).first()
    assert (r.lower_fence, r.upper_fence, r.n_outliers) == (-1.0, 7.0, 1)


def test_quality_scores(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (0.5,), (0.6,), (0.0,)], "share double")
    got = [r.q for r in df.select(profiling.quality_score(F.col("share")).alias("q")).collect()]
    assert got == [1.0, 0.9, 0.7, 0.5, 1.0]
