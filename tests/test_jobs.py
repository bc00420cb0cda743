"""Checks of the remaining jobs against Python definitions, unsaved models and stated laws."""

from __future__ import annotations

import html
import math
import re

import pytest
from pyspark.sql import functions as F

from folio.functions.text import sanitize_text
from folio.operators import embedding, profiling
from folio.plans import catalog, collaborative, content, hybrid, models, pipelines, quality, vectors
from folio.sources import tables


@pytest.mark.parametrize(
    "text, clean",
    [
        (None, None),
        ("  plain  ", "plain"),
        ("bell\x07 and\ttab", "bell and\ttab"),
        ("<b>Tom & \"Jerry\"</b>", "&lt;b&gt;Tom &amp; &quot;Jerry&quot;&lt;/b&gt;"),
        ("it's", "it&#x27;s"),
        ("&" * 1001, "&amp;" * 1000),
    ],
)
def test_sanitized_text(spark, text, clean):
    assert spark.createDataFrame([(text,)], "t string").select(sanitize_text("t")).first()[0] == clean


def test_sanitized_catalog_unescapes_to_its_texts(spark, odd):
    source = {r.book_id: r.title for r in tables.content(spark, odd).collect() if r.title and len(r.title) < 1000 and r.title.isprintable()}
    found = {r.book_id: r.title for r in content.sanitize_text_columns(spark, odd).collect()}
    assert source and all(html.unescape(found[k]) == title.strip() for k, title in source.items())


def test_side_outputs_are_written(spark, odd, tmp_path):
    paths = [str(tmp_path / name) for name in ("invalid", "errors", "split")]
    quality.catalog_report(spark, odd, paths[0])
    checked = quality.validate_requests(spark, odd, paths[1])
    split = catalog.train_test_split(spark, odd, out=paths[2])
    assert 0 < spark.read.parquet(paths[0]).count() <= 10
    assert spark.read.parquet(paths[1]).count() == checked.filter("not valid").count() > 0
    assert {tuple(r) for r in spark.read.parquet(paths[2]).select("seq", "split").collect()} == {tuple(r) for r in split.collect()}


def test_duplicate_rows_treat_nan_as_null(spark):
    df = spark.createDataFrame([(1, None), (1, float("nan")), (2, 1.0)], "a int, b double")
    assert {r.n_duplicate_rows for r in profiling.profile_table(df, "t").collect()} == {1}


def test_large_requests_get_all_their_candidates(spark):
    matrix = spark.createDataFrame([(f"t{k:03}", "u", float(k % 9 + 1)) for k in range(230)], "title string, user_id string, rating double")
    requests = spark.createDataFrame([(1, "stranger", 200), (2, "stranger", 5)], "request_id long, user_id string, k long")
    sizes = collaborative.answer_collaborative(requests, matrix).groupBy("request_id").count().collect()
    assert {tuple(row) for row in sizes} == {(1, 200), (2, 5)}


def test_conform_vectors(spark, odd):
    src = {r.book_id: r.embedding for r in tables.vectors(spark, odd).collect()}
    got = vectors.conform_vectors(spark, odd).collect()
    assert any(r.failed for r in got) and any(r.changed and not r.failed for r in got)
    for r in got:
        v = src[r.book_id]
        want = [0.0] * 64 if v is None else (list(v)[:64] + [0.0] * max(0, 64 - len(v)))
        assert len(r.embedding) == 64
        assert [x if x == x else "nan" for x in r.embedding] == [x if x == x else "nan" for x in want]
        assert r.failed == (v is None)
        assert r.changed == (v is None or len(v) != 64)


class FlakyEncoder:
    """Made-up encoder for the test: fails on every batch holding the word 'Fiction'."""

    def __call__(self, texts):
        if any("Fiction" in t for t in texts):
            raise RuntimeError("encoder unavailable")
        return [[1.0, 0.0, 0.0, 0.0] for _ in texts]


class DeadEncoder:
    """Made-up encoder for the test: always unavailable."""

    def __call__(self, texts):
        raise ConnectionError("no encoder")


def test_failed_batches_get_zero_vectors(spark, sf01):
    docs = content.documents(spark, sf01)
    out = embedding.embed_texts(docs, FlakyEncoder(), dim=4, batch_size=1, backoff=0.0).collect()
    assert len(out) == docs.count()
    failed = [r for r in out if r.embed_failed]
    assert failed and all(list(r.embedding) == [0.0] * 4 for r in failed)
    assert all(list(r.embedding) == [1.0, 0.0, 0.0, 0.0] for r in out if not r.embed_failed)


def test_fallback_uses_tfidf_for_the_whole_job(spark, sf01):
    docs = content.documents(spark, sf01)
    out = embedding.embed_with_fallback(docs, DeadEncoder(), dim=4)
    methods = {r.embedding_method for r in out.select("embedding_method").distinct().collect()}
    assert methods == {"tfidf"}
    widths = {r.w for r in out.select(F.size("embedding").alias("w")).distinct().collect()}
    assert len(widths) == 1 and widths.pop() > 4


def test_collaborative_model_round_trip_equals_unsaved(spark, sf01):
    a = {(r.title, r.rank): (r.other_title, round(r.similarity_score, 9)) for r in models.collaborative_model_roundtrip(spark, sf01).collect()}
    b = {(r.title, r.rank): (r.other_title, round(r.similarity_score, 9)) for r in collaborative.similar_items(spark, sf01).collect()}
    assert a == b and a


def test_content_model_round_trip_equals_unsaved(spark, sf01):
    a = {(r.book_id, r.rank): (r.other_book_id, round(r.similarity_score, 9)) for r in models.content_model_roundtrip(spark, sf01).collect()}
    b = {(r.book_id, r.rank): (r.other_book_id, round(r.similarity_score, 9)) for r in content.similar_by_text(spark, sf01).collect()}
    assert a == b and a


def test_missing_model_folder_means_not_loaded(spark):
    assert models.load_collaborative(spark, "/nonexistent/folder/for/folio/tests") is None


def test_training_reports(spark, sf01):
    tf = models.train_content_tfidf(spark, sf01).first()
    assert tf.n_books == tables.content(spark, sf01).count()
    assert 0 < tf.n_terms <= 5000 and tf.n_postings > tf.n_books
    assert [r.component for r in models.train_hybrid(spark, sf01).orderBy("component").collect()] == ["collaborative", "content"]
    collab = models.train_collaborative(spark, sf01).first()
    raw = tables.ratings(spark, sf01)
    has_nulls = raw.filter(F.col("user_id").isNull() | F.col("isbn").isNull() | F.col("rating").isNull() | F.isnan("rating")).count() > 0
    assert collab.validation_passed == (not has_nulls)
    if has_nulls:
        assert collab.n_titles is None


def test_prepare_data_counts(spark, sf01):
    got = {r.dataset: r for r in pipelines.prepare_data(spark, sf01).collect()}
    assert set(got) == {"books", "readers", "ratings", "content_books"}
    r = got["ratings"]
    assert r.train_rows == math.floor(r.rows_out * 0.8) and r.train_rows + r.test_rows == r.rows_out
    assert got["readers"].rows_in == got["readers"].rows_out and got["readers"].validation_passed is None
    assert all(0.5 <= x.quality_score <= 1.0 for x in got.values())


def test_refresh_plan_rules(spark, sf01):
    plan = hybrid.refresh_plan(tables.requests(spark, sf01), tables.result_cache(spark, sf01))
    rows = plan.collect()
    assert len({r.cache_key for r in rows}) == len(rows)
    import datetime as dt

    as_of = dt.datetime(2026, 3, 9)
    stored = {r.cache_key: r for r in tables.result_cache(spark, sf01).collect()}
    for r in rows:
        if r.action == "keep":
            s = stored[r.cache_key]
            hours = {"details": 2, "popular": 6}.get(s.kind, 1)
            assert s.stored_at <= as_of < s.stored_at + dt.timedelta(hours=hours)
        else:
            assert r.stored_at == as_of
    assert {r.action for r in rows} == {"keep", "recompute"}
