"""Reports, request checks, training and refreshed results against plain counts in pandas."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from folio.operators import collaborative as cf
from folio.plans import hybrid, models, quality
from folio.sources import tables
from tests.conftest import data_dir

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def _table(scale: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir(scale)}/{name}.parquet")


def _isbn_ok(text: str | None) -> bool:
    text = "".join((text or "").replace("-", "").split())
    if len(text) == 10 and text[:9].isascii() and text[:9].isdigit() and (text[9] == "X" or text[9] in "0123456789"):
        return sum((10 - k) * (10 if c == "X" else int(c)) for k, c in enumerate(text)) % 11 == 0
    return len(text) == 13 and text.isascii() and text.isdigit() and sum(int(c) * (3 if k % 2 else 1) for k, c in enumerate(text)) % 10 == 0


@SCALES
def test_rating_rows(spark, scale):
    want = {}
    for row in _table(scale, "book_ratings").itertuples():
        broken = {"user_id": not (row.user_id or "").strip(), "isbn": not _isbn_ok(row.isbn), "rating": not 0 <= row.rating <= 10}
        want[row.seq] = [name for name, bad in broken.items() if bad]
    found = quality.validate_rating_rows(spark, data_dir(scale)).collect()
    assert {r.seq: r.violations for r in found} == want
    assert all(r.valid == (not r.violations) for r in found)


@SCALES
def test_ratings_report(spark, scale):
    ratings = _table(scale, "book_ratings")
    values = ratings["rating"].dropna()
    out = int(((values < 0) | (values > 10)).sum())
    heaviest = [int(ratings[key].value_counts().max()) for key in ("user_id", "isbn")]
    row = quality.ratings_report(spark, data_dir(scale)).first().asDict()
    assert row.pop("mean_rating") == pytest.approx(values.mean())
    assert row.pop("std_rating") == pytest.approx(values.std())
    assert row == {
        "valid": not ratings[["user_id", "isbn", "rating"]].isna().any().any(),
        "total_rows": len(ratings),
        "n_users": ratings["user_id"].nunique(),
        "n_books": ratings["isbn"].nunique(),
        "out_of_range": out,
        "max_per_user": heaviest[0],
        "max_per_book": heaviest[1],
        "warnings": [name for name, on in (("out_of_range", out), ("heavy_user", heaviest[0] > 10000), ("heavy_book", heaviest[1] > 10000)) if on],
    }


@SCALES
def test_catalog_report(spark, scale):
    books = _table(scale, "books").drop(columns="seq")
    shares = 100 * books.isna().mean()
    row = quality.catalog_report(spark, data_dir(scale)).first()
    assert (row.valid, row.total_rows, row.duplicate_isbns) == (True, len(books), len(books) - books["isbn"].nunique())
    assert row.invalid_rows == quality.validate_catalog_rows(spark, data_dir(scale)).filter("size(violations) > 0").count()
    assert row.null_pct == pytest.approx(shares.to_dict())
    assert row.warnings == [f"high_nulls:{name}" for name, share in shares.items() if share > 50]


@SCALES
def test_quality_report(spark, scale):
    found = {r.table_name: r for r in quality.quality_report(spark, data_dir(scale)).collect()}
    assert set(found) == {"books", "readers", "book_ratings", "content_books"}
    for name, row in found.items():
        table = _table(scale, name).drop(columns="seq", errors="ignore")
        scores = [0.5 if share > 0.5 else 0.7 if share > 0.2 else 0.9 if share > 0.1 else 1.0 for share in table.isna().mean()]
        surplus = int(table.duplicated().sum())
        assert (row.n_rows, row.n_columns, row.n_duplicate_rows) == (*table.shape, surplus)
        assert row.quality_score == pytest.approx(np.mean(scores))
        assert (row.low_quality, row.has_duplicates) == (np.mean(scores) < 0.7, surplus > 0)
        assert bool(row.advice) == (row.low_quality or row.has_duplicates)


def test_approximate_summary_is_close(spark, sf01):
    for row in quality.approx_numeric_summary(spark, sf01).collect():
        values = np.sort(_table("sf0.01", row.table_name)[row.column_name].dropna().to_numpy())
        assert (row["count"], row.min, row.max) == (len(values), values[0], values[-1])
        assert row.n_distinct == pytest.approx(len(np.unique(values)), rel=0.1)
        for share, found in zip((0.25, 0.5, 0.75), (row.p25, row.p50, row.p75)):
            low, high = np.searchsorted(values, found, "left") / len(values), np.searchsorted(values, found, "right") / len(values)
            assert low - 0.001 <= share <= high + 0.001


#: Made-up requests: the fields given, and the only rule that they break (None: valid).
REQUESTS = [
    ({"kind": "collaborative", "user_id": "u1", "k": 100}, None),
    ({"kind": "collaborative", "user_id": "u1", "k": 101}, "k_out_of_range"),
    ({"kind": "collaborative", "user_id": "u1", "k": 0}, "k_out_of_range"),
    ({"kind": "collaborative"}, "user_id_missing"),
    ({"kind": "collaborative", "user_id": " \t"}, "user_id_invalid"),
    ({"kind": "popular", "user_id": "u" * 101}, "user_id_invalid"),
    ({"kind": "popular", "user_id": " " + "u" * 100}, None),
    ({"kind": "content", "book_id": 0}, None),
    ({"kind": "content"}, "book_id_missing"),
    ({"kind": "details", "book_id": -1}, "book_id_negative"),
    ({"kind": "search", "query": "  "}, "query_missing"),
    ({"kind": "search", "query": " " + "q" * 1000}, None),
    ({"kind": "search", "query": "q" * 1001}, "query_too_long"),
    ({"kind": "similar", "title": ""}, "title_missing"),
    ({"kind": "pair", "title": "a", "other_title": "b"}, None),
    ({"kind": "pair", "book_id": 1, "other_book_id": 2}, None),
    ({"kind": "pair", "title": "a", "other_book_id": 2}, "pair_incomplete"),
    ({"kind": "hybrid"}, "hybrid_without_input"),
    ({"kind": "hybrid", "preferences": {"min_rating": 0.0, "max_rating": 10.0, "year_range": {"min": 1990}}}, None),
    ({"kind": "hybrid", "preferences": {"min_rating": -0.5}}, "min_rating_out_of_range"),
    ({"kind": "hybrid", "preferences": {"max_rating": 10.5}}, "max_rating_out_of_range"),
    ({"kind": "hybrid", "preferences": {"description": "d" * 5001}}, "description_too_long"),
    ({"kind": "hybrid", "preferences": {"year_range": {"min": 2001, "max": 2000}}}, "year_range_inverted"),
    ({"kind": "Popular"}, "unknown_kind"),
    ({}, "unknown_kind"),
]


def test_hot_title_pairs_and_tied_norms(spark):
    cells = [("hot", f"u{k}", 1.0) for k in range(4500)] + [("b", f"u{k}", 2.0) for k in range(0, 4500, 3)] + [("c", "x", 3.0)]
    matrix = spark.createDataFrame(cells, "title string, user_id string, rating double")
    asked = spark.createDataFrame([(1, "hot", "b"), (2, "hot", "b"), (3, "b", "hot"), (4, "hot", "c"), (5, "hot", "none")], "request_id long, title string, other_title string")
    found = {r.request_id: r.similarity_score for r in cf.pair_similarity(asked, matrix).collect()}
    cosine = 1500 * 2 / (4500**0.5 * (1500 * 4) ** 0.5)
    assert found == {1: pytest.approx(cosine), 2: pytest.approx(cosine), 3: pytest.approx(cosine), 4: 0.0, 5: None}
    # Norms of b and c differ by less than the distances show, so the name decides.
    near = spark.createDataFrame([("a", "u", 5.0), ("b", "v", 1.0 + 1e-9), ("c", "w", 1.0), ("d", "x", 1.0)], matrix.schema)
    assert [r.other_title for r in cf.euclidean_neighbours(near, 1).filter("title = 'a'").collect()] == ["b"]


def test_refreshed_snapshot_holds_its_answers(spark, sf01, tmp_path):
    out = str(tmp_path / "snapshot")
    plan = {r.cache_key: r for r in hybrid.refresh_results(spark, sf01, out=out).collect()}
    snapshot = {r.cache_key: r for r in spark.read.parquet(out).collect()}
    assert {k: (r.kind, r.stored_at) for k, r in snapshot.items()} == {k: (r.kind, r.stored_at) for k, r in plan.items()}
    stored = {r.cache_key: r.payload for r in tables.result_cache(spark, sf01).collect()}
    titles = {r.book_id: r.title for r in tables.content(spark, sf01).collect()}
    limits = {"collaborative", "content", "popular", "search", "similar"}
    for key, row in snapshot.items():
        if plan[key].action == "keep":
            assert row.payload == stored[key]
            continue
        answer = json.loads(row.payload)
        listed = answer["recommendations"]
        assert (answer["status"], answer["cached"]) == ("success", False)
        assert [entry["rank"] for entry in listed] == list(range(1, len(listed) + 1))
        if row.kind == "details":
            book = int(key.split(":")[1])
            assert [entry.get("title") for entry in listed] == ([titles[book]] if book in titles else [])
        elif row.kind in limits:
            assert len(listed) <= int(key.rsplit("_", 1)[1])


def test_training_on_valid_ratings(spark, sf01, tmp_path, monkeypatch):
    complete = tables.ratings(spark, sf01).filter("user_id is not null and isbn is not null and rating is not null and not isnan(rating)")
    monkeypatch.setattr(tables, "ratings", lambda *_: complete)
    report = models.train_collaborative(spark, sf01, str(tmp_path / "model"), min_user=20, min_item=5).first()
    model = models.load_collaborative(spark, str(tmp_path / "model"))
    cells = model.matrix.toPandas()
    assert report.validation_passed and report.n_rows_used >= report.n_cells == len(cells) > 0
    assert (report.n_titles, report.n_users, report.n_pairs) == (cells["title"].nunique(), cells["user_id"].nunique(), model.similarities.count())


def test_training_embeddings(spark, sf01, tmp_path):
    report = models.train_content_embeddings(spark, sf01, str(tmp_path / "model")).first()
    assert tuple(report) == (tables.content(spark, sf01).count(), "embedding", 64, 0)
    stored, _ = models.load_content(spark, str(tmp_path / "model"))
    assert stored["vectors"].select(F.size("embedding")).distinct().collect() == [(64,)]
