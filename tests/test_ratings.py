"""Merged ratings, held-out accuracy and neighbours by ISBN against plain-Python versions over whole tables."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from folio.operators import collaborative as cf
from folio.plans import ratings
from folio.sources import tables
from tests.conftest import data_dir


def last_valid(rows):
    kept = {}
    for row in sorted(rows, key=lambda row: row.seq):
        if row.rating is not None and 0 <= row.rating <= 10:
            kept[row.user_id, row.isbn] = row.rating
    return kept


@pytest.fixture(scope="module")
def prepared(spark):
    return tables.load(spark, data_dir("sf0.001"), "prepared_ratings").collect()


def test_new_ratings_win_and_a_second_merge_changes_nothing(spark, prepared, tmp_path):
    folder, root = data_dir("sf0.001"), str(tmp_path)
    new_rows = tables.ratings(spark, folder).collect()
    old, new = last_valid(prepared), last_valid(new_rows)
    want = {pair: (new.get(pair, old.get(pair)), "added" if pair not in old else "updated" if new.get(pair, old[pair]) != old[pair] else "kept") for pair in old | new}
    merged = ratings.merge_new_ratings(spark, folder, root)
    found = merged.collect()
    assert {(row.user_id, row.isbn): (row.rating, row.action) for row in found} == want and len(found) == len(want)
    quarantine = spark.read.parquet(f"{ratings.model_store.promoted_path(spark, root)}/quarantine")
    assert quarantine.count() == sum(row.rating is None or math.isnan(row.rating) or not 0 <= row.rating <= 10 for row in new_rows) > 0
    again = ratings.merge_ratings(merged.selectExpr("user_id", "isbn", "rating", "0L as seq"), tables.ratings(spark, folder))
    assert {(row.user_id, row.isbn): (row.rating, row.action) for row in again.collect()} == {pair: (rating, "kept") for pair, (rating, _) in want.items()}


def test_holdout_accuracy(spark, prepared):
    folder = data_dir("sf0.001")
    books = tables.books(spark, folder)
    titles = defaultdict(set)
    for row in books.collect():
        if row.title is not None:
            titles[row.isbn].add(row.title)
    split = tables.load(spark, folder, "prepared_ratings")
    matrix = cf.build_matrix(split.filter("split = 'train'"), books)
    seen, given, held = defaultdict(set), defaultdict(set), defaultdict(set)
    for row in matrix.filter("rating > 0").collect():
        seen[row.user_id].add(row.title)
    for row in cf.recommend_for_users(matrix, k=10).collect():
        given[row.user_id].add(row.title)
    for (user, isbn), rating in last_valid([row for row in prepared if row.split == "test"]).items():
        if rating >= 4 and user in seen:
            held[user] |= titles[isbn] - seen[user]
    want = {user: (len(own), len(given[user]), len(own & given[user]), float(bool(own & given[user]))) for user, own in held.items() if own}
    assert want
    want[None] = (*np.array(list(want.values()))[:, :3].sum(axis=0).astype(int).tolist(), pytest.approx(np.mean([row[3] for row in want.values()])))
    assert {row.user_id: tuple(row)[1:] for row in ratings.collaborative_holdout_accuracy(spark, folder).collect()} == want


def test_neighbours_by_isbn(spark, prepared):
    kept = last_valid(prepared)
    users, items = defaultdict(int), defaultdict(int)
    for user, isbn in kept:
        users[user] += 1
        items[isbn] += 1
    active = {pair: rating for pair, rating in kept.items() if users[pair[0]] >= 200 and items[pair[1]] >= 50}
    readers, isbns = ({name: k for k, name in enumerate(sorted({pair[side] for pair in active}))} for side in (0, 1))
    table = np.zeros((len(isbns), len(readers)))
    for (user, isbn), rating in active.items():
        table[isbns[isbn], readers[user]] = rating
    norm = np.linalg.norm(table, axis=1)
    score = np.divide(table @ table.T, np.outer(norm, norm), out=np.zeros((len(isbns), len(isbns))), where=np.outer(norm, norm) > 0)
    names = list(isbns)
    want = {(isbn, rank, names[other]) for isbn, row in isbns.items() for rank, other in enumerate(sorted((k for k in range(len(names)) if k != row), key=lambda k: (-round(score[row, k], 6), names[k]))[:5], 1)}
    found = ratings.similar_items_by_isbn(spark, data_dir("sf0.001")).collect()
    assert want and {(row.isbn, row.rank, row.other_isbn) for row in found} == want
    assert all(math.isclose(row.similarity_score, score[isbns[row.isbn], isbns[row.other_isbn]], abs_tol=1e-9) for row in found)
