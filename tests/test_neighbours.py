"""The blocked neighbour search against brute force, and what it sends between tasks."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from folio.operators import collaborative as cf
from folio.operators import tfidf
from folio.operators import vectors as vops

N, DIMS, K = 300, 12, 7


def _values() -> np.ndarray:
    """Sparse vectors with equal rows, empty ones, and a dimension that most of them use."""
    rng = np.random.default_rng(5)
    values = rng.integers(1, 6, (N, DIMS)) * (rng.random((N, DIMS)) < 0.15)
    values[:, 0] = rng.integers(0, 4, N)
    values[50:60], values[100:110] = values[40], 0
    return values.astype(float)


def _expected(scores: np.ndarray) -> dict[int, list[int]]:
    np.fill_diagonal(scores, -np.inf)
    return {i: np.lexsort((np.arange(N), -np.round(row, 6)))[:K].tolist() for i, row in enumerate(scores)}


def _found(df) -> dict[int, list[int]]:
    lists: dict[int, list[int]] = {}
    for row in sorted(df.collect(), key=lambda r: (r["q"], r["rank"])):
        lists.setdefault(row["q"], []).append(row["c"])
    return lists


@pytest.mark.parametrize("measure", ["product", "cosine", "euclidean"])
def test_sparse_search_over_several_blocks_equals_brute_force(spark, measure):
    v = _values()
    rows = spark.createDataFrame([(i, np.flatnonzero(r).tolist(), r[r > 0].tolist()) for i, r in enumerate(v)], "q long, idx array<int>, val array<double>")
    lengths = np.sqrt((v**2).sum(axis=1))
    products = v @ v.T
    scores = {
        "product": products,
        "cosine": np.divide(products, np.outer(lengths, lengths), out=np.zeros((N, N)), where=np.outer(lengths, lengths) > 0),
        "euclidean": -np.sqrt(((v[:, None] - v[None]) ** 2).sum(axis=2)),
    }[measure]
    found = vops.sparse_topk(rows, rows.withColumnRenamed("q", "c"), K, "q", "c", exclude_self=True, measure=measure, block_rows=110)
    assert _found(found) == _expected(scores)


def test_dense_search_over_several_blocks_equals_brute_force(spark):
    v = _values()
    rows = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(v)], "q long, embedding array<float>")
    found = vops.knn(rows, rows.withColumnRenamed("q", "c"), K, "q", "c", exclude_self=True, block_rows=110)
    assert _found(found) == _expected(-((v[:, None] - v[None]) ** 2).sum(axis=2))


def test_each_pair_of_blocks_is_searched_by_its_own_task(spark):
    rows = spark.range(300).select(F.col("id").alias("q"), F.array(F.lit(1)).alias("idx"), F.array(F.lit(1.0)).alias("val"))
    search = vops._nearest_sparse(1, True, "product")
    found = vops._search(rows, rows.withColumnRenamed("q", "c"), "q", "c", ["idx", "val"], 100, search, 1)
    assert len(found.groupBy(F.spark_partition_id()).count().collect()) == 9


def test_close_scores_are_ranked_in_full_precision(spark):
    values = [100.0 + i * 4e-6 for i in range(40)]
    dense = spark.createDataFrame([(i, [v]) for i, v in enumerate(values)], "c long, embedding array<double>")
    sparse = dense.select("c", F.array(F.lit(1)).alias("idx"), F.col("embedding").alias("val"))
    asked = spark.createDataFrame([(0, [1], [1.0], [100.01])], "q long, idx array<int>, val array<double>, embedding array<double>")
    assert _found(vops.sparse_topk(asked, sparse, 3, "q", "c")) == {0: [39, 38, 37]}
    assert _found(vops.knn(dense.withColumnRenamed("c", "q"), dense, 1, "q", "c"))[7] == [0]


def test_scored_title_pairs_are_not_shuffled(spark):
    cells = [(f"t{i}", f"u{j}", float(x)) for i, row in enumerate(_values()[:40]) for j, x in enumerate(row)]
    similar = cf.item_similarity(spark.createDataFrame(cells, "title string, user_id string, rating double"))
    plan = similar._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("FlatMapGroupsInArrow")]


def test_rating_vectors_hold_numbers_instead_of_titles(spark):
    cells = spark.createDataFrame([("a", "u", 5.0), ("b", "u", 3.0), ("b", "v", 0.0), ("a", "w", 2.0)], "title string, user_id string, rating double")
    vectors = cf.rating_vectors(cells, "user_id", "title")
    assert dict(vectors.dtypes)["idx"] == "array<bigint>"
    found = {row["user_id"]: dict(zip(row["idx"], row["val"])) for row in vectors.collect()}
    assert sorted(found["u"].values()) == [3.0, 5.0] and found["v"] == {}
    assert list(found["w"].values()) == [2.0] and found["u"][next(iter(found["w"]))] == 5.0


def test_few_queries_do_not_copy_all_candidates_to_many_blocks(spark):
    ids = spark.range(2000).select("id", F.array(F.lit(1)).alias("idx"), F.array(F.lit(1.0)).alias("val"))
    found = vops.sparse_topk(ids.withColumnRenamed("id", "q"), ids.withColumnRenamed("id", "c"), 1, "q", "c")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"xxhash64\(.*?, 42\), (\d+)\)", plan) == ["1", "1"]


def test_terms_are_counted_by_more_tasks_if_texts_are_longer(spark, monkeypatch):
    monkeypatch.setattr(tfidf, "TASK_CHARS", 1000)
    docs = spark.range(100).select("id", F.repeat(F.lit("word "), 20).alias("text"))
    held = tfidf.term_rows(docs, "id", "text").groupBy(F.spark_partition_id()).agg(F.countDistinct("id")).collect()
    assert len(held) > 5 and max(n for _, n in held) < 40


def test_documents_get_their_vectors_once_for_all_searches(spark):
    docs = spark.createDataFrame([(1, "red fox"), (2, "red fox den"), (3, "")], "book_id long, text string")
    model = tfidf.fit_transform(docs)
    vectors = model.vectors(docs.select("book_id"))
    assert model.vectors(docs.select("book_id")) is vectors and vectors.count() == 3
