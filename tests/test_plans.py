"""Physical-plan checks: no all-pairs products or row-at-a-time Python in the join-heavy jobs."""

from __future__ import annotations

import pytest

from folio.plans import collaborative, content, quality, requestlog

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

JOBS = [
    ("similar_items", collaborative.similar_items),
    ("similar_users", collaborative.similar_users),
    ("recommend_for_users", collaborative.recommend_for_users),
    ("cold_start_fallback", collaborative.cold_start_fallback),
    ("keyword_search", content.keyword_search),
    ("resolve_titles", content.resolve_titles),
    ("categorical_summary", quality.categorical_summary),
    ("endpoint_metrics", requestlog.endpoint_metrics),
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_no_all_pairs_or_row_python(spark, sf01, name, job):
    df = job(spark, sf01)
    df.write.format("noop").mode("overwrite").save()
    text = plan_text(df)
    assert not [f for f in FORBIDDEN if f in text]


def test_top_k_is_limited_before_the_shuffle(spark, sf01):
    df = collaborative.similar_items(spark, sf01)
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def test_scans_prune_columns_and_push_filters(spark, sf01):
    df = collaborative.title_user_matrix(spark, sf01)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<isbn:string,title:string>" in text
    assert "IsNotNull(title)" in text
