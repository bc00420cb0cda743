"""Deterministic top-k per group and min-max normalisation.

Scores are rounded to six decimals before ranking so that summation order,
which varies between runs and engines, cannot reorder near-ties; ties then
fall to an explicit key.  A literal upper bound on the rank is applied first
so Spark plans a partial ``WindowGroupLimit`` before the shuffle: each map
task forwards at most ``max_k`` rows per group, whatever the group's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def largest_k(requests: DataFrame, k: str) -> int:
    """The largest size that any request asks for (at least 1), to bound partial results without cutting an answer."""
    return max(int(requests.agg(F.max(k)).first()[0] or 1), 1)


def top_k(
    df: DataFrame,
    by: Sequence[str] | str,
    order: Sequence[Column],
    k: int | Column | str,
    rank_col: str = "rank",
    max_k: int | None = None,
) -> DataFrame:
    """Keep the first ``k`` rows of each ``by`` group in ``order``; add a 1-based rank.

    ``k`` may be a literal or a per-row column (such as a request's size); a
    column needs ``max_k``, its largest value, for the partial limit; without it
    all rows of a group are ranked.
    """
    by = [by] if isinstance(by, str) else list(by)
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("bigint"))
    if isinstance(k, int):
        return ranked.filter(F.col(rank_col) <= F.lit(k))
    kc = F.col(k) if isinstance(k, str) else k
    if max_k is not None:
        ranked = ranked.filter(F.col(rank_col) <= F.lit(max_k))
    return ranked.filter(F.col(rank_col) <= kc)


def desc_score(col: str, digits: int = 6) -> Column:
    return F.round(F.col(col), digits).desc()


def asc_score(col: str, digits: int = 6) -> Column:
    return F.round(F.col(col), digits).asc()


def minmax_within(df: DataFrame, by: Sequence[str] | str, score: str, out: str, constant: float = 0.5) -> DataFrame:
    """(s − min) / (max − min) within each group; ``constant`` when all scores are equal."""
    by = [by] if isinstance(by, str) else list(by)
    w = Window.partitionBy(*by)
    lo = F.min(score).over(w)
    hi = F.max(score).over(w)
    return df.withColumn(
        out,
        F.when(hi == lo, F.lit(constant)).otherwise((F.col(score) - lo) / (hi - lo)),
    )
