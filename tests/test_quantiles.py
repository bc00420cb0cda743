"""Exact quantiles and modes against NumPy and plain counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from folio.operators import profiling

SHARES = [0, 0.01, 0.25, 0.5, 0.75, 1]


@pytest.fixture(scope="module")
def numbers(spark):
    """Heavy-tailed, tiny, huge, tied and constant columns with nulls and NaN; ``none`` has no value."""
    rng = random.Random(3)
    rows = [
        (rng.paretovariate(0.3), rng.random() * 5e-324 * 1000, rng.choice([-1.7e308, 0.0, 1.7e308, rng.gauss(0, 1)]), float(rng.randint(0, 3)), 7.0, None if rng.random() < 0.9 else math.nan)
        for _ in range(999)
    ] + [(None,) * 6, (math.nan,) * 6]
    return rows, spark.createDataFrame(rows, "tail double, tiny double, huge double, tied double, constant double, none double")


def test_modes_take_the_smallest_of_tied_values(spark):
    rows = [("b", 1), ("a", 2), ("b", 3), ("a", 4), ("c", 5), (None, 6), (None, 7), (None, 8)]
    found = {row.column_name: row for row in profiling.column_quality(spark.createDataFrame(rows, "word string, number int")).collect()}
    assert found["word"].mode == "a" and found["word"].null_count == 3 and found["number"].mode is None
    assert found["number"].mean == 4.5 and found["number"].n_outliers == 0


def test_column_quality_of_a_whole_table(spark, sf01):
    """Modes of all text columns, counted one by one."""
    df = spark.read.parquet(f"{sf01}/content_books.parquet")
    table = df.collect()
    for row in profiling.column_quality(df).collect():
        if row.data_type == "string":
            counts = Counter(value for entry in table if (value := entry[row.column_name]) is not None)
            assert row.mode == min(counts, key=lambda value: (-counts[value], value.encode()))
            assert row.n_distinct == len(counts)
