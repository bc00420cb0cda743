"""Small documents tables with odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Extra columns named like the operations' own columns.
CLASHING = ("fingerprint", "line", "word", "n", "block", "key", "secret", "size", "kept", "bin", "range", "score")


def prose(seed: int, words: int = 60) -> str:
    """Made-up words, so that texts with different seeds share next to nothing."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs, with clashing extra columns if wanted."""

    def build(rows, clashing: bool = False):
        df = spark.createDataFrame([(i, text, None, f"site{k % 3}", None if text is None else len(text)) for k, (i, text) in enumerate(rows)], SCHEMA)
        return df.withColumns({name: F.lit("own value") for name in CLASHING}) if clashing else df

    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Null and blank texts, a missing id, a repeated row, one very long text and one very long word."""
    return [(1, prose(1)), (2, None), (3, ""), (4, " \n\t "), (None, prose(2)), (5, prose(3)), (5, prose(3)), (6, prose(4, 30_000)), (7, "x" * 20_000), (8, "Ünïcode ἀρχή 漢字 🙂 " * 9)]


@pytest.fixture(scope="session")
def labels(spark):
    return spark.createDataFrame([(k, int(k not in (2, 3, 4)), (k + 1) % 2) for k in range(1, 9)] + [(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
