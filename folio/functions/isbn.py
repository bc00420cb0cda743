"""ISBN-10 and ISBN-13 shape and checksum tests as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from folio.functions.text import WS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_isbn(c) -> Column:
    """Remove all whitespace and hyphens."""
    return F.regexp_replace(_col(c), WS + "|-", "")


def _digit(s: Column, pos: int) -> Column:
    ch = F.substring(s, pos, 1)
    return F.when(ch == F.lit("X"), F.lit(10)).otherwise(ch.cast("int"))


def isbn_kind(clean: Column) -> Column:
    """'isbn10' (nine digits then a digit or upper-case X), 'isbn13' or 'other'."""
    return (
        F.when(clean.rlike(r"^[0-9]{9}[0-9X]$"), F.lit("isbn10"))
        .when(clean.rlike(r"^[0-9]{13}$"), F.lit("isbn13"))
        .otherwise(F.lit("other"))
    )


def isbn10_valid(clean: Column) -> Column:
    """Weights 10..1, sum divisible by 11; a final X is worth 10."""
    total = sum((_digit(clean, i) * (11 - i) for i in range(1, 11)), F.lit(0))
    return clean.rlike(r"^[0-9]{9}[0-9X]$") & (F.pmod(total, F.lit(11)) == 0)


def isbn13_valid(clean: Column) -> Column:
    """Weights 1,3,1,3,...; check digit (10 - sum mod 10) mod 10; no prefix test."""
    total = sum((_digit(clean, i) * (1 if i % 2 == 1 else 3) for i in range(1, 13)), F.lit(0))
    check = F.pmod(F.lit(10) - F.pmod(total, F.lit(10)), F.lit(10))
    return clean.rlike(r"^[0-9]{13}$") & (check == _digit(clean, 13))


def isbn_valid(c) -> Column:
    """True when the cleaned value is a valid ISBN-10 or ISBN-13 (never null)."""
    clean = clean_isbn(c)
    return F.coalesce(
        F.when(clean.rlike(r"^[0-9]{9}[0-9X]$"), isbn10_valid(clean))
        .when(clean.rlike(r"^[0-9]{13}$"), isbn13_valid(clean))
        .otherwise(F.lit(False)),
        F.lit(False),
    )
