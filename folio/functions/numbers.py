"""Numeric parsing that treats junk text and NaN as missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from folio.functions.text import strip

# A plain decimal number: optional sign, digits with an optional fraction, or a
# bare fraction, with an optional exponent.  'n/a', '1999d' and 'NaN' do not match.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
INTEGER_PATTERN = r"^[+-]?\d+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null; other values pass through."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def parse_decimal(c) -> Column:
    """Trimmed text read as a double; anything not a plain number is null."""
    s = strip(_col(c).cast("string"))
    return F.when(s.rlike(DECIMAL_PATTERN), s.cast("double"))


def parse_integer(c) -> Column:
    """Trimmed text of an optional sign and digits, as a long; else null."""
    s = strip(_col(c).cast("string"))
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint"))


def clip(c, low, high) -> Column:
    """Clip to [low, high], leaving null as null (``least(greatest(null, x))`` is x)."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(F.greatest(c, F.lit(low)), F.lit(high)))
