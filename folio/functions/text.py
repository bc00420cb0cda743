"""Text expressions: whitespace handling, normalisation and HTML-safe output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.split/str.strip see it: Unicode White_Space plus
# the ASCII information separators 0x1C-0x1F.
WS = r"(?U)[\s\x1c-\x1f]"
WS_CLASS = r"\s\x1c-\x1f"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing whitespace (Unicode aware, unlike ``trim``)."""
    return F.regexp_replace(_col(c), rf"(?U)^[{WS_CLASS}]+|[{WS_CLASS}]+$", "")


def is_blank(c) -> Column:
    """True when null, empty or whitespace only."""
    c = _col(c)
    return c.isNull() | (strip(c) == F.lit(""))


def normalize_text(c) -> Column:
    """Lower-case, collapse whitespace, keep ASCII letters, digits and ``.,;:!?-``.

    Null becomes ''.  Whitespace runs collapse *before* other characters are
    deleted, so 'Café & Tea!' becomes 'caf  tea!' (two spaces remain).
    """
    c = F.coalesce(_col(c), F.lit(""))
    c = F.lower(c)
    c = F.regexp_replace(c, WS + "+", " ")
    c = F.regexp_replace(c, r"[^a-z0-9 .,;:!?\-]", "")
    return strip(c)


def sanitize_text(c, max_length: int = 1000) -> Column:
    """Drop control characters, truncate, HTML-escape ``& < > " '`` and strip.

    Code points below 32 other than LF, CR and tab are removed.  Escaping runs
    after truncation, so the result may be longer than ``max_length``.
    """
    c = _col(c)
    c = F.regexp_replace(c, r"[\x00-\x08\x0b\x0c\x0e-\x1f]", "")
    c = F.substring(c, 1, max_length)
    c = F.replace(c, F.lit("&"), F.lit("&amp;"))
    c = F.replace(c, F.lit("<"), F.lit("&lt;"))
    c = F.replace(c, F.lit(">"), F.lit("&gt;"))
    c = F.replace(c, F.lit('"'), F.lit("&quot;"))
    c = F.replace(c, F.lit("'"), F.lit("&#x27;"))
    return strip(c)
