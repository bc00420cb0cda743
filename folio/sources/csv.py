"""Readers for the raw CSV dialects: the legacy semicolon exports and the content catalog.

All fields are declared as text (no schema inference), so ISBNs keep their
leading zeros and ids their spaces; typed columns are parsed afterwards,
with junk and NaN becoming null.  Lines with a wrong number of fields are
skipped: the reader runs in PERMISSIVE mode with a corrupt-record column,
which Spark fills for short and long lines alike.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.functions.numbers import parse_decimal, parse_integer

# Header renames of the legacy exports, after lower-casing and '-' -> '_'.
HEADER_RENAMES = {
    "book_title": "title",
    "book_author": "author",
    "year_of_publication": "year",
    "image_url_l": "image_url",
    "book_rating": "rating",
}

LEGACY_ENCODING = "ISO-8859-1"
SEPARATORS = (";", ",", "\t")
CORRUPT = "_corrupt_record"

CATALOG_COLUMNS = ("isbn", "title", "author", "year", "publisher", "image_url")
CONTENT_REQUIRED = ("title", "authors", "description", "categories")
CONTENT_TYPES = {
    "book_id": "bigint",
    "title": "string",
    "authors": "string",
    "description": "string",
    "categories": "string",
    "published_year": "int",
    "average_rating": "double",
    "num_pages": "int",
    "ratings_count": "bigint",
    "isbn13": "string",
    "isbn10": "string",
}


def standard_name(raw: str) -> str:
    n = raw.strip().lower().replace("-", "_")
    return HEADER_RENAMES.get(n, n)


def header_line(spark: SparkSession, path: str) -> str:
    """The first line of the file (only this line reaches the driver)."""
    first = spark.read.option("encoding", LEGACY_ENCODING).text(path).first()
    if first is None:
        raise ValueError(f"empty file: {path}")
    return first[0]


def split_header(line: str, sep: str) -> list[str]:
    return next(csv.reader(io.StringIO(line), delimiter=sep, quotechar='"'))


def detect_separator(line: str, min_columns: int = 6, separators: Sequence[str] = SEPARATORS) -> str:
    """The first separator whose header yields at least ``min_columns`` fields; else an error."""
    for sep in separators:
        if len(split_header(line, sep)) >= min_columns:
            return sep
    raise ValueError(f"no separator among {list(separators)} gives {min_columns} columns")


def _text_schema(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}` string" for name in [*names, CORRUPT])


def _dialect(sep: str) -> dict[str, str]:
    """Options shared by the file reader and the record parser."""
    return {
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT,
    }


def _read_text_fields(spark: SparkSession, path: str, sep: str, names: list[str], encoding: str) -> DataFrame:
    return spark.read.schema(_text_schema(names)).options(header=True, encoding=encoding, **_dialect(sep)).csv(path)


def _add_sum_before(lines: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier lines of the same file.

    Lines are summed within their file split; only one total for each split
    is summed over the whole file.
    """
    splits = lines.groupBy("_file", "_block").agg(F.sum(value).alias("_total"))
    earlier_splits = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block", F.coalesce(F.sum("_total").over(earlier_splits), F.lit(0)).alias("_offset"))
    earlier_lines = Window.partitionBy("_file", "_block").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_offset") + F.coalesce(F.sum(value).over(earlier_lines), F.lit(0))
    return lines.join(offsets, ["_file", "_block"]).withColumn(name, before).drop("_offset")


def quoted_records(spark: SparkSession, path: str) -> DataFrame:
    """``(record string)``: the UTF-8 file's CSV records without its header, read by many tasks.

    A line break inside quotes does not end a record, so Spark's own reader
    gives such a file to one task.  Here the file is read line by line in
    splits: a line starts a record if the quotes before it in the file are
    even in number.  Quotes may stand only around fields and, doubled, inside
    them.  Blank lines between records are skipped.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("_quotes"),
    )
    opened = _add_sum_before(lines, "_quotes", "_quotes_before").withColumn("_starts", (F.col("_quotes_before") % 2 == 0).cast("int"))
    numbered = _add_sum_before(opened, "_starts", "_starts_before").withColumn("_number", F.col("_starts_before") + F.col("_starts"))
    own_lines = F.array_sort(F.collect_list(F.struct("_block", "_mid", "value")))
    records = numbered.filter("_number > 1").groupBy("_file", "_number").agg(F.array_join(own_lines["value"], "\n").alias("record"))
    return records.select(F.regexp_replace("record", r"\r\z", "").alias("record")).filter("record <> ''")


def well_formed(names: Sequence[str]):
    """Rows whose field count matched the header.

    The condition also touches the data columns, because Spark refuses a
    plan that would read the corrupt-record column alone (as a bare count
    would after column pruning).
    """
    touch = F.length(F.concat_ws("", *[F.col(n) for n in names])) >= 0
    return F.col(CORRUPT).isNull() & touch


def _empty_to_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*[F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Raw catalog export: separator detected on the header, headers standardised, text only."""
    line = header_line(spark, path)
    sep = detect_separator(line)
    names = [standard_name(h) for h in split_header(line, sep)]
    df = _read_text_fields(spark, path, sep, names, LEGACY_ENCODING)
    df = df.filter(well_formed(names)).drop(CORRUPT)
    df = _empty_to_null(df, names)
    keep = [c for c in CATALOG_COLUMNS if c in names]
    return df.select(*keep)


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Add ``line``: the 1-based position of each data row in its file.

    The part files that a Spark job wrote into one folder count as one file,
    in the order of their names.  Rows of one file split arrive in order within
    a task, so a row's line is the number of rows in earlier splits of the file
    plus its position in its own split.  Only the per-split counts (one row per split) are ranked
    with a window; no global sort of the data is needed, and Spark broadcasts
    the counts only while they are small.
    """
    stamped = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    splits = stamped.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    whole = F.regexp_replace("_file", r"/part-\d{5}-[^/]*$", "")
    w = Window.partitionBy(whole).orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    out = stamped.join(offsets.select("_file", "_block", "_off", "_first"), ["_file", "_block"])
    line = (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("bigint")
    return out.withColumn("line", line).drop("_file", "_block", "_mid", "_off", "_first")


def read_ratings(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Raw ratings: (line, user_id, isbn, rating); ids as text, rating parsed (junk and NaN null)."""
    line = header_line(spark, path)
    names = [standard_name(h) for h in split_header(line, sep)]
    df = with_line_numbers(_read_text_fields(spark, path, sep, names, LEGACY_ENCODING))
    df = df.filter(well_formed(names))
    return df.select("line", "user_id", "isbn", parse_decimal("rating").alias("rating"))


def read_users(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Raw readers: (line, user_id, location, age); age parsed as an integer when numeric."""
    line = header_line(spark, path)
    names = [standard_name(h) for h in split_header(line, sep)]
    df = with_line_numbers(_read_text_fields(spark, path, sep, names, LEGACY_ENCODING))
    df = df.filter(well_formed(names))
    return df.select("line", "user_id", "location", parse_decimal("age").cast("int").alias("age"))


def read_content(spark: SparkSession, path: str, types: dict[str, str] = CONTENT_TYPES) -> DataFrame:
    """Content catalog from UTF-8 comma CSV with quoted multi-line fields.

    The header is checked before any row is read: the four required columns
    must be present.  Optional numeric columns are parsed when present.  Even
    a single large file is read by many tasks.
    """
    header = spark.read.option("multiLine", True).option("header", True).option("escape", '"').csv(path).columns
    names = [standard_name(h) for h in header]
    missing = [c for c in CONTENT_REQUIRED if c not in names]
    if missing:
        raise ValueError(f"content file lacks required columns: {missing}")
    fields = F.from_csv("record", _text_schema(names), _dialect(",") | {"multiLine": "true", "lineSep": "\n"})
    df = quoted_records(spark, path).select(fields.alias("_f")).select("_f.*").filter(well_formed(names))
    df = _empty_to_null(df, names)
    cols = []
    for n in names:
        t = types.get(n, "string")
        if t == "string":
            cols.append(F.col(n))
        elif t in ("double", "float"):
            cols.append(parse_decimal(n).alias(n))
        else:
            # Whole numbers stay exact; a double would round long ids.
            cols.append(F.coalesce(parse_integer(n).cast(t), parse_decimal(n).cast(t)).alias(n))
    return df.select(*cols)
