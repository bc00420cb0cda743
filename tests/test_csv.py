"""The content reader compared with Python's csv module, on files that many tasks read."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import functions as F

from folio.sources import csv as csv_src

HEADER = ["book_id", "title", "authors", "description", "categories"]
#: Made-up fields with everything that quoting must protect.
FIELDS = ["plain", "two\nlines", "\n\nleading breaks", 'says "hi"', '"', 'break and "quote\n"', "comma, semicolon;", "tab\tand\rreturn", "ends with return\r", " spaces ", "Ünïcödé 書", "a\r\nb"]


@pytest.fixture()
def small_splits(spark):
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def _write(path, rows, line_end="\n", quoting=csv.QUOTE_ALL):
    with open(path, "w", encoding="utf-8", newline="") as out:
        csv.writer(out, lineterminator=line_end, quoting=quoting).writerows([HEADER, *rows])
    return str(path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
def test_quoted_file_is_read_in_splits(spark, small_splits, tmp_path, line_end, quoting):
    n = len(FIELDS)
    rows = [[k, FIELDS[k % n], FIELDS[k // n % n], FIELDS[(k * 5 + 1) % n] * (k % 4 + 1), FIELDS[(k + 3) % n]] for k in range(300)]
    rows[150][3] = 'a field longer than "several" splits\n' * 100
    path = _write(tmp_path / "content.csv", rows, line_end, quoting)
    assert spark.read.option("lineSep", "\n").text(path).select("_metadata.file_block_start").distinct().count() > 20
    found = {r.book_id: [r.book_id, r.title, r.authors, r.description, r.categories] for r in csv_src.read_content(spark, path).collect()}
    assert found == {row[0]: row for row in rows}


def test_short_records_and_blank_lines_are_skipped(spark, tmp_path):
    path = tmp_path / "content.csv"
    path.write_text('title,authors,description,categories\n"a","b","c\n\nd",""\n\n"short","row"\n"e",f,"",g\n', encoding="utf-8")
    assert {tuple(r) for r in csv_src.read_content(spark, str(path)).collect()} == {("a", "b", "c\n\nd", None), ("e", "f", None, "g")}


def test_required_columns_and_header_only_files(spark, tmp_path):
    path = tmp_path / "content.csv"
    path.write_text("title,authors,description\na,b,c\n", encoding="utf-8")
    with pytest.raises(ValueError, match="categories"):
        csv_src.read_content(spark, str(path))
    assert csv_src.read_content(spark, _write(tmp_path / "empty.csv", [])).count() == 0


def test_lines_are_counted_through_the_parts_of_an_export(spark, tmp_path):
    rows = spark.range(1, 91, 1, 3).select(F.col("id").alias("User-ID"), F.lit("0123").alias("ISBN"), F.lit("5").alias("Book-Rating"))
    rows.write.csv(str(tmp_path / "ratings.csv"), header=True, sep=";", quoteAll=True)
    found = csv_src.read_ratings(spark, str(tmp_path / "ratings.csv")).collect()
    assert sorted((r.line, int(r.user_id)) for r in found) == [(n, n) for n in range(1, 91)]
