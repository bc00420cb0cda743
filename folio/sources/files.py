"""Tables written to and read from a path whose extension names the format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMATS = {".parquet": "parquet", ".csv": "csv"}


def format_of(path: str) -> str:
    for ext, fmt in FORMATS.items():
        if path.rstrip("/").lower().endswith(ext):
            return fmt
    raise ValueError(f"unknown table extension: {path}")


def write_table(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as Parquet or CSV (with header, no index column)."""
    fmt = format_of(path)
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = (
            writer.option("header", True)
            .option("escape", '"')
            .option("quoteAll", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
    writer.save(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table written by :func:`write_table`; a missing path is an error.

    CSV is read with the given schema (all text when none is given); empty
    text reads back as null.
    """
    fmt = format_of(path)
    if fmt == "parquet":
        return spark.read.parquet(path)
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    return df.select(*[
        (F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c)) if isinstance(df.schema[c].dataType, T.StringType) else F.col(c)).alias(c)
        for c in df.columns
    ])
