"""Rows of a query run by an external relational database, read in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_sql(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Run ``query`` on the database at ``url`` and return its rows.

    With a numeric ``partition_column`` and bounds, the query is wrapped as a
    sub-select and read by ``num_partitions`` tasks over ranges of that
    column, so no single connection streams the whole result.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) q")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("partitioned reads need lower_bound and upper_bound")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()
