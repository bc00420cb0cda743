"""Helpers shared by the corpus operations."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.session import ship_code

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = r"[\x20\x09-\x0D]"


def run_batches(df: DataFrame, kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``kernel`` to the Arrow batches of each partition."""
    ship_code()
    return df.mapInArrow(kernel, schema)


def whole_texts(docs: DataFrame, *more: Column) -> DataFrame:
    """``doc_id`` and ``text`` as UTF-8 bytes (a null text is empty), with ``more`` columns."""
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"), *more)


def fold_of(doc_id: str, folds: int) -> Column:
    """Stable fold number of a document: CRC-32 of its id as text, modulo ``folds`` (a null id counts as empty text)."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, rows: int) -> DataFrame:
    """Texts of at most ``rows`` labelled documents: ``doc_id``, ``text`` (bytes), ``target`` (int).

    The choice follows a hash of the id, so it is the same on every run and
    spread over the corpus.  Rows without a label are passed over; a document
    labelled twice counts as 1 if either label is 1.  As the chosen ids are
    bounded by ``rows``, they are broadcast and the texts are not shuffled.
    """
    chosen = (
        labels.filter(F.col(target).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col(target)).cast("int").alias("target"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return whole_texts(docs).join(F.broadcast(chosen), "doc_id")
