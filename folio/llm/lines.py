"""Line removal: drop long lines that many documents share, keeping one occurrence.

Two Bloom filters find the suspects.  The first marks every line hash seen
once, the second every hash seen again.  Their size follows the number of
lines, up to what each task can hold.  Only lines that the second filter knows
are shuffled, as 128-bit digests, to count their documents exactly and to
choose the occurrence that stays.  Beyond the largest size the filters fill up
and send more lines to the exact count; that never changes the result.

Defined results: a null text is one empty line; rows that repeat a document
count as documents of their own, and all copies of the chosen id keep the
line; a missing id ranks below every other; an empty table gives an empty
result; all further columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.common import run_batches, whole_texts
from folio.session import store

#: A line counts from this many code points (stripped) and this many documents.
MIN_POINTS, MIN_DOCUMENTS = 40, 5
#: Filter bits for each line of the corpus, and the largest number of segments of 2^16 bits: 64 MB.
LINE_BITS, MAX_SEGMENTS = 16, 1 << 13
_FLUSH_LINES = 500_000


def _line_key(line: bytes) -> bytes | None:
    """Digest of the line without outer white space and in ASCII lower case; None if it is short."""
    line = line.strip().lower()
    if len(line) < MIN_POINTS or (len(line) < 4 * MIN_POINTS and not line.isascii() and len(line.decode("utf-8", "replace")) < MIN_POINTS):
        return None
    return xxhash.xxh3_128_digest(line)


def _text_keys(raw: bytes) -> set[bytes]:
    keys = set(map(_line_key, raw.split(b"\n")))
    keys.discard(None)
    return keys


def filter_segments(docs: DataFrame) -> int:
    """Segments that the corpus needs: a power of two that gives each of its lines LINE_BITS bits."""
    breaks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    lines = docs.agg(F.sum(F.coalesce(breaks, F.lit(0)) + 1)).first()[0] or 0
    return min(1 << max(lines * LINE_BITS - 1 >> 16, 0).bit_length(), MAX_SEGMENTS)


def _places(keys: list[bytes], segments: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Filter segment and two bit positions inside it for each digest; keys in order have segments in order."""
    head = np.frombuffer(b"".join(keys), dtype=">u8")[::2].astype(np.uint64)
    return ((head >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int32), (head & np.uint64(0xFFFF)).astype(np.uint16), (head >> np.uint64(16)).astype(np.uint16)


def _mark(batches: Iterator[pa.RecordBatch], segments: int) -> Iterator[pa.RecordBatch]:
    """Bit positions of a partition's lines by filter segment; ``again``: those it holds in several documents."""

    def flush(keys: list[bytes]) -> pa.RecordBatch:
        keys.sort()
        segment, one, two = _places(keys, segments)
        bits = np.column_stack([one, two])
        repeat = np.fromiter((a == b for a, b in zip(keys, keys[1:] + [b""])), bool, len(keys))
        found, start = np.unique(segment, return_index=True)
        spans = list(zip(start, [*start[1:], len(keys)]))
        once, again = [bits[a:b].tobytes() for a, b in spans], [bits[a:b][repeat[a:b]].tobytes() for a, b in spans]
        return pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(once, pa.binary()), pa.array(again, pa.binary())], ["segment", "once", "again"])

    pending: list[bytes] = []
    for batch in batches:
        for raw in batch["text"]:
            pending.extend(_text_keys(raw.as_py()))
            if len(pending) >= _FLUSH_LINES:
                yield flush(pending)
                pending = []
    if pending:
        yield flush(pending)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge rows sorted by segment into the filter of repeated hashes, holding one segment at a time."""

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([np.packbits(twice, bitorder="little").tobytes()], pa.binary())], ["segment", "bits"])

    current = None
    for batch in batches:
        for segment, seen, again in zip(batch["segment"].to_pylist(), batch["once"], batch["again"]):
            if segment != current:
                if current is not None:
                    yield out()
                current, once, twice = segment, np.zeros(1 << 16, bool), np.zeros(1 << 16, bool)
            bits = np.frombuffer(seen.as_py(), np.uint16)
            twice[bits[once[bits]]] = True
            twice[np.frombuffer(again.as_py(), np.uint16)] = True
            once[bits] = True
    if current is not None:
        yield out()


def _repeat_filter(docs: DataFrame) -> np.ndarray:
    """The filter of lines seen at least twice, as one row of 8 KB for each segment."""
    segments = filter_segments(docs)
    marks = run_batches(whole_texts(docs).select("text"), partial(_mark, segments=segments), "segment int, once binary, again binary")
    merged = run_batches(marks.repartition("segment").sortWithinPartitions("segment"), _fold, "segment int, bits binary").toArrow()
    bits = np.zeros((segments, 1 << 13), dtype=np.uint8)
    for segment, row in zip(merged["segment"].to_pylist(), merged["bits"]):
        bits[segment] = np.frombuffer(row.as_py(), np.uint8)
    return bits


def _suspects(docs: DataFrame) -> DataFrame:
    """Document and digest of every line that may stand in several documents."""
    known = docs.sparkSession.sparkContext.broadcast(_repeat_filter(docs))

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list(_text_keys(raw.as_py())) for raw in batch["text"]]
            keys = [key for own in found for key in own]
            if not keys:
                continue
            segment, one, two = _places(keys, len(known.value))
            hit = np.ones(len(keys), bool)
            for bit in (one, two):
                hit &= (known.value[segment, bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
            row = np.repeat(np.arange(len(found)), [len(own) for own in found])[hit]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(row)), pa.array([keys[k] for k in np.flatnonzero(hit)], pa.binary())], ["doc_id", "line"])

    return run_batches(whole_texts(docs), kernel, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, line binary")


def _rewrite(docs: DataFrame) -> DataFrame:
    """``docs`` with shortened texts and the columns ``__lines`` (before) and ``__dropped``."""
    suspects = store(_suspects(docs), "repeated-lines")
    keepers = suspects.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper")).filter(F.col("n") >= MIN_DOCUMENTS)
    drops = (
        suspects.join(store(keepers, "kept-lines"), "line")
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("__id"))
        .agg(F.collect_set("line").alias("__drop"))
    )

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, dropped = [], [], []
            for text, drop in zip(batch.column(place).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                parts = (text or "").split("\n")
                kept = parts if not drop else [part for part, unwanted in zip(parts, _unwanted(parts, set(drop))) if not unwanted]
                texts.append(text if len(kept) == len(parts) else "\n".join(kept))
                lines.append(len(parts))
                dropped.append(len(parts) - len(kept))
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())], names)

    def _unwanted(parts: list[str], drop: set[bytes]) -> list[bool]:
        return [_line_key(part.encode()) in drop for part in parts]

    place, names = docs.columns.index("text"), [*docs.columns, "__lines", "__dropped"]
    joined = docs.join(drops, F.col("doc_id").eqNullSafe(F.col("__id")), "left").drop("__id")
    schema = docs.select("*", F.lit(0).cast("long").alias("__lines"), F.lit(0).cast("long").alias("__dropped")).schema
    return run_batches(joined, kernel, schema)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the long lines that at least MIN_DOCUMENTS documents share, but for the largest id's."""
    return _rewrite(docs).drop("__lines", "__dropped")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and the SHA-256 of what is left of every document of the folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return _rewrite(docs).select(
        "doc_id", F.col("__lines").alias("n_lines"), F.col("__dropped").alias("n_dropped"), F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")
    )
