"""Best-fit packing of tokenised documents into sequences of fixed length.

Hierarchical residual packing: each partition packs its own pieces best-fit,
largest first.  Nearly full sequences are final.  The others travel on as
single items of their filled length: groups of them are packed best-fit
again, and the groups take in more partitions each round, until a round no
longer saves sequences.  A group has a bounded number of items, so no task
ever gathers all of them.

A document is cut only if it is longer than a sequence; then all pieces but
the first are full.

Defined results: a null text is empty and still gives its end token; repeated
rows are packed once each; a missing ``doc_id`` stays missing; an empty table
gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.common import run_batches
from folio.llm.tokens import ByteTokenizer, tokenizer_file
from folio.session import ship_code, store

SEQUENCE_TOKENS, END_TOKEN = 1024, 2
#: A sequence with at most this many free places is final.
SLACK = 4
#: Underfull sequences that one task packs in a later round.
GROUP_ITEMS = 16_000
VOCABULARY = "byte_bpe_50k.tiktoken"


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each item: largest first, each into the fullest bin that holds it.

    Bins are kept by free space; the bits of ``free`` say which spaces exist,
    so the tightest one is the lowest bit at or above the item's size.
    """
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    free, used = 0, 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = free >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            chosen = by_space[space].pop()
            if not by_space[space]:
                free &= ~(1 << space)
        else:
            space, chosen = capacity, used
            used += 1
        bins[item], offsets[item] = chosen, capacity - space
        if space > size:
            by_space[space - size].append(chosen)
            free |= 1 << (space - size)
    return bins, offsets


def _pack_partition(vocabulary, capacity: int):
    """Kernel: tokenise, cut and pack one partition; a piece's ``filled`` is the fill of its sequence."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, ids, rows = ByteTokenizer(vocabulary.value), [], []
        for batch in batches:
            for place, text in enumerate(batch["text"]):
                tokens = np.append(encode(text.as_py()), np.uint32(END_TOKEN)).astype("<u4")
                first = (len(tokens) - 1) % capacity + 1
                for piece, end in enumerate(range(first, len(tokens) + 1, capacity)):
                    start = 0 if piece == 0 else end - capacity
                    rows.append((len(ids), place, piece, start, end - start, zlib.crc32(tokens[start:end].tobytes())))
            ids.append(batch["doc_id"])
        if not rows:
            return
        table = np.array(rows, np.int64)
        bins, offsets = best_fit(table[:, 4], capacity)
        filled = np.bincount(bins, table[:, 4]).astype(np.int64)[bins]
        bins += TaskContext.get().partitionId() << 32
        for number, doc_ids in enumerate(ids):
            own = np.flatnonzero(table[:, 0] == number)
            columns = [*table[own, 2:].T, bins[own], offsets[own], filled[own]]
            yield pa.RecordBatch.from_arrays([doc_ids.take(pa.array(table[own, 1])), *map(pa.array, columns)], ["doc_id", "piece", "start", "length", "ids_crc32", "bin", "offset", "filled"])

    return kernel


def _pack_group(capacity: int):
    """Kernel: pack one group of underfull sequences, each with the list of its members and their offsets."""

    def kernel(group: pa.Table) -> pa.Table:
        group = group.sort_by("bin")
        bins, shifts = best_fit(group["filled"].to_numpy(), capacity)
        order = np.lexsort((shifts, bins))
        filled = np.bincount(bins, group["filled"].to_numpy()).astype(np.int64)
        first, members = {}, [[] for _ in filled]
        names, lists = group["bin"].to_pylist(), group["members"].to_pylist()
        for item in order.tolist():
            first.setdefault(int(bins[item]), names[item])
            members[bins[item]].extend({"bin": m["bin"], "shift": m["shift"] + int(shifts[item])} for m in lists[item])
        return pa.table([pa.array([first[b] for b in range(len(filled))], pa.int64()), pa.array(filled), pa.array(members, group.schema.field("members").type)], ["bin", "filled", "members"])

    return kernel


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: its place in its document and its place in a sequence."""
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(tokenizer_file(VOCABULARY, tokenizer_dir))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece long, start long, length long, ids_crc32 long, bin long, offset long, filled long"
    pieces = store(run_batches(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), _pack_partition(vocabulary, capacity), schema), "packed-pieces")

    members = F.array(F.struct("bin", F.lit(0).cast("long").alias("shift"))).alias("members")
    bins = pieces.filter((F.col("offset") == 0) & (F.col("filled") < capacity - SLACK)).select("bin", "filled", members)
    done, count = [], bins.count()
    ship_code()
    while count:
        groups = -(-count // GROUP_ITEMS)
        packed = bins.groupBy(F.pmod(F.xxhash64("bin"), F.lit(groups)).alias("group")).applyInArrow(_pack_group(capacity), bins.schema)
        packed, before = store(packed, "packed-sequences"), count
        full = F.col("filled") >= capacity - SLACK
        bins, count = packed.filter(~full), packed.filter(~full).count()
        if groups == 1 or count > 0.98 * before:
            done.append(packed)
            break
        done.append(packed.filter(full))
    moved = None
    for packed in done:
        rows = packed.select(F.col("bin").alias("sequence_id"), F.explode("members").alias("m")).select("sequence_id", F.col("m.bin").alias("bin"), F.col("m.shift").alias("shift"))
        moved = rows if moved is None else moved.unionByName(rows)
    if moved is None:
        return pieces.withColumnRenamed("bin", "sequence_id").drop("filled")
    return pieces.join(moved, "bin", "left").select(
        "doc_id", "piece", "start", "length", "ids_crc32", F.coalesce("sequence_id", "bin").alias("sequence_id"), (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset")
    )


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document of the folder."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
