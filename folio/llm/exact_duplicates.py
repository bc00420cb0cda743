"""Exact duplicates by Grace hashing: equal texts are found by comparing them whole.

Every batch of documents first merges its own copies, so that a text in a
third of all documents travels once a batch.  The records are then dealt to
buckets by a hash of their text.  A bucket is read into an open-addressing
table of distinct texts; a record belongs to an entry only if all its bytes
are equal.  When a bucket outgrows its table, the records that fit no entry
are spilled to files in the shared work folder and dealt again by another
hash, until every record has found its place.

Defined results: a null text equals an empty one; of equal texts the row with
the largest ``doc_id`` stays, a missing id ranks below all others, and of
repeated rows exactly one stays; an empty table gives an empty result; further
columns, whatever their names, pass through unchanged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.common import run_batches
from folio.session import store

#: Bytes of text dealt to one bucket, and bytes of distinct text that its table holds.
BUCKET_BYTES, TABLE_BYTES = 32 << 20, 128 << 20


class TextTable:
    """Open-addressing hash table of distinct texts, with linear probing and at most half of its slots in use."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.size = capacity, 0
        self.texts: list[bytes] = []
        self.hashes: list[int] = []
        self.slots = [-1] * 1024

    def place(self, text: bytes, code: int) -> int:
        """Number of the entry equal to ``text``, which is added if there is none; -1 if the table is full."""
        mask = len(self.slots) - 1
        slot = code & mask
        while (entry := self.slots[slot]) >= 0:
            if self.hashes[entry] == code and self.texts[entry] == text:
                return entry
            slot = (slot + 1) & mask
        if self.texts and self.size + len(text) > self.capacity:
            return -1
        self.slots[slot] = len(self.texts)
        self.texts.append(text)
        self.hashes.append(code)
        self.size += len(text)
        if 2 * len(self.texts) > len(self.slots):
            self._grow()
        return len(self.texts) - 1

    def _grow(self) -> None:
        self.slots = [-1] * (2 * len(self.slots))
        mask = len(self.slots) - 1
        for entry, code in enumerate(self.hashes):
            slot = code & mask
            while self.slots[slot] >= 0:
                slot = (slot + 1) & mask
            self.slots[slot] = entry


def _rank(doc_id) -> tuple:
    """Orders ids with the missing one first."""
    return (doc_id is not None, doc_id)


def _merge_batches(text_at: int, id_at: int):
    """Kernel: the batch's rows with the number of their text, ``record``, whose ``text`` stays on one row, the lead."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = [text.encode() for text in pc.fill_null(batch.column(text_at).cast(pa.string()), "").to_pylist()]
            ids, codes, table = batch.column(id_at).to_pylist(), [], TextTable(1 << 62)
            entries = []
            for text in texts:
                codes.append(xxhash.xxh64_intdigest(text))
                entries.append(table.place(text, codes[-1]))
            lead: dict[int, int] = {}
            for row, entry in enumerate(entries):
                if entry not in lead or _rank(ids[row]) > _rank(ids[lead[entry]]):
                    lead[entry] = row
            n = np.bincount(entries, minlength=len(lead))
            leads = np.zeros(len(entries), bool)
            leads[list(lead.values())] = True
            columns = batch.columns
            columns[text_at] = pc.if_else(pa.array(leads), columns[text_at], pa.scalar(None, columns[text_at].type))
            fields = [
                pa.StructArray.from_arrays(columns, fields=list(batch.schema)),
                pa.array([first + entry for entry in entries], pa.int64()),
                pa.array(leads),
                pa.array(np.where(leads, n[entries], 0)),
                pa.array(np.array(codes, np.uint64).view(np.int64)),
                pa.array(np.where(leads, list(map(len, texts)), 0)),
            ]
            yield pa.RecordBatch.from_arrays(fields, ["row", "record", "lead", "n", "code", "size"])
            first += len(lead)

    return kernel


def _match_bucket(id_type: pa.DataType):
    """Kernel over one bucket: each record's group, or its text again where the table was full."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, best, sizes = TextTable(TABLE_BYTES), [], []
        records: list[int] = []
        entries: list[int] = []
        for batch in batches:
            spilled = []
            for row, (doc_id, record, n, code, text) in enumerate(zip(*(batch[name].to_pylist() for name in ("id", "record", "n", "code", "text")))):
                entry = table.place(text, code & 0xFFFFFFFFFFFFFFFF)
                if entry < 0:
                    spilled.append(row)
                    continue
                if entry == len(best):
                    best.append((doc_id, record))
                    sizes.append(0)
                elif _rank(doc_id) > _rank(best[entry][0]):
                    best[entry] = doc_id, record
                sizes[entry] += n
                records.append(record)
                entries.append(entry)
            if spilled:
                left = batch.take(pa.array(spilled))
                nothing = [pa.nulls(len(spilled), kind) for kind in (id_type, pa.int64(), pa.int64(), pa.string())]
                yield pa.RecordBatch.from_arrays([left[name] for name in ("id", "record", "n", "code", "text")] + nothing, names)
        digests = [hashlib.sha256(text).hexdigest() for text in table.texts]
        for k in range(0, len(records), 10_000):
            own = entries[k : k + 10_000]
            nothing = [pa.nulls(len(own), kind) for kind in (pa.int64(), pa.int64(), pa.binary())]
            found = [pa.array([best[e][0] for e in own], id_type), pa.array([best[e][1] for e in own], pa.int64()), pa.array([sizes[e] for e in own], pa.int64()), pa.array([digests[e] for e in own], pa.string())]
            yield pa.RecordBatch.from_arrays([pa.nulls(len(own), id_type), pa.array(records[k : k + 10_000], pa.int64()), *nothing, *found], names)

    names = ["id", "record", "n", "code", "text", "keep_id", "keep_record", "group_size", "text_sha256"]
    return kernel


def find_copies(docs: DataFrame) -> DataFrame:
    """``row`` (a struct of the columns of ``docs``), ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Rows that stay have their text; copies may have it removed.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType
    schema = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), *[F.lit(None).cast(t).alias(n) for n, t in (("record", "long"), ("lead", "boolean"), ("n", "long"), ("code", "long"), ("size", "long"))]).schema
    merged = store(run_batches(docs, _merge_batches(docs.columns.index("text"), docs.columns.index("doc_id")), schema), "exact-records")

    left = merged.filter("lead").select(F.col("row.doc_id").alias("id"), "record", "n", "code", F.coalesce("row.text", F.lit("")).cast("binary").alias("text"), "size")
    matched, level = None, 0
    empty = docs.select("doc_id").limit(0).toArrow().schema.field(0).type
    name = kind.simpleString()
    while (size := left.agg(F.sum("size")).first()[0]) is not None:
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))
        dealt = left.drop("size").repartition(buckets, F.xxhash64("code", F.lit(level)))
        found = store(run_batches(dealt, _match_bucket(empty), f"id {name}, record long, n long, code long, text binary, keep_id {name}, keep_record long, group_size long, text_sha256 string"), "exact-buckets")
        groups = found.filter("keep_record is not null").select("record", "keep_id", "keep_record", "group_size", "text_sha256")
        matched = groups if matched is None else matched.unionByName(groups)
        left = found.filter("keep_record is null").select("id", "record", "n", "code", "text", F.length("text").alias("size"))
        level += 1
    if matched is None:
        return merged.select("row", F.col("row.doc_id").alias("keep_id"), F.col("n").alias("group_size"), F.col("lead").alias("kept"), F.lit("").alias("text_sha256"))
    return merged.join(matched, "record").select("row", "keep_id", "group_size", (F.col("lead") & (F.col("record") == F.col("keep_record"))).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all its columns."""
    return find_copies(docs).filter("kept").select("row.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that every document of the folder belongs to."""
    groups = find_copies(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return groups.select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")
