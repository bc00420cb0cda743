"""Phrase collocations: word sequences that stand together far more often than apart.

Texts are gathered into blocks of one language.  Prefix polynomials over the
word hashes give every sequence of one to four words a fingerprint
(Rabin-Karp).  A shuffle adds up the fingerprints and tells each block which
of its own reach the smallest count; with the block's number, a fingerprint
points to its occurrences.  There, occurrences of equal fingerprint are
compared with the text, and only frequent phrases are written out as text.
Their final counts are taken by text, so a collision of fingerprints can
neither lose nor add an occurrence.

A phrase's score is the share of its occurrences among those of its two parts,
at its weakest cut.  Phrases that nearly always occur inside a longer one are
dropped.

Defined results: a null text is empty; a null language is ``und``; repeated
rows count once each; an empty table gives an empty result; further columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.llm.common import run_batches
from folio.llm.spans import SpanHasher
from folio.llm.tallies import SENT, block_totals, ranged, received_keys, sent_rows
from folio.session import ship_code, store

#: Most words of a phrase, its fewest occurrences, and phrases returned for each language.
MAX_WORDS, MIN_COUNT, TOP = 4, 30, 2000
#: A phrase is dropped if a longer one has at least this percentage of its occurrences.
INSIDE_PERCENT = 80
#: Scores are shares in parts of this number; two equal parts that only occur together reach half of it.
SCALE = 2_000_000
#: Bytes of text in a block, and bytes of text whose fingerprints one task adds up.
BLOCK_BYTES, RANGE_BYTES = 4 << 20, 4 << 20
_CHUNK = 1 << 20

_BREAK = np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_BETWEEN = _BREAK.copy()
_BETWEEN[list(b" \t")] = True
_MIX = np.uint64(0xD1342543DE82EF95)


def gather_blocks(docs: DataFrame, lang: str = "lang") -> DataFrame:
    """``block``, ``lang`` and ``text``: lower-case texts of one language, joined by line breaks."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: dict[str, list[bytes]] = {}
        size, block = 0, TaskContext.get().partitionId() << 40

        def flush() -> pa.RecordBatch:
            numbers = range(block, block + len(pending))
            texts = [b"\n".join(texts) for texts in pending.values()]
            return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(list(pending), pa.string()), pa.array(texts, pa.binary())], ["block", "lang", "text"])

        for batch in batches:
            for name, raw in zip(batch["lang"].to_pylist(), batch["text"]):
                text = raw.as_py().lower()
                if size + len(text) > BLOCK_BYTES and pending:
                    yield flush()
                    pending, size, block = {}, 0, block + len(pending)
                pending.setdefault(name, []).append(text)
                size += len(text) + 1
        if pending:
            yield flush()

    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return run_batches(rows, kernel, "block long, lang string, text binary")


class WordSequence:
    """The words of one block: byte offsets, hashes and the number of the piece that each stands in."""

    def __init__(self, raw: bytes, lang: str, hasher: SpanHasher, ranges: int) -> None:
        self.raw, self.hasher, self.ranges = raw, hasher, ranges
        self.data = np.frombuffer(raw, np.uint8)
        self.seed = np.uint64(xxhash.xxh64_intdigest(lang))
        inside = np.zeros(len(raw) + 2, bool)
        np.logical_not(_BETWEEN[self.data], out=inside[1:-1])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.searchsorted(np.flatnonzero(_BREAK[self.data]), self.starts)
        self.hashes = np.zeros(len(self.starts), np.uint64)
        first = 0
        while first < len(self.starts):  # chunks keep the prefix sums small
            last = max(first + 1, np.searchsorted(self.ends, self.starts[first] + _CHUNK, "right"))
            offset = self.starts[first]
            self.hashes[first:last] = hasher(self.data[offset : self.ends[last - 1]], self.starts[first:last] - offset, self.ends[first:last] - offset)
            first = last

    def fingerprints(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of every sequence of ``size`` words within one piece."""
        first = np.arange(max(0, len(self.hashes) - size + 1))
        first = first[self.piece[first] == self.piece[first + size - 1]]
        mixed = (self.hasher(self.hashes, first, first + size) + self.seed) * _MIX
        mixed ^= mixed >> np.uint64(32)
        return first, ranged(mixed >> np.uint64(32), mixed & np.uint64(0xFFFFFFFF), self.ranges)

    def unsure_words(self) -> np.ndarray:
        """Words whose hash also belongs to another word of the block, found by comparing their bytes."""
        order = np.argsort(self.hashes, kind="stable")
        one, two = order[:-1], order[1:]
        same = self.hashes[one] == self.hashes[two]
        one, two = one[same], two[same]
        length = self.ends - self.starts
        differs = length[one] != length[two]
        left, right = one[~differs], two[~differs]
        found = [self.hashes[two[differs]]]
        for k in range(0, len(left), _CHUNK // 4):
            a, b = left[k : k + _CHUNK // 4], right[k : k + _CHUNK // 4]
            size = length[a]
            before = np.cumsum(size) - size
            step = np.arange(size.sum()) - np.repeat(before, size)
            equal = self.data[np.repeat(self.starts[a], size) + step] == self.data[np.repeat(self.starts[b], size) + step]
            found.append(self.hashes[b[~np.logical_and.reduceat(equal, before)]])
        collided = np.unique(np.concatenate(found))
        return np.isin(self.hashes, collided) if len(collided) else np.zeros(len(self.hashes), bool)

    def phrase(self, first: int, size: int) -> str:
        return b" ".join(self.raw[self.starts[first] : self.ends[first + size - 1]].split()).decode("utf-8", "replace")

    def frequent(self, keys: np.ndarray) -> Iterator[tuple[str, int, int]]:
        """Phrase, words and occurrences of all sequences with one of the fingerprints ``keys`` (ascending)."""
        if not len(keys):
            return
        unsure = np.append(0, np.cumsum(self.unsure_words()))
        for size in range(1, MAX_WORDS + 1):
            first, prints = self.fingerprints(size)
            hit = keys[np.minimum(np.searchsorted(keys, prints), len(keys) - 1)] == prints
            first, prints = first[hit], prints[hit]
            if not len(first):
                continue
            order = np.argsort(prints, kind="stable")
            first, prints = first[order], prints[order]
            heads = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]]))
            sizes = np.diff(np.append(heads, len(first)))
            lead = np.repeat(first[heads], sizes)
            alone = unsure[first + size] > unsure[first]
            for word in range(size):
                alone |= self.hashes[first + word] != self.hashes[lead + word]
            together = np.add.reduceat(~alone, heads, dtype=np.int64)
            leads = np.minimum.reduceat(np.where(alone, len(self.hashes), first), heads)
            for start, count in zip(leads[together > 0].tolist(), together[together > 0].tolist()):
                yield self.phrase(start, size), size, count
            for start in first[alone].tolist():
                yield self.phrase(start, size), size, 1


def _send(ranges: int):
    """Kernel: the fingerprints of each block with their counts."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            for block, lang, raw in zip(batch["block"].to_pylist(), batch["lang"].to_pylist(), batch["text"]):
                words = WordSequence(raw.as_py(), lang, hasher, ranges)
                for size in range(1, MAX_WORDS + 1):
                    keys, counts = np.unique(words.fingerprints(size)[1], return_counts=True)
                    if len(keys):
                        yield sent_rows(block, keys, counts)

    return kernel


def _write(ranges: int):
    """Kernel over one block and the keys it got back: its frequent phrases as text."""

    def kernel(block: pa.Table, answers: pa.Table) -> pa.Table:
        hasher, columns = SpanHasher(), ([], [], [], [])
        keys = np.unique(received_keys(answers))
        for lang, raw in zip(block["lang"].to_pylist(), block["text"]):
            for phrase, size, count in WordSequence(raw.as_py(), lang, hasher, ranges).frequent(keys):
                for column, value in zip(columns, (lang, phrase, size, count)):
                    column.append(value)
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int32(), pa.int64()))], ["lang", "phrase", "size", "a"])

    return kernel


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = []
        for raw in batch["text"]:
            apart = np.concatenate([[True], _BETWEEN[np.frombuffer(raw.as_py(), np.uint8)]])
            counts.append(int(np.count_nonzero(apart[:-1] & ~apart[1:])))
        yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(counts, pa.int64())], ["lang", "n"])


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """All sequences of one to MAX_WORDS words with at least ``min_count`` occurrences, and the words of each language."""
    blocks = store(gather_blocks(docs), "phrase-blocks")
    size = blocks.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // RANGE_BYTES))
    keys = block_totals(run_batches(blocks, _send(ranges), SENT), min_count).drop("totals")
    ship_code()
    written = blocks.groupBy("block").cogroup(keys.groupBy("block")).applyInArrow(_write(ranges), "lang string, phrase string, size int, a long")
    counts = written.groupBy("lang", "phrase", "size").agg(F.sum("a").alias("a")).filter(F.col("a") >= min_count)
    words = run_batches(blocks.select("lang", "text"), _count_words, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))
    return store(counts, "phrase-counts"), words


def _part(first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")


def collocations(counts: DataFrame, words: DataFrame, top: int = TOP) -> DataFrame:
    """Score and rank the phrases of two words and more; see the module text."""
    phrases = counts.filter("size > 1")
    parts = counts.select("lang", F.col("phrase").alias("part"), F.col("a").alias("n_part"))

    inner = F.expr("flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), s -> array_join(slice(split(phrase, ' '), s, m), ' '))))")
    longer = counts.filter("size > 2").select("lang", F.explode(F.array_distinct(inner)).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    own = phrases.join(longer, ["lang", "phrase"], "left")
    own = own.filter(F.col("longest").isNull() | (F.col("longest").cast("decimal(38,0)") * 100 < F.col("a").cast("decimal(38,0)") * INSIDE_PERCENT)).drop("longest")

    cuts = own.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    left, right = (parts.select("lang", F.col("part").alias(side), F.col("n_part").alias(short)) for side, short in (("left", "l"), ("right", "r")))
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
    scored = scored.withColumn("score", F.expr(f"(cast({SCALE} as decimal(8,0)) * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))"))
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language in the folder's documents."""
    return collocations(*frequent_phrases(spark.read.parquet(f"{data_dir}/documents.parquet").select("lang", "text")))
