"""Near-duplicate removal by SimHash and multi-index hashing.

A document's fingerprint is the bitwise majority over the hashes of its word
shingles.  Two fingerprints are linked if few bits differ.  To find the links
without comparing all pairs, each fingerprint is split into two halves.  At
most five differing bits leave at most two in one of the halves, so the small
Hamming balls of radius one around the two half values meet.  Every
fingerprint is therefore entered under all members of both balls, entries of
equal value are brought together, and whole distances are verified there.

Only distinct fingerprints are searched, and a set of matching entries yields
a spanning forest of its links, not all its pairs, so thousands of copies
cost no more than their number.  Components are merged by star contraction.

Defined results: a null or blank text has fingerprint zero and is linked like
any other; a missing ``doc_id`` is never chosen while another member has one;
repeated rows share a component, and one of them stays; an empty table gives
an empty result; further columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.llm.common import run_batches, whole_texts
from folio.session import store

#: Words in a shingle and the largest number of differing bits of a link.
SHINGLE_WORDS, MAX_BITS = 4, 4
#: Bound on the nodes whose links are spread over tasks, and the fewest links of such a node.
HUBS, HUB_LINKS = 10_000, 100
_SEED = 42
_SMALL_RUN = 8


def simhash(raw: bytes, width: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit fingerprint: a bit is set if more than half of the shingle hashes have it."""
    words = raw.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    spans = zip((ends - sizes)[: max(1, len(words) - width + 1)].tolist(), ends[min(width, len(words)) - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], _SEED) for a, b in spans], dtype="<u8")
    votes = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (as a signed long) and ``text_key``, a hash that tells rows without an id apart."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((simhash(raw.as_py()) for raw in batch["text"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(found.view(np.int64))], ["doc_id", "text_key", "fingerprint"])

    rows = whole_texts(docs, F.xxhash64("text").alias("text_key"))
    return run_batches(rows, kernel, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, fingerprint long")


def _forest(run: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Spanning links of the components that ``max_bits`` forms within one set of fingerprints."""
    links, left = [], run
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            node = queue.pop()
            near = np.bitwise_count(left ^ node) <= max_bits
            links.extend((node, other) for other in left[near])
            queue.extend(left[near])
            left = left[~near]
    return links


def _link_runs(max_bits: int):
    """Kernel over entries sorted by key: the verified links within each run of equal keys."""

    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch | None:
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(first, len(keys)))
        size = np.repeat(sizes, sizes)
        small = size <= _SMALL_RUN
        found = []
        for step in range(1, _SMALL_RUN):
            at = np.flatnonzero(small[:-step] & (keys[step:] == keys[:-step])) if len(keys) > step else first[:0]
            if not len(at):
                break
            at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
            found.append(np.column_stack([prints[at], prints[at + step]]))
        for a, n in zip(first[sizes > _SMALL_RUN], sizes[sizes > _SMALL_RUN]):
            found.append(np.array(_forest(prints[a : a + n], max_bits), np.uint64).reshape(-1, 2))
        pairs = np.concatenate(found).view(np.int64) if found else np.zeros((0, 2), np.int64)
        pairs = np.unique(np.sort(pairs, axis=1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 1]), pa.array(pairs[:, 0])], ["node", "other"])

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            prints = np.concatenate([prints, batch["fingerprint"].to_numpy().view(np.uint64)])
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last run may go on in the next batch
            if whole:
                yield links(keys[:whole], prints[:whole])
                keys, prints = keys[whole:], prints[whole:]
        if len(keys):
            yield links(keys, prints)

    return kernel


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``node`` > ``other`` that connect all fingerprints at most ``max_bits`` apart (up to 5)."""
    if not 0 <= max_bits <= 5:
        raise ValueError("two halves with balls of radius one find distances from 0 to 5")
    low, high = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("fingerprint", 32)
    entries = (
        prints.select("fingerprint")
        .distinct()
        .select("fingerprint", F.explode(F.array(low, high.bitwiseOR(F.lit(1 << 32)))).alias("half"))
        .select("fingerprint", "half", F.explode(F.array(*[F.lit(flip).cast("long") for flip in (0, *(1 << k for k in range(32)))])).alias("flip"))
        .select(F.col("half").bitwiseXOR(F.col("flip")).alias("key"), "fingerprint")
    )
    return run_batches(entries.repartition("key").sortWithinPartitions("key"), _link_runs(max_bits), "node long, other long").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its component, ``root``, for every node but the roots themselves.

    Alternates two contractions until nothing changes: every node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    Links are written to the shared folder after each round.

    A node with very many links would gather in one task.  At most HUBS nodes
    can hold more than one link in HUBS, so the smallest neighbours of these
    are broadcast and their links stay where they are.
    """

    def smallest(edges: DataFrame, count: int) -> DataFrame:
        least = F.least("node", "low").alias("root")
        hubs = edges.groupBy("node").agg(F.min("other").alias("low"), F.count(F.lit(1)).alias("n")).filter(F.col("n") > max(count / HUBS, HUB_LINKS)).select("node", least)
        marked = edges.join(F.broadcast(hubs), "node", "left")
        few = marked.filter("root is null").select("node", "other", F.least("node", F.min("other").over(Window.partitionBy("node"))).alias("root"))
        return marked.filter("root is not null").select("node", "other", "root").unionByName(few)

    edges, state = store(links, "links"), None
    count = edges.count()
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = smallest(both, 2 * count).filter("other > node").select(F.col("other").alias("node"), F.col("root").alias("other")).distinct()
        small = smallest(large, 2 * count).select(F.explode(F.array("node", "other")).alias("node"), F.col("root").alias("other")).filter("node <> other").distinct()
        edges = store(small, "links")
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if seen == state:
            return edges.select("node", F.col("other").alias("root"))
        state, count = seen, seen[0]


def near_duplicate_groups(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``text_key``, ``fingerprint`` and the group's first member: ``first_id``, ``first_key``."""
    prints = store(fingerprints(docs), "fingerprints")
    roots = components(near_links(prints, max_bits))
    member = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    own = prints.groupBy("fingerprint").agg(F.min(member).alias("first"))
    rooted = own.join(roots, own["fingerprint"] == roots["node"], "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    groups = store(rooted.select("fingerprint", "root").join(firsts, "root").select("fingerprint", F.col("first.doc_id").alias("first_id"), F.col("first.text_key").alias("first_key")), "near-duplicates")
    return prints.join(groups, "fingerprint")


def keep_first_of_groups(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, with all its columns."""
    firsts = near_duplicate_groups(docs, max_bits).select(F.col("first_id").alias("__id"), F.col("first_key").alias("__key")).distinct()
    keyed = docs.withColumn("__text", F.xxhash64("text"))
    kept = keyed.join(firsts, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__key")), "left_semi")
    return kept.dropDuplicates(["doc_id", "__text"]).drop("__text")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document of the folder."""
    groups = near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("first_id").alias("component_id"))
