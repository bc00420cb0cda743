"""Document fingerprints: SimHash with weighted terms, and search by permuted block tables.

Each pair of neighbouring words is a term.  Its 64-bit hash votes on 64
signed bits, with the words' length as weight, since long words are rare and
say more.  Similar texts get fingerprints that differ in few bits.

The search cuts fingerprints into blocks, two more than the radius, so that
any two within the radius agree in at least two blocks.  One table per pair
of blocks, keyed by those blocks' bits, finds them all; whole distances are
verified in the join.  A fixed share of the documents is searched among all.

Everything runs as DataFrame expressions.  Two bit counts share one 64-bit
sum, so a document's votes take 32 ordinary sums with map-side aggregation.

Defined results: a null text is empty; texts without words have fingerprint
zero; repeated rows follow each other in id order and are reported once each;
rows without an id come first; an empty table gives an empty result; further
columns are ignored.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.llm.common import WHITE
from folio.session import store

#: Longest word length, in bytes, that adds to a term's weight.
MAX_WORD_WEIGHT = 16
#: Documents per range when texts are brought next to their successors, and the largest number of ranges.
#: At 40 billion documents a range holds 1.5 GB of text, which its task sorts with spilling.
RANGE_ROWS, MAX_RANGES = 2000, 1 << 16
#: Documents whose id is divisible by this are searched among all, up to so many differing bits.
SEARCH_EVERY, RADIUS = 20, 3
_LANES = 0x0000000100000001


def _terms(text: Column) -> Column:
    """Structs of each word and its successor; the last word stands alone."""
    words = F.split(F.lower(text), WHITE + "+")
    return F.arrays_zip(words.alias("a"), F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))).alias("b"))


def text_fingerprints(rows: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` (which must tell rows apart) and the ``fingerprint`` of each row's text, as a signed long."""
    terms = rows.select(*keys, F.explode(_terms(F.coalesce(F.col(text), F.lit("")))).alias("term"))
    sizes = [F.least(F.coalesce(F.octet_length(word), F.lit(0)), F.lit(MAX_WORD_WEIGHT)) for word in ("term.a", "term.b")]
    votes = terms.select(*keys, F.xxhash64("term.a", "term.b").alias("hash"), (sizes[0] + sizes[1]).cast("long").alias("weight"))
    lanes = [F.sum(F.shiftrightunsigned("hash", bit).bitwiseAND(F.lit(_LANES)) * F.col("weight")).alias(f"lane{bit}") for bit in range(32)]
    counted = votes.groupBy(*keys).agg(F.sum("weight").alias("total"), *lanes)

    def bit(number: int) -> Column:
        lane = F.col(f"lane{number % 32}")
        count = F.shiftrightunsigned(lane, 32) if number >= 32 else lane.bitwiseAND(F.lit(0xFFFFFFFF))
        value = 1 << number if number < 63 else -(1 << 63)
        return F.when(2 * count > F.col("total"), F.lit(value)).otherwise(F.lit(0)).cast("long")

    return counted.select(*keys, reduce(lambda a, b: a.bitwiseOR(b), map(bit, range(64))).alias("fingerprint"))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(one.bitwiseXOR(other)) / 64


def search_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """All ``query`` and ``fingerprint`` pairs at most ``radius`` bits apart, each once.

    Both inputs have a ``fingerprint`` column and are reduced to distinct
    values first, so copies of a text cost nothing.
    """
    edges = [round(k * 64 / (radius + 2)) for k in range(radius + 3)]
    masks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    pairs = list(combinations(signed, 2))

    def tables(rows: DataFrame, name: str) -> DataFrame:
        entries = [F.struct(F.lit(number).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(a | b)).alias("key")) for number, (a, b) in enumerate(pairs)]
        return rows.select("fingerprint").distinct().select(F.col("fingerprint").alias(name), F.inline(F.array(*entries)))

    found = tables(queries, "query").join(tables(prints, "found"), ["table", "key"])
    difference = F.col("query").bitwiseXOR(F.col("found"))
    equal = [difference.bitwiseAND(F.lit(a | b)) == 0 for a, b in pairs]
    first = reduce(lambda rest, k: F.when(equal[k], F.lit(k)).otherwise(rest), reversed(range(len(pairs))), F.lit(-1))
    return found.filter((F.bit_count(difference) <= radius) & (F.col("table") == first)).select("query", F.col("found").alias("fingerprint"))


def _constants(values: list, kind: str) -> Column:
    """The values as one constant array, however many there are."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def _ranges(docs: DataFrame) -> list[int]:
    """Ascending ids that open ranges of about RANGE_ROWS documents; at most MAX_RANGES."""
    count = docs.count()
    parts = min(max(count // RANGE_ROWS, 1), MAX_RANGES)
    shares = _constants([k / parts for k in range(parts)], "double")
    found = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", shares, max(100_000, 20 * parts))).first()
    return sorted({found[0], *(found[1] or [])} - {None})


def with_successors(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``next_text`` in id order, with ``range``, ``place`` in it and ``extra`` rows.

    Documents are dealt into ranges of ids, so texts are shuffled once and
    sorted in parts.  The document that opens a range also closes the one
    before as an ``extra`` row; the first closes the last.
    """
    opening = _ranges(docs)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    if opening:
        step = math.isqrt(len(opening)) + 1
        kind = docs.schema["doc_id"].dataType.simpleString()
        coarse, bounds = _constants(opening[::step], kind), _constants(opening, kind)
        block = F.size(F.filter(coarse, lambda bound: bound <= F.col("doc_id"))) - 1
        inside = F.size(F.filter(F.slice(bounds, F.greatest(block, F.lit(0)) * step + 1, F.lit(step)), lambda bound: bound <= F.col("doc_id")))
        number = F.coalesce(F.greatest(block * step + inside, F.lit(1)), F.lit(1))
        texts = texts.withColumn("range", number)
        own = F.struct("range", F.lit(False).alias("extra"))
        before = F.when(F.col("range") == 1, F.lit(len(opening))).otherwise(F.col("range") - 1)
        opens = F.col("doc_id") == F.element_at(bounds, F.col("range"))
        texts = texts.select("doc_id", "text", F.inline(F.when(opens, F.array(own, F.struct(before.alias("range"), F.lit(True).alias("extra")))).otherwise(F.array(own))))
    else:
        texts = texts.withColumns({"range": F.lit(1), "extra": F.lit(False)})
    order = Window.partitionBy("range").orderBy("extra", "doc_id", "text")
    return texts.withColumns({"place": F.row_number().over(order), "next_text": F.coalesce(F.lead("text").over(order), F.lit(""))})


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and its edit: the second half replaced by the start of the next document.

    ``near_edited`` and ``near_next`` are the likeness of a document's
    fingerprint to its edit's and to the next document's.
    """
    half = F.floor(F.col("n_chars") / 2).cast("int")
    rows = with_successors(docs).withColumn("n_chars", F.length("text").cast("long"))
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")), F.substring("next_text", F.lit(1), half))
    rows = rows.withColumn("edited", edited).withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256))
    keys = ["range", "place", "extra", "doc_id", "n_chars", "edited_sha256"]
    variants = F.when(F.col("extra"), F.array("text")).otherwise(F.array("text", "edited"))
    prints = text_fingerprints(rows.select(*keys, F.posexplode(variants).alias("variant", "text")), [*keys, "variant"])
    both = prints.groupBy(*keys).agg(F.max(F.when(F.col("variant") == 0, F.col("fingerprint"))).alias("own"), F.max(F.when(F.col("variant") == 1, F.col("fingerprint"))).alias("edited"))
    follows = F.coalesce(F.lead("own").over(Window.partitionBy("range").orderBy("place")), F.lit(0).cast("long"))
    shown = {name: F.lower(F.lpad(F.hex(column), 16, "0")).alias(name) for name, column in (("fingerprint", F.col("own")), ("edited_fingerprint", F.col("edited")))}
    return (
        both.withColumn("next", follows)
        .filter(~F.col("extra"))
        .select("doc_id", "n_chars", "edited_sha256", *shown.values(), likeness(F.col("own"), F.col("edited")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"))
    )


def count_near(rows: DataFrame) -> DataFrame:
    """``rows`` with ``n_near``: how many other rows have a ``fingerprint`` (hexadecimal) at most RADIUS bits away.

    It is null for documents that are not searched, see SEARCH_EVERY.
    """
    searched = F.coalesce(F.col("doc_id") % SEARCH_EVERY == 0, F.lit(False))
    prints = rows.select(searched.alias("searched"), F.conv("fingerprint", 16, -10).cast("long").alias("fingerprint"))
    held = prints.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n"))
    near = search_fingerprints(prints.filter("searched"), prints, RADIUS).join(held, "fingerprint").groupBy("query").agg((F.sum("n") - 1).alias("n_near"))
    counts = near.select(F.lower(F.lpad(F.hex("query"), 16, "0")).alias("fingerprint"), "n_near")
    found = rows.filter(searched).join(counts, "fingerprint", "left").select(*rows.columns, "n_near")
    return found.unionByName(rows.filter(~searched).withColumn("n_near", F.lit(None).cast("long")))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the folder's documents, compared with an edited copy, the next document and, for some, all others."""
    return count_near(store(compare_with_edits(spark.read.parquet(f"{data_dir}/documents.parquet")), "fingerprints"))
