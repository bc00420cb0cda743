"""Unigram-and-bigram TF-IDF: vocabulary fitting, unit postings and text cosine.

Definition (the common unigram-and-bigram vectoriser defaults): lower-case;
tokens are maximal runs of two or more letters, digits or underscores; stop
words are removed *before* bigrams are formed, so bigrams span removed words
and field boundaries; keep terms with ``min_df ≤ df ≤ max_df × N``, then the
``max_features`` terms of largest total count (ties by term);
``idf = ln((1 + N) / (1 + df)) + 1``; each document's weights are divided by
their L2 norm.  N counts every document, empty ones included.

Documents are repartitioned by id once, before tokens are exploded, so term
counting and per-document normalisation run without further shuffles.  The
number of partitions follows the length of all texts, since a task holds the
terms of all its documents.  The vocabulary is bounded by ``max_features`` and is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from folio.operators.ranking import desc_score, largest_k, top_k
from folio.session import materialize

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
#: Characters of text whose terms one task counts.
TASK_CHARS = 2_000_000


@dataclass(frozen=True)
class Preset:
    max_features: int = 5000
    min_df: int = 2
    max_df: float = 0.8
    normalize_first: bool = False


# Three vectoriser settings: the recommendation model, the embedding fallback
# (text normalised first) and a wider feature extractor.
PRESETS = {
    "model": Preset(5000, 2, 0.8, False),
    "provider": Preset(5000, 2, 0.8, True),
    "features": Preset(10000, 1, 1.0, True),
}


def tokens(text: Column) -> Column:
    """Lower-cased tokens: maximal runs of two or more letters, digits or underscores."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def term_rows(docs: DataFrame, id_col: str, text_col: str, stop_words: Sequence[str] | None = None) -> DataFrame:
    """(id, term) rows: every kept token and every bigram of consecutive kept tokens.

    Documents are repartitioned by id once; tokens are exploded with their
    positions, stop words are dropped, and each bigram pairs a token with the
    next kept one (``lead`` over the document's positions), so bigrams span
    removed words.  The window reuses the id partitioning: no further shuffle.
    """
    chars = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    by_doc = docs.select(id_col, text_col).repartition(math.ceil((chars + 1) / TASK_CHARS), id_col)
    toks = by_doc.select(id_col, F.posexplode(tokens(F.col(text_col))).alias("_pos", "_tok"))
    if stop_words:
        toks = toks.filter(~F.col("_tok").isin(sorted(set(stop_words))))
    nxt = toks.withColumn("_next", F.lead("_tok").over(Window.partitionBy(id_col).orderBy("_pos")))
    both = nxt.select(id_col, F.explode(F.array(F.col("_tok"), F.concat(F.col("_tok"), F.lit(" "), F.col("_next")))).alias("term"))
    return both.filter(F.col("term").isNotNull())


def term_counts(docs: DataFrame, id_col: str, text_col: str, stop_words: Sequence[str] | None = None) -> DataFrame:
    """(id, term, tf) for every document; counted within the id partitioning."""
    return term_rows(docs, id_col, text_col, stop_words).groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))


def fit_vocabulary(
    docs: DataFrame,
    id_col: str = "book_id",
    text_col: str = "text",
    preset: Preset | str = "model",
    stop_words: Sequence[str] | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Vocabulary ``(term, df, total_tf, idf)`` with document-frequency limits and size cap."""
    p = PRESETS[preset] if isinstance(preset, str) else preset
    if p.normalize_first:
        from folio.functions.text import normalize_text

        docs = docs.withColumn(text_col, normalize_text(text_col))
    tc = counts if counts is not None else term_counts(docs, id_col, text_col, stop_words)
    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    stats = tc.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total_tf"))
    kept = stats.filter((F.col("df") >= p.min_df) & (F.col("df") <= F.lit(p.max_df) * n_docs))
    # A global top-k: each task keeps max_features rows, so the merge is bounded.
    capped = kept.orderBy(F.col("total_tf").desc(), F.col("term").asc()).limit(p.max_features)
    idf = F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    return capped.select("term", F.col("df").cast("bigint"), F.col("total_tf").cast("bigint"), idf.alias("idf"))


def unit_weights(counts: DataFrame, vocabulary: DataFrame, id_col: str) -> DataFrame:
    """(id, term, weight): tf × idf over vocabulary terms, L2-normalised per id.

    ``counts`` must be partitioned by ``id_col`` (as :func:`term_counts`
    leaves it) so the per-document norm needs no shuffle.  The vocabulary is
    at most ``max_features`` rows and is broadcast.
    """
    raw = counts.join(F.broadcast(vocabulary.select("term", "idf")), "term").select(
        id_col, "term", (F.col("tf") * F.col("idf")).alias("_w")
    )
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(id_col)))
    return raw.select(id_col, "term", (F.col("_w") / norm).alias("weight")).filter(F.col("weight") > 0)


@dataclass
class TfidfModel:
    vocabulary: DataFrame
    postings: DataFrame
    n_docs: Column | None = None
    _vectors: DataFrame | None = field(default=None, repr=False)

    def vectors(self, ids: DataFrame) -> DataFrame:
        """The sparse vectors of all documents (``ids`` lists them), computed by the first search and kept for the others."""
        if self._vectors is None:
            self._vectors = materialize(sparse_rows(self.postings, self.vocabulary, ids, ids.columns[0]))
        return self._vectors


def fit_transform(
    docs: DataFrame,
    id_col: str = "book_id",
    text_col: str = "text",
    preset: Preset | str = "model",
    stop_words: Sequence[str] | None = None,
) -> TfidfModel:
    """Fit the vocabulary and compute unit postings, counting terms once."""
    p = PRESETS[preset] if isinstance(preset, str) else preset
    if p.normalize_first:
        from folio.functions.text import normalize_text

        docs = docs.withColumn(text_col, normalize_text(text_col))
        p = Preset(p.max_features, p.min_df, p.max_df, False)
    counts = term_counts(docs, id_col, text_col, stop_words)
    vocab = fit_vocabulary(docs, id_col, text_col, p, stop_words, counts=counts)
    return TfidfModel(vocab, unit_weights(counts, vocab, id_col))


def transform(
    docs: DataFrame, vocabulary: DataFrame, id_col: str, text_col: str, stop_words: Sequence[str] | None = None
) -> DataFrame:
    """Unit postings of new texts over a fitted vocabulary; unknown terms are ignored."""
    return unit_weights(term_counts(docs, id_col, text_col, stop_words), vocabulary, id_col)


def smallest_ids(ids: DataFrame, col: str, n: int) -> Column:
    """The ``n`` smallest ids as an array-valued scalar subquery (a bounded global top-k)."""
    return ids.select(col).orderBy(F.col(col).asc()).limit(n).agg(F.collect_list(col)).scalar()


def sparse_rows(postings: DataFrame, vocabulary: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """One row per id with its postings as ``idx`` / ``val`` arrays over the vocabulary.

    Term indexes come from the vocabulary sorted by term (at most
    ``max_features`` rows, broadcast); ids without postings get empty arrays.
    """
    index = vocabulary.select("term", (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("_i"))
    per_id = postings.join(F.broadcast(index), "term").groupBy(id_col).agg(
        F.collect_list(F.struct("_i", "weight")).alias("_p")
    )
    full = ids.select(id_col).distinct().join(per_id, id_col, "left")
    p = F.coalesce(F.col("_p"), F.array().cast("array<struct<_i:int,weight:double>>"))
    return full.select(
        id_col,
        F.transform(p, lambda e: e["_i"]).alias("idx"),
        F.transform(p, lambda e: e["weight"]).alias("val"),
    )


def similar_by_text(
    postings: DataFrame,
    ids: DataFrame,
    k: int = 10,
    seeds: DataFrame | None = None,
    vocabulary: DataFrame | None = None,
    id_col: str = "book_id",
    other_col: str = "other_book_id",
    rows: DataFrame | None = None,
) -> DataFrame:
    """For each (seed) document, the k most similar others by cosine of unit postings.

    Every other document is a candidate, zero scores included; ``ids`` lists
    all documents (including those without postings).  The exact all-pairs
    scores come from the blocked sparse inner-product kernel.  ``rows`` are the
    documents' vectors, if a model has them already.
    """
    from folio.operators.vectors import sparse_topk

    # The sparse rows serve as both queries and candidates and are counted to
    # size the blocks: they are computed once and checkpointed.
    if rows is None:
        vocab = vocabulary if vocabulary is not None else postings.select("term").distinct()
        rows = materialize(sparse_rows(postings, vocab, ids, id_col))
    queries = rows if seeds is None else materialize(rows.join(seeds.select(F.col(seeds.columns[0]).alias(id_col)), id_col, "left_semi"))
    res = sparse_topk(queries.withColumnRenamed(id_col, "_q"), rows.withColumnRenamed(id_col, "_c"), k, "_q", "_c", exclude_self=True)
    return res.select(F.col("_q").alias(id_col), "rank", F.col("_c").alias(other_col), F.col("score").alias("similarity_score"))


def score_queries(
    query_postings: DataFrame,
    doc_postings: DataFrame,
    doc_ids: DataFrame,
    vocabulary: DataFrame,
    k: int | str = 10,
    query_col: str = "request_id",
    id_col: str = "book_id",
    queries: DataFrame | None = None,
    rows: DataFrame | None = None,
) -> DataFrame:
    """Rank documents for each query by the dot product of unit postings.

    Every document is a candidate, zero scores included.  ``queries`` lists
    every query (with its ``k`` when ``k`` names a column), including queries
    without vocabulary terms.  ``rows`` are the documents' vectors, if a model has them already.
    """
    from folio.operators.vectors import sparse_topk

    qs = queries if queries is not None else query_postings.select(query_col).distinct()
    qrows = materialize(sparse_rows(query_postings, vocabulary, qs, query_col))
    drows = rows if rows is not None else materialize(sparse_rows(doc_postings, vocabulary, doc_ids, id_col))
    limit = largest_k(qs, k) if isinstance(k, str) else k
    res = sparse_topk(qrows.withColumnRenamed(query_col, "_q"), drows.withColumnRenamed(id_col, "_c"), limit, "_q", "_c").select(
        F.col("_q").alias(query_col), "rank", F.col("_c").alias(id_col), F.col("score").alias("similarity_score")
    )
    if isinstance(k, str):
        res = res.join(qs.select(query_col, k), query_col).filter(F.col("rank") <= F.col(k)).drop(k)
    return res
