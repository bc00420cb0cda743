"""Exact nearest-neighbour search and pair scoring over dense and sparse vectors.

An exact search has no index to prune with, so every query must meet every
candidate.  The work is blocked: queries and candidates are hashed into
blocks, each query row is copied to every candidate block and each candidate
row to every query block, and one Arrow call per block pair scores its pairs
with NumPy, one query at a time.  Scores of single precision, with a bound for
their errors, leave a few candidates, whose scores are then computed exactly.  Blocks are large, so rows are copied only a
few times: what is shuffled are vectors, never pairs.  For neighbour lists a
call returns the k best per query, and a final window keeps the best over all
blocks (a partial ``WindowGroupLimit`` runs before that shuffle).  No task ever
holds more than two blocks, and nothing is collected to the driver.  Because
every candidate is scored, zero-score candidates take part in the ranking with
no padding step.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions import vectors as vec_fn
from folio.operators.ranking import asc_score, desc_score, top_k
from folio.session import ship_code

#: Most vectors of a block, and most values of its vectors together.
DEFAULT_BLOCK_ROWS = 65_536
BLOCK_VALUES = 8_000_000
#: Blocks are cut further, to keep all cores busy: up to so many block pairs, each with at least so many scores.
_LEAST_PAIRS, _LEAST_SCORES = 32, 16_000_000
#: Candidates of a block that is cut no further: with fewer, the steps that each query needs would outweigh its scores.
_LEAST_CANDIDATES = 32_768
#: Scores computed in one step, and result rows sent on together.
_STEP_VALUES, _SEND_ROWS = 4_000_000, 200_000
#: Scores of a query, at least, from which the bound of its shortlist is taken.
_SAMPLE = 4096
#: A dimension is multiplied densely if it occurs in more than this share of all pairs; most values of a dense matrix.
_DENSE_SHARE, _DENSE_VALUES = 0.008, 16_000_000


@dataclass
class _Block:
    """The queries and the candidates of a block pair; candidates are in the order of their ids.

    The candidates that share query i's id are those from ``own[i]`` to ``own_end[i]``.
    """

    queries: pa.Table
    candidates: pa.Table
    own: np.ndarray
    own_end: np.ndarray


def _column(table: pa.Table, name: str) -> pa.Array:
    return table.column(name).combine_chunks()


def _read_block(batches: Iterator[pa.RecordBatch]) -> _Block | None:
    table = pa.Table.from_batches(list(batches))
    queries, candidates = (table.filter(pc.equal(table["_side"], side)) for side in (0, 1))
    if not len(queries) or not len(candidates):
        return None
    candidates = candidates.take(pc.sort_indices(candidates["id"]))
    ids = _column(candidates, "id").dictionary_encode()
    codes = ids.indices.to_numpy(zero_copy_only=False)
    wanted = pc.fill_null(pc.index_in(_column(queries, "id"), value_set=ids.dictionary), -1).to_numpy(zero_copy_only=False)
    return _Block(queries, candidates, np.searchsorted(codes, wanted, "left"), np.searchsorted(codes, wanted, "right"))


def _kind(*norms: np.ndarray) -> type:
    """The precision that finds the candidates of a shortlist; vectors too large, too uneven in length or not finite need the higher one."""
    longest = max(n.max(initial=0.0) for n in norms)
    return np.float32 if longest < 1e30 and longest <= 1e3 * np.median(norms[-1]) else np.float64


def _shortlist(scores: np.ndarray, k: int, slack: float) -> np.ndarray:
    """Positions of all scores that can be among the k largest once they are rounded or computed more exactly.

    The k-th largest of every n-th score is no more than the k-th largest of
    all, and much cheaper to find; the few scores above it are then cut again.
    """

    def above(values: np.ndarray, some: np.ndarray) -> np.ndarray:
        if len(some) < k:
            return np.flatnonzero(values > -np.inf)
        bound = float(np.partition(some, len(some) - k)[len(some) - k]) - slack
        return np.flatnonzero(values > np.nextafter(values.dtype.type(bound), values.dtype.type(-np.inf)))

    chosen = above(scores, scores[:: max(1, len(scores) // max(_SAMPLE, 32 * k))])
    return chosen[above(scores[chosen], scores[chosen])]


def _largest(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k largest scores, rounded to 6 decimals; the first positions win ties."""
    if len(scores) <= k:
        return np.arange(len(scores))
    rounded = np.round(scores, 6)
    last = np.partition(rounded, len(rounded) - k)[len(rounded) - k]
    above = np.flatnonzero(rounded > last)
    return np.concatenate([above, np.flatnonzero(rounded == last)[: k - len(above)]])


def _send(block: _Block, found: Iterator[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Result rows of ``(query, candidates, scores)`` items, in batches of bounded size."""
    qids, cids = _column(block.queries, "id"), _column(block.candidates, "id")

    def batch(items: list) -> pa.RecordBatch:
        rows = np.repeat([q for q, _, _ in items], [len(c) for _, c, _ in items])
        columns = [qids.take(pa.array(rows)), cids.take(pa.array(np.concatenate([c for _, c, _ in items]))), pa.array(np.concatenate([s for _, _, s in items]))]
        return pa.RecordBatch.from_arrays(columns, ["qid", "cid", "score"])

    items, size = [], 0
    for item in found:
        items.append(item)
        size += len(item[1])
        if size >= _SEND_ROWS:
            yield batch(items)
            items, size = [], 0
    if size:
        yield batch(items)


def _nearest_dense(k: int, exclude_self: bool):
    """The k smallest squared L2 distances of each query.

    A matrix product gives all distances up to rounding errors; those that can
    be among the k smallest are computed again from the differences.
    """

    def matrix(table: pa.Table) -> np.ndarray:
        return _column(table, "vec").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(table), -1)

    def search(block: _Block) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        queries, candidates = matrix(block.queries), matrix(block.candidates)
        norms = np.einsum("ij,ij->i", candidates, candidates)
        own_norms = np.einsum("ij,ij->i", queries, queries)
        kind = _kind(own_norms, norms)
        errors = 8 * (queries.shape[1] + 2) * np.finfo(kind).eps * (own_norms + np.nan_to_num(norms).max())
        # One more dimension takes off the candidates' norms.
        left = np.column_stack([2 * queries, np.full(len(queries), -1.0)]).astype(kind)
        right = np.column_stack([candidates, norms]).astype(kind).T
        step = max(1, _STEP_VALUES // len(candidates))
        for start in range(0, len(queries), step):
            for i, scores in enumerate(left[start : start + step] @ right, start):
                if kind is np.float64:
                    scores[np.isnan(scores)] = -np.finfo(kind).max
                if exclude_self:
                    scores[block.own[i] : block.own_end[i]] = -np.inf
                chosen = _shortlist(scores, k, 2e-6 + np.nan_to_num(errors[i]))
                distances = ((candidates[chosen] - queries[i]) ** 2).sum(axis=1)
                best = _largest(np.nan_to_num(-distances, nan=-np.finfo(np.float64).max), k)
                yield i, chosen[best], distances[best]

    return search


def _split_frequent(own_codes: np.ndarray, other_codes: np.ndarray, shape: tuple[int, int], n_dims: int) -> np.ndarray:
    """For each dimension its row in a dense matrix, or -1: those that many vectors on both sides use are cheaper as a matrix product."""
    shares = np.bincount(own_codes, minlength=n_dims) / shape[0] * np.bincount(other_codes, minlength=n_dims) / shape[1]
    frequent = np.flatnonzero(shares > _DENSE_SHARE)
    frequent = frequent[np.argsort(-shares[frequent], kind="stable")][: max(1, _DENSE_VALUES // max(shape))]
    slots = np.full(n_dims, -1)
    slots[frequent] = np.arange(len(frequent))
    return slots


class _Sparse:
    """The sparse vectors of a block pair, with dimensions numbered from 0; cosines are products of vectors of length 1."""

    def __init__(self, block: _Block, measure: str):
        sides = (block.queries, block.candidates)
        sizes = [pc.list_value_length(_column(t, "idx")).to_numpy(zero_copy_only=False) for t in sides]
        self.n_own, self.n_other = map(len, sides)
        self.own_rows, self.other_rows = (np.repeat(np.arange(len(n)), n) for n in sizes)
        self.own, self.other = (_column(t, "val").flatten().to_numpy(zero_copy_only=False) for t in sides)
        dims = pa.chunked_array([_column(t, "idx").flatten() for t in sides]).combine_chunks().dictionary_encode()
        codes, self.n_dims = dims.indices.to_numpy(zero_copy_only=False), len(dims.dictionary)
        self.own_codes, self.other_codes = codes[: len(self.own)], codes[len(self.own) :]
        self.own_norms, self.norms = self._norms()
        if measure == "cosine":
            self.own = self.own / np.sqrt(np.where(self.own_norms > 0, self.own_norms, 1.0))[self.own_rows]
            self.other = self.other / np.sqrt(np.where(self.norms > 0, self.norms, 1.0))[self.other_rows]
            self.own_norms, self.norms = self._norms()
        self.bounds, self.other_bounds = (np.concatenate([[0], np.cumsum(n)]) for n in sizes)
        self.most_values = int(sizes[0].max(initial=0))

    def _norms(self) -> tuple[np.ndarray, np.ndarray]:
        return np.bincount(self.own_rows, self.own**2, minlength=self.n_own), np.bincount(self.other_rows, self.other**2, minlength=self.n_other)

    def products(self, kind: type) -> Iterator[tuple[int, np.ndarray]]:
        """Each query's inner products with all candidates.

        The candidates' values are sorted by dimension, so that a query adds up
        the lists of its own dimensions only; frequent dimensions are
        multiplied as dense matrices.
        """
        slots = _split_frequent(self.own_codes, self.other_codes, (self.n_own, self.n_other), self.n_dims)
        n_slots = int(slots.max(initial=-1)) + 1
        own_dense, other_dense = np.zeros((self.n_own, n_slots), kind), np.zeros((n_slots, self.n_other), kind)
        dense = slots[self.own_codes] >= 0
        own_dense[self.own_rows[dense], slots[self.own_codes[dense]]] = self.own[dense]
        own_rows, own_codes, own = self.own_rows[~dense], self.own_codes[~dense], self.own[~dense]
        dense = slots[self.other_codes] >= 0
        other_dense[slots[self.other_codes[dense]], self.other_rows[dense]] = self.other[dense]
        other_rows, other_codes, other = self.other_rows[~dense], self.other_codes[~dense], self.other[~dense]
        order = np.argsort(other_codes, kind="stable")
        other_rows, other = other_rows[order], other[order]
        lengths = np.bincount(other_codes, minlength=self.n_dims)
        starts = np.cumsum(lengths) - lengths

        # Matrix products take many queries at a time; the lists are added up query by query, in the processor's cache.
        bounds = np.searchsorted(own_rows, np.arange(self.n_own + 1))
        step = max(1, _STEP_VALUES // self.n_other)
        for first in range(0, self.n_own, step):
            for i, row in enumerate(own_dense[first : first + step] @ other_dense, first):
                mine = slice(bounds[i], bounds[i + 1])
                n = lengths[own_codes[mine]]
                if n.any():
                    lists = [slice(start, start + size) for start, size in zip(starts[own_codes[mine]].tolist(), n.tolist())]
                    rows, values = (np.concatenate([column[entries] for entries in lists]) for column in (other_rows, other))
                    row += np.bincount(rows, values * np.repeat(own[mine], n), minlength=self.n_other).astype(kind, copy=False)
                yield i, row

    def exact(self, i: int, chosen: np.ndarray) -> np.ndarray:
        """The products of query i with the ``chosen`` candidates in full precision."""
        mine = slice(self.bounds[i], self.bounds[i + 1])
        weights = np.zeros(self.n_dims)
        weights[self.own_codes[mine]] = self.own[mine]
        sizes = self.other_bounds[chosen + 1] - self.other_bounds[chosen]
        ends = np.cumsum(sizes)
        entries = np.arange(sizes.sum()) + np.repeat(self.other_bounds[chosen] - ends + sizes, sizes)
        return np.bincount(np.repeat(np.arange(len(chosen)), sizes), weights[self.other_codes[entries]] * self.other[entries], minlength=len(chosen))


def _nearest_sparse(k: int, exclude_self: bool, measure: str):
    """The k largest scores of each query; distances have a minus sign, so that near vectors have the largest scores.

    Products of low precision name the candidates that can be among the k
    best; only their scores are computed exactly.
    """

    def search(block: _Block) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        vectors = _Sparse(block, measure)
        own_norms, norms = vectors.own_norms, vectors.norms
        kind = _kind(own_norms, norms)
        lengths = np.sqrt(own_norms), math.sqrt(norms.max())
        errors = 4 * (vectors.most_values + 4) * np.finfo(kind).eps * lengths[0] * lengths[1]
        half_norms = (norms / 2).astype(kind)
        for i, scores in vectors.products(kind):
            slack = 2e-6 + errors[i]
            if measure == "euclidean":
                scores -= half_norms
                slack = 4e-6 * (1 + lengths[0][i] + lengths[1]) + errors[i] + 4 * np.finfo(kind).eps * norms.max()
            if exclude_self:
                scores[block.own[i] : block.own_end[i]] = -np.inf
            chosen = _shortlist(scores, k, slack)
            found = vectors.exact(i, chosen)
            if measure == "euclidean":
                found = -np.sqrt(np.maximum(own_norms[i] + norms[chosen] - 2 * found, 0.0))
            best = _largest(found, k)
            yield i, chosen[best], found[best]

    return search


def _positive_sparse(measure: str):
    """All scores above zero, but those of a vector with itself."""

    def search(block: _Block) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for i, scores in _Sparse(block, measure).products(np.float64):
            scores[block.own[i] : block.own_end[i]] = 0.0
            chosen = np.flatnonzero(scores > 0)
            yield i, chosen, scores[chosen]

    return search


def _size(df: DataFrame, col: str) -> tuple[int, int]:
    """Rows of ``df`` and the values of all its vectors."""
    rows, values = df.agg(F.count(F.lit(1)), F.sum(F.size(col))).first()
    return rows, max(values or 0, 0)


def _blocks(queries: tuple[int, int], candidates: tuple[int, int], block_rows: int, k: int) -> tuple[int, int]:
    """Blocks of queries and of candidates with which the least data is sent.

    Each query is sent once for every block of candidates, which returns k
    results of about three values; each candidate once for every block of queries.
    """
    least_q, least_c = (max(1, math.ceil(rows / block_rows), math.ceil(values / BLOCK_VALUES)) for rows, values in (queries, candidates))
    n_pairs = min(_LEAST_PAIRS, queries[0] * candidates[0] // _LEAST_SCORES)
    layouts = [(max(least_q, math.ceil(n_pairs / c)), c) for c in range(least_c, max(least_c, min(n_pairs, candidates[0] // _LEAST_CANDIDATES)) + 1)]
    return min(layouts, key=lambda n: n[1] * (queries[1] + 3 * k * queries[0]) + n[0] * candidates[1])


def _search(queries: DataFrame, candidates: DataFrame, query_id: str, cand_id: str, cols: list[str], block_rows: int, search: Callable, k: int = 0) -> DataFrame:
    """``(qid, cid, score)`` rows that ``search`` finds in the block pairs, at most ``k`` for each query of a pair if given."""
    ship_code()
    bq, bc = _blocks(_size(queries, cols[0]), _size(candidates, cols[0]), block_rows, k)
    q = queries.select(
        F.lit(0).alias("_side"),
        F.col(query_id).alias("id"),
        *cols,
        F.pmod(F.xxhash64(query_id), F.lit(bq)).cast("int").alias("_qb"),
        F.explode(F.sequence(F.lit(0), F.lit(bc - 1))).alias("_cb"),
    )
    c = candidates.select(
        F.lit(1).alias("_side"),
        F.col(cand_id).alias("id"),
        *cols,
        F.explode(F.sequence(F.lit(0), F.lit(bq - 1))).alias("_qb"),
        F.pmod(F.xxhash64(cand_id), F.lit(bc)).cast("int").alias("_cb"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _read_block(batches)
        if block is not None:
            yield from _send(block, search(block))

    id_type = q.schema["id"].dataType.simpleString()
    # One task for each pair: hashed pairs would meet in some tasks and leave others idle.
    pairs = q.unionByName(c).withColumn("_pair", F.col("_qb") * bc + F.col("_cb")).repartitionById(bq * bc, "_pair")
    return pairs.groupBy("_pair").applyInArrow(run, f"qid {id_type}, cid {id_type}, score double")


def knn(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_id: str,
    cand_id: str,
    vec: str = "embedding",
    exclude_self: bool = False,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Exact k nearest candidates per query by squared L2 distance.

    Ranking: distance rounded to 6 decimals ascending, ties by candidate id.
    ``exclude_self`` drops candidates whose id equals the query id.  Returns
    ``(query_id, rank, cand_id, distance)``.
    """
    sides = queries.select(query_id, F.col(vec).alias("vec")), candidates.select(cand_id, F.col(vec).alias("vec"))
    local = _search(*sides, query_id, cand_id, ["vec"], block_rows, _nearest_dense(k, exclude_self), k)
    ranked = top_k(local, "qid", [asc_score("score"), F.col("cid").asc()], k)
    return ranked.select(F.col("qid").alias(query_id), "rank", F.col("cid").alias(cand_id), F.col("score").alias("distance"))


def sparse_topk(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_id: str,
    cand_id: str,
    exclude_self: bool = False,
    measure: str = "product",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Exact top-k candidates per query by a score of sparse vectors.

    Vectors are columns ``idx`` (an array of dimensions, numbers or names) and
    ``val array<double>``.  ``measure`` is ``product``, ``cosine`` (0 for an
    empty vector) or ``euclidean`` (distances with a minus sign).  Every candidate
    is scored, zero scores included; ranking is score rounded to 6 decimals
    descending, ties by candidate id.  Returns ``(query_id, rank, cand_id, score)``.
    """
    local = _search(queries, candidates, query_id, cand_id, ["idx", "val"], block_rows, _nearest_sparse(k, exclude_self, measure), k)
    ranked = top_k(local, "qid", [desc_score("score"), F.col("cid").asc()], k)
    return ranked.select(F.col("qid").alias(query_id), "rank", F.col("cid").alias(cand_id), "score")


def sparse_pairs(vectors: DataFrame, id_col: str, other_col: str, measure: str = "cosine", block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """All ordered pairs of different vectors with a score above zero, as ``(id_col, other_col, score)``."""
    found = _search(vectors, vectors, id_col, id_col, ["idx", "val"], block_rows, _positive_sparse(measure))
    return found.select(F.col("qid").alias(id_col), F.col("cid").alias(other_col), "score")


def similar_by_embedding(vectors: DataFrame, k: int = 10, dim: int = 64, block_rows: int = DEFAULT_BLOCK_ROWS, seeds: DataFrame | None = None) -> DataFrame:
    """For every stored vector, or those of ``seeds``, the k nearest other books; score 1 / (1 + squared distance)."""
    conformed = vectors.select("book_id", vec_fn.conform("embedding", dim).alias("embedding"))
    queries = conformed if seeds is None else conformed.join(seeds.select("book_id"), "book_id", "left_semi")
    res = knn(
        queries.withColumnRenamed("book_id", "qid_"),
        conformed.withColumnRenamed("book_id", "cid_"),
        k,
        "qid_",
        "cid_",
        exclude_self=True,
        block_rows=block_rows,
    )
    return res.select(
        F.col("qid_").alias("book_id"),
        "rank",
        F.col("cid_").alias("other_book_id"),
        "distance",
        (F.lit(1.0) / (F.lit(1.0) + F.col("distance"))).alias("similarity_score"),
    )


def vector_search(queries: DataFrame, vectors: DataFrame, k: int = 10, dim: int = 64, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Exact nearest stored vectors to outside query vectors ``(request_id, embedding)``; no self-exclusion."""
    cands = vectors.select(F.col("book_id").alias("cid_"), vec_fn.conform("embedding", dim).alias("embedding"))
    qs = queries.select(F.col("request_id").alias("qid_"), vec_fn.conform("embedding", dim).alias("embedding"))
    res = knn(qs, cands, k, "qid_", "cid_", block_rows=block_rows)
    return res.select(F.col("qid_").alias("request_id"), "rank", F.col("cid_").alias("book_id"), "distance")


def score_vector_pairs(pairs: DataFrame, vectors: DataFrame, dim: int = 64) -> DataFrame:
    """Cosine of stored vectors for ``(request_id, book_id, other_book_id)`` pairs; null when not found."""
    va = vectors.select(F.col("book_id"), vec_fn.conform("embedding", dim).alias("_va"))
    vb = vectors.select(F.col("book_id").alias("other_book_id"), vec_fn.conform("embedding", dim).alias("_vb"))
    joined = pairs.join(va, "book_id", "left").join(vb, "other_book_id", "left")
    found = F.col("_va").isNotNull() & F.col("_vb").isNotNull()
    return joined.select("request_id", found.alias("found"), F.when(found, vec_fn.cosine("_va", "_vb")).alias("similarity"))
