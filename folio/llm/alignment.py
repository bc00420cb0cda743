"""Cross-tokenizer alignment: which tokens of two vocabularies cover the same text.

Where tokens of both vocabularies end at the same byte, the text is cut into
groups; all tokens of a group are linked.  Most groups hold one token of each
vocabulary with the same bytes.  An array from the first vocabulary's ids to
the second's ids of equal bytes recognises these links, and the documents that
hold them are counted in vectors of vocabulary length.  Only the other links
are counted as pairs in a shuffle, once for each block of documents.

Defined results: a text that is null, empty or not reproduced byte for byte by
both vocabularies has no tokens, and its counts are zero; repeated rows are
documents of their own; an empty table gives an empty result; further columns
are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.common import run_batches, whole_texts
from folio.llm.tallies import SENT, block_totals, ranged, received_keys, received_totals, sent_rows
from folio.llm.tokens import ByteTokenizer, tokenizer_file
from folio.session import ship_code, store

FIRST, SECOND = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: Bytes of text in a block, bytes aligned at once, and links written out at once.
BLOCK_BYTES, RUN_BYTES, MOST_LINKS = 8 << 20, 1 << 20, 1 << 21
#: Bytes of text whose pairs one task adds up.
RANGE_BYTES = 16 << 20

_SPREAD, _LOW = np.uint64(0x9E3779B1), np.uint64(0xFFFFFFFF)

_ENCODED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, same binary, same_n binary, other binary, other_n binary"


class PieceTokenizer:
    """Encoder of a SentencePiece model, with each id's bytes; byte pieces stand for one byte."""

    def __init__(self, model: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self._model.get_piece_size())
        self.pieces = [bytes([int(self._model.id_to_piece(k)[3:-1], 16)]) if self._model.is_byte(k) else self._model.id_to_piece(k).replace("▁", " ").encode() for k in ids]

    def __call__(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text, num_threads=1), np.int64)


class Aligner:
    """Groups and links between the tokens of both vocabularies."""

    def __init__(self, first: bytes, second: bytes) -> None:
        self.first, self.second = ByteTokenizer(first), PieceTokenizer(second)
        self.tables = [self.first.pieces, self.second.pieces]
        self.sizes = [np.array(list(map(len, pieces))) for pieces in self.tables]
        place = {piece: k for k, piece in reversed(list(enumerate(self.second.pieces)))}
        if len(self.first.pieces) * len(self.second.pieces) > 1 << 32:
            raise ValueError("pairs of ids must fit 32 bits")
        self.same = np.array([place.get(piece, -1) for piece in self.first.pieces])
        self.written = np.array([b"%d%c" % (k, mark) for pieces, marks in zip(self.tables, (b",|", b",;")) for mark in marks for k in range(len(pieces))], object)

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both vocabularies, or None if there are none; see the module text."""
        if not text:
            return None
        whole = " " + text
        found = self.first.plain(whole), self.second(text)
        raw = whole.encode()
        return found if all(b"".join(map(pieces.__getitem__, ids.tolist())) == raw for pieces, ids in zip(self.tables, found)) else None

    def align(self, tokens: list[tuple[np.ndarray, np.ndarray] | None]) -> list[tuple]:
        """One row of the encoded table for each document; all documents are laid end to end."""
        none = np.zeros(0, np.int64)
        pairs = [own or (none, none) for own in tokens]
        ids = [np.concatenate([own[side] for own in pairs]) for side in (0, 1)]
        counts = [np.array([len(own[side]) for own in pairs]) for side in (0, 1)]
        ends = [np.cumsum(size[own]) for size, own in zip(self.sizes, ids)]
        common = np.intersect1d(*ends, assume_unique=True)
        group = [np.searchsorted(common, own) for own in ends]
        held = [np.bincount(own, minlength=len(common)) for own in group]
        starts = [np.cumsum(own) - own for own in held]
        document = np.repeat(np.arange(len(pairs)), counts[0])[starts[0]] if len(common) else none

        single = (held[0] == 1) & (held[1] == 1)
        a, b = ids[0][starts[0][single]], ids[1][starts[1][single]]
        exact = self.same[a] == b
        links = [(document[single][exact], a[exact], b[exact], np.ones(int(exact.sum()), np.int64))]
        single[np.flatnonzero(single)[exact]] = False
        links += self._irregular(np.flatnonzero(single | (held[0] != 1) | (held[1] != 1)), document, ids, starts, held)
        owner, a, b, weight = (np.concatenate([part[k] for part in links]) for k in range(4))

        exact = self.same[a] == b
        columns = []
        for chosen, codes in ((exact, a), (~exact, a * len(self.second.pieces) + b)):
            keys, place = np.unique(owner[chosen] << 32 | codes[chosen], return_inverse=True)
            uses = np.bincount(place, weight[chosen], len(keys)).astype("<u8")
            cuts = np.searchsorted(keys >> 32, np.arange(len(pairs) + 1))
            codes = (keys & 0xFFFFFFFF).astype("<u4")
            columns += [[part[x:y].tobytes() for x, y in zip(cuts, cuts[1:])] for part in (codes, uses)]
        n_links = np.bincount(document, held[0] * held[1], len(pairs)).astype(np.int64)
        n_groups = np.bincount(document, minlength=len(pairs))
        digests = self._digests(ids, group, starts, held, counts)
        return list(zip(counts[0].tolist(), counts[1].tolist(), n_groups.tolist(), n_links.tolist(), digests, *columns))

    def _irregular(self, groups: np.ndarray, document: np.ndarray, ids: list, starts: list, held: list) -> Iterator[tuple]:
        """All links within the given groups: document, both ids and the number of such links."""
        links = held[0][groups] * held[1][groups]
        for k in np.flatnonzero(links > MOST_LINKS):  # one very long group: link its distinct ids
            own = [np.unique(ids[side][starts[side][groups[k]] :][: held[side][groups[k]]], return_counts=True) for side in (0, 1)]
            (a, n), (b, m) = own
            for one, uses in zip(a, n):
                yield np.full(len(b), document[groups[k]]), np.full(len(b), one), b, uses * m
        groups, links = groups[links <= MOST_LINKS], links[links <= MOST_LINKS]
        run = np.cumsum(links) // MOST_LINKS
        for first, last in zip(*(lambda cuts: (cuts[:-1], cuts[1:]))(np.searchsorted(run, np.arange(run[-1] + 2)) if len(run) else [0])):
            own, size = groups[first:last], links[first:last]
            owner = np.repeat(own, size)
            step = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
            row, column = np.divmod(step, held[1][owner])
            yield document[owner], ids[0][starts[0][owner] + row], ids[1][starts[1][owner] + column], np.ones(len(owner), np.int64)

    def _digests(self, ids: list, group: list, starts: list, held: list, counts: list) -> list[str]:
        """SHA-256 of each document's groups written as ``a1,a2|b1;a3|b2,b3``."""
        size, after = [len(pieces) for pieces in self.tables], [starts[0] + held[0] - 1, starts[1] + held[1] - 1]
        order = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        for side, offset in ((0, 0), (1, 2 * size[0])):
            closes = np.zeros(len(ids[side]), bool)
            closes[after[side]] = True
            others = starts[1][group[0]] if side == 0 else (starts[0] + held[0])[group[1]]
            order[np.arange(len(ids[side])) + others] = ids[side] + offset + closes * size[side]
        digests, start = [], 0
        for n in (counts[0] + counts[1]).tolist():
            line = b"".join(self.written[order[start : start + n]].tolist())[:-1]
            digests.append(hashlib.sha256(line).hexdigest() if n else "")
            start += n
        return digests


def encode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id``, ``block`` and, for each document, its counts, digest and distinct links with their numbers."""
    files = docs.sparkSession.sparkContext.broadcast([tokenizer_file(name, tokenizer_dir) for name in (FIRST, SECOND)])
    kinds = [*[pa.int64()] * 4, pa.string(), *[pa.binary()] * 4]

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block, size = Aligner(*files.value), TaskContext.get().partitionId() << 40, 0
        for batch in batches:
            first, tokens, run = 0, [], 0
            for place, raw in enumerate(batch["text"], 1):
                text = raw.as_py()
                tokens.append(aligner.tokens(text.decode("utf-8", "replace")))
                run += len(text)
                if run >= RUN_BYTES or place == batch.num_rows:
                    rows = aligner.align(tokens)
                    columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
                    yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(rows)), pa.array(np.full(len(rows), block)), *columns], names)
                    size += run
                    first, tokens, run = place, [], 0
                    if size >= BLOCK_BYTES:
                        block, size = block + 1, 0

    names = ["doc_id", "block", *(column.split()[0] for column in _ENCODED.split(", "))]
    return run_batches(whole_texts(docs), kernel, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, block long, {_ENCODED}")


def _numbers(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All numbers packed in a column of bytes, and how many each row has."""
    parts = [np.frombuffer(raw.as_py(), kind) for raw in column]
    return np.concatenate(parts) if parts else np.zeros(0, kind), np.array(list(map(len, parts)), np.int64)


def _same_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that hold each link of equal bytes, as one vector for a partition."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        found = np.bincount(_numbers(batch["same"], "<u4")[0], minlength=len(total))
        found[: len(total)] += total
        total = found
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["a", "n"])


def _pair_keys(codes: np.ndarray, ranges: int) -> np.ndarray:
    codes = codes.astype(np.uint64)
    return ranged(codes * _SPREAD & _LOW, codes, ranges)


def _send(ranges: int):
    """Kernel: the other links of each block, with the number of documents that hold them."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch["block"].to_numpy()
            for block in np.unique(blocks).tolist():
                codes, _ = _numbers(batch["other"].filter(pa.array(blocks == block)), "<u4")
                if len(codes):
                    yield sent_rows(block, *np.unique(_pair_keys(codes, ranges), return_counts=True))

    return kernel


def _largest(width: int):
    """Kernel: the highest count of each first id among the other links."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, int] = {}
        for batch in batches:
            answers = pa.Table.from_batches([batch])
            a, totals = ((received_keys(answers) & _LOW) // np.uint64(width)).astype(np.int64), received_totals(answers)
            most = np.zeros(int(a.max(initial=-1)) + 1, np.int64)
            np.maximum.at(most, a, totals)
            for one in np.flatnonzero(most).tolist():
                best[one] = max(best.get(one, 0), int(most[one]))
        yield pa.RecordBatch.from_arrays([pa.array(list(best), pa.int64()), pa.array(list(best.values()), pa.int64())], ["a", "n"])

    return kernel


def _vector(rows: pa.Table, size: int) -> np.ndarray:
    found = np.zeros(size, np.int64)
    found[rows["a"].to_numpy()] = rows["n"].to_numpy()
    return found


def align_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token, group and link counts of every document; ``n_best`` and ``count_sum`` weigh links by their documents."""
    spark = docs.sparkSession
    aligner = Aligner(*(tokenizer_file(name, tokenizer_dir) for name in (FIRST, SECOND)))
    n_first, n_second = map(len, aligner.tables)
    encoded = store(encode(docs, tokenizer_dir), "aligned")

    same = _vector(run_batches(encoded.select("same"), _same_documents, "a long, n long").groupBy("a").agg(F.sum("n").alias("n")).toArrow(), n_first)
    size = encoded.agg(F.coalesce(F.sum(F.length("other")), F.lit(0))).first()[0]
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // RANGE_BYTES))
    pairs = store(block_totals(run_batches(encoded.select("block", "other"), _send(ranges), SENT)), "aligned-pairs")
    others = run_batches(pairs.select("range", "keys", "totals"), _largest(n_second), "a long, n long").groupBy("a").agg(F.max("n").alias("n")).toArrow()
    vectors = spark.sparkContext.broadcast((same, np.maximum(same, _vector(others, n_first))))  # as long as the vocabulary

    def weigh(rows: pa.Table, totals: pa.Table) -> pa.Table:
        same, best = vectors.value
        keys, first = np.unique(received_keys(totals), return_index=True)
        counts = received_totals(totals)[first]
        sums = np.zeros((2, len(rows)), np.int64)
        for kind in ("same", "other"):
            codes, held = _numbers(rows[kind], "<u4")
            uses = _numbers(rows[f"{kind}_n"], "<u8")[0].astype(np.int64)
            if kind == "same":
                a, count = codes, same[codes]
            else:
                a, count = codes // np.uint32(n_second), counts[np.searchsorted(keys, _pair_keys(codes, ranges))]
            running = np.append(0, np.cumsum(held))
            for row, values in enumerate((uses * (count == best[a]), uses * count)):
                sums[row] += np.diff(np.append(0, np.cumsum(values))[running])
        return rows.select(names).append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1])).append_column("groups_sha256", rows["groups_sha256"])

    ship_code()
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return encoded.groupBy("block").cogroup(pairs.groupBy("block")).applyInArrow(weigh, schema)


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align both vocabularies over every document of the folder."""
    return align_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
