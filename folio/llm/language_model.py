"""Language-model scores from a subword lattice.

Every text is a sequence of words and one end.  A word's probability sums
over all its segmentations into vocabulary units: the whole word, if the
training texts hold it, with its discounted share, and all ways to spell it
from the pieces of an existing tokenizer.  The piece scores start from the
tokenizer's order of frequency and are re-estimated on the distinct training
words by expected counts.

Documents differ in their words, as they differ in language and subject.  So
a document's own word distribution is taken as unknown, drawn around the
corpus-wide one, and the score is the marginal probability over all such
distributions.  All probabilities sum to one over all texts.

Word counts and word scores are tables that grow with the corpus.  Documents
are dealt into blocks of bounded size; each block fetches the scores of its
own distinct words, so frequent words travel once per block and not once per
use.

Defined results: a null text is empty and scores as one end; repeated rows
are scored alike, each for itself, and all count in training; a missing
``doc_id`` counts as empty text in the choice of the fold; an empty table
gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.common import fold_of, run_batches, whole_texts
from folio.llm.lattice import Lattice, piece_keys
from folio.llm.tokens import tokenizer_file, vocabulary_pieces
from folio.session import ship_code, store

FOLDS, HELD_OUT_FOLD = 7, 2
ROUNDS = 3
#: Weight, in words, of the corpus-wide word distribution against a document's own words.
PRIOR_WORDS = 1500
VOCABULARY = "word_bpe_49k.json"
#: Text bytes of a block; a block is never less than one document.
BLOCK_BYTES = 8 << 20


def _blocks(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``held_out`` and ``block``, from a hash of the row."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(size // BLOCK_BYTES + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return whole_texts(docs, (fold_of("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).alias("block"))


def _count_words(group: pa.Table) -> pa.Table:
    """Distinct words of a block with their training count, 0 for words of held-out texts alone."""
    counts: Counter[bytes] = Counter()
    for text, held_out in zip(group["text"], group["held_out"].to_pylist()):
        words = text.as_py().lower().split()
        if held_out:
            counts.update(dict.fromkeys(words, 0))
        else:
            counts.update(words)
    block = pa.array(np.full(len(counts), group["block"][0].as_py()), pa.int64())
    return pa.table([block, pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["block", "word", "n"])


def _start(tokenizer_json: bytes) -> Lattice:
    """The whole existing vocabulary, each piece weighted by 1 / (place in the vocabulary + 100)."""
    weights = {piece: 1 / (number + 100) for piece, number in vocabulary_pieces(tokenizer_json).items()}
    keys = piece_keys(weights)
    order = np.argsort(keys)
    return Lattice(keys[order], np.array(list(weights.values()))[order])


def _refit(words: DataFrame, lattice: Lattice) -> Lattice:
    """One round of expected counts over the distinct training words; one number per piece reaches the driver."""
    shared = words.sparkSession.sparkContext.broadcast(vars(lattice))

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice.from_parts(shared.value)
        uses = np.zeros(len(lattice.keys))
        for batch in batches:
            uses += lattice.expected_counts(batch["word"].to_pylist())
        found = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(uses[found])], ["piece", "uses"])

    rows = run_batches(words.select("word"), kernel, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    if not len(rows):
        return lattice
    counts = np.full(len(lattice.keys), 0.01)
    counts[rows["piece"].to_numpy()] += rows["uses"].to_numpy()
    return Lattice(lattice.keys, counts)


def _marginal(words: np.ndarray, scores: np.ndarray) -> float:
    """Log-probability of a word sequence over all word distributions around the corpus-wide one.

    Word by word, the expected share is (earlier uses in the text + PRIOR_WORDS
    times the corpus-wide probability) over (words so far + PRIOR_WORDS).
    """
    order = np.argsort(words, kind="stable")
    place = np.arange(len(words))
    starts = np.concatenate([[True], words[order[1:]] != words[order[:-1]]]) if len(words) else place > 0
    earlier = np.empty(len(words))
    earlier[order] = place - np.maximum.accumulate(np.where(starts, place, 0))
    prior = np.log(PRIOR_WORDS) + scores
    return float((np.logaddexp(np.log(np.maximum(earlier, 1e-300)), prior) - np.log(place + PRIOR_WORDS)).sum())


def score_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Scores of all documents under the lattice model and under add-one word counts."""
    spark = docs.sparkSession
    ship_code()
    blocks = _blocks(docs)
    used = store(blocks.groupBy("block").applyInArrow(_count_words, "block long, word binary, n long"), "block-words")
    words = store(used.groupBy("word").agg(F.sum("n").alias("n")), "words")
    known, total, once, twice = words.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    texts = docs.filter(fold_of("doc_id", FOLDS) != HELD_OUT_FOLD).count()

    lattice = _start(tokenizer_file(VOCABULARY, tokenizer_dir))
    for _ in range(ROUNDS):
        lattice = _refit(words.filter("n > 0"), lattice)
    shared = spark.sparkContext.broadcast(vars(lattice))

    tokens, kinds = total + texts, known + (texts > 0)
    discount = once / (once + 2 * twice) if twice else 0.5
    new_word = (discount * known + 1) / (total + 1)
    word_share, end_share = (total + 1) / (tokens + 2), (texts + 1) / (tokens + 2)
    base_unit = log10(tokens + kinds + 1)
    end_base = log10(texts + 1) - base_unit

    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Lattice.from_parts(shared.value)
        for batch in batches:
            n = batch["n"].to_numpy()
            whole = np.log(np.maximum(n - discount, 1e-300) / (total + 1))
            spelled = np.log(new_word) + pieces.score(batch["word"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array(n > 0), pa.array(np.log10(n + 1) - base_unit), pa.array(np.logaddexp(whole, spelled))], ["word", "known", "base", "score"])

    def score_block(group: pa.Table, words: pa.Table) -> pa.Table:
        place = dict(zip(words["word"].to_pylist(), range(len(words))))
        values = np.column_stack([words[name].to_numpy().astype(np.float64) for name in ("known", "base", "score")])
        found = np.zeros((len(group), 4))
        for row, text in enumerate(group["text"]):
            own = text.as_py().lower().split()
            at = np.fromiter(map(place.__getitem__, own), np.int64, len(own))
            known, base, _ = values[at].sum(axis=0)
            found[row] = len(own), known, base, _marginal(at, values[at, 2]) / log(10) + len(own) * log10(word_share)
        found += 1, texts > 0, end_base, log10(end_share)
        columns = [pa.array(found[:, 0].astype(np.int64)), pa.array(found[:, 1].astype(np.int64)), pa.array(np.full(len(group), tokens)), pa.array(found[:, 2]), pa.array(found[:, 3])]
        return pa.table([group["doc_id"], group["held_out"], *columns], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    scored = store(run_batches(words, score_words, "word binary, known boolean, base double, score double"), "word-scores")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    own = used.select("block", "word").join(scored, "word")
    return blocks.groupBy("block").cogroup(own.groupBy("block")).applyInArrow(score_block, schema)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document of the folder with a model trained on six folds of seven."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
