"""Toxicity scores that see through disguised spelling.

Writers hide insults by look-alike symbols (``1d10t``), by spacing and dots
(``i d i o t``) and by repetition (``idiooot``).  A token with such marks is
read as a noisy channel's output: a lattice gives for each character the
letters it may stand for, or nothing, at a cost, and a Viterbi search finds
the likeliest letters under a character trigram model of the corpus.  So are
doubled letters in words that the corpus vocabulary does not know.  In spaced
characters, word breaks are arcs of a lattice over the vocabulary, and split
words (``stu pid``) are joined if the vocabulary knows the whole but not all parts.

The restored words are scored.  Words and word stems whose labelled documents
are toxic more often than others form a lexicon, each with its log-odds; the
sum over a document's distinct words is calibrated to a probability.  Near copies of a
labelled text (most of their five-word shingles are the same) count once, so that one
often-copied text teaches no words.

Defined results: a null text is empty and scores like any text without
lexicon words; repeated rows are scored alike; an empty table gives an empty
result; without labels of both kinds every score is the share of toxic
labels, 0 if there are none; further columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.common import fold_of, labelled_sample, run_batches, whole_texts
from folio.session import store

FOLDS, HELD_OUT_FOLD = 4, 2
THRESHOLD = 0.3
#: The lexicon is learned from at most this many labelled documents.
SAMPLE_ROWS = 12_000
#: Labelled texts with this share of common shingles, of so many words, are near copies; candidates agree in one of so many minima.
COPY_SHARE, SHINGLE_WORDS, MINIMA = 0.8, 5, 8
#: Smallest log-odds of a lexicon word.
MIN_WEIGHT = 1.0
_MEMO_WORDS = 300_000
#: A word is known from this many uses, if it is also at least one in so many words of the corpus.
#: The second number bounds the vocabulary, whatever the corpus.
KNOWN_USES, KNOWN_ONE_IN = 5, 2_000_000
#: Besides itself, a longer word counts under its first letters, so that inflected forms share evidence.
STEM_LETTERS = (5, 7)

#: Letters that a symbol may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
#: Costs (negative log-probabilities) of reading a look-alike, dropping one, dropping another symbol, dropping a repeated letter.
_LOOKALIKE_COST, _LOST_COST, _DROP_COST, _REPEAT_COST = 1.0, 6.0, 1.5, 0.5
#: Cost of a spaced character outside all known words, and the highest cost of the marks within one word.
_UNKNOWN_COST, _MOST_COST = 15.0, 12.0
_LETTERS = 28  # 0: word edge, 1 to 26: a to z, 27: any other letter

_CLASS = np.zeros(256, np.int64)
_CLASS[97:123] = np.arange(1, 27)
_CLASS[128:] = 27

_SPACED = re.compile(r"(?<!\S)\S(?:[ ._*-]\S){2,}(?!\S)")
_EDGE = ".,;:?\"'()[]{}<>*&%#-_~/\\"
_PLAIN = re.compile(r"[^\W\d_]*")
_DECORATION = re.compile(r"^([$!|+@])\1+|([$!|+@])\2+$")  # a run of one symbol around a word
_DOUBLE = re.compile(r"(.)\1")
_LONG_RUN = re.compile(r"(.)\1{2,}")


def _letter(character: str) -> int:
    return ord(character) - 96 if "a" <= character <= "z" else 27


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log-probabilities of a letter after two others, counted over all texts."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_LETTERS**3, np.int64)
        for batch in batches:
            for raw in batch["text"]:
                letters = _CLASS[np.frombuffer(b"  " + raw.as_py().lower() + b" ", np.uint8)]
                counts += np.bincount((letters[:-2] * _LETTERS + letters[1:-1]) * _LETTERS + letters[2:], minlength=_LETTERS**3)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["letters", "n"])

    rows = run_batches(whole_texts(docs).select("text"), kernel, "letters long, n long").groupBy("letters").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full(_LETTERS**3, 0.5)
    counts[rows["letters"].to_numpy()] += rows["n"].to_numpy()
    cube = counts.reshape(_LETTERS, _LETTERS, _LETTERS)
    return np.log(cube / cube.sum(axis=2, keepdims=True))


def known_words(docs: DataFrame) -> dict[str, float]:
    """The words in common use over all texts, each with its negative log-probability."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).filter("word != ''").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = store(words.filter(F.col("n") >= KNOWN_USES), "word-counts")
    uses = words.agg(F.sum("n")).first()[0] or 0
    rows = words.filter(F.col("n") * KNOWN_ONE_IN >= uses).collect()
    total = sum(row["n"] for row in rows)
    return {row["word"]: float(np.log(total / row["n"])) for row in rows}


class Restorer:
    """Viterbi decoder from disguised tokens to words."""

    def __init__(self, model: np.ndarray, known: dict[str, float] | None = None) -> None:
        self.cost = (-model).tolist()
        self.known = known or {}
        self.prefixes = {word[:size] for word in self.known for size in range(1, len(word) + 1)}
        self.longest = max(map(len, self.known), default=0)
        self.memo: dict[str, str] = {}

    def decode(self, token: str) -> str:
        """The likeliest letters behind the token's characters."""
        # a path's letters are a chain of (letters before, letter), so that each step costs the same however long the token
        paths: dict[tuple[int, int, str], tuple[float, tuple | None]] = {(0, 0, ""): (0.0, None)}
        for character in token:
            reached: dict[tuple[int, int, str], tuple[float, tuple | None]] = {}
            options = [(character, 0.0)] if character.isalpha() else [(letter, _LOOKALIKE_COST) for letter in LOOKALIKES.get(character, "")]
            for (before, last, letter), (cost, chain) in paths.items():
                row = self.cost[before][last]
                steps = [((last, _letter(new), new), cost + price + row[_letter(new)], (chain, new)) for new, price in options]
                if not character.isalpha():
                    steps.append(((before, last, letter), cost + (_LOST_COST if options else _DROP_COST), chain))
                elif character == letter:
                    steps.append(((before, last, letter), cost + _REPEAT_COST, chain))
                for state, total, letters in steps:
                    if state not in reached or total < reached[state][0]:
                        reached[state] = total, letters
            paths = reached
        ends = {(cost + self.cost[before][last][0], letter): chain for (before, last, letter), (cost, chain) in paths.items()}
        chain = ends[min(ends)]
        word = []
        while chain:
            chain, letter = chain
            word.append(letter)
        return "".join(reversed(word))

    def word(self, token: str) -> str:
        """The word in a lower-case token: plain words as they are, disguised ones decoded."""
        bare = _DECORATION.sub("", token.strip(_EDGE)).rstrip("!").strip(_EDGE)
        if bare in self.known or _PLAIN.fullmatch(bare) and not _DOUBLE.search(bare):
            return bare
        return self.decode(bare) if any(c.isalpha() or c in LOOKALIKES for c in bare) else ""

    def _spellings(self, characters: str, start: int) -> Iterator[tuple[int, str, float]]:
        """Known words that the characters from ``start`` may stand for: end, word and cost."""
        partial = {"": 0.0}
        for end in range(start, len(characters)):
            character = characters[end]
            options = [(character, 0.0)] if character.isalpha() else [(letter, _LOOKALIKE_COST) for letter in LOOKALIKES.get(character, "")]
            reached: dict[str, float] = {}
            for word, cost in partial.items():
                steps = [(word + new, cost + price) for new, price in options if word + new in self.prefixes]
                if word and not character.isalpha():
                    steps.append((word, cost + (_LOST_COST if options else _DROP_COST)))
                elif word and character == word[-1]:
                    steps.append((word, cost + _REPEAT_COST))
                for text, total in steps:
                    if total <= min(_MOST_COST, reached.get(text, _MOST_COST)):
                        reached[text] = total
            if not reached:
                return
            partial = reached
            yield from ((end + 1, word, cost + self.known[word]) for word, cost in partial.items() if word in self.known)

    def spaced(self, run: str) -> set[str]:
        """The likeliest words behind characters that stand apart; those outside all known words are decoded together."""
        characters = _LONG_RUN.sub(r"\1\1", run[::2])
        best: list[tuple[float, int, str]] = [(0.0, 0, "")] + [(float("inf"), 0, "")] * len(characters)
        for start in range(len(characters)):
            so_far = best[start][0]
            for end, word, cost in [(start + 1, "", _UNKNOWN_COST), *self._spellings(characters, start)]:
                if so_far + cost < best[end][0]:
                    best[end] = so_far + cost, start, word
        words, rest, end = set(), [], len(characters)  # rest: unknown characters, last first
        while end:
            _, start, word = best[end]
            if word:
                words.update((word, self.word("".join(reversed(rest)))))
                rest = []
            else:
                rest.append(characters[start])
            end = start
        return words | {self.word("".join(reversed(rest)))}

    def words(self, text: str) -> set[str]:
        """Distinct words of a text, with those behind spaced characters and split words."""
        text = text.lower()
        if len(self.memo) > _MEMO_WORDS:
            self.memo.clear()
        row = []
        for token in text.split():
            if token not in self.memo:
                self.memo[token] = self.word(token)
            row.append(self.memo[token])
        found = set(row)
        for run in _SPACED.finditer(text):
            found |= self.spaced(run.group())
        for start, (joined, after) in enumerate(zip(row, row[1:]), 1):
            if joined and after and joined + after in self.prefixes:
                strange = joined not in self.known
                for part in row[start : start + self.longest]:
                    joined += part
                    if not part or joined not in self.prefixes:
                        break
                    strange = strange or part not in self.known
                    if strange and joined in self.known:
                        found.add(joined)
        return found - {""}


def _terms(word: str) -> list[str]:
    """The word and its stems; a stem ends in a dash."""
    return [word, *(word[:size] + "-" for size in STEM_LETTERS if len(word) > size)] if word else []


@dataclass(frozen=True)
class ToxicityModel:
    """Letter model, vocabulary, log-odds of the lexicon words, and the calibration of their sum."""

    letters: np.ndarray
    known: dict[str, float]
    lexicon: dict[str, float]
    slope: float
    offset: float

    def weight(self, word: str) -> float:
        """Log-odds of the strongest term of a word, 0 if the lexicon has none."""
        return max((self.lexicon.get(term, 0.0) for term in _terms(word)), default=0.0)

    def probability(self, total: float) -> float:
        return float(1 / (1 + np.exp(-(self.slope * total + self.offset))))


def _shingles(text: bytes) -> np.ndarray:
    """Distinct hashes of the text's shingles; of the whole text if it has fewer words."""
    words = text.lower().split()
    spans = (b" ".join(words[k : k + SHINGLE_WORDS]) for k in range(max(1, len(words) - SHINGLE_WORDS + 1)))
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, spans), np.uint64))


def _minima(shingles: np.ndarray) -> list[int]:
    """The smallest shingle hash under each of MINIMA orders."""
    factors = np.random.default_rng(1).integers(1, 1 << 63, MINIMA, np.uint64) | np.uint64(1)
    return [int((shingles * factor).min() >> np.uint64(1)) for factor in factors]


def drop_near_copies(rows: DataFrame) -> DataFrame:
    """``rows`` (``doc_id``, ``shingles``, ``minima``) without those that nearly copy a row of smaller id.

    Rows that share a minimum are compared by all their shingles with the
    smallest id among them, so a large group takes one comparison a row.
    """
    own = rows.select("doc_id", F.posexplode("minima").alias("number", "least"))
    first = own.groupBy("number", "least").agg(F.min("doc_id").alias("first"))
    pairs = own.join(first, ["number", "least"]).filter("doc_id > first").select("doc_id", "first").distinct()
    both = pairs.join(rows.select("doc_id", "shingles"), "doc_id").join(rows.select(F.col("doc_id").alias("first"), F.col("shingles").alias("others")), "first")
    common = F.size(F.array_intersect("shingles", "others"))
    copies = both.filter(common >= COPY_SHARE * (F.size("shingles") + F.size("others") - common)).select("doc_id").distinct()
    return rows.join(copies, "doc_id", "left_anti")


def _labelled_words(docs: DataFrame, labels: DataFrame, letters: np.ndarray, known: dict[str, float], sample_rows: int) -> DataFrame:
    """``target`` and distinct restored ``words`` of the labelled sample, one row per group of near copies."""
    shared = docs.sparkSession.sparkContext.broadcast((letters, known))

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = Restorer(*shared.value)
        for batch in batches:
            shingles, minima, words = [], [], []
            for raw in batch["text"]:
                own = _shingles(raw.as_py())
                shingles.append(own.view(np.int64))
                minima.append(_minima(own))
                words.append(sorted(restore.words(raw.as_py().decode("utf-8", "replace"))))
            numbers = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["target"], pa.array(words, pa.list_(pa.string())), pa.array(shingles, numbers), pa.array(minima, numbers)], ["doc_id", "target", "words", "shingles", "minima"]
            )

    sample = labelled_sample(docs, labels.filter(fold_of("doc_id", FOLDS) != HELD_OUT_FOLD), "toxic", sample_rows)
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = run_batches(sample.select("doc_id", "text", "target"), kernel, f"doc_id {kind}, target int, words array<string>, shingles array<long>, minima array<long>")
    single = store(rows, "labelled-words").groupBy("doc_id").agg(F.min(F.struct("target", "words", "shingles", "minima")).alias("row")).select("doc_id", "row.*")
    return store(drop_near_copies(single).select("target", "words"), "lexicon-texts")


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn the letter model from all texts and the lexicon from labels outside the held-out fold.

    A word's weight is the lowest log-odds, at 2.5 standard errors, of its
    documents being toxic, above those of all documents.  Moderate weights
    count too, since toxic texts often hold several such words.
    """
    letters, known = letter_model(docs), known_words(docs)
    sample = _labelled_words(docs, labels, letters, known, sample_rows)
    toxic, rows = sample.agg(F.coalesce(F.sum("target"), F.lit(0)), F.count(F.lit(1))).first()
    share, z = F.col("toxic") / F.col("n"), 2.5
    spread = F.sqrt(share * (1 - share) / F.col("n") + z * z / (4 * F.col("n") * F.col("n")))
    lowest = (share + z * z / (2 * F.col("n")) - z * spread) / (1 + z * z / F.col("n"))
    odds = F.log(lowest / (1 - lowest)) - F.lit(float(np.log((toxic + 0.5) / (rows - toxic + 0.5))))
    stems = [F.transform(F.filter("words", lambda word: F.length(word) > size), lambda word: F.concat(F.substring(word, 1, size), F.lit("-"))) for size in STEM_LETTERS]
    lexicon = (
        sample.select("target", F.explode(F.array_distinct(F.concat("words", *stems))).alias("term"))
        .groupBy("term")
        .agg(F.sum("target").alias("toxic"), F.count(F.lit(1)).alias("n"))
        .filter("toxic > 0")
        .select("term", odds.alias("odds"))
        .filter(F.col("odds") >= MIN_WEIGHT)
    )
    model = ToxicityModel(letters, known, {row["term"]: row["odds"] for row in lexicon.collect()}, 1.0, 0.0)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sum(map(model.weight, words)) for words in batch["words"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["target"], pa.array(found, pa.float64())], ["target", "total"])

    found = run_batches(sample.select("target", "words"), totals, "target int, total double").toArrow()
    return replace(model, **dict(zip(("slope", "offset"), _calibrate(found["total"].to_numpy(), found["target"].to_numpy()))))


def _calibrate(total: np.ndarray, target: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from log-odds sums to toxic labels, by damped Newton steps."""
    share = float(target.mean()) if len(target) else 0.0
    if not 0 < share < 1:
        return 0.0, 50.0 if share else -50.0
    x = np.column_stack([total, np.ones(len(total))])
    line = np.array([0.0, np.log(share / (1 - share))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        line -= np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (p - target) + 1e-2 * line), -1, 1)
    return float(max(line[0], 0)), float(line[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityModel(**shared.value)
        restore = Restorer(model.letters, model.known)
        weight = lru_cache(_MEMO_WORDS)(model.weight)
        for batch in batches:
            scores = []
            for text in batch["text"].to_pylist():
                scores.append(model.probability(sum(sorted(map(weight, restore.words(text))))))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(scores, pa.float64()), pa.array([int(score >= THRESHOLD) for score in scores], pa.int32())], ["doc_id", "held_out", "score", "predicted"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), (fold_of("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out"))
    return run_batches(rows, kernel, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, score double, predicted int")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document of the folder with a model learned from its labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_toxicity(docs, fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
