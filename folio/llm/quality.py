"""Quality rules: fixed text rules plus a trained, calibrated n-gram classifier.

Two verdicts decide whether a document stays.  The rules reject texts with
too few words or with too many words in repeated passages.  The classifier is
a logistic regression over hashed word and character n-grams, fitted on
labelled rows and calibrated on labelled rows that it was not fitted on; it
scores every text in Arrow batches and rejects those whose probability of
being good lies under a fixed threshold.

Defined results: a null text counts as empty and fails the rules; repeated
rows are judged alike, each for itself; an empty table gives an empty result;
further columns never enter a verdict.  Without labels of both kinds there is
nothing to learn, and only the rules decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from folio.llm.common import labelled_sample, run_batches, whole_texts
from folio.llm.spans import IS_SPACE, SpanHasher, repeated, word_bounds

#: Rule limits: fewest words, window length in words, largest share (percent) of words in repeated windows.
MIN_WORDS, WINDOW, MAX_REPEAT_PERCENT = 20, 8, 30
#: Documents with a lower probability of being good are rejected.
MIN_PROBABILITY = 0.35
#: The classifier is fitted and calibrated on at most this many labelled documents.
SAMPLE_ROWS = 5000
_BUCKET_BITS = 15
_BUCKETS = 1 << _BUCKET_BITS
_CHUNK = 1 << 19

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class QualityModel:
    """Weights of character and word n-gram buckets; ``slope`` and ``offset`` calibrate their sum."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, parts: list[np.ndarray]) -> float:
        margin = sum(float(self.weights[p].mean()) for p in parts if len(p))
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -50, 50))))


def _bucket(keys: np.ndarray, part: int) -> np.ndarray:
    mixed = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64) + part * _BUCKETS


class TextView:
    """One text with its word offsets and word hashes."""

    def __init__(self, raw: bytes, hasher: SpanHasher) -> None:
        self.data = np.frombuffer(raw, dtype=np.uint8)
        self.hasher = hasher
        self.starts, self.ends = word_bounds(self.data)
        self.words = hasher(self.data, self.starts, self.ends)

    def ngrams(self) -> list[np.ndarray]:
        """Bucket numbers of all character trigrams and of all single words and word pairs."""
        wide = self.data.astype(np.uint64)
        chars = (wide[:-2] << np.uint64(16)) | (wide[1:-1] << np.uint64(8)) | wide[2:] if len(wide) > 2 else wide[:0]
        pairs = self.words[:-1] * np.uint64(3) + self.words[1:]
        return [_bucket(chars, 0), _bucket(np.concatenate([self.words, pairs]), 1)]

    def rule_counts(self) -> tuple[int, int, int, int, int]:
        """Words, their code points, symbols, repeated lines, words in repeated windows."""
        points = int(np.count_nonzero(((self.data & 0xC0) != 0x80) & ~IS_SPACE[self.data]))
        return len(self.words), points, int(np.count_nonzero(_SYMBOLS[self.data])), self._repeated_lines(), self._repeated_words()

    def _repeated_lines(self) -> int:
        breaks = np.flatnonzero(self.data == 10)
        starts, ends = np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [len(self.data)]])
        filled = np.searchsorted(self.starts, ends) > np.searchsorted(self.starts, starts)
        keys = self.hasher(self.data, starts[filled], ends[filled])
        return len(keys) - len(np.unique(keys))

    def _repeated_words(self) -> int:
        n = len(self.words) - WINDOW + 1
        if n < 2:
            return 0
        first = np.arange(n)
        again = first[repeated(self.hasher(self.words, first, first + WINDOW))]
        cover = np.bincount(again, minlength=n + WINDOW) - np.bincount(again + WINDOW, minlength=n + WINDOW)
        return int(np.count_nonzero(np.cumsum(cover)))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Fit on ``labels.quality`` (1 good, 0 bad); None if the sample lacks one of the two.

    Executors turn the sampled texts into bucket shares; only these bounded
    sparse rows reach the driver.
    """

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            rows = []
            for raw, target in zip(batch["text"], batch["target"].to_pylist()):
                index, share = [], []
                for part in TextView(raw.as_py(), hasher).ngrams():
                    found, count = np.unique(part, return_counts=True)
                    index.append(found.astype(np.int32))
                    share.append((count / max(1, len(part))).astype(np.float32))
                rows.append((target, np.concatenate(index).tobytes(), np.concatenate(share).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int32(), pa.binary(), pa.binary()))], ["target", "buckets", "shares"])

    sample = labelled_sample(docs, labels, "quality", sample_rows)
    rows = run_batches(sample.select("text", "target"), kernel, "target int, buckets binary, shares binary").toArrow()
    target = rows["target"].to_numpy().astype(np.float64)
    if len(np.unique(target)) < 2:
        return None
    sizes = pc.binary_length(rows["buckets"]).to_numpy() // 4
    buckets, shares = (np.frombuffer(b"".join(value.as_py() for value in rows[name]), kind) for name, kind in (("buckets", np.int32), ("shares", np.float32)))
    del rows
    return _train(target, sizes, buckets, shares)


def _train(target: np.ndarray, sizes: np.ndarray, buckets: np.ndarray, shares: np.ndarray) -> QualityModel:
    """Logistic regression by adaptive gradient steps on three rows of four; the fourth calibrates.

    The rows' entries lie end to end, ``sizes`` of them for each row, and are
    gone through in chunks of whole rows, so that working memory stays small.
    """
    held = np.arange(len(target)) % 4 == 3
    if len(np.unique(target[held])) < 2 or len(np.unique(target[~held])) < 2:
        held = np.zeros(len(target), dtype=bool)
    ends = np.append(0, np.cumsum(sizes))
    cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, ends[-1], _CHUNK)), len(target)))
    chunks = [(slice(a, b), slice(ends[a], ends[b])) for a, b in zip(cuts, cuts[1:])]

    def margins(weights: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(np.repeat(np.arange(rows.stop - rows.start), sizes[rows]), weights[buckets[own]] * shares[own], rows.stop - rows.start) for rows, own in chunks])

    weights, step, bias = np.zeros(2 * _BUCKETS), np.zeros(2 * _BUCKETS), 0.0
    for _ in range(60):
        error = np.where(held, 0, 1 / (1 + np.exp(-margins(weights) - bias)) - target)
        slope = 1e-4 * weights
        for rows, own in chunks:
            slope += np.bincount(buckets[own], np.repeat(error[rows], sizes[rows]) * shares[own], 2 * _BUCKETS)
        step += slope**2
        weights -= 2 * slope / np.sqrt(step + 1e-12)
        bias -= 2 * error.mean()
    chosen = held if held.any() else ~held
    return QualityModel(weights.astype(np.float32), *_calibrate(margins(weights)[chosen], target[chosen]))


def _calibrate(margin: np.ndarray, target: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from margins to probabilities, by Newton steps on smoothed targets."""
    good = target.sum()
    wanted = np.where(target == 1, (good + 1) / (good + 2), 1 / (len(target) - good + 2))
    scale = margin.std() or 1.0
    x = np.column_stack([margin / scale, np.ones_like(margin)])
    line = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        line -= np.clip(np.linalg.solve(curve, x.T @ (p - wanted) + 1e-3 * line), -2, 2)
    return float(max(line[0], 0) / scale), float(line[1])


def _judge(raw: bytes, model: QualityModel | None, hasher: SpanHasher) -> tuple:
    view = TextView(raw, hasher)
    counts = view.rule_counts()
    failed = counts[0] < MIN_WORDS or 100 * counts[4] > MAX_REPEAT_PERCENT * counts[0]
    probability = None if model is None else model.probability(view.ngrams())
    return *counts, failed, probability, not failed and (probability is None or probability >= MIN_PROBABILITY)


def judge_documents(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """One row per document: the rule counts, ``base_failed``, the classifier's ``probability`` and ``kept``."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
        for batch in batches:
            found = [_judge(raw.as_py(), model, hasher) for raw in batch["text"]]
            columns = [pa.array([row[k] for row in found], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names)

    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "probability", "kept"]
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{n} long" for n in names[1:6]) + ", base_failed boolean, probability double, kept boolean"
    return run_batches(whole_texts(docs), kernel, schema)


def keep_good(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The documents that pass, with all their columns unchanged."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            texts = pc.fill_null(batch.column(place).cast(pa.string()), "").cast(pa.binary())
            yield batch.filter(pa.array([_judge(raw.as_py(), model, hasher)[-1] for raw in texts], pa.bool_()))

    place = docs.columns.index("text")
    return run_batches(docs, kernel, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document of the folder with a classifier fitted on its labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return judge_documents(docs, fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
