"""BPE encoding and decoding for vocabularies that mark word ends.

Speculate and verify: a greedy longest match proposes the tokens of each
word.  A token sequence is what BPE would produce exactly if each adjacent
pair is what BPE would produce for that pair alone, so all pairs of many
words are checked at once against a table of judged pairs, and only words
with a failing pair are merged step by step.

Each distinct word is encoded once per task; its ids and its decoded form are
kept, up to a bounded number of words.

Defined results: a null text is empty and has no tokens; repeated rows are
encoded alike; an empty table gives an empty result; further columns are
ignored.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.common import run_batches
from folio.llm.tokens import WORD_END, byte_letters, tokenizer_file

VOCABULARY = "word_bpe_49k.json"
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_ALONE = 0xFFFF
_MEMO_WORDS = 300_000
_BATCH_WORDS = 200_000
_LONG_WORD = 200


class WordEncoder:
    """Encoder and decoder built from a tokenizer file's vocabulary and merges."""

    def __init__(self, tokenizer_json: bytes) -> None:
        found = json.loads(tokenizer_json)
        self.ids: dict[str, int] = found["model"]["vocab"]
        self.ranks = {tuple(merge if isinstance(merge, list) else merge.split(" ")): rank for rank, merge in enumerate(found["model"]["merges"])}
        self.special = {token["content"]: token["id"] for token in found["added_tokens"]}
        self.tokens = {number: token for token, number in [*self.ids.items(), *self.special.items()]}
        self.longest = max(len(token.removesuffix(WORD_END)) for token in self.ids)
        self.letters = byte_letters()
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pairs: dict[int, bool] = {}
        self.memo: dict[str, tuple[bytes, bytes, int]] = {token: self._entry([number]) for token, number in self.special.items()}

    def _entry(self, ids: list[int]) -> tuple[bytes, bytes, int]:
        return np.array(ids, "<u4").tobytes(), " ".join(self.tokens[k] for k in ids).encode(), len(ids)

    def words(self, text: str) -> list[str]:
        """Special tokens as they stand, all else normalised, in lower case and split into words."""
        parts = [text]
        if self.split_special and "<" in text:
            parts = self.split_special.split(text)
        found = []
        for place, part in enumerate(parts):
            if place % 2:
                found.append(part)
            else:
                found += _WORDS.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return found

    def _greedy(self, word: str) -> list[int]:
        """Longest match from the left; the last token carries the word end."""
        ids, start, size = [], 0, len(word)
        while start < size:
            for end in range(min(size, start + self.longest), start, -1):
                token = self.ids.get(word[start:end] if end < size else word[start:] + WORD_END)
                if token is not None:
                    break
            ids.append(token)
            start = end
        return ids

    def _merge(self, symbols: list[str]) -> list[int]:
        """Exact BPE: repeatedly join the adjacent pair that was learned first, from the left."""
        if len(symbols) > _LONG_WORD:
            return self._merge_long(symbols)
        rank, never = self.ranks.get, len(self.ranks)
        ranks = [rank(pair, never) for pair in zip(symbols, symbols[1:])]
        while ranks and (lowest := min(ranks)) < never:
            place = ranks.index(lowest)
            symbols[place : place + 2] = [symbols[place] + symbols[place + 1]]
            del ranks[place]
            if place < len(ranks):
                ranks[place] = rank((symbols[place], symbols[place + 1]), never)
            if place:
                ranks[place - 1] = rank((symbols[place - 1], symbols[place]), never)
        return [self.ids[symbol] for symbol in symbols]

    def _merge_long(self, symbols: list[str]) -> list[int]:
        """The same for very long words: one pass joins all places of a pair."""
        while len(symbols) > 1:
            first = min(set(zip(symbols, symbols[1:])), key=lambda pair: self.ranks.get(pair, len(self.ranks)))
            if first not in self.ranks:
                break
            joined, place = [], 0
            while place < len(symbols):
                if tuple(symbols[place : place + 2]) == first:
                    joined.append("".join(first))
                    place += 2
                else:
                    joined.append(symbols[place])
                    place += 1
            symbols = joined
        return [self.ids[symbol] for symbol in symbols]

    @staticmethod
    def _symbols(text: str) -> list[str]:
        body = text.removesuffix(WORD_END)
        return [*body[:-1], body[-1] + WORD_END] if body != text else [*text]

    def _fits(self, pair: int) -> bool:
        """Whether BPE gives exactly this pair (or single token) for the joined text."""
        left, right = pair >> 16, pair & 0xFFFF
        ids = [right] if left == _ALONE else [left, right]
        return self._merge(self._symbols("".join(self.tokens[k] for k in ids))) == ids

    def learn(self, words: set[str]) -> None:
        """Encode new words together and keep the results."""
        words = sorted(words)
        texts = ["".join(self.letters[byte] for byte in word.encode("utf-8", "surrogatepass")) for word in words]
        proposed = [self._greedy(text) for text in texts]
        sizes = np.fromiter(map(len, proposed), np.int64, len(words))
        flat = np.fromiter((k for ids in proposed for k in ids), np.int64, sizes.sum())
        owner = np.repeat(np.arange(len(words)), sizes)
        left = np.concatenate([[_ALONE], flat[:-1]])
        starts = np.concatenate([[True], owner[1:] != owner[:-1]])
        checked = ~starts | (sizes[owner] == 1)  # a lone token is checked by itself
        pairs = (np.where(starts, _ALONE, left) << 16 | flat)[checked]
        kinds, kind = np.unique(pairs, return_inverse=True)
        for pair in kinds.tolist():
            if pair not in self.pairs:
                self.pairs[pair] = self._fits(pair)
        fits = np.fromiter((self.pairs[pair] for pair in kinds.tolist()), bool, len(kinds))
        for number in np.unique(owner[checked][~fits[kind]]).tolist():
            proposed[number] = self._merge(self._symbols(texts[number] + WORD_END))
        self.memo.update(zip(words, map(self._entry, proposed)))

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, bytes, int]]:
        """Ids (little-endian, 32 bits), decoded text and number of tokens of each text."""
        split: list[list[str]] = []
        size = 0
        for text in texts:
            split.append(self.words(text))
            size += len(split[-1])
            if size > _BATCH_WORDS:
                yield from self._finish(split)
                split, size = [], 0
        yield from self._finish(split)

    def _finish(self, split: list[list[str]]) -> Iterator[tuple[bytes, bytes, int]]:
        words = set().union(*split)
        new = {word for word in words if word not in self.memo}
        if len(self.memo) + len(new) > _MEMO_WORDS:  # a full memo starts again
            self.memo, new = {token: self.memo[token] for token in self.special}, words - self.special.keys()
        if new:
            self.learn(new)
        for words in split:
            found = [self.memo[word] for word in words]
            yield b"".join([ids for ids, _, _ in found]), b" ".join([text for _, text, _ in found]), sum([n for _, _, n in found])

    def decode(self, ids: list[int]) -> str:
        """Tokens joined by spaces, special ones included, as this vocabulary has no decoder of its own."""
        return " ".join(self.tokens[k] for k in ids)


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian 32-bit integers), ``decoded`` text and ``n_tokens`` of every document."""
    return _encoded(docs, tokenizer_dir, digest=False)


def _encoded(docs: DataFrame, tokenizer_dir: str | None, digest: bool) -> DataFrame:
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_file(VOCABULARY, tokenizer_dir))
    kind = pa.string() if digest else pa.binary()

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary.value)
        for batch in batches:
            ids, decoded, counts = [], [], []
            for own, text, count in encoder.encode(batch["text"].to_pylist()):
                ids.append(hashlib.sha256(own).hexdigest() if digest else own)
                decoded.append(hashlib.sha256(text).hexdigest() if digest else text.decode())
                counts.append(count)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids, kind), pa.array(decoded, pa.string())], names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] if digest else ["doc_id", "n_tokens", "ids", "decoded"]
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, {names[2]} {'string' if digest else 'binary'}, {names[3]} string"
    return run_batches(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), kernel, schema)


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the encoded and decoded texts of the folder's documents."""
    return _encoded(spark.read.parquet(f"{data_dir}/documents.parquet"), None, digest=True)
