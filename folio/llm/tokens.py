"""Byte-level BPE token ids of whole texts inside Spark tasks."""

from __future__ import annotations

import base64
import json
import os

import numpy as np
import tiktoken

#: Split pattern and end-of-text token of the byte-level vocabularies.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_END_OF_TEXT = "<|endoftext|>"
#: Suffix of the tokens that end a word, in vocabularies that mark word ends.
WORD_END = "</w>"


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a vocabulary file; the folder defaults to the environment's TOKENIZER_DIR.

    The caller ships the contents to the tasks, so executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a vocabulary file: itself where printable, else the next from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(k) if k in printable else chr(next(others)) for k in range(256)]


def vocabulary_pieces(tokenizer_json: bytes) -> dict[tuple[bytes, bool], int]:
    """Ids of a vocabulary with marked word ends, by the piece's bytes and whether it ends a word."""
    byte = {letter: k for k, letter in enumerate(byte_letters())}
    found = json.loads(tokenizer_json)
    special = {token["content"] for token in found["added_tokens"]}
    bodies = ((token.removesuffix(WORD_END), token.endswith(WORD_END), number) for token, number in found["model"]["vocab"].items() if token not in special)
    return {(bytes(byte[letter] for letter in body), final): number for body, final, number in bodies if body}


class ByteTokenizer:
    """Encoder built from a rank file; the end-of-text marker inside a text becomes its own token."""

    def __init__(self, rank_file: bytes) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        self._encoding = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={_END_OF_TEXT: len(ranks)})
        self.pieces = [piece for piece, _ in sorted(ranks.items(), key=lambda item: item[1])]

    def __call__(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype("<u4")

    def plain(self, text: str) -> np.ndarray:
        """Ids of the text where the end-of-text marker counts as ordinary letters."""
        return self._encoding.encode_to_numpy(text, allowed_special=set(), disallowed_special=()).astype(np.int64)
