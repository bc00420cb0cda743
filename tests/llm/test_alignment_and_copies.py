"""Exact duplicates, token alignment and phrase collocations against brute-force versions."""

from __future__ import annotations

import bisect
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from folio.llm import alignment, exact_duplicates, phrases
from folio.llm.tokens import byte_letters
from tests.llm.conftest import SCHEMA, prose


def copies(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    for text, ids in groups.items():
        keep = max(ids, key=lambda i: (i is not None, i))
        first = ids.index(keep)
        for place, doc_id in enumerate(ids):
            yield doc_id, keep, len(ids), place == first, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("table_bytes", [exact_duplicates.TABLE_BYTES, 500])
def test_exact_duplicates(spark, documents, odd_rows, monkeypatch, table_bytes):
    """A table for a single text makes the buckets overflow and be dealt again and again."""
    monkeypatch.setattr(exact_duplicates, "TABLE_BYTES", table_bytes)
    rows = [*odd_rows, *((k, prose(k % 5)) for k in range(20, 50)), (60, prose(2) + " "), (None, None), (None, None)]
    docs = documents(rows, clashing=True)
    found = exact_duplicates.find_copies(docs).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, copies(rows)))
    left = exact_duplicates.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted((row.text or "", row.line) for row in left.collect()) == sorted({(text or "", "own value") for _, text in rows})


def test_exact_duplicates_of_nothing(spark):
    assert exact_duplicates.find_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_table_compares_whole_texts():
    table = exact_duplicates.TextTable(1 << 20)
    assert [table.place(text, 7) for text in (b"one", b"two", b"one", b"three", b"two")] == [0, 1, 0, 2, 1]


def aligned(rows):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte = {letter: k for k, letter in enumerate(byte_letters())}

    def pieces(text):
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        return (
            [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in a],
            [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in b],
        )

    holders, found = defaultdict(set), []
    for number, (doc_id, text) in enumerate(rows):
        sides = pieces(text) if text else ([], [])
        if any(b"".join(raw for _, raw in side) != (" " + (text or "")).encode() for side in sides):
            found.append((doc_id, 0, 0, 0, [], ""))
            continue
        ends = [np.cumsum([len(raw) for _, raw in side]).tolist() for side in sides]
        common = sorted(set(ends[0]) & set(ends[1]))
        groups = [([], []) for _ in common]
        for k in (0, 1):
            for (token, _), end in zip(sides[k], ends[k]):
                groups[bisect.bisect_left(common, end)][k].append(token)
        links = [(a, b) for left, right in groups for a in left for b in right]
        for link in links:
            holders[link].add(number)
        line = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        found.append((doc_id, *map(len, sides), len(groups), links, hashlib.sha256(line.encode()).hexdigest()))
    best = Counter()
    for (a, _), own in holders.items():
        best[a] = max(best[a], len(own))
    for doc_id, n_a, n_b, n_groups, links, digest in found:
        counts = [len(holders[link]) for link in links]
        yield doc_id, n_a, n_b, n_groups, len(links), sum(n == best[a] for n, (a, _) in zip(counts, links)), sum(counts), digest


@pytest.mark.parametrize("most_links", [alignment.MOST_LINKS, 5])
def test_alignment(documents, odd_rows, monkeypatch, most_links):
    """With a bound of five links, most groups count as too long to be written out."""
    monkeypatch.setattr(alignment, "MOST_LINKS", most_links)
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 2000)
    rows = [*odd_rows[:7], (6, prose(4, 900)), *odd_rows[8:], (20, "<|endoftext|> </s> <0x41> ▁"), (21, "don't  \n\n\t stop — ☃ A\x00B"), *((k, prose(k % 9, 90)) for k in range(30, 50))]
    found = alignment.align_documents(documents(rows, clashing=True)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, aligned(rows)))


def test_alignment_of_nothing(spark):
    assert alignment.align_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def best_phrases(rows, least):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            counts[lang].update(tuple(own[k : k + size]) for size in range(1, 5) for k in range(len(own) - size + 1))
    for lang, n in counts.items():
        chosen = {phrase: a for phrase, a in n.items() if len(phrase) > 1 and a >= least}
        inside = {phrase[k : k + size] for phrase, a in chosen.items() for size in range(2, len(phrase)) for k in range(len(phrase) - size + 1) if 100 * a >= 80 * n[phrase[k : k + size]]}
        scored = []
        for phrase in chosen.keys() - inside:
            score, k = min((2_000_000 * n[phrase] // (n[phrase[:k]] + n[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -n[phrase], " ".join(phrase).encode(), n[phrase[:k]], n[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:2000], 1):
            yield lang, rank, phrase.decode(), -a, left, right, words[lang], -score


@pytest.fixture(scope="module")
def talk(spark):
    """Made-up sentences over few words, so that many phrases repeat; with odd spaces, letters and languages."""
    rng = random.Random(5)
    word = ["New", "york", "is", "big", "é", "ÉTÉ", "漢字", "the", "of", "x" * 50]
    texts = ["".join(rng.choice(word) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(rng.randint(0, 60))) for _ in range(120)]
    rows = [(rng.choice(["en", "en", None, "und", "fr"]), text) for text in texts] + [("en", None), ("en", ""), ("de", " ,.")]
    return rows, spark.createDataFrame([(k, text, lang, None, None) for k, (lang, text) in enumerate(rows)], SCHEMA)


@pytest.mark.parametrize("collide", [False, True])
def test_collocations(talk, monkeypatch, collide):
    """Colliding word hashes must change nothing, as phrases are compared with the text."""
    rows, docs = talk
    if collide:
        hashed = phrases.SpanHasher.__call__
        monkeypatch.setattr(phrases.SpanHasher, "__call__", lambda self, values, starts, ends: hashed(self, values, starts, ends) % np.uint64(3))
    found = phrases.collocations(*phrases.frequent_phrases(docs, 5)).collect()
    assert sorted(map(tuple, found)) == sorted(best_phrases(rows, 5))


def test_scores_stay_exact_beyond_64_bits(spark):
    n = 6 * 10**17
    counts = spark.createDataFrame([("en", "a", 1, n + 1), ("en", "b", 1, n), ("en", "a b", 2, n - 1)], "lang string, phrase string, size int, a long")
    row = phrases.collocations(counts, spark.createDataFrame([("en", 3 * n)], "lang string, n long")).first()
    assert row.score == 2_000_000 * (n - 1) // (2 * n + 1)


def test_collocations_of_nothing(spark):
    assert phrases.collocations(*phrases.frequent_phrases(spark.createDataFrame([], SCHEMA))).collect() == []
