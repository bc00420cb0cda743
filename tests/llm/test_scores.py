"""Language model, toxicity, BPE, packing, fingerprints and URL lists on small tables."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import zlib
from datetime import datetime

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from folio.llm import fingerprints, language_model, packing, toxicity, url_lists, word_bpe
from folio.llm.lattice import Lattice, piece_keys
from folio.llm.tokens import tokenizer_file, vocabulary_pieces
from tests.llm.conftest import SCHEMA, prose


def test_lattice_sums_over_all_segmentations():
    pieces = [(piece, final) for piece in (b"a", b"b", b"ab", b"aba") for final in (False, True)]
    keys = piece_keys(pieces)
    order = np.argsort(keys)
    weights = np.arange(1.0, 9)
    lattice = Lattice(keys[order], weights[order])
    share = dict(zip(pieces, weights / weights.sum()))

    def total(word):
        ends = share.get((word, True), 0)
        return ends + sum(share.get((word[:k], False), 0) * total(word[k:]) for k in range(1, len(word)))

    words = [bytes(w) for n in range(1, 7) for w in itertools.product(b"ab", repeat=n)]
    assert np.allclose(np.exp(lattice.score(words)), [total(word) for word in words])
    uses = lattice.expected_counts([b"ab"])
    assert np.isclose(uses[np.searchsorted(keys[order], piece_keys([(b"ab", True)])[0])], share[b"ab", True] / total(b"ab"))


def test_lattice_uses_long_pieces():
    vocabulary = tokenizer_file(language_model.VOCABULARY)
    assert len(language_model._start(vocabulary).keys) == len(vocabulary_pieces(vocabulary))
    pieces = [(bytes([letter]), final) for letter in b"abcdefghijklmnopqrstuvwxyz" for final in (False, True)] + [(b"understand", False), (b"standing", True)]
    keys = piece_keys(pieces)
    order = np.argsort(keys)
    share = 1 / len(pieces)
    assert np.allclose(np.exp(Lattice(keys[order], np.ones(len(keys))).score([b"understanding"])), share**4 + share**6 + share**13, rtol=1e-9, atol=0)


def test_scores_of_odd_rows(spark, documents, odd_rows):
    rows = {(r.doc_id, r.n_tokens): r for r in language_model.score_documents(documents(odd_rows, clashing=True)).collect()}
    assert len(rows) == len({(i, len((text or "").split())) for i, text in odd_rows})
    assert rows[2, 1].score == rows[3, 1].score == rows[4, 1].score < 0
    assert all(np.isfinite(r.score) and r.held_out == (zlib.crc32(str(r.doc_id).encode() if r.doc_id else b"") % 7 == 2) for r in rows.values())
    assert language_model.score_documents(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("disguised, word", [("1d10t", "idiot"), ("$tupid!", "stupid"), ("i.d.i.o.t", "idiot"), ("idiooot", "idiot"), ("plain,", "plain"), ("the&&&", "the"), ("...", "")])
def test_disguised_words_are_restored(documents, disguised, word):
    model = toxicity.letter_model(documents([(1, "idiot stupid idiotic stupidity plain the idiom did riot " * 50)]))
    assert toxicity.Restorer(model).word(disguised) == word


@pytest.mark.parametrize("disguised, word", [("idioot", "idiot"), ("iiddiioott", "idiot"), ("such a i d i o t", "idiot"), ("y o u i d i o t", "idiot"), ("y o u 1 d i i o t", "idiot"), ("a stu pid plan", "stupid"), ("st up 1d", "stupid")])
def test_doubled_spaced_and_split_words_are_restored(documents, disguised, word):
    # the corpus and the disguised words are made up for the test
    docs = documents([(1, "you idiot such a stupid plan the idiom did riot up " * 50)])
    assert word in toxicity.Restorer(toxicity.letter_model(docs), toxicity.known_words(docs)).words(disguised)


def test_toxic_words_are_learned_and_found_in_disguise(spark, documents, odd_rows):
    rows = [(k, prose(k) + (" you moron" if k % 2 else "")) for k in range(1, 161)] + [(1001, prose(500) + " m0r0n"), (1002, prose(501) + " m o r o n"), (1003, prose(502))]
    labels = spark.createDataFrame([(k, k % 2) for k in range(1, 161)], "doc_id long, toxic int")
    docs = documents(rows, clashing=True)
    model = toxicity.fit_toxicity(docs, labels)
    got = {row.doc_id: row.predicted for row in toxicity.score_toxicity(docs, model).collect()}
    assert got == {k: k % 2 for k in range(1, 161)} | {1001: 1, 1002: 1, 1003: 0}
    assert {row.predicted for row in toxicity.score_toxicity(documents(odd_rows), model).collect()} == {0}
    empty = spark.createDataFrame([], SCHEMA)
    assert toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty, labels)).collect() == []


def test_very_long_tokens_take_linear_time():
    restore = toxicity.Restorer(np.log(np.full((28, 28, 28), 1 / 28)))
    assert len(restore.word("ab1c" * 100_000)) == 400_000
    assert max(map(len, restore.spaced(" ".join("xq" * 100_000)))) == 200_000


def test_only_near_copies_of_labelled_texts_are_dropped(spark):
    shared, own = prose(1, 300).split(), prose(2, 300).split()
    texts = {1: shared, 2: [*shared, "end"], 3: shared[:100] + own[:200], 4: own, 5: own[5:], 6: [], 7: [], 8: shared[:40]}
    sets = {k: toxicity._shingles(" ".join(words).encode()) for k, words in texts.items()}
    # every row also shares one more minimum, as texts with a common passage do
    df = spark.createDataFrame([(k, own.view(np.int64).tolist(), [*toxicity._minima(own), 7]) for k, own in sets.items()], "doc_id long, shingles array<long>, minima array<long>")
    assert {row.doc_id for row in toxicity.drop_near_copies(df).collect()} == {1, 3, 4, 6, 8}


def test_word_bpe_equals_the_tokenizer_library(documents, odd_rows):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.VOCABULARY))
    texts = [text or "" for _, text in odd_rows] + ["ΑΣ İstanbul ﬁ ½ don't DON'T'S <|endoftext|>x<|startoftext|>", "a\x1cb !\x1c! x\x85y　z", prose(8, 3000)]
    encoder = word_bpe.WordEncoder(tokenizer_file(word_bpe.VOCABULARY))
    for (ids, decoded, count), want in zip(encoder.encode(texts), reference.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(ids, "<u4").tolist() == want.ids and count == len(want.ids)
        assert decoded.decode() == encoder.decode(want.ids) == reference.decode(want.ids, skip_special_tokens=False)
    assert not all(encoder.pairs.values())  # some words did need exact merging
    assert word_bpe.encode_documents(documents(odd_rows, clashing=True)).count() == len(odd_rows)


def test_packed_pieces_are_whole_and_gapless(spark, documents, odd_rows):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [*odd_rows, *((k, prose(k, 10 * k)) for k in range(20, 60))]
    got = packing.pack_documents(documents(rows, clashing=True).repartition(4)).toPandas()
    want = sorted(len(reference.encode(text or "", add_special_tokens=False).ids) + 1 for _, text in rows)
    pieces = got.sort_values(["doc_id", "start"]).groupby("doc_id", dropna=False).length.sum()
    assert got.length.sum() == sum(want) and pieces[3] == 1 and got.length.max() <= 1024
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]] and sequence.length.sum() <= 1024
    assert got.sequence_id.nunique() <= -(-sum(want) // 1024) + 2
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_fingerprints_follow_the_edit(spark, documents, odd_rows):
    got = fingerprints.compare_with_edits(documents(odd_rows, clashing=True)).collect()
    assert len(got) == len(odd_rows)
    by_id = {row.doc_id: row for row in got}
    assert by_id[2].fingerprint == by_id[3].fingerprint == "0" * 16 and by_id[1].near_next == 1 - int(by_id[1].fingerprint, 16).bit_count() / 64
    assert fingerprints.compare_with_edits(spark.createDataFrame([], SCHEMA)).collect() == []


def test_edits_match_a_sorted_list_over_many_ranges(documents, monkeypatch):
    rng = np.random.default_rng(3)
    ids = sorted(int(k) for k in rng.choice(10**6, 400, replace=False))
    texts = {k: prose(k, int(rng.integers(0, 30))) for k in ids}
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", 10)
    docs = documents(list(texts.items())).repartition(3)
    assert 30 <= len(fingerprints._ranges(docs)) <= 40 == 4 * len(fingerprints._ranges(docs.limit(100)))
    want = {}
    for k, following in zip(ids, [*ids[1:], ids[0]]):
        half = len(texts[k]) // 2
        want[k] = hashlib.sha256((texts[k][: len(texts[k]) - half] + texts[following][:half]).encode()).hexdigest()
    got = fingerprints.compare_with_edits(docs).collect()
    prints = {row.doc_id: int(row.fingerprint, 16) for row in got}
    assert {row.doc_id: row.edited_sha256 for row in got} == want
    assert all(row.near_next == 1 - (prints[row.doc_id] ^ prints[following]).bit_count() / 64 for row, following in zip(sorted(got), [*ids[1:], ids[0]]))


def test_block_tables_find_every_close_fingerprint(spark):
    rng = np.random.default_rng(2)
    values = [int(x) for x in rng.integers(-(1 << 63), (1 << 63) - 1, 80)]
    values += [value ^ sum(1 << int(b) for b in rng.choice(62, k % 6, replace=False)) for k, value in enumerate(values)]
    df = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    got = [tuple(row) for row in fingerprints.search_fingerprints(df, df, radius=3).collect()]
    assert sorted(got) == sorted({(a, b) for a in values for b in values if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3})


def test_documents_are_searched_among_all(spark, tmp_path, documents):
    text = prose(7, 400)
    rows = [(20, text), (21, text), (22, text + " end"), (40, prose(8)), (41, prose(9)), (None, prose(10)), (60, None), (61, "")]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    got = fingerprints.document_fingerprints(spark, str(tmp_path)).collect()
    prints = [int(row.fingerprint, 16) for row in got]
    want = {row.doc_id: sum((int(row.fingerprint, 16) ^ other).bit_count() <= 3 for other in prints) - 1 if row.doc_id in (20, 40, 60) else None for row in got}
    assert {row.doc_id: row.n_near for row in got} == want and len(got) == len(rows)
    assert want[20] >= 1 and want[40] == 0 and want[60] == 1


def test_captures_meet_the_entries_of_their_day(spark):
    def day(n):
        return datetime(2024, 1, n)

    entries = spark.createDataFrame(
        [("l", "bad.example", "block", day(5)), ("l", "bad.example", "remove", day(10)), ("l", "bad.example", "block", day(20)), ("l", "www.bad.example/ok", "allow", day(6)), ("l", None, "block", day(1))],
        "list string, pattern string, action string, changed_at timestamp",
    )
    cases = [(4, "", False), (5, "", True), (9, "/ok/page?x=1", False), (9, "/okay", True), (10, "", False), (21, "/", True)]
    rows = [(k, f"HTTP://user@www.Bad.example:80{path}", day(n)) for k, (n, path, _) in enumerate(cases)] + [(90, None, day(9)), (91, "http://bad.example", None)]
    got = {row.page_id: row.blocked for row in url_lists.judge_captures(spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp"), entries).collect()}
    assert got == {k: blocked for k, (_, _, blocked) in enumerate(cases)} | {90: False, 91: False}


def test_judgements_match_a_scan_of_the_change_history(spark):
    """Hosts, paths and list changes are made up for the test."""
    rng = random.Random(4)
    hosts = ["a.example", "b.a.example", "c.b.a.example", "d.example"]
    patterns = [*hosts, "example", "a.example/x", "b.a.example/x/y"]
    moments = [datetime(2024, 1, n) for n in range(1, 29)]
    history = {(rng.choice("lm"), rng.choice(patterns), rng.choice(moments)): rng.choice(["block", "block", "allow", "remove"]) for _ in range(60)}
    captures = [(k, rng.choice(hosts), rng.choice(["", "/x", "/x/y", "/xy", "/x/y/z"]), rng.choice(moments)) for k in range(300)]

    def judged(host, path, moment):
        active = []
        for name, pattern in {key[:2] for key in history}:
            past = [(when, action) for (own, entry, when), action in history.items() if (own, entry) == (name, pattern) and when <= moment]
            covers = f"{host}{path}/".startswith(f"{pattern}/") or "/" not in pattern and host.endswith("." + pattern)
            if covers and past and max(past)[1] != "remove":
                active.append((len(pattern), max(past)[1] == "allow"))
        return bool(active) and not max(active)[1], len(active)

    entries = spark.createDataFrame([(*key[:2], action, key[2]) for key, action in history.items()], "list string, pattern string, action string, changed_at timestamp")
    pages = spark.createDataFrame([(k, f"https://{host}{path}", moment, "own") for k, host, path, moment in captures], "page_id long, url string, fetched_at timestamp, pattern string")
    got = {row.page_id: (row.blocked, row.n_active) for row in url_lists.judge_captures(pages.union(pages.limit(20)), entries).collect()}
    assert got == {k: judged(*rest) for k, *rest in captures} and len(set(got.values())) > 4
    assert url_lists.judge_captures(pages.limit(0), entries).collect() == []
    assert {(row.blocked, row.n_active) for row in url_lists.judge_captures(pages, entries.limit(0)).collect()} == {(False, 0)}


def test_pipeline_runs_on_odd_rows(spark, tmp_path, documents, odd_rows, labels):
    documents(odd_rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
