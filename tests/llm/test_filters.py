"""Quality rules, line removal, near duplicates and secrets against plain Python on small tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from folio.llm import lines, near_duplicates, quality, secrets
from tests.llm.conftest import CLASHING, SCHEMA, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rule_counts(text):
    words = WORD.findall(text)
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    often = Counter(windows)
    covered = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(8)}
    filled = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(filled) - len(set(filled)), len(covered)


def test_rule_counts_match_plain_counting(documents, odd_rows):
    again = " ".join(["one two three four five six seven eight nine"] * 3)
    rows = [*odd_rows, (20, again + "\nA # line\nA # line\n\n\n" + prose(9)), (21, prose(9, 19)), (22, prose(9, 20))]
    got = sorted(map(tuple, quality.judge_documents(documents(rows), None).drop("probability").collect()), key=str)
    want = []
    for i, text in rows:
        counts = rule_counts(text or "")
        failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        want.append((i, *counts, failed, not failed))
    assert got == sorted(want, key=str)


def test_classifier_separates_held_out_texts(spark, documents):
    rows = [(k, prose(k) if k % 2 else prose(k).replace(" ", " ### ")) for k in range(200)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(100)], "doc_id long, quality int")
    model = quality.fit_quality(documents(rows), labels)
    kept = {row.doc_id for row in quality.keep_good(documents(rows), model).collect()}
    assert kept == {k for k in range(200) if k % 2}


def test_shared_lines_stay_in_the_largest_document_only(documents):
    shared, short, rare = "This  line is shared by many of the documents.", "Too short to count", "This line is shared by only four documents here."
    rows = [(k, f"{prose(k)}\n \t{shared.upper() if k % 2 else shared}\n{short}\n{rare if k < 4 else ''}\n{shared}") for k in range(9)] + [(10, None), (None, shared)]
    got = {row.doc_id: row.text for row in lines.drop_repeated_lines(documents(rows)).collect()}
    assert got[8] == rows[8][1] and got[10] is None and got[None] == ""
    assert got[3] == f"{prose(3)}\n{short}\n{rare}" and got[5] == f"{prose(5)}\n{short}\n"


def test_line_removal_matches_a_plain_count(spark, tmp_path, documents, odd_rows):
    rng = random.Random(6)
    pool = [f"{'é' * (k % 3)}Line {k} " + "w" * (26 + k % 12) for k in range(25)]  # around the smallest length, in bytes and in letters
    rows = [*odd_rows, *((100 + k, "\n".join(rng.choice(["", " \t", "\r"]) + rng.choice([str.upper, str.lower, str])(rng.choice(pool)) for _ in range(rng.randint(1, 9)))) for k in range(60))]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    holders = {}
    for place, (i, text) in enumerate(rows):
        for own in set(map(key, (text or "").split("\n"))):
            holders.setdefault(own, []).append(-1 if i is None else i)
    want = []
    for i, text in rows:
        parts = (text or "").split("\n")
        kept = [part for part in parts if len(key(part)) < 40 or len(holders[key(part)]) < 5 or i == max(holders[key(part)])]
        want.append((i, len(parts), len(parts) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    got = list(map(tuple, lines.document_lines(spark, str(tmp_path)).collect()))
    assert sorted(got, key=str) == sorted(want, key=str) and sum(row[2] for row in got) > 50


def test_line_filters_grow_with_the_lines(documents):
    sizes = [lines.filter_segments(documents([(1, "line\n" * n)])) for n in (0, 4095, 4096, 40_000, 400_000)]
    assert sizes == [1, 1, 2, 16, 128]


def brute_simhash(text, width=4):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + width]).encode(), 42) for k in range(max(1, len(words) - width + 1))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_bit_counting(odd_rows):
    for _, text in odd_rows:
        assert near_duplicates.simhash((text or "").encode()) == brute_simhash(text or "")


def test_links_and_components_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    prints = [int(x) for x in rng.integers(0, 1 << 63, 40)]
    for origin in (prints[0], prints[1]):  # two dense groups besides scattered values
        prints += [origin ^ sum(1 << int(bit) for bit in rng.choice(12, rng.integers(1, 5), replace=False)) for _ in range(60)]
    prints += [value ^ 0b1111 << 30 for value in prints[2:10]] + [value ^ 0b11111 << 30 for value in prints[10:20]]
    prints = sorted(set(prints))
    root = {value: value for value in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            low = min(root[b] for b in prints if (a ^ b).bit_count() <= 4)
            changed, root[a] = changed or low < root[a], min(low, root[a])
    links = near_duplicates.near_links(spark.createDataFrame([(value,) for value in prints], "fingerprint long"))
    found = {row.node: row.root for row in near_duplicates.components(links).collect()}
    assert {value: found.get(value, value) for value in prints} == root


def test_one_document_of_each_group_stays(documents):
    text = prose(1, 400)
    rows = [(5, text), (3, text + " end"), (9, text), (9, text), (4, prose(2)), (None, prose(2)), (None, prose(3)), (7, None), (8, "")]
    kept = near_duplicates.keep_first_of_groups(documents(rows)).collect()
    assert sorted(((row.doc_id, row.text) for row in kept), key=str) == sorted([(3, text + " end"), (4, prose(2)), (None, prose(3)), (7, None)], key=str)


# The credentials below are invented for these tests.
LIVE, COPIED = "f00dbeef" * 4 + "a1", "0123456789abcdef" * 2


def test_secret_positions_and_owner_counts(spark):
    rows = [(1, f'é token = "{LIVE}" and PASSWORD: abc', "a"), (2, "AKIA" + "Z9" * 9 + " secret=token:longvalue", "a"), (3, None, None), (4, "api_key=Zx9Qw8Er7Ty6Ui5Op4As3Df2", None)]
    rows += [(10 + k, f"see {COPIED}", f"owner{k}") for k in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {(r.doc_id, secrets.KINDS[r["rank"]][0], r.start, r.end, r.live) for r in secrets.find_secrets(docs).collect()}
    assert found == {(1, "assign", 2, 45, True), (1, "hex", 11, 45, True), (2, "access", 0, 22, True), (4, "assign", 0, 32, True), (4, "opaque", 8, 32, True)} | {
        (10 + k, "hex", 4, 36, False) for k in range(6)
    }
    masked = {row.doc_id: row.text for row in secrets.mask_live_secrets(docs).collect()}
    assert masked[1] == f'é token = "{secrets.MASK}" and PASSWORD: abc' and masked[3] is None and masked[10] == rows[4][1]


def test_a_secret_in_very_many_documents_of_one_owner_is_an_example(spark):
    often, seldom = "AKIA" + "EXAMPLE7" * 2, "AKIA" + "Q4" * 8  # made up for the test
    rows = [(k, f"key {often}", "one") for k in range(secrets.MAX_DOCUMENTS + 1)] + [(1000 + k, f"key {seldom}", "one") for k in range(secrets.MAX_DOCUMENTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {(row.secret, row.live) for row in secrets.find_secrets(docs).collect()} == {(often, False), (seldom, True)}
    assert {row.text for row in secrets.mask_live_secrets(docs).collect()} == {f"key {often}", f"key {secrets.MASK}"}


def test_secret_digests_match_plain_patterns(spark, tmp_path):
    """The credentials are random letters made up for the test."""
    rng = random.Random(8)
    bits = ["password", "Secret", "api_key", "apikey", "TOKEN", ": ", "=", ' = "', '"', "'", " ", "\n", "é", "🙂", "abc12", "AKIA", "Q7" * 8, "Q7" * 7, "0f" * 11, "0f" * 13, "deadbeef", "-x.", "Zx9Qw8Er7Ty6Ui5Op4As3Df2"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 40))) for _ in range(300)] + [None, ""]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("source", F.lit("s")).write.parquet(str(tmp_path / "documents.parquet"))
    patterns = [
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", r"AKIA[A-Z0-9]+", 0, 20),
        ("hex", r"[0-9a-f]+", 0, 24),
    ]
    for row in secrets.document_secrets(spark, str(tmp_path)).collect():
        found = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, p, group, least) in enumerate(patterns) for m in re.finditer(p, texts[row.doc_id] or "") if len(m[group]) >= least]
        labels = [label for *_, label in sorted(found)]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(rank == k for _, rank, _ in found) for k in range(3))
        assert row.base_sha256 == hashlib.sha256(",".join(labels).encode()).hexdigest() and set(labels) <= set(row.spans.split(","))


def stages(labels):
    return {
        "quality": lambda docs: quality.keep_good(docs, quality.fit_quality(docs, labels)),
        "lines": lines.drop_repeated_lines,
        "near duplicates": near_duplicates.keep_first_of_groups,
        "secrets": secrets.mask_live_secrets,
    }


def test_masks_only_where_the_secret_stands(documents):
    """The credentials are made up for the test."""
    text = "é token: cation and higher education, secret: 0123456789abcdef0123456789abcdef end"
    masked = secrets.mask_live_secrets(documents([(1, text)])).first().text
    assert masked == f"é token: {secrets.MASK} and higher education, secret: {secrets.MASK} end"


@pytest.mark.parametrize("name", ["quality", "lines", "near duplicates", "secrets"])
def test_filters_pass_odd_rows_and_foreign_columns(spark, documents, odd_rows, labels, name):
    docs = documents(odd_rows, clashing=True)
    out = stages(labels)[name](docs)
    assert out.schema.names == docs.schema.names
    rows = out.collect()
    assert 0 < len(rows) <= len(odd_rows) and all(row[column] == "own value" for row in rows for column in CLASHING)
    assert stages(labels)[name](spark.createDataFrame([], SCHEMA)).collect() == []


def test_kept_digest_of_a_null_text(spark, tmp_path, documents):
    documents([(1, None), (2, "one\ntwo")]).write.parquet(str(tmp_path / "documents.parquet"))
    got = {row.doc_id: tuple(row)[1:] for row in lines.document_lines(spark, str(tmp_path)).collect()}
    assert got == {1: (1, 0, hashlib.sha256(b"").hexdigest()), 2: (2, 0, hashlib.sha256(b"one\ntwo").hexdigest())}
    assert spark.read.parquet(str(tmp_path / "documents.parquet")).filter(F.col("text").isNull()).count() == 1
