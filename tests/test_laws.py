"""Whole-table checks against plain-Python computations and stated laws."""

from __future__ import annotations

import math
import re
from collections import deque

import pandas as pd
import pytest
from pyspark.sql import functions as F

from folio.operators import cleaning
from folio.plans import catalog, hybrid, quality, requestlog
from folio.sources import tables


def python_throttle(log: pd.DataFrame, limit: int = 100, window_us: int = 60_000_000) -> dict[int, tuple[bool, int | None]]:
    ev = log.drop_duplicates("event_id").copy()
    uid = ev["user_id"].fillna("").str.strip()
    ev["client"] = uid.where(uid != "", ev["ip_address"])
    ev["t"] = (ev["ts"].astype("int64") // 1000).astype("int64")
    out = {}
    for _, g in ev.sort_values(["client", "t", "event_id"]).groupby("client", sort=False):
        q: deque[int] = deque()
        for eid, t in zip(g["event_id"], g["t"]):
            while q and q[0] <= t - window_us:
                q.popleft()
            if len(q) < limit:
                q.append(t)
                out[int(eid)] = (True, len(q))
            else:
                out[int(eid)] = (False, None)
    return out


def _log_pandas(spark, folder):
    df = tables.api_log(spark, folder).select("event_id", "ts", "user_id", "ip_address").toPandas()
    df["ts"] = pd.to_datetime(df["ts"])
    return df


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_throttle_matches_sequential_replay(spark, scale):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    want = python_throttle(_log_pandas(spark, folder))
    got = {r.event_id: r.admitted for r in requestlog.throttle_events(spark, folder).collect()}
    assert len(got) == len(want)
    assert got == {k: v[0] for k, v in want.items()}
    assert sum(not v for v in got.values()) > 0, "the limit never applied; the check would be empty"


def test_quota_usage_matches_replay(spark, sf01):
    want = python_throttle(_log_pandas(spark, sf01))
    got = requestlog.quota_usage(spark, sf01).collect()
    assert all(1 <= r.current_usage <= 100 and r.remaining == 100 - r.current_usage for r in got)
    assert {r.event_id: r.current_usage for r in got} == {k: v[1] for k, v in want.items() if v[0]}


def test_split_is_exact_disjoint_and_stable(spark, sf01):
    clean = cleaning.clean_ratings(tables.ratings(spark, sf01))
    n = clean.count()
    a = cleaning.train_test_split(clean, ["seq"], 0.8, 42)
    b = cleaning.train_test_split(clean.repartition(3, "user_id"), ["seq"], 0.8, 42)
    ra = {r.seq: r.split for r in a.collect()}
    rb = {r.seq: r.split for r in b.collect()}
    assert len(ra) == n and ra == rb
    assert sum(v == "train" for v in ra.values()) == math.floor(n * 0.8)
    other = {r.seq: r.split for r in cleaning.train_test_split(clean, ["seq"], 0.8, 7).collect()}
    assert other != ra


def test_split_does_not_follow_seq(spark, sf01):
    clean = cleaning.clean_ratings(tables.ratings(spark, sf01))
    rows = sorted((r.seq, r.split) for r in cleaning.train_test_split(clean).collect())
    first = [s for _, s in rows[: len(rows) // 5]]
    assert 0.6 < first.count("train") / len(first) < 0.95


def test_equal_requests_get_equal_keys(spark, sf01):
    keys = hybrid.fingerprint_requests(spark, sf01)
    reqs = tables.requests(spark, sf01)
    fields = [c for c in reqs.columns if c not in ("request_id", "submitted_at")]
    sig = reqs.select("request_id", F.md5(F.to_json(F.struct(*fields))).alias("sig"))
    joined = keys.join(sig, "request_id").filter(F.col("cache_key").isNotNull())
    spread = joined.groupBy("sig").agg(F.countDistinct("cache_key").alias("n"), F.count(F.lit(1)).alias("c"))
    assert spread.filter("n > 1").count() == 0
    assert spread.filter("c > 1").count() > 0, "no repeated requests; the check would be empty"
    bad = joined.filter(F.md5("cache_key") != F.col("fingerprint")).count()
    assert bad == 0


WS = r"[\s\x1c-\x1f]+"


def py_normalize(s):
    s = "" if s is None else s
    s = re.sub(WS, " ", s.lower())
    s = re.sub(r"[^a-z0-9 .,;:!?\-]", "", s)
    return s.strip()


def py_decimal(s):
    if s is None:
        return None
    t = s.strip()
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t):
        return None
    return float(t)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_catalog_matches_python(spark, scale):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    books = tables.books(spark, folder).toPandas().sort_values("seq")
    first = books.drop_duplicates("isbn", keep="first").copy()
    first["isbn"] = first["isbn"].map(lambda s: s.strip())
    kept = first[first["isbn"].str.len() >= 10].copy()
    years = kept["year"].map(py_decimal)
    median = years.dropna().median()
    want = {}
    for r, y in zip(kept.itertuples(), years):
        y = median if y is None or (isinstance(y, float) and math.isnan(y)) else y
        want[r.seq] = (
            r.isbn,
            py_normalize("Unknown Title" if r.title is None else r.title)[:500],
            py_normalize("Unknown Author" if r.author is None else r.author)[:200],
            min(max(y, 1000.0), 2024.0),
            ("Unknown Publisher" if r.publisher is None else r.publisher)[:200],
            r.image_url if isinstance(r.image_url, str) and r.image_url.startswith("http") else "",
        )
    got = {r.seq: (r.isbn, r.title, r.author, r.year, r.publisher, r.image_url) for r in catalog.clean_catalog(spark, folder).collect()}
    assert got == want


def py_isbn_valid(s):
    c = re.sub(r"[\s-]", "", s or "")
    if re.fullmatch(r"[0-9]{9}[0-9X]", c):
        vals = [10 if ch == "X" else int(ch) for ch in c]
        return sum(v * w for v, w in zip(vals, range(10, 0, -1))) % 11 == 0
    if re.fullmatch(r"[0-9]{13}", c):
        total = sum(int(ch) * (1 if i % 2 == 0 else 3) for i, ch in enumerate(c[:12]))
        return (10 - total % 10) % 10 == int(c[12])
    return False


def test_isbn_audit_matches_python(spark, odd):
    got = catalog.audit_isbns(spark, odd).collect()
    assert all(r.valid == py_isbn_valid(r.isbn) for r in got)
    assert any(not r.valid for r in got) and any(r.valid for r in got)


def test_catalog_rules_match_python(spark, odd):
    books = {r.seq: r for r in tables.books(spark, odd).collect()}
    got = quality.validate_catalog_rows(spark, odd).collect()
    for r in got:
        b = books[r.seq]
        want = []
        if not py_isbn_valid(b.isbn):
            want.append("isbn")
        if b.title is None or b.title.strip() == "" or len(b.title) > 1000:
            want.append("title")
        if b.author is None or b.author.strip() == "":
            want.append("author")
        if b.year is not None and not (re.fullmatch(r"[+-]?\d+", b.year.strip()) and 1000 <= int(b.year.strip()) <= 2024):
            want.append("year")
        if b.image_url not in (None, "") and not (b.image_url.startswith("http://") or b.image_url.startswith("https://")):
            want.append("image_url")
        assert list(r.violations) == want, (r.seq, b)
        assert r.valid == (not want)


def test_table_round_trip_keeps_every_row(spark, sf01):
    from folio.plans import pipelines

    out = pipelines.table_roundtrip(spark, sf01)
    cols = ["isbn", "title", "author", "year", "publisher", "image_url", "seq"]
    src = sorted(tuple(getattr(r, c) for c in cols) for r in tables.books(spark, sf01).collect())

    def norm(t):
        return tuple(None if v == "" else v for v in t)

    def key(t):
        return tuple((x is None, str(x)) for x in t)

    for copy in ("parquet", "csv"):
        got = [tuple(getattr(r, c) for c in cols) for r in out.filter(F.col("copy") == copy).collect()]
        want = src if copy == "parquet" else [norm(t) for t in src]
        assert sorted(got, key=key) == sorted(want, key=key)
