"""URL filters over time: judge each capture by the list entries active when it was fetched.

Lists change: an entry is added on one day, removed on another, perhaps added
again.  The dated changes of each entry become validity intervals, from one
change to the next.  Each capture is then joined as of its fetch time with
the entries for its host, for the host's parent domains and for the leading
parts of its path.  The most specific active entry decides; at equal length
an ``allow`` entry wins over a ``block`` entry.

Everything runs as DataFrame expressions.  An interval holds at most one
change of its entry at a time, so a capture meets each entry once at most,
and popular hosts are split by the ordinary skew handling of joins.

Defined results: a capture without URL or fetch time matches nothing and is
not blocked; entries without pattern, action or date are void; repeated
captures are reported once; of several changes of an entry at one time the
last by action name counts; empty tables give an empty or unblocked result;
further columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def normal_url(url: Column) -> Column:
    """Lower-case host without port, user and trailing dot, then the path without query and closing slash."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://", ""), r"[?#].*$", "")
    host = F.regexp_replace(F.lower(F.regexp_replace(F.regexp_extract(bare, r"^[^/]*", 0), r"^.*@", "")), r"\.?(:[0-9]*)?$", "")
    return F.regexp_replace(F.concat(host, F.regexp_extract(bare, r"/.*$", 0)), "/+$", "")


def _keys(page: Column) -> Column:
    """Patterns that may cover a page: its host, parent domains, and host with each leading part of the path."""
    host = F.split(F.element_at(F.split(page, "/"), 1), r"\.")
    parts = F.split(page, "/")
    domains = F.transform(F.sequence(F.lit(1), F.size(host)), lambda k: F.array_join(F.slice(host, k, F.size(host)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, F.lit(1), k), "/"))
    return F.array_distinct(F.concat(domains, paths))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals during which an entry held: ``list``, ``pattern``, ``action``, ``since``, ``until`` (null: still).

    ``entries`` has ``list``, ``pattern`` (a domain or a domain with a path),
    ``action`` (``block``, ``allow`` or ``remove``) and ``changed_at``.
    """
    changes = (
        entries.filter("pattern is not null and action is not null and changed_at is not null")
        .groupBy("list", normal_url(F.col("pattern")).alias("pattern"), "changed_at")
        .agg(F.max("action").alias("action"))
    )
    order = Window.partitionBy("list", "pattern").orderBy("changed_at")
    return changes.withColumn("until", F.lead("changed_at").over(order)).filter(F.col("action").isin("block", "allow")).withColumnRenamed("changed_at", "since")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``fetched_at``, ``blocked``, the deciding ``pattern`` and the number of active entries."""
    keys = ["page_id", "url", "fetched_at"]
    wanted = captures.select(*keys).distinct().select(*keys, F.explode(_keys(normal_url(F.col("url")))).alias("pattern"))
    met = (
        wanted.alias("c")
        .join(
            validity(entries).alias("e"),
            (F.col("c.pattern") == F.col("e.pattern")) & (F.col("e.since") <= F.col("c.fetched_at")) & (F.col("e.until").isNull() | (F.col("c.fetched_at") < F.col("e.until"))),
        )
        .select(*[f"c.{key}" for key in keys], F.struct(F.length("e.pattern").alias("size"), (F.col("e.action") == "allow").alias("allowed"), F.col("e.pattern").alias("pattern")).alias("entry"))
    )
    # captures that meet no entry come back by the union, so the join need not keep rows of common domains outside the list
    active = met.unionByName(captures.select(*keys), allowMissingColumns=True)
    return (
        active.groupBy(*keys)
        .agg(F.max("entry").alias("best"), F.count("entry").alias("n_active"))
        .select(*keys, F.coalesce(~F.col("best.allowed"), F.lit(False)).alias("blocked"), F.col("best.pattern").alias("pattern"), "n_active")
    )
