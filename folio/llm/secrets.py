"""Secret scans: find credential-like strings and judge them by who else has them.

Fixed patterns find assignments (``token = "…"``), cloud access keys and long
hexadecimal strings; a looser one finds other opaque tokens.  Every candidate
string is then counted over the whole corpus by distinct owners and distinct
documents.  A string that many owners or very many documents hold is a copied
example; any other looks live.  Pattern finds are always reported, opaque
tokens only if they look live.

Everything runs as DataFrame expressions.  Positions count code points.

Defined results: a null text is empty and has no finds; repeated rows have
the same finds each and count once; a missing owner counts as no owner, which
never makes a string an example; an empty table gives an empty result;
further columns pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.session import store

#: Strings held by more distinct owners than this are widely copied examples.
MAX_OWNERS = 4
#: So are strings held by more distinct documents than this, however few owners these have.
MAX_DOCUMENTS = 100
MASK = "[secret]"

#: Kind, pattern, group that holds the secret, its smallest length; in the order in which ties are listed.
KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("opaque", r"[A-Za-z0-9+/_-]{24,}", 0, 24),
)
_BASE = 3


def _opaque(value: Column) -> Column:
    """Mixed letters and digits, many of them different, and no plain lower-case hexadecimal string or access key."""
    return (
        value.rlike("[0-9].*[0-9].*[0-9]")
        & value.rlike("[A-Za-z].*[A-Za-z].*[A-Za-z]")
        & ~value.rlike("^([0-9a-f]+|AKIA[A-Z0-9]+)$")
        & (F.size(F.array_distinct(F.split(value, ""))) >= 10)
    )


def _candidates(docs: DataFrame, owner: str) -> DataFrame:
    """All pattern finds: document, text key, owner, kind, running number, secret, gap before and length."""
    hits = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col(owner).alias("owner"), "text").filter(
        F.col("text").rlike("|".join(f"(?:{pattern})" for _, pattern, _, _ in KINDS))
    )
    kinds = [
        F.struct(
            F.lit(rank).alias("rank"),
            F.lit(least).alias("least"),
            F.arrays_zip(
                F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("found"),
                F.regexp_extract_all("text", F.lit(pattern), F.lit(group)).alias("secret"),
                F.transform(F.split("text", pattern, -1), F.length).alias("gap"),
            ).alias("finds"),
        )
        for rank, (_, pattern, group, least) in enumerate(KINDS)
    ]
    return (
        hits.select("doc_id", "text_key", "owner", F.explode(F.array(*kinds)).alias("kind"))
        .select("doc_id", "text_key", "owner", "kind.rank", "kind.least", F.posexplode("kind.finds").alias("number", "find"))
        .filter(F.col("find.found").isNotNull())
        .select("doc_id", "text_key", "owner", "rank", "least", "number", "find.secret", "find.gap", F.length("find.found").alias("size"))
    )


def find_secrets(docs: DataFrame, owner: str = "source") -> DataFrame:
    """One row per find: ``doc_id``, ``text_key``, ``rank`` (of KINDS), ``start``, ``end``, ``secret``, ``live``.

    The counts cover all candidates of the corpus; both distinct counts
    are pre-aggregated, so a string in a third of all documents does not
    gather in one task.
    """
    found = store(_candidates(docs, owner), "secret-candidates")
    owners = found.select("secret", "owner", "doc_id").groupBy("secret").agg(F.countDistinct("owner").alias("n_owners"), F.countDistinct("doc_id").alias("n_documents"))
    order = Window.partitionBy("doc_id", "text_key", "rank").orderBy("number")
    spans = (
        found.drop("owner")
        .distinct()
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(order))
        .filter((F.length("secret") >= F.col("least")) & ((F.col("rank") < _BASE) | _opaque(F.col("secret"))))
        .withColumn("start", F.col("end") - F.col("size"))
    )
    live = (F.col("n_owners") <= MAX_OWNERS) & (F.col("n_documents") <= MAX_DOCUMENTS)
    return spans.join(owners, "secret").filter((F.col("rank") < _BASE) | live).select("doc_id", "text_key", "rank", "start", "end", "secret", live.alias("live"))


def mask_live_secrets(docs: DataFrame, owner: str = "source") -> DataFrame:
    """``docs`` with every live-looking secret replaced by MASK where it was found; copied examples stay.

    The secret is the end of its find; secrets that overlap get one mask.
    """
    earlier = Window.partitionBy("doc_id", "text_key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    places = (
        find_secrets(docs, owner)
        .filter("live")
        .select("doc_id", "text_key", (F.col("end") - F.length("secret")).alias("start"), "end")
        .withColumn("done", F.coalesce(F.max("end").over(earlier), F.lit(0)))
        .groupBy(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"))
        .agg(F.array_sort(F.collect_list(F.struct("start", "end", "done"))).alias("__places"), F.max("end").alias("__last"))
    )
    joined = docs.withColumn("__text", F.xxhash64("text")).join(places, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__key")), "left")

    def piece(place: Column) -> Column:
        """The text since the last secret, then the mask; nothing for a secret that begins within another."""
        return F.when(place["start"] >= place["done"], F.concat(F.substring("text", place["done"] + 1, place["start"] - place["done"]), F.lit(MASK))).otherwise(F.lit(""))

    rest = F.substring("text", F.col("__last") + 1, F.length("text"))
    masked = F.when(F.col("__places").isNull(), F.col("text")).otherwise(F.concat(F.array_join(F.transform("__places", piece), ""), rest))
    return joined.withColumn("text", masked).select(*[F.col(f"`{name}`") for name in docs.columns])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets of every document of the folder; a source is an owner."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    name = F.element_at(F.array(*[F.lit(kind) for kind, *_ in KINDS]), F.col("rank") + 1)
    label = F.concat_ws(":", name, F.col("start").cast("string"), F.col("end").cast("string"))
    by_document = (
        find_secrets(docs)
        .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
        .agg(
            *[F.count_if(F.col("rank") == rank).alias(f"n_{KINDS[rank][0]}") for rank in range(len(KINDS))],
            F.count_if("live").alias("n_live"),
            F.array_sort(F.collect_list(F.struct("start", "rank", label.alias("label")))).alias("finds"),
        )
    )
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key")).join(by_document, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")

    def listed(finds: Column) -> Column:
        return F.coalesce(F.array_join(F.transform(finds, lambda find: find["label"]), ","), F.lit(""))

    return rows.select(
        "doc_id",
        *[F.coalesce(F.col(f"n_{kind}"), F.lit(0)).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(F.filter("finds", lambda find: find["rank"] < _BASE)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("finds")).alias("spans"),
        F.coalesce("n_opaque", F.lit(0)).alias("n_opaque"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"),
    )
