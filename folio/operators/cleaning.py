"""Cleaning, de-duplication, imputation, scaling and splitting of raw tables.

Row order matters in the raw exports (keep-first / keep-last), so every
de-duplication takes an explicit ordering column instead of relying on file
order.  Statistics that feed a row-wise expression (medians, min / max) are
computed once as a one-row aggregate and attached as a scalar subquery, so
they never require a join with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions import isbn as isbn_fn
from folio.functions import text as text_fn
from folio.functions import vectors as vec_fn
from folio.functions.numbers import clip, nan_to_null, parse_decimal
from folio.operators.quantiles import exact_quantiles

def dedupe_ordered(df: DataFrame, keys: Sequence[str], order_by: str | Sequence[str], keep: str = "first") -> DataFrame:
    """Keep the first (or last) row per key by an explicit order.

    A row_number filter of 1 becomes a partial ``WindowGroupLimit`` before the
    shuffle, so even a key repeated on a third of all rows forwards only one
    row per map task.  Null keys form one group, as in pandas.
    """
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    order = [F.col(c).asc() if keep == "first" else F.col(c).desc() for c in order_by]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def stats_row(df: DataFrame, aggs: dict[str, Column]) -> Column:
    """One aggregate pass over ``df`` returned as a struct-valued scalar subquery."""
    return df.agg(F.struct(*[a.alias(n) for n, a in aggs.items()]).alias("s")).scalar()


def impute_median(df: DataFrame, cols: Sequence[str], source: DataFrame | None = None) -> DataFrame:
    """Fill nulls (and NaN) with the exact, linearly interpolated median of each column.

    ``source`` is the frame the medians are taken from (default ``df``).
    """
    medians = exact_quantiles(df if source is None else source, cols, [0.5])
    for c in cols:
        df = df.withColumn(c, F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(medians[c][0]).cast("double")))
    return df


def minmax_scale(df: DataFrame, cols: Sequence[str], suffix: str = "_normalized") -> DataFrame:
    """Add ``<col><suffix> = (x − min) / (max − min)``; 0 for a constant column.  An empty suffix replaces the column."""
    aggs = {}
    for c in cols:
        aggs[f"{c}_min"] = F.min(F.col(c).cast("double"))
        aggs[f"{c}_max"] = F.max(F.col(c).cast("double"))
    stats = stats_row(df, aggs)
    for c in cols:
        lo, hi = stats[f"{c}_min"], stats[f"{c}_max"]
        x = F.col(c).cast("double")
        df = df.withColumn(c + suffix, F.when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo)))
    return df


def clean_catalog(
    books: DataFrame,
    order_by: str = "seq",
    min_year: int = 1000,
    max_year: int = 2024,
    title_length: int = 500,
    author_length: int = 200,
    publisher_length: int = 200,
) -> DataFrame:
    """Clean the raw catalog; the order of the steps matters.

    1. keep the first row per ISBN as stored (padded twins are distinct keys);
    2. strip the ISBN and keep those of at least 10 characters;
    3. fill and normalise title and author, then cut them;
    4. parse the year, impute the median of step 2's survivors, then clip;
    5. fill and cut the publisher (not normalised);
    6. keep image URLs starting with 'http', else ''.
    """
    first = dedupe_ordered(books, ["isbn"], order_by, keep="first")
    kept = first.withColumn("isbn", text_fn.strip("isbn")).filter(
        F.col("isbn").isNotNull() & (F.length("isbn") >= 10)
    )
    kept = kept.withColumn("year", parse_decimal("year"))
    median_year = kept.agg(F.median("year")).scalar()
    return kept.select(
        F.col(order_by),
        "isbn",
        F.substring(text_fn.normalize_text(F.coalesce(F.col("title"), F.lit("Unknown Title"))), 1, title_length).alias("title"),
        F.substring(text_fn.normalize_text(F.coalesce(F.col("author"), F.lit("Unknown Author"))), 1, author_length).alias("author"),
        clip(F.coalesce(F.col("year"), median_year), float(min_year), float(max_year)).alias("year"),
        F.substring(F.coalesce(F.col("publisher"), F.lit("Unknown Publisher")), 1, publisher_length).alias("publisher"),
        F.when(F.col("image_url").startswith("http"), F.col("image_url")).otherwise(F.lit("")).alias("image_url"),
    )


def valid_rating(c: str = "rating", low: float = 0.0, high: float = 10.0) -> Column:
    r = F.col(c)
    return r.isNotNull() & ~F.isnan(r) & (r >= low) & (r <= high)


def clean_ratings(ratings: DataFrame, order_by: str = "seq") -> DataFrame:
    """Keep ratings in 0..10 (null and NaN drop), then the last row per (user, ISBN).

    Keys are compared exactly as stored; a rating of 0 is valid and kept.
    """
    valid = ratings.filter(valid_rating("rating"))
    last = dedupe_ordered(valid, ["user_id", "isbn"], order_by, keep="last")
    return last.select(order_by, F.col("user_id").cast("string"), F.col("isbn").cast("string"), "rating")


def filter_by_activity(ratings: DataFrame, min_user: int = 200, min_item: int = 50) -> DataFrame:
    """Keep rows of users with ≥ ``min_user`` rows and ISBNs with ≥ ``min_item`` rows.

    Both counts come from the unfiltered input (one pass, not a k-core).  The
    counts are partially aggregated before their shuffle; only the keys that
    pass are joined back, as semi-joins that adaptive execution broadcasts
    when the surviving key sets are small.
    """
    users = ratings.groupBy("user_id").count().filter(F.col("count") >= min_user).select("user_id")
    items = ratings.groupBy("isbn").count().filter(F.col("count") >= min_item).select("isbn")
    return ratings.join(users, "user_id", "left_semi").join(items, "isbn", "left_semi")


def filter_cascade(
    ratings: DataFrame,
    books: DataFrame,
    min_user: int = 200,
    min_title: int = 50,
    rating_order: str = "seq",
    book_order: str = "seq",
) -> DataFrame:
    """Cascade activity filter: prolific users, then titles well rated among them.

    Users with more than ``min_user`` raw rows; join the catalog on ISBN
    (every matching row, null titles dropped); keep titles with at least
    ``min_title`` non-null ratings among the survivors; then the first row per
    (user, title) by rating order, then catalog order.
    """
    users = ratings.groupBy("user_id").count().filter(F.col("count") > min_user).select("user_id")
    kept = ratings.join(users, "user_id", "left_semi")
    cat = books.filter(F.col("title").isNotNull()).select("isbn", "title", F.col(book_order).alias("book_seq"))
    joined = kept.join(cat, "isbn", "inner")
    rated = nan_to_null(F.col("rating")).isNotNull()
    titles = joined.groupBy("title").agg(F.count_if(rated).alias("n")).filter(F.col("n") >= min_title).select("title")
    survivors = joined.join(titles, "title", "left_semi")
    first = dedupe_ordered(survivors, ["user_id", "title"], [rating_order, "book_seq"], keep="first")
    return first.select("user_id", "title", "isbn", "rating", F.col(rating_order).alias("seq"), "book_seq")


def attach_catalog(ratings: DataFrame, books: DataFrame, book_order: str = "seq") -> DataFrame:
    """Inner join of ratings to every catalog row with the same ISBN (as stored)."""
    cat = books.select("isbn", F.col(book_order).alias("book_seq"), "title", "author")
    return ratings.join(cat, "isbn", "inner").select("seq", "book_seq", "user_id", "isbn", "rating", "title", "author")


def title_covers(books: DataFrame, order_by: str = "seq") -> DataFrame:
    """One cover per title: the image URL of the title's first catalog row.

    ``min_by`` over a struct is a partial aggregate, so a title listed on a
    huge number of rows never gathers in one task.
    """
    first = books.filter(F.col("title").isNotNull()).groupBy("title").agg(
        F.min_by(F.struct(F.col("image_url"), F.col(order_by).alias("seq")), F.col(order_by)).alias("f")
    )
    url = F.col("f.image_url")
    return first.select(
        "title",
        F.when(url.isNull() | (url == ""), F.lit(None).cast("string")).otherwise(url).alias("image_url"),
        F.col("f.seq").alias("seq"),
    )


def normalize_text_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Apply :func:`folio.functions.text.normalize_text` to each column."""
    for c in cols:
        df = df.withColumn(c, text_fn.normalize_text(c))
    return df


def sanitize_text_columns(df: DataFrame, cols: Sequence[str], max_length: int = 1000) -> DataFrame:
    """Apply :func:`folio.functions.text.sanitize_text` to each column; null stays null."""
    for c in cols:
        df = df.withColumn(c, text_fn.sanitize_text(c, max_length))
    return df


def audit_isbns(df: DataFrame, col: str = "isbn") -> DataFrame:
    """Add ``isbn_clean``, ``kind`` ('isbn10', 'isbn13', 'other') and ``valid``."""
    clean = isbn_fn.clean_isbn(col)
    return df.withColumn("isbn_clean", clean).withColumn("kind", isbn_fn.isbn_kind(F.col("isbn_clean"))).withColumn(
        "valid", isbn_fn.isbn_valid(col)
    )


def conform_vectors(vectors: DataFrame, dim: int, col: str = "embedding") -> DataFrame:
    """Bring every vector to ``dim`` floats and flag failed and changed rows."""
    v = F.col(col)
    return vectors.select(
        "book_id",
        vec_fn.conform(v, dim).alias(col),
        v.isNull().alias("failed"),
        (v.isNull() | (F.size(v) != F.lit(dim))).alias("changed"),
    )


def _shortest_decimal(c: Column) -> Column:
    """Render a double the way Python's repr does for ordinary magnitudes.

    Spark prints doubles with Java's shortest round-trip digits; only the
    scientific form ('1.0E7') and very small values differ from Python, so
    those are rewritten from a fixed-point rendering.
    """
    s = c.cast("string")
    plain = F.regexp_replace(F.format_number(c, 10), ",", "")
    plain = F.regexp_replace(plain, r"0+$", "")
    plain = F.regexp_replace(plain, r"\.$", ".0")
    return F.when(s.contains("E"), plain).otherwise(s)


def item_text(content: DataFrame, style: str = "labelled", description_chars: int = 1000) -> DataFrame:
    """Text representation of each content book for TF-IDF and embeddings.

    ``labelled``: the non-null parts 'Title: …', 'Authors: …', 'Description: …'
    (first 1,000 characters), 'Categories: …', 'Published Year: …',
    'Average Rating: …', 'Num Pages: …' joined by newline and space.
    ``plain``: title, description and categories joined by spaces.
    """
    if style == "plain":
        text = F.concat_ws(" ", F.col("title"), F.col("description"), F.col("categories"))
        return content.select("book_id", text.alias("text"))
    rating = nan_to_null(F.col("average_rating").cast("double"))
    parts = [
        F.concat(F.lit("Title: "), F.col("title")),
        F.concat(F.lit("Authors: "), F.col("authors")),
        F.concat(F.lit("Description: "), F.substring(F.col("description"), 1, description_chars)),
        F.concat(F.lit("Categories: "), F.col("categories")),
        F.concat(F.lit("Published Year: "), F.col("published_year").cast("bigint").cast("string")),
        F.concat(F.lit("Average Rating: "), _shortest_decimal(rating)),
        F.concat(F.lit("Num Pages: "), F.col("num_pages").cast("bigint").cast("string")),
    ]
    return content.select("book_id", F.concat_ws("\n ", *parts).alias("text"))


FEATURE_COLUMNS = ("average_rating", "num_pages", "ratings_count")


def content_features(content: DataFrame, cols: Sequence[str] = FEATURE_COLUMNS, keep_imputed: bool = False) -> DataFrame:
    """Median-impute and min-max scale the numeric content columns; add the decade.

    The scaled columns are named ``<col>_normalized``; ``keep_imputed`` also
    fills the gaps of the columns themselves.  The decade is taken from the
    raw published year, which is not imputed.
    """
    present = [c for c in cols if c in content.columns]
    scaled = {f"{c}_normalized": F.col(c) for c in present}
    out = impute_median(content.withColumns(scaled), list(scaled)) if present else content
    if keep_imputed and present:
        out = out.withColumns({c: F.col(name) for c, name in zip(present, scaled)})
    if present:
        out = minmax_scale(out, list(scaled), suffix="")
    decade = (F.floor(F.col("published_year") / 10) * 10).cast("int")
    return out.withColumn("decade", decade)


def train_test_split(
    df: DataFrame,
    keys: Sequence[str] = ("seq",),
    train_size: float = 0.8,
    seed: int = 42,
    bucket_bits: int = 20,
) -> DataFrame:
    """Add ``split`` = 'train' for exactly floor(N × train_size) rows, else 'test'.

    Each row gets a seeded 64-bit hash of its keys; the hash order is the
    shuffle.  Rows are bucketed by the hash's top bits (uniform, so never
    skewed); a small table of per-bucket counts gives each bucket's offset,
    which decides every row except those of the one bucket that straddles the
    cut, which alone is ranked by a window.  The result does not depend on
    partitioning and no global sort or single-task window over the data is
    needed.
    """
    h = F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in keys])
    shift = 64 - bucket_bits
    hashed = df.withColumn("_h", h).withColumn("_b", F.shiftrightunsigned(F.col("_h"), shift))
    n_train = F.floor(hashed.agg(F.count(F.lit(1)).cast("double")).scalar() * F.lit(float(train_size)))
    counts = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    # The counts table has at most 2**bucket_bits rows, whatever the data size.
    w = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # The bucket holding position n_train (1-based); none when n_train is 0.
    cut = offsets.filter((F.col("_off") < n_train) & (F.col("_off") + F.col("_n") >= n_train))
    cut_row = cut.agg(F.max(F.struct("_b", "_off")).alias("c")).scalar()
    inside = hashed.filter(F.col("_b") == cut_row["_b"])
    wb = Window.partitionBy("_b").orderBy("_h", *keys)
    ranked_inside = inside.withColumn(
        "split",
        F.when(cut_row["_off"] + F.row_number().over(wb) <= n_train, F.lit("train")).otherwise(F.lit("test")),
    )
    outside = hashed.filter(F.coalesce(F.col("_b") != cut_row["_b"], F.lit(True))).withColumn(
        "split",
        F.when(cut_row.isNull(), F.lit("test"))
        .when(F.col("_b") < cut_row["_b"], F.lit("train"))
        .otherwise(F.lit("test")),
    )
    return ranked_inside.unionByName(outside).drop("_h", "_b")
