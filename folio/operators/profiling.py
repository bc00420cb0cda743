"""Table profiles, summaries and quality scores.

Each report is a single aggregate pass (or a fixed number of passes) over
the table, whatever its number of columns: per-column aggregates are laid
out side by side in one ``agg`` and unpivoted afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.functions.numbers import nan_to_null
from folio.operators.quantiles import exact_quantiles

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def is_numeric(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, NUMERIC_TYPES)


def missing(df: DataFrame, c: str) -> Column:
    """Null, or NaN for floating-point columns."""
    dt = df.schema[c].dataType
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


def value(df: DataFrame, c: str) -> Column:
    dt = df.schema[c].dataType
    return nan_to_null(F.col(c)) if isinstance(dt, (T.FloatType, T.DoubleType)) else F.col(c)


def quality_score(null_share: Column) -> Column:
    """0.5 above 50% nulls, 0.7 above 20%, 0.9 above 10%, else 1.0."""
    return (
        F.when(null_share > 0.5, F.lit(0.5))
        .when(null_share > 0.2, F.lit(0.7))
        .when(null_share > 0.1, F.lit(0.9))
        .otherwise(F.lit(1.0))
    )


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> Column:
    """Number of distinct rows over ``cols`` (nulls compare equal, NaN counts as null), as a scalar subquery."""
    fractional = {c for c, kind in df.dtypes if kind in ("double", "float")}
    return df.select(*[nan_to_null(c).alias(c) if c in fractional else F.col(c) for c in cols]).distinct().agg(F.count(F.lit(1))).scalar()


def profile_table(df: DataFrame, name: str, exclude: Sequence[str] = ("seq",)) -> DataFrame:
    """Per column: type, null count and share; per table: rows, columns, duplicate rows."""
    cols = [c for c in df.columns if c not in exclude]
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [F.count_if(missing(df, c)).alias(f"_n{i}") for i, c in enumerate(cols)]
    row = df.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"_n{i}").cast("bigint").alias("null_count"),
        )
        for i, c in enumerate(cols)
    ])
    n_distinct = distinct_rows(df, cols)
    return row.select(
        F.lit(name).alias("table_name"), F.inline(entries), "n_rows", F.lit(len(cols)).cast("bigint").alias("n_columns"), (F.col("n_rows") - n_distinct).alias("n_duplicate_rows")
    ).select(
        "table_name",
        "column_name",
        "data_type",
        "null_count",
        F.try_divide(F.col("null_count") * 100.0, F.col("n_rows")).alias("null_pct"),
        "n_rows",
        "n_columns",
        "n_duplicate_rows",
    )


def numeric_summary(df: DataFrame, cols: Sequence[str], approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column (exact by default)."""
    exact, aggs = {} if approx else exact_quantiles(df, cols, [0.25, 0.5, 0.75]), []
    for i, c in enumerate(cols):
        v = nan_to_null(F.col(c).cast("double"))
        q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy) if approx else _doubles(exact[c])
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(v).alias("count"),
                F.avg(v).alias("mean"),
                F.stddev_samp(v).alias("std"),
                F.min(v).alias("min"),
                q.alias("_q"),
                F.max(v).alias("max"),
            ).alias(f"_s{i}")
        )
    row = df.agg(*aggs)
    out = row.select(F.explode(F.array(*[F.col(f"_s{i}") for i in range(len(cols))])).alias("s")).select("s.*")
    return out.select(
        "column_name",
        "count",
        "mean",
        "std",
        "min",
        F.col("_q")[0].cast("double").alias("p25"),
        F.col("_q")[1].cast("double").alias("p50"),
        F.col("_q")[2].cast("double").alias("p75"),
        "max",
    )


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value) for every non-null value of the given string columns."""
    longv = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("e"))
    return longv.select("e.*").filter(F.col("value").isNotNull())


def categorical_summary(df: DataFrame, cols: Sequence[str], top: int = 5) -> DataFrame:
    """Distinct count, mode and the ``top`` most frequent values per column.

    Values are counted with a partial aggregate; the per-column top list is a
    row_number limit, which Spark applies before the shuffle, so a column
    with millions of distinct values never gathers in one task.
    """
    counts = _long_values(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    n_distinct = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("bigint")).filter(F.col("rank") <= top)
    mode = ranked.filter(F.col("rank") == 1).select("column_name", F.col("value").alias("mode"))
    return ranked.join(n_distinct, "column_name").join(mode, "column_name").select(
        "column_name", "rank", "value", "n", "n_distinct", "mode"
    )


def _doubles(values: Sequence[float | None]) -> Column:
    return F.array(*[F.lit(one).cast("double") for one in values])


def quartile_fences(df: DataFrame, cols: Sequence[str]) -> dict[str, Column]:
    """Array of q1 and q3 for each column (exact, linear interpolation)."""
    return {c: _doubles(quartiles) for c, quartiles in exact_quantiles(df, cols, [0.25, 0.75]).items()}


def iqr_outliers(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """q1, q3, the 1.5 × IQR fences and the count of values strictly outside them."""
    q = quartile_fences(df, cols)
    # q1/q3 are constants per column, so the struct can be built inside one aggregate.
    agg = df.agg(*[F.count_if((nan_to_null(F.col(c).cast("double")) < (q[c][0] - F.lit(1.5) * (q[c][1] - q[c][0]))) | (nan_to_null(F.col(c).cast("double")) > (q[c][1] + F.lit(1.5) * (q[c][1] - q[c][0])))).alias(f"_o{i}") for i, c in enumerate(cols)])
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            q[c][0].cast("double").alias("q1"),
            q[c][1].cast("double").alias("q3"),
            (q[c][0] - F.lit(1.5) * (q[c][1] - q[c][0])).cast("double").alias("lower_fence"),
            (q[c][1] + F.lit(1.5) * (q[c][1] - q[c][0])).cast("double").alias("upper_fence"),
            F.col(f"_o{i}").cast("bigint").alias("n_outliers"),
        )
        for i, c in enumerate(cols)
    ])
    return agg.select(F.inline(rows))


def text_report(df: DataFrame, col: str = "description", short: int = 10, long: int = 5000) -> DataFrame:
    """Missing or empty texts and length statistics over non-empty texts, with warnings."""
    c = F.col(col)
    present = c.isNotNull() & (c != "")
    length = F.when(present, F.length(c))
    row = df.agg(
        F.count(F.lit(1)).alias("n_texts"),
        F.count_if(~present | c.isNull()).alias("n_missing"),
        F.avg(length).alias("mean_length"),
        F.min(length).cast("bigint").alias("min_length"),
        F.max(length).cast("bigint").alias("max_length"),
        F.stddev_pop(length).alias("std_length"),
    )
    warnings = F.array_compact(F.array(
        F.when(F.col("min_length") < short, F.lit("short_texts")),
        F.when(F.col("max_length") > long, F.lit("long_texts")),
    ))
    return row.select("n_texts", "n_missing", "mean_length", "min_length", "max_length", "std_length", warnings.alias("warnings"))


def column_quality(df: DataFrame, numeric_cols: Sequence[str] | None = None) -> DataFrame:
    """Per-column null share, distinct count, quality score and type-specific statistics."""
    cols = list(df.columns)
    numeric = [c for c in cols if is_numeric(df, c)] if numeric_cols is None else list(numeric_cols)
    fences = quartile_fences(df, numeric) if numeric else None
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        v = value(df, c)
        aggs += [F.count_if(missing(df, c)).alias(f"_null{i}"), F.count_distinct(v).alias(f"_nd{i}")]
        if c in numeric:
            x = v.cast("double")
            q1, q3 = fences[c][0], fences[c][1]
            out = (x < q1 - F.lit(1.5) * (q3 - q1)) | (x > q3 + F.lit(1.5) * (q3 - q1))
            aggs += [
                F.avg(x).alias(f"_mean{i}"),
                F.stddev_samp(x).alias(f"_std{i}"),
                F.min(x).alias(f"_min{i}"),
                F.max(x).alias(f"_max{i}"),
                F.count_if(out).alias(f"_out{i}"),
            ]
        else:
            aggs += [F.avg(F.length(v)).alias(f"_len{i}")]
    row = df.agg(*aggs)
    none_d = F.lit(None).cast("double")
    entries = []
    for i, c in enumerate(cols):
        num = c in numeric
        share = F.try_divide(F.col(f"_null{i}").cast("double"), F.col("_rows"))
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                F.col(f"_null{i}").cast("bigint").alias("null_count"),
                (share * 100.0).alias("null_pct"),
                F.col(f"_nd{i}").cast("bigint").alias("n_distinct"),
                quality_score(F.coalesce(share, F.lit(0.0))).alias("quality_score"),
                (F.col(f"_mean{i}") if num else none_d).alias("mean"),
                (F.col(f"_std{i}") if num else none_d).alias("std"),
                (F.col(f"_min{i}") if num else none_d).alias("min"),
                (F.col(f"_max{i}") if num else none_d).alias("max"),
                (F.col(f"_out{i}").cast("bigint") if num else F.lit(None).cast("bigint")).alias("n_outliers"),
                (none_d if num else F.col(f"_len{i}")).alias("mean_length"),
            )
        )
    return row.select(F.inline(F.array(*entries))).join(_modes(df, [c for c in cols if c not in numeric]), "column_name", "left")


def _modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name`` and ``mode``, the most frequent value as text, on ties the smallest.

    Values are counted in a shuffle, so no task holds all values of a column.
    """
    entries = [F.struct(F.lit(c).alias("column_name"), value(df, c).cast("string").alias("value")) for c in cols] or [F.lit(None).cast("struct<column_name:string,value:string>")]
    counts = df.select(F.inline(F.array_compact(F.array(*entries)))).filter("value is not null").groupBy("column_name", "value").agg((-F.count(F.lit(1))).alias("fewer"))
    return counts.groupBy("column_name").agg(F.min(F.struct("fewer", "value"))["value"].alias("mode"))


def quality_report(df: DataFrame, name: str, exclude: Sequence[str] = ("seq",), low: float = 0.7) -> DataFrame:
    """Dataset quality score (mean column score), duplicates and advice (one row)."""
    cols = [c for c in df.columns if c not in exclude]
    row = df.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count_if(missing(df, c)).alias(f"_n{i}") for i, c in enumerate(cols)])
    scores = [quality_score(F.coalesce(F.try_divide(F.col(f"_n{i}").cast("double"), F.col("n_rows")), F.lit(0.0))) for i in range(len(cols))]
    score = sum(scores, F.lit(0.0)) / F.lit(float(max(1, len(cols))))
    n_distinct = distinct_rows(df, cols)
    out = row.select(
        F.lit(name).alias("table_name"),
        "n_rows",
        F.lit(len(cols)).cast("bigint").alias("n_columns"),
        (F.col("n_rows") - n_distinct).alias("n_duplicate_rows"),
        score.alias("quality_score"),
    )
    out = out.withColumn("low_quality", F.col("quality_score") < low).withColumn("has_duplicates", F.col("n_duplicate_rows") > 0)
    advice = F.array_compact(F.array(
        F.when(F.col("low_quality"), F.lit("Data quality is low: fill or drop columns with many missing values.")),
        F.when(F.col("has_duplicates"), F.lit("Duplicate rows found: remove them before training.")),
    ))
    return out.withColumn("advice", advice)


def rating_distributions(ratings: DataFrame) -> DataFrame:
    """Row counts per rating value, per user and per ISBN in one grouping-sets pass."""
    base = ratings.select(nan_to_null(F.col("rating")).alias("rating"), "user_id", "isbn")
    grouped = base.groupingSets([["rating"], ["user_id"], ["isbn"]], "rating", "user_id", "isbn").agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_g")
    )
    # grouping_id bits (rating, user_id, isbn): 3 = rating set, 5 = user set, 6 = isbn set.
    dim = F.when(F.col("_g") == 3, F.lit("rating")).when(F.col("_g") == 5, F.lit("user_id")).otherwise(F.lit("isbn"))
    key_present = (
        F.when(F.col("_g") == 3, F.col("rating").isNotNull())
        .when(F.col("_g") == 5, F.col("user_id").isNotNull())
        .otherwise(F.col("isbn").isNotNull())
    )
    return grouped.filter(key_present).select(dim.alias("dimension"), "rating", "user_id", "isbn", "n")


def approx_numeric_summary(df: DataFrame, name: str, cols: Sequence[str], accuracy: int = 10000, rsd: float = 0.02) -> DataFrame:
    """Exact count / min / max, approximate quartiles (rank error ≤ 1 / accuracy) and distinct count."""
    parts = []
    for i, c in enumerate(cols):
        v = nan_to_null(F.col(c).cast("double"))
        parts.append(
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.count(v).alias("count"),
                F.min(v).alias("min"),
                F.max(v).alias("max"),
                F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("_q"),
                F.approx_count_distinct(v, rsd).alias("n_distinct"),
            ).alias(f"_s{i}")
        )
    row = df.agg(*parts)
    out = row.select(F.explode(F.array(*[F.col(f"_s{i}") for i in range(len(cols))])).alias("s")).select("s.*")
    return out.select(
        "table_name",
        "column_name",
        "count",
        "min",
        "max",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        "n_distinct",
    )
