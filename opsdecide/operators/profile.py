"""Profiling and exploration of any table.

The operators read a table once per kind of statistic, never once per
column: per-column counts come from one wide aggregate whose one-row result
is unpivoted, and everything about values (distinct counts, top values,
logical types) comes from a single ``(column, value, count)`` table built by
unpivoting and grouping, which Spark pre-aggregates on the map side.
Quantiles use the bucketed exact-rank helper, so no column's values ever
meet in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsdecide.functions.ranking import counted_quantiles, top_k
from opsdecide.session import materialize

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)
DATETIME_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)

# Text accepted as a boolean, after trimming and lower-casing.
BOOLEAN_TOKENS = ("true", "false", "yes", "no", "1", "0", "si", "sí", "t", "f", "y", "n")
TRUE_TOKENS = ("true", "yes", "1", "si", "sí", "t", "y")
UUID_PATTERN = r"^(?i)[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
MAX_CATEGORICAL_DISTINCT = 50


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def datetime_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, DATETIME_TYPES)]


def column_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """(column, position, rows, nulls) for every column, from one scan."""
    cols = list(cols or df.columns)
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"nulls__{i}") for i, c in enumerate(cols)]
    one = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column"), F.lit(i).alias("position"),
                        F.col("rows").alias("rows"), F.col(f"nulls__{i}").alias("nulls"))
               for i, c in enumerate(cols)]
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def long_text(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Unpivot to (column, value) with every value as text; NULLs kept."""
    cols = list(cols or df.columns)
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    return df.select(F.explode(pairs).alias("p")).select("p.column", "p.value")


def long_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns to (column, x) as double, NULL and NaN dropped."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x"))
                      for c in cols])
    out = df.select(F.explode(pairs).alias("p")).select("p.column", "p.x")
    return out.filter(F.col("x").isNotNull() & ~F.isnan("x"))


def number_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, x, count) of the numeric columns ``cols``, written once for several uses."""
    if not cols:
        return df.sparkSession.createDataFrame([], "column string, x double, count long")
    return materialize(long_numeric(df, cols).groupBy("column", "x").agg(F.count("*").alias("count")), "number-counts")


def value_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """(column, value, count) over all rows; NULL is one value per column."""
    return long_text(df, cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))


def null_report(df: DataFrame) -> DataFrame:
    """Null count and percentage per column, most nulls first, then by name."""
    c = column_counts(df)
    return (c.select("column", F.col("nulls").cast("bigint").alias("nulls"),
                     F.when(F.col("rows") > 0, 100.0 * F.col("nulls") / F.col("rows")).alias("null_pct"))
            .orderBy(F.desc("nulls"), "column"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: nulls, distinct values and, for numeric columns, min/max/mean/median/std.

    The numbers are counted by value once, and their statistics come from these counts.
    """
    distinct = value_counts(df).groupBy("column").agg(F.count("value").alias("distinct"))
    out = column_counts(df).join(distinct, "column", "left")
    numbers, n = number_counts(df, numeric_columns(df)), F.col("count")
    stats = numbers.groupBy("column").agg(F.min("x").alias("min"), F.max("x").alias("max"), F.sum(n).alias("_n"),
                                          (F.sum(F.col("x") * n) / F.sum(n)).alias("mean"))
    spread = numbers.join(F.broadcast(stats.select("column", "mean")), "column").groupBy("column").agg(
        F.sum(n * (F.col("x") - F.col("mean")) ** 2).alias("_squares"))
    std = F.when(F.col("_n") > 1, F.sqrt(F.col("_squares") / (F.col("_n") - 1)))
    median = counted_quantiles(numbers, ["column"], "x", "count", [0.5]).select("column", F.col("quantile").alias("median"))
    out = (out.join(stats, "column", "left").join(spread, "column", "left").join(median, "column", "left")
           .withColumn("std", std))
    non_null = F.col("rows") - F.col("nulls")
    return (out.select(
        "column", "position",
        F.col("nulls").cast("bigint").alias("nulls"),
        F.when(F.col("rows") > 0, 100.0 * F.col("nulls") / F.col("rows")).alias("null_pct"),
        F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"),
        F.when(non_null > 0, F.col("distinct") / non_null).alias("distinct_ratio"),
        "min", "max", "mean", "median", F.col("std").cast("double").alias("std"))
        .orderBy("position").drop("position"))


def top_values(df: DataFrame, k: int = 3, min_distinct: int = 2,
               max_distinct: int = MAX_CATEGORICAL_DISTINCT) -> DataFrame:
    """Most frequent values of each column with 2..50 distinct non-NULL values.

    Columns are chosen first, so the ranking window only ever sees groups of
    at most ``max_distinct`` rows.
    """
    vc = value_counts(df).filter(F.col("value").isNotNull())
    per_col = vc.groupBy("column").agg(F.count(F.lit(1)).alias("_d"), F.sum("count").alias("_nn"))
    chosen = per_col.filter(F.col("_d").between(min_distinct, max_distinct))
    ranked = top_k(vc.join(F.broadcast(chosen), "column"), ["column"],
                   [F.desc("count"), F.asc("value")], k)
    return ranked.select("column", F.col("rank").cast("int").alias("rank"), "value",
                         F.col("count").cast("bigint").alias("count"),
                         (F.col("count") / F.col("_nn")).alias("share"))


def frequency_table(df: DataFrame, column: str, k: int = 15, normalize: bool = False) -> DataFrame:
    """Count and share of all rows per value of ``column``; NULL is its own level."""
    v = F.col(column).cast("string")
    if normalize:
        v = F.lower(F.trim(v))
    counts = df.groupBy(v.alias("value")).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count").alias("_total"))
    return (counts.crossJoin(total)
            .select("value", F.col("count").cast("bigint").alias("count"),
                    (F.col("count") / F.col("_total")).alias("share"))
            .orderBy(F.desc("count"), F.asc_nulls_last("value")).limit(k))


def iqr_outliers(df: DataFrame, cols: Sequence[str] | None = None, top: int = 3,
                 min_n: int = 4) -> DataFrame:
    """Values strictly outside the 1.5·IQR fences, for the columns with most outliers."""
    cols = list(cols or numeric_columns(df))
    values = number_counts(df, cols)
    q = counted_quantiles(values, ["column"], "x", "count", [0.25, 0.75])
    fences = (q.groupBy("column").agg(
        F.max(F.when(F.col("q") == 0.25, F.col("quantile"))).alias("q1"),
        F.max(F.when(F.col("q") == 0.75, F.col("quantile"))).alias("q3"))
        .withColumn("_iqr", F.col("q3") - F.col("q1"))
        .withColumn("lower", F.col("q1") - 1.5 * F.col("_iqr"))
        .withColumn("upper", F.col("q3") + 1.5 * F.col("_iqr")))
    outside = (F.col("x") < F.col("lower")) | (F.col("x") > F.col("upper"))
    counted = (values.join(F.broadcast(fences), "column")
               .groupBy("column", "q1", "q3", "lower", "upper", "_iqr")
               .agg(F.sum("count").alias("_n"), F.sum(F.when(outside, F.col("count")).otherwise(0)).alias("outliers")))
    return (counted.filter((F.col("_n") >= min_n) & (F.col("_iqr") > 0) & (F.col("outliers") > 0))
            .select("column", "q1", "q3", "lower", "upper", F.col("outliers").cast("bigint").alias("outliers"),
                    (100.0 * F.col("outliers") / F.col("_n")).alias("outlier_pct"))
            .orderBy(F.desc("outliers"), "column").limit(top))


def zscore_outliers(df: DataFrame, cols: Sequence[str] | None = None, z: float = 3.0,
                    min_n: int = 30) -> DataFrame:
    """Values more than ``z`` sample standard deviations from the mean, per column."""
    cols = list(cols or numeric_columns(df))
    long = long_numeric(df, cols)
    stats = (long.groupBy("column").agg(F.count(F.lit(1)).alias("_n"), F.avg("x").alias("mean"),
                                        F.stddev_samp("x").alias("std"))
             .filter((F.col("_n") >= min_n) & (F.col("std") > 0)))
    counted = (long.join(F.broadcast(stats), "column")
               .groupBy("column", "mean", "std", "_n")
               .agg(F.count_if(F.abs((F.col("x") - F.col("mean")) / F.col("std")) > z).alias("outliers")))
    return counted.select("column", "mean", "std", F.col("outliers").cast("bigint").alias("outliers"),
                          (100.0 * F.col("outliers") / F.col("_n")).alias("outlier_pct"))


def profile_table(df: DataFrame) -> DataFrame:
    """One row: size, null cells, duplicate rows and the distinct values of the first column."""
    cols = df.columns
    counts = column_counts(df, cols)
    nulls = counts.groupBy().agg(F.max("rows").alias("rows"), F.sum("nulls").alias("null_cells"),
                                 F.count_if(F.col("nulls") >= 0.4 * F.col("rows")).alias("_heavy_null_cols"))
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    dups = groups.agg(F.sum(F.col("_c") - 1).alias("duplicate_rows"))
    first = df.agg(F.count_distinct(F.col(cols[0])).alias("first_col_distinct"))
    ncols = len(cols)
    has_dt = 1 if datetime_columns(df) else 0
    out = nulls.crossJoin(dups).crossJoin(first)
    rows = F.coalesce(F.col("rows"), F.lit(0))
    null_pct = F.when(rows > 0, 100.0 * F.col("null_cells") / (rows * ncols)).otherwise(0.0)
    dup_pct = F.when(rows > 0, 100.0 * F.col("duplicate_rows") / rows).otherwise(0.0)
    penalty = (F.when(null_pct > 25, 2).when(null_pct > 10, 1).otherwise(0)
               + F.when(dup_pct > 10, 2).when(dup_pct > 5, 1).otherwise(0)
               + F.when(F.col("_heavy_null_cols") >= max(2, ncols // 2), 1).otherwise(0)
               - F.lit(has_dt))
    penalty = F.greatest(penalty, F.lit(0)).cast("int")
    return out.select(
        rows.cast("bigint").alias("rows"), F.lit(ncols).cast("int").alias("columns"),
        F.coalesce(F.col("null_cells"), F.lit(0)).cast("bigint").alias("null_cells"),
        null_pct.alias("null_pct"),
        F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        dup_pct.alias("duplicate_pct"),
        F.col("first_col_distinct").cast("bigint").alias("first_col_distinct"),
        penalty.alias("penalty"),
        F.when(penalty <= 1, "high").when(penalty <= 3, "medium").otherwise("low").alias("grade"))


def _parsed_timestamp(v: Column) -> Column:
    t = F.trim(v)
    return F.coalesce(t.try_cast("timestamp"),
                      F.try_to_timestamp(t, F.lit("dd/MM/yyyy")),
                      F.try_to_timestamp(t, F.lit("yyyy/MM/dd")),
                      F.try_to_timestamp(t, F.lit("dd/MM/yyyy HH:mm")))


def infer_logical_types(df: DataFrame, max_categorical: int = MAX_CATEGORICAL_DISTINCT) -> DataFrame:
    """Logical type of each column judged on its values as text.

    First match wins: boolean, datetime, id, numeric, categorical, else text.
    All tests are weighted sums over the distinct values of each column, so
    every parse runs once per distinct value, not once per row.
    """
    cols = df.columns
    vc = value_counts(df, cols).filter(F.col("value").isNotNull())
    v = F.col("value")
    n = F.col("count")
    ts = _parsed_timestamp(v)
    is_num = v.try_cast("double").isNotNull()
    dt_ok = ts.isNotNull() & F.year(ts).between(1900, 2100)
    stats = vc.groupBy("column").agg(
        F.count(F.lit(1)).alias("distinct"),
        F.sum(n).alias("non_null"),
        F.bool_and(F.lower(F.trim(v)).isin(*BOOLEAN_TOKENS)).alias("all_bool"),
        F.sum(F.when(is_num, n).otherwise(0)).alias("num_ok"),
        F.sum(F.when(dt_ok, n).otherwise(0)).alias("dt_ok"),
        F.sum(F.when(v.rlike(UUID_PATTERN), n).otherwise(0)).alias("uuid_ok"),
        F.min(F.length(v)).alias("min_len"), F.max(F.length(v)).alias("max_len"),
        F.max(n).alias("max_count"))
    names = F.array(*[F.struct(F.lit(c).alias("column"), F.lit(i).alias("position")) for i, c in enumerate(cols)])
    all_cols = df.sparkSession.range(1).select(F.explode(names).alias("c")).select("c.*")
    s = all_cols.join(F.broadcast(stats), "column", "left")
    nn = F.col("non_null")
    id_name = F.lower(F.trim(F.col("column"))).endswith("id")
    all_unique = F.col("max_count") == 1
    kind = (F.when(F.coalesce(nn, F.lit(0)) == 0, "text")
            .when((F.col("distinct") <= 4) & F.col("all_bool"), "boolean")
            .when((F.col("num_ok") < nn) & (F.col("dt_ok") >= 0.7 * nn), "datetime")
            .when(all_unique & (id_name | (F.col("uuid_ok") >= 0.9 * nn)
                                | ((F.col("min_len") == F.col("max_len")) & (F.col("min_len") >= 4))), "id")
            .when(F.col("num_ok") >= 0.85 * nn, "numeric")
            .when((F.col("distinct") <= max_categorical) & (F.col("distinct") <= 0.6 * nn), "categorical")
            .otherwise("text"))
    return s.select("column", kind.alias("logical_type"), "position").orderBy("position").drop("position")


def largest_deviations(df: DataFrame, metric: str, keep: Sequence[str], order: Sequence[str],
                       k: int = 20) -> DataFrame:
    """The k rows whose ``metric`` lies furthest from its mean over all rows."""
    mean = df.agg(F.avg(F.col(metric).cast("double")).alias("_mean"))
    dev = F.col(metric).cast("double") - F.col("_mean")
    return (df.crossJoin(mean).withColumn("deviation", dev)
            .orderBy(F.desc_nulls_last(F.abs(F.col("deviation"))), *[F.asc(c) for c in order])
            .limit(k).select(*keep, "deviation"))


def segment_means(df: DataFrame, by: str, metric: str, k: int = 20) -> DataFrame:
    """Mean of ``metric`` and row count per segment, highest mean first."""
    return (df.groupBy(by).agg(F.avg(F.col(metric).cast("double")).alias("mean_amount"),
                               F.count(F.lit(1)).alias("rows"))
            .orderBy(F.desc_nulls_last("mean_amount"), F.asc(by)).limit(k))


def group_rates(df: DataFrame, by: Sequence[str], flag: str) -> DataFrame:
    return df.groupBy(*by).agg(F.avg(F.col(flag).cast("double")).alias("rate"),
                               F.count(F.lit(1)).alias("rows"))


def compare_groups(df: DataFrame, categories: Sequence[str], measures: Sequence[str], min_rows: int = 10) -> DataFrame:
    """The two largest groups of every category compared on the mean of every measure.

    Groups are the category's values as text; NULL is none, and only groups of ``min_rows`` or more count (ties by text).
    Sizes and all means come from one aggregation, so the groups need not be known before the table is read.
    Columns: category, measure, group_a, rows_a, mean_a, group_b, rows_b, mean_b, difference.
    """
    values = F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).cast("string").alias("group")) for c in categories])
    numbers = [F.col(m).cast("double").alias(m) for m in measures]
    groups = (df.select(*numbers, F.explode(values).alias("_c")).filter(F.col("_c.group").isNotNull())
              .groupBy("_c.category", "_c.group")
              .agg(F.count(F.lit(1)).alias("rows"), F.array(*[F.avg(m) for m in measures]).alias("means"))
              .filter(F.col("rows") >= min_rows))
    largest = top_k(groups, ["category"], [F.desc("rows"), F.asc("group")], 2)
    pairs = largest.groupBy("category").agg(*[
        F.max(F.when(F.col("rank") == rank, F.struct("group", "rows", "means"))).alias(side)
        for rank, side in ((1, "a"), (2, "b"))]).filter(F.col("b").isNotNull())
    each = F.posexplode(F.array(*[F.lit(m) for m in measures])).alias("_i", "measure")
    mean_a, mean_b = (F.get(F.col(f"{side}.means"), F.col("_i")) for side in "ab")
    return pairs.select("*", each).select(
        "category", "measure", F.col("a.group").alias("group_a"), F.col("a.rows").alias("rows_a"), mean_a.alias("mean_a"),
        F.col("b.group").alias("group_b"), F.col("b.rows").alias("rows_b"), mean_b.alias("mean_b"),
        (mean_a - mean_b).alias("difference"))


def worst_segment(df: DataFrame, by: str, flag: str, min_rows: int = 5, min_groups: int = 2) -> DataFrame:
    """Group with the highest mean flag (ties: smaller key) and its % gap to the overall rate.

    No row when fewer than ``min_groups`` groups reach ``min_rows`` rows.
    """
    g = group_rates(df, [by], flag).filter(F.col("rows") >= min_rows)
    pick = g.agg(F.count(F.lit(1)).alias("_groups"),
                 F.min_by(F.struct(by, "rate", "rows"), F.struct(-F.col("rate"), F.col(by))).alias("w"))
    overall = df.agg(F.avg(F.col(flag).cast("double")).alias("overall"))
    gap = F.when(F.col("overall") == 0, 0.0).otherwise(
        100.0 * (F.col("w.rate") - F.col("overall")) / F.col("overall"))
    return (pick.crossJoin(overall).filter(F.col("_groups") >= min_groups)
            .select(F.col(f"w.{by}").alias(by), F.col("w.rate").alias("rate"),
                    F.col("w.rows").cast("bigint").alias("rows"), "overall", gap.alias("gap_pct")))


def drill_down(df: DataFrame, outer: str, inner: str, flag: str) -> DataFrame:
    """Worst ``outer`` segment by flag rate, then the worst ``inner`` segment inside it.

    One grouping-sets aggregate computes both levels in a single scan.
    """
    f = F.col(flag).cast("double")
    both = (df.filter(F.col(outer).isNotNull())
            .rollup(outer, inner).agg(F.avg(f).alias("rate"), F.count(F.lit(1)).alias("rows"),
                                      F.grouping_id().alias("_g")))
    outer_rows = both.filter(F.col("_g") == 1)
    best_outer = outer_rows.agg(F.min_by(F.struct(outer, "rate", "rows"),
                                         F.struct(-F.col("rate"), F.col(outer))).alias("o"))
    inner_rows = both.filter(F.col("_g") == 0)
    joined = inner_rows.join(best_outer, inner_rows[outer] == F.col(f"o.{outer}"))
    best_inner = joined.agg(
        F.first("o").alias("o"),
        F.min_by(F.struct(inner, "rate", "rows"), F.struct(-F.col("rate"), F.col(inner))).alias("i"))
    return best_inner.filter(F.col("o").isNotNull()).select(
        F.col(f"o.{outer}").alias(outer), F.col("o.rate").alias("outer_rate"),
        F.col("o.rows").cast("bigint").alias("outer_rows"),
        F.col(f"i.{inner}").alias(inner), F.col("i.rate").alias("inner_rate"),
        F.col("i.rows").cast("bigint").alias("inner_rows"))


def histogram(df: DataFrame, column: str, min_bins: int = 10, max_bins: int = 40,
              rows_per_bin: int = 5) -> DataFrame:
    """Equal-width histogram with a bin count that follows the number of values."""
    x = F.col(column).cast("double")
    vals = df.select(x.alias("x")).filter(F.col("x").isNotNull() & ~F.isnan("x"))
    stats = vals.agg(F.count(F.lit(1)).alias("_n"), F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    stats = stats.filter(F.col("_n") > 0).withColumn(
        "_bins", F.least(F.greatest(F.floor(F.col("_n") / rows_per_bin), F.lit(min_bins)), F.lit(max_bins))
        .cast("int"))
    width = F.col("_hi") - F.col("_lo")
    raw_bin = F.when(width == 0, 1).otherwise(
        F.least(F.floor(F.col("_bins") * (F.col("x") - F.col("_lo")) / width) + 1, F.col("_bins")))
    counts = (vals.crossJoin(F.broadcast(stats)).groupBy(raw_bin.cast("int").alias("bin"))
              .agg(F.count(F.lit(1)).alias("count")))
    bins = stats.select("*", F.explode(F.sequence(F.lit(1), F.col("_bins"))).alias("bin"))
    step = width / F.col("_bins")
    return (bins.join(counts, "bin", "left")
            .select(F.col("bin").cast("int").alias("bin"),
                    (F.col("_lo") + (F.col("bin") - 1) * step).alias("lower"),
                    (F.col("_lo") + F.col("bin") * step).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
            .orderBy("bin"))


def time_rollup(df: DataFrame, date: str, value: str, grain: str = "quarter") -> DataFrame:
    """Sum of ``value`` and row count per period of ``date``; the largest sum is flagged busiest."""
    period = F.trunc(F.col(date).cast("date"), grain).alias(f"{grain}_start")
    per = (df.filter(F.col(date).isNotNull()).groupBy(period)
           .agg(F.sum(value).alias("amount"), F.count(F.lit(1)).alias("rows")))
    amount_type = df.schema[value].dataType
    if isinstance(amount_type, T.DecimalType):
        # Period sums keep the column's decimal type, as a billed amount.
        per = per.withColumn("amount", F.col("amount").cast(amount_type))
    key = f"{grain}_start"
    best = per.agg(F.min_by(F.col(key), F.struct(-F.col("amount"), F.col(key))).alias("_best"))
    return (per.crossJoin(best)
            .select(key, "amount", F.col("rows").cast("bigint").alias("rows"),
                    F.coalesce(F.col(key) == F.col("_best"), F.lit(False)).alias("busiest"))
            .orderBy(key))


def modal_rows(df: DataFrame, column: str, keep: Sequence[str], order: Sequence[str],
               k: int = 20) -> DataFrame:
    """First k rows (in ``order``) holding the most frequent non-NULL value of ``column``."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    mode = counts.agg(F.min_by(F.col(column), F.struct(-F.col("_n"), F.col(column))).alias("_mode"))
    return (df.join(F.broadcast(mode), F.col(column) == F.col("_mode"), "left_semi")
            .orderBy(*[F.asc(c) for c in order]).limit(k).select(*keep))


def top_pairs(df: DataFrame, a: str, b: str, k: int = 20) -> DataFrame:
    """Row counts per (a, b) pair, the k largest."""
    return (df.groupBy(a, b).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc(a), F.asc(b)).limit(k))


def filter_options(df: DataFrame, columns: Sequence[str], date: str, k: int = 200) -> DataFrame:
    """Values offered by filters: first k distinct values per column, and the date range."""
    pairs = F.array(*[F.struct(F.lit(c).alias("filter"), F.col(c).cast("double").alias("_x"),
                               F.col(c).cast("string").alias("value")) for c in columns])
    vals = (df.select(F.explode(pairs).alias("p")).select("p.*").filter(F.col("value").isNotNull())
            .distinct())
    firsts = top_k(vals, ["filter"], [F.asc("_x"), F.asc("value")], k).select("filter", "value")
    rng = df.agg(F.min(date).alias("lo"), F.max(date).alias("hi"))
    dates = rng.select(F.explode(F.array(
        F.struct(F.lit("date_min").alias("filter"), F.date_format("lo", "yyyy-MM-dd").alias("value")),
        F.struct(F.lit("date_max").alias("filter"), F.date_format("hi", "yyyy-MM-dd").alias("value")))
    ).alias("d")).select("d.*").filter(F.col("value").isNotNull())
    return firsts.unionByName(dates)


def typed_filter(df: DataFrame, specs: Sequence[Mapping], types: Mapping[str, str] | None = None) -> DataFrame:
    """Keep rows passing every spec; specs name a column and a kind.

    kind ``category`` keeps rows whose text is in ``values`` (NULL fails);
    ``range`` keeps numbers in [lo, hi]; ``date_range`` keeps instants from
    the start of ``start`` to the end of the day ``end``.  Ranges keep NULL
    and unparsable values.  Specs on unknown columns, or whose kind does not
    fit the column's logical type when ``types`` is given, are ignored.
    """
    fits = {"category": ("categorical", "boolean", "text", "id"), "range": ("numeric",),
            "date_range": ("datetime",)}
    cond = F.lit(True)
    for spec in specs:
        c, kind = spec.get("column"), spec.get("kind")
        if c not in df.columns or kind not in fits:
            continue
        if types is not None and types.get(c) not in fits[kind]:
            continue
        if kind == "category":
            cond = cond & F.coalesce(F.col(c).cast("string").isin(*[str(v) for v in spec["values"]]), F.lit(False))
        elif kind == "range":
            x = F.col(c).cast("string").try_cast("double")
            cond = cond & (x.isNull() | x.between(float(spec["lo"]), float(spec["hi"])))
        else:
            t = F.col(c).cast("string").try_cast("timestamp")
            start = F.to_timestamp(F.lit(str(spec["start"])))
            end = F.date_add(F.to_date(F.lit(str(spec["end"]))), 1).cast("timestamp")
            cond = cond & (t.isNull() | ((t >= start) & (t < end)))
    return df.filter(cond)


def preview(df: DataFrame, n: int, order: Sequence[str], seed: int | None = None) -> DataFrame:
    """First n rows in ``order``, or with a seed a reproducible choice of exactly min(n, rows) rows.

    The seeded choice ranks rows by a hash of the seed and the row's values,
    so it does not depend on partitioning or file order.
    """
    if seed is None:
        return df.orderBy(*[F.asc(c) for c in order]).limit(n)
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in df.columns])
    return df.withColumn("_h", h).orderBy("_h", *[F.asc(c) for c in order]).limit(n).drop("_h")


MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def table_fingerprint(df: DataFrame) -> DataFrame:
    """Row count and an order-independent fingerprint of the multiset of rows.

    Each row is written as JSON with explicit nulls, hashed with SHA-256, and
    two 60-bit slices of the hash are summed as exact decimals; sums ignore
    order and partitioning but count repeated rows.
    """
    row_json = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {
        "ignoreNullFields": "false", "timestampFormat": MICROSECONDS, "timestampNTZFormat": MICROSECONDS})
    h = F.sha2(row_json, 256)
    part1 = F.conv(F.substring(h, 1, 15), 16, 10).cast("decimal(38,0)")
    part2 = F.conv(F.substring(h, 16, 15), 16, 10).cast("decimal(38,0)")
    s = df.select(part1.alias("a"), part2.alias("b")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("a").alias("sa"), F.sum("b").alias("sb"))
    return s.select(F.col("row_count").cast("bigint").alias("row_count"),
                    F.sha2(F.concat_ws(":", F.col("row_count").cast("string"),
                                       F.coalesce(F.col("sa").cast("string"), F.lit("0")),
                                       F.coalesce(F.col("sb").cast("string"), F.lit("0"))), 256)
                    .alias("fingerprint"))
