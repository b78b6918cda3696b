"""Exact ranks, running totals and quantiles over large groups.

A window ordered over a whole group runs in one task, and the groups here
(one per model, seed or column) can hold a third of a table.  The helpers
below cut each group into buckets of the total order, compute within each
bucket with an ordinary window, and add the totals of the earlier buckets,
which form a small table joined back by broadcast.  Bucket boundaries come
from a bounded sample of sort keys collected once; they affect balance only,
never results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsdecide.functions.joins import join_keys

SAMPLE_PER_BUCKET = 40


def _order_key(order: Sequence[tuple[str, bool]]) -> Column:
    """Struct whose ascending order is the requested order.

    ``order`` lists (column, ascending).  Descending columns must be numeric;
    they are negated so that one ascending struct comparison serves.
    """
    fields = []
    for i, (name, asc) in enumerate(order):
        c = F.col(name)
        fields.append((c if asc else -c).alias(f"k{i}"))
    return F.struct(*fields)


def _buckets(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def running_totals(df: DataFrame, group: Sequence[str], order: Sequence[tuple[str, bool]],
                   values: Sequence[str] = (), rank_col: str = "rank", cum_prefix: str = "cum_",
                   buckets: int | None = None, seed: int = 17) -> DataFrame:
    """Add a 1-based ``rank_col`` and inclusive running sums ``cum_<v>`` per group.

    Ranks follow ``order``; end it with a unique column so that they are
    reproducible.  Rows with equal keys keep a consistent, if arbitrary, order.
    """
    group = list(group)
    # The input is read by up to three jobs (size, sample, result); keep it
    # rather than recompute its lineage each time.
    keyed = df.withColumn("_okey", _order_key(order)).persist(StorageLevel.MEMORY_AND_DISK)
    total = keyed.count()
    gw = Window.partitionBy(*group) if group else Window.partitionBy()

    nb = buckets or _buckets(df)
    fraction = min(1.0, nb * SAMPLE_PER_BUCKET / max(1, total))
    sw = Window.partitionBy(*group).orderBy("_okey") if group else Window.orderBy("_okey")
    sampled = keyed.select(*group, "_okey").sample(False, fraction, seed)
    bounds = (sampled.withColumn("_i", F.row_number().over(sw))
              .filter(F.col("_i") % SAMPLE_PER_BUCKET == 0)
              .groupBy(*group).agg(F.sort_array(F.collect_list("_okey")).alias("_bounds")))
    bound_rows = bounds.collect()
    bounds_df = df.sparkSession.createDataFrame(bound_rows, bounds.schema)
    joined = join_keys(keyed, F.broadcast(bounds_df), group, "left")
    bucketed = joined.withColumn(
        "_bucket", F.coalesce(F.size(F.filter("_bounds", lambda b: b <= F.col("_okey"))), F.lit(0))
    ).drop("_bounds")

    sums = [F.count(F.lit(1)).alias("_n")] + [F.sum(v).alias("_s_" + v) for v in values]
    per_bucket = bucketed.groupBy(*group, "_bucket").agg(*sums)
    before = gw.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *group, "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum("_s_" + v).over(before), F.lit(0)).alias("_off_" + v) for v in values])
    iw = Window.partitionBy(*group, "_bucket").orderBy("_okey")
    run = iw.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = join_keys(bucketed, F.broadcast(offsets), [*group, "_bucket"], "inner")
    out = out.withColumn(rank_col, (F.col("_off_n") + F.row_number().over(iw)).cast("bigint"))
    for v in values:
        out = out.withColumn(cum_prefix + v, F.col("_off_" + v) + F.sum(v).over(run))
    return out.drop("_okey", "_bucket", "_off_n", *["_off_" + v for v in values])


def global_rank(df: DataFrame, group: Sequence[str], order: Sequence[tuple[str, bool]],
                rank_col: str = "rank", **kw) -> DataFrame:
    """1-based position of each row within its group in ``order``."""
    return running_totals(df, group, order, (), rank_col=rank_col, **kw)


def exact_quantiles(df: DataFrame, group: Sequence[str], value: str, qs: Sequence[float],
                    **kw) -> DataFrame:
    """Quantiles with linear interpolation between order statistics (NULLs ignored).

    Returns (group..., q, quantile).  Equal values are counted before they are
    ranked, so a value that fills a third of a column is one row.
    """
    counts = df.groupBy(*group, F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    return counted_quantiles(counts, group, "_v", "_c", qs, **kw)


def counted_quantiles(counts: DataFrame, group: Sequence[str], value: str, count: str, qs: Sequence[float],
                      **kw) -> DataFrame:
    """``exact_quantiles`` of a column whose values come once each, with their number of rows.

    Position h = (n - 1)·q on the ascending values; the quantile is
    v[floor h] + (h - floor h)·(v[ceil h] - v[floor h]).
    """
    group = list(group)
    counts = counts.select(*group, F.col(value).cast("double").alias("_v"), F.col(count).alias("_c")).filter(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    ranked = running_totals(counts, group, [("_v", True)], ["_c"], **kw)
    sizes = counts.groupBy(*group).agg(F.sum("_c").alias("_n"))
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    pos = (sizes.select(*group, "_n", F.explode(q_arr).alias("q"))
           .withColumn("_h", (F.col("_n") - 1) * F.col("q")))
    needed = pos.groupBy(*group).agg(F.array_distinct(F.flatten(F.collect_list(
        F.array(F.floor("_h") + 1, F.ceil("_h") + 1)))).alias("_at"))
    covers = F.filter("_at", lambda p: p.between(F.col("cum__c") - F.col("_c") + 1, F.col("cum__c")))
    stats = (join_keys(ranked, F.broadcast(needed), group).select(*group, "_v", F.explode(covers).alias("_r"))
             .groupBy(*group).agg(F.map_from_entries(F.collect_list(F.struct("_r", "_v"))).alias("_stats")))
    low, high = (F.element_at("_stats", p.cast("bigint")) for p in (F.floor("_h") + 1, F.ceil("_h") + 1))
    return join_keys(pos, stats, group).select(*group, "q", (low + (F.col("_h") - F.floor("_h")) * (high - low)).alias("quantile"))


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group, for a literal ``k``.

    Spark turns ``row_number() <= k`` into a group limit applied before the
    shuffle, so only k rows per group and partition travel.
    """
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
