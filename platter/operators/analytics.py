"""Grouped statistics that stay distributed: correlations, exact percentiles, ranks, top-n, pairs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson r over rows where both are present; null for fewer than two rows or a constant side."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    both = x.isNotNull() & y.isNotNull() & ~F.isnan(x.cast("double")) & ~F.isnan(y.cast("double"))
    xs = F.when(both, x.cast("double"))
    ys = F.when(both, y.cast("double"))
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def feature_correlations(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """``(feature, r, n)`` for each feature against ``target`` in one aggregate."""
    aggs = []
    for f in features:
        both = F.col(f).isNotNull() & F.col(target).isNotNull() & ~F.isnan(F.col(f).cast("double"))
        aggs.append(F.struct(F.lit(f).alias("feature"), pearson(f, target).alias("r"), F.count_if(both).cast("long").alias("n")).alias(f))
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[F.col(f) for f in features])).alias("_s")).select("_s.*")


def long_features(df: DataFrame, keep: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Unpivot ``features`` into ``(feature, value)`` rows, keeping the ``keep`` columns."""
    return df.unpivot(list(keep), list(features), "feature", "value")


def exact_percentiles(
    values: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: dict[str, float],
    with_mean: str | None = None,
) -> DataFrame:
    """Exact linear-interpolation percentiles (position q(n-1)) per group, from value histograms.

    Rows are first reduced to ``(group, value, count)`` by a hash aggregate, so each group's
    ordered window spans its distinct values, not its rows: a genre holding a third of all rows
    with rounded features still has a small histogram. Output columns: the group columns,
    ``tracks`` (row count), optional mean and one column per quantile name.
    """
    v = F.col(value_col)
    hist = values.where(v.isNotNull()).groupBy(*group_cols, v.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    w_cum = Window.partitionBy(*group_cols).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*group_cols)
    hist = hist.withColumn("_cum", F.sum("_c").over(w_cum)).withColumn("_n", F.sum("_c").over(w_all))
    aggs = [F.first("_n").cast("long").alias("tracks")]
    if with_mean:
        aggs.append((F.sum(F.col("_v") * F.col("_c")) / F.sum("_c")).alias(with_mean))
    for name, q in quantiles.items():
        pos = F.lit(q) * (F.col("_n") - 1)
        lo = F.floor(pos)
        hi = F.ceil(pos)
        aggs.append(F.min(F.when(F.col("_cum") > lo, F.col("_v"))).alias(f"_lo_{name}"))
        aggs.append(F.min(F.when(F.col("_cum") > hi, F.col("_v"))).alias(f"_hi_{name}"))
        aggs.append(F.first(pos - lo).alias(f"_fr_{name}"))
    out = hist.groupBy(*group_cols).agg(*aggs)
    cols = [*group_cols, "tracks"] + ([with_mean] if with_mean else [])
    for name in quantiles:
        lo_v, hi_v, fr = F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), F.col(f"_fr_{name}")
        out = out.withColumn(name, (lo_v + fr * (hi_v - lo_v)).cast("double"))
        cols.append(name)
    return out.select(*cols)


def competition_rank_desc(
    df: DataFrame, value_col: str, rank_col: str, bucket: Callable[[Column], Column]
) -> DataFrame:
    """rank = 1 + number of rows with a strictly greater ``value_col`` (ties share a rank).

    ``bucket(value)`` must be non-increasing in the value (for example ``-floor(v)``). Counts
    per distinct value are summed inside each bucket with a window partitioned by the bucket,
    and bucket offsets come from a table with one row per bucket, so no step orders the whole
    table in one task.
    """
    counts = df.groupBy(F.col(value_col).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    counts = counts.withColumn("_b", bucket(F.col("_v")))
    w_in = Window.partitionBy("_b").orderBy(F.desc("_v")).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before_in", F.coalesce(F.sum("_c").over(w_in), F.lit(0)))
    per_bucket = counts.groupBy("_b").agg(F.sum("_c").alias("_bc"))
    offsets = per_bucket.select(
        "_b",
        F.coalesce(
            F.sum("_bc").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    ranks = counts.join(offsets, "_b").select(
        "_v", (F.col("_off") + F.col("_before_in") + 1).cast("int").alias(rank_col)
    )
    return df.join(ranks, df[value_col] == ranks["_v"]).drop("_v")


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered from 1.

    The ``row_number() <= n`` filter lets Spark add a partial ``WindowGroupLimit`` before the
    shuffle, so even a group holding a third of the rows sends at most n rows per task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= n)


def pair_counts(links: DataFrame, group_col: str, member_col: str, a: str, b: str, count_col: str) -> DataFrame:
    """Unordered pairs of distinct members sharing a group, with the number of shared groups.

    Pairs are formed only inside a group (an equi-join on the group key), with the smaller member
    first; their counts are then combined map-side.
    """
    left = links.select(F.col(group_col), F.col(member_col).alias(a)).distinct()
    right = left.select(F.col(group_col), F.col(a).alias(b))
    pairs = left.join(right, group_col).where(F.col(a) < F.col(b))
    return pairs.groupBy(a, b).agg(F.count(F.lit(1)).cast("long").alias(count_col))
