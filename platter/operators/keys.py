"""Dense surrogate keys, exact seeded samples and holdout splits, without a single-task step.

Dense ids: range-partition on the order key (Spark samples the boundaries, so a hot prefix
cannot pile into one task), number rows inside each partition, store that numbering,
then add each partition's offset (one number per partition).

Exact samples: rank rows by ``md5(seed || ':' || order)`` and keep the first ``round(f * n)``.
The cut-off is found with hash-prefix histograms (at most 65,536 rows each) that narrow to one
small prefix, so the only global ordering ever run covers a bounded number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platter.session import stored

_PART_SHIFT = 33  # monotonically_increasing_id() = partition index << 33 | position in partition


def dense_ids(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    id_col: str = "id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = 1, 2, 3, ... without gaps in ascending ``order_cols`` (which must be unique).

    The numbered rows are stored in the session's shared folder, so a lost executor cannot
    renumber part of the data against offsets computed from another attempt. Spark also knows
    their size then, and joins a small dimension without moving the other side.
    """
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = df.repartitionByRange(parts, *order_cols).sortWithinPartitions(*order_cols)
    numbered = stored(in_order.withColumn("_pos", F.monotonically_increasing_id()), "numbered")
    part = F.shiftrightunsigned(F.col("_pos"), _PART_SHIFT)
    counts = dict(numbered.groupBy(part).agg(F.count(F.lit(1))).collect())  # a row per partition
    offsets = [0, *accumulate(counts.get(p, 0) for p in range(max(counts, default=0)))]
    place = F.col("_pos") - F.shiftleft(part, _PART_SHIFT) + F.lit(1)
    return numbered.withColumn(id_col, F.lit(offsets)[part.cast("int")].cast("long") + place).drop("_pos")


def sample_hash(order_col: str, seed: int) -> Column:
    """Rank key of a row in a seeded sample: hex md5 of ``'<seed>:<order value>'``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(order_col).cast("string")))


def round_half_even(x: float) -> int:
    """Round half to even, as the reference split sizes are computed."""
    return int(round(x))


def sample_cutoff(
    df: DataFrame,
    fraction: float,
    seed: int,
    order_col: str = "row_ord",
    exact_limit: int = 200_000,
) -> tuple[int, int, tuple[str, int] | None]:
    """Return ``(n, k, cutoff)``: rows, sample size and the k-th smallest ``(hash, order)`` pair.

    Rows whose ``(hash, order)`` is at or below the cut-off form the sample of exactly ``k``
    rows. Each round collects a histogram keyed by the next four hex digits inside the current
    prefix (at most 65,536 rows) until the prefix holds at most ``exact_limit`` rows.
    """
    work = df.select(sample_hash(order_col, seed).alias("_h"), F.col(order_col).alias("_o"))
    prefix = ""
    n = None
    need = None
    while True:
        width = len(prefix) + 4
        scope = work.where(F.startswith(F.col("_h"), F.lit(prefix))) if prefix else work
        hist = sorted(
            (r["_b"], r["_n"])
            for r in scope.groupBy(F.substring("_h", 1, width).alias("_b"))
            .agg(F.count(F.lit(1)).alias("_n"))
            .collect()
        )
        if n is None:
            n = sum(c for _, c in hist)
            need = round_half_even(fraction * n)
            if need <= 0:
                return n, 0, None
        before = 0
        chosen = None
        for b, c in hist:
            if before + c >= need:
                chosen = (b, c)
                break
            before += c
        prefix, size = chosen
        need -= before
        if size <= exact_limit or len(prefix) >= 32:
            break
    w = Window.orderBy("_h", "_o")  # bounded: only rows under one narrow hash prefix
    row = (
        work.where(F.startswith(F.col("_h"), F.lit(prefix)))
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == need)
        .first()
    )
    return n, round_half_even(fraction * n), (row["_h"], int(row["_o"]))


def in_sample(cutoff: tuple[str, int] | None, seed: int, order_col: str = "row_ord") -> Column:
    """Boolean column: the row is among the first k by ``(hash, order)`` for the given cut-off."""
    if cutoff is None:
        return F.lit(False)
    h = sample_hash(order_col, seed)
    ch, co = cutoff
    return (h < F.lit(ch)) | ((h == F.lit(ch)) & (F.col(order_col) <= F.lit(co)))


def sample_exact(df: DataFrame, fraction: float, seed: int, order_col: str = "row_ord") -> DataFrame:
    """Seeded sample without replacement of exactly ``round(fraction * n)`` rows, layout-independent."""
    _, _, cutoff = sample_cutoff(df, fraction, seed, order_col)
    return df.where(in_sample(cutoff, seed, order_col))


def holdout_split(
    df: DataFrame,
    fraction: float,
    seed: int,
    order_col: str = "row_ord",
    split_col: str = "split",
) -> DataFrame:
    """Label exactly ``round(fraction * n)`` rows 'holdout' and the rest 'main'."""
    _, _, cutoff = sample_cutoff(df, fraction, seed, order_col)
    flag = in_sample(cutoff, seed, order_col)
    return df.withColumn(split_col, F.when(flag, F.lit("holdout")).otherwise(F.lit("main")))
