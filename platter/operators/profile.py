"""Column profiles and frequency tables in one pass each.

Per-column statistics are computed from a long-form stack ``(column_name, value_text)``:
one hash aggregate on ``(column_name, value_text)`` collapses repeats map-side, and a second,
tiny aggregate per column finishes. This replaces one ``count(DISTINCT)`` per column, which
Spark would plan as an ``Expand`` multiplying every row by the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from platter.functions.render import plain_double
from platter.functions.text import MISSING_TOKENS, is_missing


def stacked_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long form ``(column_name, value)``: one row per cell, ``value`` null when the cell is missing.

    Values are cast to text with Spark's own rendering (cheap and one-to-one per type); doubles
    are rendered as plain decimals later, on the aggregated distinct values only.
    """
    cells = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.when(~is_missing(F.col(c), df.schema[c].dataType), F.col(c).cast("string")).alias("value"),
        )
        for c in columns
    ]
    return df.select(F.explode(F.array(*cells)).alias("_cell")).select("_cell.*")


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, rows)`` for every column and value, missing cells as a null value.

    Doubles appear in plain decimal notation (``0.00001``, not ``1.0E-5``).
    """
    freq = stacked_values(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    doubles = [c for c in columns if isinstance(df.schema[c].dataType, (DoubleType, FloatType))]
    if not doubles:
        return freq
    rendered = F.when(F.col("column_name").isin(*doubles), plain_double(F.col("value").cast("double"))).otherwise(
        F.col("value")
    )
    return freq.withColumn("value", rendered)


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: position, type, row count, missing cells and exact distinct non-missing values."""
    columns = list(columns or df.columns)
    freq = value_frequencies(df, columns)
    per_col = freq.groupBy("column_name").agg(
        F.sum("rows").cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).cast("long").alias("missing_count"),
        F.count("value").cast("long").alias("distinct_count"),
    )
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(c, i + 1, df.schema[c].dataType.simpleString()) for i, c in enumerate(columns)],
        "column_name string, position int, data_type string",
    )
    # Columns with no rows at all still get a profile row.
    out = meta.join(per_col, "column_name", "left")
    return out.select(
        "column_name",
        "position",
        "data_type",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.coalesce("missing_count", F.lit(0)).cast("long").alias("missing_count"),
        F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
    )


def approx_distinct_profile(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimates of non-missing values for every column in one aggregate."""
    columns = list(columns or df.columns)
    aggs = [
        F.approx_count_distinct(
            F.when(~is_missing(F.col(c), df.schema[c].dataType), F.col(c)), rsd=rsd
        ).alias(c)
        for c in columns
    ]
    wide = df.agg(*aggs)
    return wide.unpivot([], columns, "column_name", "approx_distinct").select(
        "column_name", F.col("approx_distinct").cast("long")
    )


def token_cells(df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """``(column_name, token, cells)`` for text cells exactly equal to one of ``tokens``."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("token")) for c in columns])
    hits = df.select(F.explode(F.filter(cells, lambda x: x["token"].isin(*tokens))).alias("_c")).select("_c.*")
    return hits.groupBy("column_name", "token").agg(F.count(F.lit(1)).alias("cells"))


def top_k_by_count(counts: DataFrame, count_col: str, tie_cols: Sequence[str], k: int, rank_col: str = "rank") -> DataFrame:
    """The k rows with the highest ``count_col`` (ties by ``tie_cols`` ascending) with their rank.

    ``orderBy().limit()`` plans a ``TakeOrderedAndProject``: every task keeps only its k best
    rows, so the final ordering covers k rows per task, never the whole table.
    """
    order = [F.desc(count_col)] + [F.asc(c) for c in tie_cols]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
