"""Generic dimension, lookup and bridge builders.

Dimensions are built with aggregates and dense keys (never collected to the driver), lookups are
joins: Spark picks broadcast or sort-merge at run time from the measured size of each side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platter.operators.keys import dense_ids


def first_seen_dimension(
    rows: DataFrame,
    value_col: str,
    id_col: str,
    name_col: str,
    order_col: str = "row_ord",
) -> DataFrame:
    """Distinct non-null values of ``value_col``, numbered 1.. in order of their lowest ``order_col``."""
    firsts = (
        rows.where(F.col(value_col).isNotNull())
        .groupBy(F.col(value_col).alias(name_col))
        .agg(F.min(order_col).alias("_first"))
    )
    return dense_ids(firsts, ["_first"], id_col).select(id_col, name_col)


def merged_name_dimension(names: DataFrame, name_col: str, id_col: str, key: Column) -> DataFrame:
    """One row per group of names equal under ``key``; the group's lowest spelling by code point.

    ``names`` must have the column ``name_col``; ``key`` is a Column expression over it (for
    example a collated name). Exact distinct first keeps the collated aggregate small; ids
    follow code-point order of the chosen spellings.
    """
    distinct_names = names.select(name_col).where(F.col(name_col).isNotNull()).distinct()
    # Dealt by key first: each name is compared under the collation in one sort, after the exact distinct.
    keyed = distinct_names.select(key.alias("_key"), name_col).repartition("_key")
    merged = keyed.groupBy("_key").agg(F.min(name_col).alias(name_col)).select(name_col)
    return dense_ids(merged, [name_col], id_col).select(id_col, name_col)


def lookup_ids(df: DataFrame, dim: DataFrame, left_col: str, dim_name_col: str, dim_id_col: str) -> DataFrame:
    """Exact-match lookup of a name to its id; a miss gives a null id (left join)."""
    d = dim.select(F.col(dim_name_col).alias("_lk_name"), F.col(dim_id_col))
    return df.join(d, df[left_col] == d["_lk_name"], "left").drop("_lk_name")


def distinct_pairs(df: DataFrame, a: str, b: str) -> DataFrame:
    """Each (a, b) link once."""
    return df.select(a, b).distinct()
