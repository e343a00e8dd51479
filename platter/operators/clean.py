"""Cleaning operators: missing-value filters, flag parsing, exact-repeat removal, first row per key."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platter.functions.text import is_missing, parse_flag


def any_missing(df: DataFrame, columns: Sequence[str]) -> Column:
    """True when any of ``columns`` is missing (null, NaN or a missing-value token)."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    tests = [is_missing(F.col(c), types[c]) for c in columns]
    return reduce(lambda a, b: a | b, tests, F.lit(False))


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where none of ``columns`` is missing (pushed into the scan stage, no shuffle)."""
    return df.where(~any_missing(df, columns))


def parse_flag_column(df: DataFrame, column: str) -> DataFrame:
    """Replace a text flag column by its parsed boolean (unparseable text becomes null)."""
    return df.withColumn(column, parse_flag(F.col(column)))


def drop_exact_repeats(df: DataFrame, columns: Sequence[str], order_col: str = "row_ord") -> DataFrame:
    """Of rows equal in every one of ``columns``, keep the one with the lowest ``order_col``.

    A hash aggregate keyed by the data columns: map-side partial aggregation collapses repeats
    before the shuffle, and a group is only ever a set of identical rows.
    """
    kept = df.groupBy(*columns).agg(F.min(order_col).alias(order_col))
    return kept.select(order_col, *columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str = "row_ord") -> DataFrame:
    """The whole row with the lowest ``order_col`` for each key (ties broken by nothing else).

    ``row_number() == 1`` lets Spark insert a partial ``WindowGroupLimit`` before the shuffle,
    so each task forwards at most one row per key.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def count_surplus(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One-row frame: rows minus distinct rows over ``columns`` (three equal rows count two)."""
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("surplus"))


def drop_unnamed_columns(df: DataFrame) -> DataFrame:
    """Drop columns named like an exported index: containing 'unnamed' in any case, or ``_c<N>``
    (Spark's name for a blank header)."""
    doomed = [c for c in df.columns if "unnamed" in c.lower() or re.fullmatch(r"_c\d+", c)]
    return df.drop(*doomed)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lower-case column names and turn each space into '_'; two names that collide raise."""
    names = [c.lower().replace(" ", "_") for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalising: {names}")
    return df.toDF(*names)
