"""Constraint audits: each rule is a query that returns its violations (empty when satisfied).

Spark's file catalog does not enforce primary, unique, not-null or foreign keys, so the
loader runs these before it writes and stores their findings beside the tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# How the target database compares text keys: case, accents and trailing spaces ignored.
KEY_COLLATION = "UNICODE_CI_AI_RTRIM"


def _key_expr(df: DataFrame, c: str, collation: str | None) -> Column:
    if collation and isinstance(df.schema[c].dataType, StringType):
        return F.collate(F.col(c), collation)
    return F.col(c)


def unique_violations(df: DataFrame, table: str, keys: Sequence[str], collation: str | None = KEY_COLLATION) -> DataFrame:
    """``(table_name, key_columns, key_value, rows)`` for each key group holding more than one row."""
    compared = {f"_k{i}": _key_expr(df, c, collation) for i, c in enumerate(keys)}
    shown = F.concat_ws("|", *[F.col(c).cast("string") for c in keys])
    rows = df.select(*[k.alias(n) for n, k in compared.items()], shown.alias("_shown"))
    if any(isinstance(df.schema[c].dataType, StringType) for c in keys):
        # Texts are sorted to be grouped. Keys seldom repeat, so they are dealt first and sorted once.
        rows = rows.repartition(*compared)
    grouped = rows.groupBy(*compared).agg(F.count(F.lit(1)).cast("long").alias("rows"), F.min("_shown").alias("key_value"))
    return grouped.where(F.col("rows") > 1).select(
        F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"), "key_value", "rows"
    )


def not_null_violations(df: DataFrame, key_col: str, tests: dict[str, Column]) -> DataFrame:
    """``(key, column_name)`` for each row and column whose test says the value is missing."""
    flagged = F.array(*[F.when(t, F.lit(name)) for name, t in tests.items()])
    return df.select(key_col, F.explode(F.filter(flagged, lambda x: x.isNotNull())).alias("column_name"))


def foreign_key_violations(child: DataFrame, child_name: str, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """``(child, key_value, rows)`` for each non-null child key with no parent row (left anti join)."""
    refs = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_fk")).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    parents = parent.select(F.col(pk).alias("_pk")).distinct()
    orphans = refs.join(parents, refs["_fk"] == parents["_pk"], "left_anti")
    return orphans.select(F.lit(child_name).alias("child"), F.col("_fk").cast("string").alias("key_value"), "rows")


def max_length_violations(df: DataFrame, table: str, column: str, key_col: str, limit: int) -> DataFrame:
    """``(table_name, column_name, row_key, length)`` for values longer than ``limit`` code points."""
    length = F.char_length(F.col(column))
    return df.where(length > limit).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(key_col).cast("string").alias("row_key"),
        length.cast("int").alias("length"),
    )


def fan_out(pairs: DataFrame, parent: str, child: str) -> DataFrame:
    """One row: the most distinct children of one parent and the most distinct parents of one child."""
    p = pairs.where(F.col(parent).isNotNull() & F.col(child).isNotNull()).select(parent, child).distinct()
    per_parent = p.groupBy(parent).agg(F.count(F.lit(1)).alias("_n")).select(
        F.col("_n").alias("_children"), F.lit(None).cast("long").alias("_parents")
    )
    per_child = p.groupBy(child).agg(F.count(F.lit(1)).alias("_n")).select(
        F.lit(None).cast("long").alias("_children"), F.col("_n").alias("_parents")
    )
    return per_parent.unionByName(per_child).agg(
        F.coalesce(F.max("_children"), F.lit(0)).cast("long").alias("max_children"),
        F.coalesce(F.max("_parents"), F.lit(0)).cast("long").alias("max_parents"),
    )
