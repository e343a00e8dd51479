"""Catalog namespaces and stored tables (Parquet, registered in the session catalog).

Tables are external: their files live at an explicit location under the caller's folder, the
catalog only holds their definitions, so resetting definitions never deletes data files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def qualified(db: str, name: str) -> str:
    return f"`{db}`.`{name}`"


def recreate_namespace(spark: SparkSession, db: str, location: str, tables: tuple[str, ...]) -> None:
    """Create the namespace if needed and drop the given table definitions (data files stay)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{location}'")
    for t in tables:
        spark.sql(f"DROP TABLE IF EXISTS {qualified(db, t)}")


def register_table(spark: SparkSession, db: str, name: str, path: str) -> None:
    """Make the Parquet table at ``path`` known to SQL as ``db.name``."""
    spark.sql(f"CREATE TABLE {qualified(db, name)} USING parquet LOCATION '{path}'")


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows as new Parquet files; existing files are not rewritten."""
    df.write.mode("append").format("parquet").save(path)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a finished table lies at ``path``."""
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return False
    return True


def list_tables(spark: SparkSession, db: str) -> list[str]:
    """Names of the stored (non-temporary) tables of a namespace."""
    return [r["tableName"] for r in spark.sql(f"SHOW TABLES IN `{db}`").collect() if not r["isTemporary"]]


def append_new_keys(spark: SparkSession, batch: DataFrame, path: str, keys: list[str], order: str) -> DataFrame:
    """Append rows whose key is not stored yet; within the batch the lowest ``order`` wins.

    Keeps the first row per key (a window with a row limit), removes keys already stored
    (left anti join) and appends the rest as new files. Returns the appended rows.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    firsts = batch.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    try:
        stored = spark.read.parquet(path).select(*keys)
        fresh = firsts.join(stored, keys, "left_anti")
    except AnalysisException:
        fresh = firsts
    fresh = fresh.checkpoint(eager=True)
    append_rows(fresh, path)
    return fresh
