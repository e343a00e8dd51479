"""Sets of tables that are published together, one version after the other.

A version's tables are written to a folder of their own. One manifest record, written last, makes
all of them current at once: whoever reads before that sees the version before, whole, and a stop
in between leaves only an unused folder. Published files are never touched again, so every version
stays readable.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, TimestampType

from platter.sources.progress import last_progress, record_progress

MANIFEST_SCHEMA = StructType([
    StructField("folder", StringType()),
    StructField("tables", ArrayType(StringType())),
    StructField("as_of", TimestampType()),
])


class Draft:
    """A version being written: invisible to readers until :meth:`publish`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._root = spark, root.rstrip("/")
        self._folder = f"data/{uuid.uuid4().hex}"
        self._tables: list[str] = []

    def add(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table and return it as stored, for use by the tables that follow."""
        path = f"{self._root}/{self._folder}/{name}"
        df.write.parquet(path)
        self._tables.append(name)
        return self._spark.read.schema(df.schema).parquet(path)

    def publish(self, as_of: datetime | None = None) -> int:
        """Make the written tables the current version; returns its number, from 0."""
        latest = last_progress(self._spark, manifest_path(self._root))
        version = latest["step"] + 1 if latest else 0
        values = {"folder": self._folder, "tables": self._tables, "as_of": as_of}
        record_progress(self._spark, manifest_path(self._root), version, values, MANIFEST_SCHEMA)
        return version


def manifest_path(root: str) -> str:
    return f"{root.rstrip('/')}/manifest"


def published_versions(spark: SparkSession, root: str) -> list[dict]:
    """The manifest records in order (``step`` is the version number); empty before the first version."""
    try:
        rows = spark.read.parquet(manifest_path(root)).orderBy("step").collect()
    except AnalysisException:
        return []
    return [r.asDict() for r in rows]


def table_paths(spark: SparkSession, root: str, version: int | None = None) -> dict[str, str]:
    """Where the tables of a version lie, by name; the current version unless one is named."""
    found = [v for v in published_versions(spark, root) if version is None or v["step"] == version]
    if not found:
        raise LookupError(f"no published version {'' if version is None else version} under {root}")
    return {name: f"{root.rstrip('/')}/{found[-1]['folder']}/{name}" for name in found[-1]["tables"]}


def read_version(spark: SparkSession, root: str, version: int | None = None) -> dict[str, DataFrame]:
    """All tables of one version, by name; the current version unless one is named."""
    return {name: spark.read.parquet(path) for name, path in table_paths(spark, root, version).items()}
