"""Keyed tables updated from ``foreachBatch``, exactly once across restarts.

Micro-batch ``N`` writes only its own changes, to the folder ``batch=N``. Nothing written by an
earlier batch is touched, so a stop at any moment loses nothing: Spark replays the batch it had
not committed, which writes the same folder again. Readers take each key's newest row.

From time to time a batch first merges those before it, all committed by then, so that readers scan
one merged table and the few batches since. A merged table is written to a new folder and counts
once its record is there; until then, and for readers that began earlier, the older files hold the
same rows. No file is removed here.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from platter.sources.progress import last_progress, record_progress

#: Batches after which the next one merges them.
MERGE_EVERY = 20
_MERGE_SCHEMA = StructType([StructField("folder", StringType())])


def write_changes(changes: DataFrame, root: str, batch_id: int, keys: Sequence[str], merge_every: int = MERGE_EVERY) -> None:
    """Store the rows that a batch adds or replaces; repeating a batch replaces its own rows only."""
    if batch_id and batch_id % merge_every == 0:
        merge_batches(changes.sparkSession, root, keys, batch_id)
    changes.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def merge_batches(spark: SparkSession, root: str, keys: Sequence[str], before: int) -> None:
    """Merge the batches up to ``before``, exclusive; these must be committed. Does nothing the second time."""
    merged = last_progress(spark, _merges(root))
    if merged and merged["step"] >= before:
        return
    rows = _newest(spark, root, keys, before)
    if rows is None:
        return
    folder = f"{root}-merged/data/{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    record_progress(spark, _merges(root), before, {"folder": folder}, _MERGE_SCHEMA)


def current_rows(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame | None:
    """The newest row of every key, or None before the first batch."""
    rows = _newest(spark, root, keys)
    return None if rows is None else rows.drop("batch")


def _merges(root: str) -> str:
    return f"{root}-merged/records"


def _newest(spark: SparkSession, root: str, keys: Sequence[str], before: int | None = None) -> DataFrame | None:
    """The newest row of every key with the batch that wrote it, from the last merge and the batches since."""
    merged = last_progress(spark, _merges(root))
    try:
        rows = spark.read.parquet(root)
    except AnalysisException:
        return None
    if before is not None:
        rows = rows.where(F.col("batch") < before)
    if merged:
        rows = rows.where(F.col("batch") >= merged["step"]).unionByName(spark.read.parquet(merged["folder"]))
    rest = [c for c in rows.columns if c not in (*keys, "batch")]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch").alias("_row"), F.max("batch").alias("batch"))
    return newest.select(*keys, "_row.*", "batch")
