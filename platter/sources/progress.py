"""Progress records for restartable jobs, stored next to the job's output.

Every record is a new one-row folder ``step=N``, written after the output it speaks of. Records
are never overwritten, so a stop during a write leaves the one before it in force. They go through
Spark's file system layer and so work on any storage the cluster can write.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def last_progress(spark: SparkSession, root: str) -> dict | None:
    """The newest record, with its number as ``step``, or None when nothing was recorded yet."""
    try:
        row = spark.read.parquet(root).orderBy(F.desc("step")).first()
    except AnalysisException:
        return None
    return row.asDict() if row else None


def record_progress(spark: SparkSession, root: str, step: int, values: dict, schema: StructType) -> None:
    """Record that step ``step`` is done."""
    row = spark.createDataFrame([tuple(values[f.name] for f in schema.fields)], schema)
    row.coalesce(1).write.mode("overwrite").parquet(f"{root}/step={step}")
