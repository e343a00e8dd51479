"""Session helpers: the shared checkpoint folder and per-run work folders under it."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


#: Folders written by ``stored`` since the innermost ``finished`` began; None outside of one.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The reliable checkpoint folder named by the session (``spark.checkpoint.dir``).

    Jobs cut lineage with ``DataFrame.checkpoint()`` into this shared folder; it must be
    visible to every executor. Only a session that runs on one machine may leave it unset and gets
    a temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir and re.match(r"local(\[|$)", sc.master):
        conf_dir = tempfile.mkdtemp(prefix="run-")
    if not conf_dir:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's outputs, inside the session's shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/work/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    Later steps then start from files every executor can read, so losing an executor costs only
    the running tasks, and Spark plans them from a plain table of known size.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    if (passing := _passing.get()) is not None:
        passing.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def finished(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store the table that ``build`` returns, then remove the tables that ``build`` stored on its way.

    Only the result may be used afterwards. When ``build`` or the write fails, everything stays.
    """
    outer = _passing.set(passing := [])
    try:
        result = build()
    finally:
        _passing.reset(outer)
    result = stored(result, name)
    spark = result.sparkSession
    for path in passing:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
    return result
