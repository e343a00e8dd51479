"""Helpers shared by the document operators: tables, hash samples and text functions."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

#: A run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
_SAMPLE_STEPS = 1_000_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table of the data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(id_col: str) -> Column:
    """True for the third of rows kept out of training, chosen by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def bounded_sample(df: DataFrame, id_col: str, rows: int, total: int) -> DataFrame:
    """About ``rows`` of the ``total`` rows of ``df``, the same ones on every run."""
    if total <= rows:
        return df
    keep = int(_SAMPLE_STEPS * rows / total)
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(_SAMPLE_STEPS)) < keep)


def per_text(fn: Callable, returns: pa.DataType) -> Callable[..., Column]:
    """A column function that applies ``fn`` to one text (or None) at a time, in Arrow batches."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.array((fn(t.as_py()) for t in texts), type=returns)

    return F.arrow_udf(run, from_arrow_type(returns))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]
