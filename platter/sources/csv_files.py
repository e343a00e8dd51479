"""CSV sink and source that round-trip text exactly.

Spark's CSV defaults trim edge spaces on write and split quoted newlines on read. These
options keep commas, doubled quotes, newlines and edge spaces intact; reads always declare the
schema instead of inferring it. An empty string reads back as null (as in the exported files,
where an empty field means missing), so text columns should hold no empty strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platter.session import stored

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
}


#: A file whose texts may hold line breaks is read by one task, so files are kept small.
ROWS_PER_FILE = 200_000


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` as header-first CSV files of at most ``rows_per_file`` rows, replacing earlier output."""
    df.write.mode(mode).options(**_COMMON).option("quoteAll", "false").option("maxRecordsPerFile", rows_per_file).csv(path)


def write_ordered_csv(df: DataFrame, path: str, order_col: str, files: int, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` without ``order_col`` to CSV files whose names and rows follow that column's order."""
    ordered = df.repartitionByRange(files, order_col).sortWithinPartitions(order_col).drop(order_col)
    write_csv(ordered, path, rows_per_file=rows_per_file)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a declared schema (quoted newlines allowed)."""
    return (
        spark.read.options(**_COMMON)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def read_numbered_csv(spark: SparkSession, path: str, schema: StructType, number_col: str = "row_no", multi_line: bool = True) -> DataFrame:
    """Read CSV files that carry no row numbers and number the rows from 1: by file name, then by place in the file.

    Rows are counted inside each stretch of a file that one task reads, and each stretch starts where
    the one before it ended. So the numbers do not depend on how files are divided or packed into
    tasks. Without ``multi_line`` large files are divided; no text may then hold a line break.
    """
    rows = (
        spark.read.options(**_COMMON).option("multiLine", multi_line).option("mode", "FAILFAST").schema(schema).csv(path)
        .withColumn("_file", F.col("_metadata.file_path"))
        .withColumn("_from", F.col("_metadata.file_block_start"))
        .withColumn("_at", F.monotonically_increasing_id())
    )
    rows = stored(rows, "csv-rows")
    stretches = rows.groupBy("_file", "_from").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # One row per stretch: the window over them is bounded by the number of files and splits.
    before = Window.orderBy("_file", "_from").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    number = F.col("_before") + F.col("_at") - F.col("_first") + 1
    return rows.join(F.broadcast(stretches), ["_file", "_from"]).select(number.alias(number_col), *schema.names)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header and inferred types, for a first look at an unknown file.

    Inference scans the data once more and turns a column with a stray token into text, so
    pipelines read with a declared schema instead (:func:`read_csv`).
    """
    return spark.read.options(**_COMMON).option("inferSchema", "true").option("multiLine", "true").csv(path)
