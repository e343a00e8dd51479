"""Declared schemas of the catalog's input tables and readers that apply them.

Pipelines never infer types: every read names its schema, so a stray token in a numeric
column cannot silently turn the column into text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The nine audio features of a track.
AUDIO_FEATURES = (
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
)

# Data columns of the flat export in their export order (the index column row_ord comes first).
_FLAT_FIELDS = [
    ("track_id", StringType()),
    ("artists", StringType()),
    ("album_name", StringType()),
    ("track_name", StringType()),
    ("popularity", IntegerType()),
    ("duration_ms", IntegerType()),
    ("explicit", StringType()),
    ("danceability", DoubleType()),
    ("energy", DoubleType()),
    ("key", IntegerType()),
    ("loudness", DoubleType()),
    ("mode", IntegerType()),
    ("speechiness", DoubleType()),
    ("acousticness", DoubleType()),
    ("instrumentalness", DoubleType()),
    ("liveness", DoubleType()),
    ("valence", DoubleType()),
    ("tempo", DoubleType()),
    ("time_signature", IntegerType()),
    ("track_genre", StringType()),
]

DATA_COLUMNS = tuple(name for name, _ in _FLAT_FIELDS)

TRACK_ROWS_SCHEMA = StructType(
    [StructField("row_ord", LongType(), False)] + [StructField(n, t, True) for n, t in _FLAT_FIELDS]
)

# Cleaned rows: the same columns with the explicit flag parsed to a boolean.
CLEAN_SCHEMA = StructType(
    [StructField("row_ord", LongType(), True)]
    + [StructField(n, BooleanType() if n == "explicit" else t, True) for n, t in _FLAT_FIELDS]
)

TRACK_REFRESH_SCHEMA = StructType(
    [
        StructField("refresh_id", LongType(), True),
        StructField("track_id", StringType(), True),
        StructField("fetched_at", TimestampType(), True),
        StructField("ingested_at", TimestampType(), True),
        StructField("popularity", IntegerType(), True),
        StructField("track_name", StringType(), True),
        StructField("artists", StringType(), True),
        StructField("album_name", StringType(), True),
        StructField("explicit", BooleanType(), True),
        StructField("status", StringType(), True),
    ]
)

EXPORT_TEXT_SCHEMA = StructType(
    [
        StructField("record_id", LongType(), True),
        StructField("file_name", StringType(), True),
        StructField("record_no", IntegerType(), True),
        StructField("text", StringType(), True),
    ]
)

SCHEMAS = {
    "track_rows": TRACK_ROWS_SCHEMA,
    "track_refresh": TRACK_REFRESH_SCHEMA,
    "export_text": EXPORT_TEXT_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored input table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (Parquet; filters and projections push down)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def track_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_rows")


def track_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_refresh")


def export_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_text")
