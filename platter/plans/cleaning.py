"""Profiling, cleaning and split jobs over the raw export (``track_rows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from platter.functions.text import MISSING_TOKENS, name_pieces, parse_flag, strip_ws
from platter.operators.clean import any_missing, count_surplus, drop_missing, parse_flag_column
from platter.operators.keys import dense_ids, holdout_split, sample_exact as exact_sample
from platter.operators.profile import (
    approx_distinct_profile,
    column_profile,
    token_cells,
    top_k_by_count,
    value_frequencies,
)
from platter.plans.catalog import clean_rows, cleaned_rows
from platter.session import new_work_dir
from platter.sources.csv_files import read_csv, write_csv
from platter.sources.tables import CLEAN_SCHEMA, DATA_COLUMNS, TRACK_ROWS_SCHEMA, track_rows

HOLDOUT_FRACTION = 0.2
SPLIT_SEED = 42

# Texts that stand for "no performers" in the artists column when collecting performer names.
NO_ARTIST_TOKENS = ("NA", "N/A", "None", "null", "NULL", "NaN", "nan")

STRING_COLUMNS = tuple(f.name for f in TRACK_ROWS_SCHEMA.fields if isinstance(f.dataType, StringType))


def split_rows(cleaned: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = SPLIT_SEED) -> DataFrame:
    """Cleaned rows with ``split`` = 'holdout' for exactly round(fraction * n) rows, else 'main'."""
    return holdout_split(cleaned, fraction, seed, "row_ord", "split")


def preprocess(spark: SparkSession, raw: DataFrame, out_dir: str | None = None,
               fraction: float = HOLDOUT_FRACTION, seed: int = SPLIT_SEED) -> DataFrame:
    """Clean the raw export and split it; write main and holdout as header CSV when ``out_dir`` is given."""
    cleaned = clean_rows(raw).checkpoint(eager=True)
    labelled = split_rows(cleaned, fraction, seed)
    if out_dir is not None:
        for part in ("main", "holdout"):
            write_csv(labelled.where(F.col("split") == part).drop("split"), f"{out_dir}/{part}")
    return labelled


def preprocess_tracks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned rows of the export with their split label; main and holdout are written as CSV."""
    out_dir = out_dir or new_work_dir(spark, "preprocess")
    return preprocess(spark, track_rows(spark, data_dir), out_dir)


def sample_exact(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Exactly round(fraction * n) cleaned rows, chosen by seeded hash rank (layout-independent)."""
    return exact_sample(cleaned_rows(spark, data_dir), fraction, seed).select("row_ord", "track_id")


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense key per distinct raw track id in order of first appearance."""
    raw = track_rows(spark, data_dir)
    firsts = raw.where(F.col("track_id").isNotNull()).groupBy("track_id").agg(
        F.min("row_ord").alias("first_row_ord")
    )
    return dense_ids(firsts, ["first_row_ord"], "track_key").select("track_id", "first_row_ord", "track_key")


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns after each cleaning stage: raw, no_missing, cleaned, tracks, main, holdout."""
    raw = track_rows(spark, data_dir)
    raw_stats = raw.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(~any_missing(raw, DATA_COLUMNS)).alias("no_missing"),
    ).first()
    cleaned = clean_rows(raw).checkpoint(eager=True)
    counts = cleaned.agg(F.count(F.lit(1)).alias("cleaned"), F.count_distinct("track_id").alias("tracks")).first()
    n = counts["cleaned"]
    holdout = int(round(HOLDOUT_FRACTION * n))
    rows = [
        ("raw", raw_stats["raw"], len(raw.columns)),
        ("no_missing", raw_stats["no_missing"], len(DATA_COLUMNS)),
        ("cleaned", n, len(DATA_COLUMNS)),
        ("tracks", counts["tracks"], len(DATA_COLUMNS)),
        ("main", n - holdout, len(DATA_COLUMNS)),
        ("holdout", holdout, len(DATA_COLUMNS)),
    ]
    return spark.createDataFrame(rows, "stage string, row_count bigint, column_count int")


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with missing values, surplus exact repeats, surplus rows per track id and distinct tracks."""
    raw = track_rows(spark, data_dir)
    missing = raw.agg(F.count_if(any_missing(raw, DATA_COLUMNS)).cast("long").alias("value"))
    present = parse_flag_column(drop_missing(raw, DATA_COLUMNS), "explicit")
    repeats = count_surplus(present, DATA_COLUMNS)
    cleaned = clean_rows(raw)
    tracks = cleaned.agg(
        (F.count(F.lit(1)) - F.count_distinct("track_id")).cast("long").alias("repeated"),
        F.count_distinct("track_id").cast("long").alias("distinct"),
    )
    return (
        missing.select(F.lit("rows_with_missing").alias("metric"), "value")
        .unionByName(repeats.select(F.lit("exact_repeats").alias("metric"), F.col("surplus").alias("value")))
        .unionByName(tracks.select(F.lit("repeated_track_ids").alias("metric"), F.col("repeated").alias("value")))
        .unionByName(tracks.select(F.lit("distinct_track_ids").alias("metric"), F.col("distinct").alias("value")))
    )


def exact_repeat_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group of complete raw rows equal in every data column: first and last row, copies, track."""
    raw = track_rows(spark, data_dir)
    present = parse_flag_column(drop_missing(raw, DATA_COLUMNS), "explicit")
    groups = present.groupBy(*DATA_COLUMNS).agg(
        F.min("row_ord").alias("first_row_ord"),
        F.max("row_ord").alias("last_row_ord"),
        F.count(F.lit(1)).cast("long").alias("copies"),
    )
    return groups.where(F.col("copies") >= 2).select("first_row_ord", "last_row_ord", "copies", "track_id")


def clean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-performer rows, distinct genres and popularity range and mean of the cleaned rows."""
    cleaned = clean_rows(track_rows(spark, data_dir))
    return cleaned.agg(
        F.count_if(F.col("artists").contains(";")).cast("long").alias("multi_artist_rows"),
        F.count_distinct("track_genre").cast("long").alias("distinct_genres"),
        F.min("popularity").alias("popularity_min"),
        F.max("popularity").alias("popularity_max"),
        F.round(F.avg("popularity"), 2).alias("popularity_mean"),
    )


def top_genres_by_rows(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k genres with the most cleaned rows."""
    cleaned = clean_rows(track_rows(spark, data_dir))
    counts = cleaned.groupBy(F.col("track_genre").alias("genre_name")).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    return top_k_by_count(counts, "rows", ["genre_name"], k).select("rank", "genre_name", "rows")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n raw rows in export (row_ord) order, unchanged."""
    return track_rows(spark, data_dir).orderBy("row_ord").limit(n)


def multi_artist_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows whose artists text holds ';', with the number of non-empty names."""
    cleaned = clean_rows(track_rows(spark, data_dir))
    pieces = F.filter(F.transform(F.split("artists", ";"), strip_ws), lambda p: p != F.lit(""))
    return cleaned.where(F.col("artists").contains(";")).select(
        "row_ord", "track_id", "artists", F.size(pieces).cast("int").alias("name_count")
    )


def null_token_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text cells equal to a missing-value token, per column and token."""
    return token_cells(track_rows(spark, data_dir), STRING_COLUMNS, MISSING_TOKENS)


def parse_explicit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw explicit text (null included) with its parsed boolean and row count."""
    raw = track_rows(spark, data_dir)
    counts = raw.groupBy(F.col("explicit").alias("raw_value")).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    return counts.select("raw_value", parse_flag("raw_value").alias("parsed"), "rows")


def explore_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type, missing and distinct counts of every column of the raw export."""
    return column_profile(track_rows(spark, data_dir))


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every non-missing value of every data column, values rendered as plain text."""
    freq = value_frequencies(track_rows(spark, data_dir), DATA_COLUMNS)
    return freq.where(F.col("value").isNotNull()).select("column_name", "value", F.col("rows").cast("long"))


def approx_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog distinct estimates of every raw column (one aggregate, no shuffle of values)."""
    return approx_distinct_profile(track_rows(spark, data_dir), rsd=0.01)


def row_artist_names(raw: DataFrame) -> DataFrame:
    """``(row_ord, artist_name)``: each raw row's distinct normalised performer names."""
    usable = raw.where(F.col("artists").isNotNull() & ~F.col("artists").isin(*NO_ARTIST_TOKENS))
    return usable.select("row_ord", F.explode(F.array_distinct(name_pieces("artists"))).alias("artist_name"))


def artist_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct performer names over all raw rows, before case or accent merging, with row counts."""
    pairs = row_artist_names(track_rows(spark, data_dir))
    return pairs.groupBy("artist_name").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def approx_top_artists(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k performers credited on the most raw rows.

    Counting is exact: the hash aggregate combines counts map-side, so the shuffle carries one
    row per distinct name and task, and the top-k keeps k rows per task. Exact counts satisfy
    any heavy-hitter error bound at the cost of a grouped count.
    """
    counts = artist_tokens(spark, data_dir).withColumnRenamed("rows", "est_rows")
    return top_k_by_count(counts, "est_rows", ["artist_name"], k).select("artist_name", "est_rows")


def holdout_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks with rows on both sides of the row-level split, with row counts per side."""
    labelled = split_rows(cleaned_rows(spark, data_dir))
    per_track = labelled.groupBy("track_id").agg(
        F.count_if(F.col("split") == "main").cast("long").alias("main_rows"),
        F.count_if(F.col("split") == "holdout").cast("long").alias("holdout_rows"),
    )
    return per_track.where((F.col("main_rows") > 0) & (F.col("holdout_rows") > 0))


def track_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks whose cleaned rows disagree on a column other than genre, with the differing columns."""
    cleaned = clean_rows(track_rows(spark, data_dir))
    compared = sorted(c for c in DATA_COLUMNS if c not in ("track_id", "track_genre"))
    aggs = [F.count(F.lit(1)).cast("long").alias("rows")]
    for c in compared:
        aggs.append((F.min(c) != F.max(c)).alias(f"_d_{c}"))
    per_track = cleaned.groupBy("track_id").agg(*aggs)
    differing = F.filter(
        F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in compared]), lambda x: x.isNotNull()
    )
    out = per_track.select("track_id", "rows", differing.alias("differing_columns"))
    return out.where(F.size("differing_columns") > 0)


def write_clean_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write cleaned rows as header CSV (overwriting) and return them read back with declared types."""
    out_dir = out_dir or new_work_dir(spark, "clean-csv")
    cleaned = clean_rows(track_rows(spark, data_dir))
    write_csv(cleaned, f"{out_dir}/cleaned")
    return read_csv(spark, f"{out_dir}/cleaned", CLEAN_SCHEMA)

