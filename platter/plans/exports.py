"""Catalog export files delivered as raw CSV records (``export_text``).

``read_export_csv`` turns well-formed records into typed rows; ``quarantine_bad_records`` sets
every other record aside with a reason; ``export_changes`` and ``catalog_incremental_load``
compare and merge a newer export with the catalog built from ``track_rows``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platter.functions.text import is_missing, name_key
from platter.operators.keys import dense_ids
from platter.plans.catalog import (
    CATALOG_TABLES,
    TRACK_COLUMNS,
    artist_pieces,
    bridge_artist_album,
    bridge_artist_track,
    catalog_of,
    cleaned_rows,
    fact_track,
    first_rows,
)
from platter.session import new_work_dir
from platter.sources.catalog_store import append_rows, is_stored, read_stored
from platter.sources.export_records import (
    TARGET_COLUMNS,
    parsed_records,
    quarantine_reason,
    typed_fields,
    well_formed,
)
from platter.sources.tables import DATA_COLUMNS, TRACK_ROWS_SCHEMA, export_text

OUTPUT_COLUMNS = ["file_name", "record_no", *TARGET_COLUMNS]


def typed_records(export: DataFrame) -> DataFrame:
    """All non-header records with typed fields, raw field texts and quality flags."""
    return typed_fields(parsed_records(export))


def export_rows(export: DataFrame) -> DataFrame:
    """Well-formed records as typed rows (the read_export_csv result)."""
    return typed_records(export).where(well_formed()).select(*OUTPUT_COLUMNS)


def quarantined(export: DataFrame) -> DataFrame:
    """Records that cannot become a valid typed row, with the first reason that applies."""
    recs = typed_records(export)
    return recs.select("file_name", "record_no", quarantine_reason().alias("reason"), "text").where(
        F.col("reason").isNotNull()
    )


def read_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every well-formed export record, with normalised column names."""
    return export_rows(export_text(spark, data_dir))


def quarantine_bad_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every export record that cannot become a valid typed row, written to its own output."""
    out_dir = out_dir or new_work_dir(spark, "quarantine")
    quarantined(export_text(spark, data_dir)).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return read_stored(spark, f"{out_dir}/quarantine")


def cleaned_export_rows(export: DataFrame) -> DataFrame:
    """Export rows cleaned like the raw export: missing values dropped, exact repeats removed.

    The explicit flag is judged on its raw text: a missing token drops the row, other
    unparseable text keeps the row with a null flag. Export order (file_name, record_no)
    stands in for row_ord.
    """
    recs = typed_records(export).where(well_formed())
    types = {f.name: f.dataType for f in TRACK_ROWS_SCHEMA.fields}
    missing = reduce(
        lambda a, b: a | b,
        [is_missing(F.col(f"_raw_{c}" if c == "explicit" else c), types[c]) for c in DATA_COLUMNS],
    )
    present = recs.where(~missing)
    kept = present.groupBy(*DATA_COLUMNS).agg(F.min(F.struct("file_name", "record_no")).alias("_first"))
    return kept.select(F.col("_first.file_name").alias("file_name"), F.col("_first.record_no").alias("record_no"), *DATA_COLUMNS)


def first_export_rows(cleaned: DataFrame) -> DataFrame:
    """First cleaned export row per track by (file_name, record_no)."""
    w = Window.partitionBy("track_id").orderBy("file_name", "record_no")
    return cleaned.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks whose attributes in the newer export differ from the catalog export's first row."""
    old = first_rows(cleaned_rows(spark, data_dir))
    new = first_export_rows(cleaned_export_rows(export_text(spark, data_dir)))
    compared = sorted(c for c in DATA_COLUMNS if c not in ("track_id", "track_genre"))
    j = old.alias("o").join(new.alias("n"), "track_id")
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in compared]),
        lambda x: x.isNotNull(),
    )
    return j.select("track_id", diffs.alias("changed_columns")).where(F.size("changed_columns") > 0)


def _with_order(cleaned_export: DataFrame) -> DataFrame:
    """Give export rows a sortable order key standing in for row_ord."""
    return cleaned_export.withColumn("_ord", F.struct("file_name", "record_no"))


def catalog_incremental_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge a newer export into a stored catalog; new values get continuing ids, known tracks stay.

    The catalog is built once per folder and then only appended to. Candidate rows are anti-joined
    with what is stored, so a rerun with the same files appends nothing.
    """
    out_dir = out_dir or new_work_dir(spark, "incremental")
    tables = {n: f"{out_dir}/{n}" for n in CATALOG_TABLES}
    if not is_stored(spark, f"{out_dir}/_base"):
        base = catalog_of(spark, data_dir)
        for n in ("genre", "album", "artist", "track", "artist_track"):
            getattr(base, n).write.mode("overwrite").parquet(tables[n])
        links = bridge_artist_album(read_stored(spark, tables["artist_track"]), read_stored(spark, tables["track"]))
        links.write.mode("overwrite").parquet(tables["artist_album"])
        spark.range(1).write.mode("overwrite").parquet(f"{out_dir}/_base")  # all six tables are complete
    return merge_export(spark, export_text(spark, data_dir), tables)


def merge_export(spark: SparkSession, export: DataFrame, tables: dict[str, str]) -> DataFrame:
    """Append an export's new genres, albums, performers, tracks and links to stored tables."""
    stored = {n: read_stored(spark, p) for n, p in tables.items()}
    rows = _with_order(cleaned_export_rows(export)).checkpoint(eager=True)

    def next_ids(df: DataFrame, id_col: str, order: list[str], name_col: str, existing: DataFrame) -> DataFrame:
        top = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_m")).first()["_m"]
        numbered = dense_ids(df, order, "_seq")
        return numbered.select((F.col("_seq") + F.lit(top)).cast("long").alias(id_col), name_col)

    known_tracks = stored["track"].select("track_id")
    new_firsts = first_export_rows(rows.join(known_tracks, "track_id", "left_anti"))
    new_firsts = new_firsts.checkpoint(eager=True)

    genre_first = rows.groupBy(F.col("track_genre").alias("genre_name")).agg(F.min("_ord").alias("_first"))
    genre_new = genre_first.join(stored["genre"].select("genre_name"), "genre_name", "left_anti")
    genre_add = next_ids(genre_new, "genre_id", ["_first"], "genre_name", stored["genre"]).checkpoint(eager=True)

    album_first = new_firsts.groupBy(F.col("album_name")).agg(F.min("_ord").alias("_first"))
    album_new = album_first.join(stored["album"].select("album_name"), "album_name", "left_anti")
    album_add = next_ids(album_new, "album_id", ["_first"], "album_name", stored["album"]).checkpoint(eager=True)

    pieces = artist_pieces(new_firsts).select(F.col("piece").alias("artist_name")).distinct()
    known = stored["artist"].select(name_key(F.col("artist_name")).alias("_k"))
    fresh = pieces.join(known, name_key(F.col("artist_name")) == F.col("_k"), "left_anti")
    merged = fresh.groupBy(name_key(F.col("artist_name")).alias("_key")).agg(F.min("artist_name").alias("artist_name"))
    artist_add = next_ids(merged.select("artist_name"), "artist_id", ["artist_name"], "artist_name", stored["artist"])
    artist_add = artist_add.checkpoint(eager=True)

    all_genres = stored["genre"].unionByName(genre_add)
    all_albums = stored["album"].unionByName(album_add)
    all_artists = stored["artist"].unionByName(artist_add)
    track_add = fact_track(new_firsts, all_genres, all_albums).select(*TRACK_COLUMNS).checkpoint(eager=True)
    credits = bridge_artist_track(new_firsts, all_artists).checkpoint(eager=True)
    at_add = credits.join(stored["artist_track"], ["artist_id", "track_id"], "left_anti").checkpoint(eager=True)
    aa_add = bridge_artist_album(credits, track_add).join(
        stored["artist_album"], ["artist_id", "album_id"], "left_anti"
    ).checkpoint(eager=True)

    added = {
        "genre": genre_add, "album": album_add, "artist": artist_add,
        "track": track_add, "artist_track": at_add, "artist_album": aa_add,
    }
    counts = [(n, added[n].count()) for n in CATALOG_TABLES]
    # Tracks go last: a track counts as known once it is stored, so after a stop a rerun still sees
    # as new every track whose links may be missing, and adds only what is not there yet.
    for n in sorted(CATALOG_TABLES, key=lambda n: n == "track"):
        append_rows(added[n], tables[n])
    return spark.createDataFrame(counts, "table_name string, rows_added bigint")
