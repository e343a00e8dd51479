"""Audits of the relational model, and the jobs that store it.

``load_catalog`` audits, then writes findings, then publishes the six tables together as a new
version and counts them by reading them back. ``catalog_refresh`` runs the whole chain from
the raw export: clean, split, write main and holdout, load the main set. Every step is
deterministic, so a run stopped anywhere and started again ends with exactly the tables of one
uninterrupted run; until then readers of the published version see the tables of the load before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platter.functions.text import MISSING_TOKENS, strip_ws
from platter.operators.constraints import (
    fan_out,
    foreign_key_violations,
    max_length_violations,
    not_null_violations,
    unique_violations,
)
from platter.plans.catalog import CATALOG_TABLES, Catalog, bridge_artist_album, build_catalog, catalog_of, clean_rows, cleaned_rows
from platter.plans.cleaning import preprocess
from platter.session import new_work_dir
from platter.sources.catalog_store import list_tables, recreate_namespace, register_table
from platter.sources.csv_files import read_csv, read_numbered_csv, write_ordered_csv
from platter.sources.tables import CLEAN_SCHEMA, track_refresh, track_rows
from platter.sources.versions import Draft, read_version, table_paths

# Declared text lengths of the catalog columns, in characters: (table, column, key column, limit).
LENGTH_LIMITS = (
    ("genre", "genre_name", "genre_id", 100),
    ("album", "album_name", "album_id", 500),
    ("artist", "artist_name", "artist_id", 500),
    ("track", "track_id", "track_id", 50),
    ("track", "track_name", "track_id", 1000),
)

# Primary, composite and unique keys of the catalog tables.
UNIQUE_KEYS = (
    ("genre", ("genre_id",)),
    ("genre", ("genre_name",)),
    ("album", ("album_id",)),
    ("artist", ("artist_id",)),
    ("artist", ("artist_name",)),
    ("track", ("track_id",)),
    ("artist_track", ("artist_id", "track_id")),
    ("artist_album", ("artist_id", "album_id")),
)

# Foreign keys: (child table, column, parent table, parent key).
FOREIGN_KEYS = (
    ("track", "genre_id", "genre", "genre_id"),
    ("track", "album_id", "album", "album_id"),
    ("artist_track", "artist_id", "artist", "artist_id"),
    ("artist_track", "track_id", "track", "track_id"),
    ("artist_album", "artist_id", "artist", "artist_id"),
    ("artist_album", "album_id", "album", "album_id"),
)

REQUIRED_RAW = ("track_id", "track_genre", "album_name", "artists")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def not_null_findings(raw: DataFrame) -> DataFrame:
    tests = {c: F.col(c).isNull() | F.col(c).isin(*MISSING_TOKENS) for c in REQUIRED_RAW}
    pieces = F.filter(F.transform(F.split("artists", ";"), strip_ws), lambda p: p != F.lit(""))
    tests["artists"] = tests["artists"] | (F.size(pieces) == 0)
    return not_null_violations(raw, "row_ord", tests)


def unique_findings(cat: Catalog) -> DataFrame:
    tables = cat.tables()
    return _union([unique_violations(tables[t], t, list(keys)) for t, keys in UNIQUE_KEYS])


def foreign_key_findings(cat: Catalog, refresh: DataFrame | None = None) -> DataFrame:
    tables = cat.tables()
    found = [
        foreign_key_violations(tables[c], f"{c}.{fk}", fk, tables[p], pk) for c, fk, p, pk in FOREIGN_KEYS
    ]
    if refresh is not None:
        found.append(foreign_key_violations(refresh, "track_refresh.track_id", "track_id", cat.track, "track_id"))
    return _union(found)


def max_length_findings(cat: Catalog) -> DataFrame:
    tables = cat.tables()
    return _union([max_length_violations(tables[t], t, c, k, n) for t, c, k, n in LENGTH_LIMITS])


def cardinality_report(cat: Catalog, cleaned: DataFrame) -> DataFrame:
    rels = [
        ("genre-track", "1:M", cat.track, "genre_id", "track_id"),
        ("album-track", "1:M", cat.track, "album_id", "track_id"),
        ("artist-track", "M:M", cat.artist_track, "artist_id", "track_id"),
        ("artist-album", "M:M", cat.artist_album, "artist_id", "album_id"),
        ("genre-track raw", "1:M", cleaned, "track_genre", "track_id"),
    ]
    frames = [
        fan_out(df, parent, child).select(F.lit(name).alias("relationship"), F.lit(kind).alias("declared"), "*")
        for name, kind, df, parent, child in rels
    ]
    out = _union(frames)
    return out.withColumn(
        "conforms", (F.col("declared") == "M:M") | (F.col("max_parents") <= 1)
    )


def audit_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated keys in the six tables, comparing text as the target database would."""
    return unique_findings(catalog_of(spark, data_dir))


def audit_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows missing a value the catalog requires."""
    return not_null_findings(track_rows(spark, data_dir))


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """References without a parent, including re-fetched observations of unknown tracks."""
    return foreign_key_findings(catalog_of(spark, data_dir), track_refresh(spark, data_dir))


def audit_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog text values longer than their declared length."""
    return max_length_findings(catalog_of(spark, data_dir))


def audit_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed fan-out of each relationship against its declared kind."""
    cleaned = cleaned_rows(spark, data_dir)
    return cardinality_report(build_catalog(cleaned), cleaned)


def store_catalog(
    spark: SparkSession, raw: DataFrame, cleaned: DataFrame, out_dir: str, db: str
) -> dict[str, DataFrame]:
    """Audit, write findings, publish the six tables and return them read back from storage."""
    cat = build_catalog(cleaned).materialized()
    findings = {
        "not_null": not_null_findings(raw),
        "unique_keys": unique_findings(cat),
        "max_length": max_length_findings(cat),
        "foreign_keys": foreign_key_findings(cat),
    }
    for name, df in findings.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/audit/{name}")
    publish_catalog(spark, cat, f"{out_dir}/tables")
    register_catalog(spark, f"{out_dir}/tables", db, f"{out_dir}/warehouse")
    return read_version(spark, f"{out_dir}/tables")


def publish_catalog(spark: SparkSession, cat: Catalog, root: str) -> int:
    """Store the six tables under ``root`` and make them current together; returns the version number.

    Album links are derived from the tracks and credits as stored, so nothing is worked out twice.
    """
    draft = Draft(spark, root)
    for name in ("genre", "album", "artist"):
        draft.add(name, getattr(cat, name))
    track, artist_track = draft.add("track", cat.track), draft.add("artist_track", cat.artist_track)
    draft.add("artist_album", bridge_artist_album(artist_track, track))
    return draft.publish()


def register_catalog(spark: SparkSession, root: str, db: str, location: str) -> None:
    """Point the SQL tables of ``db`` at the current version under ``root``.

    The definitions are replaced one by one. A reader that needs all six of one version reads them
    through ``versions.read_version``; after a stop in between, calling this again is enough.
    """
    recreate_namespace(spark, db, location, CATALOG_TABLES)
    for name, path in table_paths(spark, root).items():
        if name in CATALOG_TABLES:
            register_table(spark, db, name, path)
    missing = set(CATALOG_TABLES) - set(list_tables(spark, db))
    if missing:
        raise RuntimeError(f"tables not registered after the load: {sorted(missing)}")


def _counts(stored: dict[str, DataFrame]) -> DataFrame:
    return _union(
        [df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
         for n, df in stored.items()]
    )


def load_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None, db: str = "track_catalog") -> DataFrame:
    """Build, audit and store the six tables from all cleaned rows; row counts read back."""
    out_dir = out_dir or new_work_dir(spark, "catalog")
    raw = track_rows(spark, data_dir)
    stored = store_catalog(spark, raw, clean_rows(raw), out_dir, db)
    return _counts(stored)


def catalog_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None, db: str = "main_catalog") -> DataFrame:
    """Raw export to stored catalog: clean, split, write main and holdout, load the main set."""
    out_dir = out_dir or new_work_dir(spark, "refresh")
    raw = track_rows(spark, data_dir)
    preprocess(spark, raw, f"{out_dir}/split")
    main = read_csv(spark, f"{out_dir}/split/main", CLEAN_SCHEMA)
    holdout = read_csv(spark, f"{out_dir}/split/holdout", CLEAN_SCHEMA)
    stored = store_catalog(spark, raw, main, f"{out_dir}/catalog", db)
    return _counts({"main": main, "holdout": holdout, **stored})


def import_clean_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None, files: int = 8) -> DataFrame:
    """Build and store the catalog from cleaned CSV files without row numbers; one row per stored track.

    The cleaned rows are first written in export order to several files. ``row_no`` is the place of a
    track's first row among the rows of all files.
    """
    out_dir = out_dir or new_work_dir(spark, "import")
    write_ordered_csv(cleaned_rows(spark, data_dir), f"{out_dir}/csv", "row_ord", files)
    return import_csv_catalog(spark, f"{out_dir}/csv", f"{out_dir}/tables")


def import_csv_catalog(spark: SparkSession, csv_dir: str, root: str) -> DataFrame:
    """Publish the six tables under ``root`` from CSV files in which only the order tells a track's first row."""
    columns = StructType([f for f in CLEAN_SCHEMA.fields if f.name != "row_ord"])
    rows = read_numbered_csv(spark, csv_dir, columns, "row_ord")
    publish_catalog(spark, build_catalog(rows), root)
    places = rows.groupBy("track_id").agg(F.min("row_ord").alias("row_no"))
    return read_version(spark, root)["track"].join(places, "track_id").select(
        "track_id", "row_no", "track_name", "popularity", "explicit", "genre_id", "album_id"
    )
