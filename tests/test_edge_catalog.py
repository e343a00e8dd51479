"""The catalog on a ten-row export with planted edge cases (all values are made up for the test)."""

import pytest
from pyspark.sql import functions as F

from platter.plans.catalog import bridge_artist_track, build_catalog, clean_rows, first_rows, top_tracks_from
from platter.sources.tables import DATA_COLUMNS, TRACK_ROWS_SCHEMA

ROWS = [
    (0, "t1", "Ana;Bo Li", "First", "Alpha", 90, "False", "pop"),
    (1, "t1", "Ana;Bo Li", "First", "Alpha", 90, "False", "pop"),
    (2, "t1", "Ana;Bo Li", "First", "Alpha", 91, "False", "dance"),
    (3, "t2", "ANA", "first", 'Beta, "live"', 80, "True", "rock"),
    (4, "t3", "Bo  Li", "Hits", "Gamma", 95, "False", "rock"),
    (5, "t4", "Zoe; Ana;;ana", "Hits", "Delta", 70, "False", "pop"),
    (6, "t5", "Zoé", "Solo", "Epsilon", 85, "True", "jazz"),
    (7, "t6", None, None, None, 0, "False", "folk"),
    (8, "t7", "Cy", "N/A", "Eta", 60, "False", "folk"),
    (9, "t8", "Cy", "Solo", "Theta", 0, "False", "jazz"),
]


@pytest.fixture(scope="module")
def raw(spark):
    full = []
    for r in ROWS:
        row_ord, tid, artists, album, title, pop, explicit, genre = r
        full.append((row_ord, tid, artists, album, title, pop, 200000, explicit, 0.5, 0.5, 1, -5.0, 1,
                     0.1, 0.1, 0.0, 0.1, 0.5, 120.0, 4, genre))
    return spark.createDataFrame(full, TRACK_ROWS_SCHEMA)


def test_cleaning_counts(raw):
    cleaned = clean_rows(raw)
    assert cleaned.count() == 7
    assert first_rows(cleaned).count() == 6
    assert cleaned.where(F.col("artists").contains(";")).count() == 3
    stats = cleaned.agg(F.min("popularity"), F.max("popularity"), F.avg("popularity")).first()
    assert tuple(stats) == (0, 95, 73.0)


def test_catalog_tables(raw):
    cat = build_catalog(clean_rows(raw))
    assert cat.genre.count() == 4
    assert sorted(r[0] for r in cat.album.select("album_name").collect()) == ["First", "Hits", "Solo", "first"]
    assert cat.artist.count() == 4
    assert cat.artist_track.count() == 8
    assert cat.artist_album.count() == 8
    genre_ids = [r[0] for r in cat.genre.orderBy("genre_id").select("genre_name").collect()]
    assert genre_ids == ["pop", "dance", "rock", "jazz"]


def test_literal_mode_loses_links(raw):
    cleaned = clean_rows(raw)
    cat = build_catalog(cleaned)
    literal = bridge_artist_track(first_rows(cleaned), cat.artist, "literal")
    assert literal.count() == 6
    lost = {r[0] for r in cat.artist_track.select("track_id").subtract(literal.select("track_id")).collect()}
    assert lost == {"t3", "t5"}


def test_top_tracks_normalized(raw):
    cat = build_catalog(clean_rows(raw))
    got = [tuple(r) for r in top_tracks_from(cat).collect()]
    assert sorted(got) == sorted([
        ("Gamma", "Bo Li", "rock", 95),
        ("Alpha", "ANA", "pop", 90),
        ("Alpha", "Bo Li", "pop", 90),
        ("Epsilon", "Zoe", "jazz", 85),
        ('Beta, "live"', "ANA", "rock", 80),
    ])


def test_cleaning_is_idempotent(raw):
    once = clean_rows(raw)
    again = clean_rows(once.withColumn("explicit", F.col("explicit").cast("string")))
    assert sorted(once.collect()) == sorted(again.select(once.columns).collect())
    assert set(DATA_COLUMNS) <= set(once.columns)


def test_stored_catalog_round_trip(spark, raw, scratch):
    from platter.plans.catalog import CATALOG_TABLES, stored_catalog

    cat = build_catalog(clean_rows(raw))
    for name, df in cat.tables().items():
        df.write.parquet(f"{scratch}/{name}")
    stored = stored_catalog(spark, scratch)
    assert sorted(top_tracks_from(stored).collect()) == sorted(top_tracks_from(cat).collect())
    assert set(stored.tables()) == set(CATALOG_TABLES)
