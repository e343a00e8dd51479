"""The track catalog: cleaned rows, the six-table relational model and the flagship query.

Model (ids are dense bigints):

    genre(genre_id, genre_name)            every genre label of the cleaned rows, first-seen order
    album(album_id, album_name)            album titles of each track's first row, first-seen order
    artist(artist_id, artist_name)         performers of each track's first row, case/accent merged
    track(track_id, ... 17 attributes, genre_id, album_id)   one row per track, its first row
    artist_track(artist_id, track_id)      performer credits
    artist_album(artist_id, album_id)      performers of each album's tracks
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platter.functions.text import literal_pieces, name_key, name_pieces, truncate_chars
from platter.operators.clean import drop_exact_repeats, drop_missing, first_per_key, parse_flag_column
from platter.operators.normalize import first_seen_dimension, lookup_ids, merged_name_dimension
from platter.session import stored
from platter.sources.tables import AUDIO_FEATURES, DATA_COLUMNS, track_rows
from platter.sources.versions import read_version

TITLE_LIMIT = 1000

# Column order of the stored track table.
TRACK_COLUMNS = (
    "track_id",
    "track_name",
    "popularity",
    "duration_ms",
    "explicit",
    "danceability",
    "energy",
    "key",
    "loudness",
    "mode",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "time_signature",
    "genre_id",
    "album_id",
)

CATALOG_TABLES = ("genre", "album", "artist", "track", "artist_track", "artist_album")


def clean_rows(raw: DataFrame) -> DataFrame:
    """Raw export rows to cleaned rows.

    1. drop rows missing any data column (null, NaN or a missing-value token);
    2. parse the explicit flag to a boolean (other text becomes null, the row stays);
    3. of rows equal in all data columns keep the lowest ``row_ord``.

    Rows are dealt by track, which serves both the removal of repeats and whatever is asked per track next.
    """
    present = drop_missing(raw, DATA_COLUMNS)
    parsed = parse_flag_column(present, "explicit")
    return drop_exact_repeats(parsed.repartition("track_id"), DATA_COLUMNS, "row_ord")


def first_rows(cleaned: DataFrame) -> DataFrame:
    """The first cleaned row (lowest row_ord) of every track."""
    return first_per_key(cleaned, ["track_id"], "row_ord")


def first_genre_rows(cleaned: DataFrame) -> DataFrame:
    """The first cleaned row of every (track, genre) pair: a track counts once in each genre."""
    return first_per_key(cleaned, ["track_id", "track_genre"], "row_ord")


def dim_genre(cleaned: DataFrame) -> DataFrame:
    return first_seen_dimension(cleaned, "track_genre", "genre_id", "genre_name")


def dim_album(first: DataFrame) -> DataFrame:
    return first_seen_dimension(first, "album_name", "album_id", "album_name")


def artist_pieces(first: DataFrame) -> DataFrame:
    """(track_id, artist piece) for every normalised, non-empty performer name; repeats kept."""
    return first.select("track_id", F.explode(name_pieces("artists")).alias("piece"))


def dim_artist(first: DataFrame) -> DataFrame:
    names = artist_pieces(first).select(F.col("piece").alias("artist_name"))
    return merged_name_dimension(names, "artist_name", "artist_id", name_key("artist_name"))


def fact_track(first: DataFrame, genre: DataFrame, album: DataFrame) -> DataFrame:
    with_genre = lookup_ids(first, genre, "track_genre", "genre_name", "genre_id")
    with_album = lookup_ids(with_genre, album, "album_name", "album_name", "album_id")
    return with_album.select(
        "track_id",
        truncate_chars("track_name", TITLE_LIMIT).alias("track_name"),
        *[c for c in TRACK_COLUMNS[2:]],
    )


def bridge_artist_track(first: DataFrame, artist: DataFrame, match: str = "normalized") -> DataFrame:
    """Performer credits. ``normalized`` matches collapsed names ignoring case and accents.

    ``literal`` is the stricter lookup: pieces are only trimmed at the ends and lower-cased, so
    inner double spaces or accent variants miss their performer (see ``artist_link_loss``).
    """
    if match == "normalized":
        pieces = artist_pieces(first)
        # Comparing under the collation is slow, so each spelling is looked up once.
        same = name_key(F.col("piece")) == name_key(F.col("artist_name"))
        spellings = pieces.select("piece").distinct().join(artist, same).select("piece", "artist_id")
        links = pieces.join(spellings, "piece")
    elif match == "literal":
        pieces = first.select("track_id", F.explode(literal_pieces("artists")).alias("piece"))
        links = pieces.join(artist, F.lower(F.col("piece")) == F.lower(F.col("artist_name")))
    else:
        raise ValueError(f"unknown match mode {match!r}")
    return links.select("artist_id", "track_id").distinct()


def bridge_artist_album(artist_track: DataFrame, track: DataFrame) -> DataFrame:
    tracks = track.where(F.col("album_id").isNotNull()).select("track_id", "album_id")
    return artist_track.join(tracks, "track_id").select("artist_id", "album_id").distinct()


@dataclass
class Catalog:
    """The six tables of the relational model (lazy DataFrames or stored tables)."""

    genre: DataFrame
    album: DataFrame
    artist: DataFrame
    track: DataFrame
    artist_track: DataFrame
    artist_album: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in CATALOG_TABLES}

    def materialized(self) -> "Catalog":
        """The same tables with the derived ones stored once (dimensions already are).

        Audits and writes then read the stored columns they need instead of recomputing the collated joins.
        """
        track = stored(self.track, "track")
        artist_track = stored(self.artist_track, "artist-track")
        artist_album = stored(bridge_artist_album(artist_track, track), "artist-album")
        return Catalog(self.genre, self.album, self.artist, track, artist_track, artist_album)


class BuiltCatalog(Catalog):
    """The six tables derived from cleaned rows, each built on first use and then kept.

    Dimensions are numbered with stored dense ids, which runs Spark jobs; building lazily
    means a query that needs only the track table never numbers performers.

    The cleaned rows are stored once, each marked with its place among the rows of its track. Straight
    from :func:`clean_rows` they lie together by track already, so this moves no row.
    """

    def __init__(self, cleaned: DataFrame, match: str = "normalized") -> None:
        self._cleaned = cleaned
        self._match = match
        self._built: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._built:
            self._built[name] = build()
        return self._built[name]

    @property
    def rows(self) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("track_id").orderBy("row_ord"))
        return self._get("rows", lambda: stored(self._cleaned.withColumn("_place", place), "cleaned"))

    @property
    def first(self) -> DataFrame:
        return self.rows.where(F.col("_place") == 1).drop("_place")

    @property
    def genre(self) -> DataFrame:
        return self._get("genre", lambda: dim_genre(self.rows))

    @property
    def album(self) -> DataFrame:
        return self._get("album", lambda: dim_album(self.first))

    @property
    def artist(self) -> DataFrame:
        return self._get("artist", lambda: dim_artist(self.first))

    @property
    def track(self) -> DataFrame:
        return self._get("track", lambda: fact_track(self.first, self.genre, self.album))

    @property
    def artist_track(self) -> DataFrame:
        return self._get("artist_track", lambda: bridge_artist_track(self.first, self.artist, self._match))

    @property
    def artist_album(self) -> DataFrame:
        return self._get("artist_album", lambda: bridge_artist_album(self.artist_track, self.track))


def build_catalog(cleaned: DataFrame, match: str = "normalized") -> Catalog:
    """The six tables from cleaned rows, which are stored once and shared."""
    return BuiltCatalog(cleaned, match)


def stored_catalog(spark: SparkSession, tables_dir: str) -> Catalog:
    """The six tables stored under ``tables_dir``/<table>."""
    return Catalog(**{name: spark.read.parquet(f"{tables_dir}/{name}") for name in CATALOG_TABLES})


def published_catalog(spark: SparkSession, root: str, version: int | None = None) -> Catalog:
    """The six tables as published under ``root`` by ``load_catalog``: the current version or the one named.

    Analyses that take a :class:`Catalog` can run on the stored tables instead of rebuilding
    the model from the raw export.
    """
    tables = read_version(spark, root, version)
    return Catalog(**{name: tables[name] for name in CATALOG_TABLES})


def top_tracks_from(catalog: Catalog, k: int = 5) -> DataFrame:
    """The k most popular (track, artist) pairs with genre.

    The k best tracks with a genre and a performer hold all of them, so only those are joined.
    """
    eligible = catalog.track.join(catalog.genre, "genre_id", "left_semi").join(catalog.artist_track, "track_id", "left_semi")
    best = eligible.orderBy(F.desc("popularity"), F.asc("track_id")).limit(k)
    joined = (
        best.join(catalog.genre, "genre_id")
        .join(catalog.artist_track, "track_id")
        .join(catalog.artist, "artist_id")
    )
    ranked = joined.orderBy(F.desc("popularity"), F.asc("track_id"), F.asc("artist_name")).limit(k)
    return ranked.select("track_name", "artist_name", "genre_name", "popularity")


# ---------------------------------------------------------------------------------------------
# Jobs: (spark, data_dir) -> DataFrame


def cleaned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows of the stored export, stored so later steps reuse one shuffle."""
    return stored(clean_rows(track_rows(spark, data_dir)), "cleaned")


def catalog_of(spark: SparkSession, data_dir: str, match: str = "normalized") -> Catalog:
    return build_catalog(clean_rows(track_rows(spark, data_dir)), match)


def dim_genre_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre dimension over all cleaned rows."""
    return dim_genre(cleaned_rows(spark, data_dir))


def dim_album_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Album dimension over the first cleaned row of each track."""
    return dim_album(first_rows(cleaned_rows(spark, data_dir)))


def dim_artist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist dimension: merged performer spellings with ids in name order."""
    return dim_artist(first_rows(cleaned_rows(spark, data_dir)))


def fact_track_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track table: one row per track with genre and album ids."""
    return catalog_of(spark, data_dir).track


def bridge_artist_track_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performer-track links by normalised name matching."""
    return catalog_of(spark, data_dir).artist_track


def bridge_artist_album_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performer-album links derived from each album's tracks."""
    return catalog_of(spark, data_dir).artist_album


def top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: the five most popular (track, artist) pairs with their genre."""
    return top_tracks_from(catalog_of(spark, data_dir))


__all__ = [
    "AUDIO_FEATURES",
    "CATALOG_TABLES",
    "Catalog",
    "build_catalog",
    "clean_rows",
    "first_rows",
    "first_genre_rows",
    "top_tracks",
]
