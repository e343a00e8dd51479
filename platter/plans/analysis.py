"""Analyses of the catalog: what goes with popularity, genre profiles, rankings and co-occurrence.

All are descriptive, not causal. "Tracks" means fact_track rows (one per track); per-genre
analyses use the first cleaned row of each (track, genre) pair, so a track counts once in each
of its genres.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platter.functions.text import literal_pieces, name_key, name_pieces
from platter.operators.analytics import (
    competition_rank_desc,
    exact_percentiles,
    feature_correlations,
    long_features,
    pair_counts,
    top_n_per_group,
)
from platter.operators.profile import top_k_by_count
from platter.plans.catalog import (
    artist_pieces,
    build_catalog,
    catalog_of,
    cleaned_rows,
    first_genre_rows,
    first_rows,
)
from platter.sources.tables import AUDIO_FEATURES

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each audio feature with popularity over tracks."""
    track = catalog_of(spark, data_dir).track
    return feature_correlations(track, AUDIO_FEATURES, "popularity")


def genre_popularity(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k genres with the highest mean popularity, with their mean audio features."""
    rows = first_genre_rows(cleaned_rows(spark, data_dir))
    per_genre = rows.groupBy(F.col("track_genre").alias("genre_name")).agg(
        F.count(F.lit(1)).cast("long").alias("tracks"),
        F.avg("popularity").alias("mean_popularity"),
        *[F.avg(f).alias(f"mean_{f}") for f in AUDIO_FEATURES],
    )
    per_genre = per_genre.withColumn("_score", F.round("mean_popularity", 6))
    top = top_k_by_count(per_genre, "_score", ["genre_name"], k)
    return top.select("rank", "genre_name", "tracks", "mean_popularity", *[f"mean_{f}" for f in AUDIO_FEATURES])


def explicit_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, median and sample spread of popularity for explicit and other tracks."""
    track = catalog_of(spark, data_dir).track.where(F.col("explicit").isNotNull())
    moments = track.groupBy("explicit").agg(
        F.count(F.lit(1)).cast("long").alias("tracks"),
        F.avg("popularity").alias("mean_popularity"),
        F.stddev_samp("popularity").alias("stddev_popularity"),
    )
    medians = exact_percentiles(track, ["explicit"], "popularity", {"median_popularity": 0.5})
    return moments.join(medians.drop("tracks"), "explicit").select(
        "explicit", "tracks", "mean_popularity", "median_popularity", "stddev_popularity"
    )


def _level(c: str) -> F.Column:
    return F.least(F.greatest(F.floor(F.col(c) * 4) + 1, F.lit(1)), F.lit(4)).cast("int")


def feature_combinations(spark: SparkSession, data_dir: str, k: int = 10, min_share: float = 0.01) -> DataFrame:
    """Top danceability/energy/valence level cells by mean popularity, among cells with enough tracks."""
    track = catalog_of(spark, data_dir).track
    cells = track.groupBy(
        _level("danceability").alias("danceability_bin"),
        _level("energy").alias("energy_bin"),
        _level("valence").alias("valence_bin"),
    ).agg(F.count(F.lit(1)).cast("long").alias("tracks"), F.avg("popularity").alias("mean_popularity"))
    # The cell table has at most 64 rows, so the total is a window over it.
    cells = cells.withColumn("_total", F.sum("tracks").over(Window.partitionBy()))
    cells = cells.where(F.col("tracks") >= F.col("_total") * min_share)
    cells = cells.withColumn("_score", F.round("mean_popularity", 6))
    top = top_k_by_count(cells, "_score", ["danceability_bin", "energy_bin", "valence_bin"], k)
    return top.select("rank", "danceability_bin", "energy_bin", "valence_bin", "tracks", "mean_popularity")


def genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and exact quartiles of every audio feature per genre."""
    rows = first_genre_rows(cleaned_rows(spark, data_dir))
    values = long_features(rows.withColumnRenamed("track_genre", "genre_name"), ["genre_name"], AUDIO_FEATURES)
    return exact_percentiles(values, ["genre_name", "feature"], "value", QUARTILES, with_mean="mean").select(
        "genre_name", "feature", "tracks", "mean", "p25", "p50", "p75"
    )


def approx_genre_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of every audio feature per genre (Greenwald-Khanna sketches)."""
    rows = first_genre_rows(cleaned_rows(spark, data_dir))
    values = long_features(rows.withColumnRenamed("track_genre", "genre_name"), ["genre_name"], AUDIO_FEATURES)
    q = values.groupBy("genre_name", "feature").agg(
        F.count(F.lit(1)).cast("long").alias("tracks"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return q.select(
        "genre_name", "feature", "tracks",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
    )


def genre_ideal_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature means of each genre's most popular quarter beside the means of the whole genre."""
    rows = first_genre_rows(cleaned_rows(spark, data_dir)).withColumnRenamed("track_genre", "genre_name")
    thresholds = exact_percentiles(rows, ["genre_name"], "popularity", {"threshold": 0.75}).select(
        "genre_name", "threshold"
    )
    flagged = rows.join(thresholds, "genre_name").withColumn("_top", F.col("popularity") >= F.col("threshold"))
    values = long_features(flagged, ["genre_name", "threshold", "_top"], AUDIO_FEATURES)
    return values.groupBy("genre_name", "feature").agg(
        F.first("threshold").alias("threshold"),
        F.count_if("_top").cast("long").alias("top_tracks"),
        F.avg(F.when(F.col("_top"), F.col("value"))).alias("mean_top"),
        F.avg("value").alias("mean_all"),
    )


def genre_top_tracks(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n most popular tracks of every genre (ties by track id)."""
    rows = first_genre_rows(cleaned_rows(spark, data_dir)).withColumnRenamed("track_genre", "genre_name")
    top = top_n_per_group(rows, ["genre_name"], [F.desc("popularity"), F.asc("track_id")], n)
    return top.select("genre_name", "rank", "track_id", "track_name", "popularity")


def artist_popularity_rank(spark: SparkSession, data_dir: str, min_tracks: int = 3) -> DataFrame:
    """Performers with at least ``min_tracks`` tracks ranked by mean track popularity (ties share)."""
    cat = catalog_of(spark, data_dir)
    linked = cat.artist_track.join(cat.track.select("track_id", "popularity"), "track_id")
    per_artist = linked.groupBy("artist_id").agg(
        F.count(F.lit(1)).cast("long").alias("tracks"),
        F.avg("popularity").alias("mean_popularity"),
        F.max("popularity").alias("max_popularity"),
    ).where(F.col("tracks") >= min_tracks)
    per_artist = per_artist.withColumn("_score", F.round("mean_popularity", 6))
    ranked = competition_rank_desc(per_artist, "_score", "rank", lambda v: -F.floor(v))
    return ranked.join(cat.artist, "artist_id").select(
        "artist_id", "artist_name", "tracks", "mean_popularity", "max_popularity", "rank"
    )


def album_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per album: tracks, performers, mean popularity and total playing time."""
    cat = catalog_of(spark, data_dir)
    per_album = cat.track.groupBy("album_id").agg(
        F.count(F.lit(1)).cast("long").alias("tracks"),
        F.avg("popularity").alias("mean_popularity"),
        F.sum("duration_ms").cast("long").alias("total_duration_ms"),
    )
    performers = cat.artist_album.groupBy("album_id").agg(F.count(F.lit(1)).cast("long").alias("performers"))
    return (
        cat.album.join(per_album, "album_id", "left")
        .join(performers, "album_id", "left")
        .select(
            "album_id",
            "album_name",
            F.coalesce("tracks", F.lit(0)).cast("long").alias("tracks"),
            F.coalesce("performers", F.lit(0)).cast("long").alias("performers"),
            "mean_popularity",
            "total_duration_ms",
        )
    )


def album_title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Album titles whose tracks have two or more distinct lead performers."""
    cleaned = cleaned_rows(spark, data_dir)
    cat = build_catalog(cleaned)
    first = first_rows(cleaned)
    leads = first.select("track_id", F.try_element_at(name_pieces("artists"), F.lit(1)).alias("_lead")).where(
        F.col("_lead").isNotNull()
    )
    lead_ids = leads.join(cat.artist, name_key(F.col("_lead")) == name_key(F.col("artist_name"))).select(
        "track_id", F.col("artist_id").alias("lead_id")
    )
    tracks = cat.track.select("track_id", "album_id").join(cat.album, "album_id")
    per_title = tracks.join(lead_ids, "track_id", "left").groupBy("album_name").agg(
        F.count_distinct("track_id").cast("long").alias("tracks"),
        F.count_distinct("lead_id").cast("long").alias("lead_performers"),
    )
    return per_title.where(F.col("lead_performers") >= 2)


def artist_collaboration_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of performers credited together, with the number of shared tracks."""
    links = catalog_of(spark, data_dir).artist_track
    return pair_counts(links, "track_id", "artist_id", "artist_id_a", "artist_id_b", "shared_tracks")


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of genres listing the same track, with the number of shared tracks."""
    cleaned = cleaned_rows(spark, data_dir)
    return pair_counts(cleaned, "track_id", "track_genre", "genre_a", "genre_b", "shared_tracks")


def explicit_share_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of explicit tracks per genre and mean popularity of explicit and other tracks."""
    rows = first_genre_rows(cleaned_rows(spark, data_dir))
    per = rows.groupBy(F.col("track_genre").alias("genre_name")).agg(
        F.count("explicit").cast("long").alias("tracks"),
        F.count_if(F.col("explicit")).cast("long").alias("explicit_tracks"),
        F.avg(F.when(F.col("explicit"), F.col("popularity"))).alias("mean_popularity_explicit"),
        F.avg(F.when(~F.col("explicit"), F.col("popularity"))).alias("mean_popularity_other"),
    )
    return per.select(
        "genre_name", "tracks", "explicit_tracks",
        F.try_divide(F.col("explicit_tracks").cast("double"), F.col("tracks").cast("double")).alias("explicit_share"),
        "mean_popularity_explicit", "mean_popularity_other",
    )


def popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks per ten-point popularity band and their share of all tracks."""
    track = catalog_of(spark, data_dir).track
    bands = track.groupBy((F.floor(F.col("popularity") / 10) * 10).cast("int").alias("band")).agg(
        F.count(F.lit(1)).cast("long").alias("tracks")
    )
    # At most eleven bands: the total is a window over the tiny band table.
    return bands.withColumn("share", F.col("tracks") / F.sum("tracks").over(Window.partitionBy()))


def artist_link_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks that lose performer links under the literal lookup rule."""
    cleaned = cleaned_rows(spark, data_dir)
    cat = build_catalog(cleaned)
    first = first_rows(cleaned)
    normalized = cat.artist_track.groupBy("track_id").agg(F.count(F.lit(1)).cast("long").alias("links_normalized"))
    pieces = first.select("track_id", F.explode(literal_pieces("artists")).alias("piece"))
    literal = (
        pieces.join(cat.artist, F.lower(F.col("piece")) == F.lower(F.col("artist_name")))
        .groupBy("track_id")
        .agg(F.count_distinct("artist_id").cast("long").alias("links_literal"))
    )
    out = normalized.join(literal, "track_id", "left").select(
        "track_id", "links_normalized", F.coalesce("links_literal", F.lit(0)).cast("long").alias("links_literal")
    )
    return out.where(F.col("links_literal") < F.col("links_normalized"))


def artist_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling that the artist dimension merges, with occurrences and how it differs."""
    cleaned = cleaned_rows(spark, data_dir)
    cat = build_catalog(cleaned)
    spellings = artist_pieces(first_rows(cleaned)).groupBy(F.col("piece").alias("spelling")).agg(
        F.count(F.lit(1)).cast("long").alias("occurrences")
    )
    matched = spellings.join(cat.artist, name_key(F.col("spelling")) == name_key(F.col("artist_name")))
    variants = matched.groupBy("artist_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    out = matched.join(variants, "artist_id")
    differs = (
        F.when(F.col("spelling") == F.col("artist_name"), F.lit("none"))
        .when(F.lower(F.col("spelling")) == F.lower(F.col("artist_name")), F.lit("case"))
        .otherwise(F.lit("accent"))
    )
    return out.select("artist_name", "spelling", "occurrences", differs.alias("differs_by"))


def artist_genre_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """How widely each performer crosses genres: linked tracks, distinct genres, dominant genre.

    Per performer with at least one linked track: ``tracks`` is the number of linked tracks,
    ``genres`` the number of distinct genres among them, ``top_genre`` the genre holding most of
    them (ties by genre name in code-point order) and ``top_genre_share`` its share of tracks.
    Counts per (performer, genre) are combined map-side, so the per-performer window spans at
    most one row per genre even for the busiest performer.
    """
    cat = catalog_of(spark, data_dir)
    linked = cat.artist_track.join(cat.track.select("track_id", "genre_id"), "track_id").join(cat.genre, "genre_id")
    per_genre = linked.groupBy("artist_id", "genre_name").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("artist_id").orderBy(F.desc("_n"), F.asc("genre_name"))
    ranked = per_genre.withColumn("_rank", F.row_number().over(w))
    per_artist = ranked.groupBy("artist_id").agg(
        F.sum("_n").cast("long").alias("tracks"),
        F.count(F.lit(1)).cast("long").alias("genres"),
        F.max_by("genre_name", F.when(F.col("_rank") == 1, F.lit(1))).alias("top_genre"),
        F.max(F.when(F.col("_rank") == 1, F.col("_n"))).alias("_top_n"),
    )
    return per_artist.join(cat.artist, "artist_id").select(
        "artist_id", "artist_name", "tracks", "genres", "top_genre",
        (F.col("_top_n") / F.col("tracks")).alias("top_genre_share"),
    )
