"""Streaming jobs over a data folder: each runs its streams to completion and returns the result table.

Every job gets a fresh work folder (outputs and checkpoints) under the session's shared
checkpoint folder unless one is given; calling a job again with the same folder resumes from
its checkpoints and adds nothing for input already processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platter.plans.catalog import catalog_of
from platter.session import new_work_dir
from platter.sources.tables import TRACK_REFRESH_SCHEMA
from platter.streaming import observations as obs
from platter.streaming.versioned import current_rows


def _deduped(spark: SparkSession, data_dir: str, work: str, max_files: int | None = None) -> DataFrame:
    """Run the dedup stream into ``work``/observations and open that table as a stream."""
    raw = obs.observation_stream(spark, data_dir, "track_refresh.parquet*", max_files)
    obs.dedup_deliveries(raw, f"{work}/observations", f"{work}/_chk/dedup")
    return spark.readStream.schema(TRACK_REFRESH_SCHEMA).parquet(f"{work}/observations")


def stream_dedup_deliveries(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Each re-fetched observation once, although the feed redelivers some."""
    work = work or new_work_dir(spark, "stream-dedup")
    _deduped(spark, data_dir, work)
    return spark.read.schema(TRACK_REFRESH_SCHEMA).parquet(f"{work}/observations")


def stream_latest_track_state(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Per track, its most recent observation, maintained as observations stream in."""
    work = work or new_work_dir(spark, "stream-latest")
    raw = obs.observation_stream(spark, data_dir, "track_refresh.parquet*")
    obs.latest_track_state(raw, f"{work}/latest", f"{work}/_chk/latest")
    return current_rows(spark, f"{work}/latest", ["track_id"]).select(
        "track_id", "refresh_id", "fetched_at", "popularity", "track_name", "explicit", "status"
    )


def stream_removed_tracks(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Tracks whose latest known status is removed, with when that was observed."""
    work = work or new_work_dir(spark, "stream-removed")
    raw = obs.observation_stream(spark, data_dir, "track_refresh.parquet*")
    obs.removed_tracks_state(raw, f"{work}/status", f"{work}/_chk/status")
    state = current_rows(spark, f"{work}/status", ["track_id"])
    return state.where(F.col("status") == "removed").select("track_id", F.col("fetched_at").alias("removed_at"))


def stream_new_tracks(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Tracks observed in the stream but missing from the catalog's track table."""
    work = work or new_work_dir(spark, "stream-new")
    tracks = catalog_of(spark, data_dir).track.select("track_id")
    tracks.write.mode("overwrite").parquet(f"{work}/catalog_tracks")
    deduped = _deduped(spark, data_dir, work)
    obs.new_tracks_state(deduped, spark.read.parquet(f"{work}/catalog_tracks"), f"{work}/new", f"{work}/_chk/new")
    return current_rows(spark, f"{work}/new", ["track_id"]).select("track_id", "first_fetched_at", "observations", "track_name")


def stream_daily_genre_popularity(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Daily mean popularity per genre from the observation stream, genres from the catalog."""
    work = work or new_work_dir(spark, "stream-daily")
    cat = catalog_of(spark, data_dir)
    genres = cat.track.select("track_id", "genre_id").join(cat.genre, "genre_id").select("track_id", "genre_name")
    genres.write.mode("overwrite").parquet(f"{work}/track_genres")
    deduped = _deduped(spark, data_dir, work)
    obs.daily_genre_popularity(deduped, spark.read.parquet(f"{work}/track_genres"), f"{work}/daily", f"{work}/_chk/daily")
    return current_rows(spark, f"{work}/daily", ["genre_name", "window_start"])


def stream_hourly_observations_watermarked(
    spark: SparkSession, data_dir: str, work: str | None = None, end_of_input: bool = True
) -> DataFrame:
    """Hourly observation counts, each window emitted once when final, late data dropped.

    Windows within the last hour of event time never become final while the stream runs.
    With ``end_of_input`` the input is taken as complete once the run has consumed it, and the
    windows still held in the query's state (read from its checkpoint) are added to the
    emitted ones. They are added only to the returned result, never to the sink, so a later
    run with more input still emits each of them once, through the stream.
    """
    work = work or new_work_dir(spark, "stream-hourly")
    deduped = _deduped(spark, data_dir, work)
    obs.hourly_observations(deduped, f"{work}/hourly", f"{work}/_chk/hourly")
    emitted = spark.read.parquet(f"{work}/hourly")
    if not end_of_input:
        return emitted
    pending = spark.read.format("statestore").load(f"{work}/_chk/hourly").select(
        F.col("key.window.start").alias("window_start"), F.col("value.count").cast("long").alias("observations")
    )
    return emitted.unionByName(pending)
