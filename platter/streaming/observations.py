"""Streams over re-fetched track observations.

Layout: the raw observation feed is deduplicated once into an append-only observation table
(``dedup_deliveries``, exactly once through Spark's file sink and checkpoint). Aggregating
streams read that table as their own file stream, because Spark runs one stateful operator
per query in update mode. Each keeps its aggregate in Spark's state store (restored from the
checkpoint on restart) and writes updated keys into a versioned table (``versioned.py``).
Orders always use ``(fetched_at, refresh_id)``, so results do not depend on arrival batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platter.sources.tables import TRACK_REFRESH_SCHEMA
from platter.streaming.versioned import write_changes

# How long a redelivery may trail its original by arrival; kept state covers a day more.
REDELIVERY_WINDOW = "3 days"
LATENESS = "1 hour"


def observation_stream(spark: SparkSession, folder: str, pattern: str = "*", max_files: int | None = None) -> DataFrame:
    """A file stream of observations under ``folder`` (files matching ``pattern``), declared schema."""
    reader = spark.readStream.schema(TRACK_REFRESH_SCHEMA).option("basePath", folder)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def _run(writer, available_now: bool = True):
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    query.awaitTermination()
    return query


def _version() -> Column:
    return F.struct(F.col("fetched_at").alias("ts"), F.col("refresh_id").alias("rid"))


def dedup_deliveries(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Append each observation once to ``out_path``; redeliveries within the window are dropped."""
    deduped = stream.withWatermark("ingested_at", REDELIVERY_WINDOW).dropDuplicatesWithinWatermark(["refresh_id"])
    _run(deduped.writeStream.format("parquet").outputMode("append").option("path", out_path).option("checkpointLocation", checkpoint))


def _upsert_stream(aggregated: DataFrame, keys: list[str], root: str, checkpoint: str) -> None:
    def apply(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, root, batch_id, keys)

    _run(aggregated.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint))


def latest_track_state(stream: DataFrame, root: str, checkpoint: str) -> None:
    """Per track, the observation with the greatest (fetched_at, refresh_id); nulls kept as observed."""
    latest = stream.groupBy("track_id").agg(
        F.max_by(
            F.struct("refresh_id", "fetched_at", "popularity", "track_name", "explicit", "status"), _version()
        ).alias("s")
    )
    _upsert_stream(latest.select("track_id", "s.*"), ["track_id"], root, checkpoint)


def removed_tracks_state(stream: DataFrame, root: str, checkpoint: str) -> None:
    """Per track, its latest non-null status and when it was observed."""
    with_status = F.when(F.col("status").isNotNull(), _version())
    latest = stream.groupBy("track_id").agg(
        F.max_by(F.struct("status", "fetched_at"), with_status).alias("s")
    )
    _upsert_stream(latest.select("track_id", "s.status", "s.fetched_at"), ["track_id"], root, checkpoint)


def new_tracks_state(deduped: DataFrame, catalog_tracks: DataFrame, root: str, checkpoint: str) -> None:
    """Tracks observed but absent from the catalog: first fetch, observation count, latest title."""
    known = catalog_tracks.select(F.col("track_id").alias("_known"))
    unknown = deduped.join(known, deduped["track_id"] == known["_known"], "left").where(F.col("_known").isNull())
    titled = F.when(F.col("track_name").isNotNull(), _version())
    per = unknown.groupBy("track_id").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.count(F.lit(1)).cast("long").alias("observations"),
        F.max_by("track_name", titled).alias("track_name"),
    )
    _upsert_stream(per, ["track_id"], root, checkpoint)


def daily_genre_popularity(deduped: DataFrame, track_genres: DataFrame, root: str, checkpoint: str) -> None:
    """Mean popularity per genre and UTC day, updated whenever late observations arrive."""
    obs = deduped.where(F.col("popularity").isNotNull()).join(track_genres, "track_id")
    per = obs.groupBy("genre_name", F.window("fetched_at", "1 day").alias("w")).agg(
        F.count(F.lit(1)).cast("long").alias("observations"), F.avg("popularity").alias("mean_popularity")
    )
    _upsert_stream(
        per.select("genre_name", F.col("w.start").alias("window_start"), "observations", "mean_popularity"),
        ["genre_name", "window_start"],
        root,
        checkpoint,
    )


def hourly_observations(deduped: DataFrame, out_path: str, checkpoint: str) -> None:
    """Observations per UTC hour, emitted once when final; more than an hour late is dropped."""
    per = deduped.withWatermark("fetched_at", LATENESS).groupBy(F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).cast("long").alias("observations")
    )
    out = per.select(F.col("w.start").alias("window_start"), "observations")
    _run(out.writeStream.format("parquet").outputMode("append").option("path", out_path).option("checkpointLocation", checkpoint))
