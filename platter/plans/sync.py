"""The whole stored catalog brought up to date with re-fetched observations.

All versions start from the tables of version 0, as loaded from the export. Beside its six tables
a synced version holds what has been observed of every track so far (each field's last value and
when it was seen). New versions are made from version 0 and that state, never from values that an
earlier sync has replaced, so the order in which observations arrive does not matter. Albums,
performers and genres are only ever added to, so their ids stay.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platter.functions.text import name_pieces, truncate_chars
from platter.operators.keys import dense_ids
from platter.plans.catalog import (
    TITLE_LIMIT,
    TRACK_COLUMNS,
    Catalog,
    bridge_artist_album,
    bridge_artist_track,
    catalog_of,
    published_catalog,
)
from platter.plans.loading import publish_catalog
from platter.plans.refresh import combine_states, new_artist_rows, observation_state
from platter.session import new_work_dir
from platter.sources.tables import track_refresh
from platter.sources.versions import Draft, published_versions, read_version

SYNCED_FIELDS = ("track_name", "popularity", "explicit", "album_name", "artists")


def catalog_state(observations: DataFrame) -> DataFrame:
    """Per observed track the last value of every field; a performer list without a name says nothing.

    Redelivered observations are equal, so they change no last value and need not be removed first.
    """
    named = F.when(F.size(name_pieces("artists")) > 0, F.col("artists"))
    return observation_state(observations.withColumn("artists", named), SYNCED_FIELDS)


def with_new_albums(album: DataFrame, titles: DataFrame) -> DataFrame:
    """``album`` with the titles it lacks (column ``album_name``), numbered on in code-point order."""
    missing = titles.where(F.col("album_name").isNotNull()).distinct().join(album, "album_name", "left_anti")
    top = album.agg(F.coalesce(F.max("album_id"), F.lit(0)).alias("top")).first()["top"]
    added = dense_ids(missing, ["album_name"], "_seq").select((F.col("_seq") + top).alias("album_id"), "album_name")
    return album.unionByName(added)


def synced_tracks(start: DataFrame, album: DataFrame, state: DataFrame) -> DataFrame:
    """The track table with observed values in place, observed tracks added and removed ones gone."""
    albums = album.select(F.col("album_name"), F.col("album_id").alias("_album"))
    seen = state.join(albums, "album_name", "left").select(
        "track_id", "status", "_album", *[F.col(f).alias(f"_{f}") for f in ("track_name", "popularity", "explicit")]
    )
    joined = start.join(seen, "track_id", "full_outer").where(F.coalesce("status", F.lit("")) != "removed")
    new = {f: F.coalesce(f"_{f}", f) for f in ("popularity", "explicit")}
    new["track_name"] = truncate_chars(F.coalesce("_track_name", "track_name"), TITLE_LIMIT)
    new["album_id"] = F.coalesce("_album", "album_id")
    return joined.select(*[new.get(c, F.col(c)).alias(c) for c in TRACK_COLUMNS])


def synced_credits(start: Catalog, artist: DataFrame, track: DataFrame, state: DataFrame) -> DataFrame:
    """Performer credits of the remaining tracks: the observed list where there is one, else the loaded links."""
    observed = state.where(F.col("artists").isNotNull()).select("track_id", "artists")
    kept = start.artist_track.join(observed, "track_id", "left_anti").select("artist_id", "track_id")
    links = kept.unionByName(bridge_artist_track(observed, artist))
    return links.join(track, "track_id", "left_semi").select("artist_id", "track_id")


def sync_catalog(spark: SparkSession, root: str, observations: DataFrame, as_of: dt.datetime | None = None) -> int:
    """Publish the next version under ``root``: version 0 with all observations so far applied.

    Returns its number. Without ``as_of``, observations that add nothing to the current version
    publish nothing. A stop at any point leaves the version before in force.
    """
    start, latest = published_catalog(spark, root, 0), read_version(spark, root)
    state = catalog_state(observations)
    if "state" in latest:
        state = combine_states(latest["state"], state, SYNCED_FIELDS).select(*latest["state"].columns)
    draft = Draft(spark, root)
    state = draft.add("state", state)
    new_artists = new_artist_rows(latest["artist"], observations)
    if as_of is None and "state" in latest and new_artists.isEmpty() and state.subtract(latest["state"]).isEmpty():
        return published_versions(spark, root)[-1]["step"]
    draft.add("genre", latest["genre"])
    artist = draft.add("artist", latest["artist"].unionByName(new_artists))
    album = draft.add("album", with_new_albums(latest["album"], state.select("album_name")))
    track = draft.add("track", synced_tracks(start.track, album, state))
    credits = draft.add("artist_track", synced_credits(start, artist, track, state))
    draft.add("artist_album", bridge_artist_album(credits, track))
    return draft.publish(as_of)


def catalog_listing(cat: Catalog) -> DataFrame:
    """One row per track with the names behind its ids, performers in code-point order."""
    names = cat.artist_track.join(cat.artist, "artist_id").groupBy("track_id").agg(
        F.array_sort(F.collect_set("artist_name")).alias("artist_names")
    )
    return cat.track.join(cat.album, "album_id", "left").join(cat.genre, "genre_id", "left").join(names, "track_id", "left").select(
        "track_id", "track_name", "popularity", "explicit", "album_name", "genre_name",
        F.coalesce("artist_names", F.array().cast("array<string>")).alias("artist_names"),
    )


def _loaded(spark: SparkSession, data_dir: str, root: str) -> None:
    """Publish version 0 from the export unless it is there."""
    if not published_versions(spark, root):
        publish_catalog(spark, catalog_of(spark, data_dir), root)


def catalog_sync(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the catalog once per folder, apply the observations to all six tables, and list its tracks."""
    root = out_dir or new_work_dir(spark, "sync")
    _loaded(spark, data_dir, root)
    sync_catalog(spark, root, track_refresh(spark, data_dir))
    return catalog_listing(published_catalog(spark, root))


def month_ends(refresh: DataFrame) -> list[dt.datetime]:
    """The first moment after every UTC month in which something was fetched, in order."""
    month = F.date_format(F.to_utc_timestamp("fetched_at", F.current_timezone()), "yyyy-MM")
    months = [r["m"] for r in refresh.select(month.alias("m")).distinct().orderBy("m").collect()]
    parts = [(int(m[:4]), int(m[5:])) for m in months]
    return [dt.datetime(y + m // 12, m % 12 + 1, 1, tzinfo=dt.timezone.utc) for y, m in parts]


def catalog_versions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish one catalog version a month of observations and describe every version from its stored tables.

    Months that have a version are left alone, so a run that was stopped goes on where it ended. What
    arrives late for such a month takes effect in the next version published.
    """
    root = out_dir or new_work_dir(spark, "versions")
    _loaded(spark, data_dir, root)
    refresh = track_refresh(spark, data_dir)
    done = {v["as_of"].timestamp() for v in published_versions(spark, root) if v["as_of"]}
    pending = [end for end in month_ends(refresh) if end.timestamp() > max(done, default=0)]
    for before, end in zip([None, *pending], pending):
        seen = refresh.where(F.col("fetched_at") < F.lit(end))
        # The version before holds what was observed until then: only the first one looks for late arrivals.
        sync_catalog(spark, root, seen if before is None else seen.where(F.col("fetched_at") >= F.lit(before)), as_of=end)
    return version_report(spark, root)


def version_report(spark: SparkSession, root: str) -> DataFrame:
    """Sizes and mean popularity of every published version."""
    facts = []
    for v in published_versions(spark, root):
        cat = published_catalog(spark, root, v["step"])
        head = [F.lit(v["step"]).cast("int").alias("version"), F.lit(v["as_of"]).cast("timestamp").alias("as_of")]
        facts.append(cat.track.agg(
            F.count(F.lit(1)).alias("tracks"), F.count_distinct("genre_id").alias("genres"),
            F.count_distinct("album_id").alias("albums"), F.avg("popularity").alias("mean_popularity"),
        ).select(*head, "*"))
        facts.append(cat.artist_track.agg(
            F.count(F.lit(1)).alias("artist_links"), F.count_distinct("artist_id").alias("performers")
        ).select(*head, "*"))
        facts.append(cat.artist_album.agg(F.count(F.lit(1)).alias("album_links")).select(*head, "*"))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts)
    counted = ("tracks", "genres", "albums", "performers", "artist_links", "album_links")
    return rows.groupBy("version", "as_of").agg(
        *[F.max(c).cast("long").alias(c) for c in counted], F.max("mean_popularity").alias("mean_popularity")
    )
