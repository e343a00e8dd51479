"""Re-fetched observations of tracks (``track_refresh``) merged into and compared with the catalog.

Observations arrive out of order and some are redelivered. Every merge here orders them by
``(fetched_at, refresh_id)``, never by arrival, so the result does not depend on how arrivals
are batched, and applying the same observations twice changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from platter.functions.text import name_key, name_pieces, truncate_chars
from platter.operators.keys import dense_ids
from platter.operators.profile import top_k_by_count
from platter.plans.catalog import TITLE_LIMIT, catalog_of, cleaned_rows, dim_artist, first_rows
from platter.session import new_work_dir, stored
from platter.sources.catalog_store import append_rows, is_stored, read_stored
from platter.sources.progress import last_progress, record_progress
from platter.sources.tables import track_refresh
from platter.sources.versions import Draft, published_versions, read_version
from platter.streaming.versioned import current_rows, write_changes

AS_OF = dt.datetime(2026, 3, 31, 23, 59, 59, tzinfo=dt.timezone.utc)
MERGED_FIELDS = ("track_name", "popularity", "explicit")
HISTORY_FIELDS = ("track_name", "artists", "album_name", "popularity", "explicit", "status")
# Arrival time and id of the last observation applied.
PROGRESS_SCHEMA = StructType([StructField("upper_bound", TimestampType(), True), StructField("refresh_id", LongType(), True)])


def distinct_observations(refresh: DataFrame) -> DataFrame:
    """One row per refresh_id (a redelivery repeats every column of its original)."""
    return refresh.dropDuplicates(["refresh_id"])


def _version(ts: str = "fetched_at", rid: str = "refresh_id") -> Column:
    return F.struct(F.col(ts).alias("ts"), F.col(rid).alias("rid"))


def observation_state(obs: DataFrame, fields: Sequence[str] = MERGED_FIELDS) -> DataFrame:
    """Per track: each field's last non-null value with its version, last status, last fetch.

    ``max_by`` skips rows whose ordering key is null, so wrapping the version in
    ``when(value is not null)`` yields the last non-null value in one hash-partitioned pass.
    """
    aggs = [F.max("fetched_at").alias("last_fetched_at")]
    for f in (*fields, "status"):
        ver = F.when(F.col(f).isNotNull(), _version())
        aggs.append(F.max_by(F.col(f), ver).alias(f))
        aggs.append(F.max(ver).alias(f"{f}_ver"))
    return obs.groupBy("track_id").agg(*aggs)


def combine_states(a: DataFrame, b: DataFrame, fields: Sequence[str] = MERGED_FIELDS) -> DataFrame:
    """Merge two observation states field by field: the newer version wins (associative, idempotent)."""
    j = a.alias("a").join(b.alias("b"), "track_id", "full_outer")
    cols = [F.col("track_id")]
    newest = F.greatest(F.col("a.last_fetched_at"), F.col("b.last_fetched_at"))
    cols.append(newest.alias("last_fetched_at"))
    for f in (*fields, "status"):
        av, bv = F.col(f"a.{f}_ver"), F.col(f"b.{f}_ver")
        take_b = bv.isNotNull() & (av.isNull() | (bv > av))
        cols.append(F.when(take_b, F.col(f"b.{f}")).otherwise(F.col(f"a.{f}")).alias(f))
        cols.append(F.when(take_b, bv).otherwise(av).alias(f"{f}_ver"))
    return j.select(*cols)


def apply_state(start: DataFrame, state: DataFrame) -> DataFrame:
    """Catalog rows updated by observation state: changed values, new tracks, removed tracks gone."""
    s = start.select("track_id", *[F.col(f).alias(f"_start_{f}") for f in MERGED_FIELDS])
    j = s.join(state, "track_id", "full_outer")
    out = j.where(F.coalesce(F.col("status"), F.lit("")) != "removed").select(
        "track_id",
        *[
            (truncate_chars(F.coalesce(F.col(f), F.col(f"_start_{f}")), TITLE_LIMIT) if f == "track_name"
             else F.coalesce(F.col(f), F.col(f"_start_{f}"))).alias(f)
            for f in MERGED_FIELDS
        ],
        "last_fetched_at",
    )
    return out


def merged_tracks(track: DataFrame, refresh: DataFrame) -> DataFrame:
    """fact_track updated by every distinct observation, in fetch order."""
    return apply_state(track, observation_state(distinct_observations(refresh)))


def upsert_track_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge observations into the stored track table: update, insert new tracks, delete removed ones.

    Each call publishes the table together with what has been observed of every track: each
    field's last value and when it was seen. The table is always made from the catalog's own values
    and that state. So a track that was removed and returns has its old title again, and an older
    observation that arrives in a later call overrides nothing.
    """
    out_dir = out_dir or new_work_dir(spark, "upsert")
    start_path, root = f"{out_dir}/start", f"{out_dir}/merged"
    if not is_stored(spark, start_path):
        catalog_of(spark, data_dir).track.select("track_id", *MERGED_FIELDS).write.mode("overwrite").parquet(start_path)
    state = observation_state(distinct_observations(track_refresh(spark, data_dir)))
    if published_versions(spark, root):
        state = combine_states(read_version(spark, root)["state"], state)
    draft = Draft(spark, root)
    state = draft.add("state", state)
    draft.add("track", apply_state(read_stored(spark, start_path), state))
    draft.publish()
    return read_version(spark, root)["track"]


def track_state_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Every track's title, popularity, explicit flag and availability as they stood at ``as_of``."""
    start = catalog_of(spark, data_dir).track
    obs = track_refresh(spark, data_dir).where(F.col("fetched_at") <= F.lit(as_of))
    return merged_tracks(start, obs)


def history_periods(refresh: DataFrame) -> DataFrame:
    """Per track the longest periods in which no field changes: track_id, valid_from, valid_to and the fields.

    A field keeps its last non-null value; of observations fetched at once the greatest id counts
    last. The last period of a track is open (null ``valid_to``).
    """
    in_order = Window.partitionBy("track_id").orderBy("fetched_at", "refresh_id")
    known = [F.last(f, ignorenulls=True).over(in_order).alias(f) for f in HISTORY_FIELDS]
    later = F.lead("fetched_at").over(in_order)
    states = distinct_observations(refresh).select("track_id", "fetched_at", *known, later.alias("_later"))
    by_time = Window.partitionBy("track_id").orderBy("fetched_at")
    state = F.struct(*HISTORY_FIELDS)
    moments = states.where(~F.col("fetched_at").eqNullSafe(F.col("_later"))).withColumn("_before", F.lag(state).over(by_time))
    changes = moments.where(~state.eqNullSafe(F.col("_before")))
    until = F.lead("fetched_at").over(by_time)
    return changes.select("track_id", F.col("fetched_at").alias("valid_from"), until.alias("valid_to"), *HISTORY_FIELDS)


def track_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full change history of every observed track, written as a table."""
    return stored(history_periods(track_refresh(spark, data_dir)), "track-history")


def popularity_movers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k tracks whose popularity changed most between first and last observation."""
    # Redeliveries are exact copies, so filtering before removing them is equivalent, and lets
    # the filter reach the Parquet scan.
    obs = distinct_observations(track_refresh(spark, data_dir).where(F.col("popularity").isNotNull()))
    per = obs.groupBy("track_id").agg(
        F.min_by("popularity", _version()).alias("first_popularity"),
        F.max_by("popularity", _version()).alias("last_popularity"),
        F.count(F.lit(1)).cast("long").alias("observations"),
    ).where(F.col("observations") >= 2)
    per = per.withColumn("change", (F.col("last_popularity") - F.col("first_popularity")).cast("int"))
    per = per.withColumn("_abs", F.abs("change"))
    top = top_k_by_count(per, "_abs", ["track_id"], k)
    return top.select("rank", "track_id", "first_popularity", "last_popularity", "change", "observations")


def _unix_micros(c: str) -> Column:
    return F.unix_micros(F.col(c))


def refresh_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC fetch day: observations, late arrivals (over one hour) and the longest delay."""
    obs = distinct_observations(track_refresh(spark, data_dir))
    delay = _unix_micros("ingested_at") - _unix_micros("fetched_at")
    day = F.date_from_unix_date(F.floor(_unix_micros("fetched_at") / F.lit(86_400_000_000)).cast("int"))
    return obs.groupBy(day.alias("fetch_date")).agg(
        F.count(F.lit(1)).cast("long").alias("observations"),
        F.count_if(delay > F.lit(3_600_000_000)).cast("long").alias("late_observations"),
        F.max(F.floor(delay / F.lit(1_000_000))).cast("long").alias("max_delay_seconds"),
    )


def title_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-fetched titles that differ from the catalog title of the track."""
    track = catalog_of(spark, data_dir).track.select("track_id", F.col("track_name").alias("catalog_title"))
    obs = distinct_observations(track_refresh(spark, data_dir).where(F.col("track_name").isNotNull()))
    obs = obs.select("track_id", truncate_chars("track_name", TITLE_LIMIT).alias("observed_title"), "fetched_at")
    j = obs.join(track, "track_id").where(F.col("observed_title") != F.col("catalog_title"))
    return j.groupBy("track_id", "observed_title").agg(
        F.first("catalog_title").alias("catalog_title"),
        F.min("fetched_at").alias("first_seen"),
        F.count(F.lit(1)).cast("long").alias("observations"),
    )


def new_artist_rows(existing: DataFrame, refresh: DataFrame) -> DataFrame:
    """Performers named in observations but absent from ``existing``, ids continuing after its maximum."""
    names = refresh.select(F.explode(name_pieces("artists")).alias("artist_name")).distinct()
    known = existing.select(name_key(F.col("artist_name")).alias("_k"))
    fresh = names.join(known, name_key(F.col("artist_name")) == F.col("_k"), "left_anti")
    merged = fresh.groupBy(name_key(F.col("artist_name")).alias("_key")).agg(F.min("artist_name").alias("artist_name"))
    top = existing.agg(F.coalesce(F.max("artist_id"), F.lit(0)).alias("_m")).first()["_m"]
    numbered = dense_ids(merged.select("artist_name"), ["artist_name"], "_seq")
    return numbered.select((F.col("_seq") + F.lit(top)).cast("long").alias("artist_id"), "artist_name")


def append_new_artists(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append performers first seen in observations to the stored artist table; return the appended rows.

    The table is built from the catalog once per folder; later calls only append to it.
    """
    out_dir = out_dir or new_work_dir(spark, "artists")
    table = f"{out_dir}/artist"
    if not is_stored(spark, table):
        dim_artist(first_rows(cleaned_rows(spark, data_dir))).write.mode("overwrite").parquet(table)
    added = new_artist_rows(read_stored(spark, table), track_refresh(spark, data_dir)).checkpoint(eager=True)
    append_rows(added, table)
    return added


# ---------------------------------------------------------------------------------------------
# Batch load with restart

def arrival_batches(refresh: DataFrame, period_hours: int) -> DataFrame:
    """Number arrival batches by ``ingested_at`` period (batch 0 starts at the first arrival)."""
    micros = F.unix_micros(F.col("ingested_at"))
    return refresh.withColumn("_batch", F.floor(micros / F.lit(period_hours * 3_600_000_000)).cast("long"))


def resume_refresh_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period_hours: int = 24 * 30,
    stop_after: int | None = None,
) -> DataFrame:
    """Merge observations into the stored track table batch by batch, resuming from recorded progress.

    A batch holds what arrived in one period after the last observation applied, in the order
    ``(ingested_at, refresh_id)``, so observations added to a period already loaded are found too.
    State per track keeps each field's version ``(fetched_at, refresh_id)``: a late observation
    never overrides a newer one, and a batch applied twice changes nothing. A batch writes the
    states it changed and then its progress; a stop between the two replays that batch.
    ``stop_after`` ends the run after that many batches.
    """
    out_dir = out_dir or new_work_dir(spark, "resume")
    start_path, state_root, progress_root = f"{out_dir}/start", f"{out_dir}/state", f"{out_dir}/_progress"
    if not is_stored(spark, start_path):
        catalog_of(spark, data_dir).track.select("track_id", *MERGED_FIELDS).write.mode("overwrite").parquet(start_path)
    arrivals = track_refresh(spark, data_dir)
    done = last_progress(spark, progress_root)
    if done:
        at, last_id = F.lit(done["upper_bound"]), F.lit(done["refresh_id"])
        arrivals = arrivals.where((F.col("ingested_at") >= at) & ((F.col("ingested_at") > at) | (F.col("refresh_id") > last_id)))
    batches = arrival_batches(arrivals, period_hours)
    periods = sorted(r["_batch"] for r in batches.select("_batch").distinct().collect())
    first_step = done["step"] + 1 if done else 0
    for step, period in enumerate(periods[:stop_after], first_step):
        batch = batches.where(F.col("_batch") == period).drop("_batch")
        changes = observation_state(distinct_observations(batch))
        before = current_rows(spark, state_root, ["track_id"])
        if before is not None:
            changes = combine_states(before.join(changes.select("track_id"), "track_id", "left_semi"), changes)
        write_changes(changes.checkpoint(), state_root, step, ["track_id"])
        last = batch.select(F.max(F.struct(F.col("ingested_at").alias("upper_bound"), "refresh_id")).alias("m")).first()["m"]
        record_progress(spark, progress_root, step, last.asDict(), PROGRESS_SCHEMA)
    state = current_rows(spark, state_root, ["track_id"])
    if state is None:
        state = observation_state(distinct_observations(arrivals.limit(0)))
    result = apply_state(read_stored(spark, start_path), state)
    result.write.mode("overwrite").parquet(f"{out_dir}/track")
    return read_stored(spark, f"{out_dir}/track")
