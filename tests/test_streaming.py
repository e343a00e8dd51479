"""Streams over made-up observation files that land in several batches, with restarts in between."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from platter.sources.tables import TRACK_REFRESH_SCHEMA
from platter.streaming import jobs

UTC = dt.timezone.utc


def _t(day, hour, minute=0):
    return dt.datetime(2026, 1, day, hour, minute, tzinfo=UTC)


# Made-up observations: (refresh_id, track, fetched, ingested, popularity, title, status).
ARRIVALS = [
    [
        (1, "a", _t(1, 1), _t(1, 1, 5), 10, "A", "active"),
        (2, "b", _t(1, 2), _t(1, 2, 1), 20, "B", "active"),
        (3, "a", _t(1, 5), _t(1, 5, 2), 15, None, "active"),
    ],
    [
        (3, "a", _t(1, 5), _t(2, 9), 15, None, "active"),  # redelivery of 3
        (4, "b", _t(1, 3), _t(2, 10), 25, "B2", "removed"),  # late, newer than 2
        (5, "a", _t(1, 4), _t(2, 11), 99, "A-old", "active"),  # late, older than 3: no effect
    ],
    [
        (6, "b", _t(1, 3), _t(3, 1), 30, "B3", None),  # same fetch time as 4, higher id
        (7, "c", _t(2, 8), _t(3, 2), 40, "C", "removed"),
        (8, "c", _t(2, 9), _t(3, 3), None, None, "active"),
    ],
]


def _land(spark, folder, i):
    rows = [(r[0], r[1], r[2], r[3], r[4], r[5], None, None, None, r[6]) for r in ARRIVALS[i]]
    spark.createDataFrame(rows, TRACK_REFRESH_SCHEMA).coalesce(1).write.parquet(f"{folder}/track_refresh.parquet.{i}")


@pytest.fixture()
def landing(spark, scratch):
    return scratch


def test_streams_across_batches_and_restarts(spark, landing):
    work = {name: f"{landing}/work-{name}" for name in ("dedup", "latest", "removed", "hourly")}
    for i in range(len(ARRIVALS)):
        _land(spark, landing, i)
        dedup = jobs.stream_dedup_deliveries(spark, landing, work["dedup"])
        latest = jobs.stream_latest_track_state(spark, landing, work["latest"])
        removed = jobs.stream_removed_tracks(spark, landing, work["removed"])

    ids = sorted(r[0] for r in dedup.select("refresh_id").collect())
    assert ids == [1, 2, 3, 4, 5, 6, 7, 8]

    state = {r["track_id"]: r for r in latest.collect()}
    assert state["a"]["refresh_id"] == 3 and state["a"]["track_name"] is None
    assert state["b"]["refresh_id"] == 6 and state["b"]["status"] is None
    assert state["c"]["refresh_id"] == 8 and state["c"]["popularity"] is None

    gone = {r["track_id"]: r["removed_at"] for r in removed.collect()}
    assert set(gone) == {"b"}
    assert gone["b"].replace(tzinfo=None) == dt.datetime(2026, 1, 1, 3)


def test_hourly_windows_emitted_once(spark, landing):
    for i in range(len(ARRIVALS)):
        _land(spark, landing, i)
        out = jobs.stream_hourly_observations_watermarked(spark, landing, f"{landing}/work-hourly")
    counts = out.groupBy("window_start").agg(F.count(F.lit(1)).alias("n")).collect()
    assert all(r["n"] == 1 for r in counts)
    total = {r["window_start"].replace(tzinfo=None): r["observations"] for r in out.collect()}
    # Every emitted count lies between the on-time arrivals and all observations of its hour.
    all_obs = {}
    for batch in ARRIVALS:
        for r in batch:
            all_obs.setdefault(r[0], r[2])
    per_hour = {}
    for fetched in all_obs.values():
        key = fetched.replace(minute=0, tzinfo=None)
        per_hour[key] = per_hour.get(key, 0) + 1
    for hour, n in total.items():
        assert 1 <= n <= per_hour[hour]
    # At the end of input every hour with an on-time observation is present: one whose hour
    # had not closed (end + 1 hour) under the greatest fetch time of earlier batches.
    seen = set()
    counted = set()
    watermark = None
    for batch in ARRIVALS:
        for r in batch:
            if r[0] in seen:
                continue
            seen.add(r[0])
            hour = r[2].replace(minute=0, tzinfo=None)
            if watermark is None or hour + dt.timedelta(hours=1) > watermark:
                counted.add(hour)
        top = max(r[2] for r in batch).replace(tzinfo=None) - dt.timedelta(hours=1)
        watermark = top if watermark is None else max(watermark, top)
    assert set(total) == counted
