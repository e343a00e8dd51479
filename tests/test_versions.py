"""Tables published together: stops between any two writes, repeated syncs and monthly versions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from platter.plans import loading, refresh, sync
from platter.plans.catalog import build_catalog, clean_rows, published_catalog
from platter.plans.loading import foreign_key_findings
from platter.sources import versions
from platter.sources.tables import DATA_COLUMNS, TRACK_REFRESH_SCHEMA, TRACK_ROWS_SCHEMA


def _rows(cat):
    return {n: sorted(map(str, df.collect())) for n, df in cat.tables().items()}


@pytest.fixture()
def made_up(spark, scratch):
    """Two tracks and a growing feed of observations, invented for the test."""
    base = dict.fromkeys(DATA_COLUMNS, 0.5) | {"popularity": 1, "duration_ms": 1, "key": 1, "mode": 1, "time_signature": 4}
    base |= {"explicit": "True", "track_genre": "pop", "album_name": "First"}
    tracks = [{"row_ord": i, **base, "track_id": t, "artists": a, "track_name": f"title {t}"} for i, (t, a) in enumerate([("a", "Ana;Bo"), ("b", "Bo")])]
    spark.createDataFrame([tuple(t[f.name] for f in TRACK_ROWS_SCHEMA) for t in tracks], TRACK_ROWS_SCHEMA).write.parquet(f"{scratch}/in/track_rows.parquet")

    def observe(*obs):
        day = lambda n: dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)
        rows = [(o["id"], o["track"], day(o["day"]), day(o["day"]), o.get("popularity"), o.get("title"), o.get("artists"), o.get("album"), None, o.get("status")) for o in obs]
        spark.createDataFrame(rows, TRACK_REFRESH_SCHEMA).write.mode("overwrite").parquet(f"{scratch}/in/track_refresh.parquet")
        return f"{scratch}/in"

    return observe


def test_returning_track_keeps_its_catalog_values(spark, made_up, scratch):
    merge = lambda *obs: {r["track_id"]: r for r in refresh.upsert_track_refresh(spark, made_up(*obs), f"{scratch}/out").collect()}
    assert set(merge({"id": 1, "track": "a", "day": 1, "status": "removed"})) == {"b"}
    back = merge({"id": 2, "track": "a", "day": 2, "status": "active"})["a"]
    assert (back["track_name"], back["popularity"], back["explicit"]) == ("title a", 1, True)


def test_older_observation_overrides_nothing(spark, made_up, scratch):
    merge = lambda *obs: {r["track_id"]: r["popularity"] for r in refresh.upsert_track_refresh(spark, made_up(*obs), f"{scratch}/out").collect()}
    assert merge({"id": 2, "track": "a", "day": 9, "popularity": 90})["a"] == 90
    assert merge({"id": 1, "track": "a", "day": 3, "popularity": 10})["a"] == 90


def test_sync_in_steps_equals_one_sync(spark, made_up, scratch):
    first = [{"id": 1, "track": "a", "day": 1, "artists": " ; ", "album": "Second"}, {"id": 2, "track": "c", "day": 2, "artists": "Cy;bo", "title": "new"}]
    second = [{"id": 3, "track": "b", "day": 3, "status": "removed"}, {"id": 4, "track": "a", "day": 0, "album": "Older"}]
    got = lambda df: {r["track_id"]: (r["track_name"], r["album_name"], r["genre_name"], r["artist_names"]) for r in df.collect()}
    sync.catalog_sync(spark, made_up(*first), f"{scratch}/steps")
    steps = got(sync.catalog_sync(spark, made_up(*second), f"{scratch}/steps"))
    assert steps == got(sync.catalog_sync(spark, made_up(*first, *second), f"{scratch}/once"))
    assert steps == {"a": ("title a", "Second", "pop", ["Ana", "Bo"]), "c": ("new", None, None, ["Bo", "Cy"])}
    assert foreign_key_findings(published_catalog(spark, f"{scratch}/steps")).count() == 0


@pytest.mark.parametrize("stop_at", [0, 3, 6, "publish"])
def test_stop_during_a_sync_leaves_the_version_before(spark, sf0001, scratch, monkeypatch, stop_at):
    loading.publish_catalog(spark, build_catalog(clean_rows(spark.read.parquet(f"{sf0001}/track_rows.parquet"))).materialized(), scratch)
    before = _rows(published_catalog(spark, scratch))
    add, publish, written = versions.Draft.add, versions.Draft.publish, []

    def stopping(self, name, df):
        if len(written) == stop_at:
            raise KeyboardInterrupt
        written.append(name)
        return add(self, name, df)

    def stopping_publish(self, as_of=None):
        raise KeyboardInterrupt

    monkeypatch.setattr(versions.Draft, "add", stopping)
    monkeypatch.setattr(versions.Draft, "publish", stopping_publish)
    with pytest.raises(KeyboardInterrupt):
        sync.catalog_sync(spark, sf0001, scratch)
    assert _rows(published_catalog(spark, scratch)) == before
    monkeypatch.setattr(versions.Draft, "add", add)
    monkeypatch.setattr(versions.Draft, "publish", publish)
    sync.catalog_sync(spark, sf0001, scratch)
    after = _rows(published_catalog(spark, scratch))
    if stop_at == 3:
        sync.catalog_sync(spark, sf0001, f"{scratch}/whole")
        assert after == _rows(published_catalog(spark, f"{scratch}/whole"))
    sync.catalog_sync(spark, sf0001, scratch)
    assert [v["step"] for v in versions.published_versions(spark, scratch)] == [0, 1]


def test_monthly_versions(spark, sf0001, scratch):
    report = {r["version"]: r for r in sync.catalog_versions(spark, sf0001, scratch).collect()}
    assert sorted(report) == list(range(7)) and report[0]["as_of"] is None
    loaded = dict(loading.load_catalog(spark, sf0001, f"{scratch}/load", db="versions_a").collect())
    assert (report[0]["tracks"], report[0]["artist_links"], report[0]["album_links"]) == tuple(loaded[t] for t in ("track", "artist_track", "artist_album"))
    final = sorted(map(str, sync.catalog_listing(published_catalog(spark, scratch)).collect()))
    assert final == sorted(map(str, sync.catalog_sync(spark, sf0001).collect()))
    loading.publish_catalog(spark, published_catalog(spark, scratch, 0), f"{scratch}/early")
    early = spark.read.parquet(f"{sf0001}/track_refresh.parquet").where(F.col("fetched_at") < F.lit(report[2]["as_of"]))
    sync.sync_catalog(spark, f"{scratch}/early", early)
    listed = lambda root, version: sorted(map(str, sync.catalog_listing(published_catalog(spark, root, version)).collect()))
    assert listed(scratch, 2) == listed(f"{scratch}/early", 1)
    assert {r["version"]: r for r in sync.catalog_versions(spark, sf0001, scratch).collect()} == report


def test_each_monthly_version_reads_only_what_is_new(spark, made_up, scratch, monkeypatch):
    months = [{"id": i, "track": "a", "day": 31 * i, "popularity": i} for i in range(3)]
    read, sync_catalog = [], sync.sync_catalog
    monkeypatch.setattr(sync, "sync_catalog", lambda s, root, obs, as_of: read.append(obs.count()) or sync_catalog(s, root, obs, as_of))
    report = sync.catalog_versions(spark, made_up(*months), f"{scratch}/out").orderBy("version").collect()
    assert read == [1, 1, 1]
    assert [r["mean_popularity"] for r in report] == [1.0, 0.5, 1.0, 1.5]
