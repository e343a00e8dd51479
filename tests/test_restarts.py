"""Jobs that continue from stored state: repeated calls, stops between writes, and late additions."""

import random

import pytest
from pyspark.sql import functions as F

from platter.operators.graph import connected_components, membership_components
from platter.plans import exports, refresh
from platter.streaming import versioned
from platter.streaming.versioned import current_rows, write_changes


def test_shuffled_chain_is_one_component(spark):
    order = list(range(2000))
    random.Random(1).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {(r["component"], r["count"]) for r in connected_components(edges, "a", "b").groupBy("component").count().collect()} == {(0, 2000)}


def test_members_without_links_stand_alone(spark):
    members = spark.createDataFrame([(i,) for i in range(5)], "m long")
    links = spark.createDataFrame([(3, "x"), (1, "x"), (1, "y"), (4, "y"), (2, "z"), (2, None)], "m long, g string")
    got = sorted(tuple(r) for r in membership_components(members, links, "m", "g").collect())
    assert got == [(0, 0, 1), (1, 1, 3), (2, 2, 1), (3, 1, 3), (4, 1, 3)]


def test_replayed_batch_keeps_earlier_keys(spark, scratch):
    rows = lambda *r: spark.createDataFrame(list(r), "k string, v int")
    write_changes(rows(("a", 1), ("b", 1)), scratch, 0, ["k"])
    write_changes(rows(("b", 2)), scratch, 1, ["k"])
    write_changes(rows(("b", 2), ("c", 2)), scratch, 1, ["k"])
    assert sorted(tuple(r) for r in current_rows(spark, scratch, ["k"]).collect()) == [("a", 1), ("b", 2), ("c", 2)]


def test_merged_batches_are_not_read_again(spark, scratch, monkeypatch):
    root, expected = f"{scratch}/state", {}
    change = lambda b: {f"k{b % 7}": b, f"only{b}": b}

    def write(b):
        df = spark.createDataFrame(list(change(b).items()), "k string, v int")
        write_changes(df, root, b, ["k"], merge_every=5)

    def stopping(*args):
        raise KeyboardInterrupt

    state = lambda: {r["k"]: r["v"] for r in current_rows(spark, root, ["k"]).collect()}
    for b in range(12):
        reader = current_rows(spark, root, ["k"]) if b in (5, 10) else None  # begun before the merge
        if b == 10:  # stopped after the merged table is written, before it counts
            with monkeypatch.context() as stop, pytest.raises(KeyboardInterrupt):
                stop.setattr(versioned, "record_progress", stopping)
                write(b)
            assert state() == expected
        write(b)
        if reader:
            assert {r["k"]: r["v"] for r in reader.collect()} == expected
        expected |= change(b)
        assert state() == expected
    write(10)  # replayed
    write(11)
    assert state() == expected
    spark.createDataFrame([("never read", 0)], "k string, v int").write.mode("overwrite").parquet(f"{root}/batch=9")
    assert state() == expected


def test_second_append_of_performers_adds_nothing(spark, sf001, scratch):
    assert refresh.append_new_artists(spark, sf001, scratch).count() > 0
    assert refresh.append_new_artists(spark, sf001, scratch).count() == 0


@pytest.mark.parametrize("stop_at", ["artist_track", "track"])
def test_incremental_load_after_a_stop(spark, sf0001, scratch, monkeypatch, stop_at):
    append = exports.append_rows

    def stopping(df, path):
        if path.endswith(f"/{stop_at}"):
            raise KeyboardInterrupt
        append(df, path)

    monkeypatch.setattr(exports, "append_rows", stopping)
    with pytest.raises(KeyboardInterrupt):
        exports.catalog_incremental_load(spark, sf0001, scratch)
    monkeypatch.setattr(exports, "append_rows", append)
    exports.catalog_incremental_load(spark, sf0001, scratch)
    tables = {n: sorted(map(tuple, spark.read.parquet(f"{scratch}/{n}").collect())) for n in ("artist_track", "artist_album")}
    exports.catalog_incremental_load(spark, sf0001, f"{scratch}/whole")
    for name, rows in tables.items():
        assert len(rows) == len(set(rows)) == spark.read.parquet(f"{scratch}/whole/{name}").count()
    again = exports.catalog_incremental_load(spark, sf0001, scratch)
    assert all(r["rows_added"] == 0 for r in again.collect())


def test_upsert_and_batches_find_later_observations(spark, sf0001, scratch):
    spark.read.parquet(f"{sf0001}/track_rows.parquet").write.parquet(f"{scratch}/in/track_rows.parquet")
    feed = spark.read.parquet(f"{sf0001}/track_refresh.parquet")
    middle = feed.agg(F.percentile_approx("refresh_id", 0.5)).first()[0]
    bound = feed.where(F.col("refresh_id") == middle).select("ingested_at").first()[0]
    early = F.col("ingested_at") <= F.lit(bound)
    feed.where(early).write.parquet(f"{scratch}/in/track_refresh.parquet")
    refresh.resume_refresh_load(spark, f"{scratch}/in", f"{scratch}/batches", period_hours=24 * 3650)
    refresh.upsert_track_refresh(spark, f"{scratch}/in", f"{scratch}/upsert")
    feed.where(~early).write.mode("append").parquet(f"{scratch}/in/track_refresh.parquet")
    whole = sorted(map(str, refresh.upsert_track_refresh(spark, sf0001).collect()))
    batches = refresh.resume_refresh_load(spark, f"{scratch}/in", f"{scratch}/batches", period_hours=24 * 3650)
    assert sorted(map(str, batches.collect())) == whole
    assert sorted(map(str, refresh.upsert_track_refresh(spark, f"{scratch}/in", f"{scratch}/upsert").collect())) == whole
