"""Laws for queries whose exact output is open: checked against brute force or stated bounds."""

import math

import numpy as np
from pyspark.sql import functions as F

from platter.plans import analysis, catalog, cleaning, exports, refresh
from tests.helpers import duck


def test_approx_distinct_within_bounds(spark, sf001):
    exact = {r["column_name"]: r["distinct_count"] for r in cleaning.explore_raw_export(spark, sf001).collect()}
    for r in cleaning.approx_distinct(spark, sf001).collect():
        e = exact[r["column_name"]]
        assert abs(r["approx_distinct"] - e) <= (2 if e < 40 else 0.05 * e)


def test_approx_top_artists_bounds(spark, sf001):
    counts = {r["artist_name"]: r["rows"] for r in cleaning.artist_tokens(spark, sf001).collect()}
    n = sum(counts.values())
    top = cleaning.approx_top_artists(spark, sf001).collect()
    assert len(top) == min(20, len(counts))
    for r in top:
        assert abs(r["est_rows"] - counts[r["artist_name"]]) <= 0.001 * n
    twentieth = sorted(counts.values(), reverse=True)[19]
    names = {r["artist_name"] for r in top}
    assert all(a in names for a, c in counts.items() if c > twentieth + 0.002 * n)


def test_approx_quantiles_positions(spark, sf001):
    exact = analysis.first_genre_rows(analysis.cleaned_rows(spark, sf001)).toPandas()
    got = analysis.approx_genre_quantiles(spark, sf001).collect()
    for r in got[:200]:
        vals = np.sort(exact.loc[exact.track_genre == r["genre_name"], r["feature"]].to_numpy())
        n = len(vals)
        assert r["tracks"] == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            positions = np.nonzero(vals == r[name])[0]
            target = q * (n - 1)
            assert len(positions) and min(abs(positions - target)) <= max(1, 0.01 * n)


def test_resume_after_stops_equals_one_merge(spark, sf001, scratch):
    for _ in range(3):
        refresh.resume_refresh_load(spark, sf001, scratch, period_hours=24 * 14, stop_after=2)
    final = refresh.resume_refresh_load(spark, sf001, scratch, period_hours=24 * 14)
    full = refresh.upsert_track_refresh(spark, sf001)
    assert sorted(final.collect()) == sorted(full.collect())


def test_holdout_overlap_laws(spark, sf001):
    cleaned = catalog.cleaned_rows(spark, sf001)
    per_track = {r[0]: r[1] for r in cleaned.groupBy("track_id").count().collect()}
    for r in cleaning.holdout_overlap(spark, sf001).collect():
        assert r["main_rows"] >= 1 and r["holdout_rows"] >= 1
        assert r["main_rows"] + r["holdout_rows"] == per_track[r["track_id"]] >= 2


def test_append_new_artists_continues_ids_and_reruns_empty(spark, sf001, scratch):
    added = refresh.append_new_artists(spark, sf001, scratch).collect()
    existing = catalog.dim_artist_job(spark, sf001).count()
    assert [r["artist_id"] for r in sorted(added)] == list(range(existing + 1, existing + 1 + len(added)))
    stored = spark.read.parquet(f"{scratch}/artist")
    again = refresh.new_artist_rows(stored, refresh.track_refresh(spark, sf001))
    assert again.count() == 0


def test_incremental_load_rerun_adds_nothing(spark, sf001, scratch):
    first = dict(exports.catalog_incremental_load(spark, sf001, scratch).collect())
    assert first["track"] > 0
    tables = {n: f"{scratch}/{n}" for n in first}
    second = dict(exports.merge_export(spark, exports.export_text(spark, sf001), tables).collect())
    assert all(v == 0 for v in second.values())


def test_export_rows_and_quarantine_cover_records(spark, sf001):
    con = duck(sf001)
    records = con.execute("SELECT count(*) FROM export_text WHERE record_no > 0").fetchall()[0][0]
    good = exports.read_export_csv(spark, sf001).select("file_name", "record_no")
    bad = exports.quarantined(exports.export_text(spark, sf001))
    only_bad = bad.where(F.col("reason") != "bad_value").select("file_name", "record_no")
    assert good.count() + only_bad.count() == records
    assert good.intersect(only_bad).count() == 0
