"""Physical plans: no Cartesian products or row-at-a-time Python, pruned scans, partial top-k."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from platter.plans import analysis, catalog, cleaning, loading, refresh
from platter.plans.catalog import clean_rows
from platter.sources.tables import track_rows


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [catalog.top_tracks, analysis.genre_profile, analysis.artist_popularity_rank, loading.audit_unique_keys,
     refresh.track_state_as_of, cleaning.explore_raw_export, analysis.genre_top_tracks,
     analysis.feature_combinations, loading.audit_cardinality, analysis.popularity_histogram],
)
def test_no_cartesian_or_python_rows(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan


def test_top_k_is_take_ordered(spark, sf0001):
    assert "TakeOrderedAndProject" in plan_of(catalog.top_tracks(spark, sf0001))


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    text = plan_of(refresh.popularity_movers(spark, sf0001))
    read = text.split("ReadSchema: ")[1].split("\n")[0]
    assert read == "struct<refresh_id:bigint,track_id:string,fetched_at:timestamp,popularity:int>"
    assert "IsNotNull(popularity)" in text.split("PushedFilters: ")[1].split("\n")[0]


def test_per_genre_top_n_limits_before_shuffle(spark, sf0001):
    df = analysis.genre_top_tracks(spark, sf0001)
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def test_cleaned_rows_and_their_place_per_track_share_one_shuffle(spark, sf0001):
    place = F.row_number().over(Window.partitionBy("track_id").orderBy("row_ord"))
    rows = clean_rows(track_rows(spark, sf0001)).withColumn("place", place)
    assert plan_of(rows).count("Exchange hashpartitioning") == 1
