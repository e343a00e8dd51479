"""Each query against its reference SQL (DuckDB) over the sf0.01 tables."""

import pytest

from platter.plans import analysis, briefs, catalog, cleaning, exports, loading, refresh, sync
from platter.plans.reference_sql import REFERENCE_SQL
from platter.streaming import jobs as streams
from tests.helpers import assert_same, duck

QUERIES = {
    "preview_rows": cleaning.preview_rows,
    "surrogate_keys": cleaning.surrogate_keys,
    "profile_shape": cleaning.profile_shape,
    "duplicate_report": cleaning.duplicate_report,
    "exact_repeat_groups": cleaning.exact_repeat_groups,
    "clean_summary": cleaning.clean_summary,
    "top_genres_by_rows": cleaning.top_genres_by_rows,
    "multi_artist_rows": cleaning.multi_artist_rows,
    "null_token_cells": cleaning.null_token_cells,
    "parse_explicit_flags": cleaning.parse_explicit_flags,
    "artist_tokens": cleaning.artist_tokens,
    "track_attribute_conflicts": cleaning.track_attribute_conflicts,
    "holdout_overlap": cleaning.holdout_overlap,
    "preprocess_tracks": cleaning.preprocess_tracks,
    "sample_exact": cleaning.sample_exact,
    "write_clean_csv": cleaning.write_clean_csv,
    "dim_genre": catalog.dim_genre_job,
    "dim_album": catalog.dim_album_job,
    "dim_artist": catalog.dim_artist_job,
    "fact_track": catalog.fact_track_job,
    "bridge_artist_track": catalog.bridge_artist_track_job,
    "bridge_artist_album": catalog.bridge_artist_album_job,
    "top_tracks": catalog.top_tracks,
    "load_catalog": loading.load_catalog,
    "import_clean_csv": loading.import_clean_csv,
    "audit_not_null": loading.audit_not_null,
    "audit_max_length": loading.audit_max_length,
    "audit_foreign_keys": loading.audit_foreign_keys,
    "audit_cardinality": loading.audit_cardinality,
    "genre_top_tracks": analysis.genre_top_tracks,
    "genre_popularity": analysis.genre_popularity,
    "explicit_share_by_genre": analysis.explicit_share_by_genre,
    "popularity_histogram": analysis.popularity_histogram,
    "feature_correlation": analysis.feature_correlation,
    "explicit_popularity": analysis.explicit_popularity,
    "genre_profile": analysis.genre_profile,
    "genre_ideal_mix": analysis.genre_ideal_mix,
    "feature_combinations": analysis.feature_combinations,
    "album_summary": analysis.album_summary,
    "genre_cooccurrence": analysis.genre_cooccurrence,
    "artist_collaboration_pairs": analysis.artist_collaboration_pairs,
    "artist_popularity_rank": analysis.artist_popularity_rank,
    "artist_link_loss": analysis.artist_link_loss,
    "artist_genre_reach": analysis.artist_genre_reach,
    "album_title_collisions": analysis.album_title_collisions,
    "artist_spelling_variants": analysis.artist_spelling_variants,
    "audit_unique_keys": loading.audit_unique_keys,
    "explore_raw_export": cleaning.explore_raw_export,
    "catalog_refresh": loading.catalog_refresh,
    "read_export_csv": exports.read_export_csv,
    "quarantine_bad_records": exports.quarantine_bad_records,
    "export_changes": exports.export_changes,
    "append_new_artists": refresh.append_new_artists,
    "approx_top_artists": cleaning.approx_top_artists,
    "catalog_incremental_load": exports.catalog_incremental_load,
    "stream_hourly_observations_watermarked": streams.stream_hourly_observations_watermarked,
    "popularity_movers": refresh.popularity_movers,
    "refresh_lateness_report": refresh.refresh_lateness_report,
    "title_changes": refresh.title_changes,
    "upsert_track_refresh": refresh.upsert_track_refresh,
    "track_state_as_of": refresh.track_state_as_of,
    "catalog_sync": sync.catalog_sync,
    "production_brief": briefs.production_brief,
    "genre_trends": briefs.genre_trends,
    "resume_refresh_load": refresh.resume_refresh_load,
    "stream_dedup_deliveries": streams.stream_dedup_deliveries,
    "stream_latest_track_state": streams.stream_latest_track_state,
    "stream_removed_tracks": streams.stream_removed_tracks,
    "stream_new_tracks": streams.stream_new_tracks,
    "stream_daily_genre_popularity": streams.stream_daily_genre_popularity,
}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_every_reference_text_has_a_query():
    assert set(REFERENCE_SQL) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, sf001, con, name):
    assert_same(QUERIES[name](spark, sf001), con, REFERENCE_SQL[name])
