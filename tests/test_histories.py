"""Track histories and song groups against plain Python, and audits over planted faults."""

from platter.operators.constraints import foreign_key_violations, unique_violations
from platter.plans.refresh import HISTORY_FIELDS, history_periods
from platter.sources.tables import track_refresh


def test_history_matches_replayed_observations(spark, sf0001):
    refresh = track_refresh(spark, sf0001)
    expected, by_track = set(), {}
    for r in {r["refresh_id"]: r for r in refresh.collect()}.values():
        by_track.setdefault(r["track_id"], []).append(r)
    for track, rows in by_track.items():
        state, at = dict.fromkeys(HISTORY_FIELDS), {}
        for r in sorted(rows, key=lambda r: (r["fetched_at"], r["refresh_id"])):
            state = {f: state[f] if r[f] is None else r[f] for f in HISTORY_FIELDS}
            at[r["fetched_at"]] = tuple(state.values())
        starts = [(t, s) for i, (t, s) in enumerate(at.items()) if i == 0 or s != list(at.values())[i - 1]]
        ends = [t for t, _ in starts[1:]] + [None]
        expected |= {(track, t, end, *s) for (t, s), end in zip(starts, ends)}
    got = [tuple(r) for r in history_periods(refresh).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_audits_report_planted_faults(spark):
    genre = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z")], "genre_id long, genre_name string")
    link = spark.createDataFrame([(1, "a"), (1, "a"), (9, "b")], "artist_id long, track_id string")
    artist = spark.createDataFrame([(1, "n")], "artist_id long, artist_name string")
    assert [r["rows"] for r in unique_violations(genre, "genre", ["genre_id"]).collect()] == [2]
    assert [r["key_value"] for r in unique_violations(link, "artist_track", ["artist_id", "track_id"]).collect()] == ["1|a"]
    assert [tuple(r) for r in foreign_key_violations(link, "artist_track", "artist_id", artist, "artist_id").collect()] == [("artist_track", "9", 1)]
