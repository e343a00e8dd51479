"""Reference SQL (DuckDB dialect) stating what the catalog queries return, used to check them.

Each text runs over the input tables registered as views named ``track_rows``,
``track_refresh`` and ``export_text``. The texts share common table expressions: ``cleaned``
(the cleaned rows), ``first_rows`` (first cleaned row per track), the six catalog tables and
``split`` (cleaned rows with the holdout flag). Performer names are matched with
``lower(strip_accents(...))`` after mapping ø to o, which agrees with Spark's primary-strength
collation on the letters that occur in the data.
"""

from __future__ import annotations

# Cells read as missing: the empty string and the default missing-value tokens.
_TOKENS = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)
_TEXT = ("track_id", "artists", "album_name", "track_name", "explicit", "track_genre")
_INTS = ("popularity", "duration_ms", "key", "mode", "time_signature")
_DOUBLES = (
    "danceability", "energy", "loudness", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo",
)
DATA = (
    "track_id, artists, album_name, track_name, popularity, duration_ms, explicit, danceability, energy, "
    "key, loudness, mode, speechiness, acousticness, instrumentalness, liveness, valence, tempo, "
    "time_signature, track_genre"
)
_WS = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]"


def _missing(c: str) -> str:
    if c in _TEXT:
        return f"({c} IS NULL OR {c} IN ({_TOKENS}))"
    if c in _DOUBLES:
        return f"({c} IS NULL OR isnan({c}))"
    return f"({c} IS NULL)"


ANY_MISSING = " OR ".join(_missing(c) for c in _TEXT + _INTS + _DOUBLES)


def _flag(c: str) -> str:
    key = f"lower(regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g'))"
    return (
        f"CASE WHEN {key} IN ('true','t','yes','y','1') THEN true "
        f"WHEN {key} IN ('false','f','no','n','0') THEN false END"
    )


def _pieces(c: str) -> str:
    return (
        f"list_filter(list_transform(string_split({c}, ';'), "
        f"lambda x: trim(regexp_replace(x, '{_WS}+', ' ', 'g'))), lambda x: x <> '')"
    )


def _name_key(c: str) -> str:
    return f"lower(strip_accents(replace(replace({c}, 'ø', 'o'), 'Ø', 'O')))"


_DATA_PARSED = DATA.replace("explicit,", f"{_flag('explicit')} AS explicit,")

CLEANED = f"""
present AS (SELECT * FROM track_rows WHERE NOT ({ANY_MISSING})),
parsed AS (SELECT row_ord, {_DATA_PARSED} FROM present),
cleaned AS (SELECT min(row_ord) AS row_ord, {DATA} FROM parsed GROUP BY ALL)
"""

CATALOG = f"""
{CLEANED},
first_rows AS (SELECT * FROM cleaned QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY row_ord) = 1),
genre AS (
  SELECT CAST(row_number() OVER (ORDER BY min(row_ord)) AS BIGINT) AS genre_id, track_genre AS genre_name
  FROM cleaned GROUP BY track_genre),
album AS (
  SELECT CAST(row_number() OVER (ORDER BY min(row_ord)) AS BIGINT) AS album_id, album_name
  FROM first_rows GROUP BY album_name),
pieces AS (SELECT track_id, unnest({_pieces('artists')}) AS piece FROM first_rows),
artist AS (
  SELECT CAST(row_number() OVER (ORDER BY artist_name) AS BIGINT) AS artist_id, artist_name
  FROM (SELECT min(piece) AS artist_name FROM (SELECT DISTINCT piece FROM pieces) GROUP BY {_name_key('piece')})),
track AS (
  SELECT f.track_id, substr(f.track_name, 1, 1000) AS track_name, popularity, duration_ms, explicit,
         danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness, liveness,
         valence, tempo, time_signature, g.genre_id, a.album_id
  FROM first_rows f LEFT JOIN genre g ON f.track_genre = g.genre_name LEFT JOIN album a ON f.album_name = a.album_name),
artist_track AS (
  SELECT DISTINCT a.artist_id, p.track_id FROM pieces p JOIN artist a ON {_name_key('p.piece')} = {_name_key('a.artist_name')}),
artist_album AS (
  SELECT DISTINCT lk.artist_id, t.album_id FROM artist_track lk JOIN track t USING (track_id) WHERE t.album_id IS NOT NULL)
"""

SPLIT = f"""
{CLEANED},
ranked AS (SELECT *, row_number() OVER (ORDER BY md5('42:' || CAST(row_ord AS VARCHAR)), row_ord) AS rn,
                  count(*) OVER () AS n FROM cleaned),
split AS (SELECT * EXCLUDE (rn, n), CASE WHEN rn <= round(0.2 * n) THEN 'holdout' ELSE 'main' END AS split FROM ranked)
"""

OBS = """
obs AS (SELECT * FROM track_refresh QUALIFY row_number() OVER (PARTITION BY refresh_id ORDER BY ingested_at) = 1)
"""

_FIRST_GENRE = "per_genre AS (SELECT * FROM cleaned QUALIFY row_number() OVER (PARTITION BY track_id, track_genre ORDER BY row_ord) = 1)"

_FEATURES = _DOUBLES

REFERENCE_SQL: dict[str, str] = {}

REFERENCE_SQL["preview_rows"] = "SELECT * FROM track_rows ORDER BY row_ord LIMIT 5"

REFERENCE_SQL["surrogate_keys"] = """
SELECT track_id, min(row_ord) AS first_row_ord,
       CAST(row_number() OVER (ORDER BY min(row_ord)) AS BIGINT) AS track_key
FROM track_rows WHERE track_id IS NOT NULL GROUP BY track_id
"""

REFERENCE_SQL["profile_shape"] = f"""
WITH {CLEANED},
c AS (SELECT count(*) AS n, count(DISTINCT track_id) AS t FROM cleaned)
SELECT 'raw' AS stage, CAST((SELECT count(*) FROM track_rows) AS BIGINT) AS row_count, 21 AS column_count
UNION ALL SELECT 'no_missing', CAST((SELECT count(*) FROM present) AS BIGINT), 20
UNION ALL SELECT 'cleaned', CAST(n AS BIGINT), 20 FROM c
UNION ALL SELECT 'tracks', CAST(t AS BIGINT), 20 FROM c
UNION ALL SELECT 'main', CAST(n - round(0.2 * n) AS BIGINT), 20 FROM c
UNION ALL SELECT 'holdout', CAST(round(0.2 * n) AS BIGINT), 20 FROM c
"""

REFERENCE_SQL["duplicate_report"] = f"""
WITH {CLEANED}
SELECT 'rows_with_missing' AS metric, CAST((SELECT count(*) FROM track_rows WHERE {ANY_MISSING}) AS BIGINT) AS value
UNION ALL SELECT 'exact_repeats', CAST((SELECT count(*) FROM parsed) - (SELECT count(*) FROM cleaned) AS BIGINT)
UNION ALL SELECT 'repeated_track_ids', CAST((SELECT count(*) - count(DISTINCT track_id) FROM cleaned) AS BIGINT)
UNION ALL SELECT 'distinct_track_ids', CAST((SELECT count(DISTINCT track_id) FROM cleaned) AS BIGINT)
"""

REFERENCE_SQL["exact_repeat_groups"] = f"""
WITH {CLEANED}
SELECT min(row_ord) AS first_row_ord, max(row_ord) AS last_row_ord, CAST(count(*) AS BIGINT) AS copies,
       any_value(track_id) AS track_id
FROM parsed GROUP BY {DATA} HAVING count(*) >= 2
"""

REFERENCE_SQL["clean_summary"] = f"""
WITH {CLEANED}
SELECT CAST(count(*) FILTER (WHERE contains(artists, ';')) AS BIGINT) AS multi_artist_rows,
       CAST(count(DISTINCT track_genre) AS BIGINT) AS distinct_genres,
       min(popularity) AS popularity_min, max(popularity) AS popularity_max,
       round(avg(popularity), 2) AS popularity_mean
FROM cleaned
"""

REFERENCE_SQL["top_genres_by_rows"] = f"""
WITH {CLEANED}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, track_genre) AS INTEGER) AS rank,
       track_genre AS genre_name, CAST(count(*) AS BIGINT) AS rows
FROM cleaned GROUP BY track_genre ORDER BY rank LIMIT 5
"""

REFERENCE_SQL["multi_artist_rows"] = f"""
WITH {CLEANED}
SELECT row_ord, track_id, artists,
       CAST(len(list_filter(list_transform(string_split(artists, ';'),
            lambda x: regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g')), lambda x: x <> '')) AS INTEGER) AS name_count
FROM cleaned WHERE contains(artists, ';')
"""

REFERENCE_SQL["null_token_cells"] = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS token, CAST(count(*) AS BIGINT) AS cells FROM track_rows "
    f"WHERE {c} IN ({_TOKENS}) GROUP BY {c}"
    for c in _TEXT
)

REFERENCE_SQL["parse_explicit_flags"] = f"""
SELECT explicit AS raw_value, {_flag('explicit')} AS parsed, CAST(count(*) AS BIGINT) AS rows
FROM track_rows GROUP BY explicit
"""

for _name, _table in (
    ("dim_genre", "genre"), ("dim_album", "album"), ("dim_artist", "artist"), ("fact_track", "track"),
    ("bridge_artist_track", "artist_track"), ("bridge_artist_album", "artist_album"),
):
    REFERENCE_SQL[_name] = f"WITH {CATALOG} SELECT * FROM {_table}"

REFERENCE_SQL["top_tracks"] = f"""
WITH {CATALOG}
SELECT t.track_name, a.artist_name, g.genre_name, t.popularity
FROM track t JOIN genre g USING (genre_id) JOIN artist_track lk USING (track_id) JOIN artist a USING (artist_id)
ORDER BY t.popularity DESC, t.track_id, a.artist_name LIMIT 5
"""

REFERENCE_SQL["load_catalog"] = f"""
WITH {CATALOG}
SELECT 'genre' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM genre
UNION ALL SELECT 'album', count(*) FROM album
UNION ALL SELECT 'artist', count(*) FROM artist
UNION ALL SELECT 'track', count(*) FROM track
UNION ALL SELECT 'artist_track', count(*) FROM artist_track
UNION ALL SELECT 'artist_album', count(*) FROM artist_album
"""

REFERENCE_SQL["artist_tokens"] = f"""
SELECT artist_name, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT DISTINCT row_ord, unnest({_pieces('artists')}) AS artist_name FROM track_rows
  WHERE artists IS NOT NULL AND artists NOT IN ('NA', 'N/A', 'None', 'null', 'NULL', 'NaN', 'nan'))
GROUP BY artist_name
"""

_COMPARED = sorted(c.strip() for c in DATA.split(",") if c.strip() not in ("track_id", "track_genre"))

REFERENCE_SQL["track_attribute_conflicts"] = f"""
WITH {CLEANED},
per AS (SELECT track_id, CAST(count(*) AS BIGINT) AS rows,
          list_filter([{", ".join(f"CASE WHEN count(DISTINCT {c}) > 1 THEN '{c}' END" for c in _COMPARED)}], lambda x: x IS NOT NULL) AS differing_columns
        FROM cleaned GROUP BY track_id)
SELECT * FROM per WHERE len(differing_columns) > 0
"""

REFERENCE_SQL["genre_top_tracks"] = f"""
WITH {CLEANED}, {_FIRST_GENRE}
SELECT track_genre AS genre_name, CAST(rank AS INTEGER) AS rank, track_id, track_name, popularity FROM (
  SELECT *, row_number() OVER (PARTITION BY track_genre ORDER BY popularity DESC, track_id) AS rank FROM per_genre)
WHERE rank <= 3
"""

REFERENCE_SQL["genre_popularity"] = f"""
WITH {CLEANED}, {_FIRST_GENRE},
g AS (SELECT track_genre AS genre_name, CAST(count(*) AS BIGINT) AS tracks, avg(popularity) AS mean_popularity,
        {", ".join(f"avg({f}) AS mean_{f}" for f in _FEATURES)}
      FROM per_genre GROUP BY track_genre)
SELECT CAST(row_number() OVER (ORDER BY round(mean_popularity, 6) DESC, genre_name) AS INTEGER) AS rank, *
FROM g ORDER BY rank LIMIT 10
"""

REFERENCE_SQL["explicit_share_by_genre"] = f"""
WITH {CLEANED}, {_FIRST_GENRE}
SELECT track_genre AS genre_name, CAST(count(explicit) AS BIGINT) AS tracks,
       CAST(count(*) FILTER (WHERE explicit) AS BIGINT) AS explicit_tracks,
       CASE WHEN count(explicit) > 0 THEN count(*) FILTER (WHERE explicit) / count(explicit) END AS explicit_share,
       avg(popularity) FILTER (WHERE explicit) AS mean_popularity_explicit,
       avg(popularity) FILTER (WHERE NOT explicit) AS mean_popularity_other
FROM per_genre GROUP BY track_genre
"""

REFERENCE_SQL["popularity_histogram"] = f"""
WITH {CATALOG}
SELECT CAST(floor(popularity / 10) * 10 AS INTEGER) AS band, CAST(count(*) AS BIGINT) AS tracks,
       count(*) / sum(count(*)) OVER () AS share
FROM track GROUP BY 1
"""

REFERENCE_SQL["feature_correlation"] = f"""
WITH {CATALOG}
{" UNION ALL ".join(
    f"SELECT '{f}' AS feature, CASE WHEN stddev_samp({f}) > 0 AND stddev_samp(popularity) > 0 "
    f"THEN covar_samp({f}, popularity) / (stddev_samp({f}) * stddev_samp(popularity)) END AS r, "
    f"CAST(count(*) AS BIGINT) AS n FROM track WHERE {f} IS NOT NULL AND popularity IS NOT NULL"
    for f in _FEATURES)}
"""

REFERENCE_SQL["explicit_popularity"] = f"""
WITH {CATALOG}
SELECT explicit, CAST(count(*) AS BIGINT) AS tracks, avg(popularity) AS mean_popularity,
       quantile_cont(popularity, 0.5) AS median_popularity, stddev_samp(popularity) AS stddev_popularity
FROM track WHERE explicit IS NOT NULL GROUP BY explicit
"""

_LONG = " UNION ALL ".join(
    f"SELECT track_genre AS genre_name, popularity, '{f}' AS feature, {f} AS value FROM per_genre" for f in _FEATURES
)

REFERENCE_SQL["genre_profile"] = f"""
WITH {CLEANED}, {_FIRST_GENRE}, long AS ({_LONG})
SELECT genre_name, feature, CAST(count(*) AS BIGINT) AS tracks, avg(value) AS mean,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75
FROM long GROUP BY genre_name, feature
"""

REFERENCE_SQL["genre_ideal_mix"] = f"""
WITH {CLEANED}, {_FIRST_GENRE}, long AS ({_LONG}),
th AS (SELECT track_genre AS genre_name, quantile_cont(popularity, 0.75) AS threshold FROM per_genre GROUP BY 1)
SELECT genre_name, feature, any_value(threshold) AS threshold,
       CAST(count(*) FILTER (WHERE popularity >= threshold) AS BIGINT) AS top_tracks,
       avg(value) FILTER (WHERE popularity >= threshold) AS mean_top, avg(value) AS mean_all
FROM long JOIN th USING (genre_name) GROUP BY genre_name, feature
"""

_BIN = "CAST(least(greatest(floor(4 * {c}) + 1, 1), 4) AS INTEGER)"

REFERENCE_SQL["feature_combinations"] = f"""
WITH {CATALOG},
cells AS (SELECT {_BIN.format(c='danceability')} AS danceability_bin, {_BIN.format(c='energy')} AS energy_bin,
                 {_BIN.format(c='valence')} AS valence_bin, CAST(count(*) AS BIGINT) AS tracks, avg(popularity) AS mean_popularity
          FROM track GROUP BY 1, 2, 3),
kept AS (SELECT * FROM cells WHERE tracks >= 0.01 * (SELECT count(*) FROM track))
SELECT CAST(row_number() OVER (ORDER BY round(mean_popularity, 6) DESC, danceability_bin, energy_bin, valence_bin) AS INTEGER) AS rank, *
FROM kept ORDER BY rank LIMIT 10
"""

REFERENCE_SQL["album_summary"] = f"""
WITH {CATALOG}
SELECT a.album_id, a.album_name, CAST(count(t.track_id) AS BIGINT) AS tracks,
       CAST(coalesce((SELECT count(*) FROM artist_album aa WHERE aa.album_id = a.album_id), 0) AS BIGINT) AS performers,
       avg(t.popularity) AS mean_popularity, CAST(sum(t.duration_ms) AS BIGINT) AS total_duration_ms
FROM album a LEFT JOIN track t USING (album_id) GROUP BY a.album_id, a.album_name
"""

REFERENCE_SQL["genre_cooccurrence"] = f"""
WITH {CLEANED}, p AS (SELECT DISTINCT track_id, track_genre FROM cleaned)
SELECT a.track_genre AS genre_a, b.track_genre AS genre_b, CAST(count(*) AS BIGINT) AS shared_tracks
FROM p a JOIN p b ON a.track_id = b.track_id AND a.track_genre < b.track_genre GROUP BY 1, 2
"""

REFERENCE_SQL["artist_collaboration_pairs"] = f"""
WITH {CATALOG}
SELECT a.artist_id AS artist_id_a, b.artist_id AS artist_id_b, CAST(count(*) AS BIGINT) AS shared_tracks
FROM artist_track a JOIN artist_track b ON a.track_id = b.track_id AND a.artist_id < b.artist_id GROUP BY 1, 2
"""

REFERENCE_SQL["artist_popularity_rank"] = f"""
WITH {CATALOG},
per AS (SELECT artist_id, CAST(count(*) AS BIGINT) AS tracks, avg(popularity) AS mean_popularity,
               max(popularity) AS max_popularity
        FROM artist_track JOIN track USING (track_id) GROUP BY artist_id HAVING count(*) >= 3)
SELECT artist_id, artist_name, tracks, mean_popularity, max_popularity,
       CAST(rank() OVER (ORDER BY round(mean_popularity, 6) DESC) AS INTEGER) AS rank
FROM per JOIN artist USING (artist_id)
"""

REFERENCE_SQL["artist_link_loss"] = f"""
WITH {CATALOG},
norm AS (SELECT track_id, CAST(count(*) AS BIGINT) AS links_normalized FROM artist_track GROUP BY track_id),
lit_pieces AS (SELECT track_id, unnest(list_filter(list_transform(string_split(artists, ';'),
                 lambda x: regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g')), lambda x: x <> '')) AS piece FROM first_rows),
lit AS (SELECT track_id, CAST(count(DISTINCT artist_id) AS BIGINT) AS links_literal
        FROM lit_pieces JOIN artist ON lower(piece) = lower(artist_name) GROUP BY track_id)
SELECT track_id, links_normalized, coalesce(links_literal, 0) AS links_literal
FROM norm LEFT JOIN lit USING (track_id) WHERE coalesce(links_literal, 0) < links_normalized
"""

REFERENCE_SQL["holdout_overlap"] = f"""
WITH {SPLIT}
SELECT track_id, CAST(count(*) FILTER (WHERE split = 'main') AS BIGINT) AS main_rows,
       CAST(count(*) FILTER (WHERE split = 'holdout') AS BIGINT) AS holdout_rows
FROM split GROUP BY track_id HAVING main_rows > 0 AND holdout_rows > 0
"""

REFERENCE_SQL["preprocess_tracks"] = f"WITH {SPLIT} SELECT * FROM split"

REFERENCE_SQL["sample_exact"] = f"WITH {SPLIT} SELECT row_ord, track_id FROM split WHERE split = 'holdout'"

REFERENCE_SQL["write_clean_csv"] = f"WITH {CLEANED} SELECT * FROM cleaned"

REFERENCE_SQL["audit_not_null"] = f"""
SELECT row_ord, column_name FROM (
  SELECT row_ord, 'track_id' AS column_name FROM track_rows WHERE {_missing('track_id')}
  UNION ALL SELECT row_ord, 'track_genre' FROM track_rows WHERE {_missing('track_genre')}
  UNION ALL SELECT row_ord, 'album_name' FROM track_rows WHERE {_missing('album_name')}
  UNION ALL SELECT row_ord, 'artists' FROM track_rows WHERE {_missing('artists')} OR len(list_filter(list_transform(
      string_split(artists, ';'), lambda x: regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g')), lambda x: x <> '')) = 0)
"""

REFERENCE_SQL["audit_max_length"] = f"""
WITH {CATALOG}
SELECT 'genre' AS table_name, 'genre_name' AS column_name, CAST(genre_id AS VARCHAR) AS row_key, CAST(length(genre_name) AS INTEGER) AS length FROM genre WHERE length(genre_name) > 100
UNION ALL SELECT 'album', 'album_name', CAST(album_id AS VARCHAR), length(album_name) FROM album WHERE length(album_name) > 500
UNION ALL SELECT 'artist', 'artist_name', CAST(artist_id AS VARCHAR), length(artist_name) FROM artist WHERE length(artist_name) > 500
UNION ALL SELECT 'track', 'track_id', track_id, length(track_id) FROM track WHERE length(track_id) > 50
UNION ALL SELECT 'track', 'track_name', track_id, length(track_name) FROM track WHERE length(track_name) > 1000
"""

REFERENCE_SQL["audit_foreign_keys"] = f"""
WITH {CATALOG}
SELECT 'track_refresh.track_id' AS child, track_id AS key_value, CAST(count(*) AS BIGINT) AS rows
FROM track_refresh WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT track_id FROM track) GROUP BY track_id
UNION ALL SELECT 'track.genre_id', CAST(genre_id AS VARCHAR), count(*) FROM track
  WHERE genre_id IS NOT NULL AND genre_id NOT IN (SELECT genre_id FROM genre) GROUP BY genre_id
UNION ALL SELECT 'track.album_id', CAST(album_id AS VARCHAR), count(*) FROM track
  WHERE album_id IS NOT NULL AND album_id NOT IN (SELECT album_id FROM album) GROUP BY album_id
"""

REFERENCE_SQL["audit_cardinality"] = f"""
WITH {CATALOG},
raw_pairs AS (SELECT DISTINCT track_genre AS p, track_id AS c FROM cleaned),
rels AS (
  SELECT 'genre-track' AS relationship, '1:M' AS declared, genre_id::VARCHAR AS p, track_id AS c FROM track WHERE genre_id IS NOT NULL
  UNION ALL SELECT 'album-track', '1:M', album_id::VARCHAR, track_id FROM track WHERE album_id IS NOT NULL
  UNION ALL SELECT 'artist-track', 'M:M', artist_id::VARCHAR, track_id FROM artist_track
  UNION ALL SELECT 'artist-album', 'M:M', artist_id::VARCHAR, album_id::VARCHAR FROM artist_album
  UNION ALL SELECT 'genre-track raw', '1:M', p, c FROM raw_pairs),
d AS (SELECT DISTINCT * FROM rels),
kids AS (SELECT relationship, max(n) AS max_children FROM (SELECT relationship, p, count(*) AS n FROM d GROUP BY 1, 2) GROUP BY 1),
pars AS (SELECT relationship, max(n) AS max_parents FROM (SELECT relationship, c, count(*) AS n FROM d GROUP BY 1, 2) GROUP BY 1)
SELECT relationship, any_value(declared) AS declared, CAST(any_value(max_children) AS BIGINT) AS max_children,
       CAST(any_value(max_parents) AS BIGINT) AS max_parents,
       any_value(declared) = 'M:M' OR any_value(max_parents) <= 1 AS conforms
FROM d JOIN kids USING (relationship) JOIN pars USING (relationship) GROUP BY relationship
"""

REFERENCE_SQL["popularity_movers"] = f"""
WITH {OBS},
o AS (SELECT * FROM obs WHERE popularity IS NOT NULL),
per AS (SELECT track_id, arg_min(popularity, (fetched_at, refresh_id)) AS first_popularity,
               arg_max(popularity, (fetched_at, refresh_id)) AS last_popularity, CAST(count(*) AS BIGINT) AS observations
        FROM o GROUP BY track_id HAVING count(*) >= 2)
SELECT CAST(row_number() OVER (ORDER BY abs(last_popularity - first_popularity) DESC, track_id) AS INTEGER) AS rank,
       track_id, first_popularity, last_popularity, CAST(last_popularity - first_popularity AS INTEGER) AS change, observations
FROM per ORDER BY rank LIMIT 20
"""

REFERENCE_SQL["refresh_lateness_report"] = f"""
WITH {OBS}
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, CAST(count(*) AS BIGINT) AS observations,
       CAST(count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(fetched_at) > 3600000000) AS BIGINT) AS late_observations,
       CAST(max(floor((epoch_us(ingested_at) - epoch_us(fetched_at)) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM obs GROUP BY 1
"""

REFERENCE_SQL["title_changes"] = f"""
WITH {CATALOG}, {OBS}
SELECT o.track_id, substr(o.track_name, 1, 1000) AS observed_title, any_value(t.track_name) AS catalog_title,
       min(o.fetched_at) AS first_seen, CAST(count(*) AS BIGINT) AS observations
FROM obs o JOIN track t USING (track_id)
WHERE o.track_name IS NOT NULL AND substr(o.track_name, 1, 1000) <> t.track_name GROUP BY 1, 2
"""

_STATE = """
state AS (
  SELECT track_id, max(fetched_at) AS last_fetched_at,
         arg_max(track_name, (fetched_at, refresh_id)) FILTER (WHERE track_name IS NOT NULL) AS track_name,
         arg_max(popularity, (fetched_at, refresh_id)) FILTER (WHERE popularity IS NOT NULL) AS popularity,
         arg_max(explicit, (fetched_at, refresh_id)) FILTER (WHERE explicit IS NOT NULL) AS explicit,
         arg_max(status, (fetched_at, refresh_id)) FILTER (WHERE status IS NOT NULL) AS status
  FROM obs_used GROUP BY track_id)
"""

_MERGED = """
SELECT coalesce(s.track_id, t.track_id) AS track_id, substr(coalesce(s.track_name, t.track_name), 1, 1000) AS track_name,
       coalesce(s.popularity, t.popularity) AS popularity, coalesce(s.explicit, t.explicit) AS explicit,
       s.last_fetched_at
FROM track t FULL OUTER JOIN state s USING (track_id)
WHERE coalesce(s.status, '') <> 'removed'
"""

REFERENCE_SQL["upsert_track_refresh"] = f"WITH {CATALOG}, {OBS}, obs_used AS (SELECT * FROM obs), {_STATE} {_MERGED}"
REFERENCE_SQL["resume_refresh_load"] = REFERENCE_SQL["upsert_track_refresh"]
REFERENCE_SQL["track_state_as_of"] = (
    f"WITH {CATALOG}, {OBS}, obs_used AS (SELECT * FROM obs WHERE fetched_at <= TIMESTAMPTZ '2026-03-31 23:59:59+00'), "
    f"{_STATE} {_MERGED}"
)

REFERENCE_SQL["stream_dedup_deliveries"] = f"WITH {OBS} SELECT * FROM obs"

REFERENCE_SQL["stream_latest_track_state"] = f"""
WITH {OBS}
SELECT track_id, refresh_id, fetched_at, popularity, track_name, explicit, status FROM obs
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC, refresh_id DESC) = 1
"""

REFERENCE_SQL["stream_removed_tracks"] = f"""
WITH {OBS},
latest AS (SELECT track_id, status, fetched_at FROM obs WHERE status IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC, refresh_id DESC) = 1)
SELECT track_id, fetched_at AS removed_at FROM latest WHERE status = 'removed'
"""

REFERENCE_SQL["stream_new_tracks"] = f"""
WITH {CATALOG}, {OBS}
SELECT track_id, min(fetched_at) AS first_fetched_at, CAST(count(*) AS BIGINT) AS observations,
       arg_max(track_name, (fetched_at, refresh_id)) FILTER (WHERE track_name IS NOT NULL) AS track_name
FROM obs WHERE track_id NOT IN (SELECT track_id FROM track) GROUP BY track_id
"""

REFERENCE_SQL["stream_daily_genre_popularity"] = f"""
WITH {CATALOG}, {OBS}
SELECT g.genre_name, date_trunc('day', timezone('UTC', o.fetched_at)) AS window_start,
       CAST(count(*) AS BIGINT) AS observations, avg(o.popularity) AS mean_popularity
FROM obs o JOIN track t USING (track_id) JOIN genre g USING (genre_id)
WHERE o.popularity IS NOT NULL GROUP BY 1, 2
"""

MAIN_SET_SQL = f"WITH {SPLIT} SELECT * EXCLUDE (split) FROM split WHERE split = 'main'"

REFERENCE_SQL["artist_genre_reach"] = f"""
WITH {CATALOG},
pg AS (SELECT lk.artist_id, g.genre_name, count(*) AS n
       FROM artist_track lk JOIN track t USING (track_id) JOIN genre g USING (genre_id) GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY n DESC, genre_name) AS rk FROM pg)
SELECT artist_id, a.artist_name, CAST(sum(n) AS BIGINT) AS tracks, CAST(count(*) AS BIGINT) AS genres,
       any_value(genre_name) FILTER (WHERE rk = 1) AS top_genre,
       max(n) FILTER (WHERE rk = 1) / sum(n) AS top_genre_share
FROM ranked JOIN artist a USING (artist_id) GROUP BY artist_id, a.artist_name
"""

REFERENCE_SQL["album_title_collisions"] = f"""
WITH {CATALOG},
leads AS (SELECT track_id, {_pieces('artists')}[1] AS lead FROM first_rows),
lead_ids AS (SELECT l.track_id, a.artist_id FROM leads l JOIN artist a ON {_name_key('l.lead')} = {_name_key('a.artist_name')}
             WHERE l.lead IS NOT NULL)
SELECT al.album_name, CAST(count(DISTINCT t.track_id) AS BIGINT) AS tracks,
       CAST(count(DISTINCT li.artist_id) AS BIGINT) AS lead_performers
FROM track t JOIN album al USING (album_id) LEFT JOIN lead_ids li USING (track_id)
GROUP BY al.album_name HAVING count(DISTINCT li.artist_id) >= 2
"""

REFERENCE_SQL["artist_spelling_variants"] = f"""
WITH {CATALOG},
sp AS (SELECT piece AS spelling, count(*) AS occurrences FROM pieces GROUP BY piece),
m AS (SELECT a.artist_id, a.artist_name, sp.spelling, sp.occurrences
      FROM sp JOIN artist a ON {_name_key('sp.spelling')} = {_name_key('a.artist_name')}),
multi AS (SELECT artist_id FROM m GROUP BY artist_id HAVING count(*) >= 2)
SELECT artist_name, spelling, CAST(occurrences AS BIGINT) AS occurrences,
       CASE WHEN spelling = artist_name THEN 'none' WHEN lower(spelling) = lower(artist_name) THEN 'case'
            ELSE 'accent' END AS differs_by
FROM m WHERE artist_id IN (SELECT artist_id FROM multi)
"""


def _text_key(c: str) -> str:
    return _name_key(f"rtrim({c})")


REFERENCE_SQL["audit_unique_keys"] = f"""
WITH {CATALOG}
SELECT 'genre' AS table_name, 'genre_id' AS key_columns, min(CAST(genre_id AS VARCHAR)) AS key_value,
       CAST(count(*) AS BIGINT) AS rows FROM genre GROUP BY genre_id HAVING count(*) > 1
UNION ALL SELECT 'genre', 'genre_name', min(genre_name), count(*) FROM genre GROUP BY {_text_key('genre_name')} HAVING count(*) > 1
UNION ALL SELECT 'album', 'album_id', min(CAST(album_id AS VARCHAR)), count(*) FROM album GROUP BY album_id HAVING count(*) > 1
UNION ALL SELECT 'artist', 'artist_id', min(CAST(artist_id AS VARCHAR)), count(*) FROM artist GROUP BY artist_id HAVING count(*) > 1
UNION ALL SELECT 'artist', 'artist_name', min(artist_name), count(*) FROM artist GROUP BY {_text_key('artist_name')} HAVING count(*) > 1
UNION ALL SELECT 'track', 'track_id', min(track_id), count(*) FROM track GROUP BY {_text_key('track_id')} HAVING count(*) > 1
UNION ALL SELECT 'artist_track', 'artist_id,track_id', min(CAST(artist_id AS VARCHAR) || '|' || track_id), count(*)
  FROM artist_track GROUP BY artist_id, {_text_key('track_id')} HAVING count(*) > 1
UNION ALL SELECT 'artist_album', 'artist_id,album_id', min(CAST(artist_id AS VARCHAR) || '|' || CAST(album_id AS VARCHAR)), count(*)
  FROM artist_album GROUP BY artist_id, album_id HAVING count(*) > 1
"""

_RAW_TYPES = {"row_ord": "bigint", **{c: "string" for c in _TEXT}, **{c: "int" for c in _INTS}, **{c: "double" for c in _DOUBLES}}
_RAW_ORDER = ["row_ord"] + [c.strip() for c in DATA.split(",")]

REFERENCE_SQL["explore_raw_export"] = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, '{_RAW_TYPES[c]}' AS data_type, "
    f"CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE {_missing(c)}) AS BIGINT) AS missing_count, "
    f"CAST(count(DISTINCT CASE WHEN NOT {_missing(c)} THEN {c} END) AS BIGINT) AS distinct_count FROM track_rows"
    for i, c in enumerate(_RAW_ORDER)
)

_MAIN_CATALOG = CATALOG.replace(CLEANED + ",", "").replace("FROM cleaned", "FROM main_rows")

REFERENCE_SQL["catalog_refresh"] = f"""
WITH {SPLIT},
main_rows AS (SELECT * EXCLUDE (split) FROM split WHERE split = 'main'),
{_MAIN_CATALOG}
SELECT 'main' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM main_rows
UNION ALL SELECT 'holdout', count(*) FROM split WHERE split = 'holdout'
UNION ALL SELECT 'genre', count(*) FROM genre
UNION ALL SELECT 'album', count(*) FROM album
UNION ALL SELECT 'artist', count(*) FROM artist
UNION ALL SELECT 'track', count(*) FROM track
UNION ALL SELECT 'artist_track', count(*) FROM artist_track
UNION ALL SELECT 'artist_album', count(*) FROM artist_album
"""

_FIELD = '"(?:[^"]|"")*"|[^,"]*'
_UNQUOTE = "lambda f: CASE WHEN starts_with(f, '\"') THEN replace(f[2:-2], '\"\"', '\"') ELSE f END"
_SPLIT = f"list_transform(regexp_extract_all(',' || {{t}}, ',({_FIELD})', 1), {_UNQUOTE})"


def _export_value(c: str) -> str:
    raw = f"fields[list_position(names, '{c}')]"
    present = f"CASE WHEN {raw} IN ({_TOKENS}) THEN NULL ELSE {raw} END"
    if c == "row_ord":
        return f"TRY_CAST({present} AS BIGINT) AS {c}"
    if c in _INTS:
        return f"TRY_CAST({present} AS INTEGER) AS {c}"
    if c in _DOUBLES:
        return f"TRY_CAST({present} AS DOUBLE) AS {c}"
    if c == "explicit":
        return f"{_flag(present)} AS {c}"
    return f"{present} AS {c}"


_EXPORT_PARSED = f"""
ex_hdr AS (SELECT file_name, list_transform({_SPLIT.format(t='text')},
          lambda x, i: CASE WHEN i = 1 THEN 'row_ord' ELSE replace(lower(x), ' ', '_') END) AS names
        FROM export_text WHERE record_no = 0),
ex_parsed AS (SELECT r.file_name, r.record_no, r.text, h.names,
             CASE WHEN regexp_full_match(r.text, '(?:{_FIELD})(?:,(?:{_FIELD}))*') THEN {_SPLIT.format(t='r.text')} END AS fields
           FROM export_text r JOIN ex_hdr h USING (file_name) WHERE r.record_no > 0),
ex_good AS (SELECT * FROM ex_parsed WHERE text <> '' AND fields IS NOT NULL AND len(fields) = len(names))
"""

REFERENCE_SQL["read_export_csv"] = f"""
WITH {_EXPORT_PARSED}
SELECT file_name, record_no, {", ".join(_export_value(c) for c in _RAW_ORDER)} FROM ex_good
"""


def _bad_value() -> str:
    tests = []
    for c in _RAW_ORDER:
        raw = f"fields[list_position(names, '{c}')]"
        present = f"(CASE WHEN {raw} IN ({_TOKENS}) THEN NULL ELSE {raw} END)"
        if c == "row_ord":
            tests.append(f"({present} IS NOT NULL AND TRY_CAST({present} AS BIGINT) IS NULL)")
        elif c in _INTS:
            tests.append(f"({present} IS NOT NULL AND TRY_CAST({present} AS INTEGER) IS NULL)")
        elif c in _DOUBLES:
            tests.append(f"({present} IS NOT NULL AND TRY_CAST({present} AS DOUBLE) IS NULL)")
        elif c == "explicit":
            tests.append(f"({present} IS NOT NULL AND ({_flag(present)}) IS NULL)")
    return " OR ".join(tests)


REFERENCE_SQL["quarantine_bad_records"] = f"""
WITH {_EXPORT_PARSED},
reasons AS (
  SELECT file_name, record_no,
         CASE WHEN text = '' THEN 'empty'
              WHEN fields IS NULL THEN 'bad_quoting'
              WHEN len(fields) <> len(names) THEN 'field_count'
              WHEN coalesce({_bad_value()}, false) THEN 'bad_value' END AS reason,
         text
  FROM ex_parsed)
SELECT * FROM reasons WHERE reason IS NOT NULL
"""

_DATA_COLS = [c.strip() for c in DATA.split(",")]
_EXPORT_CLEAN_MISSING = " OR ".join(
    [f"{c} IS NULL" for c in _DATA_COLS if c != "explicit"]
    + [f"isnan({c})" for c in _DOUBLES]
    + [f"raw_explicit IS NULL OR raw_explicit IN ({_TOKENS})"]
)

REFERENCE_SQL["export_changes"] = f"""
WITH {CLEANED},
first_rows AS (SELECT * FROM cleaned QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY row_ord) = 1),
{_EXPORT_PARSED},
typed AS (SELECT file_name, record_no, fields[list_position(names, 'explicit')] AS raw_explicit,
                 {", ".join(_export_value(c) for c in _RAW_ORDER)} FROM ex_good),
kept AS (SELECT min((file_name, record_no)) AS pos, {DATA} FROM typed WHERE NOT ({_EXPORT_CLEAN_MISSING}) GROUP BY ALL),
newest AS (SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY pos) = 1),
diffs AS (SELECT o.track_id, list_filter([{", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _COMPARED)}],
                                         lambda x: x IS NOT NULL) AS changed_columns
          FROM first_rows o JOIN newest n USING (track_id))
SELECT * FROM diffs WHERE len(changed_columns) > 0
"""

REFERENCE_SQL["append_new_artists"] = f"""
WITH {CATALOG},
cand AS (SELECT DISTINCT unnest({_pieces('artists')}) AS artist_name FROM track_refresh WHERE artists IS NOT NULL),
fresh AS (SELECT * FROM cand WHERE {_name_key('artist_name')} NOT IN (SELECT {_name_key('artist_name')} FROM artist)),
merged AS (SELECT min(artist_name) AS artist_name FROM fresh GROUP BY {_name_key('artist_name')})
SELECT CAST((SELECT max(artist_id) FROM artist) + row_number() OVER (ORDER BY artist_name) AS BIGINT) AS artist_id, artist_name
FROM merged
"""

REFERENCE_SQL["approx_top_artists"] = REFERENCE_SQL["artist_tokens"].replace(
    "SELECT artist_name, CAST(count(*) AS BIGINT) AS rows FROM (",
    "SELECT artist_name, CAST(count(*) AS BIGINT) AS est_rows FROM (",
).rstrip() + "\nORDER BY est_rows DESC, artist_name LIMIT 20\n"

# The registered hourly stream reads the table as one arrival batch, so no observation is late
# and, at the end of input, every hour holding observations is reported.
REFERENCE_SQL["stream_hourly_observations_watermarked"] = f"""
WITH {OBS}
SELECT date_trunc('hour', timezone('UTC', fetched_at)) AS window_start, CAST(count(*) AS BIGINT) AS observations
FROM obs GROUP BY 1
"""

# Rows appended when the export is merged into the catalog built from track_rows: values are
# compared as each dimension compares them, performers by their match key.
REFERENCE_SQL["catalog_incremental_load"] = f"""
WITH {CATALOG},
{_EXPORT_PARSED},
typed AS (SELECT file_name, record_no, fields[list_position(names, 'explicit')] AS raw_explicit,
                 {", ".join(_export_value(c) for c in _RAW_ORDER)} FROM ex_good),
kept AS (SELECT min((file_name, record_no)) AS pos, {DATA} FROM typed WHERE NOT ({_EXPORT_CLEAN_MISSING}) GROUP BY ALL),
nf AS (SELECT * FROM kept WHERE track_id NOT IN (SELECT track_id FROM track)
       QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY pos) = 1),
g_add AS (SELECT DISTINCT track_genre FROM kept WHERE track_genre NOT IN (SELECT genre_name FROM genre)),
a_add AS (SELECT DISTINCT album_name FROM nf WHERE album_name NOT IN (SELECT album_name FROM album)),
np AS (SELECT track_id, album_name, unnest({_pieces('artists')}) AS piece FROM nf),
ar_add AS (SELECT DISTINCT {_name_key('piece')} AS k FROM np
           WHERE {_name_key('piece')} NOT IN (SELECT {_name_key('artist_name')} FROM artist)),
at_add AS (SELECT DISTINCT {_name_key('piece')} AS k, track_id FROM np),
old_aa AS (SELECT DISTINCT {_name_key('ar.artist_name')} AS k, al.album_name
           FROM artist_album x JOIN artist ar USING (artist_id) JOIN album al USING (album_id)),
aa_add AS (SELECT DISTINCT {_name_key('piece')} AS k, album_name FROM np EXCEPT SELECT k, album_name FROM old_aa)
SELECT 'genre' AS table_name, CAST(count(*) AS BIGINT) AS rows_added FROM g_add
UNION ALL SELECT 'album', count(*) FROM a_add
UNION ALL SELECT 'artist', count(*) FROM ar_add
UNION ALL SELECT 'track', count(*) FROM nf
UNION ALL SELECT 'artist_track', count(*) FROM at_add
UNION ALL SELECT 'artist_album', count(*) FROM aa_add
"""

_LAST = "arg_max({c}, (fetched_at, refresh_id)) FILTER (WHERE {test}) AS {c}"
_SYNC_STATE = ", ".join(
    _LAST.format(c=c, test=f"len({_pieces('artists')}) > 0" if c == "artists" else f"{c} IS NOT NULL")
    for c in ("track_name", "popularity", "explicit", "album_name", "artists", "status")
)

# Every remaining track with the names behind its ids, after all observations.
REFERENCE_SQL["catalog_sync"] = f"""
WITH {CATALOG}, {OBS},
seen AS (SELECT track_id, {_SYNC_STATE} FROM obs GROUP BY track_id),
cand AS (SELECT DISTINCT unnest({_pieces('artists')}) AS artist_name FROM track_refresh WHERE artists IS NOT NULL),
added AS (SELECT min(artist_name) AS artist_name FROM cand
          WHERE {_name_key('artist_name')} NOT IN (SELECT {_name_key('artist_name')} FROM artist) GROUP BY {_name_key('artist_name')}),
performers AS (SELECT artist_name, {_name_key('artist_name')} AS k FROM (SELECT artist_name FROM artist UNION ALL SELECT artist_name FROM added)),
stored AS (SELECT t.*, album_name, genre_name, artists FROM track t LEFT JOIN album USING (album_id) LEFT JOIN genre USING (genre_id)
           LEFT JOIN (SELECT track_id, artists FROM first_rows) USING (track_id)),
merged AS (
  SELECT track_id, substr(coalesce(o.track_name, s.track_name), 1, 1000) AS track_name, coalesce(o.popularity, s.popularity) AS popularity,
         coalesce(o.explicit, s.explicit) AS explicit, coalesce(o.album_name, s.album_name) AS album_name, genre_name,
         coalesce(o.artists, s.artists) AS artists
  FROM stored s FULL JOIN seen o USING (track_id) WHERE coalesce(o.status, '') <> 'removed'),
credits AS (SELECT track_id, list_sort(list(DISTINCT artist_name)) AS artist_names
            FROM (SELECT track_id, unnest({_pieces('artists')}) AS piece FROM merged) JOIN performers ON {_name_key('piece')} = k GROUP BY track_id)
SELECT track_id, track_name, popularity, explicit, album_name, genre_name, coalesce(artist_names, []) AS artist_names
FROM merged LEFT JOIN credits USING (track_id)
"""

_LONG_TRACKS = " UNION ALL ".join(f"SELECT *, '{f}' AS feature, {f} AS value FROM sound" for f in _FEATURES)

REFERENCE_SQL["production_brief"] = f"""
WITH {CATALOG},
sound AS (SELECT genre_name, popularity, explicit, {", ".join(_FEATURES)} FROM track JOIN genre USING (genre_id)),
long AS ({_LONG_TRACKS}),
bound AS (SELECT genre_name, quantile_cont(popularity, 0.75) AS at_least FROM sound GROUP BY genre_name)
SELECT genre_name, feature, CAST(count(*) AS BIGINT) AS tracks, avg(popularity) AS mean_popularity,
       avg(popularity) FILTER (WHERE explicit) AS explicit_popularity, avg(popularity) FILTER (WHERE NOT explicit) AS other_popularity,
       CASE WHEN count(DISTINCT popularity) > 1 AND count(DISTINCT value) > 1 THEN round(corr(popularity, value), 6) END AS correlation,
       quantile_cont(value, 0.5) AS typical_value, avg(value) FILTER (WHERE popularity >= at_least) AS target_value
FROM long JOIN bound USING (genre_name) GROUP BY genre_name, feature
"""

REFERENCE_SQL["genre_trends"] = f"""
WITH {CATALOG}, {OBS},
months AS (SELECT m, row_number() OVER (ORDER BY m) AS no FROM
           (SELECT DISTINCT CAST(date_trunc('month', timezone('UTC', fetched_at)) AS DATE) AS m FROM obs)),
seen AS (SELECT m, track_id, arg_max(popularity, (fetched_at, refresh_id)) FILTER (WHERE popularity IS NOT NULL) AS p,
                arg_max(status, (fetched_at, refresh_id)) FILTER (WHERE status IS NOT NULL) AS status
         FROM months JOIN obs ON timezone('UTC', fetched_at) < m + INTERVAL 1 MONTH GROUP BY m, track_id),
sound AS (SELECT months.m AS month, no, genre_name, coalesce(p, popularity) AS popularity, {", ".join(_FEATURES)}
          FROM track JOIN genre USING (genre_id) CROSS JOIN months LEFT JOIN seen ON seen.m = months.m AND seen.track_id = track.track_id
          WHERE coalesce(status, '') <> 'removed'),
long AS ({_LONG_TRACKS}),
bound AS (SELECT month, genre_name, quantile_cont(popularity, 0.75) AS at_least, avg(popularity) AS mean_popularity,
                 CAST(count(*) AS BIGINT) AS tracks FROM sound GROUP BY month, genre_name),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY round(mean_popularity, 6) DESC) AS INTEGER) AS popularity_rank FROM bound),
aims AS (SELECT month, no, genre_name, feature, avg(value) FILTER (WHERE popularity >= at_least) AS target_value
         FROM long JOIN bound USING (month, genre_name) GROUP BY ALL)
SELECT a.month, a.genre_name, a.feature, tracks, r.mean_popularity, popularity_rank, a.target_value, b.target_value AS previous_value
FROM aims a JOIN ranked r ON r.month = a.month AND r.genre_name = a.genre_name LEFT JOIN aims b ON b.no = a.no - 1 AND b.genre_name = a.genre_name AND b.feature = a.feature
"""

# A track's place in the files is the place of its first cleaned row in export order.
REFERENCE_SQL["import_clean_csv"] = f"""
WITH {CATALOG},
numbered AS (SELECT track_id, row_number() OVER (ORDER BY row_ord) AS no FROM cleaned),
places AS (SELECT track_id, min(no) AS row_no FROM numbered GROUP BY track_id)
SELECT track_id, row_no, track_name, popularity, explicit, genre_id, album_id FROM track JOIN places USING (track_id)
"""
