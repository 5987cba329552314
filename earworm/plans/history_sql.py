"""Reference SQL (DuckDB dialect) for the summary and history-check jobs.

History rows are numbered in scan order (``file_row_number``, each row's
position in append order), the last tie-break exactly as the jobs use it.
"""

# Attributes of each track's earliest row (played_at, unique_id, upload_timestamp, listener_id, batch_id, load order).
_FIRSTS = """
firsts AS (
  SELECT track_id,
    first(track_name ORDER BY played_at, unique_id, upload_timestamp, listener_id, batch_id, file_row_number) AS track_name,
    first(artists ORDER BY played_at, unique_id, upload_timestamp, listener_id, batch_id, file_row_number) AS artists,
    first(spotify_url ORDER BY played_at, unique_id, upload_timestamp, listener_id, batch_id, file_row_number) AS spotify_url,
    first(danceability ORDER BY played_at, unique_id, upload_timestamp, listener_id, batch_id, file_row_number) AS danceability,
    first(energy ORDER BY played_at, unique_id, upload_timestamp, listener_id, batch_id, file_row_number) AS energy,
    first(valence ORDER BY played_at, unique_id, upload_timestamp, listener_id, batch_id, file_row_number) AS valence
  FROM history GROUP BY track_id
)
"""

_NUMBERED = "SELECT *, row_number() OVER () AS file_row_number FROM play_history"

TRACK_PLAY_COUNTS_SQL = "WITH history AS (" + _NUMBERED + "), " + _FIRSTS + """
, counts AS (SELECT track_id, count(*) AS times_played FROM history GROUP BY 1)
SELECT c.track_id, c.times_played, f.track_name, f.artists, f.spotify_url, f.danceability, f.energy, f.valence
FROM counts c JOIN firsts f USING (track_id)
"""

SUMMARY_SQL = TRACK_PLAY_COUNTS_SQL + "ORDER BY c.times_played DESC, c.track_id LIMIT 10"

TOP_TRACKS_AS_OF_SQL = ("WITH history AS (SELECT * FROM (" + _NUMBERED + ") "
                        "WHERE upload_timestamp <= TIMESTAMPTZ '2024-12-01 00:00:00+00'), " + _FIRSTS + """
, counts AS (SELECT track_id, count(*) AS times_played FROM history GROUP BY 1)
SELECT c.track_id, c.times_played, f.track_name, f.artists, f.spotify_url, f.danceability, f.energy, f.valence
FROM counts c JOIN firsts f USING (track_id)
ORDER BY c.times_played DESC, c.track_id LIMIT 10
""")

TOP_TRACK_FEATURES_LONG_SQL = "WITH top AS (" + SUMMARY_SQL + """
), ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY times_played DESC, track_id) AS INTEGER) AS rank FROM top)
SELECT rank, track_id, 'danceability' AS feature, danceability AS value FROM ranked
UNION ALL SELECT rank, track_id, 'energy', energy FROM ranked
UNION ALL SELECT rank, track_id, 'valence', valence FROM ranked
"""

TOP_TRACKS_PER_LISTENER_SQL = """
SELECT listener_id, CAST(rank AS INTEGER) AS rank, track_id, times_played FROM (
  SELECT listener_id, track_id, count(*) AS times_played,
         row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, track_id) AS rank
  FROM play_history GROUP BY 1, 2) WHERE rank <= 10
"""

HISTORY_DUPLICATES_SQL = """
SELECT listener_id, unique_id, count(*) AS copies, count(DISTINCT batch_id) AS batches,
       count(DISTINCT (track_id, track_name, artists, played_at, duration_ms, track_duration, spotify_url,
                       upload_timestamp, unique_id, danceability, energy, key, loudness, mode, speechiness,
                       acousticness, instrumentalness, liveness, valence, tempo, time_signature, listener_id,
                       batch_id, ingest_date)) = 1 AS identical
FROM play_history GROUP BY 1, 2 HAVING count(*) >= 2
"""

COMPACT_HISTORY_SQL = """
SELECT * EXCLUDE (rn, file_row_number) FROM (
  SELECT *, row_number() OVER (PARTITION BY listener_id, unique_id
                               ORDER BY upload_timestamp, batch_id, played_at, file_row_number) AS rn
  FROM (""" + _NUMBERED + """)) WHERE rn = 1
"""

TRACK_ATTRIBUTE_DRIFT_SQL = """
SELECT track_id, count(DISTINCT track_name) AS names, count(DISTINCT artists) AS artist_strings,
       count(DISTINCT spotify_url) AS urls
FROM play_history GROUP BY 1
HAVING count(DISTINCT track_name) > 1 OR count(DISTINCT artists) > 1 OR count(DISTINCT spotify_url) > 1
"""

HISTORY_BATCH_STATS_SQL = """
SELECT batch_id, listener_id, upload_timestamp, CAST(upload_timestamp AS DATE) AS ingest_date, count(*) AS rows,
       count(DISTINCT unique_id) AS plays, max(played_at) AS latest_played_at, count(DISTINCT unique_id) >= 50 AS at_cap
FROM play_history GROUP BY 1, 2, 3
"""

BATCH_NAME_COLLISIONS_SQL = """
WITH batches AS (
  SELECT listener_id, batch_id,
         'tracks_' || strftime(timezone('America/Los_Angeles', max(played_at)), '%Y-%m-%d_%H-%M') || '.csv' AS file_name
  FROM play_history GROUP BY 1, 2
)
SELECT listener_id, file_name, count(*) AS batches, min(batch_id) AS first_batch_id
FROM batches GROUP BY 1, 2 HAVING count(*) >= 2
"""

FEATURE_COVERAGE_BY_DAY_SQL = """
SELECT ingest_date, count(*) AS rows, count(danceability) AS with_features, count(danceability) / count(*) AS share,
       count(DISTINCT CASE WHEN danceability IS NULL THEN track_id END) AS missing_tracks
FROM play_history GROUP BY 1
"""

INGEST_LAG_BY_DAY_SQL = """
WITH lags AS (SELECT ingest_date, (epoch_us(upload_timestamp) - epoch_us(played_at)) / 1e6 AS lag FROM play_history)
SELECT ingest_date, count(*) AS rows, avg(lag) AS mean_lag_s, max(lag) AS max_lag_s,
       count(*) FILTER (WHERE lag > 7200) AS late_rows
FROM lags GROUP BY 1
"""

EXPIRE_LANDED_FILES_SQL = """
SELECT file_id, file_name, staged_at,
       CASE WHEN staged_at <= TIMESTAMPTZ '2025-02-01 00:00:00+00' - INTERVAL 14 DAY THEN 'expired' ELSE 'kept' END AS status
FROM staged_files
"""

LISTENER_CURSORS_SQL = """
WITH hist AS (SELECT listener_id, epoch_ms(max(played_at)) AS cursor_ms FROM play_history GROUP BY 1),
everyone AS (SELECT listener_id FROM play_history UNION SELECT listener_id FROM play_pages)
SELECT e.listener_id, coalesce(h.cursor_ms, 1722556800010) AS cursor_ms, h.cursor_ms IS NOT NULL AS has_history
FROM everyone e LEFT JOIN hist h USING (listener_id)
"""
