"""Reference SQL (DuckDB dialect) stating what each listening job returns.

Used by the test suite to check the Spark jobs on the same Parquet tables,
registered as views under their table names. History rows are numbered in
scan order (``file_row_number``, the position in append order), the last
tie-break between copies, as in the jobs. Every statement starts from the
same de-duplicated plays: one row per (listener_id, unique_id), the copy loaded
first.
"""

# History reduced to the first-loaded copy of each play.
PLAYS = """
WITH plays AS (
  SELECT * EXCLUDE (rn, file_row_number) FROM (
    SELECT *, row_number() OVER (PARTITION BY listener_id, unique_id
                                 ORDER BY upload_timestamp, batch_id, file_row_number) AS rn
    FROM (SELECT *, row_number() OVER () AS file_row_number FROM play_history)) WHERE rn = 1
)
"""

# Artist credits: distinct non-empty pieces of the artists text split at ', '.
CREDITS = """
, credits AS (
  SELECT DISTINCT listener_id, unique_id, track_id, artist
  FROM (SELECT listener_id, unique_id, track_id, unnest(string_split(artists, ', ')) AS artist FROM plays)
  WHERE artist <> ''
)
"""

DAILY_ACTIVE_LISTENERS_SQL = PLAYS + """
SELECT CAST(played_at AS DATE) AS day, count(DISTINCT listener_id) AS listeners, count(*) AS plays,
       count(DISTINCT track_id) AS tracks
FROM plays GROUP BY 1
"""

LISTENER_DAILY_MINUTES_SQL = PLAYS + """
SELECT listener_id, CAST(played_at AS DATE) AS day, count(*) AS plays, count(DISTINCT track_id) AS distinct_tracks,
       coalesce(sum(duration_ms / 60000.0), 0.0) AS minutes
FROM plays GROUP BY 1, 2
"""

HOURLY_LISTENING_PROFILE_SQL = PLAYS + """
SELECT listener_id, CAST(isodow(played_at) AS INTEGER) AS day_of_week, CAST(hour(played_at) AS INTEGER) AS hour,
       count(*) AS plays
FROM plays GROUP BY 1, 2, 3
"""

LISTENER_ACTIVITY_SUMMARY_SQL = PLAYS + CREDITS + """
, main AS (
  SELECT listener_id, min(played_at) AS first_played_at, max(played_at) AS last_played_at, count(*) AS plays,
         count(DISTINCT track_id) AS distinct_tracks, count(DISTINCT CAST(played_at AS DATE)) AS active_days,
         coalesce(sum(duration_ms / 60000.0), 0.0) AS minutes
  FROM plays GROUP BY 1
), arts AS (SELECT listener_id, count(DISTINCT artist) AS distinct_artists FROM credits GROUP BY 1)
SELECT m.listener_id, first_played_at, last_played_at, plays, distinct_tracks,
       coalesce(distinct_artists, 0) AS distinct_artists, active_days, minutes
FROM main m LEFT JOIN arts a USING (listener_id)
"""

ARTIST_PLAY_COUNTS_SQL = PLAYS + CREDITS + """
SELECT artist, count(*) AS plays, count(DISTINCT listener_id) AS listeners, count(DISTINCT track_id) AS tracks
FROM credits GROUP BY 1
"""

TOP_ARTISTS_PER_LISTENER_SQL = PLAYS + CREDITS + """
SELECT listener_id, CAST(rank AS INTEGER) AS rank, artist, plays FROM (
  SELECT listener_id, artist, count(*) AS plays,
         row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, artist) AS rank
  FROM credits GROUP BY 1, 2) WHERE rank <= 5
"""

TRACK_FIRST_LAST_PLAY_SQL = PLAYS + """
SELECT track_id, min(played_at) AS first_played_at, max(played_at) AS last_played_at, count(*) AS plays,
       count(DISTINCT listener_id) AS listeners, count(DISTINCT CAST(played_at AS DATE)) AS active_days
FROM plays GROUP BY 1
"""

WEEKLY_TOP_TRACKS_SQL = PLAYS + """
SELECT week_start, CAST(rank AS INTEGER) AS rank, track_id, plays, listeners FROM (
  SELECT CAST(date_trunc('week', played_at) AS DATE) AS week_start, track_id, count(*) AS plays,
         count(DISTINCT listener_id) AS listeners,
         row_number() OVER (PARTITION BY CAST(date_trunc('week', played_at) AS DATE)
                            ORDER BY count(*) DESC, track_id) AS rank
  FROM plays GROUP BY 1, 2) WHERE rank <= 10
"""

MONTHLY_TOP_TRACKS_PER_LISTENER_SQL = PLAYS + """
SELECT listener_id, month, CAST(rank AS INTEGER) AS rank, track_id, plays FROM (
  SELECT listener_id, CAST(date_trunc('month', played_at) AS DATE) AS month, track_id, count(*) AS plays,
         row_number() OVER (PARTITION BY listener_id, CAST(date_trunc('month', played_at) AS DATE)
                            ORDER BY count(*) DESC, track_id) AS rank
  FROM plays GROUP BY 1, 2, 3) WHERE rank <= 5
"""

RISING_TRACKS_WEEK_OVER_WEEK_SQL = PLAYS + """
, weekly AS (
  SELECT CAST(date_trunc('week', played_at) AS DATE) AS week_start, track_id, count(*) AS plays FROM plays GROUP BY 1, 2
), joined AS (
  SELECT w.week_start, w.track_id, w.plays, coalesce(p.plays, 0) AS prev_plays, w.plays - coalesce(p.plays, 0) AS growth
  FROM weekly w LEFT JOIN weekly p ON p.track_id = w.track_id AND p.week_start = w.week_start - INTERVAL 7 DAY
)
SELECT week_start, CAST(rank AS INTEGER) AS rank, track_id, plays, prev_plays, growth FROM (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, track_id) AS rank
  FROM joined WHERE growth > 0) WHERE rank <= 10
"""

TOP_TRACKS_ROLLING_30D_SQL = PLAYS + """
, days AS (
  SELECT CAST(d AS DATE) AS day FROM (
    SELECT unnest(generate_series(min(CAST(played_at AS DATE)), max(CAST(played_at AS DATE)), INTERVAL 1 DAY)) AS d
    FROM plays)
), daily AS (SELECT CAST(played_at AS DATE) AS d, track_id, count(*) AS n FROM plays GROUP BY 1, 2),
win AS (
  SELECT days.day, daily.track_id, sum(daily.n) AS plays
  FROM days JOIN daily ON daily.d BETWEEN days.day - INTERVAL 29 DAY AND days.day
  GROUP BY 1, 2
)
SELECT day, CAST(rank AS INTEGER) AS rank, track_id, CAST(plays AS BIGINT) AS plays FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY plays DESC, track_id) AS rank FROM win) WHERE rank <= 10
"""

LISTENER_MONTHLY_RETENTION_SQL = PLAYS + """
, active AS (SELECT DISTINCT listener_id, CAST(date_trunc('month', played_at) AS DATE) AS month FROM plays),
cohorts AS (SELECT listener_id, min(month) AS cohort FROM active GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY 1),
last AS (SELECT max(month) AS last_month FROM active),
grid AS (
  SELECT cohort, cohort_size, unnest(range(0, datediff('month', cohort, (SELECT last_month FROM last)) + 1)) AS month_offset
  FROM sizes
),
counts AS (
  SELECT c.cohort, datediff('month', c.cohort, a.month) AS month_offset, count(*) AS active
  FROM active a JOIN cohorts c USING (listener_id) GROUP BY 1, 2
)
SELECT g.cohort, CAST(g.month_offset AS INTEGER) AS month_offset, g.cohort_size,
       coalesce(c.active, 0) AS active, coalesce(c.active, 0) / g.cohort_size AS rate
FROM grid g LEFT JOIN counts c ON c.cohort = g.cohort AND c.month_offset = g.month_offset
"""

LONGEST_DAILY_STREAKS_SQL = PLAYS + """
, days AS (SELECT DISTINCT listener_id, CAST(played_at AS DATE) AS day FROM plays),
isl AS (SELECT listener_id, day, day - CAST(row_number() OVER (PARTITION BY listener_id ORDER BY day) AS INTEGER) AS grp FROM days),
streaks AS (SELECT listener_id, grp, count(*) AS streak_days, min(day) AS streak_start FROM isl GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY streak_days DESC, streak_start) AS r,
                  sum(streak_days) OVER (PARTITION BY listener_id) AS active_days FROM streaks)
SELECT listener_id, streak_days, streak_start, CAST(active_days AS BIGINT) AS active_days FROM ranked WHERE r = 1
"""

NEW_TRACK_DISCOVERIES_SQL = PLAYS + """
, firsts AS (SELECT listener_id, track_id, CAST(date_trunc('month', min(played_at)) AS DATE) AS first_month
             FROM plays GROUP BY 1, 2),
monthly AS (SELECT listener_id, CAST(date_trunc('month', played_at) AS DATE) AS month, count(*) AS plays,
                   count(DISTINCT track_id) AS tracks FROM plays GROUP BY 1, 2),
news AS (SELECT listener_id, first_month AS month, count(*) AS new_tracks FROM firsts GROUP BY 1, 2)
SELECT m.listener_id, m.month, m.plays, coalesce(n.new_tracks, 0) AS new_tracks,
       coalesce(n.new_tracks, 0) / m.tracks AS new_track_share
FROM monthly m LEFT JOIN news n USING (listener_id, month)
"""

LISTENER_TRACK_AFFINITY_SQL = PLAYS + """
, counts AS (SELECT listener_id, track_id, count(*) AS n FROM plays GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY n DESC, track_id) AS r FROM counts)
SELECT listener_id, CAST(sum(n) AS BIGINT) AS plays, count(*) AS distinct_tracks, max(n) / sum(n) AS top1_share,
       sum(CASE WHEN r <= 10 THEN n END) / sum(n) AS top10_share
FROM ranked GROUP BY 1
"""

LISTENER_FEATURE_PROFILE_SQL = PLAYS + """
SELECT listener_id, count(*) AS plays, count(danceability) AS plays_with_features, avg(danceability) AS danceability,
       avg(energy) AS energy, avg(valence) AS valence, avg(tempo) AS tempo
FROM plays GROUP BY 1
"""

DAILY_MOOD_TREND_SQL = PLAYS + """
SELECT CAST(played_at AS DATE) AS day, count(*) AS plays, count(valence) AS with_features, avg(valence) AS valence,
       avg(energy) AS energy
FROM plays GROUP BY 1
"""

TEMPO_HISTOGRAM_SQL = PLAYS + """
SELECT CAST(floor(tempo / 10) * 10 AS DOUBLE) AS bucket, count(*) AS plays, count(DISTINCT track_id) AS tracks,
       count(DISTINCT listener_id) AS listeners
FROM plays GROUP BY 1
"""

LISTENING_SESSIONS_SQL = PLAYS + """
, ordered AS (
  SELECT *, lag(played_at) OVER (PARTITION BY listener_id ORDER BY played_at, unique_id) AS prev FROM plays
), flagged AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR played_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY listener_id ORDER BY played_at, unique_id ROWS UNBOUNDED PRECEDING) AS session_no
  FROM ordered
)
SELECT listener_id, CAST(session_no AS BIGINT) AS session_no, min(played_at) AS session_start,
       max(played_at) AS session_end, count(*) AS plays, count(DISTINCT track_id) AS distinct_tracks,
       coalesce(sum(duration_ms / 60000.0), 0.0) AS minutes
FROM flagged GROUP BY 1, 2
"""

REPEAT_RUNS_SQL = PLAYS + """
, ordered AS (
  SELECT *, lag(track_id) OVER (PARTITION BY listener_id ORDER BY played_at, unique_id) AS prev_track,
         row_number() OVER (PARTITION BY listener_id ORDER BY played_at, unique_id) AS pos FROM plays
), flagged AS (
  SELECT *, sum(CASE WHEN pos = 1 OR prev_track IS DISTINCT FROM track_id THEN 1 ELSE 0 END)
              OVER (PARTITION BY listener_id ORDER BY played_at, unique_id ROWS UNBOUNDED PRECEDING) AS run_no
  FROM ordered
)
SELECT listener_id, min(track_id) AS track_id, min(played_at) AS run_start, max(played_at) AS run_end,
       count(*) AS run_length
FROM flagged GROUP BY listener_id, run_no HAVING count(*) >= 2
"""

PLAYS_CUT_SHORT_SQL = PLAYS + """
, ordered AS (
  SELECT *, lead(played_at) OVER (PARTITION BY listener_id ORDER BY played_at, unique_id) AS next_at FROM plays
), diffs AS (
  SELECT *, epoch_ms(next_at) - epoch_ms(played_at) AS listened_ms FROM ordered
  WHERE next_at IS NOT NULL AND duration_ms IS NOT NULL
)
SELECT listener_id, unique_id, track_id, listened_ms, duration_ms, listened_ms / duration_ms AS share
FROM diffs WHERE listened_ms < duration_ms
"""
