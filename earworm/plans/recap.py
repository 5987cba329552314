"""The year in review of every listener, in SQL over a view of stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earworm.sources.tables import history_view

# One row per play: the copy loaded first.
PLAYS = """
SELECT listener_id, unique_id, copy.played_at, year(copy.played_at) AS year,
       copy.track_id, copy.track_name, copy.artists, copy.duration_ms
FROM (SELECT listener_id, unique_id, min(struct(
             upload_timestamp, batch_id, played_at, track_id, track_name, artists, duration_ms)) AS copy
      FROM {history} GROUP BY listener_id, unique_id)
"""

RECAP = """
WITH plays AS ({plays}),
tracks AS (
  SELECT listener_id, year, track_id, count(*) AS plays, sum(duration_ms) AS ms,
         min(struct(played_at, unique_id, track_name)).track_name AS track_name
  FROM plays GROUP BY listener_id, year, track_id),
first_years AS (
  SELECT *, min(year) OVER (PARTITION BY listener_id, track_id) = year AS is_new FROM tracks),
years AS (
  SELECT listener_id, year, sum(plays) AS plays, coalesce(sum(ms), 0) / 60000D AS minutes,
         count(*) AS distinct_tracks, count_if(is_new) AS new_tracks,
         min(struct(-plays AS behind, track_id, track_name)) AS top
  FROM first_years GROUP BY listener_id, year),
credits AS (
  SELECT listener_id, year, explode(array_distinct(filter(split(artists, ', ', -1), a -> a <> ''))) AS artist FROM plays),
artists AS (
  SELECT listener_id, year, min(struct(-plays AS behind, artist)) AS top
  FROM (SELECT listener_id, year, artist, count(*) AS plays FROM credits GROUP BY listener_id, year, artist)
  GROUP BY listener_id, year)
SELECT y.listener_id, y.year, y.plays, y.minutes, y.distinct_tracks, y.new_tracks,
       y.top.track_id AS top_track_id, y.top.track_name AS top_track_name, -y.top.behind AS top_track_plays,
       a.top.artist AS top_artist, coalesce(-a.top.behind, 0) AS top_artist_plays
FROM years y LEFT JOIN artists a ON y.listener_id <=> a.listener_id AND y.year <=> a.year
"""


def yearly_listener_recap(spark: SparkSession, folder: str) -> DataFrame:
    """Per listener and year: plays, minutes, tracks, discoveries, and the year's top track and artist.

    Each track is counted once per listener and year before anything is ranked, so a heavy
    listener's plays are spread over many tasks.
    """
    history = history_view(spark, folder)
    return spark.sql(RECAP.format(plays=PLAYS.format(history=history)))
