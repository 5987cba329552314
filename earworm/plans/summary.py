"""Most-played summaries of the history table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earworm.operators import history as ops
from earworm.session import path_exists, scratch_path
from earworm.sinks.files import overwrite_table
from earworm.sources.tables import read_history, read_table

# Top tracks SQL: count all rows per track, attributes from the earliest row, top ten by count then id.
TOP_TRACKS_SQL = """
WITH history AS (
  SELECT *, row_number() OVER () AS file_row_number FROM play_history
), counts AS (
  SELECT track_id, count(*) AS times_played FROM history GROUP BY track_id
), firsts AS (
  SELECT track_id,
         first(track_name ORDER BY played_at, unique_id, upload_timestamp, listener_id, batch_id, file_row_number) AS track_name,
         first(artists ORDER BY played_at, unique_id, upload_timestamp, listener_id, batch_id, file_row_number) AS artists,
         first(spotify_url ORDER BY played_at, unique_id, upload_timestamp, listener_id, batch_id, file_row_number) AS spotify_url,
         first(danceability ORDER BY played_at, unique_id, upload_timestamp, listener_id, batch_id, file_row_number) AS danceability,
         first(energy ORDER BY played_at, unique_id, upload_timestamp, listener_id, batch_id, file_row_number) AS energy,
         first(valence ORDER BY played_at, unique_id, upload_timestamp, listener_id, batch_id, file_row_number) AS valence
  FROM history GROUP BY track_id
)
SELECT CAST(row_number() OVER (ORDER BY c.times_played DESC, c.track_id) AS INTEGER) AS rank,
       c.track_id, c.times_played, f.track_name, f.artists, f.spotify_url, f.danceability, f.energy, f.valence
FROM counts c JOIN firsts f USING (track_id)
ORDER BY c.times_played DESC, c.track_id
LIMIT 10
"""


def top_tracks(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most played tracks of all time, ranked; the flagship summary."""
    return ops.top_tracks(read_history(spark, folder), k, counts_source=read_table(spark, folder, "play_history"))


def track_play_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every track's stored play count with attributes from its earliest play."""
    return ops.track_play_counts(read_history(spark, folder))


def top_tracks_per_listener(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return ops.top_tracks_per_listener(read_history(spark, folder), k)


def top_track_features_long(spark: SparkSession, folder: str) -> DataFrame:
    """Danceability, energy and valence of the top ten in long form, for the feature chart."""
    return ops.top_track_features_long(ops.top_tracks(read_history(spark, folder), 10))


def top_tracks_as_of(spark: SparkSession, folder: str,
                     as_of: dt.datetime = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The top ten as the summary stood after loads up to ``as_of`` (upload_timestamp at or before it)."""
    history = read_history(spark, folder).where(F.col("upload_timestamp") <= F.lit(as_of))
    return ops.summary_rows(ops.top_tracks(history, 10))


def write_summary(summary: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the summary table whole."""
    overwrite_table(summary, path, fmt)


def refresh_top_tracks_summary(spark: SparkSession, folder: str, summary_path: str | None = None,
                               k: int = 10, fmt: str = "parquet", loaded: DataFrame | None = None) -> DataFrame:
    """Recompute the all-time top ten from history and replace the summary table.

    ``loaded`` holds what the load before this one added: if that is nothing, an existing
    summary stays as it is. The summary is written to ``summary_path`` (a fresh folder under the
    checkpoint root when not given) and read back.
    """
    path = summary_path or scratch_path(spark, "summary")
    if loaded is None or not path_exists(spark, path) or not loaded.isEmpty():
        write_summary(ops.summary_rows(ops.top_tracks(read_history(spark, folder), k)), path, fmt)
    return spark.read.format(fmt).load(path)
