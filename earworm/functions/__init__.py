"""Column expressions used across jobs. All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from earworm.functions.scalars import (
    batch_file_name,
    dated_path,
    format_duration,
    join_artist_names,
    local_time_text,
    parse_csv_timestamp,
    parse_played_at,
    play_unique_id,
    split_artists,
    to_epoch_millis,
    to_local_timestamp,
)

__all__ = [
    "batch_file_name",
    "dated_path",
    "format_duration",
    "join_artist_names",
    "local_time_text",
    "parse_csv_timestamp",
    "parse_played_at",
    "play_unique_id",
    "split_artists",
    "to_epoch_millis",
    "to_local_timestamp",
]
