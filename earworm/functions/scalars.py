"""Scalar column functions: artist joining, durations, play ids, time zones, file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from earworm.schemas import LANDING_PREFIX, LANDING_TIME_ZONE

# Separator between artist names in the joined artists text.
ARTIST_SEPARATOR = ", "

# Characters removed from the played_at text to form a play id (Unicode-aware, like \W in Python 3).
NON_WORD = r"(?U)\W+"

# First calendar date in a file name.
DATE_IN_NAME = r"\d{4}-\d{2}-\d{2}"

# Spelling of a delivered play time: UTC, with or without a fraction.
PLAYED_AT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$"

# CSV timestamp spelling: date, time, optional fraction, numeric offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]xxx"


def join_artist_names(artists: Column) -> Column:
    """Join an array of ``{name}`` structs with ", " in source order; an empty array gives ''."""
    return F.array_join(F.transform(artists, lambda a: a["name"]), ARTIST_SEPARATOR)


def format_duration(ms: Column) -> Column:
    """Milliseconds as ``m:ss``: truncated, minutes uncapped (3725000 gives 62:05); null stays null."""
    minutes = F.floor(ms / 60000)
    seconds = F.pmod(F.floor(ms / 1000), F.lit(60))
    return F.when(ms.isNotNull(), F.format_string("%d:%02d", minutes, seconds))


def play_unique_id(track_id: Column, played_at_text: Column) -> Column:
    """Track id followed by the raw played_at text without non-word characters.

    The id depends on the spelling: ``05Z`` and ``05.000Z`` give different ids.
    Null when either part is null.
    """
    return F.concat(track_id, F.regexp_replace(played_at_text, NON_WORD, ""))


def parse_played_at(text: Column) -> Column:
    """ISO-8601 UTC text, with or without fractional seconds; null when unparsable."""
    return F.when(text.rlike(PLAYED_AT), F.try_to_timestamp(text))


def parse_csv_timestamp(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS[.ffffff]+00:00`` as a timestamp; null when it does not parse."""
    return F.when(F.endswith(text, F.lit("+00:00")), F.try_to_timestamp(text, F.lit(CSV_TIMESTAMP_FORMAT)))


def to_epoch_millis(ts: Column) -> Column:
    """Whole epoch milliseconds of a timestamp (sub-millisecond part truncated)."""
    return F.unix_millis(ts)


def to_local_timestamp(ts: Column, tz: str = LANDING_TIME_ZONE) -> Column:
    """UTC instant as the wall-clock time of ``tz``, daylight saving applied."""
    return F.from_utc_timestamp(ts, tz)


def local_time_text(ts: Column, tz: str = LANDING_TIME_ZONE) -> Column:
    """Wall-clock time of ``tz`` as ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(to_local_timestamp(ts, tz), "yyyy-MM-dd HH:mm:ss")


def batch_file_name(latest_played_at: Column, tz: str = LANDING_TIME_ZONE,
                    prefix: str = LANDING_PREFIX) -> Column:
    """``<prefix>_yyyy-MM-dd_HH-mm.csv`` from a batch's latest play in local time."""
    local = to_local_timestamp(latest_played_at, tz)
    return F.concat(F.lit(prefix + "_"), F.date_format(local, "yyyy-MM-dd_HH-mm"), F.lit(".csv"))


def dated_path(file_name: Column) -> Column:
    """``YYYY/MM/DD/<file_name>`` from the first date in the name; null without one."""
    day = F.regexp_substr(file_name, F.lit(DATE_IN_NAME))
    return F.concat(F.translate(day, "-", "/"), F.lit("/"), file_name)


def split_artists(artists: Column) -> Column:
    """Distinct non-empty pieces of the artists text split at every ', ' (untrimmed, exact)."""
    pieces = F.split(artists, ARTIST_SEPARATOR, -1)
    return F.array_distinct(F.filter(pieces, lambda p: p != F.lit("")))
