"""Fixed schemas of the landed responses, the history table and the summary.

Nothing is inferred: JSON bodies are decoded against these StructTypes and CSV
files are checked against the declared history columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve audio measures, in the order of the history table.
FEATURE_COLUMNS = [
    "danceability", "energy", "key", "loudness", "mode", "speechiness",
    "acousticness", "instrumentalness", "liveness", "valence", "tempo", "time_signature",
]

# Integer-valued measures; the rest are doubles.
INTEGER_FEATURES = {"key", "mode", "time_signature"}

# The 21 columns of a history batch, which is also the CSV header order.
HISTORY_COLUMNS = [
    "track_id", "track_name", "artists", "played_at", "duration_ms", "track_duration",
    "spotify_url", "upload_timestamp", "unique_id",
    "danceability", "energy", "key", "loudness", "mode", "speechiness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo", "time_signature",
]

# Columns a history row must carry (REQUIRED in the load schema).
REQUIRED_COLUMNS = ["track_id", "track_name", "artists", "played_at", "upload_timestamp", "unique_id"]


def _feature_type(name: str) -> T.DataType:
    return T.LongType() if name in INTEGER_FEATURES else T.DoubleType()


def _history_type(name: str) -> T.DataType:
    if name in ("played_at", "upload_timestamp"):
        return T.TimestampType()
    if name == "duration_ms":
        return T.LongType()
    if name in FEATURE_COLUMNS:
        return _feature_type(name)
    return T.StringType()


HISTORY = T.StructType([T.StructField(c, _history_type(c), True) for c in HISTORY_COLUMNS])

# Stored history: the 21 columns plus the listener, the loading run and the partition column.
STORED_HISTORY = T.StructType(
    HISTORY.fields
    + [
        T.StructField("listener_id", T.LongType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("ingest_date", T.DateType(), True),
    ]
)

# One recently-played response. played_at stays text: the play id is built from its spelling.
PLAY_ITEM = T.StructType([
    T.StructField("played_at", T.StringType()),
    T.StructField("track", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("artists", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
        T.StructField("external_urls", T.StructType([T.StructField("spotify", T.StringType())])),
    ])),
])

PAGE_ERROR = T.StructType([
    T.StructField("status", T.IntegerType()),
    T.StructField("message", T.StringType()),
])

PLAY_PAGE = T.StructType([
    T.StructField("items", T.ArrayType(PLAY_ITEM)),
    T.StructField("error", PAGE_ERROR),
    T.StructField("_corrupt_record", T.StringType()),
])

# Whole numbers may be delivered as 5 or 5.0, so all measures are decoded as doubles.
FEATURE_ENTRY = T.StructType(
    [T.StructField("id", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in FEATURE_COLUMNS]
)

FEATURE_PAGE = T.StructType([
    T.StructField("audio_features", T.ArrayType(FEATURE_ENTRY)),
    T.StructField("error", PAGE_ERROR),
    T.StructField("_corrupt_record", T.StringType()),
])

# The most-played summary table.
SUMMARY_COLUMNS = [
    "track_id", "times_played", "track_name", "artists", "spotify_url",
    "danceability", "energy", "valence",
]

# Columns of an enriched, typed batch of new plays (batch_page_id names the run).
BATCH_COLUMNS = ["listener_id", "batch_page_id"] + HISTORY_COLUMNS

# Start of history when a listener has none: 2024-08-02 00:00:00.010 UTC in epoch milliseconds.
DEFAULT_CURSOR_MS = 1722556800010

# Local time zone used to name landed batch files.
LANDING_TIME_ZONE = "America/Los_Angeles"

# Prefix of landed batch file names.
LANDING_PREFIX = "tracks"

# Page kinds of a landed response.
PAGE_KINDS = ("ok", "empty", "error", "malformed")

# Landed tables: one row per response or staged file.
PLAY_PAGES_TABLE = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("listener_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

FEATURE_PAGES_TABLE = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("for_page_id", T.LongType()),
    T.StructField("listener_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

STAGED_FILES_TABLE = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("listener_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("staged_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

LANDED_TABLES = {
    "play_pages": PLAY_PAGES_TABLE,
    "feature_pages": FEATURE_PAGES_TABLE,
    "staged_files": STAGED_FILES_TABLE,
}
