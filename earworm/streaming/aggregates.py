"""Streams of landed play responses maintained as running results.

Play-level streams share one shape: pages are flattened (stateless), valid
plays keyed by (listener_id, unique_id) pass a streaming ``dropDuplicates``
whose keys live in the checkpointed state store (no watermark: a play counts
however late it arrives, so a redelivered page adds nothing), and each
micro-batch's first-seen plays are written under their own ``batch``
partition. The results are aggregates over those distinct plays.

The page-kind monitor is a plain streaming aggregation in complete mode; each
trigger replaces its small result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earworm.operators import flatten, ingest
from earworm.operators.sequence import running_count, with_neighbours
from earworm.session import scratch_path
from earworm.sinks.files import overwrite_table
from earworm.sources.pages import decode_play_pages
from earworm.streaming.runner import read_epochs, run_available, table_stream, write_epoch

PLAY_SCHEMA = T.StructType([
    T.StructField("listener_id", T.LongType()),
    T.StructField("unique_id", T.StringType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("played_at", T.TimestampType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])


def distinct_play_stream(pages: DataFrame) -> DataFrame:
    """Streaming distinct plays: items with non-null track, id and played_at of ok pages, first sighting only."""
    plays = ingest.landed_plays(flatten.flatten_plays(pages))
    plays = plays.where(F.col("track_id").isNotNull() & F.col("played_at").isNotNull())
    return (plays.select(*[f.name for f in PLAY_SCHEMA.fields])
            .dropDuplicates(["listener_id", "unique_id"]))


def collect_distinct_plays(spark: SparkSession, folder: str, run_folder: str | None = None,
                           landing: str | None = None, max_files_per_trigger: int | None = None) -> str:
    """Run the distinct-play stream over everything landed; returns the run folder holding ``plays/``."""
    out = (run_folder or scratch_path(spark, "play_stream")).rstrip("/")

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, f"{out}/plays", epoch)

    stream = distinct_play_stream(table_stream(spark, landing or folder, "play_pages", max_files_per_trigger))
    run_available(stream, handle, f"{out}/checkpoint")
    return out


def streamed_plays(spark: SparkSession, run_folder: str) -> DataFrame:
    return read_epochs(spark, f"{run_folder}/plays", PLAY_SCHEMA)


def stream_track_counts(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Running plays and distinct listeners per track over the stream of landed responses."""
    plays = streamed_plays(spark, collect_distinct_plays(spark, folder, run_folder))
    return plays.groupBy("track_id").agg(F.count(F.lit(1)).alias("plays"),
                                         F.count_distinct("listener_id").alias("listeners"))


def stream_hourly_listener_counts(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Each listener's plays and distinct tracks per one-hour tumbling window of play time."""
    plays = streamed_plays(spark, collect_distinct_plays(spark, folder, run_folder))
    grouped = plays.groupBy("listener_id", F.window("played_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("track_id").alias("distinct_tracks"))
    return grouped.select("listener_id", F.col("w.start").alias("window_start"), "plays", "distinct_tracks")


def stream_listening_sessions(spark: SparkSession, folder: str, run_folder: str | None = None,
                              gap_minutes: int = 30) -> DataFrame:
    """Sessions over the streamed distinct plays, closed after more than 30 minutes of silence.

    A late play can join or split sessions, so sessions are derived from the
    accumulated distinct plays with the bucketed sequence operators.
    """
    plays = streamed_plays(spark, collect_distinct_plays(spark, folder, run_folder))
    seq = with_neighbours(plays, carry=("played_at",))
    gap_us = gap_minutes * 60 * 1_000_000
    starts = ~F.col("has_prev") | ((F.unix_micros("played_at") - F.unix_micros("prev_played_at")) > F.lit(gap_us))
    numbered = running_count(seq.withColumn("_start", starts), "_start", "session_no")
    return numbered.groupBy("listener_id", "session_no").agg(
        F.min("played_at").alias("session_start"), F.max("played_at").alias("session_end"),
        F.count(F.lit(1)).alias("plays"), F.count_distinct("track_id").alias("distinct_tracks"),
    ).select("listener_id", "session_start", "session_end", "plays", "distinct_tracks")


def stream_page_kind_counts(spark: SparkSession, folder: str, run_folder: str | None = None,
                            landing: str | None = None) -> DataFrame:
    """Landed play responses per hour of arrival and kind, with items received (complete-mode aggregate)."""
    out = (run_folder or scratch_path(spark, "page_kinds_stream")).rstrip("/")
    pages = decode_play_pages(table_stream(spark, landing or folder, "play_pages"))
    counts = pages.groupBy(F.date_trunc("hour", "fetched_at").alias("hour"), "kind").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.coalesce(F.when(F.col("kind").isin("ok", "empty"), F.col("item_count")), F.lit(0))
              .cast("long")).alias("items"))

    def handle(batch: DataFrame, epoch: int) -> None:
        overwrite_table(batch, f"{out}/result")

    run_available(counts, handle, f"{out}/checkpoint", output_mode="complete")
    return spark.read.parquet(f"{out}/result")
