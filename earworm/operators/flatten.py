"""Flattening decoded responses into plays and per-track audio features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earworm.functions import (
    format_duration,
    join_artist_names,
    parse_played_at,
    play_unique_id,
)
from earworm.schemas import FEATURE_COLUMNS, INTEGER_FEATURES
from earworm.sources.pages import decode_feature_pages, decode_play_pages

PLAY_COLUMNS = [
    "page_id", "position", "listener_id", "played_at_text", "track_id", "track_name", "artists",
    "played_at", "duration_ms", "track_duration", "spotify_url", "unique_id",
]


def flatten_plays(play_pages: DataFrame, keep: tuple[str, ...] = ("fetched_at",)) -> DataFrame:
    """One row per item of every ok play page; see ``flatten_decoded``."""
    return flatten_decoded(decode_play_pages(play_pages), keep)


def flatten_decoded(decoded: DataFrame, keep: tuple[str, ...] = ("fetched_at",)) -> DataFrame:
    """One row per item of every ok page that ``decode_play_pages`` decoded, redelivered copies included.

    ``position`` is the 0-based index in ``items``. Strings are kept byte for
    byte; ``played_at`` parses the raw text as UTC; ``unique_id`` is built from
    the raw text. An item whose track is null gives null track fields. Columns
    named in ``keep`` (for example ``fetched_at``) are carried along.
    """
    decoded = decoded.where(F.col("kind") == "ok")
    extra = [c for c in keep if c in decoded.columns]
    exploded = decoded.select("page_id", "listener_id", *extra,
                              F.posexplode("items").alias("position", "item"))
    track = F.col("item.track")
    text = F.col("item.played_at")
    return exploded.select(
        "page_id",
        F.col("position").cast("int").alias("position"),
        "listener_id",
        text.alias("played_at_text"),
        track["id"].alias("track_id"),
        track["name"].alias("track_name"),
        join_artist_names(track["artists"]).alias("artists"),
        parse_played_at(text).alias("played_at"),
        track["duration_ms"].alias("duration_ms"),
        format_duration(track["duration_ms"]).alias("track_duration"),
        track["external_urls"]["spotify"].alias("spotify_url"),
        play_unique_id(track["id"], text).alias("unique_id"),
        track.isNotNull().alias("has_track"),
        *extra,
    )


def feature_entries(feature_pages: DataFrame) -> DataFrame:
    """Every non-null entry with a non-null id of every ok feature page, with its page and position."""
    decoded = decode_feature_pages(feature_pages).where(F.col("ok"))
    exploded = decoded.select("page_id", "fetched_at",
                              F.posexplode("audio_features").alias("position", "entry"))
    return exploded.where(F.col("entry").isNotNull() & F.col("entry.id").isNotNull()).select(
        "page_id", "fetched_at", "position",
        F.col("entry.id").alias("track_id"),
        *[F.col("entry")[c].cast("bigint" if c in INTEGER_FEATURES else "double").alias(c) for c in FEATURE_COLUMNS],
    )


def flatten_features(feature_pages: DataFrame) -> DataFrame:
    """One feature row per track: the entry from the latest (fetched_at, page_id) page; first entry within a page.

    A grouped ``max_by`` rather than a window: popular tracks appear on most
    pages, and partial aggregation keeps a hot track from landing whole in one task.
    """
    entries = feature_entries(feature_pages)
    order = F.struct(F.col("fetched_at"), F.col("page_id"), (-F.col("position")).alias("neg_pos"))
    measures = F.struct(*[F.col(c) for c in FEATURE_COLUMNS])
    picked = entries.groupBy("track_id").agg(F.max_by(measures, order).alias("m"))
    return picked.select("track_id", *[F.col("m")[c].alias(c) for c in FEATURE_COLUMNS])


def feature_conflicts(feature_pages: DataFrame) -> DataFrame:
    """Tracks whose landed entries disagree in any of the 12 measures.

    ``versions`` counts distinct 12-measure tuples, ``pages`` the distinct ok pages holding an entry.
    """
    entries = feature_entries(feature_pages)
    tuples = F.struct(*[F.col(c) for c in FEATURE_COLUMNS])
    per_track = entries.groupBy("track_id").agg(
        F.count_distinct(tuples).alias("versions"),
        F.count_distinct("page_id").alias("pages"),
    )
    return per_track.where(F.col("versions") > 1)


def lookup_id_lists(plays: DataFrame, chunk_size: int = 50) -> DataFrame:
    """Per page: distinct track ids in first-played order, comma-joined, in chunks of ``chunk_size``.

    The order key is each id's earliest played_at within the page, ties by id;
    ranks come from a window over one page's distinct ids (at most one page of items).
    """
    firsts = (plays.where(F.col("track_id").isNotNull())
              .groupBy("page_id", "track_id")
              .agg(F.min("played_at").alias("first_played")))
    w = Window.partitionBy("page_id").orderBy(F.col("first_played").asc_nulls_last(), "track_id")
    ranked = firsts.withColumn("idx", F.row_number().over(w) - 1)
    chunked = ranked.withColumn("chunk", F.floor(F.col("idx") / chunk_size).cast("int"))
    return (chunked.groupBy("page_id", "chunk")
            .agg(F.sort_array(F.collect_list(F.struct("idx", "track_id"))).alias("ids"))
            .select("page_id", "chunk",
                    F.array_join(F.transform("ids", lambda s: s["track_id"]), ",").alias("track_ids"),
                    F.size("ids").cast("int").alias("n_ids")))
