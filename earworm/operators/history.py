"""Operators over the stored play history: de-duplication, counts and top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Attributes of a track shown in the summary, taken together from one row.
TRACK_ATTRIBUTES = ["track_name", "artists", "spotify_url", "danceability", "energy", "valence"]

# Total order of history rows used to pick a track's earliest row (load order last).
EARLIEST_ROW_ORDER = ["played_at", "unique_id", "upload_timestamp", "listener_id", "batch_id",
                      "_load_file", "_load_row"]

# Order of the copies of one play: the copy loaded first wins.
FIRST_LOADED_ORDER = ["upload_timestamp", "batch_id", "_load_file", "_load_row"]


def first_loaded(history: DataFrame, keys: tuple[str, ...] = ("listener_id", "unique_id"),
                 order: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the first under ``order`` (default: the copy loaded first).

    First loaded means earliest upload_timestamp, then lowest batch_id, then
    position in append order. Copies of one play are few, so the window's
    groups stay small; Spark inserts a partial group limit ahead of the
    shuffle, which drops map-side copies before they move.
    """
    cols = [c for c in (order or FIRST_LOADED_ORDER) if c in history.columns]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in cols])
    return history.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def canonical_plays(history: DataFrame) -> DataFrame:
    """One row per (listener_id, unique_id): the copy loaded first."""
    return first_loaded(history)


def _earliest_struct(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def track_play_counts(history: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per track (and ``by`` keys): rows played, and the six attributes of its earliest row.

    Earliest is by played_at, then unique_id, upload_timestamp, listener_id,
    batch_id; nulls in the attributes are kept. One grouped aggregation with
    partial (map-side) combining, so a track holding a large share of all plays
    is reduced inside each map task before the shuffle.
    """
    keys = [*by, "track_id"]
    order = [c for c in EARLIEST_ROW_ORDER if c in history.columns]
    agg = history.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("times_played"),
        F.min_by(_earliest_struct(TRACK_ATTRIBUTES), _earliest_struct(order)).alias("a"),
    )
    return agg.select(*keys, "times_played", *[F.col("a")[c].alias(c) for c in TRACK_ATTRIBUTES])


def top_k(df: DataFrame, k: int, order: list[Column], by: tuple[str, ...] = (),
          rank_col: str = "rank") -> DataFrame:
    """Keep the ``k`` first rows per ``by`` group under ``order`` and number them from 1.

    With no group this is a global top-k (TakeOrderedAndProject, a bounded heap per task);
    with groups it is a row_number filter that Spark runs with a partial group limit.
    """
    if not by:
        limited = df.orderBy(*order).limit(k)
        w = Window.orderBy(*order)
        return limited.withColumn(rank_col, F.row_number().over(w).cast("int"))
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def top_tracks(history: DataFrame, k: int = 10, counts_source: DataFrame | None = None) -> DataFrame:
    """The ``k`` most played tracks of all time, ties by ascending track_id, ranked from 1.

    Counts first (a hash aggregate over two columns), keeps the top k, then
    fetches the attributes for those k tracks only. The k ids are a proven-size
    broadcast that prunes history before the attribute aggregate.
    ``counts_source`` is the same rows without load-order columns, so the
    counting scan reads the track id alone.
    """
    source = counts_source if counts_source is not None else history
    counts = source.groupBy("track_id").agg(F.count(F.lit(1)).alias("times_played"))
    top = top_k(counts, k, [F.col("times_played").desc(), F.col("track_id").asc()])
    order = [c for c in EARLIEST_ROW_ORDER if c in history.columns]
    attrs = (history.join(F.broadcast(top.select("track_id")), "track_id", "left_semi")
             .groupBy("track_id")
             .agg(F.min_by(_earliest_struct(TRACK_ATTRIBUTES), _earliest_struct(order)).alias("a")))
    return (top.join(attrs, "track_id", "left")
            .select("rank", "track_id", "times_played", *[F.col("a")[c].alias(c) for c in TRACK_ATTRIBUTES]))


def count_parts(history: DataFrame) -> DataFrame:
    """Per track its rows and its earliest row, in a form that parts of history can be added up in."""
    for name, kind in (("_load_file", "string"), ("_load_row", "long")):
        if name not in history.columns:
            history = history.withColumn(name, F.lit(None).cast(kind))
    return history.groupBy("track_id").agg(F.count(F.lit(1)).alias("times_played"),
                                           F.min(_earliest_struct(EARLIEST_ROW_ORDER + TRACK_ATTRIBUTES)).alias("earliest"))


def top_of_parts(parts: DataFrame, k: int = 10) -> DataFrame:
    """The summary of the ``k`` most played tracks from the ``count_parts`` of all parts of history."""
    counts = parts.groupBy("track_id").agg(F.sum("times_played").alias("times_played"), F.min("earliest").alias("earliest"))
    top = counts.orderBy(F.desc("times_played"), "track_id").limit(k)
    return top.select("track_id", "times_played", *[F.col("earliest")[c].alias(c) for c in TRACK_ATTRIBUTES])


def summary_rows(top: DataFrame) -> DataFrame:
    """The summary table's columns (no rank)."""
    return top.select("track_id", "times_played", *TRACK_ATTRIBUTES)


def top_tracks_per_listener(history: DataFrame, k: int = 10) -> DataFrame:
    """Each listener's ``k`` most played tracks (all rows count), ties by track_id, ranked from 1.

    The window runs over one row per (listener, track), so a listener's
    partition is bounded by the tracks they played, not by their plays.
    """
    counts = history.groupBy("listener_id", "track_id").agg(F.count(F.lit(1)).alias("times_played"))
    ranked = top_k(counts, k, [F.col("times_played").desc(), F.col("track_id").asc()], by=("listener_id",))
    return ranked.select("listener_id", "rank", "track_id", "times_played")


def top_track_features_long(top: DataFrame) -> DataFrame:
    """Danceability, energy and valence of summary rows in long form (nulls kept)."""
    return top.select("rank", "track_id", "danceability", "energy", "valence").unpivot(
        ["rank", "track_id"], ["danceability", "energy", "valence"], "feature", "value")
