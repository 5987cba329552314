"""Listening analytics over the de-duplicated plays of the history table.

Every job here starts from ``plays``: history reduced to one row per
(listener_id, unique_id), the copy loaded first (earliest upload_timestamp,
then lowest batch_id), so repeated loads do not inflate counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earworm.functions import split_artists
from earworm.operators.history import canonical_plays, top_k
from earworm.operators.sequence import running_count, with_neighbours
from earworm.session import scratch_path
from earworm.sinks.files import written_once
from earworm.sources.tables import read_history

MINUTE_MS = 60000.0


def plays_of(spark: SparkSession, folder: str) -> DataFrame:
    return canonical_plays(read_history(spark, folder))


def _minutes() -> F.Column:
    return F.coalesce(F.sum(F.col("duration_ms") / F.lit(MINUTE_MS)), F.lit(0.0))


def _day() -> F.Column:
    return F.to_date("played_at")


def _week() -> F.Column:
    return F.to_date(F.date_trunc("week", "played_at"))


def _month() -> F.Column:
    return F.to_date(F.date_trunc("month", "played_at"))


def daily_active_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Listeners, plays and distinct tracks per UTC day."""
    return plays_of(spark, folder).groupBy(_day().alias("day")).agg(
        F.count_distinct("listener_id").alias("listeners"),
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("track_id").alias("tracks"),
    )


def listener_daily_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes listened, plays and distinct tracks per listener per day."""
    return plays_of(spark, folder).groupBy("listener_id", _day().alias("day")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("track_id").alias("distinct_tracks"),
        _minutes().alias("minutes"),
    )


def hourly_listening_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per listener, ISO day of week (1 = Monday) and UTC hour."""
    plays = plays_of(spark, folder)
    return plays.groupBy(
        "listener_id",
        (F.weekday("played_at") + 1).cast("int").alias("day_of_week"),
        F.hour("played_at").cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("plays"))


def _artist_credits(plays: DataFrame) -> DataFrame:
    """One row per play and credited artist (distinct non-empty pieces of the artists text)."""
    return plays.select("listener_id", "unique_id", "track_id",
                        F.explode(split_artists(F.col("artists"))).alias("artist"))


def listener_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per listener: first/last play, plays, tracks, artists, active days, minutes."""
    plays = plays_of(spark, folder)
    main = plays.groupBy("listener_id").agg(
        F.min("played_at").alias("first_played_at"),
        F.max("played_at").alias("last_played_at"),
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("track_id").alias("distinct_tracks"),
        F.count_distinct(_day()).alias("active_days"),
        _minutes().alias("minutes"),
    )
    artists = _artist_credits(plays).groupBy("listener_id").agg(
        F.count_distinct("artist").alias("distinct_artists"))
    return main.join(artists, "listener_id", "left").select(
        "listener_id", "first_played_at", "last_played_at", "plays", "distinct_tracks",
        F.coalesce("distinct_artists", F.lit(0)).alias("distinct_artists"), "active_days", "minutes")


def artist_play_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Plays, listeners and tracks per credited artist."""
    return _artist_credits(plays_of(spark, folder)).groupBy("artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("listener_id").alias("listeners"),
        F.count_distinct("track_id").alias("tracks"),
    )


def top_artists_per_listener(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each listener's ``k`` most played artists, ties by artist (byte order)."""
    counts = _artist_credits(plays_of(spark, folder)).groupBy("listener_id", "artist").agg(
        F.count(F.lit(1)).alias("plays"))
    ranked = top_k(counts, k, [F.col("plays").desc(), F.col("artist").asc()], by=("listener_id",))
    return ranked.select("listener_id", "rank", "artist", "plays")


def track_first_last_play(spark: SparkSession, folder: str) -> DataFrame:
    """First and last play, plays, listeners and active days of every track."""
    return plays_of(spark, folder).groupBy("track_id").agg(
        F.min("played_at").alias("first_played_at"),
        F.max("played_at").alias("last_played_at"),
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("listener_id").alias("listeners"),
        F.count_distinct(_day()).alias("active_days"),
    )


def weekly_top_tracks(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most played tracks of every ISO week (Monday start), with distinct listeners."""
    counts = plays_of(spark, folder).groupBy(_week().alias("week_start"), "track_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("listener_id").alias("listeners"))
    ranked = top_k(counts, k, [F.col("plays").desc(), F.col("track_id").asc()], by=("week_start",))
    return ranked.select("week_start", "rank", "track_id", "plays", "listeners")


def monthly_top_tracks_per_listener(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each listener's ``k`` most played tracks of each calendar month."""
    counts = plays_of(spark, folder).groupBy("listener_id", _month().alias("month"), "track_id").agg(
        F.count(F.lit(1)).alias("plays"))
    ranked = top_k(counts, k, [F.col("plays").desc(), F.col("track_id").asc()], by=("listener_id", "month"))
    return ranked.select("listener_id", "month", "rank", "track_id", "plays")


def rising_tracks_week_over_week(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per week, the ``k`` tracks whose plays grew most over the previous week (positive growth only)."""
    weekly = plays_of(spark, folder).groupBy(_week().alias("week_start"), "track_id").agg(
        F.count(F.lit(1)).alias("plays"))
    previous = weekly.select(F.date_add("week_start", 7).alias("week_start"), "track_id",
                             F.col("plays").alias("prev_plays"))
    joined = (weekly.join(previous, ["week_start", "track_id"], "left")
              .withColumn("prev_plays", F.coalesce("prev_plays", F.lit(0)).cast("bigint"))
              .withColumn("growth", F.col("plays") - F.col("prev_plays"))
              .where(F.col("growth") > 0))
    ranked = top_k(joined, k, [F.col("growth").desc(), F.col("track_id").asc()], by=("week_start",))
    return ranked.select("week_start", "rank", "track_id", "plays", "prev_plays", "growth")


def top_tracks_rolling_30d(spark: SparkSession, folder: str, k: int = 10, days: int = 30) -> DataFrame:
    """For every day from the first to the last day with plays, the top ``k`` tracks of the trailing 30 days.

    Daily counts per track are fanned out to the ``days`` windows that contain
    them and summed: the fan-out multiplies the (day, track) table, never the plays.
    """
    plays = plays_of(spark, folder)
    daily = plays.groupBy(_day().alias("d"), "track_id").agg(F.count(F.lit(1)).alias("n"))
    last_day = plays.select(F.max(_day())).scalar()
    fanned = daily.select(
        F.explode(F.sequence(F.col("d"), F.date_add("d", days - 1))).alias("day"), "track_id", "n"
    ).where(F.col("day") <= last_day)
    window_counts = fanned.groupBy("day", "track_id").agg(F.sum("n").alias("plays"))
    ranked = top_k(window_counts, k, [F.col("plays").desc(), F.col("track_id").asc()], by=("day",))
    return ranked.select("day", "rank", "track_id", "plays")


def listener_monthly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohorts by first play; active listeners of each cohort in each later month (zeros included)."""
    plays = plays_of(spark, folder)
    active = plays.select("listener_id", _month().alias("month")).distinct()
    cohorts = active.groupBy("listener_id").agg(F.min("month").alias("cohort"))
    last_month = plays.select(F.max(_month())).scalar()
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select("cohort", "cohort_size", F.explode(F.sequence(
        F.lit(0), F.months_between(last_month, F.col("cohort")).cast("int"))).alias("month_offset"))
    counts = (active.join(cohorts, "listener_id")
              .select("cohort", F.months_between("month", "cohort").cast("int").alias("month_offset"))
              .groupBy("cohort", "month_offset").agg(F.count(F.lit(1)).alias("active")))
    return (grid.join(counts, ["cohort", "month_offset"], "left")
            .select("cohort", F.col("month_offset").cast("int").alias("month_offset"), "cohort_size",
                    F.coalesce("active", F.lit(0)).cast("bigint").alias("active"))
            .withColumn("rate", F.col("active") / F.col("cohort_size")))


def longest_daily_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's longest run of consecutive active days (earliest on ties) and active days.

    Gaps and islands over distinct (listener, day): a listener's window holds at
    most one row per calendar day, however many plays they have.
    """
    days = plays_of(spark, folder).select("listener_id", _day().alias("day")).distinct()
    w = Window.partitionBy("listener_id").orderBy("day")
    islands = days.withColumn("grp", F.date_sub("day", F.row_number().over(w).cast("int")))
    streaks = islands.groupBy("listener_id", "grp").agg(
        F.count(F.lit(1)).alias("streak_days"), F.min("day").alias("streak_start"))
    best = streaks.groupBy("listener_id").agg(
        F.max_by(F.struct("streak_days", "streak_start"),
                 F.struct(F.col("streak_days"), F.negative(F.unix_date("streak_start")))).alias("b"),
        F.sum("streak_days").alias("active_days"))
    return best.select("listener_id", F.col("b.streak_days").alias("streak_days"),
                       F.col("b.streak_start").alias("streak_start"), "active_days")


def new_track_discoveries(spark: SparkSession, folder: str) -> DataFrame:
    """Per listener and month: plays, tracks played for the first time, and their share of the month's tracks."""
    plays = plays_of(spark, folder)
    per_track_month = plays.groupBy("listener_id", "track_id", _month().alias("month")).agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("listener_id", "track_id")
    marked = per_track_month.withColumn("is_new", F.col("month") == F.min("month").over(w))
    per_month = marked.groupBy("listener_id", "month").agg(
        F.sum("n").alias("plays"),
        F.count_if("is_new").alias("new_tracks"),
        F.count(F.lit(1)).alias("tracks"))
    return per_month.select("listener_id", "month", F.col("plays").cast("bigint").alias("plays"), "new_tracks",
                            (F.col("new_tracks") / F.col("tracks")).alias("new_track_share"))


def listener_track_affinity(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Share of each listener's plays on their top track and on their top ten tracks."""
    counts = plays_of(spark, folder).groupBy("listener_id", "track_id").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("listener_id").orderBy(F.col("n").desc(), "track_id")
    ranked = counts.withColumn("r", F.row_number().over(w))
    per = ranked.groupBy("listener_id").agg(
        F.sum("n").alias("plays"),
        F.count(F.lit(1)).alias("distinct_tracks"),
        F.max("n").alias("top1"),
        F.sum(F.when(F.col("r") <= top, F.col("n"))).alias("top10"))
    return per.select("listener_id", F.col("plays").cast("bigint").alias("plays"), "distinct_tracks",
                      (F.col("top1") / F.col("plays")).alias("top1_share"),
                      (F.col("top10") / F.col("plays")).alias("top10_share"))


def listener_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's play-weighted mean danceability, energy, valence and tempo."""
    return plays_of(spark, folder).groupBy("listener_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count("danceability").alias("plays_with_features"),
        F.avg("danceability").alias("danceability"),
        F.avg("energy").alias("energy"),
        F.avg("valence").alias("valence"),
        F.avg("tempo").alias("tempo"),
    )


def daily_mood_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: plays, plays with features, mean valence and energy."""
    return plays_of(spark, folder).groupBy(_day().alias("day")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count("valence").alias("with_features"),
        F.avg("valence").alias("valence"),
        F.avg("energy").alias("energy"),
    )


def tempo_histogram(spark: SparkSession, folder: str, width: float = 10.0) -> DataFrame:
    """Plays, tracks and listeners per 10-bpm tempo band; plays without tempo form the null band."""
    bucket = (F.floor(F.col("tempo") / width) * width).cast("double")
    return plays_of(spark, folder).groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("track_id").alias("tracks"),
        F.count_distinct("listener_id").alias("listeners"),
    )


def session_plays(plays: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``plays`` with their session_no; a new session starts after more than ``gap_minutes`` of silence."""
    seq = with_neighbours(plays, carry=("played_at",))
    gap_us = gap_minutes * 60 * 1_000_000
    starts = ~F.col("has_prev") | (
        (F.unix_micros("played_at") - F.unix_micros("prev_played_at")) > F.lit(gap_us))
    return running_count(seq.withColumn("_start", starts), "_start", "session_no")


def listening_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions per listener: start, end, plays, distinct tracks and minutes."""
    return session_plays(plays_of(spark, folder), gap_minutes).groupBy("listener_id", "session_no").agg(
        F.min("played_at").alias("session_start"),
        F.max("played_at").alias("session_end"),
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("track_id").alias("distinct_tracks"),
        _minutes().alias("minutes"),
    ).withColumn("session_no", F.col("session_no").cast("bigint"))


def repeat_runs(spark: SparkSession, folder: str, min_length: int = 2) -> DataFrame:
    """Stretches where a listener played the same track several times in a row."""
    plays = plays_of(spark, folder)
    seq = with_neighbours(plays, carry=("track_id",))
    starts = ~F.col("has_prev") | ~F.col("prev_track_id").eqNullSafe(F.col("track_id"))
    numbered = running_count(seq.withColumn("_start", starts), "_start", "run_no")
    runs = numbered.groupBy("listener_id", "run_no").agg(
        F.first("track_id").alias("track_id"),
        F.min("played_at").alias("run_start"),
        F.max("played_at").alias("run_end"),
        F.count(F.lit(1)).alias("run_length"))
    return runs.where(F.col("run_length") >= min_length).select(
        "listener_id", "track_id", "run_start", "run_end", "run_length")


def plays_cut_short(spark: SparkSession, folder: str) -> DataFrame:
    """Plays the listener left before the track could end, judged by when the next play started."""
    plays = plays_of(spark, folder)
    seq = with_neighbours(plays, carry=("played_at",))
    listened = F.unix_millis("next_played_at") - F.unix_millis("played_at")
    cut = (seq.where(F.col("has_next") & F.col("duration_ms").isNotNull())
           .withColumn("listened_ms", listened)
           .where(F.col("listened_ms") < F.col("duration_ms")))
    return cut.select("listener_id", "unique_id", "track_id", "listened_ms", "duration_ms",
                      (F.col("listened_ms") / F.col("duration_ms")).alias("share"))


def transition_edges(plays: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """Weighted edges a -> b between consecutive plays of a listener with different tracks, at most 30 min apart."""
    seq = with_neighbours(plays, carry=("played_at", "track_id"))
    gap_us = max_gap_minutes * 60 * 1_000_000
    close = (F.unix_micros("played_at") - F.unix_micros("prev_played_at")) <= F.lit(gap_us)
    pairs = seq.where(F.col("has_prev") & close & (F.col("prev_track_id") != F.col("track_id")))
    return (pairs.groupBy(F.col("prev_track_id").alias("src"), F.col("track_id").alias("dst"))
            .agg(F.count(F.lit(1)).alias("weight")))




def track_transition_rank(spark: SparkSession, folder: str, damping: float = 0.85) -> DataFrame:
    """PageRank of tracks in the graph of what listeners play next (within 30 minutes)."""
    from earworm.operators.graph import pagerank
    plays = plays_of(spark, folder).select("listener_id", "unique_id", "played_at", "track_id")
    edges = transition_edges(written_once(plays, scratch_path(spark, "plays")))
    ranked = pagerank(edges, damping=damping)
    return ranked.select(F.col("node").alias("track_id"), "score", "in_weight")
