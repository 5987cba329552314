"""Which tracks go together, and which listeners are alike: joins over sets that grow with the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earworm.operators.history import first_loaded
from earworm.operators.numbering import dense_ids
from earworm.operators.overlap import similar_sets
from earworm.plans.listening import session_plays
from earworm.session import scratch_path
from earworm.sinks.files import written_once
from earworm.sources.tables import read_table

# Tracks of a session that one row holds; longer sessions are compared block by block.
BLOCK_TRACKS = 200
# Of the copies of a play the one loaded first counts.
COPY_ORDER = ["upload_timestamp", "batch_id", "played_at", "track_id"]


def _pair(a: Column, b: Column) -> Column:
    """Two track numbers as one long."""
    return F.shiftleft(F.least(a, b).cast("long"), 32) + F.greatest(a, b)


def tracks_played_together(spark: SparkSession, folder: str, min_sessions: int = 3) -> DataFrame:
    """Pairs of tracks that share at least ``min_sessions`` sessions, with how much more often than chance (lift).

    Tracks in fewer sessions than that leave first: none of their pairs can qualify. A session's
    tracks are dealt into blocks, and every two blocks meet in a row of their own. Tracks go by
    numbers until the pairs are counted.
    """
    session = ["listener_id", "session_no"]
    plays = first_loaded(read_table(spark, folder, "play_history").select("listener_id", "unique_id", *COPY_ORDER), order=COPY_ORDER)
    plays = written_once(plays.select("listener_id", "unique_id", "played_at", "track_id"), scratch_path(spark, "plays"))
    sessions = written_once(session_plays(plays).select(*session, "track_id").distinct(), scratch_path(spark, "session_tracks"))
    total = sessions.select(*session).distinct().count()
    counts = sessions.groupBy("track_id").agg(F.count(F.lit(1)).alias("sessions")).where(F.col("sessions") >= min_sessions)
    counts = written_once(counts.join(dense_ids(counts, "track_id", "number"), "track_id"), scratch_path(spark, "track_sessions"))
    kept = sessions.join(counts.select("track_id", "number"), "track_id").select(*session, "number")
    # A session comes together once, and only long ones are dealt out again.
    whole = kept.groupBy(*session).agg(F.collect_list("number").alias("tracks")).withColumn("blocks", F.ceil(F.size("tracks") / BLOCK_TRACKS))
    whole = written_once(whole.where(F.size("tracks") > 1), scratch_path(spark, "session_blocks"))
    long = whole.where(F.col("blocks") > 1).select(*session, F.explode("tracks").alias("number"), "blocks")
    blocks = written_once(long.groupBy(*session, F.pmod(F.xxhash64("number"), F.col("blocks")).alias("block"))
                          .agg(F.collect_list("number").alias("tracks")), scratch_path(spark, "long_session_blocks"))
    others = blocks.select(*session, F.col("block").alias("other"), F.col("tracks").alias("others"))
    within = whole.where(F.col("blocks") == 1).select("tracks").unionByName(blocks.select("tracks")).select(F.explode(F.flatten(
        F.transform("tracks", lambda a: F.transform(F.filter("tracks", lambda b: b > a), lambda b: _pair(a, b))))).alias("p"))
    across = (blocks.join(others, session).where(F.col("block") < F.col("other")).select(F.explode(F.flatten(
        F.transform("tracks", lambda a: F.transform("others", lambda b: _pair(a, b))))).alias("p")))
    pairs = within.unionByName(across).groupBy("p").agg(F.count(F.lit(1)).alias("together")).where(F.col("together") >= min_sessions)
    one, other = (counts.select(F.col("number").alias(n), F.struct("track_id", "sessions").alias(f"track_{n}")) for n in ("one", "other"))
    named = (pairs.select(F.shiftright("p", 32).cast("int").alias("one"), F.col("p").bitwiseAND(0xFFFFFFFF).cast("int").alias("other"), "together")
             .join(one, "one").join(other, "other").select("together", F.least("track_one", "track_other").alias("a"), F.greatest("track_one", "track_other").alias("b"))
             .select(F.col("a.track_id").alias("track_a"), F.col("b.track_id").alias("track_b"), "together",
                     F.col("a.sessions").alias("sessions_a"), F.col("b.sessions").alias("sessions_b")))
    lift = F.col("together").cast("double") * total / (F.col("sessions_a").cast("double") * F.col("sessions_b"))
    return named.withColumn("lift", lift)


def similar_listeners(spark: SparkSession, folder: str, least: float = 0.6, min_tracks: int = 5) -> DataFrame:
    """Pairs of listeners whose track sets have a Jaccard similarity of ``least`` or more, with that similarity.

    All pairs of listeners with sets of similar size are compared exactly, so none is missed or wrong.
    """
    plays = written_once(read_table(spark, folder, "play_history").select("listener_id", "track_id").dropna().distinct(),
                         scratch_path(spark, "listener_tracks"))
    sets = (plays.join(dense_ids(plays, "track_id", "number"), "track_id").groupBy(F.col("listener_id").alias("id"))
            .agg(F.collect_list("number").alias("items")).where(F.size("items") >= min_tracks))
    return similar_sets(sets, least).select(F.col("a").alias("listener_a"), F.col("b").alias("listener_b"), F.col("jaccard").alias("jaccard_est"))
