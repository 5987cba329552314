"""Approximate aggregates: distinct counts with HLL sketches, quantiles with percentile_approx.

HLL sketches (``hll_sketch_agg``) are mergeable partial aggregates, so the
distinct count of a hot key is built from per-task sketches without moving its
rows through one task. In list mode (small cardinalities) the sketch keeps the
hash coupons themselves, which makes small counts exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earworm.operators.history import canonical_plays
from earworm.sources.tables import read_history

# log2 of the HLL register count: relative standard error about 0.8%.
HLL_LG_K = 14


def _hll(col: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K)).cast("double")


def approx_distinct_listeners_per_track(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct listeners of every track."""
    return read_history(spark, folder).groupBy("track_id").agg(_hll("listener_id").alias("listeners_est"))


def approx_daily_distinct_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of play: exact rows, estimated distinct tracks and listeners."""
    return read_history(spark, folder).groupBy(F.to_date("played_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), _hll("track_id").alias("tracks_est"), _hll("listener_id").alias("listeners_est"))


def approx_duration_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per listener: approximate median and 90th percentile of played track lengths (rank error below 1/accuracy)."""
    plays = canonical_plays(read_history(spark, folder))
    q = F.percentile_approx("duration_ms", [0.5, 0.9], accuracy)
    return plays.groupBy("listener_id").agg(F.count("duration_ms").alias("n"), q.alias("q")).select(
        "listener_id", "n", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"))


def approx_heavy_hitter_tracks(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Tracks taking at least ``min_share`` of all plays, with their share.

    Per-track counts are a hash aggregate with map-side combining, so the
    "estimate" is the exact share; the total is a scalar subquery.
    """
    history = read_history(spark, folder)
    total = history.select(F.count(F.lit(1))).scalar()
    counts = history.groupBy("track_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("track_id", (F.col("n") / total).alias("share_est")).where(F.col("share_est") >= min_share)
