"""Ordered per-listener sequences without one task per listener.

Sessions, repeat runs, cut-short plays and play-to-play transitions need each
play's previous and next play of the same listener. A window over the whole
listener would put a heavy listener's entire history into one task. Instead the
sequence is split into day buckets: neighbours are found inside
(listener, day), and the first and last play of each bucket are stitched to the
adjacent non-empty bucket through a small per-bucket table (one row per
listener-day). Running counts across the whole sequence are prefix sums: local
within the bucket plus the totals of earlier buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def with_neighbours(plays: DataFrame, carry: Sequence[str], key: str = "listener_id",
                    order: Sequence[str] = ("played_at", "unique_id"),
                    bucket: Column | None = None) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>`` for each column in ``carry``, plus ``has_prev`` / ``has_next``.

    ``bucket`` must be monotone in the first order column (default: UTC date of played_at).
    """
    bucket = bucket if bucket is not None else F.to_date(order[0])
    df = plays.withColumn(BUCKET, bucket)
    w = Window.partitionBy(key, BUCKET).orderBy(*order)
    df = df.withColumn("_lag_marker", F.lag(F.lit(True)).over(w)).withColumn(
        "_lead_marker", F.lead(F.lit(True)).over(w))
    for c in carry:
        df = df.withColumn(f"prev_{c}", F.lag(c).over(w)).withColumn(f"next_{c}", F.lead(c).over(w))

    ordering = F.struct(*[F.col(c) for c in order])
    values = F.struct(*[F.col(c) for c in carry])
    edges = df.groupBy(key, BUCKET).agg(F.min_by(values, ordering).alias("_first"),
                                        F.max_by(values, ordering).alias("_last"))
    wb = Window.partitionBy(key).orderBy(BUCKET)
    edges = edges.select(key, BUCKET, F.lag("_last").over(wb).alias("_prev_last"),
                         F.lead("_first").over(wb).alias("_next_first"))
    df = df.join(edges, [key, BUCKET], "left")

    first_in_bucket = F.col("_lag_marker").isNull()
    last_in_bucket = F.col("_lead_marker").isNull()
    for c in carry:
        df = (df.withColumn(f"prev_{c}", F.when(first_in_bucket, F.col("_prev_last")[c]).otherwise(F.col(f"prev_{c}")))
              .withColumn(f"next_{c}", F.when(last_in_bucket, F.col("_next_first")[c]).otherwise(F.col(f"next_{c}"))))
    df = (df.withColumn("has_prev", ~first_in_bucket | F.col("_prev_last").isNotNull())
          .withColumn("has_next", ~last_in_bucket | F.col("_next_first").isNotNull()))
    return df.drop("_lag_marker", "_lead_marker", "_prev_last", "_next_first")


def running_count(df: DataFrame, flag: str, out: str, key: str = "listener_id",
                  order: Sequence[str] = ("played_at", "unique_id")) -> DataFrame:
    """Inclusive running count of true ``flag`` per ``key`` in ``order``, over day buckets.

    ``df`` must carry the bucket column added by ``with_neighbours``.
    """
    as_int = F.col(flag).cast("long")
    w = Window.partitionBy(key, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.withColumn("_local", F.sum(as_int).over(w))
    totals = local.groupBy(key, BUCKET).agg(F.sum(as_int).alias("_total"))
    wb = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, BUCKET, F.coalesce(F.sum("_total").over(wb), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, [key, BUCKET], "left")
    return joined.withColumn(out, F.col("_offset") + F.col("_local")).drop("_local", "_offset")
