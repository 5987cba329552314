"""Joining plays to per-track audio features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earworm.schemas import FEATURE_COLUMNS, INTEGER_FEATURES
from earworm.sources.pages import decode_feature_pages


def enrich_with_features(plays: DataFrame, features: DataFrame) -> DataFrame:
    """Many-to-one left join on track_id; plays without features keep null measures.

    ``features`` must hold one row per track (see ``flatten_features``), so the
    join keeps the play count. The dimension is not broadcast by force: the
    catalogue grows with the data, so adaptive execution decides at run time
    from its measured size.
    """
    return plays.join(features.select("track_id", *FEATURE_COLUMNS), "track_id", "left")


def plays_missing_features(plays: DataFrame, features: DataFrame) -> DataFrame:
    """Plays with a track id that no feature row covers (left anti join)."""
    return (plays.where(F.col("track_id").isNotNull())
            .join(features.select("track_id"), "track_id", "left_anti"))


def enrich_from_own_lookup(plays: DataFrame, feature_pages: DataFrame) -> DataFrame:
    """``plays`` with the features that their own page's latest lookup response holds.

    Adds ``found`` (the lookup has an entry for the track) and ``complete`` (it has one
    for every item of the page). Groups and windows hold one page, which is one response.
    """
    lookups = (decode_feature_pages(feature_pages).where("ok").groupBy("for_page_id")
               .agg(F.max_by("audio_features", F.struct("fetched_at", "page_id")).alias("entries")))
    entries = (lookups.select(F.col("for_page_id").alias("page_id"), F.posexplode("entries").alias("at", "entry"))
               .where(F.col("entry.id").isNotNull())
               .groupBy("page_id", F.col("entry.id").alias("track_id"))
               .agg(F.min_by("entry", "at").alias("entry")))
    found = F.col("entry").isNotNull()
    return (plays.join(entries, ["page_id", "track_id"], "left")
            .withColumn("found", found)
            .withColumn("complete", F.every("found").over(Window.partitionBy("page_id")))
            .select(*plays.columns, "found", "complete",
                    *[F.col("entry")[c].cast("bigint" if c in INTEGER_FEATURES else "double").alias(c) for c in FEATURE_COLUMNS]))
