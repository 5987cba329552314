"""Jobs over the landed responses: classification, flattening, features, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earworm.functions import batch_file_name, local_time_text, to_local_timestamp
from earworm.operators import enrich, flatten
from earworm.schemas import FEATURE_COLUMNS
from earworm.sources.pages import decode_play_pages
from earworm.sources.tables import read_feature_pages, read_play_pages

PLAY_COLUMNS = flatten.PLAY_COLUMNS


def page_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed play response classified as ok, empty, error or malformed, with its item count."""
    pages = decode_play_pages(read_play_pages(spark, folder))
    return pages.select("page_id", "listener_id", "fetched_at", "kind", "item_count",
                        F.col("error_status").cast("int").alias("error_status"))


def flatten_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Every item of every ok play page as one typed row."""
    return flatten.flatten_plays(read_play_pages(spark, folder)).select(*PLAY_COLUMNS)


def flatten_features(spark: SparkSession, folder: str) -> DataFrame:
    """One audio-feature row per track from the latest landed response."""
    return flatten.flatten_features(read_feature_pages(spark, folder))


def feature_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks whose landed audio-feature entries disagree between responses."""
    return flatten.feature_conflicts(read_feature_pages(spark, folder))


def enrich_plays_with_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every flattened play with its track's audio features, or nulls."""
    plays = flatten.flatten_plays(read_play_pages(spark, folder)).select(*PLAY_COLUMNS)
    features = flatten.flatten_features(read_feature_pages(spark, folder))
    return enrich.enrich_with_features(plays, features).select(*PLAY_COLUMNS, *FEATURE_COLUMNS)


def plays_missing_features(spark: SparkSession, folder: str) -> DataFrame:
    """Played items whose track has no audio features in any landed response."""
    plays = flatten.flatten_plays(read_play_pages(spark, folder))
    entries = flatten.feature_entries(read_feature_pages(spark, folder)).select("track_id").distinct()
    return (enrich.plays_missing_features(plays, entries)
            .select("page_id", "position", "listener_id", "track_id", "unique_id"))


def required_field_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per required column, how many flattened plays would fail the required-field check."""
    plays = flatten.flatten_plays(read_play_pages(spark, folder))
    checked = ["track_id", "track_name", "artists", "played_at", "unique_id"]
    counts = plays.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in checked])
    return counts.unpivot([], checked, "column_name", "nulls")


def redelivered_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Play responses landed more than once with byte-identical bodies for one listener.

    Bodies are compared by SHA-256 digest and byte length, so the shuffle moves
    a 32-byte key per page instead of the whole body.
    """
    pages = decode_play_pages(read_play_pages(spark, folder)).where(F.col("kind") == "ok")
    keyed = pages.select("listener_id", "page_id", "fetched_at",
                         F.sha2(F.col("body"), 256).alias("digest"), F.octet_length("body").alias("n"))
    grouped = keyed.groupBy("listener_id", "digest", "n").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("fetched_at", "page_id")).alias("first"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return (grouped.where(F.col("copies") >= 2)
            .select("listener_id", F.col("first.page_id").alias("first_page_id"), "copies", "last_fetched_at"))


def feature_lookup_lists(spark: SparkSession, folder: str, chunk_size: int = 50) -> DataFrame:
    """Each ok page's distinct track ids in first-played order, comma-joined in chunks of 50."""
    plays = flatten.flatten_plays(read_play_pages(spark, folder))
    return flatten.lookup_id_lists(plays, chunk_size)


def batch_landing_names(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed batch: plays, latest play, its Pacific local time, CSV file name and dated path."""
    plays = (flatten.flatten_plays(read_play_pages(spark, folder))
             .where(F.col("has_track") & F.col("played_at").isNotNull()))
    batches = plays.groupBy("page_id", "listener_id").agg(
        F.count(F.lit(1)).alias("plays"), F.max("played_at").alias("latest_played_at"))
    local = to_local_timestamp(F.col("latest_played_at"))
    name = batch_file_name(F.col("latest_played_at"))
    return batches.select(
        "page_id", "listener_id", "plays", "latest_played_at",
        local_time_text(F.col("latest_played_at")).alias("latest_local"),
        name.alias("file_name"),
        F.concat(F.date_format(local, "yyyy/MM/dd"), F.lit("/"), name).alias("landing_path"),
    )
