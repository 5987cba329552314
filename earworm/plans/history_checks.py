"""Quality and maintenance jobs over the stored history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earworm.functions import batch_file_name
from earworm.operators.history import first_loaded
from earworm.schemas import STORED_HISTORY
from earworm.session import scratch_path
from earworm.sinks.files import overwrite_partitions, replace_partitions
from earworm.sources.tables import read_history

STORED_COLUMNS = [f.name for f in STORED_HISTORY.fields]


def history_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Plays stored more than once: copies, distinct batches, and whether all copies are identical.

    Copies are identical when every column agrees, nulls equal: the whole row
    as one struct has exactly one distinct value (a struct is never null, and
    struct equality treats null fields as equal).
    """
    history = read_history(spark, folder)
    whole_row = F.struct(*[F.col(c) for c in STORED_COLUMNS])
    grouped = history.groupBy("listener_id", "unique_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("batch_id").alias("batches"),
        F.count_distinct(whole_row).alias("versions"),
    )
    return (grouped.where(F.col("copies") >= 2)
            .select("listener_id", "unique_id", "copies", "batches", (F.col("versions") == 1).alias("identical")))


def compact_history(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """History with one row per (listener_id, unique_id), the copy loaded first; partitioned by ingest_date.

    Written once to a fresh folder. ``output_path``, which may be the live table,
    then takes its partitions from there: load days that held only repeats end up
    empty, and a run that stops halfway can be repeated.
    """
    staged = scratch_path(spark, "compact_history")
    order = ["upload_timestamp", "batch_id", "played_at", "_load_file", "_load_row"]
    compacted = first_loaded(read_history(spark, folder), order=order).select(*STORED_COLUMNS)
    overwrite_partitions(compacted.hint("rebalance", "ingest_date"), staged, ("ingest_date",))
    if output_path:
        replace_partitions(spark.read.schema(compacted.schema).parquet(staged), output_path, "ingest_date")
    return spark.read.schema(compacted.schema).parquet(output_path or staged).select(*STORED_COLUMNS)


def track_attribute_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks whose name, artists or link vary between stored plays (exact text)."""
    history = read_history(spark, folder)
    per_track = history.groupBy("track_id").agg(
        F.count_distinct("track_name").alias("names"),
        F.count_distinct("artists").alias("artist_strings"),
        F.count_distinct("spotify_url").alias("urls"),
    )
    return per_track.where((F.col("names") > 1) | (F.col("artist_strings") > 1) | (F.col("urls") > 1))


def history_batch_stats(spark: SparkSession, folder: str, fetch_limit: int = 50) -> DataFrame:
    """Per loaded batch: rows, distinct plays, latest play, load day and whether it hit the fetch limit."""
    history = read_history(spark, folder)
    stats = history.groupBy("batch_id", "listener_id", "upload_timestamp").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("unique_id").alias("plays"),
        F.max("played_at").alias("latest_played_at"),
    )
    return stats.select("batch_id", "listener_id", "upload_timestamp",
                        F.to_date("upload_timestamp").alias("ingest_date"),
                        "rows", "plays", "latest_played_at", (F.col("plays") >= fetch_limit).alias("at_cap"))


def batch_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """A listener's batches that would land under the same CSV file name (repeated DST hour)."""
    history = read_history(spark, folder)
    batches = history.groupBy("listener_id", "batch_id").agg(F.max("played_at").alias("latest"))
    named = batches.withColumn("file_name", batch_file_name(F.col("latest")))
    shared = named.groupBy("listener_id", "file_name").agg(
        F.count(F.lit(1)).alias("batches"), F.min("batch_id").alias("first_batch_id"))
    return shared.where(F.col("batches") >= 2)


def feature_coverage_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per load day: rows, rows with audio features, their share, and tracks lacking features."""
    history = read_history(spark, folder)
    per_day = history.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("danceability").alias("with_features"),
        F.count_distinct(F.when(F.col("danceability").isNull(), F.col("track_id"))).alias("missing_tracks"),
    )
    return per_day.select("ingest_date", "rows", "with_features",
                          (F.col("with_features") / F.col("rows")).alias("share"), "missing_tracks")


def ingest_lag_by_day(spark: SparkSession, folder: str, late_after_s: float = 7200.0) -> DataFrame:
    """Per load day: how long plays took to reach history, and how many took over two hours."""
    history = read_history(spark, folder)
    lag = (F.unix_micros("upload_timestamp") - F.unix_micros("played_at")) / F.lit(1_000_000.0)
    per_day = history.withColumn("lag", lag).groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("lag").alias("mean_lag_s"),
        F.max("lag").alias("max_lag_s"),
        F.count_if(F.col("lag") > late_after_s).alias("late_rows"),
    )
    return per_day

