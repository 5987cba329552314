"""Jobs over audio features: how soon they land, filling them into history, and tracks that sound alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earworm.operators.asof import medians, with_next_event
from earworm.operators.flatten import feature_entries, flatten_features, flatten_plays
from earworm.operators.neighbours import nearest_neighbours
from earworm.schemas import FEATURE_COLUMNS, STORED_HISTORY
from earworm.session import scratch_path
from earworm.sinks.files import overwrite_partitions, written_once
from earworm.sources.tables import read_feature_pages, read_play_pages, read_table

# Measures from 0 to 1 that describe how a track sounds.
CHARACTER = ["danceability", "energy", "speechiness", "acousticness", "instrumentalness", "liveness", "valence"]
FILLED_COLUMNS = [*STORED_HISTORY.names, "feature_source"]


def feature_refresh_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of play: how long after a play a response with its track's features first landed."""
    plays = (flatten_plays(read_play_pages(spark, folder)).where(F.col("track_id").isNotNull() & F.col("played_at").isNotNull())
             .groupBy("listener_id", "unique_id").agg(F.min("track_id").alias("track_id"), F.min("played_at").alias("played_at")))
    responses = feature_entries(read_feature_pages(spark, folder)).select("track_id", "fetched_at")
    seconds = (F.unix_micros("landed_at") - F.unix_micros("played_at")) / 1e6
    lags = written_once(with_next_event(plays, responses, "track_id", "played_at", "fetched_at", "landed_at").select(
        F.to_date("played_at").alias("day"), seconds.alias("lag_s")), scratch_path(spark, "feature_lags"))
    days = lags.groupBy("day").agg(F.count(F.lit(1)).alias("plays"), F.count("lag_s").alias("landed"),
                                   F.avg("lag_s").alias("mean_lag_s"), F.max("lag_s").alias("max_lag_s"))
    return days.join(medians(lags, "day", "lag_s", 60.0), "day", "left").select(
        "day", "plays", "landed", "mean_lag_s", F.col("median").alias("median_lag_s"), "max_lag_s")


def fill_features(history: DataFrame, responses: DataFrame) -> DataFrame:
    """``history`` with features for rows that have none, and ``feature_source``.

    A row lacks features when all twelve are null. It takes them together from ``responses``
    (one row per track) if that holds any, else from the stored play of the track that was
    loaded last. The source is ``stored``, ``response``, ``history`` or ``none``.
    """
    measures = F.struct(*FEATURE_COLUMNS)
    some = F.coalesce(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).isNotNull()
    landed = responses.where(some).select("track_id", measures.alias("response"))
    stored = history.where(some).groupBy("track_id").agg(F.max(F.struct("upload_timestamp", "batch_id", measures.alias("measures"))).alias("last"))
    known = landed.join(stored.select("track_id", F.col("last.measures").alias("stored")), "track_id", "full")
    # Only rows that lack features look for them: the others don't move, however popular their track.
    lacking = history.where(~some).join(known, "track_id", "left")
    taken = F.coalesce("response", "stored")
    source = F.when(F.col("response").isNotNull(), "response").when(F.col("stored").isNotNull(), "history").otherwise("none")
    filled = lacking.select(*[taken[c].alias(c) if c in FEATURE_COLUMNS else F.col(c) for c in history.columns], source.alias("feature_source"))
    return history.where(some).withColumn("feature_source", F.lit("stored")).unionByName(filled)


def backfill_history_features(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """History with missing audio features filled in; all its rows, with where their features come from.

    ``table`` is a stored history partitioned by ingest_date. Its days with rows to fill are
    rewritten, from a finished copy, and the other days keep their files; a second run
    changes none. Without it the history in ``folder`` is filled into a new table.
    """
    out = scratch_path(spark, "backfill")
    history = spark.read.schema(STORED_HISTORY).parquet(table) if table else read_table(spark, folder, "play_history").select(*STORED_HISTORY.names)
    filled = fill_features(history, flatten_features(read_feature_pages(spark, folder)))
    overwrite_partitions(filled.select(*FILLED_COLUMNS).hint("rebalance", "ingest_date"), f"{out}/filled", ("ingest_date",))
    result = spark.read.schema(filled.select(*FILLED_COLUMNS).schema).parquet(f"{out}/filled").select(*FILLED_COLUMNS)
    if table:
        changed = result.where(F.col("feature_source").isin("response", "history")).select("ingest_date").distinct()
        # One value per day of history at most.
        days = [r["ingest_date"] for r in changed.collect()]
        if days:
            overwrite_partitions(result.where(F.col("ingest_date").isin(days)).drop("feature_source").hint("rebalance", "ingest_date"),
                                 table, ("ingest_date",))
    return result


def similar_tracks_by_features(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` tracks nearest to each in audio character; tracks that lack one of the measures are left out."""
    character = F.array(*[F.col(c) + 0.0 for c in CHARACTER])
    tracks = flatten_features(read_feature_pages(spark, folder)).dropna(subset=CHARACTER)
    return nearest_neighbours(tracks.select(F.col("track_id").alias("id"), character.alias("point")), k).withColumnRenamed("id", "track_id")
