"""Cursor-driven ingestion jobs: from landed responses to typed, enriched batches.

The run's steps are one lazy plan: decode pages against fixed schemas, flatten
items, apply the per-listener cursor, keep one copy per play, split off rows
missing a required value, join audio features, then land CSV per batch and/or
append to history. Outputs go under a run folder (given, or fresh under the
session's checkpoint root): ``batches/`` (Parquet, the result), ``landing/``
(CSV per batch), ``decoded/``, ``quarantine/`` and ``page_kinds/``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earworm.operators import cursor, enrich, flatten, ingest
from earworm.schemas import BATCH_COLUMNS, DEFAULT_CURSOR_MS, FEATURE_COLUMNS
from earworm.session import checkpoint_root, scratch_path
from earworm.sinks.files import append_history, written_once
from earworm.sinks.landing import batch_files, land_files
from earworm.sources.pages import decode_play_pages
from earworm.sources.tables import read_feature_pages, read_history, read_play_pages, stored_plays


def _run_folder(spark: SparkSession, run_folder: str | None, name: str) -> str:
    return (run_folder or scratch_path(spark, name)).rstrip("/")


def decoded_pages(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Every landed play response, parsed once into ``<out>/decoded`` for all that follows."""
    return written_once(decode_play_pages(read_play_pages(spark, folder)).drop("body"), f"{out}/decoded")


def new_batches(decoded: DataFrame, feature_pages: DataFrame, history: DataFrame,
                use_cursor: bool = True, default_ms: int = DEFAULT_CURSOR_MS) -> tuple[DataFrame, DataFrame]:
    """Typed, enriched batch rows of plays history does not hold, and the quarantined rest.

    With ``use_cursor`` only plays strictly later than the listener's cursor are
    kept; without it every play whose (listener_id, unique_id) is absent from
    history is kept (a replay that accepts late plays).
    """
    # Incomplete plays leave first: a missing time or id must not drop them at the cursor or as copies.
    plays, bad = ingest.split_quarantine(ingest.landed_plays(flatten.flatten_decoded(decoded)))
    if use_cursor:
        plays = cursor.with_cursor(plays, history, default_ms).where(F.col("played_at") > F.col("cursor_at"))
    plays = ingest.first_copy_per_play(plays)
    if not use_cursor:
        stored = history.select("listener_id", "unique_id")
        plays = plays.join(stored, ["listener_id", "unique_id"], "left_anti")
    features = flatten.flatten_features(feature_pages)
    return ingest.to_batch_rows(plays, features), bad


def fetch_and_enrich_batches(spark: SparkSession, folder: str, run_folder: str | None = None,
                             default_ms: int = DEFAULT_CURSOR_MS) -> DataFrame:
    """New plays of every landed page as typed, enriched 21-column batches, landed as CSV.

    Writes the batches once as Parquet (the result, and the source of the CSV
    landing, so nothing is computed twice), the CSV files per batch under dated
    folders, the quarantined rows and the page counts per kind.
    """
    out = _run_folder(spark, run_folder, "fetch")
    pages = decoded_pages(spark, folder, out)
    batches, bad = new_batches(pages, read_feature_pages(spark, folder), read_history(spark, folder),
                               use_cursor=True, default_ms=default_ms)
    ingest.page_kind_counts(pages).write.mode("overwrite").parquet(f"{out}/page_kinds")
    bad.drop("has_track").write.mode("overwrite").parquet(f"{out}/quarantine")
    result = written_once(batches, f"{out}/batches")
    land_files(batch_files(result), f"{out}/landing").write.mode("overwrite").parquet(f"{out}/landed_files")
    return result.select(*BATCH_COLUMNS)


def replay_all_landed_pages(spark: SparkSession, folder: str, run_folder: str | None = None,
                            history_paths: list[str] | None = None) -> DataFrame:
    """Rebuild ingestion from every landed page, accepting late plays; add only plays history lacks.

    New rows are appended to ``<run>/history`` partitioned by ingest_date. History
    is the stored table, ``history_paths`` (earlier appends) and what this run
    folder already holds, so a rerun adds nothing.
    """
    out = _run_folder(spark, run_folder, "replay")
    history = stored_plays(spark, folder, [*(history_paths or []), f"{out}/history"])
    batches, bad = new_batches(decoded_pages(spark, folder, out), read_feature_pages(spark, folder),
                               history, use_cursor=False)
    bad.drop("has_track").write.mode("overwrite").parquet(f"{out}/quarantine")
    result = written_once(batches, f"{out}/new_rows")
    append_history(result.withColumn("ingest_date", F.to_date("upload_timestamp")), f"{out}/history")
    return result.select(*BATCH_COLUMNS)


def strict_enrich_batches(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Landed play batches with features from their own lookup; a batch that lacks any fails whole.

    Delivers the complete batches under ``<run>/batches`` and lists the others under
    ``<run>/failed``, with the tracks that lack features and the number of items without a track.
    """
    out = _run_folder(spark, run_folder, "strict")
    checkpoint_root(spark)
    plays = flatten.flatten_plays(read_play_pages(spark, folder))
    judged = enrich.enrich_from_own_lookup(plays, read_feature_pages(spark, folder)).checkpoint()
    failed = judged.where(~F.col("complete")).groupBy("page_id", "listener_id").agg(
        F.sort_array(F.collect_set(F.when(~F.col("found"), F.col("track_id")))).alias("missing_tracks"),
        F.count_if(F.col("track_id").isNull()).alias("items_without_track"))
    failed.write.mode("overwrite").parquet(f"{out}/failed")
    complete = judged.where("complete").select(*flatten.PLAY_COLUMNS, *FEATURE_COLUMNS)
    complete.write.mode("overwrite").parquet(f"{out}/batches")
    return spark.read.schema(complete.schema).parquet(f"{out}/batches")
