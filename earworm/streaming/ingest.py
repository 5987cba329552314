"""Incremental ingestion as a stream of landed play pages.

Pages apply one at a time in (fetched_at, page_id) order. A play is appended
when it is strictly later than its listener's cursor before that page (the
latest played_at among history and rows already appended) and its
(listener_id, unique_id) is not yet present. Within a micro-batch the cursor
before each page is a running maximum over the listener's earlier pages (a
window over that listener's pages in the batch, not over plays), so the whole
micro-batch is one set-based plan.

Outputs under the run folder:

* ``history/batch=<epoch>/ingest_date=<day>/``: appended rows (the result);
* ``quarantine/batch=<epoch>/``: plays missing a required value;
* ``page_kinds/batch=<epoch>/``: pages per kind in each micro-batch;
* ``summary/``: the top-ten summary, replaced after every micro-batch that appended rows
  (``refresh=True``);
* ``features/``: the one-row-per-track feature table used for enrichment;
* ``plays/batch=<epoch>/bucket=<n>/``: listener, play id and time of every known play. Stored
  history is taken over once, as epoch -1; after that a micro-batch reads the buckets of its
  own listeners only, and adds what it appended;
* ``counts/batch=<epoch>/``: plays and earliest row per track, kept in the same way for the summary;
* ``checkpoint/``: stream progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earworm.operators import flatten, ingest
from earworm.operators.history import count_parts, summary_rows, top_of_parts, top_tracks
from earworm.schemas import BATCH_COLUMNS, DEFAULT_CURSOR_MS, STORED_HISTORY
from earworm.session import path_exists, scratch_path
from earworm.sinks.files import overwrite_table, written_once
from earworm.sources.pages import decode_play_pages
from earworm.sources.tables import read_feature_pages, read_history
from earworm.streaming.runner import read_epochs, run_available, table_stream, write_epoch

KNOWN_PLAYS = T.StructType([T.StructField("listener_id", T.LongType()), T.StructField("unique_id", T.StringType()),
                            T.StructField("played_at", T.TimestampType()), T.StructField("bucket", T.IntegerType())])


BUCKETS = 64


def _with_bucket(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64("listener_id"), F.lit(BUCKETS)).cast("int"))


def known_plays(spark: SparkSession, path: str, pages: DataFrame, before: int) -> DataFrame:
    """listener_id, unique_id and played_at of the plays known before an epoch, of the listeners in ``pages`` only."""
    listeners = _with_bucket(pages.select("listener_id").distinct())
    buckets = [r["bucket"] for r in listeners.select("bucket").distinct().collect()]
    return (read_epochs(spark, path, KNOWN_PLAYS, before).where(F.col("bucket").isin(buckets))
            .join(listeners.select("listener_id"), "listener_id", "left_semi").select("listener_id", "unique_id", "played_at"))


def new_rows_for_pages(decoded: DataFrame, prior: DataFrame, features: DataFrame,
                       default_ms: int = DEFAULT_CURSOR_MS) -> tuple[DataFrame, DataFrame]:
    """Rows appended by applying ``decoded`` pages in order on top of ``prior`` history, and quarantined plays.

    ``prior`` needs listener_id, unique_id and played_at.
    """
    plays = ingest.landed_plays(flatten.flatten_decoded(decoded))
    good, bad = ingest.split_quarantine(plays)
    default_at = F.timestamp_millis(F.lit(default_ms))
    page_max = good.groupBy("listener_id", "page_id", "fetched_at").agg(F.max("played_at").alias("page_max"))
    earlier = Window.partitionBy("listener_id").orderBy("fetched_at", "page_id").rowsBetween(
        Window.unboundedPreceding, -1)
    page_cursor = page_max.select("listener_id", "page_id", F.max("page_max").over(earlier).alias("pages_max"))
    stored = prior.groupBy("listener_id").agg(F.max("played_at").alias("stored_max"))
    cursor = F.greatest(F.coalesce("stored_max", default_at), F.coalesce("pages_max", default_at))
    fresh = (good.join(page_cursor, ["listener_id", "page_id"], "left")
             .join(stored, "listener_id", "left")
             .where(F.col("played_at") > cursor))
    fresh = ingest.first_copy_per_play(fresh)
    fresh = fresh.join(prior.select("listener_id", "unique_id"), ["listener_id", "unique_id"], "left_anti")
    return ingest.to_batch_rows(fresh, features), bad


def _appended_schema() -> T.StructType:
    fields = {f.name: f for f in STORED_HISTORY.fields}
    base = [T.StructField("listener_id", T.LongType()), T.StructField("batch_page_id", T.LongType())]
    return T.StructType(base + [fields[c] for c in BATCH_COLUMNS[2:]] + [fields["ingest_date"]])


def _as_history(appended: DataFrame) -> DataFrame:
    """Appended rows in the stored history shape (the page id is the batch id)."""
    return appended.withColumn("batch_id", F.col("batch_page_id")).drop("batch_page_id", "batch")


def ingest_stream(spark: SparkSession, folder: str, run_folder: str | None = None, refresh: bool = False,
                  landing: str | None = None, default_ms: int = DEFAULT_CURSOR_MS,
                  max_files_per_trigger: int | None = None) -> str:
    """Run the ingestion stream over everything landed so far; returns the run folder.

    ``landing`` is the folder whose ``play_pages.parquet`` files stream in
    (default: ``folder``). History and feature responses are read from ``folder``.
    Re-running with the same run folder resumes from the checkpoint. Stored history is read by
    the first run only; what other jobs add to it later takes a new run folder to be seen.
    """
    out = (run_folder or scratch_path(spark, "ingest_stream")).rstrip("/")
    history_path, plays_path, counts_path = f"{out}/history", f"{out}/plays", f"{out}/counts"
    # Taken anew by every run, so that a resumed one sees responses that landed meanwhile.
    features = written_once(flatten.flatten_features(read_feature_pages(spark, folder)), f"{out}/features")
    base = read_history(spark, folder)
    counts_schema = count_parts(base).schema

    def keep(rows: DataFrame, epoch: int) -> None:
        """Adds stored or appended rows to what later micro-batches need to know."""
        write_epoch(_with_bucket(rows.select("listener_id", "unique_id", "played_at")), plays_path, epoch, ("bucket",))
        if refresh:
            write_epoch(count_parts(rows), counts_path, epoch)

    def handle(batch: DataFrame, epoch: int) -> None:
        staging = f"{out}/staging/batch={epoch}"
        decoded = written_once(decode_play_pages(batch).drop("body"), f"{staging}/pages")
        write_epoch(ingest.page_kind_counts(decoded), f"{out}/page_kinds", epoch)
        rows, bad = new_rows_for_pages(decoded, known_plays(spark, plays_path, decoded, epoch), features, default_ms)
        write_epoch(bad.drop("has_track"), f"{out}/quarantine", epoch)
        staged = written_once(rows.withColumn("ingest_date", F.to_date("upload_timestamp")), f"{staging}/rows")
        if staged.isEmpty():
            return
        write_epoch(staged, history_path, epoch, ("ingest_date",))
        keep(_as_history(staged), epoch)
        if refresh:
            overwrite_table(top_of_parts(read_epochs(spark, counts_path, counts_schema)), f"{out}/summary")

    if not path_exists(spark, f"{out}/checkpoint"):
        keep(base, -1)
    elif refresh and not path_exists(spark, counts_path):
        raise ValueError(f"{out} was begun without a summary; use a new run folder to have one")
    run_available(table_stream(spark, landing or folder, "play_pages", max_files_per_trigger), handle,
                  f"{out}/checkpoint")
    return out


def appended_rows(spark: SparkSession, run_folder: str) -> DataFrame:
    """Every row the ingestion stream appended."""
    return read_epochs(spark, f"{run_folder}/history", _appended_schema()).select(*BATCH_COLUMNS)


def incremental_ingest_stream(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Append new plays from the stream of landed play pages to history exactly once; returns the appended rows."""
    out = ingest_stream(spark, folder, run_folder)
    return appended_rows(spark, out)


def hourly_ingest_and_refresh(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Ingest as a stream and replace the top-ten summary after each micro-batch that appended rows."""
    out = ingest_stream(spark, folder, run_folder, refresh=True)
    if path_exists(spark, f"{out}/summary"):
        return spark.read.parquet(f"{out}/summary")
    return summary_rows(top_tracks(read_history(spark, folder), 10))
