import os
import re

from pyspark.sql import functions as F

from earworm.functions import batch_file_name, dated_path
from earworm.plans import ingest, summary
from earworm.schemas import HISTORY_COLUMNS


def landed(root):
    return {os.path.relpath(os.path.join(d, f), root) for d, _, fs in os.walk(root) for f in fs if not f.endswith(".crc")}


def test_batches_land_under_their_names_and_a_second_run_leaves_one_copy(spark, sf0001, tmp_path):
    run = str(tmp_path / "run")
    batches = ingest.fetch_and_enrich_batches(spark, sf0001, run_folder=run)
    names = spark.createDataFrame(batches.groupBy("batch_page_id", "listener_id").agg(F.max("played_at").alias("latest")).collect()).select(
        "listener_id", dated_path(batch_file_name(F.col("latest"))).alias("path")).distinct().collect()
    files = landed(f"{run}/landing")
    assert files == {f"listener={n.listener_id}/{n.path}" for n in names}
    for path in sorted(files)[:20]:
        lines = open(f"{run}/landing/{path}", encoding="utf-8").read().splitlines()
        assert lines[0] == ",".join(HISTORY_COLUMNS)
        stamps = [line.split(",")[3] for line in lines[1:] if line.count('"') == 0]
        assert stamps == sorted(stamps, reverse=True)
    ingest.fetch_and_enrich_batches(spark, sf0001, run_folder=run)
    assert landed(f"{run}/landing") == files


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_time_filter_reaches_parquet_scan(spark, sf0001):
    df = summary.top_tracks_as_of(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(upload_timestamp), LessThanOrEqual(upload_timestamp" in plan


def test_top_tracks_scans_only_needed_columns(spark, sf0001):
    plan = _plan(summary.top_tracks(spark, sf0001))
    assert "ReadSchema: struct<track_id:string>" in plan
