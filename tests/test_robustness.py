"""Odd inputs of the ingestion jobs, and runs that are repeated or resumed. All rows are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from earworm.functions.scalars import parse_played_at
from earworm.plans.ingest import new_batches, replay_all_landed_pages
from earworm.schemas import HISTORY_COLUMNS
from earworm.sources.pages import decode_feature_pages, decode_play_pages
from earworm.streaming.aggregates import stream_track_counts
from earworm.streaming.features import stream_feature_upserts
from earworm.streaming.ingest import appended_rows, incremental_ingest_stream, ingest_stream

TABLES = ("play_history", "play_pages", "feature_pages", "staged_files")


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("body, kind", [
    ('{"items": [{"track": null}]}', "ok"),
    ('{"items": [{"track": null}]} trailing', "malformed"),
    ('{"items": []}{"items": []}', "malformed"),
    ("{'items': []}", "malformed"),
    ('{"items": [{"track": null}], "error": {"status": 500}}', "error"),
    ('{"items": [{"track": null}], "error": null}', "error"),
    ('{"items": [{"name": "\\"error\\""}]}', "ok"),
    ("[1]", "malformed"),
    ("{}", "empty"),
])
def test_page_kinds(spark, body, kind):
    assert decode_play_pages(spark.createDataFrame([(body,)], "body string")).first().kind == kind


def test_mistyped_feature_costs_only_itself(spark):
    body = '{"audio_features": [{"id": "a", "key": 5.0, "tempo": "fast"}, null, {"id": "b", "key": 3}]}'
    row = decode_feature_pages(spark.createDataFrame([(body,)], "body string")).first()
    assert row.ok and [e and (e.id, e.key, e.tempo) for e in row.audio_features] == [("a", 5, None), None, ("b", 3, None)]


def test_play_times_need_their_full_spelling(spark):
    texts = ["2025-01-01T05:06:07Z", "2025-01-01T05:06:07.123Z", "12:30", "2025", "2025-01-01", "", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_played_at(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in got] == [True, True, False, False, False, False, False]


def test_incomplete_plays_are_all_quarantined(spark):
    item = lambda i, at: {"played_at": at, "track": {"id": i, "name": "n", "artists": []}}
    items = [item(None, "2025-01-01T00:00:00Z")] * 4 + [item("t", None)] * 3 + [item("t", "soon")] * 2 + [item("t", "2025-01-01T00:00:00Z")]
    when = dt.datetime(2025, 1, 2)
    pages = spark.createDataFrame([(1, 7, when, json.dumps({"items": items}))], "page_id long, listener_id long, fetched_at timestamp, body string")
    features = spark.createDataFrame([], "page_id long, for_page_id long, listener_id long, fetched_at timestamp, body string")
    history = spark.createDataFrame([], "listener_id long, unique_id string, played_at timestamp")
    for use_cursor in (True, False):
        good, bad = new_batches(decode_play_pages(pages), features, history, use_cursor)
        assert (good.count(), bad.count()) == (1, 9)


@pytest.mark.parametrize("job", [replay_all_landed_pages])
def test_a_second_run_adds_nothing(spark, sf0001, tmp_path, job):
    first = job(spark, sf0001, run_folder=str(tmp_path)).count()
    job(spark, sf0001, run_folder=str(tmp_path)).count()
    assert first > 0 and spark.read.parquet(f"{tmp_path}/history").count() == first


@pytest.fixture(scope="module")
def folder_tables(spark, sf0001, tmp_path_factory):
    """The tables as folders of part files, next to a history partitioned by load day."""
    folder = tmp_path_factory.mktemp("tables")
    for name in TABLES:
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "play_history":
            rows.write.partitionBy("ingest_date").parquet(f"{folder}/{name}.parquet")
        else:
            rows.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", [stream_track_counts, stream_feature_upserts, incremental_ingest_stream])
def test_streams_read_folders_like_files(spark, sf0001, folder_tables, job):
    want = rows_of(job(spark, sf0001))
    assert want and rows_of(job(spark, folder_tables)) == want


def test_resumed_ingestion_sees_newer_features(spark, sf0001, tmp_path):
    folder, run = tmp_path / "tables", str(tmp_path / "run")
    spark.read.parquet(f"{sf0001}/play_history.parquet").write.parquet(f"{folder}/play_history.parquet")
    pages = spark.read.parquet(f"{sf0001}/play_pages.parquet").orderBy("fetched_at", "page_id").coalesce(1).collect()
    features = spark.read.parquet(f"{sf0001}/feature_pages.parquet")
    schema = spark.read.parquet(f"{sf0001}/play_pages.parquet").schema
    half = len(pages) // 2
    for mode, part in (("overwrite", pages[:half]), ("append", pages[half:])):
        latest = part[-1].fetched_at
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{folder}/play_pages.parquet")
        features.where(F.col("fetched_at") <= F.lit(latest) if mode == "overwrite" else F.lit(True)).write.mode(
            "overwrite").parquet(f"{folder}/feature_pages.parquet")
        ingest_stream(spark, str(folder), run)
    new = appended_rows(spark, run).where(F.col("batch_page_id").isin([p.page_id for p in pages[half:]]))
    whole = incremental_ingest_stream(spark, sf0001).where(F.col("batch_page_id").isin([p.page_id for p in pages[half:]]))
    assert rows_of(new.select("unique_id", "tempo")) == rows_of(whole.select("unique_id", "tempo"))
