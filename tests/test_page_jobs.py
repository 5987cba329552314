import os

import pytest

from earworm.plans import ingest, pages
from tests import brute
from tests.oracle import normalise

SCALES = ["sf0.001", "sf0.01", "odd"]


def _spark_rows(df, cols):
    return normalise(tuple(r[c] for c in cols) for r in df.collect())


def _py_rows(dicts, cols):
    return normalise(tuple(d[c] for c in cols) for d in dicts)


@pytest.fixture(params=SCALES)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_page_status_report(spark, folder):
    got = _spark_rows(pages.page_status_report(spark, folder), ["page_id", "kind", "item_count"])
    want = []
    for p in brute.rows(folder, "play_pages"):
        kind, obj = brute.kind_of(p["body"])
        count = None
        if kind in ("ok", "empty"):
            items = obj.get("items")
            count = len(items) if isinstance(items, list) else 0
        want.append((p["page_id"], kind, count))
    assert got == normalise(want)


def test_flatten_plays(spark, folder):
    cols = ["page_id", "position", "listener_id", "played_at_text", "track_id", "track_name", "artists",
            "played_at", "duration_ms", "track_duration", "spotify_url", "unique_id"]
    assert _spark_rows(pages.flatten_plays(spark, folder), cols) == _py_rows(brute.flatten(folder), cols)


def test_flatten_features(spark, folder):
    cols = ["track_id", *brute.FEATURES]
    want = [{"track_id": k, **v} for k, v in brute.features(folder).items()]
    assert _spark_rows(pages.flatten_features(spark, folder), cols) == _py_rows(want, cols)


def test_enrich_plays_with_features(spark, folder):
    feats = brute.features(folder)
    want = [{**dict.fromkeys(brute.FEATURES), **p, **feats.get(p["track_id"], {})} for p in brute.flatten(folder)]
    cols = ["page_id", "position", "unique_id", *brute.FEATURES]
    assert _spark_rows(pages.enrich_plays_with_features(spark, folder), cols) == _py_rows(want, cols)


def test_fetch_and_enrich_batches(spark, folder):
    cols = ["listener_id", "batch_page_id", "unique_id", "track_name", "artists", "played_at", "track_duration",
            "upload_timestamp", "danceability", "tempo", "time_signature"]
    got = _spark_rows(ingest.fetch_and_enrich_batches(spark, folder), cols)
    assert got == _py_rows(brute.fetch_and_enrich(folder), cols)
