import os

import duckdb
import pytest
from pyspark.sql import functions as F

from earworm.streaming import aggregates, features, ingest, staged
from tests import brute
from tests.oracle import normalise

COLS = ["listener_id", "batch_page_id", "unique_id", "track_name", "artists", "played_at", "upload_timestamp",
        "danceability", "tempo"]


def _rows(df, cols):
    return normalise(tuple(r[c] for c in cols) for r in df.collect())


def _py(dicts, cols):
    return normalise(tuple(d[c] for c in cols) for d in dicts)


def _land(src_folder, table, dest, name, where):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"COPY (SELECT * FROM read_parquet('{src_folder}/{table}.parquet') WHERE {where}) "
                f"TO '{dest}/{name}' (FORMAT parquet)")


@pytest.fixture
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_ingest_stream_applies_pages_in_order(spark, sf, tmp_path):
    got = ingest.incremental_ingest_stream(spark, sf, run_folder=str(tmp_path / "run"))
    assert _rows(got, COLS) == _py(brute.ingest_page_by_page(sf), COLS)


def test_ingest_stream_restart_and_redelivery(spark, sf, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    run = str(tmp_path / "run")
    cut = "TIMESTAMPTZ '2025-01-20 00:00:00+00'"
    _land(sf, "play_pages", landing, "play_pages-0001.parquet", f"fetched_at < {cut}")
    ingest.ingest_stream(spark, sf, run_folder=run, landing=str(landing))
    first = ingest.appended_rows(spark, run).count()
    _land(sf, "play_pages", landing, "play_pages-0002.parquet", f"fetched_at >= {cut}")
    # The same early pages land again under a new file: they must add nothing.
    _land(sf, "play_pages", landing, "play_pages-0003.parquet", f"fetched_at < {cut}")
    ingest.ingest_stream(spark, sf, run_folder=run, landing=str(landing))
    every = ingest.appended_rows(spark, run)
    assert first > 0
    assert every.count() == every.select("listener_id", "unique_id").distinct().count()
    assert _rows(every, COLS) == _py(brute.ingest_page_by_page(sf), COLS)
    # A rerun with nothing new appends nothing.
    ingest.ingest_stream(spark, sf, run_folder=run, landing=str(landing))
    assert ingest.appended_rows(spark, run).count() == every.count()


def test_refreshed_summary_counts_stored_and_appended_plays(spark, sf, tmp_path):
    run = str(tmp_path / "run")
    got = ingest.hourly_ingest_and_refresh(spark, sf, run_folder=run).collect()
    stored = duckdb.sql(f"SELECT track_id, track_name, epoch_us(played_at) FROM read_parquet('{sf}/play_history.parquet')")
    appended = ingest.appended_rows(spark, run).select("track_id", "track_name", F.unix_micros("played_at")).collect()
    plays = {}
    for track_id, name, played_at in [*stored.fetchall(), *appended]:
        plays.setdefault(track_id, []).append((played_at, name))
    assert appended
    top = sorted(plays, key=lambda t: (-len(plays[t]), t))[:10]
    assert {r.track_id: r.times_played for r in got} == {t: len(plays[t]) for t in top}
    for r in got:
        first = min(played_at for played_at, _ in plays[r.track_id])
        assert (first, r.track_name) in plays[r.track_id]


def _distinct_plays(folder):
    plays = {}
    for p in brute.flatten(folder):
        if p["has_track"] and p["track_id"] is not None and p["played_at"] is not None:
            plays.setdefault((p["listener_id"], p["unique_id"]), p)
    return list(plays.values())


def test_stream_track_counts(spark, sf, tmp_path):
    counts = {}
    for p in _distinct_plays(sf):
        c = counts.setdefault(p["track_id"], [0, set()])
        c[0] += 1
        c[1].add(p["listener_id"])
    want = [(t, n, len(ls)) for t, (n, ls) in counts.items()]
    got = _rows(aggregates.stream_track_counts(spark, sf, run_folder=str(tmp_path / "r")),
                ["track_id", "plays", "listeners"])
    assert got == normalise(want)


def test_stream_hourly_listener_counts(spark, sf, tmp_path):
    buckets = {}
    for p in _distinct_plays(sf):
        key = (p["listener_id"], p["played_at"].replace(minute=0, second=0, microsecond=0))
        b = buckets.setdefault(key, [0, set()])
        b[0] += 1
        b[1].add(p["track_id"])
    want = [(k[0], k[1], n, len(ts)) for k, (n, ts) in buckets.items()]
    got = _rows(aggregates.stream_hourly_listener_counts(spark, sf, run_folder=str(tmp_path / "r")),
                ["listener_id", "window_start", "plays", "distinct_tracks"])
    assert got == normalise(want)


def test_stream_listening_sessions(spark, sf, tmp_path):
    import datetime as dt
    per = {}
    for p in _distinct_plays(sf):
        per.setdefault(p["listener_id"], []).append((p["played_at"], p["unique_id"], p["track_id"]))
    want = []
    for lid, plays in per.items():
        plays.sort()
        session = [plays[0]]
        for prev, cur in zip(plays, plays[1:]):
            if cur[0] - prev[0] > dt.timedelta(minutes=30):
                want.append((lid, session[0][0], session[-1][0], len(session), len({s[2] for s in session})))
                session = []
            session.append(cur)
        want.append((lid, session[0][0], session[-1][0], len(session), len({s[2] for s in session})))
    got = _rows(aggregates.stream_listening_sessions(spark, sf, run_folder=str(tmp_path / "r")),
                ["listener_id", "session_start", "session_end", "plays", "distinct_tracks"])
    assert got == normalise(want)


def test_stream_page_kind_counts(spark, sf, tmp_path):
    counts = {}
    for p in brute.rows(sf, "play_pages"):
        kind, obj = brute.kind_of(p["body"])
        items = 0
        if kind in ("ok", "empty") and isinstance(obj.get("items"), list):
            items = len(obj["items"])
        key = (p["fetched_at"].replace(minute=0, second=0, microsecond=0), kind)
        c = counts.setdefault(key, [0, 0])
        c[0] += 1
        c[1] += items
    want = [(k[0], k[1], v[0], v[1]) for k, v in counts.items()]
    got = _rows(aggregates.stream_page_kind_counts(spark, sf, run_folder=str(tmp_path / "r")),
                ["hour", "kind", "pages", "items"])
    assert got == normalise(want)


def test_stream_feature_upserts_any_arrival_order(spark, sf, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    run = str(tmp_path / "run")
    cut = "TIMESTAMPTZ '2025-01-20 00:00:00+00'"
    # Later responses land first; the table must still hold the latest entry per track.
    _land(sf, "feature_pages", landing, "feature_pages-0001.parquet", f"fetched_at >= {cut}")
    features.stream_feature_upserts(spark, sf, run_folder=run, landing=str(landing))
    _land(sf, "feature_pages", landing, "feature_pages-0002.parquet", f"fetched_at < {cut}")
    got = features.stream_feature_upserts(spark, sf, run_folder=run, landing=str(landing))
    cols = ["track_id", *brute.FEATURES]
    want = [{"track_id": k, **v} for k, v in brute.features(sf).items()]
    assert _rows(got, cols) == _py(want, cols)


def test_stream_staged_file_loader(spark, sf, tmp_path):
    _, loaded = brute.staged_check(sf)
    cols = ["file_id", "listener_id", *brute.HISTORY_COLUMNS, "ingest_date"]
    got = staged.stream_staged_file_loader(spark, sf, run_folder=str(tmp_path / "r"))
    assert _rows(got, cols) == _py(loaded, cols)
    assert got.where(F.col("track_id").isNull()).count() == 0
