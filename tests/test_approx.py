import math
import os

import pytest

from earworm.plans import approx
from tests.oracle import duck


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_listeners_per_track(spark, folder):
    exact = dict(duck(folder).execute(
        "SELECT track_id, count(DISTINCT listener_id) FROM play_history GROUP BY 1").fetchall())
    got = {r.track_id: r.listeners_est for r in approx.approx_distinct_listeners_per_track(spark, folder).collect()}
    assert set(got) == set(exact)
    for track, n in exact.items():
        if n < 100:
            assert got[track] == n
        assert abs(got[track] - n) <= 0.05 * n


def test_daily_distinct(spark, folder):
    exact = {r[0]: r[1:] for r in duck(folder).execute(
        "SELECT CAST(played_at AS DATE), count(*), count(DISTINCT track_id), count(DISTINCT listener_id) "
        "FROM play_history GROUP BY 1").fetchall()}
    got = approx.approx_daily_distinct_tracks(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, tracks, listeners = exact[r.day]
        assert r.rows == rows
        assert abs(r.tracks_est - tracks) <= 0.05 * tracks
        assert abs(r.listeners_est - listeners) <= 0.05 * listeners


def test_duration_quantiles(spark, folder):
    from earworm.plans import listening_sql
    values = {}
    for lid, d in duck(folder).execute(listening_sql.PLAYS + " SELECT listener_id, duration_ms FROM plays").fetchall():
        values.setdefault(lid, [])
        if d is not None:
            values[lid].append(d)
    got = {r.listener_id: r for r in approx.approx_duration_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for lid, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[lid].n == n
        if n == 0:
            assert got[lid].p50 is None and got[lid].p90 is None
            continue
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, got[lid].p50), (0.9, got[lid].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_heavy_hitters(spark, folder):
    exact = dict(duck(folder).execute(
        "SELECT track_id, count(*) / (SELECT count(*) FROM play_history) FROM play_history GROUP BY 1").fetchall())
    got = {r.track_id: r.share_est for r in approx.approx_heavy_hitter_tracks(spark, folder).collect()}
    assert {t for t, s in exact.items() if s >= 0.01} <= set(got)
    for t, s in got.items():
        assert exact[t] >= 0.009 and abs(s - exact[t]) <= 0.001
