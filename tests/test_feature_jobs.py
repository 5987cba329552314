"""Feature lags and backfill, the yearly recap, track pairs and similar listeners, each against a plain restatement."""

import datetime as dt
import os
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from earworm.operators.asof import medians, with_next_event
from earworm.plans import features, recap, together
from earworm.schemas import FEATURE_COLUMNS, STORED_HISTORY
from tests import brute
from tests.oracle import normalise


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such table folder")
    return path


def first_copies(folder):
    """One play per listener and play id: the copy loaded first."""
    columns = ["upload_timestamp", "batch_id", "played_at", "track_id", "track_name", "artists", "duration_ms"]
    order = lambda r: [(r[c] is not None, r[c]) for c in columns]
    found = {}
    for row in brute.rows(folder, "play_history"):
        key = row["listener_id"], row["unique_id"]
        if key not in found or order(row) < order(found[key]):
            found[key] = row
    return list(found.values())


def rows_of(df):
    return normalise(tuple(r) for r in df.collect())


def test_feature_refresh_lag(spark, folder):
    landed = defaultdict(list)
    for page, _, entry in brute.feature_entries(folder):
        landed[entry["id"]].append(page["fetched_at"])
    plays = {(p["listener_id"], p["unique_id"]): p for p in brute.flatten(folder) if p["track_id"] is not None and p["played_at"] is not None}
    lags = defaultdict(list)
    for play in plays.values():
        later = [at for at in landed[play["track_id"]] if at >= play["played_at"]]
        lags[play["played_at"].date()].append((min(later) - play["played_at"]).total_seconds() if later else None)
    want = []
    for day, values in lags.items():
        known = [v for v in values if v is not None]
        want.append((day, len(values), len(known), *((statistics.fmean(known), statistics.median(known), max(known)) if known else (None,) * 3)))
    assert rows_of(features.feature_refresh_lag(spark, folder)) == normalise(want)


def test_next_event_and_medians_with_nulls_ties_and_far_events(spark):
    at = lambda minute: dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute)
    rows = [("a", at(0)), ("a", at(5)), ("a", at(5)), ("a", at(59)), ("a", at(9000)), ("b", at(1)), (None, at(1)), ("a", None)]
    events = [("a", at(5)), ("a", at(5)), ("a", at(4000)), (None, at(3)), ("a", None)]
    got = with_next_event(spark.createDataFrame(rows, "k string, t timestamp"), spark.createDataFrame(events, "k string, e timestamp"), "k", "t", "e", "next")
    want = [("a", at(0), at(5)), ("a", at(5), at(5)), ("a", at(5), at(5)), ("a", at(59), at(4000)), ("a", at(9000), None), ("b", at(1), None),
            (None, at(1), None), ("a", None, None)]
    assert rows_of(got) == normalise(want)
    values = {"x": [1.0, 1.0, 7.5, 300.0], "y": [2.5], "z": [5.0] * 9 + [100.0] * 9}
    listed = spark.createDataFrame([(k, v) for k, vs in values.items() for v in [*vs, None]] + [("w", None)], "k string, v double")
    assert rows_of(medians(listed, "k", "v", 2.0)) == normalise((k, statistics.median(vs)) for k, vs in values.items())


def test_backfill_fills_from_responses_then_history(spark, folder):
    landed = {t: e for t, e in brute.features(folder).items() if any(v is not None for v in e.values())}
    history = brute.rows(folder, "play_history")
    measures = lambda r: [r[c] for c in FEATURE_COLUMNS]
    stored = {}
    for row in history:
        if any(v is not None for v in measures(row)):
            key = (row["upload_timestamp"], row["batch_id"], [(v is not None, v) for v in measures(row)])
            stored[row["track_id"]] = max(stored.get(row["track_id"], (key, row)), (key, row), key=lambda x: x[0])
    want = []
    for row in history:
        source = "stored"
        if all(v is None for v in measures(row)):
            known = {"response": landed.get(row["track_id"]), "history": stored.get(row["track_id"], (None, None))[1]}
            source = next((s for s, taken in known.items() if taken), "none")
            row = row | ({c: known[source][c] for c in FEATURE_COLUMNS} if source != "none" else {})
        want.append((*(row[c] for c in STORED_HISTORY.names), source))
    got = features.backfill_history_features(spark, folder)
    assert rows_of(got) == normalise(want)


def test_backfill_rewrites_only_the_days_it_fills(spark, sf0001, tmp_path):
    table = str(tmp_path / "history")
    spark.read.parquet(f"{sf0001}/play_history.parquet").write.partitionBy("ingest_date").parquet(table)
    files = lambda: {os.path.join(d, f) for d, _, fs in os.walk(table) for f in fs if f.endswith(".parquet")}
    before = files()
    filled = features.backfill_history_features(spark, sf0001, table)
    days = {str(r[0]) for r in filled.where(F.col("feature_source").isin("response", "history")).select("ingest_date").distinct().collect()}
    after = files()
    assert {p.split("ingest_date=")[1][:10] for p in before - after} == days
    again = features.backfill_history_features(spark, sf0001, table)
    assert files() == after
    assert rows_of(again.drop("feature_source")) == rows_of(filled.drop("feature_source"))


def test_yearly_listener_recap(spark, folder):
    years, heard = defaultdict(list), defaultdict(set)
    for play in first_copies(folder):
        years[play["listener_id"], play["played_at"].year].append(play)
        heard[play["listener_id"], play["track_id"]].add(play["played_at"].year)
    want = []
    for (listener, year), plays in years.items():
        tracks = Counter(p["track_id"] for p in plays)
        artists = Counter(a for p in plays for a in set(p["artists"].split(", ")) - {""})
        best = lambda counts: min(counts.items(), key=lambda x: (-x[1], x[0].encode()), default=(None, 0))
        top, times = best(tracks)
        name = min((p for p in plays if p["track_id"] == top), key=lambda p: (p["played_at"], p["unique_id"]))["track_name"]
        want.append((listener, year, len(plays), sum(p["duration_ms"] or 0 for p in plays) / 60000, len(tracks),
                     sum(min(heard[listener, t]) == year for t in tracks), top, name, times, *best(artists)))
    assert rows_of(recap.yearly_listener_recap(spark, folder)) == normalise(want)


# Blocks of one or two tracks make every session a long one.
@pytest.mark.parametrize("block", [together.BLOCK_TRACKS, 2])
def test_tracks_played_together(spark, folder, monkeypatch, block):
    monkeypatch.setattr(together, "BLOCK_TRACKS", block)
    listeners = defaultdict(list)
    for play in first_copies(folder):
        listeners[play["listener_id"]].append((play["played_at"], play["unique_id"], play["track_id"]))
    sessions = []
    for plays in listeners.values():
        last = None
        for at, _, track in sorted(plays):
            if last is None or at - last > dt.timedelta(minutes=30):
                sessions.append(set())
            sessions[-1].add(track)
            last = at
    alone = Counter(t for s in sessions for t in s)
    pairs = Counter(p for s in sessions for p in combinations(sorted(s), 2))
    want = [(a, b, n, alone[a], alone[b], n * len(sessions) / (alone[a] * alone[b])) for (a, b), n in pairs.items() if n >= 3]
    assert rows_of(together.tracks_played_together(spark, folder)) == normalise(want)
    assert want


def test_similar_listeners(spark, tmp_path):
    import random
    rng = random.Random(7)
    sets = [set(rng.choices(range(200), k=rng.randint(3, 40))) for _ in range(40)]
    sets += [{t for t in rng.choice(sets) if rng.random() < 0.85} | {rng.randrange(200)} for _ in range(80)] + sets[:5] + [set(range(5)), set(range(3))]
    rows = [(i, f"t{t}") for i, tracks in enumerate(sets) for t in [*tracks, *list(tracks)[:2]]]
    spark.createDataFrame(rows, "listener_id long, track_id string").write.parquet(f"{tmp_path}/play_history.parquet")
    alike = [(a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in combinations(range(len(sets)), 2) if min(len(sets[a]), len(sets[b])) >= 5]
    assert rows_of(together.similar_listeners(spark, str(tmp_path))) == normalise(x for x in alike if x[2] >= 0.6)


def test_pairs_of_tracks_are_counted_once_and_by_number(spark, folder):
    plan = together.tracks_played_together(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    counted = [line for line in plan.splitlines() if "Aggregate [p#" in line]
    assert len(counted) == 1 and "struct" not in plan.split("Generate explode")[0].split("Aggregate [p#")[1]
