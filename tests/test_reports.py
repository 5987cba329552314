"""Reports over landed pages, cursors, merges and ranks, against plain Python."""

import datetime as dt
import os
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.sql import functions as F

from earworm.operators.graph import pagerank
from earworm.plans import history_checks, ingest, listening, pages
from tests import brute
from tests.oracle import normalise


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def same(df, want):
    assert normalise(map(tuple, df.collect())) == normalise(want)


def landed(folder):
    return {(p["listener_id"], p["unique_id"]): p["played_at"] for p in brute.flatten(folder)
            if p["track_id"] is not None and p["played_at"] is not None}


def test_batch_landing_names(spark, folder):
    batches = defaultdict(list)
    for p in brute.flatten(folder):
        if p["has_track"] and p["played_at"] is not None:
            batches[p["page_id"], p["listener_id"]].append(p["played_at"])
    want = []
    for (page, listener), times in batches.items():
        local = max(times).replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo("America/Los_Angeles"))
        name = f"tracks_{local:%Y-%m-%d_%H-%M}.csv"
        want.append((page, listener, len(times), max(times), f"{local:%Y-%m-%d %H:%M:%S}", name, f"{local:%Y/%m/%d}/{name}"))
    same(pages.batch_landing_names(spark, folder), want)


def test_feature_conflicts(spark, folder):
    versions, found = defaultdict(set), defaultdict(set)
    for page, _, entry in brute.feature_entries(folder):
        versions[entry["id"]].add(tuple(entry.get(f) for f in brute.FEATURES))
        found[entry["id"]].add(page["page_id"])
    same(pages.feature_conflicts(spark, folder), [(t, len(v), len(found[t])) for t, v in versions.items() if len(v) > 1])


def test_feature_lookup_lists(spark, folder):
    firsts = defaultdict(dict)
    for p in brute.flatten(folder):
        if p["track_id"] is not None:
            at = p["played_at"] or dt.datetime.max
            firsts[p["page_id"]][p["track_id"]] = min(at, firsts[p["page_id"]].get(p["track_id"], at))
    want = []
    for page, tracks in firsts.items():
        ids = sorted(tracks, key=lambda t: (tracks[t], t))
        want += [(page, i // 7, ",".join(ids[i:i + 7]), len(ids[i:i + 7])) for i in range(0, len(ids), 7)]
    same(pages.feature_lookup_lists(spark, folder, chunk_size=7), want)


def test_plays_missing_features(spark, folder):
    known = {e["id"] for _, _, e in brute.feature_entries(folder)}
    same(pages.plays_missing_features(spark, folder),
         [(p["page_id"], p["position"], p["listener_id"], p["track_id"], p["unique_id"]) for p in brute.flatten(folder)
          if p["track_id"] is not None and p["track_id"] not in known])


def test_required_field_report(spark, folder):
    plays = brute.flatten(folder)
    same(pages.required_field_report(spark, folder),
         [(c, sum(p[c] is None for p in plays)) for c in ("track_id", "track_name", "artists", "played_at", "unique_id")])


def test_redelivered_pages(spark, folder):
    groups = defaultdict(list)
    for p in brute.rows(folder, "play_pages"):
        if brute.kind_of(p["body"])[0] == "ok":
            groups[p["listener_id"], p["body"]].append((p["fetched_at"], p["page_id"]))
    same(pages.redelivered_pages(spark, folder),
         [(listener, min(g)[1], len(g), max(g)[0]) for (listener, _), g in groups.items() if len(g) > 1])


def test_strict_batches_are_whole_or_absent(spark, folder, tmp_path):
    lookups, batches = {}, defaultdict(list)
    for page, _, entry in brute.feature_entries(folder):
        order = page["fetched_at"], page["page_id"]
        if page["for_page_id"] not in lookups or order > lookups[page["for_page_id"]][0]:
            lookups[page["for_page_id"]] = order, {}
        if order == lookups[page["for_page_id"]][0]:
            lookups[page["for_page_id"]][1].setdefault(entry["id"], entry)
    for p in brute.flatten(folder):
        batches[p["page_id"]].append(p)
    whole = {i for i, plays in batches.items() if i in lookups and all(p["track_id"] in lookups[i][1] for p in plays)}
    want = [(i, p["position"], p["unique_id"], *[lookups[i][1][p["track_id"]].get(f) for f in brute.FEATURES])
            for i in whole for p in batches[i]]
    got = ingest.strict_enrich_batches(spark, folder, str(tmp_path))
    same(got.select("page_id", "position", "unique_id", *brute.FEATURES), want)
    failed = {r.page_id for r in spark.read.parquet(f"{tmp_path}/failed").collect()}
    assert want and failed == batches.keys() - whole


def test_track_transition_rank(spark, sf0001):
    plays, weights = {}, Counter()
    for r in brute.rows(sf0001, "play_history"):
        key, order = (r["listener_id"], r["unique_id"]), (r["upload_timestamp"], r["batch_id"])
        if key not in plays or order < plays[key][0]:
            plays[key] = order, r
    ordered = sorted((k[0], r["played_at"], k[1], r["track_id"]) for k, (_, r) in plays.items())
    for a, b in zip(ordered, ordered[1:]):
        if a[0] == b[0] and a[3] != b[3] and b[1] - a[1] <= dt.timedelta(minutes=30):
            weights[a[3], b[3]] += 1
    nodes = sorted({t for edge in weights for t in edge})
    at, flow = {t: i for i, t in enumerate(nodes)}, np.zeros((len(nodes), len(nodes)))
    for (a, b), w in weights.items():
        flow[at[b], at[a]] = w
    in_weight, out = flow.sum(1), flow.sum(0)
    flow = np.where(out > 0, flow / np.maximum(out, 1), 1 / len(nodes))
    score = np.linalg.solve(np.eye(len(nodes)) - 0.85 * flow, np.full(len(nodes), 0.15 / len(nodes)))
    got = {r.track_id: (r.score, r.in_weight) for r in listening.track_transition_rank(spark, sf0001).collect()}
    assert sorted(got) == nodes
    assert np.allclose([got[t] for t in nodes], np.stack([score, in_weight], 1), rtol=1e-6)


def test_unfinished_ranks_are_an_error(spark):
    edges = spark.createDataFrame([("a", "b", 1), ("b", "a", 2), ("c", "a", 1)], "src string, dst string, weight int")
    with pytest.raises(RuntimeError):
        pagerank(edges, max_iter=2)


def test_compacting_in_place_empties_days_of_repeats(spark, sf0001, tmp_path):
    table = f"{tmp_path}/play_history.parquet"
    history = spark.read.parquet(f"{sf0001}/play_history.parquet")
    day = history.where(F.col("ingest_date") == history.agg(F.max("ingest_date")).first()[0])
    again = day.withColumn("ingest_date", F.date_add("ingest_date", 1)).withColumn(
        "upload_timestamp", F.col("upload_timestamp") + F.expr("interval 1 day"))
    day.union(again).write.partitionBy("ingest_date").parquet(table)
    want = day.select("listener_id", "unique_id").distinct().count()
    assert want > 0 and history_checks.compact_history(spark, str(tmp_path), table).count() == want
    assert spark.read.parquet(table).count() == want


def test_ranks_move_numbers_instead_of_names(spark, monkeypatch):
    from earworm.operators import graph
    numbered = []
    monkeypatch.setattr(graph, "dense_ids", lambda df, *names, number=graph.dense_ids: numbered.append(df.distinct().count()) or number(df, *names))
    edges = [("a", "b", 1), ("b", "a", 2), ("c", "a", 1), ("c", "d", 3)]
    got = {r.node: (r.score, r.in_weight) for r in pagerank(spark.createDataFrame(edges, "src string, dst string, weight int")).collect()}
    flow = np.full((4, 4), 0.25)
    for src, n in zip("abc", range(3)):
        flow[:, n] = [sum(w for s, d, w in edges if (s, d) == (src, dst)) for dst in "abcd"]
        flow[:, n] /= flow[:, n].sum()
    want = np.linalg.solve(np.eye(4) - 0.85 * flow, np.full(4, 0.15 / 4))
    assert numbered == [4] and np.allclose([got[n][0] for n in "abcd"], want) and [got[n][1] for n in "abcd"] == [3, 1, 0, 3]
