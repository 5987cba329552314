"""Plain-Python statements of what the page, cursor, ingest and staging jobs return.

Slow and single-threaded on purpose: they read the tables with DuckDB into
Python lists and apply each rule row by row, as an independent check.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os
import re

import duckdb

DEFAULT_CURSOR = dt.datetime(2024, 8, 2, 0, 0, 0, 10000)
FEATURES = ["danceability", "energy", "key", "loudness", "mode", "speechiness", "acousticness",
            "instrumentalness", "liveness", "valence", "tempo", "time_signature"]
HISTORY_COLUMNS = ["track_id", "track_name", "artists", "played_at", "duration_ms", "track_duration", "spotify_url",
                   "upload_timestamp", "unique_id", *FEATURES]


def rows(folder, table):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rel = con.execute(f"SELECT * FROM read_parquet('{os.path.join(folder, table + '.parquet')}')")
    names = [d[0] for d in rel.description]
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        for k, v in d.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                d[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        out.append(d)
    return out


def kind_of(body):
    try:
        obj = json.loads(body)
    except (ValueError, TypeError):
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    if "error" in obj:
        return "error", obj
    items = obj.get("items")
    if isinstance(items, list) and items:
        return "ok", obj
    return "empty", obj


def parse_ts(text):
    if text is None:
        return None
    try:
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def duration_text(ms):
    if ms is None:
        return None
    return f"{ms // 60000}:{(ms // 1000) % 60:02d}"


def flatten(folder):
    out = []
    for page in rows(folder, "play_pages"):
        kind, obj = kind_of(page["body"])
        if kind != "ok":
            continue
        for pos, item in enumerate(obj["items"]):
            item = item or {}
            track = item.get("track")
            text = item.get("played_at")
            t = track or {}
            artists = t.get("artists")
            tid = t.get("id")
            out.append({
                "page_id": page["page_id"], "position": pos, "listener_id": page["listener_id"],
                "fetched_at": page["fetched_at"], "played_at_text": text, "track_id": tid,
                "track_name": t.get("name"),
                "artists": None if artists is None else ", ".join(a["name"] for a in artists if a.get("name") is not None),
                "played_at": parse_ts(text), "duration_ms": t.get("duration_ms"),
                "track_duration": duration_text(t.get("duration_ms")),
                "spotify_url": (t.get("external_urls") or {}).get("spotify"),
                "unique_id": None if tid is None or text is None else tid + re.sub(r"\W+", "", text),
                "has_track": track is not None,
            })
    return out


def feature_entries(folder):
    """(page, position, entry) of every entry with an id."""
    for page in rows(folder, "feature_pages"):
        try:
            obj = json.loads(page["body"])
        except (ValueError, TypeError):
            continue
        if not isinstance(obj, dict) or not isinstance(obj.get("audio_features"), list):
            continue
        for pos, entry in enumerate(obj["audio_features"]):
            if entry and entry.get("id") is not None:
                yield page, pos, entry


def features(folder):
    best = {}
    for page, pos, entry in feature_entries(folder):
        key = (page["fetched_at"], page["page_id"], -pos)
        cur = best.get(entry["id"])
        if cur is None or key > cur[0]:
            best[entry["id"]] = (key, entry)
    return {tid: {f: e.get(f) for f in FEATURES} for tid, (_, e) in best.items()}


def history_max(folder):
    out = {}
    for r in rows(folder, "play_history"):
        cur = out.get(r["listener_id"])
        if cur is None or r["played_at"] > cur:
            out[r["listener_id"]] = r["played_at"]
    return out


def batch_row(play, feats):
    f = feats.get(play["track_id"], {})
    row = {"listener_id": play["listener_id"], "batch_page_id": play["page_id"],
           "upload_timestamp": play["fetched_at"]}
    for c in HISTORY_COLUMNS:
        if c in FEATURES:
            row[c] = f.get(c)
        elif c != "upload_timestamp":
            row[c] = play[c]
    return row


def required_ok(play):
    return all(play[c] is not None for c in ("track_id", "track_name", "artists", "played_at"))


def fetch_and_enrich(folder):
    cursors = history_max(folder)
    feats = features(folder)
    plays = [p for p in flatten(folder) if p["has_track"] and p["played_at"] is not None
             and p["played_at"] > cursors.get(p["listener_id"], DEFAULT_CURSOR)]
    plays.sort(key=lambda p: (p["fetched_at"], p["page_id"], p["position"]))
    seen, out = set(), []
    for p in plays:
        key = (p["listener_id"], p["unique_id"])
        if key in seen:
            continue
        seen.add(key)
        if required_ok(p):
            out.append(batch_row(p, feats))
    return out


def ingest_page_by_page(folder):
    """Pages applied one at a time in (fetched_at, page_id) order."""
    cursors = dict(history_max(folder))
    present = {(r["listener_id"], r["unique_id"]) for r in rows(folder, "play_history")}
    feats = features(folder)
    by_page = {}
    for p in flatten(folder):
        by_page.setdefault((p["fetched_at"], p["page_id"]), []).append(p)
    out = []
    for key in sorted(by_page):
        page_plays = sorted(by_page[key], key=lambda p: p["position"])
        listener = page_plays[0]["listener_id"]
        cursor = cursors.get(listener, DEFAULT_CURSOR)
        appended = []
        for p in page_plays:
            if not p["has_track"] or not required_ok(p):
                continue
            k = (p["listener_id"], p["unique_id"])
            if p["played_at"] > cursor and k not in present:
                present.add(k)
                appended.append(p)
                out.append(batch_row(p, feats))
        if appended:
            cursors[listener] = max([cursor] + [p["played_at"] for p in appended])
    return out


def staged_check(folder):
    header = ",".join(HISTORY_COLUMNS)
    ints = {"duration_ms", "key", "mode", "time_signature"}
    times = {"played_at", "upload_timestamp"}
    required = ["track_id", "track_name", "artists", "played_at", "upload_timestamp", "unique_id"]
    report, loaded = [], []
    for f in rows(folder, "staged_files"):
        name, content = f["file_name"], f["content"]
        m = re.search(r"\d{4}-\d{2}-\d{2}", name)
        path = None if m is None else m.group(0).replace("-", "/") + "/" + name
        if not name.endswith(".csv"):
            report.append((f["file_id"], name, "ignored", None, path))
            continue
        lines = content.split("\n")
        records = list(csv.reader(io.StringIO(content, newline="")))
        data = [r for r in records[1:] if r]
        status = None
        if lines[0] != header:
            status = "bad_header"
        elif any(line.count('"') % 2 == 1 for line in lines[1:]):
            status = "multiline"
        parsed = []
        if status is None:
            for rec in data:
                row, bad = {}, False
                for c, v in zip(HISTORY_COLUMNS, rec + [""] * (21 - len(rec))):
                    if v == "":
                        row[c] = None
                        continue
                    try:
                        if c in ints:
                            if not re.fullmatch(r"\s*[+-]?\d+\s*", v):
                                raise ValueError(v)
                            row[c] = int(v)
                        elif c in times:
                            row[c] = parse_ts(v.replace(" ", "T", 1))
                            if row[c] is None:
                                raise ValueError(v)
                        elif c in FEATURES:
                            row[c] = float(v)
                        else:
                            row[c] = v
                    except ValueError:
                        bad = True
                parsed.append((row, bad))
            if any(b for _, b in parsed):
                status = "bad_value"
            elif any(any(r[c] is None for c in required) for r, _ in parsed):
                status = "missing_required"
            else:
                status = "accepted"
        report.append((f["file_id"], name, status, len(data), path))
        if status == "accepted":
            for line_no, (r, _) in enumerate(parsed, start=1):
                loaded.append({"file_id": f["file_id"], "listener_id": f["listener_id"],
                               "staged_at": f["staged_at"], "line_no": line_no, **r,
                               "ingest_date": r["upload_timestamp"].date(), "landing_path": path})
    return report, loaded
