"""Shared lines against a plain restatement of the rule. All texts are made up for the tests."""

import random
from collections import defaultdict

import pytest

from earworm.llm import line_dedup

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key_of(line):
    return line.strip(" \t\n\v\f\r").translate(SMALL)


def brute_force(rows):
    holders = defaultdict(list)
    for doc_id, text in rows:
        for key in {key_of(line) for line in (text or "").split("\n")}:
            holders[key].append(doc_id)
    result = []
    for doc_id, text in rows:
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            ids = holders[key_of(line)]
            known = [i for i in ids if i is not None]
            if len(key_of(line)) < 20 or len(ids) < 3 or doc_id is None or doc_id == max(known):
                kept.append(line)
        result.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(result, key=str)


def made_up_rows(seed):
    rng = random.Random(seed)
    lines = [f"Ärger line number {i} of the lot" for i in range(60)] + ["short", "", "É" * 19, "é" * 20, " \t" * 20]
    spelled = lambda line: rng.choice(["", " ", "\t"]) + (line.upper() if line.isascii() and rng.random() < 0.3 else line) + rng.choice(["", "\r"])
    text = lambda: "\n".join(spelled(rng.choice(lines)) for _ in range(rng.randint(0, 6)))
    rows = [(i, text()) for i in rng.sample(range(1000), 90)]
    common = "This line stands in every third document"
    rows = [(i, f"{t}\n{common}" if i % 3 == 0 else t) for i, t in rows]
    return [*rows, *rows[:5], (rows[0][0], text()), (None, text()), (None, f"x\n{lines[0]}\n{lines[1]}"), (2000, None), (2001, "")]


@pytest.mark.parametrize("batches, common_part", [(1, 1000), (2, 5), (5, 1), (9, 1000)])
def test_shared_lines_go_as_by_brute_force(spark, monkeypatch, batches, common_part):
    monkeypatch.setattr(line_dedup, "COMMON_PART", common_part)
    rows = made_up_rows(batches)
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, key string")
    got = [(r.doc.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in line_dedup.drop_shared_lines(docs, batches).collect()]
    assert sorted(got, key=str) == brute_force(rows)


def test_each_batch_is_cleaned_as_it_comes(spark):
    runs = line_dedup.LineRuns(runs_per_level=2)
    batches = [[(9, b"a"), (9, b"b")], [(7, b"a"), (6, b"c")], [(5, b"a"), (4, b"a"), (4, b"b")], [(3, b"a"), (2, b"b")]]
    gone = [{tuple(r) for r in runs.add(spark.createDataFrame(b, "doc_id long, key binary")).collect()} for b in batches]
    assert gone == [set(), set(), {(7, b"a"), (5, b"a"), (4, b"a")}, {(3, b"a"), (4, b"b"), (2, b"b")}]
