import random

import numpy as np

from earworm.llm.periodic import collapse_runs, scan_lags, surviving_segments


def brute_force(words, least=12):
    """Every stretch that keeps a period, as long as it goes, unless a shorter period fits it too."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            shorter = any(all(words[i] == words[i + p] for i in range(start, end + period - p)) for p in range(1, period))
            if end > start and length >= max(least, 2 * period) and not shorter:
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def looped_words(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 9, 40])) for _ in range(rng.randint(0, 150))]
    for _ in range(rng.randint(0, 3) if len(words) > 12 else 0):
        start, period = rng.randrange(len(words)), rng.randint(1, 45)
        for i in range(start + period, rng.randint(start, len(words))):
            words[i] = words[i - period]
    return words


def test_runs_are_those_of_brute_force():
    rng = random.Random(3)
    for _ in range(700):
        words = looped_words(rng)
        numbers = np.array(words, int)
        found = [(low + start, length, period) for low, high in surviving_segments(numbers, np.zeros(len(words), int))
                 for start, length, period in scan_lags(numbers[low:high])]
        assert sorted(found) == brute_force(words), words


def test_texts_keep_one_period_of_every_run(spark):
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one", "la " * 40_000, "a b c " * 5 + "end x", *(" ".join(f"é{w}" for w in looped_words(rng)) for _ in range(60))]
    rows = [(None if i == 3 else i % 50, t, "own") for i, t in enumerate(texts)]
    result = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    expected = []
    for doc_id, text, _ in rows:
        words = (text or "").split(" ") if "\t" not in (text or "") else []
        words = [w for w in words if w]
        runs = [(0, 40_000, 1)] if len(words) == 40_000 else brute_force(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((str(doc_id), text, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    order = lambda row: (row[0], row[1] or "")
    assert sorted([(str(r.doc_id), r.text, r.n_words, [tuple(x) for x in r.runs], r.kept.decode()) for r in result], key=order) == sorted(expected, key=order)


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
