"""Stretches of a text whose words repeat with a period, and texts without the repeats.

A run is a stretch of words in which words one period apart are identical, that holds at
least two periods and some least length, and that no neighbouring word extends. Inside a
run every word occurs at least twice. So a text is first split at the words that occur only
once in it; each part is split again at the words that occur only once there, until no part
changes. In ordinary prose nothing of a run's length survives. The parts that do are
compared with themselves at every distance, shortest first.

Texts are judged alone, inside one pass over the table: nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from earworm.llm.tokens import slices

LEAST_LENGTH = 12
MIX = {reach: np.uint64(0x9E3779B97F4A7C15 + 2 * reach) for reach in (1, 2, 4, 8)}
Run = tuple[int, int, int]

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
ARROW_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in RUN.names]))


def surviving_segments(words: np.ndarray, texts: np.ndarray, least: int = LEAST_LENGTH) -> list[tuple[int, int]]:
    """Parts of the texts in which every word occurs twice or more, as ranges of ``words``.

    ``words`` holds the words of many texts in a row as numbers, ``texts`` the text of each.
    """
    n = len(words)
    order = np.lexsort((words, texts))
    same = (words[order[1:]] == words[order[:-1]]) & (texts[order[1:]] == texts[order[:-1]])
    before, after = np.full(n, -1), np.full(n, n)
    before[order[1:][same]] = order[:-1][same]
    after[order[:-1][same]] = order[1:][same]
    # Positions still in a segment, ascending; a segment is a stretch of neighbours from one text.
    at = np.arange(n)
    while at.size:
        first = np.flatnonzero(np.r_[True, (np.diff(at) > 1) | (texts[at[1:]] != texts[at[:-1]])])
        sizes = np.diff(np.r_[first, at.size])
        start, end = np.repeat(at[first], sizes), np.repeat(at[first] + sizes, sizes)
        stays = ((before[at] >= start) | (after[at] < end)) & (end - start >= least)
        if stays.all():
            return list(zip(at[first].tolist(), (at[first] + sizes).tolist()))
        at = at[stays]
    return []


def scan_lags(words: np.ndarray, least: int = LEAST_LENGTH) -> list[Run]:
    """The runs of ``words`` as (start, length, period), by comparing it with itself at growing distances.

    Two runs with periods p < q share fewer than p + q words. So a run that fills most of a
    stretch leaves no room for a longer period but at its two ends, and only those are scanned on.
    """
    # Long lags compare 16 words at once, so that common words alone don't look like a run.
    windows = words.astype(np.uint64)
    for reach in (1, 2, 4, 8):
        windows = windows[:-reach] * MIX[reach] + windows[reach:]
    found: set[Run] = set()
    stretches = [(0, len(words), 1)]
    while stretches:
        low, high, lag = stretches.pop()
        while high - low >= max(least, 2 * lag):
            # A run shows as this many matches in a row, so they meet every grid of such steps.
            need = max(lag, least - lag)
            grid, width = (words, 1) if lag < 32 else (windows, 16)
            step, last = need - width + 1, high - lag - width + 1
            longest = None
            if (grid[low:last:step] == grid[low + lag:last + lag:step]).any():
                left, right = words[low:high - lag], words[low + lag:high]
                edges = np.flatnonzero(np.diff(np.r_[False, left == right, False]))
                for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
                    start, end = low + a, low + b + lag
                    # Within a run of a shorter period, a longer one is no period of its own.
                    if b - a >= need and not any(s <= start and end <= s + n for s, n, p in found if p < lag):
                        found.add((start, end - start, lag))
                        longest = max(longest or (0, 0), (end - start, start))
            lag += 1
            if longest and 2 * (longest[0] - lag) >= high - low:
                start, end = longest[1], sum(longest)
                # Beside this run a longer period q needs 2 q words, fewer than q + lag of them shared.
                before, after = start - low + lag, high - end + lag
                stretches += [(low, min(high, start + lag + before), lag), (max(low, end - lag - after), high, lag)]
                break
    return sorted((s, n, p) for s, n, p in found)


def _without_repeats(words: list[bytes], runs: list[Run]) -> bytes:
    if not runs:
        return b" ".join(words)
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(keep)])


def collapse_runs(docs: DataFrame, least: int = LEAST_LENGTH) -> DataFrame:
    """``docs`` with n_words, ``runs`` and ``kept``: the text with one period left of every run.

    Words are what stands between ASCII white space. ``runs`` holds start (counted from 0),
    length and period in words, by start, then period; a run has at least ``least`` words and
    two periods. ``kept`` is UTF-8, its words joined by one space. A null or empty text has no
    words and no runs. Other columns stay, under any name but those three.
    """
    docs = docs.drop("n_words", "runs", "kept")
    text_at = docs.columns.index("text")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_at).to_pylist()
            for first, last in slices(texts):
                split = [(t or "").encode().split() for t in texts[first:last]]
                sizes = [len(words) for words in split]
                starts = np.cumsum([0, *sizes])
                numbers = pa.array([w for words in split for w in words], pa.binary()).dictionary_encode().indices.to_numpy()
                runs: list[list[Run]] = [[] for _ in split]
                for low, high in surviving_segments(numbers, np.repeat(np.arange(len(split)), sizes), least):
                    text = int(np.searchsorted(starts, low, "right")) - 1
                    shift = low - int(starts[text])
                    runs[text] += [(shift + start, length, period) for start, length, period in scan_lags(numbers[low:high], least)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, last - first).columns, pa.array(sizes, pa.int64()),
                     pa.array([[dict(zip(RUN.names, run)) for run in found] for found in runs], ARROW_RUNS),
                     pa.array([_without_repeats(*pair) for pair in zip(split, runs)], pa.binary())],
                    [*batch.schema.names, "n_words", "runs", "kept"])

    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("runs", T.ArrayType(RUN)), T.StructField("kept", T.BinaryType())])
    return docs.mapInArrow(search, schema)
