import random
import re
from collections import Counter, defaultdict

import pytest

from earworm.llm import phrases


def brute_force(rows, least, top):
    counts, sizes, found = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = [w for w in re.split(r"[ \t]", piece) if w]
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for i in range(len(words)) for k in range(1, 6) if i + k <= len(words))
    for lang, seen in counts.items():
        frequent = {p: n for p, n in seen.items() if len(p) > 1 and n >= least}
        inside = {p[i:i + k] for p, n in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if n >= seen[p[i:i + k]]}
        scored = []
        for phrase in frequent.keys() - inside:
            a = seen[phrase]
            score, _, left, right = min((1000 * a * sizes[lang] // (seen[phrase[:k]] * seen[phrase[k:]]), k, seen[phrase[:k]], seen[phrase[k:]])
                                        for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        found += [(lang, i, p.decode(), -a, left, right, sizes[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def made_up_rows():
    rng = random.Random(2)
    words = ["the", "of", "The", "New", "york", "é", "\x00", " ", "state", *(f"w{i}" for i in range(30))]
    prose = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", "\r\n"]) for _ in range(n))
    rows = [(prose(rng.randint(0, 80)) + rng.choice(["", "of the New York state of the", "la la la la la la la la"]), rng.choice(["en", "en", None, ""]))
            for _ in range(150)]
    return [(None, "en"), ("", None), ("of the " * 2000, "en"), *rows, *rows[:40]]


# The smaller group sizes make frequent beginnings share their suffixes among several tasks.
@pytest.mark.parametrize("group_rows", [phrases.GROUP_ROWS, 200, 5])
def test_phrases_are_those_of_brute_force(spark, monkeypatch, group_rows):
    monkeypatch.setattr(phrases, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(phrases, "SLICE_CHARS", 3000)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, "x") for row in rows], "text string, lang string, keys string")
    assert sorted(map(tuple, phrases.find_phrases(docs, top=60, least=6).collect())) == brute_force(rows, 6, 60)


def test_no_phrases_without_texts(spark):
    assert phrases.find_phrases(spark.createDataFrame([(None, None)], "text string, lang string")).collect() == []
    assert phrases.find_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []
