"""All keys and passwords here are made up for the tests."""

import random
import re

from earworm.llm import secrets

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)


def fixed_patterns(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(secrets.KINDS[kind], start, end) for start, kind, end in sorted(found)]


def find(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
    return {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.find_secrets(docs).collect()}


def test_fixed_patterns_match_regular_expressions(spark):
    rng = random.Random(4)
    parts = ["password", "PassWd", "ſecret", "token", "api_key", "APIKEY", '"', "'", " ", "  ", ":", "=", "==", "short", "longer.value-12", "AKIA",
             "ABCDEFGH12345678", "0123456789abcdef", "deadbeef", "é", "😀", "\n", "secret:", "token = "]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(400)), "0123456789abcdef " * 3000]
    found = find(spark, texts)
    for i, text in enumerate(texts):
        assert [s for s in found[i] if s[0] != "random"] == fixed_patterns(text or ""), text


def test_random_keys_are_told_from_words_and_ordered_signs(spark):
    rng = random.Random(1)
    syllables = ["tion", "the", "ment", "ing", "der", "schaft", "ra", "lich", "be", "en", "ver", "keit"]
    keys = ["".join(rng.choices(secrets.ENCODINGS[10], k=rng.randint(40, 60))) for _ in range(60)]
    words = ["".join(rng.choices(syllables, k=12)) for _ in range(300)]
    ordered = ["abcdefghijklmnopqrstuvwxyzabcdefghijklmnopqrstuvwxyz", "0123456789" * 4, "ab" * 20, "=" * 40, "x" * 45]
    found = find(spark, [*keys, *words, *ordered, *(f"é {k} {k}" for k in keys[:5])])
    judged = [any(s[0] == "random" for s in found[i]) for i in range(len(found))]
    assert sum(judged[:60]) >= 54
    assert sum(judged[60:360]) <= 6
    assert not any(judged[360:365])
    for i, key in enumerate(keys[:5]):
        if judged[i]:
            assert [s for s in found[365 + i] if s[0] == "random"] == [("random", 2, 2 + len(key)), ("random", 3 + len(key), 3 + 2 * len(key))]


def test_empty_table(spark):
    assert find(spark, []) == {}
