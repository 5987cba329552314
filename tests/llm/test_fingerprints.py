import random
import re

import xxhash

from earworm.llm import simhash


def fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_groups_are_those_of_brute_force(spark):
    rng = random.Random(9)
    prose = lambda n: [rng.choice(["the", "Of", "é", "tion", "ing", f"w{rng.randrange(60)}"]) for _ in range(n)]
    bases = [prose(rng.randint(80, 300)) for _ in range(12)]
    texts = [None, "", " \n", "One", "one two", *(" ".join(w if rng.random() > 0.01 else "other" for w in rng.choice(bases)) for _ in range(90))]
    rows = [(None if i % 9 == 0 or i in (5, 6) else i // 2, text) for i, text in enumerate(texts)]
    codes = [fingerprint(text) for text in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(codes):
        for j in range(i):
            if (a ^ codes[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    result = simhash.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    key = lambda row: tuple(str(v) for v in row)
    assert sorted([(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in result], key=key) == sorted(
        [(rows[i][0], codes[i], least[group[i]]) for i in range(len(rows))], key=key)
