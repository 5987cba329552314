import random
import zlib
from collections import Counter, defaultdict

import pytest

from earworm.llm import sharding


@pytest.mark.parametrize("shards", [1, 7, 300])
def test_copies_stay_together_and_sizes_are_near_equal(spark, shards):
    rng = random.Random(shards)
    texts = ["x" * rng.randint(0, 300) + str(i) for i in range(9000)]
    # Groups of copies that weigh up to most of a shard, and one that outweighs several.
    total = sum(len(t) + 16 for t in texts)
    texts += [t for i, size in enumerate([0.2, 0.5, 0.8]) for t in [f"copy {i} " + "y" * 80] * int(size * total / shards / 104)]
    texts += ["hot " * 20] * int(2.5 * total / shards / 96) if shards > 1 else []
    rows = [(i if i % 50 else None, t if i % 99 else None, rng.choice(["a", "a", "a", "b", None]), rng.choice(["en", "de"])) for i, t in enumerate(texts)]
    result = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), shards).collect()

    assert Counter((r.doc_id, r.size, r.text_crc32) for r in result) == Counter(
        (i, len(t or "") + 16, zlib.crc32((t or "").encode())) for i, t, _, _ in rows)
    sizes, slots, places = Counter(), defaultdict(list), defaultdict(set)
    for r in result:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        places[r.text_crc32].add(r.shard)
    assert set(sizes) == set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    hot = zlib.crc32(("hot " * 20).encode())
    assert all(len(found) == 1 for text, found in places.items() if text != hot)
    if shards < 300:
        mean = sum(sizes.values()) / shards
        assert max(abs(size - mean) for size in sizes.values()) < 0.03 * mean
