import random

from earworm.llm import repeats

SCHEMA = "doc_id long, text string, kept string"


def brute_force(texts: dict[int, str | None]) -> dict[int, tuple[int, int, int, bytes]]:
    seen, found = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            string = data[at:at + 100]
            if string in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(string)
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        found[doc_id] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return found


def run(spark, rows):
    result = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    return sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in result)


def made_up_texts(seed: int, count: int) -> dict[int, str | None]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(200)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passages = [prose(rng.randint(18, 60)) for _ in range(6)]
    texts: dict[int, str | None] = {}
    for i in range(count):
        parts = [prose(rng.randint(0, 40)) for _ in range(rng.randint(1, 4))]
        parts.insert(rng.randint(0, len(parts)), rng.choice(passages))
        text = rng.choice([" ", "\n"]).join(parts)
        kind = rng.random()
        if i and kind < 0.2:
            text = texts[rng.choice(list(texts))] or ""
            cut = rng.randint(0, len(text))
            text = text[:cut] + rng.choice(["", "x", "yy"]) + text[cut:]
        texts[rng.choice([i, 1000 - i])] = text
    texts[2001], texts[2002], texts[2003] = None, "", "ab" * 400
    texts[2004], texts[2005] = "ab" * 300 + "c", "z" * 99
    return texts


def test_equals_brute_force(spark):
    for seed in range(3):
        texts = made_up_texts(seed, 60)
        want = sorted((d, *v) for d, v in brute_force(texts).items())
        assert run(spark, [(d, t, "other") for d, t in texts.items()]) == want


def test_frequent_anchors_are_dealt_by_string(spark, monkeypatch):
    texts = made_up_texts(9, 80)
    frame = [(d, t, None) for d, t in texts.items()]
    monkeypatch.setattr(repeats, "MOST_PIECES", 2)
    assert run(spark, frame) == sorted((d, *v) for d, v in brute_force(texts).items())


def test_long_texts_are_cut_with_overlap():
    data = bytes(random.Random(3).choices(b"abcdefgh ", k=5000))
    old, repeats.PART_BYTES = repeats.PART_BYTES, 1000
    try:
        parts = [p for group in repeats._parts([7], [data.decode()]) for p in group]
    finally:
        repeats.PART_BYTES = old
    strings = [offset + i for _, offset, part in parts for i in range(len(part) - 99)]
    assert sorted(strings) == list(range(len(data) - 99))


def test_repeated_rows_keep_their_text_and_empty_tables_work(spark):
    text = "".join(random.Random(1).choices("abcdefg ", k=400))
    assert [r[2] for r in run(spark, [(1, text, None), (1, text, None), (2, text, None)])] == [0, 0, 400]
    assert run(spark, []) == []


def test_rows_without_an_id_or_with_a_shared_one_are_judged_by_their_own_text(spark):
    texts = made_up_texts(11, 60)
    rows = [(None if i % 7 == 0 else i // 2, text) for i, text in texts.items()]
    result = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_bytes) for r in result) == sorted((str(i), len((t or "").encode())) for i, t in rows)
    # Whatever their order, one copy of every 100-byte string stays at its first place; a lone text loses only its own repeats.
    alone = repeats.remove_repeats(spark.createDataFrame([(None, texts[3]), (None, texts[3])], "doc_id long, text string")).collect()
    assert {bytes(r.kept) for r in alone} == {brute_force({0: texts[3]})[0][3]}
