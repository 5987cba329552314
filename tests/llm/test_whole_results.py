"""Counts, token pieces, source targets and the whole pipeline against plain restatements. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from earworm.llm import mixing, packing, quality
from earworm.llm.tokens import encoder, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed, count=120):
    rng = random.Random(seed)
    words = ["the", "of", "é", "日本", "#", "a|b", "\x1c", "\x85", " ", "<b>", *(f"w{i}" for i in range(9))]
    text = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", "\n", "\t", "\r\n", "\n\n"]) for _ in range(rng.randint(0, 60)))
    return [None, "", " \n", "one", *(text() for _ in range(count))]


def quality_counts(text):
    text = text or ""
    words, lines, seen, dup_lines = WORD.findall(text), text.split("\n"), set(), 0
    for line in filter(WORD.search, lines):
        dup_lines += line in seen
        seen.add(line)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup_lines, len(repeated)


def test_quality_counts_are_those_of_brute_force(spark):
    texts = made_up_texts(1)
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    for r in quality.judge_documents(docs).collect():
        counts = quality_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0]) and not (r.kept and r.base_failed)


def test_packed_pieces_hold_the_ids_of_the_tokenizer(spark):
    texts = [*made_up_texts(2, 40), "word and number 17, " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = defaultdict(list)
    for p in packing.pack_pieces(packing.token_pieces(docs, tokenizer_file()), ["doc_id", "start"]).orderBy("doc_id", "start").collect():
        assert p.start == len(found[p.doc_id]) and p.length == len(p.ids) // 4
        found[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    tokenizer = encoder(tokenizer_file()).tokenizer
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}


def source_targets(sizes):
    """Sources above twice their size stop there, and the others share what is left, until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, full = 1.5 * sum(sizes.values()), {}
    while True:
        open_weight = sum(weight[s] for s in sizes if s not in full)
        above = [s for s in sizes if s not in full and left * weight[s] / open_weight > 2 * sizes[s]]
        if not above:
            return {s: full.get(s, left * weight[s] / open_weight if open_weight else 0) for s in sizes}
        full |= {s: 2 * sizes[s] for s in above}
        left -= sum(2 * sizes[s] for s in above)


@pytest.mark.parametrize("seed", [1, 2])
def test_sources_come_near_the_targets_of_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = [(i, rng.choice(["a", "a", "a", "B", "é", "z", None]), "w " * rng.randint(0, 80)) for i in range(800)]
    sizes, taken, targets = Counter(), Counter(), {}
    for _, source, text in rows:
        sizes[source] += text.count("w")
    by_id = {i: source for i, source, _ in rows}
    for r in mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect():
        taken[by_id[r.doc_id]] += r.taken
        targets[by_id[r.doc_id]] = r.target
        assert 0 <= r.taken <= 2 * r.size and r.source_size == sizes[by_id[r.doc_id]]
    assert targets == pytest.approx(source_targets(sizes))
    assert all(abs(taken[s] - t) <= 0.03 * t for s, t in targets.items())


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    rng = random.Random(3)
    shared = "This line stands under every single page of the site"
    prose = [" ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(150)) for _ in range(30)]
    rows = [(i, f"{text}\n{shared}", "en", "web", 1) for i, text in enumerate(prose)]
    rows += [(100, prose[4], "en", "web", 1), (101, "too short", "en", "web", 1), (102, "buy this now and " * 40, "en", "web", 1), (103, None, None, None, 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    pieces = {(p.doc_id, p.start): p.ids for p in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    ids = defaultdict(list)
    for doc_id, start in sorted(pieces):
        ids[doc_id] += np.frombuffer(pieces[doc_id, start], "<u4").tolist()
    tokenizer = encoder(tokenizer_file()).tokenizer
    texts = sorted(tokenizer.decode(found[:-1]) for found in ids.values())
    assert texts == sorted([*prose[:-1], f"{prose[-1]}\n{shared}"])
