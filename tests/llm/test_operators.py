"""The operators on small tables with null, empty, repeated and clashing values. All texts are made up for the tests."""

import zlib
from array import array

import numpy as np
from pyspark.sql import functions as F

from earworm.llm import components, embeddings, line_dedup, mixing, packing, quality, sharding, simhash, token_files, url_filter
from earworm.llm.tokens import encoder, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string"
LINE = "A line that many of the documents share"
TEXTS = [None, "", "one", f"{LINE}\nfirst own line", f"  {LINE.upper()} \nsecond", f"x\n{LINE}", "z" * 30_000, "été  a\n b" * 40, "one"]


def documents(spark, texts=TEXTS):
    rows = [(i, t, None if i % 3 else "en", None if i % 4 == 0 else f"s{i % 2}", 1, "other") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_token_files_round_trip(spark, tmp_path):
    ids = [array("I", e.ids + [2]).tobytes() for e in encoder(tokenizer_file()).tokenizer.encode_batch(
        [t or "" for t in TEXTS], add_special_tokens=False)]
    token_files.write_token_files(documents(spark), f"{tmp_path}/files", tokenizer_file())
    got = token_files.read_token_files(spark, f"{tmp_path}/files").orderBy("doc_id").collect()
    assert [bytes(r.ids) for r in got] == ids
    assert [r.start for r in got] == [sum(map(len, ids[:i])) // 4 for i in range(len(ids))]


def test_packing_takes_every_token_once(spark):
    pieces = packing.pack_pieces(packing.token_pieces(documents(spark), tokenizer_file()), ["doc_id", "start"]).collect()
    windows, texts = {}, {}
    for p in pieces:
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
        texts.setdefault(p.doc_id, []).append((p.start, p.length))
    for spans in [*windows.values(), *texts.values()]:
        spans.sort()
        assert [s for s, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
    assert len(texts) == len(TEXTS) and all(sum(n for _, n in w) <= 2048 for w in windows.values())


def test_plan_uses_the_whole_histogram():
    rng = np.random.default_rng(1)
    histogram = {int(n): int(c) for n, c in zip(range(1, 129), rng.integers(0, 500, 128))}
    used = dict.fromkeys(histogram, 0)
    for way, count in packing.plan_windows(histogram, 128):
        assert sum(way) <= 128
        for n in way:
            used[n] += count
    assert used == histogram


def test_shared_lines_stay_in_the_last_document(spark):
    rows = {r.doc.doc_id: r for r in line_dedup.drop_shared_lines(documents(spark)).collect()}
    assert [rows[i].kept_text for i in (3, 4, 5)] == ["first own line", "second", f"x\n{LINE}"]
    assert (rows[0].n_lines, rows[0].kept_text, rows[3].doc.size) == (1, "", "other")


def test_quality_counts_and_verdicts(spark):
    clean = "The quick brown fox jumps over the lazy dog near our old river bank today."
    rows = quality.judge_documents(documents(spark, [clean, "a b c d e " * 9, None, clean.replace(" ", " ### ")] + [clean] * 30)).collect()
    kept = {r.doc_id: r.kept for r in rows}
    assert [kept[i] for i in range(5)] == [True, False, False, False, True]
    assert quality.keep_good_documents(documents(spark, [clean])).columns == documents(spark).columns


def test_near_duplicate_groups(spark):
    words = " ".join(f"word{i}" for i in range(400))
    got = {r.doc_id: r.component_id for r in simhash.group_near_duplicates(
        documents(spark, [words, None, words + " more", "", "other text here now"])).collect()}
    assert got == {0: 0, 1: 1, 2: 0, 3: 1, 4: 4}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in components.smallest_linked(links).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_vectors_link_as_by_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((40, 16))
    vectors = np.concatenate([vectors, vectors[:20] + rng.normal(0, 0.25, (20, 16)), vectors[:3]])
    rows = [(i, i % 2, v.tolist()) for i, v in enumerate(vectors)] + [(90, None, [1.0] * 16), (91, 0, None), (92, 0, [0.0] * 16)]
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = (units @ units.T >= 0.93) & (np.arange(63)[:, None] % 2 == np.arange(63) % 2)
    got = {r.vec_id: r.n_links for r in embeddings.group_near_vectors(
        spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")).collect()}
    assert got == {**{i: int(near[i].sum()) - 1 for i in range(63)}, 90: 0, 91: 0, 92: 0}


def test_mix_and_shards_cover_all_rows(spark):
    docs = documents(spark, [" ".join(["w"] * (i % 50)) for i in range(300)])
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == 300 and all(0 <= r.taken <= 2 * r.size for r in rows)
    assert sum(r.taken for r in rows) > 1.4 * sum(r.size for r in rows)
    shards = sharding.shard_documents(documents(spark), 4).collect()
    assert sorted(r.text_crc32 for r in shards) == sorted(zlib.crc32((t or "").encode()) for t in TEXTS)


def test_small_sources_come_near_their_targets(spark):
    targets = {0: 7.2e9, 1: 150_000.0, 2: 500.0, 3: 31.0, 4: 1.0, 5: 0.0}
    blocks = mixing.deal_blocks(spark.createDataFrame(list(targets.items()), "number int, target double")).collect()
    quotas = dict.fromkeys(targets, 0)
    for b in blocks:
        quotas[b.number] += b.words
    assert all(abs(quotas[n] - t) <= 0.04 * t for n, t in targets.items())
    assert len({(b.number, b.place) for b in blocks}) == len(blocks) and len({b.shard for b in blocks if b.number == 1}) == 16


def test_quality_limits_hold_in_a_source_with_much_junk(spark):
    clean = "The quick brown fox jumps over the lazy dog near our old river bank today."
    texts = [clean.replace(" ", " ### ") if i % 5 < 2 else clean for i in range(400)]
    docs = documents(spark, texts).withColumn("lang", F.lit("en")).withColumn("source", F.lit("s"))
    assert all(r.kept == (r.doc_id % 5 >= 2) for r in quality.judge_documents(docs).collect())


def test_unlabelled_hosts_are_judged_by_their_domain(spark):
    hosts = [f"h{i % 20}.bad.org" for i in range(400)] + [f"h{i % 20}.good.org" for i in range(400)]
    hosts += ["new.bad.org", "new.good.org", "new.other.org", "new.else.com"]
    pages = spark.createDataFrame([(i, f"https://{h}/p") for i, h in enumerate(hosts)], "page_id long, url string")
    labels = spark.createDataFrame([(i, int(i >= 400), 0) for i in range(800)], "page_id long, quality int, toxic int")
    got = {r.host: r.verdict for r in url_filter.judge_urls(pages, labels, rules={"none.net/": "block"}).collect()}
    assert [got[h] for h in hosts[-4:]] == ["block", "allow", "allow", "allow"]
    assert got["h1.bad.org"] == "block" and got["h1.good.org"] == "allow" and len(got) == 44


def test_sites_under_a_shared_suffix_are_judged_apart(spark):
    rows = [(f"h{i % 20}.{site}.co.uk", site == "bad") for site in ("bad", "good") for i in range(200)]
    rows += [("new.bad.co.uk", None), ("new.good.co.uk", None)]
    got = {r.host: r.rate for r in url_filter.host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert got["new.bad.co.uk"] > 0.9 and got["new.good.co.uk"] < 0.1


def test_documents_without_an_id_of_their_own_stay(spark):
    texts = [" ".join(f"{name}{i}" for i in range(200)) for name in ("ash", "elm", "fir", "oak", "yew")]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (9, texts[4]), (None, texts[4]), (8, texts[4])]
    docs = spark.createDataFrame([(i, t, "en", "s", 1, "other") for i, t in rows], SCHEMA)
    kept = simhash.keep_first_of_group(docs)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == set(rows[:5]) and kept.count() == 5
    assert {r.text for r in mixing.mix_documents(kept, share=2.0).collect()} == set(texts)


def test_empty_tables(spark):
    docs = documents(spark, [])
    for result in (sharding.shard_documents(docs, 4), quality.judge_documents(docs), line_dedup.drop_shared_lines(docs),
                   simhash.group_near_duplicates(docs), mixing.mix_sources(docs), mixing.mix_documents(docs),
                   packing.pack_pieces(packing.token_pieces(docs, tokenizer_file()), ["doc_id", "start"])):
        assert result.count() == 0
