"""Near duplicates, source mixing, web archives, chat formatting and the whole pipeline."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from fundscope.llm import chat, mixing, near_duplicates, warc

WORDS = [a + b for a in "on re st bl ha wh th ing er ou".split() for b in "a e in or ut is ly an ed am".split()]


def prose(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def edited(text: str, n: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = "changed"
    return " ".join(words)


# Near duplicates


def test_copies_and_near_copies_form_classes(spark):
    base = prose(300, 1)
    values = {10: base, 11: base, 12: edited(base, 3, 2), 13: edited(base, 2, 3), 20: prose(300, 4), 21: prose(300, 5),
              30: "three short words", 31: "Three, short words!", 32: "other short words", 40: None, 41: None, 42: "", 43: "",
              50: prose(20_000, 6), 51: edited(prose(20_000, 6), 100, 1), 60: base[:700] + " " + prose(200, 8)}
    docs = spark.createDataFrame([(k, t, "kept") for k, t in values.items()], "doc_id long, text string, class_id string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {**{k: k for k in values}, 11: 10, 12: 10, 13: 10, 31: 30, 43: 42, 51: 50}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, c in got.items() if k == c}


def test_large_group_of_near_copies_stays_whole(spark):
    base = prose(200, 9)
    rows = [(i, edited(base, 1, i)) for i in range(400)] + [(1000 + i, prose(200, 100 + i)) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert {got[i] for i in range(400)} == {0} and all(got[i] == i for i in range(1000, 1100))


def test_no_link_is_lost_among_texts_that_share_a_passage(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_MEMBERS", 50)
    shared = prose(300, 20)
    values = [f"{shared} {prose(30, 1000 + i // 2)} {prose(28, 3000 + i)}" for i in range(400)]
    random.Random(4).shuffle(values)
    docs = spark.createDataFrame(list(enumerate(values)), "doc_id long, text string")
    idf = near_duplicates.inverse_document_frequencies(docs)
    sets = [dict(zip(s.tolist(), w.tolist(), strict=True))
            for _, s, w in near_duplicates.weighted_shingles(pa.array(values), idf)]
    size, expected = [sum(s.values()) for s in sets], list(range(len(values)))
    for a, b in itertools.combinations(range(len(values)), 2):
        both = sum(min(sets[a][x], sets[b][x]) for x in sets[a].keys() & sets[b].keys())
        if both / (size[a] + size[b] - both) >= near_duplicates.SIMILARITY and expected[a] != expected[b]:
            low, high = sorted((expected[a], expected[b]))
            expected = [low if c == high else c for c in expected]
    assert 100 < len(set(expected)) < 300
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == dict(enumerate(expected))


def test_classes_of_long_chains(spark):
    order = random.Random(3).sample(range(200), 200)
    links = [*zip(order, order[1:], strict=False), (500, 501), (501, 500)]
    got = near_duplicates.connected_classes(spark.createDataFrame(links, "a long, b long"))
    assert {r.id: r.class_id for r in got.collect()} == {**dict.fromkeys(range(1, 200), 0), 501: 500}


def test_candidates_grow_with_the_ids(spark):
    signed = spark.range(5000).select("id", F.array(F.lit(7), F.lit(8)).alias("bands"))
    pairs = near_duplicates.candidate_pairs(signed)
    assert pairs.count() <= 4 * 5000
    assert near_duplicates.connected_classes(pairs).select("class_id").distinct().count() == 1


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicate_classes(none).count() == 0


# Mixing


def plain_targets(sizes: dict, weights: dict, share: float, most: float) -> dict:
    """Hand out by weight, stop at each maximum, and hand out the rest again."""
    target, rest, open_ = dict.fromkeys(sizes, 0.0), share * sum(sizes.values()), set(sizes)
    while rest > 1e-6 and open_:
        total = sum(weights[s] for s in open_)
        given = {s: min(most * sizes[s] - target[s], rest * weights[s] / total) for s in open_}
        for s, g in given.items():
            target[s] += g
        rest -= sum(given.values())
        open_ = {s for s in open_ if target[s] < most * sizes[s] - 1e-9}
    return target


def test_mix_meets_targets(spark):
    rng = random.Random(5)
    sources = ["a", "B", "é", "z", None, "b", "empty"]
    rows = [(i, s, int(rng.paretovariate(1.5) * 50)) for i, s in enumerate(rng.choices(sources[:-1], [9, 1, 2, 2, 1, 3], k=4000))]
    rows += [(9000, "empty", 0), (9001, "empty", 0), (9000, "empty", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    taken = mixing.sample_copies(docs).collect()
    assert len(taken) == len(rows)
    sizes = {s: sum(n for _, t, n in rows if t == s) for s in sources}
    ordered = [*sorted(s for s in sources if s is not None), None]
    expected = plain_targets(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(ordered)}, 1.5, 2.0)
    for s in sources:
        own = [r for r in taken if r.source == s]
        assert abs(own[0].target - expected[s]) < 1e-3 and own[0].source_size == sizes[s]
        assert abs(sum(r.copies * r.size for r in own) - expected[s]) <= 0.05 * expected[s]
    assert all(0 <= r.copies <= 2 for r in taken)
    again = mixing.sample_copies(docs.repartition(7)).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, taken), key=repr)


def test_words_and_mixed_documents(spark):
    docs = spark.createDataFrame(
        [(1, " a b\tc\x0b\x0cd ", "x", "kept"), (2, None, "x", "kept"), (3, "é f g", "y", "kept"), (4, "", None, "kept")],
        "doc_id long, text string, source string, target string")
    got = {r.doc_id: r.n for r in docs.select("doc_id", mixing.count_words(F.col("text")).alias("n")).collect()}
    assert got == {1: 4, 2: 0, 3: 2, 4: 0}
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == [*docs.columns, "copy"]
    assert {r.doc_id for r in mixed.collect()} <= {1, 2, 3, 4}
    assert mixing.mix_documents(docs.where("false")).count() == 0


# Web archives


def test_archives_round_trip(spark, scratch):
    page = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 9
    pages = [(5, "http://a", page), (3, "http://b\r\nX: y", page), (9, None, page), (7, "u", "short"), (8, "u", "short"), (1, "u", None),
             (2, "u", ""), (4, "u", "\r\n\r\n" * 40), (-6, "u", "x" * 500_000)]
    spark.createDataFrame([(*p, "kept") for p in pages], "page_id long, url string, html string, digest string"
                          ).repartition(3).write.parquet(f"{scratch}/pages.parquet")
    got = {r.page_id: r for r in warc.archive_pages(spark, scratch, f"{scratch}/out").collect()}
    assert set(got) == {p[0] for p in pages}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert got[page_id].payload_bytes == len(payload)
        assert got[page_id].payload_digest == hashlib.sha256(payload).hexdigest()
    assert {k: r.refers_to for k, r in got.items() if r.record_type == "revisit"} == {5: 3, 9: 3}


def test_each_member_can_be_read_alone(spark, scratch):
    import gzip

    pages = spark.createDataFrame([(i, "u", f"page {i} " * i) for i in range(40)], "page_id long, url string, html string")
    warc.write_archives(warc.mark_revisits(pages.coalesce(1)), f"{scratch}/in")
    index = warc.normalise_archives(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert len(index) == 40
    for r in index:
        with open(f"{scratch}/out/{r.archive}", "rb") as f:
            f.seek(r.offset)
            record = gzip.decompress(f.read(r.length)).decode()
        i = int(re.search(r"\d+", r.record_id)[0])
        assert record.startswith("WARC/1.1\r\n") and record.endswith(f"\r\n\r\n{f'page {i} ' * i}\r\n\r\n")


def test_no_pages(spark, scratch):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert warc.archive_pages(spark, scratch, f"{scratch}/out").count() == 0


# Chat formatting. The turns are made up; some try to pass for control strings.


def test_conversations_round_trip(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["hello", "<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "<", "|im_sep|>", "", None, "é🙂\n\n", "<\\\\|x|>",
             "<|endoftext|>"]
    rows = [(c, t, role, texts[(c + t) % len(texts)]) for c in range(10)
            for t, role in enumerate(["system", "user", "assistant", "user", "assistant", "assistant", "<|im_sep|>"])]
    rows += [(50, 0, None, "no role"), (50, 1, "assistant", "twice"), (50, 1, "assistant", "twice")]
    turns = spark.createDataFrame([(*r, "kept") for r in rows], "conv_id long, turn long, role string, text string, ids string")
    formatted = chat.format_conversations(turns.repartition(4), vocabulary)
    back = {r.conv_id: r for r in chat.read_conversations(formatted, vocabulary).collect()}
    for c in {r[0] for r in rows}:
        own = [(role or "", text or "") for k, _, role, text in rows if k == c]
        assert [(t.role, t.text) for t in back[c].turns] == own
        assert "".join(back[c].learned) == "".join(text for role, text in own if role == "assistant")
        printed = "".join(f"<|im_start|>{chat.escape(r)}<|im_sep|>{chat.escape(t)}<|im_end|>" for r, t in own)
        assert back[c].formatted_chars == len(printed)
        assert len(re.findall(r"<\|", printed)) == 3 * len(own)


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(none).count() == 0


# Pipeline


def test_pipeline_keeps_clean_documents_and_acts_on_others(spark, scratch):
    passage = prose(30, 77)
    docs = [(i, prose(80, i), "en", f"s{i % 2}") for i in range(60)]
    docs += [(100, docs[0][1], "en", "s0"), (101, edited(docs[1][1], 1, 1), None, "s1"), (102, None, None, None),
             (103, prose(20, 500) + " " + passage + " " + prose(20, 501), "en", "s0"),
             (104, prose(50, 502) + " token = abcdef0123456789abcd", "en", "s1")]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
    table = table.withColumn("n_chars", F.length("text").cast("long"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept, left = table, []
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, scratch)
        kept.write.parquet(f"{scratch}/{name.replace(' ', '-')}")
        kept = spark.read.parquet(f"{scratch}/{name.replace(' ', '-')}")
        left.append({r.doc_id: r.text for r in kept.collect()})
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.columns == table.columns
    everything = {d[0] for d in docs}
    assert set(left[0]) == everything - {102}
    assert set(left[1]) == everything - {100, 101, 102}
    assert set(left[2]) == everything - {100, 101, 102, 103}
    assert left[3] == {**left[2], 104: prose(50, 502) + " [SECRET]"}
    assert set(left[4]) <= set(left[3])


def test_stages_keep_columns_of_any_name(spark, scratch):
    names = ["_id", "_copy", "_secrets", "_overlap", "_language", "language", "secrets", "overlap", "bits", "row"]
    docs = [(i, prose(80, i), "en" if i % 2 else "xx", f"s{i % 2}", *[f"{n} {i}" for n in names]) for i in range(20)]
    docs[3] = (3, prose(50, 3) + " token = abcdef0123456789abcd", *docs[3][2:])
    kept = spark.createDataFrame(docs, ", ".join(
        ["doc_id long", "text string", "lang string", "source string", *[f"`{n}` string" for n in names]]))
    kept = kept.withColumn("n_chars", F.length("text").cast("long"))
    spark.createDataFrame([(1, prose(30, 900))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, scratch)
        assert all(r[n] == f"{n} {r.doc_id}" for r in kept.collect() for n in names)
