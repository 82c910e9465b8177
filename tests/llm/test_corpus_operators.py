"""Corpus operators against brute-force versions and exact round trips, on small made-up rows."""

import hashlib
import os
import random
import textwrap
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickrank.llm import (
    decontaminate,
    exact,
    importance,
    jobs,
    licenses,
    packing,
    ranking,
    repeats,
    simhash,
    suffixes,
    toxicity,
    warc,
    webtext,
)

WORDS = "river stone light garden winter paper silver market window forest letter summer bridge engine".split()
ODD_TEXTS = [None, "", " ", "\n\t ", "a", "é ü", "one  two", "one two", "one\n two", "x" * 300_000, "w " * 50_000]


def prose(seed: int, words: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + str(rnd.randint(0, 30)) * (rnd.random() < 0.3) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, copies, near-copies and a null id, with a column named like one of the results."""
    texts = ODD_TEXTS + [prose(i, 80) for i in range(20)] * 2 + [prose(i, 80) + " end" for i in range(5)]
    rows = [(i * 7 % 101 - 20, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(4).cache()


def with_ids(docs):
    return {r.doc_id: r.text or "" for r in docs.collect() if r.doc_id is not None}


def test_exact_duplicates(docs):
    texts = {i: " ".join(_ascii_split(t)) for i, t in with_ids(docs).items()}
    groups = {}
    for i, t in texts.items():
        groups.setdefault(t, []).append(i)
    got = {r.doc_id: r for r in exact.exact_duplicates(docs).collect()}
    assert len(got) == len(texts) + 1
    for i, t in texts.items():
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(groups[t]), len(groups[t]), i == min(groups[t]))


def test_different_texts_under_one_id_are_no_group(spark):
    docs = spark.createDataFrame([(1, "one text"), (1, "another"), (None, "third"), (None, "fourth")], "doc_id long, text string")
    assert [(r.group_size, r.kept) for r in exact.exact_duplicates(docs).collect()] == [(1, True)] * 4


def _ascii_split(text):
    import re

    return re.split(r"[\x20\x09-\x0D]+", text)


def test_simhash_groups_match_brute_force(docs):
    def bits(text):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: bits(t) for i, t in with_ids(docs).items()}
    component = {i: i for i in prints}
    changed = True
    while changed:
        new = {i: min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
        changed, component = new != component, new
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], component[i]) for i in prints}


def test_bk_tree_links_all_within_radius():
    rnd = np.random.default_rng(1)
    base = rnd.integers(0, 1 << 63, 40, dtype=np.uint64)
    values = np.unique(np.concatenate([base ^ np.uint64(1 << int(a) | 1 << int(b)) for a, b in rnd.integers(0, 63, (9, 2))]))
    group = simhash.linked(values, 4)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    reach = near
    while (more := reach @ reach).sum() != reach.sum():
        reach = more
    assert ((group[:, None] == group[None, :]) == reach).all()


def test_sorted_suffixes():
    rnd = np.random.default_rng(2)
    for _ in range(300):
        text = rnd.integers(1, 3, rnd.integers(0, 60))
        assert suffixes.sorted_suffixes(text, 60).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_repeats_match_brute_force(spark, docs, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 3000)
    texts = {i: t.encode() for i, t in with_ids(docs.where("length(text) < 5000 OR text IS NULL")).items()}
    first = {}
    for i in sorted(texts):
        for p in range(len(texts[i]) - 49):
            first.setdefault(texts[i][p : p + 50], i)
    got = {r.doc_id: r for r in repeats.remove_repeats(docs.where("length(text) < 5000 OR text IS NULL")).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        gone = np.zeros(len(text) + 1, bool)
        for p in range(len(text) - 49):
            gone[p : p + 50] |= first[text[p : p + 50]] < i
        assert bytes(got[i].kept) == bytes(b for b, g in zip(text, gone) if not g)
        assert len(got[i].spans) == (np.diff(gone.astype(int), prepend=0) == 1).sum()


def test_packing_round_trip(docs):
    file = jobs.tokenizer_file()
    tokenizer = Tokenizer.from_file(file)
    pieces = packing.pack(docs, file).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert by_doc.keys() == texts.keys()
    for i, parts in by_doc.items():
        ids = b"".join(bytes(p.token_ids) for p in sorted(parts, key=lambda p: p.start))
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(texts[i], add_special_tokens=False).ids + [1]
    for parts in by_sequence.values():
        end = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= packing.SEQUENCE_TOKENS


def test_best_cuts_are_cheapest():
    ends, fees = np.array([3, 5, 8, 9, 12, 15]), np.array([0, 2, 0, 2, 0, 0])

    def cost(cuts):
        sizes = np.diff([0, *cuts])
        return np.inf if max(sizes) > 8 else sum(8 - sizes) + sum(fees[list(ends).index(c)] for c in cuts)

    options = [[e for i, e in enumerate(ends[:-1]) if m >> i & 1] + [15] for m in range(32)]
    assert cost(packing.best_cuts(ends, fees, 8)) == min(map(cost, options))


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://a.example/", "<p>é"), (2, None, "<p>é"), (5, "u", None), (4, "u", ""), (3, "v", "z" * 100_000), (None, "u", "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifests = []
    for name in ("first", "second"):
        folder = f"file://{tmp_path}/{name}"
        manifests.append(sorted(warc.write_archive(table, folder, file_bytes=150).collect()))
    assert manifests[0] == manifests[1] and len(manifests[0]) > 1
    got = {r.page_id: r for r in warc.read_archive(spark, folder).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: None, 2: 1, 3: None, 4: None, 5: 4}
    for page_id, url, html in pages[:5]:
        payload = (html or "").encode()
        assert (got[page_id].url, got[page_id].payload_bytes, got[page_id].payload_digest) == (url, len(payload), warc.digest(payload))
        assert got[page_id].payload is None or bytes(got[page_id].payload) == payload


def test_archive_keeps_every_payload_of_a_repeated_id(spark, tmp_path):
    table = spark.createDataFrame([(1, "a", "same"), (2, "b", "same"), (2, "c", "other")], "page_id long, url string, html string")
    warc.write_archive(table, f"file://{tmp_path}/pages")
    got = {r.url: (r.refers_to, r.payload and bytes(r.payload)) for r in warc.read_archive(spark, f"file://{tmp_path}/pages").collect()}
    assert got == {"a": (None, b"same"), "b": (1, None), "c": (None, b"other")}


def test_main_text():
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a>Menu</a></nav><div class='ad'>Buy, now.</div>"
        "<article><h1>Title &amp; more</h1><p>First <b>para</b>graph,\n long enough.<br>Next.<p>Second.<section class='comments'><p>Nice!</section>"
        "</article><footer>End</footer>"
    )
    assert webtext.main_text(page) == "Title & more First paragraph, long enough. Next. Second."
    assert webtext.main_text(None) == webtext.main_text("") == webtext.main_text("<a '" * 5000) == ""


def test_main_text_inside_marked_wrappers():
    text = "<p>First, a long enough paragraph.</p><p>Second, a long enough paragraph.</p>"
    for start, end in (("<div id='page' class='has-sidebar'>", "</div>"), ("<form>", "</form>"), ("<main class='content no-sidebar'>", "</main>")):
        page = f"<body>{start}<nav>Menu</nav>{text}<div class='sidebar'>Buy.</div>{end}</body>"
        assert webtext.main_text(page) == "First, a long enough paragraph. Second, a long enough paragraph."


def test_short_parts_of_the_main_text_are_kept():
    line = "A paragraph, as long as the others."
    lead = f"<body><nav>Menu</nav><div><div><p>{line}</div><div>{f'<p>{line}' * 10}</div></div></body>"
    assert webtext.main_text(lead) == " ".join([line] * 11)
    assert webtext.main_text(f"<main><h1>Title</h1><article>{f'<p>{line}' * 10}</article></main>") == " ".join(["Title"] + [line] * 10)
    assert webtext.main_text(f"<article>{f'<p>{line}' * 10}</article><article>Short.</article>") == " ".join([line] * 10 + ["Short."])


def test_main_text_without_telling_names():
    title, line = "A title, of the page", "A paragraph, as long as the others. It has two sentences."
    menu = "<div>" + "".join(f"<div><a href='/{w}'>{w}</a></div>" for w in WORDS) + "</div>"
    body = f"<div><div>{title}</div>{f'<div>{line}</div>' * 5}<div>Short.</div></div>"
    page = f"<html><body>{menu}<div>Buy our paper now.</div>{body}<div>The river company, 2020.</div></body></html>"
    assert webtext.main_text(page) == " ".join([title] + [line] * 5 + ["Short."])
    teaser = f"<html><body>{menu}<article><a href='/x'>Read more</a></article>{body}</body></html>"
    assert webtext.main_text(teaser) == " ".join([title] + [line] * 5 + ["Short."])


def test_main_text_column(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "<article>A text, here.</article>", "x"), (3, "<p>" + "long, text. " * 30_000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = [r.main for r in pages.select(webtext.extract_main_text("html").alias("main")).collect()]
    assert found == ["", "", "A text, here.", ("long, text. " * 30_000).strip()]
    assert pages.limit(0).select(webtext.extract_main_text("html")).count() == 0


def test_shards_are_even_whatever_the_ids(spark):
    def shards(ids):
        keys = spark.createDataFrame([(i, 10) for i in ids], "page_id long, size long")
        borders = warc.shard_borders(keys, 1000)
        return np.bincount(np.searchsorted(borders, ids, "right") - 1)

    for ids in (range(5000), [*range(4999), 10**15], [-(10**17), *range(2499), *range(10**12, 10**12 + 2500)]):
        sizes = shards(list(ids))
        assert 45 <= len(sizes) <= 55 and sizes.max() <= 200
    assert list(shards([7] * 500)) == [500] and list(warc.shard_borders(spark.createDataFrame([], "page_id long, size long"), 9)) == [0]


def test_license_notices(spark):
    rows = [(1, "text\nReleased under the MIT License.\nmore"), (2, "Licensed under the Apache License, version 2.0"), (3, "the license of the river"), (4, None), (5, "")]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.passage, r.license) for r in found} == {(1, 2, "MIT"), (2, 1, "Apache-2.0")}


def test_license_texts_and_notices_inside_texts(spark):
    wordings = dict(licenses.TEMPLATES)
    wrapped = "\n".join(textwrap.wrap(wordings["MIT"], 60))
    header = """# This program is free software; you can redistribute it and/or modify
        # it under the terms of the GNU General Public License as published by
        # the Free Software Foundation; either version 2 of the License, or
        # (at your option) any later version."""
    rows = [
        (1, f"Copyright 2020 A. Author\n\n{wrapped}\n{prose(1, 50)}"),
        (2, f"{prose(2, 50)}\nCopyright A. Author. All rights reserved.\n{wordings['BSD-3-Clause']}"),
        (3, f"{header}\n{prose(3, 50)}"),
        (4, f"{prose(4, 300)}\nand this is released under\nthe MIT License. {prose(5, 300)}"),
        (5, f"{prose(6, 90)}, licensed under the Apache License, Version 2.0, {prose(7, 90)}"),
        (6, "Licensed under the MIT License. Licensed under CC BY 4.0."),
        (7, "The license is reserved for software with permission to use the river."),
    ]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.passage, r.license) for r in found) == [
        (1, 3, "MIT"),
        (2, 2, "LicenseRef-All-Rights-Reserved"),
        (2, 3, "BSD-3-Clause"),
        (3, 1, "GPL-2.0"),
        (4, 2, "MIT"),
        (5, 1, "Apache-2.0"),
        (6, 1, "CC-BY-4.0"),
        (6, 1, "MIT"),
    ]
    assert {r.notice for r in found if r.doc_id == 4} == {"released under\nthe MIT License."}


def test_changed_questions_are_found(spark):
    question = "On monday Alice buys 12 apples and Bob buys 30 kg of plums so how much does Alice pay in total if each apple costs 3 dollars"
    changed = question.replace("Alice", "Carol").replace("12", "17").replace("Bob", "Dave").replace("30", "41")
    mixed = question.replace("Alice", "Carol", 1).replace("12", "17")
    docs = [(1, "Before it. " + question + " After."), (2, changed), (3, mixed), (4, prose(3, 200)), (5, None), (None, question)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(9, question), (8, None), (7, "too short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.benchmark_leaks(docs, items).collect()} == {(1, 9), (2, 9)}


def test_changed_questions_of_several_sentences_are_found(spark):
    names = "Tom has 5 apples. Tom buys 3 more. How many apples does Tom have?"
    prices = "Each pear costs 2.50 dollars and the whole box costs 1,200 dollars. How many pears are in the box?"
    docs = [
        (1, names.replace("Tom", "Anna").replace("5", "7").replace("3", "4")),
        (2, prices.replace("2.50", "3").replace("1,200", "900")),
    ]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(1, names), (2, prices)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_leaks(docs, items).collect()}
    assert found == {(1, 1), (2, 2)}


def test_single_differences_leave_out_their_windows_only(spark):
    equal = "There are 3 apples and 5 pears on the table for 3 days. How many pieces of fruit are left after that?"
    passage = " ".join(f"{prose(i, 9)} and Tom saw it." for i in range(20))
    docs = [(1, equal.replace("3 apples and 5", "4 apples and 4").replace("3 days", "6 days")), (2, passage.replace("Tom", "Anna", 1))]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(1, equal), (2, passage)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.benchmark_leaks(docs, items).collect()} == {(1, 1), (2, 2)}


def test_resampling_keeps_good_texts(spark):
    rows = [(i, prose(i, 120)) for i in range(200)] + [(i, prose(i, 40).replace(" ", "%%% ")) for i in range(200, 240)] + [(300, None), (301, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    good = docs.where("doc_id < 100").select("doc_id")
    kept = {r.doc_id for r in importance.resample(docs, good).collect()}
    assert len(kept & set(range(200))) >= 196 and not kept & set(range(200, 302))
    assert importance.resample(docs, good, k=50).count() == 50


def test_kth_largest(spark):
    values = [float(zlib.crc32(str(i).encode()) % 5000) for i in range(30_000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 777, 30_000):
        assert ranking.kth_largest(df, "v", k) == sorted(values, reverse=True)[k - 1]
    assert ranking.kth_largest(df, "v", 30_001) is None


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults stand for what a labelled corpus would hold.
    rows = [(i, prose(i, 60) + (" you grobnik fool " if i % 5 == 0 else " ") + prose(i + 999, 60), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    weights = toxicity.fit(docs.select("doc_id", "text"), docs.where("doc_id < 400").select("doc_id", "label"))
    scored = docs.select("doc_id", "label", toxicity.score(spark, weights).alias("score")).where("doc_id >= 400")
    assert scored.where("(score >= 0.5) = (label = 1)").count() >= 195


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, label int")
    for empty in (
        exact.exact_duplicates(docs),
        simhash.near_duplicates(docs),
        repeats.remove_repeats(docs),
        packing.pack(docs, jobs.tokenizer_file()),
        licenses.license_notices(docs),
        decontaminate.benchmark_leaks(docs, items),
        importance.resample(docs, docs),
        docs.select(toxicity.score(spark, toxicity.fit(docs, labels))),
    ):
        assert empty.count() == 0
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"file://{tmp_path}/none")
    assert warc.read_archive(spark, f"file://{tmp_path}/none").count() == 0


def test_every_document_gets_a_toxicity_score(spark, sf001):
    scored = jobs.toxicity_scores(spark, sf001)
    assert scored.where("score BETWEEN 0 AND 1").count() == spark.read.parquet(os.path.join(sf001, "documents.parquet")).count()


def test_exact_digest(spark, sf001):
    row = jobs.exact_duplicate_groups(spark, sf001).orderBy("doc_id").first()
    text = spark.read.parquet(os.path.join(sf001, "documents.parquet")).where(F.col("doc_id") == row.doc_id).first().text
    assert row.text_sha256 == hashlib.sha256(" ".join(_ascii_split(text)).encode()).hexdigest()
