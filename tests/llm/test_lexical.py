import math
import random
import re

import pytest

from clickrank.llm import lexical

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(folded)


def plain_search(docs, items, k):
    bags = [(i, words(t)) for i, t in docs]
    n_docs, total = sum(bool(b) for _, b in bags), sum(len(b) for _, b in bags)
    out = set()
    for item, text in items:
        scores = []
        for doc, bag in bags:
            score, m = 0, 10 + 90 * len(bag) * n_docs // max(total, 1)
            for word in set(words(text)) & set(bag):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(word in b for _, b in bags) + 1)))
                score += weight * (10**9 * bag.count(word) // (1000 * bag.count(word) + 8 * m))
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


# Made-up words, some of them beyond ASCII.
SAMPLE = ["Maus", "maus", "Élan", "élan", "x9", "straße", "猫", "of", "the", "OF", "tree", "sea", "a1"]


def made_up(rows, seed):
    draw = random.Random(seed)
    return [(i, draw.choice([" ", ", ", "\n"]).join(draw.choices(SAMPLE, k=draw.randrange(14)))) for i in range(rows)]


@pytest.mark.parametrize("cells", [1, 1 << 22])
def test_search_equals_plain_scoring(spark, monkeypatch, cells):
    monkeypatch.setattr(lexical, "PASS_CELLS", cells)
    docs = made_up(150, 1) + [(200 + i, "sea Sea tree") for i in range(25)] + [(None, "sea"), (300, None), (301, "猫 " * 5000)]
    items = made_up(12, 2) + [(50, None), (51, "unknown"), (52, "sea the tree")]
    table = spark.createDataFrame([(d, t, 0, "x") for d, t in docs], "doc_id long, text string, score int, words string")
    queries = spark.createDataFrame([(i, t, "y") for i, t in items], "item_id long, text string, rank string")
    found = {tuple(r) for r in lexical.search(table.repartition(5), queries, 10).collect()}
    assert found == plain_search(docs, items, 10)


def test_many_items_take_several_passes(spark, monkeypatch):
    monkeypatch.setattr(lexical, "PASS_WORDS", 20)
    docs, items = made_up(40, 3), made_up(15, 4)
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = {tuple(r) for r in lexical.search(table, spark.createDataFrame(items, "item_id long, text string"), 3).collect()}
    assert found == plain_search(docs, items, 3)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "sea")], "item_id long, text string")
    assert lexical.search(docs, items).count() == 0
    assert lexical.search(items.toDF("doc_id", "text"), docs.toDF("item_id", "text")).count() == 0
