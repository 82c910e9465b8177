import random
from collections import Counter, defaultdict

import pyarrow as pa

from clickrank.llm import decontaminate

# Made-up names and questions.
NAMES = ["Anna", "Tom", "Maria", "Ken"]


def plain_leaks(docs, items):
    """The definition of a leak, one pair of document and item after the other."""

    def windows(text):
        _, position, window, names, counts = decontaminate._windows(pa.array([text]))
        return list(zip(position.tolist(), window.tolist(), names.tolist())), int(counts[0])

    out = {}
    for item, question in items:
        wanted, total = windows(question)
        for doc, text in docs:
            runs = defaultdict(set)
            for at, window, names in windows(text)[0]:
                for position, same, own in wanted:
                    if window == same:
                        runs[at - position].add((position, tuple((a, b) for a, b in zip(own, names) if a)))
            covered = set()
            for found in runs.values():
                pairs = Counter(p for _, names in found for p in names)
                first, second = Counter(), Counter()
                for (a, b), n in pairs.items():
                    first[a] += n
                    second[b] += n
                covered |= {at for at, names in found if all(3 * pairs[a, b] >= 2 * max(first[a], second[b]) for a, b in names)}
            if covered and len(covered) / total >= decontaminate.MIN_COVERAGE:
                out[doc, item] = round(len(covered) / total, 9)
    return out


def question(draw, words):
    plain = ["buys", "some", "apples", "and", "pears", "for", "the", "old", "market", "then", "sells"]
    return " ".join(draw.choice(NAMES) if draw.random() < 0.25 else draw.choice(plain) for _ in range(words)) + "."


def found(spark, docs, items):
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, position int, names string")
    rows = decontaminate.benchmark_leaks(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    return {(r.doc_id, r.item_id): round(r.coverage, 9) for r in rows}


def test_leaks_equal_the_plain_definition(spark):
    draw = random.Random(4)
    items = [(i, question(draw, draw.randint(6, 40))) for i in range(12)]
    docs = []
    for i in range(60):
        text = draw.choice(items)[1]
        for name in NAMES:
            if draw.random() < 0.4:
                text = text.replace(name, draw.choice(["Paul", "Rita", "Tom"]), draw.choice([1, 100]))
        docs.append((i, f"{question(draw, 9)} {text} {question(draw, 5)}"))
    expected = plain_leaks(docs, items)
    assert 10 < len(expected) and found(spark, docs, items) == expected


def test_long_item_with_many_names(spark):
    draw = random.Random(6)
    names = ["".join(draw.choices("abcdefgh", k=7)).capitalize() for _ in range(1000)]
    text = " ".join(f"then {a} sold number{i}" for i, a in enumerate(names))
    other = text.replace(names[0], "Otto").replace(names[5], "Paula")
    assert found(spark, [(1, text), (2, other), (3, "then")], [(9, text)]) == {(1, 9): 1.0, (2, 9): 1.0}
