"""The names, addresses and numbers in these tests are made up."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from clickrank.llm import personal, tagger

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for kind, name in enumerate(personal.KINDS):
        for m in re.finditer(PLAIN[name], text):
            digits = re.sub("[^0-9]", "", m[0])
            fine = {
                "email": lambda: True,
                "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda: 13 <= len(digits) <= 19 and personal.passes_luhn(digits),
                "phone": lambda: 9 <= len(digits) <= 15,
            }[name]
            out += [(kind, *m.span())] * fine()
    return out


def test_patterns_equal_plain_expressions():
    draw = random.Random(3)
    pieces = ["@", ".", "a", "b-c", "_", "1", "25", "4111111111111111", "10.0.0.1", "+49 30 ", " ", "-", "(", "é", "x@y.z", "+", "300", "\n"]
    for _ in range(3000):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 14)))
        assert personal.pattern_spans(text) == plain_spans(text), text
    assert personal.pattern_spans("4111 1111-1111 1111") == [(2, 0, 19)]


def test_patterns_on_long_runs():
    for text in ("a" * 10**6, "1" * 10**6, "1." * 10**5, "0" * 10**5 + "1.2.3.4", "@" * 10**5, "+1 " * 10**5):
        personal.pattern_spans(text)


def test_gradients_equal_differences():
    draw = np.random.default_rng(0)
    model = {name: w.astype(float) for name, w in tagger.new_model(2, 3).items()}
    windows, labels = draw.integers(40, 60, (2, 6)), np.array([[0, 1, 2, 0, 3, 4], [3, 4, 0, 0, 1, 1]])

    def error():
        ratings, _ = tagger._ratings(model, windows)
        follow = np.exp(model["moves"]) * tagger._allowed(5)
        total = 0.0
        for n in range(2):
            ways = np.exp(ratings[0, n]) * [1, 1, 0, 1, 0]
            own = np.exp(ratings[0, n, labels[n, 0]])
            for t in range(1, 6):
                ways = (ways @ follow) * np.exp(ratings[t, n])
                own *= follow[labels[n, t - 1], labels[n, t]] * np.exp(ratings[t, n, labels[n, t]])
            total += np.log(ways.sum() / own)
        return total

    for name, gradient in tagger._gradients(model, windows, labels).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        model[name][at] += 1e-4
        above = error()
        model[name][at] -= 2e-4
        assert np.isclose((above - error()) / 2e-4, gradient[at], rtol=1e-3)
        model[name][at] += 1e-4


def test_reconcile_finds_the_best_choice():
    draw = random.Random(5)
    for _ in range(200):
        found = [(a := draw.randint(0, 30), a + draw.randint(1, 9), draw.randint(0, 3), draw.random()) for _ in range(draw.randint(0, 7))]
        known = [(0, 12, 15)]
        free = [f for f in found if f[1] <= 12 or f[0] >= 15]
        apart = lambda chosen: all(a[1] <= b[0] or b[1] <= a[0] for a, b in combinations(chosen, 2))
        best = max(sum(f[3] for f in c) for n in range(len(free) + 1) for c in combinations(free, n) if apart(c))
        chosen = personal.reconcile(found, known)
        worth = {f[:3]: f[3] for f in sorted(found, key=lambda f: f[3])}
        assert np.isclose(sum(worth[start, end, kind] for kind, start, end in chosen), best)


@pytest.fixture(scope="module")
def model(spark):
    draw = random.Random(7)
    words = "the river runs past 12 old houses and 3 mills near a small town where people trade paper for salt".split()
    texts = [" ".join(draw.choices(words, k=draw.randint(5, 60))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, None, 1)], "doc_id long, text string, spans int")
    return personal.fit(docs, passages=2000)


def test_other_ways_of_writing_are_found(spark, model):
    draw = random.Random(11)
    card = lambda sep: sep.join(("4111", "1111", "1111", "1111"))
    written = ["maria.lopez (at) posthaus.org", "k.meier [at] firma.de", card("."), card("/"), "(030) 555-7421", "(212) 555-0188", "10[.]20[.]3[.]44"]
    kinds = [0, 0, 2, 2, 3, 3, 1]
    found = 0
    for _ in range(20):
        filler = " ".join(draw.choices(["old", "river", "salt", "and", "mills", "near", "people"], k=draw.randint(3, 40)))
        texts = [f"{filler} {w} {filler}" for w in written]
        for text, kind, w, (_, spans) in zip(texts, kinds, written, personal.find_spans(texts, model)):
            found += spans == [(kind, text.index(w), text.index(w) + len(w))]
    assert found >= 0.8 * 20 * len(written)
    clean = ["on 2024-03-05 12:30:10 we sold 1,250.75 of v1.2.13", "chapter 12.4.1, pages 100-120, 1998", "salt " * 500 + "1234 5678"]
    assert [spans for _, spans in personal.find_spans(clean, model)] == [[], [], []]


def test_column_form_of_odd_texts(spark, model):
    texts = [None, "", "x", "é 猫 mail a@b.cd", "salt " * 30_000 + "a@b.cd", "a@b.cd"]
    docs = spark.createDataFrame([(t, 0) for t in texts], "text string, base int").coalesce(1)
    rows = docs.select(personal.personal_spans(spark, model).alias("found")).collect()
    assert [[(s.kind, s.start, s.end) for s in r.found.spans] for r in rows] == [
        [], [], [], [("email", 9, 15)], [("email", 150_000, 150_006)], [("email", 0, 6)],
    ]
    assert [r.found.base for r in rows] == [r.found.spans for r in rows]


def test_fit_without_texts(spark):
    model = personal.fit(spark.createDataFrame([], "doc_id long, text string"), passages=20, epochs=1)
    assert personal.find_spans(["a@b.cd"], model)[0][0] == [(0, 0, 6)]
