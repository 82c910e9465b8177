"""Personal data in texts: e-mail and network addresses, card and phone numbers.

Fixed patterns find the usual ways of writing them. A character-level tagger adds those written
otherwise, such as ``jane (at) example.com``, card numbers with dots or phone numbers
without a plus sign. It is trained on passages of the corpus itself, labelled by the patterns' shapes and
by made-up data put into them in many ways of writing.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm import tagger

KINDS = ("email", "ip", "card", "phone")
#: Passages used for training, chosen by hash, and their length in characters.
TRAINING_PASSAGES = 3000
#: The tagger reads windows of this many characters; each begins half a window after the last one.
WINDOW = 96
#: Probability from which the tagger's spans count.
SURE = 0.8
#: Windows read at once.
READ = 256

Span = tuple[int, int, int]  # kind, start, end

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No match can begin inside a run of digits, so looking back keeps long runs from being read again and again.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_AT = re.compile(r"@|[(\[{]\s?at\s?[)\]}]", re.I)
_DIGIT = re.compile("[0-9]")


def passes_luhn(digits: str) -> bool:
    """Whether a number's last digit is right for a card number."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                done = domain.end()
                yield start, done
        at = text.find("@", max(at + 1, done))


def _is_valid(kind: int, found: str) -> bool:
    digits = "".join(_DIGIT.findall(found))
    if kind == 0:
        return bool(_AT.search(found))
    if kind == 1:
        parts = re.findall("[0-9]+", found)
        return len(parts) == 4 and all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in parts))
    return 13 <= len(digits) <= 19 and passes_luhn(digits) if kind == 2 else 9 <= len(digits) <= 15


def pattern_spans(text: str, check: bool = True) -> list[Span]:
    """What the fixed patterns find, by kind and start; ``check=False`` keeps numbers that fail their check."""
    spans = [(0, *span) for span in _emails(text)]
    if _DIGIT.search(text):
        for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
            for m in pattern.finditer(text):
                if not check and kind == 2 and not 13 <= len(_DIGIT.findall(m[0])) <= 19:
                    continue
                if not check or _is_valid(kind, m[0]):
                    spans.append((kind, *m.span()))
    return spans


def _made_up(draw: random.Random) -> tuple[int, str]:
    """Made-up personal data (kind and text) or another number or word that isn't (kind -1)."""
    digits = lambda n: "".join(draw.choices("0123456789", k=n))
    word = lambda: "".join(draw.choices("abcdefghijklmnoprstuvwyz", k=draw.randint(2, 9)))
    kind = draw.choice((-1, -1, 0, 1, 2, 3))
    if kind == 0:
        at = draw.choice(("@", " @ ", "(at)", " (at) ", " [at] ", "[at]", "{at}"))
        dot = draw.choice((".", ".", " . ", " dot ", "[.]", "(dot)", " [dot] ")) if at != "@" else "."
        name = draw.choice((word(), f"{word()}.{word()}", f"{word()}_{word()}", word() + digits(2), f"{word()}.{digits(2)}"))
        return kind, name + at + dot.join([word(), draw.choice(("com", "org", "net", "de", "co.uk", "info", word()[:3]))])
    if kind == 1:
        return kind, draw.choice((".", ".", "[.]", " . ", "(.)", "-")).join(str(draw.randint(0, 255)) for _ in range(4))
    if kind == 2:
        sizes = draw.choice(((4, 4, 4, 4), (4, 4, 4, 4), (4, 6, 5), (16,)))
        return kind, draw.choice(("", " ", "-", ".", "/", "_", "  ", " - ")).join(map(digits, sizes))
    if kind == 3:
        sep = draw.choice((" ", "-", ".", "/", " / "))
        area = draw.choice((f"({digits(3)}) ", digits(3) + sep, f"0{digits(3)}{sep}", f"+{digits(2)} {digits(3)} ", f"00{digits(2)} {digits(2)} "))
        return kind, area + draw.choice((f"{digits(3)}-{digits(4)}", f"{digits(3)}{sep}{digits(4)}", digits(7), f"{digits(3)} {digits(2)} {digits(2)}"))
    date = f"{draw.randint(1950, 2050)}-{digits(2)}-{digits(2)}"
    other = (
        date, f"{date} {digits(2)}:{digits(2)}:{digits(2)}", f"{digits(2)}.{digits(2)}.{digits(4)}", digits(draw.randint(1, 12)), f"v{digits(1)}.{digits(1)}.{digits(2)}",
        f"{digits(3)},{digits(3)}.{digits(2)}", f"978-{digits(1)}-{digits(2)}-{digits(6)}-{digits(1)}", f"{digits(2)}.{digits(4)}, {digits(2)}.{digits(4)}",
        "%032x" % draw.getrandbits(128), f"#{digits(6)}", f"{digits(1)}-{digits(1)}", f"${digits(3)}.{digits(2)}", f"{word()}@", f"{digits(3)}-{digits(2)}-{digits(4)}",
        f"{digits(4)}-{digits(4)}", f"{digits(5)} {digits(5)}", f"§ {digits(2)}.{digits(1)}.{digits(1)}", f"{word()} at {word()}",
    )
    return -1, draw.choice(other)


def labelled_passage(passage: str, draw: random.Random) -> tuple[np.ndarray, np.ndarray]:
    """A window over a passage with made-up data put in, and the label of each character."""
    spans = pattern_spans(passage, check=False)
    free = [i for i in range(len(passage) + 1) if not any(start < i < end for _, start, end in spans)]
    for place in sorted(draw.sample(free, min(len(free), draw.randint(1, 3))), reverse=True):
        kind, text = _made_up(draw)
        before, after = draw.choice((" ", " ", ": ", "(", "\n")), draw.choice((" ", " ", ", ", ". ", ")", "\n"))
        passage = passage[:place] + before + text + after + passage[place:]
        moved = len(before) + len(text) + len(after)
        spans = [(k, s + moved, e + moved) if s >= place else (k, s, e) for k, s, e in spans]
        spans += [(kind, place + len(before), place + len(before) + len(text))] * (kind >= 0)
    labels = np.zeros(len(passage), np.int64)
    for kind, start, end in sorted(spans, key=lambda s: s[1] - s[2]):
        if not labels[start:end].any():
            labels[start:end] = 2 * kind + 2
            labels[start] -= 1
    at = draw.randint(0, max(len(passage) - WINDOW, 0))
    labels = np.pad(labels[at : at + WINDOW], (0, max(0, WINDOW - len(passage))))
    if labels[0] and labels[0] % 2 == 0:
        labels[0] -= 1
    return _codes(passage, at), labels


def _codes(text: str, at: int) -> np.ndarray:
    codes = np.frombuffer(text[at : at + WINDOW].encode("utf-32-le", "replace"), np.uint32)
    return np.pad(tagger.fold(codes), (0, WINDOW - len(codes)))


def fit(docs: DataFrame, passages: int = TRAINING_PASSAGES, epochs: int = 8) -> dict[str, np.ndarray]:
    """Train the tagger on at most ``passages`` passages of the documents' ``text``, one from each, in one task."""
    place = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    chosen = docs.where("text IS NOT NULL").select(F.xxhash64("text").alias("key"), F.substring("text", place, F.lit(WINDOW)).alias("passage"))
    chosen = chosen.orderBy("key", "passage").limit(passages)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = sorted(text for batch in batches for text in batch.column("passage").to_pylist())
        draw = random.Random(1)
        texts = (texts or [""]) * -(-passages // max(len(texts), 1))
        examples = [labelled_passage(text, draw) for text in texts[:passages]]
        model = tagger.train(*map(np.array, zip(*examples)), len(KINDS), epochs=epochs)
        names, shapes = list(model), [list(w.shape) for w in model.values()]
        weights = pa.array([w.tobytes() for w in model.values()])
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(shapes, pa.list_(pa.int32())), weights], ["name", "shape", "weights"])

    # The tagger is trained even if there is no text: on made-up data alone.
    one = chosen.union(docs.sparkSession.createDataFrame([(0, "")], chosen.schema)).repartition(1)
    rows = one.mapInArrow(learn, "name string, shape array<int>, weights binary").collect()
    return {name: np.frombuffer(bytes(weights), np.float32).reshape(shape) for name, shape, weights in rows}


def _windows(text: str, known: list[Span]) -> list[int]:
    """Starts of the windows that could hold more: with an at-sign or four digits outside the spans known.

    Nothing valid can be found in any other window, so leaving those out changes no result.
    """
    covered = sorted((start, end) for _, start, end in known)
    starts = [start for start, _ in covered]

    def outside(at: int) -> bool:
        i = bisect_right(starts, at)
        return not any(start <= at < end for start, end in covered[max(i - len(KINDS), 0) : i])

    half = WINDOW // 2
    signs = {block for m in _AT.finditer(text) if outside(m.start()) for block in (m.start() // half, m.start() // half - 1)}
    digits: dict[int, int] = {}
    for m in _DIGIT.finditer(text):
        if outside(m.start()):
            for block in (m.start() // half, m.start() // half - 1):
                digits[block] = digits.get(block, 0) + 1
    wanted = signs | {block for block, n in digits.items() if n >= 4}
    return sorted(block * half for block in wanted if block >= 0 and (block == 0 or block * half + half < len(text)))


def reconcile(found: list[tuple[int, int, int, float]], known: list[Span]) -> list[Span]:
    """The choice of spans (start, end, kind, probability) that don't overlap with the greatest total probability.

    Spans that overlap known ones are left out; a span found in two windows counts once.
    """
    taken = sorted((start, end) for _, start, end in known)
    best: dict[tuple[int, int, int], float] = {}
    for start, end, kind, sure in found:
        if not any(s < end and start < e for s, e in taken):
            best[end, start, kind] = max(sure, best.get((end, start, kind), 0.0))
    order = sorted(best)
    ends, totals, chosen = [key[0] for key in order], [0.0], []
    for i, key in enumerate(order):
        before = bisect_right(ends, key[1], 0, i)
        chosen.append((totals[before] + best[key] > totals[i], before))
        totals.append(max(totals[i], totals[before] + best[key]))
    out, i = [], len(order)
    while i:
        use, before = chosen[i - 1]
        if use:
            end, start, kind = order[i - 1]
            out.append((kind, start, end))
        i = before if use else i - 1
    return out


def find_spans(texts: list[str], model: dict[str, np.ndarray]) -> list[tuple[list[Span], list[Span]]]:
    """For each text what the patterns find, and all spans, both by kind and start."""
    known = [pattern_spans(text) for text in texts]
    places = [(i, at) for i, text in enumerate(texts) for at in _windows(text, known[i])]
    more: dict[int, list[tuple[int, int, int, float]]] = {}
    for first in range(0, len(places), READ):
        part = places[first : first + READ]
        decoded = tagger.decode(model, np.array([_codes(texts[i], at) for i, at in part]))
        for (i, at), spans in zip(part, decoded):
            for start, end, kind, sure in spans:
                # A span at a window's edge may be cut off; the next window has it whole.
                cut = (start == 0 and at > 0) or (end == WINDOW and at + WINDOW < len(texts[i]))
                if sure >= SURE and not cut and at + end <= len(texts[i]) and _is_valid(kind, texts[i][at + start : at + end]):
                    more.setdefault(i, []).append((at + start, at + end, kind, sure))
    return [(spans, sorted(spans + reconcile(more[i], spans)) if i in more else spans) for i, spans in enumerate(known)]


def personal_spans(spark: SparkSession, model: dict[str, np.ndarray], text: str = "text") -> Column:
    """Struct column with ``base`` (what the patterns find) and ``spans`` (all), by kind and start.

    Each span has ``kind``, ``start`` and ``end``, counted in characters. Null and empty texts have none.
    """
    shared = spark.sparkContext.broadcast(model)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    both = pa.struct([("base", pa.list_(span)), ("spans", pa.list_(span))])
    item = "array<struct<kind: string, start: bigint, end: bigint>>"

    @F.arrow_udf(f"struct<base: {item}, spans: {item}>")
    def search(texts: pa.Array) -> pa.Array:
        name = lambda spans: [{"kind": KINDS[k], "start": s, "end": e} for k, s, e in spans]
        found = find_spans([t.as_py() or "" for t in texts], shared.value)
        return pa.array([{"base": name(base), "spans": name(spans)} for base, spans in found], both)

    return search(text)
