"""Benchmark decontamination that also catches re-parameterised questions.

Numbers, names and units are replaced by typed placeholders, so a question whose figures or
names were changed still gives the same template. Windows of five template words are matched
by a hash join. Names must then correspond one to one, which a changed question keeps and
unrelated text does not; figures and units may change freely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrank.llm.staging import staged
from clickrank.llm.tokens import WORD, ngrams, slices, tokenize

WINDOW_WORDS = 5
MIN_COVERAGE = 0.8
#: Bits of the filter of benchmark windows: 4 MB at most, whatever the size of the benchmark.
FILTER_BITS = 1 << 25

#: Words that count as a unit after a number.
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers "
    "mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons "
    "ml l liter liters litre litres gallon gallons cup cups "
    "s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years "
    "percent degree degrees cent cents dollar dollars euro euros mph kmh w kw v hz khz mhz ghz kb mb gb tb"
).split()
_UNITS = np.sort(tokenize(pa.array([" ".join(UNITS)])).codes)
_NUMBER, _NAME, _UNIT = (np.uint64(n) for n in (1, 2, 3))

_SCHEMA = "id long, position int, window long, names array<long>, windows int"


def _windows(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Text index, word position, hash and names of each template window, and each text's number of windows.

    A capitalised word directly after another word is a name. After a mark or at the start it may
    be a name or not, so its windows are returned in both readings. A number with its
    separators is one word. Windows of placeholders alone say nothing about a text and are left out.
    """
    for _ in range(2):  # a match takes the digit that the next separator needs
        texts = pc.replace_substring_regex(texts, r"([0-9])[.,]([0-9])", r"\1\2")
    tokens = tokenize(texts)
    word = tokens.kinds == WORD
    text, codes, first = tokens.text_of()[word], tokens.codes[word], tokens.first_byte[word]
    follows = np.zeros(len(tokens.codes), bool)
    follows[1:] = word[:-1]
    follows[tokens.at[:-1][tokens.at[:-1] < len(follows)]] = False
    follows = follows[word]
    number = (first >= 48) & (first <= 57)
    capital = (first >= 65) & (first <= 90)
    unit = np.zeros(len(codes), bool)
    unit[1:] = number[:-1] & follows[1:]
    unit &= _UNITS[np.minimum(np.searchsorted(_UNITS, codes), len(_UNITS) - 1)] == codes
    name, either = capital & follows & ~unit, capital & ~follows
    template = np.select([number, name, unit], [_NUMBER, _NAME, _UNIT], codes)
    at = np.searchsorted(text, np.arange(len(texts) + 1))
    window, start = ngrams(template, at, tuple(range(1, WINDOW_WORDS)))

    def in_windows(values: np.ndarray) -> np.ndarray:
        return np.lib.stride_tricks.sliding_window_view(np.append(values, np.zeros(WINDOW_WORDS, values.dtype)), WINDOW_WORDS)

    fixed, names, either = in_windows(number | name | unit), in_windows(np.where(name, codes, np.uint64(0))), in_windows(either)
    telling = ~fixed[start].all(axis=1)
    window, start = window[telling], start[telling]
    counts = np.bincount(text[start], minlength=len(texts))
    found = [(start, window, names[start])]
    open_starts = start[either[start].any(axis=1)]
    either, fixed, own_names = either[open_starts], fixed[open_starts], names[open_starts]
    templates, words = in_windows(template)[open_starts], in_windows(codes)[open_starts]
    for reading in range(1, 1 << WINDOW_WORDS):
        as_name = (reading >> np.arange(WINDOW_WORDS)) & 1 == 1
        some = np.flatnonzero(either[:, as_name].all(axis=1) & ~(fixed | as_name).all(axis=1))
        if len(some):
            read = np.where(as_name, _NAME, templates[some])
            hashes, _ = ngrams(read.ravel(), np.arange(len(some) + 1) * WINDOW_WORDS, tuple(range(1, WINDOW_WORDS)))
            found.append((open_starts[some], hashes, np.where(as_name, words[some], own_names[some])))
    start, window, names = (np.concatenate(parts) for parts in zip(*found))
    return text[start], (start - at[text[start]]).astype(np.int32), window.view(np.int64), names.view(np.int64), counts


def _template_windows(rows: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """Template windows of the texts in ``rows`` (id, text), or only those that pass the filter ``wanted``."""
    passes = rows.sparkSession.sparkContext.broadcast(wanted) if wanted is not None else None

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, texts in slices(batch.column(1)):
                text, position, window, names, counts = _windows(texts)
                if passes is not None:
                    slot = window & (FILTER_BITS - 1)
                    near = (passes.value[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
                    text, position, window, names = text[near], position[near], window[near], names[near]
                offsets = np.arange(len(text) + 1, dtype=np.int32) * WINDOW_WORDS
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[first + text]),
                        pa.array(position),
                        pa.array(window),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(names.ravel())),
                        pa.array(counts[text].astype(np.int32)),
                    ],
                    ["id", "position", "window", "names", "windows"],
                )

    return rows.mapInArrow(cut, _SCHEMA)


def _filter(windows: DataFrame) -> np.ndarray:
    """A bitmap of the window hashes; its size does not depend on their number."""
    slot = F.col("window").bitwiseAND(F.lit(FILTER_BITS - 1))
    pieces = windows.groupBy(F.bitmap_bucket_number(slot + 1).alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot + 1)).alias("bits")
    )
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for piece, bits in pieces.collect():
        out[(piece - 1) * 4096 : piece * 4096] = np.frombuffer(bits, np.uint8)
    return out


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Documents that contain benchmark items: ``doc_id``, ``item_id``, ``coverage``.

    ``coverage`` is the share of the item's template windows found in the document with
    consistent names: each name stands for the same one in at least two thirds of its places.
    Pairs below ``min_coverage`` are left out. Null and empty texts match
    nothing, and neither do items shorter than five words or rows without an id. A repeated
    row adds nothing to its first occurrence.
    """
    items = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    items = staged(_template_windows(items), "benchmark").distinct()
    documents = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    found = _template_windows(documents, _filter(items)).drop("windows").alias("d")
    hits = found.join(items.alias("i"), "window").select(
        F.col("d.id").alias("doc_id"),
        F.col("i.id").alias("item_id"),
        F.col("i.position").alias("position"),
        (F.col("d.position") - F.col("i.position")).alias("shift"),
        F.col("i.windows").alias("windows"),
        F.filter(F.arrays_zip(F.col("i.names").alias("item"), F.col("d.names").alias("doc")), lambda n: n["item"] != 0).alias("names"),
    )
    # With all hits of a document and item in one place, every later step counts rows without moving them.
    hits = hits.repartition("doc_id", "item_id").distinct()
    run = ["doc_id", "item_id", "shift"]
    pairs = hits.withColumn("pair", F.explode_outer("names"))
    times = lambda *same: F.count("*").over(Window.partitionBy(*run, *same))
    most = F.greatest(times("pair.item"), times("pair.doc"))
    consistent = F.isnull("pair") | (3 * times("pair.item", "pair.doc") >= 2 * most)
    kept = pairs.withColumn("consistent", consistent).groupBy(*run, "position", "names", "windows").agg(F.bool_and("consistent").alias("kept"))
    covered = kept.groupBy("doc_id", "item_id").agg(
        (F.count_distinct(F.when(F.col("kept"), F.col("position"))) / F.max("windows")).alias("coverage")
    )
    return covered.where(F.col("coverage") >= min_coverage)
