"""Ranked lexical search: the best-matching documents for every item of a query table.

Documents are reduced to how often they hold each word of the items' vocabulary. Documents with
the same counts and the same length factor score alike for every item, so each such class is
scored once and its members are listed by ascending id afterwards. Only integers enter a
score, so results don't depend on how the rows are distributed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrank.llm.staging import staged
from clickrank.llm.tokens import WORD, slices, tokenize

#: Bits of the vocabulary's bitmap: 8 MB at most, whatever the number of items.
BITMAP_BITS = 1 << 26
PIECE_BITS = 1 << 15
#: Words of items that one scoring pass holds in memory; more items take more passes.
PASS_WORDS = 1 << 20
#: Products of word counts and items that are summed at once.
PASS_CELLS = 1 << 22

WORD_COUNTS = "struct<n_terms: bigint, words: array<bigint>, counts: array<bigint>>"


def _word_counts(texts: pa.Array, marked: np.ndarray | None) -> pa.Array:
    """For each text its number of words, and its distinct marked words (hashed, ascending) with their counts."""
    sizes, words, counts, ends = [], [], [], [np.zeros(1, np.int64)]
    for _, part in slices(texts):
        tokens = tokenize(part)
        plain = tokens.kinds == WORD
        text, codes = tokens.text_of()[plain], tokens.codes[plain].view(np.int64)
        sizes.append(np.bincount(text, minlength=len(part)))
        if marked is not None:
            slot = codes & (BITMAP_BITS - 1)
            known = (marked[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
            text, codes = text[known], codes[known]
        order = np.lexsort((codes, text))
        text, codes = text[order], codes[order]
        first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (codes[1:] != codes[:-1]))[: len(text)])
        words.append(codes[first])
        counts.append(np.diff(np.append(first, len(text))))
        ends.append(ends[-1][-1] + np.searchsorted(text[first], np.arange(1, len(part) + 1)))
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    at = pa.array(np.concatenate(ends), pa.int32())
    lists = [pa.ListArray.from_arrays(at, pa.array(join(values), pa.int64())) for values in (words, counts)]
    return pa.StructArray.from_arrays([pa.array(join(sizes), pa.int64()), *lists], ["n_terms", "words", "counts"])


def _counting(marked: np.ndarray | None):
    return F.arrow_udf(WORD_COUNTS)(lambda texts: _word_counts(texts, marked))


def _vocabulary(item_words: DataFrame) -> np.ndarray:
    """A bitmap with a bit set for each word of the items, built by Spark in pieces."""
    slot = F.col("word").bitwiseAND(BITMAP_BITS - 1)
    pieces = item_words.groupBy((slot / PIECE_BITS).cast("long").alias("piece")).agg(
        F.bitmap_construct_agg(slot % PIECE_BITS).alias("bits")
    )
    bitmap = np.zeros(BITMAP_BITS >> 3, np.uint8)
    for piece, bits in pieces.collect():
        bitmap[piece * PIECE_BITS >> 3 : (piece + 1) * PIECE_BITS >> 3] = np.frombuffer(bits, np.uint8)
    return bitmap


def _classes(counted: DataFrame, documents: int, terms: int, k: int) -> DataFrame:
    """Classes of documents with equal word counts and length factor, with their ``k`` smallest ids, ascending."""
    length = F.expr(f"10 + (90 * n_terms * {documents}) div {max(terms, 1)}")
    keyed = counted.where("doc_id IS NOT NULL AND size(words) > 0").select("doc_id", "words", "counts", length.alias("length"))
    keyed = keyed.withColumn("digest", F.xxhash64("words", "counts", "length"))
    same = ["digest", "length", "words", "counts"]  # the digest tells classes apart, the rest proves that they are equal
    place = F.row_number().over(Window.partitionBy(*same).orderBy("doc_id"))
    firsts = keyed.withColumn("place", place).where(F.col("place") <= k)
    return firsts.groupBy(*same).agg(F.array_sort(F.collect_list(F.col("doc_id").cast("long"))).alias("ids"))


def _leading(found: pa.Table, k: int) -> pa.Table:
    """The ``k`` rows of each item with the highest score, ties by smallest id."""
    item, score, first = (found.column(c).to_numpy() for c in ("item", "score", "first_id"))
    order = np.lexsort((first, -score, item))
    start = np.searchsorted(item[order], item[order])
    return found.take(order[np.arange(len(order)) - start < k])


def _score_part(part: pa.RecordBatch, words: np.ndarray, items: np.ndarray, weights: np.ndarray, least: np.ndarray) -> pa.Table:
    """Scores of some classes for every item with which they share a word, leaving out those below ``least`` of the item."""
    mine, tf = (part.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("words", "counts"))
    row = np.repeat(np.arange(len(part)), part.column("words").value_lengths().to_numpy(zero_copy_only=False))
    share = 1_000_000_000 * tf // (1000 * tf + 8 * part.column("length").to_numpy()[row])
    low = np.searchsorted(words, mine)
    size = np.searchsorted(words, mine, "right") - low
    use = np.repeat(np.arange(len(mine)), size)  # an entry for each word of a class and item that has it
    entry = np.arange(len(use)) - np.repeat(np.cumsum(size) - size - low, size)
    cell = row[use] * len(least) + items[entry]
    # Sums stay below 2**53, where floating-point addition is exact.
    scores = np.bincount(cell, weights[entry] * share[use], minlength=len(part) * len(least)).astype(np.int64)
    hit = np.flatnonzero((scores.reshape(len(part), -1) >= least).ravel())
    ids = part.column("ids").take(pa.array(hit // len(least)))
    first = ids.flatten().to_numpy()[ids.offsets.to_numpy()[:-1] - ids.offsets[0].as_py()] if len(hit) else hit
    return pa.table([pa.array(hit % len(least)), pa.array(scores[hit]), pa.array(first), ids], ["item", "score", "first_id", "ids"])


def _portions(batch: pa.RecordBatch, words: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Runs of classes that share about ``PASS_CELLS`` words with items."""
    mine = batch.column("words").flatten().to_numpy(zero_copy_only=False)
    shared = np.searchsorted(words, mine, "right") - np.searchsorted(words, mine)
    ends = np.cumsum(batch.column("words").value_lengths().to_numpy(zero_copy_only=False))
    total = np.append(0, np.cumsum(shared))[ends]
    first = 0
    while first < len(ends):
        done = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, done + PASS_CELLS, "right")))
        yield batch.slice(first, last - first)
        first = last


def _best_classes(classes: DataFrame, entries: pa.Table, k: int) -> DataFrame:
    """For each item of ``entries`` (``item``, ``word``, ``weight``), the ``k`` best classes that each task finds."""
    entries = entries.sort_by("word")
    keys, items = np.unique(entries.column("item").to_numpy(), return_inverse=True)
    words, weights = entries.column("word").to_numpy(), entries.column("weight").to_numpy()
    shared = classes.sparkSession.sparkContext.broadcast((keys, items, words, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, items, words, weights = shared.value
        best, least = None, np.ones(len(keys), np.int64)
        for batch in batches:
            for part in _portions(batch, words):
                found = _leading(_score_part(part, words, items, weights, least), k)
                best = found if best is None else _leading(pa.concat_tables([best, found]), k)
                full = np.flatnonzero(np.bincount(best.column("item").to_numpy(), minlength=len(keys)) == k)
                last = np.searchsorted(best.column("item").to_numpy(), full, "right") - 1
                least[full] = best.column("score").to_numpy()[last]
        if best is not None:
            named = best.set_column(0, "item", pa.array(keys[best.column("item").to_numpy()]))
            yield from named.drop_columns("first_id").combine_chunks().to_batches()

    return classes.select("words", "counts", "length", "ids").mapInArrow(search, "item long, score long, ids array<long>")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each row of ``items``: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has an integer ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored. Words are runs of letters and digits, every character beyond ASCII
    included; only A-Z are folded. Rare words weigh more, and long documents need more hits.
    Equal scores are ranked by ascending id. Null texts have no words; items that share no
    word with any document have no rows. Documents without an id count in the statistics
    but aren't returned; each row with a repeated id stands for itself.
    """
    queries = items.select(F.monotonically_increasing_id().alias("item"), "item_id", "text")
    queries = staged(queries.select("item", "item_id", _counting(None)("text")["words"].alias("words")), "items")
    item_words = queries.select("item", F.explode("words").alias("word"))
    counts = _counting(_vocabulary(item_words))("text")
    counted = staged(docs.select("doc_id", counts.alias("found")).select("doc_id", "found.*"), "word-counts")
    documents, terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = counted.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("held"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("held") + 1)))
    entries = staged(item_words.join(held, "word").select("item", "word", weight.alias("weight")), "item-words")
    classes = staged(_classes(counted, documents, terms, k), "classes")
    passes = entries.count() // PASS_WORDS + 1
    found = [
        _best_classes(classes, part, k)
        for i in range(passes)
        if (part := entries.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == i).toArrow()).num_rows
    ]
    if not found:
        found = [entries.select("item", "weight", F.array("item")).limit(0)]
    ranked = reduce(DataFrame.union, found).toDF("item", "score", "ids").select("item", "score", F.explode("ids").alias("doc_id"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    ranked = ranked.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.join(queries, "item").select("item_id", "rank", "doc_id", "score")
