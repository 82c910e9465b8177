"""Expressions over ranked item lists (``array<int>`` columns).

These are higher-order SQL functions evaluated in the JVM. Only the ranks, an entry for each class in
each row, are filled in whole batches by an Arrow function, which takes far less time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ABSENT_RANK = 100


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_as_null(items: Column) -> Column:
    return F.when(F.size(items) > 0, items)


def backfill(current: str | Column, fallback: str | Column, k: int, dedupe: bool = False) -> Column:
    """Top up ``current`` from the head of ``fallback`` until it holds ``k`` items.

    A missing current list takes the fallback list; a list of n < k items gets the
    fallback's first k - n items appended, repeats kept unless ``dedupe``; full lists stay.
    NULL only when both are NULL.
    """
    cur, fb = _col(current), _col(fallback)
    empty = F.array().cast("array<int>")
    joined = F.concat(F.coalesce(cur, empty), F.coalesce(fb, empty))
    if dedupe:
        joined = F.array_distinct(joined)
    merged = F.slice(joined, 1, k)
    keep_full = F.when(F.size(F.coalesce(cur, empty)) >= k, cur).otherwise(merged)
    return empty_as_null(keep_full)


def fill_missing(current: str | Column, fallback: str | Column) -> Column:
    """Use ``fallback`` only where ``current`` is NULL."""
    return F.coalesce(_col(current), _col(fallback))


def cascade(lists: list[Column], k: int) -> Column:
    """Merge lists in priority order: each later list backfills the earlier result to k items.

    Equal to applying :func:`backfill` tier by tier, since every list holds at most k
    items: the result is the first k items of the lists concatenated in order.
    """
    empty = F.array().cast("array<int>")
    joined = F.concat(*[F.coalesce(c, empty) for c in lists])
    return empty_as_null(F.slice(joined, 1, k))


def rank_features(items: str | Column, n_classes: int = 100) -> Column:
    """``n_classes`` ranks: entry i is the 1-based position of the last occurrence of i.

    Items absent from the list, and every item of a NULL list, get 100.
    """

    @F.arrow_udf("array<int>")
    def ranks(held: pa.Array) -> pa.Array:
        found = np.full((len(held), n_classes), ABSENT_RANK, np.int32)
        sizes = held.value_lengths().fill_null(0).to_numpy()
        row = np.repeat(np.arange(len(held)), sizes)
        place = np.arange(len(row)) - np.repeat(sizes.cumsum() - sizes, sizes) + 1
        item = held.flatten().fill_null(-1).to_numpy()
        known = (item >= 0) & (item < n_classes)
        # Of an item's places, the last one stays.
        found[row[known], item[known]] = place[known]
        return pa.ListArray.from_arrays(pa.array(np.arange(len(held) + 1, dtype=np.int32) * n_classes), pa.array(found.ravel()))

    return ranks(_col(items))


def list_to_text(items: str | Column) -> Column:
    """Single-space separated text; NULL stays NULL."""
    return F.array_join(F.transform(_col(items), lambda x: x.cast("string")), " ")


def text_to_list(text: str | Column) -> Column:
    """Parse whitespace-separated integers back into a list; NULL and blank text give NULL."""
    parts = F.regexp_extract_all(_col(text), F.lit(r"(\S+)"), 1)
    return empty_as_null(F.transform(parts, lambda x: x.cast("int")))


def top_k_classes(scores: str | Column, labels: str | Column, k: int) -> Column:
    """The ``k`` labels with the highest scores, ties by label ascending.

    ``scores`` and ``labels`` are parallel arrays: position i of ``scores`` belongs to
    ``labels[i]``, so classes a model never saw are never invented.
    """
    pairs = F.arrays_zip(_col(scores).alias("s"), _col(labels).alias("l"))
    keyed = F.transform(pairs, lambda p: F.struct((-p["s"]).alias("neg"), p["l"].alias("label")))
    return F.transform(F.slice(F.array_sort(keyed), 1, k), lambda x: x["label"])


def precision_at_first_hit(items: str | Column, label: str | Column, k: int) -> Column:
    """Average precision at k with one true item: 1 / position of its first occurrence.

    0 when the label is not among the first k items, the list is NULL or the label is NULL.
    """
    pos = F.array_position(F.slice(_col(items), 1, k), _col(label))
    return F.coalesce(F.when(pos > 0, F.lit(1.0) / pos), F.lit(0.0))
