"""Weighted top-k popularity models.

For each key column, each key value gets the k items (hotel clusters) with the highest
relevance = bookings + click_weight * clicks, ties broken by the smaller item.

All key columns are fitted in one pass: the log is unpivoted to ``(key_name, key_value)``
rows, so one scan and one aggregation serve every model. The aggregation on
``(key_name, key_value, item)`` combines map-side before its shuffle, so a key value that
holds a large share of the log (a popular destination) is reduced to at most one row per
item in each task and cannot overload one reducer. The top-k window then runs over those
pair rows, bounded per key value by the number of distinct items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrank.config import CASCADE_KEYS, K


def valid_key(c: Column) -> Column:
    """A usable key: not NULL and not NaN (Spark would otherwise match NaN to NaN)."""
    return c.isNotNull() & ~F.isnan(c)


def key_rows(
    log: DataFrame,
    keys: tuple[str, ...] | list[str] = CASCADE_KEYS,
    item: str = "hotel_cluster",
    extra: list[str] | None = None,
) -> DataFrame:
    """Unpivot the log to one row per (row, key column) with a usable key and item.

    Columns: ``key_name``, ``key_value`` (double), ``item``, ``is_booking`` and ``extra``.
    """
    extra = list(extra or [])
    entries = F.array(
        *[
            F.struct(F.lit(k).alias("key_name"), F.col(k).cast("double").alias("key_value"))
            for k in keys
        ]
    )
    return (
        log.where(F.col(item).isNotNull())
        .select(F.col(item).alias("item"), "is_booking", *extra, F.inline(entries))
        .where(valid_key(F.col("key_value")))
    )


def pair_counts(keyed: DataFrame, group_extra: list[str] | None = None) -> DataFrame:
    """Bookings and clicks per (key_name, key_value, item); NULL outcomes count as neither."""
    group = list(group_extra or []) + ["key_name", "key_value", "item"]
    return keyed.groupBy(*group).agg(
        F.count_if(F.col("is_booking") == 1).alias("bookings"),
        F.count_if(F.col("is_booking") == 0).alias("clicks"),
    )


def relevance(bookings: Column, clicks: Column, click_weight: float | Column) -> Column:
    """bookings + click_weight * clicks, in doubles."""
    w = click_weight if isinstance(click_weight, Column) else F.lit(float(click_weight))
    return bookings.cast("double") + w.cast("double") * clicks.cast("double")


def pair_relevance(
    log: DataFrame,
    click_weight: float,
    keys: tuple[str, ...] | list[str] = CASCADE_KEYS,
    item: str = "hotel_cluster",
) -> DataFrame:
    """Per key column, key value and item: bookings, clicks and relevance."""
    counts = pair_counts(key_rows(log, keys, item))
    return counts.withColumn("relevance", relevance(F.col("bookings"), F.col("clicks"), click_weight))


def top_k(scored: DataFrame, k: int = K, group: list[str] | None = None) -> DataFrame:
    """Up to ``k`` items per group by relevance descending, then item ascending, with rank."""
    group = group or ["key_name", "key_value"]
    w = Window.partitionBy(*group).orderBy(F.desc("relevance"), F.asc("item"))
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def collapse(ranked: DataFrame, group: list[str] | None = None) -> DataFrame:
    """One ordered item list per group from ranked rows (at most k per group)."""
    group = group or ["key_name", "key_value"]
    lists = F.sort_array(F.collect_list(F.struct("rank", "item")))
    return ranked.groupBy(*group).agg(F.transform(lists, lambda x: x["item"]).alias("items"))


def fit_models(
    log: DataFrame,
    k: int = K,
    click_weight: float = 0.2,
    keys: tuple[str, ...] | list[str] = CASCADE_KEYS,
    item: str = "hotel_cluster",
) -> DataFrame:
    """Popularity models for every key column: ``(key_name, key_value, items)``."""
    return collapse(top_k(pair_relevance(log, click_weight, keys, item), k))
