"""Popularity models and cascades for many settings (training period x click weight) at once.

Counting is shared: every log row is tagged with the periods it belongs to (its own year
half and ``all``) and unpivoted by key, and one aggregation counts bookings and clicks per
(period, key, value, item). The counts of a key value are then packed into one row, from which
every setting's list follows by its period and click weight, so settings cost no further shuffles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from clickrank.config import CASCADE_KEYS, K, PERIOD_SPLIT
from clickrank.functions import lists, timeparse
from clickrank.operators import cascade as cascade_ops
from clickrank.operators import popularity
from clickrank.operators.prepare import period_condition


def periods_of(ts: Column, split: str = PERIOD_SPLIT) -> Column:
    """The training periods a row belongs to: its half (``2013``/``2014``) and ``all``.

    Rows whose event time does not parse belong to ``all`` only.
    """
    split_ts = F.lit(split).cast("timestamp_ntz")
    return (
        F.when(ts < split_ts, F.array(F.lit("2013"), F.lit("all")))
        .when(ts >= split_ts, F.array(F.lit("2014"), F.lit("all")))
        .otherwise(F.array(F.lit("all")))
    )


def period_counts(
    log: DataFrame,
    keys=CASCADE_KEYS,
    item: str = "hotel_cluster",
    before: str | None = None,
) -> DataFrame:
    """Bookings and clicks per (period, key_name, key_value, item).

    ``before`` keeps only rows whose parsed event time is earlier (for holdout fitting).
    """
    ts = timeparse.parse_event_time("date_time")
    rows = log
    if before is not None:
        rows = rows.where(period_condition(ts, None, before))
    tagged = rows.withColumn("period", F.explode(periods_of(ts)))
    return popularity.pair_counts(popularity.key_rows(tagged, keys, item, extra=["period"]), ["period"])


def packed_counts(counts: DataFrame) -> DataFrame:
    """One row per key value with all its ``pairs`` (period, item, bookings, clicks): at most one per period and item.

    Any setting's lists follow from such a row by itself, without another shuffle.
    """
    pair = F.struct("period", "item", "bookings", "clicks")
    return counts.groupBy("key_name", "key_value").agg(F.collect_list(pair).alias("pairs"))


def best_items(settings: list[Row], k: int = K) -> Column:
    """For each setting the ``k`` most relevant items of its period's ``pairs``, ties to the smaller item; empty without any.

    Whole batches are sorted at once, which takes far less time than a sort for each row and setting.
    """
    wanted = [(s["period"], float(s["click_weight"])) for s in settings]

    @F.arrow_udf("array<array<int>>")
    def best(pairs: pa.Array) -> pa.Array:
        row = np.repeat(np.arange(len(pairs)), pairs.value_lengths().to_numpy())
        period, item, bookings, clicks = pairs.flatten().flatten()
        item, bookings, clicks = (part.to_numpy() for part in (item, bookings, clicks))
        places = {name: np.flatnonzero(pc.equal(period, name).to_numpy(zero_copy_only=False)) for name in {name for name, _ in wanted}}
        found = []
        for number, (name, weight) in enumerate(wanted):
            at = places[name]
            at = at[np.lexsort((item[at], -(bookings[at] + weight * clicks[at]), row[at]))]
            first = np.searchsorted(row[at], row[at])
            at = at[np.arange(len(at)) - first < k]
            found.append((row[at] * len(wanted) + number, item[at]))
        owner, items = (np.concatenate(part) for part in zip(*found))
        ends = np.append(0, np.bincount(owner, minlength=len(pairs) * len(wanted)).cumsum()).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(items[np.argsort(owner, kind="stable")], pa.int32()))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(pairs) + 1, dtype=np.int32) * len(wanted)), lists)

    return best("pairs")


def setting_models(counts: DataFrame, settings: list[Row], k: int = K) -> DataFrame:
    """Models of all settings side by side: ``(key_name, key_value, items)``, with a list for each setting in ``items``."""
    return packed_counts(counts).select("key_name", "key_value", best_items(settings, k).alias("items"))


def grid_settings(grid: DataFrame) -> list[Row]:
    """The settings by ``grid_id`` (bounded metadata, brought to the driver once)."""
    return sorted(grid.select("grid_id", "period", "click_weight").collect())


def _literal(settings: list[Row]) -> Column:
    return F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in s.asDict().items()]) for s in settings])


def sweep_cascade(
    rows: DataFrame,
    models: DataFrame,
    settings: list[Row],
    k: int = K,
    row_id: str | Column = "id",
    payload: list[str] | None = None,
    keys=CASCADE_KEYS,
) -> DataFrame:
    """Cascade lists of every row under every setting: ``grid_id``, ``_rid``, payload, ``items``.

    Rows are looked up once, as for a single setting, since a key value's row of ``models`` holds
    the lists of all settings; each setting's result is merged from its own lists.
    """
    tiers = cascade_ops.tier_lists(rows, models, keys, row_id, payload)
    merged = lambda i: lists.cascade([F.col(f"tier_{t}")[i] for t in range(1, len(keys) + 1)], k)
    per_grid = F.transform(_literal(settings), lambda s, i: F.struct(s["grid_id"].alias("grid_id"), merged(i).alias("items")))
    found = tiers.select("_rid", *(payload or []), F.inline(per_grid))
    return found.select("grid_id", "_rid", *(payload or []), "items")
