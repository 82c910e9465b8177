"""Looking up popularity models for rows and merging them through the fallback cascade.

Batch plan: every row is unpivoted once into one *base* row that carries its payload plus
one row per key column with a usable key. A single left join against the stacked models
``(key_name, key_value, items)`` attaches each tier's list, and one aggregation by row id
puts the tiers back together, so four model lookups cost one join and one shuffle by id
instead of four joins. Rows with NULL or NaN keys never enter the join, and base rows use
their row id as a never-matching join key, so no NULL key piles up in a single partition.
A key value that dominates the rows (a popular destination) is left to adaptive query
execution's skew-join splitting.

:func:`wide_lookup` is the join-per-key form used by streams, where each micro-batch joins
the static models without an aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.config import CASCADE_KEYS, K
from clickrank.functions import lists
from clickrank.operators.popularity import valid_key

NO_MODEL = ""


def tier_lists(
    rows: DataFrame,
    models: DataFrame,
    keys: tuple[str, ...] | list[str] = CASCADE_KEYS,
    row_id: str | Column = "id",
    payload: list[str] | None = None,
    key_columns: dict[str, str] | None = None,
) -> DataFrame:
    """Each row's list from each key column's model.

    Returns ``_rid`` (the row id), the ``payload`` columns, and ``tier_1`` .. ``tier_n`` --
    the model list for ``keys[i - 1]``, NULL when the key is NULL, NaN or unseen.
    ``row_id`` must be unique per row; pass ``F.monotonically_increasing_id()`` for rows
    without one (it is assigned once, in the same projection that unpivots the row).
    ``key_columns`` maps a model's key name to the row column holding it, when they differ.
    """
    payload = list(payload or [])
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    source = {k: (key_columns or {}).get(k, k) for k in keys}
    return _tier_lists(rows, models, list(keys), rid, payload, source)


def _tier_lists(
    rows: DataFrame,
    models: DataFrame,
    keys: list[str],
    rid: Column,
    payload: list[str],
    source: dict[str, str],
) -> DataFrame:
    key_cols = [F.col(source[k]).cast("double").alias(f"_key_{i}") for i, k in enumerate(keys, start=1)]
    tagged = rows.select(rid.alias("_rid"), *key_cols, *[F.col(c) for c in payload])
    payload_struct = F.struct(*[F.col(p) for p in payload]) if payload else None
    entries = [
        F.struct(
            F.lit(0).alias("tier"),
            F.lit(NO_MODEL).alias("key_name"),
            F.col("_rid").cast("double").alias("key_value"),
        )
    ]
    for i, key in enumerate(keys, start=1):
        k = F.col(f"_key_{i}")
        entries.append(
            F.struct(
                F.lit(i).alias("tier"),
                F.when(valid_key(k), F.lit(key)).alias("key_name"),
                k.alias("key_value"),
            )
        )
    extra = [payload_struct.alias("_payload")] if payload else []
    long = tagged.select("_rid", *extra, F.inline(F.array(*entries))).where(F.col("key_name").isNotNull())
    if payload:
        long = long.withColumn("_payload", F.when(F.col("tier") == 0, F.col("_payload")))
    stacked = models.select("key_name", "key_value", F.col("items").alias("_items"))
    joined = long.join(stacked, ["key_name", "key_value"], "left")
    aggs = [
        F.first(F.when(F.col("tier") == i, F.col("_items")), ignorenulls=True).alias(f"tier_{i}")
        for i in range(1, len(keys) + 1)
    ]
    if payload:
        aggs.insert(0, F.first("_payload", ignorenulls=True).alias("_payload"))
    grouped = joined.groupBy("_rid").agg(*aggs)
    out = [F.col("_rid")]
    if payload:
        out += [F.col(f"_payload.{p}").alias(p) for p in payload]
    out += [F.col(f"tier_{i}") for i in range(1, len(keys) + 1)]
    return grouped.select(*out)


def cascade_recommend(
    rows: DataFrame,
    models: DataFrame,
    k: int = K,
    keys: tuple[str, ...] | list[str] = CASCADE_KEYS,
    id_col: str = "id",
    payload: list[str] | None = None,
) -> DataFrame:
    """Up to ``k`` items per row: the first key's list, backfilled from the later keys' lists.

    A missing list takes the next model's list; a list of n < k items gets that model's
    first k - n items appended, repeats kept. NULL when no model matches.
    Columns: ``id_col``, ``payload``..., ``items``.
    """
    tiers = tier_lists(rows, models, keys, id_col, payload)
    merged = lists.cascade([F.col(f"tier_{i}") for i in range(1, len(keys) + 1)], k)
    return tiers.select(F.col("_rid").alias(id_col), *(payload or []), merged.alias("items"))


def lookup_recommend(rows: DataFrame, models: DataFrame, key: str, id_col: str = "id") -> DataFrame:
    """Each row's list from one key's model; NULL when the key is NULL, NaN or unseen."""
    tiers = tier_lists(rows, models, [key], id_col)
    return tiers.select(F.col("_rid").alias(id_col), F.col("tier_1").alias("items"))


def backfill_topk(
    rows: DataFrame,
    models: DataFrame,
    current_key: str,
    fallback_key: str,
    k: int = K,
    id_col: str = "id",
    dedupe: bool = False,
) -> DataFrame:
    """``current_key``'s list topped up to ``k`` items from ``fallback_key``'s list."""
    tiers = tier_lists(rows, models, [current_key, fallback_key], id_col)
    return tiers.select(
        F.col("_rid").alias(id_col),
        lists.backfill("tier_1", "tier_2", k, dedupe).alias("items"),
    )


def backfill_missing(
    rows: DataFrame,
    models: DataFrame,
    current_key: str,
    fallback_key: str,
    id_col: str = "id",
) -> DataFrame:
    """``fallback_key``'s list only where ``current_key`` has no list at all."""
    tiers = tier_lists(rows, models, [current_key, fallback_key], id_col)
    return tiers.select(F.col("_rid").alias(id_col), lists.fill_missing("tier_1", "tier_2").alias("items"))


def fill_tiers(
    rows: DataFrame,
    models: DataFrame,
    k: int = K,
    keys: tuple[str, ...] | list[str] = CASCADE_KEYS,
    id_col: str = "id",
) -> DataFrame:
    """How many rows each cascade tier completes: ``filled_by`` and ``requests``.

    ``filled_by`` names the key whose model brought the row's list to ``k`` items, or
    ``short`` when all models together give fewer, or ``no_match`` when none matches.
    """
    tiers = tier_lists(rows, models, keys, id_col)
    sizes = [F.coalesce(F.size(f"tier_{i}"), F.lit(0)) for i in range(1, len(keys) + 1)]
    total = F.lit(0)
    outcome = None
    for key, size in zip(keys, sizes):
        total = total + size
        step = F.when(total >= k, F.lit(key))
        outcome = step if outcome is None else F.coalesce(outcome, step)
    outcome = F.coalesce(outcome, F.when(total > 0, F.lit("short")), F.lit("no_match"))
    return tiers.groupBy(outcome.alias("filled_by")).agg(F.count(F.lit(1)).alias("requests"))


def wide_lookup(
    rows: DataFrame,
    models: DataFrame,
    keys: tuple[str, ...] | list[str] = CASCADE_KEYS,
) -> DataFrame:
    """Attach ``tier_1`` .. ``tier_n`` with one left join per key, keeping every column.

    Needs no row id and no aggregation, so it also runs on a stream (stream-static joins).
    """
    out = rows
    for i, key in enumerate(keys, start=1):
        model = models.where(F.col("key_name") == F.lit(key)).select(
            F.col("key_value").alias(f"_key_{i}"), F.lit(0).cast("long").alias(f"_spread_{i}"), F.col("items").alias(f"tier_{i}")
        )
        k = F.col(key).cast("double")
        # Rows without a key match nothing; a hash of the row, never 0, spreads them over the tasks.
        probe = F.coalesce(F.when(valid_key(k), k), F.lit(0.0))
        spread = F.when(valid_key(k), F.lit(0)).otherwise(F.xxhash64(*rows.columns).bitwiseOR(F.lit(1)))
        out = out.withColumns({f"_probe_{i}": probe, f"_row_{i}": spread})
        found = (F.col(f"_probe_{i}") == F.col(f"_key_{i}")) & (F.col(f"_row_{i}") == F.col(f"_spread_{i}"))
        out = out.join(model, found, "left").drop(f"_probe_{i}", f"_key_{i}", f"_row_{i}", f"_spread_{i}")
    return out


def wide_cascade(rows: DataFrame, models: DataFrame, k: int = K, keys=CASCADE_KEYS) -> DataFrame:
    """Rows with an ``items`` column from :func:`wide_lookup` and the cascade merge."""
    looked = wide_lookup(rows, models, keys)
    tiers = [f"tier_{i}" for i in range(1, len(keys) + 1)]
    return looked.withColumn("items", lists.cascade([F.col(t) for t in tiers], k)).drop(*tiers)
