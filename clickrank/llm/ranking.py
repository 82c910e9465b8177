"""Exact order statistics of a column without a global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 1024
SMALL_BIN = 10_000


def kth_largest(df: DataFrame, column: str, k: int) -> float | None:
    """The ``k``-th largest value of a numeric column, or None if it holds fewer values.

    Each round counts the values in equal-width bins, on the executors, and goes on inside
    the bin that holds the answer; the driver sees bin counts and one small bin.
    """
    values = df.select(F.col(column).cast("double").alias("v")).where("v IS NOT NULL")
    low, high, n = values.agg(F.min("v"), F.max("v"), F.count("v")).first()
    if k < 1 or n < k:
        return None
    above = 0
    while low < high and n > SMALL_BIN:
        width = (high - low) / BINS
        binned = values.where(F.col("v").between(low, high)).groupBy(
            F.least(F.floor((F.col("v") - low) / width), F.lit(BINS - 1)).alias("bin")
        )
        for _, bottom, top, size in sorted(
            (tuple(r) for r in binned.agg(F.min("v"), F.max("v"), F.count("v")).collect()), reverse=True
        ):
            if above + size >= k:
                low, high, n = bottom, top, size
                break
            above += size
    if low == high:
        return low
    rest = values.where(F.col("v").between(low, high)).orderBy(F.desc("v")).limit(SMALL_BIN)
    return rest.collect()[k - above - 1][0]
