"""Column profiles of the booking rows: numeric ranges, split totals, and the top values of
each categorical column with their shares and train/test breakdown.

Every categorical column is profiled from one scan: rows are unpivoted to
``(field, value, split)`` and a single aggregation counts each value overall and per split,
combining map-side, so adding columns adds rows to that aggregation rather than scans.
Shares divide by totals taken with a window over each field's counts, never by joining a
global total onto every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP_N = 20
SPLITS = ("train", "test")


def profile_rows(unified: DataFrame) -> DataFrame:
    """Booking rows of the unified log that have a split."""
    return unified.where((F.col("is_booking") == 1) & F.col("split").isNotNull())


def share_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole in doubles, rounded half to even at two decimals; NULL if whole is 0."""
    pct = F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
    return F.rint(pct * F.lit(100.0)) / F.lit(100.0)


def value_rows(rows: DataFrame, fields: list[str] | tuple[str, ...]) -> DataFrame:
    """One row per (profile row, field): ``field``, ``value`` and ``split``."""
    entries = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("int").alias("value")) for f in fields])
    return rows.select("split", F.inline(entries))


def value_counts(rows: DataFrame, fields: list[str] | tuple[str, ...]) -> DataFrame:
    """Per field and value (NULL included): all, train and test profile rows."""
    return value_rows(rows, fields).groupBy("field", "value").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("split") == "train").alias("train"),
        F.count_if(F.col("split") == "test").alias("test"),
    )


def with_totals(counts: DataFrame) -> DataFrame:
    """Add each field's total profile rows, overall and per split."""
    per_field = Window.partitionBy("field")
    return counts.withColumns(
        {
            "total": F.sum("bookings").over(per_field),
            "train_total": F.sum("train").over(per_field),
            "test_total": F.sum("test").over(per_field),
        }
    )


def top_values(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` values with most profile rows per field: count descending, value ascending,
    NULL last among equal counts. Adds ``rank``."""
    order = Window.partitionBy("field").orderBy(F.desc("bookings"), F.asc_nulls_last("value"))
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def profile(rows: DataFrame, fields: list[str] | tuple[str, ...], n: int = TOP_N) -> DataFrame:
    """Top values per field with counts, shares and the train/test breakdown.

    Columns: field, rank, value, bookings, share_pct, train, test, train_share_pct,
    test_share_pct. The four breakdown columns are NULL for the NULL value.
    """
    top = top_values(with_totals(value_counts(rows, fields)), n)
    known = F.col("value").isNotNull()
    return top.select(
        "field",
        F.col("rank").cast("int"),
        "value",
        "bookings",
        share_pct(F.col("bookings"), F.col("total")).alias("share_pct"),
        F.when(known, F.col("train")).alias("train"),
        F.when(known, F.col("test")).alias("test"),
        F.when(known, share_pct(F.col("train"), F.col("train_total"))).alias("train_share_pct"),
        F.when(known, share_pct(F.col("test"), F.col("test_total"))).alias("test_share_pct"),
    )


def split_long(prof: DataFrame) -> DataFrame:
    """Non-NULL top values, one row per split: field, value, split, bookings, share_pct."""
    entries = F.array(
        *[
            F.struct(
                F.lit(s).alias("split"),
                F.col(s).alias("bookings"),
                F.col(f"{s}_share_pct").alias("share_pct"),
            )
            for s in SPLITS
        ]
    )
    return prof.where(F.col("value").isNotNull()).select("field", "value", F.inline(entries))


def numeric_profile(rows: DataFrame, fields: list[str] | tuple[str, ...]) -> DataFrame:
    """Minimum, maximum and mean of each numeric column over its non-NULL, non-NaN values."""
    def usable(f: str) -> Column:
        v = F.col(f).cast("double")
        return F.when(~F.isnan(v), v)

    aggs = []
    for f in fields:
        aggs += [
            F.min(usable(f)).alias(f"{f}__min"),
            F.max(usable(f)).alias(f"{f}__max"),
            F.avg(usable(f)).alias(f"{f}__avg"),
        ]
    one = rows.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(f).alias("column_name"),
                F.col(f"{f}__min").alias("min_value"),
                F.col(f"{f}__max").alias("max_value"),
                F.col(f"{f}__avg").alias("avg_value"),
            )
            for f in fields
        ]
    )
    return one.select(F.inline(entries))


def split_totals(rows: DataFrame, label: str = "hotel_cluster") -> DataFrame:
    """Profile rows and label sum per split, plus an overall row with split NULL."""
    return rows.rollup("split").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.coalesce(F.sum(label), F.lit(0)).cast("bigint").alias("label_sum"),
    )


def approx_top_values(
    rows: DataFrame,
    fields: list[str] | tuple[str, ...],
    n: int = TOP_N,
    max_items_tracked: int = 10_000,
) -> DataFrame:
    """Approximate ``n`` most frequent values per field from mergeable frequent-item sketches.

    Each task builds a bounded sketch per field and the sketches are merged, so memory and
    shuffle stay bounded however many distinct values a field has. NULL counts as a value.
    """
    top = value_rows(rows, fields).groupBy("field").agg(
        F.expr(f"approx_top_k(value, {int(n)}, {int(max_items_tracked)})").alias("top")
    )
    return top.select("field", F.inline("top")).select(
        "field", F.col("item").alias("value"), F.col("count").alias("bookings")
    )
