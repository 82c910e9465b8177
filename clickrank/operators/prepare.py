"""Preparing the logs: typed ingest with quarantine, split alignment, the unified log,
booking and period filters, and missing-value filling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank import schemas
from clickrank.config import PERIODS
from clickrank.functions import timeparse
from clickrank.sources import store

# Up to this many hashes of repeated rows are sent to every task (about 100 MB in memory).
REPEATS_SENT = 2_000_000

TYPED = "typed"
QUARANTINE = "quarantine"


def classify_rows(raw: DataFrame, event_col: str = "date_time") -> DataFrame:
    """Parse the time columns and tag each row ``typed`` or ``quarantine`` with a reason.

    The result holds every input row once, with typed time columns under their own names,
    the input texts in ``raw_<name>`` (kept only on quarantined rows, where they are the
    row's content), and ``outcome`` and ``reason``. Stay dates that do not parse become NULL
    without quarantining their row; only an unusable event time does.
    """
    ts = timeparse.parse_event_time(event_col)
    reason = (
        F.when(F.col(event_col).isNull(), F.lit("event time missing"))
        .when(ts.isNull(), F.lit("event time not YYYY-MM-DD HH:MM:SS or not a real time"))
    )
    tagged = raw.withColumns(
        {
            "outcome": F.when(reason.isNull(), F.lit(TYPED)).otherwise(F.lit(QUARANTINE)),
            "reason": reason,
        }
    )
    quarantined = F.col("outcome") == F.lit(QUARANTINE)
    texts = {f"raw_{c}": F.when(quarantined, F.col(c)) for c in schemas.TIME_COLUMNS}
    return tagged.withColumns(texts).withColumns(
        {
            "date_time": timeparse.parse_event_time("date_time"),
            "srch_ci": timeparse.parse_checkin("srch_ci"),
            "srch_co": timeparse.parse_checkout("srch_co"),
        }
    )


def typed_rows(classified: DataFrame, names: list[str]) -> DataFrame:
    """Rows whose event time parsed, with typed time columns, in ``names`` order."""
    return classified.where(F.col("outcome") == F.lit(TYPED)).select(*names)


def quarantined_rows(classified: DataFrame, names: list[str]) -> DataFrame:
    """Rows with an unusable event time, unchanged, plus the reason."""
    cols = [
        F.col(f"raw_{n}").alias(n) if n in schemas.TIME_COLUMNS else F.col(n) for n in names
    ]
    return classified.where(F.col("outcome") == F.lit(QUARANTINE)).select(*cols, "reason")


def align_train(log: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Labelled rows in the unified layout: id -1, split ``train``; ``extra`` columns follow."""
    return log.select(
        F.lit(-1).cast("bigint").alias("id"),
        F.lit("train").alias("split"),
        *[F.col(n) for n in schemas.LOG_NAMES],
        *extra,
    )


def align_test(requests: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Requests in the unified layout: split ``test``, booked once, no label; ``extra`` columns follow."""
    filled = {
        "is_booking": F.lit(1).cast("int"),
        "cnt": F.lit(1).cast("int"),
        "hotel_cluster": F.lit(None).cast("int"),
    }
    return requests.select(
        F.col("id").cast("bigint").alias("id"),
        F.lit("test").alias("split"),
        *[filled[n].alias(n) if n in filled else F.col(n) for n in schemas.LOG_NAMES],
        *extra,
    )


def align_schema(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Both logs in one 26-column layout tagged by split, every row kept."""
    return align_train(log).unionByName(align_test(requests))


def split_repeats(rows: DataFrame, most: int = REPEATS_SENT) -> tuple[DataFrame, DataFrame]:
    """Rows that surely equal no other row, and the rest, among which repeats must be looked for.

    Logs hold few repeats, so only a hash of each row is shuffled to find them, and the wide rows stay where
    they are. With more than ``most`` hashes that occur again, all rows are in the second part.
    """
    marked = rows.withColumn("_hash", F.xxhash64(*rows.columns))
    again = marked.groupBy("_hash").count().where("count > 1").select("_hash")
    again = store.cut_lineage(rows.sparkSession, again, "repeated_rows")
    if again.count() > most:
        return rows.where("false"), rows
    once, others = (marked.join(F.broadcast(again), "_hash", how).drop("_hash") for how in ("left_anti", "left_semi"))
    return once, others


def union_splits(log: DataFrame, requests: DataFrame, request_ids_unique: bool = True) -> DataFrame:
    """The unified log: the union of both aligned logs without rows identical in all columns.

    Every labelled row has id -1, so identical labelled events collapse to one. When request
    ids are unique (as the request log guarantees), requests can equal neither each other nor
    a labelled row, so only the labelled side needs de-duplicating, and of it only rows that
    may have a repeat are shuffled (see :func:`split_repeats`).
    """
    once, others = split_repeats(log)
    train = align_train(once.unionByName(others.distinct()))
    test = align_test(requests)
    if not request_ids_unique:
        test = test.distinct()
    return train.unionByName(test)


def distinct_columns(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of the rows that remain without repeats of whole rows.

    Only rows that may have a repeat are shuffled (see :func:`split_repeats`). A 128-bit hash stands for their
    other columns. NULLs, which hashes pass over, are marked.
    """
    once, others = split_repeats(rows)
    rest = [c for n in rows.columns if n not in columns for c in (F.col(n), F.col(n).isNull())]
    marks = [F.xxhash64(F.lit(start), *rest).alias(f"_hash_{start}") for start in (1, 2)]
    return once.select(*columns).unionByName(others.select(*columns, *marks).distinct().select(*columns))


def union_columns(log: DataFrame, requests: DataFrame, columns: list[str]) -> DataFrame:
    """``split`` and ``columns`` of the unified log's rows (see :func:`union_splits`)."""
    train = distinct_columns(log, columns).select(F.lit("train").alias("split"), *columns)
    return train.unionByName(align_test(requests).select("split", *columns))


def filter_bookings(df: DataFrame) -> DataFrame:
    """Booking rows only (``is_booking = 1``); repeats kept."""
    return df.where(F.col("is_booking") == 1)


def period_bounds(period: str) -> tuple[str | None, str | None]:
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}; expected one of {sorted(PERIODS)}")
    return PERIODS[period]


def period_condition(ts: Column, start: str | None, end: str | None) -> Column:
    """``start <= ts < end`` on a zone-less timestamp, either bound optional."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (ts < F.lit(end).cast("timestamp_ntz"))
    return cond


def filter_period(log: DataFrame, period: str, event_col: str = "date_time") -> DataFrame:
    """Rows of a training period by parsed event time; ``all`` keeps every row."""
    start, end = period_bounds(period)
    if start is None and end is None:
        return log
    return log.where(period_condition(timeparse.parse_event_time(event_col), start, end))
