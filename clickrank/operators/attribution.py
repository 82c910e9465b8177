"""Marketing channels credited for bookings by the clicks that led to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrank.functions import timeparse

PAIR = ["user_id", "srch_destination_id"]
COLUMNS = [*PAIR, "channel", "is_booking", "date_time"]


def channel_attribution(log: DataFrame) -> DataFrame:
    """Bookings per channel: by their own one, by the first and by the last click of their path.

    A booking's path holds the user's clicks on its destination since the booking before. Without
    one, both credits go to the booking's own channel, as for bookings without a user, a
    destination or a usable event time. Clicks at the same moment count as the lowest channel, NULL
    last. Repeated rows should be removed before.

    Rows of a user and destination are first reduced to one for each second, so even a user who
    makes up much of the log gives a window of bounded length.
    """
    rows = log.where("is_booking IN (0, 1)").select(*PAIR, "channel", "is_booking", timeparse.parse_event_time("date_time").alias("at"))
    placed = F.col("user_id").isNotNull() & F.col("srch_destination_id").isNotNull() & F.col("at").isNotNull()
    clicked, booked = F.col("is_booking") == 0, F.col("is_booking") == 1
    by_channel = rows.where(placed).groupBy(*PAIR, "at", "channel").agg(F.count_if(booked).alias("n"), F.max(clicked).alias("clicked"))
    moments = by_channel.groupBy(*PAIR, "at").agg(
        F.min(F.when(F.col("clicked"), F.struct(F.col("channel").isNull().alias("unknown"), "channel"))).alias("click"),
        F.collect_list(F.when(F.col("n") > 0, F.struct("channel", "n"))).alias("booked"),
    )
    # Clicks at the very moment of a booking are neither before it nor after it, and belong to no path.
    closes = F.size("booked") > 0
    before = Window.partitionBy(*PAIR).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    paths = (
        moments.withColumn("path", F.coalesce(F.count_if(closes).over(before), F.lit(0)))
        .groupBy(*PAIR, "path")
        .agg(
            F.min_by("click", F.when(F.col("click").isNotNull() & ~closes, F.col("at"))).alias("first"),
            F.max_by("click", F.when(F.col("click").isNotNull() & ~closes, F.col("at"))).alias("last"),
            F.flatten(F.collect_list(F.when(closes, F.col("booked")))).alias("booked"),
        )
        .select("first", "last", F.inline("booked"))
    )
    credited = lambda click: F.when(F.col(click).isNull(), F.col("channel")).otherwise(F.col(f"{click}.channel"))
    credits = paths.select("channel", credited("first").alias("first"), credited("last").alias("last"), "n")
    alone = rows.where(booked & ~placed).groupBy("channel").count()
    credits = credits.unionByName(alone.select("channel", F.col("channel").alias("first"), F.col("channel").alias("last"), F.col("count").alias("n")))
    measures = {"channel": "bookings", "first": "first_click", "last": "last_click"}
    entries = [
        F.struct(F.col(c).alias("channel"), *[(F.col("n") if c == m else F.lit(0).cast("long")).alias(name) for m, name in measures.items()])
        for c in measures
    ]
    return credits.select(F.inline(F.array(*entries))).groupBy("channel").agg(*[F.sum(name).alias(name) for name in measures.values()])
