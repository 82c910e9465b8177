"""Demand per night: stays turned into rooms and guests for every night that they cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrank.functions import timeparse

FIRST_NIGHT, LAST_NIGHT = "2013-01-01", "2016-12-31"
MEASURES = ("stays", "rooms", "guests")


def nightly_demand(bookings: DataFrame, first: str = FIRST_NIGHT, last: str = LAST_NIGHT) -> DataFrame:
    """``hotel_market``, ``night``, ``stays``, ``rooms`` and ``guests`` of every night with a stay.

    A stay covers the nights from check-in up to the one before check-out. It is counted up on its first
    night and down on its check-out day, so the shuffle carries at most one row per market and
    day from each task, however long the stays are; running sums give the nights between.
    """
    start = F.greatest(timeparse.parse_checkin(), F.lit(first).cast("date"))
    end = F.least(timeparse.parse_checkout(), F.date_add(F.lit(last).cast("date"), 1))
    count = lambda name: F.coalesce(F.col(name).cast("long"), F.lit(0))
    stays = bookings.select(
        "hotel_market",
        # greatest and least skip NULLs, an unusable date must not.
        F.when(timeparse.parse_checkin().isNotNull(), start).alias("start"),
        F.when(timeparse.parse_checkout().isNotNull(), end).alias("end"),
        count("srch_rm_cnt").alias("rooms"),
        (count("srch_adults_cnt") + count("srch_children_cnt")).alias("guests"),
    ).where("start < end")
    edge = lambda day, sign: F.struct(
        F.col(day).alias("day"),
        F.lit(sign).cast("long").alias("stays"),
        (sign * F.col("rooms")).alias("rooms"),
        (sign * F.col("guests")).alias("guests"),
    )
    changes = stays.select("hotel_market", F.inline(F.array(edge("start", 1), edge("end", -1))))
    changes = changes.groupBy("hotel_market", "day").agg(*[F.sum(m).alias(m) for m in MEASURES])
    by_day = Window.partitionBy("hotel_market").orderBy("day")
    running = changes.select(
        "hotel_market",
        "day",
        F.lead("day").over(by_day).alias("next_day"),
        *[F.sum(m).over(by_day).alias(m) for m in MEASURES],
    )
    nights = F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias("night")
    return running.where("stays > 0").select("hotel_market", nights, *MEASURES)
