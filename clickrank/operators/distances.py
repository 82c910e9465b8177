"""Missing distances recovered from rows with the same user city and destination."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.operators.popularity import valid_key

DISTANCE = "orig_destination_distance"
PAIR = ["user_location_city", "srch_destination_id"]


def known_distances(rows: DataFrame) -> DataFrame:
    """For each pair of city and destination the distance that most rows carry, ties to the smallest.

    Counting combines map-side, so a pair that fills much of the log costs one row per distance and task.
    """
    counts = rows.where(valid_key(F.col(DISTANCE))).dropna(subset=PAIR).groupBy(*PAIR, DISTANCE).count()
    return counts.groupBy(*PAIR).agg(F.min_by(DISTANCE, F.struct(-F.col("count"), F.col(DISTANCE))).alias("known"))


def fill_distances(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Rows with missing distances filled in, and ``distance_source``: given, filled or missing.

    Only rows that lack a distance and have both keys take part in the join.
    """
    distance = F.col(DISTANCE)
    given = F.coalesce(valid_key(distance), F.lit(False))
    open_to = ~given & F.col(PAIR[0]).isNotNull() & F.col(PAIR[1]).isNotNull()
    joined = rows.where(open_to).join(known, PAIR, "left").withColumns(
        {DISTANCE: F.col("known"), "distance_source": F.when(F.col("known").isNull(), "missing").otherwise("filled")}
    )
    rest = rows.where(~open_to).withColumns(
        {DISTANCE: F.when(given, distance), "distance_source": F.when(given, "given").otherwise("missing")}
    )
    names = [*rows.columns, "distance_source"]
    return rest.select(names).unionByName(joined.select(names))
