"""Jobs over the course of time, against the SQL statements kept next to them and small worked examples."""

import datetime as dt

import pytest

from clickrank.operators import attribution, demand, distances


def test_nights_of_a_stay(spark):
    rows = [
        (1, "2014-03-01", "2014-03-03", 2, 3, None),
        (1, "2014-03-02", "2014-03-03", None, 1, 1),
        (1, "2014-03-05", "2014-03-05", 1, 1, 0),
        (1, "2014-03-07", "2014-02-30", 1, 1, 0),
        (1, None, "2014-03-09", 1, 1, 0),
        (None, "2016-12-31", "2031-01-01", 1, 2, 0),
    ]
    columns = "hotel_market int, srch_ci string, srch_co string, srch_rm_cnt int, srch_adults_cnt int, srch_children_cnt int"
    got = demand.nightly_demand(spark.createDataFrame(rows, columns)).collect()
    assert sorted(map(tuple, got), key=str) == [
        (1, dt.date(2014, 3, 1), 1, 2, 3),
        (1, dt.date(2014, 3, 2), 2, 2, 5),
        (None, dt.date(2016, 12, 31), 1, 1, 2),
    ]


def test_paths_end_at_bookings(spark):
    rows = [(1, 9, c, b, f"2014-03-01 00:00:{s:02d}") for c, b, s in [(5, 0, 1), (3, 0, 1), (4, 0, 2), (None, 0, 2), (7, 1, 3), (6, 0, 3), (8, 1, 4)]]
    rows += [(None, 9, 2, 1, "2014-03-01 00:00:00"), (1, 9, 2, 1, "soon"), (1, 8, 2, 0, "2014-03-01 00:00:00")]
    log = spark.createDataFrame(rows, "user_id int, srch_destination_id int, channel int, is_booking int, date_time string")
    got = {tuple(r) for r in attribution.channel_attribution(log).collect()}
    # The click at the moment of the first booking opens no path for the second one.
    assert got == {(7, 1, 0, 0), (3, 0, 1, 0), (4, 0, 0, 1), (8, 1, 1, 1), (2, 2, 2, 2)}


def test_ties_go_to_the_smallest_distance(spark):
    rows = spark.createDataFrame([(1, 1, 5.5), (1, 1, 2.5), (1, 1, None), (1, 1, float("nan")), (None, 1, None)], f"{distances.PAIR[0]} int, {distances.PAIR[1]} int, {distances.DISTANCE} double")
    filled = distances.fill_distances(rows, distances.known_distances(rows)).groupBy(distances.DISTANCE, "distance_source").count()
    assert {tuple(r) for r in filled.collect()} == {(5.5, "given", 1), (2.5, "given", 1), (2.5, "filled", 2), (None, "missing", 1)}
