import glob

import pytest
from pyspark.sql import Row

from clickrank import config
from clickrank.operators import cascade, sweep
from clickrank.plans.recommend import model_entry


def test_best_items_of_all_settings_are_found_together(spark):
    settings = [Row(grid_id=1, period="2013", click_weight=0.5), Row(grid_id=2, period="all", click_weight=0.0), Row(grid_id=3, period="all", click_weight=1.0)]
    pairs = [("2013", 4, 1, 0), ("2013", 3, 0, 2), ("all", 9, 2, 0), ("all", 4, 1, 9), ("all", 3, 1, 2)]
    rows = spark.createDataFrame([(1, pairs), (2, pairs[:1])], "id int, pairs array<struct<period string, item int, bookings long, clicks long>>")
    plan = rows.select("id", sweep.best_items(settings, 2).alias("items"))
    assert {tuple(map(str, r)) for r in plan.collect()} == {("1", "[[3, 4], [9, 3], [4, 3]]"), ("2", "[[4], [], []]")}
