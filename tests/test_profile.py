import pytest
from pyspark.sql import functions as F

from clickrank import config
from clickrank.sources import store
from clickrank.operators import profile as ops
from clickrank.plans import profile

JOBS = [
    "numeric_profile",
    "split_totals",
    "top_categories",
    "category_split_counts",
    "category_split_pivot",
    "category_share",
    "category_split_share",
    "profile_categoricals",
]


def test_share_example(spark):
    rows = spark.createDataFrame(
        [("train", v) for v in ("a", "a", "a", None, None)] + [("test", "a"), ("test", "b")],
        "split string, c string",
    ).withColumn("c", F.when(F.col("c") == "a", 1).when(F.col("c") == "b", 2))
    prof = ops.profile(rows, ["c"], n=2).orderBy("rank").collect()
    assert [(r.value, r.bookings, r.share_pct) for r in prof] == [(1, 4, 57.14), (None, 2, 28.57)]
    a = prof[0]
    assert (a.train, a.test, a.train_share_pct, a.test_share_pct) == (3, 1, 60.0, 50.0)
    assert prof[1].train is None and prof[1].train_share_pct is None


def test_approx_top_within_bounds(spark, sf01):
    exact = {(r.field, r.value): r.bookings for r in profile.profile_categoricals(spark, sf01).collect()}
    counts = {}
    unified = profile._unified(spark, sf01)
    rows = ops.profile_rows(unified)
    fields = profile.columns_of_kind(unified, "categorical")
    for r in ops.value_counts(rows, fields).collect():
        counts[(r.field, r.value)] = r.bookings
    approx = profile.top_categories_approx(spark, sf01).collect()
    by_field = {}
    for r in approx:
        by_field.setdefault(r.field, {})[r.value] = r.bookings
    assert set(by_field) == set(fields)
    for f in fields:
        n = sum(v for (ff, _), v in counts.items() if ff == f)
        ranked = sorted((v for (ff, _), v in counts.items() if ff == f), reverse=True)
        c20 = ranked[min(19, len(ranked) - 1)]
        got = by_field[f]
        assert len(got) <= 20
        for value, b in got.items():
            assert abs(b - counts[(f, value)]) <= 0.005 * n
            assert counts[(f, value)] >= c20 - 0.01 * n
        for (ff, value), v in counts.items():
            if ff == f and v > c20 + 0.01 * n:
                assert value in got
    assert exact


def test_report_runs(spark, sf001, scratch):
    report = profile.column_profile_report(spark, sf001, out_dir=f"{scratch}/profile")
    sections = {r.section for r in report.select("section").distinct().collect()}
    assert sections == {"numeric", "split_totals", "categorical"}
    saved = spark.table(store.table_name(config.job_root(spark, sf001, f"{scratch}/profile"), "profile_categoricals"))
    assert saved.select("field").distinct().count() == 8
