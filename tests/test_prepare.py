import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrank import config, schemas
from clickrank.functions import timeparse
from clickrank.operators import prepare as ops
from clickrank.plans import prepare, quality
from clickrank.sources import store

from compare import duckdb_rows

JOBS = [
    "parse_time_columns",
    "ingest_search_log",
    "ingest_search_requests",
    "align_schema",
    "union_splits",
    "build_unified_log",
    "export_unified_log",
    "filter_bookings",
]


def test_strict_parsing(spark):
    texts = [
        "2014-08-11 07:46:59",
        "2014-02-30 00:00:00",
        " 2014-08-11 07:46:59",
        "2014-08-11T07:46:59",
        "2014-08-11 07:46:59.5",
        "2014-08-11",
        "",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(timeparse.parse_event_time("t").alias("ts")).collect()]
    assert got == [dt.datetime(2014, 8, 11, 7, 46, 59)] + [None] * 7
    dates = ["2014-08-27", "2161-10-00", "0000-00-00", "2014-02-30", "2014/08/01", "2014-13-01", None]
    dd = spark.createDataFrame([(d,) for d in dates], "d string")
    got = [r.d for r in dd.select(timeparse.parse_checkin("d").alias("d")).collect()]
    assert got == [dt.date(2014, 8, 27), dt.date(2016, 1, 20), None, None, None, None, None]
    # The repair applies to check-in only.
    assert dd.select(timeparse.parse_checkout("d").alias("d")).collect()[1].d is None


def test_epoch_millis(spark):
    df = spark.createDataFrame([("2014-08-11 07:46:59",)], "t string")
    ms = df.select(timeparse.epoch_millis(timeparse.parse_event_time("t")).alias("ms")).first().ms
    assert ms == 1407743219000


def test_ingest_splits_every_row_once(spark, odd_dir, scratch):
    typed, quarantined = prepare.ingest_log_tables(spark, odd_dir, out_dir=f"{scratch}/ingest")
    raw = spark.read.parquet(f"{odd_dir}/search_log.parquet")
    assert typed.count() + quarantined.count() == raw.count()
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    # Quarantined rows are the raw rows, unchanged.
    back = quarantined.drop("reason")
    assert back.exceptAll(raw.select(*back.columns)).count() == 0


def test_ingest_rerun_replaces(spark, sf001, scratch):
    out = f"{scratch}/rerun"
    first = prepare.ingest_search_log(spark, sf001, out_dir=out).count()
    second = prepare.ingest_search_log(spark, sf001, out_dir=out).count()
    assert first == second == spark.table(store.table_name(config.job_root(spark, sf001, out), "search_log_typed")).count()


def test_request_ingest_keeps_every_id(spark, odd_dir, scratch):
    typed, quarantined = prepare.ingest_request_tables(spark, odd_dir, out_dir=f"{scratch}/req")
    ids = typed.select("id").unionAll(quarantined.select("id"))
    n = spark.read.parquet(f"{odd_dir}/search_requests.parquet").count()
    assert ids.count() == ids.distinct().count() == n


def test_union_collapses_identical_train_rows(spark):
    base = {n: None for n in schemas.LOG_NAMES}
    base.update(date_time="2014-01-02 10:00:00", is_booking=0, hotel_cluster=3)
    booked = dict(base, is_booking=1)
    log = spark.createDataFrame([tuple(base.values()), tuple(base.values()), tuple(booked.values())], schemas.LOG_SCHEMA)
    request = tuple(base[n] for n in schemas.REQUEST_NAMES[1:])
    requests = spark.createDataFrame([(1, *request), (2, *request)], schemas.REQUEST_SCHEMA)
    unified = ops.union_splits(log, requests)
    counts = unified.groupBy().agg(
        F.count_if(F.col("is_booking") == 0).alias("clicks"),
        F.count_if(F.col("is_booking") == 1).alias("bookings"),
        F.count_if((F.col("is_booking") == 1) & (F.col("split") == "train")).alias("train"),
        F.count_if((F.col("is_booking") == 1) & (F.col("split") == "test")).alias("test"),
    ).first()
    assert (unified.count(), counts.clicks, counts.bookings, counts.train, counts.test) == (4, 1, 3, 1, 2)


def test_export_is_ordered_and_delimited(spark, sf001, scratch):
    out = f"{scratch}/export"
    prepare.export_unified_log(spark, sf001, out_dir=out)
    import glob
    import os

    from clickrank import config

    root = config.job_root(spark, sf001, out)
    parts = sorted(glob.glob(os.path.join(root.replace("file:", ""), "exports/unified_log/run=*/part-*.csv")))
    lines = [ln for p in parts for ln in open(p).read().splitlines()]
    header = lines[0]
    assert header.split("|")[:3] == ["data_time_ts", "id", "split"]
    body = [ln for ln in lines if ln != header]
    times = [ln.split("|")[3] for ln in body]
    nonnull = [t for t in times if t != ""]
    assert nonnull == sorted(nonnull)


def test_column_catalog(spark, sf001):
    rows = {r.column_name: r.kind for r in prepare.column_type_catalog(spark, sf001).collect()}
    assert len(rows) == 26
    assert sorted(k for k, v in rows.items() if v == "categorical") == sorted(
        ["site_name", "posa_continent", "user_location_country", "user_location_region", "channel",
         "srch_destination_type_id", "hotel_continent", "hotel_country"]
    )
    assert sorted(k for k, v in rows.items() if v == "temporal") == ["srch_ci", "srch_co"]
    assert sum(v == "numeric" for v in rows.values()) == 9
    assert sorted(k for k, v in rows.items() if v == "ignored") == sorted(
        ["id", "split", "date_time", "user_location_city", "user_id", "is_booking", "hotel_cluster"]
    )


def test_sql_sanity(sf001):
    assert duckdb_rows("SELECT count(*) FROM search_log", sf001)[0][0] > 0


def test_trailing_line_break_is_no_time(spark):
    df = spark.createDataFrame([("2014-08-11 07:46:59\n", "2014-08-11\n"), ("2014-08-11 07:46:59", "2014-08-11")], "t string, d string")
    rows = df.select(timeparse.parse_event_time("t").alias("t"), timeparse.parse_date("d").alias("d")).collect()
    assert rows[0].t is None and rows[0].d is None
    assert rows[1].t is not None and rows[1].d is not None


def test_csv_ingest_equals_parquet_ingest(spark, odd_dir, scratch):
    log = spark.read.parquet(f"{odd_dir}/search_log.parquet").select(*schemas.LOG_NAMES)
    path = f"{scratch}/csv-log"
    writer = log.select(*reversed(schemas.LOG_NAMES)).write.option("header", True).option("escape", '"')
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    typed = prepare.ingest_csv_log(spark, path, out_dir=f"{scratch}/csv-out")
    expected, _ = prepare.ingest_log_tables(spark, odd_dir, out_dir=f"{scratch}/csv-expected")
    assert typed.dtypes == expected.dtypes
    assert typed.exceptAll(expected).count() == expected.exceptAll(typed).count() == 0


def test_tables_of_two_folders_have_different_names(spark, sf001, odd_dir, scratch):
    names = {store.table_name(config.job_root(spark, d, f"{scratch}/names"), "unified_log") for d in (sf001, odd_dir)}
    assert len(names) == 2


def test_quality_report_counts(spark, odd_dir):
    rows = {(r.split, r.column_name): r for r in quality.log_quality_report(spark, odd_dir).collect()}
    assert len(rows) == 46
    texts = {"date_time": "%Y-%m-%d %H:%M:%S", "srch_ci": "%Y-%m-%d", "srch_co": "%Y-%m-%d"}

    def real(text, form):
        try:
            return dt.datetime.strptime(text, form).strftime(form) == text
        except ValueError:
            return False

    tables = {"train": ("search_log", schemas.LOG_NAMES), "test": ("search_requests", schemas.REQUEST_NAMES)}
    held = {s: spark.read.parquet(f"{odd_dir}/{t}.parquet").select(*names).collect() for s, (t, names) in tables.items()}
    for split, (_, names) in tables.items():
        for name in names:
            cells = [r[name] for r in held[split]]
            present = [c for c in cells if c is not None and c == c]
            got = rows[split, name]
            assert (got.rows, got.missing, got.distinct_values) == (len(cells), len(cells) - len(present), len(set(present)))
            assert got.malformed == (sum(not real(c, texts[name]) for c in present) if name in texts else 0)
            if split == "test" and name != "id":
                known = {r[name] for r in held["train"]}
                assert got.unseen == sum(c not in known for c in present)
            else:
                assert got.unseen is None


def test_distinct_columns_drops_repeats_of_whole_rows_only(spark):
    rows = [(1, 5, None), (1, 5, None), (1, None, 5), (1, 6, None), (2, 5, None), (None, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "a int, b int, c int")
    got = sorted((r.a for r in ops.distinct_columns(df, ["a"]).collect()), key=str)
    assert got == [1, 1, 1, 2, None]
    widths = lambda d: d._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(")[1].split("), ENSURE")[0]
    assert widths(ops.distinct_columns(df.withColumns({n: F.lit(0) + F.col("b") for n in "defg"}), ["a"])).count("#") <= 3


def test_only_rows_that_may_repeat_are_compared(spark):
    # The hash passes over NULLs, so (4, None) and (None, 4) may be taken for repeats, but both must stay.
    rows = [(1, 1), (1, 1), (2, 1), (3, 1), (4, None), (None, 4)]
    df = spark.createDataFrame(rows, "a int, b int")
    once, others = ops.split_repeats(df)
    assert {(2, 1), (3, 1)} == set(map(tuple, once.collect()))
    assert sorted(map(tuple, others.distinct().collect()), key=str) == [(1, 1), (4, None), (None, 4)]
    once, others = ops.split_repeats(df, most=0)
    assert once.isEmpty() and others.count() == len(rows)
