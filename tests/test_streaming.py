import os
import shutil

import pytest
from clickrank.streaming import jobs

STREAMS = {
    "streaming_log_ingest": ("search_log", jobs.streaming_log_ingest),
    "streaming_daily_stats": ("search_log", jobs.streaming_daily_stats),
    "streaming_popularity_refresh": ("search_log", jobs.streaming_popularity_refresh),
    "streaming_request_recommend": ("search_requests", jobs.streaming_request_recommend),
}


def test_ingest_and_quarantine_hold_every_row_once(spark, odd_dir, scratch):
    out = f"{scratch}/stream-both"
    typed = jobs.streaming_log_ingest(spark, odd_dir, out_dir=out)
    aside = jobs.streaming_quarantine(spark, odd_dir, out_dir=out)
    log = spark.read.parquet(f"{odd_dir}/search_log.parquet")
    assert typed.count() + aside.count() == log.count()
    assert aside.count() > 0 and aside.drop("reason").exceptAll(log.select(*aside.columns[:-1])).count() == 0


def test_refresh_saves_only_what_a_batch_changed(spark, scratch):
    src, out = f"{scratch}/refresh-src", f"{scratch}/refresh-out"
    schema = "srch_destination_id int, hotel_cluster int, is_booking int"
    run = lambda: jobs.streaming_popularity_refresh(spark, src, out, source_dir=src)
    spark.createDataFrame([(1, 7, 1), (2, 8, 0), (2, 9, 1)], schema).coalesce(1).write.parquet(src)
    run()
    spark.createDataFrame([(2, 8, 1)], schema).coalesce(1).write.mode("append").parquet(src)
    assert {r.srch_destination_id: r["items"] for r in run().collect()} == {1: [7], 2: [8, 9]}
    output, _ = jobs._folders(spark, src, out, "popularity_counts", src)
    saved = jobs.all_snapshots(spark, output, jobs.COUNT_SCHEMA)
    assert saved.where("key_value = 1").count() == 1 and saved.where("key_value = 2").count() == 3
