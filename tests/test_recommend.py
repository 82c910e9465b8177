import shutil

import pytest
from pyspark.sql import functions as F

import clickrank
from clickrank import config
from clickrank.functions import lists
from clickrank.operators import cascade, popularity
from clickrank.plans import recommend

JOBS = [
    "pair_relevance",
    "topk_per_key",
    "fit_popularity_models",
    "lookup_recommend",
    "backfill_topk",
    "backfill_missing",
    "cascade_recommend",
    "popularity_submission",
    "cascade_fill_tiers",
]


def _events(spark, rows):
    """Expand (key, item, bookings, clicks) into one log row per event."""
    out = []
    for key, item, b, c in rows:
        out += [(key, item, 1)] * b + [(key, item, 0)] * c
    return spark.createDataFrame(out, "k int, hotel_cluster int, is_booking int")


def test_worked_scores_and_ties(spark):
    log = _events(
        spark,
        [(10, 7, 2, 0), (10, 3, 0, 8), (10, 9, 1, 0), (10, 4, 1, 0), (10, 5, 0, 2), (10, 1, 0, 1),
         (11, 1, 1, 1), (11, 2, 0, 6)],
    )
    for w, want in [(0.2, {10: [7, 3, 4, 9, 5], 11: [2, 1]}), (0.05, {10: [7, 4, 9, 3, 5], 11: [1, 2]})]:
        models = popularity.fit_models(log, 5, w, keys=["k"]).collect()
        assert {int(r.key_value): r.items for r in models} == want


def test_null_and_nan_keys_give_no_model(spark):
    log = spark.createDataFrame(
        [(None, 1, 1), (float("nan"), 2, 1), (1.5, None, 1), (1.5, 3, None)],
        "d double, hotel_cluster int, is_booking int",
    )
    pairs = popularity.pair_relevance(log, 0.2, keys=["d"]).collect()
    # The NULL outcome still creates the pair, with no booking and no click.
    assert [(r.key_value, r.item, r.bookings, r.clicks) for r in pairs] == [(1.5, 3, 0, 0)]


def test_backfill_cases(spark):
    df = spark.createDataFrame(
        [([7, 3], [3, 9, 7, 1, 2]), ([1, 2, 3, 4, 5], [9]), (None, [4]), ([4], None), (None, None)],
        "cur array<int>, fb array<int>",
    )
    out = df.select(
        lists.backfill("cur", "fb", 5).alias("topk"),
        lists.backfill("cur", "fb", 5, dedupe=True).alias("dedup"),
        lists.fill_missing("cur", "fb").alias("missing"),
    ).collect()
    assert [r.topk for r in out] == [[7, 3, 3, 9, 7], [1, 2, 3, 4, 5], [4], [4], None]
    assert [r.dedup for r in out] == [[7, 3, 9, 1, 2], [1, 2, 3, 4, 5], [4], [4], None]
    assert [r.missing for r in out] == [[7, 3], [1, 2, 3, 4, 5], [4], [4], None]


def test_cascade_properties(spark, sf01):
    requests = spark.read.parquet(f"{sf01}/search_requests.parquet")
    models = popularity.fit_models(spark.read.parquet(f"{sf01}/search_log.parquet"), 5, 0.2)
    full = cascade.cascade_recommend(requests, models, 5)
    first = cascade.lookup_recommend(requests, models, "orig_destination_distance")
    joined = full.join(first.withColumnRenamed("items", "t1"), "id")
    assert full.count() == requests.count() == full.select("id").distinct().count()
    bad = joined.where(
        (F.size("items") > 5)
        | (F.col("t1").isNotNull() & (F.slice("items", 1, F.size("t1")) != F.col("t1")))
    )
    assert bad.count() == 0


def test_wide_form_equals_long_form(spark, sf01):
    requests = spark.read.parquet(f"{sf01}/search_requests.parquet")
    models = popularity.fit_models(spark.read.parquet(f"{sf01}/search_log.parquet"), 5, 0.2)
    long = cascade.cascade_recommend(requests, models, 5)
    wide = cascade.wide_cascade(requests, models, 5).select("id", "items")
    assert long.exceptAll(wide).count() == 0 and wide.exceptAll(long).count() == 0


def test_saved_models_are_reused(spark, sf001, scratch):
    out = f"{scratch}/reuse"
    first = recommend.popularity_submission(spark, sf001, out_dir=out)
    from clickrank import config

    entry = recommend.model_entry(config.job_root(spark, sf001, out), 5, 0.2, "all")
    from clickrank.sources import store

    attempts = store.list_dirs(spark, entry, "attempt=")
    second = recommend.popularity_submission(spark, sf001, out_dir=out)
    assert store.list_dirs(spark, entry, "attempt=") == attempts and len(attempts) == 1
    assert sorted(first.collect()) == sorted(second.collect())
    keys = {r.key_name for r in spark.read.parquet(store.committed_attempt(spark, entry)).select("key_name").distinct().collect()}
    assert keys == {"orig_destination_distance", "srch_destination_id", "user_id", "hotel_market"}


def test_new_rows_lead_to_new_models(spark, sf001, scratch):
    folder, out = f"{scratch}/growing", f"{scratch}/growing-out"
    log = spark.read.parquet(f"{sf001}/search_log.parquet")
    log.write.parquet(f"{folder}/search_log.parquet")
    before = recommend.fit_popularity_models(spark, folder, out_dir=out).count()
    root = config.job_root(spark, folder, out)
    assert root == config.job_root(spark, folder, out)
    added = log.where("is_booking = 1").limit(1).withColumn("srch_destination_id", F.lit(99_999_999))
    added.write.mode("append").parquet(f"{folder}/search_log.parquet")
    assert config.job_root(spark, folder, out) != root
    after = recommend.fit_popularity_models(spark, folder, out_dir=out)
    assert after.count() == before + 1


def test_saved_results_depend_on_the_library_and_its_tables_only(spark, sf001, tmp_path, monkeypatch):
    for table in config.TABLES:
        shutil.copy(f"{sf001}/{table}.parquet", tmp_path)
    root = config.job_root(spark, str(tmp_path))
    shutil.copy(f"{sf001}/pages.parquet", tmp_path)
    assert config.job_root(spark, str(tmp_path)) == root
    monkeypatch.setattr(clickrank, "__version__", "other")
    assert config.job_root(spark, str(tmp_path)) != root
