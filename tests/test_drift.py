from clickrank import config
from clickrank.plans import drift, features


def test_report_matches_feature_tables(spark, sf001, scratch):
    out = f"{scratch}/drift"
    got = {r.feature: r for r in drift.feature_drift_report(spark, sf001, out).collect()}
    assert len(got) == 186
    base = features.baseline_feature_table(spark, sf001, out).toPandas()
    ranks = features.rank_feature_table(spark, sf001, out).toPandas()
    slots = features.vocabulary_slots(spark, sf001)
    for split in ("train", "test"):
        b, r = base[base.split == split], ranks[ranks.split == split]
        want = {name: b[name] for name in b.columns if name in got}
        want |= {f"{field}_{value}": b.one_hot.map(lambda x, i=i: x[i]) for i, (field, value) in enumerate(slots)}
        want |= {f"hotel_cluster_{i}_rank": r.ranks.map(lambda x, i=i: x[i]) for i in range(config.N_CLASSES)}
        assert set(want) == set(got)
        for name, values in want.items():
            row = got[name]
            assert row[f"{split}_min"] == values.min() and row[f"{split}_max"] == values.max(), name
            assert abs(row[f"{split}_mean"] - values.mean()) < 1e-9 * max(1, abs(values.mean())), name


def test_no_requests_give_null_figures(spark, sf001, scratch):
    folder = f"{scratch}/drift-empty"
    for table in ("search_log", "search_requests", "feature_vocab"):
        rows = spark.read.parquet(f"{sf001}/{table}.parquet")
        (rows.limit(0) if table == "search_requests" else rows).write.parquet(f"{folder}/{table}.parquet")
    report = drift.feature_drift_report(spark, folder, f"{scratch}/drift-empty-out")
    assert report.count() == 186
    assert report.where("test_min IS NULL AND test_mean IS NULL AND train_mean IS NOT NULL").count() == 186


def test_repeated_slot_is_one_feature(spark):
    rows = spark.createDataFrame([([1, 0, 1],)], "one_hot array<int>")
    flat = rows.select(*drift._flat_columns("one_hot", ["a_1", "a_2", "a_1"]))
    assert flat.columns == ["a_1", "a_2"] and flat.first() == (1, 0)
