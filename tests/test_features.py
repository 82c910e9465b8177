import pytest
from pyspark.sql import functions as F

from clickrank import config
from clickrank.sources import store
from clickrank.functions import lists
from clickrank.plans import features, job_sql

from compare import assert_same_rows

JOBS = [
    "time_features",
    "one_hot_features",
    "rank_features",
    "baseline_feature_table",
    "rank_feature_table",
    "training_matrix",
    "topk_classes",
]


@pytest.mark.parametrize("name", ["time_features", "baseline_feature_table", "topk_classes"])
def test_odd_tables(spark, odd_dir, name):
    assert_same_rows(getattr(features, name)(spark, odd_dir), job_sql(name), odd_dir)


def test_rank_feature_case(spark):
    df = spark.createDataFrame([([7, 3, 3, 9, 7],), (None,)], "items array<int>")
    out = df.select(lists.rank_features("items").alias("r")).collect()
    ranks = out[0].r
    assert (ranks[3], ranks[9], ranks[7]) == (3, 4, 5)
    assert sum(1 for r in ranks if r == 100) == 97
    assert out[1].r == [100] * 100


def test_topk_classes_case(spark):
    df = spark.createDataFrame([([0.25, 0.5, 0.25], [2, 5, 9])], "s array<double>, l array<int>")
    assert df.select(lists.top_k_classes("s", "l", 2).alias("t")).first().t == [5, 2]


def test_matrix_width_and_order(spark, sf001, scratch):
    m = features.training_matrix(spark, sf001, out_dir=f"{scratch}/matrix")
    widths = {r.w for r in m.select(F.size("features").alias("w")).distinct().collect()}
    assert widths == {186}
    assert m.where("split = 'train' AND label IS NULL").count() == 0
    assert m.where("split = 'test'").count() == spark.read.parquet(f"{sf001}/search_requests.parquet").count()


def test_feature_tables_saved(spark, sf001, scratch):
    base = features.baseline_feature_table(spark, sf001, out_dir=f"{scratch}/tables")
    ranks = features.rank_feature_table(spark, sf001, out_dir=f"{scratch}/tables")
    assert base.count() == ranks.count()
    # The saved train blocks refer to the same rows by the same row ids.
    root = config.job_root(spark, sf001, f"{scratch}/tables")
    base, ranks = (spark.table(store.table_name(root, f"train_{kind}_features")) for kind in ("baseline", "rank"))
    assert base.join(ranks, "row_id").count() == base.count() > 0
