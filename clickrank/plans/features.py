"""Feature jobs: time, one-hot and rank features, the baseline and rank feature tables,
the 186-feature training matrix, and top-k classes from a score vector.

Train rows are the labelled log's bookings, test rows the requests. Rank features use
popularity models at click weight 0.05. Train rows are ranked by models fitted on the same
rows, so their rank features can reveal the label; holdout evaluation (see
:mod:`clickrank.plans.models`) ranks by models fitted on earlier rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank import config
from clickrank.config import CATEGORICAL_FIELDS, FEATURE_CLICK_WEIGHT, K, N_CLASSES
from clickrank.functions import lists, onehot, timefeatures, timeparse
from clickrank.operators import features, popularity, prepare
from clickrank.plans.recommend import saved_models
from clickrank.sources import store
from clickrank.sources.tables import read_log, read_requests, read_vocab

BASELINE_COLUMNS = features.BASELINE_NAMES + ["one_hot"]


def vocabulary_slots(spark: SparkSession, data_dir: str) -> list[tuple[str, int]]:
    """The one-hot slots (field, value) in feature order, from the vocabulary table."""
    return onehot.vocabulary(read_vocab(spark, data_dir), CATEGORICAL_FIELDS)


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday, hour, month, booking window and length of stay for each request."""
    typed = timeparse.parse_time_columns(read_requests(spark, data_dir))
    return typed.select("id", *timefeatures.time_feature_columns())


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's eight categorical codes one-hot encoded against the vocabularies."""
    slots = vocabulary_slots(spark, data_dir)
    return read_requests(spark, data_dir).select("id", onehot.one_hot_array(slots).alias("one_hot"))


def feature_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity models for rank features: all labelled rows, k 5, click weight 0.05."""
    return popularity.fit_models(read_log(spark, data_dir), K, FEATURE_CLICK_WEIGHT)


def rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's 100 rank features from its cascade list (click weight 0.05)."""
    ranked = features.rank_feature_rows(read_requests(spark, data_dir), feature_models(spark, data_dir), "id", [])
    return ranked.select(F.col("_rid").alias("id"), "ranks")


def train_bookings(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Booking rows of the labelled log with a stable ``row_id``, saved once and reused.

    The id is assigned in one write, so every feature table built from these rows refers to
    the same rows by the same ids, whatever is recomputed later.
    """
    entry = f"{root}/stage/train_bookings"
    return store.read_or_build(
        spark,
        entry,
        lambda: prepare.filter_bookings(read_log(spark, data_dir)).withColumn(
            "row_id", F.monotonically_increasing_id()
        ),
    )


def _tag(df: DataFrame, split: str, id_col: str | None, label: str | None) -> DataFrame:
    return df.withColumns(
        {
            "split": F.lit(split),
            "id": F.col(id_col).cast("bigint") if id_col else F.lit(None).cast("bigint"),
            "hotel_cluster": F.col(label) if label else F.lit(None).cast("int"),
        }
    )


def saved_baseline_features(spark: SparkSession, data_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """The tables ``train_baseline_features`` (with ``row_id``) and ``test_baseline_features``."""
    slots = vocabulary_slots(spark, data_dir)
    train = features.baseline_features(
        _tag(train_bookings(spark, data_dir, root), "train", None, "hotel_cluster"),
        slots,
        ["split", "id", "hotel_cluster", "row_id"],
    )
    test = features.baseline_features(
        _tag(read_requests(spark, data_dir), "test", "id", None), slots, ["split", "id", "hotel_cluster"]
    )
    train = store.publish_table(spark, train, "train_baseline_features", root)
    test = store.publish_table(spark, test, "test_baseline_features", root)
    return train, test


def baseline_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: 86 baseline features for train bookings and for requests, saved as tables.

    Returns both stacked: split, id, hotel_cluster, 6 raw, 9 time features, one_hot.
    """
    train, test = saved_baseline_features(spark, data_dir, config.job_root(spark, data_dir, out_dir))
    cols = ["split", "id", "hotel_cluster"] + BASELINE_COLUMNS
    return train.select(*cols).unionByName(test.select(*cols))


def saved_rank_features(spark: SparkSession, data_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """The tables ``train_rank_features`` (by ``row_id``) and ``test_rank_features`` (by ``id``).

    Fits (or reuses) the click-weight-0.05 models.
    """
    models = saved_models(spark, read_log(spark, data_dir), root, K, FEATURE_CLICK_WEIGHT)
    train_rows = _tag(train_bookings(spark, data_dir, root), "train", None, "hotel_cluster")
    train = features.rank_feature_rows(train_rows, models, "row_id", ["split", "id", "hotel_cluster"])
    train = train.withColumnRenamed("_rid", "row_id")
    test_rows = _tag(read_requests(spark, data_dir), "test", "id", None)
    test = features.rank_feature_rows(test_rows, models, "id", ["split", "hotel_cluster"]).withColumnRenamed("_rid", "id")
    train = store.publish_table(spark, train, "train_rank_features", root)
    test = store.publish_table(spark, test, "test_rank_features", root)
    return train, test


def rank_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: rank features for train bookings and requests, saved as tables and returned stacked."""
    train, test = saved_rank_features(spark, data_dir, config.job_root(spark, data_dir, out_dir))
    cols = ["split", "id", "hotel_cluster", "ranks"]
    return train.select(*cols).unionByName(test.select(*cols))


def train_matrix_rows(spark: SparkSession, data_dir: str, rows: DataFrame, models: DataFrame) -> DataFrame:
    """split ``train``, id NULL, label and 186 features for labelled rows."""
    return features.feature_matrix(
        _tag(rows, "train", None, "hotel_cluster").withColumn("label", F.col("hotel_cluster")),
        models,
        vocabulary_slots(spark, data_dir),
        ["split", "id", "label"],
        F.monotonically_increasing_id(),
    )


def test_matrix_rows(spark: SparkSession, data_dir: str, rows: DataFrame, models: DataFrame) -> DataFrame:
    """split ``test``, request id, label NULL and 186 features for requests."""
    return features.feature_matrix(
        _tag(rows, "test", "id", None).withColumn("label", F.lit(None).cast("int")),
        models,
        vocabulary_slots(spark, data_dir),
        ["split", "id", "label"],
        "id",
    )


def labelled_bookings(log: DataFrame) -> DataFrame:
    return prepare.filter_bookings(log).where(F.col("hotel_cluster").isNotNull())


def training_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """186 features per labelled train booking and per request, saved with the same order.

    Saves ``train_matrix`` and ``test_matrix`` and returns them stacked.
    """
    root = config.job_root(spark, data_dir, out_dir)
    log = read_log(spark, data_dir)
    models = saved_models(spark, log, root, K, FEATURE_CLICK_WEIGHT)
    train = train_matrix_rows(spark, data_dir, labelled_bookings(log), models)
    test = test_matrix_rows(spark, data_dir, read_requests(spark, data_dir), models)
    train = store.publish_table(spark, train, "train_matrix", root)
    test = store.publish_table(spark, test, "test_matrix", root)
    return train.unionByName(test)


def topk_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's five highest-scoring classes from a per-class score vector.

    The scores stand in for a classifier's probabilities: the share of bookings at the
    request's destination in each class. Requests at destinations without bookings score 0
    everywhere and get the first five classes.
    """
    scores = features.destination_class_scores(prepare.filter_bookings(read_log(spark, data_dir)))
    requests = read_requests(spark, data_dir).select("id", "srch_destination_id")
    labels = F.sequence(F.lit(0), F.lit(N_CLASSES - 1))
    best = scores.select("srch_destination_id", lists.top_k_classes("scores", labels, K).alias("best"))
    joined = requests.join(best, "srch_destination_id", "left")
    return joined.select("id", F.coalesce("best", F.slice(labels, 1, K)).alias("items"))
