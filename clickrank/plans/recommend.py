"""Popularity recommendation jobs over the labelled log and the request log.

Each function takes a session and the folder holding the tables and returns a DataFrame.
The whole job, :func:`popularity_submission`, also saves its four models and the
submission file under the output root (see :mod:`clickrank.config`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank import config
from clickrank.config import CASCADE_KEYS, K, SUBMISSION_CLICK_WEIGHT
from clickrank.functions import lists
from clickrank.operators import cascade, popularity, prepare
from clickrank.sources import files, store
from clickrank.sources.tables import read_log, read_requests


def model_entry(root: str, k: int, click_weight: float, period: str) -> str:
    """Store folder of the popularity models for one setting; keys are sub-folders."""
    return f"{root}/models/popularity/k={k}/click_weight={click_weight!r}/period={period}"


def saved_models(
    spark: SparkSession,
    log: DataFrame,
    root: str,
    k: int = K,
    click_weight: float = SUBMISSION_CLICK_WEIGHT,
    period: str = "all",
    keys=CASCADE_KEYS,
) -> DataFrame:
    """The four models of one setting: read if saved, otherwise fitted and saved first.

    Saved as one folder per key (``key_name=<key>``) inside the setting's folder, which
    names k, the click weight and the period.
    """
    entry = model_entry(root, k, click_weight, period)
    return store.read_or_build(
        spark,
        entry,
        lambda: popularity.fit_models(prepare.filter_period(log, period), k, click_weight, keys),
        partition_by=["key_name"],
    ).select("key_name", "key_value", "items")


def pair_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings, clicks and relevance per key column, key value and hotel cluster."""
    scored = popularity.pair_relevance(read_log(spark, data_dir), SUBMISSION_CLICK_WEIGHT)
    return scored.select("key_name", "key_value", "item", "bookings", "clicks", "relevance")


def topk_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most relevant hotel clusters per key value, with their rank."""
    scored = popularity.pair_relevance(read_log(spark, data_dir), SUBMISSION_CLICK_WEIGHT)
    ranked = popularity.top_k(scored, K)
    return ranked.select("key_name", "key_value", F.col("rank").cast("int"), "item", "relevance")


def fit_popularity_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Models for the four key columns at k 5 and click weight 0.2, saved per key."""
    root = config.job_root(spark, data_dir, out_dir)
    return saved_models(spark, read_log(spark, data_dir), root)


def _models(spark: SparkSession, data_dir: str) -> DataFrame:
    return popularity.fit_models(read_log(spark, data_dir), K, SUBMISSION_CLICK_WEIGHT)


def lookup_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's distance-model list, NULL when its distance is unknown or unseen."""
    requests = read_requests(spark, data_dir)
    return cascade.lookup_recommend(requests, _models(spark, data_dir), "orig_destination_distance")


def backfill_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distance-model list topped up to five from the destination model, repeats kept."""
    requests = read_requests(spark, data_dir)
    return cascade.backfill_topk(
        requests, _models(spark, data_dir), "orig_destination_distance", "srch_destination_id", K
    )


def backfill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The destination-model list only for requests with no distance-model list."""
    requests = read_requests(spark, data_dir)
    return cascade.backfill_missing(
        requests, _models(spark, data_dir), "orig_destination_distance", "srch_destination_id"
    )


def cascade_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five clusters per request: distance model, then destination, user and market."""
    requests = read_requests(spark, data_dir)
    return cascade.cascade_recommend(requests, _models(spark, data_dir), K)


def cascade_fill_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per cascade tier that completes their five-cluster list (or short / no match).

    Shows how much each fallback model contributes, e.g. when choosing keys or k.
    """
    requests = read_requests(spark, data_dir)
    return cascade.fill_tiers(requests, _models(spark, data_dir), K)


def popularity_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: fit or reuse the four saved models, answer every request, write the CSV.

    Returns the submission as written: ``id`` and ``hotel_cluster``, the clusters joined by
    single spaces (NULL when no model matched).
    """
    root = config.job_root(spark, data_dir, out_dir)
    models = saved_models(spark, read_log(spark, data_dir), root)
    recs = cascade.cascade_recommend(read_requests(spark, data_dir), models, K)
    text = recs.select("id", lists.list_to_text("items").alias("hotel_cluster"))
    folder = f"{root}/exports/popularity_submission/k={K}/click_weight={SUBMISSION_CLICK_WEIGHT!r}/period=all"
    path = files.write_recommendations(text, folder)
    return files.read_recommendations(spark, path)
