"""Feature drift: how the features of new requests differ from those that models were fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank import config
from clickrank.config import N_CLASSES
from clickrank.operators.features import BASELINE_NAMES
from clickrank.plans import features
from clickrank.sources import files


def _flat_columns(array: str, names: list[str]) -> list[Column]:
    """One column per name and array position; of repeated names the first counts."""
    first = {name: i for i, name in reversed(list(enumerate(names)))}
    return [F.col(array)[i].alias(name) for name, i in sorted(first.items(), key=lambda entry: entry[1])]


def _through_csv(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Save ``df`` as a headed CSV file and read it back with the types its content suggests."""
    path = f"{folder}/run={config.new_run_id()}"
    df.write.option("header", True).csv(path)
    return files.read_csv_inferred(spark, path)


def value_ranges(rows: DataFrame, names: list[str], prefix: str) -> DataFrame:
    """``feature`` and its ``<prefix>_min``, ``_max`` and ``_mean`` over all rows, for the columns ``names``.

    Each task reduces its rows to one per feature before the shuffle.
    """
    values = F.posexplode(F.array(*[F.col(f"`{name}`").cast("double") for name in names])).alias("position", "value")
    figures = rows.select(values).groupBy("position").agg(
        F.min("value").alias(f"{prefix}_min"),
        F.max("value").alias(f"{prefix}_max"),
        F.avg("value").alias(f"{prefix}_mean"),
    )
    feature = F.array(*map(F.lit, names))[F.col("position")].alias("feature")
    return figures.select(feature, *figures.columns[1:])


def feature_drift_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: range and mean of all 186 features, of train bookings and of requests side by side.

    Baseline and rank features are exported as separate CSV files for use elsewhere; the report reads
    those files, so it also covers what the export made of the values.
    """
    root = config.job_root(spark, data_dir, out_dir)
    one_hot = [f"{field}_{value}" for field, value in features.vocabulary_slots(spark, data_dir)]
    ranks = [f"hotel_cluster_{i}_rank" for i in range(N_CLASSES)]
    names = [*BASELINE_NAMES, *dict.fromkeys(one_hot), *ranks]
    baseline = features.saved_baseline_features(spark, data_dir, root)
    ranked = features.saved_rank_features(spark, data_dir, root)
    report = spark.createDataFrame([(name,) for name in names], "feature string")
    for split, row_id, base, rank in zip(("train", "test"), ("row_id", "id"), baseline, ranked):
        folder = f"{root}/exports/features/{split}"
        base = _through_csv(spark, base.select(row_id, *BASELINE_NAMES, *_flat_columns("one_hot", one_hot)), f"{folder}_baseline")
        rank = _through_csv(spark, rank.select(row_id, *_flat_columns("ranks", ranks)), f"{folder}_ranks")
        report = report.join(value_ranges(base.join(rank, row_id), names, split), "feature", "left")
    return report
