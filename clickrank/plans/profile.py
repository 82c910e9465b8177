"""Column profile jobs over the booking rows of the unified log.

The categorical and numeric columns are chosen from the unified log's schema by the
column catalog (declared code columns are categorical, dates temporal, numbers numeric),
so the profiler follows the data layout rather than a hand-kept list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank import config, schemas
from clickrank.operators import prepare, profile
from clickrank.plans import prepare as prepare_plans
from clickrank.sources import store
from clickrank.sources.tables import read_log, read_requests


def columns_of_kind(unified: DataFrame, kind: str) -> list[str]:
    return [c for c in unified.columns if schemas.COLUMN_KINDS[c] == kind]


def _unified(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.union_splits(read_log(spark, data_dir), read_requests(spark, data_dir))


def _categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    unified = _unified(spark, data_dir)
    return profile.profile(profile.profile_rows(unified), columns_of_kind(unified, "categorical"))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and mean of every numeric column over the booking rows."""
    unified = _unified(spark, data_dir)
    return profile.numeric_profile(profile.profile_rows(unified), columns_of_kind(unified, "numeric"))


def split_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking rows and label sum per split, plus an overall row."""
    return profile.split_totals(profile.profile_rows(_unified(spark, data_dir)))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most-booked values of each categorical column (NULL counts as a value)."""
    return _categorical(spark, data_dir).select("field", "rank", "value", "bookings")


def category_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking rows per split for each column's non-NULL top values, zero counts left out."""
    long = profile.split_long(_categorical(spark, data_dir))
    return long.where(F.col("bookings") > 0).select("field", "split", "value", "bookings")


def category_split_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test booking rows side by side for each column's non-NULL top values."""
    prof = _categorical(spark, data_dir)
    return prof.where(F.col("value").isNotNull()).select("field", "value", "train", "test")


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each top value's percentage of all booking rows, per categorical column."""
    return _categorical(spark, data_dir).select("field", "rank", "value", "bookings", "share_pct")


def category_split_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-NULL top value's percentage of its split's booking rows (train/test drift)."""
    return profile.split_long(_categorical(spark, data_dir)).select("field", "value", "split", "bookings", "share_pct")


def profile_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top values of every categorical column with counts, shares and train/test breakdown."""
    return _categorical(spark, data_dir)


def top_categories_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate twenty most-booked values per categorical column from mergeable sketches."""
    unified = _unified(spark, data_dir)
    return profile.approx_top_values(profile.profile_rows(unified), columns_of_kind(unified, "categorical"))


def column_profile_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: profile the booking rows of the saved unified log and save the profiles.

    Reads the unified log table (laid out by is_booking, so only booking files are
    scanned), saves ``profile_numeric``, ``profile_split_totals`` and
    ``profile_categoricals``, and returns them as one long table: ``section``, ``field``,
    ``rank``, ``value`` (as text), ``metric`` and ``amount``.
    """
    root = config.job_root(spark, data_dir, out_dir)
    unified = prepare_plans.unified_log_table(spark, data_dir, out_dir)
    rows = profile.profile_rows(unified)
    numeric = store.publish_table(
        spark, profile.numeric_profile(rows, columns_of_kind(unified, "numeric")), "profile_numeric", root
    )
    totals = store.publish_table(spark, profile.split_totals(rows), "profile_split_totals", root)
    cats = store.publish_table(
        spark,
        profile.profile(rows, columns_of_kind(unified, "categorical")),
        "profile_categoricals",
        root,
        sort_by=["field", "rank"],
    )

    def metrics(df: DataFrame, names: list[str]):
        return F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("amount")) for m in names]))

    none_int = F.lit(None).cast("int")
    none_str = F.lit(None).cast("string")
    n = numeric.select(
        F.lit("numeric").alias("section"), F.col("column_name").alias("field"), none_int.alias("rank"),
        none_str.alias("value"), metrics(numeric, ["min_value", "max_value", "avg_value"]),
    )
    t = totals.select(
        F.lit("split_totals").alias("section"), F.coalesce("split", F.lit("all")).alias("field"), none_int.alias("rank"),
        none_str.alias("value"), metrics(totals, ["bookings", "label_sum"]),
    )
    c = cats.select(
        F.lit("categorical").alias("section"), "field", "rank", F.col("value").cast("string").alias("value"),
        metrics(cats, ["bookings", "share_pct", "train", "test", "train_share_pct", "test_share_pct"]),
    )
    return n.unionByName(t).unionByName(c)
