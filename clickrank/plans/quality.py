"""Quality of a delivery of both logs: what is missing, malformed, or new to the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank import schemas
from clickrank.functions import timeparse
from clickrank.sources.tables import read_log, read_requests

_PARSED = {
    "date_time": timeparse.parse_event_time,
    "srch_ci": timeparse.parse_date,
    "srch_co": timeparse.parse_date,
}


def _cells(rows: DataFrame, split: str) -> DataFrame:
    """Each row's cells as (split, column_name, value, malformed); missing values, NaN included, are NULL."""

    def cell(name: str) -> Column:
        value = F.col(name)
        if dict(rows.dtypes)[name] == "double":
            value = F.when(~F.isnan(value), value)
        malformed = value.isNotNull() & _PARSED[name](name).isNull() if name in _PARSED else F.lit(False)
        return F.struct(F.lit(name).alias("column_name"), value.cast("string").alias("value"), malformed.alias("malformed"))

    return rows.select(F.lit(split).alias("split"), F.inline(F.array(*[cell(name) for name in rows.columns])))


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, malformed, distinct and never-seen values of every column in both logs.

    One aggregation counts each column's values in either log, combined before the shuffle, so
    a value that fills most of a column costs one row per task. ``unseen`` counts requests
    whose value no labelled row has.
    """
    cells = _cells(read_log(spark, data_dir), "train").unionByName(_cells(read_requests(spark, data_dir), "test"))
    train = F.col("split") == "train"
    values = cells.groupBy("column_name", "value").agg(
        F.count_if(train).alias("train"),
        F.count_if(~train).alias("test"),
        F.max("malformed").alias("malformed"),
    )
    known = F.col("value").isNotNull()

    def figures(split: str) -> list[Column]:
        n = F.col(split)
        total = [F.sum(F.when(c, n).otherwise(0)) for c in (F.lit(True), ~known, F.col("malformed"))]
        return [*total, F.count_if(known & (n > 0))]

    names = ("rows", "missing", "malformed", "distinct_values")
    unseen = F.sum(F.when(known & (F.col("train") == 0), F.col("test")).otherwise(0))
    columns = values.groupBy("column_name").agg(
        F.struct(*[f.alias(n) for n, f in zip(names, figures("train"))], F.lit(None).cast("bigint").alias("unseen")).alias("train"),
        F.struct(*[f.alias(n) for n, f in zip(names, figures("test"))], unseen.alias("unseen")).alias("test"),
    )
    expected = [("train", n) for n in schemas.LOG_NAMES] + [("test", n) for n in schemas.REQUEST_NAMES]
    report = spark.createDataFrame(expected, "split string, column_name string").join(columns, "column_name", "left")
    found = F.when(F.col("split") == "train", F.col("train")).otherwise(F.col("test"))
    return report.select("split", "column_name", found.alias("found")).select(
        "split",
        "column_name",
        *[F.coalesce(F.col(f"found.{n}"), F.lit(0)).cast("bigint").alias(n) for n in names],
        F.when((F.col("split") == "test") & (F.col("column_name") != "id"), F.coalesce("found.unseen", F.lit(0))).alias("unseen"),
    )
