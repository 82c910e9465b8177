"""Typed readers for the log tables stored as Parquet.

Columns are picked by name and cast to the declared types, so a file with extra columns or
wider physical types still yields the documented layout, and only the named columns are
read from storage (the projection reaches the Parquet scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrank import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_typed(
    spark: SparkSession,
    path: str,
    columns: list[tuple[str, T.DataType]],
) -> DataFrame:
    """Read a Parquet table, keeping the named columns with their declared types."""
    raw = spark.read.parquet(path)
    return raw.select([F.col(n).cast(t).alias(n) for n, t in columns])


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled click and booking log: 24 columns, times as text."""
    return read_typed(spark, table_path(data_dir, "search_log"), schemas.LOG_COLUMNS)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log: ``id`` and 21 search columns, times as text."""
    return read_typed(spark, table_path(data_dir, "search_requests"), schemas.REQUEST_COLUMNS)


def read_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuning grid: ``grid_id``, ``period`` and ``click_weight``."""
    return read_typed(
        spark,
        table_path(data_dir, "tuning_grid"),
        [("grid_id", T.IntegerType()), ("period", T.StringType()), ("click_weight", T.DoubleType())],
    )


def read_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot vocabularies: ``field``, 1-based ``position`` and the ``value`` it stands for."""
    return read_typed(
        spark,
        table_path(data_dir, "feature_vocab"),
        [("field", T.StringType()), ("position", T.IntegerType()), ("value", T.IntegerType())],
    ).dropDuplicates(["field", "position"])
