"""Preparation jobs: typed ingest with quarantine, time parsing, the unified log and its export.

Ingest makes one pass over a raw log: every row is parsed and tagged, and one write lays the
rows out by ``outcome`` (``typed`` or ``quarantine``) and ``is_booking``. Both outputs come
from the same job commit, so together they always hold every input row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrank import config, schemas
from clickrank.functions import timeparse
from clickrank.operators import prepare
from clickrank.sources import files, store
from clickrank.sources.tables import read_log, read_requests

UNIFIED_TABLE = "unified_log"


def _ingest(
    spark: SparkSession, raw: DataFrame, name: str, root: str, names: list[str], partition_by: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Write all rows once and publish the tables ``<name>_typed`` and ``<name>_quarantine`` over them."""
    path = store.saved_rows(spark, prepare.classify_rows(raw), name, root, ["outcome", *partition_by])
    texts = [f"raw_{n} AS {n}" if n in schemas.TIME_COLUMNS else n for n in names]
    return (
        store.publish_view(spark, f"{name}_typed", root, path, names, f"outcome = '{prepare.TYPED}'"),
        store.publish_view(spark, f"{name}_quarantine", root, path, [*texts, "reason"], f"outcome = '{prepare.QUARANTINE}'"),
    )


def ingest_log_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Ingest the labelled log; return (typed rows, quarantined rows with reason).

    Saved as the tables ``search_log_typed`` and ``search_log_quarantine``; files are laid out by
    outcome and ``is_booking`` so booking-only scans skip click files.
    """
    root = config.job_root(spark, data_dir, out_dir)
    return _ingest(spark, read_log(spark, data_dir), "search_log", root, schemas.LOG_NAMES, ["is_booking"])


def ingest_search_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The typed labelled log: event time as timestamp, stay dates as dates."""
    return ingest_log_tables(spark, data_dir, out_dir)[0]


def ingest_csv_log(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """The typed labelled log from a headed CSV file or folder, whose columns may stand in any order.

    An empty field is NULL and a quoted empty text is empty. Saved as ``search_log_csv_typed``
    and ``search_log_csv_quarantine``.
    """
    root = f"{config.input_root(spark, path, out_dir)}/run={config.new_run_id()}"
    rows = files.read_csv_typed(spark, path, schemas.LOG_COLUMNS)
    return _ingest(spark, rows, "search_log_csv", root, schemas.LOG_NAMES, ["is_booking"])[0]


def ingest_request_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Ingest the request log; return (typed requests, quarantined requests with reason)."""
    root = config.job_root(spark, data_dir, out_dir)
    return _ingest(spark, read_requests(spark, data_dir), "search_requests", root, schemas.REQUEST_NAMES, [])


def ingest_search_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The typed request log, one row per request whose event time parses."""
    return ingest_request_tables(spark, data_dir, out_dir)[0]


def parse_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's event time, check-in and check-out as typed values (NULL if unusable)."""
    requests = read_requests(spark, data_dir).select("id", *schemas.TIME_COLUMNS)
    return timeparse.parse_time_columns(requests)


def align_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both logs in the 26-column unified layout, tagged by split, every row kept."""
    return prepare.align_schema(read_log(spark, data_dir), read_requests(spark, data_dir))


def union_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unified log: both logs without rows identical in every column."""
    return prepare.union_splits(read_log(spark, data_dir), read_requests(spark, data_dir))


def unified_log_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the unified log and save it as the table ``unified_log``, laid out by is_booking."""
    root = config.job_root(spark, data_dir, out_dir)
    unified = prepare.union_splits(read_log(spark, data_dir), read_requests(spark, data_dir))
    saved = store.publish_table(spark, unified, UNIFIED_TABLE, root, partition_by=["is_booking"])
    return saved.select(*schemas.UNIFIED_NAMES)


def build_unified_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: align, union without duplicates, save as the unified log table."""
    return unified_log_table(spark, data_dir, out_dir)


def export_unified_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pipe-delimited export of the unified log in event-time order, epoch milliseconds first.

    Returns the exported rows read back from the written files, in their order.
    """
    root = config.job_root(spark, data_dir, out_dir)
    unified = prepare.union_splits(read_log(spark, data_dir), read_requests(spark, data_dir))
    out = unified.select(
        timeparse.epoch_millis(timeparse.parse_event_time("date_time")).alias("data_time_ts"), "*"
    )
    # Rows with equal event-time text may come in any order; a hash of the whole row breaks
    # the tie so the range partitioner can spread a heavily repeated time (or NULL) over tasks.
    order = [F.asc_nulls_last("date_time"), F.xxhash64(*[F.col(c) for c in schemas.UNIFIED_NAMES])]
    path = files.export_delimited(out, f"{root}/exports/unified_log", order)
    schema = T.StructType(
        [T.StructField("data_time_ts", T.LongType())] + [T.StructField(n, t) for n, t in schemas.UNIFIED_COLUMNS]
    )
    return files.read_export(spark, path, schema)


def filter_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking rows of the labelled log, unchanged, repeats kept."""
    return prepare.filter_bookings(read_log(spark, data_dir))


def column_type_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unified-log column with its profiler role: categorical, numeric, temporal or ignored."""
    unified = prepare.align_schema(read_log(spark, data_dir), read_requests(spark, data_dir))
    rows = [(name, schemas.COLUMN_KINDS[name]) for name in unified.columns]
    return spark.createDataFrame(rows, "column_name string, kind string")
