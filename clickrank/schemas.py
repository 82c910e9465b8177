"""Column layouts of the labelled log, the request log and the unified log.

The labelled log has 24 columns, the request log 22 (``id`` first, no ``is_booking``,
``cnt`` or ``hotel_cluster``), and the unified log 26 (``id``, ``split``, then the 24
labelled columns). Times arrive as text and are parsed by :mod:`clickrank.functions.timeparse`.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The labelled log's columns in source order, with their Spark types.
LOG_COLUMNS: list[tuple[str, T.DataType]] = [
    ("date_time", T.StringType()),
    ("site_name", T.IntegerType()),
    ("posa_continent", T.IntegerType()),
    ("user_location_country", T.IntegerType()),
    ("user_location_region", T.IntegerType()),
    ("user_location_city", T.IntegerType()),
    ("orig_destination_distance", T.DoubleType()),
    ("user_id", T.IntegerType()),
    ("is_mobile", T.IntegerType()),
    ("is_package", T.IntegerType()),
    ("channel", T.IntegerType()),
    ("srch_ci", T.StringType()),
    ("srch_co", T.StringType()),
    ("srch_adults_cnt", T.IntegerType()),
    ("srch_children_cnt", T.IntegerType()),
    ("srch_rm_cnt", T.IntegerType()),
    ("srch_destination_id", T.IntegerType()),
    ("srch_destination_type_id", T.IntegerType()),
    ("is_booking", T.IntegerType()),
    ("cnt", T.IntegerType()),
    ("hotel_continent", T.IntegerType()),
    ("hotel_country", T.IntegerType()),
    ("hotel_market", T.IntegerType()),
    ("hotel_cluster", T.IntegerType()),
]

LOG_NAMES = [n for n, _ in LOG_COLUMNS]

# Columns the request log lacks: it has no outcome and no label.
REQUEST_ABSENT = ("is_booking", "cnt", "hotel_cluster")

REQUEST_COLUMNS: list[tuple[str, T.DataType]] = [("id", T.LongType())] + [
    (n, t) for n, t in LOG_COLUMNS if n not in REQUEST_ABSENT
]
REQUEST_NAMES = [n for n, _ in REQUEST_COLUMNS]

UNIFIED_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("split", T.StringType()),
] + LOG_COLUMNS
UNIFIED_NAMES = [n for n, _ in UNIFIED_COLUMNS]

TIME_COLUMNS = ("date_time", "srch_ci", "srch_co")

# What the column profiler does with each column of the unified log: codes are counted, dates
# and numbers summarised; identity, outcome, label and codes with very many values are ignored.
COLUMN_KINDS = {
    "id": "ignored",
    "split": "ignored",
    "date_time": "ignored",
    "site_name": "categorical",
    "posa_continent": "categorical",
    "user_location_country": "categorical",
    "user_location_region": "categorical",
    "user_location_city": "ignored",
    "orig_destination_distance": "numeric",
    "user_id": "ignored",
    "is_mobile": "numeric",
    "is_package": "numeric",
    "channel": "categorical",
    "srch_ci": "temporal",
    "srch_co": "temporal",
    "srch_adults_cnt": "numeric",
    "srch_children_cnt": "numeric",
    "srch_rm_cnt": "numeric",
    "srch_destination_id": "numeric",
    "srch_destination_type_id": "categorical",
    "is_booking": "ignored",
    "cnt": "numeric",
    "hotel_continent": "categorical",
    "hotel_country": "categorical",
    "hotel_market": "numeric",
    "hotel_cluster": "ignored",
}


def struct(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


LOG_SCHEMA = struct(LOG_COLUMNS)
REQUEST_SCHEMA = struct(REQUEST_COLUMNS)
UNIFIED_SCHEMA = struct(UNIFIED_COLUMNS)

# Typed layouts after time parsing: event time without zone, stay dates as dates.
_TYPED = {"date_time": T.TimestampNTZType(), "srch_ci": T.DateType(), "srch_co": T.DateType()}
TYPED_LOG_SCHEMA = struct([(n, _TYPED.get(n, t)) for n, t in LOG_COLUMNS])
TYPED_REQUEST_SCHEMA = struct([(n, _TYPED.get(n, t)) for n, t in REQUEST_COLUMNS])
