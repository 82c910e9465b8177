"""Defaults shared by the jobs, and where jobs keep their outputs.

Outputs go under one root folder: the ``spark.clickrank.output.dir`` setting when present,
otherwise a ``clickrank`` folder inside the session's ``spark.checkpoint.dir``, which a
cluster points at shared storage. Nothing is written to a machine-local folder unless the
session itself names one.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import re
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

import clickrank

# The tables that jobs read; other files beside them don't touch saved results.
TABLES = ("search_log", "search_requests", "tuning_grid", "feature_vocab")

# Recommendation list length and click weights used by the popularity jobs.
K = 5
SUBMISSION_CLICK_WEIGHT = 0.2
FEATURE_CLICK_WEIGHT = 0.05

# Popularity model keys, in cascade order: looked up first, then backfilled from the rest.
CASCADE_KEYS = ("orig_destination_distance", "srch_destination_id", "user_id", "hotel_market")

# Categorical fields profiled and one-hot encoded, in feature order.
CATEGORICAL_FIELDS = (
    "site_name",
    "posa_continent",
    "user_location_country",
    "user_location_region",
    "channel",
    "srch_destination_type_id",
    "hotel_continent",
    "hotel_country",
)

# Numeric fields summarised by the profiler.
NUMERIC_FIELDS = (
    "orig_destination_distance",
    "is_mobile",
    "is_package",
    "srch_adults_cnt",
    "srch_children_cnt",
    "srch_rm_cnt",
    "srch_destination_id",
    "cnt",
    "hotel_market",
)

# Raw numeric features copied into the feature table.
RAW_FEATURES = (
    "orig_destination_distance",
    "is_mobile",
    "is_package",
    "srch_adults_cnt",
    "srch_children_cnt",
    "srch_rm_cnt",
)

# Training periods: name -> [start, end) on the parsed event time, either bound open.
PERIOD_SPLIT = "2014-01-01 00:00:00"
PERIODS = {
    "2013": (None, PERIOD_SPLIT),
    "2014": (PERIOD_SPLIT, None),
    "all": (None, None),
}

# Time cut for holdout evaluation: fit before it, evaluate at or after it.
HOLDOUT_CUT = "2014-07-01 00:00:00"

# Number of hotel clusters (classes 0 .. N_CLASSES - 1).
N_CLASSES = 100

OUTPUT_DIR_CONF = "spark.clickrank.output.dir"


def output_root(spark: SparkSession, out_dir: str | None = None) -> str:
    """Root folder for job outputs: the argument, the setting, or the checkpoint folder."""
    if out_dir:
        return out_dir.rstrip("/")
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not ckpt:
        raise ValueError(
            f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder for job outputs"
        )
    return ckpt.rstrip("/") + "/clickrank"


def input_root(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Output folder for everything made from the tables in ``data_dir``, now or later.

    Named by the folder's last path part and a hash of the whole path.
    """
    clean = data_dir.rstrip("/")
    tag = re.sub(r"[^A-Za-z0-9_.-]", "_", clean.rsplit("/", 1)[-1]) or "data"
    digest = hashlib.sha1(clean.encode()).hexdigest()[:12]
    return f"{output_root(spark, out_dir)}/input={tag}-{digest}"


def input_version(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = TABLES) -> str:
    """A hash of the names, sizes and modification times of the tables' files; their content isn't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    listed = files.load(f"{data_dir.rstrip('/')}/{{{','.join(tables)}}}.parquet").select(F.xxhash64("path", "length", "modificationTime").alias("h"))
    return format((listed.agg(F.bit_xor("h")).first()[0] or 0) % (1 << 64), "016x")


def job_root(spark: SparkSession, data_dir: str, out_dir: str | None = None, tables: tuple[str, ...] = TABLES) -> str:
    """Output folder for results that hold for this library version and the present content of ``tables`` only.

    Saved models and tables are found again while both stay the same; a new library version and
    any new or changed file of these tables lead to another folder.
    """
    version = f"{clickrank.__version__}-{input_version(spark, data_dir, tables)}"
    return f"{input_root(spark, data_dir, out_dir)}/version={version}"


def new_run_id() -> str:
    """A sortable, unique name for one run's output folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"
