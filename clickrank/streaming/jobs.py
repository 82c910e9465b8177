"""Streaming ingest, daily counts, destination-model refresh and request answering.

Each job reads new Parquet files from ``source_dir`` matching ``pattern`` (by default the
log table's own files), processes everything available, and stops; run
it again later, or with another trigger, to pick up new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrank import config, schemas
from clickrank.config import CASCADE_KEYS, K, SUBMISSION_CLICK_WEIGHT
from clickrank.functions import timeparse
from clickrank.operators import cascade, popularity, prepare
from clickrank.plans.recommend import saved_models
from clickrank.sources import store
from clickrank.sources.tables import read_log, table_path


def read_stream(
    spark: SparkSession,
    source_dir: str,
    pattern: str | None,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New Parquet files under ``source_dir`` whose names match ``pattern`` (if given), as a stream.

    Columns are picked by name and cast to the declared types.
    """
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    raw = reader.parquet(source_dir)
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _table_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    schema: T.StructType,
    source_dir: str | None,
    pattern: str | None,
    max_files_per_trigger: int | None,
) -> DataFrame:
    """The stream of ``source_dir`` if given, else of the table: all files of its folder, or its single file."""
    if source_dir is None:
        path = table_path(data_dir, table)
        source_dir, pattern = (path, None) if store.is_dir(spark, path) else (data_dir, f"{table}.parquet")
    return read_stream(spark, source_dir, pattern, schema, max_files_per_trigger)


def _run(writer, checkpoint: str, path: str | None = None) -> None:
    """Process everything available now, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    handle = query.start(path) if path else query.start()
    handle.awaitTermination()
    if handle.exception() is not None:
        raise handle.exception()


def _folders(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str, source_dir: str | None, tables: tuple[str, ...] = ("search_log",)
) -> tuple[str, str]:
    """Output and checkpoint of a stream over the first of ``tables``.

    A folder only gains files, so its stream goes on where it stopped. A table that is a single
    file is replaced as a whole when it changes, under a name that the stream has seen: each
    version of the files gets a stream of its own.
    """
    folder = source_dir is not None or store.is_dir(spark, table_path(data_dir, tables[0]))
    root = config.input_root(spark, data_dir, out_dir) if folder else config.job_root(spark, data_dir, out_dir, tables)
    base = f"{root}/streams/{name}"
    return f"{base}/output", f"{base}/checkpoint"


def snapshot_writer(base: str):
    """A ``foreachBatch`` function saving each batch's full result as a committed snapshot.

    A batch replayed after a failure finds its snapshot committed and is skipped; a batch
    stopped mid-write leaves an uncommitted attempt that readers ignore.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        entry = f"{base}/batch={batch_id:020d}"
        if store.committed_attempt(batch.sparkSession, entry) is None:
            store.write_attempt(batch, entry)

    return write


def all_snapshots(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """The rows of every committed snapshot under ``base``; empty if none was written yet."""
    batches = (store.committed_attempt(spark, f"{base}/{name}") for name in store.list_dirs(spark, base, "batch="))
    found = [path for path in batches if path]
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def latest_snapshot(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """The newest committed snapshot under ``base``; empty if none was written yet."""
    for name in reversed(store.list_dirs(spark, base, "batch=")):
        found = store.committed_attempt(spark, f"{base}/{name}")
        if found:
            return spark.read.schema(schema).parquet(found)
    return spark.createDataFrame([], schema)


def streaming_log_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source_dir: str | None = None,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest the labelled log as it arrives: typed rows and quarantined rows, exactly once.

    One file sink laid out by outcome and ``is_booking``; returns the typed rows.
    """
    output, checkpoint = _folders(spark, data_dir, out_dir, "log_ingest", source_dir)
    stream = _table_stream(
        spark, data_dir, "search_log", schemas.LOG_SCHEMA, source_dir, pattern, max_files_per_trigger
    )
    classified = prepare.classify_rows(stream)
    with store.unsorted_folders(spark):
        _run(classified.writeStream.format("parquet").partitionBy("outcome", "is_booking"), checkpoint, output)
    rows = spark.read.parquet(output)
    return prepare.typed_rows(rows, schemas.LOG_NAMES)


def streaming_quarantine(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source_dir: str | None = None,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows that the streaming ingest set aside for an unusable event time, unchanged, with the reason.

    Brings the ingest up to date first; both outputs share its checkpoint and file sink.
    """
    streaming_log_ingest(spark, data_dir, out_dir, source_dir, pattern, max_files_per_trigger)
    output, _ = _folders(spark, data_dir, out_dir, "log_ingest", source_dir)
    return prepare.quarantined_rows(spark.read.parquet(output), schemas.LOG_NAMES)


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("count_click", T.LongType()),
        T.StructField("count_booking", T.LongType()),
    ]
)


def streaming_daily_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source_dir: str | None = None,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Clicks and bookings per event day, kept current as the labelled log streams in.

    Rows whose event time does not parse are left out; late rows count whatever their age.
    """
    output, checkpoint = _folders(spark, data_dir, out_dir, "daily_stats", source_dir)
    stream = _table_stream(
        spark, data_dir, "search_log", schemas.LOG_SCHEMA, source_dir, pattern, max_files_per_trigger
    )
    ts = timeparse.parse_event_time("date_time")
    counts = (
        stream.where(ts.isNotNull())
        .groupBy(F.to_date(ts).alias("event_date"))
        .agg(
            F.count_if(F.col("is_booking") == 0).alias("count_click"),
            F.count_if(F.col("is_booking") == 1).alias("count_booking"),
        )
    )
    _run(counts.writeStream.outputMode("complete").foreachBatch(snapshot_writer(output)), checkpoint)
    return latest_snapshot(spark, output, DAILY_SCHEMA)


COUNT_SCHEMA = T.StructType(
    [
        T.StructField("key_name", T.StringType()),
        T.StructField("key_value", T.DoubleType()),
        T.StructField("item", T.IntegerType()),
        T.StructField("bookings", T.LongType()),
        T.StructField("clicks", T.LongType()),
    ]
)


def streaming_popularity_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source_dir: str | None = None,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    k: int = K,
    click_weight: float = SUBMISSION_CLICK_WEIGHT,
) -> DataFrame:
    """The destination popularity model, refreshed as labelled rows stream in.

    The stream keeps booking and click counts per (destination, cluster) as state; each
    micro-batch saves only the counts that it changed. Counts never fall, so the largest saved
    ones are the current ones, and the model is ranked from them.
    """
    output, checkpoint = _folders(spark, data_dir, out_dir, "popularity_counts", source_dir)
    stream = _table_stream(
        spark, data_dir, "search_log", schemas.LOG_SCHEMA, source_dir, pattern, max_files_per_trigger
    )
    counts = popularity.pair_counts(popularity.key_rows(stream, ["srch_destination_id"]))
    _run(counts.writeStream.outputMode("update").foreachBatch(snapshot_writer(output)), checkpoint)
    current = all_snapshots(spark, output, COUNT_SCHEMA).groupBy("key_name", "key_value", "item").agg(
        popularity.relevance(F.max("bookings"), F.max("clicks"), click_weight).alias("relevance")
    )
    models = popularity.collapse(popularity.top_k(current, k))
    return models.select(F.col("key_value").cast("int").alias("srch_destination_id"), "items")


def streaming_request_recommend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source_dir: str | None = None,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Answer requests as they arrive with cascade lists from models fitted on the log.

    The four models are fitted once (or reused from the store); each micro-batch of
    requests joins them and is appended to a file sink, so every id is answered once.
    """
    root = config.job_root(spark, data_dir, out_dir)
    output, checkpoint = _folders(spark, data_dir, out_dir, "request_recommend", source_dir, ("search_requests", "search_log"))
    models = saved_models(spark, read_log(spark, data_dir), root)
    stream = _table_stream(
        spark, data_dir, "search_requests", schemas.REQUEST_SCHEMA, source_dir, pattern, max_files_per_trigger
    )
    answered = cascade.wide_cascade(stream.select("id", *CASCADE_KEYS), models, K).select("id", "items")
    _run(answered.writeStream.format("parquet").outputMode("append"), checkpoint, output)
    return spark.read.parquet(output)
