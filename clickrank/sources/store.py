"""Commit-marked outputs, named tables and lineage cuts.

Every write goes to a fresh folder, so a stopped or failed write never leaves half a result
where a reader looks, and nothing written before is ever deleted:

* A *store entry* (a saved model, a snapshot) is a folder holding ``attempt=<run id>``
  sub-folders. An attempt counts once Spark's job commit has written its ``_SUCCESS``
  marker; readers take the first committed attempt, so a restart that finds one skips the
  work, and a restart after a stop simply writes a new attempt.
* A *named table* is a view in the session catalog over a store entry, in a schema of its
  input folder. A run over changed input replaces the view in one step; earlier results stay
  on storage until an operator removes them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clickrank.config import new_run_id, output_root

SUCCESS = "_SUCCESS"

# The jobs' partitioned tables have at most six folders.
OPEN_FOLDERS = 8
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _path(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _path(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def list_dirs(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix``, sorted."""
    fs, jpath = _path(spark, path)
    if not fs.exists(jpath):
        return []
    names = [
        st.getPath().getName()
        for st in fs.listStatus(jpath)
        if st.isDirectory() and st.getPath().getName().startswith(prefix)
    ]
    return sorted(names)


def list_files(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the files in the folder ``path`` starting with ``prefix``, sorted."""
    fs, jpath = _path(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(jpath) if st.isFile()]
    return sorted(name for name in names if name.startswith(prefix))


def committed_attempt(spark: SparkSession, entry: str, marker: str = SUCCESS) -> str | None:
    """Path of the first committed attempt of a store entry, or None.

    ``marker`` is the file, relative to the attempt, whose presence commits it.
    """
    for name in list_dirs(spark, entry, "attempt="):
        candidate = f"{entry}/{name}"
        if exists(spark, f"{candidate}/{marker}"):
            return candidate
    return None


@contextmanager
def unsorted_folders(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes started inside keep a file open for each folder instead of sorting all rows by folder first.

    A task then needs memory for the open files only. With more than ``OPEN_FOLDERS`` folders Spark sorts the rest.
    """
    before = spark.conf.get(OPEN_FILES_CONF, None)
    spark.conf.set(OPEN_FILES_CONF, max(int(before or 0), OPEN_FOLDERS))
    try:
        yield
    finally:
        spark.conf.unset(OPEN_FILES_CONF) if before is None else spark.conf.set(OPEN_FILES_CONF, before)


def write_attempt(df: DataFrame, entry: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new attempt of a store entry and return its path."""
    path = f"{entry}/attempt={new_run_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with unsorted_folders(df.sparkSession):
        writer.parquet(path)
    return path


def read_or_build(
    spark: SparkSession,
    entry: str,
    build,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Read a store entry's committed attempt, building and saving it first if absent."""
    found = committed_attempt(spark, entry)
    if found is None:
        found = write_attempt(build(), entry, partition_by)
    return spark.read.parquet(found)


def table_name(root: str, name: str) -> str:
    """Catalog name of a table saved under a job's output root; each input folder has its own schema."""
    folder = re.search(r"/input=([^/]+)", root)
    return f"{re.sub(r'[^A-Za-z0-9_]', '_', 'clickrank_' + (folder[1] if folder else 'shared')).lower()}.{name}"


def publish_view(spark: SparkSession, name: str, root: str, path: str, columns: list[str] | None = None, where: str = "true") -> DataFrame:
    """Let ``name`` stand for the Parquet rows at ``path``; readers see the old or the new rows, never neither."""
    full = table_name(root, name)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {full.partition('.')[0]}")
    spark.sql(f"CREATE OR REPLACE VIEW {full} AS SELECT {', '.join(columns or ['*'])} FROM parquet.`{path}` WHERE {where}")
    return spark.table(full)


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    root: str,
    partition_by: list[str] | None = None,
    sort_by: list | None = None,
) -> DataFrame:
    """Save ``df`` under ``root``, unless it was saved there before, and let the table ``name`` stand for it.

    ``root`` names the version of the input, so an earlier result is still right.
    ``partition_by`` lays the files out by those columns so filters on them skip whole
    folders; ``sort_by`` writes rows in that order (a global sort).
    """
    return publish_view(spark, name, root, saved_rows(spark, df, name, root, partition_by, sort_by))


def saved_rows(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    root: str,
    partition_by: list[str] | None = None,
    sort_by: list | None = None,
) -> str:
    """Path of the saved rows of ``df``, which are written first if there are none."""
    entry = f"{root}/tables/{name}"
    found = committed_attempt(spark, entry)
    return found or write_attempt(df.orderBy(*sort_by) if sort_by else df, entry, partition_by)


def cut_lineage(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Materialise ``df`` so later stages neither recompute nor re-derive it.

    Uses a reliable checkpoint in the session's checkpoint folder when one is set, otherwise
    a Parquet copy under the output root. Either survives the loss of an executor.
    """
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = f"{output_root(spark, out_dir)}/stage/{name}/run={new_run_id()}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
