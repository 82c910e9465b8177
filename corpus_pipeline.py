"""From a raw corpus to packed training sequences.

Each stage takes the documents that its predecessor kept, calls one corpus operator on them
and returns the documents it keeps; the last one returns the packed pieces. ``run`` writes
every stage's result to shared storage and hands it to the next, so a lost executor never
costs more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm import decontaminate, exact, importance, packing, simhash
from clickrank.llm.jobs import tokenizer_file
from clickrank.llm.staging import staged


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn by importance resampling towards those labelled as good."""
    good = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1")
    return docs.join(importance.resample(docs, good).select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each exact text."""
    copies = exact.exact_duplicates(docs).where("NOT kept")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies: the one with the smallest id."""
    copies = simhash.near_duplicates(docs).where("doc_id != component_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    leaks = decontaminate.benchmark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their tokens and places in the training sequences."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality", keep_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def with_unique_ids(docs: DataFrame) -> DataFrame:
    """Documents by ids that no two of them share, since stages tell documents apart by ``doc_id``.

    Documents without an id, and all that share one, get new ids below every given one (and below
    zero). If there are none of these, which only the ids are read for, ``docs`` is returned as it is.
    """
    shared = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").select("doc_id")
    if shared.isEmpty():
        return docs
    lowest = min(docs.agg(F.min("doc_id")).first()[0] or 0, 0)
    same = docs.doc_id.eqNullSafe(shared.doc_id)
    renamed = docs.join(shared, same, "left_semi").withColumn("doc_id", lowest - 1 - F.monotonically_increasing_id())
    return staged(docs.join(shared, same, "left_anti").unionByName(renamed), "documents")


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each judged by itself whatever its id (see ``with_unique_ids``)."""
    docs = with_unique_ids(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
