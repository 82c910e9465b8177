"""Each corpus operator applied to the tables of a folder (``<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm import (
    decontaminate,
    exact,
    importance,
    lexical,
    licenses,
    packing,
    personal,
    repeats,
    simhash,
    toxicity,
    warc,
    webtext,
    whitening,
)
from clickrank.llm.staging import new_folder

#: The fold of labels that scores are tested on; it is never trained on.
HELD_OUT_FOLD, FOLDS = 2, 4
TOXIC_FROM = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE definition in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn for their likeness to those labelled as good: ``doc_id``, ``log_weight``, ``gumbel_key``."""
    good = _table(spark, data_dir, "labels").where("quality = 1")
    return importance.resample(_table(spark, data_dir, "documents"), good)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic, learnt from the labels outside the held-out fold."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    weights = toxicity.fit(docs, labels.where(~held_out).select("doc_id", F.col("toxic").alias("label")))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(spark, weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in documents, with the licence and how closely its wording is met."""
    return licenses.license_notices(_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint in hexadecimal and its group of near-copies."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", webtext.extract_main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that is kept for its text, and the text's digest."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("text_sha256", F.sha2(exact.normalised(), 256))
    return exact.exact_duplicates(docs, carry=("text_sha256",)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, word for word or with other figures and names."""
    return decontaminate.benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its tokens."""
    pieces = packing.pack(_table(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in shared storage and list the records read back from them."""
    folder = new_folder(spark, "warc")
    warc.write_archive(_table(spark, data_dir, "pages"), folder)
    return warc.read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier document has."""
    found = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: how much of each kind, where, and a digest of what the fixed patterns find."""
    docs = _table(spark, data_dir, "documents")
    found = docs.select("doc_id", personal.personal_spans(spark, personal.fit(docs)).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found.spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, personal.KINDS),
        F.sha2(listed("found.base"), 256).alias("base_sha256"),
        listed("found.spans").alias("spans"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's coordinates along the four main directions, uncorrelated and of equal spread."""
    found = whitening.whiten(_table(spark, data_dir, "embeddings"))
    return found.select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by rare words."""
    return lexical.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), 10)
