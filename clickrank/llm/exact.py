"""Exact deduplication by progressive refinement.

Texts are told apart by length first, then by a hash of their beginning; only texts that
still share both with another one are hashed in full. Which of them do is passed to the scan
that hashes as a bitmap of fixed size, so no text is ever shuffled. Two texts that share a bit
by chance cost one needless hash and never a wrong answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.llm.staging import staged

PREFIX_CHARS = 128
#: Bits of the bitmap: 8 MB at most, whatever the number of documents.
BITMAP_BITS = 1 << 26


def normalised(text: str | Column = "text") -> Column:
    """Text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _suspects(docs: DataFrame) -> DataFrame:
    """Bitmap pieces marking the (length, prefix) slots that several documents share."""
    shared = docs.groupBy("slot").count().where("count > 1")
    return shared.groupBy(F.bitmap_bucket_number("slot").alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )


def exact_duplicates(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Which documents repeat the text of another one, white space aside.

    Returns a row per input row: ``doc_id``, the columns named in ``carry``, ``keep_id`` (the
    smallest id among equal texts), ``group_size`` and ``kept``. Null texts equal empty ones.
    A row without an id can't be kept for others; rows repeating both an id and its text are
    all marked as kept, since the id is what is kept.
    """
    text = normalised()
    length, prefix = F.length(text), F.xxhash64(F.substring(text, 1, PREFIX_CHARS))
    slot = F.pmod(F.xxhash64(length, prefix), F.lit(BITMAP_BITS)) + 1
    pieces = _suspects(docs.select(slot.alias("slot")))
    seen = docs.select("doc_id", *carry, text.alias("_text"), slot.alias("_slot"))
    seen = seen.join(F.broadcast(pieces), F.bitmap_bucket_number("_slot") == F.col("piece"), "left")
    position = F.bitmap_bit_position("_slot")
    byte = F.conv(F.hex(F.substring("bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    shared = F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))
    # No other document has this slot, so it names the text.
    alone = F.concat(F.lit("alone "), F.col("_slot").cast("string"))
    hashed = staged(
        seen.select(
            "doc_id",
            *carry,
            F.when(shared, F.sha2("_text", 256)).otherwise(alone).alias("_key"),
        ),
        "exact",
    )
    groups = hashed.groupBy("_key").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.where("group_size > 1")
    return hashed.join(groups, "_key", "left").select(
        "doc_id",
        *carry,
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
    )
