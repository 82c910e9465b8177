"""Quality filtering by importance resampling.

Two generative models are counted over hashed word n-grams: one from texts known to be good
(the target), one from the whole corpus. A text's log importance weight is the log ratio of
its probability under both. Adding Gumbel noise to the log weights and keeping the largest
``k`` draws ``k`` texts without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.llm.ranking import kth_largest
from clickrank.llm.staging import staged
from clickrank.llm.tokens import ngrams, slices, tokenize

BUCKETS = 1 << 14
#: At most so many texts describe the target; more of them hardly move the counts of 16,384 buckets.
TARGET_TEXTS = 20_000
#: Weights are those of a text of so many n-grams, so that long texts aren't favoured or shunned for their length.
WEIGHED_NGRAMS = 100
#: Texts with a log weight this far below zero still count as resembling the target.
TOLERANCE = 5.0
#: Standard errors by which a bucket's log ratio must differ from zero to count.
SURE_ERRORS = 1.0
SEED = 7


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text index of each token and token pair; runs of punctuation are tokens too."""
    tokens = tokenize(texts, fold_case=False)
    pairs, first = ngrams(tokens.codes, tokens.at, (1,))
    text = tokens.text_of()
    buckets = np.concatenate([tokens.codes, pairs]) & np.uint64(BUCKETS - 1)
    return buckets.astype(np.int64), np.concatenate([text, text[first]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        wanted = batch.column(1).to_numpy(zero_copy_only=False)
        for start, texts in slices(batch.column(0)):
            buckets, text = _features(texts)
            raw += np.bincount(buckets, minlength=BUCKETS)
            target += np.bincount(buckets[wanted[start + text]], minlength=BUCKETS)
    seen = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])], ["bucket", "raw", "target"])


def fit_log_ratios(docs: DataFrame, good_ids: DataFrame) -> np.ndarray:
    """Log of target over corpus probability for each n-gram bucket.

    Ratios are drawn towards zero by their standard error, so that in a small corpus chance
    differences between rare n-grams don't add up.

    ``docs`` has ``doc_id`` and ``text``; every text counts towards the corpus model.
    ``good_ids`` holds the ``doc_id`` of known good texts, of which the first
    ``TARGET_TEXTS`` in hash order form the target; that bound keeps the broadcast small.
    """
    sample = good_ids.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_TEXTS)
    marked = docs.select("doc_id", "text").join(F.broadcast(sample.withColumn("good", F.lit(True))), "doc_id", "left")
    counts = marked.select("text", F.coalesce("good", F.lit(False)).alias("good")).mapInArrow(
        _count, "bucket long, raw long, target long"
    )
    raw, target = np.ones(BUCKETS), np.zeros(BUCKETS)
    for bucket, r, t in counts.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect():
        raw[bucket] += r
        target[bucket] += t
    corpus = raw / raw.sum()
    # The target's counts are smoothed towards the corpus, so that its smaller size alone makes no n-gram unlikely.
    ratios = np.log((target + BUCKETS * corpus) / (target.sum() + BUCKETS)) - np.log(corpus)
    doubt = SURE_ERRORS / np.sqrt(target.sum() * corpus + 1)
    return np.sign(ratios) * np.maximum(np.abs(ratios) - doubt, 0)


def log_weights(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id``, ``log_weight`` (null for a text without any token) and ``gumbel_key`` of every row."""
    table = docs.sparkSession.sparkContext.broadcast(ratios)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = np.full(len(texts), np.nan)
        for start, part in slices(texts):
            buckets, text = _features(part)
            sums = np.bincount(text, table.value[buckets], minlength=len(part))
            counts = np.bincount(text, minlength=len(part))
            seen = counts > 0
            out[start : start + len(part)][seen] = WEIGHED_NGRAMS * sums[seen] / counts[seen]
        return pa.array(out, mask=np.isnan(out))

    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(SEED)), 11) + 0.5) / float(1 << 53)
    return docs.select("doc_id", score("text").alias("log_weight")).withColumn(
        "gumbel_key", F.col("log_weight") - F.log(-F.log(uniform))
    )


def resample(docs: DataFrame, good_ids: DataFrame, k: int | None = None) -> DataFrame:
    """Draw ``k`` documents resembling the good ones: ``doc_id``, ``log_weight``, ``gumbel_key``.

    By default ``k`` is the number of documents about as probable under the target model as
    under the corpus model or more so (see ``TOLERANCE``): the draw grows with the corpus. Null, empty and blank
    texts have no weight and are never drawn; documents tied at the last place are all drawn;
    rows repeating an id are drawn together or not at all when their texts are equal. Without
    good texts both models are alike and nothing is rejected but texts without words.
    """
    scored = staged(log_weights(docs, fit_log_ratios(docs, good_ids)), "importance")
    if k is None:
        k = scored.where(F.col("log_weight") >= -TOLERANCE).count()
    last = kth_largest(scored, "gumbel_key", k)
    if last is None:
        return scored.where("log_weight IS NOT NULL") if k > 0 else scored.limit(0)
    return scored.where(F.col("gumbel_key") >= last)
