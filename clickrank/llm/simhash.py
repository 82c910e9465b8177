"""SimHash fingerprints and near-duplicate groups found with BK-trees.

A fingerprint has 64 bits; near-copies differ in few of them. Fingerprints are divided into
shards such that any two within the radius share at least one, each shard is indexed as a
BK-tree (children keyed by their distance to the parent), and searches follow only the edges
that the triangle inequality leaves open. Shards travel to tasks through a shuffle, not a
broadcast, because their total size grows with the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from clickrank.llm.components import connected_components
from clickrank.llm.staging import staged

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Shards with more fingerprints are divided again.
SHARD_SIZE = 8192
LEAF_SIZE = 16
_PART = 1 << 18


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash over word shingles: a bit is set if it is set in over half of their hashes.

    A-Z count as a-z and words end at ASCII white space. Fewer words than a shingle form one
    shingle; without words the fingerprint is zero.
    """
    split = (text or "").encode().lower().split()
    if not split:
        return 0
    joined, digest = b" ".join(split), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, split), np.int64, len(split)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(words, len(split)) - 1 :].tolist()
    first = starts[: len(last)].tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, len(last), _PART):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first[at : at + _PART], last[at : at + _PART])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(last), bitorder="little").view("<u8")[0])


@F.arrow_udf(LongType())
def simhash(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text as a signed 64-bit integer."""
    return pa.array(np.array([fingerprint(t.as_py()) for t in texts], np.uint64).view(np.int64))


def linked(values: np.ndarray, radius: int) -> np.ndarray:
    """Group number of each fingerprint, where fingerprints within ``radius`` bits are linked.

    Builds a BK-tree level by level and searches it for all fingerprints at once.
    """
    group = np.arange(len(values))

    def join(near: np.ndarray) -> None:
        found = np.unique(group[near])
        if len(found) > 1:
            group[np.isin(group, found[1:])] = found[0]

    everything = np.arange(len(values))
    stack = [(everything, everything)]
    while stack:
        members, queries = stack.pop()
        if len(members) <= LEAF_SIZE:
            for node in members:
                join(queries[np.bitwise_count(values[queries] ^ values[node]) <= radius])
            continue
        node, rest = members[0], members[1:]
        to_queries = np.bitwise_count(values[queries] ^ values[node]).astype(np.int16)
        join(np.append(queries[to_queries <= radius], node))
        edges = np.bitwise_count(values[rest] ^ values[node])
        for edge in np.unique(edges):
            open_to = queries[np.abs(to_queries - int(edge)) <= radius]
            if len(open_to):
                stack.append((rest[edges == edge], open_to))
    return group


def _shards(rows: DataFrame, bits: int, radius: int) -> DataFrame:
    """Put each row into ``radius + 1`` shards, keyed by disjoint blocks of its remaining bits.

    ``radius`` differing bits leave one of the blocks alone, so rows that close meet in its shard.
    """
    width = bits // (radius + 1)

    def shard(block: int) -> Column:
        low = block * width
        value = F.shiftrightunsigned("rest", low).bitwiseAND(F.lit((1 << width) - 1))
        above = F.shiftleft(F.shiftrightunsigned("rest", low + width), low) if low + width < 64 else F.lit(0)
        below = F.col("rest").bitwiseAND(F.lit((1 << low) - 1))
        return F.struct(F.xxhash64("shard", F.lit(block), value).alias("shard"), above.bitwiseOR(below).alias("rest"))

    shards = F.explode(F.array(*[shard(b) for b in range(radius + 1)])).alias("s")
    return rows.select("fingerprint", "first_id", shards).select("fingerprint", "first_id", "s.*")


def _links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Edges (a, b) between first ids that connect all fingerprints within ``radius`` bits."""

    def search(shard: pa.Table) -> pa.Table:
        ids = shard["first_id"].to_numpy()
        order = np.argsort(ids)
        ids, values = ids[order], shard["fingerprint"].to_numpy()[order].view(np.uint64)
        group = linked(values, radius)
        joined = group != np.arange(len(ids))
        return pa.table({"a": ids[joined], "b": ids[group[joined]]})

    bits, rows, found = 64, fingerprints.select("*", F.lit(0).cast("long").alias("shard"), F.col("fingerprint").alias("rest")), None
    while True:
        rows = _shards(rows, bits, radius)
        bits -= bits // (radius + 1)
        sizes = rows.groupBy("shard").count()
        large = sizes.where(F.col("count") > SHARD_SIZE)
        more = bits >= 4 * (radius + 1) and not large.isEmpty()
        fit = rows.join(large, "shard", "left_anti") if more else rows
        fit = fit.join(sizes.where("count > 1"), "shard", "left_semi")
        edges = fit.select("shard", "fingerprint", "first_id").groupBy("shard").applyInArrow(search, "a long, b long")
        found = edges if found is None else found.unionByName(edges)
        if not more:
            return found
        rows = rows.join(large, "shard", "left_semi")


def near_duplicates(docs: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a signed integer) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked; the component is
    the smallest ``doc_id`` that links lead to, the document's own included. Documents without
    words share the fingerprint zero and are linked like any others. Rows repeating an id are
    each returned; rows without an id are left out, as nothing could refer to them.
    """
    prints = staged(docs.where("doc_id IS NOT NULL").select("doc_id", simhash("text").alias("fingerprint")), "simhash")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    components = connected_components(_links(distinct, radius))
    classes = distinct.join(components, distinct.first_id == components.node, "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
