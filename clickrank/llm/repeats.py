"""Removing passages that repeat across documents, found by sorting suffixes.

Documents are held in blocks. Every string of the wanted length has an anchor: the smallest
hash among the shorter strings inside it. Equal strings have equal anchors, so

1. blocks send their anchors to buckets, which tell each block the anchors that occur in more
   than one document;
2. blocks send the text around those anchors, each distinct passage once, to the same buckets;
3. buckets sort the suffixes of these passages by the difference-cover method and compare
   neighbours, which finds the equal strings and the first document of each;
4. blocks remove what an earlier document has.

What travels is packed by block and bucket, never a row per position, and a passage that a
large part of the corpus shares is sent once by each block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.llm.suffixes import equal_prefixes
from clickrank.llm.tokens import mix, powers, raw_bytes, slices

MATCH_BYTES = 50
BLOCK_BYTES = 8 << 20
#: Bytes of passages whose suffixes are sorted at a time.
SORT_BYTES = 1 << 20
_ANCHOR_BYTES = 20
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))

_KEPT = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


@dataclass
class _Runs:
    """Neighbouring match starts with one anchor: the anchor, the first start in the block, how many, a hash of their text."""

    anchor: np.ndarray
    start: np.ndarray
    count: np.ndarray
    content: np.ndarray


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = np.minimum(out[:-step], out[step:])
        done += step
    return out


def _runs(texts: pa.Array, size: int) -> _Runs:
    found, base = [], 0
    for _, part in slices(texts):
        data, at = raw_bytes(part)
        n = len(data)
        if n >= size:
            up, down = powers(n)
            total = np.zeros(n + 1, np.uint64)
            np.cumsum(_VALUES[data] * up[:n], out=total[1:])
            inner = mix((total[_ANCHOR_BYTES:] - total[:-_ANCHOR_BYTES]) * down[: n - _ANCHOR_BYTES + 1])
            anchors = _smallest(inner, size - _ANCHOR_BYTES + 1)
            valid = np.ones(n + 1, bool)
            crossing = (at[1:, None] - np.arange(1, size)).ravel()
            valid[crossing[crossing >= 0]] = False
            valid = valid[: len(anchors)]
            new = valid.copy()
            new[1:] &= (anchors[1:] != anchors[:-1]) | ~valid[:-1]
            last = valid.copy()
            last[:-1] &= new[1:] | ~valid[1:]
            start, end = np.flatnonzero(new), np.flatnonzero(last) + size
            content = mix((total[end] - total[start]) * down[start]) + (end - start).astype(np.uint64)
            found.append((mix(anchors[start]), start + base, end - start - size + 1, content))
        base += n
    if not found:
        none = np.zeros(0, np.int64)
        return _Runs(none.view(np.uint64), none, none, none.view(np.uint64))
    return _Runs(*(np.concatenate(c) for c in zip(*found)))


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start and length, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class _Block:
    """The documents of a block in the order of their ids, and their runs."""

    def __init__(self, docs: pa.Table, size: int):
        docs = docs.take(pc.sort_indices(docs, [("doc_id", "ascending"), ("text", "ascending")])).combine_chunks()
        text = docs["text"]
        self.texts = text.chunk(0) if text.num_chunks else pa.array([], text.type)
        self.ids = docs["doc_id"].to_numpy()
        self.data, self.at = raw_bytes(self.texts)
        self.size, self.runs = size, _runs(self.texts, size)
        self.run_ids = self.ids[np.searchsorted(self.at, self.runs.start, "right") - 1]

    def passages(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs with one of the (sorted) anchors, ordered by anchor; of each the number of its passage; each passage's first run.

        Runs with equal text are one passage, whose first run is in the document with the smallest id.
        """
        runs = self.runs
        if not len(anchors):
            return (np.zeros(0, np.int64),) * 3
        near = np.flatnonzero(anchors[np.minimum(np.searchsorted(anchors, runs.anchor), len(anchors) - 1)] == runs.anchor)
        near = near[np.lexsort((near, runs.content[near], runs.anchor[near]))]
        new = np.ones(len(near), bool)
        new[1:] = (runs.content[near][1:] != runs.content[near][:-1]) | (runs.count[near][1:] != runs.count[near][:-1])
        first = near[new][np.cumsum(new) - 1]
        # Equal hashes are checked against the text itself; a run that differs after all stands alone.
        lengths = runs.count[near] + self.size - 1
        differs = self.data[_spread(runs.start[near], lengths)] != self.data[_spread(runs.start[first], lengths)]
        if len(near) and differs.any():
            new |= np.add.reduceat(differs, np.cumsum(lengths) - lengths) > 0
        return near, np.cumsum(new) - 1, near[new]


def _bucket_cuts(anchors: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's anchors begin among sorted ones; buckets are equal ranges of hashes."""
    borders = np.array([b * (1 << 64) // buckets for b in range(buckets)], np.uint64)
    return np.append(np.searchsorted(anchors, borders), len(anchors))


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    fields = [c.split() for c in schema.split(", ")]
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    return pa.Table.from_arrays(
        [pa.array([r[i] for r in rows], kinds[kind]) for i, (_, kind) in enumerate(fields)], [name for name, _ in fields]
    )


def remove_repeats(docs: DataFrame, size: int = MATCH_BYTES) -> DataFrame:
    """Drop every byte covered by a ``size``-byte string that also starts in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes`` of the UTF-8 text, the removed ``spans`` (start and end
    byte) and the bytes ``kept``. Matches never cross documents and are judged on the texts as
    given. Null texts count as empty, rows without an id are left out, and rows repeating an id
    are one document to each other, so they don't remove each other's text.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = buckets = int(total // BLOCK_BYTES) + 1
    # One exchange of the texts serves all three steps below.
    held = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))

    def send_anchors(table: pa.Table) -> pa.Table:
        block, number = _Block(table, size), table["block"][0].as_py()
        order = np.lexsort((block.run_ids, block.runs.anchor))
        anchors, ids = block.runs.anchor[order], block.run_ids[order]
        new = np.ones(len(anchors), bool)
        new[1:] = anchors[1:] != anchors[:-1]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(anchors)) - 1
        anchors, shared = anchors[first], (ids[first] != ids[last]).view(np.uint8)
        cuts = _bucket_cuts(anchors, buckets)
        return _table(
            "bucket long, block long, anchors binary, shared binary",
            [(b, number, anchors[i:j].tobytes(), np.packbits(shared[i:j]).tobytes()) for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j],
        )

    def find_shared(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        parts = [np.frombuffer(r["anchors"], np.uint64) for r in rows]
        anchors = np.concatenate(parts)
        within = np.concatenate([np.unpackbits(np.frombuffer(r["shared"], np.uint8), count=len(p)) for r, p in zip(rows, parts)])
        order = np.argsort(anchors)
        new = np.ones(len(anchors) + 1, bool)
        new[1:-1] = anchors[order][1:] != anchors[order][:-1]
        first = np.flatnonzero(new)
        wanted = np.repeat((np.diff(first) > 1) | (np.add.reduceat(within[order].astype(np.int64), first[:-1]) > 0), np.diff(first))
        shared = np.empty(len(anchors), bool)
        shared[order] = wanted
        ends = np.cumsum([len(p) for p in parts])
        return _table(
            "block long, anchors binary",
            [(r["block"], p[shared[e - len(p) : e]].tobytes()) for r, p, e in zip(rows, parts, ends) if shared[e - len(p) : e].any()],
        )

    def known(table: pa.Table) -> np.ndarray:
        return np.sort(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(a.as_py(), np.uint64) for a in table["anchors"])]))

    def send_passages(texts: pa.Table, shared: pa.Table) -> pa.Table:
        columns = "bucket long, block long, anchors binary, first_ids binary, counts binary, passages binary"
        if not texts.num_rows or not shared.num_rows:
            return _table(columns, [])
        block, number = _Block(texts, size), texts["block"][0].as_py()
        _, _, firsts = block.passages(known(shared))
        anchors, starts, counts = (x[firsts] for x in (block.runs.anchor, block.runs.start, block.runs.count))
        cuts = _bucket_cuts(anchors, buckets)
        return _table(
            columns,
            [
                (
                    b,
                    number,
                    anchors[i:j].tobytes(),
                    block.run_ids[firsts[i:j]].tobytes(),
                    counts[i:j].astype(np.int32).tobytes(),
                    pa.compress(block.data[_spread(starts[i:j], counts[i:j] + size - 1)].tobytes(), "zstd", asbytes=True),
                )
                for b, (i, j) in enumerate(zip(cuts, cuts[1:]))
                if i < j
            ],
        )

    def find_repeats(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        for r in rows:
            length = int((np.frombuffer(r["counts"], np.int32).astype(np.int64) + size - 1).sum())
            r["passages"] = pa.decompress(r["passages"], length, "zstd", asbytes=True)
        anchors, ids, counts, data = (
            np.concatenate([np.frombuffer(r[name], kind) for r in rows])
            for name, kind in (("anchors", np.uint64), ("first_ids", np.int64), ("counts", np.int32), ("passages", np.uint8))
        )
        counts = counts.astype(np.int64)
        lengths = counts + size - 1
        offsets = np.append(0, np.cumsum(lengths))
        # Blocks share many passages word for word: sort each only once, for its first document.
        copies = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        passage = copies.dictionary_encode().indices.to_numpy()
        by_owner = np.lexsort((ids, passage))
        first = by_owner[np.append(True, passage[by_owner][1:] != passage[by_owner][:-1])]
        flag_at = np.cumsum(counts) - counts
        repeated = np.zeros(counts.sum(), bool)

        # A passage that alone has its anchor shares no string with another one.
        order = first[np.argsort(anchors[first], kind="stable")]
        new = np.append(True, anchors[order][1:] != anchors[order][:-1])
        group = np.cumsum(new) - 1
        order = order[np.bincount(group)[group] > 1]
        ends = np.cumsum(lengths[order])
        stops = np.flatnonzero(np.append(anchors[order][1:] != anchors[order][:-1], True)) + 1
        at = 0
        while at < len(order):
            # Passages with one anchor stay together; others are taken along up to the limit.
            limit = (ends[at - 1] if at else 0) + SORT_BYTES
            until = int(stops[max(np.searchsorted(ends[stops - 1], limit, "right") - 1, np.searchsorted(stops, at, "right"))])
            some, at = order[at:until], until
            text = data[_spread(offsets[some], lengths[some])]
            place = _spread(np.cumsum(lengths[some]) - lengths[some], counts[some])
            flag, owner = np.empty(len(text), np.int64), np.empty(len(text), np.int64)
            flag[place], owner[place] = _spread(flag_at[some], counts[some]), np.repeat(ids[some], counts[some])
            found, begins = equal_prefixes(text, place, size)
            groups = np.flatnonzero(begins)
            earliest = np.repeat(np.minimum.reduceat(owner[found], groups), np.diff(np.append(groups, len(found))))
            repeated[flag[found]] = earliest < owner[found]
        later = ids > ids[first][passage]
        repeated[_spread(flag_at[later], counts[later])] = True
        out, done = [], 0
        for r in rows:
            n = int(np.frombuffer(r["counts"], np.int32).sum())
            out.append((r["block"], r["bucket"], r["anchors"], np.packbits(repeated[done : done + n]).tobytes()))
            done += n
        return _table("block long, bucket long, anchors binary, repeated binary", out)

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        block = _Block(texts, size)
        covered = np.zeros(len(block.data) + 1, np.int32)
        if found.num_rows:
            found = found.sort_by("bucket")
            runs, passage, firsts = block.passages(np.unique(known(found)))
            counts = block.runs.count[firsts]
            flags, cuts = [], _bucket_cuts(block.runs.anchor[firsts], buckets)
            for bucket, bits in zip(found["bucket"].to_pylist(), found["repeated"].to_pylist()):
                flags.append(np.unpackbits(np.frombuffer(bits, np.uint8), count=int(counts[cuts[bucket] : cuts[bucket + 1]].sum())))
            flags = np.concatenate(flags).astype(bool)
            # In documents after the passage's first one all of it is a repeat.
            later = block.run_ids[runs] != block.run_ids[firsts[passage]]
            length = block.runs.count[runs]
            repeat = flags[_spread((np.cumsum(counts) - counts)[passage], length)] | np.repeat(later, length)
            starts = _spread(block.runs.start[runs], length)[repeat]
            covered[starts] += 1
            covered[starts + size] -= 1
        gone = np.cumsum(covered[:-1]) > 0
        edge = np.zeros(len(gone) + 1, bool)
        edge[block.at] = True
        begins = gone & np.concatenate([[True], ~gone[:-1] | edge[1:-1]])[: len(gone)]
        stops = gone & np.concatenate([~gone[1:] | edge[1:-1], [True]])[: len(gone)]
        begin, stop = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        doc = np.searchsorted(block.at, begin, "right") - 1
        spans = pa.StructArray.from_arrays([pa.array(begin - block.at[doc]), pa.array(stop - block.at[doc])], ["start", "end"])
        left = np.concatenate([[0], np.cumsum(~gone)])[block.at].astype(np.int32)
        kept = block.data[~gone]
        return pa.table(
            {
                "doc_id": pa.array(block.ids),
                "n_bytes": pa.array(np.diff(block.at)),
                "spans": pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(block.ids) + 1)).astype(np.int32)), spans),
                "kept": pa.Array.from_buffers(pa.binary(), len(block.ids), [None, pa.py_buffer(left), pa.py_buffer(kept)]),
            }
        )

    texts = held.groupBy("block")
    anchors = texts.applyInArrow(send_anchors, "bucket long, block long, anchors binary, shared binary")
    shared = anchors.groupBy("bucket").applyInArrow(find_shared, "block long, anchors binary")
    passages = texts.cogroup(shared.groupBy("block")).applyInArrow(
        send_passages, "bucket long, block long, anchors binary, first_ids binary, counts binary, passages binary"
    )
    repeats = passages.groupBy("bucket").applyInArrow(find_repeats, "block long, bucket long, anchors binary, repeated binary")
    return texts.cogroup(repeats.groupBy("block")).applyInArrow(cut, _KEPT)
