"""Packing tokenised documents into training sequences.

Documents stay in order. A sequence ends where a document or sentence ends, chosen by dynamic
programming so that padding plus a penalty for each cut document is smallest. The best
predecessor of a cut is the minimum over a sliding window of earlier cuts, which a monotone
queue gives in constant time.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
#: Padding tokens that a cut inside a document, or inside a sentence, is worth avoiding.
SENTENCE_PENALTY, WORD_PENALTY = 2, 32
#: Tokens packed at a time.
BLOCK_TOKENS = 1 << 19

# How byte-level BPE vocabularies of this family split text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The byte-level BPE tokenizer in a tokenizer JSON text, and which of its tokens end a sentence."""
    parsed = json.loads(definition)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
    ends = np.zeros(max([*ranks.values(), *special.values(), END_OF_DOCUMENT]) + 1, bool)
    ends[[i for token, i in ranks.items() if token[-1:] in b".!?\n"]] = True
    return tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special), ends


def best_cuts(ends: np.ndarray, penalties: np.ndarray, size: int = SEQUENCE_TOKENS) -> list[int]:
    """Which of the possible cuts to take so that padding plus penalties is smallest.

    ``ends`` are increasing token counts, at most ``size`` apart (the first from zero); the
    last one is always taken.
    """
    places, cost = [0, *ends.tolist()], [0.0] * (len(ends) + 1)
    before, queue, fees = [0] * len(places), deque([0]), [0.0, *penalties.tolist()]
    for i in range(1, len(places)):
        while places[i] - places[queue[0]] > size:
            queue.popleft()
        j = queue[0]
        before[i] = j
        cost[i] = cost[j] + places[j] + size - places[i] + fees[i]
        value = cost[i] + places[i]
        while queue and cost[queue[-1]] + places[queue[-1]] >= value:
            queue.pop()
        queue.append(i)
    out, i = [], len(places) - 1
    while i:
        out.append(places[i])
        i = before[i]
    return out[::-1]


def _possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, sentence_end: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a sequence may end, and the penalty of each; long sentences may be cut anywhere in steps."""
    penalty = np.full(len(ids) + 1, np.inf)
    ends = np.flatnonzero(sentence_end[ids]) + 1
    gaps = np.diff(np.concatenate([[0], np.union1d(ends, doc_ends)]))
    for i in np.flatnonzero(gaps > size // 8):
        low = int(gaps[:i].sum())
        penalty[low + 1 : low + int(gaps[i])] = WORD_PENALTY
    penalty[ends] = SENTENCE_PENALTY
    penalty[doc_ends] = 0
    places = np.flatnonzero(np.isfinite(penalty[1:])) + 1
    return places, penalty[places]


def pack(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut documents into pieces that fill sequences of at most ``size`` tokens.

    Returns a row per piece: ``doc_id``, ``start`` (its document's tokens before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``token_ids``
    as little-endian unsigned 32-bit integers. Each document ends with the token 1, so null and
    empty texts have one token. Documents are packed in the order in which they are stored,
    each input partition by itself; only its last sequence is left partly empty. Null ids and
    repeated rows are packed like any others.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sentence_end = load_tokenizer(definition.value)
        sequence = TaskContext.get().partitionId() << 40
        # Documents waiting to be packed: id, all tokens, and how many of them are already packed.
        waiting: list[tuple[int | None, np.ndarray, int]] = []
        tokens = 0

        def pieces(last: bool) -> pa.RecordBatch:
            nonlocal sequence, waiting, tokens
            ids = np.concatenate([doc[done:] for _, doc, done in waiting])
            doc_ends = np.cumsum([len(doc) - done for _, doc, done in waiting])
            cuts = best_cuts(*_possible_cuts(ids, doc_ends, sentence_end, size), size)
            if not last:
                cuts.pop()  # the last sequence goes on with the next documents
            ends = np.union1d(doc_ends[doc_ends <= cuts[-1]], cuts)
            starts = np.concatenate([[0], ends[:-1]])
            doc = np.searchsorted(doc_ends, starts, "right")
            in_sequence = np.searchsorted(cuts, starts, "right")
            lengths = np.array([len(d) for _, d, _ in waiting])
            offsets = np.concatenate([[0], ends]).astype(np.int32) * 4
            columns = [
                pa.array([waiting[i][0] for i in doc], pa.int64()),
                pa.array(starts - (doc_ends - lengths)[doc]),
                pa.array(ends - starts),
                pa.array(lengths[doc]),
                pa.array(sequence + in_sequence),
                pa.array(starts - np.concatenate([[0], cuts])[in_sequence]),
                pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))]),
            ]
            sequence += len(cuts)
            tokens = len(ids) - int(cuts[-1])
            first = int(np.searchsorted(doc_ends, cuts[-1], "right"))
            left = [(i, d, done) for i, d, done in waiting[first:]]
            if left:
                left[0] = (*left[0][:2], len(left[0][1]) - int(doc_ends[first] - cuts[-1]))
            waiting = left
            return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PIECES.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all")
                waiting.append((doc_id, np.append(ids, END_OF_DOCUMENT).astype(np.uint32), 0))
                tokens += len(ids) + 1
                if tokens >= BLOCK_TOKENS:
                    yield pieces(False)
        if waiting:
            yield pieces(True)

    return docs.select("doc_id", "text").mapInArrow(fill, PIECES)
