"""Hashing the words of many texts at once.

Texts arrive as Arrow arrays. Word boundaries and word hashes are computed over the bytes of
a whole slice of texts with numpy, so no Python object is made per word. Hashes depend on
the word alone, never on the batch it came in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE, WORD, PUNCT = 0, 1, 2
SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64

_CLASS = np.full(256, PUNCT, np.uint8)
for _b in range(256):
    if _b >= 0x80 or chr(_b).isalnum():
        _CLASS[_b] = WORD
    elif _b <= 0x20:
        _CLASS[_b] = SPACE

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for at least ``n`` positions."""
    return _powers(1 << max(16, int(n).bit_length()))


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and each text's start (plus the end). Null counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts of about ``most`` bytes with the index of their first text; a longer text stands alone."""
    _, at = raw_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
        yield first, texts.slice(first, last - first)
        first = last


@dataclass
class Tokens:
    """Tokens of a run of texts: hash, kind (WORD or PUNCT), first byte, and each text's first token (plus the end).

    ``stems`` has one array of hashes for each length asked for.
    """

    codes: np.ndarray
    kinds: np.ndarray
    first_byte: np.ndarray
    at: np.ndarray
    stems: tuple[np.ndarray, ...] = ()

    def text_of(self) -> np.ndarray:
        """Index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.at) - 1), np.diff(self.at))


def tokenize(texts: pa.Array, fold_case: bool = True, stem_bytes: tuple[int, ...] = ()) -> Tokens:
    """Cut texts into runs of letters and digits and runs of punctuation.

    Every byte of a non-ASCII character counts as a letter. ``fold_case`` makes A-Z equal a-z.
    ``stem_bytes`` asks for hashes of each token's first bytes too.
    """
    data, at = raw_bytes(texts)
    n = len(data)
    if not n:
        none = np.zeros(0, np.uint64)
        return Tokens(none, none.astype(np.uint8), none.astype(np.uint8), np.zeros(len(at), np.int64), tuple(none for _ in stem_bytes))
    kinds = _CLASS[data]
    breaks = np.empty(n, bool)
    breaks[0] = True
    np.not_equal(kinds[1:], kinds[:-1], out=breaks[1:])
    breaks[at[at < n]] = True
    starts = np.flatnonzero(breaks)
    ends = np.append(starts[1:], n)
    solid = kinds[starts] != SPACE
    starts, ends = starts[solid], ends[solid]
    up, down = powers(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[_FOLD[data] if fold_case else data] * up[:n], out=total[1:])

    def hashes(until: np.ndarray) -> np.ndarray:
        return mix((total[until] - total[starts]) * down[starts])

    stems = tuple(hashes(np.minimum(starts + size, ends)) for size in stem_bytes)
    return Tokens(hashes(ends), kinds[starts], data[starts], np.searchsorted(starts, at), stems)


def ngrams(codes: np.ndarray, at: np.ndarray, gaps: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the token groups (i, i+gaps[0], ...) inside each text, and the first token of each.

    ``gaps=(1,)`` gives bigrams, ``(2,)`` pairs that skip one token, ``(1, 2)`` trigrams.
    """
    reach = max(gaps, default=0)
    inside = np.ones(len(codes), bool)
    ends = at[1:]
    for back in range(1, reach + 1):
        hit = ends - back
        inside[hit[hit >= at[:-1]]] = False
    first = np.flatnonzero(inside)
    out = codes[first] * np.uint64(2 * reach + 1)
    for gap in gaps:
        out = mix(out + np.uint64(gap)) + codes[first + gap]
    return mix(out), first
