"""Hashes of words and lines over whole Arrow text columns, with numpy.

The bytes of a column are hashed together: a running sum of keyed byte values
gives the hash of any stretch by subtraction, so no text is cut into Python
strings.  Equal stretches have equal 64-bit hashes wherever they stand.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_RANDOM = np.random.default_rng(20240401)
_BYTE_KEYS = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
#: Keys under which A-Z and a-z are equal.
_FOLDED_KEYS = _BYTE_KEYS.copy()
_FOLDED_KEYS[65:91] = _BYTE_KEYS[97:123]
_BASE = int(_RANDOM.integers(0, 2**63, dtype=np.uint64)) * 8 + 5
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        known = np.full(max(size, SLICE_BYTES + 1), base % 2**64, np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts end to end, where each starts, and the end of the last).  Null texts are empty."""
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    _, starts, data = column.buffers()
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(starts, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def stretches(data: np.ndarray, gap: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run without gap bytes; runs also end at ``cuts``."""
    inside = ~gap[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[cuts] = True
    edge[0] = edge[-1] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    return np.flatnonzero(after & (edge | ~before)), np.flatnonzero(before & (edge | ~after))


class StretchHashes:
    """Hashes of any stretches of ``data``."""

    def __init__(self, data: np.ndarray, keys: np.ndarray = _BYTE_KEYS):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(keys[data] * _power_table(_BASE, len(data) + 1)[: len(data)], out=self._sums[1:])
        self._back = _power_table(pow(_BASE, -1, 2**64), len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._back[starts])


def word_hashes(data: np.ndarray, at: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word in order, index of each text's first word, and the number of words).

    Words are runs of bytes other than blanks and line or tab controls.  Works
    in slices that end between words, so extra memory doesn't grow with a text.
    """
    keys = _FOLDED_KEYS if fold else _BYTE_KEYS
    found, firsts, lo = [], [], 0
    while lo < len(data):
        hi = min(lo + SLICE_BYTES, len(data))
        while hi < len(data) and not _BLANK[data[hi]]:
            more = np.flatnonzero(_BLANK[data[hi : hi + SLICE_BYTES]])
            hi = hi + int(more[0]) if len(more) else min(hi + SLICE_BYTES, len(data))
        part = data[lo:hi]
        cuts = at[(at > lo) & (at < hi)] - lo
        starts, ends = stretches(part, _BLANK, cuts)
        found.append(StretchHashes(part, keys).of(starts, ends))
        firsts.append(starts + lo)
        lo = hi
    if not found:
        return np.empty(0, np.uint64), np.zeros(len(at), np.int64)
    return np.concatenate(found), np.searchsorted(np.concatenate(firsts), at)
