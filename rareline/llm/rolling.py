"""Rolling hashes and content-chosen anchors over long symbol sequences.

A batch of texts is one array of symbols (bytes, or hashes of words). The hash
of any run of symbols comes from two prefix sums, so all runs of a length cost
a few array operations. ``anchors`` picks, for every window, the run inside it
with the smallest hash. Equal windows therefore pick the same run at the same
offset wherever they stand, and comparing what surrounds equal anchors finds
every repeated window without listing all windows.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POSITION_BITS = 24
#: Longest symbol array one call may hold (positions share a word with hashes).
MAX_SYMBOLS = 1 << _POSITION_BITS
_STRETCH = 1 << 20


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _room(n: int) -> int:
    return 1 << max(12, int(n).bit_length())


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scrambles 64-bit values so that every output bit depends on all input bits."""
    x = x + np.uint64((seed * 0xD1342543DE82EF95 + _BASE) % (1 << 64))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64), 7)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``run_hashes`` takes the hash of any run."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(_BASE, _room(len(values)))[: len(values)], out=out[1:])
    return out


def byte_sums(data: np.ndarray) -> np.ndarray:
    return prefix_sums(_BYTE_VALUES[data])


def run_hashes(sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice, seed: int = 0) -> np.ndarray:
    """Hashes of the runs [start, end); equal runs have equal hashes."""
    inverse = _powers(_INVERSE, _room(len(sums)))
    raw = (sums[end] - sums[start]) * inverse[: len(sums)][start]
    return mix(raw, seed)


def words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words: maximal runs without ASCII white space."""
    codes = np.frombuffer(data, dtype=np.uint8)
    inside = np.zeros(len(codes) + 2, dtype=np.int8)
    inside[1:-1] = (codes != 32) & ((codes < 9) | (codes > 13))
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(data: bytes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash per word, computed over stretches of ``_STRETCH`` bytes or one word."""
    codes = np.frombuffer(data, dtype=np.uint8)
    out = np.zeros(len(start), dtype=np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + _STRETCH, side="right")))
        low = start[i]
        out[i:j] = run_hashes(byte_sums(codes[low : end[j - 1]]), start[i:j] - low, end[i:j] - low)
        i = j
    return out


def anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` consecutive hashes, the place of its
    smallest hash (the first of equals)."""
    if len(hashes) < width:
        return np.zeros(0, dtype=np.int64)
    if len(hashes) > MAX_SYMBOLS:
        cut = MAX_SYMBOLS // 2
        return np.concatenate([anchors(hashes[: cut + width - 1], width), anchors(hashes[cut:], width) + cut])
    low = np.uint64(MAX_SYMBOLS - 1)
    least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    return (least & low).astype(np.int64)
