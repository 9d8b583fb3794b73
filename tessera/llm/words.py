"""Word positions and word hashes of Arrow text columns, computed on their bytes.

A word is a run of bytes other than the space and the controls 0x09-0x0D. The
functions work on slices of a few megabytes, so memory follows the longest text
of a batch and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_BLOCK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_powers: tuple[np.ndarray, np.ndarray] | None = None


@dataclass
class Texts:
    """Consecutive texts of one batch: ``data[bounds[i]:bounds[i + 1]]`` is text ``first + i``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts in slices of about ``max_bytes``; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, values = column.buffers()
    n = len(column)
    if n == 0:
        return
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = int(np.searchsorted(bounds, bounds[lo] + max_bytes, side="right")) - 1
        hi = min(max(hi, lo + 1), n)
        yield Texts(lo, data[bounds[lo]:bounds[hi]], bounds[lo:hi + 1] - bounds[lo])
        lo = hi


def count_by_text(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many items of ``mask`` are set in each range between neighbouring bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(mask)])[bounds])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def word_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and past-the-end byte of every word, and the index of each text's first word."""
    inside = ~_SPACE[texts.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = texts.bounds[(texts.bounds > 0) & (texts.bounds < len(texts.data))]
    begins[cuts] |= inside[cuts]
    ends[cuts - 1] |= inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, texts.bounds)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if _powers is None or len(_powers[0]) < n:
        size = max(n, _BLOCK)
        tables = []
        for base in (_BASE, _INVERSE):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers = tables[0], tables[1]
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each span's bytes; ``lower`` reads A-Z as a-z. Spans are in order."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        at = int(starts[i])
        if ends[i] - at > _BLOCK:  # hash a very long span piece by piece
            cuts = np.arange(at, int(ends[i]), _BLOCK // 2)
            pieces = span_hashes(data, cuts, np.append(cuts[1:], ends[i]), lower)
            out[i] = run_hashes(pieces, len(pieces))[0]
            i += 1
            continue
        j = max(i + 1, int(np.searchsorted(ends, at + _BLOCK, side="right")))
        end = int(ends[j - 1])
        power, inverse = _power_tables(end - at + 1)
        part = data[at:end]
        sums = np.zeros(end - at + 1, np.uint64)
        np.cumsum(((_LOWER[part] if lower else part).astype(np.uint64) + np.uint64(1)) * power[:end - at], out=sums[1:])
        s, e = starts[i:j] - at, ends[i:j] - at
        out[i:j] = (sums[e] - sums[s]) * inverse[s]
        i = j
    return mix(out)


def run_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of every run of ``k`` neighbouring words, crossing text boundaries too."""
    n = max(0, len(words) - k + 1)
    h = np.zeros(n, np.uint64)
    for i in range(k):
        h = h * _BASE + words[i:i + n]
    return mix(h)


def shingles(words: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``k`` words, and where each text's runs begin.

    A text of fewer words has one run, of all its words; one without words has none.
    """
    n_words = np.diff(first)
    counts = np.where(n_words >= k, n_words - k + 1, np.minimum(n_words, 1))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(len(counts)), counts)
    at = first[:-1][text] + np.arange(bounds[-1]) - bounds[:-1][text]
    runs = run_hashes(words, k)
    out = runs[np.minimum(at, len(runs) - 1)] if len(runs) else np.zeros(len(at), np.uint64)
    for i in np.flatnonzero((n_words > 0) & (n_words < k)):
        out[bounds[i]] = run_hashes(words[first[i]:first[i + 1]], int(n_words[i]))[0] ^ np.uint64(n_words[i])
    return out, bounds
