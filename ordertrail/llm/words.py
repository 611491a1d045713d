"""Words of many texts at once, as 64-bit hashes in numpy arrays.

There are two kinds of words.  ``SPACED`` ones are runs of bytes other than
ASCII white space (space, tab, line feed, vertical tab, form feed, carriage
return).  ``ALPHANUMERIC`` ones are runs of ASCII letters and digits and of
all characters beyond ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.array([i > 127 or chr(i).isalnum() for i in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
# Odd constants with well-mixed bits (from the golden ratio and common hash finalisers).
_GOLDEN, _MIX1, _MIX2 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53))


def byte_slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``most`` bytes in each; a longer text is a slice of its own."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
        part = np.cumsum(lengths, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(lengths)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after the other, and each text's first byte in them (plus the end).

    ``texts`` may have any Arrow string type; a NULL text is empty.
    """
    texts = pc.fill_null(texts.cast(pa.string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)
    return raw, offsets - offsets[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = x ^ (x >> np.uint64(33))
    x *= _MIX1
    x ^= x >> np.uint64(33)
    x *= _MIX2
    x ^= x >> np.uint64(33)
    return x


def word_hashes(texts: pa.Array, lower: bool = False, kind: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, text after text, and each text's first index in them (plus the end).

    With ``lower``, A-Z count as a-z.  A NULL text has no words.
    """
    raw, offsets = text_bytes(texts)
    n = len(raw)
    padded = np.zeros(n + 8, np.uint8)
    padded[:n] = _LOWER[raw] if lower else raw
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = kind[raw]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < n)]  # words end where a text does
    starts[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    left = ends - starts
    eights = np.ndarray((n + 1,), "<u8", padded, strides=(1,))
    hashes = mixed(left.astype(np.uint64) * _GOLDEN ^ (eights[starts] & _MASKS[np.minimum(left, 8)]))
    longer = np.flatnonzero(left > 8)
    at, left = starts[longer] + 8, left[longer] - 8
    while len(longer):
        hashes[longer] = mixed(hashes[longer] ^ (eights[at] & _MASKS[np.minimum(left, 8)]))
        on = left > 8
        longer, at, left = longer[on], at[on] + 8, left[on] - 8
    return hashes, np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words (also of those across texts)."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    found = np.zeros(n, np.uint64)
    for j in range(length):
        found *= _GOLDEN
        found += words[j:j + n]
    return mixed(found)
