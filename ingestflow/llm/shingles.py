"""Word shingles of text columns as 64-bit hashes, many texts at a time with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
_ODD = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.RandomState(20_011)
# A random value per byte; A-Z share those of a-z.
_BYTE = _random.randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0xD6E8FEB86659FD93)
_BASE_INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 2**64))


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) over runs of whole texts of about ``chunk_bytes``; NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    start = 0
    while start < n:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + chunk_bytes, side="right")) - 1)
        yield start, end, data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, A-Z lower-cased, and the number of words in each text."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    inner = ~_SPACE[data]
    cuts = np.zeros(n + 1, dtype=bool)
    cuts[offsets] = True
    starts = np.flatnonzero(inner & (cuts[:-1] | ~np.concatenate(([False], inner[:-1]))))
    ends = np.flatnonzero(inner & (cuts[1:] | ~np.concatenate((inner[1:], [False])))) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * _powers(_BASE, n), out=sums[1:])
    words = mixed((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, n)[starts])
    return words, np.diff(np.searchsorted(starts, offsets))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole sequence as one shingle; one without words has none.
    """
    words, counts = word_hashes(data, offsets)
    total = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for k in range(width):
        total = total * _ODD + words[k : k + len(total)]
    total = mixed(total)
    sets, at = [], 0
    for n in counts.tolist():
        if n >= width:
            sets.append(np.unique(total[at : at + n - width + 1]))
        elif n:
            short = np.uint64(n)
            with np.errstate(over="ignore"):
                for w in words[at : at + n]:
                    short = short * _ODD + w
            sets.append(mixed(np.array([short], dtype=np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
        at += n
    return sets
