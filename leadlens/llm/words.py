"""Vectorised word hashing over Arrow text columns.

A text column arrives from Spark as one byte buffer plus offsets. The helpers
here find the words of every text in that buffer with array operations and give
each word a 64-bit hash, without creating a Python string per word. Texts are
handled in slices of bounded size, so memory does not grow with the partition;
a text longer than the slice size forms a slice of its own.

Word hashes are polynomial prefix sums modulo 2**64 over a random value per
byte, followed by a bit mixer: equal words hash alike in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 512 << 10
_BASE = 0x9E3779B97F4A7C13  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z hash like a-z

# True for bytes that belong to a word. Bytes from 0x80 on are parts of
# non-ASCII characters.
NON_SPACE = np.ones(256, bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def text_slices(column: pa.Array | pa.ChunkedArray,
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets of n + 1) for runs of rows of about ``max_bytes``; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + max_bytes, "right")) - 1)
        yield row, raw[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values, so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and their inverses."""
    inverse = pow(_BASE, -1, 2**64)
    out = []
    for base in (_BASE, inverse):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def word_spans(raw: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and n + 1 offsets of each text's words; words never span two texts."""
    inside = word_bytes[raw]
    change = np.empty(len(raw) + 1, bool)
    if len(raw):
        change[0], change[-1] = inside[0], inside[-1]
        np.not_equal(inside[1:], inside[:-1], out=change[1:-1])
    else:
        change[:] = False
    edges = np.flatnonzero(change)
    starts, ends = edges[::2], edges[1::2]
    # Two texts that touch with word bytes on both sides make one run: cut it there.
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    cuts = cuts[inside[cuts] & inside[cuts - 1]]
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes between each start and end, A-Z read as a-z."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    power, inverse = powers(1 << max(16, int(len(raw)).bit_length()))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * power[:len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def words_of(raw: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = ALPHANUMERIC) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a slice and n + 1 offsets of each text's words."""
    starts, ends, bounds = word_spans(raw, offsets, word_bytes)
    return span_hashes(raw, starts, ends), bounds


def run_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive values; runs may cross texts, callers keep those that don't."""
    n = max(0, len(values) - size + 1)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(0x100000001B3) + values[k:k + n])
    return out


def stretch_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash of the values between each start and stop; stretches may overlap and differ in length."""
    power, inverse = powers(1 << max(16, len(values).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * power[:len(values)])])
    return mix((sums[stops] - sums[starts]) * inverse[starts] + (stops - starts).astype(np.uint64))


def group_ids(bounds: np.ndarray) -> np.ndarray:
    """For n + 1 bounds, the group number of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


_DOC_BITS = np.uint64(16)


def distinct_runs(values: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct run hashes of each text and n + 1 offsets of them.

    A text with 1 to ``size`` - 1 values has one run, the whole sequence; one
    without values has none. Hashes keep their upper 48 bits, which leaves room to
    sort them together with the text's number.
    """
    counts = np.diff(bounds)
    runs = run_hashes(values, size)
    doc = group_ids(bounds)
    whole = doc[:len(runs)] == doc[size - 1:] if len(runs) else np.zeros(0, bool)
    docs, hashes = [doc[:len(runs)][whole]], [runs[whole]]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            out = np.full(len(short), n, np.uint64)
            for k in range(n):
                out = mix(out * np.uint64(0x100000001B3) + values[bounds[short] + k])
            docs.append(short)
            hashes.append(out)
    docs, hashes = np.concatenate(docs), np.concatenate(hashes)
    found, offsets = [], [np.zeros(1, np.int64)]
    # Only a slice of very short texts has more than one round.
    for first in range(0, len(counts), 1 << int(_DOC_BITS)):
        last = min(first + (1 << int(_DOC_BITS)), len(counts))
        inside = slice(None) if last - first == len(counts) else (docs >= first) & (docs < last)
        number = (docs[inside] - first).astype(np.uint64) << (np.uint64(64) - _DOC_BITS)
        both = np.sort(number | hashes[inside] >> _DOC_BITS)
        if len(both):
            both = both[np.concatenate([[True], both[1:] != both[:-1]])]
        starts = np.arange(1, last - first, dtype=np.uint64) << (np.uint64(64) - _DOC_BITS)
        offsets.append(offsets[-1][-1] + np.append(np.searchsorted(both, starts), len(both)))
        found.append(both << _DOC_BITS)
    return np.concatenate(found) if found else hashes, np.concatenate(offsets)
