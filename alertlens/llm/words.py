"""Words and word windows of whole Arrow text columns, as NumPy arrays.

Everything here works on the UTF-8 bytes of many texts at once, so tasks need
no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The bytes that separate words: space, and tab to carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True

_BLOCK_BYTES = 1 << 20
_RNG = np.random.default_rng(20240501)
_BYTE_CODES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """The words of a column of texts, in order."""

    data: np.ndarray  #: bytes of all texts
    starts: np.ndarray  #: first byte of each word
    ends: np.ndarray  #: byte after each word
    first: np.ndarray  #: index of each text's first word, with the total at the end


class Breaks(NamedTuple):
    """Between which neighbouring bytes a word ends: by kinds of bytes, below 16."""

    kinds: np.ndarray  #: the kind of each byte
    between: np.ndarray  #: for 16 * kind + next kind


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offset of each text in them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_string())
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def byte_slices(texts: pa.Array, most_bytes: int = 2 << 20) -> Iterator[slice]:
    """Cut a column of texts into slices of at most so many bytes, or one text."""
    _, offsets = text_bytes(texts)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most_bytes, side="right")) - 1)
        yield slice(i, j)
        i = j


def split_words(texts: pa.Array | pa.ChunkedArray, separators: np.ndarray = WHITE_SPACE, breaks: Breaks | None = None) -> Words:
    """Find the words: runs of bytes that aren't separators, each within one text and without a break."""
    data, offsets = text_bytes(texts)
    inside = ~separators[data]
    begins, stops = inside.copy(), inside.copy()
    apart = ~(inside[:-1] & inside[1:])
    if breaks is not None:
        kinds = breaks.kinds[data]
        apart |= breaks.between[kinds[:-1] * np.uint8(16) + kinds[1:]]
    begins[1:] &= apart
    stops[:-1] &= apart
    edges = offsets[:-1][offsets[1:] > offsets[:-1]]
    begins[edges] = inside[edges]
    stops[edges[1:] - 1] = inside[edges[1:] - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every process."""
    data, starts, ends, _ = words
    out = np.empty(len(starts), np.uint64)
    powers, inverses = _powers(_BASE, _BLOCK_BYTES), _powers(_BASE_INVERSE, _BLOCK_BYTES)
    i = 0
    while i < len(starts):
        # As many words as fit in a block, at least one.
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK_BYTES, side="right")))
        a, b = int(starts[i]), int(ends[j - 1])
        if b - a > len(powers):
            powers, inverses = _powers(_BASE, b - a), _powers(_BASE_INVERSE, b - a)
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data[a:b]] * powers[: b - a], out=sums[1:])
        at = starts[i:j] - a
        out[i:j] = (sums[ends[i:j] - a] - sums[at]) * inverses[at]
        i = j
    return mix(out)


def window_hashes(hashes: np.ndarray, length: int, base: int = 0xC2B2AE3D27D4EB4F) -> np.ndarray:
    """Hash each run of ``length`` consecutive word hashes; windows that begin too late hold junk.

    Hashes of runs of 1, 2, 4, ... words are joined to the wanted length, so
    the work grows with the logarithm of the length.
    """
    power, done, size = base, 0, 1
    total, run = np.zeros(len(hashes), np.uint64), hashes
    while size <= length:
        if length & size:
            total = total * np.uint64(power) + _shifted(run, done)
            done += size
        run = run * np.uint64(power) + _shifted(run, size)
        power, size = power * power % (1 << 64), size * 2
    return mix(total)


def _shifted(x: np.ndarray, by: int) -> np.ndarray:
    out = np.zeros_like(x)
    if by < len(x):
        out[: len(x) - by] = x[by:]
    return out


def window_starts(first: np.ndarray, length: int) -> np.ndarray:
    """For each word, whether a window of ``length`` words of the same text begins there."""
    counts = np.diff(first)
    left = np.repeat(first[1:], counts) - np.arange(first[-1])
    return left >= length


def texts_of(words: Words) -> pa.Array:
    """The words themselves, as an Arrow column of byte strings."""
    keep = np.zeros(len(words.data) + 1, np.int8)
    keep[words.starts] += 1
    keep[words.ends] -= 1
    data = words.data[np.cumsum(keep[:-1], dtype=np.int8).astype(bool)]
    offsets = np.concatenate([[0], np.cumsum(words.ends - words.starts)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(words.starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
