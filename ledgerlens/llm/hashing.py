"""Word and window hashes of whole Arrow text columns, computed with NumPy.

The functions work on the UTF-8 bytes of a column at once, so tasks pay no
Python cost per word. Hashes are 64 bits wide and equal on every machine and
in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
SLICE_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value over the whole word."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(32)
    v *= np.uint64(0xD6E8FEB86659FD93)
    v ^= v >> np.uint64(32)
    v *= np.uint64(0xD6E8FEB86659FD93)
    v ^= v >> np.uint64(32)
    return v


def powers(base: np.uint64, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count`` - 1, modulo 2**64."""
    factors = np.full(count, base, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
LOWER_CODE = _BYTE_CODE.copy()
LOWER_CODE[65:91] = _BYTE_CODE[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
#: Bytes of letters and digits (all beyond ASCII count as letters), and those of other signs.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", dtype=np.uint8)] = True
LETTERS[128:] = True
SIGNS = ~LETTERS & ~_IS_SPACE
_WORD_BASE = np.uint64(0xC2B2AE3D27D4EB4F)
_PLACE = mix(np.arange(11, 75, dtype=np.uint64) * _ODD) | np.uint64(1)


@dataclass
class Words:
    """Hashed runs of some texts: ``codes[bounds[i]:bounds[i + 1]]`` are text i's."""

    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the bounds of each text; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    binary = pa.types.is_binary(column.type)
    column = column.cast(pa.large_binary() if binary else pa.large_string()).fill_null(b"" if binary else "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(bounds: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of whole texts of about ``size`` bytes, so that scratch arrays stay small."""
    first, count = 0, len(bounds) - 1
    while first < count:
        last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        last = min(max(last, first + 1), count)
        yield first, last
        first = last


def gathered(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The strings ``data[start:end]`` as an Arrow column; they may overlap and come in any order."""
    lengths = ends - starts
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    taken = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)]
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(taken))]
    return pa.Array.from_buffers(pa.large_string(), len(lengths), buffers).cast(pa.string())


def runs_of(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray, codes: np.ndarray = _BYTE_CODE) -> Words:
    """Hash every longest run of the bytes marked ``inside``; runs end where a text ends."""
    n_texts = len(bounds) - 1
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(n_texts + 1, np.int64), starts, ends)
    lengths = ends - starts
    firsts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    terms = codes[data[inside]]
    terms *= powers(_WORD_BASE, int(lengths.max()))[place]
    return Words(mix(np.add.reduceat(terms, firsts)), np.searchsorted(starts, bounds), starts, ends)


def words_of(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> Words:
    """Hash every word (run of bytes other than ASCII white space) of every text.

    With ``lower``, A-Z count as a-z.
    """
    return runs_of(data, bounds, ~_IS_SPACE[data], LOWER_CODE if lower else _BYTE_CODE)


def lines_of(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Hash every non-empty line of every text."""
    return runs_of(data, bounds, data != 0x0A)


def windows_of(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` neighbouring word codes, in order."""
    count = len(codes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total += codes[k : k + count] * _PLACE[k]
    return mix(total)


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingles of ``size`` words.

    A text with fewer words has its whole sequence as its one shingle, and a
    text without words has none.
    """
    grams = windows_of(words.codes, size)
    for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if last - first >= size:
            own = np.sort(grams[first : last - size + 1])
            keep = np.empty(len(own), dtype=bool)
            keep[0] = True
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            yield own[keep]
        else:
            yield windows_of(words.codes[first:last], last - first) if last > first else grams[:0]
