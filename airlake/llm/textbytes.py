"""Whole texts as flat UTF-8 byte arrays, so that tasks handle a batch of texts with numpy.

Texts are taken in chunks of bounded size. A text longer than a chunk is a chunk of its own, so
memory follows the longest single text (about forty bytes per byte) and never the batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21


def unused(name: str, columns: Iterable[str]) -> str:
    """``name``, made longer until no column is called so, whatever its case."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name

_ODD_BASE = 0x9E3779B97F4A7C15
_SHIFT = np.uint64(32)
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the ``len(column) + 1`` bounds between them; NULL is empty."""
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    column = pa.concat_arrays([column.fill_null("").cast(pa.large_string())])
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(
    data: np.ndarray, bounds: np.ndarray, limit: int = CHUNK_BYTES
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts ``first..last`` with at most ``limit`` bytes, or one longer text."""
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, last, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit depends on all bits of the input."""
    values = (values ^ (values >> _SHIFT)) * _FACTOR
    values = (values ^ (values >> _SHIFT)) * _FACTOR
    return values ^ (values >> _SHIFT)


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of an odd base and of its inverse modulo 2^64, kept between calls."""
    global _powers
    if len(_powers[0]) <= n:
        kept = []
        for base in (_ODD_BASE, pow(_ODD_BASE, -1, 1 << 64)):
            powers = np.full(n + 1, base, np.uint64)
            powers[0] = 1
            kept.append(np.multiply.accumulate(powers))
        if n > 2 * CHUNK_BYTES:
            return kept[0], kept[1]
        _powers = (kept[0], kept[1])
    return _powers


class RangeHash:
    """Hashes of any byte ranges of ``data``, each in constant time; equal bytes hash alike."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers_to(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


_codes = np.arange(256)
_UPPER = (_codes >= ord("A")) & (_codes <= ord("Z"))
_LOWER = np.where(_UPPER, _codes + 32, _codes).astype(np.uint8)
LETTER_BYTES = _UPPER | ((_codes >= ord("a")) & (_codes <= ord("z"))) | (_codes >= 0x80)
WORD_BYTES = LETTER_BYTES | ((_codes >= ord("0")) & (_codes <= ord("9")))


def lowered(data: np.ndarray) -> np.ndarray:
    """ASCII letters in lower case; all other bytes unchanged."""
    return _LOWER[data]


def words(
    data: np.ndarray, bounds: np.ndarray, inside: np.ndarray = WORD_BYTES
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and for each text bound the number of words before it.

    A word is a run of ``inside`` bytes within one text; non-ASCII characters count as letters.
    """
    member = np.zeros(len(data) + 1, bool)
    member[:-1] = inside[data]
    first = member.copy()
    first[1:] &= ~member[:-1]
    first[bounds] = member[bounds]
    last = member[:-1] & ~member[1:]
    cuts = bounds[1:][bounds[1:] > 0] - 1
    last[cuts] = member[cuts]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``starts[i] .. starts[i] + lengths[i] - 1`` of all i, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``offsets``; zero for an empty stretch."""
    sums = np.zeros((len(values) + 1,) + values.shape[1:], np.float64)
    np.cumsum(values, axis=0, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]
