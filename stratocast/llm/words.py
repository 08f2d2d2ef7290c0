"""Words of Arrow text columns as NumPy arrays: positions, hashes and window hashes.

The texts are never turned into Python strings. A word class is a table over byte
values, which is enough for classes that treat all non-ASCII characters alike, because
every byte of such a character is 128 or more in UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone and whole.
CHUNK_BYTES = 1 << 18

_SEEDS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_WORD_BASES = (0x5851F42D4C957F2D, 0x2545F4914F6CDD1D)
_WINDOW_BASES = (0x369DEA0F31A53F85, 0xAF251AF3B0F025B5)


class Words(NamedTuple):
    """Words of several texts in order.

    ``start`` and ``stop`` are byte offsets into the chunk, ``hash`` identifies a word,
    and the words of text ``i`` are ``first[i]`` up to ``first[i + 1]``.
    """

    start: np.ndarray
    stop: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def white_space_separated() -> np.ndarray:
    """Word class: everything but spaces, tabs and line ends; bytes stay as they are."""
    table = np.arange(256, dtype=np.uint8)
    table[[0x20, *range(0x09, 0x0E)]] = 0
    table[0] = 0x20  # a zero byte belongs to words; a space never does
    return table


def lower_case_letters_and_digits() -> np.ndarray:
    """Word class: ASCII letters in lower case, digits, and all non-ASCII characters."""
    table = np.zeros(256, np.uint8)
    table[0x30:0x3A] = np.arange(0x30, 0x3A)
    table[0x61:0x7B] = table[0x41:0x5B] = np.arange(0x61, 0x7B)
    table[0x80:] = np.arange(0x80, 0x100)
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(seed: int) -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(seed))


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets of each text) for runs of rows of bounded size.

    Null texts count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        end = min(end, len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class WordReader:
    """Splits chunks into words and hashes them; ``seed`` 0 or 1 picks one of two hashes.

    Make it inside a task: it keeps tables as long as the longest chunk it has seen.
    """

    def __init__(self, table: np.ndarray, seed: int = 0):
        self.table = table
        self.values = _byte_values(_SEEDS[seed])
        self.word_base = _WORD_BASES[seed]
        self.powers: dict[int, np.ndarray] = {}

    def _powers(self, base: int, n: int) -> np.ndarray:
        """base ** 0 up to base ** (n - 1), modulo 2 ** 64."""
        if base not in self.powers or len(self.powers[base]) < n:
            powers = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
            powers[0] = 1
            self.powers[base] = np.multiply.accumulate(powers)
        return self.powers[base][:n]

    def _range_hashes(self, values: np.ndarray, start: np.ndarray, stop: np.ndarray, base: int) -> np.ndarray:
        """Polynomial hash of values[start:stop] for each range, independent of its place."""
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers(base, len(values)), out=sums[1:])
        inverse = pow(base, -1, 1 << 64)
        return mix((sums[stop] - sums[start]) * self._powers(inverse, len(values) + 1)[start])

    def words(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        """The words of a chunk's texts."""
        mapped = self.table[data]
        inside = mapped != 0
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        between = offsets[1:-1]
        between = between[(between > 0) & (between < len(data))]
        begins[between] = inside[between]
        ends[between - 1] = inside[between - 1]
        start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        hashes = self._range_hashes(self.values[mapped], start, stop, self.word_base)
        return Words(start, stop, hashes, np.searchsorted(start, offsets))

    def windows(self, words: Words, length: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(index of the first word, hash) of every window of ``length`` words of one text.

        ``seed`` picks one of two independent hashes of the words' hashes.
        """
        at = np.arange(len(words.hash))
        at = at[np.repeat(words.first[1:], np.diff(words.first)) - at >= length]
        return at, self._range_hashes(words.hash, at, at + length, _WINDOW_BASES[seed])
