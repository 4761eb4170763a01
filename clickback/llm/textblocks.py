"""Texts of an Arrow batch as one byte array, with vectorised word bounds and range hashes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"

_is_space = np.zeros(256, bool)
_is_space[list(WHITE_SPACE)] = True
_byte_codes = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


def _power(base: np.uint64, name: str, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    if name not in _powers or len(_powers[name]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class RangeHashes:
    """Hashes of any ranges of a symbol sequence, each in constant time from prefix sums."""

    def __init__(self, symbols: np.ndarray):
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * _power(_BASE, "up", len(symbols)), out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * _power(_INVERSE, "down", len(self.sums))[start])

    def windows(self, width: int) -> np.ndarray:
        """Hash of the `width` symbols from each position on that has so many."""
        n = len(self.sums) - width
        if n <= 0:
            return np.empty(0, np.uint64)
        return mixed((self.sums[width:] - self.sums[:n]) * _power(_INVERSE, "down", n))


class TextBlock:
    """Whole texts, null as empty: `data` holds their UTF-8 bytes, row i from bounds[i] to bounds[i + 1]."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string()).fill_null("")
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        self.data = data[bounds[0]:bounds[-1]]
        self.bounds = bounds - bounds[0]
        self.rows = len(texts)

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of each maximal stretch of the marked bytes within a row."""
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = self.bounds[1:-1]
        edges = edges[(edges > 0) & (edges < len(inside))]
        starts[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    @cached_property
    def _word_edges(self) -> tuple[np.ndarray, np.ndarray]:
        return self.spans(~_is_space[self.data])

    @property
    def word_start(self) -> np.ndarray:
        """First byte of each maximal run without ASCII white space."""
        return self._word_edges[0]

    @property
    def word_end(self) -> np.ndarray:
        return self._word_edges[1]

    @cached_property
    def first_word(self) -> np.ndarray:
        """Row i has the words first_word[i] to first_word[i + 1]."""
        return np.searchsorted(self.word_start, self.bounds)

    @cached_property
    def word_row(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.first_word))

    def byte_symbols(self) -> np.ndarray:
        return _byte_codes[self.data]

    def word_symbols(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash for each word; `lower` treats A-Z as a-z."""
        return self.hashes_of(self.word_start, self.word_end, self.lower_data if lower else self.data)

    @cached_property
    def lower_data(self) -> np.ndarray:
        """The bytes with A-Z as a-z."""
        return np.where((self.data >= 65) & (self.data <= 90), self.data + np.uint8(32), self.data)

    @staticmethod
    def hashes_of(start: np.ndarray, end: np.ndarray, data: np.ndarray) -> np.ndarray:
        return RangeHashes(_byte_codes[data]).of(start, end)

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array over each row."""
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Slices of the batches with about BLOCK_BYTES of text each, so memory stays bounded; a longer text comes alone."""
    for batch in batches:
        lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64)
        ends = np.cumsum(lengths)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, side="right")))
            part = batch.slice(start, stop - start)
            yield part, TextBlock(part.column(column))
            start = stop
