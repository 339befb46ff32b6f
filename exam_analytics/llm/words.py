"""Vectorised word windows over Arrow string columns.

A word is a maximal run of characters other than the six ASCII white-space
characters. Words and windows of words are compared by 64-bit hashes, which
are equal on every executor and every run. Two different windows share a hash
with a chance of about 2**-64.

The functions work on slices of a record batch that hold a bounded number of
bytes, so that memory follows the longest single text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240115)).integers(
    1, 2**63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """The words of some texts, in order.

    ``hashes`` has one entry per word, ``starts`` and ``ends`` its byte range in
    ``data``; the words of text ``i`` are ``bounds[i]:bounds[i + 1]`` and its
    bytes ``offsets[i]:offsets[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    def owners(self) -> np.ndarray:
        """The text index of every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``length`` words inside one text."""
        count = len(self.hashes) - length + 1
        if count <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        inside = np.ones(count, dtype=bool)
        for back in range(1, length):
            edges = self.bounds[1:-1] - back
            inside[edges[(edges >= 0) & (edges < count)]] = False
        return np.flatnonzero(inside), window_hashes(self.hashes, length)[inside]


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` neighbours, built by doubling shorter runs."""
    size, runs, done, total = 1, hashes, 0, None
    count = len(hashes) - length + 1
    while True:
        if length & size:
            part = runs[done:done + count]
            total = part.copy() if total is None else mix(total * _STEP + part)
            done += size
        size *= 2
        if size > length:
            return total
        half = size // 2
        runs = mix(runs[:len(runs) - half] * _STEP + runs[half:])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its texts; null counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, lower: bool = False, trim: bytes = b"",
               latin: bool = False) -> Words:
    """Words of every text.

    ``lower`` compares A-Z as a-z, ``latin`` also letters like É as é. Up to two
    characters of ``trim`` at the start and four at the end of a word are left
    out, but never the whole word.
    """
    data, offsets = text_bytes(texts)
    wordy = ~_SPACE[data]
    opens = wordy.copy()
    opens[1:] &= ~wordy[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    opens[edges] = wordy[edges]
    closes = wordy.copy()
    closes[:-1] &= ~wordy[1:]
    lasts = offsets[1:][np.diff(offsets) > 0] - 1
    closes[lasts] = wordy[lasts]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if trim:
        marks = np.zeros(256, bool)
        marks[list(trim)] = True
        for _ in range(2):
            starts = starts + (marks[data[starts]] & (ends - starts > 1))
        for _ in range(4):
            ends = ends - (marks[data[ends - 1]] & (ends - starts > 1))
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets),
                 _word_hashes(_small_latin(data) if latin else data, starts, ends,
                              _LOWER_CODES if lower else _BYTE_CODES))


def _small_latin(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with U+00C0 to U+00DE in lower case."""
    small = data.copy()
    large = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    small[1:][large] += np.uint8(32)
    return small


def _word_hashes(data, starts, ends, codes) -> np.ndarray:
    """Hash each word from its length and its bytes, eight positions of all words at a time."""
    lengths = ends - starts
    hashes = mix(lengths.astype(np.uint64) * _STEP)
    live, at = np.arange(len(starts)), 0
    while len(live):
        hashes[live] = hashes[live] * _STEP + codes[data[starts[live] + at]]
        at += 1
        if at >= 24:
            break
        live = live[lengths[live] > at]
    else:
        return mix(hashes)
    for word in live[lengths[live] > at]:
        tail = codes[data[starts[word] + at:ends[word]]]
        places = mix(np.arange(1, len(tail) + 1, dtype=np.uint64)) | np.uint64(1)
        hashes[word:word + 1] = (hashes[word:word + 1] * _STEP
                                 + mix(tail * places).sum(dtype=np.uint64, keepdims=True))
    return mix(hashes)


def slices(batch: pa.RecordBatch, column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` text bytes, or one longer text."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last
