"""Quality rules from how well a text compresses, with basic word statistics.

Repeated text compresses far better than prose of the same length, encoded or
random text far worse. A short text never compresses well, so the limits go by
length: each band allows a range of compressed size over plain size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from .words import Words, find_words, mix, slices

LEVEL = 3
CHUNK_BYTES = 2048

#: UTF-8 bytes from which a band holds, and the least and greatest ratio it allows.
DOCUMENT_BANDS = ((0, 0.00, 9.00), (100, 0.35, 1.25), (250, 0.32, 0.95), (500, 0.28, 0.85),
                  (2000, 0.22, 0.75), (16000, 0.18, 0.72))
CHUNK_BAND = (0.22, 0.80)
#: A text is rejected when more than this share of its chunks lies outside CHUNK_BAND.
CHUNK_SHARE = 0.4

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio",
           "odd_chunks", "base_failed", "kept")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def quality_signals(docs: DataFrame) -> DataFrame:
    """Add the signals and the verdict ``kept`` to each document.

    ``n_words`` and ``word_chars`` count words and their characters,
    ``n_symbols`` characters of ``#*$%&|<>``, ``n_dup_lines`` lines with a word
    that equal an earlier line, ``n_repeat_words`` words inside an eight-word
    window that occurs more than once in the text. ``base_failed`` marks texts
    under 20 words or with over 30 % repeated words. ``ratio`` is the compressed
    share of the whole text and ``odd_chunks`` the share of chunks outside the
    band. A null or blank text has no words and is not kept. ``docs`` needs
    ``text``; columns with the names of signals are replaced.
    """
    docs = docs.drop(*SIGNALS)
    schema = docs.schema.simpleString()[7:-1]
    return docs.mapInArrow(_measure, f"{schema},n_words:bigint,word_chars:bigint,n_symbols:bigint,"
                           "n_dup_lines:bigint,n_repeat_words:bigint,ratio:double,"
                           "odd_chunks:double,base_failed:boolean,kept:boolean")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, unchanged."""
    return quality_signals(docs).where("kept").select(docs.columns)


def _measure(batches):
    compressor = zstandard.ZstdCompressor(level=LEVEL)
    for batch in batches:
        for part in slices(batch):
            words = find_words(part.column("text"))
            n_words = np.diff(words.bounds)
            visible = (words.data & 0xC0) != 0x80
            repeated = _repeated_words(words)
            lines, ratios, odd = [], [], []
            for low, high in zip(words.offsets[:-1], words.offsets[1:]):
                text = words.data[low:high].tobytes()
                lines.append(_repeated_lines(text))
                ratios.append(_ratio(compressor, text))
                odd.append(_odd_share(compressor, text))
            failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n_words)
            sizes, ratios, odd = np.diff(words.offsets), np.array(ratios), np.array(odd)
            kept = ~failed & _inside_band(sizes, ratios) & (odd <= CHUNK_SHARE)
            yield pa.RecordBatch.from_arrays(part.columns + [pa.array(x) for x in (
                n_words, _per_text(visible & ~_SPACE[words.data], words),
                _per_text(_SYMBOL[words.data], words), np.array(lines, np.int64), repeated,
                ratios, odd, failed, kept)], [*part.schema.names, *SIGNALS])


def _per_text(marked: np.ndarray, words: Words) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(marked, dtype=np.int64))[words.offsets])


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def _repeated_words(words: Words) -> np.ndarray:
    """Words of each text covered by windows that occur twice or more in that text."""
    at, hashes = words.windows(REPEAT_WINDOW)
    owner = words.owners()
    keys = hashes ^ mix(owner[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    steps = np.zeros(len(owner) + 1, np.int64)
    steps[at[repeated]] += 1
    steps[at[repeated] + REPEAT_WINDOW] -= 1
    covered = np.cumsum(steps)[:-1] > 0
    return np.diff(np.append(0, np.cumsum(covered))[words.bounds])


def _ratio(compressor: zstandard.ZstdCompressor, text: bytes) -> float:
    return len(compressor.compress(text)) / len(text) if text else 1.0


def _odd_share(compressor: zstandard.ZstdCompressor, text: bytes) -> float:
    """Share of chunks outside the band; texts under one chunk have none.

    The last chunk ends with the text and may overlap the one before.
    """
    starts = [*range(0, len(text) - CHUNK_BYTES + 1, CHUNK_BYTES)]
    if starts and len(text) % CHUNK_BYTES:
        starts.append(len(text) - CHUNK_BYTES)
    ratios = [_ratio(compressor, text[at:at + CHUNK_BYTES]) for at in starts]
    odd = sum(not CHUNK_BAND[0] <= ratio <= CHUNK_BAND[1] for ratio in ratios)
    return odd / len(ratios) if ratios else 0.0


def _inside_band(sizes: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    starts, least, most = np.array(DOCUMENT_BANDS).T
    band = np.searchsorted(starts, sizes, side="right") - 1
    return (least[band] <= ratios) & (ratios <= most[band])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics and quality verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return quality_signals(docs).drop("text")
