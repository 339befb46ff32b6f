"""Packing of tokenised documents into training sequences.

Each task keeps a fixed number of sequences open. A piece goes into the open
sequence it fills best. If none has room, the fullest is topped up with the
start of the piece and closed, so a full sequence has no padding. What is open
when a task ends is merged, first inside the task, then among neighbouring
tasks; one sequence in MERGED_TASKS tasks may stay short.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .scratch import store
from .words import find_words, slices

OPEN_SEQUENCES = 64
MERGED_TASKS = 256
END_OF_TEXT = 2
CACHED_WORDS = 1_000_000
WORDS_AT_ONCE = 1000
SEPARATOR = b"<|endoftext|>"
DIGIT = b"0"

_FIELDS = (("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()),
           ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
           ("closed", pa.bool_()), ("task", pa.int64()))
_SCHEMA = ("doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
           "offset bigint, closed boolean, task bigint")


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 4096,
                   end_id: int = END_OF_TEXT) -> DataFrame:
    """Cut tokenised documents into pieces and lay them into sequences of ``length`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; a null text is empty. Every document
    ends with ``end_id``. The tokenizer must drop white space, as word-level BPE
    with word ends does. Returns one row per piece: ``doc_id``, ``start`` (tokens
    of the document before it), ``length``, ``ids`` (little-endian 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Rows with equal ids are packed as documents of their own.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text("utf-8"))
    packed = store(docs.select("doc_id", "text").mapInArrow(
        _pack_task(model, length, end_id), _SCHEMA), "packed")
    merged = packed.where("not closed").groupBy(
        F.floor(F.col("task") / MERGED_TASKS).alias("tasks")).applyInArrow(
        lambda key, group: _merge(key[0].as_py(), group, length), _SCHEMA)
    return packed.where("closed").unionByName(merged).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"), "ids",
        "doc_tokens", "sequence_id", "offset")


class WordEncoder:
    """Token ids of texts, remembered by word.

    The words lie in arrays, ordered by a 64-bit hash, as a million of them would take
    several times the memory in a dictionary.
    """

    def __init__(self, model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(model)
        self.separator = self.tokenizer.token_to_id(SEPARATOR.decode())
        self.digit = self.tokenizer.encode(DIGIT.decode(), add_special_tokens=False).ids[0]
        self.hashes = np.empty(0, np.uint64)
        self.starts = np.empty(0, np.int64)  # of each word's tokens in ids
        self.sizes = np.empty(0, np.int64)
        self.used = np.empty(0, bool)
        self.ids = np.empty(0, "<u4")

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; a null text has none."""
        if len(self.hashes) > CACHED_WORDS:
            self._forget()
        words = find_words(texts)
        hashes, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        fresh = ~np.isin(hashes, self.hashes, assume_unique=True)
        if fresh.any():
            places = zip(words.starts[first[fresh]].tolist(), words.ends[first[fresh]].tolist())
            self._learn(hashes[fresh], [words.data[a:b].tobytes() for a, b in places])
        at = np.searchsorted(self.hashes, hashes)
        self.used[at] = True
        sizes = self.sizes[at][which]
        ids = self.ids[_ranges(self.starts[at][which], sizes)]
        bounds = np.concatenate([[0], np.cumsum(sizes)])[words.bounds].tolist()
        return [ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]

    def _forget(self) -> None:
        """Drop the words that have not come up since the last time."""
        keep = self.used
        self.ids = self.ids[_ranges(self.starts[keep], self.sizes[keep])]
        self.hashes, self.sizes = self.hashes[keep], self.sizes[keep]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.used = np.zeros(len(self.hashes), bool)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Encode new words, given with their hashes in ascending order."""
        starts, sizes = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        found, end = [self.ids], len(self.ids)
        digits = np.array([DIGIT in word for word in words])
        for kind, between, token in ((digits, SEPARATOR, self.separator),
                                     (~digits, b" " + DIGIT + b" ", self.digit)):
            kind = np.flatnonzero(kind)
            for first in range(0, len(kind), WORDS_AT_ONCE):
                some = kind[first:first + WORDS_AT_ONCE]
                ids, sizes[some] = self._tokenize([words[i] for i in some], between, token)
                starts[some] = end + np.cumsum(sizes[some]) - sizes[some]
                found.append(ids)
                end += len(ids)
        self.ids = np.concatenate(found)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts = np.insert(self.starts, at, starts)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.used = np.insert(self.used, at, True)

    def _tokenize(self, words: list[bytes], between: bytes,
                  token: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words and their number in each, from one text of them.

        A ``token`` between the words tells them apart. A lone digit takes less time
        than a special token, but cannot part words that hold this digit.
        """
        ids = np.array(self.tokenizer.encode_batch_fast(
            [between.join(words).decode()], add_special_tokens=False)[0].ids, "<u4")
        cuts = np.flatnonzero(ids == token)
        if len(cuts) == len(words) - 1:
            return np.delete(ids, cuts), np.diff(cuts, prepend=-1, append=len(ids)) - 1
        # A word holds the token itself.
        found = [x.ids for x in self.tokenizer.encode_batch_fast(
            [word.decode() for word in words], add_special_tokens=False)]
        return np.array(sum(found, []), "<u4"), np.array([len(x) for x in found])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all runs of ``sizes`` that begin at ``starts``, one run after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@lru_cache(maxsize=1)
def word_encoder(model: str) -> WordEncoder:
    return WordEncoder(model)


class Packer:
    """Best-fit packing with a bounded number of open sequences."""

    def __init__(self, length: int, first_id: int, task: int):
        self.length, self.next_id, self.task = length, first_id, task
        self.open: list[tuple[int, int]] = []  # (free tokens, sequence), sorted
        self.pieces: dict[int, list[tuple]] = {}
        self.done: list[tuple] = []

    def add(self, doc_id: int | None, start: int, ids: bytes, total: int) -> None:
        """Lay the tokens of one document, or of a part of it, into sequences."""
        while ids:
            size = len(ids) // 4
            at = bisect_left(self.open, (min(size, self.length), -1))
            if at == len(self.open):
                if size < self.length and len(self.open) >= OPEN_SEQUENCES:
                    at = 0
                else:
                    insort(self.open, (self.length, self.next_id))
                    self.pieces[self.next_id] = []
                    self.next_id += 1
                    at = len(self.open) - 1
            free, sequence = self.open.pop(at)
            now = min(free, size)
            self.pieces[sequence].append(
                (doc_id, start, ids[:4 * now], total, sequence, self.length - free))
            if free > now:
                insort(self.open, (free - now, sequence))
            else:
                self.done += [(*p, True, self.task) for p in self.pieces.pop(sequence)]
            ids, start = ids[4 * now:], start + now

    def merge(self) -> None:
        """Empty the emptiest open sequences into the fullest until one is left."""
        while len(self.open) > 1:
            _, emptiest = self.open.pop()
            for doc_id, start, ids, total, _, _ in self.pieces.pop(emptiest):
                while ids:
                    free, sequence = self.open.pop(0) if self.open else (self.length, emptiest)
                    now = min(free, len(ids) // 4)
                    self.pieces.setdefault(sequence, []).append(
                        (doc_id, start, ids[:4 * now], total, sequence, self.length - free))
                    if free > now:
                        insort(self.open, (free - now, sequence))
                    else:
                        self.done += [(*p, True, self.task) for p in self.pieces.pop(sequence)]
                    ids, start = ids[4 * now:], start + now

    def take(self, last: bool = False) -> pa.RecordBatch:
        """Pieces of the sequences closed so far, and at the end those still open."""
        rows, self.done = self.done, []
        if last:
            rows += [(*p, False, self.task) for some in self.pieces.values() for p in some]
        columns = zip(*rows) if rows else [[]] * len(_FIELDS)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, (_, kind) in zip(columns, _FIELDS)],
            [name for name, _ in _FIELDS])


def _pack_task(model, length: int, end_id: int):
    def pack(batches):
        task = TaskContext.get().partitionId()
        packer, encoder = Packer(length, task << 32, task), word_encoder(model.value)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in slices(batch):
                for doc_id, ids in zip(part.column("doc_id").to_pylist(),
                                       encoder.encode(part.column("text"))):
                    packer.add(doc_id, 0, ids + end, len(ids) // 4 + 1)
                yield packer.take()
        packer.merge()
        yield packer.take(last=True)
    return pack


def _merge(key: int, group: pa.Table, length: int) -> pa.Table:
    packer = Packer(length, (1 << 62) + (key << 32), key)
    rows = group.select(["doc_id", "start", "ids", "doc_tokens"]).to_pylist()
    for row in sorted(rows, key=lambda r: -len(r["ids"])):
        packer.add(row["doc_id"], row["start"], row["ids"], row["doc_tokens"])
    packer.merge()
    return pa.Table.from_batches([packer.take(last=True)])


def default_tokenizer() -> str:
    """The file ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 4,096 tokens, with a checksum of each piece."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = pack_documents(docs, default_tokenizer())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
