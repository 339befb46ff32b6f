"""Exact nearest vectors by inner product, from a bit-sliced index.

The index cuts the table into blocks of rows. In a block, every dimension is an
attribute of whole numbers, stored as slices: one bitmap over the rows per binary
digit. A query multiplies and adds attributes with bitmap operations alone, 64 rows
at a time: a digit of its own component shifts the attribute's slices, a negative
component takes their complement, and full adders merge all slices of equal weight
until one per digit of the score is left. Reading these from the most significant
one downward splits the rows into those surely among the best, those surely not, and
those on the boundary, which are equal to the last digit; of these, the smallest ids
are taken. Nothing is estimated.

Every row is a candidate for every query but itself. Rows without an id or a usable
vector (see :func:`~exam_analytics.llm.vectors.whole_vectors`) take no part. Each
copy of a repeated query row gets its own result, in which the other copies appear.
An empty table, or one without queries, gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .scratch import scratch_folder, store
from .vectors import best_per_group, whole_vectors

SCALE = 64
NEIGHBOURS = 20
BLOCK_ROWS = 65_536
# At most so many queries, of bounded size each, are sent to all tasks at once.
QUERIES_AT_ONCE = 32_768

INDEX = ("block bigint, n_rows int, width int, digits int, ids binary, lowest binary, "
         "slices binary, n_queries int, queries binary, vectors binary")
FOUND = "block bigint, place int, query_id bigint, vec_id bigint, score bigint"


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best other rows for every twentieth vector of ``embeddings``."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    found = search(rows.withColumnRenamed("embedding", "vector"), F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", "vec_id", "score")


def search(rows: DataFrame, is_query: Column, count: int = NEIGHBOURS,
           scale: int = SCALE) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``count`` best rows per query.

    ``rows`` has columns ``vec_id`` and ``vector``.
    """
    spark = rows.sparkSession
    chosen = rows.where(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("bigint"), "vector", F.coalesce(is_query, F.lit(False)).alias("ask"))
    index = store(chosen.mapInArrow(_build(scale), INDEX), "bit-slices")
    folder = scratch_folder(spark, "nearest")
    spark.createDataFrame([], FOUND).write.parquet(folder)
    for queries in query_groups(index):
        shared = spark.sparkContext.broadcast(queries)
        index.select("block", "n_rows", "width", "digits", "ids", "lowest", "slices").mapInArrow(
            _search(shared, count), FOUND).write.mode("append").parquet(folder)
        shared.destroy()
    best = Window.partitionBy("block", "place").orderBy(F.desc("score"), "vec_id")
    return (spark.read.schema(FOUND).parquet(folder).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score"))


def query_groups(index: DataFrame) -> Iterator[list[tuple]]:
    """Queries as (block, places, ids, vectors), in groups of bounded size."""
    group, size = [], 0
    asked = index.where("n_queries > 0").select("block", "width", "ids", "queries", "vectors")
    for row in asked.toLocalIterator():
        places = np.frombuffer(row.queries, np.int64)
        ids = np.frombuffer(row.ids, np.int64)[places]
        vectors = np.frombuffer(row.vectors, np.int64).reshape(len(places), row.width)
        for first in range(0, len(places), QUERIES_AT_ONCE):
            part = slice(first, first + QUERIES_AT_ONCE)
            if group and size + len(places[part]) > QUERIES_AT_ONCE:
                yield group
                group, size = [], 0
            group.append((row.block, places[part], ids[part], vectors[part]))
            size += len(places[part])
    if group:
        yield group


# ---- the index ---------------------------------------------------------------

def _build(scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, BLOCK_ROWS - size)
                batch = batch.slice(part.num_rows)
                waiting.append(part)
                size += part.num_rows
                if size == BLOCK_ROWS:
                    yield index_block(pa.Table.from_batches(waiting), scale)
                    waiting, size = [], 0
        if waiting:
            yield index_block(pa.Table.from_batches(waiting), scale)
    return run


def index_block(rows: pa.Table, scale: int) -> pa.RecordBatch:
    """One row of the index: the slices of some vectors, and those that are queries."""
    good, vectors = whole_vectors(rows["vector"], scale)
    ids = np.asarray(rows["vec_id"])[good]
    queries = np.flatnonzero(np.asarray(rows["ask"])[good])
    lowest = vectors.min(axis=0, initial=0)
    above = (vectors - lowest).T
    digits = int(above.max(initial=0)).bit_length()
    values = {"block": int.from_bytes(os.urandom(8), "little", signed=True),
              "n_rows": len(ids), "width": vectors.shape[1], "digits": digits,
              "ids": ids.tobytes(), "lowest": lowest.tobytes(),
              "slices": np.stack([bitmap(above >> d & 1) for d in range(digits)], axis=1).tobytes()
              if digits else b"",
              "n_queries": len(queries), "queries": queries.tobytes(),
              "vectors": vectors[queries].tobytes()}
    types = {int: pa.int32(), bytes: pa.binary()}
    return pa.record_batch({name: pa.array([v], pa.int64() if name == "block" else types[type(v)])
                            for name, v in values.items()})


def bitmap(bits: np.ndarray) -> np.ndarray:
    """Pack a last axis of 0 and 1 into words of 64."""
    packed = np.packbits(bits.astype(np.uint8), axis=-1, bitorder="little")
    missing = -packed.shape[-1] % 8
    padded = np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, missing)])
    return np.ascontiguousarray(padded).view(np.uint64)


# ---- bitmap arithmetic -------------------------------------------------------

def _search(shared, count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = shared.value
        asked = np.concatenate([np.repeat(block, len(places)) for block, places, *_ in groups])
        places = np.concatenate([places for _, places, *_ in groups])
        names = np.concatenate([ids for _, _, ids, _ in groups])
        best = [np.empty(0, np.int64)] * 3
        for batch in batches:
            for row in batch.to_pylist():
                if not row["n_rows"]:
                    continue
                block, number, found = Slices(row), 0, [[], [], []]
                for own, spots, _, vectors in groups:
                    for spot, vector in zip(spots, vectors):
                        rows, scores = block.best(vector, count,
                                                  spot if own == row["block"] else None)
                        for store_in, part in zip(found, (np.full(len(rows), number),
                                                          block.ids[rows], scores)):
                            store_in.append(part)
                        number += 1
                best = [np.concatenate([old, *new]) for old, new in zip(best, found)]
                keep = best_per_group(best[0], best[2], best[1], count)
                best = [values[keep] for values in best]
        query, ids, scores = best
        yield pa.record_batch({
            "block": pa.array(asked[query], pa.int64()), "place": pa.array(places[query], pa.int32()),
            "query_id": pa.array(names[query]), "vec_id": pa.array(ids), "score": pa.array(scores)})
    return run


class Slices:
    """The slices of one block, and sums over them."""

    def __init__(self, row: dict):
        self.n, self.digits = row["n_rows"], row["digits"]
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.lowest = np.frombuffer(row["lowest"], np.int64)
        self.words = -(-self.n // 64)
        plain = np.frombuffer(row["slices"], np.uint64).reshape(-1, self.words)
        self.slices = np.concatenate([plain, ~plain])
        self.everyone = bitmap(np.ones(self.n))

    def best(self, vector: np.ndarray, count: int, own: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Rows with the highest products with ``vector``, and these products."""
        width = len(self.lowest)
        vector = np.pad(vector[:width], (0, max(0, width - len(vector))))
        digits, offset = self.product(vector)
        open_rows = self.everyone
        if own is not None:
            open_rows = open_rows.copy()
            open_rows[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
        sure, open_rows, missing = select_top(digits, open_rows, count)
        rows, edge = positions(sure), positions(open_rows)
        if len(edge) > missing:
            edge = edge[np.argsort(self.ids[edge], kind="stable")[:missing]]
        rows = np.concatenate([rows, edge])
        word, bit = rows // 64, (rows % 64).astype(np.uint64)
        scores = np.full(len(rows), offset)
        for place, digit in enumerate(digits):
            scores += (digit[word] >> bit & np.uint64(1)).astype(np.int64) << place
        return rows, scores

    def product(self, vector: np.ndarray) -> tuple[list[np.ndarray], int]:
        """The slices of all rows' products with ``vector``, less a common offset.

        A negative factor ``-w`` is taken as ``w`` times the complement, which differs
        by the same amount in all rows.
        """
        size, negative = np.abs(vector), vector < 0
        highest = self.lowest + (1 << self.digits) - 1
        offset = int(vector @ np.where(negative, highest, self.lowest))
        shifts = np.arange(int(size.max(initial=0)).bit_length())
        shift, dim = np.nonzero(size >> shifts[:, None] & 1)
        digit = np.arange(self.digits)
        at = ((dim * self.digits)[:, None] + digit
              + (negative[dim] * len(self.slices) // 2)[:, None]).ravel()
        weight = (shift[:, None] + digit).ravel()
        order = np.argsort(weight, kind="stable")
        parts = np.split(at[order], np.searchsorted(weight[order], np.arange(
            1, int(weight.max(initial=0)) + 1)))
        return add_slices([self.slices[part] for part in parts], self.words), offset


def add_slices(columns: list[np.ndarray], words: int) -> list[np.ndarray]:
    """Add bitmaps, given by binary weight, into one bitmap per digit of the sums."""
    total, carried, place = [], [], 0
    while place < len(columns) or carried:
        rows = np.concatenate([columns[place] if place < len(columns)
                               else np.empty((0, words), np.uint64), *carried])
        carried = []
        while len(rows) > 1:
            if len(rows) == 2:
                carried.append((rows[0] & rows[1])[None])
                rows = (rows[0] ^ rows[1])[None]
                break
            third = len(rows) // 3
            a, b, c = rows[:third], rows[third:2 * third], rows[2 * third:3 * third]
            half = a ^ b
            carried.append((a & b) | (half & c))
            rows = np.concatenate([half ^ c, rows[3 * third:]])
        total.append(rows[0] if len(rows) else np.zeros(words, np.uint64))
        place += 1
    return total


def select_top(digits: list[np.ndarray], rows: np.ndarray, count: int
               ) -> tuple[np.ndarray, np.ndarray, int]:
    """Rows surely among the ``count`` highest, rows tied at the boundary, and places left."""
    sure, missing = np.zeros_like(rows), count
    for digit in reversed(digits):
        high = rows & digit
        found = int(np.bitwise_count(high).sum())
        if found > missing:
            rows = high
        else:
            sure, missing, rows = sure | high, missing - found, rows & ~digit
        if not missing:
            return sure, np.zeros_like(rows), 0
    return sure, rows, missing


def positions(rows: np.ndarray) -> np.ndarray:
    """Row numbers of the set bits."""
    words = np.flatnonzero(rows)
    bits = np.unpackbits(rows[words].view(np.uint8), bitorder="little").reshape(-1, 64)
    word, bit = np.nonzero(bits)
    return words[word] * 64 + bit
