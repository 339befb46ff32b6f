"""Draws the documents that resemble a target collection most.

Words and runs of two and three words are counted in hashed buckets, once over all
documents and once over the target. A bucket that is more frequent in the target
adds to a document's weight, another one takes away. Random noise of a Gumbel
distribution turns the highest sums into a draw without replacement whose chances
follow the weights. The noise comes from a hash of the id, so a rerun draws alike.

The lowest drawn score is found without sorting all documents: every partition
tells the median of its remaining keys, the median of these medians, weighted by
how many keys each stands for, splits the keys, and the side without the cutoff,
at least a quarter of them, is out. Only the drawn documents are sorted.

Empty and null texts have no features and weight 0. Documents below the shortest
length are scored, but never drawn. Ties go to the smaller id, null last; rows equal
in id and score are told apart by their place in the stored table, so exactly the
asked number is drawn. An empty table gives an empty result.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .scratch import store
from .words import slices, text_bytes

BUCKETS = 10_000
LONGEST_RUN = 3
SHORTEST_DOCUMENT = 20
PERCENT_DRAWN = 5
SEED = "42"
# So few remaining keys are sorted at once instead of being halved further.
FEW_KEYS = 10_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORDY = np.zeros(256, bool)
_WORDY[48:58] = _WORDY[97:123] = _WORDY[128:] = True


def sampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its weight and score, and its rank if it is drawn."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    target = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    scored = score_documents(docs, bucket_gains(docs, target))
    return draw(scored).select("doc_id", "n_features", "weight", "score", "rank")


def bucket_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """What one feature of each bucket adds to a weight, in thousandths of a log ratio."""
    have, want = bucket_counts(docs), bucket_counts(target)
    all_have, all_want = float(have.sum()) + BUCKETS, float(want.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_have / ((s + 1.0) * all_want)))
                     for s, t in zip(have.tolist(), want.tolist())], np.int64)


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """Features of all texts per bucket: a table of fixed size, added up inside the tasks."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch):
                total += np.bincount(hashed_features(part.column("text"))[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(used, pa.int32()), "n": pa.array(total[used])})

    rows = (docs.select("text").mapInArrow(count, "bucket int, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(BUCKETS, np.int64)
    for row in rows:
        counts[row.bucket] = row.n
    return counts


def score_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                buckets, owners, words = hashed_features(part.column("text"))
                weights = np.zeros(part.num_rows, np.int64)
                np.add.at(weights, owners, gains[buckets])
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "n_words": pa.array(words),
                    "n_features": pa.array(np.bincount(owners, minlength=part.num_rows)),
                    "weight": pa.array(weights)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", "text").mapInArrow(
        weigh, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")
    return weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id")))


def gumbel_noise(key: Column) -> Column:
    """Noise in thousandths, from the first 32 bits of a hash of the id."""
    digits = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    number = F.conv(F.substring(digits, 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((number + 0.5) / 4294967296.0)))


# ---- hashed features ---------------------------------------------------------

def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text index of every run of one to three words, and the words per text."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    wordy = np.concatenate([[False], _WORDY[data], [False]])
    # A text ends a word even where the next one begins with a letter.
    cut = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    opens, closes = wordy[1:-1] & ~wordy[:-2], wordy[1:-1] & ~wordy[2:]
    opens[cut], closes[cut - 1] = wordy[cut + 1], wordy[cut]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    bounds = np.searchsorted(starts, offsets)
    words, lengths = np.diff(bounds), ends - starts
    owner = np.repeat(np.arange(len(words)), words)
    single = word_checksums(data, starts, ends)
    runs, found, owners = single, [single], [owner]
    for extra in range(1, LONGEST_RUN):
        if len(single) <= extra:
            break
        spaced = runs[:-1] ^ np.uint32(0xFFFFFFFF)
        spaced = (spaced >> 8) ^ _BYTE[(spaced & 255) ^ 32] ^ np.uint32(0xFFFFFFFF)
        runs = append_checksum(spaced, single[extra:], lengths[extra:])
        inside = owner[extra:] == owner[:-extra]
        found.append(runs[inside])
        owners.append(owner[extra:][inside])
    return np.concatenate(found) % BUCKETS, np.concatenate(owners), words


def word_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of every word, one byte position of all words at a time."""
    lengths, state = ends - starts, np.full(len(starts), 0xFFFFFFFF, np.uint32)
    live = np.flatnonzero(lengths <= 24)
    for at in range(24):
        live = live[lengths[live] > at]
        part = state[live]
        state[live] = (part >> 8) ^ _BYTE[(part & 255) ^ data[starts[live] + at]]
    state ^= np.uint32(0xFFFFFFFF)
    for word in np.flatnonzero(lengths > 24):
        state[word] = zlib.crc32(data[starts[word]:ends[word]])
    return state


def append_checksum(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of joined texts from that of both parts and the length of the second.

    Running a checksum over zero bytes is linear in its bits, so it is looked up byte
    by byte, for each hexadecimal digit of the length.
    """
    moved = _after_zeros(first, length & 15, 0)
    rows, power = np.flatnonzero(length > 15), 1
    while len(rows):
        moved[rows] = _after_zeros(moved[rows], (length[rows] >> (4 * power)) & 15, power)
        power += 1
        rows = rows[length[rows] >> (4 * power) > 0]
    return moved ^ second


def _after_zeros(values: np.ndarray, digit: np.ndarray, power: int) -> np.ndarray:
    """Checksums after ``digit * 16**power`` zero bytes."""
    table, row = _zeros(power), (digit << 8).astype(np.uint32)
    found = table[0].take(row | (values & 255))
    for place in (1, 2, 3):
        found ^= table[place].take(row | ((values >> (8 * place)) & 255))
    return found


_BYTE = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
_TABLES: list[np.ndarray] = []


def _zeros(power: int) -> np.ndarray:
    """For each byte of a checksum, digit and value: the checksum after the zeros."""
    while len(_TABLES) <= power:
        values, table = (np.arange(256) << (8 * np.arange(4)[:, None])).astype(np.uint32), []
        for _ in range(16):
            table.append(values)
            if not _TABLES:
                values = (values >> 8) ^ _BYTE[values & 255]
            else:
                for digit in (15, 1):
                    values = _after_zeros(values, np.full(values.shape, digit), len(_TABLES) - 1)
        _TABLES.append(np.stack(table, axis=1).reshape(4, -1))
    return _TABLES[power]


# ---- the draw ----------------------------------------------------------------

Key = tuple[int, int, int]
KEY = ("score", "id", "place")


def draw(scored: DataFrame, percent: int = PERCENT_DRAWN,
         shortest: int = SHORTEST_DOCUMENT) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3 ... for the drawn documents, else null."""
    rows = store(scored.withColumn("_row", F.monotonically_increasing_id()), "scored")
    # Keys in ascending order: high scores first, then small ids, then the place in the table.
    own = [-F.col("score"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)),
           F.col("_row")]
    keys = rows.where(F.col("n_words") >= shortest).select(
        *[column.alias(name) for column, name in zip(own, KEY)])
    wanted = keys.count() * percent // 100
    if not wanted:
        return rows.drop("_row").withColumn("rank", F.lit(None).cast("bigint"))
    drawn = (F.col("n_words") >= shortest) & ~after(own, cutoff(keys, wanted))
    ranked = rank_rows(rows.where(drawn), [F.desc("score"), F.asc_nulls_last("doc_id"), "_row"])
    rest = rows.where(~drawn).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(rest).drop("_row")


def cutoff(keys: DataFrame, wanted: int) -> Key:
    """The ``wanted``-th smallest key, by weighted medians of the partitions' medians."""
    low, high, pivot = None, None, None
    while True:
        sides = survey(keys, low, high, pivot)
        if pivot is not None:
            below = sum(size for side, size, _ in sides if side == "below")
            if below == wanted - 1:
                return pivot
            side = "below" if below >= wanted else "above"
            if side == "below":
                high = pivot
            else:
                low, wanted = pivot, wanted - below - 1
            sides = [s for s in sides if s[0] == side]
        left = sum(size for _, size, _ in sides)
        if left <= FEW_KEYS:
            return sorted(map(tuple, between(keys, low, high).collect()))[wanted - 1]
        passed = 0
        for _, size, pivot in sorted(sides, key=lambda s: s[2]):
            passed += size
            if 2 * passed >= left:
                break


def after(columns: list[Column], key: Key) -> Column:
    """Whether the key in ``columns`` comes after ``key``."""
    (a, b, c), (x, y, z) = columns, key
    return (a > x) | ((a == x) & ((b > y) | ((b == y) & (c > z))))


def between(keys: DataFrame, low: Key | None, high: Key | None) -> DataFrame:
    """Keys strictly inside the bounds; the plain bounds on the score let scans skip files."""
    columns = [F.col(name) for name in KEY]
    if low:
        keys = keys.where((columns[0] >= low[0]) & after(columns, low))
    if high:
        same = reduce(lambda a, b: a & b, [c == v for c, v in zip(columns, high)])
        keys = keys.where((columns[0] <= high[0]) & ~after(columns, high) & ~same)
    return keys


def survey(keys: DataFrame, low: Key | None, high: Key | None, pivot: Key | None
           ) -> list[tuple[str, int, Key]]:
    """Per partition and side of the pivot: how many keys remain, and their median."""
    rows = between(keys, low, high).mapInArrow(
        _medians(pivot), "side string, size bigint, score bigint, id bigint, place bigint")
    return [(r.side, r.size, (r.score, r.id, r.place)) for r in rows.collect()]


def _medians(pivot: Key | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.array([np.asarray(column) for column in batch.columns])
                 for batch in batches if batch.num_rows]
        if not parts:
            return
        found = np.concatenate(parts, axis=1)
        found = found[:, np.lexsort(found[::-1])]
        sides = {"above": found}
        if pivot is not None:
            score, key, row = found
            under = (score < pivot[0]) | ((score == pivot[0]) & (
                (key < pivot[1]) | ((key == pivot[1]) & (row < pivot[2]))))
            same = (score == pivot[0]) & (key == pivot[1]) & (row == pivot[2])
            sides = {"below": found[:, under], "above": found[:, ~under & ~same]}
        for side, rest in sides.items():
            size = rest.shape[1]
            if size:
                median = rest[:, (size - 1) // 2]
                yield pa.record_batch({"side": [side], "size": [size], "score": median[:1],
                                       "id": median[1:2], "place": median[2:]})
    return run


def rank_rows(rows: DataFrame, order: list[Column | str]) -> DataFrame:
    """Number ``rows`` in ``order``, which must tell them apart, over all partitions.

    Rows are dealt out by ranges of the order and stored; each range is numbered on
    its own, after the rows of the ranges before it.
    """
    dealt = store(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()),
                  "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("_range").agg(F.count("*").alias("_size")).select(
        "_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (dealt.withColumn("_place", place).join(F.broadcast(sizes), "_range")
            .withColumn("rank", F.col("_before") + F.col("_place"))
            .drop("_range", "_place", "_before"))
