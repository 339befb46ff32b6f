"""Near-duplicate documents by an exact Jaccard join on word n-grams.

Every document becomes the set of its distinct n-grams, ordered from rare to
common. Two sets as similar as asked share an n-gram among the first few of
both, so only documents that meet in such a prefix are compared.

1. Count n-grams over all documents in a table of bounded size; the counts only
   set the order, so two n-grams in one slot cost time and never a link.
2. Write each document's set, its hash and its prefix. Equal sets are one node.
3. Keep prefix n-grams held by two nodes of comparable length, and drop those
   whose holders all meet in an earlier one already.
4. Compare the nodes of each n-gram: length, positional and suffix filters on
   small counts of their n-grams first, then the whole sets of what is left.
   Links that join nothing new are not written. Larger groups are compared
   block against block.
5. Connect the links.

Texts are compared by 32-bit marks of their n-grams inside a pair, and by
64-bit hashes elsewhere.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .components import connected_components
from .scratch import free_name, store
from .words import Words, find_words, mix, slices, window_hashes

# The table that orders n-grams has sixteen to 32 slots per document, within these bounds.
LEAST_RARITY_BITS, MOST_RARITY_BITS = 18, 24
PIECE = 1 << 16
BLOCK_NODES = 1500
RANGE_SIZE = 8
MOST_RANGES = 64
# Matrices of pairs are worked out this many rows at a time, to keep their steps small.
MATRIX_ROWS = 128


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose n-gram sets overlap by ``percent`` of their union or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    split at ASCII white space and compared with A-Z as a-z. A text shorter than
    ``words`` words is one n-gram; a null or blank text has none and is alone.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``row`` (unique),
    ``text_key`` (``xxhash64`` of the text), ``node`` (equal sets share it) and
    ``component_id``, the smallest ``doc_id`` reachable by links. Repeated rows
    and repeated ids are rows of their own; a null id never is the smallest.
    """
    levels = _rarity_levels(docs, words)
    schema = ("doc_id bigint, text_key bigint, row bigint, n_shingles bigint, node bigint, "
              "prefix array<bigint>, ranges binary, marks binary")
    sets = store(docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        _sets_of(words, percent, docs.sparkSession.sparkContext.broadcast(levels)), schema), "sets")
    members = sets.select("doc_id", "text_key", "row", "n_shingles", "node")
    roots = connected_components(_links(sets, percent))

    nodes = members.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least"))
    nodes = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = nodes.groupBy("root").agg(F.min("least").alias("component_id"))
    named = nodes.join(least, "root").select("node", "component_id")
    return (members.join(named, "node", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                        .otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id", "row", "text_key", "node"))


def keep_one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: each group keeps its smallest ``doc_id``.

    Repeated rows of the kept document go too. Blank texts are groups of their own.
    """
    groups = near_duplicate_groups(docs, words, percent)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = kept.groupBy(F.when(kept.n_shingles > 0, kept.component_id).alias("group"),
                        F.when(kept.n_shingles == 0, kept.row).alias("alone"),
                        ).agg(F.min(F.struct("row", "doc_id", "text_key")).alias("first"))
    # Documents are told apart by a hash of id and text, which also finds repeated rows
    # where the join has put them.
    key = free_name(docs, "row_key")
    kept = kept.select(F.xxhash64("first.doc_id", "first.text_key").alias(key)).distinct()
    keyed = docs.withColumn(key, F.xxhash64("doc_id", F.xxhash64("text")))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(docs.columns)


def _shingles(found: Words, words: int) -> Iterator[np.ndarray]:
    """The n-gram hashes of each text in turn."""
    grams = window_hashes(found.hashes, words) if len(found.hashes) >= words else None
    for first, end in zip(found.bounds[:-1], found.bounds[1:]):
        if end - first >= words:
            yield grams[first:end - words + 1]
        elif end > first:
            yield window_hashes(found.hashes[first:end], int(end - first)) ^ mix(
                np.array([end - first], np.uint64))
        else:
            yield np.empty(0, np.uint64)


def _rarity_levels(docs: DataFrame, words: int) -> np.ndarray:
    """Half-octave counts of all n-grams, in a table that grows with the documents.

    Each task adds up its own table and sends it in compressed pieces, a byte per
    slot; what a slot counts beyond that goes along as rows of its own.
    """
    bits = min(MOST_RARITY_BITS, max(LEAST_RARITY_BITS, docs.count().bit_length() + 4))
    size = min(PIECE, 1 << bits)

    def count(batches):
        total = np.zeros(1 << bits, np.uint32)
        for batch in batches:
            for part in slices(batch):
                grams = find_words(part.column("text"), lower=True).windows(words)[1]
                np.add.at(total, (grams >> np.uint64(64 - bits)).astype(np.int64), 1)
        if not total.any():
            return
        for first in range(0, len(total), size):
            piece = total[first:first + size]
            often = np.flatnonzero(piece > 255)
            yield pa.RecordBatch.from_arrays([
                pa.array([first]), pa.array([zlib.compress(piece.clip(max=255).astype(np.uint8), 1)]),
                pa.array([often.astype(np.int32).tobytes()]),
                pa.array([(piece[often].astype(np.int64) - 255).tobytes()])], ["first", "counts", "often", "more"])

    def add_up(batches):
        total = {}
        for batch in batches:
            for row in batch.to_pylist():
                piece = total.setdefault(row["first"], np.zeros(size, np.int64))
                piece += np.frombuffer(zlib.decompress(row["counts"]), np.uint8)
                piece[np.frombuffer(row["often"], np.int32)] += np.frombuffer(row["more"], np.int64)
        for first, piece in total.items():
            level = (2 * np.log2(1 + piece)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([level.tobytes()])],
                                             ["first", "levels"])

    pieces = docs.select("text").mapInArrow(
        count, "first bigint, counts binary, often binary, more binary")
    levels = np.zeros(1 << bits, np.uint8)
    for row in pieces.repartition("first").mapInArrow(add_up, "first bigint, levels binary").collect():
        levels[row.first:row.first + size] = np.frombuffer(row.levels, np.uint8)
    return levels


def _sets_of(words: int, percent: int, levels):
    def build(batches):
        row = TaskContext.get().partitionId() << 40
        shift = np.uint64(65 - len(levels.value).bit_length())
        for batch in batches:
            for part in slices(batch):
                sizes, nodes, prefixes, ranges, marks = [], [], [], [], []
                for grams in _shingles(find_words(part.column("text"), lower=True), words):
                    rare = levels.value[grams >> shift].astype(np.uint64)
                    tokens = np.unique((rare << np.uint64(56)) | (grams & np.uint64(2**56 - 1)))
                    size = len(tokens)
                    places = np.arange(1, size + 1, dtype=np.uint64)
                    sizes.append(size)
                    nodes.append(mix(tokens ^ mix(places)).sum(dtype=np.uint64))
                    prefixes.append(tokens[:size - (percent * size + 99) // 100 + 1]
                                    if size else tokens)
                    own = np.sort(tokens.astype(np.uint32))
                    ranges.append(_range_counts(own).tobytes())
                    marks.append(own.tobytes())
                ends = np.cumsum([0] + [len(p) for p in prefixes]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").cast(pa.int64()), part.column("text_key"),
                    pa.array(np.arange(row, row + len(sizes))), pa.array(sizes, pa.int64()),
                    pa.array(np.array(nodes, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(ends, np.concatenate(prefixes).view(np.int64)),
                    pa.array(ranges, pa.binary()), pa.array(marks, pa.binary()),
                ], ["doc_id", "text_key", "row", "n_shingles", "node", "prefix", "ranges", "marks"])
                row += len(sizes)
    return build


def _range_counts(marks: np.ndarray) -> np.ndarray:
    """How many marks lie in each of 2**k equal ranges, about ``RANGE_SIZE`` in each."""
    bits = max(0, math.ceil(math.log2(max(1, len(marks)) / RANGE_SIZE)))
    counts = np.bincount((marks.astype(np.uint64) >> np.uint64(32 - bits)).astype(np.int64),
                         minlength=1 << bits)
    return counts.clip(max=65535).astype(np.uint16)


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Enough links between nodes to connect every pair that is similar enough."""
    rows = sets.where("n_shingles > 0").select("node", F.col("n_shingles").alias("size"),
                                               F.posexplode("prefix").alias("place", "gram"))
    shared = rows.groupBy("gram").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    rows = rows.join(shared.where("low <> high").select("gram"), "gram").distinct()

    # Sizes a link allows lie in one band or in neighbouring ones.
    band = F.floor(F.log("size") / -math.log(percent / 100 - 0.001)).cast("int")
    rows = store(rows.withColumn("own", band).withColumn(
        "band", F.explode(F.array(F.col("own"), F.col("own") + 1))), "grams")
    rows = _with_partners(rows)
    rows = rows.join(_first_meetings(rows), ["gram", "band"]).withColumn(
        "blocks", F.ceil(F.col("holders") / BLOCK_NODES).cast("int"))
    rows = store(rows.select("gram", "band", "node", "size", "place", "blocks"), "grams")

    first = store(sets.groupBy("node").agg(F.min("row").alias("row")), "first")

    def with_set(rows: DataFrame, part: str) -> DataFrame:
        chosen = rows.select("node").distinct().join(first, "node")
        return rows.join(sets.select("row", part).join(chosen, "row").drop("row"), "node")

    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = with_set(rows, "ranges").withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumn("pair", F.least("block", "other").cast("bigint") * (1 << 31)
                             + F.greatest("block", "other"))
    group = ("gram", "band", "pair")
    dealt = dealt.select(*group, "node", "size", "place", "ranges")
    close = store(dealt.groupBy(*group).applyInArrow(
        _promising(percent), "gram bigint, band int, pair bigint, node bigint, place int"), "close")
    met = _first_meetings(close.select("gram", "band", "node", "place").distinct())
    close = store(close.join(met, ["gram", "band"]).select(*group, "node", "place"), "close")
    return with_set(close, "marks").groupBy(*group).applyInArrow(
        _compare(percent), "a bigint, b bigint")


def _first_meetings(rows: DataFrame) -> DataFrame:
    """N-grams and bands, but for those whose holders all share the same earlier one."""
    order = Window.partitionBy("node", "band").orderBy("place")
    rows = rows.withColumn("before", F.lag("gram").over(order))
    return rows.groupBy("gram", "band").agg(
        F.count("*").alias("holders"), F.count("before").alias("known"),
        F.min("before").alias("low"), F.max("before").alias("high")).where(
        "known < holders or low <> high").select("gram", "band", "holders")


def _with_partners(rows: DataFrame) -> DataFrame:
    """Rows whose n-gram has another node in the same band, at least one of that very size."""
    met = rows.groupBy("gram", "band").agg(
        F.min("node").alias("low"), F.max("node").alias("high"),
        F.max(F.col("own") == F.col("band")).alias("native"))
    return rows.join(met.where("low <> high and native").select("gram", "band"), ["gram", "band"])


def _compare(percent: int):
    def compare(group: pa.Table) -> pa.Table:
        nodes = group.column("node").to_numpy()
        linked = similar(
            [np.frombuffer(m.as_py(), np.uint32) for m in group.column("marks")],
            group.column("place").to_numpy(), percent)
        a, b = spanning_links(linked)
        return pa.table({"a": nodes[a], "b": nodes[b]})
    return compare


def similar(sets: list[np.ndarray], places: np.ndarray, percent: int) -> np.ndarray:
    """Matrix of the pairs of sets that overlap by ``percent`` of their union or more.

    ``places`` is where the n-gram that brought the sets together stands in
    each; pairs that share an earlier one may be left out.
    """
    open_pairs, need = _possible(np.array([len(s) for s in sets], np.int64), places, percent)
    live = np.flatnonzero(open_pairs.any(axis=1))
    return open_pairs & (_overlaps(sets, live) >= need) if len(live) else open_pairs


def _possible(sizes: np.ndarray, places: np.ndarray, percent: int):
    """Pairs that sizes and places allow, and the shared n-grams each pair needs."""
    open_pairs = np.empty((len(sizes), len(sizes)), bool)
    need = np.empty(open_pairs.shape, np.int32)
    rest = sizes - places
    for first in range(0, len(sizes), MATRIX_ROWS):
        rows = slice(first, first + MATRIX_ROWS)
        total = sizes[rows, None] + sizes[None, :]
        smaller = np.minimum(sizes[rows, None], sizes[None, :])
        least = -(-percent * total // (100 + percent))
        open_pairs[rows] = (100 * smaller >= percent * (total - smaller)) & (
            np.minimum(rest[rows, None], rest[None, :]) >= least)
        need[rows] = least
    np.fill_diagonal(open_pairs, False)
    return open_pairs, need


def _promising(percent: int):
    """Keep the rows that may have a partner by the n-grams in each range."""
    def promising(group: pa.Table) -> pa.Table:
        open_pairs, need = _possible(group.column("size").to_numpy(),
                                     group.column("place").to_numpy(), percent)
        live = np.flatnonzero(open_pairs.any(axis=1))
        if len(live):
            counts = [np.frombuffer(r.as_py(), np.uint16)
                      for r in group.column("ranges").take(pa.array(live))]
            width = min(len(c) for c in counts)
            if len(live) > MOST_RANGES:
                width = min(width, MOST_RANGES)
            counts = np.stack([c.reshape(width, -1).sum(axis=1) for c in counts]).astype(np.int32)
            near = []
            for first in range(0, len(live), MATRIX_ROWS):
                rows = slice(first, first + MATRIX_ROWS)
                shared = np.zeros((len(live[rows]), len(live)), np.int32)
                for column in counts.T:
                    shared += np.minimum(column[rows, None], column[None, :])
                pairs = np.ix_(live[rows], live)
                near.append((open_pairs[pairs] & (shared >= need[pairs])).any(axis=1))
            live = live[np.concatenate(near)]
        return group.select(["gram", "band", "pair", "node", "place"]).take(pa.array(live))
    return promising


def _overlaps(sets: list[np.ndarray], live: np.ndarray) -> np.ndarray:
    """Sizes of all intersections among the sets at ``live``, 2,048 n-grams at a time."""
    marks = np.concatenate([sets[i] for i in live])
    owners = np.repeat(np.arange(len(live)), [len(sets[i]) for i in live])
    _, columns, held = np.unique(marks, return_inverse=True, return_counts=True)
    often = held > 1
    places = np.cumsum(often) - 1
    owners, columns = owners[often[columns]], places[columns[often[columns]]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    counts = np.zeros((len(live), len(live)), np.float32)
    for first in range(0, int(often.sum()), 2048):
        low, high = np.searchsorted(columns, [first, first + 2048])
        table = np.zeros((len(live), 2048), np.float32)
        np.add.at(table, (owners[low:high], columns[low:high] - first), 1)
        counts += table @ table.T
    result = np.zeros((len(sets), len(sets)), np.int32)
    result[np.ix_(live, live)] = counts
    return result


def spanning_links(linked: np.ndarray) -> tuple[list[int], list[int]]:
    """Links that connect what the symmetric matrix connects, one fewer than nodes."""
    fresh, a, b = np.ones(len(linked), bool), [], []
    for start in range(len(linked)):
        if not fresh[start]:
            continue
        fresh[start], waiting = False, [start]
        while waiting:
            node = waiting.pop()
            found = np.flatnonzero(linked[node] & fresh)
            fresh[found] = False
            a += [node] * len(found)
            b += found.tolist()
            waiting += found.tolist()
    return a, b


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85 % of their union."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(docs, words=4, percent=85).select(
        "doc_id", "n_shingles", "component_id")
