"""Mines hard negatives: vectors of another label that score nearly as high as a positive.

An anchor's positives are the best vectors of its own label. For each of them, the
hard negatives are the best vectors of other labels within a window below its score.

Scores are inner products. Anchors are joined into a tree that spans them with short
edges. Once the scores at a parent are known, the score of any vector at a child
anchor differs from it by at most the length of the edge times the vector's norm.
Only vectors whose range then meets the wanted window are scored again; the others
keep their range for the next edge. The tree covers a bounded group of anchors, the
vectors are read in blocks, and results are exact.

Rows without an id, a label or a usable vector (see
:func:`~exam_analytics.llm.vectors.whole_vectors`) take no part. Equal scores are ordered
by the smaller id. Repeated rows count each, and each copy of an anchor row gets its
own result. An empty table, or one without anchors, gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .scratch import scratch_folder, store
from .vectors import best_per_group, whole_vectors

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this share, in percent, of its positive.
LEAST_PERCENT = 80
# Anchors in one tree, trees sent to all tasks at once, and vectors per block.
TREE_ANCHORS = 1024
TREES_AT_ONCE = 16
BLOCK_ROWS = 4096

TREE = "n int, rows binary, ids binary, labels binary, vectors binary, parents binary, edges binary"
POSITIVE = "anchor bigint, anchor_id bigint, vec_id bigint, score bigint"
NEGATIVE = ("anchor bigint, anchor_id bigint, place bigint, positive_id bigint, "
            "positive_score bigint, negative_id bigint, negative_score bigint")


def mined_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES,
                    negatives: int = NEGATIVES, scale: int = SCALE) -> DataFrame:
    """Hard negatives of every anchor and positive, with both scores and their ``rank``.

    ``rows`` has columns ``vec_id``, ``label`` and ``vector``.
    """
    spark = rows.sparkSession
    known = store(rows.where("vec_id is not null and label is not null").select(
        F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "vector",
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
        F.monotonically_increasing_id().alias("row")), "vectors")
    trees = store(known.where("anchor").select("row", "vec_id", "label", "vector")
                  .mapInArrow(_plant(scale), TREE), "trees")
    folder = scratch_folder(spark, "negatives")
    spark.createDataFrame([], NEGATIVE).write.parquet(folder)
    for group in tree_groups(trees):
        shared = spark.sparkContext.broadcast(group)
        found = known.select("row", "vec_id", "label", "vector").mapInArrow(
            _scan(shared, scale, PositiveSearch, positives), POSITIVE)
        best = Window.partitionBy("anchor").orderBy(F.desc("score"), "vec_id")
        # At most a few positives for each of a bounded number of anchors.
        chosen = (found.withColumn("place", F.row_number().over(best))
                  .where(F.col("place") <= positives).toPandas().sort_values(["anchor", "place"]))
        shared.destroy()
        for tree in group:
            tree["positives"] = positives_of(tree["rows"], chosen, positives)
        shared = spark.sparkContext.broadcast(group)
        known.select("row", "vec_id", "label", "vector").mapInArrow(
            _scan(shared, scale, NegativeSearch, negatives), NEGATIVE
        ).write.mode("append").parquet(folder)
        shared.destroy()
    best = Window.partitionBy("anchor", "place").orderBy(F.desc("negative_score"), "negative_id")
    return (spark.read.schema(NEGATIVE).parquet(folder)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                    "negative_score"))


def positives_of(rows: np.ndarray, chosen, count: int) -> np.ndarray:
    """Id and score of every anchor's positives, in order; missing ones have score -1.

    A negative score leaves no window between a share of it and itself.
    """
    table = np.full((len(rows), count, 2), -1, np.int64)
    order = np.argsort(rows)
    inside = chosen[np.isin(chosen["anchor"], rows)]
    at = order[np.searchsorted(rows, inside["anchor"].to_numpy(), sorter=order)]
    table[at, inside["place"].to_numpy() - 1] = inside[["vec_id", "score"]].to_numpy()
    return table


# ---- trees of anchors ----------------------------------------------------------

def _plant(scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in regrouped(batches, TREE_ANCHORS):
            good, vectors = whole_vectors(rows["vector"], scale)
            if not len(good):
                continue
            order, parents, edges = spanning_tree(vectors.astype(float))
            columns = {name: np.asarray(rows[name])[good][order].tobytes()
                       for name in ("row", "vec_id", "label")}
            yield pa.record_batch([pa.array([v]) for v in (
                np.int32(len(good)), columns["row"], columns["vec_id"], columns["label"],
                vectors[order].tobytes(), parents.tobytes(), edges.tobytes())],
                names=["n", "rows", "ids", "labels", "vectors", "parents", "edges"])
    return run


def regrouped(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows in tables of ``size`` rows, the last one shorter."""
    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        waiting = table if waiting is None else pa.concat_tables([waiting, table])
        while waiting.num_rows >= size:
            yield waiting.slice(0, size)
            waiting = waiting.slice(size)
    if waiting is not None and waiting.num_rows:
        yield waiting


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A shortest spanning tree: points in an order with parents first.

    Returns the order, and for each place in it the place of the parent (-1 for the
    root) and the distance to it.
    """
    count = len(points)
    order, parents, edges = np.zeros(count, np.int64), np.full(count, -1), np.zeros(count)
    nearest, distance = np.zeros(count, np.int64), np.full(count, np.inf)
    outside = np.ones(count, bool)
    point = 0
    for place in range(count):
        order[place], outside[point] = point, False
        if place:
            parents[place], edges[place] = nearest[point], distance[point]
        length = np.sqrt(((points - points[point]) ** 2).sum(axis=1))
        closer = length < distance
        nearest[closer], distance[closer] = place, length[closer]
        if place + 1 < count:
            point = int(np.argmin(np.where(outside, distance, np.inf)))
    return order, parents, edges


def tree_groups(trees: DataFrame) -> Iterator[list[dict]]:
    """Trees as arrays, a bounded number at a time."""
    group = []
    for row in trees.toLocalIterator():
        whole = {name: np.frombuffer(row[name], np.int64)
                 for name in ("rows", "ids", "labels", "vectors", "parents")}
        whole["vectors"] = whole["vectors"].reshape(row.n, -1).astype(float)
        group.append({**whole, "edges": np.frombuffer(row.edges)})
        if len(group) == TREES_AT_ONCE:
            yield group
            group = []
    if group:
        yield group


# ---- the search ------------------------------------------------------------------

class PositiveSearch:
    """The best vectors of each anchor's own label."""

    def __init__(self, tree: dict, count: int):
        self.tree, self.count = tree, count
        self.least = np.full(len(tree["rows"]), -np.inf)
        self.found = [[np.empty(0, np.int64)] * 2 for _ in tree["rows"]]

    def candidates(self, anchor: int, block: dict, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return ((high >= self.least[anchor]) & (block["label"] == self.tree["labels"][anchor])
                & (block["row"] != self.tree["rows"][anchor]))

    def take(self, anchor: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = (np.concatenate([old, new]) for old, new in
                       zip(self.found[anchor], (ids, scores)))
        keep = np.lexsort((ids, -scores))[:self.count]
        self.found[anchor] = [ids[keep], scores[keep]]
        if len(keep) == self.count:
            self.least[anchor] = scores[keep[-1]]

    def result(self) -> pa.RecordBatch:
        sizes = [len(ids) for ids, _ in self.found]
        ids, scores = (np.concatenate(part) for part in zip(*self.found))
        return pa.record_batch([np.repeat(self.tree["rows"], sizes),
                                np.repeat(self.tree["ids"], sizes), ids, scores],
                               names=["anchor", "anchor_id", "vec_id", "score"])


class NegativeSearch:
    """The best vectors of other labels in the window below each positive's score."""

    def __init__(self, tree: dict, count: int):
        self.tree, self.count = tree, count
        self.top = tree["positives"][:, :, 1]
        usable = self.top >= 0
        self.lowest = np.where(usable, self.top * LEAST_PERCENT / 100, np.inf).min(axis=1)
        self.highest = self.top.max(axis=1)
        self.found = []

    def candidates(self, anchor: int, block: dict, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return ((high >= self.lowest[anchor]) & (low <= self.highest[anchor])
                & (block["label"] != self.tree["labels"][anchor]))

    def take(self, anchor: int, ids: np.ndarray, scores: np.ndarray) -> None:
        for place, top in enumerate(self.top[anchor].tolist()):
            inside = np.flatnonzero((scores <= top) & (100 * scores >= LEAST_PERCENT * top))
            keep = inside[np.lexsort((ids[inside], -scores[inside]))[:self.count]]
            if len(keep):
                self.found.append((np.full(len(keep), anchor * self.top.shape[1] + place),
                                   ids[keep], scores[keep]))

    def result(self) -> pa.RecordBatch:
        pairs, ids, scores = ((np.concatenate(part) for part in zip(*self.found)) if self.found
                              else [np.empty(0, np.int64)] * 3)
        keep = best_per_group(pairs, scores, ids, self.count)
        anchor, place = np.divmod(pairs[keep], self.top.shape[1])
        positive = self.tree["positives"][anchor, place]
        return pa.record_batch([self.tree["rows"][anchor], self.tree["ids"][anchor], place,
                                positive[:, 0], positive[:, 1], ids[keep], scores[keep]],
                               names=[part.split()[0] for part in NEGATIVE.split(", ")])


def _scan(shared, scale: int, kind: type, count: int
          ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [kind(tree, count) for tree in shared.value]
        for rows in regrouped(batches, BLOCK_ROWS):
            good, vectors = whole_vectors(rows["vector"], scale)
            block = {name: np.asarray(rows[name])[good] for name in ("row", "vec_id", "label")}
            for search in searches:
                search_block(search, block, vectors.astype(float))
        for search in searches:
            yield search.result()
    return run


def search_block(search: PositiveSearch | NegativeSearch, block: dict, vectors: np.ndarray) -> None:
    """Walk the tree from its root, and score again only what can be in an anchor's window."""
    tree = search.tree
    width = min(vectors.shape[1], tree["vectors"].shape[1])
    norms = np.sqrt((vectors ** 2).sum(axis=1))
    vectors = vectors[:, :width]
    ranges = np.empty((len(tree["rows"]), 2, len(vectors)))
    for anchor, parent in enumerate(tree["parents"].tolist()):
        low, high = ranges[anchor]
        if parent < 0:
            low[:] = high[:] = vectors @ tree["vectors"][anchor, :width]
        else:
            # Scores are whole numbers, so half a point covers all rounding.
            slack = tree["edges"][anchor] * norms + 0.5
            np.subtract(ranges[parent, 0], slack, out=low)
            np.add(ranges[parent, 1], slack, out=high)
        chosen = np.flatnonzero(search.candidates(anchor, block, low, high))
        if not len(chosen):
            continue
        scores = vectors[chosen] @ tree["vectors"][anchor, :width]
        low[chosen] = high[chosen] = scores
        search.take(anchor, block["vec_id"][chosen], scores.astype(np.int64))
