"""Nearest vectors and hard negatives against all pairs, on small invented vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from exam_analytics.llm import bit_sliced_search as B
from exam_analytics.llm import hard_negatives as H

SCHEMA = "vec_id bigint, vector array<float>, label int, extra string"


@pytest.fixture(scope="module")
def rows():
    """Clusters of near vectors, exact copies, repeated ids, other lengths and unusable rows."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 12)) / 3
    found = [(i, (centres[i % 6] + rng.normal(size=12) * 0.08).tolist(), i % 4, "x")
             for i in range(300)]
    found += [(300 + i, found[40][1], i % 3, None) for i in range(40)]
    found += [(0, found[1][1], 1, "again"), (0, found[0][1], 0, "again"), (20, [], 2, ""),
              (401, found[3][1][:7], 3, ""), (402, found[3][1] + [0.5], 3, ""),
              (403, [math.nan] * 12, 0, ""), (404, [math.inf] + [0.0] * 11, 0, ""),
              (405, [None] + [0.0] * 11, 0, ""), (400, None, 0, ""), (406, found[5][1], None, ""),
              (None, found[6][1], 1, ""), (500, [-3.0, 250.0] + [0.0] * 10, 1, "")]
    return found


def whole(rows, scale, labelled=False):
    kept = []
    for key, vector, label, _ in rows:
        if key is None or vector is None or labelled and label is None:
            continue
        if all(v is not None and math.isfinite(v) for v in vector):
            values = np.floor(np.array(vector, np.float32).astype(float) * scale)
            kept.append((key, np.pad(values, (0, 13 - len(vector))), label))
    return kept


@pytest.mark.parametrize("block,at_once", [(B.BLOCK_ROWS, B.QUERIES_AT_ONCE), (70, 5)])
def test_nearest_equal_all_pairs(spark, rows, monkeypatch, block, at_once):
    monkeypatch.setattr(B, "BLOCK_ROWS", block)
    monkeypatch.setattr(B, "QUERIES_AT_ONCE", at_once)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = B.search(table, F.col("vec_id") % 20 == 0, count=7).collect()
    known, want = whole(rows, 64), []
    for i, (key, vector, _) in enumerate(known):
        if key % 20 == 0:
            scored = sorted((-int(v @ vector), other) for j, (other, v, _) in enumerate(known)
                            if j != i)
            want += [(key, rank, other, -s) for rank, (s, other) in enumerate(scored[:7], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


@pytest.mark.parametrize("anchors,block", [(H.TREE_ANCHORS, H.BLOCK_ROWS), (4, 50)])
def test_negatives_equal_all_pairs(spark, rows, monkeypatch, anchors, block):
    monkeypatch.setattr(H, "TREE_ANCHORS", anchors)
    monkeypatch.setattr(H, "TREES_AT_ONCE", 2)
    monkeypatch.setattr(H, "BLOCK_ROWS", block)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = H.mined_negatives(table, F.col("vec_id") % 20 == 0).collect()
    known, want = whole(rows, 256, labelled=True), []
    for i, (key, vector, label) in enumerate(known):
        if key % 20:
            continue
        scored = sorted((-int(v @ vector), other, mark) for j, (other, v, mark) in enumerate(known)
                        if j != i)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(s, other) for s, other, mark in scored
                    if mark != label and 80 * -p <= 100 * -s <= 100 * -p]
            want += [(key, positive, rank, other, -p, -s)
                     for rank, (s, other) in enumerate(near[:5], 1)]
    assert len(want) > 100 and sorted(map(tuple, got)) == sorted(want)


def test_without_rows_or_queries(spark, rows):
    table = spark.createDataFrame(rows[:9], SCHEMA)
    for empty in (table.where("vec_id < 0"), table.where("vec_id > 0")):
        assert B.search(empty, F.col("vec_id") == 0).count() == 0
        assert H.mined_negatives(empty, F.col("vec_id") == 0).count() == 0


def test_bounds_spare_most_scores(monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 16)) * 100
    anchors = np.floor(centres[np.arange(80) % 8] + rng.normal(size=(80, 16)))
    vectors = np.floor(centres[np.arange(2000) % 8] + rng.normal(size=(2000, 16)))
    order, parents, edges = H.spanning_tree(anchors)
    tree = {"rows": np.arange(80), "ids": np.arange(80), "labels": order % 8,
            "vectors": anchors[order], "parents": parents, "edges": edges}
    search, scored = H.PositiveSearch(tree, 5), []
    take = search.take
    monkeypatch.setattr(search, "take", lambda a, ids, s: (scored.append(len(ids)), take(a, ids, s)))
    for first in range(0, 2000, 250):
        part = np.arange(first, first + 250)
        H.search_block(search, {"row": part + 1000, "vec_id": part, "label": part % 8},
                       vectors[part])
    # One in eight vectors has the right label; bounds leave out some of these as well.
    assert sum(scored) < 80 * 2000 / 8
    full = vectors @ tree["vectors"].T
    for anchor in range(80):
        own = np.flatnonzero(np.arange(2000) % 8 == tree["labels"][anchor])
        best = own[np.lexsort((own, -full[own, anchor]))[:5]]
        assert search.found[anchor][0].tolist() == best.tolist()
