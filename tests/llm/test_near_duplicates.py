import random
import re
import tracemalloc
from itertools import combinations

import numpy as np
import pytest

from exam_analytics.llm import near_duplicates
from exam_analytics.llm.near_duplicates import keep_one_per_group, near_duplicate_groups

from .corpus import documents, edited, odd_rows, prose


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return frozenset()
    return frozenset(tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1)))


def expected_groups(rows, words, percent):
    """Smallest id reachable from each row, from all pairs."""
    sets = [shingles(text, words) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted(((doc_id, len(sets[i]), least.get(find(i)) if sets[i] else doc_id)
                   for i, (doc_id, _) in enumerate(rows)), key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [prose(rng, rng.choice([3, 4, 6, 12, 40, 150, 600])) for _ in range(60)]
    for text in texts[:40]:
        size = len(text.split())
        texts += [edited(rng, text, rng.randrange(0, 2 + size // 25)) for _ in range(3)]
    chain = prose(rng, 300)
    for _ in range(12):
        chain = edited(rng, chain, 4)
        texts.append(chain)
    texts += [texts[0]] * 20
    rng.shuffle(texts)
    return list(enumerate(texts)) + odd_rows()


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_groups_equal_all_pairs(spark, rows, words, percent):
    found = near_duplicate_groups(documents(spark, rows), words, percent)
    got = found.select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == expected_groups(rows, words, percent)


def test_blocks_of_a_crowded_group_meet(spark, monkeypatch):
    from exam_analytics.llm import near_duplicates
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 7)
    rng = random.Random(6)
    text = prose(rng, 200)
    rows = [(i, edited(rng, text, 3)) for i in range(40)]
    got = near_duplicate_groups(documents(spark, rows), 5, 80).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == sorted(
        expected_groups(rows, 5, 80))


def test_one_document_of_each_group_stays(spark, rows):
    docs = documents(spark, rows).selectExpr("*", "'x' as node", "1 as text_key")
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect() if r.doc_id is not None]
    groups = expected_groups(rows, 5, 80)
    assert sorted(set(ids)) == sorted({g for _, _, g in groups if g is not None})
    assert len(ids) == len(set(ids))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert near_duplicate_groups(docs).count() == 0
    assert keep_one_per_group(docs).count() == 0


def test_comparing_a_large_group_needs_little_memory():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 2**12, 60, dtype=np.uint32)) for _ in range(1500)]
    tracemalloc.start()
    near_duplicates.similar(sets, np.zeros(len(sets), np.int64), 80)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 24 * len(sets)**2
