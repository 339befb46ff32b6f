import random
import re

import pytest

from exam_analytics.llm import repeated_passages
from exam_analytics.llm.repeated_passages import remove_repeated_passages

from .corpus import documents, odd_rows, prose


def expected(rows, length):
    """Kept words of each document, from a table of all windows."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first = {}
    order = lambda doc_id: float("inf") if doc_id is None else doc_id
    for (doc_id, _), found in zip(rows, words):
        for i in range(len(found) - length + 1):
            key = tuple(found[i:i + length])
            first[key] = min(order(doc_id), first.get(key, float("inf")))
    result = []
    for (doc_id, _), found in zip(rows, words):
        gone = set()
        for i in range(len(found) - length + 1):
            if first[tuple(found[i:i + length])] < order(doc_id):
                gone.update(range(i, i + length))
        kept = " ".join(w for i, w in enumerate(found) if i not in gone)
        result.append((doc_id, len(found), len(gone), kept))
    return sorted(result, key=str)


@pytest.mark.parametrize("slice_bytes", [4_000_000, 3000])
def test_equals_a_table_of_all_windows(spark, monkeypatch, slice_bytes):
    monkeypatch.setattr(repeated_passages, "SLICE_BYTES", slice_bytes)
    rng = random.Random(7)
    passages = [prose(rng, n) for n in (12, 13, 14, 26, 27, 60, 200)]
    rows = []
    for i in range(120):
        parts = [prose(rng, rng.randrange(0, 60)) for _ in range(3)]
        parts += rng.sample(passages, rng.randrange(0, 3)) + ["lo li " * rng.choice([0, 0, 9])]
        rng.shuffle(parts)
        rows.append((rng.randrange(10**6), "".join(parts)))
    rows += odd_rows() + rows[:5]
    got = remove_repeated_passages(documents(spark, rows)).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got),
                  key=str) == expected(rows, 13)
    for r in got:
        assert sum(span.end - span.first for span in r.removed) == r.n_removed


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 3)],
                                 "doc_id bigint, text string, row string, n_words int")
    found = remove_repeated_passages(docs)
    assert found.columns[:3] == ["doc_id", "text", "row"]
    assert found.first().n_words == 2
    assert remove_repeated_passages(docs.limit(0)).count() == 0
