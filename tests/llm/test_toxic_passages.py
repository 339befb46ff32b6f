import random

import numpy as np
import pyarrow as pa
import pytest

from exam_analytics.llm.toxic_passages import (SLOTS, ToxicityModel, fit_toxicity,
                                               maximal_segments, score_toxicity, training_sample,
                                               word_slots)
from exam_analytics.llm.words import find_words

from .corpus import documents, odd_rows, prose

INSULTS = ["gorblat", "snivvet", "frumpox"]  # invented words that stand for insults


def slow_segments(values, first=0):
    """The best segment, then the same on both sides of it."""
    sums = np.concatenate([[0], np.cumsum(values)])
    best = max(((sums[b] - sums[a], a - b, -a) for a in range(len(values))
                for b in range(a + 1, len(values) + 1)), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    start = -best[2]
    end = start - best[1]
    return (slow_segments(values[:start], first) + [(first + start, first + end, best[0])]
            + slow_segments(values[end:], first + end))


def test_segments_equal_repeated_search():
    rng = random.Random(12)
    for _ in range(600):
        values = [rng.uniform(-1, 0.8) for _ in range(rng.randrange(25))]
        got = maximal_segments(values)
        want = slow_segments(values)
        assert [g[:2] for g in got] == [w[:2] for w in want]
        assert [g[2] for g in got] == pytest.approx([w[2] for w in want])


def test_score_equals_the_summed_surprise_of_its_passages(spark):
    evidence = {INSULTS[0]: 3.0, INSULTS[1]: 5.5}
    weights = np.full(SLOTS, -0.25, np.float32)
    for word, value in evidence.items():
        weights[word_slots(find_words(pa.array([word])))[0, 0]] = value
    model = ToxicityModel(weights, centre=-1.0, spread=0.8, slope=0.9, offset=-4.0)
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(["we", "go", "on", *evidence], [9, 9, 9, 1, 1], k=40)))
            for i in range(60)] + [(60, "we go on"), (61, None)]
    for r in score_toxicity(documents(spark, rows), model).collect():
        words = (r.text or "").split()
        values = [-0.25 if a == b else evidence.get(a, -0.25)
                  for a, b in zip(words, [None, *words])]
        chances = [1 - np.exp(-np.exp(-(score - np.log(1 + len(words)) + 1.0) / 0.8))
                   for _, _, score in slow_segments(values)]
        assert len(r.passages) == sum(chance < 0.001 for chance in chances)
        total = -sum(np.log([c for c in chances if c < 0.001] or [min(chances, default=1)]))
        assert r.score == pytest.approx(1 / (1 + np.exp(4.0 - 0.9 * total)), rel=1e-6)


def test_one_pass_over_many_segments():
    assert len(maximal_segments([1.0, -2.0] * 200_000)) == 200_000


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(13)
    rows, toxic = [], {}
    for i in range(1200):
        text, toxic[i] = prose(rng, rng.randrange(5, 200)), i % 5 == 0
        if toxic[i]:
            words = text.split(" ")
            words[len(words) // 2:len(words) // 2] = rng.choices(INSULTS, k=3)
            text = " ".join(words)
        rows.append((i, text))
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, int(t)) for i, t in toxic.items() if i < 800],
                                   "doc_id bigint, toxic int")
    model = fit_toxicity(docs.join(training_sample(labels), "doc_id"))
    scored = score_toxicity(docs.withColumn("score", docs.doc_id), model).where("doc_id >= 800")
    for r in scored.collect():
        assert (r.score > 0.5) == toxic[r.doc_id]
        assert bool(r.passages) == toxic[r.doc_id]
        for passage in r.passages:
            words = [w.strip(".").lower() for w in r.text.split()[passage.start:passage.end]]
            assert set(words) & set(INSULTS)
    odd = score_toxicity(documents(spark, odd_rows()), model).collect()
    assert len(odd) == len(odd_rows()) and all(0 <= r.score < 0.3 for r in odd)


def test_without_labels(spark):
    docs = documents(spark, [(1, "some text"), (2, None)])
    model = fit_toxicity(docs.selectExpr("*", "cast(null as int) as toxic"))
    assert all(r.score < 0.3 for r in score_toxicity(docs, model).collect())
