"""Importance resampling against a plain version on small invented texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from exam_analytics.llm import importance_resampling as R
from tests.llm.corpus import documents, odd_rows, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    return words, [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def bucket(feature):
    return zlib.crc32(feature.encode()) % 10_000


def plain(docs, target, percent=5, shortest=20):
    have = Counter(bucket(f) for _, text in docs for f in features(text)[1])
    want = Counter(bucket(f) for _, text in target for f in features(text)[1])
    s_all, t_all = sum(have.values()), sum(want.values())
    rows = []
    for key, text in docs:
        words, found = features(text)
        weight = sum(math.floor(1000 * math.log(
            (want[b] + 1) * (s_all + 10_000) / ((have[b] + 1) * (t_all + 10_000))))
            for b in map(bucket, found))
        h = int(hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((key, len(found), weight, score, len(words)))
    long = sorted((r for r in rows if r[4] >= shortest),
                  key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = long[:len(long) * percent // 100]
    return rows, [(r[0], r[3]) for r in drawn]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    rows = [(i, prose(rng, rng.choice([3, 25, 60]), 300)) for i in range(260)] + odd_rows()
    rows += [(5000, rows[0][1] * 9), (5000, rows[0][1] * 9), (5001, "É " * 30 + "x" * 40_000)]
    return rows, [(i, prose(rng, 40, 60)) for i in range(10)]


@pytest.mark.parametrize("few", [R.FEW_KEYS, 1])
def test_equals_plain_version(spark, corpus, monkeypatch, few):
    monkeypatch.setattr(R, "FEW_KEYS", few)
    docs, target = corpus
    table, wanted = documents(spark, docs, 5), documents(spark, target)
    scored = R.score_documents(table, R.bucket_gains(table, wanted))
    got = R.draw(scored, percent=30).collect()
    rows, drawn = plain(docs, target, percent=30)
    assert sorted((tuple(r)[:1] + (r.n_features, r.weight, r.score, r.n_words) for r in got),
                  key=str) == sorted(rows, key=str)
    ranked = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(drawn) + 1))
    assert [(r.doc_id, r.score) for r in ranked] == drawn


def test_checksums_of_joined_words():
    rng = random.Random(1)
    texts = ["", None, "a", "é", " ".join("xyzé"[rng.randrange(4)] * rng.choice([1, 15, 16, 17, 300])
                                         for _ in range(60)), "b", "c d"]
    buckets, owners, words = R.hashed_features(pa.array(texts))
    for i, text in enumerate(texts):
        assert words[i] == len(features(text)[0])
        assert sorted(buckets[owners == i]) == sorted(map(bucket, features(text)[1]))
    assert R.hashed_features(pa.array([], pa.string()))[0].size == 0


def test_nothing_to_draw(spark):
    empty = documents(spark, [(1, "few words")]).where("doc_id > 1")
    assert R.draw(R.score_documents(empty, np.zeros(R.BUCKETS, np.int64))).count() == 0
    short = documents(spark, [(1, "few words"), (2, None)])
    assert {r["rank"] for r in R.draw(R.score_documents(
        short, R.bucket_gains(short, empty))).collect()} == {None}
