"""Operators on small rows built by the tests, including odd ones."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from exam_analytics.operators.integrity import (append_only_violations, key_violations,
                                                length_violations, null_counts, orphan_values,
                                                unique_violations)
from exam_analytics.operators.keys import dense_ids
from exam_analytics.operators.quantiles import exact_percentiles, value_ranks
from exam_analytics.sources.staging import parse_registration


def test_parse_registration(spark):
    # Made-up registration strings, good and malformed.
    rows = [(" 230000000001 ",), ("230000000002",), ("N/D",), ("",), (None,),
            ("22000X086601",), ("1" * 18,), ("1" * 19,), ("\t42\n",)]
    got = [r[0] for r in spark.createDataFrame(rows, "r string")
           .select(parse_registration("r")).collect()]
    assert got == [230000000001, 230000000002, None, None, None, None, int("1" * 18), None, 42]


def test_key_and_unique_violations(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k int")
    got = sorted(((r.k, r.linhas, r.problema) for r in key_violations(df, ["k"]).collect()),
                 key=str)
    assert got == sorted([(1, 2, "duplicate"), (None, 2, "null")], key=str)
    assert unique_violations(df, ["k"]).count() == 1


def test_null_counts_and_lengths(spark):
    df = spark.createDataFrame([("a" * 50 + "   ", None), (" " + "b" * 50, 1), (None, 2)],
                               "t string, n int")
    assert {r.coluna: r.nulos for r in null_counts(df, ["t", "n"]).collect()} == {"t": 1, "n": 1}
    over = length_violations(df, {"t": 50}, ["n"]).collect()
    assert [(r.n, r.comprimento) for r in over] == [(1, 51)]


def test_orphan_values(spark):
    child = spark.createDataFrame([(1,), (5,), (5,), (None,)], "c int")
    assert orphan_values(child, "c", allowed=F.col("valor").between(1, 4)).collect()[0][:] == (5, 2)
    parent = spark.createDataFrame([(1,)], "c int")
    assert sorted(tuple(r) for r in orphan_values(child, "c", parent).collect()) == [(5, 2)]


def test_append_only_violations(spark):
    stored = spark.createDataFrame([(1, "CN", 500.0), (1, "CH", None), (2, "CN", 300.0)],
                                   "k int, s string, v double")
    proposed = spark.createDataFrame([(1, "CN", 501.0), (1, "CH", None), (3, "CN", 1.0)],
                                     "k int, s string, v double")
    got = sorted(tuple(r) for r in append_only_violations(stored, proposed, ["k", "s"]).collect())
    assert got == [(1, "CN", "updated"), (2, "CN", "deleted")]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 20)), min_size=1, max_size=40),
       st.integers(1, 7))
def test_dense_ids_do_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame(sorted(set(rows)), "a int, b int")
    one = {(r.a, r.b): r.id for r in dense_ids(df, ["a", "b"], "id").collect()}
    other = {(r.a, r.b): r.id for r in dense_ids(df.repartition(parts), ["a", "b"], "id", buckets=3)
             .collect()}
    assert sorted(one.values()) == list(range(1, len(one) + 1))
    assert sorted(other.values()) == list(range(1, len(other) + 1))
    assert one == {(r.a, r.b): r.id for r in dense_ids(df.repartition(parts), ["a", "b"], "id")
                   .collect()}


def _brute_percentile(values, p):
    values = sorted(values)
    pos = 1 + Decimal(str(p)) * (len(values) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return values[lo - 1] + (pos - lo) * (values[hi - 1] - values[lo - 1])


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([None, 1, 2]), st.integers(0, 50)),
                min_size=1, max_size=60))
def test_exact_percentiles_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g int, v int").withColumn(
        "v", F.col("v").cast("decimal(12,6)"))
    got = {r.g: (r.q1, r.med, r.q3) for r in
           exact_percentiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}).collect()}
    groups: dict = {}
    for g, v in rows:
        groups.setdefault(g, []).append(Decimal(v))
    assert got.keys() == groups.keys()
    for g, values in groups.items():
        want = tuple(float(_brute_percentile(values, p)) for p in (0.25, 0.5, 0.75))
        assert got[g] == pytest.approx(want)


def test_value_ranks_with_ties(spark):
    df = spark.createDataFrame([(1, 10), (1, 10), (1, 20), (1, 5)], "g int, v int")
    got = {r.v: (r._first, r._last, r._n) for r in value_ranks(df, ["g"], "v").collect()}
    assert got == {5: (1, 1, 4), 10: (2, 3, 4), 20: (4, 4, 4)}
