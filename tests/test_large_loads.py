"""Large loads: wide staging rows cross the network only where they may have copies."""

from __future__ import annotations

from pyspark.sql import functions as F

from exam_analytics import schemas
from exam_analytics.operators.key_bits import without_keys
from exam_analytics.sources.staging import classify, split_repeated
from tests import golden


def test_only_rows_that_share_a_key_are_compared(spark):
    """Made-up copies, conflicts and registrations that cannot be read."""
    rows = golden.staging_rows()[:6]
    odd = [dict(rows[0]), dict(rows[1], nu_nota_cn=601.0), dict(rows[2], nu_inscricao="abc"),
           dict(rows[3], nu_inscricao=f" 0{rows[3]['nu_inscricao']} ")]
    staging = spark.createDataFrame(
        [tuple(r[f.name] for f in schemas.STAGING) for r in rows + odd], schemas.STAGING)
    single, repeated = split_repeated(staging)
    assert {r.nu_inscricao for r in single.collect()} == {
        "abc", *[rows[i]["nu_inscricao"] for i in (2, 4, 5)]}
    assert repeated.count() == 6
    found = classify(staging).groupBy("motivo").agg(F.count("*"), F.sum("copias")).collect()
    assert {tuple(r) for r in found} == {(None, 4, 5), ("registration", 1, 1), ("conflict", 4, 4)}


def test_rows_without_keys_are_those_of_an_anti_join(spark):
    rows = spark.range(20_000).select("id", (F.col("id") % 7).alias("k"))
    keys = rows.where("id % 3 = 0").unionByName(spark.range(5).selectExpr("id", "id + 100 as k"))
    left = without_keys(rows, keys, ["id", "k"])
    assert left.where("id % 3 = 0").count() == 0 and left.count() == 13_333
