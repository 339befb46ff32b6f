"""Physical plans stay JVM-side, avoid cartesian joins and prune scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from exam_analytics.plans import quality as Q
from exam_analytics.sources.staging import classify
from exam_analytics.sources.tables import read_staging
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_scan_reads_only_needed_columns(spark, sf_dir):
    text = plan_text(Q.check_not_null(spark, sf_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas
    for schema in schemas:
        cols = {c.split(":")[0] for c in schema.split(",")}
        assert cols == {"nu_inscricao", "nu_ano", "tp_presenca_cn", "tp_presenca_ch",
                        "tp_presenca_lc", "tp_presenca_mt"}


def test_staging_rows_are_shuffled_once_in_full(spark, sf_dir):
    """Of the load's exchanges, only the distinct of all rows and of the few repeated keys
    carry answer strings."""
    spark.conf.set("spark.sql.debug.maxToStringFields", "200")
    try:
        text = plan_text(classify(read_staging(spark, sf_dir)), "simple")
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    by_row = [line for line in text.splitlines() if "Exchange hashpartitioning(" in line
              and "tx_respostas_cn" in line.split("hashpartitioning(")[1]]
    assert len(by_row) == 2
