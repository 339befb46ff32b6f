"""Typed readers and the versioned and append-only stores."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import PySparkException

from exam_analytics import schemas
from exam_analytics.sources.store import AppendLog, TableStore
from exam_analytics.sources.tables import read_typed


def test_csv_is_read_by_column_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "estados.csv")
    with open(path, "w", encoding="utf-8") as f:
        # Made-up rows: columns out of order, one extra column.
        f.write("SIGLA,extra,COD\nPI,x,22\nRS,y,43\n")
    rows = sorted(tuple(r) for r in read_typed(spark, path, schemas.STATES, fmt="csv").collect())
    assert rows == [(22, "PI"), (43, "RS")]


def test_csv_bad_value_fails(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "estados.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("COD,SIGLA\nvinte,PI\n")  # made-up malformed code
    with pytest.raises(PySparkException):
        read_typed(spark, path, schemas.STATES, fmt="csv").collect()


def test_missing_parquet_column_reads_as_null(spark):
    folder = tempfile.mkdtemp(prefix="pq-")
    spark.createDataFrame([(22,)], "COD int").write.parquet(os.path.join(folder, "e"))
    rows = read_typed(spark, os.path.join(folder, "e"), schemas.STATES).collect()
    assert [tuple(r) for r in rows] == [(22, None)]


def test_table_store_keeps_first_and_latest(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    assert store.latest() is None
    first = store.write({"t": spark.createDataFrame([(1,)], "x int")})
    second = store.write({"t": spark.createDataFrame([(2,)], "x int")})
    store.write_table("r99999999999999999999-uncommitted", "t",
                      spark.createDataFrame([(3,)], "x int"))
    assert store.runs() == [first, second]
    assert store.read(store.first(), "t").first().x == 1
    assert store.read(store.latest(), "t").first().x == 2


def test_append_log_hides_uncommitted_batches(spark):
    log = AppendLog(spark, tempfile.mkdtemp(prefix="log-"))
    assert log.read("t") is None
    log.append({"t": spark.createDataFrame([(1,)], "x int")}, batch="e000000000001")
    spark.createDataFrame([(9,)], "x int").write.parquet(
        os.path.join(log.root, "tables", "t", "lote=e000000000002"))
    assert [r.x for r in log.read("t").collect()] == [1]
    log.append({"t": spark.createDataFrame([(2,)], "x int")}, batch="e000000000001")
    assert [r.x for r in log.read("t").collect()] == [2]
    assert log.read("t", exclude=("e000000000001",)) is None or \
        log.read("t", exclude=("e000000000001",)).count() == 0
