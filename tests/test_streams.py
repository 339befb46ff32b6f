"""Streaming jobs: staging files arriving one by one, and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import types as T

from exam_analytics import schemas
from exam_analytics.plans import stored_model as SM
from exam_analytics.streaming import common, request_stream, staging_stream
from tests import golden

ARROW = {T.IntegerType(): pa.int32(), T.LongType(): pa.int64(), T.DoubleType(): pa.float64(),
         T.StringType(): pa.string(), T.TimestampType(): pa.timestamp("us", tz="UTC")}


def _arrow_schema(struct: T.StructType) -> pa.Schema:
    return pa.schema([(f.name, ARROW[f.dataType]) for f in struct.fields])


def _write(path: str, rows: list[dict], struct: T.StructType, when: float) -> None:
    pq.write_table(pa.Table.from_pylist(rows, schema=_arrow_schema(struct)), path)
    os.utime(path, (when, when))


def test_staging_stream_matches_batch_load(spark, monkeypatch):
    monkeypatch.setattr(common, "BATCH_BYTES", 1)
    rows = golden.staging_rows()
    conflict = dict(rows[1], nu_nota_cn=601.0)          # arrives after its first version
    bad = dict(rows[3], nu_inscricao="abc")              # made-up unparsable registration
    files = [rows[:6], rows[6:] + [rows[0], conflict], [bad, rows[4]]]
    stream_dir = tempfile.mkdtemp(prefix="stream-")
    now = time.time()
    for i, part in enumerate(files):
        _write(os.path.join(stream_dir, f"microdados_{i}.parquet"), part, schemas.STAGING,
               now - 100 + i)
    batch_dir = golden.write_tables(spark, tempfile.mkdtemp(prefix="batch-"),
                                    rows=[r for part in files for r in part])
    want = {r.tabela: r.linhas for r in SM.normalize_model(spark, batch_dir).collect()}
    got = {r.tabela: r.linhas for r in staging_stream.stream_staging_load(spark, stream_dir)
           .collect()}
    assert got == want
    assert want["participante"] == 10 and want["quarentena"] == 3
    again = {r.tabela: r.linhas for r in staging_stream.stream_staging_load(spark, stream_dir)
             .collect()}
    assert again == got


def test_request_stream_answers_each_id_once(spark):
    data = golden.write_tables(spark, tempfile.mkdtemp(prefix="requests-"))
    ts = dt.datetime(2024, 2, 1, 12, 0, tzinfo=dt.timezone.utc)
    late = ts + dt.timedelta(hours=2)
    first = [dict(id_solicitacao=1, tp_solicitacao="NOTA", nu_inscricao_a=1,
                  nu_inscricao_b=None, ts_solicitacao=ts, ts_recebimento=ts),
             dict(id_solicitacao=2, tp_solicitacao="COMPARAR", nu_inscricao_a=1,
                  nu_inscricao_b=2, ts_solicitacao=ts, ts_recebimento=late)]
    again = [dict(first[0], ts_recebimento=late),       # re-delivery of id 1
             dict(id_solicitacao=3, tp_solicitacao="PERFIL", nu_inscricao_a=11,
                  nu_inscricao_b=None, ts_solicitacao=ts, ts_recebimento=late)]
    now = time.time()
    _write(os.path.join(data, "solicitacao_1.parquet"), first, schemas.REQUESTS, now - 10)
    answers = {r.id_solicitacao: r.resultado
               for r in request_stream.stream_request_answers(spark, data).collect()}
    assert answers == {1: 4400.0, 2: -1201.0}
    _write(os.path.join(data, "solicitacao_2.parquet"), again, schemas.REQUESTS, now - 5)
    answers = request_stream.stream_request_answers(spark, data).collect()
    assert sorted((r.id_solicitacao, r.resultado) for r in answers) == [
        (1, 4400.0), (2, -1201.0), (3, 0.0)]
    counts = sorted(tuple(r)[1:] for r in
                    request_stream.stream_request_counts_hourly(spark, data).collect())
    assert counts == [("COMPARAR", 0, 1), ("NOTA", 1, 0), ("PERFIL", 0, 1)]


def test_restarted_request_streams_neither_lose_nor_repeat(spark, monkeypatch):
    """Made-up requests in six files, delivered up to four times, with stops in between."""
    monkeypatch.setattr(common, "BATCH_BYTES", 1)
    data = golden.write_tables(spark, tempfile.mkdtemp(prefix="restarts-"))
    hour = dt.datetime(2024, 2, 1, 12, 0, tzinfo=dt.timezone.utc)
    now = time.time()
    for part in range(6):
        received = hour + dt.timedelta(minutes=25 * part)
        rows = [dict(id_solicitacao=i, tp_solicitacao="NOTA", nu_inscricao_a=1 + i % 3,
                     nu_inscricao_b=None, ts_solicitacao=hour, ts_recebimento=received + again)
                for i in range(10 * part, 10 * part + 40)
                for again in (dt.timedelta(minutes=5), dt.timedelta())]
        _write(os.path.join(data, f"solicitacao_{part}.parquet"), rows, schemas.REQUESTS,
               now - 100 + part)
        if part % 2:
            answers = request_stream.stream_request_answers(spark, data).collect()
            assert sorted(r.id_solicitacao for r in answers) == list(range(10 * part + 40))
            counts = request_stream.stream_request_counts_hourly(spark, data).collect()
            late = 10 * max(0, part - 2)
            assert [tuple(r)[1:] for r in counts] == [("NOTA", 10 * part + 40 - late, late)]
