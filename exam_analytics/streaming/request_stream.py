"""The request log read as a stream: answers and hourly counts.

Requests are answered exactly once per id, by their earliest receipt. Spark's state
store remembers the ids, so a micro-batch costs the same however long the stream has
run. Each one answers its new ids with joins to a fixed per-registration table and
appends them as the epoch's batch. The per-registration table and the statistics
snapshot are built before the stream starts and stay fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exam_analytics.functions.times import utc_hour
from exam_analytics.plans.inputs import job_root, loaded_rows
from exam_analytics.plans.requests import (COMPARAR, NOTA, PERFIL, compare_scores,
                                           registration_scores)
from exam_analytics.plans.sql import DEDUP_SQL
from exam_analytics.plans.statistics import stored_statistics
from exam_analytics.schemas import REQUESTS
from exam_analytics.sources.store import AppendLog, TableStore
from exam_analytics.sources.tables import REQUEST_TABLE
from exam_analytics.streaming.common import epoch_batch, file_stream, run_until_caught_up

LATE_AFTER_SECONDS = 3600


def answer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registration: total, band, snapshot statistics and profile-row count.

    Built once and stored, so answers never depend on when a request arrives.
    """
    store = TableStore(spark, job_root(spark, data_dir, "answer_model"))
    run = store.first()
    if run is None:
        loaded = loaded_rows(spark, data_dir)
        profiles = (loaded.where(F.col("tp_faixa_etaria").between(1, 20))
                    .groupBy(F.col("nu_inscricao").alias("_reg"))
                    .agg(F.count(F.lit(1)).alias("perfis")))
        scores = registration_scores(loaded, stored_statistics(spark, data_dir))
        table = (scores.join(profiles, F.col("nu_inscricao") == F.col("_reg"), "left")
                 .drop("_reg"))
        store.write({"pontuacao": table})
        run = store.first()
    return store.read(run, "pontuacao")


def answer_requests(requests: DataFrame, scores: DataFrame) -> DataFrame:
    """``id_solicitacao``, ``tp_solicitacao``, ``resultado`` for deduplicated requests."""
    compare = compare_scores(
        requests.where(F.col("tp_solicitacao") == COMPARAR)
        .select("id_solicitacao", "tp_solicitacao", "nu_inscricao_a", "nu_inscricao_b"),
        scores).select("id_solicitacao", "tp_solicitacao",
                       F.col("comparar_participantes").alias("resultado"))
    single = requests.where(F.col("tp_solicitacao") != COMPARAR).select(
        "id_solicitacao", "tp_solicitacao", "nu_inscricao_a")
    lookup = scores.select(F.col("nu_inscricao").alias("_reg"), "nota_total", "perfis")
    answered = single.join(lookup, F.col("nu_inscricao_a") == F.col("_reg"), "left")
    result = (F.when(F.col("tp_solicitacao") == NOTA, F.col("nota_total"))
              .when(F.col("tp_solicitacao") == PERFIL,
                    F.coalesce(F.col("perfis"), F.lit(0)).cast("double")))
    return answered.select("id_solicitacao", "tp_solicitacao",
                           result.cast("double").alias("resultado")).unionByName(compare)


def first_receipts(requests: DataFrame) -> DataFrame:
    """The requests of a stream, each id only in the first micro-batch that holds it.

    All rows of a micro-batch see the same current time. An id is new where the first
    and the last time at which it arrived are the same.
    """
    arrived = requests.withColumn("_batch", F.current_timestamp())
    first = F.min_by(F.struct("tp_solicitacao", "nu_inscricao_a", "nu_inscricao_b",
                              "ts_solicitacao"), "ts_recebimento")
    seen = arrived.groupBy("id_solicitacao").agg(
        first.alias("_r"), F.min("ts_recebimento").alias("primeiro_recebimento"),
        F.min("_batch").alias("_first"), F.max("_batch").alias("_last"))
    return seen.where("_first = _last").select("id_solicitacao", "_r.*", "primeiro_recebimento")


def stream_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the request log read as a stream, each request id exactly once."""
    root = job_root(spark, data_dir, "answered_requests")
    log = AppendLog(spark, f"{root}/log")
    scores = answer_table(spark, data_dir)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch_id = epoch_batch(epoch_id)
        # Written first: answers read the new requests twice, the state store only once.
        log.stage(batch_id, {"pedidos": batch})
        answers = answer_requests(log.staged(batch_id, "pedidos"), scores)
        log.append({"respostas": answers}, batch=batch_id)

    requests = file_stream(spark, data_dir, REQUEST_TABLE, REQUESTS)
    run_until_caught_up(first_receipts(requests), handle, f"{root}/checkpoint")
    return log.read("respostas")


def stream_request_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly request counts per type from the streamed log, late requests apart.

    Each micro-batch appends its partial counts per (hour, type); the result sums
    the committed partial counts.
    """
    root = job_root(spark, data_dir, "requests_by_hour")
    log = AppendLog(spark, f"{root}/log")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        late = (F.unix_micros("primeiro_recebimento") - F.unix_micros("ts_solicitacao")
                > F.lit(LATE_AFTER_SECONDS * 1_000_000))
        counts = (batch.groupBy(utc_hour("ts_solicitacao").alias("janela_inicio"),
                                "tp_solicitacao")
                  .agg(F.count_if(~late).alias("pedidos"), F.count_if(late).alias("atrasados")))
        log.append({"contagens": counts}, batch=epoch_batch(epoch_id))

    requests = file_stream(spark, data_dir, REQUEST_TABLE, REQUESTS)
    run_until_caught_up(first_receipts(requests), handle, f"{root}/checkpoint")
    return (log.read("contagens").groupBy("janela_inicio", "tp_solicitacao")
            .agg(F.sum("pedidos").alias("pedidos"), F.sum("atrasados").alias("atrasados")))


# ---- reference SQL (DuckDB dialect) of the jobs above ---------------------

STREAM_REQUEST_COUNTS_HOURLY_SQL = f"""
WITH {DEDUP_SQL.strip()}
SELECT date_trunc('hour', ts_solicitacao) AS janela_inicio, tp_solicitacao,
       count(*) FILTER (WHERE NOT late) AS pedidos, count(*) FILTER (WHERE late) AS atrasados
FROM (SELECT *, primeiro_recebimento - ts_solicitacao > INTERVAL 1 HOUR AS late FROM dedup)
GROUP BY 1, 2"""
