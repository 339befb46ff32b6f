"""Answering the request log: total scores, comparisons and profiles.

The project's two scalar functions look tables up once per call. Here all
requests of a kind are answered by one plan: the requests are joined to a
per-registration table of totals, bands and snapshot statistics. A
registration asked about very often is a skewed join key; adaptive
execution splits that partition (or broadcasts the request side when it is
small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exam_analytics.functions.scoring import overall_total_exact
from exam_analytics.operators.broadcast import broadcast_if_small
from exam_analytics.operators.participants import participants
from exam_analytics.functions.times import utc_day
from exam_analytics.plans.inputs import loaded_rows
from exam_analytics.plans.sql import (AGE_BAND_SQL, ALL_OVERALL_SQL, DEDUP_SQL,
                                      REGISTRATION_SQL, with_ctes)
from exam_analytics.plans.statistics import SNAPSHOT_ROW_LIMIT, stored_statistics
from exam_analytics.sources.lookups import age_bands
from exam_analytics.sources.tables import read_requests

NOTA, COMPARAR, PERFIL = "NOTA", "COMPARAR", "PERFIL"
ZERO_DEVIATION_ERROR = "zero standard deviation in the age-band statistics snapshot"


def dedup_requests(requests: DataFrame) -> DataFrame:
    """One row per request id, taken from its earliest receipt, with the delivery count.

    ``min_by`` is a map-side combinable aggregate, so an id delivered very
    many times still collapses before the shuffle.
    """
    first = F.min_by(F.struct("tp_solicitacao", "nu_inscricao_a", "nu_inscricao_b",
                              "ts_solicitacao"), "ts_recebimento")
    return (requests.groupBy("id_solicitacao")
            .agg(first.alias("_r"), F.min("ts_recebimento").alias("primeiro_recebimento"),
                 F.count(F.lit(1)).alias("entregas"))
            .select("id_solicitacao", "_r.tp_solicitacao", "_r.nu_inscricao_a",
                    "_r.nu_inscricao_b", "_r.ts_solicitacao", "primeiro_recebimento",
                    "entregas"))


def request_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned request log: one row per id with first receipt time and delivery count."""
    return dedup_requests(read_requests(spark, data_dir))


def requests_of(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return request_dedup(spark, data_dir).where(F.col("tp_solicitacao") == kind)


def registration_totals(loaded: DataFrame) -> DataFrame:
    """Per registration: the overall total summed over all its years (trainees
    included) and the age band of its latest year."""
    return (loaded.select("nu_inscricao", "nu_ano", "tp_faixa_etaria",
                          overall_total_exact().alias("_total"))
            .groupBy("nu_inscricao")
            .agg(F.sum("_total").cast("double").alias("nota_total"),
                 F.max(F.struct("nu_ano", "tp_faixa_etaria")).alias("_latest"))
            .select("nu_inscricao", "nota_total",
                    F.col("_latest.tp_faixa_etaria").alias("tp_faixa_etaria")))


def registration_scores(loaded: DataFrame, stats: DataFrame) -> DataFrame:
    """:func:`registration_totals` with the snapshot mean and deviation of the band."""
    snap = broadcast_if_small(
        stats.select(F.col("tp_faixa_etaria").alias("_band"), "media_nota", "desvio_padrao"),
        SNAPSHOT_ROW_LIMIT)
    return (registration_totals(loaded)
            .join(snap, F.col("tp_faixa_etaria") == F.col("_band"), "left").drop("_band"))


def total_score_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer NOTA requests with the total score of the registration asked about."""
    reqs = requests_of(spark, data_dir, NOTA).select(
        "id_solicitacao", F.col("nu_inscricao_a").alias("nu_inscricao"))
    totals = registration_totals(loaded_rows(spark, data_dir)).select(
        F.col("nu_inscricao").alias("_reg"), "nota_total")
    return (reqs.join(totals, F.col("nu_inscricao") == F.col("_reg"), "left")
            .select("id_solicitacao", "nu_inscricao", "nota_total"))


def compare_scores(pairs: DataFrame, scores: DataFrame, on_zero: str = "error") -> DataFrame:
    """Compare registration a with b for every row of ``pairs``.

    Same non-NULL band: the difference of totals in points (``metodo``
    'pontos'). Otherwise the difference of band z-scores (``metodo`` 'z'),
    NULL when either side lacks a total, a band, a snapshot row or a
    deviation. A zero deviation on either side raises (``on_zero="error"``),
    as the division does in the project's function, or gives NULL
    (``on_zero="null"``).
    """
    joined = _join_sides(pairs, scores)
    band_a, band_b = F.col("tp_faixa_etaria_a"), F.col("tp_faixa_etaria_b")
    same = F.coalesce(band_a == band_b, F.lit(False))
    za = (F.col("nota_a") - F.col("media_nota_a")) / F.col("desvio_padrao_a")
    zb = (F.col("nota_b") - F.col("media_nota_b")) / F.col("desvio_padrao_b")
    zero = F.coalesce(F.col("desvio_padrao_a") == 0, F.lit(False)) | \
        F.coalesce(F.col("desvio_padrao_b") == 0, F.lit(False))
    z_diff = (F.when(zero, F.raise_error(F.lit(ZERO_DEVIATION_ERROR))).otherwise(za - zb)
              if on_zero == "error" else F.when(~zero, za - zb))
    result = F.when(same, F.col("nota_a") - F.col("nota_b")).otherwise(z_diff)
    return joined.select(*pairs.columns, "nota_a", "nota_b",
                         result.cast("double").alias("comparar_participantes"),
                         F.when(same, F.lit("pontos")).otherwise(F.lit("z")).alias("metodo"))


def _join_sides(pairs: DataFrame, scores: DataFrame) -> DataFrame:
    out = pairs
    for tag in ("a", "b"):
        side = scores.select(F.col("nu_inscricao").alias(f"_reg_{tag}"),
                             F.col("nota_total").alias(f"nota_{tag}"),
                             F.col("tp_faixa_etaria").alias(f"tp_faixa_etaria_{tag}"),
                             F.col("media_nota").alias(f"media_nota_{tag}"),
                             F.col("desvio_padrao").alias(f"desvio_padrao_{tag}"))
        out = out.join(side, F.col(f"nu_inscricao_{tag}") == F.col(f"_reg_{tag}"), "left") \
            .drop(f"_reg_{tag}")
    return out


def participant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer COMPARAR requests: both totals and their comparison, read against the
    stored statistics snapshot (never rebuilt here)."""
    pairs = requests_of(spark, data_dir, COMPARAR).select(
        "id_solicitacao", "nu_inscricao_a", "nu_inscricao_b")
    scores = registration_scores(loaded_rows(spark, data_dir), stored_statistics(spark, data_dir))
    return compare_scores(pairs, scores)


def participant_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer PERFIL requests with the registration's participant rows and band label."""
    reqs = requests_of(spark, data_dir, PERFIL).select(
        "id_solicitacao", F.col("nu_inscricao_a").alias("_reg"))
    people = participants(loaded_rows(spark, data_dir))
    labelled = people.join(F.broadcast(age_bands(spark)),
                           F.col("tp_faixa_etaria") == F.col("cd_tipo"))
    return (reqs.join(labelled, F.col("_reg") == F.col("nu_inscricao"))
            .select("id_solicitacao", "descricao", *people.columns))


# ---- SQL functions ---------------------------------------------------------

SCORES_VIEW = "pontuacao_inscricao"
RECORD_TYPE = "STRUCT<nota_total: DOUBLE, faixa: INT, media: DOUBLE, desvio: DOUBLE>"

TOTAL_FUNCTION_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION calcular_nota_total(p_nu_inscricao BIGINT)
RETURNS DOUBLE
RETURN SELECT sum(nota_total) FROM {SCORES_VIEW} WHERE nu_inscricao = p_nu_inscricao"""

# One lookup per registration returns everything a comparison needs, so a
# comparison costs two decorrelated joins, not one per field.
RECORD_FUNCTION_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION registro_inscricao(p_nu_inscricao BIGINT)
RETURNS {RECORD_TYPE}
RETURN SELECT max(named_struct('nota_total', nota_total, 'faixa', tp_faixa_etaria,
                               'media', media_nota, 'desvio', desvio_padrao))
       FROM {SCORES_VIEW} WHERE nu_inscricao = p_nu_inscricao"""

COMPARE_RECORDS_FUNCTION_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION comparar_registros(x {RECORD_TYPE}, y {RECORD_TYPE})
RETURNS DOUBLE
RETURN CASE
    WHEN x.faixa = y.faixa THEN x.nota_total - y.nota_total
    WHEN x.desvio = 0 OR y.desvio = 0 THEN raise_error('{ZERO_DEVIATION_ERROR}')
    ELSE (x.nota_total - x.media) / x.desvio - (y.nota_total - y.media) / y.desvio
END"""

COMPARE_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION comparar_participantes(a BIGINT, b BIGINT)
RETURNS DOUBLE
RETURN comparar_registros(registro_inscricao(a), registro_inscricao(b))"""


def register_score_functions(spark: SparkSession, loaded: DataFrame, stats: DataFrame) -> None:
    """Make ``calcular_nota_total(bigint)`` and ``comparar_participantes(bigint, bigint)``
    callable in Spark SQL, over the given staging load and statistics snapshot.

    The functions read the temporary view ``pontuacao_inscricao`` (one row
    per registration); Spark decorrelates each lookup into a join, so a
    query calling them over a table of requests runs as one distributed plan.
    """
    registration_scores(loaded, stats).createOrReplaceTempView(SCORES_VIEW)
    for statement in (TOTAL_FUNCTION_SQL, RECORD_FUNCTION_SQL, COMPARE_RECORDS_FUNCTION_SQL,
                      COMPARE_FUNCTION_SQL):
        spark.sql(statement)


def sql_score_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every COMPARAR request through the two SQL functions, in one statement."""
    register_score_functions(spark, loaded_rows(spark, data_dir),
                             stored_statistics(spark, data_dir))
    requests_of(spark, data_dir, COMPARAR).createOrReplaceTempView("pedidos_comparacao")
    return spark.sql("""
        SELECT id_solicitacao,
               calcular_nota_total(nu_inscricao_a) AS nota_a,
               calcular_nota_total(nu_inscricao_b) AS nota_b,
               comparar_participantes(nu_inscricao_a, nu_inscricao_b) AS comparar_participantes
        FROM pedidos_comparacao""")


# ---- request-log metrics -----------------------------------------------------

# Days whose approximate count is below this are recounted exactly; the
# exact pass only touches those small days.
EXACT_DAY_LIMIT = 1000


def approx_distinct_requested(spark: SparkSession, data_dir: str,
                              rsd: float = 0.01) -> DataFrame:
    """Approximate distinct registrations asked about per UTC day (HyperLogLog++),
    exact for small days."""
    asked = (read_requests(spark, data_dir).where(F.col("nu_inscricao_a").isNotNull())
             .select(utc_day("ts_solicitacao").alias("dia"), "nu_inscricao_a"))
    approx = asked.groupBy("dia").agg(
        F.approx_count_distinct("nu_inscricao_a", rsd).alias("_approx"))
    small = approx.where(F.col("_approx") < EXACT_DAY_LIMIT).select("dia")
    exact = (asked.join(small, "dia", "left_semi").groupBy("dia")
             .agg(F.count_distinct("nu_inscricao_a").alias("_exact")))
    return (approx.join(exact, "dia", "left")
            .select("dia", F.coalesce("_exact", "_approx").cast("long").alias("inscricoes")))


def request_latency_percentiles(spark: SparkSession, data_dir: str,
                                accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of the seconds from request to first receipt, per type."""
    first = request_dedup(spark, data_dir).select(
        "tp_solicitacao",
        ((F.unix_micros("primeiro_recebimento") - F.unix_micros("ts_solicitacao"))
         / F.lit(1_000_000.0)).alias("atraso"))
    q = F.percentile_approx("atraso", [0.5, 0.9, 0.99], accuracy)
    return (first.groupBy("tp_solicitacao")
            .agg(F.count(F.lit(1)).alias("pedidos"), q.alias("_q"))
            .select("tp_solicitacao", "pedidos",
                    *[F.col("_q")[i].cast("double").alias(n)
                      for i, n in enumerate(("p50", "p90", "p99"))]))


# ---- reference SQL (DuckDB dialect) of the jobs above ---------------------

REQUEST_DEDUP_SQL = with_ctes(DEDUP_SQL, select="SELECT * FROM dedup")

TOTAL_SCORE_LOOKUP_SQL = with_ctes(ALL_OVERALL_SQL, REGISTRATION_SQL, DEDUP_SQL, select="""
SELECT d.id_solicitacao, d.nu_inscricao_a AS nu_inscricao, r.nota_total
FROM dedup d LEFT JOIN reg_totals r ON r.nu_inscricao = d.nu_inscricao_a
WHERE d.tp_solicitacao = 'NOTA'""")

PARTICIPANT_PROFILES_SQL = with_ctes(DEDUP_SQL, AGE_BAND_SQL, select="""
SELECT d.id_solicitacao, f.descricao, l.nu_inscricao, l.nu_ano, l.tp_faixa_etaria, l.tp_sexo,
       l.tp_estado_civil, l.tp_cor_raca, l.tp_nacionalidade, l.tp_st_conclusao,
       l.tp_ano_concluiu, l.tp_escola, l.tp_ensino, l.in_treineiro > 0 AS in_treineiro
FROM dedup d JOIN loaded l ON l.nu_inscricao = d.nu_inscricao_a
JOIN faixa f ON f.cd_tipo = l.tp_faixa_etaria
WHERE d.tp_solicitacao = 'PERFIL'""")

# Exact counts the approximate jobs are held to (not their exact output).
DISTINCT_REQUESTED_EXACT_SQL = """
SELECT CAST(ts_solicitacao AS DATE) AS dia, count(DISTINCT nu_inscricao_a) AS inscricoes
FROM solicitacao WHERE nu_inscricao_a IS NOT NULL GROUP BY 1"""
