"""Age-band statistics of overall scores: the stored snapshot and its uses.

The snapshot is computed once per staging source and then only read, as the
project's materialized view is: comparisons and z-scores use the stored
rounded mean and deviation even if staging has grown since, until a refresh
replaces the snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exam_analytics.functions.scoring import mean_half_even, round_half_even
from exam_analytics.operators.broadcast import broadcast_if_small
from exam_analytics.operators.quantiles import distribution, value_ranks
from exam_analytics.plans.analyses import overall_score_rows
from exam_analytics.plans.inputs import job_root, loaded_rows
from exam_analytics.plans.sql import ALL_OVERALL_SQL, OVERALL_SQL, RESPONSES_SQL, with_ctes
from exam_analytics.schemas import STATISTICS, SUBJECT_TAGS, SUBJECTS
from exam_analytics.sources.lookups import age_bands
from exam_analytics.sources.store import CurrentTables

QUARTILES = {"primeiro_quartil": 0.25, "mediana": 0.5, "terceiro_quartil": 0.75}
SNAPSHOT_TABLE = "estatisticas_participante"
EARLIER_TABLE = "estatisticas_anteriores"
# The snapshot holds one row per age-band code seen in staging; codes are
# small integers, so it is broadcast after a size check like any lookup.
SNAPSHOT_ROW_LIMIT = 10_000


def score_statistics(scores: DataFrame, group_cols: Sequence[str], value: str,
                     round_mean: bool) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles per group.

    NULL group keys form their own group. Everything comes from one
    aggregation of the scores to per-(group, value) counts (see
    :func:`exam_analytics.operators.quantiles.distribution`), so the input
    is read and shuffled once. The mean of decimal scores is exact before
    it is rounded.
    """
    dist = distribution(scores, group_cols, value, QUARTILES)
    mean = (mean_half_even("total", "n") if round_mean
            else F.col("total").cast("double") / F.col("n"))
    return dist.select(
        *group_cols,
        F.col("n").alias("quantidade"),
        mean.alias("media"),
        F.sqrt("variance").alias("desvio_padrao"),
        F.col("minimum").cast("double").alias("menor_nota"),
        F.col("maximum").cast("double").alias("maior_nota"),
        *QUARTILES)


def age_band_statistics_frame(loaded: DataFrame) -> DataFrame:
    """The snapshot's rows computed from loaded staging rows (not stored)."""
    scores = overall_score_rows(loaded, "tp_faixa_etaria")
    stats = score_statistics(scores, ["tp_faixa_etaria"], "nota_final", round_mean=True)
    return stats.select([F.col("media" if f.name == "media_nota" else f.name)
                         .cast(f.dataType).alias(f.name) for f in STATISTICS.fields])


def snapshot_store(spark: SparkSession, data_dir: str) -> CurrentTables:
    return CurrentTables(spark, job_root(spark, data_dir, "statistics"))


def stored_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics snapshot of ``data_dir``; built and stored only if none exists.

    Later rows do not change it; only :func:`refresh_age_band_statistics` replaces it.
    """
    store = snapshot_store(spark, data_dir)
    if store.folder() is None:
        store.replace({SNAPSHOT_TABLE: age_band_statistics_frame(loaded_rows(spark, data_dir))})
    return store.read(SNAPSHOT_TABLE)


def refresh_age_band_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored snapshot after the latest exam year, and tell how far bands moved.

    The snapshot of all earlier years is written first, then the one of all years
    beside it; comparisons read the old snapshot until both are complete.
    """
    loaded = loaded_rows(spark, data_dir)
    latest = loaded.agg(F.max("nu_ano")).first()[0]
    store = snapshot_store(spark, data_dir)
    store.replace({
        EARLIER_TABLE: age_band_statistics_frame(loaded.where(F.col("nu_ano") < latest)),
        SNAPSHOT_TABLE: age_band_statistics_frame(loaded)})
    measures = ("quantidade", "media_nota", "desvio_padrao", "mediana")

    def side(table: str, suffix: str) -> DataFrame:
        return store.read(table).select(
            F.col("tp_faixa_etaria").alias(f"faixa_{suffix}"),
            *[F.col(m).alias(f"{m}_{suffix}") for m in measures])

    both = side(SNAPSHOT_TABLE, "depois").join(
        side(EARLIER_TABLE, "antes"), F.expr("faixa_antes <=> faixa_depois"), "left")
    return both.select(F.col("faixa_depois").alias("tp_faixa_etaria"),
                       *[f"{m}_{suffix}" for suffix in ("antes", "depois") for m in measures])


def age_band_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-age-band statistics of overall scores, stored once as the snapshot."""
    return stored_statistics(spark, data_dir)


def age_band_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled, rounded report of the stored snapshot; unlabelled bands drop out."""
    stats = stored_statistics(spark, data_dir)
    labelled = stats.join(F.broadcast(age_bands(spark)),
                          F.col("tp_faixa_etaria") == F.col("cd_tipo"))
    rounded = ["desvio_padrao", "menor_nota", "maior_nota", *QUARTILES]
    return labelled.select("descricao", "quantidade", F.col("media_nota").alias("media"),
                           *[round_half_even(F.col(c)).alias(c) for c in rounded])


def age_band_statistics_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The age-band statistics per exam year, computed afresh and not stored."""
    scores = overall_score_rows(loaded_rows(spark, data_dir), "tp_faixa_etaria")
    stats = score_statistics(scores, ["nu_ano", "tp_faixa_etaria"], "nota_final",
                             round_mean=True)
    return stats.select("nu_ano", "tp_faixa_etaria", "quantidade",
                        F.col("media").alias("media_nota"), "desvio_padrao", "menor_nota",
                        "maior_nota", *QUARTILES)


def approx_age_band_quartiles(spark: SparkSession, data_dir: str,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per age band in bounded memory (rank error about n / accuracy)."""
    scores = overall_score_rows(loaded_rows(spark, data_dir), "tp_faixa_etaria")
    q = F.percentile_approx("nota_final", list(QUARTILES.values()), accuracy)
    return (scores.groupBy("tp_faixa_etaria")
            .agg(F.count(F.lit(1)).alias("quantidade"), q.alias("_q"))
            .select("tp_faixa_etaria", "quantidade",
                    *[F.col("_q")[i].cast("double").alias(name)
                      for i, name in enumerate(QUARTILES)]))


def with_band_zscore(rows: DataFrame, stats: DataFrame, total_col: str = "nota_total") -> DataFrame:
    """Add ``z`` = (total - stored mean) / stored deviation of the row's band.

    NULL when the band is NULL, has no snapshot row, or a NULL or zero deviation.
    """
    snap = broadcast_if_small(
        stats.select(F.col("tp_faixa_etaria").alias("_band"), "media_nota", "desvio_padrao"),
        SNAPSHOT_ROW_LIMIT)
    joined = rows.join(snap, F.col("tp_faixa_etaria") == F.col("_band"), "left")
    z = F.when(F.col("desvio_padrao") != 0,
               (F.col(total_col) - F.col("media_nota")) / F.col("desvio_padrao"))
    return joined.withColumn("z", z).drop("_band", "media_nota", "desvio_padrao")


def age_band_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded participant's overall score standardised against its band's snapshot row."""
    loaded = loaded_rows(spark, data_dir)
    rows = overall_score_rows(loaded, "tp_faixa_etaria", regular_only=False).select(
        "nu_inscricao", "nu_ano", "tp_faixa_etaria",
        F.col("nota_final").cast("double").alias("nota_total"))
    return with_band_zscore(rows, stored_statistics(spark, data_dir)).select(
        "nu_inscricao", "nu_ano", "tp_faixa_etaria", "nota_total", "z")


def zscore_outliers(spark: SparkSession, data_dir: str, limit: float = 3.0) -> DataFrame:
    """Regular participants more than ``limit`` stored deviations from their band mean."""
    loaded = loaded_rows(spark, data_dir)
    rows = overall_score_rows(loaded, "tp_faixa_etaria").select(
        "nu_inscricao", "nu_ano", "tp_faixa_etaria",
        F.col("nota_final").cast("double").alias("nota_total"))
    scored = with_band_zscore(rows, stored_statistics(spark, data_dir))
    return scored.where(F.abs("z") > limit).select(
        "nu_inscricao", "nu_ano", "tp_faixa_etaria", "nota_total", "z")


def band_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each regular participant's rank and percentile of overall score within its band.

    Ranks come from per-(band, score) counts and a running count over the
    distinct scores, joined back to the participants on (band, score); no
    window ever holds a band's participants.
    """
    scores = overall_score_rows(loaded_rows(spark, data_dir), "tp_faixa_etaria")
    ranks = value_ranks(scores, ["tp_faixa_etaria"], "nota_final").select(
        F.col("tp_faixa_etaria").alias("_band"), F.col("nota_final").alias("_score"),
        (F.col("_n") - F.col("_last") + 1).alias("posicao"),
        F.when(F.col("_n") > 1, (F.col("_first") - 1) / (F.col("_n") - 1))
        .otherwise(F.lit(0.0)).alias("percentil"))
    cond = (F.col("tp_faixa_etaria").eqNullSafe(F.col("_band"))
            & (F.col("nota_final") == F.col("_score")))
    return scores.join(ranks, cond).select(
        "nu_inscricao", "nu_ano", "tp_faixa_etaria", F.col("nota_final").cast("double"),
        F.col("posicao").cast("long"), "percentil")


def subject_score_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score distribution per exam year and subject among attended, scored answer sheets."""
    loaded = loaded_rows(spark, data_dir)
    sheets = loaded.select("nu_ano", F.inline(F.array(*[
        F.struct(F.lit(tag).alias("tp_prova"), F.col(f"tp_presenca_{s}").alias("_p"),
                 F.col(f"nu_nota_{s}").alias("nota"))
        for s, tag in zip(SUBJECTS, SUBJECT_TAGS)])))
    scored = sheets.where((F.col("_p") == 1) & F.col("nota").isNotNull())
    stats = score_statistics(scored, ["nu_ano", "tp_prova"], "nota", round_mean=False)
    return stats.select("nu_ano", "tp_prova", "quantidade", "media", "desvio_padrao",
                        "menor_nota", "maior_nota", *QUARTILES)


# ---- reference SQL (DuckDB dialect) of the jobs above ---------------------

_BASE = (RESPONSES_SQL, ALL_OVERALL_SQL, OVERALL_SQL)

BAND_PERCENTILE_RANK_SQL = with_ctes(*_BASE, select="""
SELECT o.nu_inscricao, o.nu_ano, p.tp_faixa_etaria, o.nota_final,
       rank() OVER (PARTITION BY p.tp_faixa_etaria ORDER BY o.nota_final DESC) AS posicao,
       percent_rank() OVER (PARTITION BY p.tp_faixa_etaria ORDER BY o.nota_final) AS percentil
FROM overall o JOIN loaded p USING (nu_inscricao, nu_ano)""")

SUBJECT_SCORE_STATISTICS_SQL = with_ctes(RESPONSES_SQL, select="""
SELECT nu_ano, tp_prova, count(*) AS quantidade, avg(nu_nota) AS media,
       stddev_samp(nu_nota) AS desvio_padrao, min(nu_nota) AS menor_nota,
       max(nu_nota) AS maior_nota, quantile_cont(nu_nota, 0.25) AS primeiro_quartil,
       quantile_cont(nu_nota, 0.5) AS mediana, quantile_cont(nu_nota, 0.75) AS terceiro_quartil
FROM responses WHERE tp_presenca = 1 AND nu_nota IS NOT NULL
GROUP BY nu_ano, tp_prova""")
