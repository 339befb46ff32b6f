"""The project's five analyses and the score tables they rest on.

Scores are row-level expressions over the loaded staging rows. Analyses
that group by a linked school or site aggregate the staging rows by the
match key first and only then join the (small) link table, so the large
rows never cross a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exam_analytics.functions.labels import (ADMINISTRATION_LABELS, SCHOOL_TYPE_LABELS,
                                             decode_label)
from exam_analytics.functions.scoring import (attended_count, is_regular, mean_half_even,
                                              mean_half_up, mean_order, objective_sum_exact,
                                              overall_total_exact)
from exam_analytics.operators.broadcast import broadcast_if_small
from exam_analytics.operators.dimensions import linked_totals
from exam_analytics.operators.topk import top_k
from exam_analytics.plans.inputs import loaded_rows
from exam_analytics.plans.sql import (ALL_OVERALL_SQL, OBJECTIVE_SQL, OVERALL_SQL, RESPONSES_SQL,
                                      SCHOOL_LINK_SQL, SITE_LINK_SQL, with_ctes)
from exam_analytics.schemas import (SCHOOL_ATTRIBUTES, SCHOOL_MATCH, SITE_ATTRIBUTES,
                                    SITE_MATCH)
from exam_analytics.sources.lookups import age_bands
from exam_analytics.sources.tables import read_states

TOP = 10


# ---- score tables -------------------------------------------------------

def objective_score_rows(loaded: DataFrame, *extra: str) -> DataFrame:
    """Regular participants with an attended subject and their objective score.

    ``nota_final`` is an exact decimal; jobs aggregate it as such and turn
    results into doubles at the end.
    """
    return (loaded.where(is_regular() & (attended_count() > 0))
            .select("nu_inscricao", "nu_ano", *extra,
                    objective_sum_exact().alias("nota_final")))


def overall_score_rows(loaded: DataFrame, *extra: str, regular_only: bool = True) -> DataFrame:
    """Participants with their overall score S + E * max(1, A) as an exact decimal."""
    rows = loaded.where(is_regular()) if regular_only else loaded
    return rows.select("nu_inscricao", "nu_ano", *extra,
                       overall_total_exact().alias("nota_final"))


def as_double(df: DataFrame, *cols: str) -> DataFrame:
    """``df`` with the named columns cast to double, in place."""
    return df.select(*[F.col(c).cast("double").alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def objective_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objective score per regular participant; no row without an attended subject."""
    return as_double(objective_score_rows(loaded_rows(spark, data_dir)), "nota_final")


def overall_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall score per regular participant, the essay counted once per attended subject."""
    return as_double(overall_score_rows(loaded_rows(spark, data_dir)), "nota_final")


# ---- counts -------------------------------------------------------------

def participant_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of loaded participants, trainees included."""
    return loaded_rows(spark, data_dir).agg(F.count(F.lit(1)).alias("count"))


def participants_by_school_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular participants per declared school type code, with its label."""
    counts = (loaded_rows(spark, data_dir).where(is_regular())
              .groupBy("tp_escola").agg(F.count(F.lit(1)).alias("quantidade")))
    return counts.select("tp_escola",
                         decode_label("tp_escola", SCHOOL_TYPE_LABELS).alias("tipo_escola"),
                         "quantidade")


# ---- rankings -----------------------------------------------------------

def one_if(cond: Column) -> Column:
    """1 where ``cond`` holds, else 0 (a count as a sum)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def school_name_means(loaded: DataFrame, eligible: Column, value: Column, *group: str
                      ) -> DataFrame:
    """Sum (``_sum``) and count (``participantes``) of ``value`` over ``eligible``
    rows, per linked school name (and ``group`` columns of the match key)."""
    totals = linked_totals(loaded, SCHOOL_ATTRIBUTES, SCHOOL_MATCH, "no_municipio_esc",
                           {"_sum": F.when(eligible, value), "participantes": one_if(eligible)})
    return (totals.groupBy(*group, "no_municipio_esc")
            .agg(F.sum("_sum").alias("_sum"), F.sum("participantes").alias("participantes"))
            .where(F.col("participantes") > 0))


def objective_eligible() -> Column:
    return is_regular() & (attended_count() > 0)


def top_municipalities_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten linked school municipality names with the highest mean objective score."""
    means = school_name_means(loaded_rows(spark, data_dir), objective_eligible(),
                              objective_sum_exact()).select(
        "no_municipio_esc", mean_order("_sum", "participantes").alias("_mean"),
        (F.col("_sum").cast("double") / F.col("participantes")).alias("media_nota"))
    # Exact means decide the order: equal ones may differ once they are doubles.
    return top_k(means, [F.desc("_mean"), F.asc_nulls_last("no_municipio_esc")], TOP).drop("_mean")


def absences_by_site(loaded: DataFrame, subject: str = "cn") -> DataFrame:
    """Absentees (attendance 0) in ``subject`` per linked site name and abbreviation."""
    totals = linked_totals(loaded, SITE_ATTRIBUTES, SITE_MATCH, "no_municipio_prova",
                           {"_n": one_if(F.col(f"tp_presenca_{subject}") == 0)})
    return (totals.groupBy("no_municipio_prova", "sg_uf_prova")
            .agg(F.sum("_n").alias("quantidade")).where(F.col("quantidade") > 0))


def top_absence_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten sites with the most natural-sciences absentees, trainees included."""
    counts = absences_by_site(loaded_rows(spark, data_dir))
    return top_k(counts, [F.desc("quantidade"), F.asc_nulls_last("no_municipio_prova"),
                          F.asc_nulls_last("sg_uf_prova")], TOP)


def top_essay_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten highest essay means per school state, municipality and administration."""
    eligible = is_regular() & F.col("nu_nota_redacao").isNotNull()
    totals = linked_totals(
        loaded_rows(spark, data_dir), SCHOOL_ATTRIBUTES, SCHOOL_MATCH, "no_municipio_esc",
        {"_sum": F.when(eligible, F.col("nu_nota_redacao").cast("long")),
         "_n": one_if(eligible)})
    states = broadcast_if_small(read_states(spark, data_dir))
    linked = (totals.where(F.col("_n") > 0)
              .join(states, F.col("co_uf_esc") == F.col("COD"), "left"))
    groups = (linked.groupBy(F.col("SIGLA").alias("uf"),
                             F.col("no_municipio_esc").alias("municipio"),
                             "tp_dependencia_adm_esc")
              .agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
              .withColumn("_mean", mean_order("_sum", "_n")))
    best = top_k(groups, [F.desc("_mean"), F.asc_nulls_last("uf"),
                          F.asc_nulls_last("municipio"),
                          F.asc_nulls_last("tp_dependencia_adm_esc")], TOP)
    return best.select(
        "municipio", "uf",
        decode_label("tp_dependencia_adm_esc", ADMINISTRATION_LABELS).alias("esfera"),
        mean_half_up("_sum", "_n", 2).alias("media_redacao"))


def top_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten age-band labels with the highest mean overall score of regular participants."""
    scores = overall_score_rows(loaded_rows(spark, data_dir), "tp_faixa_etaria")
    per_band = (scores.groupBy("tp_faixa_etaria")
                .agg(F.sum("nota_final").alias("_sum"), F.count(F.lit(1)).alias("_n")))
    labelled = per_band.join(F.broadcast(age_bands(spark)),
                             F.col("tp_faixa_etaria") == F.col("cd_tipo"))
    means = labelled.groupBy("descricao").agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
    best = top_k(means, [F.desc(mean_order("_sum", "_n")), F.asc("descricao")], TOP)
    return best.select("descricao", mean_half_even("_sum", "_n").alias("media_nota"))


# ---- reference SQL (DuckDB dialect) of the jobs above ---------------------

PARTICIPANT_COUNT_SQL = with_ctes(select="SELECT count(*) AS count FROM loaded")

PARTICIPANTS_BY_SCHOOL_TYPE_SQL = with_ctes(select="""
SELECT tp_escola,
       CASE tp_escola WHEN 1 THEN 'Não respondeu' WHEN 2 THEN 'Pública'
                      WHEN 3 THEN 'Privada' ELSE 'Não informado' END AS tipo_escola,
       count(*) AS quantidade
FROM loaded WHERE in_treineiro = 0 GROUP BY tp_escola""")

OBJECTIVE_TOTALS_SQL = with_ctes(RESPONSES_SQL, OBJECTIVE_SQL,
                                 select="SELECT * FROM objective")

OVERALL_TOTALS_SQL = with_ctes(RESPONSES_SQL, ALL_OVERALL_SQL, OVERALL_SQL,
                               select="SELECT * FROM overall")

TOP_MUNICIPALITIES_BY_SCORE_SQL = with_ctes(RESPONSES_SQL, OBJECTIVE_SQL, SCHOOL_LINK_SQL, select="""
SELECT l.escola_nome AS no_municipio_esc, avg(o.nota_final) AS media_nota
FROM objective o JOIN school_link l USING (nu_inscricao, nu_ano)
GROUP BY l.escola_nome
ORDER BY media_nota DESC, no_municipio_esc NULLS LAST LIMIT 10""")

TOP_ABSENCE_SITES_SQL = with_ctes(RESPONSES_SQL, SITE_LINK_SQL, select="""
SELECT l.prova_nome AS no_municipio_prova, l.prova_uf AS sg_uf_prova, count(*) AS quantidade
FROM responses r JOIN site_link l USING (nu_inscricao, nu_ano)
WHERE r.tp_prova = 'CN' AND r.tp_presenca = 0
GROUP BY l.prova_nome, l.prova_uf
ORDER BY quantidade DESC, no_municipio_prova NULLS LAST, sg_uf_prova NULLS LAST LIMIT 10""")
