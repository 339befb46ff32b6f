"""One report on the project's five questions, answered from the stored model.

All measures the questions need are sums over participants. One pass joins each
participant's answer sheets and essay and adds everything up by school type,
school, exam site and age band at once; the rankings then read that small table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exam_analytics.functions.labels import (ADMINISTRATION_LABELS, SCHOOL_TYPE_LABELS,
                                             decode_label)
from exam_analytics.functions.scoring import (ESSAY_TYPE, SCORE_TYPE, mean_half_even,
                                              mean_half_up, mean_order)
from exam_analytics.operators.dimensions import school_links, site_links
from exam_analytics.plans.analyses import TOP, one_if
from exam_analytics.plans.stored_model import PERSON, ExamModel, load_model
from exam_analytics.schemas import SCHOOL_MATCH, SITE_MATCH
from exam_analytics.sources.tables import read_states

GROUPS = ("tp_escola", "id_escola", "id_local_prova", "tp_faixa_etaria")


def person_scores(model: ExamModel) -> DataFrame:
    """Each participant's points ``S`` of ``A`` attended subjects, essay ``E`` and CN absence."""
    present = F.col("tp_presenca") == 1
    points = F.coalesce(F.col("nu_nota"), F.lit(0)).cast(SCORE_TYPE)
    sheets = model.table("resposta_participante").groupBy("id_participante").agg(
        F.coalesce(F.sum(F.when(present, points)), F.lit(0)).alias("S"),
        F.count_if(present).alias("A"),
        F.count_if((F.col("tp_prova") == "CN") & (F.col("tp_presenca") == 0)).alias("faltas"))
    essays = model.table("redacao").select(*PERSON, F.col("nu_nota_redacao").alias("E"))
    return (model.table("participante").join(sheets, "id_participante")
            .join(essays, PERSON, "left"))


def measures(model: ExamModel) -> DataFrame:
    """Counts and sums of all five questions, by each of :data:`GROUPS` on its own.

    ``nivel`` has a 0 bit for the column a row is grouped by.
    """
    regular = F.coalesce(~F.col("in_treineiro"), F.lit(False))
    attended = regular & (F.col("A") > 0)
    essay = F.coalesce(F.col("E"), F.lit(0)).cast(ESSAY_TYPE)
    overall = F.col("S") + essay * F.greatest(F.lit(1), F.col("A")).cast("decimal(10,0)")
    return person_scores(model).groupingSets(
        [[F.col(c)] for c in GROUPS], *[F.col(c) for c in GROUPS]).agg(
        F.grouping_id(*GROUPS).alias("nivel"),
        F.sum(one_if(regular)).alias("regulares"), F.sum("faltas").alias("faltas"),
        F.sum(F.when(attended, F.col("S"))).alias("soma_objetiva"),
        F.sum(one_if(attended)).alias("n_objetiva"),
        F.sum(F.when(regular, F.col("E").cast("long"))).alias("soma_redacao"),
        F.sum(one_if(regular & F.col("E").isNotNull())).alias("n_redacao"),
        F.sum(F.when(regular, overall)).alias("soma_final"))


def exam_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging into the stored model if it is new, then answer the five questions."""
    model = load_model(spark, data_dir)
    # Written once to the shared folder: the questions read it five times.
    found = measures(model).checkpoint()

    def by(column: str) -> DataFrame:
        others = (1 << len(GROUPS)) - 1 - (1 << (len(GROUPS) - 1 - GROUPS.index(column)))
        return found.where(F.col("nivel") == others)

    schools, sites = model.table("escola"), model.table("local_prova")
    # A participant is linked to one profile of its match key; later loads may bring a
    # smaller name for the same key, so names are looked up by key.
    school = by("id_escola").join(schools.select("id_escola", *SCHOOL_MATCH), "id_escola").join(
        school_links(schools), list(SCHOOL_MATCH))
    site = by("id_local_prova").join(sites.select("id_local_prova", *SITE_MATCH),
                                     "id_local_prova").join(site_links(sites), list(SITE_MATCH))
    states = read_states(spark, data_dir)
    bands = model.table("tipo_faixa_etaria")
    esfera = "tp_dependencia_adm_esc"
    return reduce(DataFrame.unionByName, [
        by("tp_escola").where("regulares > 0").select(
            F.lit(1).alias("questao"), F.lit(None).cast("int").alias("posicao"),
            F.array(decode_label("tp_escola", SCHOOL_TYPE_LABELS)).alias("grupo"),
            F.col("regulares").cast("double").alias("valor")),
        ranked(2, school, ["no_municipio_esc"], "soma_objetiva", "n_objetiva",
               F.col("total").cast("double") / F.col("n")),
        ranked(3, site, ["no_municipio_prova", "sg_uf_prova"], "faltas", None,
               F.col("total").cast("double")),
        ranked(4, school.join(states, F.col("co_uf_esc") == F.col("COD"), "left"),
               ["SIGLA", "no_municipio_esc", esfera], "soma_redacao", "n_redacao",
               mean_half_up("total", "n", 2),
               ["no_municipio_esc", "SIGLA", decode_label(esfera, ADMINISTRATION_LABELS)]),
        ranked(5, by("tp_faixa_etaria").join(bands, F.col("tp_faixa_etaria") == F.col("cd_tipo")),
               ["descricao"], "soma_final", "regulares", mean_half_even("total", "n")),
    ])


def ranked(question: int, rows: DataFrame, labels: list[str], total: str, count: str | None,
           value: Column, shown: list[str | Column] | None = None) -> DataFrame:
    """The ten groups with the highest total, or exact mean if ``count`` is given."""
    groups = rows.groupBy(*labels).agg(
        F.sum(total).alias("total"),
        (F.sum(count) if count else F.count(F.lit(1))).alias("n"))
    groups = groups.where("n > 0" if count else "total > 0")
    order = [F.desc(mean_order("total", "n") if count else "total"),
             *[F.asc_nulls_last(label) for label in labels]]
    best = groups.orderBy(*order).limit(TOP)
    place = F.row_number().over(Window.orderBy(*order))
    return best.select(F.lit(question).alias("questao"), place.alias("posicao"),
                       F.array(*(shown or labels)).alias("grupo"),
                       value.cast("double").alias("valor"))
