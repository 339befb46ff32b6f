"""Normalisation: from staging rows to the tables of the relational model.

The model holds the two seeded lookups, ``escola`` and ``local_prova``
(distinct profiles with integer ids), ``participante`` (one row per loaded
staging row, linked to a school profile and an exam site) and
``resposta_participante`` (four answer sheets per participant). Building it
needs no join of the large rows to each other: participants and answer
sheets are narrow projections of the same staging row, and only the small
link tables are joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exam_analytics.operators.dimensions import (exam_site_dimension,
                                                 loaded_school_links, loaded_site_links,
                                                 school_dimension, school_links, site_links)
from exam_analytics.operators.participants import (essays as essay_rows, participant_id,
                                                   participants as participant_rows,
                                                   unpivot_responses as unpivot)
from exam_analytics.plans.inputs import loaded_rows, staged
from exam_analytics.plans.sql import RESPONSES_SQL, SCHOOL_LINK_SQL, SITE_LINK_SQL, with_ctes
from exam_analytics.schemas import PARTICIPANT_ATTRIBUTES, SCHOOL_MATCH, SITE_MATCH
from exam_analytics.sources.lookups import seed_lookups

MODEL_TABLES = ("tipo_dependencia_administrativa", "tipo_faixa_etaria", "escola",
                "local_prova", "participante", "resposta_participante")
QUARANTINE = "quarentena"


class ModelCheckError(RuntimeError):
    """A blocking integrity rule failed; nothing was published."""


# ---- the load of staging ---------------------------------------------------

def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read staging by name and type, split it into loaded and quarantined rows,
    write them, and return the quarantine."""
    return staged(spark, data_dir).quarantine


# ---- single tables -----------------------------------------------------------

def school_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``escola``: distinct school profiles with a unique integer id."""
    return school_dimension(loaded_rows(spark, data_dir))


def exam_site_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``local_prova``: distinct exam-site profiles with a unique integer id."""
    return exam_site_dimension(loaded_rows(spark, data_dir))


def participants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participant rows: twelve attributes per loaded row, trainee flag as boolean."""
    return participant_rows(loaded_rows(spark, data_dir))


def essays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``redacao``: one essay score per participant who has one."""
    return essay_rows(loaded_rows(spark, data_dir))


def link_rows(loaded: DataFrame, schools: DataFrame, sites: DataFrame,
              keep: tuple[str, ...] = ("nu_inscricao", "nu_ano")) -> DataFrame:
    """Every loaded row with its linked school and site (NULL when unlinked).

    ``schools`` and ``sites`` are link tables (one row per match key, see
    :func:`exam_analytics.operators.dimensions.best_match`). They hold one
    row per distinct key, which adaptive execution broadcasts when small;
    otherwise the join is a sort-merge join with skewed keys split. Most rows
    name no school; they can match none and stay out of that join.
    """
    rows = loaded.select(*keep, *SCHOOL_MATCH, *SITE_MATCH)
    named = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in SCHOOL_MATCH])
    return (rows.where(named).join(schools, list(SCHOOL_MATCH), "left")
            .unionByName(rows.where(~named), allowMissingColumns=True)
            .join(sites, list(SITE_MATCH), "left"))


def participant_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each participant's linked school profile and exam site attributes."""
    loaded = loaded_rows(spark, data_dir)
    schools = loaded_school_links(loaded).withColumn("_school", F.lit(True))
    sites = loaded_site_links(loaded).withColumn("_site", F.lit(True))
    linked = link_rows(loaded, schools, sites)
    school = F.col("_school").isNotNull()
    site = F.col("_site").isNotNull()
    return linked.select(
        "nu_inscricao", "nu_ano",
        F.when(school, F.col("no_municipio_esc")).alias("escola_no_municipio"),
        F.when(school, F.col("co_uf_esc")).alias("escola_co_uf"),
        F.when(school, F.col("tp_dependencia_adm_esc")).alias("escola_dependencia_adm"),
        F.when(site, F.col("no_municipio_prova")).alias("prova_no_municipio"),
        F.when(site, F.col("sg_uf_prova")).alias("prova_sg_uf"))


# ---- the whole model ---------------------------------------------------------

def build_model(spark: SparkSession, loaded: DataFrame,
                schools: DataFrame | None = None, sites: DataFrame | None = None,
                keep: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """The model tables from loaded rows (lazy).

    ``schools`` and ``sites`` are existing dimensions to link against;
    by default they are built from ``loaded``. ``keep`` names further columns of
    ``loaded`` for the participants.
    """
    escola = schools if schools is not None else school_dimension(loaded)
    local = sites if sites is not None else exam_site_dimension(loaded)
    # The link ids are joined onto each participant's own projection, so
    # only the small link tables are joined; staging rows never meet
    # themselves in a join.
    attrs = ("nu_inscricao", *PARTICIPANT_ATTRIBUTES, *keep)
    base = loaded.select(*attrs, F.col("in_treineiro").alias("_trainee_code"),
                         *SCHOOL_MATCH, *SITE_MATCH)
    linked = link_rows(base, school_links(escola, with_id=True).drop("no_municipio_esc"),
                       site_links(local, with_id=True).drop("no_municipio_prova"),
                       keep=(*attrs, "_trainee_code"))
    participante = linked.select(*attrs, (F.col("_trainee_code") > 0).alias("in_treineiro"),
                                 participant_id().alias("id_participante"),
                                 "id_escola", "id_local_prova")
    resposta = unpivot(loaded, with_ids=True)
    return {**seed_lookups(spark), "escola": escola, "local_prova": local,
            "participante": participante, "resposta_participante": resposta}


# ---- reference SQL (DuckDB dialect) of the jobs above ---------------------

LOAD_STAGING_SQL = with_ctes(select="""
SELECT nu_inscricao, nu_ano, motivo, copias FROM classified WHERE motivo IS NOT NULL""")

PARTICIPANTS_SQL = with_ctes(select="""
SELECT nu_inscricao, nu_ano, tp_faixa_etaria, tp_sexo, tp_estado_civil, tp_cor_raca,
       tp_nacionalidade, tp_st_conclusao, tp_ano_concluiu, tp_escola, tp_ensino,
       in_treineiro > 0 AS in_treineiro
FROM loaded""")

PARTICIPANT_LINKS_SQL = with_ctes(SCHOOL_LINK_SQL, SITE_LINK_SQL, select="""
SELECT l.nu_inscricao, l.nu_ano, sl.escola_nome AS escola_no_municipio,
       sl.escola_uf AS escola_co_uf, sl.escola_adm AS escola_dependencia_adm,
       tl.prova_nome AS prova_no_municipio, tl.prova_uf AS prova_sg_uf
FROM loaded l
LEFT JOIN school_link sl USING (nu_inscricao, nu_ano)
LEFT JOIN site_link tl USING (nu_inscricao, nu_ano)""")

UNPIVOT_RESPONSES_SQL = with_ctes(RESPONSES_SQL, select="SELECT * FROM responses")

ESSAYS_SQL = with_ctes(select="""
SELECT nu_inscricao, nu_ano, nu_nota_redacao FROM loaded WHERE nu_nota_redacao IS NOT NULL""")

MODEL_COUNTS_SQL = with_ctes(select="""
SELECT 'tipo_dependencia_administrativa' AS tabela, 4 AS linhas
UNION ALL SELECT 'tipo_faixa_etaria', 20
UNION ALL SELECT 'escola', count(*) FROM (
    SELECT DISTINCT co_municipio_esc, no_municipio_esc, co_uf_esc, tp_dependencia_adm_esc,
                    tp_localizacao_esc, tp_sit_func_esc
    FROM loaded WHERE co_municipio_esc IS NOT NULL)
UNION ALL SELECT 'local_prova', count(*) FROM (
    SELECT DISTINCT co_municipio_prova, no_municipio_prova, co_uf_prova, sg_uf_prova
    FROM loaded)
UNION ALL SELECT 'participante', count(*) FROM loaded
UNION ALL SELECT 'resposta_participante', 4 * count(*) FROM loaded
UNION ALL SELECT 'quarentena', count(*) FROM classified WHERE motivo IS NOT NULL""")
