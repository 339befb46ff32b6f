"""Municipalities and school profiles as the exam years name them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exam_analytics.plans.inputs import job_root, loaded_rows
from exam_analytics.plans.sql import with_ctes
from exam_analytics.schemas import SCHOOL_MATCH
from exam_analytics.sources.store import CurrentTables

MUNICIPALITIES = "municipio"


def municipalities(loaded: DataFrame) -> DataFrame:
    """One row per municipality code, for schools and exam sites alike.

    Name and state are the ones most often mentioned with the code, ties to the
    smallest. Mentions are added up per code, name and state first, so a code held
    by a large share of the rows is a handful of rows afterwards.
    """
    def mention(role: str, school: int) -> F.Column:
        return F.struct(F.col(f"co_municipio_{role}").alias("co_municipio"),
                        F.col(f"no_municipio_{role}").alias("nome"),
                        F.col(f"co_uf_{role}").alias("uf"), F.lit(school).alias("escola"))

    mentions = (loaded.select(F.inline(F.array(mention("prova", 0), mention("esc", 1))))
                .where(F.col("co_municipio").isNotNull())
                .groupBy("co_municipio", "nome", "uf")
                .agg(F.sum("escola").alias("escolas"), F.count(F.lit(1)).alias("vezes")))

    def most_frequent(column: str) -> DataFrame:
        counted = mentions.groupBy("co_municipio", column).agg(F.sum("vezes").alias("vezes"))
        best = F.min(F.when(F.col(column).isNotNull(),
                            F.struct(-F.col("vezes"), F.col(column))))
        return counted.groupBy("co_municipio").agg(
            best[column].alias(column), F.count(column).alias(f"{column}s"))

    totals = mentions.groupBy("co_municipio").agg(
        F.sum("escolas").alias("escolas"), F.sum(F.col("vezes") - F.col("escolas")).alias("provas"))
    return (totals.join(most_frequent("nome"), "co_municipio")
            .join(most_frequent("uf"), "co_municipio")
            .select("co_municipio", F.col("nome").alias("no_municipio"), F.col("uf").alias("co_uf"),
                    F.col("nomes").alias("grafias"), "escolas", "provas"))


def municipality_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The municipality table, written as a whole and returned as stored."""
    store = CurrentTables(spark, job_root(spark, data_dir, "municipalities"))
    store.replace({MUNICIPALITIES: municipalities(loaded_rows(spark, data_dir))})
    return store.read(MUNICIPALITIES)


def school_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """School profiles that a municipality gains or loses from one exam year to the next.

    A municipality's next year is the next one in which it occurs. A profile is the
    five attributes schools are linked by; null equals null. Everything after the
    first count works on one row per profile and year.
    """
    profiles = (loaded_rows(spark, data_dir).where(F.col("co_municipio_esc").isNotNull())
                .groupBy(*SCHOOL_MATCH, "nu_ano").agg(F.count(F.lit(1)).alias("participantes")))
    code = Window.partitionBy("co_municipio_esc").orderBy("nu_ano")
    years = profiles.select("co_municipio_esc", "nu_ano").distinct().select(
        "co_municipio_esc", "nu_ano", F.lag("nu_ano").over(code).alias("antes"),
        F.lead("nu_ano").over(code).alias("depois"))
    own = Window.partitionBy(*SCHOOL_MATCH).orderBy("nu_ano")
    seen = profiles.withColumns({"_antes": F.lag("nu_ano").over(own),
                                 "_depois": F.lead("nu_ano").over(own)})
    both = seen.join(years, ["co_municipio_esc", "nu_ano"])

    def change(kind: str, first: str, second: str, here: str, neighbour: str) -> F.Column:
        moved = F.col(neighbour).isNotNull() & ~F.col(neighbour).eqNullSafe(F.col(here))
        return F.when(moved, F.struct(F.col(first).alias("ano_anterior"),
                                      F.col(second).alias("ano_seguinte"),
                                      F.lit(kind).alias("mudanca")))

    changes = F.array(change("saiu", "nu_ano", "depois", "_depois", "depois"),
                      change("entrou", "antes", "nu_ano", "_antes", "antes"))
    return (both.withColumn("_c", F.explode(changes)).where(F.col("_c").isNotNull())
            .select(*SCHOOL_MATCH, "_c.*", "participantes"))


# ---- reference SQL (DuckDB dialect) of the jobs above ---------------------

MUNICIPALITY_DIMENSION_SQL = with_ctes("""
mencoes AS (
    SELECT co_municipio_prova AS co, no_municipio_prova AS nome, co_uf_prova AS uf, 0 AS escola
    FROM loaded
    UNION ALL
    SELECT co_municipio_esc, no_municipio_esc, co_uf_esc, 1 FROM loaded
),
nomes AS (
    SELECT co, nome, row_number() OVER (PARTITION BY co ORDER BY count(*) DESC, nome) AS lugar
    FROM mencoes WHERE nome IS NOT NULL GROUP BY co, nome
),
ufs AS (
    SELECT co, uf, row_number() OVER (PARTITION BY co ORDER BY count(*) DESC, uf) AS lugar
    FROM mencoes WHERE uf IS NOT NULL GROUP BY co, uf
)""", select="""
SELECT m.co AS co_municipio, any_value(n.nome) AS no_municipio, any_value(u.uf) AS co_uf,
       count(DISTINCT m.nome) AS grafias, sum(escola) AS escolas, sum(1 - escola) AS provas
FROM mencoes m LEFT JOIN nomes n ON n.co = m.co AND n.lugar = 1
LEFT JOIN ufs u ON u.co = m.co AND u.lugar = 1
WHERE m.co IS NOT NULL GROUP BY m.co""")

_PROFILE = ", ".join(SCHOOL_MATCH)
SCHOOL_PROFILE_DRIFT_SQL = with_ctes(f"""
perfis AS (
    SELECT {_PROFILE}, nu_ano, count(*) AS participantes
    FROM loaded WHERE co_municipio_esc IS NOT NULL GROUP BY ALL
),
pares AS (
    SELECT a.co, a.nu_ano AS antes, min(b.nu_ano) AS depois
    FROM (SELECT DISTINCT co_municipio_esc AS co, nu_ano FROM perfis) a
    JOIN (SELECT DISTINCT co_municipio_esc AS co, nu_ano FROM perfis) b
      ON a.co = b.co AND b.nu_ano > a.nu_ano
    GROUP BY a.co, a.nu_ano
)""", select=f"""
SELECT p.{", p.".join(SCHOOL_MATCH)}, antes AS ano_anterior, depois AS ano_seguinte,
       CASE WHEN p.nu_ano = antes THEN 'saiu' ELSE 'entrou' END AS mudanca, p.participantes
FROM pares JOIN perfis p ON p.co_municipio_esc = co AND p.nu_ano IN (antes, depois)
WHERE NOT EXISTS (
    SELECT 1 FROM perfis o WHERE o.nu_ano = antes + depois - p.nu_ano
    AND {" AND ".join(f"o.{c} IS NOT DISTINCT FROM p.{c}" for c in SCHOOL_MATCH)})""")
