"""Participant results published as open data in which nobody can be singled out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exam_analytics.functions.scoring import attended
from exam_analytics.plans.inputs import job_root, loaded_rows
from exam_analytics.plans.sql import with_ctes
from exam_analytics.schemas import SUBJECTS
from exam_analytics.sources.store import CurrentTables

IDENTIFYING = ("nu_ano", "co_uf_prova", "co_municipio_prova", "tp_faixa_etaria", "tp_sexo",
               "tp_cor_raca")
PLACE = "co_municipio_prova"
SMALLEST_GROUP = 5
EXTRACT, OUTCOME = "dados_abertos", "resumo"


def publication_rules(rows: DataFrame, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """Per group of equal identifying values: publish as it is, without its place, or withhold.

    ``situacao`` is 'publicado', 'generalizado' or 'retido', ``linhas`` the group's
    size. Small groups are counted again without the municipality, only among
    themselves. All of it works on one row per group.
    """
    groups = rows.groupBy(*IDENTIFYING).agg(F.count(F.lit(1)).alias("linhas"))
    wider = [c for c in IDENTIFYING if c != PLACE]
    again = (groups.where(F.col("linhas") < smallest).groupBy(*wider)
             .agg(F.sum("linhas").alias("_juntas")).where(F.col("_juntas") >= smallest))
    return null_safe_join(groups, again, wider, "left").withColumn(
        "situacao", F.when(F.col("linhas") >= smallest, "publicado")
        .when(F.col("_juntas").isNotNull(), "generalizado").otherwise("retido")).drop("_juntas")


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on columns of the same names, null equal to null, keeping the left ones."""
    right = right.withColumnsRenamed({c: f"_r_{c}" for c in keys})
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in keys])
    return left.join(right, same, how).drop(*[f"_r_{c}" for c in keys])


def open_data_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extract as files in place of the earlier one, and return its rows.

    Every combination of the six identifying values occurs in at least five rows.
    :func:`extract_summary` tells how many participants were published unchanged,
    generalised or withheld.
    """
    loaded = loaded_rows(spark, data_dir)
    rules = publication_rules(loaded)
    rows = null_safe_join(loaded, rules.where("situacao <> 'retido'"), list(IDENTIFYING), "inner")
    place = F.when(F.col("situacao") == "publicado", F.col(PLACE))
    extract = rows.withColumn(PLACE, place).select(
        *IDENTIFYING, *[F.when(attended(s), F.col(f"nu_nota_{s}")).alias(f"nota_{s}")
                        for s in SUBJECTS], "nu_nota_redacao")
    summary = rules.groupBy("situacao").agg(F.sum("linhas").alias("participantes"))
    store = extract_store(spark, data_dir)
    store.replace({EXTRACT: extract, OUTCOME: summary})
    return store.read(EXTRACT)


def extract_store(spark: SparkSession, data_dir: str) -> CurrentTables:
    return CurrentTables(spark, job_root(spark, data_dir, "open_data"))


def extract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """``situacao`` and ``participantes`` of the current extract."""
    return extract_store(spark, data_dir).read(OUTCOME)


# ---- reference SQL (DuckDB dialect) ------------------------------------------

_NAMES = ", ".join(IDENTIFYING)
OPEN_DATA_EXTRACT_SQL = with_ctes(f"""
primeira AS (
    SELECT *, count(*) OVER (PARTITION BY {_NAMES}) AS juntos FROM loaded
),
segunda AS (
    SELECT * REPLACE (CASE WHEN juntos >= 5 THEN co_municipio_prova END AS co_municipio_prova)
    FROM primeira
)""", select=f"""
SELECT {_NAMES},
       {", ".join(f"CASE WHEN tp_presenca_{s} = 1 THEN nu_nota_{s} END AS nota_{s}"
                  for s in SUBJECTS)}, nu_nota_redacao
FROM segunda QUALIFY juntos >= 5 OR count(*) OVER (PARTITION BY {_NAMES}, juntos >= 5) >= 5""")
