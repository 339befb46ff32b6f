"""Data-quality jobs: the load's integrity rules and the staging anomalies behind them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exam_analytics.operators.integrity import (key_violations, length_violations, null_counts,
                                                reference_orphans)
from exam_analytics.plans.inputs import staged
from exam_analytics.plans.sql import RESPONSES_SQL, with_ctes
from exam_analytics.plans.stored_model import load_model
from exam_analytics.schemas import SUBJECT_TAGS, SUBJECTS
from exam_analytics.sources.staging import ANSWER_LIMIT, StagingLoad
from exam_analytics.sources.tables import (read_answer_keys, read_requests, read_staging,
                                           read_states)

KEYED_TABLES = (("estados", "COD"), ("gabarito", "co_prova"), ("solicitacao", "id_solicitacao"))
NOT_NULL_COLUMNS = ("nu_inscricao", "nu_ano", *[f"tp_presenca_{s}" for s in SUBJECTS])
ANSWER_COLUMNS = {f"tx_respostas_{s}": ANSWER_LIMIT for s in SUBJECTS}


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or repeated key values of the keyed input tables."""
    sources = {"estados": read_states(spark, data_dir),
               "gabarito": read_answer_keys(spark, data_dir),
               "solicitacao": read_requests(spark, data_dir)}
    parts = [key_violations(sources[table], [key]).select(
                 F.lit(table).alias("tabela"), F.col(key).cast("string").alias("chave"),
                 "linhas", "problema")
             for table, key in KEYED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique_registration_year(spark: SparkSession, data_dir: str,
                                   load: StagingLoad | None = None) -> DataFrame:
    """(registration, year) pairs that staging holds more than once, with their versions."""
    load = load or staged(spark, data_dir)
    rows = reduce(DataFrame.unionByName, [df.select("nu_inscricao", "nu_ano", "copias")
                                          for df in (load.loaded, load.rejected)])
    return (rows.where(F.col("nu_inscricao").isNotNull() & F.col("nu_ano").isNotNull())
            .groupBy("nu_inscricao", "nu_ano")
            .agg(F.sum("copias").alias("linhas"), F.count(F.lit(1)).alias("versoes"))
            .where(F.col("linhas") >= 2))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the staging columns that feed NOT NULL model columns."""
    return null_counts(read_staging(spark, data_dir), NOT_NULL_COLUMNS)


def check_lengths(spark: SparkSession, data_dir: str,
                  load: StagingLoad | None = None) -> DataFrame:
    """Distinct staging rows with an answer string over the 50-character limit."""
    rows = (load or staged(spark, data_dir)).rejected
    return length_violations(rows, ANSWER_COLUMNS, ["texto_inscricao", "nu_ano"]).select(
        F.col("texto_inscricao").alias("nu_inscricao"), "nu_ano", "coluna", F.col("comprimento").cast("int"))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan codes in the stored model's references: administration, school, site,
    age band, participant and booklet."""
    model = load_model(spark, data_dir)
    people, sheets, schools, sites = (model.table(name) for name in (
        "participante", "resposta_participante", "escola", "local_prova"))
    return reference_orphans(people, sheets, schools, sites, read_answer_keys(spark, data_dir))


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of every integrity rule of the load, in one plan."""
    load = staged(spark, data_dir)
    counts = {
        "primary_key": check_primary_keys(spark, data_dir).agg(F.count(F.lit(1))),
        "unique_registration_year":
            check_unique_registration_year(spark, data_dir, load).agg(F.count(F.lit(1))),
        "not_null": check_not_null(spark, data_dir).agg(F.sum("nulos")),
        "length": check_lengths(spark, data_dir, load).agg(F.count(F.lit(1))),
        "foreign_key": check_foreign_keys(spark, data_dir).agg(F.sum("linhas")),
        "unparsable_registration": load.rejected.agg(F.count_if(F.col("nu_inscricao").isNull())),
        "quarantined": load.rejected.agg(F.count(F.lit(1))),
    }
    parts = [df.select(F.lit(rule).alias("regra"),
                       F.coalesce(F.col(df.columns[0]).cast("long"), F.lit(0)).alias("violacoes"))
             for rule, df in counts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def municipality_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality codes spelled more than one way, per role (school or exam site)."""
    loaded = staged(spark, data_dir).loaded

    def variants(role: str, code: str, name: str) -> DataFrame:
        pairs = (loaded.where(F.col(code).isNotNull()).groupBy(code, name)
                 .agg(F.count(F.lit(1)).alias("_n")))
        return (pairs.groupBy(code)
                .agg(F.array_sort(F.collect_list(name)).alias("nomes"),
                     F.sum("_n").alias("linhas"))
                .where(F.size("nomes") >= 2)
                .select(F.lit(role).alias("papel"), F.col(code).alias("co_municipio"),
                        "nomes", "linhas"))

    return variants("escola", "co_municipio_esc", "no_municipio_esc").unionByName(
        variants("prova", "co_municipio_prova", "no_municipio_prova"))


def repeat_candidates_across_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations loaded in more than one exam year, with their years and age bands."""
    loaded = staged(spark, data_dir).loaded
    years = (loaded.groupBy("nu_inscricao")
             .agg(F.sort_array(F.collect_list(F.struct("nu_ano", "tp_faixa_etaria"))).alias("_y"))
             .where(F.size("_y") >= 2))
    return years.select("nu_inscricao",
                        F.transform("_y", lambda y: y["nu_ano"]).alias("anos"),
                        F.transform("_y", lambda y: y["tp_faixa_etaria"]).alias("faixas"))


def conflicting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per conflicting (registration, year) and subject, how its versions differ."""
    rows = staged(spark, data_dir).rejected.where(F.col("motivo") == "conflict")
    sheets = rows.select("nu_inscricao", "nu_ano", F.inline(F.array(*[
        F.struct(F.lit(tag).alias("tp_prova"),
                 F.struct(F.col(f"tp_presenca_{s}").alias("tp_presenca"),
                          F.col(f"nu_nota_{s}").alias("nu_nota"),
                          F.col(f"tx_respostas_{s}").alias("tx_resposta")).alias("_sheet"),
                 F.col(f"nu_nota_{s}").alias("_nota"))
        for s, tag in zip(SUBJECTS, SUBJECT_TAGS)])))
    return (sheets.groupBy("nu_inscricao", "nu_ano", "tp_prova")
            .agg(F.count(F.lit(1)).alias("versoes"),
                 F.count_distinct("_sheet").alias("_kinds"),
                 F.array_sort(F.collect_set("_nota")).alias("notas"))
            .where(F.col("_kinds") > 1).drop("_kinds"))


# ---- reference SQL (DuckDB dialect) of the jobs above ---------------------

CHECK_PRIMARY_KEYS_SQL = """
SELECT 'estados' AS tabela, CAST(COD AS VARCHAR) AS chave, count(*) AS linhas,
       CASE WHEN COD IS NULL THEN 'null' ELSE 'duplicate' END AS problema
FROM estados GROUP BY COD HAVING COD IS NULL OR count(*) > 1
UNION ALL
SELECT 'gabarito', CAST(co_prova AS VARCHAR), count(*),
       CASE WHEN co_prova IS NULL THEN 'null' ELSE 'duplicate' END
FROM gabarito GROUP BY co_prova HAVING co_prova IS NULL OR count(*) > 1
UNION ALL
SELECT 'solicitacao', CAST(id_solicitacao AS VARCHAR), count(*),
       CASE WHEN id_solicitacao IS NULL THEN 'null' ELSE 'duplicate' END
FROM solicitacao GROUP BY id_solicitacao HAVING id_solicitacao IS NULL OR count(*) > 1"""

CHECK_UNIQUE_REGISTRATION_YEAR_SQL = with_ctes(select="""
SELECT reg AS nu_inscricao, nu_ano, sum(copias) AS linhas, count(*) AS versoes
FROM classified WHERE reg IS NOT NULL AND nu_ano IS NOT NULL
GROUP BY reg, nu_ano HAVING sum(copias) >= 2""")

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS coluna, count(*) FILTER (WHERE {c} IS NULL) AS nulos FROM microdados"
    for c in NOT_NULL_COLUMNS)

CHECK_LENGTHS_SQL = with_ctes(select="\nUNION ALL\n".join(
    f"""SELECT nu_inscricao, nu_ano, 'tx_respostas_{s}' AS coluna,
       CAST(length(rtrim(tx_respostas_{s})) AS INTEGER) AS comprimento
FROM classified WHERE length(rtrim(tx_respostas_{s})) > 50""" for s in SUBJECTS))

_ORPHANS = """
SELECT 'escola_dependencia' AS relacao, CAST(tp_dependencia_adm_esc AS BIGINT) AS valor,
       count(*) AS linhas
FROM (SELECT DISTINCT co_municipio_esc, no_municipio_esc, co_uf_esc, tp_dependencia_adm_esc,
                      tp_localizacao_esc, tp_sit_func_esc
      FROM loaded WHERE co_municipio_esc IS NOT NULL)
WHERE tp_dependencia_adm_esc IS NOT NULL AND tp_dependencia_adm_esc NOT BETWEEN 1 AND 4
GROUP BY tp_dependencia_adm_esc
UNION ALL
SELECT 'participante_faixa', CAST(tp_faixa_etaria AS BIGINT), count(*) FROM loaded
WHERE tp_faixa_etaria IS NOT NULL AND tp_faixa_etaria NOT BETWEEN 1 AND 20
GROUP BY tp_faixa_etaria
UNION ALL
SELECT 'resposta_gabarito', CAST(co_prova AS BIGINT), count(*) FROM responses
WHERE co_prova IS NOT NULL AND co_prova NOT IN (SELECT co_prova FROM gabarito)
GROUP BY co_prova"""

CHECK_FOREIGN_KEYS_SQL = with_ctes(RESPONSES_SQL, select=_ORPHANS)

DATA_QUALITY_SUMMARY_SQL = with_ctes(RESPONSES_SQL, select=f"""
SELECT 'primary_key' AS regra, (SELECT count(*) FROM ({CHECK_PRIMARY_KEYS_SQL})) AS violacoes
UNION ALL SELECT 'unique_registration_year', (
    SELECT count(*) FROM (SELECT reg, nu_ano FROM classified
                          WHERE reg IS NOT NULL AND nu_ano IS NOT NULL
                          GROUP BY reg, nu_ano HAVING sum(copias) >= 2))
UNION ALL SELECT 'not_null', (SELECT sum(nulos) FROM ({CHECK_NOT_NULL_SQL}))
UNION ALL SELECT 'length', (
    SELECT {" + ".join(f"count(*) FILTER (WHERE length(rtrim(tx_respostas_{s})) > 50)"
                       for s in SUBJECTS)} FROM classified)
UNION ALL SELECT 'foreign_key', (SELECT coalesce(sum(linhas), 0) FROM ({_ORPHANS}))
UNION ALL SELECT 'unparsable_registration', (SELECT count(*) FROM classified WHERE reg IS NULL)
UNION ALL SELECT 'quarantined', (SELECT count(*) FROM classified WHERE motivo IS NOT NULL)""")

MUNICIPALITY_NAME_VARIANTS_SQL = with_ctes(select="""
SELECT 'escola' AS papel, co_municipio_esc AS co_municipio,
       list_sort(list(DISTINCT no_municipio_esc) FILTER (WHERE no_municipio_esc IS NOT NULL))
           AS nomes,
       count(*) AS linhas
FROM loaded WHERE co_municipio_esc IS NOT NULL GROUP BY co_municipio_esc
HAVING count(DISTINCT no_municipio_esc) >= 2
UNION ALL
SELECT 'prova', co_municipio_prova,
       list_sort(list(DISTINCT no_municipio_prova) FILTER (WHERE no_municipio_prova IS NOT NULL)),
       count(*)
FROM loaded WHERE co_municipio_prova IS NOT NULL GROUP BY co_municipio_prova
HAVING count(DISTINCT no_municipio_prova) >= 2""")

REPEAT_CANDIDATES_ACROSS_YEARS_SQL = with_ctes(select="""
SELECT nu_inscricao, list(nu_ano ORDER BY nu_ano) AS anos,
       list(tp_faixa_etaria ORDER BY nu_ano) AS faixas
FROM loaded GROUP BY nu_inscricao HAVING count(DISTINCT nu_ano) >= 2""")

CONFLICTING_VERSIONS_SQL = with_ctes(select="\nUNION ALL\n".join(f"""
SELECT reg AS nu_inscricao, nu_ano, '{s.upper()}' AS tp_prova, count(*) AS versoes,
       coalesce(list_sort(list(DISTINCT nu_nota_{s}) FILTER (WHERE nu_nota_{s} IS NOT NULL)),
                CAST([] AS DOUBLE[])) AS notas
FROM classified WHERE motivo = 'conflict' GROUP BY reg, nu_ano
HAVING count(DISTINCT (tp_presenca_{s}, nu_nota_{s}, tx_respostas_{s})) > 1""" for s in SUBJECTS))
