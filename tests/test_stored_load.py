"""The stored staging load, long registrations, and jobs that must not depend on file layout."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from exam_analytics.functions.times import utc_day, utc_hour
from exam_analytics.plans.analyses import participant_count, top_municipalities_by_score
from exam_analytics.plans.inputs import stored_staging
from exam_analytics.plans.stored_model import normalize_model
from exam_analytics.streaming.request_stream import stream_request_answers
from exam_analytics.streaming.staging_stream import stream_staging_load

TABLES = ("solicitacao", "estados", "gabarito")


@pytest.fixture
def own_tables(small_dir, tmp_path):
    for name in TABLES:
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)
    return str(tmp_path)


def rows(spark, small_dir, n):
    staging = spark.read.parquet(f"{small_dir}/microdados.parquet")
    clean = staging.where("nu_inscricao rlike '^[0-9]{12}$'").dropDuplicates(["nu_inscricao"])
    return clean.orderBy("nu_inscricao").limit(n)


def test_load_is_stored_once_and_follows_its_files(spark, small_dir, own_tables):
    folder = f"{own_tables}/microdados.parquet"
    rows(spark, small_dir, 20).write.parquet(folder)
    first = participant_count(spark, own_tables).first()[0]
    assert stored_staging(spark, own_tables)[1] == stored_staging(spark, own_tables)[1]
    plan = participant_count(spark, own_tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1 and "Join" not in plan
    more = rows(spark, small_dir, 20).withColumn(
        "nu_inscricao", F.concat(F.lit("9"), "nu_inscricao"))
    more.write.mode("append").parquet(folder)
    assert participant_count(spark, own_tables).first()[0] == 2 * first


def test_long_registrations_in_folders_and_streams(spark, small_dir, own_tables):
    long = rows(spark, small_dir, 10).withColumn(
        "nu_inscricao", F.concat(F.lit("999999"), "nu_inscricao"))
    long.coalesce(2).write.parquet(f"{own_tables}/microdados.parquet")
    loaded = participant_count(spark, own_tables).first()[0]
    batch = {r[0]: r[1] for r in normalize_model(spark, own_tables).collect()}
    assert batch["participante"] == loaded > 0
    assert {r[0]: r[1] for r in stream_staging_load(spark, own_tables).collect()} == batch


def test_requests_in_a_folder_and_a_later_file(spark, small_dir, own_tables, tmp_path):
    requests = spark.read.parquet(f"{small_dir}/solicitacao.parquet").dropDuplicates(
        ["id_solicitacao"]).limit(12)
    rows(spark, small_dir, 10).write.parquet(f"{own_tables}/microdados.parquet")
    (tmp_path / "solicitacao.parquet").rename(tmp_path / "unused")
    first = requests.limit(8)
    first.write.parquet(f"{own_tables}/solicitacao.parquet")
    new = first.limit(1).withColumn("id_solicitacao", F.lit(10**9).cast("long"))
    new.coalesce(1).write.parquet(f"{own_tables}/solicitacao_2.parquet")
    assert stream_request_answers(spark, own_tables).count() == 9


def test_equal_means_are_ordered_by_name(spark, small_dir, own_tables):
    people = rows(spark, small_dir, 4)
    number = F.row_number().over(Window.orderBy("nu_inscricao"))
    people = people.withColumn("n", number).withColumns({
        "no_municipio_esc": F.when(F.col("n") == 1, "Zeta").otherwise("Alfa"),
        "co_municipio_esc": F.when(F.col("n") == 1, 2).otherwise(1), "in_treineiro": F.lit(0),
        **{c: F.lit(1) for c in ("co_uf_esc", "tp_dependencia_adm_esc", "tp_localizacao_esc",
                                 "tp_sit_func_esc")},
        **{f"tp_presenca_{s}": F.lit(int(s == "cn")) for s in ("cn", "ch", "lc", "mt")},
        "nu_nota_cn": F.lit(100.4)}).drop("n")
    people.write.parquet(f"{own_tables}/microdados.parquet")
    got = top_municipalities_by_score(spark, own_tables).collect()
    assert [r.no_municipio_esc for r in got] == ["Alfa", "Zeta"]


def test_days_and_hours_are_utc_in_any_session(spark):
    micros = F.col("id") * 17 * 3_600_000_000 + 5
    times = spark.range(5).select(F.timestamp_micros(micros).alias("t"))
    cuts = times.select(utc_day("t").cast("string").alias("day"), F.unix_micros(utc_hour("t")))
    before = cuts.collect()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert cuts.collect() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
