"""Loads onto the stored model: changes of staging, refused loads, and the report on it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from exam_analytics import schemas
from exam_analytics.plans import analyses as A
from exam_analytics.plans import exam_report as E
from exam_analytics.plans import quality as Q
from exam_analytics.plans import stored_model as SM
from exam_analytics.plans.inputs import loaded_rows
from exam_analytics.plans.model import ModelCheckError
from exam_analytics.sources.tables import read_answer_keys
from tests import golden

QUESTIONS = [A.participants_by_school_type, A.top_municipalities_by_score, A.top_absence_sites,
             A.top_essay_means, A.top_age_bands]


def add(spark, data: str, rows: list[dict]) -> None:
    df = spark.createDataFrame([tuple(r[c] for c in schemas.STAGING_COLUMNS) for r in rows],
                               schemas.STAGING)
    df.coalesce(1).write.mode("append").parquet(f"{data}/microdados.parquet")


def stored(model, name="resposta_participante"):
    return model.log.read(name).count()


def sheets(model):
    return sorted(map(tuple, model.table("resposta_participante").collect()), key=str)


def answers(spark, data):
    """The five questions as their own jobs answer them from staging."""
    found = []
    for number, job in enumerate(QUESTIONS, 1):
        for place, row in enumerate(job(spark, data).collect(), 1):
            *group, value = row[1:] if number == 1 else row
            found.append((number, None if number == 1 else place, group, float(value)))
    return sorted(found, key=str)


def report(spark, data):
    return sorted(((r.questao, r.posicao, r.grupo, r.valor)
                   for r in E.exam_report(spark, data).collect()), key=str)


def test_report_equals_the_single_analyses(spark, sf_dir):
    assert report(spark, sf_dir) == answers(spark, sf_dir)


def test_report_follows_staging_and_adds_nothing_twice(spark, tmp_path):
    data = golden.write_tables(spark, str(tmp_path))
    first = report(spark, data)
    assert first == answers(spark, data)
    model = SM.stored_model(spark, data)
    count = stored(model)
    assert report(spark, data) == first and stored(model) == count == 44
    # A new candidate whose school is spelled with a smaller name, a second version of
    # candidate 2 (both are withdrawn), and an exact repeat.
    rows = golden.staging_rows()
    add(spark, data, [dict(rows[0], nu_inscricao="12", no_municipio_esc="Ararapira"),
                      dict(rows[1], nu_nota_cn=1.0), rows[2]])
    later = report(spark, data)
    assert later == answers(spark, data) != first
    assert stored(model) == count + 4
    counts = {r.tabela: r.linhas for r in SM.normalize_model(spark, data).collect()}
    assert counts["participante"] == 11 and counts["resposta_participante"] == 44
    assert counts["escola"] == 4 and counts["quarentena"] == 2


def test_changed_rows_become_new_versions(spark, tmp_path):
    data = golden.write_tables(spark, str(tmp_path))
    model, keys = SM.load_model(spark, data), read_answer_keys(spark, data)
    before = model.log.read("resposta_participante", with_batch=True).collect()
    changed = loaded_rows(spark, data).where("nu_inscricao <> 3").withColumn(
        "nu_nota_mt", F.when(F.col("nu_inscricao") == 1, 990.0).otherwise(F.col("nu_nota_mt")))
    model.load(changed, keys)
    after = model.log.read("resposta_participante", with_batch=True).collect()
    assert set(before) < set(after) and len(after) == len(before) + 4
    people = {r.nu_inscricao: r.nu_nota for r in
              model.table("resposta_participante").where("tp_prova = 'MT'").collect()}
    assert people[1] == 990 and 3 not in people and len(people) == 10


def test_refused_load_leaves_the_model_as_it_was(spark, tmp_path):
    data = golden.write_tables(spark, str(tmp_path))
    model, keys = SM.load_model(spark, data), read_answer_keys(spark, data)
    before, counts = sheets(model), model.table("participante").count()
    twice = loaded_rows(spark, data).withColumn("nu_ano", F.lit(2024))
    with pytest.raises(ModelCheckError, match="participante_unico"):
        model.load(twice.unionByName(twice), keys)
    assert sheets(model) == before and model.table("participante").count() == counts
    model.load(twice, keys, year=2024)
    assert model.table("participante").count() == 2 * counts


def test_orphans_block_or_are_reported(spark, tmp_path, monkeypatch):
    rows = golden.staging_rows()
    odd = [dict(rows[0], nu_inscricao="21", tp_faixa_etaria=77),
           dict(rows[0], nu_inscricao="22", tp_dependencia_adm_esc=9, co_prova_cn=555)]
    data = golden.write_tables(spark, str(tmp_path), rows=rows + odd)
    found = {(r.relacao, r.valor, r.linhas) for r in Q.check_foreign_keys(spark, data).collect()}
    assert found == {("participante_faixa", 77, 1), ("escola_dependencia", 9, 1),
                     ("resposta_gabarito", 555, 1)}
    model = SM.load_model(spark, data)
    assert {(r.relacao, r.valor, r.linhas)
            for r in model.log.read("codigos_orfaos").collect()} == found
    assert model.table("participante").where("tp_faixa_etaria = 77").count() == 1
    # Participants that point to a school nobody stored must not become readable.
    build = SM.build_model

    def broken(*args, **options):
        tables = build(*args, **options)
        people = tables["participante"].withColumn("id_escola", F.lit(12345))
        return {**tables, "participante": people}

    monkeypatch.setattr(SM, "build_model", broken)
    with pytest.raises(ModelCheckError, match="participante_escola"):
        model.load(loaded_rows(spark, data).withColumn("nu_ano", F.lit(2030)),
                   read_answer_keys(spark, data), year=2030)
    assert model.table("participante").where("nu_ano = 2030").count() == 0


def test_year_by_year_keeps_ids_and_adds_nothing_twice(spark, tmp_path):
    later = [dict(r, no_municipio_esc="Outra Vila") for r in
             golden.staging_rows(golden.PEOPLE[:3], year=2024)]
    data = golden.write_tables(spark, str(tmp_path), rows=golden.staging_rows() + later)
    model, keys = SM.stored_model(spark, data), read_answer_keys(spark, data)
    model.load(loaded_rows(spark, data).where("nu_ano = 2023"), keys, year=2023)
    old = {name: {tuple(r) for r in model.table(name).collect()}
           for name in ("escola", "local_prova", "participante", "resposta_participante")}
    top = max(r.id_escola for r in model.table("escola").collect())
    counts = sorted(map(tuple, SM.incremental_year_load(spark, data).collect()))
    for name, rows in old.items():
        assert rows <= {tuple(r) for r in model.table(name).collect()}, name
    new = model.table("escola").where("no_municipio_esc = 'Outra Vila'").collect()
    assert len(new) == 3 and min(r.id_escola for r in new) > top
    total = stored(model)
    assert sorted(map(tuple, SM.incremental_year_load(spark, data).collect())) == counts
    assert stored(model) == total == 4 * 14


def test_append_only_check_sees_updates_and_deletions(spark, tmp_path):
    data = golden.write_tables(spark, str(tmp_path))
    assert SM.check_append_only(spark, data).count() == 0
    rows = [dict(r, nu_nota_cn=777.0) if r["nu_inscricao"] == "1" else r
            for r in golden.staging_rows() if r["nu_inscricao"] != "5"]
    spark.createDataFrame([tuple(r.values()) for r in rows], schemas.STAGING).write.mode(
        "overwrite").parquet(f"{data}/microdados.parquet")
    found = {(r.nu_inscricao, r.tp_prova, r.mudanca)
             for r in SM.check_append_only(spark, data).collect()}
    assert found == {(1, "CN", "updated"),
                     *((5, tag, "deleted") for tag in schemas.SUBJECT_TAGS)}
