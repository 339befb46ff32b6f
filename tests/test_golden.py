"""The jobs on the hand-worked eleven-participant fixture."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from exam_analytics.plans import analyses as A
from exam_analytics.plans import model as M
from exam_analytics.plans import stored_model as SM
from exam_analytics.plans import requests as R
from exam_analytics.plans import statistics as S
from exam_analytics.plans.inputs import loaded_rows
from tests import golden

TS = dt.datetime(2024, 2, 1, 12, 0, 0)
PAIRS = [(1, 2), (10, 1), (8, 9), (1, 5), (1, 6), (1, 7), (11, 11), (1, 999)]


@pytest.fixture(scope="module")
def fixture_dir(spark):
    requests = [(100 + i, "COMPARAR", a, b, TS, TS) for i, (a, b) in enumerate(PAIRS)]
    requests += [(200 + r, "NOTA", r, None, TS, TS) for r in (1, 6, 10, 999)]
    requests += [(300, "PERFIL", 1, None, TS, TS), (301, "PERFIL", 11, None, TS, TS)]
    return golden.write_tables(spark, tempfile.mkdtemp(prefix="golden-"), requests=requests)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_counts(spark, fixture_dir):
    assert A.participant_count(spark, fixture_dir).first()["count"] == 11
    counts = {r.tabela: r.linhas for r in SM.normalize_model(spark, fixture_dir).collect()}
    assert counts == {"tipo_dependencia_administrativa": 4, "tipo_faixa_etaria": 20,
                      "escola": 4, "local_prova": 2, "participante": 11,
                      "resposta_participante": 44, "quarentena": 0}


def test_school_type_groups_by_code(spark, fixture_dir):
    got = rows(A.participants_by_school_type(spark, fixture_dir).drop("tp_escola"))
    assert got == sorted([("Não respondeu", 3), ("Pública", 3), ("Privada", 1),
                          ("Não informado", 1), ("Não informado", 1)], key=str)


def test_rankings(spark, fixture_dir):
    assert [tuple(r) for r in A.top_municipalities_by_score(spark, fixture_dir).collect()] == [
        ("Bom Jesus", 2200.5), ("São Luís", 800.0)]
    assert [tuple(r) for r in A.top_absence_sites(spark, fixture_dir).collect()] == [
        ("Teresina", "PI", 3), ("Porto Alegre", "RS", 2)]
    assert [tuple(r) for r in A.top_essay_means(spark, fixture_dir).collect()] == [
        ("Bom Jesus", "RS", "Privada", 800.0), ("Bom Jesus", "PI", "Estadual", 600.0),
        ("São Luís", None, "Federal", 500.0)]
    assert [tuple(r) for r in A.top_age_bands(spark, fixture_dir).collect()] == [
        ("17 anos", 5000.0), ("18 anos", 1800.0), ("19 anos", 200.0), ("20 anos", 0.0)]


def test_totals(spark, fixture_dir):
    objective = {int(r.nu_inscricao): r.nota_final
                 for r in A.objective_totals(spark, fixture_dir).collect()}
    assert objective == {1: 2000, 2: 2401, 3: 800, 5: 1800, 11: 300}
    overall = {int(r.nu_inscricao): r.nota_final
               for r in A.overall_totals(spark, fixture_dir).collect()}
    assert overall == {1: 4400, 2: 5601, 3: 1800, 4: 0, 5: 3600, 7: 200, 8: 0, 9: 0, 11: 700}


def test_statistics_and_report(spark, fixture_dir):
    stats = {r.tp_faixa_etaria: tuple(r)[1:] for r in
             S.age_band_statistics(spark, fixture_dir).collect()}
    assert stats[2] == pytest.approx((2, 5000, 849.235244, 4400, 5601, 4700.25, 5000.5, 5300.75))
    assert stats[3] == pytest.approx((3, 1800, 1800, 0, 3600, 900, 1800, 2700))
    assert stats[4][:2] == (1, 200) and stats[4][2] is None
    assert stats[5] == pytest.approx((2, 0, 0, 0, 0, 0, 0, 0))
    assert stats[None][:2] == (1, 700)
    report = {r.descricao: tuple(r)[1:] for r in S.age_band_report(spark, fixture_dir).collect()}
    assert len(report) == 4
    assert report["17 anos"] == (2, 5000, 849, 4400, 5601, 4700, 5000, 5301)


def test_comparisons(spark, fixture_dir):
    got = {r.id_solicitacao: r.comparar_participantes
           for r in R.participant_comparison(spark, fixture_dir).collect()}
    want = [-1201, 2400, 0, -1.706518, None, None, None, None]
    for i, value in enumerate(want):
        if value is None:
            assert got[100 + i] is None
        else:
            assert got[100 + i] == pytest.approx(value, abs=1e-6)
    sql = {r.id_solicitacao: r.comparar_participantes
           for r in R.sql_score_functions(spark, fixture_dir).collect()}
    assert sql.keys() == got.keys()
    for k, v in got.items():
        assert (sql[k] is None and v is None) or sql[k] == pytest.approx(v)


@pytest.mark.parametrize("a,b", [(1, 8), (999, 8)])
def test_zero_deviation_fails(spark, fixture_dir, a, b):
    pairs = spark.createDataFrame([(1, a, b)], "id_solicitacao long, nu_inscricao_a long, "
                                               "nu_inscricao_b long")
    scores = R.registration_scores(loaded_rows(spark, fixture_dir),
                                   S.stored_statistics(spark, fixture_dir))
    with pytest.raises(PySparkException):
        R.compare_scores(pairs, scores).collect()
    assert R.compare_scores(pairs, scores, on_zero="null").first().comparar_participantes is None


def test_lookup_and_profiles(spark, fixture_dir):
    totals = {r.id_solicitacao: r.nota_total
              for r in R.total_score_lookup(spark, fixture_dir).collect()}
    assert totals == {201: 4400, 206: 1400, 210: 6800, 1199: None}
    profiles = R.participant_profiles(spark, fixture_dir).collect()
    assert [(r.id_solicitacao, r.descricao) for r in profiles] == [(300, "17 anos")]


def test_school_link_takes_smallest_name(spark, tmp_path):
    rows = golden.staging_rows()
    variant = dict(rows[0], nu_inscricao="12", no_municipio_esc="Bom Jesus ")
    data = golden.write_tables(spark, str(tmp_path), rows=rows + [variant])
    schools = M.school_dimension_job(spark, data)
    assert schools.count() == 5
    links = M.participant_links(spark, data).where(F.col("nu_inscricao").isin(1, 12))
    assert {r.escola_no_municipio for r in links.collect()} == {"Bom Jesus"}


def test_two_years_are_summed(spark, tmp_path):
    rows = golden.staging_rows() + golden.staging_rows(golden.PEOPLE[:1], year=2024)
    requests = [(1, "NOTA", 1, None, TS, TS)]
    data = golden.write_tables(spark, str(tmp_path), rows=rows, requests=requests)
    assert R.total_score_lookup(spark, data).first().nota_total == 8800


def test_repeats_and_conflicts(spark, tmp_path):
    rows = golden.staging_rows()
    conflict = dict(rows[1], nu_nota_cn=601.0)
    padded = dict(rows[2], nu_inscricao=" 3")        # same key as row 3, other text
    bad = dict(rows[3], nu_inscricao="abc")
    data = golden.write_tables(spark, str(tmp_path),
                               rows=rows + [rows[0], conflict, padded, bad])
    quarantine = sorted((r.nu_inscricao, r.motivo, r.copias)
                        for r in M.load_staging(spark, data).collect())
    assert quarantine == sorted([("2", "conflict", 1), ("2", "conflict", 1),
                                 ("3", "conflict", 1), (" 3", "conflict", 1),
                                 ("abc", "registration", 1)])
    assert A.participant_count(spark, data).first()["count"] == 9
