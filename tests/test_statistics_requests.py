"""Statistics and request jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from exam_analytics import schemas
from exam_analytics.functions.scoring import (is_regular, mean_half_even, mean_order,
                                              overall_total_exact)
from exam_analytics.plans import requests as R
from exam_analytics.plans import statistics as S
from tests import golden
from tests.conftest import assert_same_rows

CASES = [
    (S.band_percentile_rank, S.BAND_PERCENTILE_RANK_SQL),
    (S.subject_score_statistics, S.SUBJECT_SCORE_STATISTICS_SQL),
    (R.request_dedup, R.REQUEST_DEDUP_SQL),
    (R.total_score_lookup, R.TOTAL_SCORE_LOOKUP_SQL),
    (R.participant_profiles, R.PARTICIPANT_PROFILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.fixture(scope="module")
def scores(spark, sf_dir):
    """Overall scores as exact decimals: (registration, year, age band, regular, score)."""
    loaded = S.loaded_rows(spark, sf_dir).select(
        "nu_inscricao", "nu_ano", "tp_faixa_etaria", is_regular(), overall_total_exact())
    return [tuple(r) for r in loaded.collect()]


def by_band(scores, years=False):
    found: dict = {}
    for _, year, band, regular, score in scores:
        if regular:
            found.setdefault((year, band) if years else band, []).append(Fraction(score))
    return found


def described(values):
    """Count, rounded mean, deviation, extremes and quartiles of exact numbers."""
    values, n = sorted(values), len(values)
    mean = sum(values) / n
    squares = sum((v - mean) ** 2 for v in values)

    def at(share):
        place = share * (n - 1)
        low = int(place)
        return float(values[low] + (place - low) * (values[min(low + 1, n - 1)] - values[low]))

    return (n, float(round(mean)), math.sqrt(squares / (n - 1)) if n > 1 else None,
            float(values[0]), float(values[-1]), *(at(Fraction(i, 4)) for i in (1, 2, 3)))


def close(got, want):
    return all(g is w if w is None else g == pytest.approx(w, rel=1e-9, abs=1e-9)
               for g, w in zip(got, want, strict=True))


def test_statistics_by_plain_arithmetic(spark, sf_dir, scores):
    got = {r[0]: tuple(r)[1:] for r in S.age_band_statistics(spark, sf_dir).collect()}
    want = {band: described(values) for band, values in by_band(scores).items()}
    assert got.keys() == want.keys() and all(close(got[k], want[k]) for k in want)
    got = {tuple(r)[:2]: tuple(r)[2:]
           for r in S.age_band_statistics_by_year(spark, sf_dir).collect()}
    want = {key: described(values) for key, values in by_band(scores, years=True).items()}
    assert got.keys() == want.keys() and all(close(got[k], want[k]) for k in want)


def test_zscores_by_plain_arithmetic(spark, sf_dir, scores):
    bands = {band: described(values) for band, values in by_band(scores).items()}

    def z(band, score):
        if band is None or band not in bands or not bands[band][2]:
            return None
        return (float(score) - bands[band][1]) / bands[band][2]

    want = {s[:2]: (s[3], z(s[2], s[4])) for s in scores}
    got = {tuple(r)[:2]: r.z for r in S.age_band_zscores(spark, sf_dir).collect()}
    assert got.keys() == want.keys() and all(close([got[k]], [want[k][1]]) for k in want)
    outliers = {tuple(r)[:2] for r in S.zscore_outliers(spark, sf_dir).collect()}
    assert outliers == {k for k, (regular, v) in want.items()
                        if regular and v is not None and abs(v) > 3}


def test_comparisons_by_plain_arithmetic(spark, sf_dir, scores):
    bands = {band: described(values) for band, values in by_band(scores).items()}
    total, latest = {}, {}
    for reg, year, band, _, score in sorted(scores, key=lambda s: s[1]):
        total[reg], latest[reg] = total.get(reg, 0) + score, band

    def compared(a, b):
        if a not in total or b not in total:
            return None
        x, y = latest[a], latest[b]
        if x is not None and x == y:
            return float(total[a] - total[b])
        if x is None or y is None or not bands[x][2] or not bands[y][2]:
            return None
        return ((float(total[a]) - bands[x][1]) / bands[x][2]
                - (float(total[b]) - bands[y][1]) / bands[y][2])

    pairs = R.participant_comparison(spark, sf_dir).collect()
    assert len(pairs) > 100
    assert all(close([r.comparar_participantes], [compared(r.nu_inscricao_a, r.nu_inscricao_b)])
               for r in pairs)
    sql = {r.id_solicitacao: r.comparar_participantes
           for r in R.sql_score_functions(spark, sf_dir).collect()}
    assert all(close([sql[r.id_solicitacao]], [r.comparar_participantes]) for r in pairs)


def test_snapshot_is_kept_until_refreshed(spark, tmp_path):
    rows = golden.staging_rows() + golden.staging_rows(golden.PEOPLE[:2], year=2024)
    data = golden.write_tables(spark, str(tmp_path), rows=rows[:11])
    first = sorted(map(tuple, S.age_band_statistics(spark, data).collect()), key=str)
    more = spark.createDataFrame([tuple(r.values()) for r in rows[11:]], schemas.STAGING)
    more.write.mode("append").parquet(f"{data}/microdados.parquet")
    assert sorted(map(tuple, S.age_band_statistics(spark, data).collect()), key=str) == first
    moved = {r.tp_faixa_etaria: r for r in S.refresh_age_band_statistics(spark, data).collect()}
    assert (moved[2].quantidade_antes, moved[2].quantidade_depois) == (2, 4)
    assert moved[2].media_nota_antes == 5000 and moved[2].mediana_depois == 5000.5
    assert moved[3].quantidade_antes == moved[3].quantidade_depois == 3
    assert {r.tp_faixa_etaria: r.quantidade for r in S.age_band_statistics(spark, data).collect()
            }[2] == 4


def test_refresh_with_one_year_has_nothing_before(spark, tmp_path):
    data = golden.write_tables(spark, str(tmp_path))
    rows = S.refresh_age_band_statistics(spark, data).collect()
    assert len(rows) == 5 and all(r.quantidade_antes is None for r in rows)


def test_means_of_millions_are_rounded_and_ordered_exactly(spark):
    # Made-up sums of three million scores: just below a half, a half, and just above.
    n = 3_000_000
    half = Decimal("1801.5") * n
    sums = [half - Decimal("0.1"), half, half + Decimal("0.1"), half + n]
    df = spark.createDataFrame([(s, n) for s in sums], "total decimal(23,6), n bigint")
    rounded = [r[0] for r in df.select(mean_half_even("total", "n")).collect()]
    assert rounded == [1801, 1802, 1802, 1802]
    ordered = df.orderBy(F.desc(mean_order("total", "n"))).collect()
    assert [r.total for r in ordered] == sums[::-1]


def test_comparison_is_antisymmetric(spark, sf_dir):
    pairs = R.requests_of(spark, sf_dir, R.COMPARAR).select(
        "id_solicitacao", "nu_inscricao_a", "nu_inscricao_b")
    swapped = pairs.select("id_solicitacao", F.col("nu_inscricao_b").alias("nu_inscricao_a"),
                           F.col("nu_inscricao_a").alias("nu_inscricao_b"))
    scores = R.registration_scores(R.loaded_rows(spark, sf_dir),
                                   S.stored_statistics(spark, sf_dir))
    fwd = {r.id_solicitacao: r.comparar_participantes
           for r in R.compare_scores(pairs, scores).collect()}
    back = {r.id_solicitacao: r.comparar_participantes
            for r in R.compare_scores(swapped, scores).collect()}
    assert fwd.keys() == back.keys()
    for k, v in fwd.items():
        assert (v is None and back[k] is None) or abs(v + back[k]) < 1e-9


def test_approx_quartiles_within_rank_bound(spark, sf_dir):
    approx = S.approx_age_band_quartiles(spark, sf_dir).collect()
    scores = S.overall_score_rows(S.loaded_rows(spark, sf_dir), "tp_faixa_etaria").collect()
    by_band: dict = {}
    for r in scores:
        by_band.setdefault(r.tp_faixa_etaria, []).append(float(r.nota_final))
    for row in approx:
        values = sorted(by_band[row.tp_faixa_etaria])
        n = len(values)
        assert row.quantidade == n
        assert row.primeiro_quartil <= row.mediana <= row.terceiro_quartil
        for p, v in ((0.25, row.primeiro_quartil), (0.5, row.mediana), (0.75, row.terceiro_quartil)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_approx_distinct_requested(spark, sf_dir, duck):
    got = {r.dia: r.inscricoes for r in R.approx_distinct_requested(spark, sf_dir).collect()}
    want = dict(duck.sql(R.DISTINCT_REQUESTED_EXACT_SQL).fetchall())
    assert got.keys() == want.keys()
    for day, exact in want.items():
        if exact < 100:
            assert got[day] == exact
        else:
            assert abs(got[day] - exact) <= 0.05 * exact
