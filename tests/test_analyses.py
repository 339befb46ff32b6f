"""The analyses against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from exam_analytics.plans import analyses as A
from tests.conftest import assert_same_rows

CASES = [
    (A.participant_count, A.PARTICIPANT_COUNT_SQL, False),
    (A.participants_by_school_type, A.PARTICIPANTS_BY_SCHOOL_TYPE_SQL, False),
    (A.objective_totals, A.OBJECTIVE_TOTALS_SQL, False),
    (A.overall_totals, A.OVERALL_TOTALS_SQL, False),
    (A.top_municipalities_by_score, A.TOP_MUNICIPALITIES_BY_SCORE_SQL, True),
    (A.top_absence_sites, A.TOP_ABSENCE_SITES_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, sql, ordered):
    assert_same_rows(job(spark, sf_dir), duck, sql, ordered=ordered)
