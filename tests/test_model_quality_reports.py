"""Model, data-quality and report jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from exam_analytics.plans import model as M
from exam_analytics.plans import stored_model as SM
from exam_analytics.schemas import SCHOOL_ATTRIBUTES, SITE_ATTRIBUTES
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("job,attrs,id_col", [
    (M.school_dimension_job, SCHOOL_ATTRIBUTES, "id_escola"),
    (M.exam_site_dimension_job, SITE_ATTRIBUTES, "id_local_prova"),
])
def test_dimension_ids_unique_and_dense(spark, sf_dir, duck, job, attrs, id_col):
    dim = job(spark, sf_dir)
    rows = dim.collect()
    ids = [r[id_col] for r in rows]
    assert None not in ids and len(set(ids)) == len(ids) == max(ids) == len(rows)
    where = "WHERE co_municipio_esc IS NOT NULL" if id_col == "id_escola" else ""
    sql = M.with_ctes(select=f"SELECT DISTINCT {', '.join(attrs)} FROM loaded {where}")
    assert_same_rows(dim.select(*attrs), duck, sql)
    again = {tuple(r[a] for a in attrs): r[id_col] for r in job(spark, sf_dir).collect()}
    assert again == {tuple(r[a] for a in attrs): r[id_col] for r in rows}


def test_model_rows_per_participant(spark, sf_dir):
    model = SM.load_model(spark, sf_dir)
    per = model.table("resposta_participante").groupBy("id_participante").count()
    assert per.where(F.col("count") != 4).count() == 0
    assert per.count() == model.table("participante").count()
