"""What staging rows add to an append-only model.

Participants and answer sheets of (registration, year) pairs not stored yet, and
school or site profiles not stored yet, numbered above the stored maximum id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exam_analytics.operators.dimensions import (exam_site_dimension, school_dimension,
                                                 school_profiles, site_profiles)
from exam_analytics.operators.key_bits import without_keys
from exam_analytics.operators.keys import dense_ids
from exam_analytics.plans.model import build_model
from exam_analytics.schemas import SCHOOL_ATTRIBUTES, SITE_ATTRIBUTES
from exam_analytics.sources.store import AppendLog

PARTICIPANT_KEY = ["nu_inscricao", "nu_ano"]
KNOWN = "participante_conhecido"


def null_safe_anti(left: DataFrame, right: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Rows of ``left`` with no row of ``right`` equal on ``cols`` (NULL equals NULL)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"_r_{c}"]) for c in cols])
    return left.join(r, cond, "left_anti")


def _new_profiles(stored: DataFrame, candidates: DataFrame, attrs: tuple[str, ...],
                  id_col: str) -> DataFrame:
    """Profiles in ``candidates`` not stored yet, numbered above the stored maximum id."""
    fresh = null_safe_anti(candidates, stored, attrs)
    top = stored.agg(F.max(id_col)).first()[0] or 0
    return dense_ids(fresh, list(attrs), id_col, start=top + 1)


def stage_model_delta(spark: SparkSession, log: AppendLog, batch: str, rows: DataFrame) -> None:
    """Write what loaded staging ``rows`` add to the model in ``log`` into its open ``batch``.

    New profiles are numbered above the stored maximum id and written first, so that
    participants are linked to two small stored tables. What an earlier attempt at the
    batch has written is disregarded.
    """
    people = log.read("participante", (batch,))
    if people is None:
        log.stage(batch, {"escola": school_dimension(rows), "local_prova": exam_site_dimension(rows)})
    else:
        # Only keys are compared with all stored participants, not whole rows.
        known = rows.select(*PARTICIPANT_KEY).join(people.select(*PARTICIPANT_KEY),
                                                   PARTICIPANT_KEY, "left_semi")
        log.stage(batch, {KNOWN: known})
        rows = without_keys(rows, log.staged(batch, KNOWN), PARTICIPANT_KEY)
        if not rows.limit(1).count():
            return
        schools, sites = (log.read(name, (batch,)) for name in ("escola", "local_prova"))
        log.stage(batch, {
            "escola": _new_profiles(schools, school_profiles(rows), SCHOOL_ATTRIBUTES, "id_escola"),
            "local_prova": _new_profiles(sites, site_profiles(rows), SITE_ATTRIBUTES,
                                         "id_local_prova")})
    schools, sites = (log.read(name, (batch,), pending=batch) for name in ("escola", "local_prova"))
    model = build_model(spark, rows, schools=schools, sites=sites)
    log.stage(batch, {name: model[name] for name in ("participante", "resposta_participante")})
