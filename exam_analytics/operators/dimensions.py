"""School and exam-site dimensions and the links of participants to them.

A dimension row is a distinct profile of the staging attributes; a
participant links to a profile by a subset of them (not the name). When
several profiles match, the one with the smallest name (by code points,
NULL last) is linked, so every participant links to at most one profile.

Every link table maps a match key to one profile, and has one row per
distinct key: analyses aggregate the large staging rows by the match key
first and join these small tables afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exam_analytics.operators.keys import dense_ids
from exam_analytics.schemas import (SCHOOL_ATTRIBUTES, SCHOOL_MATCH, SITE_ATTRIBUTES,
                                    SITE_MATCH)


def school_profiles(loaded: DataFrame) -> DataFrame:
    """Distinct six-attribute school profiles with a municipality code."""
    return (loaded.where(F.col("co_municipio_esc").isNotNull())
            .select(*SCHOOL_ATTRIBUTES).distinct())


def site_profiles(loaded: DataFrame) -> DataFrame:
    """Distinct four-attribute exam-site profiles, NULLs included."""
    return loaded.select(*SITE_ATTRIBUTES).distinct()


def school_dimension(loaded: DataFrame, start: int = 1) -> DataFrame:
    """``escola``: school profiles numbered with a unique ``id_escola``."""
    return dense_ids(school_profiles(loaded), list(SCHOOL_ATTRIBUTES), "id_escola", start)


def exam_site_dimension(loaded: DataFrame, start: int = 1) -> DataFrame:
    """``local_prova``: site profiles numbered with a unique ``id_local_prova``."""
    return dense_ids(site_profiles(loaded), list(SITE_ATTRIBUTES), "id_local_prova", start)


def best_match(dimension: DataFrame, match_cols: tuple[str, ...], name_col: str,
               id_col: str | None = None) -> DataFrame:
    """One profile per match key: the smallest name, NULL last.

    Keys holding a NULL never match in an equi-join, so their rows are
    harmless and are not filtered out (a filter here would be pushed below
    the profiles' aggregation and keep it from being shared with other
    branches of the same plan). Returns the match columns, ``name_col`` and
    ``id_col`` when given.
    """
    keep = [F.col(name_col).isNull().alias("_null_name"), F.col(name_col).alias(name_col)]
    if id_col:
        keep.append(F.col(id_col).alias(id_col))
    best = dimension.groupBy(*match_cols).agg(F.min(F.struct(*keep)).alias("_best"))
    cols = [f"_best.{name_col}"] + ([f"_best.{id_col}"] if id_col else [])
    return best.select(*match_cols, *cols)


def school_links(schools: DataFrame, with_id: bool = False) -> DataFrame:
    """Match key (five school attributes) to the linked school's name (and id)."""
    return best_match(schools, SCHOOL_MATCH, "no_municipio_esc",
                      "id_escola" if with_id else None)


def site_links(sites: DataFrame, with_id: bool = False) -> DataFrame:
    """Match key (site code, state code, abbreviation) to the linked site's name (and id)."""
    return best_match(sites, SITE_MATCH, "no_municipio_prova",
                      "id_local_prova" if with_id else None)


def loaded_school_links(loaded: DataFrame) -> DataFrame:
    """Match key to linked school name, from the loaded rows' profiles.

    Profiles without a municipality code are kept here: their key holds a
    NULL and never matches, and leaving them in lets the plan share one
    aggregation of the rows with other branches.
    """
    return school_links(loaded.select(*SCHOOL_ATTRIBUTES).distinct())


def loaded_site_links(loaded: DataFrame) -> DataFrame:
    return site_links(site_profiles(loaded))


def linked_totals(loaded: DataFrame, attrs: tuple[str, ...], match: tuple[str, ...],
                  name_col: str, sums: dict[str, Column]) -> DataFrame:
    """Per linkable match key: the linked profile's name and sums over the key's rows.

    The rows are aggregated once per profile (``attrs``), with each entry
    of ``sums`` summed as a conditional expression; both the link (smallest
    name per key) and the per-key sums are derived from that one aggregate,
    so the large rows are read and shuffled once and only per-profile rows
    are joined.
    """
    profiles = loaded.groupBy(*attrs).agg(*[F.sum(e).alias(n) for n, e in sums.items()])
    totals = profiles.groupBy(*match).agg(*[F.sum(n).alias(n) for n in sums])
    return totals.join(best_match(profiles, match, name_col), list(match))
