"""Score formulas of the project, as column expressions over a staging row.

A participant's four answer sheets sit side by side in one staging row, so
every per-participant total is a row-level expression: no join and no
shuffle is needed to score a participant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from exam_analytics.schemas import SUBJECTS


def attended(subject: str) -> Column:
    """True when the subject's attendance code is 1 (present)."""
    return F.coalesce(F.col(f"tp_presenca_{subject}") == 1, F.lit(False))


def attended_count() -> Column:
    """Number of subjects with attendance 1, NULL scores included."""
    total = None
    for s in SUBJECTS:
        term = F.when(attended(s), F.lit(1)).otherwise(F.lit(0))
        total = term if total is None else total + term
    return total


# Totals are summed as decimals so that sums of one-decimal scores are exact
# and a mean or quartile that falls on a half rounds by its true value, not
# by the noise of binary floating point. The types keep every intermediate
# within 18 digits, where Spark stores decimals in a long. A score of a
# million or more, or an essay score of ten million or more, fails the cast.
SCORE_TYPE = "decimal(12,6)"
ESSAY_TYPE = "decimal(7,0)"


def objective_sum_exact() -> Column:
    """Sum of the attended subjects' scores (NULL as 0), as a decimal."""
    total = None
    for s in SUBJECTS:
        score = F.coalesce(F.col(f"nu_nota_{s}").cast(SCORE_TYPE), F.lit(0).cast(SCORE_TYPE))
        term = F.when(attended(s), score).otherwise(F.lit(0).cast(SCORE_TYPE))
        total = term if total is None else total + term
    return total


def overall_total_exact(essay_once: bool = False) -> Column:
    """Overall score S + E * max(1, A), as a decimal.

    S is :func:`objective_sum_exact`, A :func:`attended_count` and E the
    essay score with NULL as 0. The project's analyses add the essay once
    per attended subject, because the essay is summed over the joined
    answer sheets; ``essay_once=True`` gives the plain S + E instead.
    """
    essay = F.coalesce(F.col("nu_nota_redacao"), F.lit(0)).cast(ESSAY_TYPE)
    if essay_once:
        return objective_sum_exact() + essay
    times = F.greatest(F.lit(1), attended_count()).cast("decimal(1,0)")
    return objective_sum_exact() + essay * times


def objective_sum() -> Column:
    """:func:`objective_sum_exact` as a double."""
    return objective_sum_exact().cast("double")


def overall_total(essay_once: bool = False) -> Column:
    """:func:`overall_total_exact` as a double."""
    return overall_total_exact(essay_once).cast("double")


def trainee_flag(col: str = "in_treineiro") -> Column:
    """The participant's trainee flag: staging code > 0, NULL stays NULL."""
    return F.col(col) > 0


def is_regular(col: str = "in_treineiro") -> Column:
    """Regular (non-trainee) participant on a staging row; NULL flags excluded."""
    return F.coalesce(~trainee_flag(col), F.lit(False))


def round_half_even(col: Column, scale: int = 0) -> Column:
    """Round a double to ``scale`` places, halves to even (5000.5 gives 5000)."""
    return F.bround(col, scale)


def exact_mean(total: Column, count: Column) -> tuple[Column, list[Column], Column]:
    """``total / count`` by long division: whole part, 24 more digits, and rounding up.

    A quotient of decimals keeps few digits, so close means of large groups would
    look equal, and one just below a half would round up. ``total`` has at most six
    decimal places, so 24 digits tell any two means of up to a billion values apart.
    They come in two blocks of twelve; the last column tells whether the nearest
    whole number (halves to even) is the next one.
    """
    value = (total.cast("decimal(31,6)") * F.lit(10**6)).cast("decimal(38,0)")
    size = (count.cast("decimal(19,0)") * F.lit(10**6)).cast("decimal(26,0)")
    rest = F.pmod(value, size).cast("decimal(26,0)")
    whole = F.call_function("div", value - rest, size)
    twice = rest * F.lit(2)
    up = (twice > size) | ((twice == size) & (F.pmod(whole, F.lit(2)) == 1))
    first = (rest * F.lit(10**12)).cast("decimal(38,0)")
    second = (F.pmod(first, size).cast("decimal(26,0)") * F.lit(10**12)).cast("decimal(38,0)")
    return whole, [F.call_function("div", block, size) for block in (first, second)], up


def mean_order(total: str, count: str) -> Column:
    """A value that sorts like the exact mean ``total / count``."""
    whole, blocks, _ = exact_mean(F.col(total), F.col(count))
    return F.array(whole, *blocks)


def mean_half_even(total: str, count: str) -> Column:
    """Exact mean ``total / count`` as the nearest whole number, halves to even."""
    whole, _, up = exact_mean(F.col(total), F.col(count))
    return (whole + F.when(up, 1).otherwise(0)).cast("double")


def mean_half_up(total: str, count: str, places: int = 2) -> Column:
    """Exact mean of integers, ``total / count``, rounded half away from zero.

    ``total`` and ``count`` name integral columns. Integer division keeps
    the tie rule exact, where a double mean rounds some halves the wrong way.
    """
    scale = 10 ** places
    quotient = F.expr(
        f"(abs({total}) * {2 * scale} + {count}) div (2 * {count})")
    return (F.signum(F.col(total)) * quotient / F.lit(float(scale))).cast("double")
