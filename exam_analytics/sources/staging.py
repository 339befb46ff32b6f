"""Loading the wide staging file: registration parsing, dedup and quarantine.

Exact repeats of a staging row count once. Each distinct row is either
loaded or quarantined with the first reason that applies:

1. ``registration``: the registration, with surrounding white space
   removed, is not 1 to 18 ASCII digits;
2. ``attendance``: an attendance code is NULL;
3. ``length``: an answer string is longer than 50 characters once its
   trailing blanks are removed;
4. ``conflict``: its registration and year are held by two or more
   distinct rows that passed the first three rules.

The loaded rows hold exactly one row per (registration, year) and feed every
later job.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exam_analytics.operators.key_bits import key_bits, split_by_bits
from exam_analytics.schemas import STAGING_COLUMNS, SUBJECTS

ANSWER_LIMIT = 50
REASONS = ("registration", "attendance", "length", "conflict")


def parse_registration(col: Column | str) -> Column:
    """Registration as a bigint, or NULL when it is not 1-18 digits after trimming."""
    col = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_extract(col, r"^\s*([0-9]{1,18})\s*$", 1)
    return F.when(digits != "", digits.cast("long"))


def answer_length(col: Column | str) -> Column:
    """Characters of an answer string once trailing blanks are removed."""
    col = F.col(col) if isinstance(col, str) else col
    return F.length(F.rtrim(col))


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conditions])


def early_reason() -> Column:
    """The first of the row-level quarantine reasons that applies, else NULL."""
    return (
        F.when(F.col("_reg").isNull(), F.lit("registration"))
        .when(_any([F.col(f"tp_presenca_{s}").isNull() for s in SUBJECTS]), F.lit("attendance"))
        .when(_any([answer_length(f"tx_respostas_{s}") > ANSWER_LIMIT for s in SUBJECTS]),
              F.lit("length"))
    )


def _row_key() -> Column:
    """Hash that identical rows share, and rows of one registration and year."""
    return F.xxhash64(F.coalesce(parse_registration("nu_inscricao").cast("string"),
                                 F.col("nu_inscricao")), "nu_ano")


def repeated_keys(staging: DataFrame) -> DataFrame:
    """Bits of the keys that two or more rows hold, from a count of one hash per row."""
    counts = staging.groupBy(_row_key().alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    return key_bits(counts.where(F.col("_rows") >= 2), F.col("_key"))


def split_repeated(staging: DataFrame, repeated: DataFrame | None = None
                   ) -> tuple[DataFrame, DataFrame]:
    """Rows that are alone with their key, and the others.

    Only a row that shares its key can have copies or conflict with another. All
    others are settled where they are read, so the wide rows cross no shuffle.
    """
    repeated = repeated_keys(staging) if repeated is None else repeated
    return split_by_bits(staging, repeated, _row_key())


def _single_rows(rows: DataFrame) -> DataFrame:
    return rows.select(*STAGING_COLUMNS, F.lit(1).cast("long").alias("copias"),
                       parse_registration("nu_inscricao").alias("_reg"))


def _counted_rows(rows: DataFrame) -> DataFrame:
    """Identical copies are added up before the shuffle, so a flood of them is one row."""
    counted = rows.groupBy(*STAGING_COLUMNS).agg(F.count(F.lit(1)).alias("copias"))
    return counted.withColumn("_reg", parse_registration("nu_inscricao"))


def distinct_rows(staging: DataFrame) -> DataFrame:
    """Distinct staging rows with ``copias`` (identical rows) and ``_reg``."""
    single, repeated = split_repeated(staging)
    return _single_rows(single).unionByName(_counted_rows(repeated))


def conflicting_keys(rows: DataFrame) -> DataFrame:
    """(``_reg``, ``nu_ano``) keys held by two or more distinct rows passing the row rules."""
    passing = (rows.withColumn("_reg", parse_registration("nu_inscricao"))
               .where(early_reason().isNull()))
    return (passing.select("_reg", *STAGING_COLUMNS).distinct()
            .groupBy("_reg", "nu_ano").agg(F.count(F.lit(1)).alias("_versions"))
            .where(F.col("_versions") >= 2).select("_reg", "nu_ano"))


def classify_single(rows: DataFrame) -> DataFrame:
    """Rows alone with their key, with ``copias``, ``_reg`` and ``motivo``."""
    return _single_rows(rows).withColumn("motivo", early_reason())


def classify_repeated(rows: DataFrame) -> DataFrame:
    """Distinct rows among those that share their key, as :func:`classify` returns them."""
    conflicts = conflicting_keys(rows).withColumn("_conflict", F.lit(True))
    flagged = _counted_rows(rows).join(conflicts, ["_reg", "nu_ano"], "left")
    motivo = F.coalesce(early_reason(), F.when(F.col("_conflict"), F.lit("conflict")))
    return flagged.withColumn("motivo", motivo).drop("_conflict")


def classify(staging: DataFrame) -> DataFrame:
    """Distinct staging rows with ``motivo``: the quarantine reason or NULL."""
    single, repeated = split_repeated(staging)
    return classify_repeated(repeated).unionByName(classify_single(single))


@dataclass(frozen=True)
class StagingLoad:
    """The outcome of a staging load.

    ``loaded``: typed staging rows, one per (registration, year), with the
    registration parsed to bigint and ``copias``. ``rejected``: every other
    distinct row with ``texto_inscricao``, the registration as in the file, and
    ``motivo``.
    """

    loaded: DataFrame
    rejected: DataFrame

    @property
    def quarantine(self) -> DataFrame:
        """One row per rejected row: registration as in the file, year, reason and copies."""
        return self.rejected.select(F.col("texto_inscricao").alias("nu_inscricao"), "nu_ano",
                                    "motivo", "copias")


def _any_sql(template: str) -> str:
    return " OR ".join(template.format(s=s) for s in SUBJECTS)


# Reference SQL (DuckDB dialect) of the staging load, as common table
# expressions ending in ``classified`` (every distinct row with ``reg`` and
# ``motivo``) and ``loaded``; the input table is the view ``microdados``.
LOADED_ROWS_SQL = f"""
distinct_rows AS (
    SELECT *, count(*) AS copias FROM microdados GROUP BY ALL
),
parsed_rows AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(nu_inscricao), '[0-9]{{1,18}}')
                THEN CAST(trim(nu_inscricao) AS BIGINT) END AS reg
    FROM distinct_rows
),
early_rows AS (
    SELECT *,
           CASE WHEN reg IS NULL THEN 'registration'
                WHEN {_any_sql("tp_presenca_{s} IS NULL")} THEN 'attendance'
                WHEN {_any_sql("coalesce(length(rtrim(tx_respostas_{s})) > 50, false)")}
                THEN 'length' END AS early_reason
    FROM parsed_rows
),
classified AS (
    SELECT *,
           coalesce(early_reason,
                    CASE WHEN sum(CASE WHEN early_reason IS NULL THEN 1 ELSE 0 END)
                              OVER (PARTITION BY reg, nu_ano) >= 2
                         THEN 'conflict' END) AS motivo
    FROM early_rows
),
loaded AS (
    SELECT reg AS nu_inscricao, * EXCLUDE (nu_inscricao, reg, early_reason, motivo)
    FROM classified WHERE motivo IS NULL
)"""
