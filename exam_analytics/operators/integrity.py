"""Integrity rules as distributed data-quality jobs.

Parquet tables accept key DDL only as metadata and never enforce it, so each
rule is a job that returns its violations as a DataFrame; a loader refuses
to publish while a blocking rule has any.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exam_analytics.functions.labels import ADMINISTRATION_LABELS, AGE_BAND_LABELS


def key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows, or holding a NULL.

    Columns: the key columns, ``linhas`` (rows holding the value) and
    ``problema`` ('null' or 'duplicate'). All NULL-keyed rows form one
    group, so a NULL key gives one row.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key_cols])
    counts = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("linhas"))
    return (counts.where(any_null | (F.col("linhas") > 1))
            .withColumn("problema", F.when(any_null, F.lit("null")).otherwise(F.lit("duplicate"))))


def unique_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Values of a unique key held twice; a key holding a NULL never conflicts."""
    return (df.dropna(subset=list(key_cols)).groupBy(*key_cols)
            .agg(F.count(F.lit(1)).alias("linhas")).where(F.col("linhas") > 1))


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: ``coluna`` and ``nulos``, its NULL count (0 included).

    One pass with a map-side combined aggregate, then a narrow unpivot.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).alias("nulos")) for c in cols])
    return counts.select(F.inline(pairs))


def length_violations(df: DataFrame, limits: Mapping[str, int],
                      keep: Sequence[str]) -> DataFrame:
    """Rows whose text in a column of ``limits`` is longer than its limit.

    One output row per offending row and column: ``keep`` columns,
    ``coluna`` and ``comprimento``. Length is counted after trailing blanks
    are removed, so padding never violates.
    """
    items = F.array(*[
        F.struct(F.lit(c).alias("coluna"), F.length(F.rtrim(F.col(c))).alias("comprimento"),
                 F.lit(n).alias("_limit"))
        for c, n in limits.items()])
    return (df.select(*keep, F.inline(items))
            .where(F.col("comprimento") > F.col("_limit")).drop("_limit"))


def orphan_values(child: DataFrame, col: str, parent: DataFrame | None = None,
                  parent_col: str | None = None, allowed: Column | None = None) -> DataFrame:
    """Values of ``child[col]`` with no parent row; NULL passes.

    The parent is a DataFrame (an anti-join) or an ``allowed`` predicate on
    ``valor`` for seeded code ranges. The child is counted per value first,
    so only one row per distinct value reaches the anti-join. Columns:
    ``valor`` and ``linhas``.
    """
    counts = (child.where(F.col(col).isNotNull())
              .groupBy(F.col(col).alias("valor")).agg(F.count(F.lit(1)).alias("linhas")))
    if parent is not None:
        keys = parent.select(F.col(parent_col or col).alias("valor"))
        counts = counts.join(keys, "valor", "left_anti")
    if allowed is not None:
        counts = counts.where(~allowed)
    return counts


def reference_orphans(people: DataFrame, sheets: DataFrame, schools: DataFrame, sites: DataFrame,
                      answer_keys: DataFrame) -> DataFrame:
    """Values without a parent row in the model's six references.

    Columns: ``relacao``, ``valor`` and ``linhas`` (child rows holding the value).
    Administration and age-band codes are compared with the seeded code ranges.
    """
    checks = {
        "escola_dependencia": orphan_values(
            schools, "tp_dependencia_adm_esc",
            allowed=F.col("valor").isin(*ADMINISTRATION_LABELS)),
        "participante_faixa": orphan_values(people, "tp_faixa_etaria",
                                            allowed=F.col("valor").isin(*AGE_BAND_LABELS)),
        "resposta_gabarito": orphan_values(sheets, "co_prova", answer_keys),
        "participante_escola": orphan_values(people, "id_escola", schools),
        "participante_local": orphan_values(people, "id_local_prova", sites),
        "resposta_participante": orphan_values(sheets, "id_participante", people),
    }
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("relacao"), F.col("valor").try_cast("long").alias("valor"),
                  "linhas")
        for name, df in checks.items()])


def append_only_violations(stored: DataFrame, proposed: DataFrame,
                           key_cols: Sequence[str]) -> DataFrame:
    """Stored rows a proposed table would update or delete.

    Rows are compared on their key and, with NULL-safe equality, on every
    other column. Output: the key columns and ``mudanca`` ('updated' or
    'deleted'); rows only in ``proposed`` are inserts and pass.
    """
    others = [c for c in stored.columns if c not in key_cols]
    old = stored.select(*key_cols, F.struct(*others).alias("_old"), F.lit(True).alias("_in_old"))
    new = proposed.select(*key_cols, F.struct(*others).alias("_new"), F.lit(True).alias("_in_new"))
    both = old.join(new, list(key_cols), "left")
    change = (F.when(F.col("_in_new").isNull(), F.lit("deleted"))
              .when(~F.col("_old").eqNullSafe(F.col("_new")), F.lit("updated")))
    return both.select(*key_cols, change.alias("mudanca")).where(F.col("mudanca").isNotNull())
