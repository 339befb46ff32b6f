"""Exact, linearly interpolated percentiles that never hold a group's rows.

The value at position ``1 + p * (n - 1)`` of a group's sorted values is
found from per-value counts: the rows are first aggregated (map-side) to
one row per group and distinct value, then a running count over the
distinct values gives every value's rank range. A hot group therefore
costs memory in its number of distinct values, not its number of rows, and
the sort behind the running count spills to disk when it must.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def value_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Per group and distinct value: ``_count``, first and last 1-based rank, group size."""
    counts = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_count"))
    ordered = Window.partitionBy(*group_cols).orderBy(value_col)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (counts
            .withColumn("_last", F.sum("_count").over(running))
            .withColumn("_n", F.sum("_count").over(whole))
            .withColumn("_first", F.col("_last") - F.col("_count") + 1))


def _covers(rank):
    return (F.col("_first") <= rank) & (rank <= F.col("_last"))


def exact_percentiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                      probs: dict[str, float]) -> DataFrame:
    """One row per group with one column per entry of ``probs`` (name -> p).

    NULL values are ignored, as in SQL percentile aggregates.
    """
    exact = isinstance(df.schema[value_col].dataType, DecimalType)
    ranked = value_ranks(df.where(F.col(value_col).isNotNull()), group_cols, value_col)
    aggs = []
    for name, p in probs.items():
        # Position arithmetic in decimals: a fraction such as 0.5 stays exact,
        # and so does the interpolation of decimal values.
        pos = F.lit(1) + F.lit(Decimal(str(p))) * (F.col("_n") - 1)
        lo_rank, hi_rank = F.floor(pos), F.ceil(pos)
        frac = pos - lo_rank
        ranked = ranked.withColumn(f"_{name}_frac", frac if exact else frac.cast("double"))
        aggs += [
            F.min(F.when(_covers(lo_rank), F.col(value_col))).alias(f"_{name}_lo"),
            F.min(F.when(_covers(hi_rank), F.col(value_col))).alias(f"_{name}_hi"),
            F.max(F.col(f"_{name}_frac")).alias(f"_{name}_frac"),
        ]
    grouped = ranked.groupBy(*group_cols).agg(*aggs)
    out = [F.col(c) for c in group_cols]
    for name in probs:
        lo, hi, frac = (F.col(f"_{name}_{k}") for k in ("lo", "hi", "frac"))
        out.append((lo + frac * (hi - lo)).cast("double").alias(name))
    return grouped.select(*out)


def distribution(df: DataFrame, group_cols: Sequence[str], value_col: str,
                 probs: dict[str, float]) -> DataFrame:
    """Count, sum, extremes, sample variance and exact percentiles per group, in one pass.

    Every measure is computed from the per-(group, value) counts, so the
    input is aggregated once. The variance is a two-pass sum over distinct
    values weighted by their counts (numerically stable); sums of decimal
    values stay exact. Output columns: the groups, ``n``, ``total``,
    ``minimum``, ``maximum``, ``variance`` (NULL for one row) and one column
    per entry of ``probs``. NULL values are ignored.
    """
    exact = isinstance(df.schema[value_col].dataType, DecimalType)
    ranked = value_ranks(df.where(F.col(value_col).isNotNull()), group_cols, value_col)
    v, c = F.col(value_col), F.col("_count")
    group = Window.partitionBy(*group_cols)
    ranked = ranked.withColumn("_total", F.sum(v * c).over(group))
    mean = (F.col("_total") / F.col("_n")).cast("double")
    ranked = ranked.withColumn("_sq", c * F.pow(v.cast("double") - mean, 2))
    aggs = [F.max("_n").alias("n"), F.max("_total").alias("total"),
            F.min(value_col).alias("minimum"), F.max(value_col).alias("maximum"),
            F.sum("_sq").alias("_sq")]
    for name, p in probs.items():
        pos = F.lit(1) + F.lit(Decimal(str(p))) * (F.col("_n") - 1)
        lo_rank, hi_rank = F.floor(pos), F.ceil(pos)
        frac = pos - lo_rank
        ranked = ranked.withColumn(f"_{name}_frac", frac if exact else frac.cast("double"))
        aggs += [
            F.min(F.when(_covers(lo_rank), v)).alias(f"_{name}_lo"),
            F.min(F.when(_covers(hi_rank), v)).alias(f"_{name}_hi"),
            F.max(F.col(f"_{name}_frac")).alias(f"_{name}_frac"),
        ]
    grouped = ranked.groupBy(*group_cols).agg(*aggs)
    out = [F.col(c) for c in group_cols] + [
        "n", "total", "minimum", "maximum",
        F.when(F.col("n") > 1, F.col("_sq") / (F.col("n") - 1)).alias("variance")]
    for name in probs:
        lo, hi, frac = (F.col(f"_{name}_{k}") for k in ("lo", "hi", "frac"))
        out.append((lo + frac * (hi - lo)).cast("double").alias(name))
    return grouped.select(*out)
