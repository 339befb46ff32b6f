"""Surrogate keys without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_ids(df: DataFrame, order_cols: list[str], id_col: str,
              start: int | Column = 1, buckets: int | None = None,
              id_type: str = "int") -> DataFrame:
    """Number the rows of ``df`` with unique, gap-free ids from ``start``.

    Rows are spread over ``buckets`` hash buckets of their ``order_cols``;
    each bucket is numbered by its own window, and a bucket's offset is the
    running total of the bucket sizes (a table of ``buckets`` rows, so its
    broadcast is bounded). The ids depend only on the row values, never on
    the input partitioning, so a rerun gives the same ids. ``order_cols``
    must identify a row.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(*order_cols), F.lit(n)))
    within = Window.partitionBy("_bucket").orderBy(
        *[F.col(c).asc_nulls_last() for c in order_cols])
    numbered = bucketed.withColumn("_local", F.row_number().over(within))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_bucket", F.coalesce(F.sum("_size").over(running), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    ids = (F.col("_offset") + F.col("_local") - F.lit(1) + start_col).cast(id_type)
    return (numbered.join(F.broadcast(offsets), "_bucket")
            .withColumn(id_col, ids)
            .drop("_bucket", "_local", "_offset"))
