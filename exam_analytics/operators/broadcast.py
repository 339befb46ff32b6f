"""Broadcast hints gated by a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOOKUP_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = LOOKUP_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast of ``df`` only after checking it has at most ``max_rows`` rows.

    Beyond the limit the frame is returned unhinted, so the join is
    planned as a shuffle join (still converted to a broadcast by adaptive
    execution if its runtime size turns out small). The check costs one
    count, which for a Parquet lookup is answered from file footers.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
