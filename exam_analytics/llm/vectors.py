"""Vectors of a list column as whole numbers in NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Sums of products of such components fit 53 bits for up to 8,192 dimensions.
LARGEST = 2**20


def whole_vectors(column: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a usable vector, and ``floor(scale * x)`` of their components.

    Null vectors and vectors with a null or non-finite component are left out, as are
    those with a component beyond ``LARGEST``, whose products would not be exact.
    Shorter vectors count as padded with zeros.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.asarray(column.value_lengths().fill_null(0))
    values = np.asarray(column.flatten().cast(pa.float64()).fill_null(np.nan))
    width = int(lengths.max(initial=0))
    table = np.zeros((len(column), width))
    table[np.arange(width) < lengths[:, None]] = np.floor(values * scale)
    good = np.asarray(column.is_valid()) & (np.abs(table) < LARGEST).all(axis=1)
    return np.flatnonzero(good), table[good].astype(np.int64)


def best_per_group(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray,
                   count: int) -> np.ndarray:
    """Places of the ``count`` highest scores of each group, ties to smaller ids."""
    order = np.lexsort((ids, -scores, groups))
    sorted_groups = groups[order]
    first = np.searchsorted(sorted_groups, sorted_groups)
    return order[np.arange(len(order)) - first < count]
