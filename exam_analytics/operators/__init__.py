"""Reusable DataFrame operators: dimensions and links, unpivot, surrogate
ids, exact percentiles, top-k and size-checked broadcasts."""
