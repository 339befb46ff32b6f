"""Telling large rows with one of many keys from the others, without moving them.

The keys are marked in a table of bits that is small however many there are, so it
can always be broadcast. A row whose bit is not set surely has none of the keys. One
whose bit is set may also share the bit with a key by chance: callers treat these
rows exactly, by a join or an aggregation that the others are spared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 20


def _word(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - WORD_BITS)


def _bit(key: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), key.bitwiseAND(F.lit(63)).cast("int"))


def key_bits(keys: DataFrame, key: Column) -> DataFrame:
    """The bits of all ``keys``: at most 2**20 rows of 64 bits. ``key`` is a 64-bit hash."""
    return (keys.select(_word(key).alias("_word"), _bit(key).alias("_bit"))
            .groupBy("_word").agg(F.bit_or("_bit").alias("_bits")))


def split_by_bits(rows: DataFrame, bits: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
    """``rows`` that have none of the keys in ``bits``, and those that may have one."""
    marked = rows.withColumn("_word", _word(key)).join(F.broadcast(bits), "_word", "left")
    held = F.coalesce(F.col("_bits").bitwiseAND(_bit(key)) != 0, F.lit(False))
    return marked.where(~held).select(*rows.columns), marked.where(held).select(*rows.columns)


def without_keys(rows: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """The anti-join of large ``rows`` with ``keys``; only rows that may match are joined.

    ``columns`` must have the same types on both sides.
    """
    key = F.xxhash64(*columns)
    free, held = split_by_bits(rows, key_bits(keys, key), key)
    return free.unionByName(held.join(keys, columns, "left_anti"))


def with_keys(rows: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """The semi-join that :func:`without_keys` is the rest of."""
    key = F.xxhash64(*columns)
    return split_by_bits(rows, key_bits(keys, key), key)[1].join(keys, columns, "left_semi")
