"""Shards from a consistent-hash ring with bounded loads.

Every shard has many places on a ring of hashes, and a key belongs to the shard of
the first place at or after its hash. Loads are bounded tightly: a shard takes its
even share of the rows and no more. The rows beyond it move on clockwise from their
place, past full shards, to the next place whose shard has room. Which rows of a shard
stay is settled by a hash of their own, so few rows move when a shard is added.

All of it is DataFrame work on a few numbers per document and one row per place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .scratch import store

RING = 1 << 32
PLACES_PER_SHARD = 512
SEARCH_CELLS = 1 << 14
RANK_CELLS = 1 << 11
ROWS_PER_PART = 1_000_000

_TAKEN = "array<struct<low:bigint,high:bigint,shard:int,next_slot:bigint>>"


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Deal all rows of ``docs`` over ``shards`` shards whose counts differ by one at most.

    ``docs`` needs ``doc_id`` and ``text``. Returns ``doc_id``, ``size`` (UTF-8
    bytes of the text and 8), ``text_crc32``, ``home`` (the shard the hash of
    the id names), ``shard`` and ``slot``, gapless from 0 in each shard. A null
    text is empty; null and repeated ids are rows of their own.
    """
    ring = store(_ring(docs.sparkSession, shards), "ring")
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"),
                       F.crc32(text).alias("text_crc32"), _spot(F.col("doc_id")).alias("spot"))
    rows = _find(rows, ring.withColumnRenamed("shard", "home"), "spot", RING)
    rows = store(rows.select("doc_id", "size", "text_crc32", "home", "place", F.pmod(F.xxhash64(
        F.lit("turn"), "doc_id", "size", "text_crc32"), F.lit(RANK_CELLS)).alias("cell")), "rows")

    # Rows are ranked in cells, so that a crowded shard is not the work of one task.
    cells = store(rows.groupBy("home", "cell").agg(F.count("*").alias("n")), "cells")
    loads = dict(cells.groupBy("home").agg(F.sum("n")).collect())
    even, rest = divmod(sum(loads.values()), shards)
    quotas = [even + (shard < rest) for shard in range(shards)]
    before = F.sum("n").over(Window.partitionBy("home").orderBy("cell")) - F.col("n")
    ranked = _numbered(rows, cells.withColumn("before", before), "home", "cell").withColumnRenamed(
        "number", "slot")
    stays = F.col("slot") < F.lit(even) + (F.col("home") < rest).cast("int")
    at_home = ranked.where(stays).withColumn("shard", F.col("home"))

    moved = store(ranked.where(~stays).drop("slot"), "moved")
    over = moved.groupBy("place").agg(F.count("*").alias("over"))
    moved = moved.join(F.broadcast(over), "place").withColumn(
        "part", F.pmod("cell", F.ceil(F.col("over") / ROWS_PER_PART)))
    parts = moved.groupBy("place", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("place", "part")) - F.col("n")
    moved = _numbered(moved, parts.withColumn("before", before), "place", "part")
    places = ring.select("place", "shard").distinct().join(over, "place", "left").na.fill(0)
    free = [max(0, quota - loads.get(shard, 0)) for shard, quota in enumerate(quotas)]
    moved = _find(moved, store(_taken(places, quotas, free), "taken"), "number", max(1, sum(free)))
    moved = moved.withColumn("slot", F.col("next_slot") + F.col("number") - F.col("low"))
    kept = ("doc_id", "size", "text_crc32", "home", "shard", "slot")
    return at_home.select(*kept).unionByName(moved.select(*kept))


def _numbered(rows: DataFrame, groups: DataFrame, *keys: str) -> DataFrame:
    """Add ``number``: the place of a row in its group, after the rows ``before`` the group."""
    own = Window.partitionBy(*keys).orderBy("doc_id", "text_crc32", "size")
    return rows.withColumn("own", F.row_number().over(own) - 1).join(
        F.broadcast(groups.select(*keys, "before")), [*keys]).withColumn(
        "number", F.col("before") + F.col("own")).drop("own", "before")


def _taken(places: DataFrame, quotas: list[int], free: list[int]) -> DataFrame:
    """Which moved rows each place takes, as ranges of their numbers ``low`` to ``high``.

    One fold goes around the ring twice. It collects the rows that leave each place and
    hands those that wait longest to the next place whose shard has room.
    """
    lap = F.sort_array(F.collect_list(F.struct("place", "shard", "over")))
    again = F.transform("lap", lambda at: at.withField("over", F.lit(0).cast("bigint")))
    longs = lambda values: F.array(*(F.lit(v).cast("bigint") for v in values))

    def visit(state: Column, at: Column) -> Column:
        left = state["left"] + at["over"]
        room = F.get(state["free"], at["shard"])
        taken = F.least(left - state["placed"], room)
        found = F.struct(
            state["placed"].alias("low"), (state["placed"] + taken).alias("high"),
            at["shard"].alias("shard"),
            (F.get(longs(quotas), at["shard"]) - room).alias("next_slot"))
        return F.struct(
            left.alias("left"), (state["placed"] + taken).alias("placed"),
            F.when(taken > 0, F.transform(state["free"], lambda n, shard: F.when(
                shard == at["shard"], n - taken).otherwise(n))).otherwise(state["free"]).alias("free"),
            F.when(taken > 0, F.concat(state["found"], F.array(found)))
            .otherwise(state["found"]).alias("found"))

    start = F.struct(F.lit(0).cast("bigint").alias("left"), F.lit(0).cast("bigint").alias("placed"),
                     longs(free).alias("free"), F.expr(f"cast(array() as {_TAKEN})").alias("found"))
    return places.agg(lap.alias("lap")).select(F.explode(F.aggregate(
        F.concat("lap", again), start, visit, lambda state: state["found"]))).select("col.*")


def _spot(*keys: Column) -> Column:
    """A place on the ring from the hash of the keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(RING))


def _ring(spark: SparkSession, shards: int) -> DataFrame:
    """Arcs of the ring: those with ``low <= spot < high`` belong to ``place`` of ``shard``."""
    keys = spark.range(shards * PLACES_PER_SHARD).select(
        F.floor(F.col("id") / PLACES_PER_SHARD).cast("int").alias("shard"),
        _spot(F.lit("place"), F.col("id")).alias("high"))
    around, everything = Window.orderBy("high", "shard"), Window.partitionBy()
    arcs = keys.select("shard", F.row_number().over(around).alias("place"),
                       F.lag("high", 1, 0).over(around).alias("low"), "high",
                       F.max("high").over(everything).alias("last"))
    # The first place also takes what lies between the last one and the end.
    wrapped = arcs.where("place = 1").select("shard", "place", F.col("last").alias("low"),
                                             F.lit(RING).alias("high"))
    return arcs.drop("last").unionByName(wrapped)


def _find(rows: DataFrame, ranges: DataFrame, key: str, end: int) -> DataFrame:
    """Join each row to the range ``low <= key < high`` that holds it, by way of equal cells.

    Keys are below ``end``. ``ranges`` has a few rows per place; with its cells it is
    small enough to broadcast whatever the number of documents.
    """
    def cell(value: Column) -> Column:
        return F.floor(value * F.lit(SEARCH_CELLS / end)).cast("int")

    cells = ranges.where("low < high").withColumn("span", F.explode(F.sequence(
        cell(F.col("low")), cell(F.col("high") - 1))))
    return rows.withColumn("span", cell(F.col(key))).join(F.broadcast(cells), "span").where(
        F.col(key).between(F.col("low"), F.col("high") - 1)).drop("span")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in 24 shards with even row counts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return assign_shards(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "home")
