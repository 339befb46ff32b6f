"""Readers of the input tables, by column name and declared type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exam_analytics import schemas

STAGING_TABLE = "microdados"
REQUEST_TABLE = "solicitacao"
STATE_TABLE = "estados"
ANSWER_KEY_TABLE = "gabarito"


def table_path(data_dir: str, name: str) -> str:
    """Location of input table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_typed(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet", **options: str) -> DataFrame:
    """Read ``path`` keeping only ``schema``'s columns, selected by name.

    Parquet is read with the explicit schema, so columns are matched by
    name and only the declared ones are scanned; a column missing from the
    file reads as NULL. Text formats are read as strings with a header and
    cast by name, failing on values that do not parse.
    """
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("mode", "FAILFAST")
    for key, value in options.items():
        reader = reader.option(key, value)
    raw = reader.load(path)
    present = set(raw.columns)
    return raw.select([
        (F.col(f.name).cast(f.dataType) if f.name in present
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_typed(spark, table_path(data_dir, STAGING_TABLE), schemas.STAGING)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_typed(spark, table_path(data_dir, REQUEST_TABLE), schemas.REQUESTS)


def read_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_typed(spark, table_path(data_dir, STATE_TABLE), schemas.STATES)


def read_answer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_typed(spark, table_path(data_dir, ANSWER_KEY_TABLE), schemas.ANSWER_KEYS)
