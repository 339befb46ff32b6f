"""Seeded lookup tables: school administration types and age bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from exam_analytics.functions.labels import ADMINISTRATION_LABELS, AGE_BAND_LABELS

ADMINISTRATION = T.StructType([
    T.StructField("cd_tipo_dep_adm", T.IntegerType(), False),
    T.StructField("descricao", T.StringType(), False),
])
AGE_BANDS = T.StructType([
    T.StructField("cd_tipo", T.IntegerType(), False),
    T.StructField("descricao", T.StringType(), False),
])


def administration_types(spark: SparkSession) -> DataFrame:
    """The four school administration codes (literal rows, safe to broadcast)."""
    return spark.createDataFrame(sorted(ADMINISTRATION_LABELS.items()), ADMINISTRATION)


def age_bands(spark: SparkSession) -> DataFrame:
    """The twenty age-band codes (literal rows, safe to broadcast)."""
    return spark.createDataFrame(sorted(AGE_BAND_LABELS.items()), AGE_BANDS)


def seed_lookups(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "tipo_dependencia_administrativa": administration_types(spark),
        "tipo_faixa_etaria": age_bands(spark),
    }
