"""Shared first steps of the jobs: read the inputs and load staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exam_analytics.schemas import LOADED_ROWS, REJECTED_ROWS
from exam_analytics.session import source_key, storage_root
from exam_analytics.sources.staging import (StagingLoad, classify_repeated, classify_single,
                                            repeated_keys, split_repeated)
from exam_analytics.sources.store import TableStore, new_run_id
from exam_analytics.sources.tables import STAGING_TABLE, read_staging, table_path


LOADED, REJECTED = "microdados_carregados", "quarentena"

def input_state(spark: SparkSession, path: str) -> str:
    """Short name for the files of an input table as they are now (place, size and time)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    count, total = files.agg(F.count("*"), F.sum(F.xxhash64(
        "path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{count}-{total or 0}".replace("--", "-n")


def _stored_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumnsRenamed({"nu_inscricao": "texto_inscricao", "_reg": "nu_inscricao"})


def stored_staging(spark: SparkSession, data_dir: str) -> tuple[TableStore, str, str]:
    """The stored staging load of the files as they are now, written on first use.

    Returns its store, its run and the state of the files. Deduplication and
    checks of the wide staging rows run once and fill two typed tables: loaded rows
    and quarantine. Changed, added or removed files make a new load.
    """
    state = input_state(spark, table_path(data_dir, STAGING_TABLE))
    store = TableStore(spark, f"{job_root(spark, data_dir, 'staging')}/{state}")
    run = store.latest()
    if run is None:
        run = new_run_id()
        staging = read_staging(spark, data_dir)
        store.write_table(run, "chaves_repetidas", repeated_keys(staging))
        single, repeated = split_repeated(staging, store.read(run, "chaves_repetidas"))
        rows = _stored_columns(classify_repeated(repeated))
        target = F.when(F.col("motivo").isNull(), LOADED).otherwise(REJECTED)
        store.write_table(run, "carga", rows.withColumn("tabela", target), ["tabela"])
        # One write for both tables would sort all rows by table first.
        rows, passed = _stored_columns(classify_single(single)), F.col("motivo").isNull()
        for name, schema, part in ((LOADED, LOADED_ROWS, passed),
                                   (REJECTED, REJECTED_ROWS, ~passed)):
            rows.where(part).select(*schema.names).write.mode("append").parquet(
                store.table_path(run, f"carga/tabela={name}"))
        store.commit(run, state)
    return store, run, state


def staged(spark: SparkSession, data_dir: str) -> StagingLoad:
    """The staging load of ``data_dir``'s staging table, read from its stored tables."""
    store, run, _ = stored_staging(spark, data_dir)

    def table(name: str, schema: T.StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(store.table_path(run, f"carga/tabela={name}"))

    return StagingLoad(loaded=table(LOADED, LOADED_ROWS), rejected=table(REJECTED, REJECTED_ROWS))


def loaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded staging rows: one per (registration, year), registration as bigint."""
    return staged(spark, data_dir).loaded


def job_root(spark: SparkSession, data_dir: str, job: str) -> str:
    """Folder for what ``job`` keeps about the staging table of ``data_dir``."""
    key = source_key(table_path(data_dir, STAGING_TABLE))
    return f"{storage_root(spark)}/{job}/{key}"
