"""Staging files loaded as they arrive, ending with the batch load's model.

Every micro-batch is deduplicated and
classified like the batch load. Its distinct rows are kept in the stream's
append log; rows passing the row-level rules whose (registration, year)
holds one version so far are appended to ``participante`` and
``resposta_participante`` right away, with new profiles numbered above the
stored maximum. A key that gains a second version later is recorded as a
conflict: the final tables are read with conflicting keys withdrawn, so
stored rows are never rewritten and the end state equals the batch load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exam_analytics.operators.dimensions import school_profiles, site_profiles
from exam_analytics.operators.key_bits import with_keys, without_keys
from exam_analytics.plans.incremental import PARTICIPANT_KEY, stage_model_delta
from exam_analytics.plans.inputs import job_root
from exam_analytics.plans.model import QUARANTINE
from exam_analytics.schemas import SCHOOL_ATTRIBUTES, SITE_ATTRIBUTES, STAGING, STAGING_COLUMNS
from exam_analytics.sources.lookups import seed_lookups
from exam_analytics.sources.staging import (conflicting_keys, distinct_rows, early_reason,
                                            split_repeated)
from exam_analytics.sources.store import AppendLog
from exam_analytics.sources.tables import STAGING_TABLE
from exam_analytics.streaming.common import epoch_batch, file_stream, run_until_caught_up

KEY = ["_reg", "nu_ano"]
ROW = ["_reg", *STAGING_COLUMNS]


def _as_loaded(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("_reg").alias("nu_inscricao"),
                       *[c for c in STAGING_COLUMNS if c != "nu_inscricao"], "copias")


def handle_batch(spark: SparkSession, log: AppendLog, batch: DataFrame, batch_id: str) -> None:
    """Classify one micro-batch and append its rows, conflicts and model rows atomically.

    The distinct rows are written first and everything else is made from them.
    """
    log.stage(batch_id, {"linhas": distinct_rows(batch).withColumn("_early", early_reason())})
    clean = log.staged(batch_id, "linhas").where(F.col("_early").isNull())
    versions, stored = clean.select(*STAGING_COLUMNS), log.read("linhas", (batch_id,))
    if stored is not None:
        versions = versions.unionByName(
            stored.where(F.col("_early").isNull()).select(*STAGING_COLUMNS))
    conflicts = conflicting_keys(split_repeated(versions)[1])
    log.stage(batch_id, {"conflitos": with_keys(clean.select(*KEY), conflicts, KEY).distinct()})
    if log.read("tipo_faixa_etaria", (batch_id,)) is None:
        log.stage(batch_id, seed_lookups(spark))
    candidates = without_keys(clean, log.staged(batch_id, "conflitos"), KEY)
    stage_model_delta(spark, log, batch_id, _as_loaded(candidates))
    log.commit(batch_id)


def final_rows(log: AppendLog) -> dict[str, DataFrame]:
    """The stream's model and quarantine as of the committed batches."""
    lines, conflicts = log.read("linhas"), log.read("conflitos").distinct()
    clean = lines.where(F.col("_early").isNull())
    loaded = _as_loaded(without_keys(clean, conflicts, KEY))
    rejected = lines.where(F.col("_early").isNotNull()).unionByName(
        with_keys(clean, conflicts, KEY).withColumn("_early", F.lit("conflict")))
    withdrawn = conflicts.select(F.col("_reg").alias("nu_inscricao"), "nu_ano")

    def keep(name: str) -> DataFrame:
        return without_keys(log.read(name), withdrawn, PARTICIPANT_KEY)

    return {
        "tipo_dependencia_administrativa": log.read("tipo_dependencia_administrativa"),
        "tipo_faixa_etaria": log.read("tipo_faixa_etaria"),
        "escola": _null_safe_semi(log.read("escola"), school_profiles(loaded), SCHOOL_ATTRIBUTES),
        "local_prova": _null_safe_semi(log.read("local_prova"), site_profiles(loaded),
                                       SITE_ATTRIBUTES),
        "participante": keep("participante"),
        "resposta_participante": keep("resposta_participante"),
        QUARANTINE: (rejected.groupBy(*ROW, F.col("_early").alias("motivo"))
                     .agg(F.sum("copias").alias("copias"))),
    }


def _null_safe_semi(left: DataFrame, right: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"_r_{c}"]) for c in cols])
    return left.join(r, cond, "left_semi")


def stream_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging files as a stream; report the final model's row counts."""
    root = job_root(spark, data_dir, "staging_stream")
    log = AppendLog(spark, f"{root}/log")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        handle_batch(spark, log, batch, epoch_batch(epoch_id))

    run_until_caught_up(file_stream(spark, data_dir, STAGING_TABLE, STAGING), handle,
                        f"{root}/checkpoint")
    frames = [df.agg(F.lit(name).alias("tabela"), F.count(F.lit(1)).alias("linhas"))
              for name, df in final_rows(log).items()]
    return reduce(DataFrame.unionByName, frames)
