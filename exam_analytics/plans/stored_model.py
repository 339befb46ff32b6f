"""The stored model: append-only tables that every load adds to, and the jobs that load it.

A load compares the loaded staging rows with the participants the model holds.
New participants are appended with their answer sheets and essay. Where a staging
row has changed, its new version is appended and the old one is listed as
replaced; where it is gone, it is only listed. Stored rows are never rewritten:
readers leave out what is listed.

Every batch is checked against all six references and the table rules before one
marker makes it readable, so a load that fails or stops changes nothing. Codes
that a lookup lacks are loaded and reported in ``codigos_orfaos``; a row that
points to no participant, school or exam site refuses the load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exam_analytics.operators.dimensions import school_profiles, site_profiles
from exam_analytics.operators.integrity import (append_only_violations, length_violations,
                                                null_counts, reference_orphans,
                                                unique_violations)
from exam_analytics.operators.keys import dense_ids
from exam_analytics.operators.participants import essays, unpivot_responses as unpivot
from exam_analytics.plans.incremental import null_safe_anti
from exam_analytics.plans.inputs import job_root, loaded_rows, staged, stored_staging
from exam_analytics.plans.model import MODEL_TABLES, QUARANTINE, ModelCheckError, build_model
from exam_analytics.schemas import (RESPONSE, SCHOOL_ATTRIBUTES, SITE_ATTRIBUTES,
                                    STAGING_COLUMNS)
from exam_analytics.sources.lookups import seed_lookups
from exam_analytics.sources.staging import ANSWER_LIMIT
from exam_analytics.sources.store import AppendLog, new_run_id
from exam_analytics.sources.tables import read_answer_keys

PERSON = ["nu_inscricao", "nu_ano"]
BATCH = AppendLog.BATCH_COL
CHANGES = "participante_alterado"
PROFILES = {"escola": ("id_escola", SCHOOL_ATTRIBUTES, school_profiles),
            "local_prova": ("id_local_prova", SITE_ATTRIBUTES, site_profiles)}
STRUCTURAL = ("participante_escola", "participante_local", "resposta_participante")


class ExamModel:
    """The model's tables under ``root``: what readers see of them, and how rows are added."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = AppendLog(spark, root)

    def table(self, name: str, pending: str | None = None,
              with_batch: bool = False) -> DataFrame | None:
        """Current rows of a table, or None before the first load.

        ``pending`` names a batch to read as if it were committed already.
        """
        rows = self.log.read(name, with_batch=True, pending=pending)
        if rows is None:
            return None
        if name in PROFILES:
            key = [PROFILES[name][0]]
            gone = self.log.read(f"{name}_fora_de_uso", pending=pending)
        else:
            key = [*PERSON, BATCH]
            gone = self.log.read(CHANGES, pending=pending)
            if gone is not None and "nu_inscricao" in rows.columns:
                gone = gone.where("lote_anterior is not null").select(
                    *PERSON, F.col("lote_anterior").alias(BATCH))
        if gone is not None and set(key) <= set(rows.columns) and gone.limit(1).count():
            rows = rows.join(gone, key, "left_anti")
        return rows if with_batch else rows.drop(BATCH)

    def load(self, rows: DataFrame, answer_keys: DataFrame, origin: str | None = None,
             year: int | None = None) -> None:
        """Make the loaded staging ``rows`` the model's participants, or those of one ``year``.

        ``origin`` names the state of the staging files. Raises
        :class:`ModelCheckError`, and leaves the model as it was, if a rule is broken.
        """
        batch = new_run_id()
        rows = rows.withColumn("marca", F.xxhash64(*STAGING_COLUMNS))
        held = self.table("participante", with_batch=True)
        for name in PROFILES:
            self._stage_profiles(batch, name, rows, whole=year is None)
        if held is None:
            self.log.stage(batch, seed_lookups(self.spark))
        else:
            held = held.where(F.col("nu_ano") == year) if year is not None else held
            self.log.stage(batch, {CHANGES: self._changes(batch, held, rows)})
            new = self.log.staged(batch, CHANGES).where("presente").select(*PERSON)
            rows = rows.join(new, PERSON, "left_semi")
        if held is None or new.limit(1).count():
            self._stage_people(batch, rows, answer_keys)
        self.log.commit(batch, origin)

    def _stage_profiles(self, batch: str, name: str, rows: DataFrame, whole: bool) -> None:
        """Number the profiles that are new, above every id ever given; list those out of use."""
        key, attributes, distinct = PROFILES[name]
        found, stored, top = distinct(rows), self.table(name), 0
        if stored is not None:
            top = self.log.read(name).agg(F.max(key)).first()[0] or 0
            if whole:
                unused = null_safe_anti(stored, found, attributes).select(key)
                self.log.stage(batch, {f"{name}_fora_de_uso": unused})
            found = null_safe_anti(found, stored, attributes)
        self.log.stage(batch, {name: dense_ids(found, list(attributes), key, start=top + 1)})

    def _changes(self, batch: str, held: DataFrame, rows: DataFrame) -> DataFrame:
        """Participants whose staging row is new, other than the stored one, or gone.

        Rows are compared by a 64-bit mark of all their columns, so only narrow rows
        are joined. A participant linked to a profile that is out of use counts as
        changed and is linked anew.
        """
        held = held.select(*PERSON, "id_escola", "id_local_prova", F.col("marca").alias("_held"),
                           F.col(BATCH).alias("lote_anterior"))
        for name, (key, *_) in PROFILES.items():
            known = self.table(name, pending=batch).select(key, F.lit(True).alias(f"_{key}"))
            held = held.join(known, key, "left").withColumn(
                "_held", F.when(F.col(key).isNull() | F.col(f"_{key}"), F.col("_held")))
        both = rows.select(*PERSON, "marca").join(held, PERSON, "full")
        return both.where(~F.coalesce(F.col("marca") == F.col("_held"), F.lit(False))).select(
            *PERSON, "lote_anterior", F.col("marca").isNotNull().alias("presente"))

    def _stage_people(self, batch: str, rows: DataFrame, answer_keys: DataFrame) -> None:
        """Write participants, answer sheets and essays, and check them before anyone reads them."""
        schools, sites = (self.table(name, pending=batch) for name in PROFILES)
        tables = build_model(self.spark, rows, schools, sites, keep=("marca",))
        self.log.stage(batch, {"participante": tables["participante"],
                               "resposta_participante": tables["resposta_participante"],
                               "redacao": essays(rows)})
        people, sheets = (self.log.staged(batch, name)
                          for name in ("participante", "resposta_participante"))
        orphans = reference_orphans(people, sheets, schools, sites, answer_keys)
        self.log.stage(batch, {"codigos_orfaos": orphans})
        structural = (self.log.staged(batch, "codigos_orfaos")
                      .where(F.col("relacao").isin(*STRUCTURAL))
                      .groupBy(F.col("relacao").alias("regra")).agg(F.sum("linhas").alias("n")))
        counts = {"participante_unico": unique_violations(people, PERSON),
                  "tx_resposta_longa": length_violations(sheets, {"tx_resposta": ANSWER_LIMIT},
                                                         PERSON)}
        nulls = null_counts(sheets, ["id_participante", "tp_prova", "tp_presenca"])
        rules = [structural, nulls.select(F.concat(F.lit("nulo_"), "coluna").alias("regra"),
                                          F.col("nulos").alias("n")),
                 *[df.agg(F.lit(name).alias("regra"), F.count(F.lit(1)).alias("n"))
                   for name, df in counts.items()]]
        broken = {r.regra: r.n
                  for r in reduce(DataFrame.unionByName, rules).where("n > 0").collect()}
        if broken:
            raise ModelCheckError(f"load refused, rows that break a rule: {broken}")

    def counts(self, quarantine: DataFrame) -> DataFrame:
        """One row per table, the quarantine included: ``tabela`` and ``linhas``."""
        frames = {**{name: self.table(name) for name in MODEL_TABLES}, QUARANTINE: quarantine}
        return reduce(DataFrame.unionByName, [
            df.agg(F.lit(name).alias("tabela"), F.count(F.lit(1)).alias("linhas"))
            for name, df in frames.items()])


def stored_model(spark: SparkSession, data_dir: str) -> ExamModel:
    return ExamModel(spark, job_root(spark, data_dir, "model"))


def load_model(spark: SparkSession, data_dir: str) -> ExamModel:
    """The model of the staging files as they are now; nothing is added if it holds them."""
    model = stored_model(spark, data_dir)
    state = stored_staging(spark, data_dir)[2]
    if model.log.origin() != state:
        model.load(loaded_rows(spark, data_dir), read_answer_keys(spark, data_dir), state)
    return model


def normalize_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole load: seed, build, check and store the model; report row counts."""
    return load_model(spark, data_dir).counts(staged(spark, data_dir).quarantine)


def incremental_year_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exam years one by one, oldest first, onto the stored model.

    The quarantine is decided over the whole staging file. Each year is a batch of
    its own that appends new participants, answer sheets and profiles; a rerun, also
    after a stop, appends only what is still missing.
    """
    model, load = stored_model(spark, data_dir), staged(spark, data_dir)
    if model.log.origin() != stored_staging(spark, data_dir)[2]:
        keys = read_answer_keys(spark, data_dir)
        for year in sorted(r.nu_ano for r in load.loaded.select("nu_ano").distinct().collect()):
            model.load(load.loaded.where(F.col("nu_ano") == year), keys, year=year)
    return load_model(spark, data_dir).counts(load.quarantine)


def unpivot_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four answer sheets per participant, from the append-only ``resposta_participante``."""
    sheets = load_model(spark, data_dir).table("resposta_participante")
    return sheets.select(*RESPONSE.names)


def check_append_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored answer sheets that the staging files as they are now would update or delete.

    Nothing is loaded, except where no model is stored yet.
    """
    model = stored_model(spark, data_dir)
    if model.log.origin() is None:
        model = load_model(spark, data_dir)
    stored = model.table("resposta_participante").select(*RESPONSE.names)
    proposed = unpivot(loaded_rows(spark, data_dir)).select(*RESPONSE.names)
    return append_only_violations(stored, proposed, [*PERSON, "tp_prova"])
