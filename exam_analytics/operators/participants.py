"""Participant rows, answer sheets and essays from the loaded staging rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exam_analytics.functions.scoring import trainee_flag
from exam_analytics.schemas import PARTICIPANT_ATTRIBUTES, SUBJECT_TAGS, SUBJECTS


def participants(loaded: DataFrame) -> DataFrame:
    """``participante`` columns: twelve attributes, trainee flag as boolean."""
    return loaded.select("nu_inscricao", *PARTICIPANT_ATTRIBUTES,
                         trainee_flag().alias("in_treineiro"))


def participant_id(reg: Column | str = "nu_inscricao", year: Column | str = "nu_ano") -> Column:
    """Participant id, packed from registration and year: unique for every pair of them.

    A decimal, as a registration of 18 digits leaves no room for the year in a bigint.
    """
    reg = F.col(reg) if isinstance(reg, str) else reg
    year = F.col(year) if isinstance(year, str) else year
    return (reg.cast("decimal(19,0)") * F.lit(10**10).cast("decimal(11,0)")
            + (year.cast("bigint") + F.lit(2**31)).cast("decimal(10,0)")).cast("decimal(31,0)")


def response_id(pid: Column, subject_index: Column) -> Column:
    """Answer-sheet id ``participant id * 4 + subject index``."""
    return (pid * F.lit(4).cast("decimal(1,0)") + subject_index.cast("decimal(1,0)")).cast(
        "decimal(33,0)")


def subject_structs(with_index: bool = False) -> Column:
    """The four subject column groups as an array of response structs."""
    items = []
    for i, (s, tag) in enumerate(zip(SUBJECTS, SUBJECT_TAGS)):
        fields = [
            F.lit(tag).alias("tp_prova"),
            F.col(f"co_prova_{s}").alias("co_prova"),
            F.col(f"tp_presenca_{s}").alias("tp_presenca"),
            F.col(f"nu_nota_{s}").alias("nu_nota"),
            F.col(f"tx_respostas_{s}").alias("tx_resposta"),
            (F.col("tp_lingua") if s == "lc" else F.lit(-1)).alias("tp_lingua"),
        ]
        if with_index:
            fields.append(F.lit(i).alias("_subject"))
        items.append(F.struct(*fields))
    return F.array(*items)


def unpivot_responses(loaded: DataFrame, keys: tuple[str, ...] = ("nu_inscricao", "nu_ano"),
                      with_ids: bool = False) -> DataFrame:
    """Four answer-sheet rows per participant, absent subjects included.

    A narrow ``inline`` over the row's four subject groups: no shuffle and
    no union of four scans.
    """
    rows = loaded.select(*keys, F.inline(subject_structs(with_index=with_ids)))
    if not with_ids:
        return rows
    pid = participant_id()
    return (rows.withColumn("id_participante", pid)
            .withColumn("id_resposta", response_id(pid, F.col("_subject")))
            .drop("_subject"))


def essays(loaded: DataFrame) -> DataFrame:
    """``redacao``: the essay score of every participant who has one."""
    return (loaded.where(F.col("nu_nota_redacao").isNotNull())
            .select("nu_inscricao", "nu_ano", "nu_nota_redacao"))
