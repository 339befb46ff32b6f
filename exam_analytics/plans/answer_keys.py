"""Answer sheets held against the booklets' answer keys.

An item is a character position of a booklet's key, numbered from 1. Marks are
compared as stored; trailing blanks are no marks. The keys are a small lookup
that is joined to the sheets, and everything counted per booklet and item is
added up inside the tasks before rows move.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exam_analytics.functions.scoring import SCORE_TYPE
from exam_analytics.operators.broadcast import broadcast_if_small
from exam_analytics.plans.inputs import input_state, job_root
from exam_analytics.plans.sql import RESPONSES_SQL, with_ctes
from exam_analytics.plans.stored_model import load_model
from exam_analytics.sources.store import CurrentTables
from exam_analytics.sources.tables import ANSWER_KEY_TABLE, read_answer_keys, table_path

GRADES = "resposta_corrigida"


def booklet_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """``co_prova``, ``chave`` (its right answers) and ``itens`` (how many there are)."""
    key = F.rtrim("tx_gabarito")
    return read_answer_keys(spark, data_dir).select(
        "co_prova", key.alias("chave"), F.length(key).alias("itens"))


def answered_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored answer sheets of candidates who sat the subject, with ``marcas``."""
    sheets = load_model(spark, data_dir).table("resposta_participante")
    return sheets.where((F.col("tp_presenca") == 1) & F.col("tx_resposta").isNotNull()).select(
        "nu_inscricao", "nu_ano", "tp_prova", "co_prova", "nu_nota",
        F.rtrim("tx_resposta").alias("marcas"))


def right_items(longest: int) -> list[Column]:
    """For items 1 to ``longest``: 1 where ``marcas`` equals ``chave``, else 0."""
    def right(item: int) -> Column:
        same = F.substring("marcas", item, 1) == F.substring("chave", item, 1)
        return F.when((F.col("itens") >= item) & same, 1).otherwise(0)
    return [right(item) for item in range(1, longest + 1)]


def longest_key(keys: DataFrame) -> int:
    return keys.agg(F.max("itens")).first()[0] or 0


def answer_grading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per booklet and item: the right answer, graded sheets, and how many are right.

    Every sheet adds to one row of counters per booklet inside its task. Booklets
    without sheets are listed with no rate.
    """
    keys = booklet_keys(spark, data_dir)
    longest = longest_key(keys)
    graded = answered_sheets(spark, data_dir).join(broadcast_if_small(keys), "co_prova")
    counts = graded.groupBy("co_prova").agg(
        F.count(F.lit(1)).alias("respostas"),
        F.array(*[F.sum(c) for c in right_items(longest)]).alias("_right"))
    item = F.col("item")
    return (keys.where("itens > 0")
            .select("co_prova", "chave", F.explode(F.sequence(F.lit(1), "itens")).alias("item"))
            .join(counts, "co_prova", "left")
            .select("co_prova", "item", F.substring("chave", item, F.lit(1)).alias("letra"),
                    F.coalesce("respostas", F.lit(0)).cast("long").alias("respostas"),
                    F.coalesce(F.get("_right", item - 1), F.lit(0)).cast("long").alias("acertos"))
            .withColumn("taxa", F.when(F.col("respostas") > 0,
                                       F.col("acertos") / F.col("respostas"))))


def graded_sheets(sheets: DataFrame, keys: DataFrame) -> DataFrame:
    """Every sheet with the number of items of its booklet's key and of right answers."""
    right = reduce(lambda a, b: a + b, right_items(longest_key(keys)), F.lit(0))
    return sheets.join(broadcast_if_small(keys), "co_prova", "left").select(
        "nu_inscricao", "nu_ano", "tp_prova", "co_prova", "nu_nota", "itens",
        F.when(F.col("itens").isNotNull(), right).cast("int").alias("acertos"))


def graded_answer_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right answers of every sheet beside its official score, stored as a table of its own.

    The answers themselves are append-only and stay untouched. The grades are made
    again when sheets or keys have changed.
    """
    store = CurrentTables(spark, job_root(spark, data_dir, "grades"))
    keys_state = input_state(spark, table_path(data_dir, ANSWER_KEY_TABLE))
    origin = f"{load_model(spark, data_dir).log.origin()}/{keys_state}"
    if store.origin() != origin:
        store.replace({GRADES: graded_sheets(answered_sheets(spark, data_dir),
                                             booklet_keys(spark, data_dir))}, origin)
    return store.read(GRADES)


def distractor_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per booklet, item and mark: how many made it, their mean score, and if it is right.

    Booklets without a key are included. A mark is one character, so a booklet has
    few distinct (item, mark) pairs, and tasks add up their sheets before the shuffle.
    """
    marks = answered_sheets(spark, data_dir).where(
        F.col("co_prova").isNotNull() & (F.length("marcas") > 0)).select(
        "co_prova", "nu_nota", "marcas",
        F.explode(F.sequence(F.lit(1), F.length("marcas"))).alias("item"))
    chosen = marks.groupBy("co_prova", "item",
                           F.substring("marcas", F.col("item"), F.lit(1)).alias("marca")).agg(
        F.count(F.lit(1)).alias("respostas"),
        # Added up as decimals, so that the mean does not depend on the order of the rows.
        (F.sum(F.col("nu_nota").cast(SCORE_TYPE)).cast("double") / F.nullif(
            F.count("nu_nota"), F.lit(0))).alias("media_nota"))
    right = F.substring("chave", F.col("item"), F.lit(1))
    return (chosen.join(broadcast_if_small(booklet_keys(spark, data_dir)), "co_prova", "left")
            .select("co_prova", "item", "marca", "respostas", "media_nota",
                    F.when(F.col("item") <= F.col("itens"), F.col("marca") == right)
                    .alias("correta")))


# ---- easiness of items -------------------------------------------------------

def item_easiness_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of each booklet on one easiness scale, whatever the ability of its candidates.

    In the Rasch model a sheet's number of right answers says all about its
    ability. The likelihood given that number depends on the sheets only through,
    for each number, how many sheets have it and how often each item is right in
    them. Spark adds up this table, of at most one row per booklet and number; the
    fit then takes one small group per booklet.
    """
    keys = booklet_keys(spark, data_dir)
    right = right_items(longest_key(keys))
    graded = answered_sheets(spark, data_dir).join(broadcast_if_small(keys), "co_prova")
    totals = graded.select("co_prova", "itens", F.array(*right).alias("_right")).select(
        "co_prova", "itens", F.aggregate("_right", F.lit(0), lambda a, b: a + b).alias("total"),
        *[F.get("_right", F.lit(i)).alias(f"_{i}") for i in range(len(right))])
    table = totals.groupBy("co_prova", "itens", "total").agg(
        F.count(F.lit(1)).alias("folhas"),
        F.array(*[F.sum(f"_{i}") for i in range(len(right))]).alias("acertos"))
    fitted = table.groupBy("co_prova").applyInArrow(fit_booklet, "co_prova int, item int, "
                                                                 "facilidade double")
    return answer_grading(spark, data_dir).select("co_prova", "item", "acertos").join(
        fitted, ["co_prova", "item"], "left")


def fit_booklet(groups: pa.Table) -> pa.Table:
    """Easiness of one booklet's items from its table of totals; null for left-out items."""
    booklet, items = groups["co_prova"][0].as_py(), groups["itens"][0].as_py()
    right = np.array(groups["acertos"].to_pylist(), dtype=float)[:, :items]
    values = item_easiness(np.array(groups["total"]), np.array(groups["folhas"], float), right)
    return pa.table({"co_prova": pa.array([booklet] * items, pa.int32()),
                     "item": pa.array(range(1, items + 1), pa.int32()),
                     "facilidade": pa.array(values, pa.float64(), from_pandas=True)})


def item_easiness(totals: np.ndarray, sheets: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Maximum of the conditional likelihood, scaled to a geometric mean of 1.

    ``right[g, i]`` counts the right answers at item ``i`` among the ``sheets[g]``
    sheets with ``totals[g]`` right answers. Sheets without a wrong or a right
    answer say nothing and are left out, as are items that all or none of the
    remaining sheets have right; their value is NaN. Such an item shifts all totals
    alike, so the table is enough to repeat both until nothing changes.
    """
    values, items = np.full(right.shape[1], np.nan), np.arange(right.shape[1])
    while len(items):
        inside = (totals > 0) & (totals < len(items))
        totals, sheets, right = totals[inside], sheets[inside], right[inside]
        found = right.sum(axis=0)
        always, never = found == sheets.sum(), found == 0
        if inside.all() and not (always | never).any():
            values[items] = solve_easiness(totals, sheets, found)
            break
        keep = ~(always | never)
        totals, right, items = totals - (always & ~never).sum(), right[:, keep], items[keep]
    return values


def solve_easiness(totals: np.ndarray, sheets: np.ndarray, found: np.ndarray,
                   close: float = 1e-9, rounds: int = 20_000) -> np.ndarray:
    """Scale every item until the model expects as many right answers as were ``found``."""
    counts, group = np.unique(found, return_inverse=True)
    first = np.unique(group, return_index=True)[1]
    easy = np.log(found / (sheets.sum() - found))
    for _ in range(rounds):
        easy = easy - easy.mean()
        expected = expected_right(np.exp(easy), totals, sheets)
        # Items found equally often get the same step, so they stay equal to the last bit.
        step = np.log(counts / expected[first])[group]
        easy = easy + step
        if np.abs(step).max() < close:
            break
    return np.exp(easy - easy.mean())


def expected_right(easiness: np.ndarray, totals: np.ndarray, sheets: np.ndarray) -> np.ndarray:
    """Right answers per item that the model expects of sheets with these totals.

    The weight of a total is the sum, over all sets of so many items, of the
    product of their easiness: a coefficient of the product of ``1 + easiness * x``.
    Products over the items before and after one give the weights without it.
    """
    before, after = [np.ones(1)], [np.ones(1)]
    for value in easiness:
        before.append(np.convolve(before[-1], [1, value]))
    for value in easiness[::-1]:
        after.append(np.convolve(after[-1], [1, value]))
    share = sheets / before[-1][totals]
    without = [np.convolve(before[i], after[len(easiness) - 1 - i])
               for i in range(len(easiness))]
    return easiness * np.array([(share * weights[totals - 1]).sum() for weights in without])


# ---- reference SQL (DuckDB dialect) ------------------------------------------

_MARKS = (RESPONSES_SQL, """
folhas AS (
    SELECT nu_inscricao, nu_ano, tp_prova, co_prova, nu_nota, rtrim(tx_resposta, ' ') AS marcas
    FROM responses WHERE tp_presenca = 1 AND tx_resposta IS NOT NULL
),
chaves AS (
    SELECT co_prova, rtrim(tx_gabarito, ' ') AS chave, length(rtrim(tx_gabarito, ' ')) AS itens
    FROM gabarito
),
itens AS (
    SELECT co_prova, unnest(range(1, itens + 1)) AS item, chave FROM chaves
)""")

ANSWER_GRADING_SQL = with_ctes(*_MARKS, select="""
SELECT i.co_prova, CAST(i.item AS INTEGER) AS item, i.chave[i.item] AS letra,
       count(f.marcas) AS respostas,
       count(*) FILTER (WHERE f.marcas[i.item] = i.chave[i.item]) AS acertos,
       CASE WHEN count(f.marcas) > 0 THEN count(*) FILTER (WHERE f.marcas[i.item] = i.chave[i.item])
                                          / count(f.marcas) END AS taxa
FROM itens i LEFT JOIN folhas f USING (co_prova) GROUP BY i.co_prova, i.item, i.chave""")

GRADED_ANSWER_SHEETS_SQL = with_ctes(*_MARKS, select="""
SELECT f.nu_inscricao, f.nu_ano, f.tp_prova, f.co_prova, f.nu_nota,
       CAST(c.itens AS INTEGER) AS itens,
       CASE WHEN c.itens IS NOT NULL THEN CAST(len(list_filter(
           range(1, c.itens + 1), lambda i: f.marcas[i] = c.chave[i])) AS INTEGER) END AS acertos
FROM folhas f LEFT JOIN chaves c USING (co_prova)""")

DISTRACTOR_ANALYSIS_SQL = with_ctes(*_MARKS, select="""
SELECT m.co_prova, CAST(m.item AS INTEGER) AS item, m.marca, count(*) AS respostas,
       CAST(sum(CAST(m.nu_nota AS DECIMAL(12, 6))) AS DOUBLE)
           / nullif(count(m.nu_nota), 0) AS media_nota,
       CASE WHEN m.item <= any_value(c.itens) THEN m.marca = any_value(c.chave)[m.item] END
           AS correta
FROM (SELECT co_prova, nu_nota, item, marcas[item] AS marca
      FROM (SELECT *, unnest(range(1, length(marcas) + 1)) AS item FROM folhas)
      WHERE co_prova IS NOT NULL) m
LEFT JOIN chaves c USING (co_prova) GROUP BY m.co_prova, m.item, m.marca""")
