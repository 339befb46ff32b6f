"""Item easiness against a direct search, and odd answer strings."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from exam_analytics import schemas
from exam_analytics.plans import answer_keys as K
from tests import golden


def log_likelihood(easiness, sheets):
    """Log chance of the sheets given their totals, by listing all sheets of each total."""
    total = 0.0
    for sheet in sheets:
        same = [c for c in itertools.product((0, 1), repeat=len(sheet)) if sum(c) == sum(sheet)]
        total += np.log(np.prod(easiness ** np.array(sheet))
                        / sum(np.prod(easiness ** np.array(c)) for c in same))
    return total


def table_of(sheets):
    groups = {}
    for sheet in sheets:
        groups.setdefault(int(sum(sheet)), []).append(sheet)
    return (np.array(list(groups)), np.array([float(len(g)) for g in groups.values()]),
            np.array([np.sum(g, axis=0) for g in groups.values()], float))


def test_easiness_is_the_maximum():
    rng = np.random.default_rng(5)
    chance = 1 / (1 + np.exp(-(rng.normal(size=(80, 1)) + np.array([1.2, 0.3, 0, -0.5, -1]))))
    sheets = (rng.random(chance.shape) < chance).astype(int)
    found = K.item_easiness(*table_of(sheets))
    assert np.prod(found) == pytest.approx(1)
    best = log_likelihood(found, sheets)
    for item, factor in itertools.product(range(5), (0.99, 0.999, 1.001, 1.01)):
        moved = found.copy()
        moved[item] *= factor
        assert log_likelihood(moved, sheets) < best


def test_extreme_items_and_sheets_are_left_out_in_turn():
    # Item 0 is always right and item 1 never; without them the third sheet is all wrong.
    sheets = [[1, 0, 1, 0, 0], [1, 0, 0, 1, 0], [1, 0, 0, 0, 0], [1, 0, 0, 1, 1], [1, 0, 1, 0, 1],
              [1, 0, 1, 0, 0], [1, 1, 1, 1, 1], [0, 0, 0, 0, 0]]
    found = K.item_easiness(*table_of(sheets))
    assert np.isnan(found[:2]).all()
    inner = np.array([s[2:] for i, s in enumerate(sheets) if i not in (2, 6, 7)])
    assert found[2:] == pytest.approx(K.item_easiness(*table_of(inner)))
    assert np.isnan(K.item_easiness(*table_of([[1, 1], [0, 0]]))).all()
    # Items found equally often are equally easy, to the last bit.
    assert len(set(K.item_easiness(*table_of(np.eye(7, dtype=int))))) == 1


def test_odd_marks(spark, tmp_path):
    rows = golden.staging_rows()[:3]
    marks = ["AB*. ", "ABCDE", "aBC"]       # double mark, blank, too long, lower case
    for row, text in zip(rows, marks):
        for s in schemas.SUBJECTS:
            row.update({f"tp_presenca_{s}": int(s == "cn"), f"co_prova_{s}": None})
        row.update(co_prova_cn=7, tx_respostas_cn=text, nu_nota_cn=None)
    data = golden.write_tables(spark, str(tmp_path / "a"), rows=rows)
    keys = spark.createDataFrame([(7, 2023, "CN", "AZUL", "ABCD  "), (8, 2023, "CN", "ROSA", "E")],
                                 schemas.ANSWER_KEYS)
    keys.write.mode("overwrite").parquet(f"{data}/gabarito.parquet")
    graded = {r.nu_inscricao: (r.itens, r.acertos)
              for r in K.graded_answer_sheets(spark, data).collect()}
    assert graded == {1: (4, 2), 2: (4, 4), 3: (4, 2)}
    items = {(r.co_prova, r.item): (r.letra, r.respostas, r.acertos, r.taxa)
             for r in K.answer_grading(spark, data).collect()}
    assert items[7, 4] == ("D", 3, 1, pytest.approx(1 / 3)) and items[8, 1] == ("E", 0, 0, None)
    marked = {(r.item, r.marca): (r.respostas, r.media_nota, r.correta)
              for r in K.distractor_analysis(spark, data).collect()}
    assert marked[1, "a"] == (1, None, False) and marked[5, "E"] == (1, None, None)
    scale = {(r.co_prova, r.item): r.facilidade
             for r in K.item_easiness_scale(spark, data).collect()}
    assert len(scale) == 5 and scale[7, 2] is None and scale[8, 1] is None
