import random

import pytest

from exam_analytics.llm.benchmark_templates import find_leaks, remove_leaking_documents

from .corpus import documents, odd_rows, prose

# Questions invented for this test.
ITEMS = [
    (1, "A farmer named Tom has 12 sheep and buys 5 more from Anna. How many sheep does Tom "
        "have after he gives 3 of them back to Anna?"),
    (2, "The train leaves at noon and covers 80 km in every hour until it reaches the sea."),
    (3, "short item"), (4, None), (5, ""),
]


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(ITEMS, "item_id bigint, text string")


def planted():
    rng = random.Random(14)
    first, second = ITEMS[0][1], ITEMS[1][1]
    changed = (first.replace("Tom", "Igor").replace("Anna", "Mary").replace("12", "40")
               .replace(" 5 ", " 9 "))
    mixed_up = first.replace("named Tom", "named Igor").replace("does Tom", "does Mary")
    texts = {10: first, 11: changed, 12: mixed_up, 13: second.replace("80 km", "55 miles"),
             14: " ".join(second.split()[:7]), 15: "a short item here"}
    rows = [(i, f"{prose(rng, 60)} {text} {prose(rng, 60)}") for i, text in texts.items()]
    return rows + [(100 + i, prose(rng, 200)) for i in range(50)]


def test_changed_values_are_found_and_mixed_ones_are_not(spark, items):
    rows = planted() + odd_rows() + planted()[:1]
    found = {(r.doc_id, r.item_id): r for r in find_leaks(documents(spark, rows), items).collect()}
    assert set(found) == {(10, 1), (11, 1), (13, 2), (15, 3)}
    assert found[10, 1].n_changed == 0 and found[11, 1].n_changed == 6
    assert found[13, 2].n_changed == 2


def test_clean_documents_stay(spark, items):
    docs = documents(spark, planted() + odd_rows()).selectExpr("*", "1 as row", "2 as item_id")
    kept = remove_leaking_documents(docs, items)
    assert kept.columns == docs.columns
    assert kept.count() == docs.count() - 4
    assert remove_leaking_documents(docs.limit(0), items).count() == 0
    assert remove_leaking_documents(docs, items.limit(0)).count() == docs.count()


def leaks(spark, item, texts):
    """Which of the texts, amid other words, hold the item."""
    rng = random.Random(15)
    rows = [(i, f"{prose(rng, 40)}\n{text}\n{prose(rng, 40)}") for i, text in enumerate(texts)]
    items = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    return {r.doc_id for r in find_leaks(documents(spark, rows), items).collect()}


def test_values_of_other_length_and_added_words(spark):
    first = ITEMS[0][1]
    texts = [first.replace("from Anna", "from Mary Lee").replace("to Anna", "to Mary"),
             first.replace("12", "twelve hundred"), first.replace("from Anna", "today from Anna"),
             first.replace("many sheep", "many"), " ".join(first.split()[:12])]
    assert leaks(spark, first, texts) == {0, 1, 2, 3}
    # Numbers and names alone match only themselves.
    table = "3, 4, 5, 6, 7, 8, 9, 10, 11"
    assert leaks(spark, table, [table, "2, 5, 7, 1, 3, 6, 4, 12, 15"]) == {0}


def test_numbers_may_become_equal_or_different(spark):
    # An invented question in which two numbers are equal.
    item = "At the market Tom buys 3 apples and 3 pears for 12 people, how many are left over?"
    texts = [item.replace("3 apples", "4 apples").replace("3 pears", "7 pears"),
             item.replace("12", "3")]
    assert leaks(spark, item, texts) == {0, 1}


def test_changed_names_that_begin_sentences(spark):
    # An invented question; in the third text the names are mixed up.
    item = ("Tom has 12 sheep. Anna has 5 sheep. Tom buys 3 more from Anna. "
            "How many does Tom have?")
    changed = item.replace("Tom", "Igor").replace("Anna", "Mary")
    texts = [item, changed, changed.replace("Igor buys", "Mary buys"), "Igor has 12 sheep."]
    assert leaks(spark, item, texts) == {0, 1}
    assert leaks(spark, "Tom Sawyer", ["He met Tom Sawyer.", "He met Mary Lee."]) == {0}
