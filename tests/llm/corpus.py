"""Small invented corpora for the text operators; every word in them is made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string"


def prose(rng: random.Random, words: int, vocabulary: int = 4000) -> str:
    """Random words with some line breaks and capitals."""
    found = []
    for _ in range(words):
        n = rng.randrange(vocabulary)
        word = "".join("bdfgklmnprst"[n // 5 ** k % 12] + "aeiou"[n // 3 ** k % 5]
                       for k in range(1 + n % 4))
        found.append(word.capitalize() if rng.random() < 0.1 else word)
    return "".join(w + rng.choices([" ", "\n", "  ", ".\t"], [20, 2, 1, 1])[0] for w in found)


def edited(rng: random.Random, text: str, changes: int) -> str:
    """The text with some words replaced."""
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def odd_rows() -> list[tuple[int | None, str | None]]:
    """Nulls, blanks, control characters, one very long word and repeated rows."""
    return [(901, None), (902, ""), (903, " \t\n"), (904, "one"), (905, "one"), (906, "ONE two"),
            (907, "z" * 5000), (908, "a b c \x1c d"), (909, "\U0001F600 " * 40),
            (None, "one"), (None, None), (910, "same row again"), (910, "same row again")]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)
