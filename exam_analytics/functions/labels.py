"""Code-to-label lookups of the model and the CASE expressions built on them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# School administration codes and their labels, as seeded in the model.
ADMINISTRATION_LABELS = {1: "Federal", 2: "Estadual", 3: "Municipal", 4: "Privada"}

# Age-band codes 1-20 and their labels, as seeded in the model.
AGE_BAND_LABELS = {
    1: "Menor de 17 anos",
    2: "17 anos", 3: "18 anos", 4: "19 anos", 5: "20 anos", 6: "21 anos",
    7: "22 anos", 8: "23 anos", 9: "24 anos", 10: "25 anos",
    11: "Entre 26 e 30 anos", 12: "Entre 31 e 35 anos", 13: "Entre 36 e 40 anos",
    14: "Entre 41 e 45 anos", 15: "Entre 46 e 50 anos", 16: "Entre 51 e 55 anos",
    17: "Entre 56 e 60 anos", 18: "Entre 61 e 65 anos", 19: "Entre 66 e 70 anos",
    20: "Maior de 70 anos",
}

# Declared school type of a candidate, as the school-type analysis labels it.
SCHOOL_TYPE_LABELS = {1: "Não respondeu", 2: "Pública", 3: "Privada"}

UNKNOWN_LABEL = "Não informado"


def decode_label(col: Column | str, mapping: Mapping[int, str],
                 default: str | None = UNKNOWN_LABEL) -> Column:
    """Simple CASE over a code column; NULL and unlisted codes take ``default``."""
    col = F.col(col) if isinstance(col, str) else col
    expr = None
    for code, label in mapping.items():
        expr = (F.when(col == code, label) if expr is None
                else expr.when(col == code, label))
    return expr.otherwise(F.lit(default))
