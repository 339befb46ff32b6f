"""An eleven-participant staging fixture whose answers are worked out by hand.

All names, codes and registrations are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from exam_analytics import schemas

SCHOOLS = {
    "A": (101, "Bom Jesus", 22, 2, 1, 1),
    "B": (102, "Bom Jesus", 43, 4, 1, 1),   # same name, another state
    "C": (103, "São Luís", 21, 1, 1, 1),    # state missing from estados
    "D": (104, "Recife", 26, 3, 1, None),   # never links: operating status NULL
}
SITES = {"X": (201, "Teresina", 22, "PI"), "Y": (202, "Porto Alegre", 43, "RS")}
ABS, OTHER = "abs", "other"

# registration, band, school type, trainee, school, site, CN, CH, LC, MT, essay
PEOPLE = [
    (1, 2, 2, 0, "A", "X", 500, 500, 500, 500, 600),
    (2, 2, 3, 0, "B", "Y", 600, 600, 600, 601, 800),
    (3, 3, 2, 0, "C", "X", ABS, 400, 400, ABS, 500),
    (4, 3, 1, 0, None, "X", ABS, ABS, ABS, ABS, None),
    (5, 3, 2, 0, "D", "Y", 450, 450, 450, 450, 450),
    (6, 1, 1, 1, None, "Y", ABS, 300, 300, ABS, 400),
    (7, 4, None, 0, None, "X", OTHER, OTHER, OTHER, OTHER, 200),
    (8, 5, 9, 0, None, "X", ABS, ABS, ABS, ABS, None),
    (9, 5, 1, 0, "A", "Y", ABS, ABS, ABS, ABS, None),
    (10, 2, 2, None, "A", "X", 700, 700, 700, 700, 1000),
    (11, None, 1, 0, None, "Y", 100, 100, 100, None, 100),
]


def staging_rows(people=PEOPLE, year: int = 2023) -> list[dict]:
    rows = []
    for reg, band, kind, trainee, school, site, *scores, essay in people:
        row = dict.fromkeys(schemas.STAGING_COLUMNS)
        row.update(nu_inscricao=str(reg), nu_ano=year, tp_faixa_etaria=band, tp_sexo="F",
                   tp_escola=kind, in_treineiro=trainee, tp_lingua=0, nu_nota_redacao=essay)
        if school:
            row.update(zip(schemas.SCHOOL_ATTRIBUTES, SCHOOLS[school]))
        row.update(zip(schemas.SITE_ATTRIBUTES, SITES[site]))
        for s, score in zip(schemas.SUBJECTS, scores):
            if score == ABS:
                row[f"tp_presenca_{s}"] = 0
            elif score == OTHER:
                row[f"tp_presenca_{s}"] = 2
            else:
                row[f"tp_presenca_{s}"] = 1
                row[f"nu_nota_{s}"] = None if score is None else float(score)
                row[f"co_prova_{s}"] = 100
                row[f"tx_respostas_{s}"] = "A" * 45
        rows.append(row)
    return rows


def write_tables(spark: SparkSession, folder: str, rows: list[dict] | None = None,
                 requests: list[tuple] | None = None) -> str:
    """Write the fixture's four input tables as Parquet under ``folder``."""
    staging = spark.createDataFrame(
        [tuple(r[c] for c in schemas.STAGING_COLUMNS) for r in (rows or staging_rows())],
        schemas.STAGING)
    staging.coalesce(1).write.parquet(os.path.join(folder, "microdados.parquet"))
    spark.createDataFrame([(22, "PI"), (43, "RS")], schemas.STATES).coalesce(1) \
        .write.parquet(os.path.join(folder, "estados.parquet"))
    spark.createDataFrame([(100, 2023, "CN", "AZUL", "A" * 45)], schemas.ANSWER_KEYS) \
        .coalesce(1).write.parquet(os.path.join(folder, "gabarito.parquet"))
    spark.createDataFrame(requests or [], schemas.REQUESTS).coalesce(1) \
        .write.parquet(os.path.join(folder, "solicitacao.parquet"))
    return folder
