"""Schemas of the input files and of the normalised model."""

from __future__ import annotations

from pyspark.sql import types as T

SUBJECTS = ("cn", "ch", "lc", "mt")
"""Subject column suffixes in load order: natural sciences, humanities,
languages and mathematics."""

SUBJECT_TAGS = tuple(s.upper() for s in SUBJECTS)

I, L, D, S, B = T.IntegerType(), T.LongType(), T.DoubleType(), T.StringType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STAGING = _struct(
    ("nu_inscricao", S), ("nu_ano", I), ("tp_faixa_etaria", I), ("tp_sexo", S),
    ("tp_estado_civil", I), ("tp_cor_raca", I), ("tp_nacionalidade", I),
    ("tp_st_conclusao", I), ("tp_ano_concluiu", I), ("tp_escola", I), ("tp_ensino", I),
    ("in_treineiro", I),
    ("co_municipio_esc", I), ("no_municipio_esc", S), ("co_uf_esc", I),
    ("tp_dependencia_adm_esc", I), ("tp_localizacao_esc", I), ("tp_sit_func_esc", I),
    ("co_municipio_prova", I), ("no_municipio_prova", S), ("co_uf_prova", I),
    ("sg_uf_prova", S),
    *[(f"co_prova_{s}", I) for s in SUBJECTS],
    *[(f"tp_presenca_{s}", I) for s in SUBJECTS],
    *[(f"nu_nota_{s}", D) for s in SUBJECTS],
    *[(f"tx_respostas_{s}", S) for s in SUBJECTS],
    ("tp_lingua", I), ("tp_status_redacao", I), ("nu_nota_redacao", I),
)
"""The wide staging file: one row per candidate and exam year."""

STAGING_COLUMNS = tuple(f.name for f in STAGING.fields)

_LOADED = [("nu_inscricao", L), *[(f.name, f.dataType) for f in STAGING.fields[1:]], ("copias", L)]
LOADED_ROWS = _struct(*_LOADED)
"""Loaded staging rows: the registration as a number, and how often the file holds the row."""

REJECTED_ROWS = _struct(("texto_inscricao", S), *_LOADED, ("motivo", S))
"""Quarantined staging rows, with the registration as in the file and the reason."""

REQUESTS = _struct(
    ("id_solicitacao", L), ("tp_solicitacao", S), ("nu_inscricao_a", L),
    ("nu_inscricao_b", L), ("ts_solicitacao", T.TimestampType()),
    ("ts_recebimento", T.TimestampType()),
)
"""Request log of the scoring, comparison and profile functions."""

STATES = _struct(("COD", I), ("SIGLA", S))
ANSWER_KEYS = _struct(("co_prova", I), ("nu_ano", I), ("sg_area", S), ("tx_cor", S),
                      ("tx_gabarito", S))

SCHOOL_ATTRIBUTES = ("co_municipio_esc", "no_municipio_esc", "co_uf_esc",
                     "tp_dependencia_adm_esc", "tp_localizacao_esc", "tp_sit_func_esc")
"""A school profile: the six school columns, distinct over staging."""

SCHOOL_MATCH = ("co_municipio_esc", "co_uf_esc", "tp_dependencia_adm_esc",
                "tp_localizacao_esc", "tp_sit_func_esc")
"""The five attributes a participant is linked to its school profile by (not the name)."""

SITE_ATTRIBUTES = ("co_municipio_prova", "no_municipio_prova", "co_uf_prova", "sg_uf_prova")
SITE_MATCH = ("co_municipio_prova", "co_uf_prova", "sg_uf_prova")

PARTICIPANT_ATTRIBUTES = ("nu_ano", "tp_faixa_etaria", "tp_sexo", "tp_estado_civil",
                          "tp_cor_raca", "tp_nacionalidade", "tp_st_conclusao",
                          "tp_ano_concluiu", "tp_escola", "tp_ensino")

PARTICIPANT = _struct(
    ("nu_inscricao", L), ("nu_ano", I), ("tp_faixa_etaria", I), ("tp_sexo", S),
    ("tp_estado_civil", I), ("tp_cor_raca", I), ("tp_nacionalidade", I),
    ("tp_st_conclusao", I), ("tp_ano_concluiu", I), ("tp_escola", I), ("tp_ensino", I),
    ("in_treineiro", B),
)

RESPONSE = _struct(
    ("nu_inscricao", L), ("nu_ano", I), ("tp_prova", S), ("co_prova", I),
    ("tp_presenca", I), ("nu_nota", D), ("tx_resposta", S), ("tp_lingua", I),
)

STATISTICS = _struct(
    ("tp_faixa_etaria", I), ("quantidade", L), ("media_nota", D), ("desvio_padrao", D),
    ("menor_nota", D), ("maior_nota", D), ("primeiro_quartil", D), ("mediana", D),
    ("terceiro_quartil", D),
)
