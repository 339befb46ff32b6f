import random

import corpus_pipeline

from .corpus import edited, odd_rows, prose


def test_stages_keep_clean_documents_and_pack_every_one(spark, tmp_path):
    rng = random.Random(15)
    question = prose(rng, 30)
    texts = [prose(rng, 120, 10**6) for _ in range(30)]
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)]
    rows += [(100, edited(rng, texts[0], 1), "en", "web", 1), (101, "too short", "en", "web", 9),
             (102, f"{prose(rng, 60, 10**6)} {question} {prose(rng, 60, 10**6)}", None, None, None)]
    rows += [(i, t, None, "web", None) for i, t in odd_rows()]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, "
                          "n_chars bigint").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in pieces} == set(range(30))
    assert sum(p.length for p in pieces) == sum(
        {p.doc_id: p.doc_tokens for p in pieces}.values())
