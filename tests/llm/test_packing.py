import os
import random
import tracemalloc
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from exam_analytics.llm import packing
from exam_analytics.llm.packing import WordEncoder, pack_documents

from .corpus import documents, odd_rows, prose

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_every_token_once(spark):
    rng = random.Random(10)
    rows = [(i, prose(rng, rng.choice([1, 30, 300, 3000]))) for i in range(60)]
    rows += [row for row in odd_rows() if row[0] is not None][:-1]
    pieces = pack_documents(documents(spark, rows, 5), TOKENIZER, length=512).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text in rows:
        own = sorted(by_doc[doc_id], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(ids)}
    sizes = []
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        sizes.append(sum(p.length for p in own))
    assert max(sizes) <= 512
    assert sum(size < 512 for size in sizes) <= 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert pack_documents(docs, TOKENIZER).count() == 0


def made_up_words(count: int) -> list[str]:
    """Words that no text holds, some of them with digits."""
    return [f"{'aeiou'[i % 5]}{i:x}n{'bdgkt'[i // 5 % 5]}" for i in range(count)]


def test_words_are_remembered_in_little_memory():
    encoder = WordEncoder(Path(TOKENIZER).read_text("utf-8"))
    words = made_up_words(60_000)
    encoder.encode(pa.array(["warm up"]))
    tracemalloc.start()
    for first in range(0, len(words), 10_000):
        encoder.encode(pa.array([" ".join(words[first:first + 10_000])]))
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 80 * len(words)


def test_ids_stay_right_when_words_are_forgotten(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 50)
    encoder = WordEncoder(Path(TOKENIZER).read_text("utf-8"))
    rng, words = random.Random(11), made_up_words(200) + ["<|endoftext|>", "0", "é", "a0b"]
    for _ in range(20):
        texts = [" ".join(rng.choices(words, k=k)) for k in (0, 1, 30)] + [None]
        expected = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
        found = encoder.encode(pa.array(texts))
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == expected
    assert len(encoder.hashes) < 150
