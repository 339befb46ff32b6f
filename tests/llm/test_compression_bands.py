import random
import re

from exam_analytics.llm.compression_bands import keep_good_documents, quality_signals

from .corpus import documents, odd_rows, prose


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    covered = {k for found in windows.values() if len(found) > 1 for i in found
               for k in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered), failed)


def test_word_statistics(spark):
    rng = random.Random(8)
    texts = [prose(rng, rng.randrange(0, 400)) for _ in range(40)]
    texts += [t + t[:len(t) // 3] for t in texts[:20]] + ["a # b\n" * 9 + texts[0], "é|" * 90]
    rows = list(enumerate(texts)) + odd_rows()
    got = quality_signals(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                r.base_failed) == expected(r.text)
        assert not (r.kept and r.base_failed)


def test_compression_tells_prose_from_noise_and_templates(spark):
    rng = random.Random(9)
    noise = " ".join("".join(chr(rng.randrange(33, 127)) for _ in range(60)) for _ in range(60))
    rows_of_a_table = "\n".join(f"row {i} of the list has the value {i * 7 % 10} here"
                                for i in range(300))
    rows = [(1, prose(rng, 500, 10**6)), (2, noise), (3, rows_of_a_table)]
    kept = keep_good_documents(documents(spark, rows))
    assert [r.doc_id for r in kept.collect()] == [1]
    assert keep_good_documents(documents(spark, rows).limit(0)).count() == 0


def test_the_end_of_a_text_counts_as_a_chunk(spark):
    text = prose(random.Random(10), 1000, 10**6)[:2050]
    rows = [(1, text), (2, text + "=" * 1850)]
    got = {r.doc_id: r for r in quality_signals(documents(spark, rows)).collect()}
    assert got[1].kept and got[1].odd_chunks == 0
    assert got[2].ratio > 0.22 and got[2].odd_chunks == 0.5 and not got[2].kept
