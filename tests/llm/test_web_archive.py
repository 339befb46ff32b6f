import gzip
import random

import pytest

from exam_analytics.llm import web_archive
from exam_analytics.llm.web_archive import (archive_records, chunked, page_records, payload_digest, read_archives,
                                            unchunked, write_archives)


def test_chunks_round_trip():
    for payload in (b"", b"a", b"\r\n0\r\n\r\n" * 9000):
        assert unchunked(chunked(payload)) == payload
    assert unchunked(b"3;x=1\r\nabc\r\n0\r\nTrailer: y\r\n\r\n") == b"abc"
    with pytest.raises(ValueError):
        unchunked(b"5\r\nabc\r\n0\r\n\r\n")


def test_segments_across_archives_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "SEGMENT_BYTES", 1000)
    monkeypatch.setattr(web_archive, "RECORDS_PER_ARCHIVE", 7)
    rng = random.Random(16)
    # Invented pages, one of them with archive markup as its text.
    texts = ["".join(rng.choices("ab é<>\r\n\t😀", k=rng.choice([5, 500, 9000])))
             for _ in range(40)]
    texts += ["\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 50, "", None, texts[0], texts[0]]
    rows = [(i, f"http://example.com/{i} x", text) for i, text in enumerate(texts)]
    rows += [(None, None, "no id"), (50, None, "twice"), (50, None, "twice")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    folder = f"{tmp_path}/archives"
    write_archives(pages.repartition(3), folder)
    got = read_archives(spark, folder).collect()
    assert len(got) == len(rows)
    html = {i: (text or "").encode() for i, _, text in rows}
    last = {}
    for i, payload in html.items():
        if i is not None:
            last[payload] = max(i, last.get(payload, i))
    for r in got:
        payload = html[r.page_id]
        assert r.payload_bytes == len(payload) and r.payload_digest == payload_digest(payload)
        response = last.get(payload, r.page_id)
        if r.page_id == response:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", response, None)


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"),
                   f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").count() == 0


def test_long_pages_are_cut_into_segments():
    records = list(page_records(1, "http://example.com/", b"a" * 20_000, None, web_archive.DATE))
    assert [b"WARC-Type: continuation" in r for r in records] == [False, True, True]


def test_archives_of_several_gzip_members():
    # Invented records, each packed on its own as crawlers do.
    records = [b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
               % (len(block), block) for block in (b"", b"a\r\n\r\nb", b"c" * 100_000)]
    packed = b"".join(map(gzip.compress, records))
    assert [len(block) for _, block in archive_records(packed)] == [0, 6, 100_000]
    for broken in (records[1][:-4], records[1][:-6], records[1] + b"more"):
        with pytest.raises(ValueError):
            list(archive_records(gzip.compress(broken)))
