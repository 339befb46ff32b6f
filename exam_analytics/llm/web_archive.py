"""Web archives in WARC form: written from a table of pages and read back whole.

A record whose block is long is cut into segments: the first keeps the type of the
record, the others are continuation records that may lie in other archives. Reading
groups segments by the record they continue, puts them in order, checks the total
length, and then undoes the chunked transfer framing of the HTTP message.

A payload that several pages share is stored once; the other pages revisit it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .scratch import free_name, scratch_folder
from .words import slices, text_bytes

SEGMENT_BYTES = 8 * 1024
CHUNK_BYTES = 32 * 1024
RECORDS_PER_ARCHIVE = 5_000
DATE = "2024-01-01T00:00:00Z"

#: The profile of records whose payload another record holds.
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_VERSION = b"WARC/1.1\r\n"
_HTTP = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
         b"Transfer-Encoding: chunked\r\n\r\n")
_ABOUT = ("page_id bigint, record_type string, refers_to bigint, payload_digest string, "
          "payload_bytes bigint, ")
_RECORD = _ABOUT + "record_id string, segment int, total_length bigint, block binary"


def write_archives(pages: DataFrame, folder: str, date: str = DATE) -> None:
    """Write a WARC record for every row of ``pages`` into gzip archives below ``folder``.

    ``pages`` needs ``page_id``, ``url`` and ``html`` (null: empty). Among equal
    payloads the largest ``page_id`` is a response with the payload, and others are
    revisits without it. Rows that repeat that id and payload are responses too; a
    null id is a response only where no page with the payload has an id.
    """
    digest, response = free_name(pages, "digest"), free_name(pages, "response")
    keyed = pages.select("page_id", "url", "html", F.sha1(F.encode(F.coalesce(
        "html", F.lit("")), "UTF-8")).alias(digest))
    shared = keyed.groupBy(digest).agg(F.max("page_id").alias(response), F.count("*").alias("n"))
    keyed = keyed.join(shared.where("n > 1").drop("n"), digest, "left").select(
        "page_id", "url", "html", response)
    records = keyed.mapInArrow(_records_of(date), "record binary")
    # The text writer puts the bytes as they are and ends each record with its two line ends.
    records.select(F.col("record").cast("string")).write.option(
        "lineSep", "\r\n\r\n").option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all gzip archives in ``folder``, with segments joined and framing undone.

    Returns ``page_id``, ``record_type``, ``refers_to`` (the page a revisit points
    to), ``payload_digest``, ``payload_bytes`` and ``payload`` (null for revisits).
    A missing segment, a wrong length or a wrong digest stops the job.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    records = files.select("content").mapInArrow(_parse, _RECORD)
    whole = records.where("segment = 0")
    parts = records.where("segment > 0").groupBy("record_id").applyInArrow(_reassemble, _RECORD)
    return whole.unionByName(parts).mapInArrow(_decode, _ABOUT + "payload binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [payload[at:at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in [*parts, b""])


def unchunked(body: bytes) -> bytes:
    """Undo chunked transfer framing; extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        part = body[end + 2:end + 2 + size]
        if len(part) < size or body[end + 2 + size:end + 4 + size] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")
        parts.append(part)
        at = end + 4 + size


def _header(fields: list[tuple[str, object]]) -> bytes:
    lines = (f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return _VERSION + "".join(lines).encode() + b"\r\n"


def page_records(page_id: int | None, url: str | None, payload: bytes, response: int | None,
                 date: str) -> Iterator[bytes]:
    """The record of one page, cut into segments where it is long."""
    record_id = f"<urn:uuid:{uuid.uuid4()}>"
    revisit = response is not None and response != page_id
    block = _HTTP + (b"" if revisit else chunked(payload))
    address = re.sub(r"\s", "%20", url or "") or None
    about = [("WARC-Page-ID", page_id), ("WARC-Target-URI", address), ("WARC-Date", date),
             ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
             ("WARC-Payload-Length", len(payload))]
    if revisit:
        about += [("WARC-Profile", REVISIT), ("WARC-Refers-To-Page-ID", response)]
    starts = range(0, len(block), SEGMENT_BYTES)
    for number, start in enumerate(starts, 1):
        part = block[start:start + SEGMENT_BYTES]
        fields = [("WARC-Type", "continuation" if number > 1 else
                   "revisit" if revisit else "response"),
                  ("WARC-Record-ID", record_id if number == 1 else f"<urn:uuid:{uuid.uuid4()}>")]
        fields += about if number == 1 else [("WARC-Date", date),
                                             ("WARC-Segment-Origin-ID", record_id)]
        if len(starts) > 1:
            fields.append(("WARC-Segment-Number", number))
        if 1 < number == len(starts):
            fields.append(("WARC-Segment-Total-Length", len(block)))
        yield _header([*fields, ("Content-Type", "application/http; msgtype=response"),
                       ("Content-Length", len(part))]) + part


def _records_of(date: str):
    def build(batches):
        for batch in batches:
            for part in slices(batch, "html"):
                data, offsets = text_bytes(part.column("html"))
                pages = zip(*(part.columns[i].to_pylist() for i in (0, 1, 3)),
                            offsets[:-1], offsets[1:])
                records = [record for page_id, url, response, low, high in pages for record in
                           page_records(page_id, url, data[low:high].tobytes(), response, date)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])
    return build


def archive_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of a gzip archive.

    Records are unpacked one at a time; the whole archive is held only as it is stored.
    """
    with gzip.open(io.BytesIO(archive)) as data:
        while version := data.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError("a record does not begin where the one before it ends")
            fields = {}
            while line := data.readline().strip():
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            length = int(fields["content-length"])
            block = data.read(length)
            if len(block) < length or data.read(4) != b"\r\n\r\n":
                raise ValueError("a record does not end where its length says")
            yield fields, block


def _number(value: str | None) -> int | None:
    return None if value is None else int(value)


def _table(rows: list[tuple], kinds: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, kinds)],
                                      [name for name, _ in kinds])


_KINDS = [("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
          ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
          ("record_id", pa.string()), ("segment", pa.int32()), ("total_length", pa.int64()),
          ("block", pa.binary())]


def _parse(batches):
    for batch in batches:
        for archive in batch.column("content"):
            rows, held = [], 0
            for fields, block in archive_records(archive.as_py()):
                rows.append((
                    _number(fields.get("warc-page-id")), fields["warc-type"],
                    _number(fields.get("warc-refers-to-page-id")),
                    fields.get("warc-payload-digest", "").removeprefix("sha1:"),
                    _number(fields.get("warc-payload-length")),
                    fields.get("warc-segment-origin-id", fields["warc-record-id"]),
                    int(fields.get("warc-segment-number", 0)),
                    _number(fields.get("warc-segment-total-length")), block))
                held += len(block)
                if held > 4_000_000:
                    yield _table(rows, _KINDS)
                    rows, held = [], 0
            yield _table(rows, _KINDS)


def _reassemble(group: pa.Table) -> pa.Table:
    """One record from its segments."""
    rows = sorted(group.to_pylist(), key=lambda row: row["segment"])
    block = b"".join(row["block"] for row in rows)
    if ([row["segment"] for row in rows] != list(range(1, len(rows) + 1))
            or rows[-1]["total_length"] != len(block)):
        raise ValueError(f"record {rows[0]['record_id']} lacks a segment")
    whole = rows[0] | {"segment": 0, "total_length": len(block), "block": block}
    return pa.Table.from_batches([_table([tuple(whole[name] for name, _ in _KINDS)], _KINDS)])


def _decode(batches):
    kinds = [*_KINDS[:5], ("payload", pa.binary())]
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            head, _, body = row["block"].partition(b"\r\n\r\n")
            if row["record_type"] == "revisit":
                body = None
            elif re.search(rb"(?im)^transfer-encoding:\s*chunked", head):
                body = unchunked(body)
            if body is not None and payload_digest(body) != row["payload_digest"]:
                raise ValueError(f"record {row['record_id']} has another payload than it says")
            rows.append((*(row[name] for name, _ in _KINDS[:5]), body))
        yield _table(rows, kinds)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages into archives, read them back, and describe the payload of each."""
    folder = scratch_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archives(spark, folder).drop("payload")
