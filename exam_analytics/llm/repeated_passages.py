"""Removal of passages that an earlier document already holds.

The search goes by lengths that double. Of each window of full length, the
half-length window with the smallest hash stands for it, so equal windows have
the same stand-in. Only where a stand-in is found in two documents are the full
windows compared. With the full length reached the search ends: longer
repeats are rows of such windows and cover the same words.

Each task settles repeats among its own documents before anything is moved. Of
a passage held by a large part of the corpus, only the earliest copy in each
slice of about ``SLICE_BYTES`` leaves the task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .scratch import free_name
from .words import Words, find_words, slices, window_hashes

SLICE_BYTES = 4_000_000
NO_ID = 2**63 - 1


def remove_repeated_passages(docs: DataFrame, length: int = 13) -> DataFrame:
    """Remove each word inside a window of ``length`` words that starts in an earlier document.

    Earlier means a smaller ``doc_id``; a null id comes after all others, and rows
    with the same id leave each other alone. Words are split at ASCII white space
    and compared unchanged. All windows are judged on the texts as given.

    Adds to each input row ``n_words``, ``n_removed``, ``kept_text`` (kept words
    joined by one space) and ``removed`` (first and end word of each removed
    passage). A null or blank text has no words. ``docs`` needs ``doc_id`` and
    ``text``; of columns with the added names the new ones stay.
    """
    added = ("n_words", "n_removed", "kept_text", "removed")
    docs = docs.drop(*added)
    row, own, gone = F.xxhash64("doc_id", "text"), free_name(docs, "row"), free_name(docs, "gone")
    found = _repeated_windows(docs.select(row.alias("row"), F.coalesce(
        "doc_id", F.lit(NO_ID)).alias("doc_id"), "text"), length)
    found = found.groupBy(F.col("row").alias(own)).agg(F.collect_set("at").alias(gone))
    keyed = docs.withColumn(own, row).join(found, own, "left").drop(own)
    schema = docs.schema.simpleString()[7:-1]
    return keyed.mapInArrow(_cut(length), f"{schema},n_words:bigint,n_removed:bigint,"
                            "kept_text:string,removed:array<struct<first:int,end:int>>")


def _repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """``row`` and first word ``at`` of the windows that start in an earlier document."""
    half = (length + 1) // 2
    rows = docs.mapInArrow(_local_search(length, half),
                           "half bigint, row bigint, doc_id bigint, at int, marks array<int>, "
                           "settled boolean")
    same_half = Window.partitionBy("half")
    rows = (rows.withColumn("low", F.min("doc_id").over(same_half))
            .withColumn("high", F.max("doc_id").over(same_half))
            .where("settled or low < high"))
    windows = rows.select("half", "row", "doc_id", "at", "settled",
                          F.posexplode("marks").alias("step", "mark"))
    first = F.min("doc_id").over(Window.partitionBy("half", "mark"))
    return (windows.withColumn("first", first).where("settled or first < doc_id")
            .select("row", (F.col("at") + F.col("step")).alias("at")))


def _local_search(length: int, half: int):
    """Find repeats inside each slice; pass on what only other slices can settle."""
    def search(batches):
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                words = find_words(part.column("text"))
                at, marks = words.windows(length)
                if not len(at):
                    continue
                owner = words.owners()[at]
                ids = part.column("doc_id").to_numpy()[owner]
                settled = ids > _least_of_equal(marks, ids)
                stand_in = _smallest(window_hashes(words.hashes, half), length - half + 1)[at]
                stand_in = stand_in.view(np.int64)
                rows = part.column("row").to_numpy()[owner]
                stand_in = np.where(settled, rows, stand_in)
                new = np.ones(len(at), bool)
                new[1:] = ((np.diff(at) != 1) | (np.diff(stand_in) != 0)
                           | (settled[1:] != settled[:-1]))
                first = np.flatnonzero(new)
                marks = np.where(settled, 0, marks & np.uint64(2**32 - 1)).astype(np.uint32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(stand_in[first]), pa.array(rows[first]), pa.array(ids[first]),
                    pa.array((at - words.bounds[owner])[first].astype(np.int32)),
                    pa.ListArray.from_arrays(np.append(first, len(at)).astype(np.int32),
                                             marks.view(np.int32)),
                    pa.array(settled[first]),
                ], ["half", "row", "doc_id", "at", "marks", "settled"])
    return search


def _least_of_equal(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each place the smallest value among the places with the same key."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    starts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    least = np.minimum.reduceat(values[order], starts)
    result = np.empty_like(values)
    result[order] = np.repeat(least, np.diff(np.append(starts, len(keys))))
    return result


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _cut(length: int):
    """Drop the covered words of each text."""
    def cut(batches):
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                words = find_words(part.column("text"))
                gone = part.columns[-1]
                flat = gone.flatten().to_numpy(zero_copy_only=False)
                counts = gone.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                starts = np.repeat(words.bounds[:-1], counts) + flat
                steps = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(steps, starts, 1)
                np.add.at(steps, starts + length, -1)
                covered = np.cumsum(steps)[:-1] > 0
                texts, passages, removed = [], [], []
                for low, high in zip(words.bounds[:-1], words.bounds[1:]):
                    text, spans = _kept(words, low, high, covered)
                    texts.append(text)
                    passages.append(spans)
                    removed.append(int(covered[low:high].sum()))
                yield pa.RecordBatch.from_arrays(part.columns[:-1] + [
                    pa.array(np.diff(words.bounds)), pa.array(removed, pa.int64()),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                    pa.array(passages, pa.list_(pa.struct([("first", pa.int32()),
                                                           ("end", pa.int32())]))),
                ], part.schema.names[:-1] + ["n_words", "n_removed", "kept_text", "removed"])
    return cut


def _kept(words: Words, low: int, high: int, covered: np.ndarray) -> tuple[bytes, list[dict]]:
    """Kept words of one text, joined by spaces, and the removed word ranges."""
    if low == high:
        return b"", []
    text = words.data[words.starts[low]:words.ends[high - 1]].tobytes().split()
    edges = np.flatnonzero(np.diff(covered[low:high].astype(np.int8), prepend=0, append=0))
    spans = [{"first": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])]
    kept, done = [], 0
    for span in spans:
        kept += text[done:span["first"]]
        done = span["end"]
    return b" ".join(kept + text[done:]), spans


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once 13-word passages of earlier documents are removed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
