"""Benchmark questions inside training documents, also with other numbers and names.

A text becomes a template: numbers, units after a number, and names turn into typed
placeholders whose values are the slots. A value of several words, such as a full
name, is one placeholder. The first word of a sentence may be a name or not, so
texts are read both ways. Windows of the template are joined by hash with the
windows of all benchmark items. Matches of one item that follow each other in the
item and in the document, at nearly the same distance, form an alignment, so added
or missing words do not end it. It counts as a leak when it covers enough of the
item and its names are consistent: equal names in the item are equal in the
document, different ones different. Numbers and units are free, as new values of a
question may happen to be equal.

Only windows that may belong to an item leave the scan: a bitmap of fixed size
tells them. It can let others pass, never hold one back.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.broadcast import broadcast_if_small
from .scratch import free_name, store
from .words import Words, find_words, mix, slices

WINDOW = 8
COVERED = 0.6
BITMAP_BITS = 24
#: Longer runs of numbers or capitals are tables and titles, with a placeholder for each word.
VALUE_WORDS = 6
#: A window with fewer plain words matches only the same values.
PLAIN_WORDS = 2
#: The same for short items in which the first words of sentences are read as names.
SHORT_PLAIN_WORDS = 3

#: Units that are read as such after a number.
UNITS = """
    percent mm cm m km in inch inches ft foot feet yard yards mile miles mg g kg t gram grams
    kilogram kilograms pound pounds ounce ounces ml l liter liters litre litres gallon gallons
    s sec second seconds min minute minutes h hour hours day days week weeks month months year
    years meter meters metre metres kilometer kilometers kilometre kilometres euro euros dollar
    dollars cent cents eur usd degree degrees mph kmh v w kw hz
    """.split()
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty
    sixty seventy eighty ninety hundred thousand million
    """.split()
#: So many rows of 8 bytes are sent to all tasks; longer lists are joined by a shuffle.
MOST_SHARED_LEAKS = 1_000_000
PUNCTUATION = b".,;:!?\"'()[]{}%$"
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_NUMBER, _UNIT, _NAME = 1, 2, 3


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW,
               covered: float = COVERED) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, changed values included.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``.
    Returns ``doc_id``, ``item_id``, ``coverage`` (share of the item's words found in
    one alignment, at least ``covered``), ``n_changed`` (slots with another value
    than the item's) and ``row`` (the hash of id and text that names the document
    row). An item whose template is shorter than ``window`` must be found whole; null
    and empty texts match nothing. Repeated rows give one pair.
    """
    spark = docs.sparkSession
    wanted = store(items.select("item_id", "text").distinct().mapInArrow(
        _item_windows(window), "item_id bigint, length int, size int, key bigint, "
        "places array<int>, slots array<bigint>"), "items")
    sizes = [r.size for r in wanted.select("size").distinct().collect()]
    bitmap = spark.sparkContext.broadcast(_bitmap(wanted))
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    found = keyed.mapInArrow(_document_windows(sizes, bitmap),
                             "doc_id bigint, row bigint, place int, key bigint, "
                             "values array<bigint>")
    # Documents repeat an item's window rarely, so each match is kept as it is. Each goes to
    # two overlapping ranges of shifts, so that one of them holds the whole alignment.
    shift = F.col("place") - F.col("places")[0]
    near = F.floor(shift / F.greatest(F.lit(window), F.col("length") / 4))
    matches = found.join(wanted, "key").withColumn("near", F.explode(F.array(near, near - 1)))
    aligned = matches.groupBy("doc_id", "row", "item_id", "length", "near").agg(
        F.collect_set(F.struct("place", "places", "slots", "values")).alias("windows"))
    checked = aligned.mapInArrow(_check(covered), "doc_id bigint, row bigint, item_id bigint, "
                                 "coverage double, n_changed int")
    best = F.max_by(F.struct("coverage", "n_changed"), F.col("coverage") - F.col("n_changed"))
    return checked.groupBy("doc_id", "row", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", "best.*", "row")


def remove_leaking_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, unchanged.

    The list of leaks is stored first; while it is short, it goes to all tasks and
    the texts stay where they are.
    """
    leaks = store(find_leaks(docs, items).select("row").distinct(), "leaks")
    leaks = broadcast_if_small(leaks, MOST_SHARED_LEAKS)
    row = free_name(docs, "row")
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    return keyed.join(leaks, keyed[row] == leaks.row, "left_anti").select(docs.columns)


@dataclass
class Template:
    """Texts as plain words and placeholders.

    ``words`` has one entry for each of them, ``places`` its first word in its text.
    ``slots`` tells the value behind a placeholder: 31 bits of its first word, 31 of
    its last and two of its kind, which are 0 where only the first word of a sentence
    is read as a name; 0 for a plain word. ``exact`` is a hash of all words of the
    value. ``opening`` marks values that begin with such a word, and is None where
    these words are read as plain ones.
    """

    words: Words
    places: np.ndarray
    slots: np.ndarray
    exact: np.ndarray
    opening: np.ndarray | None = None

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First entry and key of all windows of ``size`` entries.

        Where first words of sentences are names, only windows that hold one.
        """
        at, keys = self.words.windows(size)
        least = PLAIN_WORDS
        if self.opening is not None:
            opening = np.append(0, np.cumsum(self.opening))
            own = opening[at + size] > opening[at]
            at, keys = at[own], keys[own]
            least = PLAIN_WORDS if size >= WINDOW else SHORT_PLAIN_WORDS
        plain = np.append(0, np.cumsum(self.slots == 0))
        few = np.flatnonzero(plain[at + size] - plain[at] < min(least, size))
        for step in range(size):
            keys[few] = mix(keys[few] + self.exact[at[few] + step])
        return at, mix(keys + np.uint64(size)).view(np.int64)


def read_templates(texts: pa.Array) -> list[Template]:
    """Texts with placeholders for numbers, units after them, and names.

    Names are words with a capital that are not all capitals. Those that begin a
    sentence are plain words in the first template and names in the second.
    """
    words = find_words(texts, lower=True, trim=PUNCTUATION, latin=True)
    data, starts, ends, hashes = words.data, words.starts, words.ends, words.hashes
    if not len(hashes):
        none = np.empty(0, np.int64)
        return [Template(words, none, none, hashes)]
    first = data[starts]
    number = (first >= 48) & (first <= 57) | np.isin(hashes, _hashes_of(NUMBER_WORDS))
    unit = np.isin(hashes, _hashes_of(UNITS))
    unit[0] = False
    unit[1:] &= number[:-1]

    def capital(at):
        follower = data[np.minimum(at + 1, len(data) - 1)]
        return ((data[at] >= 65) & (data[at] <= 90)
                | (data[at] == 0xC3) & (follower >= 0x80) & (follower <= 0x9E))

    after = data[np.minimum(ends, len(data) - 1)]
    lines = np.cumsum(data == 10)
    opens = np.ones(len(hashes), bool)
    opens[1:] = np.isin(after[:-1], list(b".!?")) | (lines[starts[1:]] != lines[ends[:-1] - 1])
    opens[words.bounds[:-1][words.bounds[:-1] < len(hashes)]] = True
    last = np.where(data[ends - 1] >= 0x80, ends - 2, ends - 1)
    shouted = capital(last) & (last > starts)
    name = capital(starts) & ~shouted & ~number & ~unit
    beside = np.zeros(len(hashes), bool)
    beside[1:] = _SPACE[after[:-1]] & _SPACE[data[starts[1:] - 1]] & ~opens[1:]
    kinds = np.select([number, unit, name & ~opens], [_NUMBER, _UNIT, _NAME], 0)
    opening = name & opens
    return [_joined(words, kinds, beside),
            _joined(words, np.where(opening, _NAME, kinds), beside, opening)]


def _joined(words: Words, kinds: np.ndarray, beside: np.ndarray,
            opening: np.ndarray | None = None) -> Template:
    """The template in which numbers or names side by side share a placeholder."""
    follows = beside & np.isin(kinds, [_NUMBER, _NAME])
    follows[1:] &= kinds[1:] == kinds[:-1]
    run = np.cumsum(~follows) - 1
    follows = follows & (np.bincount(run)[run] <= VALUE_WORDS)
    first = np.flatnonzero(~follows)
    last = np.append(first[1:], len(follows)) - 1
    hashes, kind = words.hashes, kinds[first].astype(np.uint64)
    step = np.arange(len(hashes)) - np.repeat(first, last - first + 1)
    exact = np.add.reduceat(mix(hashes + step.astype(np.uint64)), first)
    half = np.uint64(33)
    slots = hashes[first] >> half << half | hashes[last] >> half << np.uint64(2)
    if opening is None:
        slots |= kind
    else:
        opening = opening[first]
        slots |= np.where(opening & (first == last), np.uint64(0), kind)
    places = first - words.bounds[words.owners()[first]]
    entries = Words(words.data, words.offsets, words.starts[first], words.ends[last],
                    np.searchsorted(first, words.bounds),
                    np.where(kind > 0, mix(kind), hashes[first]))
    return Template(entries, places, np.where(kind > 0, slots, np.uint64(0)).view(np.int64), exact,
                    opening)


def _hashes_of(words: list[str]) -> np.ndarray:
    return find_words(pa.array([" ".join(words)]), lower=True).hashes


def consistent(pairs: set[tuple[int, int]]) -> bool:
    """Whether each item name stands for one document name and the other way round.

    Names that share their first or last word may be the same: "Mary Lee" and "Mary".
    """
    for pairs in (pairs, {(b, a) for a, b in pairs}):
        partners = defaultdict(list)
        for value, partner in pairs:
            partners[value].append(partner)
        if not all(_related(found[0], other) for found in partners.values() for other in found):
            return False
    return True


def _related(one: int, other: int) -> bool:
    """Whether two slots share their first or last word."""
    def ends(slot):
        return {slot >> at & (1 << 31) - 1 for at in (2, 33)}
    return not ends(one).isdisjoint(ends(other))


def _item_windows(window: int):
    names = ["item_id", "length", "size", "key", "places", "slots"]
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int32()),
             pa.list_(pa.int64())]

    def build(batches):
        for batch in batches:
            rows = []
            for item, item_id in enumerate(batch.column("item_id").to_pylist()):
                text = batch.column("text").slice(item, 1)
                length = len(find_words(text).hashes)
                for template in read_templates(text):
                    places = np.append(template.places, length)
                    size = min(window, len(template.slots))
                    if size:
                        rows += [(item_id, length, size, key, places[at:at + size + 1],
                                  template.slots[at:at + size])
                                 for at, key in zip(*template.windows(size))]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds)], names)
    return build


def _bitmap(wanted: DataFrame) -> np.ndarray:
    """A bit for each possible start of an item window's hash; 2 MB whatever the benchmark."""
    bits = np.zeros(1 << BITMAP_BITS, bool)
    start = F.shiftrightunsigned("key", 64 - BITMAP_BITS).alias("start")
    bits[wanted.select(start).distinct().toArrow().column("start").to_numpy()] = True
    return np.packbits(bits, bitorder="little")


def _document_windows(sizes: list[int], bitmap):
    def search(batches):
        bits = bitmap.value
        for batch in batches:
            for part in slices(batch):
                templates = read_templates(part.column("text"))
                for template, size in product(templates, sizes):
                    owner = template.words.owners()
                    at, keys = template.windows(size)
                    starts = keys.view(np.uint64) >> np.uint64(64 - BITMAP_BITS)
                    bit = (starts & np.uint64(7)).astype(np.uint8)
                    near = np.flatnonzero(bits[starts >> np.uint64(3)] >> bit & 1)
                    at = at[near]
                    own = part.select(["doc_id", "row"]).take(pa.array(owner[at]))
                    values = [template.slots[i:i + size] for i in at]
                    yield pa.RecordBatch.from_arrays(
                        [own.column(0).cast(pa.int64()), own.column(1),
                         pa.array(template.places[at].astype(np.int32)),
                         pa.array(keys[near]), pa.array(values, pa.list_(pa.int64()))],
                        ["doc_id", "row", "place", "key", "values"])
    return search


def _in_order(windows: list[dict]) -> list[dict]:
    """The most windows that follow each other both in the item and in the document."""
    windows = sorted(windows, key=lambda w: (w["place"], -w["places"][0]))
    least, ends, before = [], [], []
    for number, window in enumerate(windows):
        rank = bisect_left(least, window["places"][0])
        least[rank:rank + 1] = [window["places"][0]]
        ends[rank:rank + 1] = [number]
        before.append(ends[rank - 1] if rank else None)
    chain, at = [], ends[-1]
    while at is not None:
        chain.append(windows[at])
        at = before[at]
    return chain


def _alignments(windows: list[dict]) -> Iterator[list[dict]]:
    """All windows in order, then those of each single shift."""
    yield _in_order(windows)
    shifts = defaultdict(list)
    for window in windows:
        shifts[window["place"] - window["places"][0]].append(window)
    if len(shifts) > 1:
        yield from shifts.values()


def _covered_words(windows: list[dict]) -> set[int]:
    return {word for w in windows for word in range(w["places"][0], w["places"][-1])}


def _changed_slots(windows: list[dict]) -> int | None:
    """How many slots have another value than in the item; none if names are inconsistent."""
    pairs = {end: pair for w in windows
             for end, *pair in zip(w["places"][1:], w["slots"], w["values"]) if pair[0]}
    names = {a for a, _ in pairs.values() if a & 3 == _NAME}
    # The first word of a sentence is surely a name where the item has it as one elsewhere.
    if consistent({(a | _NAME, b | _NAME) for a, b in pairs.values()
                   if a & 3 in (0, _NAME) and a | _NAME in names}):
        return sum(a | 3 != b | 3 if a & 3 else not _related(a, b) for a, b in pairs.values())
    return None


def _check(covered: float):
    """Coverage and changed slots of the alignments in each range of shifts."""
    def check(batches):
        for batch in batches:
            good, shares, changes = [], [], []
            for at, (length, windows) in enumerate(zip(*(
                    batch.column(n).to_pylist() for n in ("length", "windows")))):
                if len(_covered_words(windows)) < covered * length:
                    continue
                for alignment in _alignments(windows):
                    share = len(_covered_words(alignment)) / length
                    if share >= covered and (changed := _changed_slots(alignment)) is not None:
                        good.append(at)
                        shares.append(share)
                        changes.append(changed)
                        break
            own = batch.select(["doc_id", "row", "item_id"]).take(pa.array(good, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(shares, pa.float64()), pa.array(changes, pa.int32())],
                ["doc_id", "row", "item_id", "coverage", "n_changed"])
    return check


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, one row per pair."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).drop("row")
