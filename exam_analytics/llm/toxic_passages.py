"""Toxic passages as maximum-scoring segments of word evidence.

Each word carries the log-odds of toxic against ordinary documents, smoothed by
a Dirichlet prior that follows the use of the word in both. Word beginnings are
counted as words of their own, which reads inflected and unseen forms. Words
whose evidence is not significant cost a little, so ordinary text sinks and a
toxic passage stands out as a segment with a high sum.

One linear pass finds all maximal segments of a text. The best segment of
ordinary text grows with the logarithm of its length and follows an extreme-value
distribution. It gives each segment its surprise: how unlikely ordinary text of that
length is to hold one as high. The surprises of all significant segments add up, so
several passages count for more than one; a text without any has its highest alone. A
logistic curve turns the sum into a probability.

The tables of the model have a fixed size. Two thirds of the labelled documents
give the word counts that the curve is fitted with on the rest; after that all of
them give the final counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import Words, find_words, mix, slices

TRAINING_ROWS = 60_000
SLOTS = 1 << 20
PRIOR_WEIGHT = 60.0
SIGNIFICANT = 6.0
LEAST_EVIDENCE = 1.5
STEP_COST = 0.25
NO_SEGMENT = -6.0
LARGEST = 1e6
PASSAGE_CHANCE = 0.001
SIGNIFICANT_PASSAGE = -np.log(PASSAGE_CHANCE)
BEGINNINGS = (4, 5, 6, 7, 8, 9)
PUNCTUATION = b".,;:!?\"'()[]{}*#$%&|<>-_"

_EULER = 0.5772156649015329
_PASSAGES = "passages array<struct<start:int,end:int,score:double>>"


@dataclass
class ToxicityModel:
    """Word evidence by slot, and the curve from the surprise of a text to a probability."""

    weights: np.ndarray
    centre: float
    spread: float
    slope: float
    offset: float

    def probability(self, surprise: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * surprise + self.offset, -30, 30)))


def surprises(scores: np.ndarray, n_words: int, centre: float, spread: float) -> np.ndarray:
    """Minus the logarithm of the chance that ordinary text holds a segment as high."""
    height = (above_length(scores, n_words) - centre) / spread
    return -np.log(-np.expm1(-np.exp(-np.clip(height, -5, 600))))


def total_surprise(surprise: np.ndarray) -> float:
    """The sum over significant segments, or the highest surprise if none is significant."""
    return max(surprise.max(initial=0), surprise[surprise > SIGNIFICANT_PASSAGE].sum())


def above_length(best: np.ndarray, n_words: int) -> np.ndarray:
    """The best segment less what it gains from length; a text without any is the lowest."""
    return np.where(best > 0, np.maximum(best - np.log(1 + n_words), NO_SEGMENT), NO_SEGMENT)


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit the model on ``doc_id``, ``text`` and ``toxic`` (0 or 1; rows with null are left out).

    Without toxic or without ordinary rows every probability is low.
    """
    labelled = labelled.where("toxic in (0, 1)")
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3))
    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic"),
                           (part == 2).alias("later"))
    counts, documents = _word_counts(rows)
    if not documents.sum(axis=1).all():
        return ToxicityModel(np.full(SLOTS, -STEP_COST, np.float32), 0.0, 1.0, 1.0, -10.0)
    weights = _log_odds(counts[0], documents[0])
    later = rows.where("later")

    def levels(measure):
        found = later.mapInArrow(_levels(weights, measure), "toxic int, level int, n bigint")
        found = found.groupBy("toxic", "level").agg(F.sum("n").alias("n")).toPandas()
        return found.toxic.to_numpy(), found.level.to_numpy() / 10, found.n.to_numpy(float)

    centre, spread = _fit_extremes(*levels(
        lambda scores, n_words: above_length(scores.max(initial=0), n_words)))
    curve = _fit_curve(*levels(
        lambda scores, n_words: min(LARGEST, total_surprise(
            surprises(scores, n_words, centre, spread)))))
    return ToxicityModel(_log_odds(counts.sum(axis=0), documents.sum(axis=0)),
                         centre, spread, *curve)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and its toxic ``passages``.

    A passage has a start and an end (in words) and its sum of evidence; each
    one listed is as high as ``PASSAGE_CHANCE`` of ordinary texts of that length hold. A
    null or blank text has none and scores as the least toxic text does.
    """
    docs = docs.drop("score", "passages")
    schema = docs.schema.simpleString()[7:-1]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(_score_with(shared), f"{schema},score double,{_PASSAGES}")


def word_slots(words: Words) -> np.ndarray:
    """Slots of each word and of its beginnings, one row per word; absent ones repeat the word."""
    data, starts = words.data, words.starts
    lengths = words.ends - starts
    slots = np.empty((len(starts), 1 + len(BEGINNINGS)), np.int64)
    slots[:] = (words.hashes >> np.uint64(44)).astype(np.int64)[:, None]
    hashes = np.zeros(len(starts), np.uint64)
    live = np.arange(len(starts))
    for at in range(BEGINNINGS[-1]):
        live = live[lengths[live] > at]
        letters = data[starts[live] + at].astype(np.uint64)
        letters += np.uint64(32) * ((letters >= 65) & (letters <= 90))
        hashes[live] = hashes[live] * np.uint64(0x100000001B3) + letters + np.uint64(1)
        if at + 1 in BEGINNINGS:
            slots[live, 1 + BEGINNINGS.index(at + 1)] = (
                mix(hashes[live]) >> np.uint64(44)).astype(np.int64)
    return slots


def maximal_segments(values: list[float]) -> list[tuple[int, int, float]]:
    """All maximal segments (start, end, sum) of a sequence, in one pass.

    No segment can grow or shrink to a higher sum, and they do not overlap.
    """
    # Start, end, sum before and after, and the nearest earlier segment that begins lower.
    found: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for at, value in enumerate(values):
        before, total = total, total + value
        if value <= 0:
            continue
        start = at
        while True:
            lower = len(found) - 1
            while lower >= 0 and found[lower][2] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= total:
                break
            start, before = found[lower][0], found[lower][2]
            del found[lower:]
        found.append((start, at + 1, before, total, lower))
    return [(start, end, high - low) for start, end, low, high, _ in found]


def _word_counts(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Documents by part, label and slot, and documents by part and label."""
    def count(batches):
        total = np.zeros((4, SLOTS + 1), np.int64)
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), lower=True, trim=PUNCTUATION)
                slots, owner = word_slots(words), words.owners()
                kind = (part.column("toxic").to_numpy()
                        + 2 * part.column("later").to_numpy(zero_copy_only=False))
                keys = np.unique((owner[:, None] * SLOTS + slots).ravel())
                np.add.at(total, (kind[keys // SLOTS], keys % SLOTS), 1)
                total[:, SLOTS] += np.bincount(kind, minlength=4)
        kind, slot = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(kind), pa.array(slot), pa.array(total[kind, slot])], ["kind", "slot", "n"])

    sums = (rows.mapInArrow(count, "kind bigint, slot bigint, n bigint")
            .groupBy("kind", "slot").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros((4, SLOTS + 1), np.int64)
    counts[sums.column("kind").to_numpy(), sums.column("slot").to_numpy()] = (
        sums.column("n").to_numpy())
    counts = counts.reshape(2, 2, SLOTS + 1)
    return counts[:, :, :-1], counts[:, :, -1]


def _log_odds(counts: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Evidence of each slot: its log-odds where large and significant, else a small cost."""
    share = (counts.sum(axis=0) + 0.5) / (documents.sum() + 1)
    added = PRIOR_WEIGHT * documents[:, None] / documents.sum()
    held = counts + added * share + 0.5
    odds = np.log(held / (documents[:, None] + added - held).clip(0.5))
    change = odds[1] - odds[0]
    certain = np.abs(change) > np.maximum(
        LEAST_EVIDENCE, SIGNIFICANT * np.sqrt((1 / held).sum(axis=0)))
    return np.where(certain, change, -STEP_COST).astype(np.float32)


def _segments(words: Words, weights: np.ndarray):
    """The maximal segments of each text, by way of runs of words with the same sign.

    A word that repeats the one before it is no new evidence.
    """
    evidence = weights[word_slots(words)]
    high, low = evidence.max(axis=1, initial=-np.inf), evidence.min(axis=1, initial=np.inf)
    values = np.where(high > 0, np.where(high >= -low, high, low), -STEP_COST).astype(float)
    values[1:][words.hashes[1:] == words.hashes[:-1]] = -STEP_COST
    for first, end in zip(words.bounds[:-1], words.bounds[1:]):
        own = values[first:end]
        if not (own > 0).any():
            yield []
            continue
        edges = np.flatnonzero(np.append(True, (own[1:] > 0) != (own[:-1] > 0)))
        sums = np.add.reduceat(own, edges).tolist()
        edges = np.append(edges, len(own)).tolist()
        yield [(edges[a], edges[b], score) for a, b, score in maximal_segments(sums)]


def _levels(weights: np.ndarray, measure):
    """Label and tenths of a measure of the segments and length of each text."""
    def level(batches):
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), lower=True, trim=PUNCTUATION)
                found = [measure(np.array([s[2] for s in segments]), n_words) for segments, n_words
                         in zip(_segments(words, weights), np.diff(words.bounds))]
                yield pa.RecordBatch.from_arrays([
                    part.column("toxic"), pa.array(np.round(10 * np.array(found)).astype(np.int32)),
                    pa.array(np.ones(len(found), int))], ["toxic", "level", "n"])
    return level


def _fit_extremes(toxic: np.ndarray, level: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Centre and spread of the extreme-value distribution of ordinary documents."""
    plain = np.where(toxic == 0, n, 0)
    if not plain.sum():
        return 0.0, 1.0
    mean = (plain * level).sum() / plain.sum()
    spread = max(0.5, np.sqrt((plain * (level - mean) ** 2).sum() / plain.sum() * 6) / np.pi)
    return float(mean - _EULER * spread), float(spread)


def _fit_curve(toxic: np.ndarray, level: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve."""
    if len(set(toxic)) < 2:
        return 1.0, -3.0
    x = np.stack([level, np.ones(len(level))])
    curve = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(curve @ x, -30, 30)))
        slope = x @ (n * (toxic - chance)) - 0.01 * curve
        bend = (x * (n * chance * (1 - chance))) @ x.T + 0.01 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        curve += step * min(1, 2 / np.abs(step).max())
    return max(0.05, float(curve[0])), float(curve[1])


def _score_with(shared):
    def score(batches):
        model = shared.value
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), lower=True, trim=PUNCTUATION)
                total, passages = [], []
                for found, n_words in zip(_segments(words, model.weights), np.diff(words.bounds)):
                    surprise = surprises(np.array([s[2] for s in found]), n_words,
                                         model.centre, model.spread)
                    total.append(total_surprise(surprise))
                    passages.append([{"start": a, "end": b, "score": s} for (a, b, s), high
                                     in zip(found, surprise > SIGNIFICANT_PASSAGE) if high])
                yield pa.RecordBatch.from_arrays([
                    *part.columns, pa.array(model.probability(np.array(total))),
                    pa.array(passages, pa.list_(pa.struct([
                        ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))),
                ], [*part.schema.names, "score", "passages"])
    return score


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones.

    A document is held out when the CRC-32 of its id leaves 2 when divided by 4.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    labels = labels.where(~held_out & F.col("toxic").isNotNull())
    model = fit_toxicity(docs.join(F.broadcast(training_sample(labels)), "doc_id"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), "passages")


def training_sample(labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """About ``training_rows`` of the labels, chosen by the hash of ``doc_id``; all if fewer."""
    share = min(1.0, training_rows / max(1, labels.count()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    return labels.where(place < round(share * 1_000_000)).dropDuplicates(["doc_id"])
