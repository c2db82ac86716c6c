"""Toxic texts: a linear classifier on character n-grams scaled by naive Bayes.

For every n-gram the log-count ratio says how much likelier a toxic text holds it than
another. N-grams whose ratio may be chance are left out; a logistic regression then weighs
the others, each scaled by its ratio, so that it starts from the naive Bayes answer and
only corrects it where n-grams overlap.

N-grams are hashed to a fixed number of slots. The model learns from a bounded sample of the
labelled texts, so its cost does not grow with the corpus.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaydesk.llm.shared import stored

# Tasks carry this module's code, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Lengths of the n-grams. A text counts as having a space at both ends.
SHORTEST, LONGEST = 3, 6
SLOT_BITS, PART_SLOTS = 18, 4096
#: An n-gram is used if its log-count ratio is this many standard errors away from 0 and it is
#: among the clearest ones.
CLEAR, MOST_SLOTS = 4.0, 4096
#: About this many labelled documents are learned from.
SAMPLE_ROWS = 12_000
PENALTY = 0.1
#: Characters hashed at a time.
PIECE = 1 << 20


def ngram_slots(text: str | None, used: np.ndarray | None = None) -> np.ndarray:
    """The slots of a text's n-grams, each once; only those marked in ``used``, if given."""
    if not text:
        return np.empty(0, np.int64)
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    found = []
    for at in range(0, len(codes), PIECE):
        piece = codes[at:at + PIECE + LONGEST - 1]
        hashes = piece
        for n in range(2, min(LONGEST, len(piece)) + 1):
            hashes = hashes[:len(piece) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + piece[n - 1:]
            if n >= SHORTEST:
                slots = (((hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9))
                         >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
                found.append(slots if used is None else slots[used[slots]])
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.int64)


def ngram_counts(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each slot the number of texts that hold it (column 1: toxic ones, column 0:
    others), and the number of texts of both kinds."""
    parts = (1 << SLOT_BITS) // PART_SLOTS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, texts = np.zeros((1 << SLOT_BITS, 2), np.int64), np.zeros(2, np.int64)
        for rows in batches:
            for text, toxic in zip(rows["text"], rows["toxic"]):
                counts[ngram_slots(text), int(toxic)] += 1
                texts[int(toxic)] += 1
        filled = [(k, c.tobytes()) for k, c in enumerate(counts.reshape(parts, -1)) if c.any()]
        yield pd.DataFrame([(-1, texts.tobytes()), *filled], columns=["part", "counts"])

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for rows in batches:
            for part, counts in zip(rows["part"], rows["counts"]):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
        yield pd.DataFrame([(k, c.tobytes()) for k, c in sums.items()], columns=["part", "counts"])

    layout = "part long, counts binary"
    found = {row["part"]: np.frombuffer(row["counts"], np.int64)
             for row in labelled.mapInPandas(count, layout).repartition("part").mapInPandas(add, layout).collect()}
    none = np.zeros(2 * PART_SLOTS, np.int64)
    return (np.concatenate([found.get(k, none) for k in range(parts)]).reshape(-1, 2),
            found.get(-1, np.zeros(2, np.int64)))


def log_count_ratios(counts: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The log-count ratio of each slot, 0 where it isn't clear."""
    (others, toxic), (n_others, n_toxic) = counts.T, texts
    ratio = np.log((toxic + 1) / (n_toxic + 2)) - np.log((others + 1) / (n_others + 2))
    errors = np.abs(ratio) / np.sqrt(1 / (toxic + 1) + 1 / (others + 1))
    return np.where(errors > max(CLEAR, np.sort(errors)[-MOST_SLOTS - 1]), ratio, 0.0)


def fit_weights(slots: list[np.ndarray], toxic: np.ndarray, ratios: np.ndarray, start: float) -> np.ndarray:
    """Penalised logistic regression by the L-BFGS method: a weight per used slot, then the
    constant, which starts at ``start``."""
    features = np.flatnonzero(ratios)
    at = np.searchsorted(features, np.concatenate(slots)).astype(np.int32)
    row = np.repeat(np.arange(len(slots), dtype=np.int32), [len(s) for s in slots])
    scale = ratios[features][at]

    def loss(w: np.ndarray) -> tuple[float, np.ndarray]:
        z = np.bincount(row, scale * w[at], len(slots)) + w[-1]
        off = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic
        slope = np.append(np.bincount(at, scale * off[row], len(features)) + PENALTY * w[:-1], off.sum())
        return float(np.logaddexp(0, z).sum() - toxic @ z + PENALTY * w[:-1] @ w[:-1] / 2), slope

    weights = np.append(np.zeros(len(features)), start)
    value, slope = loss(weights)
    past: list[tuple[np.ndarray, np.ndarray, float]] = []
    for _ in range(100):
        step, shares = slope.copy(), []
        for moved, turned, product in reversed(past):
            shares.append(moved @ step / product)
            step -= shares[-1] * turned
        step *= past[-1][2] / (past[-1][1] @ past[-1][1]) if past else 1 / max(1.0, np.abs(slope).sum())
        for (moved, turned, product), share in zip(past, reversed(shares)):
            step += moved * (share - turned @ step / product)
        size = 1.0
        while True:
            new_value, new_slope = loss(weights - size * step)
            if new_value <= value - 1e-4 * size * (slope @ step) or size < 1e-9:
                break
            size /= 2
        moved, turned = -size * step, new_slope - slope
        if moved @ turned > 0:
            past = [*past[-7:], (moved, turned, moved @ turned)]
        gain, weights, value, slope = value - new_value, weights + moved, new_value, new_slope
        if gain < 1e-4 * value + 1e-9:
            break
    return weights


class ToxicityModel:
    """``weights`` holds each slot's part of the answer, 0 for slots that aren't used."""

    def __init__(self, weights: np.ndarray, constant: float):
        self.weights, self.constant = weights.astype(np.float32), constant

    def scores(self, texts: list[str | None]) -> np.ndarray:
        used = self.weights != 0
        sums = np.array([self.weights[ngram_slots(t, used)].sum(dtype=float) for t in texts])
        return 1 / (1 + np.exp(-np.clip(sums + self.constant, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from the ``text`` of the ``docs`` whose ``doc_id`` has a label ``toxic`` (1 or 0) in
    ``labels``. Null texts and other labels are left out; repeated rows count as often as they
    come. About ``sample_rows`` documents are used, chosen by a hash of their id.

    A text without telling n-grams gets about the share of toxic texts; without any label that is 0.25.
    """
    known = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(1 << 30)) < F.lit(
        sample_rows / max(1, known.count()) * (1 << 30))
    sample = stored(docs.where(drawn & F.col("text").isNotNull()).select("doc_id", "text")
                    .join(known.where(drawn), "doc_id").select("text", "toxic"), "toxicity-sample")
    counts, texts = ngram_counts(sample)
    ratios = log_count_ratios(counts, texts)
    share = (texts[1] + 0.5) / (texts.sum() + 2)
    weights, constant = np.zeros(len(ratios)), float(np.log(share / (1 - share)))
    used = ratios != 0

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"toxic": rows["toxic"], "slots": [
                ngram_slots(t, used).astype(np.int32).tobytes() for t in rows["text"]]})

    if used.any():
        rows = sample.mapInPandas(reduce, "toxic int, slots binary").toPandas()
        fitted = fit_weights([np.frombuffer(s, np.int32) for s in rows["slots"]], rows["toxic"].to_numpy(float),
                             ratios, constant)
        weights[used], constant = fitted[:-1] * ratios[used], float(fitted[-1])
    return ToxicityModel(weights, constant)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The score (0 to 1, higher: more likely toxic) of a whole text; null counts as empty."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores([t if isinstance(t, str) else None for t in texts]))

    return score(text)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document in ``base``. A fifth of the documents, chosen by the
    checksum of their id, is held out from learning and marked ``held_out``; a document
    without an id is neither learned from nor marked."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit_toxicity(docs.where(~held_out), spark.read.parquet(f"{base}/labels.parquet").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.select("*", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
