"""Language identification by multilingual mixture inference.

A document is a mixture of languages. Letter trigrams have a likelihood under each
language; expectation-maximisation estimates the proportions, and languages enter the
mixture one at a time while the penalised likelihood still rises. The main language is
the one with the largest proportion.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tasks carry this module's code, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNKNOWN = "und"
#: Trigrams are hashed into this many cells.
CELLS = 1 << 16
#: About this many documents of each language are learned from.
SAMPLE_ROWS = 2000
#: Log-likelihood a further language must add, times log(1 + trigrams).
PENALTY = 5.0
STEPS = 10
#: Characters handled at a time, which bounds the memory for very long texts.
PIECE = 1 << 20

_folded: list[np.ndarray] = []


def letter_codes() -> np.ndarray:
    """For each code point, its lower-case letter, or 0 for anything but a letter."""
    if not _folded:
        table = np.zeros(0x110000, np.uint32)
        for code in range(0x110000):
            char = chr(code)
            if char.isalpha():
                table[code] = ord(char.lower()[0])
        _folded.append(table)
    return _folded[0]


def trigram_cells(text: str) -> np.ndarray:
    """The cells of the trigrams of letters in ``text``, with runs of anything else as
    one gap; empty if it has no letter."""
    codes = letter_codes()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    if not codes.any():
        return np.empty(0, np.uint16)
    codes = np.concatenate(([0], codes, [0])).astype(np.uint32)
    codes = codes[(codes != 0) | np.concatenate(([True], codes[:-1] != 0))]
    if codes[-1] != 0:
        codes = np.append(codes, np.uint32(0))
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    return ((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)).astype(np.uint16)


def text_cells(text: str) -> tuple[np.ndarray, np.ndarray | None]:
    """Cells of a whole text and how often each occurs (None: once per entry)."""
    if len(text) <= PIECE:
        return trigram_cells(text), None
    counts = np.zeros(CELLS, np.int64)
    for at in range(0, len(text), PIECE):
        counts += np.bincount(trigram_cells(text[at:at + PIECE]), minlength=CELLS)
    cells = np.flatnonzero(counts)
    return cells, counts[cells].astype(np.float32)


class LanguageModel:
    """Trigram likelihoods: ``chances`` has a row per cell and a column per language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smooth = counts.astype(np.float64) + 0.05
        self.chances = np.ascontiguousarray((smooth / smooth.sum(axis=0)).astype(np.float32))
        self.logs = np.log(self.chances)

    def _mixture(self, chances: np.ndarray, weights: np.ndarray | None, total: float) -> tuple[np.ndarray, float]:
        """Proportions by expectation-maximisation, and their log-likelihood."""
        share = np.full(chances.shape[1], 1 / chances.shape[1], np.float32)
        for _ in range(STEPS):
            blame = 1 / (chances @ share)
            share = share * ((blame if weights is None else blame * weights) @ chances) / np.float32(total)
        logs = np.log(chances @ share)
        return share, float(logs.sum(dtype=np.float64) if weights is None else logs @ weights)

    def proportions(self, text: str) -> dict[str, float]:
        """The languages found in ``text`` and their shares; empty without any letter."""
        cells, weights = text_cells(text)
        if not len(cells) or not self.languages:
            return {}
        total = float(len(cells) if weights is None else weights.sum())
        single = self.logs[cells].sum(axis=0, dtype=np.float64) if weights is None else weights @ self.logs[cells]
        chosen, best = [int(np.argmax(single))], float(np.max(single))
        share, chances = np.ones(1, np.float32), self.chances[cells]
        while len(chosen) < len(self.languages):
            blame = 1 / (chances[:, chosen] @ share)
            rise = (blame if weights is None else blame * weights) @ chances - total
            rise[chosen] = -1
            following = int(np.argmax(rise))
            # The likelihood is concave in the proportions, so its slope bounds any gain.
            if rise[following] <= PENALTY * np.log1p(total):
                break
            shares, reached = self._mixture(chances[:, [*chosen, following]], weights, total)
            if reached - best <= PENALTY * np.log1p(total):
                break
            chosen, share, best = [*chosen, following], shares, reached
        return {self.languages[k]: float(s) for k, s in zip(chosen, share)}


def fit_languages(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang``; rows with a null text or language are
    left out. About ``sample_rows`` documents of each language are used, chosen by a hash
    of their id, so the cost of fitting does not grow with the table."""
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((CELLS, 0)))
    rate = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, sample_rows / sizes[k])]), F.col("lang"))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < rate * (1 << 30))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(CELLS, np.int64)
        for text in rows["text"]:
            cells, weights = text_cells(text)
            counts += np.bincount(cells, weights, CELLS).astype(np.int64)
        return pd.DataFrame({"lang": [rows["lang"].iloc[0]], "counts": [counts.tobytes()]})

    found = (sample.groupBy("lang", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)))
             .applyInPandas(count, "lang string, counts binary").collect())
    counts = np.zeros((CELLS, len(languages)))
    for row in found:
        counts[:, languages.index(row["lang"])] += np.frombuffer(row["counts"], np.int64)
    return LanguageModel(languages, counts)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``docs`` (``doc_id`` and the whole ``text`` are used):
    ``doc_id``, ``lang_pred``, ``score`` (its share of the text) and ``languages``, the
    shares of all languages found.

    A text that is null or has no letter is ``und`` with score 0, as is every text if the
    model has seen no labelled document.
    """
    @F.pandas_udf("lang_pred string, score double, languages map<string, double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [model.proportions(t) if isinstance(t, str) else {} for t in texts]
            top = [max(x, key=x.get) if x else UNKNOWN for x in found]
            yield pd.DataFrame({"lang_pred": top, "score": [min(1.0, x.get(k, 0.0)) for x, k in zip(found, top)],
                                "languages": found})

    return docs.select("doc_id", predict("text").alias("found")).select("doc_id", "found.*")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document in ``base``. A quarter of the documents, chosen by
    the checksum of their id, is held out from learning and marked ``held_out``."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")
