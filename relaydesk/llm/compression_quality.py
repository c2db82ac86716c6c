"""Text quality by compression.

Two zstandard dictionaries are built, one from good and one from bad labelled text. A text
compresses better with the dictionary it resembles; the difference of the two sizes,
normalised by their sum, is calibrated to the chance that the text is good. The
calibration also sees how far the text shrinks at all, since the same difference means
less for a text that repeats itself.

Texts are compressed in short pieces. In one long frame the dictionary is soon forgotten,
and only the beginning of the text would tell the two sizes apart.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Tasks carry this module's code, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: About this many labelled documents of each kind are learned from; half of them build
#: the dictionary and half calibrate.
SAMPLE_ROWS = 3000
DICTIONARY_BYTES = 112_640
#: Dictionary samples are pieces of this many bytes.
SAMPLE_BYTES = 2000
#: Texts are compressed in pieces of this many bytes.
PIECE_BYTES = 4096


def build_dictionary(texts: list[str]) -> bytes:
    """A zstandard dictionary for ``texts``; the texts themselves if they are too few."""
    import zstandard

    data = [t.encode("utf-8", "replace") for t in texts]
    pieces = [d[i:i + SAMPLE_BYTES] for d in data for i in range(0, len(d), SAMPLE_BYTES)]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, pieces)) // 8), pieces, k=200, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(pieces)[-DICTIONARY_BYTES:] or b"no labelled text"


class QualityModel:
    def __init__(self, good: bytes, bad: bytes):
        self.dictionaries, self.weights = (good, bad), np.zeros(6)
        self._compressors: list = []

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_compressors": []}

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Per text: 1, the normalised size difference, the compressed share, products."""
        import zstandard

        if not self._compressors:
            for data in self.dictionaries:
                known = zstandard.ZstdCompressionDict(data)
                known.precompute_compress(level=1)
                self._compressors.append(zstandard.ZstdCompressor(level=1, dict_data=known, write_content_size=False,
                                                                  write_dict_id=False))
        sizes = np.empty((len(texts), 3))
        for row, text in zip(sizes, texts):
            data = (text or "").encode("utf-8", "replace")
            pieces = [data[i:i + PIECE_BYTES] for i in range(0, max(1, len(data)), PIECE_BYTES)]
            row[:] = (*(sum(len(c.compress(p)) for p in pieces) for c in self._compressors), len(data) + 8 * len(pieces))
        difference = 10 * (sizes[:, 1] - sizes[:, 0]) / (sizes[:, 1] + sizes[:, 0])
        share = (sizes[:, 0] + sizes[:, 1]) / sizes[:, 2]
        return np.column_stack([np.ones(len(texts)), difference, share, difference * share, share ** 2, difference ** 2])

    def calibrate(self, features: np.ndarray, good: np.ndarray) -> None:
        """Penalised logistic regression by damped Newton steps."""
        if not len(good):
            return
        scale = np.maximum(np.abs(features).max(axis=0), 1e-9)
        x, ridge = features / scale, np.diag([1e-6, *[1e-4] * (features.shape[1] - 1)])
        weights = np.zeros(x.shape[1])

        def loss(w: np.ndarray) -> float:
            z = x @ w
            return float(np.mean(np.logaddexp(0, z) - good * z) + w @ ridge @ w / 2)

        for _ in range(50):
            chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (chance - good) / len(good) + ridge @ weights
            curve = (x * (chance * (1 - chance))[:, None]).T @ x / len(good) + ridge
            step = np.linalg.solve(curve, slope)
            size = 1.0
            while size > 1e-6 and loss(weights - size * step) > loss(weights):
                size /= 2
            weights = weights - size * step
            if size * np.abs(step).max() < 1e-6:
                break
        self.weights = weights / scale

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -30, 30)))


def fit_quality(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from ``doc_id``, ``text`` and ``quality`` (1 good, 0 bad); rows with a null text
    or another label are left out. About ``sample_rows`` documents of each kind are used,
    chosen by a hash of their id. Without any label every score is 0.5."""
    known = labelled.where("text IS NOT NULL AND quality IN (0, 1)").select("doc_id", "text", "quality")
    sizes = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    rate = F.when(F.col("quality") == 1, F.lit(sample_rows / sizes.get(1, 1))).otherwise(
        F.lit(sample_rows / sizes.get(0, 1)))
    # The highest rate holds for any label, so the join with the labels leaves out other texts early.
    highest = max((sample_rows / n for n in sizes.values()), default=1.0)
    sample = known.where((draw < highest * (1 << 30)) & (draw < rate * (1 << 30))).withColumn("build", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)))

    def dictionary(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        return pd.DataFrame({"quality": [int(rows["quality"].iloc[0])], "data": [build_dictionary(list(rows["text"]))]})

    built = {r["quality"]: bytes(r["data"]) for r in sample.where("build = 1").groupBy("quality")
             .applyInPandas(dictionary, "quality int, data binary").collect()}
    model = QualityModel(built.get(1, b"no labelled text"), built.get(0, b"no labelled text"))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"quality": rows["quality"], "features": list(model.features(list(rows["text"])))})

    # The sample has as many bad as good rows; weighting by repetition restores their real shares.
    found = sample.where("build = 0").mapInPandas(measure, "quality int, features array<double>").collect()
    if found:
        labels = np.array([r["quality"] for r in found])
        features = np.array([r["features"] for r in found])
        kept = {k: max(1, int((labels == k).sum())) for k in (0, 1)}
        draws = np.random.default_rng(0)
        rows = np.concatenate([draws.choice(np.flatnonzero(labels == k), max(1, round(
            20_000 * sizes.get(k, 0) / max(1, sum(sizes.values()))))) for k in (0, 1) if (labels == k).any()])
        if min(kept.values()) > 0:
            model.calibrate(features[rows], labels[rows])
    return model


def quality_score(text: Column, model: QualityModel) -> Column:
    """The score (0 to 1, higher is better) of a whole text; null counts as empty."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores([t if isinstance(t, str) else None for t in texts]))

    return score(text)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``docs``; other columns are ignored."""
    return docs.select("doc_id", quality_score(F.col("text"), model).alias("score"))


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, text and quality of the labelled documents."""
    return docs.select("doc_id", "text").join(labels.select("doc_id", "quality"), "doc_id")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality of every document in ``base``. A third of the documents, chosen by the
    checksum of their id, is held out from learning and marked ``held_out``."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{base}/labels.parquet").where(~held_out)
    scored = score_quality(docs, fit_quality(labelled_documents(docs.where(~held_out), labels)))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
