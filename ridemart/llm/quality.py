"""Text quality by compression against dictionaries of good and bad text.

Two zstandard dictionaries are built from labelled texts, one per class. A text
that compresses better with the good dictionary than with the bad one reads
like the good examples. The difference of the compressed sizes, as a share of
the size without a dictionary, is turned into a probability by a logistic
curve fitted on labelled texts that no dictionary has seen.

Long texts are compressed in stretches, so that the dictionaries weigh the same
for texts of every length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.llm.common import in_slices, texts_in

STRETCH = 4096
LEVEL = 3
DICTIONARY_BYTES = 112 * 1024
#: Labelled texts of each class that the model is fitted on at most, chosen by a hash of their ids.
TEXTS_PER_CLASS = 3000


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the logistic curve over the normalised size difference."""

    good: bytes
    bad: bytes
    slope: float
    offset: float


def held_out(doc_id: Column) -> Column:
    """True for documents whose labels are kept for measuring: crc32 of the id as text leaves 1 by 3."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def build_dictionary(texts: list[bytes]) -> bytes:
    """A zstandard dictionary of the texts; their plain content where there is too little to train on."""
    stretches = [text[at:at + STRETCH] for text in texts for at in range(0, len(text), STRETCH)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, stretches, k=1024, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(stretches)[-DICTIONARY_BYTES:]


class Compressors:
    """Compressed sizes of texts without a dictionary and with either one."""

    def __init__(self, good: bytes, bad: bytes) -> None:
        self.plain = zstandard.ZstdCompressor(level=LEVEL)
        self.good, self.bad = (self._with(content) for content in (good, bad))

    @staticmethod
    def _with(content: bytes) -> zstandard.ZstdCompressor:
        if not content:
            return zstandard.ZstdCompressor(level=LEVEL)
        dictionary = zstandard.ZstdCompressionDict(content)
        dictionary.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)

    def difference(self, text: bytes) -> float:
        """(size with the bad dictionary - size with the good one) / size without, 0 for an empty text."""
        sizes = [0, 0, 0]
        for at in range(0, len(text), STRETCH):
            stretch = text[at:at + STRETCH]
            for k, compressor in enumerate((self.plain, self.good, self.bad)):
                sizes[k] += len(compressor.compress(stretch))
        return (sizes[2] - sizes[1]) / sizes[0] if sizes[0] else 0.0


def fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve over weighted points by Newton's method, with a slight pull of the slope to 0."""
    slope = offset = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30)))
        w = weight * np.maximum(p * (1 - p), 1e-9)
        missed = weight * (y - p)
        gradient = np.array([(missed * x).sum() - 1e-3 * slope, missed.sum() - 1e-3 * offset])
        hessian = np.array([[(w * x * x).sum() + 1e-3, (w * x).sum()], [(w * x).sum(), w.sum() + 1e-3]])
        step = np.linalg.solve(hessian, gradient)
        slope, offset = slope + step[0], offset + step[1]
        if np.abs(step).max() < 1e-6:
            break
    return float(slope), float(offset)


def fit_quality(docs: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS) -> QualityModel:
    """Fit the model on at most ``texts_per_class`` labelled texts of each class.

    Held-out documents are never used. Every third text is kept from the
    dictionaries and fits the curve, in which each class weighs as much as it has
    among all labels, however few of its texts are read. NULL labels and texts are passed over; with
    labels of one class only, or none, every text gets that class's share of the
    labels (one half without labels).
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality").distinct()
    labelled = {row["quality"]: row["count"] for row in known.groupBy("quality").count().collect()}
    texts = docs.where(F.length("text") > 0).select("doc_id", "text")
    sample: dict[int, list[bytes]] = {}
    for quality in (0, 1):
        chosen = (known.where(F.col("quality") == quality).select("doc_id")
                  .orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts_per_class))
        rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text").collect()
        sample[quality] = [row.text.encode() for row in sorted(rows)]
    fitting = {quality: [t for k, t in enumerate(found) if k % 3 == 2] or found for quality, found in sample.items()}
    bad, good = (build_dictionary([t for k, t in enumerate(sample[q]) if k % 3 != 2]) for q in (0, 1))
    if not fitting[0] or not fitting[1]:
        good = bad = b""
    compressors = Compressors(good, bad)
    x = np.array([compressors.difference(text) for q in (0, 1) for text in fitting[q]])
    sizes = [len(fitting[0]), len(fitting[1])]
    # Texts found for a class stand for all of its labels, those beyond the sample included.
    shares = [len(sample[q]) * max(1.0, labelled.get(q, 0) / texts_per_class) for q in (0, 1)]
    weight = np.repeat([share / max(1, size) for share, size in zip(shares, sizes)], sizes)
    return QualityModel(good, bad, *fit_curve(x, np.repeat([0.0, 1.0], sizes), weight / weight.mean() if len(weight) else weight))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Every row with ``quality_score`` (0 to 1, higher: more like the good texts) added.

    Only ``text`` is used. Columns, repeated rows and NULLs stay as they are; an
    existing ``quality_score`` column is replaced. A NULL or empty text has no
    difference and gets the score at 0.
    """
    docs = docs.drop("quality_score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = Compressors(model.good, model.bad)
        for batch in in_slices(batches):
            found = [compressors.difference(text.encode()) for text in texts_in(batch)]
            scores = [1 / (1 + math.exp(-max(-30.0, min(30.0, model.slope * x + model.offset)))) for x in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, "quality_score"])

    schema = docs.select("*", F.lit(0.0).alias("quality_score")).schema
    return docs.mapInArrow(score, schema)
