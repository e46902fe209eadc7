"""Quality scores from compression: text is good if a dictionary of good text packs it tighter than one of bad text."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .labelled import bounded_sample, class_sizes, is_held_out


#: The shape of a text: letters become a or A, digits 0, and bytes of letters beyond ASCII a.
SHAPE = bytes(65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else b for b in range(256))


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries of good and bad text and of their shapes, and the logistic curve over the measured sizes."""

    dictionaries: tuple[bytes, ...]  # good text, bad text, good shapes, bad shapes
    weights: tuple[float, ...]
    offset: float

    def measure(self, piece_bytes: int = 2048):
        """A function from a text to three numbers that compression gives.

        Two are the differences between the sizes that the bad and the good
        dictionary pack it to, over their sum: of the text, and of its shape,
        which tells junk from prose in words that no dictionary has seen. The
        third is the share of its bytes that packing saves, which repetition
        raises. A text is packed whole, piece by piece, so that the dictionaries
        count as much at the end of a long text as at its start. An empty text
        gives zeros.
        """
        good, bad, good_shape, bad_shape = (
            zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT), write_content_size=False, write_checksum=False, write_dict_id=False)
            for d in self.dictionaries
        )

        def numbers(text: str | None) -> tuple[float, float, float]:
            data = (text or "").encode()
            if not data:
                return 0.0, 0.0, 0.0
            shape = data.translate(SHAPE)
            g = b = gs = bs = 0
            for i in range(0, len(data), piece_bytes):
                piece, outline = data[i : i + piece_bytes], shape[i : i + piece_bytes]
                g += len(good.compress(piece))
                b += len(bad.compress(piece))
                gs += len(good_shape.compress(outline))
                bs += len(bad_shape.compress(outline))
            return (b - g) / (b + g), (bs - gs) / (bs + gs), max(0.0, 1 - g / len(data))

        return numbers

    def scorer(self):
        """A function from a text to the probability that its label is 1."""
        if not self.dictionaries:
            return lambda text: _curve(self.offset)
        numbers = self.measure()
        return lambda text: _curve(self.offset + sum(w * x for w, x in zip(self.weights, numbers(text))))


def _curve(x: float) -> float:
    return 1 / (1 + math.exp(-min(30.0, max(-30.0, x))))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 50) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic regression on few features, by Newton's method with a ridge."""
    scale = x.std(axis=0) + 1e-9
    design = np.column_stack([x / scale, np.ones(len(x))])
    beta, pull = np.zeros(design.shape[1]), np.diag([ridge] * x.shape[1] + [1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        beta += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + pull, design.T @ (y - p) - pull @ beta)
    return beta[:-1] / scale, float(beta[-1])


def fit(sample: Sequence[tuple[str, int]], sizes: Mapping[int, int] | None = None, dictionary_bytes: int = 112 * 1024) -> CompressionModel:
    """Learn from (text, label) rows: every other row of a class fills its dictionaries, the rest set the curve.

    ``sizes`` tells how many rows each class has in truth, where the sample holds
    one class more fully than the other. With fewer than two rows of a class,
    every text gets the same score: the share of label 1 among the rows, a half
    without rows.
    """
    parts = {y: [t.encode() for t, label in sample if label == y] for y in (1, 0)}
    if min(map(len, parts.values())) < 2:
        share = (len(parts[1]) + 1) / (len(parts[0]) + len(parts[1]) + 2)
        return CompressionModel((), (), math.log(share / (1 - share)))

    def dictionary(texts: list[bytes]) -> bytes:
        """Stretches from all over the texts, the same length of each."""
        each = max(256, dictionary_bytes // len(texts))
        return b"\n".join(t[(start := i * 7919 % max(1, len(t) - each)) : start + each] for i, t in enumerate(texts))[:dictionary_bytes]

    packed = [dictionary(parts[y][::2]) for y in (1, 0)]
    model = CompressionModel((*packed, *(d.translate(SHAPE) for d in packed)), (), 0.0)
    numbers = model.measure()
    rest = [(numbers(t.decode()), float(y)) for y in (0, 1) for t in parts[y][1::2]]
    weights, offset = _logistic(np.array([x for x, _ in rest]), np.array([y for _, y in rest]))
    if sizes and min(sizes.values()) > 0:
        offset += math.log(sizes[1] / sizes[0]) - math.log(sum(y for _, y in rest) / sum(1 - y for _, y in rest))
    return replace(model, weights=tuple(weights.tolist()), offset=offset)


def fit_documents(docs: DataFrame, labels: DataFrame, rows: int = 2000, total_bytes: int = 8 << 20) -> CompressionModel:
    """Fit on a bounded sample of the labelled documents that aren't held out."""
    teaching = labels.where(~is_held_out())
    return fit(bounded_sample(docs, teaching, "quality", rows, total_bytes), class_sizes(docs, teaching, "quality"))


def score_quality(docs: DataFrame, model: CompressionModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add ``name``: the probability that a text is good. Null and empty texts get the score of zero sizes."""
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = model.scorer()
        for texts in batches:
            yield pd.Series([score(t) for t in texts], dtype=float)

    return docs.withColumn(name, scored(F.col(text)))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores ``threshold`` or more, with a model fitted on their labels.

    Every row is judged by its own text: repeated rows stay or go together, and
    null and empty texts score alike. Without labels every text scores a half.
    """
    packed = docs.select(F.struct(*docs.columns).alias("kept"), F.col("text").alias("text"))
    return score_quality(packed, fit_documents(docs, labels)).where(F.col("score") >= threshold).select("kept.*")


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """The quality score of every document, and whether it passes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_documents(docs, read_table(spark, data_dir, "labels"))
    scored = score_quality(docs, model).select("doc_id", is_held_out().alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
