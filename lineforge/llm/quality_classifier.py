"""A quality classifier over document statistics, trained from labelled documents.

Random Fourier features turn a linear model into an approximation of one with a Gaussian
kernel: the cosine of random projections, whose inner products come close to the kernel.
Every partition sums its own normal equations, their total gives the ridge solution, and
isotonic regression on the scores of documents that took no part in the fit turns scores
into probabilities.

Documents with a null text are rated as empty ones.  Labels other than 0 and 1 are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineforge.llm.text_stats import with_text_stats

# Labelled documents used at most, and the partitions whose sums the driver adds up.
MAX_TRAINING_ROWS = 400_000
FIT_PARTITIONS = 16
FEATURES = 256
KERNEL_WIDTH = 2.0
RIDGE = 1e-3
SCORE_STEPS = 1000


def statistics() -> list[Column]:
    """The model's inputs over the columns of ``with_text_stats``."""
    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return [
        F.log1p("n_words"),
        share("word_chars", "n_words"),
        F.sqrt(share("n_symbols", "word_chars")),
        F.sqrt(share("n_marks", "word_chars")),
        F.sqrt(share("n_dup_lines", "n_lines")),
        F.sqrt(share("n_repeat_words", "n_words")),
    ]


def with_inputs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, inputs)``: the statistics of every document as an array of doubles."""
    rated = with_text_stats(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    return rated.select("doc_id", F.array(*[x.cast("double") for x in statistics()]).alias("inputs"))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Model:
    """Feature map, weights and calibration; small enough to travel with every task."""

    def __init__(self, center: np.ndarray, scale: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.center, self.scale = center, scale
        self.directions = rng.normal(size=(len(center), FEATURES)) / KERNEL_WIDTH
        self.phases = rng.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.steps = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def features(self, inputs: np.ndarray) -> np.ndarray:
        near = np.clip((inputs - self.center) / self.scale, -8, 8)
        cosines = np.sqrt(2 / FEATURES) * np.cos(near @ self.directions + self.phases)
        return np.hstack([cosines, np.ones((len(inputs), 1))])

    def raw(self, inputs: np.ndarray) -> np.ndarray:
        return np.clip(self.features(inputs) @ self.weights, 0, 1)

    def score(self, inputs: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(inputs), *self.steps)


def rising_means(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values``: falling neighbours share their mean."""
    blocks: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist(), strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            u = blocks[-1]
            blocks[-1] = [(u[0] * u[1] + v * w) / (u[1] + w), u[1] + w, u[2] + n]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def fit(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Model:
    """Fit on ``(inputs, label)`` rows; with over ``max_rows`` of them, on an even sample of about that many.

    Four fifths of the rows give the weights, the rest the calibration.  Without rows, or
    with one label only, every score is the share of that label.
    """
    labelled = labelled.where("label in (0, 1)")
    size = len(statistics())
    moments = [f(F.col("inputs")[i]) for i in range(size) for f in (F.mean, F.stddev_pop)]
    total, *found = labelled.agg(F.count(F.lit(1)), *moments).first()
    if not total:
        return Model(np.zeros(size), np.ones(size))
    if total > max_rows:
        labelled = labelled.sample(max_rows / total, seed=11)
    model = Model(np.array(found[::2]), np.maximum(np.array(found[1::2]), 1e-6))
    fold = F.pmod(F.xxhash64("inputs"), F.lit(5))
    width = FEATURES + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((width, width + 1))
        for batch in batches:
            x = model.features(matrix(batch.column("inputs")))
            y = batch.column("label").to_numpy().astype(float)
            products += x.T @ np.column_stack([x, y])
        yield pa.RecordBatch.from_arrays([pa.array([products.tobytes()])], names=["products"])

    rows = (labelled.where(fold > 0).select("inputs", "label").repartition(FIT_PARTITIONS)
            .mapInArrow(sums, "products binary").collect())
    products = sum(np.frombuffer(row.products).reshape(width, width + 1) for row in rows)
    model.weights = np.linalg.solve(products[:, :-1] + RIDGE * np.eye(width), products[:, -1])

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = np.rint(SCORE_STEPS * model.raw(matrix(batch.column("inputs")))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(step), batch.column("label")], names=["step", "label"])

    steps = (labelled.where(fold == 0).select("inputs", F.col("label").cast("int")).mapInArrow(raw, "step int, label int")
             .groupBy("step").agg(F.mean("label"), F.count("label")).orderBy("step").collect())
    if steps:
        at, share, weight = (np.array(x, float) for x in zip(*steps, strict=True))
        model.steps = (at / SCORE_STEPS, rising_means(share, weight))
    return model


def score(inputs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)``: the calibrated probability of label 1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.score(matrix(batch.column("inputs"))) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())], names=["doc_id", "score"])

    return inputs.select("doc_id", "inputs").mapInArrow(run, f"doc_id {inputs.schema['doc_id'].dataType.simpleString()}, score double")
