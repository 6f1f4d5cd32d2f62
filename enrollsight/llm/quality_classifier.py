"""Quality score of a text from statistics of its characters, words and lines.

Random Fourier features stand in for a Gaussian kernel over the standardised
statistics.  Every partition adds up its share of the normal equations of a
ridge regression on them, so all labelled rows count while only a matrix of
fixed size reaches the Spark driver.  Isotonic regression on labelled rows that
the ridge fit has not seen turns its output into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollsight.llm.summing import partition_sums
from enrollsight.llm.texts import id_and_text, text_slices, utf8
from enrollsight.sources.workspace import saved

STATISTICS = ("log_words", "word_length", "upper", "digits", "symbols", "marks", "beyond_ascii", "distinct_words",
              "words_a_line", "distinct_lines", "words_with_letters", "sentence_ends")
FEATURES = 200
#: Steps to which raw scores are rounded for calibration.
STEPS = 1000
RIDGE = 1e-3

_CLASSES = np.zeros((256, 6))
for _k, _chars in enumerate((range(65, 91), range(48, 58), b"#*$%&|<>!~^=_{}[]\\", b".,;:?'\"()-", range(128, 256), b".?")):
    _CLASSES[list(_chars), _k] = 1


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """One row of :data:`STATISTICS` for each text; zeros for a text without words."""
    out = np.zeros((len(texts), len(STATISTICS)))
    for row, text in zip(out, texts):
        words = text.split()
        if not words:
            continue
        n, lines = len(words), [x for x in text.split(b"\n") if x.strip()]
        upper, digits, symbols, marks, beyond, ends = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASSES
        size = sum(map(len, words))
        row[:] = (np.log1p(n), min(size / n, 30), upper / size, digits / size, symbols / size, marks / size, beyond / size,
                  len(set(words)) / n ** 0.9, np.log1p(n / len(lines)), len(set(lines)) / len(lines),
                  sum(map(bytes.isalpha, words)) / n, min(ends / n, 1))
    return out


def isotonic(total: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Rising shares of positives, one for each step, that fit the counts best (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for n, y in zip(total, positive):
        blocks.append([n, y, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.concatenate([np.full(int(k), y / n) for n, y, k in blocks])


@dataclass
class QualityModel:
    """Scores texts; ``weights`` is None where there was nothing to learn from."""

    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray | None
    low: float
    high: float
    calibrated: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.spread, -6, 6)
        waves = np.cos(scaled @ self.directions + self.shifts) * np.sqrt(2 / FEATURES)
        return np.column_stack([waves, np.ones(len(waves))])

    def steps(self, statistics: np.ndarray) -> np.ndarray:
        raw = self.features(statistics) @ self.weights
        return np.clip((raw - self.low) / (self.high - self.low) * STEPS, 0, STEPS - 1).astype(int)

    def score(self, texts: list[bytes]) -> np.ndarray:
        if self.weights is None:
            return np.full(len(texts), float(self.calibrated[0]))
        return self.calibrated[self.steps(text_statistics(texts))]


def fit_quality(docs: DataFrame, labels: DataFrame, seed: int = 7) -> QualityModel:
    """Learn from ``labels(doc_id, label)`` what separates label 1 from label 0.

    Four fifths of the labelled ids, by a hash, fit the ridge regression and the
    rest calibrate it.  Labels other than 0 and 1, and rows without an id, are
    left out; repeated labels count as often as they come.  Without labels the
    model scores every text 0.5, with one kind of label it scores that kind's share.
    """

    def measure(batches):
        for rows, texts in text_slices(batches):
            found = text_statistics(texts)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(list(found))], ["doc_id", "statistics"])

    known = labels.filter("label IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("label").cast("double").alias("label"))
    measured = id_and_text(docs).mapInArrow(measure, "doc_id long, statistics array<double>")
    rows = saved(measured.join(known, "doc_id").withColumn("calibrates", F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0), "labelled-statistics")

    d, width = len(STATISTICS), FEATURES + 1
    matrix = lambda batch: batch.column("statistics").values.to_numpy().reshape(-1, d)
    column = lambda batch, name: batch.column(name).to_numpy(zero_copy_only=False)

    def moments(total, batch):
        x = matrix(batch)
        total += np.concatenate([x.sum(0), (x ** 2).sum(0), [len(x), column(batch, "label").sum()]])

    sums = partition_sums(rows, moments, 2 * d + 2)
    n, positive = sums[-2:]
    mean = sums[:d] / max(n, 1)
    spread = np.sqrt(np.maximum(sums[d:2 * d] / max(n, 1) - mean ** 2, 1e-12))
    rng = np.random.default_rng(seed)
    directions, shifts = rng.normal(size=(d, FEATURES)) / np.sqrt(d), rng.uniform(0, 2 * np.pi, FEATURES)
    model = QualityModel(mean, np.maximum(spread, 1e-3), directions, shifts, None, -0.5, 1.5, np.array([positive / n if n else 0.5]))
    if not 0 < positive < n:
        return model

    def equations(total, batch):
        z = model.features(matrix(batch))
        total += np.concatenate([(z.T @ z).ravel(), z.T @ column(batch, "label")])

    sums = partition_sums(rows.filter("NOT calibrates"), equations, width * width + width)
    gram = sums[:width * width].reshape(width, width)
    model.weights = np.linalg.solve(gram + RIDGE * max(n, 1) / FEATURES * np.eye(width), sums[width * width:])

    def outcomes(total, batch):
        at = model.steps(matrix(batch))
        np.add.at(total, at, 1)
        np.add.at(total, STEPS + at, column(batch, "label"))

    sums = partition_sums(rows.filter("calibrates"), outcomes, 2 * STEPS)
    # A tenth of a row in every step, labelled like all rows or like the raw score, settles steps without rows.
    guess = np.clip(np.linspace(model.low, model.high, STEPS), 0, 1)
    model.calibrated = np.clip(isotonic(sums[:STEPS] + 0.1, sums[STEPS:] + 0.1 * guess), 0, 1)
    return model


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """Probability of label 1 for a text column; missing and empty texts get the score of a text without words."""

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()))

    return run(utf8(text))
