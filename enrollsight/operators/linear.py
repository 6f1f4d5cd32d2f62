"""Linear classifiers without intercept: SGD hinge-loss SVM, LinearSVC and logistic regression.

All three end in a weight vector ``w`` over the twelve filled features.  Scoring
is the column expression ``w . x``, so predictions never leave generated code.

``fit_svm_sgd`` is the full-batch subgradient method on the L2-regularised hinge
loss: ``w`` starts at 0 and step ``t`` sets

    w := (1 - reg * eta_t) * w + eta_t * mean(z * x * [z * (w . x) < 1]),
    eta_t = step / sqrt(t), z = 2 * label - 1,

stopping from step 2 once ``||w_t - w_{t-1}|| < tol * max(||w_t||, 1)``.  Each step
is one pass over the persisted training rows; only twelve sums for each task
come back to the Spark driver.

``fit_linear_svc`` finds the converged optimum of the same hinge loss and
penalty with Newton steps on a smoothed hinge (see its docstring);
``fit_logistic`` uses ``pyspark.ml`` (L-BFGS with tree aggregation).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrollsight.functions.features import dot, feature_array, filled
from enrollsight.schema import FEATURES, LABEL


@dataclass(frozen=True)
class LinearModel:
    """Weights of a no-intercept linear classifier; ``kind`` is 'svm' or 'logistic'."""

    name: str
    weights: list[float]
    features: list[str]
    kind: str = "svm"
    iterations: int = 0

    def margin(self) -> Column:
        return dot(self.weights, self.features)

    def prediction(self) -> Column:
        """1.0 when the margin is positive; a zero margin predicts 0.0."""
        return F.when(self.margin() > 0, F.lit(1.0)).otherwise(F.lit(0.0))

    def probability(self) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin()))

    def score(self) -> Column:
        return self.probability() if self.kind == "logistic" else self.margin()

    def predict(self, df: DataFrame) -> DataFrame:
        return df.withColumn("score", self.score()).withColumn("prediction", self.prediction())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField("feature_index", T.IntegerType()),
                T.StructField("feature", T.StringType()),
                T.StructField("weight", T.DoubleType()),
            ]
        )
        rows = [(j, f, float(w)) for j, (f, w) in enumerate(zip(self.features, self.weights))]
        return spark.createDataFrame(rows, schema)


class Blocks:
    """Rows of doubles, persisted as matrices of some thousand rows for fits that pass over them many times."""

    def __init__(self, rows: DataFrame):
        self.width = width = len(rows.columns)

        def matrices(batches):
            for batch in batches:
                block = np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])
                yield pa.RecordBatch.from_pydict({"block": pa.array([block.tobytes()], pa.binary())})

        self.rows = rows.mapInArrow(matrices, "block binary").persist(StorageLevel.MEMORY_AND_DISK)
        self.size = int(self.sums(lambda block: np.array([float(len(block))]), 1)[0])

    def sums(self, of_block: Callable[[np.ndarray], np.ndarray], length: int) -> np.ndarray:
        """The sum over all blocks of an array of ``length`` numbers; each task returns one such array."""
        width = self.width

        def of_task(batches):
            total = np.zeros(length)
            for batch in batches:
                for block in batch.column(0):
                    total += of_block(np.frombuffer(block.as_buffer()).reshape(-1, width))
            yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tolist()], pa.list_(pa.float64()))})

        return sum((np.array(r.sums) for r in self.rows.mapInArrow(of_task, "sums array<double>").collect()), np.zeros(length))

    def __enter__(self) -> Blocks:
        return self

    def __exit__(self, *error) -> None:
        self.rows.unpersist()


def fit_svm_sgd(train: DataFrame, label: str = LABEL, features: list[str] = FEATURES,
                num_iterations: int = 100, step: float = 1.0, reg: float = 0.01,
                convergence_tol: float = 0.001, name: str = "svm") -> LinearModel:
    """Full-batch subgradient descent on the hinge loss, as described in the module doc.

    ``train`` may hold features already transformed (e.g. centred); the columns
    named in ``features`` are read with NULL as 0.0.
    """
    return fit_svms_sgd(train, 1, label, features, num_iterations, step, reg, convergence_tol, name)[0]


def fit_svms_sgd(train: DataFrame, runs: int, label: str = LABEL, features: list[str] = FEATURES,
                 num_iterations: int = 100, step: float = 1.0, reg: float = 0.01,
                 convergence_tol: float = 0.001, name: str = "svm") -> list[LinearModel]:
    """Fit :func:`fit_svm_sgd` ``runs`` times on the same rows, each run with weights of its own.

    The rows are persisted once as matrices of ``z * x``, and every pass over
    them makes the same step of all runs.
    """
    d = len(features)
    weights, steps, going = np.zeros((runs, d)), np.zeros(runs, int), np.ones(runs, bool)
    z = F.col(label) * 2 - 1
    with Blocks(train.select(*[(z * filled(c)).cast("double").alias(f"v{j}") for j, c in enumerate(features)])) as data:
        for t in range(1, num_iterations + 1 if data.size else 1):
            old = weights[going]
            sums = data.sums(lambda v: _short_sums(v, old).ravel(), old.size).reshape(old.shape)
            eta = step / math.sqrt(t)
            new = (1 - reg * eta) * old + eta * (sums / data.size)
            weights[going], steps[going] = new, t
            if t > 1:
                change, size = np.linalg.norm(new - old, axis=1), np.linalg.norm(new, axis=1)
                going[going] = ~(change < convergence_tol * np.maximum(size, 1.0))
            if not going.any():
                break
    return [LinearModel(name, w.tolist(), list(features), "svm", int(n)) for w, n in zip(weights, steps)]


def _short_sums(v: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each row of ``weights``, the sum of the rows of ``v`` whose margin is below 1."""
    short = weights @ v.T < 1
    sums = short.astype(float) @ v
    # A value that isn't finite must not count where its row is left out.
    return sums if np.isfinite(sums).all() else np.array([v[rows].sum(axis=0) for rows in short])


def _iterations(model) -> int:
    if not model.hasSummary:
        return 0
    summary = model.summary
    summary = summary() if callable(summary) else summary
    return int(summary.totalIterations)


def _vectorised(train: DataFrame, label: str, features: list[str]) -> DataFrame:
    return train.select(
        F.col(label).alias("label"), array_to_vector(feature_array(features)).alias("features")
    )


def _hinge_sums(x: np.ndarray, z: np.ndarray, m: np.ndarray, h: float) -> np.ndarray:
    """Sums of the smoothed hinge, its gradient and ``h`` times its Hessian at margins ``m``, in one array."""
    lin, quad = m <= 1 - h, (m < 1) & (m > 1 - h)
    curved, short = x[quad], 1 - m[quad]
    value = (1 - m[lin] - h / 2).sum() + (short ** 2).sum() / (2 * h)
    gradient = -(z[lin] @ x[lin]) - (short / h * z[quad]) @ curved
    return np.concatenate([[value], gradient, (curved.T @ curved).ravel()])


def _hinge_values(m: np.ndarray, h: float) -> float:
    """Sum of the smoothed hinge at margins ``m``."""
    short = 1 - m[m < 1]
    return np.where(short < h, short ** 2 / (2 * h), short - h / 2).sum()


# Smoothing widths of the Huber-smoothed hinge, from coarse to fine.
SMOOTHING_WIDTHS = [1.0, 1e-1, 1e-2, 1e-3, 1e-4, 1e-5, 1e-6]


def fit_linear_svc(train: DataFrame, label: str = LABEL, features: list[str] = FEATURES,
                   reg: float = 0.01, solver: str = "newton", max_iter: int = 30,
                   tol: float = 1e-14, name: str = "svm") -> LinearModel:
    """Converged minimiser of mean hinge loss + (reg / 2) * ||w||^2, no intercept or scaling.

    ``solver="newton"`` (default) follows a Huber-smoothed hinge from width 1
    down to 1e-6, taking Newton steps at each width.  Each step is one
    pass over the persisted rows that sums the objective at 30 step lengths
    along the Newton direction and the objective, gradient and Hessian at
    the full step.  The best step length is
    taken; only when it is not the full step does the next Newton system
    cost another pass.  The smoothed optimum at width h is within O(h) of the
    hinge optimum in objective.  ``solver="owlqn"`` uses
    ``pyspark.ml.LinearSVC``, whose quasi-Newton method on the non-smooth loss
    stops short of the optimum (about 0.4% off in weight norm on our data).
    """
    if solver == "owlqn":
        est = LinearSVC(regParam=reg, fitIntercept=False, standardization=False,
                        maxIter=1000, tol=1e-10, aggregationDepth=2)
        model = est.fit(_vectorised(train, label, features))
        return LinearModel(name, [float(x) for x in model.coefficients], list(features), "svm",
                           _iterations(model))
    if solver != "newton":
        raise ValueError(f"unknown solver {solver}")
    d = len(features)
    z = (F.col(label) * 2 - 1).cast("double").alias("z")
    with Blocks(train.select(z, *[filled(c).cast("double").alias(f"x{j}") for j, c in enumerate(features)])) as data:
        return _newton_svc(data, list(features), reg, max_iter, tol, name)


def _newton_svc(data: Blocks, features: list[str], reg: float, max_iter: int, tol: float, name: str) -> LinearModel:
    n, d = data.size, len(features)
    lengths = 2.0 ** -np.arange(30)
    size = 1 + d + d * d
    passes = 0

    def unpack(sums, w, h):
        hessian = sums[1 + d:].reshape(d, d) / (n * h) + reg * np.eye(d)
        return sums[0] / n + reg / 2 * (w @ w), sums[1:1 + d] / n + reg * w, hessian

    def stats(w, h):
        nonlocal passes
        passes += 1
        return unpack(data.sums(lambda b: _hinge_sums(b[:, 1:], b[:, 0], b[:, 0] * (b[:, 1:] @ w), h), size), w, h)

    def search(w, step, h):
        """Objective sums at 30 step lengths, and the statistics at the full step, in one pass."""
        nonlocal passes
        passes += 1

        def of_block(block):
            z, x = block[:, 0], block[:, 1:]
            a, b = z * (x @ w), z * (x @ step)
            return np.concatenate([[_hinge_values(a - t * b, h) for t in lengths], _hinge_sums(x, z, a - b, h)])

        sums = data.sums(of_block, len(lengths) + size)
        return sums[:len(lengths)], sums[len(lengths):]

    w = np.zeros(d)
    for level, h in enumerate(SMOOTHING_WIDTHS if n else []):
        # Stop a width once the Newton decrement g.H^-1.g is negligible against the objective.
        level_tol = tol if level == len(SMOOTHING_WIDTHS) - 1 else 1e-9
        f0, g, hessian = stats(w, h)
        for _ in range(max_iter):
            step = np.linalg.solve(hessian, g)
            if not g @ step > level_tol * max(f0, 1.0):
                break
            values, full = search(w, step, h)
            trials = w - lengths[:, None] * step
            values = values / n + reg / 2 * (trials ** 2).sum(axis=1)
            best = int(np.argmin(values))
            if not values[best] < f0:
                break
            w = trials[best]
            f0, g, hessian = unpack(full, w, h) if best == 0 else stats(w, h)
    return LinearModel(name, w.tolist(), features, "svm", passes)


def fit_logistic(train: DataFrame, label: str = LABEL, features: list[str] = FEATURES,
                 max_iter: int = 1000, tol: float = 1e-12, name: str = "logistic") -> LinearModel:
    """Unpenalised binary logistic regression without intercept.

    The learner gives constant columns no weight.  A feature that is the same
    non-zero number everywhere acts as an intercept, so one is fitted in its place.
    Without rows every weight is zero.
    """
    ends = train.agg(*[f(F.coalesce(F.col(c), F.lit(0.0))).alias(f"{c}_{k}") for c in features for k, f in (("low", F.min), ("high", F.max))]).first()
    if ends.asDict()[f"{features[0]}_low"] is None:
        return LinearModel(name, [0.0] * len(features), list(features), "logistic", 0)
    constant = next((j for j, c in enumerate(features) if ends[f"{c}_low"] and ends[f"{c}_low"] == ends[f"{c}_high"]), None)
    est = LogisticRegression(regParam=0.0, elasticNetParam=0.0, fitIntercept=constant is not None,
                             family="binomial", standardization=True,
                             maxIter=max_iter, tol=tol, aggregationDepth=2)
    model = est.fit(_vectorised(train, label, features))
    weights = [float(x) for x in model.coefficients]
    if constant is not None:
        weights[constant] = float(model.intercept) / ends[f"{features[constant]}_low"]
    return LinearModel(name, weights, list(features), "logistic", _iterations(model))
