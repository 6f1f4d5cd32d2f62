"""Multinomial naive Bayes as one grouped aggregate.

Fitting is a single ``groupBy(label)`` pass that sums every feature per class
(map-side partial aggregation, two output rows).  The log priors and log
likelihoods follow in closed form on the Spark driver from those 26 numbers, and
prediction is a plain column expression, so scoring stays in generated code.

For ``d`` features, class counts ``n_c`` of ``n`` rows and per-class feature
sums ``S_cj``:

* ``log_prior_c = ln((n_c + 1) / (n + 2))``
* ``log_likelihood_cj = ln((S_cj + s) / (sum_j S_cj + s * d))`` with smoothing ``s``
* prediction: the class with the larger ``log_prior_c + sum_j log_likelihood_cj * x_j``;
  a tie goes to class 0.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrollsight.functions.features import filled
from enrollsight.schema import FEATURES, LABEL

CLASSES = (0.0, 1.0)


class NegativeFeature(ValueError):
    """Multinomial naive Bayes needs non-negative feature values."""


@dataclass(frozen=True)
class NaiveBayesModel:
    features: list[str]
    log_prior: dict[float, float]
    log_likelihood: dict[float, list[float]]

    name = "naive_bayes"

    def class_score(self, c: float) -> Column:
        total = F.lit(self.log_prior[c])
        for theta, col in zip(self.log_likelihood[c], self.features):
            total = total + F.lit(theta) * filled(col)
        return total

    def _checked(self, expr: Column) -> Column:
        lowest = F.least(*[filled(c) for c in self.features])
        return F.when(
            lowest < 0, F.raise_error(F.lit("naive Bayes input has a negative feature value"))
        ).otherwise(expr)

    def prediction(self) -> Column:
        s0, s1 = self.class_score(0.0), self.class_score(1.0)
        return self._checked(F.when(s1 > s0, F.lit(1.0)).otherwise(F.lit(0.0)))

    def probability(self) -> Column:
        """Posterior probability of class 1."""
        s0, s1 = self.class_score(0.0), self.class_score(1.0)
        return self._checked(F.lit(1.0) / (F.lit(1.0) + F.exp(s0 - s1)))

    def predict(self, df: DataFrame) -> DataFrame:
        return df.withColumn("score", self.probability()).withColumn("prediction", self.prediction())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (c, j, f, self.log_prior[c], self.log_likelihood[c][j])
            for c in CLASSES
            for j, f in enumerate(self.features)
        ]
        schema = T.StructType(
            [
                T.StructField("label", T.DoubleType()),
                T.StructField("feature_index", T.IntegerType()),
                T.StructField("feature", T.StringType()),
                T.StructField("log_prior", T.DoubleType()),
                T.StructField("log_likelihood", T.DoubleType()),
            ]
        )
        return spark.createDataFrame(rows, schema)


def class_sum_aggs(features: list[str] = FEATURES) -> list[Column]:
    """Per-class row count, feature sums and feature minimums (for the sign check)."""
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(filled(c)).alias(f"s{j}") for j, c in enumerate(features)]
    aggs += [F.min(filled(c)).alias(f"m{j}") for j, c in enumerate(features)]
    return aggs


def model_from_sums(rows, features: list[str] = FEATURES, smoothing: float = 1.0) -> NaiveBayesModel:
    """The closed-form model from the rows of :func:`class_sum_aggs` grouped by ``label``."""
    d = len(features)
    counts = {c: 0 for c in CLASSES}
    sums = {c: [0.0] * d for c in CLASSES}
    for r in rows:
        if r["label"] not in CLASSES:
            raise ValueError(f"naive Bayes label must be 0 or 1, found {r['label']}")
        for j in range(d):
            m = r[f"m{j}"]
            if m is not None and m < 0:
                raise NegativeFeature(f"negative value in feature {features[j]}: {m}")
        counts[r["label"]] = r["n"]
        sums[r["label"]] = [float(r[f"s{j}"]) for j in range(d)]
    n = sum(counts.values())
    log_prior = {c: math.log((counts[c] + 1.0) / (n + 2.0)) for c in CLASSES}
    log_likelihood = {}
    for c in CLASSES:
        denom = sum(sums[c]) + smoothing * d
        log_likelihood[c] = [math.log((s + smoothing) / denom) for s in sums[c]]
    return NaiveBayesModel(list(features), log_prior, log_likelihood)


def fit_naive_bayes(train: DataFrame, label: str = LABEL, features: list[str] = FEATURES,
                    smoothing: float = 1.0) -> NaiveBayesModel:
    """Fit on ``train``; labels must be 0 or 1 and features non-negative (NULL reads as 0.0)."""
    rows = train.groupBy(F.col(label).alias("label")).agg(*class_sum_aggs(features)).collect()
    return model_from_sums(rows, features, smoothing)
