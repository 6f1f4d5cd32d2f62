"""Logistic regression on features as quantities or as categories."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollsight.functions.features import feature_array, filled
from enrollsight.operators.linear import fit_logistic
from enrollsight.schema import CODED_FEATURES, FEATURES, LABEL


@dataclass(frozen=True)
class Inputs:
    """The model's inputs as one array of numbers, and how many there are."""

    values: Column
    width: int


def quantities() -> Inputs:
    return Inputs(feature_array(), len(FEATURES))


def categories(train: DataFrame) -> Inputs:
    """A 0/1 input for each code found in ``train``, a missing one included; measures in units of their spread."""
    measures = [c for c in FEATURES if c not in CODED_FEATURES]
    spread = train.agg(*[F.stddev(filled(c)).alias(c) for c in measures]).first()
    scaled = [filled(c) / F.lit(spread[c]) if spread[c] else F.lit(0.0) for c in measures]
    # Attributes are codes, so their values are few whatever the number of rows.
    codes = train.agg(*[F.struct(F.sort_array(F.collect_set(c)).alias("values"), F.coalesce(F.bool_or(F.col(c).isNull()), F.lit(False)).alias("missing")).alias(c)
                        for c in CODED_FEATURES]).first()
    parts, width = [F.array(*scaled)], len(measures)
    for c in CODED_FEATURES:
        values = [*codes[c]["values"], *([None] if codes[c]["missing"] else [])]
        if values:
            parts.append(F.array(*[F.col(c).eqNullSafe(F.lit(v).cast("double")).cast("double") for v in values]))
            width += len(values)
    return Inputs(F.concat(*parts), width)


def fit_margin(train: DataFrame, inputs: Inputs, penalty: float) -> Callable[[DataFrame], DataFrame]:
    """Fit weights without intercept; returns what adds ``label, score`` to rows, the score being the weighted sum of the inputs.

    The mean logistic loss plus half the penalty times the squared weights is
    least.  An input that is the same in all rows gets no weight if there is a penalty.
    """
    if not penalty:
        weights = fit_logistic(train).weights
    elif train.isEmpty():
        weights = [0.0] * inputs.width
    else:
        fit = LogisticRegression(regParam=penalty, fitIntercept=False, standardization=False, family="binomial", maxIter=1000, tol=1e-12)
        rows = train.select(F.col(LABEL).alias("label"), array_to_vector(inputs.values).alias("features"))
        weights = [float(w) for w in fit.fit(rows).coefficients]
    product = F.aggregate(F.zip_with(inputs.values, F.lit(weights).cast("array<double>"), lambda x, w: x * w), F.lit(0.0), lambda total, x: total + x)
    return lambda rows: rows.select(F.col(LABEL).alias("label"), product.alias("score"))


def log_loss() -> Column:
    """The logistic loss of ``label, score``, also for scores far from zero."""
    against = F.when(F.col("label") == 1, -F.col("score")).otherwise(F.col("score"))
    return F.greatest(against, F.lit(0.0)) + F.log1p(F.exp(-F.abs(against)))
