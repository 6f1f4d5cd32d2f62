"""Parity with Spark's RDD-based MLlib trainers called with their classic defaults.

The RDD API is used here only as an independent implementation to compare against.
"""

import math

import numpy as np
import pytest
from pyspark.mllib.classification import LogisticRegressionWithLBFGS, NaiveBayes, SVMWithSGD
from pyspark.mllib.regression import LabeledPoint
from pyspark.mllib.tree import DecisionTree

from enrollsight.functions.features import feature_array
from enrollsight.operators.linear import fit_logistic, fit_svm_sgd
from enrollsight.operators.naive_bayes import fit_naive_bayes
from enrollsight.operators.tree import fit_tree
from enrollsight.plans.enrollees import holdout_predictions, load_split

from .conftest import data_dir


@pytest.fixture(scope="module")
def split_and_points(spark):
    split = load_split(spark, data_dir("sf0.001"))
    train = split.train.select("target", feature_array().alias("x")).collect()
    holdout = split.holdout.orderBy("enrollee__id").select("enrollee__id", "target", feature_array().alias("x")).collect()
    points = spark.sparkContext.parallelize([LabeledPoint(r.target, r.x) for r in train], 4).cache()
    yield split, points, holdout
    points.unpersist()
    split.release()


def ours(model, split):
    rows = holdout_predictions(model, split.holdout).orderBy("enrollee__id").collect()
    return [r.prediction for r in rows]


def test_sgd_svm_matches_mllib(split_and_points):
    split, points, _ = split_and_points
    mllib_model = SVMWithSGD.train(points, iterations=100, step=1.0, regParam=0.01, miniBatchFraction=1.0)
    got = fit_svm_sgd(split.train).weights
    assert np.allclose(got, mllib_model.weights.toArray(), rtol=1e-9, atol=1e-12)


def test_naive_bayes_matches_mllib(split_and_points):
    split, points, holdout = split_and_points
    mllib_model = NaiveBayes.train(points, 1.0)
    model = fit_naive_bayes(split.train)
    labels = list(mllib_model.labels)
    for i, c in enumerate(labels):
        assert model.log_prior[c] == pytest.approx(mllib_model.pi[i], abs=1e-12)
        assert model.log_likelihood[c] == pytest.approx(list(mllib_model.theta[i]), abs=1e-12)
    assert ours(model, split) == [mllib_model.predict(r.x) for r in holdout]


def test_tree_predictions_match_mllib(split_and_points):
    split, points, holdout = split_and_points
    for depth, bins in [(6, 2), (3, 6)]:
        mllib_model = DecisionTree.trainClassifier(points, 2, {}, impurity="gini", maxDepth=depth, maxBins=bins)
        assert ours(fit_tree(split.train, depth, bins), split) == [mllib_model.predict(r.x) for r in holdout]


def test_logistic_predictions_match_mllib(split_and_points):
    split, points, holdout = split_and_points
    mllib_model = LogisticRegressionWithLBFGS.train(points, iterations=100, regParam=0.0, intercept=False)
    mllib_pred = [float(mllib_model.predict(r.x)) for r in holdout]
    got = ours(fit_logistic(split.train), split)
    agree = sum(a == b for a, b in zip(got, mllib_pred)) / len(got)
    assert agree >= 0.99
    assert all(not math.isnan(p) for p in got)
