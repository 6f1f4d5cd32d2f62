"""Evaluation and scoring jobs against values recomputed outside Spark from the fitted weights."""

import numpy as np
import pytest

from enrollsight.functions.features import feature_array
from enrollsight.operators.linear import fit_logistic, fit_svm_sgd
from enrollsight.plans import enrollee_jobs as jobs
from enrollsight.plans.enrollees import load_split

from .conftest import data_dir

SMALL = data_dir("sf0.001")


@pytest.fixture(scope="module")
def linear(spark):
    """Holdout ids, labels and margins of the two linear models."""
    split = load_split(spark, SMALL)
    weights = {"svm": fit_svm_sgd(split.train).weights, "logistic": fit_logistic(split.train).weights}
    rows = split.holdout.select("enrollee__id", "target", feature_array().alias("x")).toPandas()
    split.release()
    x = np.array(rows.x.tolist(), dtype=float)
    return rows.enrollee__id.to_numpy(), rows.target.to_numpy(), {k: x @ np.array(w) for k, w in weights.items()}


def confusion(label, positive):
    return (int((positive & (label == 1)).sum()), int((positive & (label == 0)).sum()),
            int((~positive & (label == 1)).sum()), int((~positive & (label == 0)).sum()))


def test_model_comparison_counts(spark, linear):
    _, label, margins = linear
    got = {r.model: r for r in jobs.compare_models(spark, SMALL).collect()}
    assert set(got) == {"svm", "logistic", "tree", "naive_bayes"}
    for name, margin in margins.items():
        r = got[name]
        assert (r.tp, r.fp, r.fn, r.tn) == confusion(label, margin > 0)
        assert r.accuracy == pytest.approx(((margin > 0) == (label == 1)).mean())
    for r in got.values():
        assert r.tp + r.fp + r.fn + r.tn == r.n_holdout == len(label)


def test_svm_predictions_of_every_holdout_row(spark, linear):
    ids, label, margins = linear
    got = sorted(tuple(r) for r in jobs.predict_holdout_svm_sgd(spark, SMALL).collect())
    assert got == sorted(zip(ids.tolist(), label.tolist(), (margins["svm"] > 0).astype(float).tolist()))


@pytest.mark.parametrize("name, runs", [("svm", 10), ("logistic", 5)])
def test_repeated_linear_fits_average_to_one_fit(spark, linear, name, runs):
    _, label, margins = linear
    job = {"svm": jobs.repeated_svm_evaluation, "logistic": jobs.repeated_logistic_evaluation}[name]
    got = job(spark, SMALL).first()
    tp, fp, fn, tn = confusion(label, margins[name] > 0)
    assert (got.model, got.runs) == (name, runs)
    assert got.mean_accuracy == pytest.approx((tp + tn) / len(label))
    assert got.mean_auc_hard == pytest.approx((tp / (tp + fn) + tn / (tn + fp)) / 2)


def test_calibration_bins_hold_the_rows_in_their_range(spark, linear):
    _, label, margins = linear
    p = 1 / (1 + np.exp(-margins["logistic"]))
    bins = jobs.holdout_calibration(spark, SMALL).collect()
    assert sum(b.rows for b in bins) == len(p)
    for b in bins:
        inside = (p >= b.low - 1e-12) & (p <= b.high + 1e-12)
        assert b.rows == inside.sum()
        assert b.mean_score == pytest.approx(p[inside].mean())
        assert b.positive_rate == pytest.approx(label[inside].mean())


def test_best_tree_is_the_first_of_the_grid(spark):
    best = jobs.tree_grid_search(spark, SMALL, runs=1).collect()
    assert len(best) == 25
    assert [r.mean_accuracy for r in best] == sorted((r.mean_accuracy for r in best), reverse=True)
    scored = jobs.score_with_best_tree(spark, SMALL, runs=1)
    assert scored.count() == spark.read.parquet(f"{SMALL}/aug_test.parquet").count()
    assert [tuple(r) for r in scored.select("max_depth", "max_bins").distinct().collect()] == [(best[0].max_depth, best[0].max_bins)]


def test_positive_rate_by_city_counts_the_scored_rows(spark):
    predicted = {r.enroll_id: r.pred for r in jobs.batch_score_enrollees(spark, SMALL).collect()}
    rows = spark.read.parquet(f"{SMALL}/aug_test.parquet").select("enrollee__id", "city").toPandas()
    rows["positive"] = rows.enrollee__id.map(predicted)
    expected = {c: (len(g), int(g.positive.sum())) for c, g in rows.groupby("city")}
    got = jobs.predicted_positive_rate_by_city(spark, SMALL).collect()
    assert {r.city: (r.rows, r.positives) for r in got} == expected
    assert all(r.rate == pytest.approx(r.positives / r.rows) for r in got)


def test_preview_returns_rows_of_the_table(spark):
    shown = jobs.preview_training_rows(spark, SMALL)
    table = jobs.load_training_table(spark, SMALL).select(*shown.columns)
    assert shown.count() > 0
    assert shown.exceptAll(table).count() == 0
