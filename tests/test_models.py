"""Model fits against brute-force numpy versions on the small tables, and split laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from enrollsight.functions.features import feature_array
from enrollsight.operators.linear import Blocks, _hinge_sums, _hinge_values, fit_linear_svc, fit_logistic, fit_svm_sgd
from enrollsight.operators.tree import _splits, binned, cut_points, fit_trees
from enrollsight.plans import enrollee_jobs
from enrollsight.plans.enrollees import fit_runs, load_split
from enrollsight.schema import FEATURES

from .conftest import data_dir


@pytest.fixture(scope="module")
def small(spark):
    split = load_split(spark, data_dir("sf0.001"))
    pdf = split.train.select("target", feature_array().alias("x")).toPandas()
    x = np.array(pdf.x.tolist(), dtype=float)
    y = pdf.target.to_numpy(dtype=float)
    yield split, x, y
    split.release()


def test_trees_from_counts_equal_trees_from_rows(small):
    train = small[0].train
    cuts = cut_points(train, [3])[3]
    counted = binned(train, cuts, ["target"])
    (a,), (b,) = fit_trees(train, 4, 3, 1), fit_trees(counted, 4, 3, 1, weight="rows")
    splits = [(node, feature, cuts[FEATURES[feature]].index(cut)) for node, feature, cut in _splits(a.model)]
    assert splits and splits == [(node, feature, int(cut)) for node, feature, cut in _splits(b.model)]
    assert counted.agg(F.sum("rows")).first()[0] == train.count()


def test_sgd_svm_matches_the_recurrence(small):
    split, x, y = small
    z = 2 * y - 1
    w = np.zeros(x.shape[1])
    for t in range(1, 101):
        active = z * (x @ w) < 1
        g = (x[active] * z[active, None]).sum(axis=0) / len(y)
        eta = 1 / np.sqrt(t)
        new = (1 - 0.01 * eta) * w + eta * g
        change = np.linalg.norm(new - w)
        w = new
        if t > 1 and change < 0.001 * max(np.linalg.norm(w), 1):
            break
    got = fit_svm_sgd(split.train).weights
    assert np.allclose(got, w, rtol=1e-9, atol=1e-12)


def test_repeated_svms_share_their_passes(small, monkeypatch):
    one, passes, sums = fit_svm_sgd(small[0].train), [], Blocks.sums
    monkeypatch.setattr(Blocks, "sums", lambda *args: passes.append(1) or sums(*args))
    models = fit_runs("svm", small[0].train, 4)
    assert len(models) == 4 and all(np.allclose(m.weights, one.weights, rtol=1e-9) and m.iterations == one.iterations for m in models)
    assert len(passes) == 1 + one.iterations  # the first one counts the rows


def test_values_that_are_not_finite_count_only_where_their_row_does(spark):
    rows = spark.createDataFrame([(1.0, 1.0, 2.0), (0.0, float("nan"), 1.0), (1.0, 0.5, 0.0)], "target double, a double, b double")
    model = fit_svm_sgd(rows, features=["a", "b"], num_iterations=1)
    assert model.weights == pytest.approx([0.5, 2 / 3])


def test_sums_over_blocks_equal_sums_over_all_rows(small, spark):
    _, x, y = small
    rows = np.column_stack([2 * y - 1, x])
    w = np.linspace(-0.02, 0.03, x.shape[1])

    def of_rows(b):
        m = b[:, 0] * (b[:, 1:] @ w)
        return np.append(_hinge_sums(b[:, 1:], b[:, 0], m, 0.5), _hinge_values(m, 0.5))

    wanted = of_rows(rows)
    with Blocks(spark.createDataFrame(rows.tolist(), [f"c{j}" for j in range(rows.shape[1])]).repartition(5)) as blocks:
        assert blocks.size == len(rows) and np.allclose(blocks.sums(of_rows, len(wanted)), wanted, rtol=1e-10)
    assert wanted[0] == pytest.approx(wanted[-1])


def test_logistic_reaches_the_newton_optimum(small):
    split, x, y = small
    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ w)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (p - y))
        w -= step
        if np.linalg.norm(step) < 1e-13 * max(1, np.linalg.norm(w)):
            break
    got = np.array(fit_logistic(split.train).weights)
    assert np.linalg.norm(got - w) <= 1e-5 * np.linalg.norm(w)


def test_linear_svc_is_at_the_hinge_optimum(small):
    split, x, y = small
    z = 2 * y - 1

    def objective(w):
        return np.mean(np.maximum(0, 1 - z * (x @ w))) + 0.005 * w @ w

    got = np.array(fit_linear_svc(split.train).weights)
    f = objective(got)
    # No direction of a small step lowers the objective: a check of optimality
    # that does not depend on another solver.
    rng = np.random.default_rng(3)
    for _ in range(200):
        d = rng.normal(size=got.shape)
        d *= 1e-3 * np.linalg.norm(got) / np.linalg.norm(d)
        assert objective(got + d) >= f - 1e-9
    assert f <= objective(np.asarray(fit_linear_svc(split.train, solver="owlqn").weights)) + 1e-12


def test_split_is_disjoint_complete_and_independent_of_partitioning(spark):
    location = data_dir("odd")
    a = enrollee_jobs.train_holdout_split(spark, location)
    rows = a.collect()
    assert len(rows) == spark.read.parquet(f"{location}/aug_train.parquet").count()
    side = {}
    for r in rows:
        assert side.setdefault(r.enrollee__id, r.is_train) == r.is_train
    shuffled = a.repartition(7, F.rand(seed=1)).collect()
    assert sorted(map(tuple, shuffled)) == sorted(map(tuple, rows))
    share = sum(r.is_train for r in rows) / len(rows)
    assert 0.75 < share < 0.85


def test_scoring_plan_stays_in_the_jvm(spark):
    df = enrollee_jobs.batch_score_svm_sgd(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert df.count() == spark.read.parquet(f"{data_dir('sf0.001')}/aug_test.parquet").count()
