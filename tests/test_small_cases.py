"""Hand-computable cases for metrics, models, NULL handling, errors and the CSV sink."""

import math

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from enrollsight.operators.linear import fit_svm_sgd
from enrollsight.operators.metrics import auc_score, confusion_counts, roc_points, with_rates
from enrollsight.operators.naive_bayes import NegativeFeature, fit_naive_bayes
from enrollsight.operators.tree import fit_tree
from enrollsight.plans.enrollees import split_frame
from enrollsight.sources.predictions import read_predictions_csv, write_predictions_csv
from enrollsight.sources.tables import SchemaMismatch, conform
from enrollsight.schema import TRAINING_SCHEMA


def scored(spark, pos, neg, threshold=0.5):
    rows = [(1.0, s, 1.0 if s > threshold else 0.0) for s in pos]
    rows += [(0.0, s, 1.0 if s > threshold else 0.0) for s in neg]
    return spark.createDataFrame(rows, "label double, score double, prediction double")


def test_metrics_from_scores_and_hard_predictions(spark):
    df = scored(spark, [0.9, 0.8, 0.3], [0.7, 0.3, 0.2, 0.2, 0.1])
    c = with_rates(confusion_counts(df)).first()
    assert (c.tp, c.fp, c.fn, c.tn) == (2, 1, 1, 4)
    assert c.auc_hard == pytest.approx(11 / 15)
    assert c.accuracy == pytest.approx(6 / 8)
    assert auc_score(df).first().auc_score == pytest.approx(0.9)


def test_roc_curve_area_equals_auc_score(spark):
    df = scored(spark, [0.9, 0.8, 0.3, 0.3], [0.7, 0.3, 0.2, 0.2, 0.1])
    pts = roc_points(df, buckets=3).collect()
    first = [p for p in pts if p.threshold is None]
    assert len(first) == 1 and first[0].fpr == 0 and first[0].tpr == 0
    ordered = [(0.0, 0.0)] + sorted((p.fpr, p.tpr) for p in pts if p.threshold is not None)
    area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(ordered, ordered[1:]))
    assert ordered[-1] == (1.0, 1.0)
    assert area == pytest.approx(auc_score(df).first().auc_score)


def test_auc_score_matches_pair_count_brute_force(spark):
    import random

    rng = random.Random(7)
    pos = [rng.choice([0.1, 0.2, 0.5, 0.7, 0.9, rng.random()]) for _ in range(60)]
    neg = [rng.choice([0.1, 0.2, 0.5, 0.7, rng.random()]) for _ in range(90)]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    got = auc_score(scored(spark, pos, neg), buckets=5).first().auc_score
    assert got == pytest.approx(wins / (len(pos) * len(neg)))


def test_constant_prediction_gives_half(spark):
    df = scored(spark, [0.1, 0.2], [0.1, 0.3], threshold=1.0)
    assert with_rates(confusion_counts(df)).first().auc_hard == 0.5


def test_empty_and_one_class_holdouts_give_null(spark):
    empty = scored(spark, [], [])
    r = with_rates(confusion_counts(empty)).first()
    assert (r.n, r.accuracy, r.auc_hard) == (0, None, None)
    one = scored(spark, [0.9, 0.2], [])
    r = with_rates(confusion_counts(one)).first()
    assert r.auc_hard is None and r.accuracy == 0.5
    assert auc_score(one).first().auc_score is None
    assert roc_points(one).count() == 0


def two_features(spark, rows):
    return spark.createDataFrame(rows, "target double, a double, b double")


def test_naive_bayes_small_case(spark):
    train = two_features(spark, [(0.0, 2.0, 0.0), (0.0, 1.0, 1.0), (1.0, 0.0, 3.0)])
    m = fit_naive_bayes(train, features=["a", "b"])
    assert math.exp(m.log_prior[0.0]) == pytest.approx(0.6)
    assert math.exp(m.log_prior[1.0]) == pytest.approx(0.4)
    assert [math.exp(t) for t in m.log_likelihood[0.0]] == pytest.approx([2 / 3, 1 / 3])
    assert [math.exp(t) for t in m.log_likelihood[1.0]] == pytest.approx([0.2, 0.8])
    probe = two_features(spark, [(None, 1.0, 0.0), (None, 0.0, 1.0), (None, 0.0, 0.0)])
    preds = [r.prediction for r in m.predict(probe).collect()]
    assert preds == [0.0, 1.0, 0.0]


def test_naive_bayes_rejects_negative_features(spark):
    train = two_features(spark, [(0.0, -1.0, 0.0), (1.0, 0.0, 3.0)])
    with pytest.raises(NegativeFeature):
        fit_naive_bayes(train, features=["a", "b"])


def test_naive_bayes_reads_null_as_zero(spark):
    with_null = two_features(spark, [(0.0, 2.0, None), (1.0, None, 3.0)])
    zeros = two_features(spark, [(0.0, 2.0, 0.0), (1.0, 0.0, 3.0)])
    a = fit_naive_bayes(with_null, features=["a", "b"])
    b = fit_naive_bayes(zeros, features=["a", "b"])
    assert a.log_likelihood == b.log_likelihood and a.log_prior == b.log_prior


def test_tree_single_split(spark):
    train = spark.createDataFrame([(0.0, float(x)) for x in (1, 2)] + [(1.0, float(x)) for x in (3, 4)],
                                  "target double, x double")
    m = fit_tree(train, max_depth=3, max_bins=4, features=["x"])
    probe = spark.createDataFrame([(None, 2.5), (None, 1.0), (None, 3.5)], "target double, x double")
    assert [r.prediction for r in m.predict(probe).collect()] == [0.0, 0.0, 1.0]


def test_sgd_svm_two_steps(spark):
    train = two_features(spark, [(1.0, 1.0, 0.0), (0.0, 0.0, 1.0)])
    m = fit_svm_sgd(train, features=["a", "b"], num_iterations=2)
    assert m.weights == pytest.approx([0.850018, -0.850018], abs=1e-6)
    probe = two_features(spark, [(None, 1.0, 0.0), (None, 1.0, 1.0)])
    assert [r.prediction for r in m.predict(probe).collect()] == [1.0, 0.0]


def test_null_label_fails_naming_the_column(spark):
    df = spark.createDataFrame([(1, None)], "enrollee__id bigint, target double")
    for c in TRAINING_SCHEMA.fieldNames():
        if c not in df.columns:
            df = df.withColumn(c, F.lit(1.0))
    s = split_frame(df, persist=False)
    with pytest.raises(Exception, match="target"):
        s.train.unionByName(s.holdout).collect()


def test_schema_check_names_the_bad_column(spark):
    df = spark.createDataFrame([(1, "x")], "ENROLLEE__ID int, city string")
    with pytest.raises(SchemaMismatch, match="city"):
        conform(df, TRAINING_SCHEMA, "aug_train")


def test_csv_sink_writes_whole_ids_and_refuses_an_existing_folder(spark, scratch):
    path = f"{scratch}/preds"
    df = spark.createDataFrame([(12345678, 1.0), (7, 0.0)], "enroll_id bigint, pred double")
    write_predictions_csv(df, path)
    lines = sorted(spark.read.text(path).collect())
    assert sorted(r.value for r in lines) == ["12345678,1.0", "7,0.0"]
    with pytest.raises(AnalysisException):
        write_predictions_csv(df, path)
    assert sorted(read_predictions_csv(spark, path).collect()) == sorted(df.collect())


def test_csv_reader_fails_on_a_malformed_line(spark, scratch):
    path = f"{scratch}/bad"
    # Made-up malformed prediction lines for the test.
    spark.createDataFrame([("12,1.0,9",), ("13,0.0",)], "value string").write.text(path)
    with pytest.raises(Exception):
        read_predictions_csv(spark, path).collect()


def test_report_key_check(spark, scratch):
    from enrollsight.sources.reports import KeyViolation, publish

    ok = spark.createDataFrame([(1, "a"), (2, "b")], "movieId bigint, title string")
    rows = publish(ok, ["movieId"], path=f"{scratch}/ok").collect()
    assert sorted(r.movieId for r in rows) == [1, 2] and len({r.update_time for r in rows}) == 1
    with pytest.raises(KeyViolation, match="repeated"):
        publish(spark.createDataFrame([(1, "a"), (1, "b")], "movieId bigint, title string"), ["movieId"],
                path=f"{scratch}/dup")
    with pytest.raises(KeyViolation, match="NULL"):
        publish(spark.createDataFrame([(None, "a")], "movieId bigint, title string"), ["movieId"],
                path=f"{scratch}/null")


def test_validation_splits_rows_into_valid_and_quarantined(spark, scratch):
    from enrollsight.plans.enrollee_jobs import valid_training_rows, validate_training_rows
    from enrollsight.sources.tables import load_training

    from .conftest import data_dir

    location = data_dir("odd")
    flags = validate_training_rows(spark, location, quarantine_path=f"{scratch}/q")
    quarantined = spark.read.parquet(f"{scratch}/q")
    valid = valid_training_rows(load_training(spark, location))
    total = load_training(spark, location).count()
    assert valid.count() + quarantined.count() == total == flags.count()
    assert flags.filter("valid").count() == valid.count()
