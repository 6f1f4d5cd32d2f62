"""Splits of the scoring tree, and streams over catalog tables."""

from enrollsight.plans import enrollee_jobs
from enrollsight.plans.enrollees import split_frame
from enrollsight.sources.tables import load_training
from .conftest import data_dir


def gini(rows) -> float:
    share = sum(r.target for r in rows) / len(rows)
    return 2 * share * (1 - share)


def test_every_split_parts_its_training_rows_and_lowers_their_impurity(spark):
    location = data_dir("sf0.001")
    nodes = {r.node: r for r in enrollee_jobs.tree_feature_thresholds(spark, location).collect()}
    assert 1 in nodes and set(nodes) <= set(range(1, 8))
    reached = {1: split_frame(load_training(spark, location), persist=False).train.collect()}
    for node in sorted(nodes):
        rows, feature, threshold = reached[node], nodes[node].feature, nodes[node].threshold
        left = [r for r in rows if (r[feature] or 0.0) <= threshold]
        right = [r for r in rows if (r[feature] or 0.0) > threshold]
        assert left and right
        assert len(left) * gini(left) + len(right) * gini(right) < len(rows) * gini(rows)
        reached |= {2 * node: left, 2 * node + 1: right}


def test_a_tree_over_one_class_has_no_splits(spark, scratch):
    load_training(spark, data_dir("sf0.001")).filter("target = 0").write.parquet(f"{scratch}/aug_train.parquet")
    found = enrollee_jobs.tree_feature_thresholds(spark, scratch)
    assert found.columns == ["node", "feature", "threshold"] and found.count() == 0
