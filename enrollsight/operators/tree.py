"""Binary Gini classification trees through ``pyspark.ml``.

Category codes are used as plain numbers: no nominal metadata is attached to the
feature vector, so every feature is cut at up to ``max_bins - 1`` quantile
thresholds and ``x <= threshold`` goes left.  Fitting is distributed by Spark
(one pass for the thresholds, one pass per tree level); scoring is the fitted
model's JVM ``transform``, with no Python in the row path.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollsight.functions.features import feature_array, filled
from enrollsight.schema import FEATURES, LABEL
from enrollsight.sources.workspace import saved

_VEC = "_features_vec"


def with_vector(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    return df.withColumn(_VEC, array_to_vector(feature_array(features)))


def tree_estimator(max_depth: int, max_bins: int, seed: int = 0,
                   label: str = LABEL) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        featuresCol=_VEC, labelCol=label, impurity="gini", maxDepth=max_depth,
        maxBins=max_bins, seed=seed, predictionCol="_tree_prediction",
        probabilityCol="_tree_probability", rawPredictionCol="_tree_raw",
    )


@dataclass(frozen=True)
class TreeModel:
    model: DecisionTreeClassificationModel
    features: list[str]
    max_depth: int
    max_bins: int
    name: str = "tree"

    def predict(self, df: DataFrame) -> DataFrame:
        """Adds ``prediction`` and ``score`` (share of class 1 in the row's leaf, 0 if training saw none)."""
        out = self.model.transform(with_vector(df, self.features))
        out = out.withColumn("prediction", F.col("_tree_prediction")).withColumn(
            "score", F.coalesce(F.get(vector_to_array(F.col("_tree_probability")), F.lit(1)), F.lit(0.0))
        )
        return out.drop(_VEC, "_tree_prediction", "_tree_probability", "_tree_raw")

    def save(self, path: str) -> None:
        self.model.write().save(path)

    @classmethod
    def load(cls, path: str, features: list[str] = FEATURES) -> "TreeModel":
        m = DecisionTreeClassificationModel.load(path)
        return cls(m, list(features), m.getOrDefault("maxDepth"), m.getOrDefault("maxBins"))


def fit_tree(train: DataFrame, max_depth: int, max_bins: int, seed: int = 0,
             label: str = LABEL, features: list[str] = FEATURES) -> TreeModel:
    est = tree_estimator(max_depth, max_bins, seed, label)
    model = est.fit(with_vector(train, features))
    return TreeModel(model, list(features), max_depth, max_bins)


def fit_trees(train: DataFrame, max_depth: int, max_bins: int, runs: int, seed: int = 0,
              label: str = LABEL, features: list[str] = FEATURES, weight: str = "") -> list[TreeModel]:
    """Fit the same tree ``runs`` times, each on all rows and all features.

    The fits run as one forest without resampling, so every pass over the rows
    serves the same level of all trees.  A row counts ``weight`` times.
    """
    est = RandomForestClassifier(featuresCol=_VEC, labelCol=label, impurity="gini", maxDepth=max_depth, maxBins=max_bins, seed=seed,
                                 numTrees=runs, bootstrap=False, subsamplingRate=1.0, featureSubsetStrategy="all", weightCol=weight)
    trees = est.fit(with_vector(train, features)).trees
    for tree in trees:
        tree.setFeaturesCol(_VEC).setPredictionCol("_tree_prediction").setProbabilityCol("_tree_probability").setRawPredictionCol("_tree_raw")
    return [TreeModel(tree, list(features), max_depth, max_bins) for tree in trees]


def predict_each(models: list[TreeModel], rows: DataFrame) -> DataFrame:
    """``rows`` with a column ``predictions``: what each of several trees over the same features predicts."""
    names = [f"_prediction_{i}" for i in range(len(models))]
    out = with_vector(rows, models[0].features)
    for name, m in zip(names, models):
        out = m.model.copy().setPredictionCol(name).setProbabilityCol("").setRawPredictionCol("").transform(out)
    return out.select(*rows.columns, F.array(*names).alias("predictions"))


def cut_points(train: DataFrame, bins: list[int], features: list[str] = FEATURES, parallelism: int = 8) -> dict[int, dict[str, list[float]]]:
    """For each number of bins, the thresholds at which a tree may cut each feature.

    A tree that predicts a feature from itself gains by every cut it may make, so
    it makes them all.  It learns from the feature's values and how often each occurs.
    """
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), filled(c).alias("value")) for c in features])).alias("x")
    counts = saved(train.select(each).groupBy("x.feature", "x.value").agg(F.count("*").alias("rows")).filter("NOT isnan(value)"), "feature-values")
    counts = counts.withColumn(_VEC, array_to_vector(F.array("value")))

    def cuts(cell: tuple[int, str]) -> list[float]:
        b, feature = cell
        own = counts.filter(F.col("feature") == feature)
        if own.isEmpty():
            return []
        tree = DecisionTreeRegressor(featuresCol=_VEC, labelCol="value", weightCol="rows", maxBins=b, maxDepth=b - 1).fit(own)
        return sorted(threshold for _, _, threshold in _splits(tree))

    cells = [(b, feature) for b in bins for feature in features]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        found = dict(zip(cells, pool.map(cuts, cells)))
    return {b: {feature: found[b, feature] for feature in features} for b in bins}


def binned(rows: DataFrame, cuts: dict[str, list[float]], keep: list[str]) -> DataFrame:
    """Rows that no tree with these cuts can tell apart, as one row with their number in ``rows``.

    A feature becomes the number of cuts below it; ``keep`` are further columns in which rows must agree.
    """
    place = lambda c: sum([F.when(filled(c) > cut, 1.0).otherwise(0.0) for cut in cuts[c]], F.lit(0.0))
    return rows.select(*keep, *[place(c).alias(c) for c in cuts]).groupBy(*keep, *cuts).agg(F.count("*").alias("rows"))


def _splits(tree) -> list[tuple[int, int, float]]:
    """Node, feature number and threshold of every internal node."""
    rows, level = [], [(1, tree._call_java("rootNode"))]
    while level:
        node, part = level.pop()
        if part.subtreeDepth():
            split = part.split()
            rows.append((node, split.featureIndex(), split.threshold()))
            level += [(2 * node, part.leftChild()), (2 * node + 1, part.rightChild())]
    return rows


def split_nodes(model: TreeModel, spark: SparkSession) -> DataFrame:
    """``node, feature, threshold`` of every internal node; a tree without a split gives no rows.

    The root is node 1.  Rows with ``feature <= threshold`` go on to node
    ``2 * node``, the others to ``2 * node + 1``.
    """
    rows = [(node, model.features[feature], threshold) for node, feature, threshold in _splits(model.model)]
    return spark.createDataFrame(rows, "node int, feature string, threshold double")


def tree_summary_frame(model: TreeModel, spark) -> DataFrame:
    """One row per feature: its importance in the fitted tree, with the tree's shape."""
    imp = model.model.featureImportances.toArray()
    rows = [
        (model.max_depth, model.max_bins, model.model.depth, model.model.numNodes, j, f, float(imp[j]))
        for j, f in enumerate(model.features)
    ]
    return spark.createDataFrame(
        rows,
        "max_depth int, max_bins int, depth int, num_nodes int, feature_index int, "
        "feature string, importance double",
    )
