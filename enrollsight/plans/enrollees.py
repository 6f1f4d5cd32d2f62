"""Shared preparation for the enrollee jobs: load, split, persist, fit, evaluate.

The labelled table is read once per job and persisted (memory, spilling to
disk) with its split bucket; every fit and every holdout pass reads that copy.
Fitted models reach the Spark driver only as parameters (weights, class sums) or as
a ``pyspark.ml`` model whose ``transform`` runs in the JVM.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollsight.functions.features import DEFAULT_SEED, DEFAULT_TRAIN_FRACTION, is_train, split_bucket
from enrollsight.operators.linear import LinearModel, fit_logistic, fit_svm_sgd, fit_svms_sgd
from enrollsight.operators.metrics import confusion_aggs, with_rates
from enrollsight.operators.naive_bayes import NaiveBayesModel, fit_naive_bayes
from enrollsight.operators.tree import TreeModel, fit_tree, fit_trees
from enrollsight.schema import FEATURES, ID, LABEL
from enrollsight.sources.tables import load_training, require_not_null

# Settings of the two standard trees: (depth, bins) for model comparison and for scoring.
COMPARISON_TREE = (6, 2)
SCORING_TREE = (3, 6)


@dataclass
class Split:
    """Labelled rows with their bucket.

    ``train`` and ``holdout`` are filters of one persisted frame, for fits and
    for evaluations computed while the split is held.  ``fresh_holdout`` reads
    the holdout straight from the source, for results handed on lazily after
    the persisted frame is released.
    """

    labelled: DataFrame
    train: DataFrame
    holdout: DataFrame
    fresh_holdout: DataFrame

    def release(self) -> None:
        self.labelled.unpersist()


def split_frame(labelled: DataFrame, seed: int = DEFAULT_SEED,
                fraction: float = DEFAULT_TRAIN_FRACTION, persist: bool = True) -> Split:
    source = labelled.withColumn(LABEL, require_not_null(LABEL, "labelled table"))
    source = source.withColumn("bucket", split_bucket(ID, seed)).withColumn(
        "is_train", is_train(F.col("bucket"), fraction)
    )
    df = source.persist(StorageLevel.MEMORY_AND_DISK) if persist else source
    return Split(df, df.filter(F.col("is_train")), df.filter(~F.col("is_train")), source.filter(~F.col("is_train")))


def load_split(spark: SparkSession, location: str | None, seed: int = DEFAULT_SEED,
               fraction: float = DEFAULT_TRAIN_FRACTION) -> Split:
    return split_frame(load_training(spark, location), seed, fraction)


def holdout_predictions(model, holdout: DataFrame) -> DataFrame:
    """enrollee__id, label, prediction, score for every holdout row."""
    return model.predict(holdout.withColumn("label", F.col(LABEL))).select(ID, "label", "prediction", "score")


def fit_all(split: Split, parallelism: int = 4) -> dict[str, object]:
    """The four compared models, fitted on one shared (persisted) training side.

    The fits are independent, so they are submitted from a small thread pool:
    Spark runs their jobs side by side and the many short jobs of the
    iterative fits overlap instead of queueing.
    """
    depth, bins = COMPARISON_TREE
    fits = {
        "svm": lambda: fit_svm_sgd(split.train),
        "logistic": lambda: fit_logistic(split.train),
        "tree": lambda: fit_tree(split.train, depth, bins),
        "naive_bayes": lambda: fit_naive_bayes(split.train),
    }
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = {name: pool.submit(fn) for name, fn in fits.items()}
        return {name: f.result() for name, f in futures.items()}


def side_by_side(models: dict[str, object], holdout: DataFrame) -> DataFrame:
    """model, enrollee__id, label, prediction, score for every model and holdout row, from one scan.

    Each model adds its prediction and score as columns of the same
    projection (the tree through its JVM ``transform``, the others as column
    expressions); the per-model pairs are then stacked with an explode.
    """
    df = holdout.withColumn("label", F.col(LABEL))
    for name, m in models.items():
        df = m.predict(df).withColumnRenamed("prediction", f"_p_{name}").withColumnRenamed("score", f"_s_{name}")
    pairs = F.array(*[
        F.struct(F.lit(name).alias("model"), F.col(f"_p_{name}").alias("prediction"), F.col(f"_s_{name}").alias("score"))
        for name in models
    ])
    return df.select(ID, "label", F.explode(pairs).alias("_m")).select(
        F.col("_m.model").alias("model"), ID, "label", F.col("_m.prediction").alias("prediction"),
        F.col("_m.score").alias("score"),
    )


def metric_table(predictions: DataFrame, weight: str | None = None) -> DataFrame:
    """Per model: n_holdout, tp, fp, fn, tn, accuracy, auc_hard — one grouped aggregate."""
    counts = predictions.groupBy("model").agg(*confusion_aggs("label", "prediction", weight))
    return with_rates(counts).withColumnRenamed("n", "n_holdout")


def fit_runs(kind: str, train: DataFrame, runs: int) -> list:
    """Fit one kind of model ``runs`` times on the same rows.

    Trees share their passes, and so do SVMs; the other fits run side by side.
    """
    if kind == "tree":
        return fit_trees(train, *COMPARISON_TREE, runs=runs)
    if kind == "svm":
        return fit_svms_sgd(train, runs)
    fit = {"logistic": fit_logistic, "naive_bayes": fit_naive_bayes}[kind]
    with ThreadPoolExecutor(max_workers=runs) as pool:
        return list(pool.map(lambda _: fit(train), range(runs)))


def score_table(model, rows: DataFrame) -> DataFrame:
    """enroll_id, pred for every row of ``rows`` (repeats included)."""
    return model.predict(rows).select(F.col(ID).alias("enroll_id"), F.col("prediction").alias("pred"))


__all__ = [
    "COMPARISON_TREE",
    "SCORING_TREE",
    "Split",
    "split_frame",
    "load_split",
    "holdout_predictions",
    "fit_all",
    "metric_table",
    "fit_runs",
    "score_table",
    "LinearModel",
    "NaiveBayesModel",
    "TreeModel",
    "FEATURES",
]
