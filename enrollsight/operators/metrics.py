"""Holdout metrics from (label, prediction, score) rows.

* ``confusion_counts``: one aggregate of four conditional counts (map-side
  partial aggregation); accuracy and the hard ROC area follow as column
  arithmetic on that row, NULL where undefined instead of a division error.
* ``roc_points`` / ``auc_score``: the exact ROC curve over every distinct score.
  Scores are first collapsed to one row per distinct value; cumulative counts
  along the descending score order are then computed in two levels so no step
  runs over all rows in one task: distinct scores are bucketed by approximate
  quantiles, each bucket is summed, bucket offsets come from a window over the
  (bounded) bucket totals, and the running sum inside each bucket is a window
  partitioned by bucket.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrollsight.sources.versions import replace_table
from enrollsight.sources.workspace import fresh_dir

#: Distinct scores that one task sorts, about.
SCORES_A_BUCKET = 100_000


def confusion_aggs(label: str = "label", prediction: str = "prediction", weight: str | None = None) -> list[Column]:
    """n, tp, fp, fn, tn; a row counts ``weight`` times."""
    y, p = F.col(label), F.col(prediction)
    rows = F.count_if if weight is None else lambda found: F.sum(F.when(found, F.col(weight)).otherwise(0))
    return [
        rows(F.lit(True)).alias("n"),
        rows((p == 1) & (y == 1)).alias("tp"),
        rows((p == 1) & (y == 0)).alias("fp"),
        rows((p == 0) & (y == 1)).alias("fn"),
        rows((p == 0) & (y == 0)).alias("tn"),
    ]


def confusion_counts(df: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """One row n, tp, fp, fn, tn (all zero for an empty input)."""
    return df.agg(*confusion_aggs(label, prediction))


def accuracy_expr() -> Column:
    """(tp + tn) / (tp + fp + fn + tn), NULL when there are no rows."""
    total = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return F.when(total > 0, (F.col("tp") + F.col("tn")) / total).cast("double")


def auc_hard_expr() -> Column:
    """ROC area of 0/1 predictions used as scores: (TPR + TNR) / 2, NULL without both classes."""
    pos = F.col("tp") + F.col("fn")
    neg = F.col("tn") + F.col("fp")
    return F.when(
        (pos > 0) & (neg > 0), (F.col("tp") / pos + F.col("tn") / neg) / F.lit(2.0)
    ).cast("double")


def with_rates(counts: DataFrame) -> DataFrame:
    return counts.withColumn("accuracy", accuracy_expr()).withColumn("auc_hard", auc_hard_expr())


def score_counts(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row per distinct score: how many positive and negative rows carry it."""
    return df.groupBy(F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )


def _quantile_buckets(counts: DataFrame, buckets: int) -> DataFrame:
    if buckets < 2:
        return counts.withColumn("bucket", F.lit(0.0))
    probs = [i / buckets for i in range(1, buckets)]
    row = counts.agg(F.percentile_approx("s", probs, max(10_000, 20 * buckets)).alias("q")).first()
    bounds = sorted({float(b) for b in (row["q"] or [])})
    splits = [float("-inf")] + bounds + [float("inf")]
    if len(splits) < 3:
        return counts.withColumn("bucket", F.lit(0.0))
    return Bucketizer(splits=splits, inputCol="s", outputCol="bucket",
                      handleInvalid="keep").transform(counts)


def cumulative_from_top(counts: DataFrame, buckets: int) -> DataFrame:
    """Adds ``cum_pos`` / ``cum_neg``: rows with score >= this row's score."""
    b = _quantile_buckets(counts, buckets)
    totals = b.groupBy("bucket").agg(F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg"))
    above = Window.orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "bucket",
        F.coalesce(F.sum("bpos").over(above), F.lit(0)).alias("off_pos"),
        F.coalesce(F.sum("bneg").over(above), F.lit(0)).alias("off_neg"),
    )
    inner = Window.partitionBy("bucket").orderBy(F.col("s").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # offsets has one row per bucket (at most `buckets` + 1), so broadcasting it is bounded.
    joined = b.join(F.broadcast(offsets), "bucket")
    return joined.select(
        "s", "pos", "neg",
        (F.col("off_pos") + F.sum("pos").over(inner)).alias("cum_pos"),
        (F.col("off_neg") + F.sum("neg").over(inner)).alias("cum_neg"),
    )


def class_totals(counts: DataFrame) -> tuple[int, int, int]:
    """Positives, negatives, and the buckets that keep about ``SCORES_A_BUCKET`` distinct scores each."""
    r = counts.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"), F.count("*").alias("scores")).first()
    return int(r["p"] or 0), int(r["n"] or 0), -(-r["scores"] // SCORES_A_BUCKET)


def auc_score(df: DataFrame, score: str = "score", label: str = "label",
              buckets: int | None = None) -> DataFrame:
    """One row ``auc_score``: trapezoidal ROC area over all distinct scores, ties counting half.

    Equals the share of (positive, negative) pairs where the positive scores
    higher; NULL when either class is missing.
    """
    counts = score_counts(df, score, label).persist()
    try:
        p, n, needed = class_totals(counts)
        spark = df.sparkSession
        if p == 0 or n == 0:
            return spark.createDataFrame([(None,)], "auc_score double")
        cum = cumulative_from_top(counts, buckets or needed)
        area = cum.agg(
            F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / F.lit(2.0))).alias("a")
        ).first()["a"]
        return spark.createDataFrame([(float(area) / (p * n),)], "auc_score double")
    finally:
        counts.unpersist()


def roc_points(df: DataFrame, score: str = "score", label: str = "label",
               buckets: int | None = None) -> DataFrame:
    """ROC curve: a (NULL, 0, 0) start row, then one row per distinct score s with
    tpr / fpr = share of positives / negatives scoring >= s.  Empty without both classes.

    The counts per score are written to the shared folder once, since several steps read them."""
    spark = df.sparkSession
    counts = replace_table(score_counts(df, score, label), fresh_dir(spark, "roc_scores"))
    p, n, needed = class_totals(counts)
    schema = "threshold double, fpr double, tpr double"
    if p == 0 or n == 0:
        return spark.createDataFrame([], schema)
    cum = cumulative_from_top(counts, buckets or needed)
    pts = cum.select(
        F.col("s").cast("double").alias("threshold"),
        (F.col("cum_neg") / F.lit(float(n))).alias("fpr"),
        (F.col("cum_pos") / F.lit(float(p))).alias("tpr"),
    )
    start = spark.createDataFrame([(None, 0.0, 0.0)], schema)
    return start.unionByName(pts)


def calibration(df: DataFrame, score: str = "score", label: str = "label", bins: int = 10) -> DataFrame:
    """bin, rows, mean_score, positive_rate, low, high per score quantile bin.

    Cut points are approximate quantiles of the score (one mergeable sketch);
    rows are then bucketed and aggregated in one grouped pass.  Equal scores
    always share a bin, so bins can hold unequal row counts.
    """
    probs = [i / bins for i in range(1, bins)]
    row = df.agg(F.percentile_approx(score, probs, 10000).alias("q")).first()
    bounds = sorted({float(b) for b in (row["q"] or [])})
    splits = [float("-inf")] + bounds + [float("inf")]
    if len(splits) < 3:
        bucketed = df.withColumn("_bin", F.lit(0.0))
    else:
        bucketed = Bucketizer(splits=splits, inputCol=score, outputCol="_bin", handleInvalid="keep").transform(df)
    out = bucketed.groupBy(F.col("_bin").cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(score).alias("mean_score"),
        F.avg(F.col(label).cast("double")).alias("positive_rate"),
        F.min(score).alias("low"),
        F.max(score).alias("high"),
    )
    return out
