"""Column profiles of the enrollee tables: nulls, summaries, label balance, target rates,
correlations, quantiles, distinct counts and train/score shift.

Each profile is a single scan with one global or grouped aggregate (partial
aggregation before any shuffle); the per-column results are then turned into
one row per column by exploding an array of structs on the (one-row) result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrollsight.functions.features import filled
from enrollsight.schema import CODED_FEATURES, FEATURES, ID, LABEL


def _rows_of(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    return one_row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def null_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """column_name, rows, nulls, null_share for each column (NaN is not NULL)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("_rows").alias("rows"),
            F.col(f"_n{i}").alias("nulls"),
            F.when(F.col("_rows") > 0, F.col(f"_n{i}") / F.col("_rows")).cast("double").alias("null_share"),
        )
        for i, c in enumerate(columns)
    ]
    return _rows_of(one, structs)


def summary_stats(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """feature, n, mean, stddev (sample), min_value, max_value over non-NULL values."""
    aggs = []
    for i, c in enumerate(features):
        x = F.col(c)
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"a{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"n{i}").alias("n"),
            F.col(f"a{i}").cast("double").alias("mean"),
            F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")).cast("double").alias("stddev"),
            F.col(f"lo{i}").alias("min_value"),
            F.col(f"hi{i}").alias("max_value"),
        )
        for i, c in enumerate(features)
    ]
    return _rows_of(one, structs)


def label_balance(df: DataFrame, label: str = LABEL) -> DataFrame:
    """target, rows, share; NULL target is its own row."""
    counts = df.groupBy(F.col(label).alias("target")).agg(F.count(F.lit(1)).alias("rows"))
    # One row per distinct label value, so this global window is over a handful of rows.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("target", "rows", (F.col("rows") / total).cast("double").alias("share"))


def target_rate_by_value(df: DataFrame, features: list[str] = CODED_FEATURES,
                         label: str = LABEL) -> DataFrame:
    """feature, value, rows, positives, rate: one grouped pass over (feature, value) pairs."""
    pairs = df.select(
        F.col(label).alias("_y"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in features])
        ).alias("p"),
    )
    out = pairs.groupBy(F.col("p.feature").alias("feature"), F.col("p.value").alias("value")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_y") == 1).alias("positives")
    )
    return out.withColumn("rate", (F.col("positives") / F.col("rows")).cast("double"))


def target_correlation(df: DataFrame, features: list[str] = FEATURES,
                       label: str = LABEL) -> DataFrame:
    """feature, n, correlation of the filled feature with the label; NULL when either is constant."""
    rows = df.filter(F.col(label).isNotNull())
    y = F.col(label)
    aggs = [F.count(F.lit(1)).alias("n"), F.stddev_pop(y).alias("sy")]
    for i, c in enumerate(features):
        aggs += [F.corr(filled(c), y).alias(f"r{i}"), F.stddev_pop(filled(c)).alias(f"sx{i}")]
    one = rows.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col("n").alias("n"),
            F.when((F.col(f"sx{i}") > 0) & (F.col("sy") > 0), F.col(f"r{i}"))
            .cast("double")
            .alias("correlation"),
        )
        for i, c in enumerate(features)
    ]
    return _rows_of(one, structs)


def filled_ranges(df: DataFrame, features: list[str] = FEATURES) -> dict[str, tuple]:
    """Minimum and maximum of each filled feature: one aggregate, 2 x 12 numbers to the Spark driver."""
    aggs = []
    for i, c in enumerate(features):
        aggs += [F.min(filled(c)).alias(f"lo{i}"), F.max(filled(c)).alias(f"hi{i}")]
    r = df.agg(*aggs).first()
    return {c: (r[f"lo{i}"], r[f"hi{i}"]) for i, c in enumerate(features)}


def feature_shift(train: DataFrame, score: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Per feature: means of non-NULL values and NULL shares in both tables, and the mean gap."""

    def side(df: DataFrame, prefix: str) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(features):
            aggs += [F.avg(F.col(c)).alias(f"m{i}"), F.count_if(F.col(c).isNull()).alias(f"z{i}")]
        one = df.agg(*aggs)
        structs = [
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"m{i}").cast("double").alias(f"{prefix}_mean"),
                F.when(F.col("_rows") > 0, F.col(f"z{i}") / F.col("_rows"))
                .cast("double")
                .alias(f"{prefix}_null_share"),
            )
            for i, c in enumerate(features)
        ]
        return _rows_of(one, structs)

    # Both sides are twelve rows; the join is on the feature name.
    t = side(train, "train")
    s = side(score, "score")
    j = t.join(F.broadcast(s), "feature")
    return j.select(
        "feature",
        "train_mean",
        "score_mean",
        (F.col("score_mean") - F.col("train_mean")).alias("mean_gap"),
        "train_null_share",
        "score_null_share",
    )


def approx_quantiles(df: DataFrame, features: list[str] = FEATURES,
                     probs: tuple[float, ...] = (0.25, 0.5, 0.75),
                     accuracy: int = 10000) -> DataFrame:
    """feature, p, value: Greenwald-Khanna sketches merged across partitions.

    ``accuracy`` 10000 bounds the rank error by n / 10000.
    """
    aggs = [
        F.percentile_approx(F.col(c), list(probs), accuracy).alias(f"q{i}") for i, c in enumerate(features)
    ]
    one = df.agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("feature"), F.lit(float(p)).alias("p"), F.col(f"q{i}")[k].alias("value"))
        for i, c in enumerate(features)
        for k, p in enumerate(probs)
    ]
    return _rows_of(one, structs)


def approx_distinct(df: DataFrame, features: list[str] = FEATURES, rsd: float = 0.02) -> DataFrame:
    """feature, distinct_values: HyperLogLog++ estimates of distinct non-NULL values."""
    one = df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(f"d{i}") for i, c in enumerate(features)])
    structs = [
        F.struct(F.lit(c).alias("feature"), F.col(f"d{i}").alias("distinct_values"))
        for i, c in enumerate(features)
    ]
    return _rows_of(one, structs)


def training_row_problem(features: list[str] = FEATURES, label: str = LABEL) -> Column:
    """First rule a labelled row breaks, or NULL: null_id, bad_target, non_finite_feature,
    negative_feature.  NULL features are allowed."""
    non_finite = F.lit(False)
    negative = F.lit(False)
    for c in features:
        x = F.col(c)
        non_finite = non_finite | F.coalesce(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(False))
        negative = negative | F.coalesce(x < 0, F.lit(False))
    y = F.col(label)
    return (
        F.when(F.col(ID).isNull(), F.lit("null_id"))
        .when(y.isNull() | ~y.isin(0.0, 1.0), F.lit("bad_target"))
        .when(non_finite, F.lit("non_finite_feature"))
        .when(negative, F.lit("negative_feature"))
    )
