"""Enrollee jobs.  Each takes ``(spark, location)`` and returns a DataFrame.

``location`` is the folder holding ``aug_train.parquet`` / ``aug_test.parquet``;
``None`` resolves the tables in the session catalog instead.  Jobs that write
side outputs (CSV folders, quarantine tables, saved models) put them in a fresh
folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollsight.functions.features import (
    DEFAULT_SEED,
    centred,
    feature_array,
    filled,
    is_train,
    split_bucket,
)
from enrollsight.operators import encoding, profile
from enrollsight.operators.linear import fit_linear_svc, fit_logistic, fit_svm_sgd
from enrollsight.operators.metrics import (
    auc_hard_expr,
    auc_score,
    calibration,
    confusion_aggs,
    confusion_counts,
    roc_points,
    with_rates,
)
from enrollsight.operators.naive_bayes import class_sum_aggs, fit_naive_bayes, model_from_sums
from enrollsight.operators.ranking import with_rank
from enrollsight.operators.segments import telling_segments
from enrollsight.operators.tree import binned, cut_points, fit_tree, fit_trees, predict_each, split_nodes, tree_summary_frame
from enrollsight.plans.enrollees import (
    COMPARISON_TREE,
    SCORING_TREE,
    fit_all,
    fit_runs,
    holdout_predictions,
    load_split,
    metric_table,
    score_table,
    side_by_side,
    split_frame,
)
from enrollsight.plans.scoring import resume_score
from enrollsight.schema import CODED_FEATURES, FEATURES, ID, LABEL
from enrollsight.sources.predictions import read_predictions_csv, write_predictions_csv
from enrollsight.sources.tables import load_scoring, load_training, require_not_null
from enrollsight.sources.workspace import fresh_dir, saved

# ---------------------------------------------------------------- loading and features


def load_training_table(spark: SparkSession, location: str | None) -> DataFrame:
    """Every labelled row, schema-checked, unchanged."""
    return load_training(spark, location)


def load_scoring_table(spark: SparkSession, location: str | None) -> DataFrame:
    """Every row to score, schema-checked, unchanged; a NULL id fails."""
    return load_scoring(spark, location)


def select_features(spark: SparkSession, location: str | None) -> DataFrame:
    """target and the twelve features of every labelled row."""
    return load_training(spark, location).select(LABEL, *FEATURES)


def preview_training_rows(spark: SparkSession, location: str | None, n: int = 10) -> DataFrame:
    """At most ``n`` projected labelled rows for a quick look (a plain limit: no sort, no shuffle)."""
    return select_features(spark, location).limit(n)


def assemble_labeled(spark: SparkSession, location: str | None) -> DataFrame:
    """label and the ordered 12-feature vector (NULL as 0.0); a NULL label fails."""
    df = load_training(spark, location)
    return df.select(require_not_null(LABEL, "aug_train").alias("label"), feature_array().alias("features"))


def assemble_keyed(spark: SparkSession, location: str | None) -> DataFrame:
    """enrollee__id and the ordered 12-feature vector of every row to score."""
    df = load_scoring(spark, location)
    return df.select(ID, feature_array().alias("features"))


def train_holdout_split(spark: SparkSession, location: str | None, seed: int = DEFAULT_SEED,
                        fraction: float = 0.8) -> DataFrame:
    """enrollee__id, target, bucket, is_train: the md5-bucket split, independent of partitioning."""
    df = load_training(spark, location)
    b = split_bucket(ID, seed)
    return df.select(ID, LABEL, b.alias("bucket"), is_train(b, fraction).alias("is_train"))


def centre_features(spark: SparkSession, location: str | None) -> DataFrame:
    """enrollee__id, label, features rescaled to [-1, 1] by each filled feature's range."""
    df = load_training(spark, location)
    ranges = profile.filled_ranges(df)
    return df.select(
        ID,
        F.col(LABEL).alias("label"),
        F.array(*[centred(c, *ranges[c]) for c in FEATURES]).alias("features"),
    )


def _centred_columns(df: DataFrame) -> DataFrame:
    ranges = profile.filled_ranges(df)
    return df.select(ID, LABEL, *[centred(c, *ranges[c]).alias(c) for c in FEATURES])


# ---------------------------------------------------------------- data quality and profiles


def validate_training_rows(spark: SparkSession, location: str | None,
                           quarantine_path: str | None = None) -> DataFrame:
    """enrollee__id, valid, reason per labelled row; invalid rows are written to a quarantine table."""
    df = load_training(spark, location).withColumn("reason", profile.training_row_problem())
    path = quarantine_path or fresh_dir(spark, "training_quarantine")
    df.filter(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(path)
    return df.select(ID, F.col("reason").isNull().alias("valid"), "reason")


def valid_training_rows(df: DataFrame) -> DataFrame:
    """The labelled rows that pass every rule, unchanged."""
    return df.filter(profile.training_row_problem().isNull())


def dedupe_training_rows(spark: SparkSession, location: str | None) -> DataFrame:
    """Distinct labelled rows over all 14 columns (NULL equals NULL)."""
    return load_training(spark, location).distinct()


def feature_null_profile(spark: SparkSession, location: str | None) -> DataFrame:
    """Missing values per labelled column (id, target, features): the values models silently read as 0.0."""
    return profile.null_profile(load_training(spark, location), [ID, LABEL, *FEATURES])


def feature_summary_stats(spark: SparkSession, location: str | None) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of each feature's non-NULL values."""
    return profile.summary_stats(load_training(spark, location))


def label_balance(spark: SparkSession, location: str | None) -> DataFrame:
    """Rows and share of each target value, NULL as its own row."""
    return profile.label_balance(load_training(spark, location))


def target_rate_by_feature_value(spark: SparkSession, location: str | None) -> DataFrame:
    """Per coded attribute and value: rows, job-seeking rows and their share."""
    return profile.target_rate_by_value(load_training(spark, location))


def feature_target_correlation(spark: SparkSession, location: str | None) -> DataFrame:
    """Pearson correlation of each filled feature with the target; NULL when either is constant."""
    return profile.target_correlation(load_training(spark, location))


def train_scoring_feature_shift(spark: SparkSession, location: str | None) -> DataFrame:
    """Per feature: mean and missing share in the labelled and the to-score table, and the mean gap."""
    return profile.feature_shift(load_training(spark, location), load_scoring(spark, location))


def approx_feature_quantiles(spark: SparkSession, location: str | None) -> DataFrame:
    """Approximate quartiles of each feature (rank error at most n / 10000)."""
    return profile.approx_quantiles(load_training(spark, location))


def approx_distinct_feature_values(spark: SparkSession, location: str | None) -> DataFrame:
    """Approximate distinct non-NULL values of each feature (HyperLogLog++, 2% relative error)."""
    return profile.approx_distinct(load_training(spark, location))


def job_seeker_segments(spark: SparkSession, location: str | None, max_attributes: int = 3, min_share: float = 0.02) -> DataFrame:
    """conditions, enrollees, job_seekers, rate, lift: groups that look for a new job clearly more often than others.

    A group is told by up to ``max_attributes`` attribute values and holds at least
    ``min_share`` of the labelled enrollees, each counted once.
    """
    people = load_training(spark, location).dropDuplicates([ID])
    found = telling_segments(people, CODED_FEATURES, F.col(LABEL) == 1, max_attributes, min_share, z=3.0)
    return found.withColumnsRenamed({"rows": "enrollees", "hits": "job_seekers"})


# ---------------------------------------------------------------- single models


def _with_split(spark, location, body):
    split = load_split(spark, location)
    try:
        return body(split)
    finally:
        split.release()


def train_linear_svm_sgd(spark: SparkSession, location: str | None) -> DataFrame:
    """feature_index, feature, weight of the 100-step subgradient SVM."""
    return _with_split(spark, location, lambda s: fit_svm_sgd(s.train).to_frame(spark))


def train_linear_svc(spark: SparkSession, location: str | None) -> DataFrame:
    """feature_index, feature, weight of the converged hinge-loss SVM (same loss and penalty)."""
    return _with_split(spark, location, lambda s: fit_linear_svc(s.train).to_frame(spark))


def train_logistic(spark: SparkSession, location: str | None) -> DataFrame:
    """feature_index, feature, weight of unpenalised no-intercept logistic regression."""
    return _with_split(spark, location, lambda s: fit_logistic(s.train).to_frame(spark))


def train_naive_bayes(spark: SparkSession, location: str | None) -> DataFrame:
    """label, feature_index, feature, log_prior, log_likelihood: 24 rows."""
    return _with_split(spark, location, lambda s: fit_naive_bayes(s.train).to_frame(spark))


def train_decision_tree(spark: SparkSession, location: str | None) -> DataFrame:
    """Feature importances and shape of the comparison tree (6, 2) and the scoring tree (3, 6)."""

    def body(s):
        frames = [tree_summary_frame(fit_tree(s.train, d, b), spark) for d, b in (COMPARISON_TREE, SCORING_TREE)]
        return frames[0].unionByName(frames[1])

    return _with_split(spark, location, body)


def tree_feature_thresholds(spark: SparkSession, location: str | None) -> DataFrame:
    """node, feature, threshold of every split in the scoring tree: where it cuts the category codes."""
    return _with_split(spark, location, lambda s: split_nodes(_scoring_tree(s), spark))


def _holdout_job(spark, location, fit, columns):
    def body(s):
        model = fit(s.train)
        return holdout_predictions(model, s.fresh_holdout).select(*columns)

    return _with_split(spark, location, body)


def predict_holdout_naive_bayes(spark: SparkSession, location: str | None) -> DataFrame:
    """enrollee__id, label, prediction of naive Bayes for every holdout row."""
    return _holdout_job(spark, location, fit_naive_bayes, [ID, "label", "prediction"])


def predict_holdout_svm_sgd(spark: SparkSession, location: str | None) -> DataFrame:
    """enrollee__id, label, prediction of the 100-step SGD SVM for every holdout row."""
    return _holdout_job(spark, location, fit_svm_sgd, [ID, "label", "prediction"])


def predict_holdout_logistic(spark: SparkSession, location: str | None) -> DataFrame:
    """enrollee__id, label, probability, prediction (probability > 0.5) of logistic regression per holdout row."""
    return _holdout_job(
        spark, location, fit_logistic, [ID, "label", F.col("score").alias("probability"), "prediction"]
    )


def _nb_holdout(s):
    return holdout_predictions(fit_naive_bayes(s.train), s.fresh_holdout)


def holdout_confusion_counts(spark: SparkSession, location: str | None) -> DataFrame:
    """n, tp, fp, fn, tn of naive Bayes on the holdout."""
    return _with_split(spark, location, lambda s: confusion_counts(_nb_holdout(s)))


def holdout_accuracy(spark: SparkSession, location: str | None) -> DataFrame:
    """n, correct, accuracy (NULL on an empty holdout) of naive Bayes."""

    def body(s):
        p = _nb_holdout(s)
        one = p.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col("label")).alias("correct"))
        return one.withColumn("accuracy", F.when(F.col("n") > 0, F.col("correct") / F.col("n")).cast("double"))

    return _with_split(spark, location, body)


def holdout_auc_hard(spark: SparkSession, location: str | None) -> DataFrame:
    """ROC area of naive Bayes from its 0/1 predictions: (TPR + TNR) / 2."""
    return _with_split(
        spark, location, lambda s: confusion_counts(_nb_holdout(s)).select(auc_hard_expr().alias("auc_hard"))
    )


def holdout_auc_score_logistic(spark: SparkSession, location: str | None) -> DataFrame:
    """auc_score from the logistic probabilities and auc_hard from its 0/1 predictions."""

    def body(s):
        p = holdout_predictions(fit_logistic(s.train), s.holdout).persist()
        try:
            score = auc_score(p).first()["auc_score"]
            hard = confusion_counts(p).select(auc_hard_expr().alias("h")).first()["h"]
        finally:
            p.unpersist()
        return spark.createDataFrame([(score, hard)], "auc_score double, auc_hard double")

    return _with_split(spark, location, body)


def logistic_roc_curve(spark: SparkSession, location: str | None) -> DataFrame:
    """threshold, fpr, tpr: one point per distinct holdout probability, after a (NULL, 0, 0) start."""
    return _with_split(
        spark, location, lambda s: roc_points(holdout_predictions(fit_logistic(s.train), s.fresh_holdout))
    )


def holdout_calibration(spark: SparkSession, location: str | None, bins: int = 10) -> DataFrame:
    """Calibration of the logistic model on the holdout: per probability decile, the row
    count, mean predicted probability, observed share of positives and the decile's range."""
    return _with_split(
        spark, location, lambda s: calibration(holdout_predictions(fit_logistic(s.train), s.fresh_holdout), bins=bins)
    )


def holdout_errors_by_gender(spark: SparkSession, location: str | None) -> DataFrame:
    """Errors of the scoring tree on the holdout for each gender value, a missing one included.

    Returns gender, rows, positives, true_positives, false_positives, recall and
    false_positive_rate; a rate without rows to divide by is NULL.
    """

    def body(s):
        scored = _scoring_tree(s).predict(s.fresh_holdout)
        positive, flagged = F.col(LABEL) == 1, F.col("prediction") == 1
        counts = scored.groupBy("gender").agg(F.count("*").alias("rows"), F.count_if(positive).alias("positives"),
                                              F.count_if(flagged & positive).alias("true_positives"), F.count_if(flagged & ~positive).alias("false_positives"))
        return counts.withColumns({"recall": F.try_divide("true_positives", "positives"),
                                   "false_positive_rate": F.try_divide(F.col("false_positives"), F.col("rows") - F.col("positives"))})

    return _with_split(spark, location, body)


# ---------------------------------------------------------------- comparisons and repeats


def compare_feature_encodings(spark: SparkSession, location: str | None) -> DataFrame:
    """encoding, n_inputs, n_holdout, log_loss, auc of logistic regression on codes as quantities and as categories.

    Quantities are the twelve features as they are, without a penalty.
    Categories get an input for each code, with a penalty of 0.01.
    """

    def body(s):
        rows = []
        for name, penalty, inputs in (("quantity", 0.0, encoding.quantities()), ("category", 0.01, encoding.categories(s.train))):
            margins = encoding.fit_margin(s.train, inputs, penalty)(s.holdout).persist()
            try:
                found = margins.agg(F.count("*").alias("n"), F.avg(encoding.log_loss()).alias("loss")).first()
                rows.append((name, inputs.width, found.n, found.loss, auc_score(margins).first()["auc_score"]))
            finally:
                margins.unpersist()
        return spark.createDataFrame(rows, "encoding string, n_inputs bigint, n_holdout bigint, log_loss double, auc double")

    return _with_split(spark, location, body)


def compare_models(spark: SparkSession, location: str | None) -> DataFrame:
    """Per model (svm, logistic, tree, naive_bayes): confusion counts, accuracy and auc_hard
    on one shared split.  The four models score the holdout side by side in one scan and a
    single grouped aggregate counts every model's cells."""

    def body(s):
        preds = side_by_side(fit_all(s), s.fresh_holdout)
        return metric_table(preds).select(
            "model", "n_holdout", "tp", "fp", "fn", "tn", "accuracy", "auc_hard"
        )

    return _with_split(spark, location, body)


def compare_models_score_auc(spark: SparkSession, location: str | None) -> DataFrame:
    """Per model: auc_score from real scores (margin, probability, leaf share, posterior) and auc_hard.

    The four models score the holdout side by side in one scan; the stacked
    predictions are persisted and each model's curve is computed from them.
    """

    def body(s):
        preds = side_by_side(fit_all(s), s.holdout).persist()
        try:
            hard = {
                r["model"]: r["auc_hard"]
                for r in metric_table(preds).select("model", "auc_hard").collect()
            }
            rows = []
            for name in ("svm", "logistic", "tree", "naive_bayes"):
                area = auc_score(preds.filter(F.col("model") == name)).first()["auc_score"]
                rows.append((name, area, hard.get(name)))
        finally:
            preds.unpersist()
        return spark.createDataFrame(rows, "model string, auc_score double, auc_hard double")

    return _with_split(spark, location, body)


def repeated_evaluation(spark: SparkSession, location: str | None, kind: str, runs: int) -> DataFrame:
    """model, runs, mean_accuracy, mean_auc_hard over ``runs`` fits on one fixed split.

    Every run is fitted, and all of them score the holdout side by side in one scan.
    """

    def body(s):
        models = {f"run{r}": m for r, m in enumerate(fit_runs(kind, s.train, runs))}
        per_run = [(r["accuracy"], r["auc_hard"]) for r in metric_table(side_by_side(models, s.holdout)).collect()]

        def mean(xs):
            xs = [x for x in xs if x is not None]
            return sum(xs) / len(xs) if xs else None

        return spark.createDataFrame(
            [(kind, runs, mean([a for a, _ in per_run]), mean([h for _, h in per_run]))],
            "model string, runs int, mean_accuracy double, mean_auc_hard double",
        )

    return _with_split(spark, location, body)


def repeated_svm_evaluation(spark: SparkSession, location: str | None) -> DataFrame:
    """Mean holdout accuracy and hard ROC area of the SGD SVM over 10 fits on the fixed split."""
    return repeated_evaluation(spark, location, "svm", 10)


def repeated_logistic_evaluation(spark: SparkSession, location: str | None) -> DataFrame:
    """Mean holdout accuracy and hard ROC area of logistic regression over 5 fits on the fixed split."""
    return repeated_evaluation(spark, location, "logistic", 5)


def repeated_tree_evaluation(spark: SparkSession, location: str | None) -> DataFrame:
    """Mean holdout accuracy and hard ROC area of the depth-6, 2-bin tree over 10 fits on the fixed split."""
    return repeated_evaluation(spark, location, "tree", 10)


def repeated_naive_bayes_evaluation(spark: SparkSession, location: str | None) -> DataFrame:
    """Mean holdout accuracy and hard ROC area of naive Bayes over 10 fits on the fixed split."""
    return repeated_evaluation(spark, location, "naive_bayes", 10)


def repeated_naive_bayes_resplit(spark: SparkSession, location: str | None, runs: int = 10,
                                 base_seed: int = DEFAULT_SEED) -> DataFrame:
    """Naive Bayes over ``runs`` seeded splits (seed = base_seed + run), in two passes total.

    Every row is repeated once per run with that run's bucket; one grouped pass
    fits all runs' class sums, one more counts every run's confusion cells.
    The per-run metrics and their means follow from those ``runs`` rows.
    """
    df = load_training(spark, location).persist()
    try:
        return _resplit_runs(spark, df, runs, base_seed)
    finally:
        df.unpersist()


def _resplit_runs(spark: SparkSession, df: DataFrame, runs: int, base_seed: int) -> DataFrame:
    runs_col = F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run")
    exploded = df.select("*", runs_col).withColumn("seed", F.col("run") + F.lit(base_seed))
    exploded = exploded.withColumn("is_train", is_train(split_bucket(ID, F.col("seed"))))

    sums = (
        exploded.filter("is_train")
        .groupBy("run", F.col(LABEL).alias("label"))
        .agg(*class_sum_aggs(FEATURES))
        .collect()
    )
    models = {r: model_from_sums([row for row in sums if row["run"] == r]) for r in range(runs)}

    def by_run(expr_of):
        expr = None
        for r, m in models.items():
            e = expr_of(m)
            expr = F.when(F.col("run") == r, e) if expr is None else expr.when(F.col("run") == r, e)
        return expr

    pred = by_run(lambda m: m.prediction())
    holdout = exploded.filter(~F.col("is_train")).select("run", F.col(LABEL).alias("label"), pred.alias("prediction"))
    # One confusion row per run: at most ``runs`` rows reach the Spark driver.
    counts = {r["run"]: r for r in holdout.groupBy("run").agg(*confusion_aggs()).collect()}
    rows = []
    for r in range(runs):
        c = counts.get(r)
        tp, fp, fn, tn = (c["tp"], c["fp"], c["fn"], c["tn"]) if c else (0, 0, 0, 0)
        n = tp + fp + fn + tn
        acc = (tp + tn) / n if n else None
        hard = (tp / (tp + fn) + tn / (tn + fp)) / 2 if tp + fn and tn + fp else None
        rows.append((r, base_seed + r, n, acc, hard))

    def mean(xs):
        xs = [x for x in xs if x is not None]
        return sum(xs) / len(xs) if xs else None

    rows.append((None, None, None, mean([x[3] for x in rows]), mean([x[4] for x in rows])))
    return spark.createDataFrame(rows, "run int, seed int, n_holdout bigint, accuracy double, auc_hard double")


def tree_grid(split, depths=range(3, 8), bins=range(2, 7), runs: int = 30,
              parallelism: int = 4) -> list[tuple]:
    """(max_depth, max_bins, runs, mean_accuracy, mean_auc_hard) for every grid cell.

    Every cell's tree is fitted ``runs`` times, in passes that its runs share, and
    all runs score the holdout in one scan.  Cells are submitted from a small
    thread pool so Spark can run their jobs side by side.

    With few bins many rows look the same to a tree.  They are counted once for
    each number of bins; fits and scores then use the counts.
    """
    cells = [(d, b) for d in depths for b in bins]
    cuts = cut_points(split.train, list(bins))
    cores = split.labelled.sparkSession.sparkContext.defaultParallelism
    rows = {b: saved(binned(split.labelled, cuts[b], ["is_train", LABEL]).repartition(cores), "binned-enrollees") for b in bins}

    def one_cell(cell):
        d, b = cell
        trees = fit_trees(rows[b].filter("is_train"), d, b, runs, weight="rows")
        predicted = predict_each(trees, rows[b].filter("NOT is_train")).select(
            "rows", F.col(LABEL).alias("label"), F.posexplode("predictions").alias("model", "prediction"))
        rates = metric_table(predicted, "rows").collect()
        accs = [r["accuracy"] for r in rates if r["accuracy"] is not None]
        aucs = [r["auc_hard"] for r in rates if r["auc_hard"] is not None]
        return (d, b, runs, sum(accs) / len(accs) if accs else None, sum(aucs) / len(aucs) if aucs else None)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(one_cell, cells))


GRID_SCHEMA = "max_depth int, max_bins int, runs int, mean_accuracy double, mean_auc_hard double"


def tree_grid_search(spark: SparkSession, location: str | None, runs: int = 30) -> DataFrame:
    """25 cells (depth 3..7 x bins 2..6), ordered by mean accuracy desc, then depth, then bins."""

    def body(s):
        rows = tree_grid(s, runs=runs)
        return spark.createDataFrame(rows, GRID_SCHEMA).orderBy(
            F.col("mean_accuracy").desc_nulls_last(), "max_depth", "max_bins"
        )

    return _with_split(spark, location, body)


def centred_svm_evaluation(spark: SparkSession, location: str | None) -> DataFrame:
    """tp, fp, fn, tn, accuracy, auc_hard of the SGD SVM on features rescaled to [-1, 1]."""
    df = _centred_columns(load_training(spark, location))
    s = split_frame(df)
    try:
        m = fit_svm_sgd(s.train)
        counts = confusion_counts(holdout_predictions(m, s.fresh_holdout))
        return with_rates(counts).select("tp", "fp", "fn", "tn", "accuracy", "auc_hard")
    finally:
        s.release()


# ---------------------------------------------------------------- scoring


def _scoring_tree(split):
    d, b = SCORING_TREE
    return fit_tree(split.train, d, b)


def batch_score_enrollees(spark: SparkSession, location: str | None, output: str | None = None) -> DataFrame:
    """Fit the depth-3, 6-bin tree on the training side, score every row to score, write the CSV
    folder (failing if it exists) and return the rows read back from it."""
    split = load_split(spark, location)
    try:
        model = _scoring_tree(split)
    finally:
        split.release()
    path = output or fresh_dir(spark, "predictions")
    write_predictions_csv(score_table(model, load_scoring(spark, location)), path)
    return read_predictions_csv(spark, path)


def predictions_csv_round_trip(spark: SparkSession, location: str | None) -> DataFrame:
    """Batch scoring into a fresh folder, read back with an explicit schema; malformed lines fail."""
    path = fresh_dir(spark, "predictions_round_trip")
    batch_score_enrollees(spark, location, output=path)
    back = read_predictions_csv(spark, path)
    # Reading both columns surfaces any malformed line here, before the rows are handed on.
    back.agg(F.count("enroll_id"), F.count("pred")).collect()
    return back


def batch_score_naive_bayes(spark: SparkSession, location: str | None, output: str | None = None) -> DataFrame:
    """Naive Bayes trained on the training side scores every row to score; written as a CSV folder."""
    split = load_split(spark, location)
    try:
        model = fit_naive_bayes(split.train)
    finally:
        split.release()
    path = output or fresh_dir(spark, "predictions_naive_bayes")
    write_predictions_csv(score_table(model, load_scoring(spark, location)), path)
    return read_predictions_csv(spark, path)


def batch_score_svm_sgd(spark: SparkSession, location: str | None) -> DataFrame:
    """enroll_id, pred of the 100-step SGD SVM for every row to score."""
    split = load_split(spark, location)
    try:
        model = fit_svm_sgd(split.train)
    finally:
        split.release()
    return score_table(model, load_scoring(spark, location))


def score_with_best_tree(spark: SparkSession, location: str | None, runs: int = 30) -> DataFrame:
    """Score every row to score with the grid cell of best holdout accuracy (ties: smaller depth, then bins).

    Returns enroll_id, pred and the chosen max_depth, max_bins.
    """
    split = load_split(spark, location)
    try:
        rows = tree_grid(split, runs=runs)
        best = sorted(rows, key=lambda r: (-(r[3] if r[3] is not None else -1.0), r[0], r[1]))[0]
        model = fit_tree(split.train, best[0], best[1])
    finally:
        split.release()
    scored = score_table(model, load_scoring(spark, location))
    return scored.withColumn("max_depth", F.lit(best[0])).withColumn("max_bins", F.lit(best[1]))


def explain_enrollee_scores(spark: SparkSession, location: str | None) -> DataFrame:
    """enroll_id, rank, probability, main_reason for every enrollee to score, the likeliest job seeker first.

    The main reason is the feature that raises the logistic model's score most,
    compared with its mean over the training rows.
    """

    def body(s):
        model = fit_logistic(s.train)
        means = s.train.agg(*[F.avg(filled(c)).alias(c) for c in FEATURES]).first()
        # Of equal contributions the earlier feature counts.
        said = F.array_max(F.array(*[F.struct((F.lit(w) * (filled(c) - F.lit(means[c] or 0.0))).alias("by"), F.lit(-j).alias("place"), F.lit(c).alias("name"))
                                     for j, (c, w) in enumerate(zip(FEATURES, model.weights))]))
        people = load_scoring(spark, location).dropDuplicates([ID])
        scored = people.select(F.col(ID).alias("enroll_id"), model.probability().alias("probability"), said["name"].alias("main_reason"))
        ranked = with_rank(scored, [F.desc("probability"), F.asc("enroll_id")])
        return ranked.select("enroll_id", F.col("rank").cast("long").alias("rank"), "probability", "main_reason")

    return _with_split(spark, location, body)


def predicted_positive_rate_by_city(spark: SparkSession, location: str | None) -> DataFrame:
    """city, rows, positives, rate of the scoring tree's predictions over the table to score.

    The city code is skewed (one city may hold a large share of rows); the
    aggregate is combined map-side, so the hot city costs one partial row per task.
    """
    split = load_split(spark, location)
    try:
        model = _scoring_tree(split)
    finally:
        split.release()
    scored = model.predict(load_scoring(spark, location))
    out = scored.groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("prediction") == 1).alias("positives")
    )
    return out.withColumn("rate", (F.col("positives") / F.col("rows")).cast("double"))


def resume_batch_score(spark: SparkSession, location: str | None, out: str | None = None,
                       stop_after: int | None = None) -> DataFrame:
    """Resumable batch scoring with the saved depth-3, 6-bin tree (see :mod:`enrollsight.plans.scoring`)."""
    return resume_score(spark, location, out or fresh_dir(spark, "resumable_scoring"), stop_after=stop_after)
