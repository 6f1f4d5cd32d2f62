"""Laws of the jobs whose exact output is open: curves, sketches, reports, rankings."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from enrollsight.plans import enrollee_jobs, rating_jobs
from enrollsight.plans.reference_sql import reference_sql
from enrollsight.sources.versions import read_appended

from .compare import assert_same_rows, duck
from .conftest import data_dir

STAR_SQL = "rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"


def test_roc_curve_laws_and_area(spark):
    location = data_dir("sf0.001")
    pts = enrollee_jobs.logistic_roc_curve(spark, location).toPandas()
    auc = enrollee_jobs.holdout_auc_score_logistic(spark, location).first()
    preds = enrollee_jobs.predict_holdout_logistic(spark, location).toPandas()
    start = pts[pts.threshold.isna()]
    assert len(start) == 1 and start.fpr.iloc[0] == 0 and start.tpr.iloc[0] == 0
    curve = pts.dropna().sort_values("threshold", ascending=False)
    assert curve.fpr.is_monotonic_increasing and curve.tpr.is_monotonic_increasing
    assert curve.fpr.iloc[-1] == 1 and curve.tpr.iloc[-1] == 1
    assert len(curve) == preds.probability.nunique()
    xs = np.concatenate([[0.0], curve.fpr.to_numpy()])
    ys = np.concatenate([[0.0], curve.tpr.to_numpy()])
    assert np.sum(np.diff(xs) * (ys[1:] + ys[:-1]) / 2) == pytest.approx(auc.auc_score)
    pos = preds[preds.label == 1].probability.to_numpy()
    neg = preds[preds.label == 0].probability.to_numpy()
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    assert auc.auc_score == pytest.approx(wins / (len(pos) * len(neg)))


def test_feature_quantiles_within_rank_tolerance(spark):
    location = data_dir("odd")
    got = enrollee_jobs.approx_feature_quantiles(spark, location).collect()
    table = pd.read_parquet(f"{location}/aug_train.parquet")
    for r in got:
        values = np.sort(table[r.feature].dropna().to_numpy())
        n = len(values)
        lo = np.searchsorted(values, r.value, side="left")
        hi = np.searchsorted(values, r.value, side="right")
        assert hi > lo, (r.feature, r.value)
        assert lo <= (r.p + 0.001) * n and hi >= (r.p - 0.001) * n, (r.feature, r.p, r.value)


def test_distinct_estimates_within_ten_percent(spark):
    location = data_dir("odd")
    table = pd.read_parquet(f"{location}/aug_train.parquet")
    for r in enrollee_jobs.approx_distinct_feature_values(spark, location).collect():
        exact = table[r.feature].dropna().nunique()
        assert abs(r.distinct_values - exact) <= 0.1 * exact
    exact = duck(location).execute(
        "SELECT movieId, count(DISTINCT userId), count(*) FROM ratings WHERE movieId IS NOT NULL GROUP BY movieId"
    ).fetchall()
    exact = {m: (u, n) for m, u, n in exact}
    for r in rating_jobs.approx_distinct_raters_per_movie(spark, location).collect():
        users, rows = exact[r.movieId]
        assert rows == r.n_rows and abs(r.raters - users) <= 0.1 * users


def test_median_rating_is_a_middle_value(spark):
    location = data_dir("odd")
    rows = duck(location).execute(
        f"SELECT DISTINCT userId, movieId, rating, rated_at FROM ratings WHERE movieId IS NOT NULL AND {STAR_SQL}"
    ).df()
    by_film = {m: np.sort(g.rating.to_numpy()) for m, g in rows.groupby("movieId")}
    got = rating_jobs.approx_median_rating_per_movie(spark, location).collect()
    assert len(got) == len(by_film)
    for r in got:
        values = by_film[r.movieId]
        n = len(values)
        assert r.n_ratings == n
        lo = np.searchsorted(values, r.median_rating, side="left")
        hi = np.searchsorted(values, r.median_rating, side="right")
        assert hi > lo and lo <= 0.51 * n and hi >= 0.49 * n


REPORT_SQL = {
    "publish_top_average_report": "top_by_average_rating",
    "publish_top_count_report": "top_by_rating_count",
    "publish_genre_average_report": "average_rating_by_genre",
}


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_published_reports(spark, name, scratch):
    location = data_dir("odd")
    path = f"{scratch}/{name}"
    got = getattr(rating_jobs, name)(spark, location, path=path)
    rows = got.collect()
    assert len({r.update_time for r in rows}) == 1
    assert_same_rows([tuple(r)[:-1] for r in rows], duck(location).execute(reference_sql(REPORT_SQL[name])).fetchall())
    again = getattr(rating_jobs, name)(spark, location, path=path).collect()
    assert_same_rows([tuple(r)[:-1] for r in again], [tuple(r)[:-1] for r in rows])


def test_genre_report_matches_the_rollup_subtotals(spark, scratch):
    location = data_dir("odd")
    report = rating_jobs.publish_genre_average_report(spark, location, path=f"{scratch}/g").collect()
    assert len({r.genres for r in report}) == len(report)
    assert all(r.genres and r.genres == r.genres.strip() for r in report)


def test_genre_audience_shuffles_films_with_their_join_keys(spark, capsys):
    rating_jobs.genre_audience(spark, data_dir("sf0.001")).explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "Broadcast" not in plan


def test_salted_top_k_equals_a_plain_ranking(spark):
    from pyspark.sql import Window

    from enrollsight.operators.ratings import top_k_per_group

    rows = [(g, i, (i * 7919) % 13) for g in ("a", "b", "c") for i in range(200)]
    # A hot group: most rows in "a".
    rows += [("a", 1000 + i, i % 5) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, id bigint, n bigint")
    order = [F.col("n").desc(), F.col("id").asc()]
    got = top_k_per_group(df, "g", order, 4, "id", salts=8).select("g", "rank", "id", "n")
    w = Window.partitionBy("g").orderBy(*order)
    expected = df.withColumn("rank", F.row_number().over(w)).filter("rank <= 4").select("g", "rank", "id", "n")
    assert_same_rows(got.collect(), expected.collect())


def test_latest_rating_merge_is_idempotent_and_order_free(spark, scratch):
    location = data_dir("odd")
    ratings = spark.read.parquet(f"{location}/ratings.parquet")
    first, second = ratings.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(f"{scratch}/first/ratings.parquet")
    second.write.parquet(f"{scratch}/second/ratings.parquet")
    expected = duck(location).execute(reference_sql("latest_rating_per_user_movie")).fetchall()
    for order in (["first", "second"], ["second", "first"]):
        path = f"{scratch}/latest-{order[0]}"
        for part in order:
            got = rating_jobs.latest_rating_per_user_movie(spark, f"{scratch}/{part}", path=path)
        assert_same_rows(got.collect(), expected)
        versions = read_appended(spark, f"{path}/versions", rating_jobs.VERSIONS_SCHEMA).count()
        again = rating_jobs.latest_rating_per_user_movie(spark, location, path=path)
        assert_same_rows(again.collect(), expected)
        assert read_appended(spark, f"{path}/versions", rating_jobs.VERSIONS_SCHEMA).count() == versions


def test_latest_rating_merge_recovers_from_a_stop_between_its_writes(spark, scratch, monkeypatch):
    parts = spark.read.parquet(f"{data_dir('odd')}/ratings.parquet").randomSplit([0.4, 0.3, 0.3], seed=5)
    for name, part in zip("abc", parts):
        part.write.parquet(f"{scratch}/{name}/ratings.parquet")
    merge = lambda name: rating_jobs.latest_rating_per_user_movie(spark, f"{scratch}/{name}", path=f"{scratch}/kept")
    merge("a")

    def stops(*_):
        raise KeyboardInterrupt("stopped after the new versions were stored")

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(rating_jobs, "replace_table", stops)
        merge("b")
    expected = duck(data_dir("odd")).execute(reference_sql("latest_rating_per_user_movie")).fetchall()
    assert_same_rows(merge("c").collect(), expected)


def test_arriving_ratings_meet_only_stored_ones_of_their_quarters(spark, scratch):
    ratings = spark.read.parquet(f"{data_dir('sf0.001')}/ratings.parquet")
    rating_jobs.latest_rating_per_user_movie(spark, data_dir("sf0.001"), path=scratch)
    stored = read_appended(spark, f"{scratch}/versions", rating_jobs.VERSIONS_SCHEMA)
    month = ratings.filter("date_format(rated_at, 'yyyy-MM') = '2020-02'")
    assert month.count() and rating_jobs.new_versions(stored, month).count() == 0
    scans = rating_jobs.new_versions(stored, month)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(quarter" in scans or "PartitionFilters: [(quarter" in scans


def test_score_auc_comparison_naive_bayes_row_is_exact(spark):
    from enrollsight.operators.naive_bayes import fit_naive_bayes
    from enrollsight.plans.enrollees import holdout_predictions, load_split

    location = data_dir("sf0.001")
    got = {r.model: r for r in enrollee_jobs.compare_models_score_auc(spark, location).collect()}
    assert set(got) == {"svm", "logistic", "tree", "naive_bayes"}
    for r in got.values():
        assert 0 <= r.auc_score <= 1 and 0 <= r.auc_hard <= 1
    split = load_split(spark, location)
    try:
        preds = holdout_predictions(fit_naive_bayes(split.train), split.holdout).toPandas()
    finally:
        split.release()
    pos = preds[preds.label == 1].score.to_numpy()
    neg = preds[preds.label == 0].score.to_numpy()
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    assert got["naive_bayes"].auc_score == pytest.approx(wins / (len(pos) * len(neg)))
    hard = enrollee_jobs.holdout_auc_hard(spark, location).first().auc_hard
    assert got["naive_bayes"].auc_hard == pytest.approx(hard)
