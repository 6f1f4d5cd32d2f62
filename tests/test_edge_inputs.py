"""Tables with one class, constant features, hot films and unusual titles."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from enrollsight.operators.linear import fit_logistic
from enrollsight.operators.ratings import title_year
from enrollsight.plans import enrollee_jobs, enrollees, rating_jobs
from enrollsight.schema import FEATURES

from .conftest import data_dir


@pytest.mark.parametrize("target", [0.0, 1.0])
def test_one_class_gives_no_roc_area(spark, scratch, target):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/aug_train.parquet").withColumn("target", F.lit(target))
    rows.write.parquet(f"{scratch}/aug_train.parquet")
    compared = enrollee_jobs.compare_models(spark, scratch).collect()
    assert len(compared) == 4 and all(r.auc_hard is None for r in compared)
    repeated = enrollee_jobs.repeated_tree_evaluation(spark, scratch).first()
    assert repeated.runs == 10 and repeated.mean_auc_hard is None and repeated.mean_accuracy == 1.0


def test_logistic_weight_of_a_constant_feature(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(800, len(FEATURES)))
    x[:, 4] = 2.0
    y = (rng.random(800) < 1 / (1 + np.exp(-(x[:, 0] - x[:, 1] + 1.5)))).astype(float)
    w = np.zeros(len(FEATURES))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (p - y))
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], [*FEATURES, "target"])
    assert np.allclose(fit_logistic(df).weights, w, atol=1e-5)


def test_rater_estimates_are_close_for_every_film(spark):
    found = rating_jobs.approx_distinct_raters_per_movie(spark, data_dir("sf0.1"))
    exact = spark.read.parquet(f"{data_dir('sf0.1')}/ratings.parquet").groupBy("movieId").agg(F.count_distinct("userId").alias("exact"))
    assert found.join(exact, "movieId").filter("abs(raters - exact) > 0.1 * exact").count() == 0


def test_titles_with_line_breaks_and_wide_spaces(spark):
    titles = ["One\nTwo (1999)", " Three　(2001)　", "No year (19)", None]
    movies = spark.createDataFrame([(i, t, "Drama") for i, t in enumerate(titles)], "movieId long, title string, genres string")
    found = {r.movieId: (r.clean_title, r.release_year) for r in title_year(movies).collect()}
    assert found == {0: ("One\nTwo", 1999), 1: ("Three", 2001), 2: ("No year (19)", None), 3: (None, None)}
