"""Spells, duplicate titles, privacy and explained scores against plain computations."""

import collections
import itertools
import math
import random

import pytest

from enrollsight.operators import history
from enrollsight.operators.linear import fit_logistic
from enrollsight.operators.titles import near_names
from enrollsight.plans import catalogue_jobs, enrollee_jobs, privacy_jobs
from enrollsight.schema import CODED_FEATURES, FEATURES

from .conftest import data_dir


def rows_of(df):
    return sorted(map(str, df.collect()))


def random_ratings(spark):
    rng = random.Random(5)
    rows = {(rng.choice([1, 1, 1, rng.randrange(2, 40)]), rng.choice([1, 1, rng.randrange(2, 30)]), rng.randint(1, 10) / 2, rng.randrange(500) * 43_200) for _ in range(900)}
    return sorted(rows), spark.createDataFrame(sorted(rows), "userId long, movieId long, rating double, s long").selectExpr("userId", "movieId", "rating", "timestamp_seconds(s) rated_at")


@pytest.mark.parametrize("share", [0.0, 0.05, 1.1])
def test_histories_read_whole_or_in_parts_are_equal(spark, monkeypatch, share):
    monkeypatch.setattr(history, "FREQUENT_SHARE", share)
    rows, ratings = random_ratings(spark)
    frequent = {key: history.frequent_keys(ratings, key) for key in ("movieId", "userId")}
    assert (frequent["userId"].count() == 0) == (share > 1)

    def before(row, k):
        stars = [r[2] for r in rows if r[k] == row[k] and r[3] < row[3]]
        return len(stars), pytest.approx(sum(stars) / len(stars)) if stars else None

    found = history.with_past(ratings, frequent).selectExpr("userId", "movieId", "rating", "unix_seconds(rated_at)", "struct(film_ratings_before, film_mean_before)", "struct(user_ratings_before, user_mean_before)")
    found = {tuple(r[:4]): (tuple(r[4]), tuple(r[5])) for r in found.collect()}
    assert found == {r: (before(r, 1), before(r, 0)) for r in rows}
    gap, wanted = 3 * 86_400, []
    for user, own in itertools.groupby(sorted(rows, key=lambda r: (r[0], r[3])), key=lambda r: r[0]):
        spell = []
        for r in [*own, (user, 0, 0, math.inf)]:
            if spell and r[3] - spell[-1][3] > gap:
                wanted.append((user, spell[0][3], spell[-1][3], len(spell), len({x[1] for x in spell})))
                spell = []
            spell.append(r)
    spells = history.activity_spells(ratings, gap * 10 ** 6, frequent["userId"])
    assert sorted(map(tuple, spells.selectExpr("userId", "unix_seconds(started_at)", "unix_seconds(ended_at)", "n_ratings", "n_movies").collect())) == sorted(wanted)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_near_names_match_comparing_all(spark):
    rng = random.Random(2)
    names = set()
    for _ in range(25):
        base = "".join(rng.choice("abcé 日") for _ in range(rng.choice([3, 9, 10, 11, 19, 20, 21, 35, 60])))
        for _ in range(6):
            text = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 10)):
                at = rng.randrange(len(text))
                text[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "yz"])
            names.add((rng.choice([None, 1999, 2000]), "".join(text)))
    rows = [(i, year, name) for i, (year, name) in enumerate(sorted(names, key=str))]
    found = {tuple(sorted(r)) for r in near_names(spark.createDataFrame(rows, "id long, year int, name string")).collect()}
    assert found == {(i, j) for (i, y, a), (j, z, b) in itertools.combinations(rows, 2) if y == z and 10 * edits(a, b) <= max(len(a), len(b))}


def test_pieces_of_names_are_never_sent_whole_to_every_executor(spark, capsys):
    near_names(spark.createDataFrame([(1, 1999, "a long enough name")], "id long, year int, name string")).explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "Broadcast" not in plan


def test_duplicate_films_form_groups(spark, scratch):
    titles = {9: " The Long Goodbye Again (1999)", 4: "the long goodbye again  (1999) ", 7: "The Long Goodbye Agaim (1999)", 8: "The Long Goodbye Again (2000)", 1: "Up", 2: "UP ", 3: "Us", 5: "", 6: " "}
    spark.createDataFrame([(i, t, "x") for i, t in titles.items()], "movieId long, title string, genres string").write.parquet(f"{scratch}/movies.parquet")
    found = {tuple(r) for r in catalogue_jobs.duplicate_films(spark, scratch).collect()}
    assert found == {(9, 4, 3), (4, 4, 3), (7, 4, 3), (1, 1, 2), (2, 1, 2), (5, 5, 2), (6, 5, 2)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reidentification_counts(spark, folder):
    people = {r[0]: r for r in spark.read.parquet(f"{data_dir(folder)}/aug_train.parquet").select("enrollee__id", *CODED_FEATURES).collect()}.values()
    wanted = set()
    for names in itertools.chain.from_iterable(itertools.combinations(CODED_FEATURES, k) for k in (1, 2)):
        sizes = collections.Counter(tuple(r[c] for c in names) for r in people)
        wanted.add((",".join(names), len(sizes), sum(n == 1 for n in sizes.values())))
    assert {tuple(r) for r in privacy_jobs.reidentification_risk(spark, data_dir(folder), 2).collect()} == wanted


def test_explained_scores(spark):
    location = data_dir("sf0.001")
    found = enrollee_jobs.explain_enrollee_scores(spark, location).collect()
    split = enrollee_jobs.split_frame(enrollee_jobs.load_training(spark, location), persist=False)
    weights, train = fit_logistic(split.train).weights, split.train.select(*FEATURES).collect()
    means = [sum(r[j] or 0.0 for r in train) / len(train) for j in range(len(FEATURES))]
    wanted = {}
    for r in spark.read.parquet(f"{location}/aug_test.parquet").collect():
        x = [r[c] or 0.0 for c in FEATURES]
        by = [w * (v - m) for w, v, m in zip(weights, x, means)]
        wanted[r["enrollee__id"]] = 1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x)))), FEATURES[by.index(max(by))]
    ordered = sorted(found, key=lambda r: r["rank"])
    assert [r["rank"] for r in ordered] == list(range(1, len(wanted) + 1))
    assert [r.enroll_id for r in ordered] == [r.enroll_id for r in sorted(found, key=lambda r: (-r.probability, r.enroll_id))]
    assert all(r.probability == pytest.approx(wanted[r.enroll_id][0], abs=1e-9) and r.main_reason == wanted[r.enroll_id][1] for r in found)


def test_errors_by_gender_cover_the_holdout(spark):
    location = data_dir("odd")
    found = enrollee_jobs.holdout_errors_by_gender(spark, location).collect()
    holdout = enrollee_jobs.train_holdout_split(spark, location).filter("NOT is_train")
    assert sum(r.rows for r in found) == holdout.count() and sum(r.positives for r in found) == holdout.filter("target = 1").count()
    assert None in {r.gender for r in found} and len({r.gender for r in found}) == len(found)
    assert all(r.true_positives <= r.positives and r.false_positives <= r.rows - r.positives for r in found)


def test_encodings(spark):
    found = {r.encoding: r for r in enrollee_jobs.compare_feature_encodings(spark, data_dir("sf0.001")).collect()}
    holdout = enrollee_jobs.predict_holdout_logistic(spark, data_dir("sf0.001")).collect()
    loss = -sum(math.log(r.probability if r.label == 1 else 1 - r.probability) for r in holdout) / len(holdout)
    assert found["quantity"].n_inputs == 12 and found["quantity"].log_loss == pytest.approx(loss, abs=1e-6)
    train = enrollee_jobs.split_frame(enrollee_jobs.load_training(spark, data_dir("sf0.001")), persist=False).train
    assert found["category"].n_inputs == 2 + sum(train.select(c).distinct().count() for c in CODED_FEATURES)
    assert found["category"].n_holdout == len(holdout) and 0 < found["category"].auc < 1


def test_no_training_rows_give_an_empty_roc_curve(spark, scratch):
    enrollee_jobs.load_training(spark, data_dir("sf0.001")).limit(0).write.parquet(f"{scratch}/aug_train.parquet")
    assert enrollee_jobs.logistic_roc_curve(spark, scratch).count() == 0
    assert enrollee_jobs.holdout_auc_score_logistic(spark, scratch).first()["auc_score"] is None
    assert [r.weight for r in enrollee_jobs.train_logistic(spark, scratch).collect()] == [0.0] * 12
