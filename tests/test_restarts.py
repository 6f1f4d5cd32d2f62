"""Streaming jobs and resumable scoring: stopped and restarted runs end with whole, exact results."""

import os

import pyarrow.parquet as pq
import pytest

from enrollsight.plans import enrollee_jobs
from enrollsight.plans.scoring import resume_score, scoring_model
from enrollsight.plans.enrollees import score_table
from enrollsight.sources.tables import load_scoring
from enrollsight.streaming import scoring_streams

from .compare import assert_same_rows
from .conftest import data_dir


def split_table(src: str, dst_folder: str, pieces: int, first: int | None = None) -> None:
    """Copy a Parquet table into ``pieces`` files in stored order; only the first ``first`` if given."""
    table = pq.read_table(src)
    n = table.num_rows
    bounds = [round(i * n / pieces) for i in range(pieces + 1)]
    os.makedirs(dst_folder, exist_ok=True)
    for i in range(pieces if first is None else first):
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), f"{dst_folder}/part-{i:03d}.parquet")


@pytest.fixture()
def ratings_in_pieces(scratch):
    src = f"{data_dir('odd')}/ratings.parquet"
    split_table(src, f"{scratch}/ratings.parquet", 4, first=2)
    return scratch, src


def test_resumable_scoring_writes_each_row_once(spark, scratch):
    location = scratch
    split_table(f"{data_dir('odd')}/aug_test.parquet", f"{location}/aug_test.parquet", 3)
    split_table(f"{data_dir('odd')}/aug_train.parquet", f"{location}/aug_train.parquet", 1)
    out = f"{scratch}/scores"
    first = resume_score(spark, location, out, files_per_piece=1, stop_after=1).collect()
    assert 0 < len(first) < spark.read.parquet(f"{location}/aug_test.parquet").count()
    final = resume_score(spark, location, out).collect()
    ids = sorted(r.enrollee__id for r in spark.read.parquet(f"{location}/aug_test.parquet").collect())
    assert sorted(r.enroll_id for r in final) == ids
    model = scoring_model(spark, location, f"{out}/model")
    expected = score_table(model, load_scoring(spark, location)).collect()
    assert_same_rows(final, expected)
    again = resume_score(spark, location, out).collect()
    assert_same_rows(again, final)


def test_streaming_scoring_equals_batch_scoring(spark, scratch):
    location = scratch
    split_table(f"{data_dir('odd')}/aug_test.parquet", f"{location}/aug_test.parquet", 3)
    split_table(f"{data_dir('odd')}/aug_train.parquet", f"{location}/aug_train.parquet", 1)
    out = f"{scratch}/stream_scores"
    got = scoring_streams.streaming_score_enrollees(spark, location, out=out, files_per_trigger=1)
    model = scoring_model(spark, location, f"{out}/model")
    expected = score_table(model, load_scoring(spark, location))
    assert_same_rows(got.collect(), expected.collect())
    rerun = scoring_streams.streaming_score_enrollees(spark, location, out=out, files_per_trigger=1)
    assert rerun.count() == expected.count()


def test_batch_scoring_round_trip(spark):
    rows = enrollee_jobs.predictions_csv_round_trip(spark, data_dir("odd")).collect()
    ids = sorted(r.enrollee__id for r in spark.read.parquet(f"{data_dir('odd')}/aug_test.parquet").collect())
    assert sorted(r.enroll_id for r in rows) == ids
    assert {r.pred for r in rows} <= {0.0, 1.0}
