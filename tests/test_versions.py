"""Tables replaced as a whole, and scoring that survives a stop at any point."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from enrollsight.plans import scoring
from enrollsight.sources.versions import read_current, replace_table

from .conftest import data_dir


def test_a_broken_write_leaves_the_table_before_it(spark, scratch):
    path = f"{scratch}/table"
    replace_table(spark.range(5), path)
    broken = spark.range(9).repartition(3).withColumn("id", F.when(F.col("id") == 8, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="stopped"):
        replace_table(broken, path)
    assert read_current(spark, path).count() == 5
    assert replace_table(read_current(spark, path).filter("id < 3"), path).count() == 3
    assert read_current(spark, path).count() == 3


def test_scoring_survives_stops_and_new_files(spark, scratch, monkeypatch):
    table = pq.read_table(f"{data_dir('odd')}/aug_test.parquet")
    os.makedirs(f"{scratch}/aug_test.parquet")
    os.symlink(f"{data_dir('odd')}/aug_train.parquet", f"{scratch}/aug_train.parquet")
    third = table.num_rows // 3
    parts = {"b": table.slice(0, third), "c": table.slice(third, third), "a": table.slice(2 * third)}
    for name in "bc":
        pq.write_table(parts[name], f"{scratch}/aug_test.parquet/{name}.parquet")
    out = f"{scratch}/scores"

    real = scoring.record

    def stops(*_):
        raise KeyboardInterrupt("stopped before anything was recorded")

    monkeypatch.setattr(scoring, "record", stops)
    with pytest.raises(KeyboardInterrupt):  # the model is saved, but not recorded
        scoring.resume_score(spark, scratch, out)
    monkeypatch.setattr(scoring, "record", real)
    assert scoring.resume_score(spark, scratch, out, files_per_piece=1, stop_after=1).count() == third
    monkeypatch.setattr(scoring, "record", stops)
    with pytest.raises(KeyboardInterrupt):  # a piece is written, but not recorded
        scoring.resume_score(spark, scratch, out, files_per_piece=1)
    monkeypatch.setattr(scoring, "record", real)
    pq.write_table(parts["a"], f"{scratch}/aug_test.parquet/a.parquet")
    found = scoring.resume_score(spark, scratch, out).collect()
    assert sorted(r.enroll_id for r in found) == sorted(table.column("enrollee__id").to_pylist())
