"""Telling segments and association rules against counting every combination."""

import collections
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from enrollsight.operators.segments import _lower_bound, telling_segments
from enrollsight.plans import enrollee_jobs
from enrollsight.schema import CODED_FEATURES

from .conftest import data_dir


def segments_by_counting(rows, names, most, min_share, z):
    """``rows`` are (attribute values, is hit); returns conditions -> (rows, hits)."""
    told = [([f"{n} missing" if v is None else f"{n}={v:g}" for n, v in zip(names, values)], hit) for values, hit in rows]
    counts = collections.defaultdict(lambda: [0, 0])
    for conditions, hit in told:
        for k in range(most + 1):
            for s in itertools.combinations(conditions, k):
                counts[s][0] += 1
                counts[s][1] += hit
    n_all, hits_all = counts[()]
    found = {}
    for s, (n, hits) in counts.items():
        p = hits / n
        low = (p + z * z / (2 * n) - z * math.sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
        wider = [counts[w] for k in range(len(s)) for w in itertools.combinations(s, k)]
        if s and n >= min_share * n_all and low > hits_all / n_all and all(hits * m > h * n for m, h in wider):
            found[s] = n, hits
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_segments_match_counting_all_sets(spark, folder):
    table = spark.read.parquet(f"{data_dir(folder)}/aug_train.parquet")
    people = {r[0]: r for r in table.select("enrollee__id", "target", *CODED_FEATURES).collect()}.values()
    wanted = segments_by_counting([(r[2:], r.target == 1) for r in people], CODED_FEATURES, 2, 0.02, 3.0)
    found = enrollee_jobs.job_seeker_segments(spark, data_dir(folder), max_attributes=2).collect()
    assert {tuple(r.conditions): (r.enrollees, r.job_seekers) for r in found} == wanted and len(found) == len(wanted)


def test_segments_find_a_planted_pair_and_nothing_in_odd_tables(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(3000):
        a, b, c = rng.choice([0.0, 1.0, None]), rng.choice([0.0, 1.0]), rng.choice([0.5, 1.0])
        rows.append((a, b, c, rng.random() < (0.9 if a is None and b == 1 else 0.1)))
    df = spark.createDataFrame(rows, "a double, b double, c double, hit boolean")
    find = lambda df: {tuple(r.conditions): r for r in telling_segments(df, ["a", "b", "c"], F.col("hit"), 3, 0.05, 3.0).collect()}
    found = find(df)
    wanted = segments_by_counting([(r[:3], r[3]) for r in rows], "abc", 3, 0.05, 3.0)
    assert {s: (r.rows, r.hits) for s, r in found.items()} == wanted
    pair = found["a missing", "b=1"]
    assert pair.rate == pair.hits / pair.rows > 0.85 and pair.lift == pytest.approx(pair.rate * len(rows) / sum(r[3] for r in rows))
    assert not find(df.limit(0)) and not find(df.withColumn("hit", F.lit(False))) and not find(df.withColumn("hit", F.lit(None).cast("boolean")))


def test_lower_bound_of_very_many_rows(spark):
    found = spark.range(1).select(_lower_bound(F.col("id") + 2 ** 40, F.col("id") + 2 ** 42, 3.0)).first()[0]
    assert 0.2499 < found < 0.25
