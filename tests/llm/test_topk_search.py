import math
import random

import pytest
from pyspark.sql import functions as F

from enrollsight.llm import topk_search


@pytest.mark.parametrize("block", [6, 1 << 15])
def test_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(topk_search, "TILE", 4)
    monkeypatch.setattr(topk_search, "BLOCK", block)
    rng = random.Random(4)
    rows = [(i, [rng.randint(-3, 3) / 16 for _ in range(6)]) for i in range(150)]
    rows += [(5, rows[5][1]), (150, None), (151, [0.1, None, 0.1, 0.1, 0.1, 0.1]), (152, [float("nan")] * 6), (153, [float("inf")] * 6),
             (None, rows[0][1]), (160, [0.5, 0.5]), (161, [0.25, -1.0]), (162, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumns({"score": F.lit("x"), "id": F.lit(0)}).repartition(4)
    usable = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    wanted = set()
    for q in {i: v for i, v in usable if i % 10 == 0}.items():
        scored = sorted((-sum(a * b for a, b in zip(q[1], v)), i) for i, v in usable if i != q[0] and len(v) == len(q[1]))
        wanted |= {(q[0], r + 1, i, -s) for r, (s, i) in enumerate(scored[:7])}
    found = topk_search.top_matches(topk_search.scaled_vectors(df, "vec_id", "embedding"), F.col("id") % 10 == 0, k=7)
    assert set(map(tuple, found.collect())) == wanted


def test_large_components_stay_exact_and_empty_tables_give_nothing(spark):
    big = 2 ** 29 + 1
    df = spark.createDataFrame([(0, [big, big]), (1, [big, big - 1]), (2, [1, 0])], "id long, vector array<long>")
    found = topk_search.top_matches(df, F.col("id") == 0, k=1).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, big * big + big * (big - 1))]
    assert topk_search.top_matches(df.filter("false"), F.lit(True)).count() == 0
