import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

from enrollsight.llm import embedding_dedup
from enrollsight.llm.embedding_dedup import cell_sets, close_pairs, collisions_needed, near_duplicate_vectors

LIMIT = 0.9


def clustered(rng, groups, members, width=24, spread=0.25):
    """Vectors around some centres; close ones are found among those of one centre."""
    centres = rng.standard_normal((groups, width))
    return np.concatenate([c + spread * rng.standard_normal((members, width)) for c in centres])


def slow_links(rows):
    """Rows linked to each row, by comparing everything with everything."""
    usable = lambda v: v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)
    unit = lambda v: (w := np.array(v) / np.abs(v).max()) / np.linalg.norm(w)
    close = lambda v, w: len(v) == len(w) and (v == w or unit(v) @ unit(w) >= LIMIT)
    return [[j for j, (_, w) in enumerate(rows) if i != j and usable(v) and usable(w) and close(v, w)] for i, (_, v) in enumerate(rows)]


def slow_result(rows):
    links = slow_links(rows)
    out = []
    for i, (own, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = [j for j in links[todo.pop()] if j not in seen]
            seen |= set(new)
            todo += new
        ids = [rows[j][0] for j in seen if rows[j][0] is not None]
        out.append((own, len(links[i]), min(ids, default=None), own == min(ids, default=None)))
    return collections.Counter(out)


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 1, "x") for i, v in rows],
                                 "vec_id long, embedding array<double>, vector int, node string").repartition(3)


def test_matches_brute_force_with_odd_rows(spark):
    rng = np.random.default_rng(3)
    vectors = clustered(rng, 12, 12).tolist()
    rows = list(enumerate(vectors, 10))[::-1]
    rows += [(1, vectors[5]), (2, vectors[5]), (2, vectors[5]), (None, vectors[6]), (None, [5.0] * 24), (3, None), (4, []), (5, [0.0] * 24), (6, [0.0, -0.0]), (7, [1.0, float("nan")]),
             (8, [1.0, None]), (9, [float("inf"), 1.0]), (500, [1.0, 2.0]), (501, [2.0, 4.0]), (502, [1e-200, 0.0]), (503, [-1.0, -2.0])]
    found = near_duplicate_vectors(table(spark, rows).withColumn("size", F.lit(0)), "vec_id", "embedding", LIMIT)
    assert collections.Counter(map(tuple, found.collect())) == slow_result(rows)
    assert near_duplicate_vectors(table(spark, rows).filter("false"), "vec_id", "embedding").count() == 0


def test_many_cells_and_slices_count_every_pair_once(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = list(enumerate(np.concatenate([clustered(rng, 30, 6, spread=0.1), clustered(rng, 1, 150, spread=0.1), rng.standard_normal((150, 24))]).tolist()))
    monkeypatch.setattr(embedding_dedup, "CELL", 40)
    monkeypatch.setattr(embedding_dedup, "MISSED_BY_CELLS", 1e-7)
    found = near_duplicate_vectors(table(spark, rows), "vec_id", "embedding", LIMIT)
    assert collections.Counter(map(tuple, found.collect())) == slow_result(rows)


@pytest.mark.parametrize("same", [True, False])
def test_recall_just_at_the_limit(same):
    rng = np.random.default_rng(8)
    base = rng.standard_normal((1500, 32))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    other = rng.standard_normal(base.shape)
    other -= (other * base).sum(axis=1, keepdims=True) * base
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    near = 0.9005 * base + np.sqrt(1 - 0.9005 ** 2) * other
    a, b = close_pairs(np.concatenate([base, near]), np.concatenate([base, near]), LIMIT, True) if same else close_pairs(base, near, LIMIT)
    assert len(a) >= 0.99 * len(base) and len(set(zip(a.tolist(), b.tolist()))) == len(a)
    assert np.all(b - a == 1500) if same else np.all(a == b)


def test_sets_of_cells_grow_slowly():
    assert cell_sets(100, LIMIT) == (0, 1)
    cuts, sets = cell_sets(10 ** 9, LIMIT)
    assert 16 <= cuts <= 20 and sets < 150
    assert 12 <= collisions_needed() <= 17
