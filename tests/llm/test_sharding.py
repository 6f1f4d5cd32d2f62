import collections

import numpy as np
import pytest

from pyspark.sql import functions as F

from enrollsight.llm import sharding
from enrollsight.llm.sharding import permute, shard_documents


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64, 1000, 4097])
def test_permutation_hits_every_number_once(size):
    assert sorted(permute(np.arange(size), size, 5).tolist()) == list(range(size))
    if size > 100:
        assert (permute(np.arange(size), size, 5) != permute(np.arange(size), size, 6)).mean() > 0.9


def test_shards_are_even_and_reproducible(documents):
    rows = [(i, f"text {i % 50}" * (i % 7)) for i in range(333)] + [(None, None), (None, None), (3, "same"), (3, "same"), (900, "é" * 20_000)]
    found = shard_documents(documents(rows, 2), 10).collect()
    whole = documents(rows).collect()
    assert sorted(str(r[:-1]) for r in found) == sorted(str(r[:]) for r in whole)
    slots = collections.defaultdict(list)
    for r in found:
        slots[r.place.shard].append(r.place.slot)
    assert len(slots) == 10 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = shard_documents(documents(rows[::-1], 7), 10).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_fewer_rows_than_shards_and_none(documents):
    assert {r.place.slot for r in shard_documents(documents([(1, "a"), (2, "b")]), 40).collect()} == {0}
    assert shard_documents(documents([(1, "a")]).filter("false"), 40).count() == 0


def test_keeps_columns_of_any_name(documents, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_IN_BUCKET", 4)
    df = documents([(k, "x" * k) for k in range(30)]).withColumns({c: F.lit(c) for c in ("shard", "slot", "a.b", "row", "bucket", "row_number")})
    found = shard_documents(df, 4)
    assert found.columns == [*df.columns, "place"]
    rows = found.collect()
    assert {r[df.columns.index("shard")] for r in rows} == {"shard"} and {r["a.b"] for r in rows} == {"a.b"}
    assert sorted((r.place.slot * 4 + r.place.shard) for r in rows) == list(range(30))
    with pytest.raises(ValueError, match="place"):
        shard_documents(found, 4)
    assert shard_documents(found, 4, into="again").columns == [*found.columns, "again"]
