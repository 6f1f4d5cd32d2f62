"""Nearly equal names, found by the pieces that they must share.

If two names differ by a few edits only, and one is cut into more pieces than
that, one piece stands unchanged in the other name, near its old place.  Pieces
are the keys of a join; only names that share one are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of the longer name for each edit allowed.
PER_EDIT = 10
#: Names that are cut before their pieces are passed on.
NAMES_AT_ONCE = 256
KEY_TYPES = {"id": pa.int64(), "year": pa.int32(), "name": pa.string(), "length": pa.int32(), "piece": pa.int32(), "characters": pa.string(), "is_own": pa.bool_()}


def _cuts(length: int) -> list[tuple[int, int]]:
    """Start and end of the pieces of a name, one more than the edits to any longer name that may match it."""
    longest = length
    while longest + 1 - (longest + 1) // PER_EDIT <= length:
        longest += 1
    pieces = longest // PER_EDIT + 1
    return [(length * k // pieces, length * (k + 1) // pieces) for k in range(pieces)]


def piece_keys(name: str) -> Iterator[tuple[int, int, str, bool]]:
    """``length, piece, characters, is_own``: the pieces of a name, and those that a shorter or equally long match could have."""
    length = len(name)
    for k, (start, end) in enumerate(_cuts(length)):
        yield length, k, name[start:end], True
    edits = length // PER_EDIT
    for other in range(length - edits, length + 1):
        cuts = _cuts(other)
        # Of the pieces that stand unchanged, one has at most k edits before it and at most
        # as many after it as there are pieces; edits move it by no more than that.
        for k, (start, end) in enumerate(cuts):
            before, after, moved = min(k, edits), min(len(cuts) - 1 - k, edits), length - other
            for at in range(max(0, start - before, start + moved - after), min(length - (end - start), start + before, start + moved + after) + 1):
                yield other, k, name[at:at + end - start], False


def near_names(names: DataFrame) -> DataFrame:
    """Links ``a, b`` between rows of ``names(id, year, name)`` whose years agree and whose names nearly do.

    At most one edit for every ten characters of the longer name; missing years
    are equal.  Names shorter than that match nothing but themselves, so equal
    names should be one row already.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), NAMES_AT_ONCE):
                rows = zip(*(batch.column(c)[start:start + NAMES_AT_ONCE].to_pylist() for c in ("id", "year", "name")))
                keys = [(i, year, name, *key) for i, year, name in rows for key in dict.fromkeys(piece_keys(name))]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*keys), KEY_TYPES.values())], list(KEY_TYPES))

    long_enough = names.filter(F.length("name") >= PER_EDIT - 1).withColumn("year", F.coalesce("year", F.lit(-1))).select("id", "year", "name")
    # A small table of names has many pieces: all cores cut them, and the join never sends one side to every executor.
    long_enough = long_enough.repartition(names.sparkSession.sparkContext.defaultParallelism)
    keys = long_enough.mapInArrow(cut, "id long, year int, name string, length int, piece int, characters string, is_own boolean")
    key = ["year", "length", "piece", "characters"]
    own = keys.filter("is_own").select(*key, F.col("id").alias("a"), F.col("name").alias("shorter"))
    probes = keys.filter("NOT is_own").select(*key, F.col("id").alias("b"), F.col("name").alias("longer"))
    allowed = F.floor(F.length("longer") / PER_EDIT).cast("int")
    pairs = own.join(probes.hint("merge"), key).filter("a <> b")
    return pairs.filter(F.levenshtein("shorter", "longer") <= allowed).select("a", "b").distinct()
