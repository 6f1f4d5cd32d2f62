"""Reproducible shuffle of a table into equally filled shards.

Rows get global numbers in an order that depends on their content alone.  A
Feistel network permutes the numbers; a result outside the table is fed through
it again until it falls inside (cycle walking).  Shard and slot follow from the
permuted number by division, so the place of any row can be computed and the
shuffle needs no random state and no data movement of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrollsight.llm.texts import free_name, utf8
from enrollsight.sources.workspace import saved

#: Rows in a bucket, about; buckets are numbered side by side.
ROWS_IN_BUCKET = 1 << 11


def permute(numbers: np.ndarray, size: int, seed: int, rounds: int = 6) -> np.ndarray:
    """A permutation of 0 to ``size`` - 1, computed for any of its numbers alone."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for r in range(rounds):
            mixed = (right + np.uint64((seed * 0x9E3779B97F4A7C15 + r * 0xD1B54A32D192ED03) % 2 ** 64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ (mixed ^ mixed >> np.uint64(32)) & mask
        out[walking] = left << half | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def permuted(number: Column, size: int, seed: int) -> Column:
    """:func:`permute` as a column."""

    @F.pandas_udf("long")
    def run(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), size, seed))

    return run(number)


def numbered(rows: DataFrame, key: list[str]) -> tuple[DataFrame, int]:
    """Add ``row_number`` from 0 over all rows, and count them.

    The order follows a hash of the key columns and then these themselves; rows
    with equal keys are interchangeable.  Each hash bucket is numbered on its own,
    from an offset that the buckets' counts give.
    """
    size = rows.count()
    keyed = rows.withColumn("bucket", F.pmod(F.xxhash64(*key), F.lit(1 + size // ROWS_IN_BUCKET)).cast("int"))
    counts = keyed.groupBy("bucket").count()
    before = F.sum("count").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("bucket", F.coalesce(before, F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("bucket").orderBy(*key)) - 1
    found = keyed.withColumn("within", within).join(offsets, "bucket")
    return found.select(*rows.columns, (F.col("offset") + F.col("within")).alias("row_number")), size


def shard_documents(docs: DataFrame, shards: int = 40, seed: int = 0, into: str = "place") -> DataFrame:
    """Deal all rows of ``docs`` out to ``shards`` shards whose row counts differ by one at most.

    Returns the columns of ``docs`` and a struct ``into`` of ``shard`` and ``slot``;
    slots count from 0 without gaps.  ``docs`` must not have a column of that name.
    Repeated rows get slots of their own; missing ids are ids like any other.
    The same rows give the same places, however they are partitioned.
    """
    if free_name(docs, into) != into:
        raise ValueError(f"there is a column {into} already")
    # Saved, since the rows are counted before they are numbered.
    rows = saved(docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.crc32(utf8("text")).alias("text_crc32"),
                             F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("content")), "shard-rows")
    keyed, size = numbered(rows, ["id", "text_crc32", "content"])
    place = keyed.withColumn("place", permuted(F.col("row_number"), size, seed))
    return place.select("row.*", F.struct(F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
                                          F.floor(F.col("place") / shards).cast("long").alias("slot")).alias(into))
