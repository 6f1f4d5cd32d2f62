"""How much each of several filters removes, on its own, in any order, and by fair share.

Removing documents is seen as a game: a coalition of filters is worth the
documents that it removes together.  A document is fully described by the set of
filters it fails, so a table shrinks to one count for each such set, and a
coalition's worth is a sum of these.  What a filter removes at some place in an
order is the difference between two coalitions.

Its fair share over all orders (the Shapley value) comes from the potential of
the game.  The potential of a coalition is the mean, over its members, of its
worth and the potentials without each one; a filter's share is the potential of
all filters minus the potential without it.  Potentials are kept multiplied by
the factorial of the coalition's size, which makes them whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollsight.llm.texts import id_and_text, text_slices

#: A: too short, B: too repetitive, C: too many capitals, D: holds a code sign, E: text seen under a smaller id.
FILTERS = "ABCDE"
CAPITALS, SIGNS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
REPEATED = 1 << FILTERS.index("E")
_AUDIT = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def failed_by_text(text: bytes) -> int:
    """Bits of the filters A to D that a text fails, lowest bit for A."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    failed = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * len(text.decode("utf-8", "replace")),
              len(text.translate(None, SIGNS)) < len(text))
    return sum(1 << bit for bit, is_failed in enumerate(failed) if is_failed)


def failed_filters(docs: DataFrame, labels: DataFrame, part: Column) -> DataFrame:
    """Counts ``n`` of documents by ``part``, the filters ``failed`` (bits), and the labels ``good`` and ``toxic``.

    ``labels(doc_id, good, toxic)`` may lack documents; those are neither.  A
    missing text is an empty one.  Texts are the same if their 128-bit hashes
    are.  A document without an id counts as later than all that have one, and
    rows with the same id don't make each other repeats.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("part"), pa.array(map(xxhash.xxh3_128_digest, texts), pa.binary()),
                 pa.array(map(failed_by_text, texts), pa.int32())], ["doc_id", "part", "text_hash", "failed"])

    judged = id_and_text(docs, F.coalesce(part.cast("string"), F.lit("")).alias("part")).mapInArrow(judge, "doc_id long, part string, text_hash binary, failed int")
    rows = judged.groupBy("doc_id", "part", "text_hash", "failed").agg(F.count("*").alias("n"))
    flags = labels.filter("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("of_id")).agg(F.max("good").alias("good"), F.max("toxic").alias("toxic"))
    # Rows without an id match no label; their text spreads them over the join's tasks.
    rows = rows.withColumn("key", F.coalesce("doc_id", F.xxhash64("text_hash")))
    rows = rows.join(flags, (F.col("key") == F.col("of_id")) & F.col("doc_id").isNotNull(), "left")
    rows = rows.withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})

    # All copies of a text that agree otherwise are one row before the first of them is looked for.
    own = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id")
    copies = rows.groupBy("text_hash", "part", "failed", "good", "toxic").agg(F.sum("n").alias("n"), F.min(F.struct(own.alias("id"), "n")).alias("first"))
    earliest = copies.groupBy("text_hash").agg(F.min("first.id").alias("earliest"))
    copies = copies.join(earliest, "text_hash")
    fresh = F.when(F.col("first.id").eqNullSafe(F.col("earliest")), F.col("first.n")).otherwise(0)
    split = F.array(F.struct(F.col("failed").alias("failed"), fresh.alias("n")), F.struct(F.col("failed").bitwiseOR(REPEATED).alias("failed"), (F.col("n") - fresh).alias("n")))
    return (copies.select("part", "good", "toxic", F.explode(split).alias("x")).groupBy("part", "x.failed", "good", "toxic")
            .agg(F.sum("x.n").alias("n")).filter("n > 0"))


def coalition_worth(counts: np.ndarray) -> np.ndarray:
    """What each coalition removes, from counts by the set of failed filters (last axis, both)."""
    sets = np.arange(counts.shape[-1])
    return counts @ ((sets[:, None] & sets) != 0).astype(np.int64)


def scaled_potentials(worth: np.ndarray) -> np.ndarray:
    """Each coalition's potential times the factorial of its size."""
    out = np.zeros_like(worth)
    for members in range(1, worth.shape[-1]):
        without = [members ^ 1 << bit for bit in range(members.bit_length()) if members >> bit & 1]
        out[..., members] = factorial(len(without) - 1) * worth[..., members] + out[..., without].sum(axis=-1)
    return out


def audit_orders(counts: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """One row for each part, order of the filters and step in it, zeros included.

    ``counts`` has ``part, failed, good, toxic, n`` as :func:`failed_filters`
    returns them.  ``shapley`` is the filter's removals summed over all orders.
    An empty table gives an empty result.  The work per part doesn't depend on
    its documents.
    """
    n, everyone = len(filters), (1 << len(filters)) - 1
    orders = np.array(list(permutations(range(n))))
    after = np.cumsum(1 << orders, axis=1).ravel()
    at = orders.ravel()
    alone, before = 1 << at, after - (1 << at)
    names = pa.array(np.repeat(["".join(filters[i] for i in o) for o in orders], n), pa.string())
    steps = pa.array(np.tile(np.arange(1, n + 1), len(orders)), pa.int32())
    sums = [F.sum(F.when(flag, F.col("n")).otherwise(0)).alias(name) for name, flag in (("all", F.lit(True)), ("good", F.col("good")), ("toxic", F.col("toxic")))]
    parts = counts.groupBy("part", "failed").agg(*sums).groupBy("part").agg(F.collect_list(F.struct("failed", "all", "good", "toxic")).alias("cells"))

    def play(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, cells in zip(batch.column("part"), batch.column("cells").to_pylist()):
                table = np.zeros((3, everyone + 1), np.int64)
                for cell in cells:
                    table[:, cell["failed"]] = cell["all"], cell["good"], cell["toxic"]
                worth = coalition_worth(table)
                removed, good, toxic = worth[:, after] - worth[:, before]
                potential = scaled_potentials(worth[0])
                columns = [table[0].sum() - worth[0, after], removed, worth[0, alone] - removed, worth[0, everyone] - worth[0, everyone ^ alone],
                           good, toxic, potential[everyone] - n * potential[everyone ^ alone]]
                yield pa.RecordBatch.from_arrays([pa.array([part.as_py()] * len(at), pa.string()), names, steps, *map(pa.array, columns)],
                                                 [c.split()[0] for c in _AUDIT.split(", ")])

    return parts.mapInArrow(play, _AUDIT)
