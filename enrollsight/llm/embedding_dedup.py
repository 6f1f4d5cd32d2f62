"""Near-duplicate embeddings by counting collisions on random lines.

Two unit vectors at a small angle lie close together on almost every line that
they are projected to; unrelated ones do so on some lines only.  Vectors are
therefore sorted along many random lines, and for each vector the others within
a window around it collide with it.  Pairs that collide on enough lines are
compared exactly.  The count asked for follows from the recall wanted for pairs
just at the limit, whose distance on a random line has a known distribution.

Only vectors in the same cell meet.  A cell is given by the sides of a few more
lines on which its members lie.  There are several sets of cells, as many as the
same recall needs, and a pair counts in the first set that brings it together.
The number of lines that cut cells grows with the table, so cells don't.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollsight.llm.simhash import spanning_links
from enrollsight.operators.components import connected_components
from enrollsight.sources.workspace import saved

#: Vectors in a cell, about; larger cells are cut into slices of that size, and every two slices meet.
CELL = 4096
#: Lines on which collisions are counted, and half a window in distances of pairs at the limit.
LINES, WINDOW = 24, 1.5
#: Share of the pairs at the limit that cells may miss, and that the count may.
MISSED_BY_CELLS, MISSED_BY_COUNT = 0.005, 0.001
#: Pairs of vectors looked at together in a task, and pairs compared exactly.
COUNTED, COMPARED = 1 << 20, 1 << 15
_SEED = 20


def cell_sets(vectors: int, limit: float) -> tuple[int, int]:
    """Lines that cut each set's cells, and how many sets find a pair at the limit."""
    cuts = max(0, round(math.log2(max(1, vectors) / CELL)))
    together = (1 - math.acos(limit) / math.pi) ** cuts
    return cuts, 1 if cuts == 0 else math.ceil(math.log(MISSED_BY_CELLS) / math.log1p(-together))


def collisions_needed(lines: int = LINES, window: float = WINDOW, missed: float = MISSED_BY_COUNT) -> int:
    """The largest count that all but a share ``missed`` of the pairs at the limit reach."""
    hit = math.erf(window / math.sqrt(2))
    below, needed = 0.0, 0
    while (below := below + math.comb(lines, needed) * hit ** needed * (1 - hit) ** (lines - needed)) <= missed:
        needed += 1
    return needed


@lru_cache(maxsize=4)
def directions(width: int, lines: int, purpose: int) -> np.ndarray:
    """Random lines for vectors of one width, the same in every task."""
    return np.random.default_rng([_SEED, purpose, width, lines]).standard_normal((width, lines))


def matrix_of(lists: pa.ListArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def close_pairs(left: np.ndarray, right: np.ndarray, limit: float, same: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``left`` and ``right`` whose cosine is at least ``limit``, found by their collisions.

    With ``same`` both are one set of vectors, and each pair is returned once.
    """
    # Powers of two change no cosine but keep the squares of very small and large components in range.
    left, right = (np.ldexp(m, -np.frexp(np.abs(m).max(axis=1, initial=0))[1][:, None]) for m in (left, right))
    norms = [np.sqrt(np.einsum("ij,ij->i", m, m)) for m in (left, right)]
    lines = directions(left.shape[1], LINES, 0)
    half = WINDOW * math.sqrt(2 - 2 * limit)
    asked, others = (m / n[:, None] @ lines for m, n in zip((left, right), norms))
    kind = np.uint16 if len(right) < 1 << 16 else np.uint32
    ranks, starts, widths = np.empty((LINES, len(right)), kind), np.empty((LINES, len(left)), kind), np.empty((LINES, len(left)), kind)
    for k in range(LINES):
        order = np.argsort(others[:, k])
        ranks[k, order] = np.arange(len(right))
        line = others[order, k]
        starts[k] = np.searchsorted(line, asked[:, k] - half)
        widths[k] = np.searchsorted(line, asked[:, k] + half, side="right") - starts[k]
    needed, found = collisions_needed(), []
    step = max(1, COUNTED // max(1, len(right)))
    for first in range(0, len(left), step):
        part = slice(first, first + step)
        hits = np.zeros((len(left[part]), len(right)), np.uint8)
        for k in range(LINES):
            # Ranks before the window wrap around to large numbers.
            hits += (ranks[k] - starts[k, part, None]) < widths[k, part, None]
        a, b = np.nonzero(hits >= needed)
        a += first
        if same:
            a, b = a[a < b], b[a < b]
        for at in range(0, len(a), COMPARED):
            i, j = a[at:at + COMPARED], b[at:at + COMPARED]
            close = np.einsum("ij,ij->i", left[i], right[j]) / (norms[0][i] * norms[1][j]) >= limit
            found.append((i[close], j[close]))
    return tuple(np.concatenate(side) if found else np.empty(0, np.int64) for side in (zip(*found) if found else ((), ())))


def linked_vectors(classes: DataFrame, limit: float) -> DataFrame:
    """``node, partners, root`` from ``classes(node, size, vector)``, some rows for each node with a partner.

    ``partners`` adds up to the sizes of all nodes that a node is linked to; the
    links from ``node`` to ``root`` connect whatever the pairs found connect.
    """
    cuts, sets = cell_sets(classes.count(), limit)

    def place(batches):
        for batch in batches:
            lists = batch.column("vector")
            widths = np.diff(lists.offsets.to_numpy())
            cells = np.empty((len(lists), sets), np.int64)
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                sides = matrix_of(lists.take(pa.array(rows))) @ directions(int(width), cuts * sets, 1) > 0
                cells[rows] = sides.reshape(len(rows), sets, cuts) @ (1 << np.arange(cuts)) + (int(width) << 40)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(np.arange(len(lists) + 1, dtype=np.int32) * sets, cells.ravel())],
                                             [*batch.schema.names, "cells"])

    placed = classes.select("node", "size", "vector").mapInArrow(place, "node long, size long, vector array<double>, cells array<long>")
    members = placed.select("*", F.posexplode("cells").alias("set", "cell"))
    sizes = placed.select(F.posexplode("cells").alias("set", "cell")).groupBy("set", "cell").agg(F.count("*").alias("in_cell")).filter("in_cell > 1")
    sliced = (members.join(sizes, ["set", "cell"]).withColumn("slices", F.ceil(F.col("in_cell") / CELL).cast("int"))
              .withColumn("own", F.pmod(F.xxhash64("node"), F.col("slices")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))))
    groups = sliced.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("in_cell", "slices", "other")

    def compare(rows: pa.Table) -> pa.Table:
        low, high, number = (rows.column(c)[0].as_py() for c in ("low", "high", "set"))
        node, size, own = (rows.column(c).to_numpy() for c in ("node", "size", "own"))
        vectors, cells = matrix_of(rows.column("vector")), matrix_of(rows.column("cells"))[:, :number]
        sides = [np.flatnonzero(own == s) for s in (low, high)]
        a, b = close_pairs(vectors[sides[0]], vectors[sides[1]], limit, same=low == high)
        a, b = sides[0][a], sides[1][b]
        fresh = np.concatenate([(cells[a[k:k + COMPARED]] != cells[b[k:k + COMPARED]]).all(axis=1) for k in range(0, max(1, len(a)), COMPARED)])
        a, b = a[fresh], b[fresh]
        partners = np.zeros(len(node), np.int64)
        np.add.at(partners, a, size[b])
        np.add.at(partners, b, size[a])
        root = node.copy()
        moved, to = spanning_links(a, b)
        root[moved] = node[to]
        linked = partners > 0
        return pa.table({"node": node[linked], "partners": partners[linked], "root": root[linked]})

    return groups.groupBy("set", "cell", "low", "high").applyInArrow(compare, "node long, partners long, root long")


def near_duplicate_vectors(embeddings: DataFrame, id_column: str, vector_column: str, limit: float = 0.9) -> DataFrame:
    """Links of every row of ``embeddings`` to rows whose cosine with it is at least ``limit``.

    Returns ``id, n_links, component_id, kept``: how many other rows it is linked
    to, the smallest id that links lead to, its own included, and whether that is
    its own.  Equal vectors are compared as one and count as linked rows.
    Vectors that are missing, all zero, or hold a missing or non-finite component
    link with nothing, nor do vectors of different lengths.  A row without an id
    links like any other and is kept only if no row with an id is connected to
    it.  An empty table gives an empty result.
    """
    vector = F.col(f"`{vector_column}`").cast("array<double>")
    rows = embeddings.select(F.col(f"`{id_column}`").cast("long").alias("id"), vector.alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0), F.lit(False))
    classes = rows.filter(usable).groupBy("vector").agg(F.count("*").alias("size"), F.min("id").alias("first"))
    classes = saved(classes.withColumn("node", F.monotonically_increasing_id()), "vectors")
    links = saved(linked_vectors(classes, limit), "vector-links")

    roots = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    partners = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    known = classes.join(partners, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = known.groupBy("root").agg(F.min("first").alias("component_id"))
    known = known.join(lowest, "root").select("vector", (F.col("size") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"), "component_id")
    # Saved, so that a vector which very many rows have can be split in the last join.
    found = rows.filter(usable).join(saved(known, "vector-groups"), "vector").select("id", "n_links", "component_id")
    alone = rows.filter(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
