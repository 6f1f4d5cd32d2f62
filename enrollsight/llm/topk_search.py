"""Exact nearest vectors by inner product.

Vectors travel in tiles of a few thousand.  Queries and table are each cut into
blocks of tiles, and every pair of blocks meets in a group of its own, however
large either side is.  There every query tile meets every tile of the table: one
matrix product, from which each query keeps its best ``k``.  The short lists are
merged in three levels, first within a block as they arise, then within groups of
blocks and last over all of them, so no task sees all lists of a query at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Groups in which the blocks' lists are merged before the last merge.
MERGE_GROUPS = 32
#: Vectors in a tile at most.
TILE = 4096
#: Vectors in a block, about.  Each vector is sent once for every block of the other side.
BLOCK = 1 << 17


def _tiles(vectors: DataFrame) -> DataFrame:
    """Pack ``id, vector`` rows of equal length into tiles ``ids, matrix, width``.

    Rows are sorted first, so a task that is repeated makes the same tiles.  A
    matrix takes the shortest integers that hold its values.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            ids, widths = batch.column("id").to_numpy(), np.diff(column.offsets.to_numpy())
            values, starts = column.values.to_numpy(), column.offsets.to_numpy()[:-1]
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                for part in np.array_split(rows, -(-len(rows) // TILE)):
                    matrix = values[starts[part][:, None] + np.arange(width)]
                    low, high = matrix.min(initial=0), matrix.max(initial=0)
                    matrix = matrix.astype(next(t for t in (np.int8, np.int16, np.int32, np.int64) if np.iinfo(t).min <= low and high <= np.iinfo(t).max))
                    yield pa.RecordBatch.from_pydict({"ids": [ids[part].tobytes()], "matrix": [matrix.tobytes()], "width": pa.array([width], pa.int32())})

    return vectors.sortWithinPartitions("id", "vector").mapInArrow(pack, "ids binary, matrix binary, width int")


def _matrix(packed: bytes, rows: int, width: int) -> np.ndarray:
    """A tile's matrix; the space that it takes tells its type."""
    size = len(packed) // (rows * width) if width else 8
    return np.frombuffer(packed, f"i{size}").reshape(rows, width)


def _first(k: int, at: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each query row ``at``, ties to the smaller id."""
    order = np.lexsort((ids, -scores, at))
    at = at[order]
    kept = np.arange(len(at)) - np.searchsorted(at, at) < k
    return at[kept], ids[order][kept], scores[order][kept]


def _matches(q_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, m: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Query rows with the ids and scores of their ``k`` best matches in ``m``, for 256 queries at a time."""
    # Floats hold these sums exactly below 2**53 and multiply far faster.
    largest = float(np.abs(q.astype(float)).max(initial=0)) * float(np.abs(m.astype(float)).max(initial=0)) * q.shape[1]
    exact = np.float64 if largest < 2 ** 53 else np.int64
    m = m.astype(exact).T
    for start in range(0, len(q), 256):
        scores = (q[start:start + 256].astype(exact) @ m).astype(np.int64)
        low = np.iinfo(np.int64).min
        scores[q_ids[start:start + 256, None] == ids] = low
        kept = min(k, len(ids))
        least = np.partition(scores, len(ids) - kept, axis=1)[:, len(ids) - kept]
        # Ties with the last place stay in until the ids have decided.
        at, col = np.nonzero((scores >= least[:, None]) & (scores > low))
        yield _first(k, at + start, ids[col], scores[at, col])


def _best(lists: DataFrame, k: int, *by: str) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    return lists.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for each query.

    ``vectors`` has ``id`` (long) and ``vector`` (array of long); ``is_query``
    says which ids are queries.  Returns ``query_id, rank, vec_id, score``, ties
    to the smaller id.  A row is never its own match, nor are other rows with
    its id; of several query rows with one id the smallest vector counts, while
    repeated rows all count as matches.  Rows without an id or a vector, and
    those with a missing component, take no part.  Vectors of different lengths
    never match.  Sums must fit 64 bits.
    """
    usable = vectors.select("id", "vector").filter(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    queries = usable.filter(is_query).groupBy("id").agg(F.min("vector").alias("vector"))
    n_blocks = [max(1, -(-n // BLOCK)) for n in usable.agg(F.count_if(is_query), F.count("*")).first()]
    own_block = [F.pmod(F.xxhash64("ids"), F.lit(n)).cast("int") for n in n_blocks]
    every_block = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in n_blocks]
    asked = _tiles(queries).select(F.col("ids").alias("q_ids"), F.col("matrix").alias("q_matrix"), "width",
                                   own_block[0].alias("q_block"), every_block[1].alias("block"))
    table = _tiles(usable).select("ids", "matrix", "width", every_block[0].alias("q_block"), own_block[1].alias("block"),
                                  F.pmod(own_block[1], F.lit(MERGE_GROUPS)).alias("merge_group"))
    pairs = asked.join(table, ["q_block", "block", "width"]).drop("q_block", "block")

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answers() -> Iterator[pa.RecordBatch]:
            for at, ids, scores in best:
                yield pa.RecordBatch.from_pydict({"query_id": np.frombuffer(tile[0], np.int64)[at], "vec_id": ids, "score": scores,
                                                  "merge_group": pa.array([tile[2]] * len(at), pa.int32())})

        # The join puts the matches of a query tile one after another, so most of their lists merge here.
        tile, best = None, []
        for batch in batches:
            for row in range(batch.num_rows):
                value = lambda name: batch.column(name)[row].as_py()
                arriving = value("q_ids"), value("q_matrix"), value("merge_group")
                if arriving != tile:
                    yield from answers()
                    tile, best = arriving, []
                q_ids, ids = np.frombuffer(tile[0], np.int64), np.frombuffer(value("ids"), np.int64)
                q, m = _matrix(tile[1], len(q_ids), value("width")), _matrix(value("matrix"), len(ids), value("width"))
                best = [_first(k, *map(np.concatenate, zip(*best, *_matches(q_ids, q, ids, m, k))))]
        yield from answers()

    lists = pairs.mapInArrow(multiply, "query_id long, vec_id long, score long, merge_group int")
    merged = _best(_best(lists, k, "query_id", "merge_group"), k, "query_id")
    return merged.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def scaled_vectors(embeddings: DataFrame, id_column: str, vector_column: str, scale: int = 64) -> DataFrame:
    """``id`` and ``vector`` with every component as ``floor(scale * x)``.

    Vectors that are missing or hold a missing or non-finite component are left out.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return embeddings.filter(vector.isNotNull() & F.forall(vector, finite)).select(
        F.col(id_column).cast("long").alias("id"), F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"))
