"""Sums of large vectors that every partition of a table contributes to."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_sums(rows: DataFrame, add: Callable[[np.ndarray, pa.RecordBatch], None], cells: int) -> np.ndarray:
    """The sum over all partitions of a vector of ``cells`` numbers.

    ``add`` adds one batch of rows to the partition's vector, in place.  Each
    partition sends its non-zero cells once; the result's size depends on
    ``cells`` alone, so it may come to the Spark driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells)
        for batch in batches:
            if batch.num_rows:
                add(total, batch)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["cell", "part"])

    summed = rows.mapInArrow(run, "cell long, part double").groupBy("cell").agg(F.sum("part").alias("total")).toPandas()
    out = np.zeros(cells)
    out[summed["cell"].to_numpy(np.int64)] = summed["total"].to_numpy()
    return out
