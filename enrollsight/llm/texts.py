"""Helpers shared by the text operators.

Words are runs of bytes between the six ASCII white-space characters, which is
what ``bytes.split`` cuts at; texts therefore travel to Python as UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text that one step of a Python task works on, which bounds its memory.
SLICE_BYTES = 2 << 20


def utf8(column: str) -> Column:
    """The text as bytes; a missing text is an empty one."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def id_and_text(docs: DataFrame, *more: Column) -> DataFrame:
    """``doc_id`` and the UTF-8 bytes of ``text``, whatever other columns there are."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"), *more)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` is called that."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches with a ``text`` column into runs of rows of about ``SLICE_BYTES`` of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column("text").to_pylist()
        ends = np.cumsum([len(t) for t in texts])
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(start, stop - start), texts[start:stop]
            start = stop
