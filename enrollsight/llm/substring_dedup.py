"""Remove passages that an earlier document has word for word.

A passage is repeated if a window of ``window`` words also starts in a document
with a smaller id.  Finding all repeated windows among all windows would move
every text several times over, so anchors narrow the search.

1. *Anchors.*  Each document's non-overlapping blocks of words are the index,
   every rolling block of the same length probes it.  Any repeated window holds
   a whole indexed block of the other document, so its probe hits.
2. *Extension.*  Around each hit the full windows are compared between
   documents.  Neighbouring repeated windows run together into the longest exact
   repeats, and their words go.

Both steps ask which documents share a key.  The keys of some thousand texts
travel together, packed by key range with their documents.  A key that several
of these texts have is known to be shared, so it meets the others once for all of
them; the list of its documents stays with those texts.  A passage found in every
document thus adds one entry for every ``SLICE_BYTES`` of text to a group, however
many documents that is.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrollsight.llm.texts import text_slices, utf8

#: Text whose keys meet in one group, in bytes.
GROUP_BYTES = 16 << 20
#: Ids from here on stand for missing ones, so that such documents come last; they count as one id.
NO_ID, NO_IDS = (1 << 63) - (1 << 40), 1 << 39
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class Words:
    """The words of several texts in one row, with each word's text and place."""

    def __init__(self, texts: list[bytes]):
        self.texts = [t.split() for t in texts]
        self.counts = np.array([len(w) for w in self.texts], np.int64)
        total = int(self.counts.sum())
        self.hashes = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(self.texts)), np.uint64, total)
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        self.starts = np.cumsum(self.counts) - self.counts
        self.place = np.arange(total) - self.starts[self.text]

    def rolling(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of ``length`` words within a text start, and their hashes."""
        room = max(0, len(self.hashes) - length + 1)
        rolled = np.zeros(room, np.uint64)
        for k in range(length):
            rolled = rolled * _STEP + self.hashes[k:k + room]
        at = np.flatnonzero(self.place[:room] + length <= self.counts[self.text[:room]])
        rolled = rolled[at]
        return at, (rolled ^ rolled >> np.uint64(29)) * _MIX


def _pack(group: np.ndarray, ids: np.ndarray, keys: np.ndarray) -> Iterator[dict]:
    """A row for each group, with its keys in the order of their documents."""
    order = np.lexsort((ids, group))
    group, ids, keys = group[order], ids[order], keys[order]
    cuts = np.flatnonzero(np.diff(group)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(group)]):
        if end > start:
            owners, counts = np.unique(ids[start:end], return_counts=True)
            runs = np.concatenate([np.diff(owners, prepend=0), counts]).astype(np.int64)
            yield {"group": int(group[start]), "owners": zlib.compress(runs.tobytes(), 1), "keys": keys[start:end].tobytes()}


def _apart(rows: pa.RecordBatch, groups: int, packed: Iterator[dict]) -> Iterator[dict]:
    """Send what needn't meet any other texts to one group for all of these, numbered below zero."""
    own = -1 - zlib.crc32(str(rows.column("id")[0]).encode()) % groups
    return (row | {"group": own} for row in packed)


def _later(ids: np.ndarray, order: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Entries whose document comes after the first one with the same key."""
    known = np.minimum(ids, NO_ID)
    return order[known[order] > np.repeat(known[order[starts]], counts)]


def _unpack(rows: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray]:
    ids, keys = [], []
    for owners, packed in zip(rows.column("owners").to_pylist(), rows.column("keys").to_pylist()):
        runs = np.frombuffer(zlib.decompress(owners), np.int64).reshape(2, -1)
        ids.append(np.repeat(np.cumsum(runs[0]), runs[1]))
        keys.append(np.frombuffer(packed, kind))
    return np.concatenate(ids), np.concatenate(keys)


def _grouped(keys: np.ndarray, *then: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal keys together, where each key starts in it, and how often it occurs."""
    order = np.lexsort((*then[::-1], keys))
    starts = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)) if len(keys) else np.empty(0, np.int64)
    return order, starts, np.diff(np.append(starts, len(keys)))


def block_entries(docs: DataFrame, block: int, groups: int) -> DataFrame:
    """The rolling blocks of every text, packed by the group in which equal ones meet.

    A key is 31 bits of the block's hash within its group; its last bit says
    whether the block is indexed.  Groups below zero hold blocks that several
    texts of one slice share: these are hits already and meet nothing.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            words = Words(texts)
            at, hashes = words.rolling(block)
            ids = rows.column("id").to_numpy()[words.text[at]]
            order, starts, counts = _grouped(hashes)
            if not len(order):
                continue
            indexed = np.logical_or.reduceat((words.place[at] % block == 0)[order], starts)
            first = order[starts]
            keys = (hashes.astype(np.uint32) & np.uint32(0xFFFFFFFE))
            group = (hashes >> np.uint64(32)).astype(np.int64) % groups
            shared = order[np.repeat(counts > 1, counts)]
            packed = [*_pack(group[first], ids[first], keys[first] | indexed), *_apart(rows, groups, _pack(group[shared], ids[shared], keys[shared]))]
            yield pa.RecordBatch.from_pylist(packed, schema=_PACKED)

    return docs.select("id", "text").mapInArrow(spread, _PACKED_DDL)


def _with_anchors(docs: DataFrame, block: int, groups: int) -> DataFrame:
    """``id, key`` of every rolling block that equals another document's indexed block; a chance hit only adds windows to compare."""

    def probe(rows: pa.Table) -> pa.Table:
        ids, keys = _unpack(rows, np.uint32)
        if rows.column("group")[0].as_py() >= 0:
            order, starts, counts = _grouped(keys >> np.uint32(1))
            hit = (counts > 1) & np.logical_or.reduceat((keys & np.uint32(1)).astype(bool)[order], starts)
            kept = order[np.repeat(hit, counts)]
            ids, keys = ids[kept], keys[kept]
        return pa.table({"id": ids, "key": (keys >> np.uint32(1)).astype(np.int32)})

    return block_entries(docs, block, groups).groupBy("group").applyInArrow(probe, "id long, key int")


def _with_earlier_windows(found: DataFrame, block: int, window: int, groups: int) -> DataFrame:
    """``id, key`` of every window around an anchor that also starts in a document with a smaller id."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            words = Words(texts)
            at, hashes = words.rolling(block)
            hit = np.zeros(len(words.hashes) + 1, np.int64)
            hit[at + 1] = _among(hashes.astype(np.uint32) >> np.uint32(1), words.text[at], rows.column("keys"))
            hits = np.cumsum(hit)
            at, hashes = words.rolling(window)
            near = hits[at + window - block + 1] > hits[at]
            at, hashes = at[near], hashes[near]
            if not len(at):
                continue
            ids = rows.column("id").to_numpy()[words.text[at]]
            order, starts, counts = _grouped(hashes, ids)
            first = order[starts]
            late = _later(ids, order, starts, counts)
            group = (hashes >> np.uint64(32)).astype(np.int64) % groups
            packed = [*_pack(group[first], ids[first], hashes[first]), *_apart(rows, groups, _pack(group[late], ids[late], hashes[late]))]
            yield pa.RecordBatch.from_pylist(packed, schema=_PACKED)

    def compare(rows: pa.Table) -> pa.Table:
        ids, keys = _unpack(rows, np.uint64)
        if rows.column("group")[0].as_py() >= 0:
            order, starts, counts = _grouped(keys, ids)
            late = _later(ids, order, starts, counts)
            ids, keys = ids[late], keys[late]
        return pa.table({"id": ids, "key": keys.view(np.int64)})

    return (found.filter("keys IS NOT NULL").select("id", "text", "keys").mapInArrow(spread, _PACKED_DDL)
            .groupBy("group").applyInArrow(compare, "id long, key long"))


def _among(hashes: np.ndarray, text: np.ndarray, keys: pa.Array) -> np.ndarray:
    """Which hashes are among the keys listed for their own text."""
    lists = keys.combine_chunks() if isinstance(keys, pa.ChunkedArray) else keys
    sizes = np.array([len(k) if k.is_valid else 0 for k in lists])
    listed = lists.flatten().to_numpy(zero_copy_only=False)
    own = lambda key, at: (key.astype(np.uint64) ^ (at.astype(np.uint64) + np.uint64(1)) * _STEP) * _MIX
    return np.isin(own(hashes, text), own(listed.view(f"u{listed.itemsize}"), np.repeat(np.arange(len(sizes)), sizes)))


_PACKED = pa.schema([("group", pa.int64()), ("owners", pa.binary()), ("keys", pa.binary())])
_PACKED_DDL = "group long, owners binary, keys binary"


def remove_repeated_passages(docs: DataFrame, window: int = 13, carried: tuple[str, ...] = ()) -> DataFrame:
    """Drop every word covered by a window of ``window`` words that also starts in a document with a smaller id.

    Windows are judged on the texts as they come.  Returns for each row
    ``doc_id, n_words, n_removed, kept`` (the other words, joined by one space)
    and ``carried``, a struct of the columns named.  A missing text has no words.
    Texts shorter than a window and passages repeated only within a document, or
    between rows with the same id, stay.  Documents without an id count as later
    than all others; ids from 2**63 - 2**40 on are taken for missing ones.
    """
    block = (window + 1) // 2
    # An id that is never NULL lets Spark shuffle the texts once for both joins below.
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), NO_ID + F.xxhash64("text").bitwiseAND(NO_IDS - 1)).alias("id"), utf8("text").alias("text"),
                       F.struct(F.lit(0).alias("none"), *[F.col(f"`{c}`") for c in carried]).alias("carried"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // GROUP_BYTES
    listed: Callable[[DataFrame], DataFrame] = lambda keys: keys.groupBy("id").agg(F.collect_set("key").alias("keys"))
    anchored = rows.join(listed(_with_anchors(rows, block, groups)), "id", "left")
    repeated = rows.join(listed(_with_earlier_windows(anchored, block, window, groups)), "id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            words = Words(texts)
            at, hashes = words.rolling(window)
            at = at[_among(hashes, words.text[at], part.column("keys"))]
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, at + window, -1)
            stays = np.cumsum(change)[:-1] == 0
            removed = words.counts - np.bincount(words.text[stays], minlength=len(texts))
            kept = [b" ".join(w if not gone else [x for x, stay in zip(w, stays[start:start + len(w)]) if stay])
                    for w, start, gone in zip(words.texts, words.starts, removed)]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(words.counts), pa.array(removed), pa.array(kept, pa.binary()), part.column("carried")],
                ["id", "n_words", "n_removed", "kept", "carried"])

    schema = T.StructType.fromDDL("id long, n_words long, n_removed long, kept binary").add("carried", repeated.schema["carried"].dataType)
    out = repeated.select("id", "text", "keys", "carried").mapInArrow(cut, schema)
    return out.select(F.when(F.col("id") < NO_ID, F.col("id")).alias("doc_id"), "n_words", "n_removed",
                      F.col("kept").cast("string").alias("kept"), "carried")
