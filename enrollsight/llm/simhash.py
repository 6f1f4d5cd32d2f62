"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint has a bit set where over half of the document's word shingles
have it set in their hash.  Two documents are linked when their fingerprints
differ in at most ``max_distance`` bits, and groups are the connected
components of the links.

Candidates: the 64 bits are cut into ``max_distance + 1`` bands, so two linked
fingerprints agree on at least one; the other bits are cut again in the same
way.  Fingerprints that agree on a band and a part of the rest meet in one
bucket.  Within a bucket the fingerprints are stored as vertical bit planes, 64
to a machine word.  Carry-save counters add up the differences plane by plane,
and words in which all 64 counters are beyond the radius are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollsight.llm.texts import id_and_text, text_slices
from enrollsight.operators.components import connected_components
from enrollsight.sources.workspace import saved

#: Fingerprints of a bucket that are compared in one piece; larger buckets are cut into such slices.
SLICE = 512
#: Comparisons held in memory at once.
COMPARISONS = 1 << 20
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a text, A-Z lower-cased; 0 without words, one shingle if there are few."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, a hash of the text and the fingerprint, as signed longs, for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            found = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("text_hash"), pa.array(found)],
                                             ["doc_id", "text_hash", "print"])

    return (id_and_text(docs, F.xxhash64("text").alias("text_hash"))
            .mapInArrow(run, "doc_id long, text_hash long, print long"))


def bucket_masks(max_distance: int) -> list[int]:
    """Bit masks such that fingerprints within ``max_distance`` agree under at least one of them."""
    masks = []
    for band in np.array_split(np.arange(64), max_distance + 1):
        rest = np.setdiff1d(np.arange(64), band)
        for part in np.array_split(rest, max_distance + 1):
            bits = sum(1 << int(b) for b in (*band, *part))
            masks.append(bits - (1 << 64) if bits >> 63 else bits)
    return masks


def bit_planes(values: np.ndarray) -> np.ndarray:
    """64 rows, one for each bit; column w holds that bit of values 64w to 64w+63."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def close_pairs(groups: list[np.ndarray], max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of fingerprints within ``max_distance`` bits of each other inside each group."""
    sizes = np.array([len(g) for g in groups])
    words = -(-sizes // 64)
    padded = np.zeros(int(words.sum()) * 64, np.uint64)
    lanes = np.zeros(len(padded), bool)
    for start, group in zip((np.cumsum(words) - words) * 64, groups):
        padded[start:start + len(group)] = group
        lanes[start:start + len(group)] = True
    planes = bit_planes(padded)
    unused = ~np.packbits(lanes, bitorder="little").view(np.uint64)

    cells = sizes * words
    group_of = np.repeat(np.arange(len(groups)), cells)
    within = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
    left = np.concatenate(groups)[(np.cumsum(sizes) - sizes)[group_of] + within // words[group_of]]
    word = (np.cumsum(words) - words)[group_of] + within % words[group_of]

    # The counters start so far up that they overflow at the first difference beyond the radius.
    width = max_distance.bit_length()
    ahead = (1 << width) - 1 - max_distance
    counters = [np.full(len(left), FULL if ahead >> k & 1 else np.uint64(0)) for k in range(width)]
    beyond = unused[word]
    for bit in range(64):
        carry = planes[bit][word] ^ (np.uint64(0) - (left >> np.uint64(bit) & np.uint64(1)))
        for k in range(width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        beyond |= carry
        if bit % 8 == 7:
            alive = beyond != FULL
            if np.count_nonzero(alive) < 0.8 * len(alive):
                left, word, beyond = left[alive], word[alive], beyond[alive]
                counters = [c[alive] for c in counters]
    row, lane = np.nonzero(np.unpackbits((~beyond).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return left[row], padded[word[row] * 64 + lane]


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links that connect what the pairs ``a, b`` connect: each value with its smallest relative."""
    values, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[:len(a)], at[len(a):]
    root = np.arange(len(values))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        for side in (root[left], root[right], left, right):
            np.minimum.at(new, side, low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    moved = root != np.arange(len(values))
    return values[moved], values[root[moved]]


def near_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``a, b`` that connect all distinct values of ``print`` within ``max_distance`` bits.

    Not every close pair gets a row: each bucket returns a spanning forest.  A
    bucket with many fingerprints is cut into slices, and every two slices meet
    in a group of their own, so no task holds a whole large bucket.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("bucket"), F.col("print").bitwiseAND(F.lit(m)).alias("bits"))
                      for i, m in enumerate(bucket_masks(max_distance))])
    keys = prints.select("print").distinct().select("print", F.explode(masks).alias("k")).select("print", "k.*")
    shared = keys.groupBy("bucket", "bits").count().filter("count > 1")
    sliced = (keys.join(shared, ["bucket", "bits"])
              .withColumn("slices", F.ceil(F.col("count") / SLICE).cast("int"))
              .withColumn("own", F.pmod(F.xxhash64("print"), F.col("slices")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
              .filter("slices = 1 OR own <> other"))
    groups = (sliced.groupBy("bucket", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
              .agg(F.collect_list("print").alias("prints")).select("prints"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("prints")
            values = column.values.to_numpy(zero_copy_only=False).view(np.uint64)
            ends = column.offsets.to_numpy()
            work = np.cumsum(np.diff(ends) ** 2)
            start = 0
            while start < len(column):
                before = work[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(work, before + COMPARISONS, side="right")))
                a, b = spanning_links(*close_pairs([values[ends[i]:ends[i + 1]] for i in range(start, stop)], max_distance))
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
                start = stop

    return groups.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Every document's fingerprint and group.

    Returns a row for each row of ``docs``: ``doc_id, text_hash, print`` and
    ``first``, the group's first row as ``(no_id, doc_id, text_hash)``: the one
    with the smallest ``doc_id``, then the smallest hash.  Documents without an
    id take part and come after the others.  Missing, empty and blank texts have
    fingerprint 0 and are compared like any other.  An empty table gives an
    empty result.
    """
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    distinct = prints.groupBy("print").agg(F.min(order).alias("first"))
    roots = connected_components(near_links(distinct, max_distance))
    members = roots.select(F.col("node").alias("print"), "root").unionByName(
        roots.select(F.col("root").alias("print"), "root").distinct())
    linked = distinct.join(members, "print")
    linked = linked.join(linked.groupBy("root").agg(F.min("first").alias("of_group")), "root").select("print", "of_group")
    firsts = distinct.join(linked, "print", "left").select("print", F.coalesce("of_group", "first").alias("first"))
    # Written first, so that the join can split a fingerprint which very many documents share.
    return prints.join(saved(firsts, "first-of-group"), "print").select("doc_id", "text_hash", "print", "first")


def keep_first_of_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the first row of :func:`near_duplicates`.

    Exact repeats of that row count as copies too, so one of them stays.  All
    columns are returned as they came.
    """
    firsts = (near_duplicates(docs, shingle_words, max_distance)
              .select(F.col("first.doc_id").alias("__id"), F.col("first.text_hash").alias("__hash")).distinct())
    keyed = docs.withColumns({"__row_id": F.col("doc_id").cast("long"), "__row_hash": F.xxhash64("text")})
    kept = keyed.join(firsts, F.col("__row_id").eqNullSafe(F.col("__id")) & (F.col("__row_hash") == F.col("__hash")), "left_semi")
    return kept.dropDuplicates(["__row_id", "__row_hash"]).select([F.col(f"`{c}`") for c in docs.columns])
