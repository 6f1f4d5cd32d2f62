"""Phrases whose words occur together far more often than their parts suggest.

All phrases of a few words are the nodes of a tree: below a word stand the words
that follow it.  The tree of a corpus fits no task, so it is built in parts.

1. Words are counted, then short hashes of pairs of frequent words.  No phrase
   can be frequent unless all its pairs are, so these give the places in the
   texts where frequent phrases may start, and how far they may reach.
2. The words from each such place on, up to the longest phrase, are one path of
   the tree.  Paths are dealt out by the prefix they start with, and prefixes are
   grouped so that a group fits the memory of a task; a prefix that has too many
   paths of its own is replaced by its extensions.
3. Each group sorts its paths, which is its part of the tree in depth-first
   order.  The paths below a node lie side by side, and their total is its count.

Words travel as 64-bit hashes that depend on the language, so phrases of
different languages never meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollsight.llm.texts import text_slices, utf8
from enrollsight.operators.ratings import top_k_per_group
from enrollsight.sources.workspace import saved

#: Paths in a group, about, and paths of one prefix beyond which its extensions take its place.
GROUP_PATHS = 1 << 19
#: Bits for each frequent word or pair in the table that recognises them, and bits at most.  A fuller table lets more through, never less.
BITS_EACH, MOST_BITS = 32, 1 << 28
#: A-Z in lower case, the signs and line ends between pieces as one of them, tabs as spaces.
_TABLE = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
#: A byte that no UTF-8 text holds.
_END = b"\xff"


class Tokens:
    """The words of several texts in one row: hash, text number, and whether the next word follows in the same piece."""

    def __init__(self, rows: pa.RecordBatch, texts: list[bytes]):
        words = [(t.translate(_TABLE).replace(b"\n", b" \xff ") + b" \xff").split() for t in texts]
        seeds = [xxhash.xxh64_intdigest(lang.encode(), 42) for lang in rows.column("lang").to_pylist()]
        counts = np.array([len(w) for w in words])
        hashes = np.fromiter(chain.from_iterable(map(xxhash.xxh64_intdigest, w, repeat(s)) for w, s in zip(words, seeds)), np.uint64, int(counts.sum()))
        ends = np.repeat(np.array([xxhash.xxh64_intdigest(_END, s) for s in seeds], np.uint64), counts)
        self.at = np.flatnonzero(hashes != ends)
        self.hashes = hashes[self.at]
        self.text = np.repeat(np.arange(len(texts)), counts)[self.at]
        self.follows = np.append(np.diff(self.at) == 1, False)[:len(self.at)]
        self.words = words

    def word(self, first: np.ndarray) -> list[bytes]:
        """The words at some places."""
        every = list(chain.from_iterable(self.words))
        return [every[k] for k in self.at[first]]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), utf8("text").alias("text"))


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, word, n, key`` for every word, ``key`` being its hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            tokens = Tokens(rows, texts)
            _, first, n = np.unique(tokens.hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([rows.column("lang").take(pa.array(tokens.text[first])), pa.array(tokens.word(first), pa.binary()), pa.array(n)], ["lang", "word", "n"])

    counted = _texts(docs).mapInArrow(count, "lang string, word binary, n long").withColumn("word", F.col("word").cast("string"))
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n")).withColumn("key", F.xxhash64("lang", "word"))


def pair_keys(words: np.ndarray) -> np.ndarray:
    """48 bits for each word and the next one; pairs that share them are only let through together."""
    mixed = (words[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ words[1:]) * np.uint64(0xD6E8FEB86659FD93)
    return mixed >> np.uint64(16)


def bit_table(frequent: DataFrame) -> np.ndarray:
    """Bits set where a row's ``key``, cut to the table's size, points."""
    bits = min(MOST_BITS, max(1 << 12, 1 << (BITS_EACH * frequent.count()).bit_length()))
    at = frequent.select(F.col("key").bitwiseAND(bits - 1).alias("at"))
    cells = at.groupBy(F.shiftright("at", 6).alias("cell")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(at & 63 AS INT))")).alias("bits")).toPandas()
    table = np.zeros(bits // 64, np.uint64)
    table[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def is_set(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(64 * len(table) - 1)
    return (table[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def pair_counts(docs: DataFrame, words: np.ndarray) -> DataFrame:
    """``key, n`` for neighbours that are both in the table ``words``."""
    table = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            tokens = Tokens(rows, texts)
            frequent = is_set(table.value, tokens.hashes)
            keys, n = np.unique(pair_keys(tokens.hashes)[(tokens.follows & frequent)[:-1] & frequent[1:]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    return _texts(docs).mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def paths(docs: DataFrame, pairs: np.ndarray, longest: int) -> DataFrame:
    """``w1, w2, ..., n``: how often these words follow one another in frequent pairs; NULL where a path ends early."""
    table = docs.sparkSession.sparkContext.broadcast(pairs)
    names = [f"w{k + 1}" for k in range(longest)]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            tokens = Tokens(rows, texts)
            h = np.append(tokens.hashes, np.zeros(longest, np.uint64))
            steps = np.zeros(len(h), bool)
            steps[:len(tokens.hashes)] = tokens.follows
            steps[:-1] &= is_set(table.value, pair_keys(h))
            at = np.flatnonzero(steps)
            reach = np.full(len(at), 2)
            for k in range(2, longest):
                reach += (reach == k) & steps[np.minimum(at + k - 1, len(h) - 1)]
            mixed = reach.astype(np.uint64)
            for k in range(longest):
                mixed = (mixed ^ np.where(k < reach, h[at + k], np.uint64(0))) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(29)
            _, first, n = np.unique(mixed, return_index=True, return_counts=True)
            at, reach = at[first], reach[first]
            columns = [pa.array(h[at + k].view(np.int64), mask=k >= reach) for k in range(longest)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n)], [*names, "n"])

    return _texts(docs).mapInArrow(walk, ", ".join(f"{c} long" for c in [*names, "n"])).groupBy(*names).agg(F.sum("n").alias("n"))


def subtree_counts(found: DataFrame, longest: int, min_count: int) -> DataFrame:
    """``phrase, n`` for the nodes, two words deep or more, that at least ``min_count`` of the paths ``found`` pass."""
    names = [f"w{k + 1}" for k in range(longest)]
    dealt, extended = found.withColumn("depth", F.lit(2)), []
    for depth in range(2, longest):
        prefix = names[:depth]
        prefixes = dealt.filter(F.col("depth") == depth).groupBy(*prefix).agg(F.count("*").alias("paths"), F.sum("n").alias("n"))
        large = saved(prefixes.filter(F.col("paths") > GROUP_PATHS), "large-prefixes")
        if large.isEmpty():
            break
        # The count of a prefix whose paths go to several groups is known from here.
        extended.append(large.filter(F.col("n") >= min_count).select(F.array(*prefix).alias("phrase"), "n"))
        dealt = dealt.join(large.select(*prefix, F.lit(1).alias("more")), prefix, "left")
        dealt = dealt.withColumn("depth", F.col("depth") + F.coalesce("more", F.lit(0))).drop("more")
    dealt_by = F.xxhash64(*[F.when(F.col("depth") > k, F.col(c)) for k, c in enumerate(names)])
    dealt = dealt.withColumn("group", F.pmod(dealt_by, F.lit(1 + found.count() // GROUP_PATHS)))

    def build(rows: pa.Table) -> pa.Table:
        n, least = rows.column("n").to_numpy(), rows.column("depth").to_numpy()
        there = np.array([rows.column(c).is_valid().to_numpy() for c in names])
        words = np.array([rows.column(c).fill_null(0).to_numpy() for c in names])
        order = np.lexsort([x for pair in zip(words[::-1], there[::-1]) for x in pair])
        n, least, there, words = n[order], least[order], there[:, order], words[:, order]
        phrases, totals = [], []
        new = np.arange(len(n)) == 0
        for depth in range(1, longest + 1):
            new[1:] |= (words[depth - 1, 1:] != words[depth - 1, :-1]) | (there[depth - 1, 1:] != there[depth - 1, :-1])
            starts = np.flatnonzero(new)
            total = np.add.reduceat(n, starts)
            kept = (total >= min_count) & there[depth - 1, starts] & (depth >= least[starts])
            phrases += words[:depth, starts[kept]].T.tolist()
            totals += total[kept].tolist()
        return pa.table({"phrase": pa.array(phrases, pa.list_(pa.int64())), "n": pa.array(totals, pa.int64())})

    out = dealt.groupBy("group").applyInArrow(build, "phrase array<long>, n long")
    for more in extended:
        out = out.unionByName(more)
    return out


def collocations(docs: DataFrame, longest: int = 5, min_count: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    A phrase has two to ``longest`` words (``longest`` is 2 or more) and stands
    ``min_count`` times or more within the pieces of ``docs(text, lang)`` between
    punctuation or line ends, A-Z in lower case.  Its score compares its count with that of its
    parts, 1000 * a * n / (l * r) rounded down, for the cut into two parts that
    gives the lowest score.  Phrases that occur only inside a longer one are left
    out.  Returns ``lang, rank, phrase, a, l, r, n, score``.  A missing text has
    no words, a missing language is ``und``; repeated rows count as often as they
    come.  Ties go to the more frequent phrase, then by the bytes of its text.
    """
    words = saved(word_counts(docs), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = words.filter(F.col("n") >= min_count)
    pairs = saved(pair_counts(docs, bit_table(frequent)).filter(F.col("n") >= min_count), "pairs")
    phrases = saved(subtree_counts(saved(paths(docs, bit_table(pairs), longest), "paths"), longest, min_count), "phrases")

    # A phrase goes if a longer one that holds it is as frequent.
    parts = F.expr("flatten(transform(sequence(2, size(phrase) - 1), k -> transform(sequence(1, size(phrase) - k + 1), i -> slice(phrase, i, k))))")
    inside = phrases.filter(F.size("phrase") > 2).select(F.explode(parts).alias("phrase"), "n").groupBy("phrase").agg(F.max("n").alias("in_longer"))
    kept = phrases.join(inside, "phrase", "left").filter("in_longer IS NULL OR in_longer < n").select("phrase", F.col("n").alias("a"))

    spelled = (kept.select("phrase", "a", F.posexplode("phrase").alias("place", "key")).join(frequent.select("key", "lang", "word"), "key")
               .groupBy("phrase", "a").agg(F.min("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelling")))
    counts = saved(phrases.unionByName(frequent.select(F.array("key").alias("phrase"), "n")), "phrase-counts")
    cuts = spelled.select("*", F.explode(F.expr("sequence(1, size(phrase) - 1)")).alias("cut")).withColumns({
        "left": F.expr("slice(phrase, 1, cut)"), "right": F.expr("slice(phrase, cut + 1, size(phrase) - cut)")})
    cuts = cuts.join(counts.select(F.col("phrase").alias("left"), F.col("n").alias("l")), "left")
    cuts = cuts.join(counts.select(F.col("phrase").alias("right"), F.col("n").alias("r")), "right").join(totals, "lang")
    whole = lambda c: f"CAST({c} AS DECIMAL(17, 0))"
    score = F.expr(f"(CAST(1000 AS DECIMAL(4, 0)) * {whole('a')} * {whole('total')}) div ({whole('l')} * {whole('r')})")
    scored = cuts.withColumn("score", score).groupBy("phrase", "a", "lang", "total", "spelling").agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"))
    named = scored.select("lang", F.array_join(F.transform("spelling", lambda x: x["word"]), " ").alias("phrase"), "a", "low.l", "low.r", F.col("total").alias("n"), "low.score")
    ranked = top_k_per_group(named, "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], top, "phrase")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
