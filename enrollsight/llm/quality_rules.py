"""Rule-based quality filter, in DataFrame functions throughout.

Rules run as a cascade: a document that one rule rejects is not put to the next.
How long a rule takes and how many documents it rejects is measured on a sample,
and the rules with the most rejections for their time come first.  The order
changes the cost only, never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
#: Words in a window whose repetition within a text counts.
WINDOW = 5
#: Documents in the sample that orders the rules, at most, and characters in each of them.
SAMPLE_ROWS, SAMPLE_CHARACTERS = 500, 50_000
#: Times that a rule is put to each document of the sample, so that it takes far longer than starting a job.
REPEATS = 30

#: What rejects a document, over its text and the columns of :func:`measure_texts`.
RULES: Mapping[str, str] = {
    "symbols": "100 * n_symbols > 8 * word_chars",
    "word length": "word_chars < 2 * n_words OR word_chars > 25 * n_words",
    "repeated lines": "100 * n_dup_lines > 50 * n_lines",
    "capitals": "100 * regexp_count(text, '[A-Z]') > 50 * word_chars",
    "digits": "100 * regexp_count(text, '[0-9]') > 50 * word_chars",
}


def measure_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` and counts of the text's words, characters and repetitions, for every row.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_lines`` and ``n_dup_lines`` (lines with a word; those equal to an
    earlier one), ``n_repeat_words`` (words in five-word windows found more than
    once in the text).  A missing text counts as an empty one.
    """
    words = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    words = words.select("doc_id", "text", F.filter(F.split("text", SPACES), lambda w: w != "").alias("words"),
                         F.filter(F.split("text", "\n"), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]"))).alias("lines"))
    counted = words.select(
        "doc_id", "text", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    starts = F.sequence(F.lit(0), F.size("hashes") - WINDOW)
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]))
    counted = counted.withColumn("windows", F.when(F.size("hashes") >= WINDOW, windows).otherwise(F.array().cast("array<bigint>"))).drop("hashes")
    # Only texts with a repeated window are sorted to find out which ones they are.
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    counted = counted.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed)).drop("windows")
    same = lambda x, i, k: F.coalesce(F.get("placed", i + k)["h"] == x["h"], F.lit(False))
    repeated = F.filter("placed", lambda x, i: ((i > 0) & same(x, i, -1)) | same(x, i, 1))
    counted = counted.withColumn("repeats", F.array_sort(F.transform(repeated, lambda x: x["i"]))).drop("placed")
    covered = F.aggregate("repeats", F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")), lambda a, i: F.struct(
        (a["words"] + F.least(F.lit(WINDOW), i - a["last"])).alias("words"), i.alias("last")), lambda a: a["words"])
    return counted.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("repeats")


def order_rules(docs: DataFrame, rules: Mapping[str, str] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules' names, those with the most rejections per second on a sample first.

    The sample is the table's first ``sample_rows`` rows that aren't very long, for
    which only as many files are read as it takes.  A rule's time is the shorter of
    two runs, less that of a run without a rule.
    """
    short = docs.filter(F.coalesce(F.length("text"), F.lit(0)) <= SAMPLE_CHARACTERS)
    first = short.select(F.col("doc_id").cast("long").alias("doc_id"), "text").take(sample_rows)
    sample = measure_texts(docs.sparkSession.createDataFrame(first, "doc_id long, text string").coalesce(1)).persist()
    rows = sample.count()
    repeated = sample.withColumn("again", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))))

    def run(condition: str) -> tuple[float, float]:
        seconds = []
        for _ in range(2):
            start = time.perf_counter()
            rejected = repeated.agg(F.count_if(F.expr(condition))).first()[0]
            seconds.append(time.perf_counter() - start)
        return min(seconds), rejected / REPEATS

    run("again < 0")
    idle = run("again < 0")[0]
    worth = {name: (n + 0.5) / (rows + 1) / max(seconds - idle, 1e-3) for name, (seconds, n) in ((k, run(r)) for k, r in rules.items())}
    sample.unpersist()
    return sorted(rules, key=lambda name: -worth[name])


def passes(order: list[str], rules: Mapping[str, str] = RULES) -> Column:
    """True where no rule rejects; later rules are not evaluated once one does."""
    kept = F.lit(True)
    for name in reversed(order):
        kept = F.when(F.expr(rules[name]), F.lit(False)).otherwise(kept)
    return kept


def judge_documents(docs: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """Measure every document and decide whether it is kept.

    Returns the counts of :func:`measure_texts` with ``base_failed`` (fewer than
    ten words, or over a fifth of them in repeated windows) and ``kept``: neither
    that nor rejected by a rule.  Empty and missing texts fail.
    """
    measured = measure_texts(docs)
    kept = passes(order_rules(docs, rules), rules)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(kept)).drop("text")
