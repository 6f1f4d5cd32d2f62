"""What happened in a user's or a film's past: active spells, and counts as of a moment.

A history is read in one piece, after one shuffle of its rows.  Only that of a
very active user or a very popular film is read in parts of time, so that it is
never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrollsight.functions.ratings import halves
from enrollsight.sources.workspace import saved

#: Share of all rows from which on a key is frequent.
FREQUENT_SHARE = 1 / 4096
#: Length of the parts in which the past of a frequent key is summed: 30 days.
PART_MICROS = 30 * 86_400_000_000


def frequent_keys(rows: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` with at least ``FREQUENT_SHARE`` of the rows, so ``1 / FREQUENT_SHARE`` at most."""
    counts = rows.groupBy(key).agg(F.count("*").alias("n"))
    return saved(counts.filter(F.col("n") >= rows.count() * FREQUENT_SHARE).select(key), "frequent-keys")


def activity_spells(rows: DataFrame, gap_micros: int, frequent: DataFrame) -> DataFrame:
    """``userId, started_at, ended_at, n_ratings, n_movies`` of spells with more than ``gap_micros`` between them.

    ``rows`` are distinct ratings and ``frequent`` the users whose history is read in parts.
    """
    timed = rows.select("userId", "movieId", F.unix_micros("rated_at").alias("at"))
    by_time = Window.partitionBy("userId").orderBy("at")
    before = F.lag("at").over(by_time)
    whole = timed.join(F.broadcast(frequent), "userId", "left_anti")
    whole = whole.withColumn("start", F.when(before.isNull() | (F.col("at") - before > gap_micros), F.col("at")))
    whole = whole.withColumn("start", F.last("start", ignorenulls=True).over(by_time))
    found = whole.groupBy("userId", "start").agg(F.max("at").alias("end"), F.count("*").alias("n_ratings"), F.count_distinct("movieId").alias("n_movies"))
    found = found.unionByName(_spells_of_parts(timed.join(F.broadcast(frequent), "userId", "left_semi"), gap_micros))
    return found.select("userId", F.timestamp_micros("start").alias("started_at"), F.timestamp_micros("end").alias("ended_at"), "n_ratings", "n_movies")


def _spells_of_parts(timed: DataFrame, gap_micros: int) -> DataFrame:
    """``userId, start, end, n_ratings, n_movies``.

    Two of a user's ratings in the same stretch of ``gap_micros`` always belong to
    one spell, so only stretches are brought into order.
    """
    parts = timed.groupBy("userId", F.floor(F.col("at") / gap_micros).alias("part"), "movieId").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n"))
    stretches = parts.groupBy("userId", "part").agg(F.min("first").alias("from"), F.max("last").alias("to"))
    by_time = Window.partitionBy("userId").orderBy("part")
    before = F.lag("to").over(by_time)
    starts = stretches.withColumn("start", F.when(before.isNull() | (F.col("from") - before > gap_micros), F.col("from")))
    starts = starts.select("userId", "part", F.last("start", ignorenulls=True).over(by_time).alias("start"))
    return parts.join(starts, ["userId", "part"]).groupBy("userId", "start").agg(
        F.max("last").alias("end"), F.sum("n").alias("n_ratings"), F.count_distinct("movieId").alias("n_movies"))


def with_past(rows: DataFrame, frequent: dict[str, DataFrame]) -> DataFrame:
    """Add what was known of each rating's film and user before it, to distinct ratings.

    These are film_ratings_before, film_mean_before, user_ratings_before and
    user_mean_before: count and mean of the rows of the same film or user with an
    earlier ``rated_at``.  ``frequent`` has the films and users, by column, whose
    past is summed in parts.
    """
    out = rows.select("userId", "movieId", halves("rating").alias("stars"), F.unix_micros("rated_at").alias("at"))
    for key, name in (("movieId", "film"), ("userId", "user")):
        out = _with_sums(out, key, name, F.broadcast(frequent[key]))
    sums = [(F.col(f"{name}_n").alias(f"{name}_ratings_before"),
             F.when(F.col(f"{name}_n") > 0, F.col(f"{name}_stars") / 2 / F.col(f"{name}_n")).alias(f"{name}_mean_before")) for name in ("film", "user")]
    return out.select("userId", "movieId", (F.col("stars") / 2).alias("rating"), F.timestamp_micros("at").alias("rated_at"), *sums[0], *sums[1])


def _with_sums(timed: DataFrame, key: str, name: str, frequent: DataFrame) -> DataFrame:
    """Add ``{name}_n`` and ``{name}_stars``: number and sum of ``stars`` of the key's rows before ``at``."""
    part = F.floor(F.col("at") / PART_MICROS)
    # The calendar bounds the parts of each frequent key.
    parts = timed.join(frequent, key, "left_semi").groupBy(key, part.alias("part")).agg(F.count("*").alias("n"), F.sum("stars").alias("sum"))
    earlier = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(key, "part", F.sum("n").over(earlier).alias("n_parts"), F.sum("sum").over(earlier).alias("sum_parts"))
    in_parts = timed.join(frequent.withColumn("frequent", F.lit(True)), key, "left").withColumn("part", F.when(F.col("frequent"), part)).drop("frequent")
    before = Window.partitionBy(key, "part").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    summed = in_parts.withColumns({"n": F.count("*").over(before), "sum": F.sum("stars").over(before)}).join(F.broadcast(parts), [key, "part"], "left")
    total = lambda *columns: sum(F.coalesce(F.col(c), F.lit(0)) for c in columns)
    return summed.select(*timed.columns, total("n", "n_parts").alias(f"{name}_n"), total("sum", "sum_parts").alias(f"{name}_stars"))
