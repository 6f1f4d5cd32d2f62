"""Rating operators: validation, exact-repeat collapse, per-film pre-aggregation and top-k.

Ratings are heavily skewed (one film can hold a tenth of all rows), so every
grouping here is either partially aggregated before its shuffle (counts, sums,
min/max, sketches) or keyed on a well-spread composite key (the four rating
columns for exact repeats, user and film for re-ratings).  Top-k per group is
done in two salted stages so no group is ranked whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrollsight.functions.ratings import (
    RATING_COLUMNS,
    genre_items,
    half_up_mean_2dp,
    halves,
    is_counted_rating,
    is_fully_valid,
    rating_problem,
    strip_ws,
)


def classify(ratings: DataFrame) -> DataFrame:
    """Ratings with a ``reason`` column: the first rule broken, NULL when valid."""
    return ratings.withColumn("reason", rating_problem())


def quarantine(ratings: DataFrame) -> DataFrame:
    """Every invalid row (repeats included) with its four columns and reason."""
    return classify(ratings).filter(F.col("reason").isNotNull())


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Valid rows with exact repeats collapsed (re-ratings and unknown films kept)."""
    return ratings.filter(is_fully_valid()).select(*RATING_COLUMNS).distinct()


def counted_ratings(ratings: DataFrame) -> DataFrame:
    """Rows that count for film reports (film id and a star value), exact repeats once."""
    return ratings.filter(is_counted_rating()).select(*RATING_COLUMNS).distinct()


def per_film(counted: DataFrame) -> DataFrame:
    """movieId, n_ratings, sum_halves: pre-aggregated so later joins see one row per film."""
    return counted.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum(halves("rating")).alias("sum_halves")
    )


def catalogue(movies: DataFrame) -> DataFrame:
    """movieId with its trimmed title cut to 100 characters, and its genre items."""
    return movies.select(
        "movieId",
        F.substring(strip_ws("title"), 1, 100).alias("title"),
        genre_items("genres").alias("genre_items"),
    )


def genre_pairs(movies: DataFrame) -> DataFrame:
    """One row per film and distinct cleaned genre item."""
    return movies.select("movieId", F.explode(genre_items("genres")).alias("genre"))


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int,
                    salt_of: str, salts: int = 64, rank_name: str = "rank") -> DataFrame:
    """Exact top ``k`` rows per ``group`` by ``order`` (ties must be broken by ``order``).

    Stage one ranks within (group, hash(salt_of) mod salts) and keeps k rows per
    slice; the global top k of a group lies among those survivors, which stage
    two ranks per group.  A hot group is thus spread over ``salts`` tasks and
    the final window sees at most ``k * salts`` rows per group.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_of)), F.lit(salts)))
    w1 = Window.partitionBy(group, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= k)
    w2 = Window.partitionBy(group).orderBy(*order)
    ranked = survivors.withColumn(rank_name, F.row_number().over(w2)).filter(F.col(rank_name) <= k)
    return ranked.drop("_salt", "_r1")


def mean_2dp(sum_halves: str = "sum_halves", count: str = "n_ratings") -> Column:
    return half_up_mean_2dp(F.col(sum_halves), F.col(count))


def title_year(movies: DataFrame) -> DataFrame:
    """movieId, clean_title, release_year from a trailing '(dddd)' of the trimmed title."""
    t = strip_ws("title")
    pattern = r"(?sU)^(.*?)\s*\(([0-9]{4})\)$"
    has_year = t.rlike(pattern)
    return movies.select(
        "movieId",
        F.when(has_year, strip_ws(F.regexp_extract(t, pattern, 1))).otherwise(t).alias("clean_title"),
        F.when(has_year, F.regexp_extract(t, pattern, 2).cast("int")).alias("release_year"),
    )
