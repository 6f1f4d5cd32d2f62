"""Column expressions for ratings and the film catalogue.

Time parts are taken from epoch seconds, so days, hours, months and years are
UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from enrollsight.schema import STAR_VALUES

RATING_COLUMNS = ["userId", "movieId", "rating", "rated_at"]


def is_star_value(rating: Column | str = "rating") -> Column:
    """True for 0.5, 1.0, ..., 5.0; false for NULL, NaN and anything else."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return F.coalesce(r.isin(STAR_VALUES), F.lit(False))


def rating_problem() -> Column:
    """The first validation rule a ratings row breaks, or NULL when it is valid.

    Rules, in order: null_user, null_movie, null_rating, bad_rating, null_time.
    """
    return (
        F.when(F.col("userId").isNull(), F.lit("null_user"))
        .when(F.col("movieId").isNull(), F.lit("null_movie"))
        .when(F.col("rating").isNull(), F.lit("null_rating"))
        .when(~is_star_value("rating"), F.lit("bad_rating"))
        .when(F.col("rated_at").isNull(), F.lit("null_time"))
    )


def is_fully_valid() -> Column:
    """All four columns present and the rating a star value."""
    return (
        F.col("userId").isNotNull()
        & F.col("movieId").isNotNull()
        & F.col("rated_at").isNotNull()
        & is_star_value("rating")
    )


def is_counted_rating() -> Column:
    """A rating that counts for film reports: a film id and a star value; user and time may be NULL."""
    return F.col("movieId").isNotNull() & is_star_value("rating")


def genre_items(genres: Column | str = "genres") -> Column:
    """Split a ``|``-separated genre list into distinct trimmed, non-empty items."""
    g = F.col(genres) if isinstance(genres, str) else genres
    items = F.transform(F.split(g, r"\|"), lambda s: F.regexp_replace(s, r"(?U)^\s+|\s+$", ""))
    return F.array_distinct(F.filter(items, lambda s: s != F.lit("")))


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space of any script."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def half_up_mean_2dp(sum_halves: Column, count: Column) -> Column:
    """Mean of half-star ratings, rounded half-up to 2 decimals, as decimal(10,2).

    ``sum_halves`` is the sum of ``rating * 2`` (an integer), so the rounding is
    done in exact integer arithmetic: floor((100 * halves + n) / (2 * n)) / 100.
    """
    cents = F.floor((F.lit(100) * sum_halves + count) / (F.lit(2) * count))
    return (cents.cast("decimal(20,0)") / F.lit(100)).cast("decimal(10,2)")


def halves(rating: Column | str = "rating") -> Column:
    r = F.col(rating) if isinstance(rating, str) else rating
    return (r * F.lit(2)).cast("bigint")


def utc_day(ts: Column | str = "rated_at") -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / F.lit(86400)).cast("int"))


def utc_month(ts: Column | str = "rated_at") -> Column:
    return F.trunc(utc_day(ts), "month")


def utc_year(ts: Column | str = "rated_at") -> Column:
    return F.year(utc_day(ts))


def utc_hour(ts: Column | str = "rated_at") -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(t) / F.lit(3600)) * F.lit(3600))
