"""How users come, stay and return, and what was known when they rated.  Jobs take ``(spark, location)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrollsight.functions.ratings import is_fully_valid, utc_day
from enrollsight.operators import ratings as R
from enrollsight.operators.history import activity_spells, frequent_keys, with_past
from enrollsight.sources.tables import load_ratings

#: Days without a rating after which a user's next one begins a new spell.
GAP_DAYS = 30
MICROS_IN_DAY = 86_400_000_000


def user_retention_cohorts(spark: SparkSession, location: str | None) -> DataFrame:
    """cohort_month, months_later, users, cohort_users, share: how many users of a first month rate again later.

    A user shrinks to the set of their active months, which the calendar bounds;
    everything else is counted from these sets.
    """
    day = utc_day("rated_at")
    month = F.year(day) * 12 + F.month(day) - 1
    users = load_ratings(spark, location).filter(is_fully_valid()).groupBy("userId").agg(F.collect_set(month).alias("months"))
    later = users.withColumn("first", F.array_min("months")).select("first", F.explode("months").alias("month"))
    counts = later.groupBy("first", (F.col("month") - F.col("first")).alias("months_later")).agg(F.count("*").alias("users"))
    of_cohort = F.max(F.when(F.col("months_later") == 0, F.col("users"))).over(Window.partitionBy("first"))
    cohort = F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1))
    return counts.withColumn("cohort_users", of_cohort).select(
        cohort.alias("cohort_month"), "months_later", "users", "cohort_users", (F.col("users") / F.col("cohort_users")).alias("share"))


def user_activity_spells(spark: SparkSession, location: str | None, gap_days: int = GAP_DAYS) -> DataFrame:
    """userId, started_at, ended_at, n_ratings, n_movies: stretches in which a user never pauses for over ``gap_days``."""
    ratings = load_ratings(spark, location).filter(is_fully_valid())
    return activity_spells(R.clean_ratings(ratings), gap_days * MICROS_IN_DAY, frequent_keys(ratings, "userId"))


def past_rating_features(spark: SparkSession, location: str | None) -> DataFrame:
    """Every distinct valid rating with what was known of its film and its user before it.

    Adds film_ratings_before, film_mean_before, user_ratings_before and
    user_mean_before.  Ratings given at the same moment don't see each other.
    """
    ratings = load_ratings(spark, location).filter(is_fully_valid())
    return with_past(R.clean_ratings(ratings), {key: frequent_keys(ratings, key) for key in ("movieId", "userId")})
