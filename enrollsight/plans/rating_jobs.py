"""Rating jobs.  Each takes ``(spark, location)`` and returns a DataFrame.

``location`` is the folder holding ``ratings.parquet`` and ``movies.parquet``
(``None`` resolves the catalog tables).  Ratings are read with their explicit
schema.  Jobs that keep tables (clean ratings, quarantine, latest ratings,
reports) write them under a fresh folder of the session's shared checkpoint
folder unless given a path, and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrollsight.functions.ratings import (
    RATING_COLUMNS,
    genre_items,
    is_fully_valid,
    utc_month,
    utc_year,
)
from enrollsight.operators import ratings as R
from enrollsight.schema import RATINGS_SCHEMA, STAR_VALUES
from enrollsight.sources.reports import publish
from enrollsight.sources.tables import load_movies, load_ratings
from enrollsight.sources.versions import append_rows, current_number, read_appended, read_current, replace_table
from enrollsight.sources.workspace import fresh_dir

#: Join keys that one film's users are spread over.
SALTS = 16
#: Seconds in a quarter of the versions table, 90 days.
QUARTER = 90 * 86_400
#: Columns of the versions table.
VERSIONS_SCHEMA = T.StructType([*RATINGS_SCHEMA.fields, T.StructField("quarter", T.LongType())])

# ---------------------------------------------------------------- ingest


def quarantine_invalid_ratings(spark: SparkSession, location: str | None,
                               path: str | None = None) -> DataFrame:
    """Every invalid ratings row with the first rule it breaks, written as the quarantine table."""
    q = R.quarantine(load_ratings(spark, location))
    return replace_table(q, path or fresh_dir(spark, "ratings_quarantine"))


def ingest_ratings(spark: SparkSession, location: str | None, clean_path: str | None = None,
                   quarantine_path: str | None = None) -> DataFrame:
    """Quarantine invalid rows, collapse exact repeats and write the clean ratings table."""
    raw = load_ratings(spark, location)
    base = fresh_dir(spark, "ratings_ingest")
    replace_table(R.quarantine(raw), quarantine_path or f"{base}/quarantine")
    return replace_table(R.clean_ratings(raw), clean_path or f"{base}/clean")


def latest_ratings(versions: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per (userId, movieId) of a versions table: the rating of the newest row
    (highest rating on a time tie) and the number of distinct valid rows of the pair.

    ``known`` is such a result for other rows, to which these are added.  All values
    are aggregates combined per task (a maximum of (rated_at, rating) and a sum), so a
    pair with very many versions costs one partial row per task.
    """
    rows = versions.select(*RATING_COLUMNS, F.lit(1).cast("long").alias("versions"))
    latest = F.max(F.struct(F.col("rated_at"), F.col("rating")))
    out = (rows if known is None else rows.unionByName(known)).groupBy("userId", "movieId").agg(latest.alias("_l"), F.sum("versions").alias("versions"))
    return out.select(
        "userId", "movieId", F.col("_l.rating").alias("rating"), F.col("_l.rated_at").alias("rated_at"), "versions"
    )


def new_versions(table: DataFrame | None, arriving: DataFrame) -> DataFrame:
    """The distinct valid ratings among ``arriving`` that the versions table doesn't hold yet, with their quarter.

    Adding them makes the table a set union, so merging the same rows again, or
    in any order or batches, gives the same table; the current rating of a pair
    is read from it with :func:`latest_ratings`, so a late row never replaces a
    newer one.  Only stored quarters in which some arriving row was given are read.
    """
    quarter = F.floor(F.unix_seconds("rated_at") / QUARTER).alias("quarter")
    rows = arriving.filter(is_fully_valid()).select(*RATING_COLUMNS, quarter)
    if table is None:
        return rows.distinct()
    # The calendar bounds this list, however many ratings arrive.
    quarters = [r.quarter for r in rows.select("quarter").distinct().collect()]
    return rows.distinct().join(table.filter(F.col("quarter").isin(quarters)), rows.columns, "left_anti")


def latest_rating_per_user_movie(spark: SparkSession, location: str | None,
                                 path: str | None = None) -> DataFrame:
    """Add the ratings to the versions table under ``path``, merge the new ones into the
    latest-rating table beside it and return that.

    Each state of the latest-rating table has the number of the last batch of versions
    it holds, so after a stop between the two writes the next run merges what is missing.
    """
    base = path or fresh_dir(spark, "latest_ratings")
    versions, latest = f"{base}/versions", f"{base}/latest"
    new = new_versions(read_appended(spark, versions, VERSIONS_SCHEMA), load_ratings(spark, location))
    append_rows(new.hint("rebalance", F.col("quarter")), versions, by="quarter")
    merged = current_number(spark, latest)
    missing = read_appended(spark, versions, VERSIONS_SCHEMA, after=merged)
    known = read_current(spark, latest) if merged else None
    return replace_table(latest_ratings(missing, known), latest, current_number(spark, versions))


# ---------------------------------------------------------------- film and user statistics


def movie_rating_stats(spark: SparkSession, location: str | None) -> DataFrame:
    """Per film with counted ratings: n_ratings, n_users, mean/min/max and catalogue membership.

    Exact repeats collapse in a distinct that is combined per task before its
    shuffle, so even a huge group of copies reaches one reducer as a few rows;
    the distinct-user count then starts from (film, user) keys.
    """
    counted = R.counted_ratings(load_ratings(spark, location))
    stats = counted.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("userId").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    known = load_movies(spark, location).select("movieId", F.lit(True).alias("in_catalog"))
    return stats.join(known, "movieId", "left").select(
        "movieId", "n_ratings", "n_users", "mean_rating", "min_rating", "max_rating",
        F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog"),
    )


def movie_genre_pairs(spark: SparkSession, location: str | None) -> DataFrame:
    """One row per film and distinct cleaned genre item."""
    return R.genre_pairs(load_movies(spark, location))


def top_movies_per_genre(spark: SparkSession, location: str | None, k: int = 10) -> DataFrame:
    """The k most rated catalogue films per genre with their count and half-up mean."""
    films = R.per_film(R.counted_ratings(load_ratings(spark, location)))
    pairs = R.genre_pairs(load_movies(spark, location))
    rows = films.join(pairs, "movieId")
    top = R.top_k_per_group(rows, "genre", [F.col("n_ratings").desc(), F.col("movieId").asc()], k, "movieId")
    return top.select(
        "genre", F.col("rank").cast("int").alias("rank"), "movieId", "n_ratings",
        R.mean_2dp().alias("avg_rating"),
    )


def orphan_ratings(spark: SparkSession, location: str | None) -> DataFrame:
    """Films named by ratings but absent from the catalogue: distinct rows and time range.

    Rows are aggregated per film before the anti-join, so the join sees one row
    per film and a hot film never lands whole in one join task.
    """
    rows = load_ratings(spark, location).filter(F.col("movieId").isNotNull()).distinct()
    per = rows.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    movies = load_movies(spark, location).select("movieId")
    return per.join(movies, "movieId", "left_anti")


def rating_value_histogram(spark: SparkSession, location: str | None) -> DataFrame:
    """Rows and share of each of the ten star values among counted ratings."""
    counted = R.counted_ratings(load_ratings(spark, location))
    counts = counted.groupBy("rating").agg(F.count(F.lit(1)).alias("rows"))
    stars = spark.createDataFrame([(v,) for v in STAR_VALUES], "rating double")
    # Ten star values: both sides of this join and the window below are ten rows.
    full = stars.join(F.broadcast(counts), "rating", "left").select(
        "rating", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )
    total = F.sum("rows").over(Window.partitionBy())
    return full.select("rating", "rows", F.when(total > 0, F.col("rows") / total).cast("double").alias("share"))


def user_activity_stats(spark: SparkSession, location: str | None) -> DataFrame:
    """Per user: ratings, distinct films, mean rating, first and last rating time."""
    clean = R.clean_ratings(load_ratings(spark, location))
    return clean.groupBy("userId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("movieId").alias("n_movies"),
        F.avg("rating").alias("mean_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def monthly_rating_trend(spark: SparkSession, location: str | None) -> DataFrame:
    """Valid ratings, distinct raters and mean rating per UTC calendar month."""
    clean = R.clean_ratings(load_ratings(spark, location))
    return clean.groupBy(utc_month("rated_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("userId").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
    )


def genre_year_rating_rollup(spark: SparkSession, location: str | None) -> DataFrame:
    """Counts and half-up means per (genre, year), per genre and overall (ROLLUP).

    Ratings are first pre-aggregated per (film, year), so the join with the
    catalogue and the genre explosion see one row per film-year, not per rating.
    """
    clean = R.clean_ratings(load_ratings(spark, location))
    per = clean.groupBy("movieId", utc_year("rated_at").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(R.halves("rating")).alias("h")
    )
    rows = per.join(R.genre_pairs(load_movies(spark, location)), "movieId")
    out = rows.rollup("genre", "year").agg(F.sum("n").alias("n_ratings"), F.sum("h").alias("sum_halves"))
    return out.select(
        "genre", F.col("year").cast("int").alias("year"), "n_ratings", R.mean_2dp().alias("avg_rating")
    )


def movie_release_year(spark: SparkSession, location: str | None) -> DataFrame:
    """Clean title and the release year written as a trailing '(dddd)' of each catalogue title."""
    return R.title_year(load_movies(spark, location))


def shared_title_films(spark: SparkSession, location: str | None) -> DataFrame:
    """Trimmed titles held by two or more films, with their ids in ascending order."""
    movies = load_movies(spark, location).select(R.strip_ws("title").alias("title"), "movieId")
    grouped = movies.groupBy("title").agg(
        F.count(F.lit(1)).alias("films"), F.sort_array(F.collect_list("movieId")).alias("movie_ids")
    )
    return grouped.filter(F.col("films") > 1)


def approx_distinct_raters_per_movie(spark: SparkSession, location: str | None) -> DataFrame:
    """HyperLogLog estimate of distinct raters per film, within a few percent (partial sketches
    merge, so the hottest film costs one small sketch per task), and the exact row count."""
    rows = load_ratings(spark, location).filter(F.col("movieId").isNotNull())
    return rows.groupBy("movieId").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", F.lit(14))).alias("raters"), F.count(F.lit(1)).alias("n_rows")
    )


def approx_median_rating_per_movie(spark: SparkSession, location: str | None) -> DataFrame:
    """Approximate median of each film's counted ratings (mergeable quantile sketch)."""
    counted = R.counted_ratings(load_ratings(spark, location))
    return counted.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.percentile_approx("rating", 0.5, 10000).alias("median_rating"),
    )


# ---------------------------------------------------------------- published reports


def top_average_report(ratings: DataFrame, movies: DataFrame, k: int = 10, min_count: int = 1) -> DataFrame:
    """The k catalogue films with the highest half-up mean of counted ratings (ties: smaller movieId)."""
    films = R.per_film(R.counted_ratings(ratings)).filter(F.col("n_ratings") >= min_count)
    rows = films.join(R.catalogue(movies), "movieId").withColumn("avgRating", R.mean_2dp())
    # orderBy + limit plans as a top-k (per-partition top-k, then a merge of k rows per task).
    return rows.orderBy(F.col("avgRating").desc(), F.col("movieId").asc()).limit(k).select(
        "movieId", "title", "avgRating"
    )


def genre_average_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Half-up mean of counted ratings per genre item, a rating counted once per genre of its film."""
    films = R.per_film(R.counted_ratings(ratings))
    rows = films.join(R.genre_pairs(movies), "movieId")
    per_genre = rows.groupBy(F.col("genre").alias("genres")).agg(
        F.sum("n_ratings").alias("n_ratings"), F.sum("sum_halves").alias("sum_halves")
    )
    return per_genre.select("genres", R.mean_2dp().alias("avgRating"))


def top_count_report(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The k catalogue films with the most counted ratings (ties: smaller movieId)."""
    films = R.per_film(R.counted_ratings(ratings))
    rows = films.join(R.catalogue(movies), "movieId")
    return rows.orderBy(F.col("n_ratings").desc(), F.col("movieId").asc()).limit(k).select(
        "movieId", "title", F.col("n_ratings").cast("int").alias("ratingCnt")
    )


def publish_top_average_report(spark: SparkSession, location: str | None, path: str | None = None,
                               min_count: int = 1) -> DataFrame:
    """Publish :func:`top_average_report` keyed by movieId with an update time; returns the table."""
    report = top_average_report(load_ratings(spark, location), load_movies(spark, location), min_count=min_count)
    return publish(report, ["movieId"], path=path or fresh_dir(spark, "report_top_average"))


def publish_genre_average_report(spark: SparkSession, location: str | None, path: str | None = None) -> DataFrame:
    """Publish :func:`genre_average_report` keyed by genre with an update time; returns the table."""
    report = genre_average_report(load_ratings(spark, location), load_movies(spark, location))
    return publish(report, ["genres"], path=path or fresh_dir(spark, "report_genre_average"))


def publish_top_count_report(spark: SparkSession, location: str | None, path: str | None = None) -> DataFrame:
    """Publish :func:`top_count_report` keyed by movieId with an update time; returns the table."""
    report = top_count_report(load_ratings(spark, location), load_movies(spark, location))
    return publish(report, ["movieId"], path=path or fresh_dir(spark, "report_top_count"))


def top_by_average_rating(spark: SparkSession, location: str | None, k: int = 10, min_count: int = 1) -> DataFrame:
    """The k catalogue films with the highest half-up mean rating (ties: smaller movieId)."""
    return top_average_report(load_ratings(spark, location), load_movies(spark, location), k, min_count)


def average_rating_by_genre(spark: SparkSession, location: str | None) -> DataFrame:
    """Half-up mean rating of every genre, each rating counted once per distinct genre of its film."""
    return genre_average_report(load_ratings(spark, location), load_movies(spark, location))


def top_by_rating_count(spark: SparkSession, location: str | None, k: int = 10) -> DataFrame:
    """The k catalogue films with the most counted ratings (ties: smaller movieId)."""
    return top_count_report(load_ratings(spark, location), load_movies(spark, location), k)


def genre_audience(spark: SparkSession, location: str | None) -> DataFrame:
    """Per genre: distinct raters, distinct rated films, valid ratings, and the density of
    that user x film matrix (ratings / (raters * films)), the sparsity a recommender faces.

    Ratings are first reduced to one row per (film, user) with its count; the
    genre join then sees pairs, and the distinct counts per genre start from
    (genre, user) and (genre, film) keys, which spread even the largest genre.
    The join deals each film's users to ``SALTS`` keys, so the hottest film
    doesn't meet in one task.  It shuffles both sides: the films times their keys
    are too many to send to every executor.
    """
    clean = R.clean_ratings(load_ratings(spark, location))
    pairs = clean.groupBy("movieId", "userId").agg(F.count(F.lit(1)).alias("n"))
    pairs = pairs.withColumn("_salt", F.pmod(F.xxhash64("userId"), F.lit(SALTS)).cast("int"))
    films = load_movies(spark, location).select("movieId", genre_items("genres").alias("items"))
    films = films.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    rows = pairs.join(films.hint("merge"), ["movieId", "_salt"]).withColumn("genre", F.explode("items"))
    out = rows.groupBy("genre").agg(
        F.count_distinct("userId").alias("n_users"),
        F.count_distinct("movieId").alias("n_movies"),
        F.sum("n").alias("n_ratings"),
    )
    return out.withColumn(
        "density", (F.col("n_ratings") / (F.col("n_users") * F.col("n_movies"))).cast("double")
    )
