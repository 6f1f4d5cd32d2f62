"""Upkeep of the film catalogue.  Jobs take ``(spark, location)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollsight.operators.components import connected_components
from enrollsight.operators.ratings import title_year
from enrollsight.operators.titles import near_names
from enrollsight.sources.tables import load_movies
from enrollsight.sources.workspace import saved


def duplicate_films(spark: SparkSession, location: str | None) -> DataFrame:
    """movieId, main_movie_id, films: films entered more than once under equal or nearly equal titles.

    Titles match if their years agree and at most a tenth of the longer name's
    characters must change, case aside.  Groups are what matches connect; the
    main film is the one with the lowest id.  Equal titles are one row before
    any are compared.
    """
    films = title_year(load_movies(spark, location)).select("movieId", F.lower("clean_title").alias("name"), F.col("release_year").alias("year"))
    names = saved(films.groupBy("name", "year").agg(F.min("movieId").alias("id"), F.count("*").alias("n")), "film-names")
    roots = connected_components(near_names(names))
    groups = names.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("main_movie_id", F.coalesce("root", "id"))
    sizes = groups.groupBy("main_movie_id").agg(F.sum("n").alias("films")).filter("films > 1")
    groups = saved(groups.join(sizes, "main_movie_id").select("name", "year", "main_movie_id", "films"), "film-groups")
    same = (films.name == groups.name) & films.year.eqNullSafe(groups.year)
    return films.join(groups, same).select("movieId", "main_movie_id", "films")
