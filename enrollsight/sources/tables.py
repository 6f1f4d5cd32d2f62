"""Resolve input tables by name and conform them to the schema the jobs expect.

A table is looked up either in the session catalog (``location=None``) or as
``<location>/<name>.parquet``.  Conforming matches column names without regard
to case, widens integer ids to bigint, drops extra columns and fails with an
error naming the first missing or mistyped column.  No rows are read to do this:
it is a check on the analysed schema plus lazy column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrollsight.schema import (
    ID,
    MOVIES_SCHEMA,
    RATINGS_SCHEMA,
    SCORING_SCHEMA,
    TRAINING_SCHEMA,
)

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class SchemaMismatch(ValueError):
    """A required column is missing or has a type the jobs cannot use."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, name: str, location: str | None = None,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from the catalog, or from Parquet under ``location``.

    With ``schema`` the Parquet files are read with that explicit schema
    instead of the one stored in the files.
    """
    if location is None:
        return spark.read.table(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(location, name))


def conform(df: DataFrame, expected: T.StructType, table: str) -> DataFrame:
    """Project ``df`` onto ``expected``: case-insensitive names, checked types.

    Integer columns are accepted (and widened) where bigint is expected;
    every other mismatch raises :class:`SchemaMismatch` naming the column.
    """
    actual = {f.name.lower(): f for f in df.schema.fields}
    cols: list[Column] = []
    for want in expected.fields:
        got = actual.get(want.name.lower())
        if got is None:
            raise SchemaMismatch(f"{table}: missing column {want.name}")
        ok = type(got.dataType) is type(want.dataType)
        if not ok and isinstance(want.dataType, T.LongType):
            ok = isinstance(got.dataType, _INTEGRAL)
        if not ok:
            raise SchemaMismatch(
                f"{table}: column {want.name} has type {got.dataType.simpleString()}, "
                f"expected {want.dataType.simpleString()}"
            )
        cols.append(F.col(f"`{got.name}`").cast(want.dataType).alias(want.name))
    return df.select(*cols)


def require_not_null(col_name: str, table: str) -> Column:
    """The column itself, or a runtime error naming it when a NULL is met."""
    c = F.col(col_name)
    return F.when(c.isNull(), F.raise_error(F.lit(f"{table}: NULL in column {col_name}"))).otherwise(c)


def load_training(spark: SparkSession, location: str | None = None,
                  name: str = "aug_train") -> DataFrame:
    """The labelled enrollee table: id, the twelve features and target."""
    return conform(read_table(spark, name, location), TRAINING_SCHEMA, name)


def load_scoring(spark: SparkSession, location: str | None = None,
                 name: str = "aug_test") -> DataFrame:
    """The enrollee table to score: id and the twelve features; a NULL id fails."""
    df = conform(read_table(spark, name, location), SCORING_SCHEMA, name)
    return df.withColumn(ID, require_not_null(ID, name))


def load_ratings(spark: SparkSession, location: str | None = None,
                 name: str = "ratings") -> DataFrame:
    """Raw ratings read with their explicit schema (userId, movieId, rating, rated_at)."""
    df = read_table(spark, name, location, schema=RATINGS_SCHEMA if location else None)
    return conform(df, RATINGS_SCHEMA, name)


def load_movies(spark: SparkSession, location: str | None = None,
                name: str = "movies") -> DataFrame:
    """The film catalogue (movieId, title, genres)."""
    df = read_table(spark, name, location, schema=MOVIES_SCHEMA if location else None)
    return conform(df, MOVIES_SCHEMA, name)
