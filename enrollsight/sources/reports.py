"""Publishing a report table: checked key, update time, full replacement.

A report has a key that must be non-NULL and unique.  The check is one grouped
aggregate that stops at the first offending key.  ``update_time`` is the run's
``current_timestamp()``, which Spark evaluates once per query, so every row of
one publication carries the same value.

The table is replaced as a whole: either a Parquet table under a folder
(``path``) whose new version replaces the old one only when it is whole
(:mod:`enrollsight.sources.versions`), or a JDBC table (``jdbc_url``) written with overwrite + truncate so the
declared table (unique key, column types) is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollsight.sources.versions import read_current, replace_table


class KeyViolation(ValueError):
    """The report key has a NULL or a repeated value."""


def check_key(df: DataFrame, key: list[str]) -> None:
    """Raise :class:`KeyViolation` when a key column is NULL or a key value repeats (one pass)."""
    null_key = F.lit(False)
    for k in key:
        null_key = null_key | F.col(k).isNull()
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.max(null_key).alias("_null"))
    r = per_key.agg(F.max("_n").alias("most"), F.max("_null").alias("has_null")).collect()[0]
    if r["has_null"]:
        raise KeyViolation(f"NULL in report key {key}")
    if r["most"] is not None and r["most"] > 1:
        raise KeyViolation(f"repeated report key {key}")


def stamp(df: DataFrame) -> DataFrame:
    return df.withColumn("update_time", F.current_timestamp())


def publish(df: DataFrame, key: list[str], path: str | None = None,
            jdbc_url: str | None = None, table: str | None = None,
            jdbc_properties: dict | None = None) -> DataFrame:
    """Check the key, stamp the update time and replace the report table's rows.

    Returns the published rows as read back from the table.
    """
    if jdbc_url is not None and table is None:
        raise ValueError("a JDBC report needs a table name")
    if jdbc_url is None and path is None:
        raise ValueError("give a folder path or a JDBC url for the report")
    spark = df.sparkSession
    # A report is small; it is computed and stamped once, then checked and written from the cache.
    out = stamp(df).persist()
    try:
        check_key(out, key)
        if jdbc_url is not None:
            props = dict(jdbc_properties or {})
            out.write.option("truncate", "true").jdbc(jdbc_url, table, mode="overwrite", properties=props)
        else:
            replace_table(out, path)
    finally:
        out.unpersist()
    if jdbc_url is not None:
        return spark.read.jdbc(jdbc_url, table, properties=props)
    return read_current(spark, path)
