"""Tables that are replaced as a whole or grow by whole batches, and small logs of what is complete.

A new version of a table goes to a folder of its own.  Only when it is wholly
written does a row in the table's log name it, and readers follow the log.  A
stop at any point thus leaves the version before it readable and whole.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

LOG_SCHEMA = "number long, folder string"


def recorded(spark: SparkSession, log: str, schema: str) -> list[Row]:
    """Rows of a small log table; none if nothing has been recorded yet."""
    try:
        return spark.read.schema(schema).parquet(log).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def record(spark: SparkSession, log: str, schema: str, rows: list[tuple]) -> None:
    """Add rows to a log table, all or none."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(log)


def current_folder(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version of the table at ``path``."""
    rows = recorded(spark, f"{path}/log", LOG_SCHEMA)
    return f"{path}/{max(rows, key=lambda r: r.number).folder}" if rows else None


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the table at ``path``."""
    folder = current_folder(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no complete version of a table at {path}")
    return spark.read.parquet(folder)


def current_number(spark: SparkSession, path: str) -> int:
    """Number of the newest complete version of the table at ``path``; 0 if there is none."""
    return max((r.number for r in recorded(spark, f"{path}/log", LOG_SCHEMA)), default=0)


def _write_folder(df: DataFrame, path: str, number: int | None = None, by: str | None = None) -> str:
    """Write ``df`` to a new folder of the table at ``path`` and log it once it is whole."""
    spark = df.sparkSession
    folder = f"version={uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{folder}", partitionBy=by)
    number = number or current_number(spark, path) + 1
    record(spark, f"{path}/log", LOG_SCHEMA, [(number, folder)])
    return f"{path}/{folder}"


def replace_table(df: DataFrame, path: str, number: int | None = None) -> DataFrame:
    """Make ``df`` the newest version of the table at ``path`` and return it read back.

    ``number`` must exceed those of all versions before it; by default it is the next one.
    """
    return df.sparkSession.read.parquet(_write_folder(df, path, number))


def read_appended(spark: SparkSession, path: str, schema: StructType, after: int = 0) -> DataFrame | None:
    """Rows of all batches numbered above ``after`` that :func:`append_rows` put at ``path``; None if there is none."""
    folders = [f"{path}/{r.folder}" for r in recorded(spark, f"{path}/log", LOG_SCHEMA) if r.number > after]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.names) if folders else None


def append_rows(df: DataFrame, path: str, by: str | None = None) -> None:
    """Add the rows of ``df`` to the table at ``path`` as its next batch, all or none, in a subfolder for each value of ``by``."""
    _write_folder(df, path, by=by)
