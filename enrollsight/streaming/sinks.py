"""Streaming helpers: stream sources with explicit schemas and a sink for distinct ratings.

``DistinctRatings`` keeps every valid rating once.  Each micro-batch writes its new
rows to ``<path>/batch=<id>`` with overwrite and compares them only with batches
before it, so a batch replayed after a restart writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrollsight.plans.rating_jobs import VERSIONS_SCHEMA, new_versions
from enrollsight.sources.tables import conform, table_path


def stream_table(spark: SparkSession, location: str | None, name: str, schema: T.StructType,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream: from the catalog, or with ``schema`` from Parquet under ``location``.

    A file stream source watches a folder.  When the table is a folder it is
    watched as is; when it is a single file, its folder is watched with a
    filter on that file's name.
    """
    reader = spark.readStream
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if location is None:
        return conform(reader.table(name), schema, name)
    reader, path = reader.schema(schema), table_path(location, name)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.split("://")[-1]):
        folder, file = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", file).parquet(folder)
    return reader.parquet(path)


class DistinctRatings:
    """Adds the valid ratings of each micro-batch that no batch before it had.

    Stored rows lie in a folder for each quarter, and only quarters in which an
    arriving row was given are read, so late rows are found however late they are.
    No task holds the ratings seen so far in memory.
    """

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        stored = self.read(batch.sparkSession).filter(F.col("batch") < batch_id) if batch_id else None
        new = new_versions(stored, batch).hint("rebalance", F.col("quarter"))
        new.write.mode("overwrite").partitionBy("quarter").parquet(f"{self.path}/batch={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """All distinct valid ratings so far, with their quarter and batch."""
        return spark.read.schema(T.StructType([*VERSIONS_SCHEMA.fields, T.StructField("batch", T.LongType())])).parquet(self.path)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to drain its input, surfacing any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
