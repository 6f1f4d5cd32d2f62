"""The predictions CSV folder: headerless ``enroll_id,pred`` lines, one per scored row.

Ids are written as whole numbers (bigint, never through a double, so no ``.0``
and no exponent).  The default save mode fails when the folder already exists.
Reading back uses an explicit schema in FAILFAST mode, so a line with the wrong
number of fields or a non-integral id fails the job; a ``pred`` other than 0.0
or 1.0 fails it too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollsight.schema import PREDICTIONS_SCHEMA


def write_predictions_csv(predictions: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``(enroll_id, pred)`` rows; the task count follows the input, never one file."""
    out = predictions.select(
        F.col("enroll_id").cast("bigint").alias("enroll_id"), F.col("pred").cast("double").alias("pred")
    )
    out.write.mode(mode).option("header", False).option("sep", ",").csv(path)


def read_predictions_csv(spark: SparkSession, path: str) -> DataFrame:
    df = (
        spark.read.schema(PREDICTIONS_SCHEMA)
        .option("header", False)
        .option("sep", ",")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    bad = F.col("enroll_id").isNull() | ~F.coalesce(F.col("pred").isin(0.0, 1.0), F.lit(False))
    return df.select(
        F.when(bad, F.raise_error(F.lit(f"malformed prediction line in {path}")))
        .otherwise(F.col("enroll_id"))
        .alias("enroll_id"),
        "pred",
    )
