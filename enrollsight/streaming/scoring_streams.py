"""Score enrollees as they arrive, with the same saved tree as batch scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollsight.plans.scoring import scoring_model
from enrollsight.schema import ID, PREDICTIONS_SCHEMA, SCORING_SCHEMA
from enrollsight.sources.tables import require_not_null
from enrollsight.sources.workspace import fresh_dir
from enrollsight.streaming.sinks import run_to_end, stream_table


def streaming_score_enrollees(spark: SparkSession, location: str | None, out: str | None = None,
                              files_per_trigger: int | None = None) -> DataFrame:
    """Read the table to score as a stream, predict with the saved depth-3, 6-bin tree and
    append ``(enroll_id, pred)`` to a parquet sink.

    The tree is fitted once on the labelled training side and saved under
    ``out``; a restart loads it, and the sink's checkpoint makes the output
    exactly once.  Returns the sink's rows.
    """
    out = out or fresh_dir(spark, "scoring_stream")
    model = scoring_model(spark, location, f"{out}/model")
    stream = stream_table(spark, location, "aug_test", SCORING_SCHEMA, files_per_trigger)
    stream = stream.withColumn(ID, require_not_null(ID, "aug_test"))
    scored = model.predict(stream).select(F.col(ID).alias("enroll_id"), F.col("prediction").alias("pred"))
    q = (
        scored.writeStream.format("parquet")
        .option("path", f"{out}/predictions")
        .option("checkpointLocation", f"{out}/_checkpoints/predictions")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return spark.read.schema(PREDICTIONS_SCHEMA).parquet(f"{out}/predictions")
