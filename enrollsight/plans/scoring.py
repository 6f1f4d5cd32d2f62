"""The scoring tree, fitted once and kept, and batch scoring that resumes after a stop.

The model is saved to a fresh folder and recorded once it is complete; restarts
load the recorded one, so rows already written keep their predictions.

Scoring works through the table's files in pieces.  Each piece is written to a
folder of its own, and then its files are recorded by name with that folder.
Results are read from recorded folders only: what a stop cut short is scored
again, and files that arrive between runs are picked up.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from enrollsight.operators.tree import TreeModel, fit_tree
from enrollsight.plans.enrollees import SCORING_TREE, load_split, score_table
from enrollsight.schema import ID, PREDICTIONS_SCHEMA, SCORING_SCHEMA
from enrollsight.sources.tables import conform, read_table, require_not_null
from enrollsight.sources.versions import LOG_SCHEMA, current_folder, record, recorded

DONE_SCHEMA = "file string, piece string"
#: Files in a piece for each core, so that a piece keeps the whole cluster busy.
FILES_PER_CORE = 4


def scoring_model(spark: SparkSession, location: str | None, model_path: str) -> TreeModel:
    """Load the recorded scoring tree, or fit it on the training side and save it first."""
    saved = current_folder(spark, model_path)
    if saved is None:
        split = load_split(spark, location)
        try:
            depth, bins = SCORING_TREE
            model = fit_tree(split.train, depth, bins)
        finally:
            split.release()
        folder = f"model-{uuid.uuid4().hex}"
        saved = f"{model_path}/{folder}"
        model.save(saved)
        record(spark, f"{model_path}/log", LOG_SCHEMA, [(1, folder)])
    return TreeModel.load(saved)


def resume_score(spark: SparkSession, location: str | None, out: str, files_per_piece: int | None = None,
                 stop_after: int | None = None) -> DataFrame:
    """Score every row to score into ``out``, skipping files already done.

    ``stop_after`` ends the run after that many pieces (a planned stop); call
    again to continue.  Returns the rows written so far.
    """
    model = scoring_model(spark, location, f"{out}/model")
    done = recorded(spark, f"{out}/done", DONE_SCHEMA)
    pieces = {r.piece for r in done}
    waiting = sorted(set(read_table(spark, "aug_test", location).inputFiles()) - {r.file for r in done})
    step = files_per_piece or FILES_PER_CORE * spark.sparkContext.defaultParallelism
    for start in range(0, len(waiting), step)[:stop_after]:
        files = waiting[start:start + step]
        rows = conform(spark.read.parquet(*files), SCORING_SCHEMA, "aug_test")
        rows = rows.withColumn(ID, require_not_null(ID, "aug_test"))
        piece = uuid.uuid4().hex
        score_table(model, rows).write.parquet(f"{out}/rows/{piece}")
        record(spark, f"{out}/done", DONE_SCHEMA, [(f, piece) for f in files])
        pieces.add(piece)
    if not pieces:
        return spark.createDataFrame([], PREDICTIONS_SCHEMA)
    return spark.read.schema(PREDICTIONS_SCHEMA).parquet(*[f"{out}/rows/{p}" for p in sorted(pieces)])
