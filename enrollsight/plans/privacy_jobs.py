"""Checks before a table about people is shared."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollsight.schema import CODED_FEATURES, ID
from enrollsight.sources.tables import load_training


def reidentification_risk(spark: SparkSession, location: str | None, max_attributes: int = 3) -> DataFrame:
    """attributes, groups, singled_out: how many enrollees each set of up to ``max_attributes`` attributes tells apart from all others.

    Missing values are values like any other.  Enrollees are first counted by
    all attributes together, so copies and common profiles cost one row each.
    """
    people = load_training(spark, location).dropDuplicates([ID])
    profiles = people.groupBy(*CODED_FEATURES).agg(F.count("*").alias("people"))
    sets = [s for k in range(1, max_attributes + 1) for s in combinations(CODED_FEATURES, k)]
    groups = profiles.groupingSets([[F.col(c) for c in s] for s in sets], *CODED_FEATURES).agg(F.sum("people").alias("people"), F.grouping_id().alias("absent"))
    counts = groups.groupBy("absent").agg(F.count("*").alias("groups"), F.count_if(F.col("people") == 1).alias("singled_out"))
    # grouping_id has a bit for each attribute, the first one highest, set where the attribute isn't in the set.
    present = [F.when(F.col("absent").bitwiseAND(1 << (len(CODED_FEATURES) - 1 - k)) == 0, F.lit(c)) for k, c in enumerate(CODED_FEATURES)]
    return counts.select(F.concat_ws(",", *present).alias("attributes"), "groups", "singled_out")
