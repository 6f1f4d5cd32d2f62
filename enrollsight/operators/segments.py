"""Groups of rows, told by a few attribute values, in which an outcome is more frequent than elsewhere."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollsight.sources.workspace import saved


def _condition(attribute: str) -> Column:
    """Such as ``gender=1``; a missing value reads ``gender missing``."""
    value = F.regexp_replace(F.col(attribute).cast("string"), r"\.0$", "")
    return F.coalesce(F.concat(F.lit(f"{attribute}="), value), F.lit(f"{attribute} missing"))


def _lower_bound(hits: Column, rows: Column, z: float) -> Column:
    """Wilson's lower bound of a share, ``z`` standard errors below it."""
    rows = rows.cast("double")  # the square of a count may not fit 64 bits
    share = hits / rows
    return (share + z * z / (2 * rows) - z * F.sqrt(share * (1 - share) / rows + z * z / (4 * rows * rows))) / (1 + z * z / rows)


def telling_segments(rows: DataFrame, attributes: list[str], hit: Column, max_attributes: int, min_share: float, z: float) -> DataFrame:
    """``conditions, rows, hits, rate, lift`` of the segments in which ``hit`` is frequent.

    A segment is a set of up to ``max_attributes`` attribute values that at least
    ``min_share`` of all rows have.  It counts if its rate is surely above that of all
    rows, by ``z`` standard errors, and above that of every segment with fewer of its
    conditions, so each condition adds something.  A missing value is a value like any
    other; a missing outcome is no hit.  An empty table gives no segments.

    Rows are first counted by all attributes together.  Only segments that pass
    ``min_share`` are compared, and their number doesn't grow with the table.
    """
    conditions = F.col("conditions")
    counts = [F.sum("rows").alias("rows"), F.sum("hits").alias("hits")]
    coded = rows.select(*[_condition(a).alias(a) for a in attributes], F.lit(1).alias("rows"), F.coalesce(hit, F.lit(False)).cast("int").alias("hits"))
    profiles = saved(coded.groupBy(*attributes).agg(*counts), "profiles")
    all_rows, all_hits = (n or 0 for n in profiles.agg(*counts).first())
    overall = all_hits / max(1, all_rows)
    sets = [s for k in range(max_attributes + 1) for s in combinations(attributes, k)]
    # An attribute that isn't in the set is NULL here, which no condition is.
    grouped = profiles.groupingSets([[F.col(a) for a in s] for s in sets], *attributes).agg(*counts).select(
        F.array_compact(F.array(*attributes)).alias("conditions"), "rows", "hits")
    segments = saved(grouped.filter(F.col("rows") >= min_share * all_rows), "segments")
    # Every smaller set of conditions has a number, whose binary digits say which conditions it keeps.
    subset = F.explode(F.sequence(F.lit(0), F.pow(F.lit(2), F.size(conditions)).cast("int") - 2))
    wider = segments.filter(F.size(conditions) > 0).select("conditions", "rows", "hits", subset.alias("subset")).withColumn(
        "wider", F.expr("filter(conditions, (c, i) -> getbit(subset, i) = 1)"))
    known = segments.select(F.col("conditions").alias("wider"), F.col("rows").alias("wider_rows"), F.col("hits").alias("wider_hits"))
    whole = lambda name: F.col(name).cast("decimal(19,0)")  # products stay exact
    beaten = wider.join(known, "wider").filter(whole("hits") * whole("wider_rows") <= whole("wider_hits") * whole("rows")).select("conditions")
    rate = F.col("hits") / F.col("rows")
    return segments.filter((F.size(conditions) > 0) & (_lower_bound(F.col("hits"), F.col("rows"), z) > overall)).join(
        beaten, "conditions", "left_anti").select("conditions", "rows", "hits", rate.alias("rate"), F.try_divide(rate, F.lit(overall)).alias("lift"))
