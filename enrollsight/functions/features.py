"""Column expressions for enrollee features and the reproducible split.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from enrollsight.schema import FEATURES, ID

# Seed and training share of the default split.
DEFAULT_SEED = 42
DEFAULT_TRAIN_FRACTION = 0.8


def filled(col_name: str) -> Column:
    """A feature as the models read it: NULL becomes 0.0, NaN stays NaN."""
    return F.coalesce(F.col(col_name), F.lit(0.0))


def feature_array(features: list[str] = FEATURES) -> Column:
    """The ordered dense feature vector as ``array<double>``, NULLs as 0.0."""
    return F.array(*[filled(c) for c in features])


def split_bucket(id_col: str = ID, seed: int | Column = DEFAULT_SEED) -> Column:
    """Bucket 0..99 of a row: md5 of ``'<seed>:<id>'``, first 8 hex digits, mod 100.

    The bucket depends only on the id and the seed, so the split is the same
    whatever the partitioning or row order, and copies of a row share a side.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    key = F.concat(seed_col.cast("string"), F.lit(":"), F.col(id_col).cast("string"))
    head = F.substring(F.md5(key), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % 100).cast("int")


def train_threshold(fraction: float) -> int:
    """Buckets below this value train; 0.8 gives 80 and 1.0 puts every row in training."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"train fraction must lie in [0, 1], got {fraction}")
    return int(round(fraction * 100))


def is_train(bucket: Column, fraction: float = DEFAULT_TRAIN_FRACTION) -> Column:
    return bucket < F.lit(train_threshold(fraction))


def dot(weights: list[float], features: list[str] = FEATURES) -> Column:
    """``w . x`` over the filled features, written out term by term."""
    terms = [F.lit(float(w)) * filled(c) for w, c in zip(weights, features)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def centred(col_name: str, lo: float | None, hi: float | None) -> Column:
    """Map a filled feature from ``[lo, hi]`` to ``[-1, 1]``; 0.0 when ``hi == lo``."""
    x = filled(col_name)
    if lo is None or hi is None or hi == lo:
        return F.lit(0.0)
    return F.lit(2.0) * (x - F.lit(float(lo))) / F.lit(float(hi - lo)) - F.lit(1.0)
