"""Class balance and reproducible down-sampling.

A target row is kept when its keyed uniform number is below the rate, so
the sample is Bernoulli(rate) per row, independent of partitioning and of the
train/test split (it uses its own hash purpose). The rate is a scalar from one
aggregate; nothing per-row reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langsieve.functions.keys import uniform

SAMPLE_PURPOSE = "downsample"


def class_counts(examples: DataFrame) -> DataFrame:
    """One row: n_target, n_foreign and ratio = n_foreign / n_target (null if no targets)."""
    agg = examples.agg(
        F.count_if(F.col("label") == 0.0).alias("n_target"),
        F.count_if(F.col("label") == 1.0).alias("n_foreign"),
    )
    return agg.withColumn("ratio", F.try_divide(F.col("n_foreign").cast("double"), F.col("n_target")))


def balancing_rate(examples: DataFrame) -> float:
    """min(1, n_foreign / n_target); a missing class is an error."""
    row = class_counts(examples).first()
    n0, n1 = row["n_target"], row["n_foreign"]
    if n0 == 0 or n1 == 0:
        missing = "target (label 0)" if n0 == 0 else "foreign (label 1)"
        raise ValueError(f"cannot balance classes: no {missing} rows in the input")
    return min(1.0, n1 / n0)


def downsample_majority(examples: DataFrame, seed: int = 0, id_col: str = "vec_id", rate: float | None = None) -> DataFrame:
    """Target rows kept independently with probability min(1, n1 / n0)."""
    r = balancing_rate(examples) if rate is None else rate
    targets = examples.where(F.col("label") == 0.0)
    if r >= 1.0:
        return targets
    return targets.where(uniform(id_col, SAMPLE_PURPOSE, seed) < F.lit(r))


def balanced_union(examples: DataFrame, seed: int = 0, id_col: str = "vec_id") -> DataFrame:
    """Every foreign row plus the down-sampled target rows (UNION ALL)."""
    foreign = examples.where(F.col("label") == 1.0)
    return downsample_majority(examples, seed, id_col).unionByName(foreign)
