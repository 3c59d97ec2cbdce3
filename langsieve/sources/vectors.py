"""Vector files: (vec_id, features, label) with a declared vector schema.

Validation inspects the stored struct of each vector through ``unwrap_udt``
with built-in array functions, so it runs in the JVM and never expands a
sparse vector to its full width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langsieve import FEATURE_WIDTH
from langsieve.functions.keys import is_test
from langsieve.sources.schemas import VECTOR_SCHEMA


def read_vectors(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a vector file (Parquet or JSON Lines) with the declared vector schema."""
    return spark.read.schema(VECTOR_SCHEMA).format(fmt).load(path)


def n_entries(features: str = "features"):
    """Stored entry count of a vector column; null when the vector is null."""
    return F.size(F.unwrap_udt(F.col(features)).getField("indices")).cast("int").alias("n_entries")


def _reason(width: int):
    u = F.unwrap_udt(F.col("features"))
    idx, vals = u.getField("indices"), u.getField("values")
    increasing = F.aggregate(
        idx,
        F.struct(F.lit(-1).alias("prev"), F.lit(True).alias("ok")),
        lambda acc, x: F.struct(x.alias("prev"), (acc["ok"] & (x > acc["prev"])).alias("ok")),
        lambda acc: acc["ok"],
    )
    finite = F.forall(vals, lambda v: ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    in_range = F.coalesce(F.array_max(idx) < u.getField("size"), F.lit(True))
    label = F.col("label")
    return (
        F.when(F.col("features").isNull(), F.lit("null features"))
        .when(u.getField("type") != F.lit(0), F.lit("not a sparse vector"))
        .when(u.getField("size") != F.lit(width), F.lit("wrong width"))
        .when(F.size(idx) != F.size(vals), F.lit("indices and values differ in length"))
        .when(~increasing | F.exists(idx, lambda i: i.isNull()), F.lit("indices not strictly increasing from 0"))
        .when(~in_range, F.lit("index beyond width"))
        .when(~finite | F.exists(vals, lambda v: v.isNull()), F.lit("value not finite"))
        .when(label.isNull(), F.lit("null label"))
        .when(F.isnan(label) | (label < F.lit(0.0)) | ((label % F.lit(1.0)) != F.lit(0.0)), F.lit("label not a whole number >= 0"))
    )


def checked_vectors(vectors: DataFrame, width: int = FEATURE_WIDTH) -> DataFrame:
    """One row per ``vec_id`` with ``valid`` and, for invalid rows, ``reason``.

    Repeated ``vec_id`` rows are copies and count once.
    """
    once = vectors.where(F.col("vec_id").isNotNull()).dropDuplicates(["vec_id"])
    reason = _reason(width)
    return once.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def valid_examples(vectors: DataFrame, width: int = FEATURE_WIDTH) -> DataFrame:
    """Valid vectors with the binary label: 0.0 for raw label 0.0, else 1.0.

    Columns: vec_id, raw_label, label, features.
    """
    checked = checked_vectors(vectors, width).where("valid")
    return checked.select(
        "vec_id",
        F.col("label").alias("raw_label"),
        F.when(F.col("label") == 0.0, F.lit(0.0)).otherwise(F.lit(1.0)).alias("label"),
        "features",
    )


def train_test(examples: DataFrame, id_col: str = "vec_id") -> tuple[DataFrame, DataFrame]:
    """The (training, test) sides as two filters on the keyed hash."""
    test = is_test(id_col)
    return examples.where(~test), examples.where(test)


def write_quarantine(checked: DataFrame, path: str) -> None:
    """Write invalid rows with their reason, replacing older output."""
    checked.where(~F.col("valid")).select("vec_id", "reason", "label").write.mode("overwrite").parquet(path)
