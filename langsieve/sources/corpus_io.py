"""Corpus sinks and round trips: columnar snapshots, JSON Lines, validated ingest.

Every sink takes an explicit mode; ``overwrite`` replaces older output, so a
rerun never appends duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from langsieve.functions.text import is_blank
from langsieve.sources.schemas import CORPUS_SCHEMA, LABELLED_SCHEMA


def write_snapshot(labelled: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write (doc_id, split, text, lang) as Parquet partitioned by split.

    Each split lands in its own ``split=<name>`` folder, so a reader of one
    split prunes the others before listing their files.
    """
    labelled.select("doc_id", "split", "text", "lang").write.mode(mode).partitionBy("split").parquet(path)


def read_split(spark: SparkSession, path: str, split: str) -> DataFrame:
    """Rows of one split of a snapshot; an unknown split gives no rows.

    The equality filter on the partition column is pruned at planning time,
    so only that split's files are opened.
    """
    schema = T.StructType(
        [
            T.StructField("doc_id", T.LongType()),
            T.StructField("text", T.StringType()),
            T.StructField("lang", T.StringType()),
            T.StructField("split", T.StringType()),
        ]
    )
    return spark.read.schema(schema).parquet(path).where(F.col("split") == F.lit(split)).drop("split")


def write_jsonl(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write JSON Lines; nulls are written as JSON null, timestamps keep microseconds."""
    (
        df.write.mode(mode)
        .option("ignoreNullFields", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(path)
    )


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON Lines with a supplied schema, or infer one.

    Inference turns JSON integers into bigint and strings into string, so
    both routes give the same columns for the labelled corpus; fields missing
    from an object read as null.
    """
    reader = spark.read.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    if schema is not None:
        return reader.schema(schema).json(path)
    return reader.option("primitivesAsString", "false").json(path)


def read_labelled_jsonl(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    df = read_jsonl(spark, path, None if infer else LABELLED_SCHEMA)
    for field in LABELLED_SCHEMA.fields:
        if field.name not in df.columns:
            df = df.withColumn(field.name, F.lit(None).cast(field.dataType))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in LABELLED_SCHEMA.fields])


def validate_corpus(raw: DataFrame) -> DataFrame:
    """Adds ``reason``: why a raw corpus row cannot be ingested, or null."""
    return raw.withColumn(
        "reason",
        F.when(F.col("doc_id").isNull(), F.lit("null doc_id"))
        .when(F.col("split").isNull(), F.lit("null split"))
        .when(is_blank("split"), F.lit("blank split")),
    )


def ingest(spark: SparkSession, source: str, clean_path: str, quarantine_path: str) -> DataFrame:
    """Read a raw corpus export with the declared schema and write it cleanly.

    Good rows are written once per ``doc_id``, partitioned by split; bad rows
    go to the quarantine with a reason. Text is kept byte for byte. A rerun
    overwrites both outputs. Returns the clean table as read back.
    """
    raw = spark.read.schema(CORPUS_SCHEMA).parquet(source)
    checked = validate_corpus(raw)
    good = checked.where(F.col("reason").isNull()).drop("reason").dropDuplicates(["doc_id"])
    good.select("doc_id", "split", "host", "url", "crawl_ts", "text").write.mode("overwrite").partitionBy("split").parquet(clean_path)
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(clean_path).select("doc_id", "split", "host", "url", "crawl_ts", "text")
