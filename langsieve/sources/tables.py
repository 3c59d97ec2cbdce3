"""Readers for the job family's tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langsieve.sources.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "corpus_docs")


def read_doc_langs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "doc_langs")


def read_audits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "audit_verdicts")


def read_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lang_samples")


def unique_docs(corpus: DataFrame, *columns: str) -> DataFrame:
    """One row per ``doc_id`` with the given columns.

    Stored copies of a document are identical rows, so any one of them will
    do. Project first so that the shuffle by ``doc_id`` carries only the
    columns the job needs; the result is hash-partitioned by ``doc_id``, which
    the label join on the same key reuses without another exchange.
    """
    cols = ["doc_id", *[c for c in columns if c != "doc_id"]]
    return corpus.select(*cols).where(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"])
