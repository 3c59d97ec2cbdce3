"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes (spark, docs, folder) and
returns the next documents; the last returns where every piece of text lies in
the packed sequences. ``run`` writes each stage's result to the shared folder,
so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langsieve.llm import line_runs, packing, simhash, site_quality, source_mix
from langsieve.llm.queries import read_documents
from langsieve.session import written
from langsieve.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return site_quality.keep_good(docs, spark.read.parquet(table_path(folder, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    stripped = line_runs.drop_repeated_lines(docs)
    texts = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return stripped.select(*[texts.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as its source's target weight asks for."""
    mixed = source_mix.mix_sources(docs).where("copies > 0")
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1,024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("source mixing", mix_to_target_weights),
    ("best-fit packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
