"""Dated snapshots of the clean corpus, and what changed between two of them.

A snapshot is stored in parts by a hash of ``doc_id``, with the digest of every text
and, beside the documents, a digest of every part. Two snapshots are compared from the
top down: parts with equal digests are never opened, and in the others only ids and text
digests are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langsieve import TARGET_LANG
from langsieve.operators.labels import current_labels, is_foreign

PARTS = 64
DOC_SCHEMA = "doc_id bigint, digest string, text string, part int"
PART_SCHEMA = "part int, n_docs bigint, digest decimal(38,0)"


def clean_corpus_at(corpus: DataFrame, messages: DataFrame, doc_langs: DataFrame, at: dt.datetime, target: str = TARGET_LANG) -> DataFrame:
    """(doc_id, text) of the corpus as it was at ``at``, without foreign documents.

    Every document has its newest text crawled by then; a corpus row without a crawl time
    is the oldest version, and at equal times the message with the larger id wins. Documents
    whose newest label by then is not the target language (null included) are left out;
    those without a label stay.
    """
    at = F.lit(at)
    stored = corpus.where("doc_id is not null").select("doc_id", F.struct(F.col("crawl_ts").alias("ts"), F.lit(None).cast("long").alias("msg_id"), "text").alias("v"))
    crawled = messages.where("doc_id is not null and event_ts is not null")
    crawled = crawled.select("doc_id", F.struct(F.col("event_ts").alias("ts"), "msg_id", "text").alias("v"))
    versions = stored.unionByName(crawled).where(F.col("v.ts").isNull() | (F.col("v.ts") <= at))
    newest = versions.groupBy("doc_id").agg(F.max("v").alias("v")).select("doc_id", "v.text")
    foreign = current_labels(doc_langs.where(F.col("detected_at") <= at)).where(is_foreign("lang", target) == 1.0)
    return newest.join(foreign.select("doc_id"), "doc_id", "left_anti")


def save(docs: DataFrame, path: str, parts: int = PARTS) -> None:
    """Store ``docs`` (doc_id once, text) as a snapshot at ``path``, which must not exist yet.

    Snapshots that are to be compared need the same number of ``parts``.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.sha2("text", 256).alias("digest"), "text", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int").alias("part"))
    # Ranges follow the parts, so each part has few files, and large parts are split over many tasks.
    rows.repartitionByRange("part", "doc_id").write.partitionBy("part").parquet(f"{path}/docs")
    stored = spark.read.schema(DOC_SCHEMA).parquet(f"{path}/docs")
    row = F.xxhash64("doc_id", F.col("digest").isNull(), "digest").cast("decimal(28,0)")
    digests = stored.groupBy("part").agg(F.count(F.lit(1)).alias("n_docs"), F.sum(row).alias("digest"))
    digests.coalesce(1).write.parquet(f"{path}/parts")


def changed_parts(spark: SparkSession, first: str, second: str) -> list[int]:
    """Numbers of the parts that differ between two snapshots; there are at most as many as parts."""
    a, b = (spark.read.schema(PART_SCHEMA).parquet(f"{path}/parts") for path in (first, second))
    return sorted(r.part for r in a.exceptAll(b).unionByName(b.exceptAll(a)).select("part").distinct().collect())


def diff(spark: SparkSession, first: str, second: str) -> DataFrame:
    """(doc_id, change) per document that differs: 'added', 'removed' or 'changed'.

    Texts are equal when they are so byte for byte; null equals only null.
    """
    parts = changed_parts(spark, first, second)
    a, b = (
        spark.read.schema(DOC_SCHEMA).parquet(f"{path}/docs").where(F.col("part").isin(parts)).select("doc_id", F.struct("digest").alias(side))
        for path, side in ((first, "old"), (second, "new"))
    )
    change = (
        F.when(F.col("old").isNull(), F.lit("added"))
        .when(F.col("new").isNull(), F.lit("removed"))
        .when(~F.col("old.digest").eqNullSafe(F.col("new.digest")), F.lit("changed"))
    )
    return a.join(b, "doc_id", "full").select("doc_id", change.alias("change")).where("change is not null")
