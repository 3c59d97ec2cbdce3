"""Exact deduplication by sorting the content itself.

Texts are range-partitioned between sampled splitters and sorted, which puts
equal texts next to each other. Going through a partition in order, each text
is compared in full with its neighbour, and of a run of equal texts the row
with the smallest id stays.

The splitters are sampled from a short prefix and a hash of each text, so the
sample stays small however long texts are, and many texts with one opening
still spread. A text that holds more than a thousandth of all rows is sorted
in slices of about that size. Each slice finds its own smallest id and count,
which are then merged per text. There are at most a thousand such texts, so
what is known of them reaches every task as a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from langsieve.session import written

MAX_HOT_TEXTS = 1_000
SPLITTER_CHARS = 16


def normalised(text: Column) -> Column:
    """Null as empty, and every run of ASCII white space as one space.

    Most texts hold no run, so plain replacements do, and only the others go
    through a regular expression.
    """
    spaced = F.coalesce(text, F.lit(""))
    for blank in "\t\n\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    return F.when(F.contains(spaced, F.lit("  ")), F.regexp_replace(spaced, " {2,}", " ")).otherwise(spaced)


def find_copies(docs: DataFrame, slice_rows: float | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text), with the row that stays for it.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the normalised
    text). Texts are equal when their normalised forms are. Rows that repeat id
    and text are copies too, of which one is kept; a row without an id is kept
    only if no equal text has one. Texts with more than ``slice_rows`` copies (a
    thousandth of all rows by default) are sorted in slices.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    counts = texts.groupBy(F.sha2("text", 256).alias("sha")).agg(F.count(F.lit(1)).alias("n"))
    slice_rows = slice_rows or max(1.0, docs.count() / MAX_HOT_TEXTS)
    hot = counts.where(F.col("n") > slice_rows).select("sha", F.ceil(F.col("n") / slice_rows).alias("slices"))

    sha = F.sha2("text", 256)
    sliced = (
        texts.withColumn("sha", sha)
        .join(F.broadcast(hot), "sha", "left")
        .withColumn("slice", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("slices")), F.lit(0)))
        .withColumn("prefix", F.substring("text", 1, SPLITTER_CHARS))
        .withColumn("hash", F.xxhash64("text"))
    )
    order = ["prefix", "hash", "slice"]
    in_order = Window.partitionBy(*order, "text").orderBy(F.col("doc_id").asc_nulls_last())
    equal = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    compared = (
        sliced.repartitionByRange(*order)
        .withColumn("place", F.row_number().over(in_order))
        .withColumn("first_id", F.min("doc_id").over(equal))
        .withColumn("n", F.count(F.lit(1)).over(equal))
        .select("doc_id", "sha", "slices", "place", "first_id", "n")
    )
    compared = written(compared, "compared-texts")
    merged = (
        compared.where("slices is not null and place = 1")
        .groupBy("sha")
        .agg(F.min("first_id").alias("merged_id"), F.sum("n").alias("merged_n"))
    )
    return (
        compared.join(F.broadcast(merged), "sha", "left")
        .withColumn("keep_id", F.coalesce("merged_id", "first_id"))
        .withColumn("group_size", F.coalesce("merged_n", "n"))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            ((F.col("place") == 1) & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
            F.col("sha").alias("text_sha256"),
        )
    )
