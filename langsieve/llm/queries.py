"""Jobs over whole tables: each takes (spark, folder of Parquet tables).

The functions apply this package's operators with their production settings and
return one row per input row, with digests of what the operator made.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langsieve.llm import (
    content_sort,
    hamming_search,
    line_runs,
    ngram_score,
    packing,
    shortest_pack,
    simhash,
    site_quality,
    source_mix,
    token_links,
    warc,
    whitening,
)
from langsieve.session import scratch_dir
from langsieve.sources.tables import table_path


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training documents: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(table_path(folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, read them back and report each record.

    Pages that repeat an earlier page's payload are revisits of it.
    """
    pages = spark.read.parquet(table_path(folder, "pages")).select(
        F.col("page_id").alias("record_id"), F.col("url").alias("target_uri"), F.col("html").cast("binary").alias("payload")
    )
    store = scratch_dir(spark, "warc")
    manifest = warc.write_archives(warc.to_chunks(warc.with_record_types(pages)), store)
    records = warc.read_archives(manifest, store, with_data=False).where("is_last")
    return records.select(
        F.col("record_id").cast("long").alias("page_id"),
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which document with the same text stays."""
    return content_sort.find_copies(read_documents(spark, folder))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the source mix takes."""
    mixed = source_mix.mixed_sizes(read_documents(spark, folder))
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, folder))
    return groups.select("doc_id", simhash.fingerprint_hex(F.col("fp")).alias("fingerprint"), "component_id")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's lines before, and digest after, dropping lines that ten documents share."""
    stripped = line_runs.drop_repeated_lines(read_documents(spark, folder).select("doc_id", "text"))
    return stripped.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    placed = packing.pack_documents(read_documents(spark, folder))
    return placed.withColumn("length", F.col("length").cast("long"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every twentieth one, by Hamming distance of sign codes."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    codes = vectors.select(F.col("vec_id").alias("id"), hamming_search.sign_code(F.col("embedding")).alias("code"))
    found = hamming_search.nearest_codes(codes, codes.where(F.col("id") % 20 == 0))
    return found.select(F.col("query_id").alias("vec_id"), "rank", "neighbour_id", "distance")


def ngram_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's mean word score under a trigram model of all other documents."""
    return ngram_score.score_documents(read_documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality from its text and its site, and whether it is kept."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return site_quality.classify_quality(read_documents(spark, folder), labels)


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer match in every document."""
    return token_links.align_tokenizers(read_documents(spark, folder), os.environ["TOKENIZER_DIR"])


def unpadded_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of every document lies in training sequences without padding."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    placed = shortest_pack.pack_documents(read_documents(spark, folder), tokenizer)
    return placed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the sixteen strongest principal components, whitened."""
    whitened = whitening.whiten(spark.read.parquet(table_path(folder, "embeddings")))
    return whitened.withColumn("deviation", F.col("deviation").cast("long"))
