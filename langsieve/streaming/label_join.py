"""Join streamed pages with the detector labels that arrive days after them.

Both sides are streams. Watermarks on crawl time and labelling time let Spark drop
pages and labels from its state once no partner can come any more, so the state holds
about as many days as pages wait for a label, however long the streams run. After a
restart it shrinks again as soon as both sides have new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langsieve.functions.text import normalize_code
from langsieve.sources.schemas import DOC_LANGS_SCHEMA
from langsieve.streaming.incoming import first_deliveries, read_incoming, run_available

WAIT = "30 days"
# How far pages may arrive behind newer ones, and labels behind newer labels.
PAGES_LATE = "7 days"
LABELS_LATE = "1 day"
PAGE_SCHEMA = "msg_id bigint, doc_id bigint, event_ts timestamp, arrival_ts timestamp"
MATCH_SCHEMA = "msg_id bigint, doc_id bigint, event_ts timestamp, detected_at timestamp, label_row_id bigint, lang string"


def join_labels(
    spark: SparkSession,
    pages_source: str,
    labels_source: str,
    folder: str,
    wait: str = WAIT,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Every message once, with the first label that its document got within ``wait`` after the crawl.

    Of labels detected at the same time, the one with the larger label_row_id counts. Pages
    without such a label, or without a crawl time, have null in lang and detected_at.
    ``folder`` holds the sinks and checkpoints: a later call with the same one continues
    with what has arrived since. ``files_per_batch`` needs files in time order.
    """
    columns = ["msg_id", "doc_id", "event_ts", "arrival_ts"]
    pages = read_incoming(spark, pages_source, files_per_batch).select(*columns)
    messages = first_deliveries(pages).writeStream.format("parquet").option("path", f"{folder}/messages")
    run_available(messages, f"{folder}/messages-checkpoint")

    reader = spark.readStream.schema(DOC_LANGS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    labels = reader.parquet(labels_source).select(
        F.col("doc_id").alias("labelled_id"), "detected_at", "label_row_id", normalize_code("lang").alias("lang")
    )
    # Redelivered pages match the same labels again, which changes no minimum below.
    crawled = pages.where("event_ts is not null").select("msg_id", "doc_id", "event_ts").withWatermark("event_ts", PAGES_LATE)
    in_time = F.expr(f"doc_id = labelled_id AND detected_at > event_ts AND detected_at <= event_ts + INTERVAL {wait}")
    matches = crawled.join(labels.withWatermark("detected_at", LABELS_LATE), in_time).drop("labelled_id")
    run_available(matches.writeStream.format("parquet").option("path", f"{folder}/matches"), f"{folder}/matches-checkpoint")
    return labelled_messages(spark, folder)


def labelled_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The joined rows as far as both streams have been read."""
    messages = spark.read.schema(PAGE_SCHEMA).parquet(f"{folder}/messages").drop("arrival_ts")
    matches = spark.read.schema(MATCH_SCHEMA).parquet(f"{folder}/matches")
    first = F.min(F.struct("detected_at", -F.col("label_row_id"), "lang")).alias("first")
    keys = ["msg_id", "doc_id", "event_ts"]
    return messages.join(matches.groupBy(*keys).agg(first), keys, "left").select(*keys, "first.lang", "first.detected_at")
