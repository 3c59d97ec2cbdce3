"""Bursts of crawling per host, kept up to date from the incoming page stream.

A burst is a run of a host's pages in crawl time, each following the one before
within a quiet time. Every epoch turns its pages into bursts, joins them with the
bursts that were still open, and writes the result as its own batch. Bursts that no
page can reach any more are closed and not read again by later epochs. The newest
arrival tells which: a page counts only if it arrived within six hours of its crawl.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from langsieve import TARGET_LANG
from langsieve.operators import langid
from langsieve.sources import keyed_table
from langsieve.streaming.incoming import LATE_AFTER, first_deliveries, read_incoming, run_available

QUIET = "1 hour"
COLUMNS = ["host", "first_ts", "last_ts", "n_msgs", "n_foreign"]
BURST_SCHEMA = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("first_ts", T.TimestampType()),
        T.StructField("last_ts", T.TimestampType()),
        T.StructField("n_msgs", T.LongType()),
        T.StructField("n_foreign", T.LongType()),
        T.StructField("open", T.BooleanType()),
    ]
)
CLOCK_SCHEMA = T.StructType([T.StructField("newest_arrival", T.TimestampType())])


def _after(time: Column, *spans: str) -> Column:
    for span in spans:
        time = time + F.expr(f"INTERVAL {span}")
    return time


def merge_bursts(bursts: DataFrame, quiet: str = QUIET, *within: str) -> DataFrame:
    """Join bursts of a host that lie no further apart than the quiet time.

    A single page is a burst of its own. Bursts may overlap and come in any order.
    Columns named in ``within`` keep bursts apart that differ in them.
    """
    in_time = Window.partitionBy("host", *within).orderBy("first_ts", "last_ts")
    reached = F.max("last_ts").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    follows = F.coalesce(F.col("first_ts") <= _after(reached, quiet), F.lit(False))
    number = F.sum(F.when(F.col("follows"), 0).otherwise(1)).over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    runs = bursts.withColumn("follows", follows).withColumn("number", number)
    return (
        runs.groupBy("host", *within, "number")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n_msgs").alias("n_msgs"),
            F.sum("n_foreign").alias("n_foreign"),
        )
        .select(*COLUMNS)
    )


def page_bursts(pages: DataFrame, quiet: str = QUIET, target: str = TARGET_LANG) -> DataFrame:
    """Bursts of ``pages`` (host, event_ts, lang), found per host and day first.

    That spreads a host with very many pages over several tasks; what is left to join per
    host is at most one burst per quiet time.
    """
    single = pages.select(
        "host",
        F.col("event_ts").alias("first_ts"),
        F.col("event_ts").alias("last_ts"),
        F.lit(1).cast("long").alias("n_msgs"),
        (F.col("lang") != F.lit(target)).cast("long").alias("n_foreign"),
        F.to_date("event_ts").alias("day"),
    )
    return merge_bursts(merge_bursts(single, quiet, "day"), quiet)


def crawl_bursts(
    spark: SparkSession,
    source: str,
    samples: DataFrame,
    sink: str,
    clock: str,
    checkpoint: str,
    quiet: str = QUIET,
    target: str = TARGET_LANG,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Every host's bursts with their first and last page, pages and foreign pages.

    A message counts by its earliest delivery, if that has a crawl time and arrived within
    six hours of it. ``clock`` is a small table with the newest arrival of every epoch.
    A retried epoch writes its batches again, so nothing is lost or counted twice.
    """
    model = langid.fit_profiles(samples)
    on_time = F.col("event_ts").isNotNull() & (F.col("arrival_ts") <= _after(F.col("event_ts"), LATE_AFTER))

    def per_batch(batch: DataFrame, epoch: int) -> None:
        # Late pages only move the clock, so their texts are left out.
        texts = batch.withColumn("text", F.when(on_time, F.col("text")))
        found = langid.detect_or_unknown(texts, model, id_col="msg_id", keep=["host", "event_ts", "arrival_ts"])
        # Both writes below need the pages; without their texts they are small enough to keep.
        found = found.persist()
        try:
            write_epoch(found, epoch)
        finally:
            found.unpersist()

    def write_epoch(found: DataFrame, epoch: int) -> None:
        past = keyed_table.read_log(spark, clock, CLOCK_SCHEMA).where(F.col("batch").cast("long") < epoch)
        arrivals = past.select("newest_arrival").unionByName(found.select(F.col("arrival_ts").alias("newest_arrival")))
        keyed_table.merge_batch(arrivals.agg(F.max("newest_arrival").alias("newest_arrival")), clock, str(epoch))
        now = keyed_table.read_log(spark, clock, CLOCK_SCHEMA).where(F.col("batch") == str(epoch)).select("newest_arrival")

        still_open = keyed_table.read_log(spark, sink, BURST_SCHEMA).where((F.col("batch") == str(epoch - 1)) & F.col("open"))
        bursts = merge_bursts(page_bursts(found.where(on_time), quiet, target).unionByName(still_open.select(*COLUMNS)), quiet)
        can_grow = _after(F.col("last_ts"), quiet, LATE_AFTER) >= F.col("newest_arrival")
        # The clock has one row.
        rows = bursts.join(F.broadcast(now)).select(*COLUMNS, can_grow.alias("open"))
        keyed_table.merge_batch(rows, sink, str(epoch))

    deliveries = first_deliveries(read_incoming(spark, source, files_per_batch))
    run_available(deliveries.writeStream.foreachBatch(per_batch), checkpoint)
    return current_bursts(spark, sink, clock, quiet)


def current_bursts(spark: SparkSession, sink: str, clock: str, quiet: str = QUIET) -> DataFrame:
    """All closed bursts, and those open after the last epoch.

    They are joined once more, so pages that came out of order still end up in the right burst.
    """
    last = keyed_table.read_log(spark, clock, CLOCK_SCHEMA).agg(F.max(F.col("batch").cast("long"))).first()[0]
    log = keyed_table.read_log(spark, sink, BURST_SCHEMA)
    return merge_bursts(log.where(~F.col("open") | (F.col("batch") == F.lit(str(last)))).select(*COLUMNS), quiet)
