"""Structured Streaming jobs over newly crawled pages.

The source is a folder (or file pattern) of Parquet files with the incoming
page schema, read in arrival order. Delivery is at least once: a message may
come again later with the same content and a later ``arrival_ts``.

Every job checkpoints its progress; a stopped job restarted on the same
checkpoint continues where it left off. Sinks are either Spark's file sink
(exactly once through its commit log) or ``foreachBatch`` writes keyed by the
epoch id, which a retried epoch overwrites instead of duplicating.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from langsieve import TARGET_LANG
from langsieve.operators import langid, models
from langsieve.sources import keyed_table
from langsieve.sources.schemas import INCOMING_SCHEMA

LATE_AFTER = "6 hours"
# Rows that a stream hands to Python at once. Pages can be long, and deduplication
# holds a small frame for every message of a batch.
PYTHON_ROWS = 1_000
PYTHON_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read_incoming(spark: SparkSession, source: str, files_per_batch: int | None = None, pattern: str | None = None) -> DataFrame:
    """The incoming page stream from the Parquet files of folder ``source``.

    ``pattern`` keeps only file names matching it (for a folder that holds
    other tables too); ``files_per_batch`` caps the files of one micro-batch.
    """
    reader = spark.readStream.schema(INCOMING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(source)


def first_deliveries(stream: DataFrame) -> DataFrame:
    """Each msg_id once, as its earliest delivery, however batches are cut.

    State per message is one boolean in the state store. Within a batch all
    deliveries of a message meet in one group, so the earliest is chosen
    exactly whatever their order inside the batch. The state function is
    defined here so that it ships to executors by value, without the package
    having to be installed there. ``stream`` needs msg_id and arrival_ts; it
    may leave out any other column.
    """

    def first_delivery(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            return
        batch = pd.concat(list(frames), ignore_index=True)
        first = batch.sort_values("arrival_ts", kind="stable").head(1)
        state.update((True,))
        yield first

    return stream.groupBy("msg_id").applyInPandasWithState(
        first_delivery,
        outputStructType=stream.schema,
        stateStructType="seen boolean",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def run_available(writer, checkpoint: str, timeout_s: float | None = None):
    """Process everything that has arrived since the checkpoint, then stop."""
    conf = SparkSession.active().conf
    before = conf.get(PYTHON_ROWS_SETTING)
    conf.set(PYTHON_ROWS_SETTING, PYTHON_ROWS)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination(timeout_s)
    finally:
        conf.set(PYTHON_ROWS_SETTING, before)
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return query


def dedup_incoming(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None, pattern: str | None = None) -> DataFrame:
    """Write the first delivery of every message to a Parquet sink; returns the sink."""
    out = first_deliveries(read_incoming(spark, source, files_per_batch, pattern))
    run_available(out.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint)
    return spark.read.schema(INCOMING_SCHEMA).parquet(sink)


LANG_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("lang", T.StringType()),
    ]
)


def detect_incoming(spark: SparkSession, source: str, samples: DataFrame, sink: str, checkpoint: str, files_per_batch: int | None = None, pattern: str | None = None) -> DataFrame:
    """Label each message's language once, appending (msg_id, doc_id, host, lang).

    Each epoch is scored by the same batch detector as the corpus, with the
    profile table fitted once; the epoch's rows go to their own partition of the
    sink, so a retried epoch replaces its output.
    """
    model = langid.fit_profiles(samples)

    def per_batch(batch: DataFrame, epoch: int) -> None:
        labelled = langid.detect_or_unknown(batch, model, id_col="msg_id", keep=["doc_id", "host"])
        keyed_table.merge_batch(labelled.select("msg_id", "doc_id", "host", "lang"), sink, str(epoch))

    deliveries = first_deliveries(read_incoming(spark, source, files_per_batch, pattern))
    run_available(deliveries.writeStream.foreachBatch(per_batch), checkpoint)
    return keyed_table.read_log(spark, sink, LANG_SCHEMA).drop("batch")


WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("host", T.StringType()),
        T.StructField("n_msgs", T.LongType()),
        T.StructField("n_foreign", T.LongType()),
    ]
)


def foreign_rate_windows(
    spark: SparkSession,
    source: str,
    samples: DataFrame,
    sink: str,
    late_sink: str,
    checkpoint: str,
    target: str = TARGET_LANG,
    files_per_batch: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Hourly (event time, UTC) counts per host of arriving and foreign-language pages.

    A message counts by its earliest delivery, and only when that delivery
    arrived within six hours of ``event_ts``; late messages are written to
    ``late_sink`` instead. Each epoch writes partial counts under its own
    batch id; counts add up, so the final table sums them per (window, host)
    and is the same however the stream was cut into epochs.
    """
    model = langid.fit_profiles(samples)
    on_time = F.col("event_ts").isNotNull() & (F.col("arrival_ts") <= F.col("event_ts") + F.expr(f"INTERVAL {LATE_AFTER}"))

    def per_batch(batch: DataFrame, epoch: int) -> None:
        batch = batch.withColumn("on_time", on_time).persist()
        try:
            late = batch.where(~F.col("on_time")).select("msg_id", "doc_id", "host", "event_ts", "arrival_ts")
            keyed_table.merge_batch(late, late_sink, str(epoch))
            counted = batch.where("on_time")
            labelled = langid.detect_or_unknown(counted, model, id_col="msg_id", keep=["host", "event_ts"])
            start = F.window("event_ts", "1 hour")["start"]  # epoch-aligned, so UTC hours
            partial = labelled.groupBy(start.alias("window_start"), "host").agg(
                F.count(F.lit(1)).alias("n_msgs"),
                F.count_if(F.col("lang") != F.lit(target)).alias("n_foreign"),
            )
            keyed_table.merge_batch(partial, sink, str(epoch))
        finally:
            batch.unpersist()

    deliveries = first_deliveries(read_incoming(spark, source, files_per_batch, pattern))
    run_available(deliveries.writeStream.foreachBatch(per_batch), checkpoint)
    print(f"late or undated messages dropped: {keyed_table.read_log(spark, late_sink, LATE_SCHEMA).count()}")
    return window_counts(spark, sink)


LATE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)


def window_counts(spark: SparkSession, sink: str) -> DataFrame:
    log = keyed_table.read_log(spark, sink, WINDOW_SCHEMA)
    return log.groupBy("window_start", "host").agg(
        F.sum("n_msgs").cast("long").alias("n_msgs"), F.sum("n_foreign").cast("long").alias("n_foreign")
    )


UPSERT_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("version_ts", T.TimestampType()),
        T.StructField("from_stream", T.IntegerType()),
        T.StructField("msg_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)
UPSERT_ORDER = ["version_ts", "from_stream", "msg_id"]


def seed_corpus_table(corpus: DataFrame, table: str) -> None:
    """Write the starting corpus (one row per doc_id) as the table's base batch.

    Corpus rows rank below any stream row of the same time; a null crawl time
    is the oldest version.
    """
    base = corpus.select(
        "doc_id",
        F.col("crawl_ts").alias("version_ts"),
        F.lit(0).alias("from_stream"),
        F.lit(None).cast("long").alias("msg_id"),
        "host",
        "text",
    ).where(F.col("doc_id").isNotNull())
    keyed_table.merge_batch(base.dropDuplicates(["doc_id"]), table, "base")


def upsert_corpus(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None, pattern: str | None = None) -> DataFrame:
    """Merge stream rows into the keyed corpus table; newest version per doc_id wins.

    Rows without ``event_ts`` are ignored. Each epoch writes its best row per
    document under its own batch id; ties go to the stream row with the larger
    msg_id. Replays and arrival order change nothing.
    """

    def per_batch(batch: DataFrame, epoch: int) -> None:
        rows = batch.where(F.col("event_ts").isNotNull()).select(
            "doc_id", F.col("event_ts").alias("version_ts"), F.lit(1).alias("from_stream"), "msg_id", "host", "text"
        )
        best = rows.groupBy("doc_id").agg(F.max(F.struct(*UPSERT_ORDER, "host", "text")).alias("b"))
        keyed_table.merge_batch(
            best.select("doc_id", *[F.col(f"b.{c}").alias(c) for c in [*UPSERT_ORDER, "host", "text"]]),
            table,
            f"epoch-{epoch}",
        )

    run_available(read_incoming(spark, source, files_per_batch, pattern).writeStream.foreachBatch(per_batch), checkpoint)
    return current_corpus(spark, table)


def current_corpus(spark: SparkSession, table: str) -> DataFrame:
    cur = keyed_table.read_current(spark, table, UPSERT_SCHEMA, ["doc_id"], UPSERT_ORDER)
    return cur.select("doc_id", "host", "text", "version_ts")


SCORE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("p_foreign", T.DoubleType()),
    ]
)


def score_incoming(spark: SparkSession, source: str, model: PipelineModel, sink: str, checkpoint: str, files_per_batch: int | None = None, pattern: str | None = None) -> DataFrame:
    """Score each message once with a loaded model and append its foreign flag.

    The model's stages are per-row transforms, so they run inside the
    streaming plan; the Parquet file sink commits each epoch exactly once.
    """
    deliveries = first_deliveries(read_incoming(spark, source, files_per_batch, pattern))
    scored = models.score(model, deliveries).select(*[f.name for f in SCORE_SCHEMA.fields])
    run_available(scored.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint)
    return spark.read.schema(SCORE_SCHEMA).parquet(sink)
