"""Streams give the same final tables however input is cut into batches, and resume."""

from __future__ import annotations

import datetime as dt
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from langsieve.sources.schemas import INCOMING_SCHEMA
from langsieve.streaming import incoming

T0 = dt.datetime(2022, 3, 1, 10, 0, 0)


def made_up_messages():
    """Invented deliveries: repeats, a late arrival, a null event time, two versions of a doc."""
    def m(msg, doc, host, ev, arr, text):
        return (msg, doc, host, ev, arr, text)

    h = dt.timedelta(hours=1)
    return [
        m(1, 10, "a.example", T0, T0 + 0.1 * h, "bu bir deneme"),
        m(2, 11, "a.example", T0 + 0.5 * h, T0 + 0.6 * h, "this is english"),
        m(1, 10, "a.example", T0, T0 + 2 * h, "bu bir deneme"),  # redelivery
        m(3, 12, "b.example", T0, T0 + 7 * h, "geç gelen"),  # more than 6 h late
        m(4, 13, "b.example", None, T0 + 3 * h, "zaman yok"),
        m(5, 11, "a.example", T0 + 2 * h, T0 + 2.1 * h, "this is newer english"),
        m(2, 11, "a.example", T0 + 0.5 * h, T0 + 30 * h, "this is english"),  # very late repeat
    ]


def write_batches(spark, rows, sizes):
    folder = tempfile.mkdtemp(prefix="langsieve-stream-in-")
    start = 0
    for i, n in enumerate(sizes):
        part = rows[start : start + n]
        start += n
        spark.createDataFrame(part, INCOMING_SCHEMA).coalesce(1).write.parquet(f"{folder}/b{i:03d}")
    return folder


def _dirs():
    base = tempfile.mkdtemp(prefix="langsieve-stream-")
    return f"{base}/sink", f"{base}/ckpt"


def _dedup(spark, sizes):
    src = write_batches(spark, made_up_messages(), sizes)
    sink, ckpt = _dirs()
    # files sit in sub-folders; read them through a glob of the batch folders
    out = incoming.dedup_incoming(spark, src + "/*", sink, ckpt, files_per_batch=1)
    return sorted((r.msg_id, r.arrival_ts) for r in out.collect())


def test_streams_hand_few_rows_at_once_to_python(spark):
    """Invented messages, more than one batch of them."""
    source = write_batches(spark, [(i, i, "a.example", T0, T0, "bu bir deneme") for i in range(2_500)], [2_500])
    sink, ckpt = _dirs()

    @F.pandas_udf("long")
    def rows_at_once(ids: pd.Series) -> pd.Series:
        return pd.Series([len(ids)] * len(ids))

    before = spark.conf.get(incoming.PYTHON_ROWS_SETTING)
    stream = incoming.read_incoming(spark, source + "/*").select(rows_at_once("msg_id").alias("n"))
    incoming.run_available(stream.writeStream.format("parquet").option("path", sink), ckpt)
    found = spark.read.schema("n long").parquet(sink).agg(F.count("n"), F.max("n")).first()
    assert tuple(found) == (2_500, 1_000) and spark.conf.get(incoming.PYTHON_ROWS_SETTING) == before


def test_dedup_keeps_first_arrival_whatever_the_batches(spark):
    one = _dedup(spark, [7])
    many = _dedup(spark, [2, 1, 3, 1])
    assert one == many
    assert [m for m, _ in one] == [1, 2, 3, 4, 5]
    assert dict(one)[1] == T0 + dt.timedelta(hours=0.1)


def test_dedup_restart_neither_loses_nor_repeats(spark):
    rows = made_up_messages()
    src = tempfile.mkdtemp(prefix="langsieve-stream-in-")
    sink, ckpt = _dirs()
    spark.createDataFrame(rows[:3], INCOMING_SCHEMA).coalesce(1).write.parquet(f"{src}/b000")
    incoming.dedup_incoming(spark, src + "/*", sink, ckpt)
    spark.createDataFrame(rows[3:], INCOMING_SCHEMA).coalesce(1).write.parquet(f"{src}/b001")
    out = incoming.dedup_incoming(spark, src + "/*", sink, ckpt)
    ids = sorted(r.msg_id for r in out.collect())
    assert ids == [1, 2, 3, 4, 5]


def _samples(spark):
    # made-up sample text for two languages
    return spark.createDataFrame(
        [(1, "tr", "bu bir deneme cümlesi ve çok güzel bir gün"), (2, "en", "this is an english sentence and a fine day")],
        "sample_id long, lang string, text string",
    )


def test_windows_drop_late_and_count_once(spark):
    res = []
    for sizes in ([7], [1, 1, 1, 1, 1, 1, 1]):
        src = write_batches(spark, made_up_messages(), sizes)
        sink, ckpt = _dirs()
        out = incoming.foreign_rate_windows(spark, src + "/*", _samples(spark), sink, sink + "_late", ckpt, files_per_batch=1)
        res.append(sorted((r.window_start, r.host, r.n_msgs, r.n_foreign) for r in out.collect()))
        late = spark.read.parquet(sink + "_late").select("msg_id").collect()
        assert sorted(r.msg_id for r in late) == [3, 4]
    assert res[0] == res[1]
    assert res[0] == [(T0, "a.example", 2, 1), (T0 + dt.timedelta(hours=2), "a.example", 1, 1)]


def test_upsert_keeps_newest_version_and_ignores_replays(spark):
    corpus = spark.createDataFrame(
        [(10, "train", "s", "a.example", None, T0 - dt.timedelta(days=300), "eski metin"), (11, "train", "s", "a.example", None, None, "old")],
        "doc_id long, split string, shard string, host string, url string, crawl_ts timestamp, text string",
    )
    src = write_batches(spark, made_up_messages(), [3, 4])
    table, ckpt = _dirs()
    incoming.seed_corpus_table(corpus, table)
    out = {r.doc_id: r for r in incoming.upsert_corpus(spark, src + "/*", table, ckpt, files_per_batch=1).collect()}
    assert out[11].text == "this is newer english"
    assert out[10].text == "bu bir deneme" and out[10].version_ts == T0
    assert 13 not in out  # null event time ignored
    assert out[12].text == "geç gelen"


def test_streams_read_folders_of_parts_and_resume(spark, sf0001, tmp_path):
    """The same rows come from one file and from a folder of parts, and a second call adds none."""
    from langsieve.plans import queries

    spark.read.parquet(f"{sf0001}/incoming_docs.parquet").repartition(3).write.parquet(f"{tmp_path}/incoming_docs.parquet")
    expected = sorted(r.msg_id for r in queries.stream_dedup_incoming(spark, sf0001).collect())
    for _ in range(2):
        assert sorted(r.msg_id for r in queries.stream_dedup_incoming(spark, str(tmp_path)).collect()) == expected
