"""Jobs that resume or skip finished work, refits on changed data, and snapshot comparison."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from langsieve.plans import snapshots
from langsieve.session import input_state

DAY = dt.datetime(2022, 1, 1)
SAMPLES = [("en", "the cat and the dog with this that"), ("tr", "bir ve için çok güzel değil")]


@pytest.fixture
def samples(spark):
    return spark.createDataFrame(SAMPLES, "lang string, text string")


def test_input_state_follows_the_files(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/t")
    before = input_state(spark, f"{tmp_path}/t")
    assert before == input_state(spark, f"{tmp_path}/t")
    spark.range(1).write.mode("append").parquet(f"{tmp_path}/t")
    assert before != input_state(spark, f"{tmp_path}/t")


def test_snapshot_comparison_opens_only_differing_parts(spark, tmp_path):
    old = {i: f"text {i}" for i in range(200)} | {5: None, 6: "", 7: None}
    new = {k: v for k, v in old.items() if k != 3} | {4: "other", 5: "", 6: None, 900: "more"}
    paths = [f"{tmp_path}/{name}" for name in ("old", "new", "copy")]
    for path, docs in zip(paths, (old, new, old), strict=True):
        snapshots.save(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), path)
    expected = {3: "removed", 4: "changed", 5: "changed", 6: "changed", 900: "added"}
    ids = spark.createDataFrame([(i,) for i in expected], "doc_id long")
    touched = {r[0] for r in ids.select(F.pmod(F.xxhash64("doc_id"), F.lit(snapshots.PARTS))).collect()}
    assert set(snapshots.changed_parts(spark, paths[0], paths[1])) == touched
    for file in (f for path in paths for f in Path(path, "docs").glob("part=*/*.parquet")):
        if int(file.parent.name.removeprefix("part=")) not in touched:
            file.write_bytes(b"unreadable on purpose")  # a comparison that opened this part would fail
    assert dict(map(tuple, snapshots.diff(spark, paths[0], paths[1]).collect())) == expected
    back = dict(map(tuple, snapshots.diff(spark, paths[1], paths[0]).collect()))
    assert back == expected | {3: "added", 900: "removed"}
    assert snapshots.diff(spark, paths[0], paths[2]).count() == 0
    assert snapshots.changed_parts(spark, paths[0], paths[2]) == []


def test_snapshot_leaves_out_documents_labelled_foreign_by_then(spark):
    at = [DAY + dt.timedelta(days=d) for d in range(5)]
    corpus = spark.createDataFrame([(1, at[0], "a"), (2, None, "b"), (3, at[4], "c"), (4, at[0], "d")], "doc_id long, crawl_ts timestamp, text string")
    messages = spark.createDataFrame([(1, 1, at[2], "a2"), (2, 1, at[2], "a3"), (3, 2, at[4], "b2")], "msg_id long, doc_id long, event_ts timestamp, text string")
    langs = spark.createDataFrame(
        [(1, 1, " TR", at[1]), (2, 4, "tr", at[0]), (3, 4, None, at[1]), (4, 2, "en", at[4])],
        "label_row_id long, doc_id long, lang string, detected_at timestamp",
    ).withColumns({"confidence": F.lit(1.0), "detector": F.lit("d")})
    got = [sorted(map(tuple, snapshots.clean_corpus_at(corpus, messages, langs, t).collect())) for t in (at[0], at[2], at[4])]
    assert got == [[(1, "a"), (2, "b"), (4, "d")], [(1, "a3"), (2, "b")], [(1, "a3"), (3, "c")]]
