"""Merged buckets, score thresholds and the audited foreign share on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.linalg import SparseVector

from langsieve import FEATURE_WIDTH
from langsieve.operators import metrics, selection


def test_merged_buckets_lose_no_value(spark):
    rows = [(0, SparseVector(FEATURE_WIDTH, [7, 9, 5000], [1.0, 2.0, 4.0])), (1, SparseVector(FEATURE_WIDTH, [], []))]
    merger = selection.BucketMerger(inputCol="features", outputCol="merged", own=[7], width=4)
    got = {r.vec_id: r.merged for r in merger.transform(spark.createDataFrame(rows, ["vec_id", "features"])).collect()}
    assert got[0].toArray().tolist() == [1.0, 2.0, 0.0, 4.0]
    assert got[1].size == 4 and got[1].numNonzeros() == 0


def test_thresholds_count_flagged_rows(spark):
    scored = spark.createDataFrame([(1.0, 0.9), (1.0, 0.3), (0.0, 0.6), (0.0, 0.01)], "label double, p_foreign double")
    rows = {r.threshold_pct: r for r in metrics.threshold_tradeoff(scored).collect()}
    assert len(rows) == 19
    assert tuple(rows[50]) == (50, 2, 1, 0.5, 0.5) and tuple(rows[95]) == (95, 0, 0, None, 0.0)
