"""Confusion counts, balanced accuracy, ROC AUC and ensembles on fixed rows."""

from __future__ import annotations

import itertools
import math

from langsieve.operators import metrics
from langsieve.plans import model_jobs


def _pairs(spark, rows):
    return spark.createDataFrame(rows, "label double, prediction double")


TEN = [(0.0, 0.0)] * 5 + [(0.0, 1.0)] + [(1.0, 0.0)] + [(1.0, 1.0)] * 3


def test_confusion_counts_and_auc(spark):
    df = _pairs(spark, TEN)
    cells = {(r.label, r.prediction): r.n for r in metrics.confusion_counts(df).collect()}
    assert cells == {(0.0, 0.0): 5, (0.0, 1.0): 1, (1.0, 0.0): 1, (1.0, 1.0): 3}
    auc = metrics.balanced_accuracy(df).first()
    assert auc.n_pairs == 10 and math.isclose(auc.auc, (5 / 6 + 3 / 4) / 2)
    assert math.isclose(metrics.accuracy(df).first().accuracy, 0.8)


def test_one_class_keeps_all_cells_and_null_auc(spark):
    df = _pairs(spark, TEN[:6])
    cells = {(r.label, r.prediction): r.n for r in metrics.confusion_counts(df).collect()}
    assert cells == {(0.0, 0.0): 5, (0.0, 1.0): 1, (1.0, 0.0): 0, (1.0, 1.0): 0}
    assert metrics.balanced_accuracy(df).first().auc is None
    rows = {r.metric: r.metric_value for r in metrics.metric_rows(df).collect()}
    assert rows["auc"] is None and sum(v for k, v in rows.items() if k != "auc") == 6


def test_true_auc_matches_pairwise_count(spark):
    scores = [(0.0, 0.1), (0.0, 0.4), (0.0, 0.4), (1.0, 0.4), (1.0, 0.8), (1.0, 0.35), (0.0, 0.9)]
    df = spark.createDataFrame(scores, "label double, p_foreign double")
    pos = [s for y, s in scores if y == 1.0]
    neg = [s for y, s in scores if y == 0.0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg)) / (len(pos) * len(neg))
    got = metrics.roc_auc(df).first()
    assert got.n_rows == 7 and math.isclose(got.auc, brute)
    one = spark.createDataFrame([(0.0, 0.2)], "label double, p_foreign double")
    assert metrics.roc_auc(one).first().auc is None


def test_ensembles_truth_table(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)], "prediction1 double, prediction2 double")
    all_ = [r.prediction for r in model_jobs.ensemble(df, "all").collect()]
    any_ = [r.prediction for r in model_jobs.ensemble(df, "any").collect()]
    assert all_ == [0.0, 0.0, 0.0, 1.0]
    assert any_ == [0.0, 1.0, 1.0, 1.0]


def test_cluster_counts_zero_filled(spark):
    df = spark.createDataFrame([(0.0, 1), (0.0, 1), (1.0, 1)], "label double, cluster int")
    cells = {(r.label, r.cluster): r.n for r in metrics.cluster_counts(df).collect()}
    assert cells == {(0.0, 0): 0, (0.0, 1): 2, (1.0, 0): 0, (1.0, 1): 1}


def test_named_groups_without_rows_count_zero(spark):
    none = spark.createDataFrame([], "model string, label double, prediction double")
    rows = metrics.confusion_counts(none, by=["model"], groups=["a", "b"]).collect()
    assert len(rows) == 8 and {r.n for r in rows} == {0}
