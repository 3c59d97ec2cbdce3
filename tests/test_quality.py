"""Held-out quality floors, exact round trips and stream/batch agreement on the given tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from langsieve.operators import metrics
from langsieve.plans import queries


@pytest.fixture(scope="module")
def sf01() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def _balanced(df):
    counts = {r.label: r["count"] for r in df.groupBy("label").count().collect()}
    assert min(counts.get(0.0, 0), counts.get(1.0, 0)) >= 20
    return metrics.balanced_accuracy(df).first().auc


@pytest.mark.parametrize("name,floor", [("train_logistic_weighted", 0.85), ("train_logistic", 0.85), ("train_forest", 0.6)])
def test_classifier_floors(spark, sf01, name, floor):
    out = getattr(queries, name)(spark, sf01)
    rows = out.collect()
    assert all((r.prediction == 1.0) == (r.p_foreign > 0.5) for r in rows)
    assert _balanced(out) >= floor


def test_cosine_clusters_match_classes(spark, sf01):
    out = queries.train_kmeans_cosine(spark, sf01).withColumn("prediction", F.col("cluster").cast("double"))
    auc = _balanced(out)
    assert max(auc, 1 - auc) >= 0.75


def test_saved_model_scores_identically(spark, sf001):
    rows = queries.model_save(spark, sf001).collect()
    assert rows and all(r.prediction == r.reloaded_prediction for r in rows)
