"""The network's gradient, and fitting it on sparse rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.ml.linalg import SparseVector

from langsieve import FEATURE_WIDTH
from langsieve.operators import models, network
from langsieve.plans import model_jobs


def test_block_gradient_is_the_slope_of_the_loss():
    rng = np.random.default_rng(3)
    sizes, width, hidden = np.array([3, 0, 2], np.int32), 6, 4
    parts = [np.array([1, 0, 1], np.int8), sizes, np.array([0, 2, 5, 1, 2], np.int32), rng.normal(size=5)]
    block = tuple(p.tobytes() for p in parts)
    weights = rng.normal(size=width * hidden + hidden + 2 * hidden + 2)
    _, slope = network.block_gradient(block, weights, hidden, 2)
    for i in range(len(weights)):
        step = np.zeros(len(weights))
        step[i] = 1e-6
        ends = [network.block_gradient(block, weights + sign * step, hidden, 2)[0] for sign in (1, -1)]
        assert abs((ends[0] - ends[1]) / 2e-6 - slope[i]) < 1e-5


def test_network_learns_from_every_row_at_full_width(spark):
    """Each row has a bucket of its own, whose weights move only if the row takes part."""
    n = 30_000
    rows = [(i, float(i % 2), SparseVector(FEATURE_WIDTH, [i % 2, 10 + i], [1.0, 1.0])) for i in range(n)]
    train = spark.createDataFrame(rows, ["vec_id", "label", "features"])
    model = model_jobs.fit_kind("mlp", train, mlp_iterations=20)
    fitted = model.stages[-1]
    assert fitted.getLayers() == [FEATURE_WIDTH, 4, 2] and fitted.getMaxIter() == 20
    first = fitted.weights.toArray()[: FEATURE_WIDTH * 4].reshape(-1, 4)
    start = models.mlp(max_iter=0).fit(train.limit(1)).weights.toArray()[: FEATURE_WIDTH * 4].reshape(-1, 4)
    moved = (first != start).any(axis=1)
    assert moved[:2].all() and moved[10 : 10 + n].all() and not moved[10 + n :].any()
    assert all(r.prediction == r.label for r in models.score(model, train.limit(50)).collect())


def test_network_scores_sparse_rows_as_spark_does_but_not_through_dense_ones(spark, monkeypatch):
    vectors = [([], []), ([0], [2.0]), ([1, 7, FEATURE_WIDTH - 1], [1.0, -3.0, 0.5]), ([0, 1], [1.0, 1.0])]
    data = [(i, float(i % 2), SparseVector(FEATURE_WIDTH, *v)) for i, v in enumerate(vectors)]
    rows = spark.createDataFrame(data, ["vec_id", "label", "features"])
    network_model = models.mlp(max_iter=3).fit(rows)
    columns = ["vec_id", "rawPrediction", "probability", "prediction"]
    expected = network_model.transform(rows).select(columns).collect()

    def dense(*_):
        raise AssertionError("Spark's own scoring makes every row dense")

    monkeypatch.setattr(MultilayerPerceptronClassificationModel, "transform", dense)
    found = models.score(PipelineModel(stages=[network_model]), rows).select(columns).collect()
    for a, b in zip(expected, found, strict=True):
        assert (a.vec_id, a.prediction) == (b.vec_id, b.prediction)
        assert list(a.rawPrediction) == pytest.approx(list(b.rawPrediction), abs=1e-12)
        assert list(a.probability) == pytest.approx(list(b.probability), abs=1e-12)
