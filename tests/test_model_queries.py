"""Tuning, saved-model and evaluation queries on a small vector file made up for the tests.

Expected counts come from each model's own scores, added up in Python. The grids are cut to
two settings each, since every setting is a fit.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter

import pytest
from pyspark.ml.linalg import SparseVector

from langsieve import FEATURE_WIDTH
from langsieve.plans import model_jobs, queries

N = 240
GRIDS = {
    "logistic": {"regParam": [0.1, 0.001], "fitIntercept": [False], "elasticNetParam": [0.0]},
    "forest": {"maxBins": [8], "maxDepth": [3], "numTrees": [2, 5], "subsamplingRate": [0.5]},
}


def on_test_side(i: int) -> bool:
    return int(hashlib.md5(f"split:0:{i}".encode()).hexdigest()[:8], 16) % 10_000 >= 8_000


LABELS = {i: float(i % 3 == 0) for i in range(N)}
TEST = {i for i in range(N) if on_test_side(i)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two classes with buckets of their own, but every eleventh row looks like the other class."""
    path = tmp_path_factory.mktemp("vectors")
    rows = []
    for i, label in LABELS.items():
        base = 100 if (label == 1.0) != (i % 11 == 0) else 1
        rows.append((i, SparseVector(FEATURE_WIDTH, [base, base + 1 + i % 2, 5000 + i % 7], [1.0 + i % 5 / 10, 1.0, 0.5]), 3.0 * label))
    rows += [rows[0], (N, None, 1.0)]
    spark.createDataFrame(rows, ["vec_id", "features", "label"]).write.parquet(f"{path}/tfidf_rows.parquet")
    model_jobs.fit_and_save(spark, str(path), "mlp", mlp_iterations=20)
    return str(path)


@pytest.fixture(autouse=True)
def small_grids(monkeypatch):
    monkeypatch.setattr(model_jobs, "GRIDS", GRIDS)


def counts(predictions: dict) -> dict:
    found = Counter((LABELS[i], p) for i, p in predictions.items())
    return {(a, b): found[a, b] for a in (0.0, 1.0) for b in (0.0, 1.0)}


def balanced(cells: dict) -> float:
    return (cells[0.0, 0.0] / (cells[0.0, 0.0] + cells[0.0, 1.0]) + cells[1.0, 1.0] / (cells[1.0, 0.0] + cells[1.0, 1.0])) / 2


@pytest.mark.parametrize("family", ["logistic", "forest"])
def test_tuned_model_is_the_winner_and_is_evaluated_as_saved(spark, folder, family):
    tuned = getattr(queries, f"tune_{family}")(spark, folder).collect()
    scores = [r.metric for r in tuned]
    assert len(tuned) == 2 and all(0 <= s <= 1 for s in scores)
    assert [r.is_best for r in tuned].index(True) == scores.index(max(scores)) and sum(r.is_best for r in tuned) == 1
    winner = tuned[scores.index(max(scores))]
    report = getattr(queries, f"train_{family}_tuned")(spark, folder).first()
    assert tuple(report) == tuple(winner)[:-1]
    model = model_jobs.tuned_model(spark, folder, family)
    own = {r.vec_id: r.prediction for r in model_jobs.predictions(model, model_jobs.sides(spark, folder)[1]).collect()}
    assert own.keys() == TEST
    cells = counts(own)
    expected = {"auc": balanced(cells)} | {f"n_{int(a)}{int(b)}": n for (a, b), n in cells.items()}
    assert dict(map(tuple, getattr(queries, f"evaluate_{family}")(spark, folder).collect())) == pytest.approx(expected)


def test_models_side_by_side_score_as_alone(spark, folder):
    alone = {
        name: {r.vec_id: (r.prediction, r.p_foreign) for r in getattr(queries, f"score_{name}")(spark, folder).collect()}
        for name in ("logistic", "forest", "mlp")
    }
    pair = queries.score_side_by_side(spark, folder).collect()
    assert sorted(r.vec_id for r in pair) == sorted(TEST)
    for r in pair:
        assert r.label == LABELS[r.vec_id]
        assert (r.prediction1, r.p_foreign1) == alone["logistic"][r.vec_id] and (r.prediction2, r.p_foreign2) == alone["forest"][r.vec_id]
    predictions = {name: {i: p for i, (p, _) in scores.items()} for name, scores in alone.items()}
    for name, rule in (("ensemble_all", min), ("ensemble_any", max)):
        predictions[name] = {i: rule(predictions["logistic"][i], predictions["forest"][i]) for i in TEST}
    cells = {(r.model, r.label, r.prediction): r.n for r in queries.compare_models(spark, folder).collect()}
    assert cells == {(name, *cell): n for name, p in predictions.items() for cell, n in counts(p).items()}
    network = {(r.label, r.prediction): r.n for r in queries.evaluate_mlp(spark, folder).collect()}
    assert network == counts(predictions["mlp"])


def test_cluster_queries_agree(spark, folder):
    fitted = queries.train_kmeans_pair(spark, folder).collect()
    assert len(fitted) == 4 and sum(r.n for r in fitted if r.model == "all") == N - len(TEST)
    centres = {
        name: model_jobs.saved_model(spark, folder, kind).stages[-1].clusterCenters()
        for name, kind in (("all", "kmeans"), ("balanced", "kmeans_balanced"))
    }
    features = {r.vec_id: r.features.toArray() for r in model_jobs.sides(spark, folder)[1].collect()}
    assigned = queries.assign_clusters(spark, folder).collect()
    assert sorted((r.model, r.vec_id) for r in assigned) == sorted((m, i) for m in centres for i in TEST)
    for r in assigned:
        distances = [((features[r.vec_id] - c) ** 2).sum() for c in centres[r.model]]
        assert distances[r.cluster] <= min(distances) + 1e-9
    cells = {(r.model, r.label, r.cluster): r.n for r in queries.evaluate_kmeans(spark, folder).collect()}
    found = Counter((r.model, LABELS[r.vec_id], r.cluster) for r in assigned)
    assert {k: n for k, n in cells.items() if n} == dict(found)


def test_restored_models_score_as_the_originals(spark, folder):
    rows = {r.kind: (r.n_rows, r.n_equal) for r in queries.model_load(spark, folder).collect()}
    assert rows == dict.fromkeys(("logistic", "forest", "mlp", "kmeans"), (len(TEST), len(TEST)))


def test_saved_models_are_not_used_for_changed_vectors(spark, folder, tmp_path):
    same = model_jobs.model_path(spark, folder, "logistic")
    vectors = spark.read.parquet(f"{folder}/tfidf_rows.parquet")
    vectors.write.parquet(f"{tmp_path}/tfidf_rows.parquet")
    before = model_jobs.model_path(spark, str(tmp_path), "logistic")
    vectors.limit(1).write.mode("append").parquet(f"{tmp_path}/tfidf_rows.parquet")
    assert model_jobs.model_path(spark, folder, "logistic") == same
    assert model_jobs.model_path(spark, str(tmp_path), "logistic") != before


def test_report_fits_all_models_on_one_copy_of_the_training_side(spark, folder, tmp_path, monkeypatch):
    path, fit_kind, fitted = str(tmp_path), model_jobs.fit_kind, {}
    rows = spark.read.parquet(f"{folder}/tfidf_rows.parquet")  # one row comes twice, one has no features
    rows.union(rows.limit(1).selectExpr("cast(null as bigint)", "features", "label")).write.parquet(f"{path}/tfidf_rows.parquet")

    def fit(kind, train):
        fitted[kind] = train
        return fit_kind(kind, train, mlp_iterations=2)

    monkeypatch.setattr(model_jobs, "fit_kind", fit)
    report = {(r.model, r.param): r.setting_value for r in queries.model_report(spark, path).collect()}
    assert report["kmeans", "k"] == "2" and {m for m, _ in report} == {"logistic", "forest", "mlp", "kmeans"}
    shared = fitted["kmeans"]
    assert len(fitted) == 4 and all(train is shared for train in fitted.values())
    assert not any(f.startswith(f"file:{path}") for f in shared.inputFiles())
    assert sorted(r.vec_id for r in shared.collect()) == sorted(set(LABELS) - TEST)
    alone = fit_kind("logistic_weighted", model_jobs.sides(spark, path)[0])
    assert model_jobs.saved_model(spark, path, "logistic_weighted").stages[-1].coefficients == alone.stages[-1].coefficients
