"""Model fitting, scoring laws and save/load round trips on built vectors."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from langsieve import FEATURE_WIDTH
from langsieve.operators import labels, models, sampling, selection
from langsieve.plans import model_jobs
from langsieve.session import solver_partitions


def separable(spark, n=120):
    """Class 0 uses buckets 1-3, class 1 buckets 100-102 (a made-up, separable set)."""
    rows = []
    for i in range(n):
        y = float(i % 3 == 0)
        base = 100 if y else 1
        idx = [base, base + 1 + i % 2, 5000 + i % 7]
        rows.append((i, y, SparseVector(FEATURE_WIDTH, sorted(idx), [1.0 + (i % 5) / 10, 1.0, 0.5])))
    return spark.createDataFrame(rows, ["vec_id", "label", "features"])


def test_weighted_logistic_learns_and_obeys_laws(spark):
    df = separable(spark)
    model = model_jobs.fit_kind("logistic_weighted", df)
    out = models.score(model, df).select("label", "prediction", "p_foreign", "raw_foreign", "probability").collect()
    assert all(r.label == r.prediction for r in out)
    for r in out:
        assert math.isclose(r.probability[0] + r.probability[1], 1.0)
        assert math.isclose(r.p_foreign, 1 / (1 + math.exp(-r.raw_foreign)), rel_tol=1e-9)
        assert (r.prediction == 1.0) == (r.p_foreign > 0.5)


def test_forest_and_network_fit_separable_data(spark):
    df = separable(spark)
    for kind in ("forest", "mlp"):
        kw = {"mlp_iterations": 30} if kind == "mlp" else {}
        model = model_jobs.fit_kind(kind, df, **kw)
        out = models.score(model, df).collect()
        correct = sum(r.label == r.prediction for r in out)
        assert correct / len(out) >= 0.9, kind
        assert all(0.0 <= r.p_foreign <= 1.0 for r in out)


def test_save_load_round_trip_and_existing_path(spark):
    df = separable(spark)
    model = model_jobs.fit_kind("logistic_weighted", df)
    path = os.path.join(tempfile.mkdtemp(prefix="langsieve-model-"), "m")
    models.save(model, path)
    with pytest.raises(FileExistsError):
        models.save(model, path)
    models.save(model, path, overwrite=True)
    back = models.load(path)
    a = [r.prediction for r in models.score(model, df).orderBy("vec_id").collect()]
    b = [r.prediction for r in models.score(back, df).orderBy("vec_id").collect()]
    assert a == b


def test_kmeans_assigns_nearest_centre(spark):
    df = separable(spark)
    model = model_jobs.fit_kind("kmeans", df)
    centres = model.stages[-1].clusterCenters()
    for r in model.transform(df).collect():
        d = [float(((r.features.toArray() - c) ** 2).sum()) for c in centres]
        assert d[r.cluster] <= min(d) + 1e-9


def test_balanced_kmeans_keeps_every_foreign_row(spark):
    df = separable(spark)
    bal = sampling.balanced_union(df)
    assert bal.where("label = 1.0").count() == df.where("label = 1.0").count()


def test_settings_rows_report_saved_values(spark):
    df = labels.class_weights(separable(spark), 4.0)
    rows = {p: v for _, p, v in models.settings_rows("logistic", models.fit(models.logistic(), df))}
    assert float(rows["regParam"]) == 0.001 and rows["fitIntercept"] == "false" and int(rows["maxIter"]) == 100


def test_logistic_regression_leaves_out_features_that_do_not_vary(spark):
    df = labels.class_weights(separable(spark), 4.0)
    model = model_jobs.fit_kind("logistic_weighted", df)
    assert model.stages[-1].numFeatures < 20
    full = models.logistic().fit(df)
    expected = {r.vec_id: r.probability[1] for r in full.transform(df).collect()}
    found = {r.vec_id: r.p_foreign for r in models.score(model, df).collect()}
    assert found == pytest.approx(expected, abs=1e-6)


def test_gradients_to_merge_grow_slower_than_the_rows():
    assert [solver_partitions(n) for n in (0, 50_000, 5_000_000)] == [1, 1, 10]


def test_forest_merges_the_buckets_of_each_training_row_once(spark, monkeypatch):
    df = separable(spark)
    merged, merge = spark.sparkContext.accumulator(0), selection.BucketMerger._transform

    def counted(self, rows):
        def note(column):
            merged.add(len(column))
            return column

        seen = F.pandas_udf(note, "double")("label")
        return merge(self, rows).withColumn("merged_features", F.when(seen.isNotNull(), F.col("merged_features")))

    estimator = models.forest_pipeline(df, models.FOREST_DEFAULT, weighted=False)
    monkeypatch.setattr(selection.BucketMerger, "_transform", counted)
    models.fit(estimator, df)
    assert merged.value == df.count()


def test_forests_are_fitted_in_smaller_tasks_than_other_models(spark, monkeypatch):
    parts, spread = [], models.spread
    monkeypatch.setattr(models, "ROWS_PER_FOREST_TASK", 50)
    monkeypatch.setattr(models, "spread", lambda rows, n: parts.append(n) or spread(rows, n))
    for kind in ("forest", "kmeans"):
        model_jobs.fit_kind(kind, separable(spark))
    assert parts == [3, 1]
