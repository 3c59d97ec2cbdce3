"""Model fitting, scoring, saving and loading with Spark ML.

Every fitted model is saved as a ``PipelineModel`` so one loader restores any
kind, and a feature pipeline can travel with its classifier. Training input is
spread over the cluster's cores and cached for the iterative solvers, then
released.
"""

from __future__ import annotations

import contextlib
import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Tokenizer, VarianceThresholdSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark import StorageLevel

from langsieve import FEATURE_WIDTH
from langsieve.operators import network, selection
from langsieve.session import ROWS_PER_FIT_TASK, ROWS_PER_FOREST_TASK, ROWS_PER_TEXT_TASK, fit_partitions, solver_partitions

# Settings of the weighted (saved) model variants, and the library defaults
# used by the unweighted variants.
LOGISTIC_SAVED = {"regParam": 0.001, "elasticNetParam": 0.0, "fitIntercept": False, "maxIter": 100, "tol": 1e-6, "standardization": True, "threshold": 0.5}
LOGISTIC_DEFAULT = {"regParam": 0.0, "elasticNetParam": 0.0, "fitIntercept": True, "maxIter": 100, "tol": 1e-6, "standardization": True, "threshold": 0.5}
FOREST_SAVED = {"numTrees": 2, "maxDepth": 3, "maxBins": 8, "subsamplingRate": 0.1, "impurity": "gini", "bootstrap": True, "featureSubsetStrategy": "auto"}
FOREST_DEFAULT = {"numTrees": 20, "maxDepth": 5, "maxBins": 32, "subsamplingRate": 1.0, "impurity": "gini", "bootstrap": True, "featureSubsetStrategy": "auto"}
MLP_SETTINGS = {"hidden": 4, "maxIter": 500, "blockSize": 128, "seed": 1234, "tol": 1e-6, "solver": "l-bfgs"}
KMEANS_SETTINGS = {"k": 2, "initMode": "random", "initSteps": 2, "maxIter": 20, "tol": 1e-4, "seed": 0, "distanceMeasure": "euclidean"}
MLP_SAVED_RUN_ITERATIONS = 10  # iterations of the short network run used for save/load round trips
FOREST_SEED = 7
LOGISTIC_FOREIGN_EXTRA = 4.0  # foreign rows weigh 5
FOREST_FOREIGN_EXTRA = 9.0  # foreign rows weigh 10


def logistic(settings: dict | None = None, weighted: bool = True) -> LogisticRegression:
    s = dict(LOGISTIC_SAVED if settings is None else settings)
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="binomial", **s)
    if weighted:
        lr.setWeightCol("weight")
    return lr


def forest(settings: dict | None = None, weighted: bool = True, seed: int = FOREST_SEED, features: str = "features") -> RandomForestClassifier:
    s = dict(FOREST_SAVED if settings is None else settings)
    rf = RandomForestClassifier(featuresCol=features, labelCol="label", seed=seed, **s)
    if weighted:
        rf.setWeightCol("weight")
    return rf


def mlp(width: int = FEATURE_WIDTH, max_iter: int = MLP_SETTINGS["maxIter"], hidden: int = MLP_SETTINGS["hidden"]) -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(
        featuresCol="features",
        labelCol="label",
        layers=[width, hidden, 2],
        maxIter=max_iter,
        blockSize=MLP_SETTINGS["blockSize"],
        seed=MLP_SETTINGS["seed"],
        tol=MLP_SETTINGS["tol"],
        solver=MLP_SETTINGS["solver"],
    )


def kmeans(distance: str = "euclidean") -> KMeans:
    s = dict(KMEANS_SETTINGS)
    s["distanceMeasure"] = distance
    return KMeans(featuresCol="features", predictionCol="cluster", **s)


def spread(rows: DataFrame, n_tasks: int) -> DataFrame:
    """Rows dealt to ``n_tasks`` partitions by id and sorted there.

    Forests draw their samples per partition in row order, so the fitted trees
    depend on the rows alone, not on how the input was laid out.
    """
    ids = [c for c in ("vec_id", "doc_id") if c in rows.columns]
    return rows.repartition(n_tasks, *ids).sortWithinPartitions(*ids) if ids else rows.repartition(n_tasks)


@contextlib.contextmanager
def training_set(df: DataFrame, columns: list[str], logistic: bool = False, rows_per_task: int = ROWS_PER_FIT_TASK):
    """The training rows spread over sized partitions and cached for iterative fits.

    The number of tasks follows from the number of rows alone: every core has
    work at scale, while small inputs stay in few partitions so that each solver
    iteration is not dominated by merging per-task gradients.
    """
    spark = df.sparkSession
    rows = df.select(*columns)
    parts = solver_partitions(rows.count()) if logistic else fit_partitions(spark, rows.count(), rows_per_task)
    cached = spread(rows, parts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield cached
    finally:
        cached.unpersist()


def forest_pipeline(train: DataFrame, settings: dict, weighted: bool) -> Pipeline:
    """Merged buckets followed by a random forest, as one pipeline."""
    merger = selection.bucket_merger(train)
    return Pipeline(stages=[merger, forest(settings, weighted=weighted, features=merger.getOutputCol())])


def varying_features(learner: LogisticRegression, rows: DataFrame) -> tuple[list, LogisticRegression]:
    """A stage that keeps the features that vary in ``rows``, and the learner reading its output.

    Logistic regression gives all others a weight of 0, but sends them in every gradient.
    Without any varying feature there is no such stage.
    """
    selector = VarianceThresholdSelector(featuresCol=learner.getFeaturesCol(), outputCol="varying_features").fit(rows)
    if not selector.selectedFeatures:
        return [], learner
    return [selector], learner.copy({learner.featuresCol: "varying_features"})


def fit(estimator, df: DataFrame) -> PipelineModel:
    """Fit one estimator (or pipeline) on cached, spread-out training rows.

    What a pipeline does before its learner is done once per row, not in each of the learner's passes.
    """
    cols = [c for c in ("vec_id", "doc_id", "label", "weight") if c in df.columns]
    stages_in = estimator.getStages() if isinstance(estimator, Pipeline) else [estimator]
    if any(isinstance(s, Tokenizer) for s in stages_in[:-1]):
        return _fit_from_text(stages_in, df.select(*cols, "text"))
    prefix, learner = Pipeline(stages=stages_in[:-1]).fit(df), stages_in[-1]
    rows_per_task = ROWS_PER_FOREST_TASK if isinstance(learner, RandomForestClassifier) else ROWS_PER_FIT_TASK
    columns = [*cols, learner.getFeaturesCol()]
    with training_set(prefix.transform(df), columns, isinstance(learner, LogisticRegression), rows_per_task) as train:
        if isinstance(learner, MultilayerPerceptronClassifier):
            return PipelineModel(stages=[*prefix.stages, network.fit_network(learner, train)])
        selector = []
        if isinstance(learner, LogisticRegression):
            selector, learner = varying_features(learner, train)
        return PipelineModel(stages=[*prefix.stages, *Pipeline(stages=[*selector, learner]).fit(train).stages])


def _fit_from_text(stages: list, rows: DataFrame) -> PipelineModel:
    """Fit text-to-features stages on many small tasks, the learner on few large ones.

    Featurised rows are cached before being coalesced, so tokenising stays
    spread out while each solver iteration merges few per-task gradients.
    """
    spark = rows.sparkSession
    n_rows = rows.count()
    text_rows = spread(rows, fit_partitions(spark, n_rows, ROWS_PER_TEXT_TASK)).persist(StorageLevel.MEMORY_AND_DISK)
    learner = stages[-1]
    needed = [learner.getFeaturesCol(), learner.getLabelCol()]
    if learner.hasParam("weightCol") and learner.isDefined("weightCol"):
        needed.append(learner.getWeightCol())
    try:
        prefix = Pipeline(stages=stages[:-1]).fit(text_rows)
        featurised = prefix.transform(text_rows).select(*needed).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            featurised.count()
            few = featurised.coalesce(solver_partitions(n_rows) if isinstance(learner, LogisticRegression) else fit_partitions(spark, n_rows))
            selector = []
            if isinstance(learner, LogisticRegression):
                selector, learner = varying_features(learner, few)
            final = Pipeline(stages=[*selector, learner]).fit(few)
        finally:
            featurised.unpersist()
    finally:
        text_rows.unpersist()
    return PipelineModel(stages=[*prefix.stages, *final.stages])


def _last(model: PipelineModel):
    return model.stages[-1]


def transform(model: PipelineModel, df: DataFrame) -> DataFrame:
    """The output columns of all stages. Networks read sparse rows as they are."""
    for stage in model.stages:
        df = network.score_rows(stage, df) if isinstance(stage, MultilayerPerceptronClassificationModel) else stage.transform(df)
    return df


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds p_foreign (probability of class 1), prediction and the raw score.

    ``margin`` for logistic regression, ``votes_foreign`` for forests, and
    ``cluster`` for k-means (which has no probability).
    """
    out = transform(model, df)
    if "cluster" in out.columns and "probability" not in out.columns:
        return out
    prob = vector_to_array(F.col("probability"))
    raw = vector_to_array(F.col("rawPrediction"))
    return out.withColumn("p_foreign", prob[1]).withColumn("raw_foreign", raw[1])


def save(model: PipelineModel, path: str, overwrite: bool = False) -> str:
    """Save a fitted model. Without ``overwrite`` an existing path is an error
    raised before anything is written."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    try:
        writer.save(path)
    except Exception as exc:  # Py4J wraps the JVM's IOException
        if "already exists" in str(exc):
            raise FileExistsError(f"model path already exists: {path}; pass overwrite=True to replace it") from None
        raise
    return path


def load(path: str) -> PipelineModel:
    """Restore any saved model kind (logistic, forest, mlp, kmeans, pipelines)."""
    return PipelineModel.load(path)


def _value_text(value) -> str:
    if isinstance(value, (list, tuple)):
        return json.dumps(list(value))
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def settings_rows(name: str, model: PipelineModel) -> list[tuple[str, str, str]]:
    """(model, param, value) rows for every explicitly or default-set parameter
    of the model's final stage."""
    stage = _last(model)
    rows = []
    for param, value in stage.extractParamMap().items():
        if param.name in {"featuresCol", "labelCol", "predictionCol", "probabilityCol", "rawPredictionCol", "weightCol"}:
            continue
        rows.append((name, param.name, _value_text(value)))
    if hasattr(stage, "getLayers"):
        rows = [r for r in rows if r[1] != "layers"] + [(name, "layers", _value_text(stage.getLayers()))]
    return rows
