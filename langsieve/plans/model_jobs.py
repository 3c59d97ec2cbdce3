"""Training, tuning, scoring and evaluation jobs over the binary vector file.

The vector file holds (vec_id, features, label) rows. Valid rows get a binary
label (0 = target language, 1 = foreign) and a side from a keyed hash of the
id (about 20% test). Every model kind is fitted on the training side only and
saved as a PipelineModel; evaluation jobs load what the training jobs saved.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langsieve.functions.keys import slot
from langsieve.operators import labels, metrics, models, sampling, tuning
from langsieve.session import input_state, path_exists, work_dir, written
from langsieve.sources.tables import table_path
from langsieve.sources.vectors import read_vectors, train_test, valid_examples


def vector_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid binary-labelled examples of the vector file: vec_id, raw_label, label, features."""
    return valid_examples(read_vectors(spark, table_path(sf_dir, "tfidf_rows")))


def sides(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    return train_test(vector_examples(spark, sf_dir))


def model_path(spark: SparkSession, sf_dir: str, name: str, tables: tuple[str, ...] = ("tfidf_rows",)) -> str:
    """Where a model fitted on these tables is saved; changed tables lead to another place, so to a new fit."""
    return work_dir(spark, "models", input_state(spark, *[table_path(sf_dir, t) for t in tables]), name)


# -- model kinds ---------------------------------------------------------------------------


def fit_kind(kind: str, train: DataFrame, mlp_iterations: int = models.MLP_SETTINGS["maxIter"]) -> PipelineModel:
    """Fit one named model kind on training rows."""
    if kind == "logistic":
        return models.fit(models.logistic(models.LOGISTIC_DEFAULT, weighted=False), train)
    if kind == "logistic_weighted":
        weighted = labels.class_weights(train, models.LOGISTIC_FOREIGN_EXTRA)
        return models.fit(models.logistic(models.LOGISTIC_SAVED, weighted=True), weighted)
    if kind == "forest":
        return models.fit(models.forest_pipeline(train, models.FOREST_DEFAULT, weighted=False), train)
    if kind == "forest_weighted":
        weighted = labels.class_weights(train, models.FOREST_FOREIGN_EXTRA)
        return models.fit(models.forest_pipeline(train, models.FOREST_SAVED, weighted=True), weighted)
    if kind == "mlp":
        return models.fit(models.mlp(max_iter=mlp_iterations), train)
    if kind == "kmeans":
        return models.fit(models.kmeans(), train)
    if kind == "kmeans_balanced":
        return models.fit(models.kmeans(), sampling.balanced_union(train))
    if kind == "kmeans_cosine":
        return models.fit(models.kmeans("cosine"), non_zero(train))
    raise ValueError(f"unknown model kind: {kind}")


def non_zero(examples: DataFrame) -> DataFrame:
    """Vectors with at least one non-zero value (cosine distance needs a norm)."""
    vals = F.unwrap_udt(F.col("features")).getField("values")
    return examples.where(F.exists(vals, lambda v: v != F.lit(0.0)))


def fit_and_save(spark: SparkSession, sf_dir: str, kind: str, train: DataFrame | None = None, **kw) -> PipelineModel:
    """Fit a kind on the training side and save it (replacing an older save)."""
    if train is None:
        train, _ = sides(spark, sf_dir)
    model = fit_kind(kind, train, **kw)
    models.save(model, model_path(spark, sf_dir, kind), overwrite=True)
    return model


def saved_model(spark: SparkSession, sf_dir: str, kind: str) -> PipelineModel:
    """The saved model of a kind for this input, fitting and saving it first if absent."""
    path = model_path(spark, sf_dir, kind)
    if not path_exists(spark, path):
        fit_and_save(spark, sf_dir, kind)
    return models.load(path)


def saved_models(spark: SparkSession, sf_dir: str, kinds: list[str]) -> list[PipelineModel]:
    """The saved models of several kinds. Those still to be fitted share one copy of the training side.

    Every fit goes through its rows several times, and freeing the vector file of repeats moves all its vectors.
    """
    absent = [kind for kind in kinds if not path_exists(spark, model_path(spark, sf_dir, kind))]
    if absent:
        train = written(sides(spark, sf_dir)[0], "training_side")
        for kind in absent:
            fit_and_save(spark, sf_dir, kind, train)
    return [saved_model(spark, sf_dir, kind) for kind in kinds]


def predictions(model: PipelineModel, df: DataFrame) -> DataFrame:
    """vec_id, label, prediction, p_foreign and the raw class-1 score."""
    scored = models.score(model, df)
    return scored.select("vec_id", "label", "prediction", "p_foreign", "raw_foreign")


def train_and_score(spark: SparkSession, sf_dir: str, kind: str, **kw) -> DataFrame:
    """Fit on the training side, save, and score the test side."""
    train, test = sides(spark, sf_dir)
    model = fit_and_save(spark, sf_dir, kind, train, **kw)
    return predictions(model, test).select("vec_id", "label", "prediction", "p_foreign")


def train_clusters(spark: SparkSession, sf_dir: str, kind: str) -> DataFrame:
    """Fit a k-means kind on its training rows, save it, and assign those rows."""
    train, _ = sides(spark, sf_dir)
    rows = sampling.balanced_union(train) if kind == "kmeans_balanced" else train
    model = fit_and_save(spark, sf_dir, kind, train)
    return model.transform(rows).select("vec_id", "label", F.col("cluster").cast("int"))


# -- tuning --------------------------------------------------------------------------------

GRIDS = {"logistic": tuning.LOGISTIC_GRID, "forest": tuning.FOREST_GRID}
EXTRA = {"logistic": models.LOGISTIC_FOREIGN_EXTRA, "forest": models.FOREST_FOREIGN_EXTRA}


def tune(spark: SparkSession, sf_dir: str, family: str, parallelism: int = tuning.PARALLEL_FITS) -> list[dict]:
    train, _ = sides(spark, sf_dir)
    weighted = labels.class_weights(train, EXTRA[family])
    return tuning.search(family, weighted, GRIDS[family], parallelism)


def refit_best(spark: SparkSession, sf_dir: str, family: str, results: list[dict]) -> tuple[dict, PipelineModel]:
    """Refit the best candidate on every training row and save it."""
    best = tuning.best_point(results)
    point = {k: best[k] for k in GRIDS[family]}
    train, _ = sides(spark, sf_dir)
    weighted = labels.class_weights(train, EXTRA[family])
    if family == "forest":
        settings = {**models.FOREST_SAVED, **point}
        est = models.forest_pipeline(weighted, settings, weighted=True)
    else:
        est = tuning.candidate_estimator(family, point)
    model = models.fit(est, weighted)
    models.save(model, model_path(spark, sf_dir, f"{family}_tuned"), overwrite=True)
    return best, model


def tuned_model(spark: SparkSession, sf_dir: str, family: str) -> PipelineModel:
    path = model_path(spark, sf_dir, f"{family}_tuned")
    if not path_exists(spark, path):
        refit_best(spark, sf_dir, family, tune(spark, sf_dir, family))
    return models.load(path)


def settings_json(family: str, best: dict) -> str:
    return json.dumps({k: best[k] for k in GRIDS[family]}, sort_keys=False)


def report_settings(model: PipelineModel, names: list[str]) -> dict:
    """Chosen settings of a loaded model, printed for the person running the job."""
    stage = model.stages[-1]
    chosen = {}
    for name in names:
        if stage.hasParam(name):
            chosen[name] = stage.getOrDefault(stage.getParam(name))
    if hasattr(stage, "getLayers"):
        chosen["layers"] = list(stage.getLayers())
    print(json.dumps({"model": type(stage).__name__, **chosen}))
    return chosen


def ensemble(scored_pair: DataFrame, rule: str) -> DataFrame:
    """Adds ``prediction`` from prediction1 and prediction2: 'all' (both foreign) or 'any'."""
    if rule == "all":
        return scored_pair.withColumn("prediction", F.least("prediction1", "prediction2"))
    if rule == "any":
        return scored_pair.withColumn("prediction", F.greatest("prediction1", "prediction2"))
    raise ValueError(f"unknown ensemble rule: {rule}")


def side_by_side(fitted: list[PipelineModel], df: DataFrame) -> DataFrame:
    """All models' predictions on one row, with columns suffixed 1, 2 and so on, and no join.

    Each model runs on the output of the one before, so every row is scored in one pass.
    """
    columns = ["vec_id", "label"]
    for i, model in enumerate(fitted, 1):
        scored = models.score(model, df)
        added = [F.col(c).alias(f"{c}{i}") for c in ("prediction", "p_foreign")]
        df = scored.select(*columns, "features", *added)
        columns += [f"prediction{i}", f"p_foreign{i}"]
    return df.select(columns)


# -- all languages, and how many rows fitting needs ----------------------------------------------


def fit_languages(train: DataFrame) -> PipelineModel:
    """One multinomial logistic model over all labels of ``train``, each class weighing the same."""
    indexer = StringIndexer(inputCol="label", outputCol="class", stringOrderType="alphabetAsc").fit(train)
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    weights = counts.select("label", (1 / F.col("n")).alias("share"))  # one row per language
    rows = indexer.transform(train).join(F.broadcast(weights), "label")
    rows = rows.withColumn("weight", F.col("share") * (train.count() / len(indexer.labels)))
    settings = models.LOGISTIC_SAVED | {"fitIntercept": True}
    del settings["threshold"]
    learner = LogisticRegression(labelCol="class", predictionCol="class_prediction", weightCol="weight", family="multinomial", **settings)
    with models.training_set(rows, ["vec_id", "class", "weight", "features"], logistic=True) as cached:
        selector, learner = models.varying_features(learner, cached)
        fitted = Pipeline(stages=[*selector, learner]).fit(cached)
    return PipelineModel(stages=[*fitted.stages, IndexToString(inputCol="class_prediction", outputCol="named", labels=indexer.labels)])


def score_languages(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """vec_id, label, the most probable label and its probability."""
    return model.transform(rows).select(
        "vec_id", "label", F.col("named").cast("double").alias("prediction"), F.array_max(vector_to_array("probability")).alias("p_prediction")
    )


CURVE_SHARES = (10, 30, 100)


def learning_curve(train: DataFrame, test: DataFrame, kinds: tuple[str, ...] = ("logistic", "forest", "mlp")) -> DataFrame:
    """Balanced accuracy on ``test`` of every model kind, fitted on growing shares of ``train``."""
    rows = []
    for share in CURVE_SHARES:
        part = train.where(slot("vec_id", "curve") < 100 * share)
        n_train, classes = part.agg(F.count(F.lit(1)), F.count_distinct("label")).first()
        for kind in kinds:
            auc = metrics.balanced_accuracy_value(models.score(fit_kind(kind, part), test)) if classes == 2 else None
            rows.append((kind, share, n_train, auc))
    return train.sparkSession.createDataFrame(rows, "model string, share_pct int, n_train bigint, auc double")
