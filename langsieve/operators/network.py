"""Fitting a small feed-forward network on wide sparse vectors.

Spark's own network makes every training row dense, which takes 2 MB a row at
262,144 buckets. Here rows stay sparse: they are packed into blocks once, and each
iteration of L-BFGS is one Spark job that adds up the blocks' gradients. Buckets that
no training row holds have no gradient, so their weights keep their first values and
never travel. The result is Spark's ``MultilayerPerceptronClassificationModel``, and
``score_rows`` applies such a model to sparse rows as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import SparseVector, Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langsieve.session import fit_partitions

BLOCK_ROWS = 4_096
# Slices in which gradients are added up by as many tasks.
SLICES = 8
# Past steps that L-BFGS keeps, and past losses that the newest must improve on.
STEPS_KEPT = 10
LOSSES_KEPT = 20
MAX_TRIALS = 20

Gradient = Callable[[np.ndarray], tuple[float, np.ndarray]]


def used_buckets(rows: DataFrame, features: str = "features") -> np.ndarray:
    """The buckets that any row holds, in order (at most the vectors' width)."""
    held = rows.select(F.explode(F.unwrap_udt(F.col(features)).getField("indices")).alias("bucket")).distinct()
    return np.sort(held.toPandas()["bucket"].to_numpy(np.int64))


def sparse_blocks(rows: DataFrame, buckets: np.ndarray, features: str, label: str) -> DataFrame:
    """Rows packed into blocks: labels, entries per row, and each entry's place in ``buckets`` and value."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), BLOCK_ROWS):
                batch = whole.slice(start, BLOCK_ROWS)
                indices, values = batch.column("indices"), batch.column("values")
                parts = [
                    batch.column("label").to_numpy(zero_copy_only=False).astype(np.int8),
                    pc.list_value_length(indices).to_numpy(zero_copy_only=False).astype(np.int32),
                    np.searchsorted(buckets, pc.list_flatten(indices).to_numpy(zero_copy_only=False)).astype(np.int32),
                    pc.list_flatten(values).to_numpy(zero_copy_only=False).astype(np.float64),
                ]
                yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], ["labels", "sizes", "places", "amounts"])

    vector = F.unwrap_udt(F.col(features))
    plain = rows.select(F.col(label).alias("label"), vector.getField("indices").alias("indices"), vector.getField("values").alias("values"))
    return plain.mapInArrow(pack, "labels binary, sizes binary, places binary, amounts binary")


def split_weights(weights: np.ndarray, hidden: int, classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Views of both layers' weights and biases, in the order in which Spark stores them."""
    ends = np.cumsum([hidden, hidden * classes, classes][::-1])[::-1]
    first, bias, second, last = np.split(weights, len(weights) - ends)
    return first.reshape(-1, hidden), bias, second.reshape(hidden, classes), last


def block_gradient(block: tuple, weights: np.ndarray, hidden: int, classes: int) -> tuple[float, np.ndarray]:
    """Summed cross-entropy of a block's rows, and its gradient."""
    labels, sizes, places, amounts = (np.frombuffer(b, t) for b, t in zip(block, (np.int8, np.int32, np.int32, np.float64), strict=True))
    first, bias, second, last = split_weights(weights, hidden, classes)
    row, n = np.repeat(np.arange(len(labels)), sizes), len(labels)
    places = places.astype(np.int64)  # once, instead of in every use below
    held = first.take(places, axis=0)
    sums = np.stack([np.bincount(row, amounts * held[:, h], n) for h in range(hidden)], axis=1) + bias
    active = 0.5 * (1 + np.tanh(0.5 * sums))
    out = active @ second + last
    out -= out.max(axis=1, keepdims=True)
    total = np.log(np.exp(out).sum(axis=1))
    loss = float((total - out[np.arange(n), labels]).sum())
    error = np.exp(out - total[:, None])
    error[np.arange(n), labels] -= 1
    back = (error @ second.T) * active * (1 - active)
    to_first = np.stack([np.bincount(places, amounts * np.repeat(back[:, h], sizes), len(first)) for h in range(hidden)], axis=1)
    return loss, np.concatenate([to_first.ravel(), back.sum(axis=0), (active.T @ error).ravel(), error.sum(axis=0)])


def minimise(gradient: Gradient, weights: np.ndarray, max_iter: int, tol: float) -> np.ndarray:
    """L-BFGS, stopping when the loss has improved by less than ``tol`` of its first value over the last iterations."""
    loss, slope = gradient(weights)
    losses, steps = [loss], []
    for _ in range(max_iter):
        direction, factors = -slope, []
        for step, change in reversed(steps):
            factors.append(step @ direction / (step @ change))
            direction = direction - factors[-1] * change
        if steps:
            step, change = steps[-1]
            direction = direction * (step @ change / (change @ change))
        for (step, change), factor in zip(steps, reversed(factors), strict=True):
            direction = direction + (factor - change @ direction / (step @ change)) * step
        down, low, high = slope @ direction, 0.0, np.inf
        size = 1.0 if steps else 1 / max(np.linalg.norm(slope), 1e-12)
        for _ in range(MAX_TRIALS):
            new_loss, new_slope = gradient(weights + size * direction)
            if not new_loss <= loss + 1e-4 * size * down:
                high = size
            elif new_slope @ direction < 0.9 * down:
                low = size
            else:
                break
            size = (low + high) / 2 if high < np.inf else 2 * low
        if not new_loss < loss:
            break
        step, change = size * direction, new_slope - slope
        weights, loss, slope = weights + step, new_loss, new_slope
        if step @ change > 0:
            steps = [*steps, (step, change)][-STEPS_KEPT:]
        if max(losses[-LOSSES_KEPT:]) - loss <= tol * losses[0] or np.linalg.norm(slope) <= tol * loss:
            break
        losses.append(loss)
    return weights


def fit_network(network: MultilayerPerceptronClassifier, rows: DataFrame) -> MultilayerPerceptronClassificationModel:
    """Fit a network with one hidden layer on all ``rows``, from the weights that Spark's seed gives."""
    spark = rows.sparkSession
    width, hidden, classes = network.getLayers()
    features, label = network.getFeaturesCol(), network.getLabelCol()
    # Without iterations Spark's learner returns its first weights, so one empty row is enough.
    empty = spark.createDataFrame([(SparseVector(width, [], []), 0.0)], [features, label])
    weights = network.copy({network.maxIter: 0}).fit(empty).weights.toArray().copy()

    buckets = used_buckets(rows, features)
    own = np.concatenate([(buckets[:, None] * hidden + np.arange(hidden)).ravel(), np.arange(width * hidden, len(weights))])
    n_rows = rows.count()
    # Each iteration merges one gradient per task, so blocks lie in few partitions.
    packed = sparse_blocks(rows, buckets, features, label).rdd.map(tuple).coalesce(fit_partitions(spark, n_rows))
    blocks = packed.persist(StorageLevel.MEMORY_AND_DISK)

    def gradient(at: np.ndarray) -> tuple[float, np.ndarray]:
        sent = spark.sparkContext.broadcast(at)

        def add_up(part: Iterator[tuple]) -> Iterator[tuple[int, np.ndarray]]:
            total = np.zeros(len(sent.value) + 1)
            for block in part:
                loss, slope = block_gradient(block, sent.value, hidden, classes)
                total[0] += loss
                total[1:] += slope
            yield from enumerate(np.array_split(total, SLICES))

        sums = blocks.mapPartitions(add_up)
        if blocks.getNumPartitions() > 1:
            sums = sums.reduceByKey(np.add, SLICES)
        total = np.concatenate([part for _, part in sorted(sums.collect(), key=lambda s: s[0])]) / n_rows
        sent.destroy()
        return total[0], total[1:]

    try:
        weights[own] = minimise(gradient, weights[own], network.getMaxIter(), network.getTol())
    finally:
        blocks.unpersist()
    model = network.copy({network.maxIter: 0, network.initialWeights: Vectors.dense(weights)}).fit(empty)
    model.clear(model.initialWeights)
    model.set(model.maxIter, network.getMaxIter())
    return model


def score_rows(model: MultilayerPerceptronClassificationModel, rows: DataFrame) -> DataFrame:
    """Adds the columns that ``model.transform`` adds, without making any row dense."""
    _, hidden, classes = model.getLayers()
    weights = model.weights.toArray()

    def outputs(indices: pd.Series, values: pd.Series) -> pd.DataFrame:
        first, bias, second, last = split_weights(weights, hidden, classes)
        sums = np.array([v @ first[i] for i, v in zip(indices, values, strict=True)]).reshape(-1, hidden) + bias
        raw = 0.5 * (1 + np.tanh(0.5 * sums)) @ second + last
        odds = np.exp(raw - raw.max(axis=1, keepdims=True))
        shares = odds / odds.sum(axis=1, keepdims=True)
        return pd.DataFrame({"raw": list(raw), "probability": list(shares), "prediction": raw.argmax(axis=1).astype(np.float64)})

    vector = F.unwrap_udt(F.col(model.getFeaturesCol()))
    score = F.pandas_udf(outputs, "raw array<double>, probability array<double>, prediction double")
    scored = rows.withColumn("_network", score(vector.getField("indices"), vector.getField("values")))
    return scored.withColumns(
        {
            model.getRawPredictionCol(): array_to_vector("_network.raw"),
            model.getProbabilityCol(): array_to_vector("_network.probability"),
            model.getPredictionCol(): F.col("_network.prediction"),
        }
    ).drop("_network")
