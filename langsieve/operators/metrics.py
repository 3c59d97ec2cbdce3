"""Evaluation as DataFrame aggregates.

Confusion counts are one aggregate of ``count_if`` per cell (partial
aggregation on every executor, one tiny row to merge), reshaped with ``stack``
so empty cells read 0 and all four cells always appear, even when a class is
missing from the truth.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = [(0, 0), (0, 1), (1, 0), (1, 1)]


def _cell_counts(label: str, prediction: str):
    return [
        F.count_if((F.col(label) == F.lit(float(i))) & (F.col(prediction) == F.lit(float(j)))).alias(f"n_{i}{j}")
        for i, j in CELLS
    ]


def _stack_cells(extra_cols: list[str], label_name: str, pred_name: str, pred_type: str = "double") -> list:
    body = ", ".join(f"{float(i)}D, CAST({float(j) if pred_type == 'double' else j} AS {pred_type}), n_{i}{j}" for i, j in CELLS)
    return [*extra_cols, F.expr(f"stack(4, {body}) AS ({label_name}, {pred_name}, n)")]


def _with_groups(counts: DataFrame, by: list[str], groups: list[str] | None) -> DataFrame:
    """Add the groups that have no rows, with counts of zero."""
    if groups is None:
        return counts
    named = counts.sparkSession.createDataFrame([(g,) for g in groups], f"{by[0]} string")
    return named.join(counts, by, "left").fillna(0)


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction", by: list[str] | None = None, groups: list[str] | None = None) -> DataFrame:
    """Rows (label, prediction, n) for the four cells, optionally per group in ``by``.

    ``groups`` names the values of a single ``by`` column that always get rows.
    """
    by = by or []
    agg = scored.groupBy(*by).agg(*_cell_counts(label, prediction)) if by else scored.agg(*_cell_counts(label, prediction))
    return _with_groups(agg, by, groups).select(*_stack_cells(by, "label", "prediction"))


def cluster_counts(assigned: DataFrame, label: str = "label", cluster: str = "cluster", by: list[str] | None = None, groups: list[str] | None = None) -> DataFrame:
    """Rows (label, cluster, n) for labels 0/1 and cluster ids 0/1, zero-filled."""
    by = by or []
    cells = [
        F.count_if((F.col(label) == F.lit(float(i))) & (F.col(cluster) == F.lit(j))).alias(f"n_{i}{j}")
        for i, j in CELLS
    ]
    agg = assigned.groupBy(*by).agg(*cells) if by else assigned.agg(*cells)
    return _with_groups(agg, by, groups).select(*_stack_cells(by, "label", "cluster", pred_type="int"))


def balanced_accuracy_expr(n00, n01, n10, n11):
    """(TPR + TNR) / 2 with foreign (1) as positive; null when a class is absent."""
    pos = n10 + n11
    neg = n00 + n01
    return F.when((pos > 0) & (neg > 0), (n11 / pos + n00 / neg) / F.lit(2.0))


def balanced_accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n_pairs and auc = (TPR + TNR) / 2 of hard 0/1 predictions.

    For 0/1 predictions the area under the ROC curve equals balanced accuracy.
    """
    agg = scored.agg(F.count(F.lit(1)).alias("n_pairs"), *_cell_counts(label, prediction))
    return agg.select(
        "n_pairs",
        balanced_accuracy_expr(F.col("n_00"), F.col("n_01"), F.col("n_10"), F.col("n_11")).alias("auc"),
    )


def balanced_accuracy_value(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> float | None:
    return balanced_accuracy(scored, label, prediction).first()["auc"]


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n_pairs and the share of rows where prediction equals label."""
    return scored.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"),
    )


def metric_rows(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows (metric, metric_value): 'auc' then n_00, n_01, n_10, n_11."""
    agg = scored.agg(*_cell_counts(label, prediction))
    auc = balanced_accuracy_expr(F.col("n_00"), F.col("n_01"), F.col("n_10"), F.col("n_11"))
    body = ", ".join(f"'n_{i}{j}', CAST(n_{i}{j} AS DOUBLE)" for i, j in CELLS)
    return agg.select(auc.alias("auc"), "n_00", "n_01", "n_10", "n_11").select(
        F.expr(f"stack(5, 'auc', auc, {body}) AS (metric, metric_value)")
    )


def roc_auc(scored: DataFrame, score: str = "p_foreign", label: str = "label") -> DataFrame:
    """True area under the ROC curve of a score, ties counting half.

    Uses Spark's distributed evaluator with curve down-sampling turned off, so
    the area is exact. Returns one row (n_rows, auc), auc null when a class is
    absent.
    """
    counts = scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(label) == 1.0).alias("n_pos"),
        F.count_if(F.col(label) == 0.0).alias("n_neg"),
    ).first()
    auc = None
    if counts["n_pos"] > 0 and counts["n_neg"] > 0:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
        auc = float(evaluator.evaluate(scored.select(F.col(score).cast("double").alias(score), F.col(label))))
    spark = scored.sparkSession
    return spark.createDataFrame([(int(counts["n_rows"]), auc)], "n_rows bigint, auc double")


def threshold_tradeoff(scored: DataFrame, percents: range = range(5, 100, 5), score: str = "p_foreign", label: str = "label") -> DataFrame:
    """Per score threshold: rows flagged, foreign rows among them, precision and recall."""
    foreign = F.col(label) == 1.0

    def counts(percent: int):
        flagged = F.col(score) > percent / 100
        return F.struct(
            F.lit(percent).alias("threshold_pct"),
            F.count_if(flagged).alias("n_flagged"),
            F.count_if(flagged & foreign).alias("n_foreign_flagged"),
        )

    rows = scored.agg(F.count_if(foreign).alias("n_foreign"), F.array(*map(counts, percents)).alias("rows"))
    hits = F.col("n_foreign_flagged")
    return rows.select("n_foreign", F.explode("rows").alias("r")).select("n_foreign", "r.*").select(
        "threshold_pct",
        "n_flagged",
        "n_foreign_flagged",
        F.when(F.col("n_flagged") > 0, hits / F.col("n_flagged")).alias("precision"),
        F.when(F.col("n_foreign") > 0, hits / F.col("n_foreign")).alias("recall"),
    )


def precision_recall(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per class: rows, precision (null if never predicted) and recall (null if absent)."""
    both = scored.select(
        F.explode(F.array(F.struct(F.col(label).alias("c"), F.lit(1).alias("is_label")), F.struct(F.col(prediction).alias("c"), F.lit(0).alias("is_label")))).alias("e"),
        (F.col(label) == F.col(prediction)).alias("right"),
    )
    counts = both.groupBy(F.col("e.c").alias(label)).agg(
        F.count_if(F.col("e.is_label") == 1).alias("n_rows"),
        F.count_if(F.col("e.is_label") == 0).alias("n_predicted"),
        F.count_if((F.col("e.is_label") == 1) & F.col("right")).alias("n_right"),
    )
    return counts.select(
        label,
        "n_rows",
        F.when(F.col("n_predicted") > 0, F.col("n_right") / F.col("n_predicted")).alias("precision"),
        F.when(F.col("n_rows") > 0, F.col("n_right") / F.col("n_rows")).alias("recall"),
    )
