"""Narrower vectors for tree models over hashed features.

Spark's random forest bins every row into a dense array of all features, so
at 262,144 hashed buckets each training row costs about 1 MB and each node's
automatic feature subset (about 512 buckets) is almost entirely empty buckets.
Forests therefore see ``FOREST_COLUMNS`` columns. The buckets found in the most
training documents have a column each. All others share the remaining columns,
where the values of a row's buckets are added up, so every bucket counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

FOREST_COLUMNS = 4_096
OWN_COLUMNS = 3_072


class BucketMerger(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds up buckets so that a sparse vector fits in ``width`` columns.

    Bucket ``own[i]`` becomes column ``i``. Any other bucket goes to one of the
    columns after those, chosen by its number. It is saved and loaded as a
    stage of a pipeline.
    """

    own = Param(Params._dummy(), "own", "buckets with a column of their own", typeConverter=TypeConverters.toListInt)
    width = Param(Params._dummy(), "width", "columns of the merged vectors", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None, own: list[int] | None = None, width: int | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        own, width = np.array(self.getOrDefault(self.own), np.int64), self.getOrDefault(self.width)
        order = np.argsort(own)
        ranked, shared = own[order], width - len(own)

        def merged(indices: pd.Series, values: pd.Series) -> pd.Series:
            rows = []
            for buckets, amounts in zip(indices, values, strict=True):
                if buckets is None:
                    rows.append([None])
                    continue
                place = np.minimum(np.searchsorted(ranked, buckets), len(ranked) - 1)
                columns = np.where(ranked[place] == buckets, order[place], len(ranked) + np.asarray(buckets) % shared)
                totals = np.bincount(columns.astype(np.int64), amounts, width)
                filled = np.flatnonzero(totals)
                rows.append([(0, width, filled.astype(np.int32), totals[filled])])  # a sparse vector's fields
            return pd.Series(rows, dtype=object)

        merge = F.pandas_udf(merged, ArrayType(VectorUDT()))  # Arrow takes vectors only within arrays
        vector = F.unwrap_udt(F.col(self.getInputCol()))
        return dataset.withColumn(self.getOutputCol(), merge(vector.getField("indices"), vector.getField("values"))[0])


def frequent_buckets(train: DataFrame, k: int = OWN_COLUMNS, features: str = "features") -> list[int]:
    """The ``k`` buckets held by the most training rows (ties by bucket), most frequent first.

    A partial aggregate per bucket (at most the vector width) and a top-k; only
    the ``k`` chosen indices reach the driver.
    """
    u = F.unwrap_udt(F.col(features))
    counts = (
        train.select(F.explode(u.getField("indices")).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("df"))
    )
    top = counts.orderBy(F.col("df").desc(), F.col("bucket").asc()).limit(k).collect()
    return [int(r["bucket"]) for r in top]


def bucket_merger(train: DataFrame, features: str = "features", out: str = "merged_features") -> BucketMerger:
    """The merger for a training side.

    When all its buckets fit, each has its own column and one more takes those that only
    later rows hold. Otherwise the most frequent ones keep theirs.
    """
    own = frequent_buckets(train, FOREST_COLUMNS, features)
    width = min(FOREST_COLUMNS, len(own) + 1)
    if len(own) == FOREST_COLUMNS:
        own = own[:OWN_COLUMNS]
    if not own:
        raise ValueError("no non-empty training vectors to take features from")
    return BucketMerger(inputCol=features, outputCol=out, own=own, width=width)
