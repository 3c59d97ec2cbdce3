"""Current labels, indices, weights, splits and balancing on small built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from langsieve.functions.keys import side
from langsieve.operators import labels, sampling

T0 = dt.datetime(2022, 1, 1)


def test_current_label_latest_then_larger_row_id(spark):
    rows = [
        (1, 10, "en", T0),
        (2, 10, " TR\n", T0 + dt.timedelta(days=1)),
        (3, 11, "de", T0),
        (4, 11, "fr", T0),  # same time: larger label_row_id wins
        (5, 12, None, T0),
        (5, 12, None, T0),  # repeated row
    ]
    df = spark.createDataFrame(rows, "label_row_id long, doc_id long, lang string, detected_at timestamp").withColumn(
        "confidence", F.lit(0.5)
    ).withColumn("detector", F.lit("det"))
    cur = {r.doc_id: r.lang for r in labels.current_labels(df).collect()}
    assert cur == {10: "tr", 11: "fr", 12: "unk"}


def test_label_index_and_weights(spark):
    langs = ["tr", "tr", "tr", "de", "en", "unk"]
    df = spark.createDataFrame([(i, lang) for i, lang in enumerate(langs)], "doc_id long, lang string")
    idx = {r.lang: r.label for r in labels.language_counts(df).collect()}
    assert idx == {"tr": 0.0, "de": 1.0, "en": 2.0, "unk": 3.0}
    binary = labels.binarize(df, "tr")
    w = labels.class_weights(binary, 4.0).select("lang", "weight").collect()
    assert {(r.lang, r.weight) for r in w} == {("tr", 1.0), ("de", 5.0), ("en", 5.0), ("unk", 5.0)}
    w9 = labels.class_weights(binary, 9.0).where("lang = 'de'").first().weight
    assert w9 == 10.0


def test_split_is_a_pure_function_of_the_id(spark):
    ids = spark.range(0, 5000).withColumnRenamed("id", "vec_id")
    a = {r.vec_id: r.s for r in ids.select("vec_id", side("vec_id").alias("s")).collect()}
    b = {r.vec_id: r.s for r in ids.repartition(7).orderBy(F.rand(3)).select("vec_id", side("vec_id").alias("s")).collect()}
    assert a == b
    share = sum(1 for s in a.values() if s == "test") / len(a)
    assert 0.17 < share < 0.23
    # agrees with the documented rule md5('split:0:<id>')[:8] % 10000 >= 8000
    import hashlib

    for i in (0, 1, 42, 4999):
        slot = int(hashlib.md5(f"split:0:{i}".encode()).hexdigest()[:8], 16) % 10000
        assert (a[i] == "test") == (slot >= 8000)


def _examples(spark, n0, n1):
    rows = [(i, 0.0) for i in range(n0)] + [(n0 + i, 1.0) for i in range(n1)]
    return spark.createDataFrame(rows, "vec_id long, label double")


def test_downsample_rate_and_cap(spark):
    ex = _examples(spark, 900, 100)
    kept = sampling.downsample_majority(ex).count()
    r = 100 / 900
    assert abs(kept - r * 900) <= 4 * (900 * r * (1 - r)) ** 0.5 + 1
    union = sampling.balanced_union(ex)
    assert union.where("label = 1.0").count() == 100
    ex2 = _examples(spark, 100, 900)
    assert sampling.downsample_majority(ex2).count() == 100
    assert sampling.balanced_union(ex2).count() == 1000


def test_missing_class_is_a_clear_error(spark):
    with pytest.raises(ValueError, match="no target"):
        sampling.downsample_majority(_examples(spark, 0, 100))
    with pytest.raises(ValueError, match="no foreign"):
        sampling.balanced_union(_examples(spark, 100, 0))


def test_class_counts_ratio_null_without_targets(spark):
    r = sampling.class_counts(_examples(spark, 0, 5)).first()
    assert (r.n_target, r.n_foreign, r.ratio) == (0, 5, None)
