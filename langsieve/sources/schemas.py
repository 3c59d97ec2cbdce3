"""Declared schemas of the job family's tables. Inputs are never inferred."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import types as T

CORPUS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("shard", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("crawl_ts", T.TimestampType()),
        T.StructField("text", T.StringType()),
    ]
)

DOC_LANGS_SCHEMA = T.StructType(
    [
        T.StructField("label_row_id", T.LongType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("detector", T.StringType()),
        T.StructField("detected_at", T.TimestampType()),
    ]
)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("audit_id", T.LongType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("reviewer", T.StringType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("reviewed_at", T.TimestampType()),
    ]
)

INCOMING_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("text", T.StringType()),
    ]
)

SAMPLES_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

# Vector files: a row id, a Spark ML vector and a double label. The vector is
# stored as struct<type, size, indices, values>; declaring VectorUDT makes
# readers hand the column straight to Spark ML.
VECTOR_SCHEMA = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("features", VectorUDT()),
        T.StructField("label", T.DoubleType()),
    ]
)

# Labelled corpus as exported for the feature job.
LABELLED_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "corpus_docs": CORPUS_SCHEMA,
    "doc_langs": DOC_LANGS_SCHEMA,
    "audit_verdicts": AUDIT_SCHEMA,
    "incoming_docs": INCOMING_SCHEMA,
    "lang_samples": SAMPLES_SCHEMA,
    "tfidf_rows": VECTOR_SCHEMA,
}
