"""Language labels: the current detector label per document, indices, classes.

The detector may label a document several times; the current label is the
row with the latest ``detected_at`` (ties: larger ``label_row_id``). It is one
hash aggregate of ``max(struct(detected_at, label_row_id, ...))`` per
``doc_id``: partial aggregation merges a document's rows map-side, and no
window has to sort a partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from langsieve import TARGET_LANG
from langsieve.functions.text import normalize_code, normalize_verdict
from langsieve.operators.joins import join_as_of
from langsieve.sources.tables import unique_docs


def current_labels(doc_langs: DataFrame) -> DataFrame:
    """One row per labelled ``doc_id``: lang, confidence, detector, detected_at, label_row_id."""
    latest = F.max(
        F.struct(
            F.col("detected_at"),
            F.col("label_row_id"),
            normalize_code("lang").alias("lang"),
            F.col("confidence"),
            F.col("detector"),
        )
    ).alias("cur")
    return (
        doc_langs.where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(latest)
        .select(
            "doc_id",
            F.col("cur.lang").alias("lang"),
            F.col("cur.confidence").alias("confidence"),
            F.col("cur.detector").alias("detector"),
            F.col("cur.detected_at").alias("detected_at"),
            F.col("cur.label_row_id").alias("label_row_id"),
        )
    )


def labels_as_of(messages: DataFrame, doc_langs: DataFrame) -> DataFrame:
    """Each message once, with the label of its document that was in force when it was crawled.

    That is the newest label detected no later than ``event_ts`` (ties: larger
    ``label_row_id``). Messages without one, or without a crawl time, have null in lang,
    confidence and detected_at.
    """
    first = F.min(F.struct("arrival_ts", "doc_id", "event_ts")).alias("first")
    once = messages.groupBy("msg_id").agg(first).select("msg_id", "first.doc_id", "first.event_ts")
    events = doc_langs.select("doc_id", "detected_at", "label_row_id", normalize_code("lang").alias("lang"), "confidence")
    found = join_as_of(once, events, "doc_id", "event_ts", "detected_at", ["label_row_id"])
    return found.select("msg_id", "doc_id", "event_ts", "event.lang", "event.confidence", "event.detected_at")


def labelled_docs(corpus: DataFrame, doc_langs: DataFrame, *columns: str, unlabelled: str | None = "unk") -> DataFrame:
    """Corpus documents (one row per ``doc_id``) with their current ``lang``.

    Unlabelled documents get ``unlabelled`` (default 'unk'); pass None to keep
    them with a null lang, and use ``has_label`` to tell them apart. Labels of
    documents outside the corpus are ignored.
    """
    docs = unique_docs(corpus, *columns)
    cur = current_labels(doc_langs).select("doc_id", "lang", F.lit(True).alias("has_label"))
    out = docs.join(cur, "doc_id", "left").withColumn("has_label", F.coalesce("has_label", F.lit(False)))
    if unlabelled is not None:
        out = out.withColumn("lang", F.coalesce("lang", F.lit(unlabelled)))
    return out


def is_foreign(lang_col, target: str = TARGET_LANG):
    """1.0 when the language is not the target (null and 'unk' are foreign)."""
    c = F.col(lang_col) if isinstance(lang_col, str) else lang_col
    return F.when(c == F.lit(target), F.lit(0.0)).otherwise(F.lit(1.0))


def language_counts(labelled: DataFrame) -> DataFrame:
    """Documents per language, with the frequency-ordered index ``label``.

    0.0 is the most frequent language; ties go to the smaller code. The
    aggregate has one row per language, so the global window is tiny.
    """
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n_docs"))
    order = Window.orderBy(F.col("n_docs").desc(), F.col("lang").asc())
    return counts.withColumn("label", (F.row_number().over(order) - 1).cast("double"))


def most_frequent_language(labelled: DataFrame) -> str:
    """The most frequent language code (ties by code); one small aggregate."""
    row = language_counts(labelled).where(F.col("label") == 0.0).select("lang").first()
    if row is None:
        raise ValueError("no labelled documents: cannot choose a target language")
    return row["lang"]


def binarize(labelled: DataFrame, target: str) -> DataFrame:
    """Adds ``label`` = 0.0 for the target language, else 1.0 ('unk' is foreign)."""
    return labelled.withColumn("label", is_foreign("lang", target))


def class_weights(examples: DataFrame, foreign_extra: float, column: str = "weight") -> DataFrame:
    """``weight = label * foreign_extra + 1``: foreign rows weigh more."""
    return examples.withColumn(column, F.col("label") * F.lit(float(foreign_extra)) + F.lit(1.0))


def audit_pairs(audits: DataFrame, doc_langs: DataFrame, target: str = TARGET_LANG) -> DataFrame:
    """(truth, prediction) per audit row with a language verdict and a labelled document.

    ``truth`` comes from the human verdict, ``prediction`` from the detector's
    current label; 'mixed' and 'unclear' verdicts are not languages.
    """
    cur = current_labels(doc_langs).select("doc_id", "lang")
    verdict = normalize_verdict("verdict")
    return (
        audits.withColumn("verdict_code", verdict)
        .where(~F.col("verdict_code").isin("mixed", "unclear") & F.col("verdict_code").isNotNull())
        .join(cur, "doc_id", "inner")
        .select(
            "audit_id",
            "doc_id",
            is_foreign("verdict_code", target).alias("label"),
            is_foreign("lang", target).alias("prediction"),
        )
    )
