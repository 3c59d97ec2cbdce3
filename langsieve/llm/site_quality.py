"""Quality classification that also asks where a document comes from.

A logistic model over a few text statistics gives every document its own
evidence. Hierarchical empirical Bayes then adds that of its site: the mean
quality of a host is shrunk toward the corpus mean, and that of each section of
the host toward the host. How strongly is estimated from the data, so a host or
section with few documents says little, and one with many speaks for itself.
The site's posterior takes the place of the corpus-wide prior odds.

Only grouped sums per host and section are needed, so no site is ever gathered
in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from langsieve.session import numbered, written

MAX_FIT_ROWS = 50_000
KEEP_FROM = 0.5
#: Names of the statistics, in the order of the feature array.
FEATURES = (
    "log words", "distinct words", "most frequent word", "capitals", "symbols", "digits", "word length", "line length",
    "all-capital words", "words ending in symbols", "lone bars", "distinct lines",
)


def text_statistics(text: str | None) -> list[float]:
    """The numbers of FEATURES for a whole text; all 0 for null, empty and blank texts."""
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    counts: dict[str, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    codes = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    letters = max(1, int(codes[65:91].sum() + codes[97:123].sum()))
    marks = int(codes[33:48].sum() + codes[58:65].sum() + codes[91:97].sum() + codes[123:127].sum())
    lines = text.split("\n")
    return [
        float(np.log1p(n)),
        len(counts) / n,
        max(counts.values()) / n,
        codes[65:91].sum() / letters,
        marks / len(text),
        codes[48:58].sum() / len(text),
        min(len(text) / n, 50.0),
        float(np.log1p(len(text) / len(lines))),
        sum(c for w, c in counts.items() if len(w) > 1 and w.isupper()) / n,
        sum(c for w, c in counts.items() if w[-1] in "!#$%&*@|~^=<>") / n,
        counts.get("|", 0) / n,
        len(set(lines)) / len(lines),
    ]


def measured(docs: DataFrame, host: str, section: str, row: Column | None = None) -> DataFrame:
    """(doc_id, row, host, section, features) per row of ``docs``; ``row`` is a long that tells rows apart, or null."""
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row long, host string, section string, features array<double>"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = pa.array([text_statistics(t.as_py()) for t in batch.column("text")], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["doc_id", "row", "host", "section"]).columns, features],
                ["doc_id", "row", "host", "section", "features"],
            )

    number = (F.lit(None) if row is None else row).cast("long").alias("row")
    places = [F.col(host).cast("string").alias("host"), F.col(section).cast("string").alias("section")]
    return docs.select("doc_id", number, *places, "text").mapInArrow(measure, schema)


def fit_evidence(features: DataFrame, labels: DataFrame, max_rows: int = MAX_FIT_ROWS) -> Column:
    """Fit the document model on at most about ``max_rows`` labelled rows; return its log-odds column.

    ``labels`` has doc_id and quality (1 good, 0 bad). The sample is a hash
    range of the ids, so it does not depend on the layout. Without both classes
    among the labels the evidence is neutral (0).
    """
    known = features.join(labels.where("quality in (0, 1)").select("doc_id", "quality").distinct(), "doc_id")
    known = written(known.select("doc_id", "features", F.col("quality").cast("double").alias("label")), "quality-labels")
    n, classes = known.agg(F.count(F.lit(1)), F.count_distinct("label")).first()
    if classes < 2:
        return F.lit(0.0)
    share = min(1.0, max_rows / n)
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    model = LogisticRegression(regParam=1e-4, maxIter=100).fit(sample.select("label", array_to_vector("features").alias("features")))
    weights = F.array(*[F.lit(float(w)) for w in model.coefficients])
    products = F.zip_with("features", weights, lambda x, w: x * w)
    return F.aggregate(products, F.lit(float(model.intercept)), lambda total, x: total + x)


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrunken(groups: DataFrame, parent: Column) -> Column:
    """Each group's mean, pulled toward ``parent`` by the method of moments.

    Groups (n, total) scatter around their parents by sampling and by real
    differences. What exceeds sampling is the variance between groups; the less
    there is of it, the more documents the parent's mean counts for.
    """
    spread = parent * (1 - parent)
    excess = F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - parent, 2) - spread) / F.sum("n")
    strength = groups.agg(F.greatest(F.lit(1.0), F.avg(spread) / F.greatest(excess, F.lit(1e-6)))).first()[0] or 1.0
    return (F.col("total") + strength * parent) / (F.col("n") + strength)


def site_posteriors(evidence: DataFrame) -> DataFrame:
    """Shrunken quality per (host, section) from rows of (host, section, p).

    Returns host, section, prior (the corpus mean) and posterior. Null hosts and
    sections are groups like any other.
    """
    sections = evidence.groupBy("host", "section").agg(F.count(F.lit(1)).alias("n"), F.sum("p").alias("total"))
    sections = written(sections, "site-sections")
    prior = sections.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    hosts = sections.groupBy("host").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    hosts = hosts.select(F.col("host").alias("of_host"), _shrunken(hosts, F.lit(prior)).alias("host_mean"))
    sections = sections.join(hosts, F.col("host").eqNullSafe(F.col("of_host")))
    return sections.select(
        "host", "section", F.lit(prior).alias("prior"), _shrunken(sections, F.col("host_mean")).alias("posterior")
    )


def classify_quality(
    docs: DataFrame, labels: DataFrame, host: str = "source", section: str = "lang", keep_from: float = KEEP_FROM
) -> DataFrame:
    """Probability of good quality per row of ``docs``, and whether to keep it.

    ``docs`` has doc_id, text and the columns named by ``host`` and ``section``.
    Returns doc_id, document_quality (text alone), site_quality (its section's
    posterior), quality (both) and kept. Rows that repeat an id are judged each;
    null, empty and blank texts are judged by their all-zero statistics.
    """
    return _judged(measured(docs, host, section), labels, keep_from).drop("row")


def _judged(features: DataFrame, labels: DataFrame, keep_from: float) -> DataFrame:
    """The columns of ``classify_quality`` and ``row`` per row of ``measured``."""
    features = written(features, "quality-features")
    log_odds = fit_evidence(features, labels)
    judged = features.select("doc_id", "row", "host", "section", F.greatest(F.lit(-30.0), F.least(F.lit(30.0), log_odds)).alias("evidence"))
    judged = judged.withColumn("p", 1 / (1 + F.exp(-F.col("evidence"))))
    sites = site_posteriors(judged).select(
        F.col("host").alias("of_host"), F.col("section").alias("of_section"), "prior", "posterior"
    )
    combined = F.col("evidence") + _log_odds(F.col("posterior")) - _log_odds(F.col("prior"))
    return (
        judged.join(sites, F.col("host").eqNullSafe(F.col("of_host")) & F.col("section").eqNullSafe(F.col("of_section")))
        .withColumn("quality", 1 / (1 + F.exp(-combined)))
        .select("doc_id", "row", F.col("p").alias("document_quality"), F.col("posterior").alias("site_quality"), "quality")
        .withColumn("kept", F.col("quality") >= keep_from)
    )


def keep_good(
    docs: DataFrame, labels: DataFrame, host: str = "source", section: str = "lang", keep_from: float = KEEP_FROM
) -> DataFrame:
    """``docs`` without the rejected rows. Each row has its own verdict, also if its id is null or repeated."""
    rows = numbered(docs, "quality-rows")
    fields = rows.select(
        "row", "doc.doc_id", "doc.text", F.col("doc")[host].alias("host"), F.col("doc")[section].alias("section")
    )
    verdicts = _judged(measured(fields, "host", "section", F.col("row")), labels, keep_from)
    return rows.join(verdicts.where("not kept").select("row"), "row", "left_anti").select("doc.*")
