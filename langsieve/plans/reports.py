"""Corpus and label reports: distributions, agreement, duplicates, tokens.

Each report is a function of DataFrames. Aggregations group on small keys
(language, host, month, bucket) with partial aggregation, so a hot host or a
dominant language is merged map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from langsieve import TARGET_LANG
from langsieve.functions.keys import is_test
from langsieve.functions.text import is_blank, non_empty_tokens, normalize_code, normalize_verdict, tokens
from langsieve.operators.features import token_buckets
from langsieve.operators.joins import split_hot_join
from langsieve.operators.labels import current_labels, labelled_docs

TOP_TOKENS = 20
TOPK_SALTS = 64
SHIFT_LEVEL = 1.63  # 1% level of the Kolmogorov distribution


def language_distribution(corpus: DataFrame, doc_langs: DataFrame) -> DataFrame:
    """Documents per current language and each language's share of all documents."""
    counts = labelled_docs(corpus, doc_langs).groupBy("lang").agg(F.count(F.lit(1)).alias("n_docs"))
    total = F.sum("n_docs").over(Window.partitionBy())  # one row per language
    return counts.select("lang", "n_docs", (F.col("n_docs") / total).alias("share"))


def _foreign_share(labelled: DataFrame, key: str, target: str) -> DataFrame:
    agg = labelled.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if("has_label").alias("n_labelled"),
        F.count_if(F.col("has_label") & (F.col("lang") != F.lit(target))).alias("n_foreign"),
    )
    return agg.withColumn(
        "share", F.when(F.col("n_labelled") > 0, F.col("n_foreign") / F.col("n_labelled"))
    )


def foreign_share_by_host(corpus: DataFrame, doc_langs: DataFrame, target: str = TARGET_LANG) -> DataFrame:
    """Per lower-cased host: documents, labelled documents, foreign ones and their share."""
    docs = corpus.withColumn("host", F.lower("host"))
    return _foreign_share(labelled_docs(docs, doc_langs, "host"), "host", target)


def foreign_share_by_month(corpus: DataFrame, doc_langs: DataFrame, target: str = TARGET_LANG) -> DataFrame:
    """Per crawl month ('yyyy-MM' in UTC): documents, labelled, foreign and share."""
    utc = F.to_utc_timestamp(F.col("crawl_ts"), F.current_timezone())
    docs = corpus.withColumn("crawl_month", F.date_format(utc, "yyyy-MM"))
    return _foreign_share(labelled_docs(docs, doc_langs, "crawl_month"), "crawl_month", target)


def foreign_share_by_shard(corpus: DataFrame, doc_langs: DataFrame, target: str = TARGET_LANG) -> DataFrame:
    """Per export shard: documents, labelled, foreign and share; a bad crawl shows up as one shard."""
    return _foreign_share(labelled_docs(corpus, doc_langs, "shard"), "shard", target)


def detector_profile_agreement(corpus: DataFrame, doc_langs: DataFrame, detected: DataFrame) -> DataFrame:
    """Documents counted by (detector's current label, profile-detected language).

    ``detected`` holds (doc_id, lang) from the profile detector for every
    document. The detector side is null for documents with no label row.
    Off-diagonal cells show where the two labellers disagree.
    """
    cur = labelled_docs(corpus, doc_langs, unlabelled=None).select(
        "doc_id", F.when(F.col("has_label"), F.col("lang")).alias("detector")
    )
    return (
        cur.join(detected.select("doc_id", F.col("lang").alias("profile")), "doc_id", "inner")
        .groupBy("detector", "profile")
        .agg(F.count(F.lit(1)).alias("n_docs"))
    )


def detector_audit_agreement(doc_langs: DataFrame, audits: DataFrame) -> DataFrame:
    """Audit rows counted by (detector's current label, human verdict)."""
    cur = current_labels(doc_langs).select("doc_id", F.col("lang").alias("detected"))
    return (
        audits.select("doc_id", normalize_verdict("verdict").alias("verdict"))
        .join(cur, "doc_id", "left")
        .groupBy("detected", "verdict")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def reviewer_disagreement(audits: DataFrame) -> DataFrame:
    """Documents whose reviewers gave two or more distinct verdicts."""
    return (
        audits.select("doc_id", "reviewer", normalize_verdict("verdict").alias("verdict"))
        .groupBy("doc_id")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count_distinct("reviewer").alias("n_reviewers"),
            F.array_sort(F.collect_set("verdict")).alias("verdicts"),
        )
        .where(F.size("verdicts") >= 2)
    )


def detector_run_disagreement(doc_langs: DataFrame) -> DataFrame:
    """Documents whose detector runs gave different languages over time.

    Repeated label rows are copies, and every aggregate here (distinct counts,
    earliest, latest) is unchanged by copies, so no separate de-duplication
    shuffle is needed.
    """
    code = normalize_code("lang")
    earliest = F.min(F.struct(F.col("detected_at"), (-F.col("label_row_id")).alias("neg_id"), code.alias("lang")))
    latest = F.max(F.struct(F.col("detected_at"), F.col("label_row_id"), code.alias("lang")))
    return (
        doc_langs.groupBy("doc_id")
        .agg(
            F.count_distinct(code).alias("n_codes"),
            F.count_distinct("detected_at").alias("n_runs"),
            earliest.alias("first"),
            latest.alias("last"),
        )
        .where(F.col("n_codes") >= 2)
        .select("doc_id", "n_runs", F.col("first.lang").alias("first_lang"), F.col("last.lang").alias("last_lang"))
    )


def text_key(text_col: str = "text"):
    """Content key of a text: SHA-256 and xxHash64 of its UTF-8 bytes.

    Texts are compared by this 320-bit digest instead of shuffling the texts
    themselves; equal texts always share it and a collision between different
    texts is not a practical concern. No trimming, case folding or Unicode
    normalisation happens before hashing.
    """
    return F.struct(F.sha2(F.col(text_col), 256).alias("sha"), F.xxhash64(F.col(text_col)).alias("xx"))


def _keyed_docs(corpus: DataFrame) -> DataFrame:
    keyed = corpus.where(~is_blank("text")).select("doc_id", text_key("text").alias("tkey"))
    return keyed.where(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"])


def exact_duplicate_texts(corpus: DataFrame) -> DataFrame:
    """Documents whose exact text is held by at least one other document.

    A text held by a third of the corpus stays cheap: the group statistics are
    a partial aggregate, and the join back on the text key handles hot texts
    map-side (``split_hot_join``).
    """
    docs = _keyed_docs(corpus)
    groups = (
        docs.groupBy("tkey")
        .agg(F.min("doc_id").alias("group_id"), F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )
    return split_hot_join(docs, groups, "tkey", "n_copies").select("doc_id", "group_id", "n_copies")


def split_leakage(corpus: DataFrame) -> DataFrame:
    """Test-side documents whose exact text also occurs on the training side."""
    docs = _keyed_docs(corpus).withColumn("test", is_test("doc_id"))
    train = docs.where(~F.col("test")).groupBy("tkey").agg(F.count(F.lit(1)).alias("n_train_copies"))
    test = docs.where(F.col("test"))
    return split_hot_join(test, train, "tkey", "n_train_copies").select("doc_id", "n_train_copies")


def _doc_tokens(corpus: DataFrame, doc_langs: DataFrame) -> DataFrame:
    return labelled_docs(corpus, doc_langs, "text").select("doc_id", "lang", tokens("text").alias("words"))


def top_tokens_per_language(corpus: DataFrame, doc_langs: DataFrame, k: int = TOP_TOKENS, salts: int = TOPK_SALTS) -> DataFrame:
    """Per language, the ``k`` tokens found in the most documents.

    Document frequencies are a partial aggregate over (lang, token). The top
    ``k`` is taken in two exact stages: first within (lang, salt) slices that
    spread one language's tokens over ``salts`` tasks, then over the at most
    ``k * salts`` survivors per language. No task ever holds all tokens of a
    dominant language.
    """
    df = (
        _doc_tokens(corpus, doc_langs)
        .select("lang", F.explode(F.array_distinct(non_empty_tokens("words"))).alias("token"))
        .groupBy("lang", "token")
        .agg(F.count(F.lit(1)).alias("df"))
    )
    order = [F.col("df").desc(), F.col("token").asc()]
    salted = df.withColumn("salt", F.pmod(F.xxhash64("token"), F.lit(salts)))
    first = salted.withColumn("r", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order))).where(
        F.col("r") <= k
    )
    final = first.withColumn("token_rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return final.where(F.col("token_rank") <= k).select("lang", F.col("token_rank").cast("int"), "token", "df")


def approx_distinct_tokens(corpus: DataFrame, doc_langs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per language: exact documents and a HyperLogLog++ estimate of distinct tokens.

    Sketches merge map-side, so the whole job is one pass with a tiny shuffle.
    """
    docs = _doc_tokens(corpus, doc_langs)
    exploded = docs.select(
        "lang", F.posexplode_outer(non_empty_tokens("words")).alias("pos", "token")
    )
    return exploded.groupBy("lang").agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("n_docs"),
        F.approx_count_distinct("token", rsd).cast("double").alias("approx_distinct"),
    )


def doc_length_quantiles(corpus: DataFrame, doc_langs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per language: documents and approximate 0.5/0.9/0.99 quantiles of token counts."""
    lengths = corpus.select("doc_id", F.size(tokens("text")).alias("n_tokens"))  # before the shuffle, so that no text enters it
    docs = labelled_docs(lengths, doc_langs, "n_tokens")
    q = F.percentile_approx("n_tokens", [0.5, 0.9, 0.99], accuracy)
    return (
        docs.groupBy("lang")
        .agg(F.count(F.lit(1)).alias("n_docs"), q.alias("q"))
        .select(
            "lang",
            "n_docs",
            F.col("q")[0].cast("double").alias("q50"),
            F.col("q")[1].cast("double").alias("q90"),
            F.col("q")[2].cast("double").alias("q99"),
        )
    )


def hash_bucket_collisions(corpus: DataFrame) -> DataFrame:
    """Hash buckets shared by two or more distinct corpus tokens.

    Repeated documents cannot add tokens, so distinct tokens come straight
    from the stored rows; each distinct token is hashed once.
    """
    distinct_tokens = corpus.select(F.explode(tokens("text")).alias("token")).distinct()
    return (
        token_buckets(distinct_tokens)
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n_tokens"), F.array_sort(F.collect_list("token")).alias("tokens"))
        .where(F.col("n_tokens") >= 2)
        .select(F.col("bucket").cast("int"), "n_tokens", "tokens")
    )


def audit_sample_coverage(corpus: DataFrame, doc_langs: DataFrame, audits: DataFrame) -> DataFrame:
    """Per current language: documents, those with any audit verdict, and their share."""
    verdicts = audits.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_verdicts")).withColumnRenamed("doc_id", "audited_id")
    labelled = labelled_docs(corpus, doc_langs).select("doc_id", "lang")
    joined = labelled.join(verdicts, F.col("doc_id") == F.col("audited_id"), "left")
    counts = joined.groupBy("lang").agg(F.count(F.lit(1)).alias("n_docs"), F.count("audited_id").alias("n_audited"))
    return counts.withColumn("share", F.col("n_audited") / F.col("n_docs"))


def corpus_count(corpus: DataFrame) -> DataFrame:
    """Stored rows and distinct documents in one aggregate."""
    return corpus.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("doc_id").alias("n_docs"))


def foreign_share_shifts(corpus: DataFrame, doc_langs: DataFrame, target: str = TARGET_LANG) -> DataFrame:
    """Per host, the crawl day on which its share of foreign documents changed most.

    A cumulative-sum test over the host's days: for each day, how far the foreign
    documents before it are from what the host's overall share would give. ``shifted``
    marks hosts for which chance explains that in fewer than 1% of cases. Documents
    without host, crawl time or label are left out, as are hosts with one day or one class.
    """
    docs = labelled_docs(corpus, doc_langs, "host", "crawl_ts").where("has_label and host is not null and crawl_ts is not null")
    day = F.to_date(F.to_utc_timestamp("crawl_ts", F.current_timezone()))
    days = docs.groupBy(F.lower("host").alias("host"), day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("lang") != target).alias("f")
    )
    host = Window.partitionBy("host")
    before = host.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sums = days.select(
        "host",
        "day",
        *[F.sum(c).over(host).cast("decimal(18,0)").alias(c) for c in ("n", "f")],
        F.sum("n").over(before).cast("decimal(18,0)").alias("m"),
        F.sum("f").over(before).cast("decimal(18,0)").alias("g"),
    ).where("m is not null and f > 0 and f < n")
    distance = F.abs(F.col("n") * F.col("g") - F.col("f") * F.col("m"))
    largest = F.min(F.struct((-distance).alias("d"), "day", "n", "f", "m", "g")).alias("s")
    n, f, m, g, d = (F.col(f"s.{c}").cast("double") for c in "nfmgd")
    return (
        sums.groupBy("host")
        .agg(largest)
        .select(
            "host",
            n.cast("long").alias("n_docs"),
            F.col("s.day").alias("shift_day"),
            (g / m).alias("share_before"),
            ((f - g) / (n - m)).alias("share_after"),
            (-d / F.sqrt(n * f * (n - f))).alias("statistic"),
        )
        .withColumn("shifted", F.col("statistic") > SHIFT_LEVEL)
    )
