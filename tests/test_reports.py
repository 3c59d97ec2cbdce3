"""Reports against brute-force Python versions on the small tables and built rows."""

from __future__ import annotations

import collections
import math
import re

from pyspark.sql import functions as F

from langsieve.plans import queries, reports

from test_features import bucket

WS = re.compile(r"[ \t\n\x0b\f\r]")


def py_tokens(text):
    low = (text or "").lower()
    parts = WS.split(low)
    while parts and parts[-1] == "" and low != "":
        parts.pop()
    return parts


def _labelled_tokens(spark, folder):
    lab = queries._labelled(spark, folder, "text").collect()
    return [(r.lang, py_tokens(r.text)) for r in lab]


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = collections.defaultdict(set)
    docs = collections.Counter()
    for lang, toks in _labelled_tokens(spark, sf001):
        docs[lang] += 1
        exact[lang].update(t for t in toks if t)
    got = {r.lang: r for r in queries.approx_distinct_tokens(spark, sf001).collect()}
    assert set(got) == set(docs)
    for lang, r in got.items():
        assert r.n_docs == docs[lang]
        assert abs(r.approx_distinct - len(exact[lang])) <= 0.05 * len(exact[lang])


def test_length_quantiles_rank_error(spark, sf001):
    lengths = collections.defaultdict(list)
    for lang, toks in _labelled_tokens(spark, sf001):
        lengths[lang].append(len(toks))
    for r in queries.doc_length_quantiles(spark, sf001).collect():
        xs = sorted(lengths[r.lang])
        n = len(xs)
        assert r.n_docs == n
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            target = math.ceil(q * n)
            lo = sum(1 for x in xs if x < v) + 1
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_hash_bucket_collisions_brute_force(spark, sf0001):
    from langsieve.sources.tables import read_corpus

    toks = set()
    for r in read_corpus(spark, sf0001).select("text").collect():
        toks.update(py_tokens(r.text))
    by_bucket = collections.defaultdict(set)
    for t in toks:
        by_bucket[bucket(t)].add(t)
    expected = {b: sorted(ts) for b, ts in by_bucket.items() if len(ts) >= 2}
    got = {r.bucket: r.tokens for r in queries.hash_bucket_collisions(spark, sf0001).collect()}
    assert got == expected


def test_salted_top_tokens_exact_under_skew(spark):
    # made-up corpus: one language holds most documents and many tied tokens
    words = [f"w{i:03d}" for i in range(60)]
    docs = []
    for d in range(200):
        text = " ".join(words[: 1 + d % 60])
        docs.append((d, "tr" if d < 180 else "de", text))
    corpus = spark.createDataFrame([(d, t) for d, _, t in docs], "doc_id long, text string")
    langs = spark.createDataFrame(
        [(d, d, lang, 0.9, "det", None) for d, lang, _ in docs],
        "label_row_id long, doc_id long, lang string, confidence double, detector string, detected_at timestamp",
    )
    got = reports.top_tokens_per_language(corpus, langs, k=5, salts=7).orderBy("lang", "token_rank").collect()
    df = collections.Counter()
    for _, lang, text in docs:
        for t in set(text.split(" ")):
            df[(lang, t)] += 1
    for lang in ("de", "tr"):
        ranked = sorted(((-c, t) for (l2, t), c in df.items() if l2 == lang))[:5]
        assert [(r.token, r.df) for r in got if r.lang == lang] == [(t, -c) for c, t in ranked]


def test_exact_duplicates_keep_case_and_space(spark):
    rows = [(1, "Aynı metin"), (2, "Aynı metin"), (3, "aynı metin"), (4, "Aynı metin "), (5, None), (6, "  "), (7, "  "), (1, "Aynı metin")]
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.group_id, r.n_copies) for r in reports.exact_duplicate_texts(corpus).collect()}
    assert got == {1: (1, 2), 2: (1, 2)}


def test_split_hot_join_equals_plain_join(spark):
    from langsieve.operators.joins import split_hot_join

    # made-up rows: key 'h' is hot (5 rows), the rest are cold
    rows = spark.createDataFrame([(i, "h" if i < 5 else f"c{i % 3}") for i in range(12)], "id long, k string")
    stats = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
    got = sorted(split_hot_join(rows, stats, "k", "n", hot_rows=3).select("id", "k", "n", "first").collect())
    want = sorted(rows.join(stats, "k").select("id", "k", "n", "first").collect())
    assert got == want
