"""Share shifts, vocabulary summaries, the review queue and mixed documents on small built tables."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from langsieve.operators import vocabulary
from langsieve.plans.reports import foreign_share_shifts

CORPUS = "doc_id long, host string, crawl_ts timestamp, text string"
LABELS = "label_row_id long, doc_id long, lang string, confidence double, detector string, detected_at timestamp"
AUDITS = "doc_id long, verdict string"
DAY_0 = dt.datetime(2021, 5, 1, 12)


def tables(spark, docs):
    """Corpus and label tables from (host, day, lang)."""
    corpus = [(i, host, DAY_0 + dt.timedelta(days=day), "") for i, (host, day, _) in enumerate(docs)]
    labels = [(i, i, lang, 1.0, "det", DAY_0) for i, (_, _, lang) in enumerate(docs) if lang]
    return spark.createDataFrame(corpus, CORPUS), spark.createDataFrame(labels, LABELS)


def test_planted_shift_is_found_and_steady_hosts_are_not(spark):
    docs = [("moved.example", day, "en" if day >= 12 else "tr") for day in range(20) for _ in range(4)]
    docs += [("Steady.example", day, lang) for day in range(20) for lang in ("tr", "tr", "tr", "en")]
    docs += [("one-day.example", 3, "tr"), ("one-day.example", 3, "en"), ("all-tr.example", 1, "tr"), ("all-tr.example", 2, "tr")]
    docs += [("moved.example", 1, None), (None, 1, "tr"), (None, 2, "en")]
    found = {r.host: r for r in foreign_share_shifts(*tables(spark, docs)).collect()}
    assert set(found) == {"moved.example", "steady.example"}
    moved = found["moved.example"]
    assert (moved.n_docs, moved.shift_day, moved.share_before, moved.share_after) == (80, dt.date(2021, 5, 13), 0.0, 1.0)
    assert moved.shifted and not found["steady.example"].shifted


def test_overlap_stays_within_its_error_after_merging(spark):
    """Languages of 60,000 made-up words each, 40% and 5% of them shared."""
    def docs(lang, first, last):
        words = spark.range(first, last, numPartitions=4).select((F.col("id") % 50).alias("d"), F.concat(F.lit("w"), "id").alias("w"))
        texts = words.groupBy("d").agg(F.array_join(F.collect_list("w"), " ").alias("text"))
        return texts.select(F.concat(F.lit("host"), F.col("d") % 7).alias("host"), F.lit(lang).alias("lang"), vocabulary.token_hashes("text").alias("hashes"))

    a, b, c = docs("a", 0, 60_000), docs("b", 25_714, 85_714), docs("c", 80_000, 140_000)
    stored = vocabulary.summarise(a.unionByName(b.where("d < 20")))
    added = vocabulary.summarise(b.where("d >= 15").unionByName(c).unionByName(c))
    merged = vocabulary.merge(stored.unionByName(added))
    assert merged.count() == merged.select("host", "lang").distinct().count() == 21
    assert merged.agg(F.max(F.length("sketch"))).first()[0] < 2 ** (vocabulary.LOG_SIZE + 4)
    found = {(r.lang_a, r.lang_b): r.overlap for r in vocabulary.language_overlap(merged).collect()}
    exact = {("a", "b"): 34_286 / 85_714, ("a", "c"): 0.0, ("b", "c"): 5_714 / 114_286}
    assert found == {pair: pytest.approx(value, abs=0.05) for pair, value in exact.items()}


def test_stored_summaries_give_the_exact_overlap_of_small_vocabularies(spark, sf0001):
    from langsieve.operators.labels import labelled_docs
    from langsieve.plans import queries
    from langsieve.sources.tables import read_corpus, read_doc_langs

    docs = labelled_docs(read_corpus(spark, sf0001), read_doc_langs(spark, sf0001), "text")
    words = {}
    for row in docs.select("lang", F.explode(vocabulary.token_hashes("text")).alias("token")).distinct().collect():
        words.setdefault(row.lang, set()).add(row.token)
    exact = {(a, b): len(words[a] & words[b]) / len(words[a] | words[b]) for a, b in itertools.combinations(sorted(words), 2)}
    found = {(r.lang_a, r.lang_b): r.overlap for r in queries.vocabulary_sketches(spark, sf0001).collect()}
    assert found == {pair: pytest.approx(value, abs=0.05) for pair, value in exact.items()}
