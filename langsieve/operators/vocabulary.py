"""Small, mergeable summaries of the distinct tokens per host and language.

A summary is a theta sketch: a sample of token hashes of fixed size, from which the
number of distinct tokens follows, also for unions and intersections. Summaries of new
documents are merged into stored ones without reading old texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from langsieve.functions.text import non_empty_tokens, tokens

# At most 2^13 hashes of 8 bytes. The standard error of an overlap is then about 0.01.
LOG_SIZE = 13


def token_hashes(text) -> Column:
    """The hash of each distinct token; far smaller than the text, so take it before a shuffle."""
    return F.array_distinct(F.transform(non_empty_tokens(tokens(text)), lambda t: F.xxhash64(t)))


def summarise(docs: DataFrame) -> DataFrame:
    """(host, lang, sketch) from ``docs`` (host, lang, hashes); repeated texts change nothing."""
    words = docs.select("host", "lang", F.explode("hashes").alias("token"))
    return words.groupBy("host", "lang").agg(F.theta_sketch_agg("token", LOG_SIZE).alias("sketch"))


def merge(summaries: DataFrame, *keys: str) -> DataFrame:
    """One summary per ``keys`` (by default host and lang) from any number of them."""
    return summaries.groupBy(*(keys or ("host", "lang"))).agg(F.theta_union_agg("sketch", LOG_SIZE).alias("sketch"))


def language_overlap(summaries: DataFrame) -> DataFrame:
    """Per pair of languages, the estimated share of their tokens that both have."""
    langs = merge(summaries, "lang")
    a, b = (langs.select(F.col("lang").alias(f"lang_{s}"), F.col("sketch").alias(s)) for s in "ab")
    both = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    either = F.theta_sketch_estimate(F.theta_union("a", "b", LOG_SIZE))
    # One row per language on either side.
    pairs = a.join(b, F.col("lang_a") < F.col("lang_b"))
    return pairs.select("lang_a", "lang_b", F.least(both / either, F.lit(1.0)).alias("overlap"))
