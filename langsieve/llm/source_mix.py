"""Mix sources to target weights by systematic sampling.

Every source gets a target number of words. Within a source each document is
expected ``target / source size`` times. Laid end to end, these expected copies
cross integer boundaries; shifted by one random offset per source, a document
is taken once for every boundary it crosses. Documents are laid out from short
to long, so the words taken follow the target closely, not only the copies.

The prefix sums need no task that sees a whole source: documents fall into
slices of (source, length band, salt), a small table of slice counts gives every
slice its starting rank, and each slice numbers its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2.0
SALTS = 64
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """Per source its size and target, from rows of (source, size).

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all words. No target exceeds ``max_repeats`` times its
    source: what is over goes to the others by weight. With every source's cap
    per unit of weight in ascending order, the sources that end at their cap
    are a prefix, so one running sum over the sources finds the common level.
    A source without words has target 0.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights))
    capped = per_source.withColumn("weight", weight).withColumn("cap", F.col("source_size") * max_repeats)
    everyone = Window.partitionBy()
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everyone) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    # The level if all sources before this one stay at their caps. It falls from
    # the first source whose cap is not below it, so that one sets the level.
    levels = capped.withColumn("level", level)
    final = F.max(F.when(F.col("cap") >= F.col("level") * F.col("weight"), F.col("level"))).over(everyone)
    return levels.withColumn("final", final).select(
        "source",
        "source_size",
        F.least("cap", F.coalesce(F.col("final") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on the parts alone."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / float(1 << 52)


def mix_sources(docs: DataFrame, seed: int = 0, **settings) -> DataFrame:
    """Decide how often each row of ``docs`` (doc_id, source, text) enters the mix.

    Returns one row per input row: ``doc`` (a struct of all its columns, so any
    names may occur), ``size`` in words, ``source_size``, ``target`` and
    ``copies``. Rows that repeat an id are counted and sampled each on their
    own; null sources form one source. The outcome depends on the rows and the
    seed, not on their layout.
    """
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
        docs["source"].alias("source"),
        word_count(docs["text"]).alias("size"),
        docs["doc_id"].alias("doc_id"),
        F.xxhash64(docs["text"]).alias("text_hash"),
    )
    return _sampled(rows, seed, settings)


def mixed_sizes(docs: DataFrame, seed: int = 0, **settings) -> DataFrame:
    """:func:`mix_sources` for callers who need only doc_id: no text moves."""
    rows = docs.select(
        F.struct("doc_id").alias("doc"), "source", word_count(F.col("text")).alias("size"), "doc_id", F.xxhash64("text").alias("text_hash")
    )
    return _sampled(rows, seed, settings)


def _sampled(rows: DataFrame, seed: int, settings: dict) -> DataFrame:
    band = F.floor(8 * F.log2(F.col("size") + 1)).cast("int")
    # Texts tell rows apart whose ids are null or repeated: they spread over the slices, always in the same order.
    salt = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(SALTS)).cast("int")
    source_key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # null is a source of its own
    rows = rows.withColumns({"source_key": source_key, "band": band, "salt": salt})
    slice_key = ["source_key", "band", "salt"]

    counts = rows.groupBy("source", *slice_key).agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    earlier = Window.partitionBy("source_key").orderBy("band", "salt").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(counts.select("source", "size"), **settings).withColumn(
        "source_key", source_key
    )
    slices = counts.withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(
        targets.select("source_key", "source_size", "target"), "source_key"
    )

    in_slice = Window.partitionBy(*slice_key).orderBy("size", "doc_id", "text_hash")
    ranked = rows.withColumn("rank", F.row_number().over(in_slice)).join(
        slices.select(*slice_key, "first", "source_size", "target"), slice_key
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(rate)
    part, offset = rate - whole, _uniform(F.lit(seed), F.col("source_key"))
    end = F.col("first") + F.col("rank")
    crossed = F.floor(offset + part * end) - F.floor(offset + part * (end - 1))
    return ranked.select("doc", "size", "source_size", "target", (whole + crossed).cast("int").alias("copies"))
