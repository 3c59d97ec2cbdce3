"""Near-duplicates by SimHash, with no pair within the radius missed.

Candidates come from covering locality-sensitive hashing. Each of the 64 bit
positions gets a non-zero label of ``radius + 1`` bits, and each non-zero
vector ``v`` of that length makes one table, whose mask keeps the positions
with an odd number of common bits in label and ``v``. The labels of at most
``radius`` differing positions cannot span the whole space, so some ``v`` is
orthogonal to them all: in its table the two fingerprints agree on every kept
bit and collide. Only fingerprints that collide with another one go on.

Pairs are then verified without being listed. Two fingerprints differ in at
most two bits exactly when both lie within one flipped bit of a common centre.
Grouping by centre links all its members, at most 65, to the smallest one.
For a radius of 3 or 4 the centres are two flips away, and so on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langsieve.llm.components import smallest_reachable
from langsieve.session import numbered, written

BITS = 64
RADIUS = 2
SHINGLE_WORDS = 3
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text over word shingles, repeats included.

    Words are parted by ASCII white space and A-Z is lower-cased. A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = zip(*(words[i:] for i in range(width)), strict=False)
    hashes = b"".join([xxhash.xxh64_digest(b" ".join(shingle), HASH_SEED) for shingle in shingles])
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, BITS // 8)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(rows), 65_536):
        ones += np.unpackbits(rows[at : at + 65_536], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(rows)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) per row of ``docs`` (doc_id, text); fp holds the 64 bits as a signed long."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fp long")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """The tables' bit masks: any ``radius`` positions are all left out by at least one."""
    labels = [i % ((1 << (radius + 1)) - 1) + 1 for i in range(bits)]
    return [sum(1 << i for i, label in enumerate(labels) if (label & v).bit_count() % 2) for v in range(1, 1 << (radius + 1))]


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (src, dst) that join all fingerprints within ``radius`` bits of each other.

    ``prints`` has one row per distinct fingerprint ``fp`` with its ``rep``
    document. An odd radius is searched with centres of ``(radius + 1) / 2``
    flips, and members are kept only if all of them are within the radius, so
    only even radii are supported.
    """
    if radius % 2:
        raise ValueError("centres verify even radii only")
    masks = F.array(*[F.lit(_signed(m)) for m in covering_masks(radius)])
    tables = prints.select("fp", "rep", F.posexplode(masks).alias("table", "mask")).select(
        "fp", "rep", "table", F.col("fp").bitwiseAND(F.col("mask")).alias("key")
    )
    shared = tables.groupBy("table", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("table", "key")
    candidates = tables.join(shared, ["table", "key"], "left_semi").select("fp", "rep").distinct()

    flips = [_signed(sum(1 << i for i in chosen)) for k in range(radius // 2 + 1) for chosen in combinations(range(BITS), k)]
    around = candidates.select("rep", F.explode(F.array(*[F.lit(f) for f in flips])).alias("flip"), "fp").select(
        "rep", F.col("fp").bitwiseXOR(F.col("flip")).alias("centre")
    )
    members = around.groupBy("centre").agg(F.min("rep").alias("dst"), F.collect_list("rep").alias("reps")).where(F.size("reps") > 1)
    return members.select(F.explode("reps").alias("src"), "dst").where("src != dst").distinct()


def near_duplicate_groups(docs: DataFrame, radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Every row's fingerprint and near-duplicate group: doc_id, fp, component_id.

    Groups are the connected components of fingerprints at most ``radius`` bits
    apart; component_id is the smallest doc_id in them. Null, empty and blank
    texts share fingerprint 0. Rows that repeat an id are reported each; a
    fingerprint of which no row has an id belongs to no group (null).
    """
    prints = written(fingerprints(docs, shingle_words), "simhash")
    distinct = written(prints.groupBy("fp").agg(F.min("doc_id").alias("rep")), "simhash-distinct")
    known = distinct.where("rep is not null")
    groups = smallest_reachable(near_links(known, radius))
    by_print = distinct.join(groups, distinct["rep"] == groups["node"], "left").select(
        "fp", F.coalesce("root", "rep").alias("component_id")
    )
    return prints.join(by_print, "fp").select("doc_id", "fp", "component_id")


def fingerprint_hex(fp) -> F.Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def keep_one_per_group(docs: DataFrame, radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without near-duplicates: exactly one row of every group stays.

    Groups depend on the texts alone, so rows that repeat an id or have none are
    judged like any other. The row with the smallest id stays, one without an id
    only if the whole group has none; a hash of the row decides between equals.
    """
    rows = numbered(docs, "simhash-rows")
    hashed = [F.col("doc")[name] for name, kind in docs.dtypes if "map<" not in kind]
    place = F.struct(
        F.col("doc.doc_id").isNull().alias("no_id"), F.col("doc.doc_id").alias("id"), F.xxhash64(*hashed).alias("hash"), "row"
    )
    prints = fingerprints(rows.select(place.alias("doc_id"), "doc.text"), shingle_words)
    distinct = written(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    groups = smallest_reachable(near_links(distinct.select("fp", F.col("fp").alias("rep")), radius))
    kept = (
        distinct.join(groups, distinct["fp"] == groups["node"], "left")
        .groupBy(F.coalesce("root", "fp").alias("group"))
        .agg(F.min("first").alias("first"))
        .select("first.row")
    )
    return rows.join(kept, "row", "left_semi").select("doc.*")
