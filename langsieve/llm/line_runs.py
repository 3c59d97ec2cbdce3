"""Drop lines that many documents share, counting them batch by batch.

Line keys are kept as 128-bit hashes in sorted runs, each with the number of
documents it was found in. A new batch is merged against the runs: keys that
they already show to be repeated are left out by an anti-join, and the rest
becomes a run of its own. When a level has collected ``fan_in`` runs, they are
compacted into one run of the next level, so a key is rewritten only a
logarithmic number of times while the store keeps growing. A saved store can be
opened by a later job, which then counts only the new documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from langsieve.operators.joins import split_hot_join
from langsieve.session import written

MIN_DOCS = 10
FAN_IN = 4
BATCHES = 4
SETTINGS_SCHEMA = "min_docs int, fan_in int"
RUN_SCHEMA = "key binary, n_docs long, level int, run int"


def line_key(line: bytes) -> bytes:
    """A line's comparison key: no ASCII white space at the ends, A-Z lower-cased."""
    return line.strip().lower()


def _hashes(text: str | None) -> tuple[list[bytes], list[bytes | None]]:
    """The lines of a text and the hash of each line's key, None where the key is empty."""
    lines = (text or "").encode("utf-8", "surrogatepass").split(b"\n")
    keys = map(line_key, lines)
    return lines, [xxhash.xxh3_128_digest(k) if k else None for k in keys]


def key_table(docs: DataFrame) -> DataFrame:
    """(doc_id, batch, key): every distinct non-empty line key of each row of docs (doc_id, text)."""
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, key binary"

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, keys = [], []
            for i, text in enumerate(batch.column("text")):
                found = set(_hashes(text.as_py())[1]) - {None}
                places += [i] * len(found)
                keys += found
            ids = batch.column("doc_id").take(pa.array(places, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(keys, pa.binary())], ["doc_id", "key"])

    keys = docs.select("doc_id", "text").mapInArrow(extract, schema)
    return keys.withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(BATCHES)).cast("int"))


class LineRuns:
    """Levelled sorted runs of (key, n_docs)."""

    def __init__(self, min_docs: int = MIN_DOCS, fan_in: int = FAN_IN) -> None:
        self.min_docs = min_docs
        self.fan_in = fan_in
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, keys: DataFrame) -> None:
        """Count a batch's keys, one row per document and key, and store them as a new run."""
        counts = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"))
        for run in self.runs():
            counts = counts.join(run.where(F.col("n_docs") >= self.min_docs), "key", "left_anti")
        self._store(counts, 0)

    def save(self, path: str) -> None:
        """Write the runs (at least one) and their settings to ``path``, which must not exist yet."""
        for level, runs in enumerate(self.levels):
            for number, run in enumerate(runs):
                run.sortWithinPartitions("key").write.parquet(f"{path}/runs/level={level}/run={number}")
        spark = self.runs()[0].sparkSession
        spark.createDataFrame([(self.min_docs, self.fan_in)], SETTINGS_SCHEMA).write.parquet(f"{path}/settings")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> LineRuns:
        """The store saved at ``path``, ready for more batches; the saved files stay as they are.

        It keeps its ``min_docs``: keys found in that many documents are no longer counted,
        so a higher limit could not be judged.
        """
        store = cls(*spark.read.schema(SETTINGS_SCHEMA).parquet(f"{path}/settings").first())
        saved = spark.read.schema(RUN_SCHEMA).parquet(f"{path}/runs")
        for level, number in sorted(saved.select("level", "run").distinct().collect()):
            store.levels += [[] for _ in range(level + 1 - len(store.levels))]
            store.levels[level].append(saved.where((F.col("level") == level) & (F.col("run") == number)).select("key", "n_docs"))
        return store

    def _store(self, counts: DataFrame, level: int) -> None:
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(written(counts.sortWithinPartitions("key"), f"line-runs-{level}"))
        if len(self.levels[level]) == self.fan_in:
            merged = self._sum(self.levels[level])
            self.levels[level] = []
            self._store(merged, level + 1)

    @staticmethod
    def _sum(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy("key").agg(F.sum("n_docs").alias("n_docs"))

    def repeated(self) -> DataFrame:
        """Keys found in at least ``min_docs`` documents over all batches."""
        return self._sum(self.runs()).where(F.col("n_docs") >= self.min_docs)


def drop_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Take lines whose key occurs in at least ``min_docs`` documents out of every text.

    ``docs`` has doc_id and text, and may have more columns. Returns one row per
    input row: ``doc`` (a struct of all its columns), ``kept_text``, ``n_lines``
    before dropping and ``n_dropped``. Null and empty texts have one empty line,
    which always stays. Rows that repeat an id count as documents of their own.
    """
    keys = written(key_table(docs), "line-keys", partition_by="batch")
    store = LineRuns(min_docs)
    for batch in range(BATCHES):
        store.add(keys.where(F.col("batch") == batch))
    repeated = written(store.repeated(), "repeated-lines")
    per_doc = split_hot_join(keys, repeated, "key", "n_docs").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs["doc_id"].alias("id"), docs["text"].alias("text"))
    matched = rows.join(per_doc, F.col("id").eqNullSafe(per_doc["doc_id"]), "left")

    @F.pandas_udf("kept_text string, n_lines long, n_dropped long")
    def strip(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        out = []
        for text, gone in zip(texts, keys, strict=True):
            if gone is None:
                out.append((text or "", (text or "").count("\n") + 1, 0))
                continue
            gone = {bytes(k) for k in gone}
            lines, hashes = _hashes(text)
            kept = [line for line, key in zip(lines, hashes, strict=True) if key not in gone]
            out.append((b"\n".join(kept).decode("utf-8", "surrogatepass"), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["kept_text", "n_lines", "n_dropped"])

    return matched.withColumn("stripped", strip("text", "keys")).select("doc", "stripped.*")
