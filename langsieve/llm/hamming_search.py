"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A 64-bit code is cut into four 16-bit segments, each with an index from segment
value to rows. A query looks up its own segment values first, then all values
one bit away, then two, segment after segment. Once the first ``j`` segments
have been searched to radius ``r`` and the others to ``r - 1``, every code at a
distance of at most ``4 r + j - 1`` has been seen. The search ends as soon as the
k-th smallest verified distance is within that range, so nothing is missed.

Codes are indexed in blocks of bounded size, spread over the cluster. Queries
travel to every block in packs, each block answers with its own k nearest, and
the best k of all blocks win. No task holds more than one block and one pack.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS, SEGMENT_BITS = 4, 16
CODE_BITS = SEGMENTS * SEGMENT_BITS
BLOCK_ROWS = 1 << 14
PACK_QUERIES = 512


def sign_code(vector: Column) -> Column:
    """64-bit code of a 64-dimensional vector: one bit per positive entry; other widths are an error."""
    bits = F.aggregate(
        vector, F.lit(0).cast("long"), lambda code, x: F.shiftleft(code, 1).bitwiseOR(F.when(x > 0, 1).otherwise(0).cast("long"))
    )
    refused = F.raise_error(F.format_string(f"vectors need {CODE_BITS} entries, not %d", F.size(vector)))
    return F.when(vector.isNull(), F.lit(None)).when(F.size(vector) == CODE_BITS, bits).otherwise(refused)


class SegmentIndex:
    """Multi-index hash table of one block of codes."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.codes, self.ids = codes[order], ids[order]
        self.rows, self.starts = [], []
        for keys in self._segments(self.codes):
            self.rows.append(np.argsort(keys, kind="stable"))
            self.starts.append(np.concatenate([[0], np.cumsum(np.bincount(keys, minlength=1 << SEGMENT_BITS))]))
        patterns = np.arange(1 << SEGMENT_BITS)
        weights = np.bitwise_count(patterns)
        self.flips = [patterns[weights == r] for r in range(SEGMENT_BITS + 1)]

    @staticmethod
    def _segments(codes: np.ndarray) -> list[np.ndarray]:
        return [(codes >> np.uint64(SEGMENT_BITS * s) & np.uint64((1 << SEGMENT_BITS) - 1)).astype(np.int64) for s in range(SEGMENTS)]

    def search(self, code: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest codes, ties by id; fewer if the block has fewer."""
        k = min(k, len(self.codes))
        seen = np.zeros(len(self.codes), bool)
        counts = np.zeros(CODE_BITS + 1, np.int64)  # verified codes per distance
        found, distances = [], []
        keys = [int(s[0]) for s in self._segments(np.array([code], np.uint64))]
        for radius in range(SEGMENT_BITS + 1):
            for s, key in enumerate(keys):
                values = self.flips[radius] ^ key
                first = self.starts[s][values]
                sizes = self.starts[s][values + 1] - first
                first, sizes = first[sizes > 0], sizes[sizes > 0]
                places = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                rows = self.rows[s][places]
                rows = rows[~seen[rows]]
                seen[rows] = True
                found.append(rows)
                distances.append(np.bitwise_count(self.codes[rows] ^ code).astype(np.int64))
                counts += np.bincount(distances[-1], minlength=CODE_BITS + 1)
                if counts[: SEGMENTS * radius + s + 1].sum() >= k:
                    rows, far = np.concatenate(found), np.concatenate(distances)
                    best = np.lexsort((rows, far))[:k]
                    return self.ids[rows[best]], far[best]
        raise AssertionError("all segment values were searched")


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k nearest ``codes`` of every query by Hamming distance, ties by smaller id.

    Both tables have id (long) and code (long). Rows without an id or a code are
    left out. Returns query_id, neighbour_id, distance and rank from 1; a query
    that is itself among the codes finds itself. Rows that repeat an id are
    codes, or queries, of their own.
    """
    codes, queries = codes.dropna(subset=["id", "code"]), queries.dropna(subset=["id", "code"])
    n_blocks = max(1, -(-codes.count() // block_rows))
    n_packs = max(1, -(-queries.count() // PACK_QUERIES))

    def packs(rows: DataFrame, n: int) -> DataFrame:
        return rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(n)).alias("pack")).agg(
            F.sort_array(F.collect_list(F.struct("id", "code"))).alias("rows")
        )

    blocks = packs(codes, n_blocks).select(F.col("pack").alias("block"), F.lit(0).alias("is_query"), "rows")
    asked = packs(queries, n_packs).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))).alias("block"), F.lit(1).alias("is_query"), "rows"
    )

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, of_block = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                rows = batch.column("rows").slice(i, 1).flatten()
                ids = rows.field("id").to_numpy()
                values = rows.field("code").to_numpy().view(np.uint64)
                block = batch.column("block")[i].as_py()
                if not batch.column("is_query")[i].as_py():
                    index, of_block = SegmentIndex(values, ids), block
                elif block == of_block:
                    answers = [index.search(value, k) for value in values]
                    sizes = [len(a) for a, _ in answers]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.repeat(np.arange(len(ids)), sizes)),
                            pa.array(np.repeat(ids, sizes)),
                            pa.array(np.concatenate([a for a, _ in answers])),
                            pa.array(np.concatenate([d for _, d in answers]).astype(np.int32)),
                        ],
                        ["place", "query_id", "neighbour_id", "distance"],
                    )

    together = blocks.unionByName(asked).repartition(n_blocks, "block").sortWithinPartitions("block", "is_query")
    per_block = together.mapInArrow(answer, "place long, query_id long, neighbour_id long, distance int")
    best = Window.partitionBy("query_id", "place").orderBy("distance", "neighbour_id")
    return per_block.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).drop("place")
