"""Score how fluent documents are with a stupid-backoff n-gram model of all other documents.

The model is a set of count tables over every n-gram of the corpus, up to ``order``
words long, partitioned by the n-grams' hash. A document never vouches for itself:
its own occurrences are taken out of every count, so text found nowhere else scores
low however often it repeats itself. For a word w after the words h,

    score(w | h) = c(h w) / c(h)              if another document holds h w
                 = backoff * score(w | h')    otherwise, h' being h without its first word
    score(w)     = c(w) / words of all other documents

A word found nowhere else counts as if found once. A document's score is the mean of
the logarithms.

Texts are hashed once, in blocks of documents. Each block sends every different
n-gram once, with its count, to the part of the tables that the hash belongs to, and
gets the corpus's count back. So a phrase that all documents share costs one entry per
block and floods no task. The parts are handled in ``passes`` turns, which divides the
disk space of the shuffle by as much.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langsieve.session import written

ORDER = 3
BACKOFF = 0.4
PASSES = 2
BLOCK_BYTES = 4_000_000
PART_GRAMS = 1_000_000
# A block's row takes some megabytes, and readers hold all rows of a file at once.
BLOCKS_PER_FILE = 8


def hashed_blocks(docs: DataFrame) -> DataFrame:
    """Documents in blocks of about ``BLOCK_BYTES`` of text, one row per block.

    doc_ids and sizes (words) hold one entry per document, words the number of each
    word in ``hashes``, the block's different words.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            cuts = np.flatnonzero(np.diff(ends // BLOCK_BYTES, prepend=0, append=-1))
            for start, end in zip(np.unique([0, *cuts]), np.unique([0, *cuts])[1:], strict=False):
                rows = batch.slice(start, end - start)
                texts = pa.array([(t or "").lower() for t in rows.column("text").to_pylist()], pa.string())
                parts = pc.ascii_split_whitespace(texts)
                found = pc.list_flatten(parts)
                held = pc.not_equal(found, "")  # white space at a text's ends leaves empty parts
                sizes = np.bincount(pc.list_parent_indices(parts).to_numpy()[held.to_numpy(zero_copy_only=False)], minlength=len(rows))
                numbered = found.filter(held).dictionary_encode()
                different = numbered.dictionary.to_numpy(zero_copy_only=False)
                hashes = np.array([*map(xxhash.xxh64_intdigest, different)], np.uint64).view(np.int64)
                columns = [sizes.astype(np.int32), numbered.indices.to_numpy(), hashes]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block]),
                        pa.array([len(numbered)]),
                        pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column("doc_id")),
                        *(pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns),
                    ],
                    ["block", "n_words", "doc_ids", "sizes", "words", "hashes"],
                )
                block += 1

    schema = f"block long, n_words long, doc_ids array<{id_type}>, sizes array<int>, words array<int>, hashes array<long>"
    return docs.select("doc_id", "text").mapInArrow(hash_words, schema)


def block_grams(block: pa.RecordBatch | pa.Table, row: int, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the n-grams that end at each word of a block, one line per length.

    Also returns each word's document and its place in it, from 0. A place holds no
    n-gram longer than the words up to it; entries there are meaningless.
    """
    sizes, words, hashes = (block.column(c)[row].values.to_numpy(zero_copy_only=False) for c in ("sizes", "words", "hashes"))
    document = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams = np.zeros((order, len(words)), np.uint64)
    grams[0] = hashes.view(np.uint64)[words]
    for k in range(1, order):
        mixed = (grams[k - 1, :-1] ^ (grams[k - 1, :-1] >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + grams[0, 1:]
        grams[k, 1:] = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return grams, document, place


def _whole(grams: np.ndarray, place: np.ndarray) -> np.ndarray:
    return place >= np.arange(len(grams))[:, None]


def gram_counts(blocks: DataFrame, order: int, bits: int, turn: int, passes: int) -> DataFrame:
    """(block, part, grams, counts): a block's different n-grams in the parts of this turn.

    An n-gram's part is given by the first ``bits`` of its hash.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                grams, _, place = block_grams(batch, row, order)
                held = grams[_whole(grams, place)]
                held = held[(held >> np.uint64(64 - bits)) % np.uint64(passes) == turn]
                different, counts = np.unique(held, return_counts=True)
                parts, first = np.unique(different >> np.uint64(64 - bits), return_index=True)
                starts = pa.array(np.append(first, len(different)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(parts), batch.column("block")[row].as_py())),
                        pa.array(parts.astype(np.int64)),
                        pa.ListArray.from_arrays(starts, pa.array(different.view(np.int64))),
                        pa.ListArray.from_arrays(starts, pa.array(counts.astype(np.int32))),
                    ],
                    ["block", "part", "grams", "counts"],
                )

    return blocks.mapInArrow(count, "block long, part long, grams array<long>, counts array<int>")


def counts_elsewhere(counts: DataFrame) -> DataFrame:
    """(block, part, elsewhere): the count in all other blocks of each n-gram of ``counts``, in the same order.

    Most n-grams are found in one block only, so the result is mostly zeros and packs well.
    """

    def add_up(part: pa.Table) -> pa.Table:
        grams, counts = (pc.list_flatten(part.column(c)).to_numpy() for c in ("grams", "counts"))
        _, number = np.unique(grams, return_inverse=True)
        elsewhere = np.bincount(number, counts).astype(np.int64)[number] - counts  # exact below 2^53
        starts = np.append(0, np.cumsum(pc.list_value_length(part.column("grams")).to_numpy()))
        lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(elsewhere))
        return pa.table({"block": part.column("block"), "part": part.column("part"), "elsewhere": lists})

    return counts.groupBy("part").applyInArrow(add_up, "block long, part long, elsewhere array<long>")


def score_blocks(blocks: DataFrame, elsewhere: DataFrame, n_words: int, order: int, backoff: float) -> DataFrame:
    """(doc_id, n_words, score) for the documents of ``blocks``, given all their n-grams' counts ``elsewhere``."""
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        block, answers = block.combine_chunks(), answers.sort_by("part")
        grams, document, place = block_grams(block, 0, order)
        whole, sizes = _whole(grams, place), np.bincount(document, minlength=len(block.column("doc_ids")[0]))
        _, number, counts = np.unique(grams[whole], return_inverse=True, return_counts=True)
        # Parts follow the order of the hashes, so the answers line up with the sorted n-grams.
        corpus = counts + pc.list_flatten(answers.column("elsewhere")).to_numpy()
        of_document = number * len(sizes) + np.broadcast_to(document, grams.shape)[whole]
        _, own, times = np.unique(of_document, return_inverse=True, return_counts=True)
        others = np.zeros(grams.shape)
        others[whole] = corpus[number] - times[own]

        with np.errstate(divide="ignore", invalid="ignore"):
            logs = np.log10(np.maximum(others[0], 1) / (n_words - sizes[document]))
            for k in range(1, order):
                seen = np.log10(others[k] / np.append(1, others[k - 1, :-1]))
                logs = np.where(others[k] > 0, seen, logs + np.where(whole[k], np.log10(backoff), 0))
            means = np.bincount(document, logs, len(sizes)) / sizes
        scores = pa.array(means, mask=~np.isfinite(means))
        return pa.table({"doc_id": block.column("doc_ids")[0].values, "n_words": sizes.astype(np.int64), "score": scores})

    pairs = blocks.groupBy("block").cogroup(elsewhere.groupBy("block"))
    return pairs.applyInArrow(score, f"doc_id {id_type}, n_words long, score double")


def score_documents(docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF, passes: int = PASSES) -> DataFrame:
    """Mean log10 word score per row of ``docs`` (doc_id, text): doc_id, n_words, score.

    Words are lower-cased and parted by ASCII white space. Every row is a document of its
    own, also when it repeats an id, has none, or repeats a text: copies vouch for each
    other. Null and empty texts have a null score, as has a document without others to
    compare it with. Other columns are ignored.
    """
    blocks = written(hashed_blocks(docs), "word-blocks", compression="zstd", rows_per_file=BLOCKS_PER_FILE)
    n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    bits = max(1, (n_words * order // PART_GRAMS).bit_length())
    elsewhere = [
        written(counts_elsewhere(gram_counts(blocks, order, bits, turn, passes)), "ngram-counts", compression="zstd")
        for turn in range(passes)
    ]
    return score_blocks(blocks, reduce(DataFrame.unionByName, elsewhere), n_words, order, backoff)
