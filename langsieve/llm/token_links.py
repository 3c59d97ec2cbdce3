"""Link the tokens of two tokenizers over the same text, and count the links corpus-wide.

A tokenizer's cut of a text is a sparse matrix of tokens by bytes. The product of
one matrix with the other's transpose holds, for every pair of tokens, the bytes
they share: their overlap links. Where tokens of both kinds end at the same byte,
the text falls into groups; the product of the two token-by-group matrices links
all tokens that share a group.

The matrices are multiplied for many texts at once, in blocks of bounded size that
begin and end where tokens of both kinds do.

Two tokens that end together are such that one's bytes end the other's. So the
number of different linked pairs is bounded by the bytes in both vocabularies, about
half a million, and their counts may be sent to every task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from langsieve.llm.packing import BytePairEncoder
from langsieve.session import written

PIECE_MODEL = "piece_bpe_32k.model"
ROWS_AT_ONCE = 500
BLOCK_BYTES = 1_000_000


class Rows(NamedTuple):
    """A sparse 0/1 matrix by rows: row i has ones in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def row_products(left: Rows, right: Rows, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Non-zero entries (row, column, value) of left times right, which has ``width`` columns.

    Row i of the product adds up the rows of ``right`` that row i of ``left`` names.
    """
    sizes = np.diff(right.starts)[left.columns]
    rows = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), sizes)
    first = right.starts[left.columns] - (np.cumsum(sizes) - sizes)
    entries = rows * width + right.columns[np.repeat(first, sizes) + np.arange(len(rows))]
    if (entries[1:] < entries[:-1]).any():
        entries.sort()
    different = np.flatnonzero(np.diff(entries, prepend=-1))
    values = np.diff(different, append=len(entries))
    return entries[different] // width, entries[different] % width, values


def _starts(ends: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], ends]).astype(np.int64)


class Links(NamedTuple):
    """Links (a, b, value) between tokens given by number; the value counts shared bytes or groups."""

    overlaps: tuple[np.ndarray, np.ndarray, np.ndarray]
    shared_groups: tuple[np.ndarray, np.ndarray, np.ndarray]


def token_groups(ends: np.ndarray, other_ends: np.ndarray) -> np.ndarray:
    """The group of each token, given the bytes at which it and the other kind's tokens end."""
    cut = np.zeros(int(ends[-1]) + 1 if len(ends) else 1, bool)
    cut[other_ends] = True
    closes = cut[ends].astype(np.int64)
    return np.cumsum(closes) - closes


def link_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> Links:
    """Link two cuts of the same bytes, given by the byte at which each token ends."""
    bytes_ = np.arange(ends_a[-1] + 1)
    group_a, group_b = token_groups(ends_a, ends_b), token_groups(ends_b, ends_a)
    tokens_by_byte = Rows(_starts(ends_a), bytes_[:-1])
    bytes_by_token = Rows(bytes_, np.repeat(np.arange(len(ends_b)), np.diff(_starts(ends_b))))
    tokens_by_group = Rows(np.arange(len(ends_a) + 1), group_a)
    groups_by_token = Rows(np.searchsorted(group_b, np.arange(group_b[-1] + 2)), np.arange(len(ends_b)))
    return Links(
        row_products(tokens_by_byte, bytes_by_token, len(ends_b)),
        row_products(tokens_by_group, groups_by_token, len(ends_b)),
    )


class TokenLinker:
    """The byte-level BPE tokenizer (a) and the SentencePiece model (b) of a folder, and links between their tokens."""

    def __init__(self, folder: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.a = BytePairEncoder(folder)
        self.a.exact.encode_special_tokens = True  # names of special tokens in a text are plain text
        self.b = SentencePieceProcessor(model_file=os.path.join(folder, PIECE_MODEL))
        # Byte-level files write bytes without a visible Latin-1 character as U+0100 onwards, in order.
        visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        hidden = [b for b in range(256) if b not in visible]
        byte_of = {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
        self.bytes_a = [bytes(byte_of.get(c, 0) for c in self.a.exact.id_to_token(i)) for i in range(self.a.exact.get_vocab_size())]
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        # Every id as text with a comma behind it, and as the last of its kind in a group.
        self.names_a, self.names_b = (
            np.array([f"{i}{end}" for i in range(n) for end in ("," + last)], object)
            for n, last in ((len(self.bytes_a), "|"), (len(self.bytes_b), ";"))
        )

    def tokenize(self, texts: list[str | None]) -> Iterator[tuple[list[int], list[int]]]:
        """Both tokenizers' ids of a space and the text; none where either loses bytes."""
        for text, b in zip(texts, self.b.encode([t or "" for t in texts], num_threads=1), strict=True):
            a = self.a.encode(" " + text) if text else []
            whole = (" " + text).encode() if text else b""
            same = b"".join(map(self.bytes_a.__getitem__, a)) == whole == b"".join(map(self.bytes_b.__getitem__, b))
            yield (a, b) if same else ([], [])

    def documents(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[str], np.ndarray, np.ndarray]:
        """Per text: counts (see COUNTS) and groups; then all linked pairs, and where each text's begin."""
        cut = [*self.tokenize(texts)]
        ids_a, ids_b = (np.fromiter(chain.from_iterable(c[side] for c in cut), np.int64) for side in (0, 1))
        first_a, first_b = (_starts(np.cumsum([len(c[side]) for c in cut])) for side in (0, 1))
        ends_a, ends_b = np.cumsum(self.sizes_a[ids_a]), np.cumsum(self.sizes_b[ids_b])
        group_a, group_b = token_groups(ends_a, ends_b), token_groups(ends_b, ends_a)
        cuts = ends_a[np.diff(group_a, append=group_a[-1:] + 1) > 0]

        overlaps, shared, together = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_a), np.int64), []
        steps = np.searchsorted(cuts, np.arange(BLOCK_BYTES, cuts[-1] if len(cuts) else 0, BLOCK_BYTES))
        begin = 0
        for end in np.unique(np.append(cuts[steps], cuts[-1:])):
            a, next_a = np.searchsorted(ends_a, [begin, end], "right")
            b, next_b = np.searchsorted(ends_b, [begin, end], "right")
            links = link_tokens(ends_a[a:next_a] - begin, ends_b[b:next_b] - begin)
            row, column, _ = links.overlaps
            overlaps[a:next_a] = np.bincount(row, minlength=next_a - a)
            shared[a:next_a] = np.bincount(links.shared_groups[0], minlength=next_a - a)
            both_end = ends_a[a + row] == ends_b[b + column]
            together.append(np.stack([a + row[both_end], b + column[both_end]]))
            begin = end
        at_a, at_b = np.concatenate([np.zeros((2, 0), np.int64), *together], axis=1)
        pairs, first_pair = ids_a[at_a] * len(self.bytes_b) + ids_b[at_b], np.searchsorted(at_a, first_a)

        first_group = np.append(group_a, len(cuts))[first_a]
        totals = [np.diff(np.append(0, np.cumsum(per_token))[first_a]) for per_token in (overlaps, shared)]
        counts = [np.diff(first_a), np.diff(first_b), np.diff(first_group), *totals]
        return counts, self.write_groups(ids_a, ids_b, group_a, group_b, first_a + first_b), pairs, first_pair

    def write_groups(self, ids_a: np.ndarray, ids_b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, first: np.ndarray) -> list[str]:
        """``a1,a2|b1;a3|b2`` for every text, of which number i begins at token ``first[i]`` of both kinds together."""
        groups = np.arange(group_a[-1] + 2 if len(group_a) else 1)
        words = np.empty(len(ids_a) + len(ids_b), object)
        words[np.arange(len(ids_a)) + np.searchsorted(group_b, groups)[group_a]] = self.names_a[2 * ids_a + (np.diff(group_a, append=-1) != 0)]
        words[np.arange(len(ids_b)) + np.searchsorted(group_a, groups)[group_b + 1]] = self.names_b[2 * ids_b + (np.diff(group_b, append=-1) != 0)]
        return ["".join(words[start:end])[:-1] for start, end in zip(first, first[1:], strict=False)]


COUNTS = ["n_a", "n_b", "n_groups", "n_overlaps", "n_shared"]


def linked_tokens(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Tokenize whole texts of ``docs`` (doc_id, text) twice and link the tokens.

    Returns doc_id; n_a, n_b tokens; n_groups; n_overlaps and n_shared, the numbers of
    links by shared bytes and by shared group; groups, written ``a1,a2|b1;a3|b2,b3``;
    and links, one number per pair of tokens that end together: its a id times b's
    vocabulary size plus its b id, in 32 bits. Null and empty texts, and texts whose bytes a
    tokenizer does not keep, have no tokens. Repeated rows are returned as they are.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        linker = TokenLinker(tokenizer_dir)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                counts, groups, pairs, first = linker.documents(part.column("text").to_pylist())
                links = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(pairs.astype(np.int32)))
                columns = [part.column("doc_id"), *map(pa.array, counts), pa.array(groups, pa.string()), links]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS, "groups", "links"])

    schema = f"doc_id {id_type}, {', '.join(f'{c} long' for c in COUNTS)}, groups string, links array<int>"
    return docs.select("doc_id", "text").mapInArrow(link, schema)


def with_link_counts(linked: DataFrame, size_b: int) -> DataFrame:
    """``linked`` (links, ...) with n_links, n_best and count_sum in place of links.

    A pair's count is how many links of the table hold it. ``count_sum`` adds up the
    counts of a row's links; ``n_best`` counts those whose count no other pair with the
    same b id exceeds. ``linked`` is read twice, so pass a written table.
    """
    counts = linked.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    table = counts.toPandas().sort_values("pair")  # bounded by the vocabularies, see the module's notes
    pairs, n = table["pair"].to_numpy(np.int32), table["n"].to_numpy(np.int64)
    is_best = (table["n"] == table.groupby(table["pair"] % size_b)["n"].transform("max")).to_numpy(np.int64)

    others = [f for f in linked.schema.fields if f.name != "links"]
    names = [f.name for f in others]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                links = part.column("links")
                first = _starts(np.cumsum(pc.list_value_length(links).to_numpy()))
                at = np.searchsorted(pairs, links.flatten().to_numpy())
                sums = [np.diff(np.append(0, np.cumsum(values[at]))[first]) for values in (is_best, n)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in names), *map(pa.array, (np.diff(first), *sums))], [*names, "n_links", "n_best", "count_sum"]
                )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others)
    return linked.mapInArrow(look_up, f"{schema}, n_links long, n_best long, count_sum long")


def align_tokenizers(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Link two tokenizers over all texts of ``docs`` and compare every link with the whole corpus.

    Returns the counts of :func:`linked_tokens`, groups_sha256 ('' without tokens), and
    the columns of :func:`with_link_counts`.
    """
    from sentencepiece import SentencePieceProcessor

    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    linked = linked_tokens(docs, tokenizer_dir).withColumn("groups_sha256", digest).drop("groups")
    size_b = SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, PIECE_MODEL)).get_piece_size()
    return with_link_counts(written(linked, "token-links"), size_b)
