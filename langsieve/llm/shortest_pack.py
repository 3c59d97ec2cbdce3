"""Pack token sequences shortest pack first, without padding and with few cuts.

Texts longer than a sequence give full pieces, which are sequences of their own.
The rest is packed over the histogram of lengths, which has at most ``capacity``
entries however large the corpus is. Empty sequences are opened for exactly as
many tokens as there are: full ones, and for the remainder a few whose sizes are
powers of two. Lengths are then placed longest first, each into a pack it fills
exactly or else into the pack with the most room. Packs filled alike form one
pattern with a count, so a step places many texts at once. A text is cut only when
it fits into no pack any more; its first part fills the pack with the most room
and the other part is placed like any shorter text.

Spark numbers the texts of every length and joins the patterns back by length
and rank, so texts never meet in one task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from langsieve.session import written

CAPACITY = 2048
END_OF_TEXT = 1
ROWS_PER_SLICE = 50_000
ROWS_AT_ONCE = 1_000
ID_BYTES = 4


class WordEncoder:
    """Token ids of a tokenizer that drops white space, by encoding each different word once.

    Its tokens never span white space, so words can be encoded apart. Texts of Latin
    letters are also lower-cased and parted at the signs around words, as the
    tokenizer does; other texts are cut at white space only.

    Latin texts are parted by the kinds of their UTF-8 bytes, many texts at once. All
    their characters beyond ASCII are letters, so such bytes are, too.
    """

    LATIN = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
    UNUSUAL = re.compile(f"[^\\t-\\r -~{LATIN}]")
    SPACE, LETTER, DIGIT, SIGN = range(4)
    KINDS = np.array([3 if 32 < b < 127 else 0 for b in range(256)], np.uint8)
    KINDS[[*b"abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = LETTER
    KINDS[[*b"0123456789"]] = DIGIT
    LETTERS = re.compile(f"[{LATIN}]+")
    WORDS = re.compile(r"[^ \t-\r]+")
    KEPT, TOGETHER = 400_000, 200

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.ends_word = np.array([token.endswith("</w>") for token in tokens])
        self.known: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        """Add the ids of new words. Words of letters alone are encoded many at a time, as one text."""
        plain = [*filter(self.LETTERS.fullmatch, words)]
        groups = [plain[at : at + self.TOGETHER] for at in range(0, len(plain), self.TOGETHER)]
        encoded = self.tokenizer.encode_batch_fast([" ".join(group) for group in groups], add_special_tokens=False)
        for group, found in zip(groups, encoded, strict=True):
            ids = np.array(found.ids, "<u4")
            ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * ID_BYTES).tolist()
            ids = ids.tobytes()
            self.known.update(zip(group, map(ids.__getitem__, map(slice, [0, *ends[:-1]], ends)), strict=True))
        others = [*set(words).difference(plain)]
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.known[word] = np.array(found.ids, "<u4").tobytes()

    def ids_of(self, words: list[str]) -> list[bytes]:
        """The ids of every word, learning those not met before."""
        if len(self.known) > self.KEPT:
            self.known.clear()
        self.learn([*{w for w in words if w not in self.known}])
        return [*map(self.known.__getitem__, words)]

    def parts(self, texts: list[str]) -> tuple[pa.StringArray, np.ndarray]:
        """The words, numbers and runs of signs of Latin texts, and how many each text has.

        An apostrophe belongs to the letters after it, unless it follows another sign.
        """
        data = np.frombuffer("\0".join([*texts, ""]).lower().encode(), np.uint8)  # these texts hold no zero
        kinds = np.append(self.KINDS[data], np.uint8(self.SPACE))
        marks = np.flatnonzero(data == ord("'"))
        marks = marks[(kinds[marks - 1] != self.SIGN) & (kinds[marks + 1] == self.LETTER)]
        kinds[marks] = self.LETTER
        begins = np.diff(kinds, prepend=np.uint8(self.SPACE)) != 0
        begins[marks] = True
        held = kinds[:-1] != self.SPACE
        starts = np.flatnonzero(begins[:-1] & held)
        offsets = np.append(np.cumsum(held, dtype=np.int32)[starts] - 1, np.count_nonzero(held)).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[held]))
        return words, np.diff(np.searchsorted(starts, np.flatnonzero(data == 0)), prepend=0)

    def encode_latin(self, texts: list[str]) -> list[bytes]:
        words, counts = self.parts(texts)
        words = words.dictionary_encode()
        ids = pa.array(self.ids_of(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.binary()).take(words.indices)
        _, offsets, found = ids.buffers()
        ends = np.frombuffer(offsets, np.int32)[np.cumsum(counts)].tolist() if len(ids) else [0] * len(texts)
        found = found.to_pybytes() if found else b""
        return [found[start:end] for start, end in zip([0, *ends], ends, strict=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Every text's ids as little-endian unsigned 32-bit numbers."""
        unusual = ["<|" in t or self.UNUSUAL.search(t) is not None for t in texts]
        latin = iter(self.encode_latin([t for t, other in zip(texts, unusual, strict=True) if not other]))
        return [b"".join(self.ids_of(self.WORDS.findall(t))) if other else next(latin) for t, other in zip(texts, unusual, strict=True)]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_OF_TEXT) -> DataFrame:
    """Token ids of whole texts, cut into full pieces and a shorter last one.

    Each text ends with ``end_id``; a null text counts as empty. Returns doc_id,
    start, length, doc_tokens and ids (little-endian unsigned 32-bit numbers).
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    end, step = np.array([end_id], "<u4").tobytes(), capacity * ID_BYTES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_path)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                texts = [ids + end for ids in encoder.encode([t or "" for t in part.column("text").to_pylist()])]
                pieces = [(i, start, ids) for i, ids in enumerate(texts) for start in range(0, len(ids), step)]
                rows, starts = (np.array(c, np.int64) for c in zip(*[p[:2] for p in pieces], strict=True))
                ids = pa.array([ids[start : start + step] for _, start, ids in pieces], pa.binary())
                doc_tokens = np.array([len(ids) // ID_BYTES for ids in texts], np.int64)[rows]
                starts //= ID_BYTES
                lengths = np.minimum(doc_tokens - starts, capacity)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows)), *map(pa.array, (starts, lengths, doc_tokens)), ids],
                    ["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    schema = f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


class Run(NamedTuple):
    """Equal parts of texts: ``count`` texts of ``length`` from rank ``first`` on, from token ``start`` on."""

    length: int
    first: int
    count: int
    start: int


class Placement(NamedTuple):
    """Where a run of parts lies: one each in ``count`` sequences from ``sequence`` on."""

    length: int
    first: int
    count: int
    start: int
    size: int
    sequence: int
    offset: int


def plan_packs(histogram: np.ndarray, capacity: int = CAPACITY) -> list[Placement]:
    """Place every token of ``histogram[l]`` texts of each length l <= capacity.

    Sequences are numbered from 0. All are filled to ``capacity``, or to a power of
    two for at most one of each.
    """
    packs: dict[int, list[tuple[int, int, int]]] = {}  # by room: (first sequence, sequences, tokens so far)

    def put(room: int, sequence: int, count: int, filled: int) -> None:
        if room and count:
            packs.setdefault(room, []).append((sequence, count, filled))

    full, rest = divmod(int(np.arange(len(histogram)) @ histogram), capacity)
    put(capacity, 0, full, 0)
    for bit in range(rest.bit_length()):
        if rest >> bit & 1:
            put(1 << bit, full, 1, 0)
            full += 1

    waiting = [[Run(length, 0, int(n), 0)] if n else [] for length, n in enumerate(histogram)]
    plan = []
    for size in range(len(histogram) - 1, 0, -1):
        while waiting[size]:
            length, first, count, start = waiting[size].pop()
            room = size if size in packs else max(packs)
            sequence, free, filled = packs[room].pop()
            if not packs[room]:
                del packs[room]
            placed, part = min(count, free), min(size, room)
            plan.append(Placement(length, first, placed, start, part, sequence, filled))
            put(room, sequence + placed, free - placed, filled)
            put(room - part, sequence, placed, filled + part)
            if count > placed:
                waiting[size].append(Run(length, first + placed, count - placed, start))
            if size > part:
                waiting[size - part].append(Run(length, first, placed, start + part))
    return plan


def ranked(pieces: DataFrame, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """``pieces`` (row, length, ...) with ``rank``, from 0 within each length.

    Every length is counted in slices of about ``rows_per_slice`` rows or fewer, so a
    length that many texts share is spread over many tasks.
    """
    slices = -(-pieces.count() // rows_per_slice) or 1
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("row"), F.lit(slices)))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sliced.groupBy("length", "slice").agg(F.count(F.lit(1)).alias("n"))
    starts = sizes.select("length", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    number = F.row_number().over(Window.partitionBy("length", "slice").orderBy("row"))
    return sliced.join(starts, ["length", "slice"]).withColumn("rank", F.col("earlier") + number - 1).drop("slice", "earlier")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every token of ``pieces`` (row, start, length, ids, ...) a place: sequence_id and offset.

    ``row`` tells the pieces apart. Pieces that were cut again appear once per part.
    Full pieces have negative sequence ids, packed ones count from 0.
    """
    spark = pieces.sparkSession
    others = [c for c in pieces.columns if c not in ("row", "start", "length", "ids")]
    full = pieces.where(F.col("length") == capacity).select(
        *others, "start", "length", "ids", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    short = pieces.where(F.col("length") < capacity)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in short.groupBy("length").count().collect():  # at most one row per length
        histogram[length] = n
    plan = spark.createDataFrame(
        plan_packs(histogram, capacity), "of long, first long, count long, from long, size long, sequence long, offset long"
    )
    here = (F.col("length") == F.col("of")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("first") + F.col("count"))
    part = F.substring("ids", (F.col("from") * ID_BYTES + 1).cast("int"), (F.col("size") * ID_BYTES).cast("int"))
    # The plan's size depends on the capacity alone: a few placements per length.
    packed = ranked(short).join(F.broadcast(plan), here).select(
        *others,
        (F.col("start") + F.col("from")).alias("start"),
        F.col("size").alias("length"),
        part.alias("ids"),
        (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"),
        "offset",
    )
    return full.unionByName(packed)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_OF_TEXT) -> DataFrame:
    """Tokenize whole texts of ``docs`` (doc_id, text) and pack all their tokens.

    Returns doc_id, doc_tokens, start, length, ids, sequence_id and offset, one row
    per piece. Null texts are empty and hold the end id alone; rows that repeat an
    id or have none are texts of their own; other columns are ignored.
    """
    pieces = token_pieces(docs, tokenizer_path, capacity, end_id)
    return pack(written(pieces.withColumn("row", F.monotonically_increasing_id()), "token-ids"), capacity)
