"""Pack token sequences into as few fixed-length training sequences as possible.

Only the histogram of piece lengths matters for how well pieces can be packed,
and it has at most ``capacity`` entries however large the corpus is. The
configuration linear program over it (cover every length with fillings of one
sequence, using as few sequences as possible) is solved by multiplicative
weights: each length carries a price, a knapsack over the capacity finds the
dearest filling, and prices of what has been covered fall. Rounded down, the
fillings serve nearly all pieces, and the rest is packed greedily over the
remaining histogram. Spark then numbers the pieces of every length and looks
up their place in the plan, so pieces never meet in one task.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from langsieve.session import written

CAPACITY = 1024
END_OF_TEXT = 2
SALTS = 64
LENGTH_POWER = 1.1  # long pieces are harder to place, so they start out dearer than their size


class BytePairEncoder:
    """Token ids of ``byte_bpe_50k.json``.

    The same vocabulary exists as a rank file for a library that encodes several
    times faster. It takes the usual texts; texts with rare characters, whose
    classes the two libraries may see differently, or with runs too long for it
    go to the tokenizer file itself.
    """

    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    RARE = re.compile(r"[^\x00-\x7E\xA1-\u024F\u2010-\u2027]")
    BLOCK = 1000

    def __init__(self, folder: str) -> None:
        import base64

        import tiktoken
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding("byte_bpe_50k", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))

    def is_unusual(self, text: str) -> bool:
        """Whether a text has rare characters, the special token, or a block without or full of spaces."""
        blocks = (text[i : i + self.BLOCK] for i in range(0, len(text) - self.BLOCK + 1, self.BLOCK))
        return (
            any(" " not in block or block.isspace() for block in blocks)
            or "<|endoftext|>" in text
            or self.RARE.search(text) is not None
        )

    def encode(self, text: str) -> list[int]:
        if self.is_unusual(text):
            return self.exact.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


def token_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize whole texts and cut those longer than ``capacity``.

    Each text ends with one end-of-text id; null counts as empty. All pieces of a
    long document are full but the first. Returns doc_id, piece, start, length and
    the CRC-32 of the piece's ids as little-endian 32-bit numbers.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length int, ids_crc32 long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(tokenizer_dir)
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column("text")):
                ids = np.array([*encoder.encode(text.as_py() or ""), END_OF_TEXT], "<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity)
                    rows.append((i, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            at, *columns = (np.array(c, np.int64) for c in zip(*rows, strict=True))
            types = [pa.int32(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(at)), *(pa.array(c).cast(t) for c, t in zip(columns, types, strict=True))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def dearest_filling(prices: np.ndarray, capacity: int) -> np.ndarray:
    """How often to take each length so that one sequence is worth most (unbounded knapsack).

    ``prices[l]`` is the price of length ``l``; returns counts in the same layout.
    """
    best = np.zeros(capacity + 1)
    choice = np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        values = prices[1 : room + 1] + best[room - 1 :: -1]
        pick = int(values.argmax())
        best[room], choice[room] = (values[pick], pick + 1) if values[pick] > best[room - 1] else (best[room - 1], 0)
    counts, room = np.zeros(capacity + 1, np.int64), capacity
    while room > 0:
        counts[choice[room]] += 1
        room -= max(1, int(choice[room]))
    counts[0] = 0
    return counts


def solve_configurations(histogram: np.ndarray, capacity: int, rounds: int = 600, step: float = 0.5) -> list[tuple[np.ndarray, float]]:
    """Approximate solution of the configuration program: (filling, how many sequences).

    ``histogram[l]`` pieces have length ``l``. Each round adds the dearest filling
    in an amount that covers at most the share ``step`` of what any length still
    lacks, which lowers the prices of the covered lengths exponentially.
    """
    demand = histogram.astype(float)
    base = (np.arange(capacity + 1) / capacity) ** LENGTH_POWER
    covered = np.zeros(capacity + 1)
    fillings: dict[bytes, tuple[np.ndarray, list[float]]] = {}
    for _ in range(rounds):
        left = np.where(demand > 0, 1 - covered / np.maximum(demand, 1), 0)
        if not (left > 1e-9).any():
            break
        filling = dearest_filling(np.where(left > 1e-9, base * np.exp(step * left), 0), capacity)
        used = filling > 0
        amount = max(1.0, step * float(np.min((demand * left)[used] / filling[used])))
        covered += amount * filling
        fillings.setdefault(filling.tobytes(), (filling, []))[1].append(amount)
    return [(filling, sum(amounts)) for filling, amounts in fillings.values()]


def pack_histogram(histogram: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """A whole plan for a length histogram: (filling, number of sequences) serving every piece once."""
    left = histogram.astype(np.int64).copy()
    plan = []
    for filling, amount in solve_configurations(left, capacity):
        used = filling > 0
        times = min(int(amount), int(np.min(left[used] // filling[used])))
        if times > 0:
            plan.append((filling, times))
            left -= times * filling
    while left.any():  # best fit: the longest piece, then whatever fills the gap best
        filling, room = np.zeros_like(left), capacity
        while room > 0:
            fits = np.flatnonzero((left - filling)[: room + 1] > 0)
            if not len(fits):
                break
            longest = int(fits[-1])
            n = min(int(left[longest] - filling[longest]), room // longest)
            filling[longest] += n
            room -= n * longest
        used = filling > 0
        times = int(np.min(left[used] // filling[used]))
        plan.append((filling, times))
        left -= times * filling
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every row of ``pieces`` (doc_id, piece, length, ...) a sequence_id and an offset.

    Sequences are filled without gaps from offset 0 and never exceed
    ``capacity``. Repeated rows are packed as pieces of their own.
    """
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)).cast("int")
    salted = pieces.withColumn("salt", salt)
    counts = salted.groupBy("length", "salt").agg(F.count(F.lit(1)).alias("n"))
    by_slice = counts.toPandas().sort_values(["length", "salt"])  # at most capacity x SALTS rows
    histogram = np.zeros(capacity + 1, np.int64)
    np.add.at(histogram, by_slice["length"].to_numpy(np.int64), by_slice["n"].to_numpy(np.int64))

    first_of_slice = np.zeros((capacity + 1, SALTS), np.int64)
    first_of_slice[by_slice["length"], by_slice["salt"]] = by_slice.groupby("length")["n"].cumsum() - by_slice["n"]

    # Per length, the plan's stretches of ranks: (first rank, first sequence, pieces per sequence, offset).
    stretches: dict[int, list[tuple[int, int, int, int]]] = {}
    served, sequence = np.zeros(capacity + 1, np.int64), 0
    for filling, times in pack_histogram(histogram, capacity):
        offset = 0
        for length in np.flatnonzero(filling)[::-1].tolist():
            each = int(filling[length])
            stretches.setdefault(length, []).append((int(served[length]), sequence, each, offset))
            served[length] += times * each
            offset += each * length
        sequence += times
    table = {length: np.array(rows, np.int64) for length, rows in stretches.items()}

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, salts: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        length, out = lengths.to_numpy(np.int64), np.zeros((len(lengths), 2), np.int64)
        rank = first_of_slice[length, salts.to_numpy(np.int64)] + ranks.to_numpy(np.int64) - 1
        for one in np.unique(length):
            here, rows = np.flatnonzero(length == one), table[int(one)]
            stretch = rows[np.searchsorted(rows[:, 0], rank[here], "right") - 1]
            within = rank[here] - stretch[:, 0]
            out[here, 0] = stretch[:, 1] + within // stretch[:, 2]
            out[here, 1] = stretch[:, 3] + within % stretch[:, 2] * one
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    numbered = salted.withColumn(
        "rank", F.row_number().over(Window.partitionBy("length", "salt").orderBy(*[c for c in pieces.columns]))
    )
    return numbered.withColumn("placed", place("length", "salt", "rank")).select(*pieces.columns, "placed.*")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize, cut and pack ``docs`` (doc_id, text); see :func:`token_pieces` and :func:`pack`."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(written(token_pieces(docs, folder, capacity), "token-pieces"), capacity)
