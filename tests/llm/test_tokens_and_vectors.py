"""Token links, unpadded packing and whitening, each against a plain Python version over small odd rows.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from langsieve.llm import shortest_pack, token_links, whitening

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD = [
    None, "", " ", "\n", "a", "A  b\tc\n", "it's '90s ''s --'s 5's O'Neil", "x" * 5_000, "İstanbul'da ığdır", "é ë.",
    "a\r\n b\r  c;\r", "tab\t\tand\xa0hard\xa0 space \x1c end \x85x", "snow ☃ 漢字かな 🙂🙂 Привет", "nul \x00\x01. end", "▁ kept? ▁▁",
    "<|endoftext|> and <|startoftext|>x <s></s>", "ŉ ª² ½ 12345", "a" + " " * 700 + "b", "\n\n\n  indented\n", "“quoted”. (well)…",
]


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("aeinrst", k=rng.randint(1, 9))) for _ in range(300)]
    made = [" ".join(rng.choices(words, k=rng.choice([1, 5, 40, 300, 900]))) for _ in range(60)]
    rows = [(i, text, 7, 1) for i, text in enumerate([*ODD, *made])] + [(3, made[0], 7, 1), (None, "no id", None, None), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, length int, row int").repartition(3).cache()


def test_linked_tokens(spark, texts, monkeypatch):
    a, b = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    alphabet = {chr(c): c for c in letters} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in letters)}

    def pieces(text):
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        cut_a = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids_a]
        cut_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        whole = f" {text}".encode()
        return (ids_a, ids_b, cut_a, cut_b) if text and b"".join(cut_a) == whole == b"".join(cut_b) else ([], [], [], [])

    rows, counts, expected = texts.collect(), Counter(), []
    for row in rows:
        ids_a, ids_b, cut_a, cut_b = pieces(row.text)
        ends_a, ends_b = np.cumsum([len(t) for t in cut_a], dtype=int).tolist(), np.cumsum([len(t) for t in cut_b], dtype=int).tolist()
        links = [(i, j) for i, end in zip(ids_a, ends_a) for j, other in zip(ids_b, ends_b) if end == other] if len(ids_a) < 999 else [
            (i, dict(zip(ends_b, ids_b))[end]) for i, end in zip(ids_a, ends_a) if end in set(ends_b)]
        groups, start = [], 0
        for end in sorted({*ends_a} & {*ends_b}):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if start < e <= end) for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))))
            start = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        counts.update(links)
        expected.append((row.doc_id, len(ids_a), len(ids_b), len(groups), digest, links))
    best = defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    expected = Counter(
        (*first, len(links), sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links)) for *first, links in expected
    )
    columns = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "n_links", "n_best", "count_sum"]
    assert Counter(map(tuple, token_links.align_tokenizers(texts, TOKENIZERS).select(columns).collect())) == expected
    assert token_links.align_tokenizers(texts.limit(0), TOKENIZERS).count() == 0

    linker, several = token_links.TokenLinker(TOKENIZERS), [row.text for row in rows]
    whole = linker.documents(several)
    monkeypatch.setattr(token_links, "BLOCK_BYTES", 50)
    for one, other in zip(whole, linker.documents(several), strict=True):
        assert np.array_equal(one, other)


def test_links_by_bytes_and_groups():
    links = token_links.link_tokens(np.array([1, 4, 6]), np.array([2, 4, 5, 6]))
    assert [x.tolist() for x in links.overlaps] == [[0, 1, 1, 2, 2], [0, 0, 1, 2, 3], [1, 1, 2, 1, 1]]
    assert [x.tolist() for x in links.shared_groups] == [[0, 0, 1, 1, 2, 2], [0, 1, 0, 1, 2, 3], [1] * 6]


def test_row_products_equal_dense_ones():
    rng = np.random.default_rng(1)
    left, right = rng.integers(0, 2, (7, 5)), rng.integers(0, 2, (5, 6))
    rows = [token_links.Rows(np.append(0, np.cumsum(m.sum(axis=1))), np.nonzero(m)[1]) for m in (left, right)]
    dense = np.zeros((7, 6), int)
    row, column, value = token_links.row_products(*rows, 6)
    dense[row, column] = value
    assert (dense == left @ right).all()


@pytest.mark.parametrize("capacity", [16, 2048])
def test_unpadded_packing(texts, capacity):
    tokenizer = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json")
    rows = texts.collect()
    expected = Counter((r.doc_id, *tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1) for r in rows)
    packed = shortest_pack.pack_documents(texts, f"{TOKENIZERS}/word_bpe_49k.json", capacity).collect()

    # Pieces of one text are told apart from those of a text with the same id by their number of tokens.
    found, sequences = defaultdict(list), defaultdict(list)
    for p in packed:
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length > 0
        found[p.doc_id, p.doc_tokens].append((p.start, ids.tolist()))
        sequences[p.sequence_id].append((p.offset, p.length))
    back = Counter()
    for (doc_id, _), pieces in found.items():
        starts = sorted({start for start, _ in pieces})
        copies = sum(start == 0 for start, _ in pieces)
        if copies == 1:
            ids = []
            for start, piece in sorted(pieces):
                assert start == len(ids)
                ids += piece
            back[doc_id, *ids] += 1
        else:
            assert starts == [0]
            back.update((doc_id, *ids) for _, ids in pieces)
    assert back == expected

    short = Counter()
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end == capacity or (end < capacity and end & (end - 1) == 0)
        short[end] += end < capacity
    assert max(short.values()) <= 1


def test_words_apart_have_the_ids_of_whole_texts():
    """Random signs and letters, also letters whose small form is far from the other Latin ones."""
    rng = np.random.default_rng(5)
    signs = ["a", "B", "é", "Ä", "ß", "Ⱥ", "Ⱦ", "'", "'", "-", "!", "7", " ", "\n", "\t", "\x0b", "<", "|", "don't", "中", "\0"]
    texts = ["", "'", "''a", *("".join(rng.choice(signs, n)) for n in rng.integers(0, 30, 2_000))]  # made up for this test
    encoder = shortest_pack.WordEncoder(f"{TOKENIZERS}/word_bpe_49k.json")
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [found.ids for found in whole]
    assert encoder.encode([]) == []


def test_packing_ranks_hot_lengths_in_slices(spark):
    rows = spark.range(1000).select(F.col("id").alias("row"), F.when(F.col("id") % 3 > 0, 5).otherwise(F.col("id") % 7).alias("length"))
    ranks = defaultdict(set)
    for r in shortest_pack.ranked(rows, rows_per_slice=50).collect():
        ranks[r.length].add(r["rank"])
    assert sum(map(len, ranks.values())) == 1000 and all(found == set(range(len(found))) for found in ranks.values())


def test_packing_nothing(spark):
    none = spark.createDataFrame([], "doc_id string, text string")
    assert shortest_pack.pack_documents(none, f"{TOKENIZERS}/word_bpe_49k.json").count() == 0
    assert shortest_pack.plan_packs(np.zeros(9, np.int64), 8) == []


def test_plan_cuts_few_texts():
    lengths = np.random.default_rng(2).lognormal(5.5, 1, 20_000).astype(int) % 2047 + 1
    plan = shortest_pack.plan_packs(np.bincount(lengths, minlength=2049))
    assert sum(p.count for p in plan) - len(lengths) < 0.3 * lengths.sum() / 2048


def test_whitening(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)) + 3).tolist()
    rows = [(i, v, -1) for i, v in enumerate([*vectors, *vectors[:50]])]
    odd = [None, [], [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    table = spark.createDataFrame(rows + [(1000 + i, v, -1) for i, v in enumerate(odd)] + [(None, vectors[0], None)], "vec_id long, embedding array<float>, n int")
    found = whitening.whiten(table, components=4).collect()
    assert len(found) == 251 * 4 and {r.n for r in found} == {200}

    x = np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(np.int64) + 1_000_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 200)
    sums = x.sum(axis=0)
    for r in found:
        at = 0 if r.vec_id is None else r.vec_id % 200
        axis = -r.component
        assert int(r.deviation) == sum((200 * int(v) - int(s)) ** 2 for v, s in zip(x[at], sums))
        assert abs(r.whitened) == pytest.approx(abs(centred[at] @ directions[:, axis]) / values[axis] ** 0.5, abs=1e-8)
        assert r.explained == pytest.approx(values[axis] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_whitening_keeps_exact_sums_of_large_entries(spark):
    rng = np.random.default_rng(8)
    x = rng.integers(-(2**40), 2**40, (30, 3))
    distinct = spark.createDataFrame([(row,) for row in x.tolist()], "x array<long>")
    centre = [int(s) // 30 for s in x.sum(axis=0)]
    expected = {
        (i, j): sum(int(r[i] - centre[i] + (r[j] - centre[j]) * (i != j)) ** 2 for r in x) for i in range(3) for j in range(i, 3)
    }
    assert whitening.squares(distinct, np.array(centre)) == expected


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    alone = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect()
    assert [(r.component, r.n, r.deviation, r.whitened) for r in alone] == [(1, 1, 0, None), (2, 1, 0, None)] * 2
    line = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 4.0])], schema)).collect()
    assert [r.whitened is None for r in line] == [False, True] * 2
    with pytest.raises(ValueError, match="equally wide"):
        whitening.whiten(spark.createDataFrame([(1, [1.0]), (2, [2.0, 4.0])], schema))
