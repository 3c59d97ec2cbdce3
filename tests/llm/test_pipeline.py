"""Every stage of the corpus pipeline on small made-up documents with odd rows."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up(rows):
    return [(i, text, "en", source, len(text or "")) for i, text, source in rows]


def sentence(i: int) -> str:
    return " ".join(f"word{(i * 31 + k * k) % 997}" for k in range(40))


@pytest.fixture
def folder(spark, tmp_path):
    """Labels that call every third document bad."""
    labels = [(i, int(i % 3 > 0), 0) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def run(spark, stage, rows, folder):
    docs = spark.createDataFrame(made_up(rows), SCHEMA)
    out = stage(spark, docs, folder)
    if stage is not corpus_pipeline.pack_into_sequences:
        assert out.columns == docs.columns
    return out.collect()


def test_quality_stage_rejects_junk_and_keeps_clean_documents(spark, folder):
    good = "The committee met on Monday and agreed on a plan for the new library. It opens next year."
    rows = [(i, f"{good} Item {i}." if i % 3 else "|| >> click $$ %% || " * 5 + str(i), "web") for i in range(300)]
    kept = {r.doc_id for r in run(spark, corpus_pipeline.keep_good_documents, rows, folder)}
    assert kept == {i for i in range(300) if i % 3}


def test_line_stage_removes_shared_lines_only(spark, folder):
    rows = [(i, f"{sentence(i)}\nShared footer line", "web") for i in range(12)] + [(None, None, None), (99, "", "web")]
    got = {r.doc_id: (r.text, r.n_chars) for r in run(spark, corpus_pipeline.drop_repeated_lines, rows, folder)}
    assert len(got) == 14 and all(got[i] == (sentence(i), len(sentence(i))) for i in range(12))


def test_near_duplicate_stage_keeps_one_of_each_group(spark, folder):
    rows = [(i, sentence(i % 5), "web") for i in range(15)]
    got = run(spark, corpus_pipeline.keep_one_of_near_duplicates, rows, folder)
    assert sorted((r.doc_id, r.text) for r in got) == [(i, sentence(i)) for i in range(5)]


def test_mixing_stage_repeats_documents_towards_the_targets(spark, folder):
    rows = [(i, sentence(i), "ab"[i % 2]) for i in range(200)]
    got = run(spark, corpus_pipeline.mix_to_target_weights, rows, folder)
    words = Counter(r.source for r in got for _ in r.text.split())
    assert max(Counter(r.doc_id for r in got).values()) <= 2
    assert words["a"] == pytest.approx(8000, rel=0.02) and words["b"] == pytest.approx(4000, rel=0.02)


def test_packing_stage_places_every_token_once(spark, folder):
    rows = [(i, sentence(i) * (1 + i % 40), "web") for i in range(60)] + [(60, None, None)]
    got = run(spark, corpus_pipeline.pack_into_sequences, rows, folder)
    assert {r.doc_id for r in got} == set(range(61))
    places = sorted((r.sequence_id, r.offset, r.length) for r in got)
    for (seq, offset, length), (next_seq, next_offset, _) in zip(places, places[1:], strict=False):
        assert offset + length <= 1024 and next_offset == (offset + length if next_seq == seq else 0)


def test_stages_accept_an_empty_table(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert run(spark, stage, [], folder) == []
