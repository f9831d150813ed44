"""Per-stage tests on edge-case input, and end-to-end pipeline tests on empty and synthetic input."""

import pytest

import corpus_pipeline
from petrilab.sources.collection import DatasetCatalog
from tests.llm import corpora
from tests.llm.corpora import random_text


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_removes_text_and_preserves_input_columns(spark, awkward, name):
    docs = DatasetCatalog(spark, awkward).load("documents")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, awkward)
    assert result.dtypes == docs.dtypes
    rows = result.collect()
    assert {
        row[column]
        for row in rows
        for column in [*corpora.CONFLICTING_COLUMN_NAMES, "a.b"]
    } == {"mine"}
    assert set(range(20, 40)) <= {row.doc_id for row in rows}
    assert sum(len(x.text or "") for x in rows) < sum(
        len(x.text or "") for x in docs.collect()
    )


def test_pipeline_handles_empty_tables(spark, empty):
    result = corpus_pipeline.run(spark, empty)
    assert "sequence_id" in result.columns and result.isEmpty()


def test_pipeline_filters_injected_defects_and_packs_clean_documents(spark, tmp_path):
    texts = {i: f"{random_text(i, 150)}\n{random_text(-i, 60)}" for i in range(1, 41)}
    # Synthetic text, deliberately corrupted for this test.
    texts |= {i: random_text(i, 150).replace(" ", "$$$ ") for i in range(50, 56)}
    texts |= {
        56: random_text(56, 300).replace(" ", "$$$ "),
        60: random_text("long", 3000),
        61: random_text("long", 3000) + " more",
        62: f"{random_text(62, 90)} {random_text('item', 25)}",
        63: f"{random_text(63, 10)}\n{texts[1]}",
    }
    tables = {
        "documents": [
            {"doc_id": doc_id, "text": text} for doc_id, text in texts.items()
        ],
        "labels": [
            {"doc_id": i, "quality": int(i < 50), "toxic": 0} for i in range(15, 56)
        ],
        "benchmark": [{"item_id": 0, "text": random_text("item", 25)}],
    }
    pieces = corpus_pipeline.run(spark, corpora.write(tables, tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} == {*range(1, 41), 60, 63}
    assert sum(piece.length for piece in pieces if piece.doc_id == 63) < 60
