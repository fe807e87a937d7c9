"""Tests for the corpus pipeline. The injected documents are synthetic."""

import pytest

import corpus_pipeline
from stakesignal.llm.corpus import DOCUMENT_COLUMNS
from stakesignal.operators import joins
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, read_rows

STAGES = dict(corpus_pipeline.STAGES)


def test_drops_duplicate_toxic_and_contaminated_documents_and_keeps_original(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.01"
    sample = read_rows(str(data_dir), "documents")
    benchmark_text = read_rows(str(data_dir), "benchmark")[0]["text"]
    original = generate_text(1, 3000)
    injected_texts = {
        5000: original,
        5001: original.replace(" ", "\t ", 9),
        5002: f"{original} more",
        5003: f"{generate_text(2, 80)} you stupid idiot, worthless moron {generate_text(3, 80)}",
        5004: f"{generate_text(4, 80)} {benchmark_text} {generate_text(5, 80)}",
    }
    rows = [tuple(row.values()) for row in sample]
    rows += [
        (doc_id, text, "en", "planted", len(text))
        for doc_id, text in injected_texts.items()
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels.parquet", "benchmark.parquet"):
        (tmp_path / name).symlink_to(data_dir / name)

    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert mix.columns == [*DOCUMENT_COLUMNS, "epoch"]
    expected = [
        (5000, original, "en", "planted", len(original), epoch) for epoch in (0, 1)
    ]
    assert_same_rows(mix.filter("source = 'planted'"), expected)
    assert mix.select("doc_id").distinct().count() >= 0.7 * len(sample)


@pytest.mark.parametrize(
    ("name", "gone"),
    [
        ("toxicity", []),
        ("exact_dedup", [1, 4, 6]),
        ("simhash_near_dedup", [1, 2, 4, 6]),
        ("decontamination", []),
        ("source_mixing", []),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input_without_broadcasts(
    spark, data_root, monkeypatch, name, gone
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    docs = documents(spark, EDGE_CASE_ROWS)
    data_dir = str(data_root / "sf0.001")
    result = STAGES[name](spark, docs, data_dir)
    if name == "source_mixing":
        result = result.filter("epoch = 0").drop("epoch")
    assert result.columns == list(DOCUMENT_COLUMNS)
    assert_same_rows(
        result.select("doc_id", "text"),
        [row for i, row in enumerate(EDGE_CASE_ROWS) if i not in gone],
    )
    assert STAGES[name](spark, docs.limit(0), data_dir).count() == 0
