"""Tests that each pipeline stage is applied and clean documents pass through unchanged. All texts are synthetic."""

import pytest

from corpus_pipeline import STAGES, run_pipeline
from tests.awkward_data import write_rows
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    apply_random_edits,
    make_edge_case_documents_df,
    generate_text,
    add_conflicting_columns,
)

BENCHMARK_QUESTION = generate_text(30, "question")
CLEAN_TEXTS = [generate_text(120, seed) for seed in range(4)]
TEXTS = [
    *CLEAN_TEXTS,
    "too short",
    CLEAN_TEXTS[0].upper(),
    CLEAN_TEXTS[0],
    apply_random_edits(CLEAN_TEXTS[1], 1, seed=1),
    f"{generate_text(100, 'cheat')} {BENCHMARK_QUESTION}",
    f"{generate_text(100, 'letter')} Write to nobody@example.com",
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [(doc_id, text, "xx", "web", len(text)) for doc_id, text in enumerate(TEXTS)]
    write_rows(corpus_dir / "documents.parquet", DOCUMENT_SCHEMA, rows)
    write_rows(
        corpus_dir / "benchmark.parquet",
        "item_id BIGINT, text STRING",
        [(1, BENCHMARK_QUESTION)],
    )
    return str(corpus_dir)


def test_output_contains_only_clean_and_masked_documents(spark, data_dir):
    masked = TEXTS[-1].replace("nobody@example.com", "<EMAIL>")

    rows = run_pipeline(spark, data_dir).collect()

    assert {row.doc_id: row.text for row in rows if row.copy == 0} == dict(
        enumerate(CLEAN_TEXTS)
    ) | {len(TEXTS) - 1: masked}
    assert all(row.n_chars == len(row.text) and row.copy in (0, 1) for row in rows)


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_preserves_columns_and_handles_edge_cases_and_empty_input(
    spark, data_dir, name, stage
):
    docs = add_conflicting_columns(make_edge_case_documents_df(spark))
    passthrough_columns = [
        column
        for column in docs.columns[5:]
        if (name, column) != ("source_mixing", "copy")
    ]

    result = stage(spark, docs, data_dir)

    assert result.columns == docs.columns
    assert {
        row[column] for row in result.collect() for column in passthrough_columns
    } == {"mine"}
    assert stage(spark, docs.limit(0), data_dir).collect() == []
