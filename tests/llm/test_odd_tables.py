"""Tests that every operator handles empty tables, nulls, duplicate rows and column name collisions."""

import pytest
from pyspark.sql import functions as F

from snapdiff.llm.decontamination import find_contamination
from snapdiff.llm.jaccard_join import near_duplicate_classes
from snapdiff.llm.language import train_language_model
from snapdiff.llm.mixing import plan_mixture
from snapdiff.llm.personal_data import find_personal_data
from snapdiff.llm.quality_classifier import train_quality_model
from snapdiff.llm.quality_rules import apply_rules
from snapdiff.llm.queries import URL_RULES
from snapdiff.llm.suffix_tree import train_suffix_tree
from snapdiff.llm.toxicity import train_toxicity_model
from snapdiff.llm.url_filter import classify_urls
from snapdiff.sources.literals import create_literal_df
from tests.llm.support import make_edge_case_documents_df, add_conflicting_columns

OPERATORS = {
    "toxicity": lambda docs: train_toxicity_model(
        docs, docs.withColumn("label", F.col("doc_id") % 2)
    ).score(docs),
    "decontamination": lambda docs: find_contamination(
        docs, docs.filter("doc_id = 6").withColumn("item_id", F.lit(1))
    ),
    "suffix tree": lambda docs: train_suffix_tree(docs, max_depth=1).score(docs),
    "personal data": find_personal_data,
    "quality rules": lambda docs: apply_rules(docs, report=["n_words"]).drop(
        "rejected_by"
    ),
    "mixing": lambda docs: plan_mixture(docs, [1, 2]),
    "near duplicates": near_duplicate_classes,
    "language": lambda docs: train_language_model(docs).predict(docs),
    "quality classifier": lambda docs: train_quality_model(
        docs.filter("doc_id < 6"), docs
    ).score(docs),
    "url filter": lambda docs: classify_urls(
        docs.withColumn("url", F.col("text")),
        create_literal_df(
            docs.sparkSession, URL_RULES, "host STRING, path STRING, verdict STRING"
        ),
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_result_per_row_unaffected_by_conflicting_columns(spark, name):
    docs = make_edge_case_documents_df(spark)

    baseline_df = OPERATORS[name](docs)
    conflicting_df = OPERATORS[name](add_conflicting_columns(docs))

    rows = sorted(map(repr, baseline_df.collect()))
    assert len(rows) == docs.count()
    assert len({column.lower() for column in conflicting_df.columns}) == len(
        conflicting_df.columns
    )
    assert (
        sorted(map(repr, conflicting_df.select(baseline_df.columns).collect())) == rows
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert OPERATORS[name](make_edge_case_documents_df(spark).limit(0)).collect() == []
