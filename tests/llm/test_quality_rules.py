"""Tests for the quality rule cascade: exact metrics, short-circuit evaluation and cost-based rule ordering."""

import time

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from snapdiff.llm.measures import METRIC_NAMES, TextMetrics
from snapdiff.llm.quality_rules import (
    RULES,
    Rule,
    apply_rules,
    drop_rejected,
    plan_cascade,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_text,
    words,
)

# One text per rule, rejected by that rule only.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(49, 1),
    "repetitive": f"{generate_text(30, 2)} {generate_text(30, 2)}",
    "symbols": generate_text(80, 3).replace(".", "#"),
    "capitals": generate_text(80, 4).upper(),
    "repeated_lines": "".join(
        f"{generate_text(8, line)}\nHome\nBack\n" for line in range(10)
    ),
    "word_length": " ".join(word * 9 for word in words(80, 5)),
    "few_letters": " ".join(f"{word} {i}" for i, word in enumerate(words(80, 6))),
    "one_word": " buy ".join(f"item{i}" for i in range(60)),
}


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab É#\n\r\x00\x85", max_size=40), max_size=6))
@example(EDGE_CASE_TEXTS)
def test_metrics_are_exact_for_full_batch_and_subset(texts):
    metrics = TextMetrics(pa.array(texts, pa.string()))
    mask = np.arange(len(texts)) % 2 == 0
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    actual = zip(*(getattr(metrics, name) for name in names))

    assert list(actual) == [brute_force.compute_quality_metrics(text) for text in texts]
    subset = metrics.only(mask)
    assert all(
        getattr(subset, name).tolist() == getattr(metrics, name)[mask].tolist()
        for name in METRIC_NAMES
    )


def test_each_rule_rejects_its_violation_and_keeps_clean_text(spark):
    docs = make_documents_df(
        spark,
        [
            *LOW_QUALITY_TEXTS.values(),
            generate_text(50, 7),
            generate_text(20_000, 8),
            None,
        ],
    )

    assert list(LOW_QUALITY_TEXTS) == [rule.name for rule in RULES]
    assert collect_sorted(apply_rules(docs), "rejected_by") == [
        *LOW_QUALITY_TEXTS,
        None,
        None,
        "too_short",
    ]
    assert collect_sorted(drop_rejected(docs), "doc_id") == [
        len(LOW_QUALITY_TEXTS),
        len(LOW_QUALITY_TEXTS) + 1,
    ]


def test_rules_are_ordered_by_marginal_rejections_per_unit_cost(spark):
    def make_rule(name: str, delay_seconds: float, min_words: int) -> Rule:
        return Rule(
            name,
            lambda metrics: time.sleep(delay_seconds) or metrics.n_words < min_words,
        )

    rules = [
        make_rule("costly", 0.2, 80),
        make_rule("overlapping", 0.02, 20),
        make_rule("cheap", 0.01, 50),
    ]

    steps = plan_cascade(
        make_documents_df(spark, ["word " * count for count in range(100)]), rules
    )

    assert [step.rule.name for step in steps] == ["cheap", "costly", "overlapping"]
    assert [step.rejected_share for step in steps] == [0.5, 0.6, 0]


def test_later_rules_skip_already_rejected_rows(spark):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(metrics: TextMetrics) -> np.ndarray:
        rows_evaluated.add(len(metrics) if TaskContext.get() else 0)
        time.sleep(0.05)
        return np.zeros(len(metrics), bool)

    docs = make_documents_df(spark, ["short"] * 90 + [generate_text(60, 1)] * 10)

    assert (
        len(drop_rejected(docs, [Rule("counting", count_rows), RULES[0]]).collect())
        == rows_evaluated.value
        == 10
    )
