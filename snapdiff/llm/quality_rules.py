"""Rule-based filtering as a short-circuit cascade: each rule runs only on texts that passed all earlier rules.

Rules are ordered by rejections per second, measured on a sample. The order affects the runtime and which rule a
rejection is attributed to, but never whether a text is kept.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from time import perf_counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.llm.batches import (
    with_batch_columns,
    estimate_row_bytes,
    unique_column_name,
)
from snapdiff.llm.measures import METRIC_NAMES, TextMetrics
from snapdiff.validation import check_option

SAMPLE_ROWS = 400
# Longer texts are excluded from the sample to bound its size. The rules still apply to them.
SAMPLE_TEXT_BYTES = 64 * 2**10


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextMetrics], np.ndarray]


TOO_SHORT = Rule("too_short", lambda metrics: metrics.n_words < 50)
REPETITIVE = Rule(
    "repetitive", lambda metrics: 100 * metrics.n_repeat_words > 50 * metrics.n_words
)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbols", lambda metrics: 100 * metrics.n_symbols > 10 * metrics.n_words),
    Rule(
        "capitals", lambda metrics: 100 * metrics.n_capitals > 30 * metrics.word_chars
    ),
    Rule(
        "repeated_lines",
        lambda metrics: 100 * metrics.n_dup_lines > 50 * metrics.n_lines,
    ),
    Rule(
        "word_length",
        lambda metrics: (metrics.word_chars < 2 * metrics.n_words)
        | (metrics.word_chars > 15 * metrics.n_words),
    ),
    Rule(
        "few_letters",
        lambda metrics: 100 * metrics.n_lettered_words < 60 * metrics.n_words,
    ),
    Rule("one_word", lambda metrics: 100 * metrics.n_top_word > 30 * metrics.n_words),
)


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its cost and rejection rate, measured on the sampled texts that reach it."""

    rule: Rule
    seconds_per_text: float
    rejected_share: float


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[CascadeStep]:
    """Order ``rules`` by rejections per unit cost, estimated on at most ``sample_rows`` texts.

    Each step greedily picks the best rule on the remaining texts, so a rule gets no credit for earlier rejections.
    Metrics already computed for earlier rules or ``report`` add no cost. With no texts, the input order is preserved.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = (
        docs.select(F.col("text").cast("string"))
        .sample(fraction, seed=0)
        .filter(estimate_row_bytes() <= SAMPLE_TEXT_BYTES)
    )
    metrics = _compute_metrics(
        sample.limit(sample_rows).toArrow()["text"].combine_chunks(), report
    )

    steps, pending_rules = [], list(rules)
    while pending_rules and len(metrics):
        candidates = [_profile_rule(rule, metrics) for rule in pending_rules]
        # Add a pseudocount of 0.5 rejections so that rules that reject nothing in the sample are ordered by cost.
        best_step = max(
            candidates,
            key=lambda step: (step.rejected_share + 0.5 / len(metrics))
            / step.seconds_per_text,
        )
        steps.append(best_step)
        pending_rules.remove(best_step.rule)
        metrics = metrics.only(~best_step.rule.rejects(metrics))
    return steps + [CascadeStep(rule, np.nan, np.nan) for rule in pending_rules]


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, report: Sequence[str] = ()
) -> DataFrame:
    """Add a ``kept`` flag and ``rejected_by``, the first rule in the planned cascade to reject the text, or null.

    The ``TextMetrics`` named in ``report`` are added as columns for every row. Null text is treated as empty, which the
    default rules reject as too short.
    """
    for name in report:
        check_option("measure", name, METRIC_NAMES)
    ordered_rules = [step.rule for step in plan_cascade(docs, rules, report)]

    def evaluate_batch(texts: pa.Array) -> dict:
        metrics = _compute_metrics(texts, report)
        report_columns = {name: getattr(metrics, name) for name in report}
        remaining_indices = np.arange(len(texts))
        rejected_by = np.full(len(texts), None)
        for rule in ordered_rules:
            if len(remaining_indices) and (rejected := rule.rejects(metrics)).any():
                rejected_by[remaining_indices[rejected]] = rule.name
                remaining_indices, metrics = remaining_indices[~rejected], metrics.only(
                    ~rejected
                )
        return {
            **report_columns,
            "rejected_by": rejected_by,
            "kept": np.equal(rejected_by, None),
        }

    return with_batch_columns(
        docs,
        evaluate_batch,
        "".join(f"{name} BIGINT, " for name in report)
        + "rejected_by STRING, kept BOOLEAN",
    )


def drop_rejected(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows of ``docs`` that pass every rule, unchanged."""
    row_col = unique_column_name(docs, "__row")
    return (
        apply_rules(docs.select("text", F.struct("*").alias(row_col)), rules)
        .filter("kept")
        .select(f"{row_col}.*")
    )


def _compute_metrics(texts: pa.Array, metric_names: Sequence[str]) -> TextMetrics:
    metrics = TextMetrics(texts)
    for name in metric_names:
        getattr(metrics, name)
    return metrics


def _profile_rule(rule: Rule, metrics: TextMetrics) -> CascadeStep:
    metrics_copy = metrics.only(np.ones(len(metrics), bool))
    start = perf_counter()
    rejected = rule.rejects(metrics_copy)
    return CascadeStep(
        rule, max(perf_counter() - start, 1e-9) / len(metrics), float(rejected.mean())
    )
