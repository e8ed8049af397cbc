"""Tests that source targets are proportional to the weights up to each source's cap, and that sampling meets them."""

from collections import Counter

import pytest

from snapdiff.llm import mixing
from snapdiff.llm.mixing import mix_sources, plan_mixture
from snapdiff.operators import skew
from snapdiff.sources.literals import create_literal_df
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted
from tests.support import to_multiset, physical_plan, settings


def make_corpus_df(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return create_literal_df(
        spark, rows_with_ids, "doc_id BIGINT, source STRING, text STRING"
    )


@pytest.mark.parametrize("many_sources", [False, True])
def test_redistributes_excess_from_capped_sources(spark, monkeypatch, many_sources):
    if many_sources:
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 3)
        monkeypatch.setattr(mixing, "ROWS_PER_SALT", 5)
    source_names = ["b", "B", "", "\uff5e", "\U0001f600", None, "a10", "a9"]
    rows = [(name, "w " * 3**i * 20) for i, name in enumerate(source_names)] + [
        ("odd", text) for text in EDGE_CASE_TEXTS
    ]
    rows += [("silent", None)]
    sizes = Counter()
    for source, text in rows:
        sizes[source] += len(brute_force.tokenize(text))
    targets = brute_force.compute_mixing_targets(sizes, (3, 1, 2), 1.5, 2)

    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": str(not many_sources)}
    ):
        plan = collect_sorted(
            plan_mixture(make_corpus_df(spark, rows), (3, 1, 2), 1.5, 2),
            "size",
            "source_size",
            "target",
        )

    assert plan == [
        pytest.approx((len(brute_force.tokenize(text)), sizes[name], targets[name]))
        for name, text in rows
    ]


def test_copy_count_is_stochastic_rounding_of_sampling_rate(spark):
    docs = make_corpus_df(
        spark,
        [
            (source, "two words")
            for source in ("up", None, "unnamed")
            for _ in range(2000)
        ],
    )
    weights = {"up": 2.25, None: 0.75}

    mixed_df = mix_sources(docs, weights)

    counts = to_multiset(mixed_df.select("source", "copy"))
    assert counts.keys() == {("up", 0), ("up", 1), ("up", 2), (None, 0)}
    assert counts["up", 0] == counts["up", 1] == 2000
    assert (counts["up", 2], counts[None, 0]) == pytest.approx((500, 1500), abs=70)
    assert (
        to_multiset(mix_sources(docs.repartition(5), weights))
        == to_multiset(mixed_df)
        != to_multiset(mix_sources(docs, weights, seed=1))
    )


def test_plan_has_no_python_udfs_or_document_shuffle(spark, data_root):
    plan = physical_plan(
        mix_sources(
            spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet")), [1]
        )
    )

    assert not [
        node for node in ("Python", "Arrow", "hashpartitioning") if node in plan
    ]


@pytest.mark.parametrize("weights", [[], [1, -1], {}])
def test_rejects_empty_or_negative_weights(spark, weights):
    with pytest.raises(ValueError, match="weight"):
        plan_mixture(make_corpus_df(spark, []), weights)
