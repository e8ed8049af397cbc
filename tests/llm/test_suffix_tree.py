"""Tests that the distributed suffix tree matches an in-memory reference and yields normalized probabilities."""

import math
import random
from unittest.mock import Mock

import pytest

from snapdiff.llm import suffix_tree
from snapdiff.llm.suffix_tree import SuffixTree, train_suffix_tree
from snapdiff.operators import skew
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, collect_sorted
from tests.support import to_multiset


def generate_context_dependent_text(num_tokens: int, seed: int) -> str:
    """Generate random tokens in which ``a b`` is always followed by ``c``."""
    rng, tokens = random.Random(seed), []
    while len(tokens) < num_tokens:
        follows_ab = tokens[-2:] == ["a", "b"]
        tokens.append(
            "C"
            if follows_ab
            else rng.choice(["a", "b", "d", f"rare{rng.randrange(300)}"])
        )
    return " ".join(tokens)


TRAINING_TEXTS = [generate_context_dependent_text(150, seed) for seed in range(20)]


@pytest.mark.parametrize("frequent_share", [suffix_tree.FREQUENT_SHARE, 0.01, 2])
def test_scores_match_reference_tree(spark, monkeypatch, frequent_share):
    monkeypatch.setattr(suffix_tree, "FREQUENT_SHARE", frequent_share)
    training_texts = TRAINING_TEXTS + EDGE_CASE_TEXTS * 2
    texts = [
        generate_context_dependent_text(200, 99),
        "never seen",
        *TRAINING_TEXTS[:3],
        *EDGE_CASE_TEXTS,
    ]
    reference = brute_force.SuffixTree(training_texts)

    tree = train_suffix_tree(make_documents_df(spark, training_texts))
    rows = collect_sorted(
        tree.score(make_documents_df(spark, texts)),
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )

    assert rows == [
        pytest.approx(reference.scores(text), rel=1e-6, abs=1e-6) for text in texts
    ]
    assert (
        tree.nodes.filter("retained").count()
        == 1 + len(reference.retained)
        < tree.nodes.count()
    )


def test_context_is_evaluated_regardless_of_relative_frequency(spark):
    training_texts = ["ab " * 50_000] * 9 + ["p q r s", "t q r u"] * 4
    texts = ["p q r s", "p q r u", "ab q"]
    reference = brute_force.SuffixTree(training_texts, min_count=4)

    tree = train_suffix_tree(make_documents_df(spark, training_texts), min_count=4)
    rows = collect_sorted(
        tree.score(make_documents_df(spark, texts)),
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )

    assert ("p", "q", "r") in reference.retained
    assert rows == [
        pytest.approx(reference.scores(text), rel=1e-6, abs=1e-6) for text in texts
    ]


def test_saturated_filters_and_shuffle_joins_do_not_change_scores(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(suffix_tree, "MAX_FILTER_WORDS", 1)
    monkeypatch.setattr(suffix_tree, "FREQUENT_SHARE", 0.01)
    texts = [
        generate_context_dependent_text(200, 99),
        *TRAINING_TEXTS[:3],
        *EDGE_CASE_TEXTS,
    ]
    reference = brute_force.SuffixTree(TRAINING_TEXTS, min_count=3)

    tree = train_suffix_tree(make_documents_df(spark, TRAINING_TEXTS), min_count=3)
    rows = collect_sorted(
        tree.score(make_documents_df(spark, texts)),
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )

    assert rows == [
        pytest.approx(reference.scores(text), rel=1e-6, abs=1e-6) for text in texts
    ]
    assert tree.nodes.filter("retained").count() == 1 + len(reference.retained)


def test_large_corpus_is_shuffled_in_batches_with_same_scores(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "corpus_bytes", lambda docs: 2**28)
    monkeypatch.setattr(suffix_tree, "FREQUENT_SHARE", 0.01)
    monkeypatch.setattr(
        suffix_tree, "by_key", counting_spy := Mock(wraps=suffix_tree.by_key)
    )
    monkeypatch.setattr(
        suffix_tree, "round_trip", scoring_spy := Mock(wraps=suffix_tree.round_trip)
    )
    texts = [*TRAINING_TEXTS, *EDGE_CASE_TEXTS]
    reference = brute_force.SuffixTree(TRAINING_TEXTS, max_depth=2)

    tree = train_suffix_tree(make_documents_df(spark, TRAINING_TEXTS), max_depth=2)
    rows = collect_sorted(
        tree.score(make_documents_df(spark, texts)),
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )

    assert rows == [
        pytest.approx(reference.scores(text), rel=1e-6, abs=1e-6) for text in texts
    ]
    assert counting_spy.call_count > 3
    assert (
        max(call.args[0].count() for call in scoring_spy.call_args_list)
        < len(texts) / 2
    )

    scored_df = tree.score(
        make_documents_df(spark, ["a b", "a b", None], ids=[1, 1, None])
    )
    assert to_multiset(
        scored_df.select("doc_id", "n_tokens", "n_known")
    ) == to_multiset([(1, 3, 3), (1, 3, 3), (None, 1, 1)])


def test_retains_only_informative_contexts_and_probabilities_sum_to_one():
    reference = brute_force.SuffixTree(TRAINING_TEXTS)

    assert ("a", "b") in reference.retained
    assert ("d",) not in reference.retained
    for context in [(), *reference.retained]:
        probabilities = [
            reference.probability(token, context)
            for token in [*reference.counts[()], "unseen"]
        ]
        assert math.fsum(probabilities) == pytest.approx(1)


def test_tree_trained_on_empty_corpus_scores_every_row(spark):
    docs_df = make_documents_df(spark, ["a b", "a b", None], ids=[1, 1, None])

    scored_df = train_suffix_tree(docs_df.limit(0)).score(docs_df)

    assert collect_sorted(scored_df, "doc_id", "n_tokens", "n_known", "score") == [
        (1, 3, 0, 0),
        (1, 3, 0, 0),
        (None, 1, 0, 0),
    ]


def test_save_and_load_preserves_scores(spark, tmp_path):
    docs_df = make_documents_df(spark, TRAINING_TEXTS)
    path = str(tmp_path / "tree")
    tree = train_suffix_tree(docs_df, max_depth=1)

    tree.save(spark, path)

    assert collect_sorted(
        SuffixTree.load(spark, path).score(docs_df), "score"
    ) == collect_sorted(tree.score(docs_df), "score")
