"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapdiff.llm import jaccard_join
from snapdiff.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_classes,
    find_similar_pairs,
)
from snapdiff.llm.overlaps import find_component_roots, verify_pairs
from snapdiff.llm.signatures import Signatures, SimilarityConfig, shingle_sets
from snapdiff.operators import skew
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    collect_sorted,
    generate_text,
)
from tests.support import to_multiset

SMALL_TEXTS = st.lists(
    st.lists(st.sampled_from("abcdefAB"), max_size=14).map(" ".join),
    min_size=1,
    max_size=14,
)
SIMILARITIES = st.builds(
    SimilarityConfig, st.integers(1, 3), st.sampled_from([20, 50, 75, 90, 100])
)


def generate_near_duplicate_texts() -> list:
    """Generate near-duplicates straddling each size band boundary, a large cluster, a chain, a shared passage and edge cases."""
    texts = [
        apply_random_edits(generate_text(size, size), n % 5, size + n)
        for size in (9, 20, 36, 68, 132)
        for n in range(8)
    ]
    texts += [
        apply_random_edits(generate_text(120, "large"), n % 7, n) for n in range(90)
    ]
    chain = generate_text(400, "chain").split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        f"{generate_text(60, 'passage')} {generate_text(4 + n, n)}" for n in range(30)
    ]
    texts += EDGE_CASE_TEXTS * 2
    random.Random(1).shuffle(texts)
    return texts


@settings(deadline=None, max_examples=150)
@given(SMALL_TEXTS, SIMILARITIES)
def test_shingle_set_sizes_and_overlaps_match_brute_force(texts, similarity):
    left, right, intersection, union = verify_pairs(pa.array(texts), similarity)

    assert dict(zip(zip(left, right), zip(intersection, union))) == brute_force.links(
        texts, *vars(similarity).values()
    )
    sizes = shingle_sets(pa.array(texts), similarity)[1]
    assert sizes.tolist() == [
        len(brute_force.shingles(text, similarity.width)) for text in texts
    ]


@settings(deadline=None, max_examples=150)
@given(SMALL_TEXTS, SIMILARITIES, st.integers(0, 100))
def test_any_allocation_finds_all_smaller_similar_sets(texts, similarity, seed):
    texts = sorted(
        [*filter(None, texts), "z"],
        key=lambda text: len(brute_force.shingles(text, similarity.width)),
    )
    signatures = Signatures(pa.array(texts), similarity)
    allocation = signatures.allocate(
        *np.random.default_rng(seed).integers(0, 4, (2, len(signatures.subsets)))
    )

    def get_keys(mask: np.ndarray) -> tuple[set, set]:
        return set(signatures.subsets[mask]), set(
            signatures.deletions[mask[signatures.subset_of_deletion]]
        )

    for smaller, larger in brute_force.links(texts, *vars(similarity).values()):
        subsets, deletions = get_keys(
            (signatures.text_of_subset == smaller) & signatures.indexed
        )
        (exact_probes, _), (fuzzy_probes, deletion_probes) = (
            get_keys((signatures.text_of_subset == larger) & (allocation >= n))
            for n in (1, 2)
        )
        assert (
            exact_probes & subsets
            or fuzzy_probes & deletions
            or deletion_probes & subsets
        )


def test_allocation_prefers_short_posting_lists():
    signatures = Signatures(pa.array([generate_text(60, 1)]), SimilarityConfig())
    costs = np.where(np.arange(len(signatures.subsets)) % 3 == 0, 1000, 0)

    allocation = signatures.allocate(costs, costs)

    assert not allocation[costs > 0].any()
    assert allocation.sum() == 17


def test_long_chain_resolves_to_minimum_node_id():
    path = np.random.default_rng(0).permutation(5000) - 7

    nodes, roots = find_component_roots(path[1:], path[:-1])

    assert (len(nodes), set(roots)) == (5000, {-7})


@pytest.mark.parametrize("crowded", [False, True])
def test_components_match_brute_force(spark, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(
            jaccard_join, "BLOCK_BYTES", 8 * jaccard_join.MIN_TEXT_BYTES
        )
        monkeypatch.setattr(jaccard_join, "CONNECTIONS_PER_TASK", 40)
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    texts = generate_near_duplicate_texts()

    result = near_duplicate_classes(make_documents_df(spark, texts).repartition(3))

    expected = zip(
        (len(brute_force.shingles(text)) for text in texts), brute_force.classes(texts)
    )
    assert collect_sorted(result, "n_shingles", "component_id") == list(expected)


def test_similar_pairs_and_exact_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_BYTES", 16 * jaccard_join.MIN_TEXT_BYTES)
    texts = generate_near_duplicate_texts()
    canonical_ids = [texts.index(text) for text in texts]

    pairs_df, duplicates_df = find_similar_pairs(
        make_documents_df(spark, texts), SimilarityConfig(width=3, percent=60)
    )

    expected = brute_force.links(texts, 3, 60).items()
    assert to_multiset(pairs_df) == to_multiset(
        (*pair, *sizes) for pair, sizes in expected if set(pair) <= set(canonical_ids)
    )
    duplicate_pairs = [
        (doc_id, canonical_id)
        for doc_id, canonical_id in enumerate(canonical_ids)
        if doc_id != canonical_id
    ]
    assert to_multiset(duplicates_df) == to_multiset(
        pair for pair in duplicate_pairs if brute_force.tokenize(texts[pair[0]])
    )


def test_similarity_threshold_is_inclusive(spark):
    tokens = [f"w{i}" for i in range(104)]
    texts = [" ".join(tokens), " ".join(tokens[:79]), " ".join(tokens[26:])]

    assert collect_sorted(
        near_duplicate_classes(make_documents_df(spark, texts)), "component_id"
    ) == [0, 0, 2]


def test_handles_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(30, seed) for seed in range(3))
    docs = make_documents_df(
        spark,
        [text_a, text_a, text_b, text_b, text_c, text_c, text_a, None],
        ids=[9, 4, 4, 2, 5, 5, None, 1],
    )

    components_df = near_duplicate_classes(docs).select("doc_id", "component_id")
    deduplicated_df = drop_near_duplicates(
        docs.withColumn("component_id", F.lit("mine"))
    )

    assert to_multiset(components_df) == to_multiset(
        [(9, 2), (4, 2), (4, 2), (2, 2), (5, 5), (5, 5), (None, None), (1, 1)]
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        [
            (2, text_b, "mine"),
            (5, text_c, "mine"),
            (None, text_a, "mine"),
            (1, None, "mine"),
        ]
    )
