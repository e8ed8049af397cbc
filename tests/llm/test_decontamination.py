"""Tests for suffix array decontamination against a brute-force sliding window search."""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapdiff.llm import decontamination
from snapdiff.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    longest_matches,
)
from snapdiff.llm.suffix_array import SuffixSearch, SuffixArray, WordSequence
from snapdiff.sources.literals import create_literal_df
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_text,
    words,
)

SMALL_VOCAB_TEXTS = st.lists(
    st.lists(st.sampled_from("aaabbc"), max_size=40).map(" ".join),
    min_size=1,
    max_size=4,
)


def list_suffixes(texts: list[str]) -> list[list[str]]:
    """Return all word-level suffixes, including an empty suffix at the end of each text."""
    return [
        text.split()[start:] for text in texts for start in range(len(text.split()) + 1)
    ]


def make_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id BIGINT, text STRING")


def generate_small_vocab_text(count: int, seed) -> str:
    """Generate text from a vocabulary small enough that windows repeat and overlap."""
    return " ".join(word[:2] for word in words(count, seed, ("ka", "LO")))


@settings(deadline=None)
@given(st.lists(st.text("ab ", max_size=30), min_size=1, max_size=5))
def test_suffixes_are_sorted(texts):
    shard = SuffixArray(pa.array(texts))
    symbols = shard.symbols.tolist()

    assert shard.order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    assert shard.ranks[shard.order].tolist() == list(range(len(symbols)))


@settings(deadline=None, max_examples=300)
@given(SMALL_VOCAB_TEXTS, SMALL_VOCAB_TEXTS, st.integers(1, 50))
def test_suffix_search_finds_all_occurrences_of_longest_match(texts, items, limit):
    shard = SuffixArray(pa.array([*texts, items[0]]))
    query = WordSequence(pa.array(items))
    corpus_suffixes = list_suffixes([*texts, items[0]])
    query_suffixes = list_suffixes(items)
    expected = {}
    for query_pos, suffix in enumerate(query_suffixes):
        lengths = [
            len(commonprefix([suffix[:limit], corpus_suffix]))
            for corpus_suffix in corpus_suffixes
        ]
        if longest := max(lengths):
            expected[query_pos] = (
                longest,
                [
                    corpus_pos
                    for corpus_pos, length in enumerate(lengths)
                    if length == longest
                ],
            )

    matches = SuffixSearch(shard, query).longest(np.full(len(query_suffixes), limit))

    assert {
        query_pos: (length, sorted(shard.order[low:high]))
        for query_pos, length, low, high in zip(*matches)
    } == expected


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 400])
def test_hits_match_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    items = [
        (item_id, generate_small_vocab_text(3 + 2 * item_id, item_id))
        for item_id in range(6)
    ]
    items += [
        (6, None),
        (7, "?!"),
        (8, "ONE, two"),
        (8, "ä"),
        (None, "line"),
        (9, "ab " * 20),
        items[2],
    ]
    texts = [
        *(generate_small_vocab_text(count, str(count)) for count in range(60)),
        *EDGE_CASE_TEXTS,
    ]

    result = find_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, items), window=6
    )

    assert collect_sorted(
        result, "n_words", "n_hit", "item_ids"
    ) == brute_force.compute_contamination(texts, items, window=6)


def test_flags_five_percent_overlap_and_locates_passages(spark):
    item_words = [f"q{i}" for i in range(30)]
    padding = ["pad"] * 285
    texts = [
        " ".join(parts)
        for parts in (
            padding + item_words[5:20],
            padding + item_words[5:20] + ["pad"],
            item_words[:12],
        )
    ]
    docs = make_documents_df(spark, texts)
    benchmark_df = make_benchmark_df(spark, [(7, "-".join(item_words).upper())])

    assert collect_sorted(
        find_contamination(docs, benchmark_df),
        "passages",
        "longest_match",
        "contaminated",
    ) == [
        ([(285, 300, 7)], 15, True),
        ([(285, 300, 7)], 15, False),
        ([], 0, False),
    ]
    assert collect_sorted(drop_contaminated(docs, benchmark_df), "doc_id", "text") == [
        (1, texts[1]),
        (2, texts[2]),
    ]


def test_longest_match_is_per_document_and_requires_full_window(spark):
    item_words = [f"q{i}" for i in range(40)]
    excerpts = (
        item_words,
        item_words[3:20],
        [*item_words[:12], "brief", "item"],
        [*item_words[:14], "gap", *item_words[20:]],
        item_words[:12],
    )
    benchmark_df = make_benchmark_df(
        spark, [(1, " ".join(item_words)), (2, "brief item")]
    )

    result = find_contamination(
        make_documents_df(spark, map(" ".join, excerpts)).coalesce(1), benchmark_df
    )

    assert collect_sorted(result, "longest_match") == [40, 17, 2, 20, 0]


def test_very_long_items_match_in_full(spark):
    texts = ["ab " * 40_000, " ".join(f"w{i}" for i in range(60_000))]

    result = find_contamination(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, list(enumerate(texts))),
    )

    assert collect_sorted(result, "passages", "longest_match") == [
        ([(0, 40_000, 0)], 40_000),
        ([(0, 60_000, 1)], 60_000),
    ]


def test_matches_do_not_cross_document_boundaries(spark):
    item_words = generate_text(16, 1).split()
    docs = make_documents_df(
        spark, [" ".join(item_words[:8]), " ".join(item_words[8:])]
    ).coalesce(1)

    assert collect_sorted(
        find_contamination(docs, make_benchmark_df(spark, [(1, " ".join(item_words))])),
        "n_hit",
    ) == [0, 0]


def test_empty_benchmark_drops_no_documents(spark):
    assert drop_contaminated(
        make_documents_df(spark, EDGE_CASE_TEXTS), make_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_TEXTS)


def test_finds_longest_match_per_suffix_across_shards(spark):
    texts = [generate_small_vocab_text(25, seed) for seed in range(12)]
    item = f"{generate_small_vocab_text(15, 'item')} unknown ka"
    sequences = [brute_force.alphanumeric_words(text) for text in texts]
    item_words = brute_force.alphanumeric_words(item)
    suffixes = [
        sequence[start:] for sequence in sequences for start in range(len(sequence))
    ]
    longest = {
        pos: max(len(commonprefix([item_words[pos:], suffix])) for suffix in suffixes)
        for pos in range(len(item_words))
    }

    rows = longest_matches(
        make_documents_df(spark, texts).repartition(4),
        make_benchmark_df(spark, [(3, item)]),
    ).collect()

    assert {row.item_start: row.length for row in rows} == {
        pos: length for pos, length in longest.items() if length
    }
    for row in rows:
        assert (
            sequences[row.doc_id][row.start :][: row.length]
            == item_words[row.item_start :][: row.length]
        )
