"""Pigeonhole signature generation and probe selection for shingle set similarity joins.

Two sets that meet the similarity threshold differ in at most ``H`` shingles, where ``H`` depends on their sizes.
Shingles are hash-partitioned into segments, and each segment is allocated 0, 1 or 2 points, ``H + 1`` in total. By the
pigeonhole principle, some segment has fewer differences than points. So either the two subsets are equal in a segment
with at least one point, or they differ by a single deletion in a segment with two. See Deng, Li, Wen and Feng, "An
Efficient Partition Based Method for Exact Set Similarity Joins", 2015.

The number of segments depends on set size, so sizes are grouped into power-of-two bands. Each set is indexed in its
own band. It probes for candidates no larger than itself in that band and in every lower band that could contain a
match.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from snapdiff.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    lengths_to_run_ids,
    concat_ranges,
    run_sums,
)
from snapdiff.llm.words import TokenizedTexts, window_hashes


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more."""

    width: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.width < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "a shingle needs one word or more, and the similarity must be 1 to 100 percent"
            )

    def reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (100 * intersection >= self.percent * union) & (union > 0)

    def smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum size of a matching set, which is also the minimum overlap required for a match."""
        return -(-sizes * self.percent // 100)

    def most_differences(
        self, sizes: np.ndarray, candidate_sizes: np.ndarray
    ) -> np.ndarray:
        return (100 - self.percent) * (sizes + candidate_sizes) // (100 + self.percent)

    def shingle_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Count shingles, including duplicates. A text with 1 to ``width - 1`` words counts as one shingle."""
        return np.maximum(word_counts - self.width + 1, np.minimum(word_counts, 1))


def shingle_sets(
    texts: pa.Array, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text, concatenated in input order, and the count per text."""
    words = TokenizedTexts(texts, lower=True)
    counts = similarity.shingle_counts(words.counts)
    offsets = lengths_to_offsets(counts)
    shingles = window_hashes(words.hashes, similarity.width)[
        concat_ranges(words.bounds[:-1], counts)
    ]

    short_idx = np.flatnonzero((words.counts > 0) & (words.counts < similarity.width))
    lengths = words.counts[short_idx]
    positional_hashes = mix64(
        words.hashes[concat_ranges(words.bounds[short_idx], lengths)]
        + concat_ranges(0, lengths).view(np.uint64)
    )
    shingles[offsets[short_idx]] = run_sums(
        positional_hashes, lengths_to_offsets(lengths)
    )

    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return mix64(shingles[is_first]), run_sums(is_first, offsets, np.int64)


class Signatures:
    """Signatures for a batch of texts. Every text must contain at least one word.

    A *visit* is a (set, band) pair. A *subset* holds a visit's shingles in one segment, and a *deletion* is a subset
    with one shingle removed. Keys are sums of shingle hashes, so a deletion has the same key as the resulting subset.
    """

    def __init__(self, texts: pa.Array, similarity: SimilarityConfig):
        shingles, sizes = shingle_sets(texts, similarity)
        index_band = _size_band(sizes)
        min_band = _size_band(similarity.smallest_partner(sizes))
        n_bands = index_band - min_band + 1
        text_idx = lengths_to_run_ids(n_bands)
        band = concat_ranges(min_band, n_bands)
        size = sizes[text_idx]
        band_max_size = 2 ** (band + 1) - 1

        # Use enough segments for the points of the largest set that probes the band, with a third of capacity spare.
        n_segments = (
            3 * ((100 - similarity.percent) * band_max_size // similarity.percent) // 4
            + 1
        )
        self._n_segments = n_segments
        self._points = (
            similarity.most_differences(size, np.minimum(size, band_max_size)) + 1
        )
        self._visit = lengths_to_run_ids(n_segments)
        self.text_of_subset = text_idx[self._visit]
        self.indexed = (band == index_band[text_idx])[self._visit]

        hashes = shingles[concat_ranges(lengths_to_offsets(sizes)[text_idx], size)]
        visit_idx = lengths_to_run_ids(size)
        segment = (hashes >> np.uint64(33)).view(np.int64) * n_segments[visit_idx] >> 31
        self.subset_of_deletion = lengths_to_offsets(n_segments)[visit_idx] + segment
        self.subsets = mix64(
            (concat_ranges(1, n_segments) * 64 + band[self._visit]).view(np.uint64)
            * GOLDEN_GAMMA
        )
        np.add.at(self.subsets, self.subset_of_deletion, hashes)
        self.deletions = self.subsets[self.subset_of_deletion] - hashes

    def allocate(self, first_cost: np.ndarray, second_cost: np.ndarray) -> np.ndarray:
        """Return the points allocated to each subset, given the candidate counts for its first and second point.

        Each visit greedily selects the cheapest points until it has enough. A subset's second point can only be
        selected after its first.
        """
        costs = np.stack(
            [first_cost, np.maximum(first_cost, second_cost)], axis=1
        ).ravel()
        order = np.lexsort((costs, np.repeat(self._visit, 2)))
        selected = order[
            concat_ranges(2 * lengths_to_offsets(self._n_segments)[:-1], self._points)
        ]
        return np.bincount(selected // 2, minlength=len(self.subsets))


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64) - 1
