"""Word-level suffix array for one shard of texts, with vectorized binary search for many suffixes at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snapdiff.llm.arrays import lengths_to_offsets, run_start_mask
from snapdiff.llm.words import NOT_ALPHANUMERIC, TokenizedTexts


class WordSequence:
    """Texts encoded as one integer sequence, with an ID per distinct word and a unique sentinel ending each text.

    A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
    """

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC, lower=True)
        encoded = words.strings().dictionary_encode()
        self.texts = texts
        self.vocabulary = encoded.dictionary
        self.symbols = words.with_ends(
            encoded.indices.to_numpy(), len(self.vocabulary) + np.arange(len(texts))
        )
        self.word_counts = words.counts
        self.bounds = lengths_to_offsets(words.counts + 1)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index of each position and its word offset within that text."""
        text_idx = np.searchsorted(self.bounds, positions, "right") - 1
        return text_idx, positions - self.bounds[text_idx]


class SuffixArray(WordSequence):
    """A ``WordSequence`` with its suffix array in ``order`` and the inverse suffix array in ``ranks``."""

    def __init__(self, texts: pa.Array):
        super().__init__(texts)
        self.order, self.ranks = _sort_suffixes(self.symbols)


class SuffixMatches(NamedTuple):
    """Query suffix positions in ascending order, each with its matched prefix length and suffix array range."""

    suffixes: np.ndarray
    lengths: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def only(self, selector: np.ndarray) -> SuffixMatches:
        return SuffixMatches(*(column[selector] for column in self))


class SuffixSearch:
    """Searches ``shard`` for every suffix of ``query`` in strides of 1, 2, 4, ... words.

    Suffixes that share a prefix are sorted by what follows it. Given the suffix array range of the next n-gram, a
    binary search over their ranks therefore extends the match by that whole n-gram at once. A match of ``n`` words
    takes about ``2 * log2(n)`` searches instead of ``n``.
    """

    def __init__(self, shard: SuffixArray, query: WordSequence):
        self._shard = shard
        shard_word_ids = (
            pc.index_in(query.vocabulary, shard.vocabulary).fill_null(-1).to_numpy()
        )
        query_symbols = np.append(shard_word_ids, -1).take(query.symbols, mode="clip")
        suffixes = np.flatnonzero(query_symbols >= 0)
        first_words = shard.symbols[shard.order]
        low, high = (
            np.searchsorted(first_words, query_symbols[suffixes], side)
            for side in ("left", "right")
        )
        self._first_words = stride = SuffixMatches(
            suffixes, np.ones_like(suffixes), low, high
        )
        self._strides = []
        while len(stride.suffixes):
            self._strides.append(stride)
            stride = self._extended(stride, stride)

    def longest(self, limits: np.ndarray | None = None) -> SuffixMatches:
        """Return the longest match of each suffix whose first word is in the shard, capped by per-position ``limits``."""
        best = SuffixMatches(*(column.copy() for column in self._first_words))
        max_lengths = np.inf if limits is None else limits[best.suffixes]
        for stride in reversed(self._strides):
            extended = self._extended(
                best.only(best.lengths + stride.lengths[0] <= max_lengths), stride
            )
            idx = np.searchsorted(best.suffixes, extended.suffixes)
            best.lengths[idx], best.low[idx], best.high[idx] = (
                extended.lengths,
                extended.low,
                extended.high,
            )
        return best

    def _extended(self, matches: SuffixMatches, stride: SuffixMatches) -> SuffixMatches:
        """Extend ``matches`` by one ``stride``, dropping those that cannot be extended."""
        ends = matches.suffixes + matches.lengths
        idx = np.searchsorted(stride.suffixes, ends)
        has_next = stride.suffixes.take(idx, mode="clip") == ends
        head = matches.only(has_next)
        tail = stride.only(idx[has_next])
        low = self._first_at_least(tail.low, head.lengths, head.low, head.high)
        high = self._first_at_least(tail.high, head.lengths, low, head.high)
        return SuffixMatches(
            head.suffixes, head.lengths + tail.lengths, low, high
        ).only(low < high)

    def _first_at_least(
        self, ranks: np.ndarray, offsets: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the first index in each range whose suffix, after skipping ``offsets`` words, has rank >= ``ranks``."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = (
                self._shard.ranks[self._shard.order[middle] + offsets[active]]
                < ranks[active]
            )
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low


def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by prefix doubling. Each pass re-sorts only the tied suffixes, using twice as many symbols."""
    order = np.arange(len(symbols))
    ranks = symbols.astype(np.int64)
    tied, step = order.copy(), 1
    while len(tied):
        suffixes = order[tied]
        keys = ranks[suffixes] * len(symbols) + ranks.take(suffixes + step, mode="clip")
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        is_run_start = run_start_mask(keys[key_order])
        order[tied] = suffixes
        ranks[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        step = 2 * step
    return order, ranks
