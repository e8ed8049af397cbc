"""Surface-level text metrics, each computed lazily and cached per batch."""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from snapdiff.llm.arrays import (
    lengths_to_offsets,
    mix64,
    lengths_to_run_ids,
    concat_ranges,
    run_start_mask,
    run_lengths,
    run_sums,
)
from snapdiff.llm.words import (
    NOT_ALPHANUMERIC,
    WHITESPACE,
    TokenizedTexts,
    window_hashes,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_NON_LETTER_NON_SPACE = (
    NOT_ALPHANUMERIC.translate(None, WHITESPACE) + string.digits.encode()
)


class TextMetrics:
    """Metrics for a batch of texts. Each public attribute has one integer per text. Words are split on ASCII whitespace."""

    def __init__(self, texts: pa.Array):
        self._texts = texts.fill_null("")

    def __len__(self) -> int:
        return len(self._texts)

    def only(self, mask: np.ndarray) -> TextMetrics:
        """Return the subset of texts selected by ``mask``, preserving any cached metrics."""
        subset = TextMetrics(self._texts.filter(mask))
        vars(subset).update(
            {
                name: values[mask]
                for name, values in vars(self).items()
                if name in METRIC_NAMES
            }
        )
        if "_word_hashes" in vars(self):
            subset._word_hashes = self._word_hashes[np.repeat(mask, self.n_words)]
            subset.n_words = self.n_words[mask]
        return subset

    @cached_property
    def n_words(self) -> np.ndarray:
        return self._words.counts

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Number of code points, excluding ASCII whitespace."""
        return pc.utf8_length(self._texts).to_numpy() - self._count(WHITESPACE)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self._count(SYMBOLS)

    @cached_property
    def n_capitals(self) -> np.ndarray:
        return self._count(string.ascii_uppercase.encode())

    @cached_property
    def n_digits(self) -> np.ndarray:
        return self._count(string.digits.encode())

    @cached_property
    def n_stops(self) -> np.ndarray:
        return self._count(b".,;:?")

    @cached_property
    def n_exclamations(self) -> np.ndarray:
        return self._count(b"!")

    @cached_property
    def n_lettered_words(self) -> np.ndarray:
        """Number of words that contain an ASCII letter or any non-ASCII character."""
        return self._each(
            lambda text: len(text.translate(None, _NON_LETTER_NON_SPACE).split())
        )

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Number of non-blank lines."""
        return self._each(lambda text: len(_non_blank_lines(text)))

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line."""
        return self.n_lines - self._each(lambda text: len(set(_non_blank_lines(text))))

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by a repeated n-gram of ``REPEAT_WINDOW`` words, including its first occurrence."""
        offsets = lengths_to_offsets(self.n_words)
        n_windows = np.maximum(self.n_words - REPEAT_WINDOW + 1, 0)
        window_starts = concat_ranges(offsets[:-1], n_windows)
        salts = np.repeat(mix64(np.arange(len(self))), n_windows)
        salted_hashes = (
            window_hashes(self._word_hashes, REPEAT_WINDOW)[window_starts] + salts
        )
        repeated_starts = window_starts[
            pd.Series(salted_hashes).duplicated(keep=False).to_numpy()
        ]
        is_covered = np.zeros(offsets[-1], bool)
        for shift in range(REPEAT_WINDOW):
            is_covered[repeated_starts + shift] = True
        return run_sums(is_covered, offsets, np.int64)

    @cached_property
    def n_top_word(self) -> np.ndarray:
        """Number of occurrences of the most frequent word."""
        hashes = self._word_hashes.copy()
        text_indices = lengths_to_run_ids(self.n_words)
        for text_hashes in np.split(hashes, lengths_to_offsets(self.n_words)[1:-1]):
            text_hashes.sort()
        is_run_start = run_start_mask(hashes, text_indices)
        max_counts = np.zeros(len(self), np.int64)
        np.maximum.at(max_counts, text_indices[is_run_start], run_lengths(is_run_start))
        return max_counts

    @cached_property
    def _words(self) -> TokenizedTexts:
        return TokenizedTexts(self._texts)

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        return self._words.hashes

    @cached_property
    def _encoded(self) -> list[bytes]:
        return self._texts.cast(pa.large_binary()).to_pylist()

    def _each(self, metric_fn) -> np.ndarray:
        return np.fromiter(map(metric_fn, self._encoded), np.int64, len(self))

    def _count(self, characters: bytes) -> np.ndarray:
        bytes_to_delete = bytes(range(256)).translate(None, characters)
        return self._each(lambda text: len(text.translate(None, bytes_to_delete)))


METRIC_NAMES = tuple(
    name
    for name, value in vars(TextMetrics).items()
    if isinstance(value, cached_property) and not name.startswith("_")
)


def _non_blank_lines(text: bytes) -> list[bytes]:
    return list(filter(bytes.strip, text.split(b"\n")))
