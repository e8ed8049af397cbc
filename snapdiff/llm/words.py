"""Vectorized tokenization of text batches that avoids creating a Python object per word."""

from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from snapdiff.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    lengths_to_run_ids,
    concat_ranges,
)

# Word separators. All are ASCII, so splitting UTF-8 on these bytes never breaks a multi-byte character.
LINE_END = b"\n"
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@cache
def _build_membership_table(characters: bytes) -> bytes:
    return bytes(code in characters for code in range(256))


class TokenizedTexts:
    """The words of ``texts``, stored as spans of a single byte buffer with a newline after each text.

    A null text has no words. ``lower`` lower-cases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ):
        encoded_texts = [
            text or b"" for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        # Pad the buffer so that an 8-byte read from the start of any word stays in bounds.
        joined = LINE_END.join([b"", *encoded_texts, LINE_END * 8])
        self.raw = joined.lower() if lower else joined
        self.text_bounds = 1 + lengths_to_offsets(
            np.fromiter(map(len, encoded_texts), np.int64, len(encoded_texts)) + 1
        )

        self._outside = self.marks(separators)
        boundaries = np.flatnonzero(self._outside[1:] != self._outside[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.lengths = boundaries[1::2] - self.starts
        # Text ``i`` spans the words from ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_run_ids(self.counts)

    def marks(self, characters: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``raw`` that are in ``characters``."""
        return np.frombuffer(
            self.raw.translate(_build_membership_table(characters)), bool
        )

    def with_ends(
        self, values: np.ndarray, end_markers: np.ndarray | int
    ) -> np.ndarray:
        """Return the per-word ``values`` with an end marker inserted after each text."""
        return np.insert(values, self.bounds[1:], end_markers)

    def strings(self) -> pa.Array:
        """Return the words as a binary array, for exact comparisons that cannot rely on hashes."""
        word_bytes = np.frombuffer(self.raw, np.uint8)[~self._outside]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.lengths)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, deterministic across batches and machines."""
        hashes = (
            mix64(self._eight_bytes(self.starts, self.lengths))
            + self.lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_word_ids = np.flatnonzero(self.lengths > 8)
        n_extra_chunks = (self.lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = self._eight_bytes(
            self.starts[word_ids] + chunk_offsets,
            self.lengths[word_ids] - chunk_offsets,
        )
        hashes[long_word_ids] += np.add.reduceat(
            mix64(mix64(chunks) + chunk_offsets.view(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(n_extra_chunks)[:-1],
        )
        return mix64(hashes)

    def stem_hashes(self, width: int) -> np.ndarray:
        """Hash the first ``width`` bytes (at most 8) of each word."""
        return mix64(
            mix64(self._eight_bytes(self.starts, np.minimum(self.lengths, width)))
            + np.uint64(width)
        )

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=1)
        return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-word window starting at each position. Callers must handle windows that cross a text's end."""
    windows = hashes.copy()
    for offset in range(1, width):
        windows *= GOLDEN_GAMMA
        windows[:-offset] += hashes[offset:]
    return windows
