"""Exact similarity verification for a bounded tile of candidate texts, comparing word shingles rather than hashes."""

import numpy as np
import pyarrow as pa

from snapdiff.llm.arrays import (
    distinct,
    lengths_to_run_ids,
    concat_ranges,
    run_start_mask,
    run_lengths,
)
from snapdiff.llm.signatures import SimilarityConfig
from snapdiff.llm.words import TokenizedTexts

# Shingles that occur in more texts than this are counted by matrix multiplication, ``_BLOCK_COLUMNS`` at a time.
_RARE_SHINGLE_MAX_TEXTS = 8
_BLOCK_COLUMNS = 2048


def verify_pairs(
    texts: pa.Array, similarity: SimilarityConfig
) -> tuple[np.ndarray, ...]:
    """Return the index pairs of ``texts`` that meet the similarity threshold, with intersection and union sizes."""
    shingle_ids, text_ids = _shingle_postings(texts, similarity)
    set_sizes = np.bincount(text_ids, minlength=len(texts))
    overlaps = _count_shared_shingles(shingle_ids, text_ids, len(texts))
    left, right = np.nonzero(
        np.triu(overlaps >= similarity.smallest_partner(set_sizes), 1)
    )
    intersection = overlaps[left, right].astype(np.int64)
    union = set_sizes[left] + set_sizes[right] - intersection
    is_similar = similarity.reached(intersection, union)
    return (
        left[is_similar],
        right[is_similar],
        intersection[is_similar],
        union[is_similar],
    )


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's connected component."""
    nodes = distinct(np.concatenate([src, dst]))
    src = np.searchsorted(nodes, src)
    dst = np.searchsorted(nodes, dst)
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return nodes, nodes[roots]


def _shingle_postings(
    texts: pa.Array, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle ID, text index) pairs in sorted order, as two parallel arrays."""
    tokens = TokenizedTexts(texts, lower=True)
    token_ids = tokens.strings().dictionary_encode().indices.to_numpy()
    shingle_counts = similarity.shingle_counts(tokens.counts)
    starts = concat_ranges(tokens.bounds[:-1], shingle_counts)
    text_ids = lengths_to_run_ids(shingle_counts)

    shingle_tokens = np.empty((len(starts), similarity.width), np.int32)
    text_ends = tokens.bounds[text_ids + 1]
    for offset in range(similarity.width):
        shingle_tokens[:, offset] = np.where(
            starts + offset < text_ends,
            token_ids.take(starts + offset, mode="clip"),
            -1,
        )
    packed_shingles = pa.Array.from_buffers(
        pa.binary(4 * similarity.width),
        len(starts),
        [None, pa.py_buffer(shingle_tokens.ravel())],
    )
    shingle_ids = (
        packed_shingles.dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    return np.divmod(distinct(shingle_ids * len(texts) + text_ids), len(texts))


def _count_shared_shingles(
    shingle_ids: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return a matrix of shared shingle counts per pair of texts. Only entries above the diagonal are valid."""
    doc_freqs = run_lengths(run_start_mask(shingle_ids))
    posting_doc_freqs = np.repeat(doc_freqs, doc_freqs)
    overlaps = np.zeros((n_texts, n_texts), np.int32)

    rare_indices = np.flatnonzero(
        (posting_doc_freqs > 1) & (posting_doc_freqs <= _RARE_SHINGLE_MAX_TEXTS)
    )
    rare_shingle_ids = shingle_ids[rare_indices]
    rare_text_ids = text_ids[rare_indices]
    for lag in range(1, min(_RARE_SHINGLE_MAX_TEXTS, n_texts)):
        matches = np.flatnonzero(rare_shingle_ids[lag:] == rare_shingle_ids[:-lag])
        np.add.at(
            overlaps.ravel(),
            rare_text_ids[matches] * n_texts + rare_text_ids[matches + lag],
            np.int32(1),
        )

    rows = text_ids[posting_doc_freqs > _RARE_SHINGLE_MAX_TEXTS]
    columns = lengths_to_run_ids(doc_freqs[doc_freqs > _RARE_SHINGLE_MAX_TEXTS])
    for start in range(
        0, np.count_nonzero(doc_freqs > _RARE_SHINGLE_MAX_TEXTS), _BLOCK_COLUMNS
    ):
        block_slice = slice(*np.searchsorted(columns, [start, start + _BLOCK_COLUMNS]))
        block = np.zeros((n_texts, columns[block_slice][-1] - start + 1), np.float32)
        block[rows[block_slice], columns[block_slice] - start] = 1
        overlaps += (block @ block.T).astype(np.int32)
    return overlaps
