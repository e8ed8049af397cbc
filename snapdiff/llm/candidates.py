"""Finding the texts that may be near duplicates, from exact counts over the whole corpus."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from snapdiff.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_run_ids,
    make_structured_array,
    run_start_mask,
    run_lengths,
)
from snapdiff.llm.signatures import Signatures, SimilarityConfig, shingle_sets

# A key's occurrences are counted in four roles: subset or deletion, from an indexed or a probe-only (visiting) set.
_SUBSET, _DELETION, _VISITING_SUBSET, _VISITING_DELETION = range(4)
_MAX_COUNT = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class ShinglePrefilter:
    """Count the shingles of each ``[doc_id, digest, text]`` row and flag it ``open`` if it may have a near duplicate.

    A text with too many shingles that occur in no other row cannot reach the similarity threshold, so it does not need
    to be indexed. Checking a sample of the hash space is enough to prune most texts. Collisions between truncated keys
    only produce extra candidates.
    """

    similarity: SimilarityConfig
    n_buckets: int

    question = np.dtype([("key", np.uint64), ("row", np.uint32), ("shared", bool)])
    reply = np.dtype([("row", np.uint32)])
    ddl = "doc_id BIGINT, digest BINARY, n_shingles BIGINT, open BOOLEAN"

    def ask(self, batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        shingles, sizes = shingle_sets(batch["text"], self.similarity)
        # Sample twice the allowed fraction of unshared shingles, so that a text with half its shingles unshared is pruned.
        is_sampled = (
            shingles >> np.uint64(48) < 2**17 * (101 - self.similarity.percent) // 100
        )
        key_mask = np.uint64(2 ** (28 + self.n_buckets.bit_length()) - 1)
        keys = shingles[is_sampled] & key_mask
        order = np.argsort(keys)
        keys = keys[order]
        rows = lengths_to_run_ids(sizes)[is_sampled][order]

        # A shingle repeated within this batch is known to be shared. Salt its duplicates to spread them over all buckets.
        is_first = run_start_mask(keys)
        is_shared = ~(is_first & np.roll(is_first, -1))
        salts = mix64(batch["doc_id"].fill_null(0).to_numpy())[
            rows[~is_first]
        ] + np.flatnonzero(~is_first).view(np.uint64)
        keys[~is_first] = mix64(salts) & key_mask
        state = batch.select(["doc_id", "digest"]).append_column(
            "n_shingles", pa.array(sizes)
        )
        state = state.append_column(
            "n_examined", pa.array(np.bincount(rows, minlength=len(batch)))
        )
        return state, make_structured_array(
            self.question, key=keys, row=rows, shared=is_shared
        )

    def answer(self, requests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_duplicate = pd.Series(requests["key"]).duplicated(keep=False).to_numpy()
        request_indices = np.flatnonzero(is_duplicate | requests["shared"])
        return request_indices, make_structured_array(
            self.reply, row=requests["row"][request_indices]
        )

    def conclude(self, state: pa.RecordBatch, replies: np.ndarray) -> dict:
        sizes = state["n_shingles"].to_numpy()
        n_unshared = state["n_examined"].to_numpy() - np.bincount(
            replies["row"], minlength=len(state)
        )
        is_candidate = (sizes > 0) & (
            sizes - n_unshared >= self.similarity.smallest_partner(sizes)
        )
        return {
            "doc_id": state["doc_id"],
            "digest": state["digest"],
            "n_shingles": sizes,
            "open": is_candidate,
        }


@dataclass(frozen=True)
class SignatureIndexLookup:
    """Build an inverted index of the signatures of ``[node, text]`` and select the posting lists each text probes.

    The output has a row with a null ``home`` for each posting list that a text is indexed in, and a row with a non-null
    ``home`` for each list that it probes. ``home`` is the minimum node across the lists that the text probes, so near
    duplicates tend to share it. Lists of similar length with the same minimum node share one id, because a cluster of
    duplicates produces hundreds of such lists.
    """

    similarity: SimilarityConfig

    question = reply = np.dtype(
        [("key", np.uint64), ("lowest", np.int64), ("counts", np.uint32, 4)]
    )
    ddl = "list BIGINT, node BIGINT, home BIGINT"

    def ask(self, batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        signatures = Signatures(batch["text"], self.similarity)
        keys, subset_ids, roles = _signature_occurrences(signatures)
        entries = make_structured_array(
            self.question,
            key=keys,
            lowest=batch["node"].to_numpy()[signatures.text_of_subset[subset_ids]],
        )
        entries["counts"][np.arange(len(keys)), roles] = 1
        return batch, _aggregate_by_key(entries)[0]

    def answer(self, requests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        totals, group_ids = _aggregate_by_key(requests)
        counts = totals["counts"]
        # A match needs at least one subset; two deletions alone do not count.
        has_match = (counts.sum(axis=1) > 1) & counts[
            :, [_SUBSET, _VISITING_SUBSET]
        ].any(axis=1)
        request_indices = np.flatnonzero(has_match[group_ids])
        return request_indices, totals.take(group_ids[request_indices])

    def conclude(self, state: pa.RecordBatch, replies: np.ndarray) -> dict:
        signatures = Signatures(state["text"], self.similarity)
        keys, subset_ids, roles = _signature_occurrences(signatures)
        reply_indices = pd.Index(replies["key"]).get_indexer(keys)
        subset_ids, roles, replies = (
            subset_ids[reply_indices >= 0],
            roles[reply_indices >= 0],
            replies.take(reply_indices[reply_indices >= 0]),
        )
        text_ids = signatures.text_of_subset[subset_ids]
        is_subset = roles % 2 == 0
        other_counts = replies["counts"].copy()
        other_counts[np.arange(len(roles)), roles] -= 1

        # Probe level 1 looks a subset up in the subset index. Level 2 also looks it up in the deletion index, and looks
        # its own deletions up in the subset index.
        level1_cost = np.where(is_subset, other_counts[:, _SUBSET], 0)
        level2_cost = np.where(
            is_subset, other_counts[:, _DELETION], other_counts[:, _SUBSET]
        )
        costs = (
            np.bincount(subset_ids, cost, len(signatures.subsets))
            for cost in (level1_cost, level2_cost)
        )
        probe_levels = signatures.allocate(*costs)[subset_ids]

        def select_posting_lists(
            subset_list_mask: np.ndarray, deletion_list_mask: np.ndarray
        ) -> pd.DataFrame:
            indices = np.concatenate(
                [np.flatnonzero(subset_list_mask), np.flatnonzero(deletion_list_mask)]
            )
            list_lengths = replies["counts"][
                indices,
                np.repeat(
                    [_SUBSET, _DELETION],
                    [subset_list_mask.sum(), deletion_list_mask.sum()],
                ),
            ]
            min_nodes = replies["lowest"][indices]
            list_ids = (
                mix64(min_nodes)
                + (np.frexp(list_lengths)[1] // 2).astype(np.uint64) * GOLDEN_GAMMA
            )
            return pd.DataFrame(
                {
                    "list": list_ids.view(np.int64),
                    "text": text_ids[indices],
                    "lowest": min_nodes,
                }
            ).drop_duplicates()

        index_rows = select_posting_lists(
            roles == _SUBSET,
            (roles == _DELETION)
            & other_counts[:, [_SUBSET, _VISITING_SUBSET]].any(axis=1),
        )
        probe_rows = select_posting_lists(
            (probe_levels >= np.where(is_subset, 1, 2))
            & (other_counts[:, _SUBSET] > 0),
            is_subset & (probe_levels == 2) & (other_counts[:, _DELETION] > 0),
        )
        home_nodes = pa.array(
            probe_rows.groupby("text")["lowest"].transform("min"), pa.int64()
        )
        all_rows = pd.concat([index_rows, probe_rows])
        return {
            "list": all_rows["list"].to_numpy(),
            "node": state["node"].to_numpy()[all_rows["text"].to_numpy()],
            "home": pa.concat_arrays(
                [pa.nulls(len(index_rows), pa.int64()), home_nodes]
            ),
        }


def _signature_occurrences(
    signatures: Signatures,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the key, source subset index and role of every subset and deletion signature."""
    n_subsets = len(signatures.subsets)
    n_deletions = len(signatures.deletions)
    subset_ids = np.concatenate([np.arange(n_subsets), signatures.subset_of_deletion])
    roles = np.repeat(np.int8([_SUBSET, _DELETION]), [n_subsets, n_deletions])
    roles[~signatures.indexed[subset_ids]] += _VISITING_SUBSET
    return np.concatenate([signatures.subsets, signatures.deletions]), subset_ids, roles


def _aggregate_by_key(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one record per key, with its minimum node and summed counts, and the group index of each entry."""
    order = np.argsort(entries["key"])
    is_group_start = run_start_mask(entries["key"][order])
    group_starts = np.flatnonzero(is_group_start)
    totals = entries.take(order[group_starts])
    totals["lowest"] = np.minimum.reduceat(entries["lowest"][order], group_starts)
    for role in range(4):
        sums = np.add.reduceat(
            entries["counts"][order, role], group_starts, dtype=np.int64
        )
        totals["counts"][:, role] = np.minimum(sums, _MAX_COUNT)
    group_ids = np.empty(len(entries), np.int64)
    group_ids[order] = lengths_to_run_ids(run_lengths(is_group_start))
    return totals, group_ids
