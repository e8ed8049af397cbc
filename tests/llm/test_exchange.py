"""Tests that the packed shuffle routes records to their key's bucket and replies to their source row, even on task retry."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from snapdiff.llm.arrays import make_structured_array
from snapdiff.llm.batches import ROW_OVERHEAD_BYTES, slice_by_bytes
from snapdiff.llm.exchange import by_key, round_trip, sum_by_key
from snapdiff.llm.words import TokenizedTexts
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_text,
)


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aaaaaaabé\x00 \n", max_size=60)))
@example(
    [
        *EDGE_CASE_TEXTS,
        "x" * 69_999 + "y",
        "12345678abcdefghABCDEFGH 12345678ABCDEFGHabcdefgh",
    ]
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in brute_force.tokenize(text)]

    assert [word.decode() for word in tokenized.strings().to_pylist()] == expected
    assert (
        len(set(zip(expected, tokenized.hashes)))
        == len(set(expected))
        == len(set(tokenized.hashes))
    )


def test_slices_respect_byte_limit_without_splitting_texts():
    texts = pa.array(["a" * 10, None, "b" * 1000, "", "", ""])

    assert [
        (part.start, part.stop)
        for part in slice_by_bytes(texts, 2 * ROW_OVERHEAD_BYTES + 10)
    ] == [(0, 2), (2, 3), (3, 5), (5, 6)]


@pytest.mark.parametrize(
    "n_buckets", [1, 12, 2**40], ids=["long parcels", "both kinds", "single records"]
)
def test_shuffle_preserves_records_for_any_payload_size(spark, n_buckets):
    texts = [generate_text(150, seed) for seed in range(6)]
    dtype = np.dtype([("key", np.uint64), ("n", np.int32)])

    def emit(batch):
        return sum_by_key(
            make_structured_array(dtype, key=TokenizedTexts(batch["text"]).hashes, n=1),
            "n",
        )

    def combine(records):
        totals = sum_by_key(records, "n")
        return {"key": totals["key"].astype(np.int64), "n": totals["n"].copy()}

    counts_df = by_key(
        make_documents_df(spark, texts).repartition(3),
        emit,
        dtype,
        combine,
        "key BIGINT, n INT",
        n_buckets,
    )

    assert dict(counts_df.collect()) == Counter(
        TokenizedTexts(pa.array(texts)).hashes.view(np.int64).tolist()
    )


def test_batching_is_deterministic_across_task_retries(spark):
    def fail_first_attempt() -> None:
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure that is made up for the test")

    def permute_rows_and_fail_once(batches):
        yield from (
            batch.take(np.random.default_rng().permutation(len(batch)))
            for batch in batches
        )
        fail_first_attempt()

    class TextLengthCounter:
        """Compute each row's index within its batch and the number of rows with the same text length."""

        question = np.dtype([("key", np.uint64), ("row", np.int32)])
        reply = np.dtype([("row", np.int32), ("n", np.int64)])
        ddl = "doc_id BIGINT, place BIGINT, n BIGINT"

        def ask(self, batch):
            lengths = [len(text) for text in batch["text"].to_pylist()]
            return batch, make_structured_array(
                self.question, key=lengths, row=np.arange(len(batch))
            )

        def answer(self, requests):
            _, group_ids, counts = np.unique(
                requests["key"], return_inverse=True, return_counts=True
            )
            return np.arange(len(requests)), make_structured_array(
                self.reply, row=requests["row"], n=counts[group_ids]
            )

        def conclude(self, state, replies):
            fail_first_attempt()
            return {
                "doc_id": state["doc_id"],
                "place": range(len(state)),
                "n": np.sort(replies)["n"].copy(),
            }

    docs = make_documents_df(spark, ["x" * (i % 7) for i in range(70)]).coalesce(1)

    result = round_trip(
        docs.mapInArrow(permute_rows_and_fail_once, docs.schema),
        TextLengthCounter(),
        n_buckets=5,
    )

    assert collect_sorted(result, "place", "n") == [(index, 10) for index in range(70)]
