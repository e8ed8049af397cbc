"""Detect new keys with a stored Bloom filter when the old snapshot itself is unavailable."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from snapdiff.operators.sketches import (
    estimate_bloom_filter_size,
    build_bloom_filter,
    find_keys_not_in_bloom_filter,
)
from snapdiff.sources.workspace import Table
from snapdiff.validation import check_columns


def write_bloom_filter(
    filter_table: Table, old_df: DataFrame, keys: Sequence[str]
) -> None:
    """Overwrite ``filter_table`` with a Bloom filter of the old snapshot's keys, sized at 16 bits per key."""
    key_types = _get_key_types(old_df, keys)
    n_words = estimate_bloom_filter_size(old_df, keys)
    # Sort by word_no so that the column compresses to a fraction of the size of the filter bits.
    filter_df = build_bloom_filter(old_df, keys, n_words).sortWithinPartitions(
        "word_no"
    )
    filter_table.replace(filter_df, {"n_words": n_words, "key_types": key_types})


def find_definitely_new_keys(
    filter_table: Table, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``[*keys, nc]`` for the keys of ``new_df`` that are not in the Bloom filter.

    Every returned key is new, but about 0.4% of new keys are missed because of false positives in the filter.
    """
    metadata = filter_table.progress
    if _get_key_types(new_df, keys) != metadata["key_types"]:
        raise ValueError(
            f"the summary was made of keys of the types {metadata['key_types']}"
        )
    return find_keys_not_in_bloom_filter(
        new_df, keys, filter_table.read(), metadata["n_words"]
    )


def _get_key_types(df: DataFrame, keys: Sequence[str]) -> list[str]:
    check_columns(df, keys)
    return [df.schema[key].dataType.simpleString() for key in keys]
