"""Skew handling for joins and windows that need individual rows and so cannot pre-aggregate them.

A small sample identifies the keys that are too large for one task and where to split them, much as Spark's range
partitioner finds its bounds. Sampling only affects which task processes a row: no rows are dropped or results changed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import all_of, col, cols
from snapdiff.functions.keys import key_hash
from snapdiff.session import get_shuffle_partitions

SLICE = "__slice"

# A slice is the largest share of a table that a single window or join group should hold.
SLICES_PER_PARTITION = 8
MIN_SLICE_ROWS = 4096
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 16

MAX_SALTS = 4096
MAX_BROADCAST_ROWS = 500_000


@dataclass(frozen=True)
class SkewProfile:
    """Sampled hot keys and range boundaries, used to distribute a table's rows across tasks."""

    # Hashes of the hot keys, which fill at least one slice each.
    hot_hashes: Sequence[int] = ()
    # Number of slices that the largest hot key fills.
    hottest_slices: int = 1
    # Ascending boundaries on the ordering column that split the table into slices of roughly equal size.
    cuts: Sequence[int] = ()

    def is_hot(self, keys: Sequence[str]) -> Column:
        return key_hash(keys).isin(list(self.hot_hashes))

    def with_slice(self, df: DataFrame, order_by: str) -> DataFrame:
        """Add ``SLICE``, the number of boundaries at or below the row's ``order_by``, found by binary search."""
        boundaries = long_array_literal(self.cuts)
        df = df.withColumn(SLICE, F.lit(0))
        for bit in reversed(range(len(self.cuts).bit_length())):
            candidate = F.col(SLICE) + 2**bit
            reaches_boundary = F.try_element_at(boundaries, candidate) <= col(order_by)
            df = df.withColumn(
                SLICE, F.when(reaches_boundary, candidate).otherwise(F.col(SLICE))
            )
        return df


def long_array_literal(values: Sequence[int]) -> Column:
    """Build an ``ARRAY<BIGINT>`` literal in a single call, regardless of its length."""
    return F.from_json(F.lit(str(list(values))), "ARRAY<BIGINT>")


def profile_skew(
    df: DataFrame,
    keys: Sequence[str] = (),
    order_by: str | None = None,
    n_rows: int | None = None,
) -> SkewProfile:
    """Find the hot values of ``keys`` and balanced range boundaries for the integer column ``order_by``.

    Reads ``df`` twice unless ``n_rows`` is given, so pass a plain scan or a cached table. The sample has
    ``SAMPLES_PER_SLICE`` rows of two numbers for each of at most ``MAX_SLICES`` slices, or about 4 MB at most,
    regardless of table size.
    """
    return profile_skew_for_key_sets(df, [keys], order_by, n_rows)[0]


def profile_skew_for_key_sets(
    df: DataFrame,
    key_sets: Sequence[Sequence[str]],
    order_by: str | None = None,
    n_rows: int | None = None,
) -> list[SkewProfile]:
    """Like ``profile_skew``, but profile several key sets from a single sample."""
    if not key_sets:
        return []
    n_rows = df.count() if n_rows is None else n_rows
    slices = min(
        n_rows // MIN_SLICE_ROWS,
        get_shuffle_partitions(df.sparkSession) * SLICES_PER_PARTITION,
        MAX_SLICES,
    )
    if slices < 2:
        return [SkewProfile()] * len(key_sets)

    order_col = F.lit(0) if order_by is None else col(order_by)
    hash_cols = [
        key_hash(keys).alias(f"key{index}") for index, keys in enumerate(key_sets)
    ]
    sample = (
        df.sample(slices * SAMPLES_PER_SLICE / n_rows, seed=0)
        .select(order_col, *hash_cols)
        .toArrow()
    )
    boundaries = np.unique(
        np.sort(sample[0].drop_null().to_numpy())[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
    ).tolist()

    def build_profile(sampled_hashes: np.ndarray) -> SkewProfile:
        hashes, counts = np.unique(sampled_hashes, return_counts=True)
        hottest_slices = int(counts.max(initial=0)) // SAMPLES_PER_SLICE + 1
        return SkewProfile(
            hashes[counts >= SAMPLES_PER_SLICE].tolist(), hottest_slices, boundaries
        )

    return [build_profile(column.to_numpy()) for column in sample.columns[1:]]


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an inner, left, semi or anti join on ``keys`` with null-safe equality, keeping one copy of the join keys."""
    aliases = {key: f"__right{index}" for index, key in enumerate(keys)}
    condition = all_of(
        col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    profile: SkewProfile,
) -> DataFrame:
    """Null-safe join ``rows`` to a ``lookup`` with one row per key, salting the hot keys in ``profile``.

    A hot key's rows are salted by a hash of all their columns, which is deterministic across task retries, and its
    lookup row is replicated for every salt. Other keys are not replicated. Identical rows get the same salt, so
    aggregate them into counts first.
    """
    if not profile.hot_hashes:
        return null_safe_join(rows, lookup, keys, how)
    n_salts = (
        F.when(profile.is_hot(keys), min(profile.hottest_slices, MAX_SALTS))
        .otherwise(1)
        .cast("long")
    )
    rows = rows.withColumn("__salt", F.pmod(F.xxhash64(*cols(rows.columns)), n_salts))
    lookup = lookup.withColumn("__salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return null_safe_join(rows, lookup, [*keys, "__salt"], how).drop("__salt")


def can_broadcast(n_rows: int) -> bool:
    """Return whether a narrow table with at most ``n_rows`` rows is small enough to broadcast."""
    return n_rows <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    return F.broadcast(df) if can_broadcast(n_rows) else df


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    lookup_rows: int,
    source: DataFrame | None = None,
) -> DataFrame:
    """Join to a narrow ``lookup`` of at most ``lookup_rows`` rows, using a broadcast join if small, else a salted join.

    If ``rows`` is expensive to compute, pass the ``source`` that its keys come from to sample that instead.
    """
    if can_broadcast(lookup_rows):
        return null_safe_join(rows, F.broadcast(lookup), keys, how)
    return salted_join(
        rows, lookup, keys, how, profile_skew(rows if source is None else source, keys)
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df``, a cached or stored table, if the latter is small enough to broadcast.

    Otherwise ``df`` is returned unfiltered, so use this only to reduce the shuffle of a later step.
    """
    if not can_broadcast(keys_df.count()):
        return df
    hashes = F.broadcast(keys_df.select(key_hash(keys).alias("__wanted")))
    return df.join(hashes, key_hash(keys) == F.col("__wanted"), "left_semi")
