"""Predicates and hash functions for composite keys with nullable columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapdiff.functions.columns import all_of, any_of, cols


def has_null_key(keys: Sequence[str]) -> Column:
    return any_of(column.isNull() for column in cols(keys))


def is_all_null_key(keys: Sequence[str]) -> Column:
    return all_of(column.isNull() for column in cols(keys))


def key_hash(keys: Sequence[str], seed: str = "") -> Column:
    """Return a 64-bit hash of the key columns. Different seeds give independent hashes.

    Spark's hash functions skip nulls, so (1, null) would collide with (null, 1). Hashing a null flag with each column
    prevents this.
    """
    hash_inputs = [expr for column in cols(keys) for expr in (column.isNull(), column)]
    return F.xxhash64(F.lit(seed), *hash_inputs)


def checksum(columns: Sequence[str]) -> Column:
    """Aggregate rows into an order-independent 64-bit checksum that reflects their values and duplicate counts."""
    chunk_sums = [
        F.sum(F.shiftright(key_hash(columns), 21 * chunk).bitwiseAND(2**21 - 1))
        for chunk in range(3)
    ]
    return F.xxhash64(F.count("*"), *chunk_sums)


def lower_case(text: Column) -> Column:
    """Lowercase using locale-independent Unicode rules. Plain ``lower`` depends on each executor's JVM locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def normalize_text(text: Column) -> Column:
    """Lowercase and strip trailing spaces, to match how a case-insensitive database compares strings."""
    return lower_case(F.rtrim(text))
