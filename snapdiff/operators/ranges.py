"""Compare snapshots by ranges of an integer key column, since load failures tend to affect whole ranges."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import any_of, col
from snapdiff.functions.keys import key_hash
from snapdiff.operators.counting import union_snapshots, tally
from snapdiff.operators.questions import differences
from snapdiff.operators.skew import can_broadcast
from snapdiff.sources.scratch import materialize_with_count
from snapdiff.validation import check_integer

# Maximum number of intervals of changed ranges to push down to a scan.
MAX_INTERVALS = 64


@dataclass(frozen=True)
class RangePartitioning:
    """Fixed-width ranges of ``column``. Range n covers ``[n * width, (n + 1) * width)``; nulls get their own range."""

    column: str
    width: int

    def number(self, df: DataFrame) -> Column:
        check_integer(df, self.column)
        value = col(self.column).cast("long")
        width = F.lit(self.width)
        return F.call_function("div", value - F.pmod(value, width), width).cast(
            df.schema[self.column].dataType
        )

    def covering(self, range_numbers: Sequence[int | None]) -> Column:
        """Build a pushdown predicate that covers at least ``range_numbers`` and excludes the widest gaps."""
        numbers = sorted(number for number in range_numbers if number is not None)
        gap_indices = [
            i for i in range(1, len(numbers)) if numbers[i] - numbers[i - 1] > 1
        ]
        split_indices = sorted(
            sorted(gap_indices, key=lambda i: numbers[i - 1] - numbers[i])[
                : MAX_INTERVALS - 1
            ]
        )
        predicates = [col(self.column).isNull() & F.lit(None in range_numbers)]
        for start, end in pairwise(
            [0, *split_indices, len(numbers)] if numbers else []
        ):
            lower_bound = numbers[start] * self.width
            upper_bound = (numbers[end - 1] + 1) * self.width - 1
            predicates.append(
                col(self.column).between(
                    max(lower_bound, -(2**63)), min(upper_bound, 2**63 - 1)
                )
            )
        return any_of(predicates)


def compute_fingerprints(
    df: DataFrame, keys: Sequence[str], ranges: RangePartitioning
) -> DataFrame:
    """Return ``[range_no, n_rows, digest]`` for each non-empty range.

    The digest sums the rows' key hashes, so it is order-independent and, unlike XOR, detects a pair of added
    duplicates. The hash is summed in three 21-bit chunks, which cannot overflow below 2 ** 42 rows per range.
    """
    chunk_sums = [
        F.hex(F.sum(F.shiftright("hash", 21 * chunk).bitwiseAND(2**21 - 1)))
        for chunk in range(3)
    ]
    return (
        df.select(ranges.number(df).alias("range_no"), key_hash(keys).alias("hash"))
        .groupBy("range_no")
        .agg(
            F.count("*").alias("n_rows"), F.concat_ws("-", *chunk_sums).alias("digest")
        )
    )


def compare_fingerprints(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two outputs of ``compute_fingerprints``.

    Return ``[range_no, old_rows, new_rows, old_digest, new_digest, same]``.
    """
    per_range_df = (
        union_snapshots(old, new, ["range_no", "digest"], weight="n_rows")
        .groupBy("range_no")
        .agg(
            F.sum("oc").alias("old_rows"),
            F.sum("nc").alias("new_rows"),
            F.max(F.when(F.col("oc") > 0, F.col("digest"))).alias("old_digest"),
            F.max(F.when(F.col("nc") > 0, F.col("digest"))).alias("new_digest"),
        )
    )
    return per_range_df.withColumn(
        "same", F.col("old_digest").eqNullSafe(F.col("new_digest"))
    )


def differences_by_fingerprint(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    ranges: RangePartitioning,
    comparison_df: DataFrame,
) -> DataFrame:
    """Compute ``differences``, reading only the ranges that ``compare_fingerprints`` flagged as changed.

    Intervals covering those ranges are pushed down to the scans, which skips whole files in a table sorted by key. If
    there are too many ranges to broadcast, this falls back to a full comparison, which returns the same rows.
    """
    if ranges.column not in keys:
        raise ValueError(
            f"the ranges must be those of a key column, which {ranges.column!r} is not"
        )
    changed_df, n_changed = materialize_with_count(
        comparison_df.filter("NOT same").selectExpr("range_no AS __range")
    )
    if can_broadcast(n_changed):
        predicate = ranges.covering(changed_df.toArrow()[0].to_pylist())
        old, new = (
            df.filter(predicate).join(
                F.broadcast(changed_df),
                ranges.number(df).eqNullSafe(F.col("__range")),
                "left_semi",
            )
            for df in (old, new)
        )
    return differences(old, new, keys)


def detect_load_incidents(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    ranges: RangePartitioning,
    percent: int = 80,
    min_keys: int = 5,
) -> DataFrame:
    """Return ``[range_no, incident, old_keys, keys_affected]`` for the ranges that were ``loaded_twice`` or ``lost``.

    A range is flagged if at least ``percent`` of its old keys, and no fewer than ``min_keys``, doubled in row count,
    or if that many are missing from the new snapshot.
    """
    old_keys_df = tally(old, new, keys).filter("oc > 0")
    per_range_df = old_keys_df.groupBy(
        ranges.number(old_keys_df).alias("range_no")
    ).agg(
        F.count("*").alias("old_keys"),
        F.count_if(F.col("nc") == 2 * F.col("oc")).alias("doubled"),
        F.count_if(F.col("nc") == 0).alias("gone"),
    )
    n_affected = F.greatest("doubled", "gone")
    incident = F.when(F.col("doubled") > F.col("gone"), "loaded_twice").otherwise(
        "lost"
    )
    return per_range_df.filter(
        (n_affected >= min_keys) & (100 * n_affected >= percent * F.col("old_keys"))
    ).select(
        "range_no",
        incident.alias("incident"),
        "old_keys",
        n_affected.alias("keys_affected"),
    )
