"""Build the tally: one row per key in either snapshot, with its old (``oc``) and new (``nc``) row counts.

Nearly every comparison is a filter on the tally. It is a union and one aggregation: a single shuffle and no join.
Partial aggregation first reduces each key to one row per task, so even a key with a third of the rows causes no skew.
Grouping treats null as equal to null, NaN as equal to NaN and -0.0 as equal to 0.0.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import col, cols
from snapdiff.operators.skew import profile_skew
from snapdiff.session import get_shuffle_partitions
from snapdiff.validation import check_columns, check_keys

OLD, NEW = "old", "new"
OUTCOMES = ("added", "removed", "grown", "shrunk", "same")
ROWS_PER_TASK = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union ``dfs``, prepending a ``label_col`` column with the name of each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def union_snapshots(
    old: DataFrame, new: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Union ``columns`` of both snapshots, adding each row's contribution to the counts as ``oc`` and ``nc``."""
    row_weight = (F.lit(1) if weight is None else col(weight)).cast("long")
    zero = F.lit(0).cast("long")
    # Re-aliasing lets Spark detect that both tables are bucketed the same way and preserve bucketing through the union.
    aliased_cols = [col(name).alias(name) for name in columns]
    old_rows = old.select(*aliased_cols, row_weight.alias("oc"), zero.alias("nc"))
    return old_rows.union(
        new.select(*aliased_cols, zero.alias("oc"), row_weight.alias("nc"))
    )


def side_count_aggregates() -> list[Column]:
    """Return the aggregate expressions that sum ``oc`` and ``nc``."""
    return [F.sum("oc").alias("oc"), F.sum("nc").alias("nc")]


def key_counts(df: DataFrame, keys: Sequence[str], count_col: str = "n") -> DataFrame:
    """Count the rows of ``df`` per key."""
    check_columns(df, keys)
    return df.groupBy(*cols(keys)).agg(F.count("*").alias(count_col))


def tally(
    old: DataFrame, new: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count rows per key in both snapshots, as ``[*keys, oc, nc]``. The count is 0 where a snapshot lacks the key.

    To compare pre-aggregated tables, pass the name of their row count column as ``weight``.
    """
    check_keys(old, new, keys, reserved=("oc", "nc"))
    return (
        union_snapshots(old, new, keys, weight)
        .groupBy(*cols(keys))
        .agg(*side_count_aggregates())
    )


def tally_with_sized_partitions(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``tally`` with at most about ``ROWS_PER_TASK`` rows per task, regardless of table size.

    Spark sizes tasks by compressed bytes, but high-cardinality rows need many times that in a hash table. Both tables
    are counted and sampled first, so pass scans or materialized tables.
    """
    check_keys(old, new, keys, reserved=("oc", "nc"))
    unioned_df = union_snapshots(old, new, keys)
    n_rows = unioned_df.count()
    n_partitions = max(
        get_shuffle_partitions(unioned_df.sparkSession), n_rows // ROWS_PER_TASK + 1
    )
    skew_profile = profile_skew(unioned_df, keys, n_rows=n_rows)
    branches = [
        unioned_df.filter(~skew_profile.is_hot(keys)).repartition(
            n_partitions, *cols(keys)
        )
    ]
    if skew_profile.hot_hashes:
        # The few hot keys are partially aggregated before the shuffle, so no task receives all the rows of one key.
        branches.append(unioned_df.filter(skew_profile.is_hot(keys)))
    return union_all(
        df.groupBy(*cols(keys)).agg(*side_count_aggregates()) for df in branches
    )


class KeyAliases:
    """Temporarily renames key columns called ``oc`` or ``nc`` so they do not collide with the tally's count columns."""

    def __init__(self, keys: Sequence[str]):
        self._aliases = {
            key: f"__key_{key}" for key in keys if key.lower() in ("oc", "nc")
        }
        self.names = [self._aliases.get(key, key) for key in keys]

    def hide(self, df: DataFrame) -> DataFrame:
        return df.withColumnsRenamed(self._aliases) if self._aliases else df

    def reveal(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumnsRenamed({alias: key for key, alias in self._aliases.items()})
            if self._aliases
            else df
        )


def change_type() -> Column:
    """Classify a tally row as one of ``OUTCOMES``."""
    oc, nc = F.col("oc"), F.col("nc")
    return (
        F.when(oc == 0, "added")
        .when(nc == 0, "removed")
        .when(nc > oc, "grown")
        .when(nc < oc, "shrunk")
        .otherwise("same")
    )


def is_changed() -> Column:
    return F.col("oc") != F.col("nc")


def surplus_rows() -> Column:
    """Return the number of rows that a key in the tally gained, or 0."""
    return F.greatest(F.col("nc") - F.col("oc"), F.lit(0))


def lost_rows() -> Column:
    """Return the number of rows that a key in the tally lost, or 0."""
    return F.greatest(F.col("oc") - F.col("nc"), F.lit(0))
