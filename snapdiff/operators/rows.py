"""Row-level comparisons that identify individual rows instead of counting them.

Rows with the same key are numbered from 1 in ascending order of ``id_col``, an integer column that is unique and
non-null in each snapshot. The n-th duplicate in the old snapshot is then matched to the n-th duplicate in the new one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.functions.columns import col, cols
from snapdiff.operators.counting import NEW, OLD
from snapdiff.operators.skew import (
    SLICE,
    broadcast_if_small,
    profile_skew,
    null_safe_join,
    salted_join,
)
from snapdiff.validation import check_integer, check_keys


def rows_with_new_keys(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``new``, with all their columns, whose key is absent from ``old``."""
    check_keys(old, new, keys)
    return salted_join(
        new,
        old.select(*cols(keys)).distinct(),
        keys,
        "left_anti",
        profile_skew(new, keys),
    )


def build_row_crosswalk(
    old: DataFrame, new: DataFrame, keys: Sequence[str], id_col: str = "id"
) -> DataFrame:
    """Return ``[old_id, new_id, *keys, copy_no]``, the one-to-one crosswalk between the snapshots' rows."""
    numbered_df, is_hot = _number_duplicates(old, new, keys, id_col)

    def pair_rows(df: DataFrame, *extra_group_cols: str) -> DataFrame:
        ids = [
            F.max(F.when(F.col("__new") == is_new, F.col("__id")))
            for is_new in (False, True)
        ]
        pairs_df = df.groupBy(*cols(keys), *extra_group_cols, "copy_no").agg(
            ids[0].alias("old_id"), ids[1].alias("new_id")
        )
        return pairs_df.select("old_id", "new_id", *cols(keys), "copy_no")

    # Both sides of an unsliced key are already in the same partition, so only the hot keys are shuffled again.
    matched_df = numbered_df.filter(F.col("copy_no") <= F.col("__other_side"))
    return pair_rows(matched_df.filter(~is_hot), SLICE).union(
        pair_rows(matched_df.filter(is_hot))
    )


def find_unmatched_rows(
    old: DataFrame, new: DataFrame, keys: Sequence[str], id_col: str = "id"
) -> DataFrame:
    """Return ``[side, id_col, *keys, copy_no]`` for the rows of either snapshot that have no match in the other."""
    numbered_df, _ = _number_duplicates(old, new, keys, id_col)
    side = F.when(F.col("__new"), NEW).otherwise(OLD)
    return numbered_df.filter(F.col("copy_no") > F.col("__other_side")).select(
        side.alias("side"), F.col("__id").alias(id_col), *cols(keys), "copy_no"
    )


def _number_duplicates(
    old: DataFrame, new: DataFrame, keys: Sequence[str], id_col: str
) -> tuple[DataFrame, Column]:
    """Return both snapshots' rows with ``copy_no`` and ``__other_side`` added, and the hot-key predicate.

    ``__other_side`` is the key's row count in the other snapshot. The rows are shuffled once. Hot keys are split into
    slices by id, and the counts from their other slices are added afterwards.
    """
    check_keys(old, new, keys, reserved=("copy_no", "old_id", "new_id", "side"))
    for snapshot in (old, new):
        check_integer(snapshot, id_col)
    columns = [*cols(keys), col(id_col).alias("__id")]
    is_new = F.col("__new")
    combined_df = old.select(*columns, F.lit(False).alias("__new")).union(
        new.select(*columns, F.lit(True))
    )

    skew_profile = profile_skew(combined_df, keys, "__id")
    is_hot = skew_profile.is_hot(keys)
    sliced_df = skew_profile.with_slice(combined_df, "__id").withColumn(
        SLICE, F.when(is_hot, F.col(SLICE)).otherwise(0)
    )

    ordered_window = Window.partitionBy(*cols(keys), SLICE).orderBy(is_new, "__id")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position, n_old, n_new = cols(["__position", "__n_old", "__n_new"])
    numbered_df = sliced_df.withColumns(
        {
            "__position": F.row_number().over(ordered_window),
            "__n_old": F.count_if(~is_new).over(unbounded_window),
            "__n_new": F.count_if(is_new).over(unbounded_window),
        }
    )
    copy_no = position - F.when(is_new, n_old).otherwise(0)
    n_other_side = F.when(is_new, n_old).otherwise(n_new)

    if skew_profile.hot_hashes:
        n_slices = len(skew_profile.hot_hashes) * (len(skew_profile.cuts) + 1)
        offsets_df = broadcast_if_small(
            _compute_slice_offsets(sliced_df.filter(is_hot), keys), 2 * n_slices
        )
        numbered_df = null_safe_join(
            numbered_df, offsets_df, [*keys, SLICE, "__new"], "left"
        )
        copy_no = copy_no + F.coalesce("__before", F.lit(0))
        n_other_side = F.coalesce("__opposite", n_other_side)
    return (
        numbered_df.withColumns({"copy_no": copy_no, "__other_side": n_other_side}),
        is_hot,
    )


def _compute_slice_offsets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key, slice and side, count that side's rows in earlier slices and the other side's in all slices."""
    slice_sizes_df = df.groupBy(*cols(keys), SLICE, "__new").agg(
        F.count("*").alias("__rows")
    )
    key_window = Window.partitionBy(*cols(keys))
    side_window = Window.partitionBy(*cols(keys), "__new")
    n_rows = F.sum("__rows")
    return (
        slice_sizes_df.withColumn("__both", n_rows.over(key_window))
        .withColumn("__opposite", F.col("__both") - n_rows.over(side_window))
        .withColumn(
            "__before", n_rows.over(side_window.orderBy(SLICE)) - F.col("__rows")
        )
        .drop("__rows", "__both")
    )
