"""Per-column comparisons of two snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.columns import all_of, any_of, col, cols, coerce_to_same_type
from snapdiff.operators.checks import growth
from snapdiff.operators.counting import union_snapshots, side_count_aggregates, tally
from snapdiff.operators.skew import profile_skew_for_key_sets, salted_join
from snapdiff.validation import check_keys


def find_columns_with_nulls(df: DataFrame, columns: Sequence[str]) -> list[str] | None:
    """Return the ``columns`` that contain a null, or None if ``df`` is empty."""
    n_rows, *non_null_counts = df.agg(
        F.count("*"), *map(F.count, cols(columns))
    ).collect()[0]
    return (
        [
            name
            for name, n_non_null in zip(columns, non_null_counts)
            if n_non_null < n_rows
        ]
        if n_rows
        else None
    )


def flag_unknown_values(
    df: DataFrame,
    old: DataFrame,
    new: DataFrame,
    columns: Sequence[str],
    new_row_count: int | None = None,
) -> tuple[DataFrame, list[Column]]:
    """Return ``df`` with lookup flags, and one predicate per column that is true if the value is absent from ``old``.

    ``df`` must be derived from ``new``. Null is treated as a regular value. Many keys can share one value, so the joins
    are salted.
    """
    profiles = profile_skew_for_key_sets(
        new, [[name] for name in columns], n_rows=new_row_count
    )
    predicates = []
    for index, (name, profile) in enumerate(zip(columns, profiles)):
        known_values = (
            old.select(col(name)).distinct().withColumn(f"__known{index}", F.lit(True))
        )
        df = salted_join(df, known_values, [name], "left", profile)
        predicates.append(F.col(f"__known{index}").isNull())
    return df, predicates


def filter_not_in(df: DataFrame, other: DataFrame, column: str) -> DataFrame:
    """Apply SQL's ``column NOT IN (SELECT column FROM other)`` without the broadcast that Spark's version requires."""
    check_keys(other, df, [column])
    columns_with_nulls = find_columns_with_nulls(other, [column])
    if columns_with_nulls is None:
        return df
    if columns_with_nulls:
        return df.filter(F.lit(False))
    flagged, (is_unknown,) = flag_unknown_values(
        df.filter(col(column).isNotNull()), other, df, [column]
    )
    return flagged.filter(is_unknown).select(*cols(df.columns))


def find_new_values(
    old: DataFrame, new: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``[column_name, column_value, n_rows, certain]`` for each column's values that appear only in ``new``.

    ``certain`` follows SQL's ``NOT IN`` semantics, which treat null as unknown. It is false for a null value and for
    every value of a column that contains a null in ``old``, unless ``old`` is empty.
    """
    check_keys(old, new, columns)
    unpivoted = F.posexplode(F.array(*coerce_to_same_type(old, columns))).alias(
        "position", "column_value"
    )
    counts = tally(
        old.select(unpivoted), new.select(unpivoted), ["position", "column_value"]
    )
    counts = counts.withColumn("column_name", F.get(F.lit(list(columns)), "position"))

    columns_with_nulls = find_columns_with_nulls(old, columns)
    is_certain = F.lit(True)
    if columns_with_nulls is not None:
        is_certain = F.col("column_value").isNotNull() & ~F.col("column_name").isin(
            columns_with_nulls
        )
    return counts.filter(F.col("oc") == 0).select(
        "column_name",
        "column_value",
        F.col("nc").alias("n_rows"),
        is_certain.alias("certain"),
    )


def classify_new_keys(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``[*keys, nc, reason]``, classifying each new key by which of its values are new.

    The reason is ``new_combination`` if each of the key's values appears in ``old``. If none does, it is ``both_new``
    for two key columns and ``all_new`` otherwise. If only some are new, it names their columns, as in ``id1_new``.
    """
    new_keys, unknown_flags = flag_unknown_values(
        tally(old, new, keys).filter(F.col("oc") == 0), old, new, keys
    )
    partial_reason = F.concat_ws(
        "_",
        *(F.when(flag, name) for name, flag in zip(keys, unknown_flags)),
        F.lit("new"),
    )
    reason = (
        F.when(all_of(unknown_flags), "both_new" if len(keys) == 2 else "all_new")
        .when(any_of(unknown_flags), partial_reason)
        .otherwise("new_combination")
    )
    return new_keys.select(*cols(keys), "nc", reason.alias("reason"))


def compute_distribution_shift(
    old: DataFrame, new: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each column's distribution shift as ``[column_name, old_values, new_values, shared_values, distance]``.

    No key is required. ``distance`` is the total variation distance: the fraction of rows whose value must change to
    turn one distribution into the other. It is null if either snapshot is empty. Null counts as a value.
    """
    check_keys(old, new, columns, reserved=("oc", "nc"))
    n_old, n_new, _ = growth(old, new).collect()[0]
    column_name = F.coalesce(
        *(F.when(F.grouping(col(column)) == 0, column) for column in columns)
    )
    oc, nc = F.col("oc"), F.col("nc")
    return (
        union_snapshots(old, new, columns)
        .groupingSets([[column] for column in cols(columns)], *cols(columns))
        .agg(column_name.alias("__column"), *side_count_aggregates())
        .groupBy(F.col("__column").alias("column_name"))
        .agg(
            F.count_if(oc > 0).alias("old_values"),
            F.count_if(nc > 0).alias("new_values"),
            F.count_if((oc > 0) & (nc > 0)).alias("shared_values"),
            (
                F.sum(
                    F.abs(
                        F.try_divide(oc, F.lit(n_old)) - F.try_divide(nc, F.lit(n_new))
                    )
                )
                / 2
            ).alias("distance"),
        )
    )
